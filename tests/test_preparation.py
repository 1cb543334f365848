import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlens.operators import features as FE
from cohortlens.operators.cleaning import clean_shoppers, deduplicate
from cohortlens.operators.quantiles import exact_percentiles, percentiles_long
from cohortlens.sources.tables import nan_as_null


def test_deduplicate_counts_removed(spark):
    df = spark.createDataFrame([(1, 2), (1, 2), (3, 4)], "a long, b long")
    res = deduplicate(df)
    assert sorted(tuple(r) for r in res.rows.collect()) == [(1, 2), (3, 4)]
    assert res.removed() == 1


def test_deduplicate_null_and_nan_equal(spark):
    df = spark.createDataFrame(
        [(1, None, float("nan")), (1, None, float("nan")), (1, "x", 1.0), (1, " x", 1.0)], "a long, g string, v double"
    )
    res = deduplicate(df)
    assert res.rows.count() == 3
    assert res.removed() == 1


def test_nan_as_null(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),), (None,)], "v double")
    vals = [r.v for r in nan_as_null(df).collect()]
    assert vals.count(None) == 2 and 1.0 in vals


@pytest.mark.parametrize("vals,q,want", [([10, 20, 30, 40, 50], 0.25, 20.0), ([10, 20, 30, 40, 50], 0.75, 40.0),
                                         ([1, 2, 3, 10], 0.5, 2.5), ([7], 0.5, 7.0)])
def test_exact_percentiles_small(spark, vals, q, want):
    df = spark.createDataFrame([(float(v),) for v in vals], "x double")
    got = exact_percentiles(df, "x", [q]).collect()
    assert got[0]["value"] == pytest.approx(want)


def test_exact_percentiles_match_numpy_grouped(spark):
    rng = np.random.default_rng(1)
    rows = []
    for g in range(4):
        n = [1, 2, 501, 3000][g]
        xs = np.round(rng.normal(g * 10, 3, n), 1)
        rows += [(g, float(x)) for x in xs]
    rows += [(0, None), (3, None)]
    df = spark.createDataFrame(rows, "g int, x double")
    got = {(r.g, r.prob): r.value for r in exact_percentiles(df, "x", [0.25, 0.5, 0.75], ["g"], accuracy=200).collect()}
    for g in range(4):
        xs = np.asarray([x for gg, x in rows if gg == g and x is not None])
        for q in (0.25, 0.5, 0.75):
            assert got[(g, q)] == pytest.approx(float(np.quantile(xs, q)), abs=1e-9)


def test_percentiles_do_not_gather_a_group_in_one_task(spark):
    rows = spark.range(1000).select((F.col("id") % 2).alias("g"), F.col("id").alias("x"))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the table were large
    try:
        found = exact_percentiles(rows, "x", [0.5], ["g"])
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert {r.g: r.value for r in found.collect()} == {0: 499.0, 1: 500.0}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_percentiles_long_skips_nulls(spark):
    df = spark.createDataFrame([(1.0, None), (2.0, 5.0), (None, 7.0), (4.0, 9.0)], "a double, b double")
    got = {(r.feature, r.prob): r.value for r in percentiles_long(df, ["a", "b"], [0.5]).collect()}
    assert got[("a", 0.5)] == 2.0 and got[("b", 0.5)] == 7.0


def test_scaler_population_sd_and_constant(spark):
    df = spark.createDataFrame([(0.0, 3.0), (2.0, 3.0), (4.0, 3.0)], "x double, c double")
    st = FE.fit_scaler(df, ["x", "c"])
    assert st.means == [2.0, 3.0]
    assert st.sds[0] == pytest.approx(math.sqrt(8 / 3))
    assert st.sds[1] == 1.0
    z = FE.standardize(df.withColumn("shopper_id", F.lit(1)), st).collect()
    assert sorted(r.x_z for r in z) == pytest.approx([-1.224744871, 0.0, 1.224744871])


def test_median_imputation_then_scaling(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (None,), (10.0,), (3.0,)], "x double")
    st = FE.fit_scaler(df, ["x"])
    assert st.medians == [2.5]
    vals = np.asarray([1, 2, 2.5, 10, 3])
    assert st.means[0] == pytest.approx(vals.mean())
    assert st.sds[0] == pytest.approx(vals.std())


def test_mode_tie_goes_to_smallest(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), ("a",), (None,), ("c",)], "genre string")
    assert FE.fit_mode(df) == "a"


def test_one_hot_unseen_is_all_zero(spark):
    enc = FE.one_hot_expr(F.col("g"), ["Female", "Male"])
    df = spark.createDataFrame([("Male",), ("female",), ("Fémale",)], "g string")
    assert [r.e for r in df.select(enc.alias("e")).collect()] == [[0.0, 1.0], [0.0, 0.0], [0.0, 0.0]]


def test_preprocessor_requires_fit(spark):
    df = spark.createDataFrame([(1, "F", 20, 30.0, 40)], "shopper_id long, genre string, age int, annual_income_k double, spending_score int")
    pre = FE.CustomerPreprocessor()
    with pytest.raises(FE.NotFittedError):
        pre.transform(df)


def test_preprocessor_features(spark):
    rows = [(1, "Male", 20, 30.0, 40), (2, "Female", 40, None, 60), (3, None, 60, 90.0, 80), (4, "Female", 40, 60.0, 60)]
    df = spark.createDataFrame(rows, "shopper_id long, genre string, age int, annual_income_k double, spending_score int")
    pre = FE.CustomerPreprocessor()
    out = {r.shopper_id: r for r in pre.fit_transform(df).collect()}
    assert out[1].feature_names == ["age", "annual_income_k", "spending_score", "genre_Female", "genre_Male"]
    assert out[3].features[3:] == [1.0, 0.0]  # null genre takes the mode
    inc = np.asarray([30, 60, 90, 60.0])
    assert out[2].features[1] == pytest.approx((60 - inc.mean()) / inc.std())


def test_select_features_names_absent(spark):
    df = spark.createDataFrame([(1, 20)], "shopper_id long, age int")
    with pytest.raises(FE.MissingColumnsError, match="income, spend"):
        FE.select_features(df, ["age", "income", "spend"])


def test_clean_shoppers_nan_income(spark):
    df = spark.createDataFrame([(1, float("nan")), (1, float("nan")), (2, 3.0)], "shopper_id long, annual_income_k double")
    got = sorted((r.shopper_id, r.annual_income_k) for r in clean_shoppers(df).collect())
    assert got == [(1, None), (2, 3.0)]


def test_read_customer_csv(spark, tmp_path):
    from cohortlens.sources.csv import CsvParseError, CsvPathError, read_customer_csv

    good = tmp_path / "good.csv"
    # Made-up customer rows for the test.
    good.write_text("CustomerID,Genre,Age\n1,Female,30\n2,NA,\n3,Male, 41 \n")
    df = read_customer_csv(spark, str(good))
    rows = sorted((r.CustomerID, r.Genre, r.Age) for r in df.collect())
    assert rows == [(1.0, "Female", 30.0), (2.0, None, None), (3.0, "Male", 41.0)]
    bad = tmp_path / "bad.csv"
    bad.write_text("CustomerID,Age\n1,thirty\n")
    with pytest.raises(CsvParseError, match="Age"):
        read_customer_csv(spark, str(bad), numeric=["CustomerID", "Age"])
    with pytest.raises(CsvPathError):
        read_customer_csv(spark, str(tmp_path / "absent.csv"))


def test_histogram_by_group(spark):
    from cohortlens.operators.profiles import histogram

    df = spark.createDataFrame([(0, 0.0), (0, 10.0), (1, 10.0)], "cluster int, age double")
    got = {(r.cluster, r.bin): r["count"] for r in histogram(df, ["age"], bins=2, group_col="cluster").collect()}
    assert got == {(0, 1): 1, (0, 2): 1, (1, 1): 0, (1, 2): 1}


def test_inverse_transform_refusals(spark):
    rows = [(1, "Male", 20, 30.0, 40), (2, "Female", 40, 50.0, 60)]
    df = spark.createDataFrame(rows, "shopper_id long, genre string, age int, annual_income_k double, spending_score int")
    numeric = FE.CustomerPreprocessor(numeric=["annual_income_k", "spending_score"], categorical=[])
    with pytest.raises(FE.NotFittedError):
        numeric.inverse_transform_centres([[0.0, 0.0]])
    numeric.fit(df)
    assert numeric.inverse_transform_centres([[0.0, 0.0], [1.0, -1.0]]) == [[40.0, 50.0], [50.0, 40.0]]
    mixed = FE.CustomerPreprocessor()
    mixed.fit(df)
    with pytest.raises(ValueError, match="categorical"):
        mixed.inverse_transform_centres([[0.0, 0.0, 0.0, 1.0, 0.0]])


def test_one_hot_of_fifty_thousand_values(spark):
    words = sorted(f'kind "{i}" é' for i in range(50_000))
    rows = spark.createDataFrame([(words[0],), (words[-1],), ("unseen",), (None,)], "g string")
    found = [r[0] for r in rows.select(FE.one_hot_expr(F.col("g"), words)).collect()]
    assert [len(v) for v in found] == [50_000] * 4 and [sum(v) for v in found] == [1, 1, 0, 0]
    assert found[0][0] == found[1][-1] == 1
