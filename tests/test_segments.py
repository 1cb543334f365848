import math

import pytest
from cohortlens.operators import personas as P
from cohortlens.operators import profiles as PR

SHOPPER_SCHEMA = "shopper_id long, genre string, age int, annual_income_k double, spending_score int"


def _bp(spark, il, ih, sl, sh):
    return spark.createDataFrame(
        [("annual_income_k", float(il), float(ih)), ("spending_score", float(sl), float(sh))], "feature string, low double, high double"
    )


def test_persona_cells(spark):
    centres = spark.createDataFrame(
        [(0, 80.0, 70.0), (1, 80.0, 10.0), (2, 20.0, 70.0), (3, 20.0, 10.0), (4, 55.0, 45.0), (5, 55.0, 10.0),
         (6, 40.0, 60.0), (7, None, 80.0)],
        "cluster int, income double, spending double",
    )
    got = {r.cluster: r.persona for r in P.assign_personas(centres, _bp(spark, 40, 70, 30, 60)).collect()}
    assert got == {0: "vip", 1: "saver", 2: "impulsive", 3: "budget", 4: "mainstream", 5: "mainstream",
                   6: "mainstream", 7: "impulsive"}


def test_five_centres_get_five_personas(spark):
    # The five published segment centres (income, spending).
    centres = spark.createDataFrame(
        [(0, 55.3, 49.5), (1, 86.5, 82.1), (2, 25.7, 79.4), (3, 88.2, 17.1), (4, 26.3, 20.9)],
        "cluster int, income double, spending double",
    )
    # Breakpoints are the quartiles of the customers behind those centres.
    got = {r.cluster: r.persona for r in P.assign_personas(centres, _bp(spark, 41.5, 78, 34.75, 73)).collect()}
    assert got == {0: "mainstream", 1: "vip", 2: "impulsive", 3: "saver", 4: "budget"}
    # With the centres' own quartiles the two extreme incomes sit on the breakpoints.
    own = {r.cluster: r.persona for r in P.assign_personas(centres).collect()}
    assert own[1] == "impulsive" and own[0] == "mainstream"


def test_persona_profiles_four_rows(spark):
    rows = spark.createDataFrame(
        [(1, "Female", 20, 30.0, 40), (2, "Male", 30, 40.0, 60), (3, "Male", 50, 30.0, 90), (4, "Male", 60, 40.0, 80)],
        SHOPPER_SCHEMA,
    )
    labels = spark.createDataFrame([(1, 0), (2, 0), (3, 1), (4, 1)], "shopper_id long, cluster int")
    personas = spark.createDataFrame([(0, "budget"), (1, "impulsive"), (2, "vip")], "cluster int, persona string")
    got = {r.cluster: r for r in P.persona_profiles(rows, labels, personas).collect()}
    assert got[0].mean_age == 25 and got[1].mean_income == 35
    assert got[0].top_genre == "Female"  # tie between Female and Male: smallest wins
    assert got[0].summary == "2 customers (50.0% of total), avg age 25.0, avg income $35.0k, avg spending score 50.0, predominantly Female."
    assert got[1].traits == ["low income", "high spending", "older demographic", "majority male"]
    assert got[2].customers == 0 and got[2].top_genre == "Unknown" and got[2].percentage == 0.0
    assert got[2].summary.startswith("0 customers (0.0% of total), avg age nan")


@pytest.fixture(scope="module")
def eight(spark):
    ages = [22, 25, 30, 35, 40, 45, 50, 55]
    rows = [(i + 1, "Female" if i % 2 == 0 else "Male", ages[i], 15.0 + 10 * i, 10 + 10 * i) for i in range(8)]
    df = spark.createDataFrame(rows, SHOPPER_SCHEMA)
    labels = spark.createDataFrame([(i + 1, 0 if i < 4 else 1) for i in range(8)], "shopper_id long, cluster int")
    return df, labels


def test_feature_separation_eight_rows(eight):
    df, labels = eight
    got = {r.feature: (r.f_stat, r.rank) for r in PR.feature_separation(df, labels).collect()}
    assert got["age"] == (20.4619, 1)
    assert got["annual_income_k"] == (19.2, 2)
    assert got["spending_score"] == (19.2, 3)


def test_segment_vs_overall_eight_rows(eight):
    df, labels = eight
    got = {(r.cluster, r.feature): (r.delta, r.direction) for r in PR.segment_vs_overall(df, labels).collect()}
    assert got[(0, "age")] == (-0.879, "below") and got[(1, "age")] == (0.879, "above")
    assert got[(0, "annual_income_k")] == (-0.873, "below")


def test_cluster_profiles_eight_rows(eight):
    df, labels = eight
    got = {(r.cluster, r.feature): r for r in PR.cluster_profiles(df, labels).collect()}
    r = got[(0, "age")]
    assert (r.customers, r.percentage, r.mean, r.median, r.min, r.max) == (4, 50.0, 28.0, 27.5, 22.0, 35.0)
    assert r.sd == round(math.sqrt(sum((x - 28) ** 2 for x in [22, 25, 30, 35]) / 3), 2)
    assert r.top_genre == "Female"


def test_histogram_edges(spark):
    df = spark.createDataFrame([(0.0,), (10.0,), (20.0,), (None,)], "age double")
    got = {r.bin: r for r in PR.histogram(df, ["age"], bins=4).collect()}
    assert [got[b]["count"] for b in range(1, 5)] == [1, 0, 1, 1]
    assert got[4].upper == 20.0 and got[1].lower == 0.0
    const = spark.createDataFrame([(5.0,), (5.0,)], "age double")
    c = {r.bin: r["count"] for r in PR.histogram(const, ["age"], bins=3).collect()}
    assert c == {1: 2, 2: 0, 3: 0}


def test_correlation_constant_column_is_null(spark):
    df = spark.createDataFrame([(1.0, 2.0, 3.0), (2.0, 2.0, 1.0), (3.0, 2.0, 2.0)], "age double, annual_income_k double, spending_score double")
    got = {(r.x, r.y): r.r for r in PR.correlation_matrix(df).collect()}
    assert got[("age", "annual_income_k")] is None
    assert got[("age", "age")] == 1.0
    assert got[("age", "spending_score")] == got[("spending_score", "age")] == -0.5
