"""Jobs from files to published segments, against plain computations on small tables."""

import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlens.functions.personas import band_expr, persona_expr
from cohortlens.operators.runs import Run, latest_folder
from cohortlens.operators.scoring import ModelRejected, load_saved
from cohortlens.plans import clustering, lifecycle, segmentation
from cohortlens.plans.base import ANCHOR_CENTRES

HEADER = "CustomerID,Genre,Age,Annual Income (k$),Spending Score (1-100)"


def _lines(spark, files):
    rows = [(name, i, text) for name, lines in files.items() for i, text in enumerate(lines, 1)]
    return spark.createDataFrame(rows, "file_name string, line_no int, line string")


def _customers(n, first=1):
    rng = np.random.default_rng(first)
    return [f"{first + i},Female,{rng.integers(18, 70)},{rng.integers(150, 1200) / 10},{rng.integers(1, 100)}" for i in range(n)]


# Made-up CSV drops for the test.
FILES = {
    "north/a 1.csv": ["﻿" + HEADER, *_customers(30)],
    "sent again.csv": [HEADER, *_customers(30)],
    "reordered.csv": ["Age,CustomerID,Notes,Genre,Annual Income (k$),Spending Score (1-100)\r", '40,900,"x", Male ,70.5,20\r', "\r", "41,901,,,NA,30", " ", "7"],
    "7": [HEADER, "1,Male,4O,50,50"],
    "long.csv": [HEADER, "5,Male,30,50,50," + "junk," * 30_000],
    "empty.csv": [HEADER],
    "blank header.csv": ["", "1,Male,30,50,50"],
    "short.csv": ["CustomerID,Age", "1,20"],
}


def test_segments_from_customer_files(spark, tmp_path):
    def segments(files, name):
        base = str(tmp_path / name)
        _lines(spark, files).write.parquet(f"{base}/intake_lines.parquet")
        return sorted(str(r) for r in lifecycle.segment_customer_files(spark, base, f"{base}/out").collect()), f"{base}/out"

    found, out = segments(FILES, "all")
    assert len(found) == 34 and "persona=None" not in "".join(found)
    once, _ = segments({k: v for k, v in FILES.items() if k != "sent again.csv"}, "once")
    assert once == found
    rejected = spark.read.parquet(f"{latest_folder(spark, out)}/quarantine").collect()
    assert {r.file_name: r.reason for r in rejected}["long.csv"] == "parse_error" and len(rejected) == 5
    with pytest.raises(lifecycle.NoAcceptedFileError, match="empty"):
        segments({"empty.csv": [HEADER]}, "none")


def test_readers_see_finished_runs_only(spark, tmp_path):
    root = str(tmp_path / "job")
    assert latest_folder(spark, root) is None
    first = Run(spark, root)
    first.write("t", spark.range(3))
    first.publish()
    Run(spark, root).write("t", spark.range(5))  # stopped before its end
    assert spark.read.parquet(f"{latest_folder(spark, root)}/t").count() == 3


def test_retraining_scores_with_the_saved_copy(spark, small_dir, tmp_path):
    out = str(tmp_path / "out")
    found = lifecycle.retrain_and_score_signups(spark, small_dir, out).collect()
    model = load_saved(spark, f"{out}/models")
    k = segmentation.elbow_curve_fixed_start(spark, small_dir).where("best").first().k
    assert {r.k for r in found} == {k} == {len(model.scaled_centers)} and set(model.personas) == set(range(k))
    rows = {r.request_id: r for r in spark.read.parquet(f"{small_dir}/signups.parquet").collect()}
    quarantine = spark.read.parquet(f"{latest_folder(spark, out)}/quarantine")
    assert len(found) + quarantine.count() == len(rows)
    for r in found[::50]:
        form = [rows[r.request_id].annual_income_k, rows[r.request_id].spending_score]
        z = [((m if v is None or math.isnan(v) else v) - a) / s for v, m, a, s in zip(form, model.medians, model.means, model.sds)]
        apart = [math.dist(z, c) for c in model.scaled_centers]
        assert r.distance == pytest.approx(min(apart)) and apart[r.cluster] == pytest.approx(min(apart)) and r.persona == model.personas[r.cluster]


def test_default_model_is_reused_until_shoppers_change(spark, small_dir, tmp_path):
    base, store = str(tmp_path / "tables"), str(tmp_path / "models")
    spark.read.parquet(f"{small_dir}/saved_models.parquet").write.parquet(f"{base}/saved_models.parquet")
    shoppers = spark.read.parquet(f"{small_dir}/shoppers.parquet")
    shoppers.write.parquet(f"{base}/shoppers.parquet")
    assert {r.source for r in segmentation.load_or_train_model(spark, base, 7001, store=store).collect()} == {"loaded"}

    def versions():
        return spark.read.parquet(store).count()

    for expected in (1, 1):
        assert {r.source for r in segmentation.load_or_train_model(spark, base, 7006, store=store).collect()} == {"trained"}
        assert versions() == expected
    shoppers.where("annual_income_k > 40").write.mode("append").parquet(f"{base}/shoppers.parquet")
    segmentation.load_or_train_model(spark, base, 7006, store=store)
    assert versions() == 2
    segmentation.load_or_train_model(spark, base, 7001, retrain=True, store=store)
    assert versions() == 3
    assert [r.reason for r in spark.read.parquet(f"{store}-discarded").orderBy("at").collect()] == ["version_mismatch"] * 3 + ["retrain requested"]


def test_persona_migration_counts_every_shopper(spark, small_dir):
    found = lifecycle.persona_migration(spark, small_dir).collect()
    old = {r.shopper_id: r.persona for r in segmentation.rescore_all_shoppers(spark, small_dir).collect()}
    new = {r.shopper_id: r.persona for r in segmentation.segment_customers_fixed_start(spark, small_dir).collect()}
    pairs = [(old[i], new[i]) for i in new]
    assert {(r.old_persona, r.new_persona): r.customers for r in found} == {p: pairs.count(p) for p in set(pairs)}
    for persona in {r.old_persona for r in found}:
        assert sum(r.share for r in found if r.old_persona == persona) == pytest.approx(1)
    with pytest.raises(ModelRejected):
        lifecycle.persona_migration(spark, small_dir, 7006)


def test_published_run_is_complete(spark, small_dir, tmp_path):
    found = lifecycle.publish_segmentation(spark, small_dir, str(tmp_path / "out")).collect()
    folder = latest_folder(spark, str(tmp_path / "out"))
    n = spark.read.parquet(f"{small_dir}/shoppers.parquet").distinct().count()
    assert sum(r.customers for r in found) == n == spark.read.option("header", True).csv(f"{folder}/customers").count()
    assert sum(r.is_largest for r in found) == sum(r.is_most_valuable for r in found) == 1
    assert max(found, key=lambda r: r.customers).is_largest and next(r for r in found if r.is_most_valuable).persona == "vip"
    assert spark.read.option("header", True).csv(f"{folder}/segments").count() == len(found)
    assert spark.read.option("header", True).csv(f"{folder}/comparison").columns[0] == "config_id"
    text = "\n".join(r.value for r in spark.read.text(f"{folder}/report").collect())
    assert "Best silhouette score: 0." in text and all(r.narrative.splitlines()[0] in text for r in found)


def test_updated_base_adds_and_corrects(spark, tmp_path):
    base = str(tmp_path / "tables")
    old = [(1, "F", 30, 50.0, 50, "A", "2020-01-01"), (2, None, 30, float("nan"), 50, "A", None), (3, "M", 40, 60.0, 70, "B", "2020-01-01")]
    spark.createDataFrame(old, "shopper_id long, genre string, age int, annual_income_k double, spending_score int, mall_code string, registered_at string").withColumn("registered_at", F.to_timestamp("registered_at")).write.parquet(f"{base}/shoppers.parquet")
    # made-up forms: late arrival, a tie, a rejected age, no customer, and one that repeats known values
    forms = [
        (10, 1, "F", 31, None, 50, "2021-01-02"), (11, 1, "F", 99, 1.0, 1, "2021-01-01"), (12, 2, " x", None, 20.0, None, "2021-01-01"), (13, 2, "y", None, 20.0, None, "2021-01-01"),
        (14, 4, "M", 20, 30.0, 40, "2021-01-05"), (15, 3, "M", 5, 10.0, 10, "2022-01-01"), (16, None, "M", 20, 30.0, 40, "2021-01-05"), (17, 3, "M", None, 60.0, 70, "2021-01-01"), (10, 1, "F", 31, None, 50, "2021-01-02"),
    ]
    signups = spark.createDataFrame(forms, "request_id long, shopper_id long, genre string, age int, annual_income_k double, spending_score int, submitted_at string")
    signups.withColumn("submitted_at", F.to_timestamp("submitted_at")).withColumn("received_at", F.col("submitted_at")).write.parquet(f"{base}/signups.parquet")
    found = {r.shopper_id: r for r in lifecycle.update_customer_base(spark, base, str(tmp_path / "out")).collect()}
    short = {i: (r.genre, r.age, r.annual_income_k, r.spending_score, r.mall_code, r.change) for i, r in found.items()}
    assert short == {
        1: ("F", 31, 50.0, 50, "A", "updated"), 2: ("y", 30, 20.0, 50, "A", "updated"),
        3: ("M", 40, 60.0, 70, "B", "unchanged"), 4: ("M", 20, 30.0, 40, None, "added"),
    }
    assert found[4].registered_at.year == 2021 and found[2].registered_at is None


def _lloyd(x, centres):
    before = None
    while True:
        label = np.sqrt(((x[:, None] - centres[None]) ** 2).sum(-1)).argmin(1)
        if before is not None and (label == before).all():
            return label
        before = label
        centres = np.array([x[label == c].mean(0) if (label == c).any() else centres[c] for c in range(len(centres))])


def test_malls_are_segmented_by_themselves(spark, small_dir, tmp_path):
    found = lifecycle.segment_each_mall(spark, small_dir, str(tmp_path / "out")).collect()
    fit, _ = segmentation.fixed_start_fit(lifecycle.customer_base(spark, small_dir), 5)
    stats = lifecycle.customer_base(spark, small_dir).stats
    shared = np.array(fit.centres) * stats.sds + stats.means
    assert len(shared) == len(ANCHOR_CENTRES)
    rows = spark.read.parquet(f"{small_dir}/shoppers.parquet").distinct().toPandas()
    sizes = rows.groupby("mall_code").size()
    skipped = {r.mall_code for r in spark.read.parquet(f"{latest_folder(spark, str(tmp_path / 'out'))}/skipped").collect()}
    assert skipped == set(sizes[sizes < 6].index) and {r.mall_code for r in found} == set(sizes.index) - skipped
    for mall in [sizes.idxmax(), *sorted(set(sizes.index) - skipped)[:8]]:
        own = rows[rows.mall_code == mall][["annual_income_k", "spending_score"]].astype(float)
        low, high = own.quantile(0.25), own.quantile(0.75)
        x = own.fillna(own.median()).to_numpy()
        sd = np.where(x.std(0) == 0, 1, x.std(0))
        label = _lloyd((x - x.mean(0)) / sd, (shared - x.mean(0)) / sd)
        got = {r.cluster: r for r in found if r.mall_code == mall}
        assert {c: r.customers for c, r in got.items()} == dict(zip(*np.unique(label, return_counts=True)))
        for c, r in got.items():
            mean = x[label == c].mean(0)
            assert (r.mean_income, r.mean_spending) == pytest.approx(tuple(mean)) and r.percentage == pytest.approx(100 * r.customers / len(x))
            bands = [band_expr(F.lit(round(float(m), 6)), F.lit(round(float(a), 6)), F.lit(round(float(b), 6))) for m, a, b in zip(mean, low, high)]
            assert r.persona == spark.range(1).select(persona_expr(*bands)).first()[0]


def test_malls_are_not_gathered_in_one_task(spark, small_dir, tmp_path, monkeypatch):
    plans, write = {}, Run.write

    def noted(run, name, rows):
        plans[name] = rows._jdf.queryExecution().executedPlan().toString()
        return write(run, name, rows)

    monkeypatch.setattr(Run, "write", noted)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the tables were large
    try:
        lifecycle.segment_each_mall(spark, small_dir, str(tmp_path / "out"), 2)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    for name in ("labelled", "customers"):
        assert "BroadcastHashJoin" in plans[name] and "SortMergeJoin" not in plans[name]


def test_whole_analysis_publishes_all_outputs(spark, small_dir, tmp_path):
    out = str(tmp_path / "out")
    labelled = lifecycle.segment_customers(spark, small_dir, out, n_init=2)
    assert labelled.count() == spark.read.parquet(f"{small_dir}/shoppers.parquet").distinct().count()
    folder = latest_folder(spark, out)
    assert spark.read.parquet(f"{folder}/stability").first().n_runs == 10
    assert spark.read.parquet(f"{folder}/recommendations").where("marketing is null").count() == 0
    assert spark.read.parquet(f"{folder}/metrics").first().silhouette > 0.2


def test_full_profile_keeps_genres_apart(spark, small_dir):
    found = clustering.dbscan_full_profile(spark, small_dir)
    genres = found.join(spark.read.parquet(f"{small_dir}/shoppers.parquet").distinct(), "shopper_id").where("cluster >= 0 and genre is not null")
    assert genres.groupBy("cluster").agg(F.count_distinct("genre").alias("n")).where("n > 1").count() == 0
    assert found.where("is_core and cluster < 0").count() == 0
