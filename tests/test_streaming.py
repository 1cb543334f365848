import os

import pytest
from pyspark.sql import functions as F

from cohortlens.plans.segmentation import score_signups
from cohortlens.streaming.signups import daily_persona_mix_stream, read_persona_mix, read_scored, start_persona_mix, start_scoring


def _folder_with_split_signups(spark, src, dst):
    """Copy the small tables and split sign-ups into three files (repeats included)."""
    for t in ("saved_models", "persona_catalog"):
        spark.read.parquet(os.path.join(src, f"{t}.parquet")).coalesce(1).write.parquet(os.path.join(dst, f"{t}.parquet"))
    s = spark.read.parquet(os.path.join(src, "signups.parquet"))
    # Files follow arrival order, as later drops do.
    t = F.col("received_at").cast("double")
    q1, q2 = s.select(t.alias("t")).approxQuantile("t", [1 / 3, 2 / 3], 0.0)
    parts = [s.where(t < q1), s.where((t >= q1) & (t < q2)), s.where(t >= q2)]
    # The last file also carries a repeated delivery of rows sent in the first.
    parts[2] = parts[2].unionByName(parts[0].orderBy("request_id").limit(25))
    return parts


def _drop(parts, dst, i):
    parts[i].coalesce(1).write.parquet(os.path.join(dst, f"signups-{i}.parquet"))


def test_stream_resumes_without_loss_or_repeats(spark, small_dir, tmp_path):
    base = str(tmp_path / "tables")
    parts = _folder_with_split_signups(spark, small_dir, base)
    out = str(tmp_path / "out")
    _drop(parts, base, 0)
    _drop(parts, base, 1)
    q, _ = start_scoring(spark, base, out_dir=out, max_files_per_trigger=1, available_now=True)
    q.awaitTermination()
    first = read_scored(spark, out).count()
    # The job stopped; a new drop arrives and the job resumes from its checkpoint.
    _drop(parts, base, 2)
    q2, _ = start_scoring(spark, base, out_dir=out, max_files_per_trigger=1, available_now=True)
    q2.awaitTermination()
    got = read_scored(spark, out)
    want = score_signups(spark, small_dir, out_dir=str(tmp_path / "batch"))
    assert 0 < first < got.count()
    assert got.count() == got.select("request_id").distinct().count()
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in want.collect())


def test_older_drop_second_repeats_and_another_model(spark, small_dir, tmp_path):
    base = str(tmp_path / "tables")
    parts = _folder_with_split_signups(spark, small_dir, base)
    for model_id in (7001, 7002):
        out = str(tmp_path / f"out-{model_id}")
        for i in (2, 0, 1):
            if model_id == 7001:
                _drop(parts, base, i)
            start_scoring(spark, base, model_id, out_dir=out)[0].awaitTermination()
        want = score_signups(spark, small_dir, model_id, out_dir=str(tmp_path / f"batch-{model_id}"))
        assert sorted(tuple(r) for r in read_scored(spark, out).collect()) == sorted(tuple(r) for r in want.collect())


def test_persona_mix_is_current_after_each_stop(spark, small_dir, tmp_path):
    """However the stream is cut into batches, the last table is that of a single run."""
    base = str(tmp_path / "tables")
    parts = _folder_with_split_signups(spark, small_dir, base)
    spark.read.parquet(os.path.join(small_dir, "shoppers.parquet")).write.parquet(os.path.join(base, "shoppers.parquet"))
    out, counted = str(tmp_path / "out"), []
    for i in (2, 0, 1):
        _drop(parts, base, i)
        start_persona_mix(spark, base, out_dir=out)[0].awaitTermination()
        counted.append(read_persona_mix(spark, out).agg(F.sum("signups")).first()[0])
    assert counted == sorted(set(counted))
    rows = sorted((str(r.day), str(r.persona), r.signups, r.share, r.mean_distance, r.base_share) for r in read_persona_mix(spark, out).collect())
    once = sorted((str(r.day), str(r.persona), r.signups, r.share, r.mean_distance, r.base_share) for r in daily_persona_mix_stream(spark, small_dir, out_dir=str(tmp_path / "once")).collect())
    assert [r[:3] for r in rows] == [r[:3] for r in once]
    assert [v for r in rows for v in r[3:]] == pytest.approx([v for r in once for v in r[3:]])
    assert len(os.listdir(os.path.join(out, "finished"))) < 20
