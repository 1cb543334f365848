import math
import os

import pytest
from pyspark.sql import functions as F

from cohortlens.operators.scoring import ModelRejected, SegmentModel, load_saved, validate_models


def _model(centres, personas):
    return SegmentModel(
        algorithm="kmeans", feature_names=["annual_income_k", "spending_score"], medians=[50.0, 50.0],
        means=[50.0, 50.0], sds=[10.0, 10.0], scaled_centers=centres, centers_orig=centres, personas=personas,
    )


def test_scoring_nearest_usable_centre(spark):
    rows = spark.createDataFrame([(1, 70.0, 50.0), (2, None, 40.0), (3, 50.0, 50.0)], "request_id long, annual_income_k double, spending_score double")
    m = _model([[float("nan"), 0.0], [2.0, 0.0], [0.0, -1.0], [0.0, 1.0]], {1: "vip", 2: "saver"})
    got = {r.request_id: (r.cluster, r.distance, r.persona) for r in m.score(rows, ["request_id"]).collect()}
    assert got[1] == (1, 0.0, "vip")            # the NaN centre 0 is skipped but keeps its id
    assert got[2] == (2, 0.0, "saver")          # missing income takes the median
    assert got[3][0] == 2 and got[3][1] == 1.0  # tie between 2 and 3: lowest id
    assert m.score(rows, ["request_id"]).where(F.col("request_id") == 3).first().persona == "saver"


def test_unusable_model_scores_nothing(spark):
    rows = spark.createDataFrame([(1, 70.0, 50.0)], "request_id long, annual_income_k double, spending_score double")
    assert _model([[float("nan"), float("nan")]], {0: "vip"}).score(rows, ["request_id"]).count() == 0
    assert _model([[0.0, 0.0]], {}).score(rows, ["request_id"]).count() == 0


def test_store_keeps_versions_and_survives_a_stopped_save(spark, tmp_path):
    store = str(tmp_path / "models")
    with pytest.raises(ModelRejected):
        load_saved(spark, store)
    old = _model([[0.0, 1.0], [1.5, -2.0]], {0: "vip", 1: "budget"})
    first = old.save(spark, store)
    # what a save leaves behind when it is stopped before its file is in place
    left = tmp_path / "models" / "_temporary" / "0" / "_temporary"
    left.mkdir(parents=True)
    (left / "part-00000.parquet").write_bytes(b"half a file")
    back = load_saved(spark, store)
    assert back.scaled_centers == old.scaled_centers and back.personas == old.personas and back.means == old.means
    second = _model([[3.0, 3.0]], {0: "saver"}).save(spark, store)
    assert load_saved(spark, store).scaled_centers == [[3.0, 3.0]]
    assert load_saved(spark, store, first).personas == old.personas and second != first
    _model([[3.0, 3.0]], {}).save(spark, store)
    with pytest.raises(ModelRejected, match="persona_count_mismatch"):
        load_saved(spark, store)


def test_saved_model_reasons(spark, small_dir):
    got = {r.model_id: r.reason for r in validate_models(spark.read.parquet(os.path.join(small_dir, "saved_models.parquet"))).collect()}
    assert got[7001] is None
    assert got[7006] == "version_mismatch" and got[7007] == "missing_keys" and got[7009] == "not_fitted"
    assert got[7010] == "feature_mismatch" and got[7012] == "unknown_algorithm" and got[7014] == "no_centers"
    assert got[7015] == "persona_count_mismatch" and got[7018] is None


def _lines(spark, files):
    rows = []
    for name, lines in files.items():
        rows += [(name, i + 1, text) for i, text in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no int, line string")
