"""Sign-ups as they arrive, with Structured Streaming: scored one by one, and summed up by day.

The sign-up table is read as a file stream, in any order. Of repeated deliveries the first counts, however
late the others come: Spark's state store keeps the ids seen so far, on disk and spread over the cluster, so a
batch looks up only its own ids and reads no earlier output.

Each micro-batch is range-checked and scored with the saved model (a narrow projection with the model's
numbers as literals), and written in a few files to a folder named by batch id, with overwrite. A batch that is
replayed after a stop gets the same rows again and replaces its own output, so results are exactly-once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cohortlens.operators import validation as V
from cohortlens.operators.runs import add_row
from cohortlens.operators.scoring import SegmentModel
from cohortlens.plans.base import customer_base
from cohortlens.plans.segmentation import DEFAULT_MODEL_ID, scoring_model
from cohortlens.session import output_path_for, path_exists
from cohortlens.sources.tables import nan_as_null, read_table

SCORED_COLUMNS = ["request_id", "shopper_id", "cluster", "distance", "persona", "strategy"]
MIX_COLUMNS = ["day", "persona", "signups", "share", "mean_distance", "base_share"]
_STORE = "spark.sql.streaming.stateStore.providerClass"
_ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _start(spark: SparkSession, base_dir: str, out_dir: str, handle: Callable[[DataFrame, int], None], available_now: bool,
           max_files_per_trigger: int | None) -> StreamingQuery:
    """Hand every new sign-up to ``handle`` once, range-checked."""
    # The table may be one file or many (later drops); a glob picks all of them.
    source = f"{base_dir.rstrip('/')}/signups*.parquet"
    reader = spark.readStream.schema(spark.read.parquet(source).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    fresh = nan_as_null(reader.parquet(source).dropDuplicates(["request_id"]))

    def run(batch: DataFrame, batch_id: int) -> None:
        checked = V.range_problems(batch).persist()
        handle(checked, batch_id)
        checked.unpersist()

    writer = fresh.writeStream.foreachBatch(run).option("checkpointLocation", f"{out_dir}/_checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    own = spark.conf.get(_STORE, None)
    spark.conf.set(_STORE, _ON_DISK)  # a query keeps the settings it starts with
    try:
        return writer.start()
    finally:
        if own is None:
            spark.conf.unset(_STORE)
        else:
            spark.conf.set(_STORE, own)


def _finish(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def start_scoring(spark: SparkSession, base_dir: str, model_id: int = DEFAULT_MODEL_ID, out_dir: str | None = None,
                  available_now: bool = True, max_files_per_trigger: int | None = None) -> tuple[StreamingQuery, str]:
    """Start scoring sign-ups; returns the query and its output folder."""
    model = scoring_model(spark, base_dir, model_id)
    catalog = read_table(spark, base_dir, "persona_catalog").select("persona", "strategy")
    out_dir = out_dir or output_path_for(spark, f"signup-stream-{model_id}", base_dir)

    def write_batch(checked: DataFrame, batch_id: int) -> None:
        rejected = checked.where("not accepted").select("request_id", "shopper_id", "problems", "received_at")
        scored = model.score(checked.where("accepted"), ["request_id", "shopper_id"]).join(catalog, "persona", "left")
        for rows, name in ((rejected, "quarantine"), (scored.select(*SCORED_COLUMNS), "scored")):
            rows.write.mode("overwrite").parquet(f"{out_dir}/{name}/batch={batch_id}")

    return _start(spark, base_dir, out_dir, write_batch, available_now, max_files_per_trigger), out_dir


def read_scored(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/scored").select(*SCORED_COLUMNS)


def score_signup_stream(spark: SparkSession, base_dir: str, model_id: int = DEFAULT_MODEL_ID, out_dir: str | None = None) -> DataFrame:
    """Run the stream until every available sign-up is processed; return all scored rows."""
    query, out = start_scoring(spark, base_dir, model_id, out_dir)
    _finish(query)
    return read_scored(spark, out)


def _persona_shares(spark: SparkSession, base_dir: str, model: SegmentModel) -> DataFrame:
    """``base_persona, base_share``: the part of the customer base that the model gives each persona."""
    base = customer_base(spark, base_dir)
    counts = model.score(base.cleaned, ["shopper_id"]).groupBy("persona").count().collect()
    return spark.createDataFrame([(r["persona"], r["count"] / base.n) for r in counts], "base_persona string, base_share double")


def start_persona_mix(spark: SparkSession, base_dir: str, model_id: int = DEFAULT_MODEL_ID, out_dir: str | None = None,
                      available_now: bool = True, max_files_per_trigger: int | None = None) -> tuple[StreamingQuery, str]:
    """Start summing up who signs up: one row per day of submission and persona, current after each batch.

    A batch adds its own sums to those of the batch before it and writes the new table beside the old one; the
    last step makes it the current one. So a late sign-up still counts on its day, and nothing is read twice.
    """
    model = scoring_model(spark, base_dir, model_id)
    shares = _persona_shares(spark, base_dir, model)
    out_dir = out_dir or output_path_for(spark, f"persona-mix-{model_id}", base_dir)

    def add_batch(checked: DataFrame, batch_id: int) -> None:
        # the session's time zone must not move a sign-up to another day
        day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_timestamp("submitted_at") / 86400).cast("int"))
        scored = model.score(checked.where("accepted").withColumn("day", day), ["request_id", "day"])
        sums = scored.groupBy("day", "persona").agg(F.count("*").alias("signups"), F.sum("distance").alias("distance"))
        before = _current_batch(spark, out_dir, batch_id)
        if before is not None:
            earlier = spark.read.parquet(f"{out_dir}/sums/batch={before}").select(*sums.columns)
            sums = earlier.unionByName(sums).groupBy("day", "persona").agg(F.sum("signups").alias("signups"), F.sum("distance").alias("distance"))
        all_day = F.sum("signups").over(Window.partitionBy("day"))
        table = sums.withColumns({"share": F.col("signups") / all_day, "mean_distance": F.col("distance") / F.col("signups")})
        table = table.join(F.broadcast(shares), F.col("persona").eqNullSafe(F.col("base_persona")), "left")
        table = table.withColumn("base_share", F.coalesce("base_share", F.lit(0.0))).drop("base_persona")
        table.coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/sums/batch={batch_id}")
        add_row(spark.createDataFrame([(batch_id,)], "batch long"), f"{out_dir}/finished")

    return _start(spark, base_dir, out_dir, add_batch, available_now, max_files_per_trigger), out_dir


def _current_batch(spark: SparkSession, out_dir: str, before: int | None = None) -> int | None:
    """The last finished batch, or the last one before another."""
    if not path_exists(spark, f"{out_dir}/finished"):
        return None
    finished = spark.read.schema("batch long").parquet(f"{out_dir}/finished")
    return finished.where("true" if before is None else f"batch < {before}").agg(F.max("batch")).first()[0]


def read_persona_mix(spark: SparkSession, out_dir: str) -> DataFrame:
    """The table as of the last finished batch."""
    batch = _current_batch(spark, out_dir)
    if batch is None:
        return spark.createDataFrame([], "day date, persona string, signups long, share double, mean_distance double, base_share double")
    return spark.read.parquet(f"{out_dir}/sums/batch={batch}").select(*MIX_COLUMNS)


def daily_persona_mix_stream(spark: SparkSession, base_dir: str, model_id: int = DEFAULT_MODEL_ID, out_dir: str | None = None) -> DataFrame:
    """Run the stream until every available sign-up is counted; return personas per day beside their share in the base."""
    query, out = start_persona_mix(spark, base_dir, model_id, out_dir)
    _finish(query)
    return read_persona_mix(spark, out)
