"""Session helpers: shared folders for checkpoints and job outputs."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "cohortlens.output.dir"


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The cluster's shared checkpoint folder, as the session names it."""
    d = spark.sparkContext.getCheckpointDir()
    if d:
        return d
    d = spark.conf.get("spark.checkpoint.dir", None)
    if d:
        spark.sparkContext.setCheckpointDir(d)
        return spark.sparkContext.getCheckpointDir()
    return None


def require_checkpoint_dir(spark: SparkSession) -> str:
    d = checkpoint_dir(spark)
    if not d:
        raise RuntimeError(
            "no checkpoint folder: set spark.checkpoint.dir to a folder shared by the cluster"
        )
    return d


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write their tables when no path is given.

    ``cohortlens.output.dir`` wins; otherwise a ``cohortlens-output`` folder beside
    the shared checkpoint folder is used.
    """
    d = spark.conf.get(OUTPUT_DIR_CONF, None)
    if d:
        return d.rstrip("/")
    return require_checkpoint_dir(spark).rstrip("/") + "-cohortlens-output"


def output_path(spark: SparkSession, name: str) -> str:
    return f"{output_root(spark)}/{name}"


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder name for one run of a job."""
    return f"{output_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def table_version(spark: SparkSession, path: str) -> tuple[int, int]:
    """Modification time and size of a table's folder or file; both change when rows are added."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(jpath).getModificationTime(), fs.getContentSummary(jpath).getLength()


def output_path_for(spark: SparkSession, name: str, base_dir: str) -> str:
    """Output folder of a job for one input folder (stable across runs)."""
    import hashlib

    tag = hashlib.sha1(base_dir.rstrip("/").encode()).hexdigest()[:10]
    return f"{output_root(spark)}/{name}-{tag}"
