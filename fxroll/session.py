"""Session-level helpers: where to checkpoint and where jobs write."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Library setting: the root folder under which jobs write when no output path is given.
OUTPUT_DIR_CONF = "spark.fxroll.outputDir"

# Spark's setting that removes a query's shuffle files when the query ends.
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Spark's setting that bounds the bytes of a batch of rows on its way to a Python process.
BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the cluster in spark.checkpoint.dir.

    Raises when the session names none: a machine-local fallback would not survive the loss of an
    executor on a cluster.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def output_root(spark: SparkSession) -> str:
    """Root for job outputs: spark.fxroll.outputDir, else a folder beside the checkpoints."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir(spark)
    return configured.rstrip("/") + "/fxroll-output"


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the output root for one run of a job."""
    return f"{output_root(spark)}/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write df as a Parquet table in the shared checkpoint folder and read it back.

    This cuts the lineage: later stages read the saved rows instead of recomputing the plan, so
    every consumer sees the same rows even after an executor is lost, and a job that overwrites
    its own input never reads the files it is replacing. Parquet keeps the copy columnar and
    compressed, so re-reading it (often only a column or two) is cheap. The shuffle files behind the
    copy are removed as soon as it is written: a job of many steps would otherwise fill the disks.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/fxroll/{name}-{uuid.uuid4().hex}"
    before = spark.conf.get(SHUFFLE_CLEANUP_CONF, "false")
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, before)
    saved = spark.read.parquet(path)
    saved.saved_at = path
    return saved


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Rows of queries that run meanwhile go to Python processes 1 MB at a time.

    By default a batch of long texts takes tens of megabytes, several times over: in every task and in its Python process.
    """
    before = spark.conf.get(BATCH_BYTES_CONF)
    spark.conf.set(BATCH_BYTES_CONF, "1m")
    try:
        yield
    finally:
        spark.conf.set(BATCH_BYTES_CONF, before)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a finished write left its success marker in the folder."""
    marker = spark._jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")
    return marker.getFileSystem(spark._jsc.hadoopConfiguration()).exists(marker)


def discard(*saved: DataFrame) -> None:
    """Remove copies that materialize made, given as it returned them, once nothing reads them any more."""
    for df in saved:
        spark = df.sparkSession
        path = spark._jvm.org.apache.hadoop.fs.Path(df.saved_at)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
