"""Expand tick archives as they are stored and append their tick rows to a tick store.

Archives are read as a stream (oldest first). Each micro-batch is expanded on the executors and
its rows written under the store as the batch's own folder, replaced as a whole if the batch is
replayed after a failure; with the checkpointed source this takes each archive exactly once.
Unreadable archives are recorded in a quarantine folder the same way.

The daily table can also be kept current straight from the ZIP files that land in a folder. Of the archives of a pair
and month the one stored last counts, whatever batch it falls into: each batch notes the last archive of every month
so far, and a later batch replaces a month only by a later archive. Beside that short list, a batch reads its own archives
only, not the table or the notes of all batches before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxroll.operators.quotes import daily_by_file_month
from fxroll.plans.loads import clear_partitions, read_daily_partitions, write_daily_partitions
from fxroll.schemas import ARCHIVE_TICKS, DAILY_TOTALS_BY_FILE, TICK_ARCHIVES
from fxroll.sources.pairs import listed_pair_names, scan_pair_list
from fxroll.streaming.refresh import limited
from fxroll.sources.archives import (
    archive_summary,
    checked_archive_lines,
    parse_archive_lines,
    unzip_ticks,
)


def read_archive_stream(spark: SparkSession, landing_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stored archives (path, modified, content) as a stream, oldest files first."""
    return limited(spark.readStream.schema(TICK_ARCHIVES), max_files_per_trigger).parquet(landing_path)


def expand_batch(store_path: str, quarantine_path: str):
    """foreachBatch function: expand one batch of archives into the store and the quarantine."""

    def expand(archives: DataFrame, batch_id: int) -> None:
        spark = archives.sparkSession
        staged = f"{store_path}/_summaries/batch={batch_id}"
        archive_summary(archives).write.mode("overwrite").parquet(staged)
        summary = spark.read.parquet(staged)
        summary.where(~F.col("readable")).select("path").write.mode("overwrite").parquet(
            f"{quarantine_path}/batch={batch_id}"
        )
        unzip_ticks(archives, summary).write.mode("overwrite").parquet(f"{store_path}/batch={batch_id}")

    return expand


def read_tick_store(spark: SparkSession, store_path: str) -> DataFrame:
    """All tick rows appended to the store."""
    return spark.read.schema(ARCHIVE_TICKS).parquet(store_path).select(*ARCHIVE_TICKS.fieldNames())


def stream_archive_ticks(
    spark: SparkSession,
    archive_stream: DataFrame,
    store_path: str,
    quarantine_path: str,
    checkpoint_path: str,
) -> DataFrame:
    """Expand every archive available now, resuming from checkpoint_path; return the store."""
    spark.createDataFrame([], ARCHIVE_TICKS).write.mode("append").parquet(store_path)
    query = (
        archive_stream.writeStream.option("checkpointLocation", checkpoint_path)
        .foreachBatch(expand_batch(store_path, quarantine_path))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_tick_store(spark, store_path)


ZIP_FILES = "path string, modificationTime timestamp, length long, content binary"
TAKEN = "pair string, file_month string, modified timestamp, path string, batch long, lines long"


def read_zip_stream(spark: SparkSession, landing_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """ZIP files landing anywhere under a folder as a stream of (path, modified, content), oldest first.

    Files count however much older than the newest they are.
    """
    reader = limited(spark.readStream.format("binaryFile").schema(ZIP_FILES), max_files_per_trigger)
    files = reader.option("pathGlobFilter", "*.zip").option("recursiveFileLookup", "true").option("maxFileAge", "36500d")
    return files.load(landing_path).select("path", F.col("modificationTime").alias("modified"), "content")


def load_batch(pairs: list[str], daily_path: str, quarantine_path: str, staging_root: str):
    """foreachBatch function: put a batch of archives into the daily table.

    All that a batch decides is saved under its id and depends on the batch before only, so a replay after a failure
    writes the same months again.
    """

    def load(archives: DataFrame, batch_id: int) -> None:
        spark = archives.sparkSession

        def staged(df: DataFrame, name: str) -> DataFrame:
            df.write.mode("overwrite").parquet(f"{staging_root}/{name}/batch={batch_id}")
            return spark.read.schema(df.schema).parquet(f"{staging_root}/{name}/batch={batch_id}")

        # Each archive is inflated once, for its daily rows and its check together.
        ticks = parse_archive_lines(checked_archive_lines(archives, pairs), "modified", "readable", "lines")
        days = staged(daily_by_file_month(ticks, "path", "modified", "readable", "lines"), "days")
        unreadable = days.where(~F.col("readable")).select("path")
        unreadable.write.mode("overwrite").parquet(f"{quarantine_path}/batch={batch_id}")
        last = days.where(F.col("readable") & F.col("pair").isin(pairs)).withColumn("batch", F.lit(batch_id).cast("long"))
        last = last.select("pair", "file_month", "modified", "path", "batch", "lines")
        if batch_id:
            last = last.unionByName(spark.read.schema(TAKEN).parquet(f"{staging_root}/last/batch={batch_id - 1}"))
        last = last.groupBy("pair", "file_month").agg(F.max(F.struct("modified", "path", "batch", "lines")).alias("last"))
        chosen = staged(last.select("pair", "file_month", "last.*"), "last").where(F.col("batch") == batch_id)
        rows = days.where(F.col("readable").isNull()).join(chosen.select("path"), "path", "left_semi")
        write_daily_partitions(rows.select(*DAILY_TOTALS_BY_FILE.fieldNames()), daily_path)
        # The month of an archive without lines loses the rows that it had.
        clear_partitions(spark, daily_path, DAILY_TOTALS_BY_FILE, chosen.where("lines = 0").select("pair", "file_month"))

    return load


def refresh_daily_archives(
    spark: SparkSession, zip_stream: DataFrame, pair_list: DataFrame, daily_path: str, quarantine_path: str,
    checkpoint_path: str,
) -> DataFrame:
    """Load every ZIP file available now into the daily table, resuming from checkpoint_path; return the table."""
    # Appending no rows creates the folders and leaves existing ones as they are.
    spark.createDataFrame([], DAILY_TOTALS_BY_FILE).write.mode("append").partitionBy("pair", "file_month").parquet(daily_path)
    names = listed_pair_names(scan_pair_list(pair_list))
    query = (
        zip_stream.writeStream.option("checkpointLocation", f"{checkpoint_path}/source")
        .foreachBatch(load_batch(names, daily_path, quarantine_path, f"{checkpoint_path}/staging"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_daily_partitions(spark, daily_path)
