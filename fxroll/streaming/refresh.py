"""Keep the loaded daily table current as tick file deliveries land.

Deliveries (lines sharing a file name and landing time) arrive as files in a landing folder and are
read with Structured Streaming. Each micro-batch is rolled up per pair, file month and day, and added
to the table's rows. The table keeps the sums and counts behind its means, so a delivery that lands
months late revises its day exactly, also in a table that a batch load wrote. Only the pair and month
partitions that a batch touches are rewritten.

A delivery that a batch load has counted must not be streamed as well: start the stream on a landing
folder of later deliveries.

Exactly-once: the source is checkpointed. A batch's new partitions are complete in the checkpoint
folder, under the batch's id, before the table changes. A batch that is replayed after a failure finds
them there and writes the same rows again instead of adding its ticks twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from fxroll.operators.quotes import daily_by_file_month, listed_lines
from fxroll.plans.loads import read_daily_partitions, write_daily_partitions
from fxroll.schemas import DAILY_TOTALS_BY_FILE, TICK_LINES
from fxroll.session import is_complete
from fxroll.sources.pairs import scan_pair_list
from fxroll.sources.ticks import scan_ticks

KEYS = ["pair", "file_month", "date"]


def limited(reader: DataStreamReader, max_files_per_trigger: int | None) -> DataStreamReader:
    """A file stream with at most so many files a micro-batch, or all that wait."""
    return reader if max_files_per_trigger is None else reader.option("maxFilesPerTrigger", max_files_per_trigger)


def read_line_stream(spark: SparkSession, landing_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed tick lines as a stream, with the declared schema, oldest files first."""
    return limited(spark.readStream.schema(TICK_LINES), max_files_per_trigger).parquet(landing_path)


def read_landed_file_stream(
    spark: SparkSession, landing_path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Raw tick CSV files landing in a folder, as a stream of (file_name, line, landed_at).

    Each file is one delivery; its name and modification time come from the file metadata, and
    CRLF or LF line ends are both handled by the text source.
    """
    raw = limited(spark.readStream.format("text"), max_files_per_trigger).load(landing_path)
    return raw.select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("value").alias("line"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
    )


def _mean(side: str) -> Column:
    count = F.sum(f"{side}_count")
    return F.when(count > 0, F.sum(f"{side}_sum") / count).alias(f"avg_{side}")


def add_days(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Stored and fresh daily rows, with those of the same pair, file month and day made one."""
    sides = [
        column
        for side in ("bid", "ask")
        for column in (
            F.min(f"min_{side}").alias(f"min_{side}"), F.max(f"max_{side}").alias(f"max_{side}"), _mean(side),
            F.sum(f"{side}_sum").alias(f"{side}_sum"), F.sum(f"{side}_count").alias(f"{side}_count"),
        )
    ]
    both = stored.unionByName(fresh).groupBy(*KEYS).agg(*sides)
    return both.select(*DAILY_TOTALS_BY_FILE.fieldNames())


def _with_known_counts(stored: DataFrame) -> DataFrame:
    """Fail on rows without counts, as older loads wrote them: nothing can be added to their means."""
    def known(name: str) -> Column:
        stop = F.raise_error(F.lit("the daily table lacks counts: load it again before streaming into it"))
        return F.coalesce(name, stop.cast("long"))

    return stored.withColumns({name: known(name) for name in ("bid_count", "ask_count")})


def merge_batch(pairs: DataFrame, daily_path: str, staging_root: str):
    """foreachBatch function adding one batch of lines to the daily table."""

    def merge(lines: DataFrame, batch_id: int) -> None:
        spark = lines.sparkSession
        batch = f"{staging_root}/batch={batch_id}"
        if not is_complete(spark, batch + "/merged"):
            daily_by_file_month(scan_ticks(listed_lines(lines, pairs))).write.mode("overwrite").parquet(batch + "/fresh")
            fresh = spark.read.schema(DAILY_TOTALS_BY_FILE).parquet(batch + "/fresh")
            touched = fresh.select("pair", "file_month").distinct()
            stored = spark.read.schema(DAILY_TOTALS_BY_FILE).parquet(daily_path)
            stored = _with_known_counts(stored.join(touched, ["pair", "file_month"], "left_semi"))
            add_days(stored, fresh).write.mode("overwrite").parquet(batch + "/merged")
        write_daily_partitions(spark.read.schema(DAILY_TOTALS_BY_FILE).parquet(batch + "/merged"), daily_path)

    return merge


def refresh_daily_stream(
    spark: SparkSession, line_stream: DataFrame, pair_list: DataFrame, daily_path: str, checkpoint_path: str
) -> DataFrame:
    """Process every delivery available now, resuming from checkpoint_path, and read the table.

    Restarting with the same checkpoint_path continues after the last committed delivery, so no
    delivery is lost or counted twice.
    """
    # Create the table folder if it is missing; an append of no rows leaves an existing one as is.
    spark.createDataFrame([], DAILY_TOTALS_BY_FILE).write.mode("append").partitionBy("pair", "file_month").parquet(daily_path)
    query = (
        line_stream.writeStream.option("checkpointLocation", f"{checkpoint_path}/source")
        .foreachBatch(merge_batch(scan_pair_list(pair_list), daily_path, f"{checkpoint_path}/staging"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_daily_partitions(spark, daily_path)
