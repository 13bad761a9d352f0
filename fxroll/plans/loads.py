"""Batch jobs that write the stored tables: daily loads, rate loads, merges and layouts.

Tables are Parquet folders. The loaded daily table is partitioned by pair and file month and
written with dynamic partition overwrite, so a rerun replaces exactly the partitions it produces
and a stopped run leaves the previous table intact until its commit. The stored daily table
(one row per pair and day) is partitioned by pair and sorted by date inside each partition, so a
lookup of one pair reads one folder and skips row groups by date.

Jobs that rewrite a table they also read first save the new rows to the shared checkpoint
folder, so the overwrite never reads the files it is replacing.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from fxroll.operators.quality import month_range
from fxroll.operators.quotes import LOAD_DAILY_SQL, daily_by_file_month, daily_quotes, dedupe_daily_keys, listed_lines
from fxroll.schemas import (
    DAILY_BY_FILE,
    DAILY_BY_FILE_COLUMNS,
    DAILY_TOTALS_BY_FILE,
    FX_DAILY,
    FX_DAILY_COLUMNS,
    RATES,
)
from fxroll.session import discard, materialize
from fxroll.sources.archives import (
    archive_summary,
    unzip_ticks,
)
from fxroll.sources.pairs import listed_pair_names, read_pair_list_csv, scan_pair_list
from fxroll.sources.rates import rates_from_rows, read_rate_csv
from fxroll.functions.ticks import archive_month, archive_pair
from fxroll.sources.ticks import expected_file_names, read_tick_files, scan_tick_range, scan_ticks


# The folder name that Spark gives to a partition without a value.
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"


# ---- the loaded daily table: partitioned by pair and file month -----------------------------


def _writers(df: DataFrame) -> int:
    """Tasks that write a partitioned table: one per core of the cluster.

    The rows are few (one per pair and day) but the folders are many, and each output file has a
    fixed cost, so the write is spread over every core instead of letting adaptive execution
    coalesce the small shuffle into a single writing task.
    """
    return df.sparkSession.sparkContext.defaultParallelism


def write_daily_partitions(daily: DataFrame, path: str) -> None:
    """Write daily rows partitioned by pair and file month, replacing only those partitions."""
    (
        daily.repartition(_writers(daily), "pair", "file_month")
        .sortWithinPartitions("pair", "file_month", F.col("date").asc_nulls_last())
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("pair", "file_month")
        .parquet(path)
    )


def read_daily_partitions(spark: SparkSession, path: str) -> DataFrame:
    """The loaded daily table; the declared schema keeps file_month a string."""
    return spark.read.schema(DAILY_BY_FILE).parquet(path).select(*DAILY_BY_FILE_COLUMNS)


def daily_load_rows(
    tick_lines: DataFrame,
    pair_list: DataFrame,
    first_month: str | None = None,
    last_month: str | None = None,
) -> DataFrame:
    """The rows of a daily load: listed pairs' files in the month range, by pair, month and day."""
    return _daily_load_totals(tick_lines, pair_list, first_month, last_month).select(*DAILY_BY_FILE_COLUMNS)


def _daily_load_totals(
    tick_lines: DataFrame, pair_list: DataFrame, first_month: str | None, last_month: str | None
) -> DataFrame:
    """The same rows with their sums and counts. A month range becomes a filter on file names, which the scan
    applies, so other files' lines are not read."""
    pairs = scan_pair_list(pair_list)
    if first_month is None and last_month is None:
        return daily_by_file_month(scan_ticks(listed_lines(tick_lines, pairs)))
    names = listed_pair_names(pairs)
    if first_month is not None and last_month is not None:
        return daily_by_file_month(scan_tick_range(tick_lines, names, month_range(first_month, last_month)))
    # Names of one pair sort by month.
    first, last = expected_file_names(names, [first_month or "000000"]), expected_file_names(names, [last_month or "999999"])
    in_range = [F.col("file_name").between(low, high) for low, high in zip(first, last)]
    return daily_by_file_month(scan_ticks(tick_lines.where(reduce(or_, in_range, F.lit(False)))))


def save_daily_load(rows: DataFrame, daily_path: str) -> DataFrame:
    """Replace the partitions that rows fill in the table at daily_path; return the rows written."""
    rows = materialize(rows, "daily-load")
    write_daily_partitions(rows, daily_path)
    return rows.select(*DAILY_BY_FILE_COLUMNS)


def empty_partitions(spark: SparkSession, table_path: str, schema: StructType, keys: list[str], filled: DataFrame, due: DataFrame) -> None:
    """Clear the partitions in due (one row of keys each) that filled has no rows for."""
    same = [F.col(f"old.{k}").eqNullSafe(F.col(f"new.{k}")) for k in keys]
    vacant = due.select(*keys).distinct().alias("old").join(filled.select(*keys).alias("new"), same, "left_anti")
    clear_partitions(spark, table_path, schema, vacant)


def clear_partitions(spark: SparkSession, table_path: str, schema: StructType, vacant: DataFrame) -> None:
    """Remove the rows of some partitions, given by their keys.

    Overwriting replaces only partitions with new rows; one that loses its last row is overwritten with an empty file.
    That takes a small write for each, but only partitions that held rows are touched. The rest of the table is not
    even listed, so many small updates do not take longer as it grows.
    """
    keys = vacant.columns
    path = spark._jvm.org.apache.hadoop.fs.Path
    files = path(table_path).getFileSystem(spark._jsc.hadoopConfiguration())
    folders = {
        tuple(row): f"{table_path.rstrip('/')}/" + "/".join(f"{k}={NO_VALUE if row[k] is None else row[k]}" for k in keys)
        for row in vacant.collect()
    }
    stored = [folder for folder in folders.values() if files.exists(path(folder))]
    if not stored:
        return
    held = spark.read.schema(schema).option("basePath", table_path).parquet(*stored).select(*keys).distinct()
    nothing = spark.createDataFrame([], schema).drop(*keys)
    for row in held.collect():
        nothing.write.mode("overwrite").parquet(folders[tuple(row)])


def load_daily(
    spark: SparkSession,
    tick_lines: DataFrame,
    pair_list: DataFrame,
    daily_path: str,
    first_month: str | None = None,
    last_month: str | None = None,
) -> DataFrame:
    """Load listed pairs' tick files into the daily table at daily_path; return the rows written.

    Loading the same months twice gives the same table: each run overwrites the pair and month
    partitions it computes and leaves every other partition as it was.
    """
    return save_daily_load(_daily_load_totals(tick_lines, pair_list, first_month, last_month), daily_path)


def load_daily_from_files(
    spark: SparkSession,
    landing_path: str,
    pair_list: DataFrame,
    daily_path: str,
    first_month: str | None = None,
    last_month: str | None = None,
) -> DataFrame:
    """Load landed raw tick CSV files into the daily table, opening only listed pairs' files.

    The listed pairs and a closed month range become a file-name glob, so other files are never
    listed or read and absent pair-months are simply skipped; any other read error fails the
    job. Returns the rows written.
    """
    names = listed_pair_names(scan_pair_list(pair_list))
    closed = first_month is not None and last_month is not None
    lines = read_tick_files(spark, landing_path, names, month_range(first_month, last_month) if closed else None)
    return save_daily_load(_daily_load_totals(lines, pair_list, first_month, last_month), daily_path)


# ---- the rate table --------------------------------------------------------------------------


def load_rates(spark: SparkSession, rate_rows: DataFrame, rates_path: str) -> DataFrame:
    """Replace the rate table at rates_path in full with the export's rows, and read it back."""
    rates_from_rows(rate_rows).write.mode("overwrite").parquet(rates_path)
    return spark.read.schema(RATES).parquet(rates_path)


def load_all(
    spark: SparkSession,
    tick_lines: DataFrame,
    pair_list: DataFrame,
    rate_rows: DataFrame,
    daily_path: str,
    rates_path: str,
) -> DataFrame:
    """Run the daily load and the rate load; report rows written as (target, rows).

    Either load failing raises, so the run returns nothing.
    """
    daily = load_daily(spark, tick_lines, pair_list, daily_path)
    rates = load_rates(spark, rate_rows, rates_path)
    return (
        daily.agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit("daily").alias("target"), "rows")
        .unionByName(
            rates.agg(F.count(F.lit(1)).alias("rows")).select(F.lit("rates").alias("target"), "rows")
        )
    )


def load_raw_files(
    spark: SparkSession, landing_path: str, pair_list_csv: str, rate_csv: str, daily_path: str, rates_path: str
) -> DataFrame:
    """Load landed tick CSV files and the rate CSV in one run, from raw files to both tables.

    Returns the rows written: target ('daily' or 'rates'), name (pair or location) and the columns of both tables.
    Tick files that are absent are skipped; any other failure to read or write ends the run.
    """
    daily = load_daily_from_files(spark, landing_path, read_pair_list_csv(spark, pair_list_csv), daily_path)
    rates = materialize(rates_from_rows(read_rate_csv(spark, rate_csv)), "rate-load")
    rates.write.mode("overwrite").parquet(rates_path)
    written = daily.select(F.lit("daily").alias("target"), F.col("pair").alias("name"), *DAILY_BY_FILE_COLUMNS[1:])
    return written.unionByName(
        rates.select(F.lit("rates").alias("target"), F.col("location").alias("name"), "date", "value"), allowMissingColumns=True
    )


# ---- the stored daily table: partitioned by pair, sorted by date ----------------------------


def _by_pair_layout(daily: DataFrame):
    """Range-partition by (pair, date) so a hot pair spreads over a few tasks, then sort by date."""
    date_last = F.col("date").asc_nulls_last()
    return daily.repartitionByRange(_writers(daily), F.col("pair"), date_last).sortWithinPartitions(
        F.col("pair"), date_last
    )


def read_stored_daily(spark: SparkSession, path: str) -> DataFrame:
    """The stored daily table (pair, date, statistics)."""
    return spark.read.schema(FX_DAILY).parquet(path).select(*FX_DAILY_COLUMNS)


def store_daily_by_pair(spark: SparkSession, daily: DataFrame, path: str) -> DataFrame:
    """Write daily rows as the stored table: one folder per pair, rows in date order, nulls last."""
    _by_pair_layout(daily.select(*FX_DAILY_COLUMNS)).write.mode("overwrite").partitionBy(
        "pair"
    ).parquet(path)
    return read_stored_daily(spark, path)


# ---- the maintained daily table: partitioned by pair and month ------------------------------

DAILY_BY_MONTH = StructType([*FX_DAILY.fields, StructField("month", StringType(), True)])


def _with_month(daily: DataFrame) -> DataFrame:
    """Daily rows with the yyyyMM month of their date, null for undated rows."""
    return daily.select(*FX_DAILY_COLUMNS, F.date_format("date", "yyyyMM").alias("month"))


def _write_months(rows: DataFrame, path: str, mode: str) -> None:
    """Write rows with their month; overwriting replaces only the months that rows fill."""
    rows.repartition(_writers(rows), "pair", "month").sortWithinPartitions("pair", "month", "date").write.mode(
        mode
    ).option("partitionOverwriteMode", "dynamic").partitionBy("pair", "month").parquet(path)


def read_daily_months(spark: SparkSession, path: str) -> DataFrame:
    """The maintained daily table (pair, date, statistics)."""
    return spark.read.schema(DAILY_BY_MONTH).parquet(path).select(*FX_DAILY_COLUMNS)


def append_daily(spark: SparkSession, new_rows: DataFrame, path: str) -> DataFrame:
    """Plain append to the maintained table, which is created if absent: nothing is rewritten or de-duplicated."""
    _write_months(_with_month(new_rows), path, "append")
    return read_daily_months(spark, path)


def merged_daily(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Every fresh row, and one stored row for each pair and date without a fresh one.

    fresh is read twice, so it should be a saved table.
    """
    fresh = fresh.select(*FX_DAILY_COLUMNS)
    kept = dedupe_daily_keys(stored)
    keys = fresh.select(F.col("pair").alias("_p"), F.col("date").alias("_d"))
    same = (kept["pair"] == keys["_p"]) & kept["date"].eqNullSafe(keys["_d"])
    return fresh.unionByName(kept.join(keys, same, "left_anti"))


def merge_daily_history(spark: SparkSession, fresh: DataFrame, path: str) -> DataFrame:
    """Upsert fresh daily rows (one per pair and date) into the maintained table.

    Result: every fresh row, plus one stored row (the smallest by the statistics) for each pair
    and date that has no fresh row; the null date counts as one value. Merging the same rows
    again gives the same table. Only months with fresh rows or repeated stored ones are rewritten.
    """
    # Saved, as it may be computed from all ticks.
    f = materialize(fresh.select(*FX_DAILY_COLUMNS), "fresh-daily")
    stored = _with_month(read_daily_months(spark, path))
    repeated = stored.groupBy("pair", "month", "date").count().where("count > 1")
    due = materialize(repeated.select("pair", "month").union(_with_month(f).select("pair", "month")).distinct(), "months")
    same = (stored["pair"] == due["pair"]) & stored["month"].eqNullSafe(due["month"])
    merged = materialize(_with_month(merged_daily(stored.join(due, same, "left_semi"), f)), "merge")
    _write_months(merged, path, "overwrite")
    discard(f, due, merged)
    return read_daily_months(spark, path)


def reload_daily_month(
    spark: SparkSession,
    tick_lines: DataFrame,
    path: str,
    pair: str = "EURUSD",
    month: str = "201801",
) -> DataFrame:
    """Reload one pair-month of the maintained table from its tick file.

    The pair's stored rows dated in the month, or on a day the file has ticks for, are replaced
    by the file's daily rows (undated ticks are left out); every other row stays as it was,
    repeats included. Only the pair's months with such a day are rewritten. An absent file removes the
    month's rows and adds none.
    """
    name = f"DAT_ASCII_{pair}_T_{month}.csv"
    fresh = daily_quotes(scan_ticks(tick_lines.where(F.col("file_name") == name))).where(
        F.col("date").isNotNull()
    )
    fresh = materialize(_with_month(fresh), "reload")
    asked = spark.range(1).select(F.lit(pair).alias("pair"), F.lit(month).alias("month"))
    due = fresh.select("pair", "month").union(asked).distinct()
    stored = _with_month(read_daily_months(spark, path)).where((F.col("pair") == pair) & (F.col("month") != month))
    kept = stored.join(due, ["pair", "month"], "left_semi").join(fresh.select("date"), "date", "left_anti")
    rows = materialize(fresh.unionByName(kept), "reload")
    _write_months(rows, path, "overwrite")
    empty_partitions(spark, path, DAILY_BY_MONTH, ["pair", "month"], rows, due)
    discard(fresh, rows)
    return read_daily_months(spark, path)


def save_research_table(rows: DataFrame, path: str) -> DataFrame:
    """Replace the table at path, one folder per pair, and read it back."""
    rows.repartition(_writers(rows), "pair").write.mode("overwrite").partitionBy("pair").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)


# ---- landing checks written beside the tables ---------------------------------------------


def write_output(df: DataFrame, path: str) -> DataFrame:
    """Replace the Parquet output at path with df's rows and read them back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


# ---- daily rows from delivered archives -----------------------------------------------------


def chosen_archives(summary: DataFrame, pairs: DataFrame | None = None) -> DataFrame:
    """Per pair and month, the readable, well-named archive stored last (ties: greatest path): (pair, file_month,
    path, modified). Only listed pairs, if a list of pairs is given."""
    counted = summary.where(F.col("readable")).select(
        archive_pair("path").alias("pair"), archive_month("path").alias("file_month"), F.struct("modified", "path").alias("own")
    ).where(F.col("pair").isNotNull())
    if pairs is not None:
        counted = counted.join(pairs.select("pair"), "pair", "left_semi")
    return counted.groupBy("pair", "file_month").agg(F.max("own").alias("last")).select(
        "pair", "file_month", "last.path", "last.modified"
    )


def latest_archive_rows(archives: DataFrame, summary: DataFrame, chosen: DataFrame, pairs: list[str]) -> DataFrame:
    """Daily rows of the chosen archives.

    Every archive of the pairs is rolled up on its own, and the chosen ones are picked among the small
    daily rows, so that no join moves the archives' bytes.
    """
    listed = archives.where(archive_pair("path").isin(pairs))
    by_archive = daily_by_file_month(unzip_ticks(listed, summary), "path")
    return by_archive.join(chosen.select("path"), "path", "left_semi").drop("path")


def write_quarantine(summary: DataFrame, quarantine_path: str) -> None:
    """Record the paths of unreadable archives."""
    summary.where(~F.col("readable")).select("path").write.mode("overwrite").parquet(
        quarantine_path
    )


def replace_archive_months(spark: SparkSession, rows: DataFrame, chosen: DataFrame, daily_path: str) -> None:
    """Put the saved daily rows of the chosen archives into the daily table.

    The month of an archive without lines loses the rows that it had.
    """
    write_daily_partitions(rows, daily_path)
    empty_partitions(spark, daily_path, DAILY_TOTALS_BY_FILE, ["pair", "file_month"], rows, chosen.select("pair", "file_month"))


def load_daily_archives(
    spark: SparkSession,
    archives: DataFrame,
    pair_list: DataFrame,
    daily_path: str,
    quarantine_path: str,
) -> DataFrame:
    """Expand delivered archives of listed pairs into the daily table; quarantine bad archives.

    Returns the rows of this run. Months of the table that no archive covers stay as they are.
    """
    summary = materialize(archive_summary(archives), "archive_summary")
    write_quarantine(summary, quarantine_path)
    pairs = scan_pair_list(pair_list)
    chosen = materialize(chosen_archives(summary, pairs), "chosen-archives")
    rows = materialize(latest_archive_rows(archives, summary, chosen, listed_pair_names(pairs)), "archive-load")
    replace_archive_months(spark, rows, chosen, daily_path)
    discard(summary, chosen)
    return rows.select(*DAILY_BY_FILE_COLUMNS)


def unzip_ticks_with_quarantine(
    spark: SparkSession, archives: DataFrame, quarantine_path: str
) -> DataFrame:
    """Tick rows of every readable archive; unreadable archives' paths go to quarantine."""
    summary = materialize(archive_summary(archives), "archive_summary")
    write_quarantine(summary, quarantine_path)
    return unzip_ticks(archives, summary)


# DuckDB: the rows each load of load_all writes.
LOAD_ALL_SQL = f"""
SELECT 'daily' AS target, count(*) AS rows FROM ({LOAD_DAILY_SQL})
UNION ALL
SELECT 'rates' AS target, count(*) AS rows FROM rate_rows
"""

# DuckDB: the by-pair copy of the stored daily table keeps every row exactly as it was.
STORE_DAILY_BY_PAIR_SQL = """
SELECT pair, date, min_bid, max_bid, avg_bid, min_ask, max_ask, avg_ask FROM fx_daily
"""
