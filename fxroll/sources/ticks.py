"""Scan landed tick files: CSV lines with a fixed positional schema, pair and month in the name.

Landed lines arrive either as a table of (file_name, line) rows or as raw text files. Both feed
the same parser, built from Spark built-ins only: the line is split once at commas, prices are
accepted only when they are plain decimals, and the day is the leading yyyyMMdd of the time.
Bad fields become null; no line is ever dropped for a bad field.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxroll.functions.ticks import (
    field,
    line_fields,
    parse_price,
    short_line,
    tick_date,
    tick_file_valid,
    tick_timestamp,
    valid_file_month,
    valid_file_pair,
)

# Lines that one task may read and parse, however few other tasks have any.
LINES_PER_TASK = 2_000_000

TICK_COLUMNS = ["file_name", "pair", "file_month", "timestamp", "bid", "ask", "date"]


def parse_tick_lines(lines: DataFrame, *extra: str) -> DataFrame:
    """Parse every line, whatever its file name, keeping the name checks as columns.

    Output: file_name, line, valid, pair, file_month, timestamp, bid, ask, date, short, plus the
    extra input columns asked for.
    """
    split = lines.select(
        "file_name",
        "line",
        *extra,
        tick_file_valid("file_name").alias("valid"),
        line_fields("line").alias("_fields"),
    )
    return split.select(
        "file_name",
        "line",
        *extra,
        "valid",
        F.when(F.col("valid"), valid_file_pair("file_name")).alias("pair"),
        F.when(F.col("valid"), valid_file_month("file_name")).alias("file_month"),
        tick_timestamp(field("_fields", 0)).alias("timestamp"),
        parse_price(field("_fields", 1)).alias("bid"),
        parse_price(field("_fields", 2)).alias("ask"),
        tick_date("line").alias("date"),
        short_line("_fields").alias("short"),
    )


def spread_lines(lines: DataFrame, per_task: int = LINES_PER_TASK) -> DataFrame:
    """The same lines, dealt over the cluster if one task would read much more than its share of them.

    A Parquet row group is read by one task, so a table written as a single one would be parsed by that task alone.
    Counting the lines of each task reads no column.
    """
    read = lines.groupBy(F.spark_partition_id()).count().agg(F.max("count").alias("most"), F.sum("count").alias("all")).first()
    share = (read["all"] or 0) / lines.sparkSession.sparkContext.defaultParallelism
    return lines.repartition("line") if (read["most"] or 0) > max(per_task, 2 * share) else lines


def scan_ticks(lines: DataFrame) -> DataFrame:
    """One tick row per line of a validly named tick file.

    The name filter runs on the file_name column before any line is parsed, so lines of odd file
    names (copies, lower case, unfinished uploads) cost only the name check.
    """
    named = lines.where(tick_file_valid("file_name"))
    split = named.select("file_name", "line", line_fields("line").alias("_fields"))
    return split.select(
        "file_name",
        valid_file_pair("file_name").alias("pair"),
        valid_file_month("file_name").alias("file_month"),
        tick_timestamp(field("_fields", 0)).alias("timestamp"),
        parse_price(field("_fields", 1)).alias("bid"),
        parse_price(field("_fields", 2)).alias("ask"),
        tick_date("line").alias("date"),
    )


def expected_file_names(pairs: Iterable[str], months: Iterable[str]) -> list[str]:
    """DAT_ASCII_<P>_T_<M>.csv for every chosen pair and month."""
    return [f"DAT_ASCII_{p}_T_{m}.csv" for p in pairs for m in months]


def scan_tick_range(lines: DataFrame, pairs: Iterable[str], months: Iterable[str]) -> DataFrame:
    """Tick rows of the chosen pairs and months only.

    The chosen names become an IN filter on file_name, which Parquet applies at the scan (row
    groups whose dictionary or min/max rule the names out are skipped). Combinations without a
    file simply match nothing.
    """
    names = expected_file_names(pairs, months)
    if not names:
        return scan_ticks(lines.limit(0))
    return scan_ticks(lines.where(F.col("file_name").isin(names)))


def read_tick_files(
    spark: SparkSession,
    path: str,
    pairs: Iterable[str] | None = None,
    months: Iterable[str] | None = None,
) -> DataFrame:
    """Landed tick lines straight from raw CSV files under path, as (file_name, line).

    With pairs or months, a glob filter keeps every other file out of the listing, so absent
    combinations are skipped and files outside the choice are never opened. Any other read error
    fails the job. CRLF and LF line ends are both handled by the text source.
    """
    reader = spark.read.format("text").option("recursiveFileLookup", "true")
    if pairs is not None or months is not None:
        chosen = [None if c is None else sorted(set(c)) for c in (pairs, months)]
        if [] in chosen:
            return spark.createDataFrame([], "file_name string, line string")
        p, m = ("*" if c is None else f"{{{','.join(c)}}}" for c in chosen)
        reader = reader.option("pathGlobFilter", f"DAT_ASCII_{p}_T_{m}.csv")
    raw = reader.load(path)
    return raw.select(
        F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("line")
    )


# DuckDB form of scan_ticks over a table named tick_lines, used as an independent check.
SCAN_TICKS_SQL = r"""
SELECT file_name,
       substr(file_name, 11, 6) AS pair,
       substr(file_name, 20, 6) AS file_month,
       nullif(f[1], '') AS timestamp,
       CASE WHEN regexp_full_match(trim(f[2], ' '), '-?[0-9]+(\.[0-9]+)?')
            THEN CAST(trim(f[2], ' ') AS FLOAT) END AS bid,
       CASE WHEN regexp_full_match(trim(f[3], ' '), '-?[0-9]+(\.[0-9]+)?')
            THEN CAST(trim(f[3], ' ') AS FLOAT) END AS ask,
       CASE WHEN regexp_full_match(substr(f[1], 1, 8), '[0-9]{8}')
            THEN CAST(try_strptime(substr(f[1], 1, 8), '%Y%m%d') AS DATE) END AS date
FROM (SELECT file_name, string_split(line, ',') AS f FROM tick_lines)
WHERE regexp_full_match(file_name, 'DAT_ASCII_[A-Z]{6}_T_[0-9]{4}(0[1-9]|1[0-2])\.csv')
"""

# DuckDB: the default tick range (EURUSD and USDJPY, 201901 and 201902).
SCAN_TICK_RANGE_SQL = f"""
SELECT * FROM ({SCAN_TICKS_SQL}) WHERE file_name IN (
  'DAT_ASCII_EURUSD_T_201901.csv', 'DAT_ASCII_EURUSD_T_201902.csv',
  'DAT_ASCII_USDJPY_T_201901.csv', 'DAT_ASCII_USDJPY_T_201902.csv')
"""
