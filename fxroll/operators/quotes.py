"""Roll tick rows up to daily bid/ask statistics, and keep stored daily rows unique.

The roll-up is a single hash aggregation: each task pre-aggregates its ticks per key before the
shuffle, so a hot pair (or one day holding a large share of all ticks) sends one partial row per
task, not its ticks, across the network.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxroll.schemas import DAILY_STAT_COLUMNS, FX_DAILY_COLUMNS
from fxroll.functions.ticks import tick_file_valid, valid_file_pair
from fxroll.sources.pairs import SCAN_PAIR_LIST_SQL
from fxroll.sources.ticks import SCAN_TICKS_SQL


def daily_stats() -> list[Column]:
    """Minimum, maximum and mean of the non-null bids and asks; nulls when a side has none."""
    return [
        F.min("bid").alias("min_bid"),
        F.max("bid").alias("max_bid"),
        F.avg("bid").alias("avg_bid"),
        F.min("ask").alias("min_ask"),
        F.max("ask").alias("max_ask"),
        F.avg("ask").alias("avg_ask"),
    ]


def daily_totals() -> list[Column]:
    """Sums and counts behind the means, kept so that later ticks can be added to a stored day."""
    return [
        F.sum("bid").alias("bid_sum"),
        F.count("bid").alias("bid_count"),
        F.sum("ask").alias("ask_sum"),
        F.count("ask").alias("ask_count"),
    ]


def listed_lines(lines: DataFrame, pairs: DataFrame) -> DataFrame:
    """Landed lines of validly named files of listed pairs, chosen before any line is parsed."""
    named = lines.where(tick_file_valid("file_name"))
    keyed = named.withColumn("_pair", valid_file_pair("file_name"))
    listed = pairs.select(F.col("pair").alias("_pair"))
    return keyed.join(listed, "_pair", "left_semi").drop("_pair")


def daily_quotes(ticks: DataFrame) -> DataFrame:
    """One row per pair and date (the null date is one group per pair) with the day's statistics.

    Repeated ticks count each time, and ticks of one date from different files fall in the same
    group.
    """
    return ticks.groupBy("pair", "date").agg(*daily_stats()).select(*FX_DAILY_COLUMNS)


def daily_by_file_month(ticks: DataFrame, *keys: str) -> DataFrame:
    """One row per pair, file month and date (and further keys), computed from that file's lines only.

    The statistics are followed by the sums and counts behind the means.
    """
    return ticks.groupBy(*keys, "pair", "file_month", "date").agg(*daily_stats(), *daily_totals())


def _nulls_last_key(columns: list[str]) -> Column:
    """A struct that orders rows by the columns ascending with nulls last, field by field."""
    parts = []
    for c in columns:
        parts.append(F.col(c).isNull().alias(f"_{c}_null"))
        parts.append(F.col(c).alias(f"_{c}"))
    return F.struct(*parts)


def dedupe_daily_keys(daily: DataFrame) -> DataFrame:
    """One row per pair and date: the smallest by the statistics in column order, nulls last.

    min() over a (sort key, row) struct is a partial aggregate like any other, so keys repeated
    many times are reduced on the map side instead of being gathered into one task.
    """
    ranked = daily.select(
        "pair",
        "date",
        F.struct(
            _nulls_last_key(DAILY_STAT_COLUMNS).alias("k"),
            F.struct(*DAILY_STAT_COLUMNS).alias("row"),
        ).alias("_best"),
    )
    best = ranked.groupBy("pair", "date").agg(F.min("_best").alias("_best"))
    return best.select("pair", "date", *[F.col(f"_best.row.{c}").alias(c) for c in DAILY_STAT_COLUMNS])


_STATS_SQL = """min(bid) AS min_bid, max(bid) AS max_bid, avg(bid) AS avg_bid,
       min(ask) AS min_ask, max(ask) AS max_ask, avg(ask) AS avg_ask"""

# DuckDB: daily statistics of every validly named tick file.
DAILY_QUOTES_SQL = f"""
SELECT pair, date, {_STATS_SQL}
FROM ({SCAN_TICKS_SQL}) GROUP BY pair, date
"""

# DuckDB: daily statistics of listed pairs only.
LISTED_DAILY_QUOTES_SQL = f"""
SELECT pair, date, {_STATS_SQL}
FROM ({SCAN_TICKS_SQL}) WHERE pair IN ({SCAN_PAIR_LIST_SQL}) GROUP BY pair, date
"""

# DuckDB: the daily load, by pair, file month and date, every month.
LOAD_DAILY_SQL = f"""
SELECT pair, file_month, date, {_STATS_SQL}
FROM ({SCAN_TICKS_SQL}) WHERE pair IN ({SCAN_PAIR_LIST_SQL}) GROUP BY pair, file_month, date
"""

# DuckDB: one stored daily row per pair and date, the smallest by the statistics, nulls last.
DEDUPE_DAILY_KEYS_SQL = """
SELECT pair, date, min_bid, max_bid, avg_bid, min_ask, max_ask, avg_ask FROM (
  SELECT *, row_number() OVER (PARTITION BY pair, date ORDER BY
    min_bid ASC NULLS LAST, max_bid ASC NULLS LAST, avg_bid ASC NULLS LAST,
    min_ask ASC NULLS LAST, max_ask ASC NULLS LAST, avg_ask ASC NULLS LAST) AS rn
  FROM fx_daily) WHERE rn = 1
"""
