"""Total orderings with positions, numbered without gathering the data in one task.

A row_number() over an unpartitioned window moves every row to a single task. Instead the data
is range-partitioned and sorted (Spark samples the sort keys to balance the ranges, so even a hot
key is split). In the same stage each row records its range partition and its index inside it,
and the rows are saved to the shared checkpoint folder. A row's position is then its partition's
offset (a running total over one count per partition) plus its index, whatever order the saved
files are read back in.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxroll.session import materialize
from fxroll.sources.ticks import SCAN_TICKS_SQL

_INDEX_BITS = 33  # monotonically_increasing_id keeps the row index in its lower 33 bits


def asc_nulls_last(columns: Sequence[str]) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in columns]


def with_global_position(df: DataFrame, order: Sequence[Column], name: str = "pos") -> DataFrame:
    """df plus a bigint position numbered from 1 in the given order; ties take any order."""
    row_id = F.monotonically_increasing_id()
    tagged = df.orderBy(*order).select(
        "*",
        F.spark_partition_id().alias("_part"),
        (row_id - F.shiftleft(F.spark_partition_id().cast("bigint"), _INDEX_BITS)).alias("_index"),
    )
    saved = materialize(tagged, "ordered")
    counts = saved.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: the running total is cheap and bounded by the partition count.
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset"),
    )
    positioned = saved.join(F.broadcast(offsets), "_part")
    return positioned.select(
        (F.col("_offset") + F.col("_index") + F.lit(1)).cast("bigint").alias(name),
        *[c for c in df.columns],
    )


def with_group_position(
    df: DataFrame, groups: Sequence[str], order: Sequence[Column], name: str = "pos"
) -> DataFrame:
    """Positions numbered from 1 within each group.

    One task sorts each group, so this is for groups that stay small whatever the volume of ticks,
    such as the daily rows of a pair.
    """
    position = F.row_number().over(Window.partitionBy(*groups).orderBy(*order)).cast("bigint")
    return df.select(*groups, position.alias(name), *[c for c in df.columns if c not in groups])


# ---- DuckDB checks -------------------------------------------------------------------------

_STAT_ORDER_SQL = """min_bid ASC NULLS LAST, max_bid ASC NULLS LAST, avg_bid ASC NULLS LAST,
  min_ask ASC NULLS LAST, max_ask ASC NULLS LAST, avg_ask ASC NULLS LAST"""

# DuckDB: the stored daily table with global positions by pair, date and statistics.
SORT_DAILY_SQL = f"""
SELECT row_number() OVER (ORDER BY pair ASC NULLS LAST, date ASC NULLS LAST,
  {_STAT_ORDER_SQL}) AS pos,
  pair, date, min_bid, max_bid, avg_bid, min_ask, max_ask, avg_ask
FROM fx_daily
"""

# DuckDB: the default dashboard lookup (EURUSD) with per-pair positions.
LOOKUP_PAIR_DAILY_SQL = f"""
SELECT pair, row_number() OVER (PARTITION BY pair ORDER BY date ASC NULLS LAST,
  {_STAT_ORDER_SQL}) AS pos,
  date, min_bid, max_bid, avg_bid, min_ask, max_ask, avg_ask
FROM fx_daily WHERE pair IN ('EURUSD')
"""


# DuckDB: every tick row in time order with its position.
SORT_TICKS_SQL = f"""
SELECT row_number() OVER (ORDER BY date ASC NULLS LAST, timestamp ASC NULLS LAST,
  pair ASC NULLS LAST, bid ASC NULLS LAST, ask ASC NULLS LAST) AS pos,
  pair, date, timestamp, bid, ask
FROM ({SCAN_TICKS_SQL})
"""
