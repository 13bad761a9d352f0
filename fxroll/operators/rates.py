"""Operators over the rate table (location, value, date)."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxroll.sources.rates import LOAD_RATES_SQL


def dedupe_rates(rates: DataFrame) -> DataFrame:
    """One value per location and date (null date included): the smallest non-null value."""
    return rates.groupBy("location", "date").agg(F.min("value").alias("value"))


def rate_lookup(rates: DataFrame) -> DataFrame:
    """The smallest non-null value per location and non-null date, as (location, date, rate)."""
    return (
        rates.where(F.col("date").isNotNull() & F.col("value").isNotNull())
        .groupBy("location", "date")
        .agg(F.min("value").alias("rate"))
    )


def rate_history(rates: DataFrame, locations: Iterable[str]) -> DataFrame:
    """Every rate row of the chosen locations, null dates and values and repeats included."""
    return rates.where(F.col("location").isin(list(locations))).select("location", "date", "value")


def rate_on_date(rates: DataFrame, location: str, date) -> DataFrame:
    """One row: the smallest non-null value of a location on a date, null when there is none."""
    d = F.lit(date).cast("date")
    found = rates.where((F.col("location") == location) & (F.col("date") == d)).agg(
        F.min("value").alias("value")
    )
    return found.select(F.lit(location).alias("location"), d.alias("date"), "value")


def rate_window(rates: DataFrame, start_position: int = 30, end_position: int = 2) -> DataFrame:
    """One row (start_date, end_date): the distinct non-null rate dates ranked from the latest.

    Only the latest max(positions) distinct dates are kept, by a top-k that each task applies
    before the merge, so the ranking never gathers the whole date set in one place. Too few dates
    give nulls.
    """
    depth = max(start_position, end_position)
    top = (
        rates.where(F.col("date").isNotNull())
        .select("date")
        .distinct()
        .orderBy(F.col("date").desc())
        .limit(depth)
    )
    ranked = top.agg(F.sort_array(F.collect_list("date"), asc=False).alias("_dates"))
    return ranked.select(
        F.get("_dates", start_position - 1).alias("start_date"),
        F.get("_dates", end_position - 1).alias("end_date"),
    )


def window_bounds(window: DataFrame) -> tuple[Column, Column]:
    """The window's dates as scalar subqueries, evaluated once and usable in any expression."""
    return window.select("start_date").scalar(), window.select("end_date").scalar()


# DuckDB: the rate table itself.
RATES_SQL = LOAD_RATES_SQL

# DuckDB: one value per location and date.
DEDUPE_RATES_SQL = f"""
SELECT location, date, min(value) AS value FROM ({LOAD_RATES_SQL}) GROUP BY location, date
"""

# DuckDB: the 30th-latest and 2nd-latest distinct rate dates.
RATE_WINDOW_SQL = f"""
WITH d AS (SELECT DISTINCT date FROM ({LOAD_RATES_SQL}) WHERE date IS NOT NULL),
r AS (SELECT date, row_number() OVER (ORDER BY date DESC) AS pos FROM d)
SELECT (SELECT date FROM r WHERE pos = 30) AS start_date,
       (SELECT date FROM r WHERE pos = 2) AS end_date
"""

# DuckDB: the default rate history (USA).
RATE_HISTORY_SQL = f"""
SELECT location, date, value FROM ({LOAD_RATES_SQL}) WHERE location IN ('USA')
"""

# DuckDB: the default rate lookup (USA on 2020-10-01).
RATE_ON_DATE_SQL = f"""
SELECT 'USA' AS location, DATE '2020-10-01' AS date,
  (SELECT min(value) FROM ({LOAD_RATES_SQL})
   WHERE location = 'USA' AND date = DATE '2020-10-01') AS value
"""
