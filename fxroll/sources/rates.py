"""Turn the monthly rate export into the rate table: location, value, month date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fxroll.functions.rates import month_date
from fxroll.schemas import RATE_ROWS


def rates_from_rows(rate_rows: DataFrame) -> DataFrame:
    """One rate row per export row; nothing filtered, repeats kept; non-monthly times give null."""
    return rate_rows.select("location", "value", month_date("time").alias("date"))


# DuckDB form of the rate table over a table named rate_rows.
LOAD_RATES_SQL = r"""
SELECT location, value,
       CASE WHEN regexp_full_match(time, '[0-9]{4}-(0[1-9]|1[0-2])')
            THEN CAST(strptime(time || '-01', '%Y-%m-%d') AS DATE) END AS date
FROM rate_rows
"""


def read_rate_csv(spark: SparkSession, path: str) -> DataFrame:
    """The rate export as landed: a CSV file with a header row, columns bound by position."""
    return spark.read.options(header=True, escape='"').schema(RATE_ROWS).csv(path)
