"""Read the list of pairs to load and the currency dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxroll.functions.pairs import clean_pair
from fxroll.schemas import CURRENCIES, PAIR_LIST


def scan_pair_list(pair_list: DataFrame) -> DataFrame:
    """One row per distinct cleaned pair; dropped entries (empty, EUR/USD) leave no row."""
    return (
        pair_list.select(clean_pair("pairs").alias("pair"))
        .where(F.col("pair").isNotNull())
        .distinct()
    )


def read_pair_list_csv(spark: SparkSession, path: str) -> DataFrame:
    """The pair list as landed: one column with a header row (byte-order mark and CRLF allowed)."""
    return spark.read.options(header=True, multiLine=True, escape='"').schema(PAIR_LIST).csv(path)


def read_currencies_csv(spark: SparkSession, path: str) -> DataFrame:
    """The currency dimension as landed: currency, country, code with a header row."""
    return spark.read.option("header", True).schema(CURRENCIES).csv(path)


def listed_pair_names(pairs: DataFrame) -> list[str]:
    """The cleaned pairs, sorted, as a Python list: a dimension of currency pairs, whatever the ticks' volume."""
    return sorted(r.pair for r in pairs.select("pair").collect())


# DuckDB form of scan_pair_list over a table named pair_list.
SCAN_PAIR_LIST_SQL = r"""
SELECT DISTINCT pair FROM (
  SELECT upper(trim(pairs, ' ' || chr(9) || chr(13) || chr(10) || chr(65279))) AS pair
  FROM pair_list
) WHERE regexp_full_match(pair, '[A-Z]{6}')
"""
