"""Export the stored daily table to a relational database over JDBC and read it back in parallel.

The URL, table name and connection properties are arguments. Reads are split into one range per
pair (a predicate list), so each pair is fetched by its own task; write errors raise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fxroll.schemas import FX_DAILY_COLUMNS

# Column types for the created table: a bounded pair key lets databases push filters on it.
DAILY_COLUMN_TYPES = "pair VARCHAR(6)"


def write_daily_jdbc(
    daily: DataFrame, url: str, table: str, properties: dict[str, str], mode: str = "overwrite"
) -> None:
    """Write the daily rows to table over JDBC (replacing it by default)."""
    (
        daily.select(*FX_DAILY_COLUMNS)
        .write.option("createTableColumnTypes", DAILY_COLUMN_TYPES)
        .jdbc(url, table, mode=mode, properties=properties)
    )


def read_daily_jdbc(
    spark: SparkSession, url: str, table: str, pairs: list[str], properties: dict[str, str]
) -> DataFrame:
    """Read the table back with one predicate (one task) per pair, plus one for null pairs."""
    predicates = [f"pair = '{p}'" for p in pairs] + ["pair IS NULL"]
    return spark.read.jdbc(url, table, predicates=predicates, properties=properties).select(
        *FX_DAILY_COLUMNS
    )


def export_daily_jdbc(
    spark: SparkSession, daily: DataFrame, url: str, table: str, properties: dict[str, str]
) -> DataFrame:
    """Write daily rows to the database and return them as read back, split by pair.

    The pair list for the split is the table's distinct pairs, a small set by construction.
    """
    write_daily_jdbc(daily, url, table, properties)
    pairs = [r.pair for r in daily.select("pair").distinct().where("pair IS NOT NULL").collect()]
    return read_daily_jdbc(spark, url, table, sorted(pairs), properties)
