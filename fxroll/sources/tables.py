"""Read the stored Parquet tables of a data folder with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fxroll.schemas import TABLE_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read <tables_dir>/<name>.parquet, with the declared schema for the project's own tables."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))
