"""Typed access to the tables of one data folder, shared by every job."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fxroll.functions.ticks import tick_date, valid_file_pair
from fxroll.operators.quotes import daily_quotes, listed_lines
from fxroll.sources.pairs import scan_pair_list
from fxroll.sources.rates import rates_from_rows
from fxroll.sources.tables import read_table
from fxroll.sources.ticks import scan_ticks, spread_lines


class Tables:
    """Lazily read tables of a folder holding <name>.parquet files."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.dir = tables_dir

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.dir, name)

    def tick_lines(self) -> DataFrame:
        return self.read("tick_lines")

    def ticks(self) -> DataFrame:
        return scan_ticks(spread_lines(self.tick_lines()))

    def pairs(self) -> DataFrame:
        return scan_pair_list(self.read("pair_list"))

    def listed_ticks(self) -> DataFrame:
        return scan_ticks(listed_lines(self.tick_lines(), self.pairs()))

    def daily(self) -> DataFrame:
        """daily_quotes of listed pairs, computed from the landed ticks."""
        return daily_quotes(self.listed_ticks())

    def loaded_pairs(self) -> DataFrame:
        """The distinct pairs of the listed pairs' daily rows: every validly named, listed file
        has at least one line, so this reads the file-name column only and parses no line."""
        lines = listed_lines(self.tick_lines().select("file_name"), self.pairs())
        return lines.select(valid_file_pair("file_name").alias("pair")).distinct()

    def daily_on(self, *days: Column) -> DataFrame:
        """The listed pairs' daily rows on the given days only, plus one undated row per loaded pair.

        A tick is dated d exactly when its line starts with d as yyyyMMdd, so lines of other days
        are dropped by that prefix before any parsing. The undated rows (null date and prices)
        keep every loaded pair present, as in the full daily table, without matching any day.
        """
        lines = listed_lines(self.tick_lines(), self.pairs())
        prefixes = [F.date_format(d, "yyyyMMdd") for d in days]
        on_days = lines.where(reduce(or_, [F.col("line").startswith(p) for p in prefixes]))
        dated = daily_quotes(scan_ticks(on_days)).where(F.col("date").isNotNull())
        present = self.loaded_pairs().select(
            "pair", F.lit(None).cast("date").alias("date"), F.lit(None).cast("double").alias("avg_ask")
        )
        return dated.select("pair", "date", "avg_ask").unionByName(present)

    def rates(self) -> DataFrame:
        return rates_from_rows(self.read("rate_rows"))

    def currencies(self) -> DataFrame:
        return self.read("currencies")

    def fx_daily(self) -> DataFrame:
        return self.read("fx_daily")

    def daily_for(self, keys: DataFrame) -> DataFrame:
        """The listed pairs' daily rows for the (pair, date) keys given, and no others.

        Lines are matched to the keys on their file's pair and the date read from the line's
        first eight characters, before any field is parsed, so only lines of wanted days are
        parsed and aggregated. Each returned group holds exactly the lines the full daily table
        would give it.
        """
        lines = listed_lines(self.tick_lines(), self.pairs())
        keyed = lines.select(
            "file_name",
            "line",
            valid_file_pair("file_name").alias("_pair"),
            tick_date("line").alias("_date"),
        )
        wanted = keys.select(F.col("pair").alias("_pair"), F.col("date").alias("_date")).distinct()
        chosen = keyed.join(wanted, ["_pair", "_date"], "left_semi").select("file_name", "line")
        return daily_quotes(scan_ticks(chosen))
