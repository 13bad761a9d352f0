"""Compare the lines of delivered archives with those of the tick files that landed from them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxroll.functions.ticks import tick_file_name, valid_file_month, valid_file_pair

KEYS = ["pair", "file_month"]


def line_counts(chosen: DataFrame, archive_lines: DataFrame, tick_lines: DataFrame) -> DataFrame:
    """How often the chosen archives (pair, file_month, path) and their landed files hold each line.

    One row per pair, month and different line: in_archive and in_landed. Lines are counted where they are read, so a
    line that is repeated very often does not gather in one task.
    """
    names = chosen.select(tick_file_name("pair", "file_month").alias("file_name"))
    landed = tick_lines.join(names, "file_name", "left_semi").select(
        valid_file_pair("file_name").alias("pair"), valid_file_month("file_name").alias("file_month"), "line",
        F.lit(0).alias("archived"), F.lit(1).alias("landed"),
    )
    archived = archive_lines.join(chosen.select("path", *KEYS), "path").select(
        *KEYS, "line", F.lit(1).alias("archived"), F.lit(0).alias("landed")
    )
    return landed.unionByName(archived).groupBy(*KEYS, "line").agg(
        F.sum("archived").alias("in_archive"), F.sum("landed").alias("in_landed")
    )


def archive_landing_diff(chosen: DataFrame, archive_lines: DataFrame, tick_lines: DataFrame) -> DataFrame:
    """Per chosen archive: its lines, those of its landed file, and the lines of either that the other lacks.

    A line matches one equal line of the other side at most. An archive without lines or without a landed file counts 0.
    """
    more = F.col("in_archive") - F.col("in_landed")
    found = line_counts(chosen, archive_lines, tick_lines).groupBy(*KEYS).agg(
        F.sum("in_archive").alias("archive_lines"), F.sum("in_landed").alias("landed_lines"),
        F.sum(F.greatest(more, F.lit(0))).alias("only_archive"), F.sum(F.greatest(-more, F.lit(0))).alias("only_landed"),
    )
    counts = ["archive_lines", "landed_lines", "only_archive", "only_landed"]
    return chosen.select(*KEYS).join(found, KEYS, "left").select(*KEYS, *[F.coalesce(c, F.lit(0)).alias(c) for c in counts])
