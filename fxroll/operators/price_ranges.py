"""Usual price ranges from daily summaries that combine into any longer span.

A day's asks are summarised by a KLL sketch: a few kilobytes whatever the number of ticks, and sketches of several days
merge into one of their union. A quantile's rank is off by 0.4 % at most in 99 of 100 sketches, well within 1 %.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SKETCH_ITEMS = 1_000


def daily_price_summaries(ticks: DataFrame) -> DataFrame:
    """Per pair and date with asks: how many there are, and their sketch."""
    dated = ticks.where(F.col("date").isNotNull() & F.col("ask").isNotNull())
    return dated.groupBy("pair", "date").agg(
        F.count("ask").alias("asks"), F.kll_sketch_agg_float("ask", F.lit(SKETCH_ITEMS)).alias("sketch")
    )


def price_quantiles(summaries: DataFrame, span: Column, quantiles: Sequence[float] = (0.05, 0.5, 0.95)) -> DataFrame:
    """Combine daily summaries by pair and span (an expression on date, with the result's name): asks, and one column a quantile."""
    merged = summaries.groupBy("pair", span).agg(
        F.sum("asks").alias("asks"), F.kll_merge_agg_float("sketch").alias("sketch")
    )
    names = [f"p{round(100 * q):02d}" for q in quantiles]
    return merged.withColumns({
        name: F.kll_sketch_get_quantile_float("sketch", F.lit(q)).cast("double") for name, q in zip(names, quantiles)
    }).drop("sketch")
