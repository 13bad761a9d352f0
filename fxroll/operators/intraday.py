"""Questions about the time of ticks: hourly bars, silent stretches, and the price at a given moment.

A tick's time is what its timestamp says, without a time zone. It is handled as milliseconds since 1970; ticks without a
complete, valid time take no part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxroll.functions.ticks import clock_time, tick_millis
from fxroll.session import materialize
from fxroll.sources.ticks import SCAN_TICKS_SQL

HOUR, DAY = 3_600_000, 86_400_000


def timed_ticks(ticks: DataFrame) -> DataFrame:
    """Ticks with their time as the column ms, null where it is not complete and valid.

    Ticks without a time are left out after grouping, not here: Spark would move that filter below the parse and
    split every line again for each part of the condition.
    """
    return ticks.withColumn("ms", tick_millis("timestamp", "date"))


def hourly_bars(ticks: DataFrame) -> DataFrame:
    """One row per pair, date and hour: ticks, and the first, highest, lowest and last bid and ask.

    Of several prices at the first or last time the smallest counts. A side without prices gives nulls.
    """
    def bar(side: str) -> list[Column]:
        price = F.col(side)
        first = F.min(F.when(price.isNotNull(), F.struct("ms", side)))[side]
        last = -F.max(F.when(price.isNotNull(), F.struct("ms", (-price).alias("least"))))["least"]
        return [c.alias(f"{n}_{side}") for n, c in (("open", first), ("high", F.max(price)), ("low", F.min(price)), ("close", last))]

    hour = F.floor(F.col("ms") % DAY / HOUR).cast("int")
    return timed_ticks(ticks).groupBy("pair", "date", hour.alias("hour")).agg(
        F.count("ms").alias("ticks"), *bar("bid"), *bar("ask")
    ).where(F.col("ticks") > 0)


def quote_gaps(ticks: DataFrame, hours: int = 72) -> DataFrame:
    """Every stretch of more than `hours` without a quote of a pair: pair, gap_start, gap_end.

    A pair that has been silent for longer than that before the latest quote of any pair gets an open gap. Ticks are
    first reduced to the first and last quote of every `hours` hours: a longer silence always lies between two of those.
    """
    longest = hours * HOUR
    quotes = timed_ticks(ticks).select("pair", F.when(F.coalesce("bid", "ask").isNotNull(), F.col("ms")).alias("ms"))
    spans = quotes.groupBy("pair", F.floor(F.col("ms") / longest).alias("span")).agg(F.min("ms").alias("first"), F.max("ms").alias("last"))
    spans = materialize(spans.where(F.col("first").isNotNull()), "quote-spans")
    latest = spans.agg(F.max("last").alias("latest")).scalar()
    following = F.lead("first").over(Window.partitionBy("pair").orderBy("span"))
    gaps = spans.select("pair", "last", following.alias("next"), latest.alias("latest"))
    return gaps.where(F.coalesce("next", "latest") - F.col("last") > longest).select(
        "pair", clock_time("last").alias("gap_start"), clock_time("next").alias("gap_end")
    )


def price_at(requests: DataFrame, ticks: DataFrame) -> DataFrame:
    """Requests (pair, moment, ...) with the quote in force: quote_time, bid and ask.

    That is the pair's latest tick with both prices at or before the moment, however old; of several at that time the one
    with the smallest bid, then ask. Requests without one get nulls; none is dropped or repeated.

    Ticks and requests meet within a pair's day, so that no task has to order all ticks of a pair. A request before the
    day's first quote takes the last quote of an earlier day, which needs one row a day only.
    """
    # Ordered like this, the greatest quote is the latest one, then the one with the smallest prices.
    quote = F.struct("ms", (-F.col("bid")).alias("bid"), (-F.col("ask")).alias("ask"))
    complete = F.col("ms").isNotNull() & F.col("bid").isNotNull() & F.col("ask").isNotNull()
    day = F.floor(F.col("ms") / DAY).alias("day")
    quotes = timed_ticks(ticks).select("pair", day, "ms", F.when(complete, quote).alias("quote"))
    ms = F.unix_millis(F.to_timestamp(F.concat(F.col("moment").cast("string"), F.lit("+00:00"))))
    asked = requests.select("pair", F.floor(ms / DAY).alias("day"), ms.alias("ms"), F.struct("*").alias("request"))
    rows = quotes.unionByName(asked, allowMissingColumns=True)
    in_order = Window.partitionBy("pair", "day").orderBy("ms")
    until = in_order.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    priced = rows.select(
        "pair", "day", "request", F.max("quote").over(until).alias("quote"), F.lead(F.lit(False), 1, True).over(in_order).alias("last")
    )
    # Saved, so that the ticks are parsed and ordered once for the requests and the days.
    priced = materialize(priced.where(F.col("request").isNotNull() | F.col("last")), "priced-requests")
    before = Window.partitionBy("pair").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    earlier = priced.where("last").select("pair", "day", F.max("quote").over(before).alias("earlier"))
    found = priced.where(F.col("request").isNotNull()).join(earlier, ["pair", "day"], "left")
    found = found.withColumn("quote", F.coalesce("quote", "earlier"))
    return found.select(
        "request.*", clock_time("quote.ms").alias("quote_time"), (-F.col("quote.bid")).alias("bid"), (-F.col("quote.ask")).alias("ask")
    )


# DuckDB: ticks with a complete, valid time.
TIMED_TICKS_SQL = f"""
SELECT *, try_strptime(timestamp[1:15], '%Y%m%d %H%M%S') + to_milliseconds(CAST(timestamp[16:18] AS INT)) AS time
FROM ({SCAN_TICKS_SQL})
WHERE regexp_full_match(timestamp, '[0-9]{{8}} [0-9]{{9}}') AND try_strptime(timestamp[1:15], '%Y%m%d %H%M%S') IS NOT NULL
"""

# DuckDB: hourly bars.
HOURLY_BARS_SQL = f"""
SELECT pair, date, CAST(hour(time) AS INT) AS hour, count(*) AS ticks,
  {", ".join(f'''first({s} ORDER BY time, {s}) FILTER ({s} IS NOT NULL) AS open_{s}, max({s}) AS high_{s}, min({s}) AS low_{s},
  first({s} ORDER BY time DESC, {s}) FILTER ({s} IS NOT NULL) AS close_{s}''' for s in ("bid", "ask"))}
FROM ({TIMED_TICKS_SQL}) GROUP BY ALL
"""

# DuckDB: stretches of more than 72 hours without a quote.
QUOTE_GAPS_SQL = f"""
WITH q AS (SELECT DISTINCT pair, time FROM ({TIMED_TICKS_SQL}) WHERE bid IS NOT NULL OR ask IS NOT NULL),
g AS (SELECT pair, time AS gap_start, lead(time) OVER (PARTITION BY pair ORDER BY time) AS gap_end FROM q)
SELECT * FROM g WHERE coalesce(gap_end, (SELECT max(time) FROM q)) - gap_start > INTERVAL 72 HOURS
"""
