"""Daily prices next to the interest rates of the two economies behind each pair."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxroll.functions.pairs import base_currency, quote_currency
from fxroll.operators.quotes import DEDUPE_DAILY_KEYS_SQL, LISTED_DAILY_QUOTES_SQL
from fxroll.operators.rates import DEDUPE_RATES_SQL
from fxroll.operators.series import PAIR_RATE_DIFFERENTIAL_SQL


def daily_prices_with_rates(daily: DataFrame, currencies: DataFrame, deduped_rates: DataFrame) -> DataFrame:
    """Each daily row with both economies' rates of its month.

    currencies has one row per currency, deduped_rates one per location and date, so no price row is
    repeated. Unknown currencies and months without a rate give nulls; a missing month is not filled.
    """
    rows = daily.select(
        "pair", "date", "avg_bid", "avg_ask", base_currency("pair").alias("_base"), quote_currency("pair").alias("_quote"),
        F.trunc("date", "month").alias("_month"),
    )
    for side in ("base", "quote"):
        country = currencies.select(F.col("currency").alias(f"_{side}"), F.col("country").alias(f"{side}_country"))
        rate = deduped_rates.select(
            F.col("location").alias(f"{side}_country"), F.col("date").alias("_month"), F.col("value").alias(f"{side}_rate")
        )
        rows = rows.join(country, f"_{side}", "left").join(rate, [f"{side}_country", "_month"], "left")
    return rows.select(
        "pair", "date", "avg_bid", "avg_ask", "base_country", "quote_country", "base_rate", "quote_rate"
    )


def rate_price_link(daily: DataFrame, differentials: DataFrame) -> DataFrame:
    """Per pair of differentials, how monthly price changes go with changes of the rate differential.

    Counts the months with a price and a differential both in them and in the month before; gaps are not
    bridged. The correlation is null for fewer than two months, or if either side never varies.
    """
    prices = daily.groupBy("pair", F.trunc("date", "month").alias("date")).agg(F.avg("avg_ask").alias("price"))
    both = differentials.select("pair", "date", "differential").join(prices, ["pair", "date"], "left")
    # One row per pair and month, so a pair's window stays small.
    earlier = Window.partitionBy("pair").orderBy("date")
    follows = F.lag("date").over(earlier) == F.add_months("date", -1)
    changes = both.select(
        "pair",
        F.when(follows, F.col("differential") - F.lag("differential").over(earlier)).alias("x"),
        F.when(follows, F.try_divide(F.col("price") - F.lag("price").over(earlier), F.lag("price").over(earlier)) * 100).alias("y"),
    )
    counts = F.col("x").isNotNull() & F.col("y").isNotNull()
    x, y = F.when(counts, F.col("x")), F.when(counts, F.col("y"))
    varies = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    correlation = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return changes.groupBy("pair").agg(
        F.count(x).alias("months"),
        F.when(varies, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), correlation))).alias("correlation"),
    )


def pair_correlation(daily: DataFrame) -> DataFrame:
    """Per two pairs of daily (one row per pair and date), how closely their changes of the mean ask go together.

    A change is in per cent of the pair's previous date. Dates count where both pairs have a change over the same days.
    The correlation is null for fewer than two such dates, or if either side never varies.
    """
    priced = daily.where("pair IS NOT NULL AND date IS NOT NULL AND avg_ask IS NOT NULL")
    by_date = Window.partitionBy("pair").orderBy("date")  # a row per day, so a pair's window stays small
    before = F.lag("avg_ask").over(by_date)
    changes = priced.select(
        "pair", "date", F.lag("date").over(by_date).alias("since"), (F.try_divide(F.col("avg_ask") - before, before) * 100).alias("x")
    ).where("x IS NOT NULL")
    others = changes.select(F.col("pair").alias("other_pair"), "date", "since", F.col("x").alias("y"))

    def varies(change: str):
        # Equal changes may differ in their last digits.
        return F.min(F.round(change, 9)) < F.max(F.round(change, 9))

    correlation = F.try_divide(F.covar_pop("x", "y"), F.stddev_pop("x") * F.stddev_pop("y"))
    found = changes.join(others, ["date", "since"]).where("pair < other_pair").groupBy("pair", "other_pair").agg(
        F.count("*").alias("days"),
        F.when(varies("x") & varies("y"), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), correlation))).alias("correlation"),
    )
    # The names of all quoted pairs fit one row.
    names = priced.agg(F.array_sort(F.collect_set("pair")).alias("names")).select("names", F.explode("names").alias("pair"))
    both = names.select("pair", F.explode("names").alias("other_pair")).where("pair < other_pair")
    return both.join(found, ["pair", "other_pair"], "left").withColumn("days", F.coalesce("days", F.lit(0).cast("long")))


def event_response(
    daily: DataFrame, currencies: DataFrame, deduped_rates: DataFrame, events: Iterable[str], days: int = 30
) -> DataFrame:
    """Per event and pair of daily (one row per pair and date): prices and rates before and after the event.

    'Before' are the calendar days up to the event, 'after' the event's day and those that follow it, `days` each.
    Mean prices, their change, and the mean of the day's ask range in per cent of its mean ask; the rate changes compare
    the months of the last and the first day. Repeated events count once. Whatever lacks an input is null.
    """
    dates = F.array_distinct(F.array(*[F.lit(e).cast("date") for e in events]))
    dated = daily.where(F.col("date").isNotNull())
    near = F.filter(dates, lambda e: (F.col("date") >= F.date_sub(e, days)) & (F.col("date") < F.date_add(e, days)))
    spread = F.try_divide(F.col("max_ask") - F.col("min_ask"), F.col("avg_ask")) * 100
    rows = dated.select("pair", "date", "avg_ask", spread.alias("spread"), F.explode(near).alias("event_date"))
    is_after = F.col("date") >= F.col("event_date")
    found = rows.groupBy("event_date", "pair").agg(*[
        F.avg(F.when(is_after if side == "after" else ~is_after, F.col(column))).alias(f"{side}_{name}")
        for column, name in (("avg_ask", "price"), ("spread", "range")) for side in ("before", "after")
    ])
    known = dated.select("pair").distinct().select("pair", F.explode(dates).alias("event_date"))
    result = known.join(found, ["event_date", "pair"], "left").withColumns({
        "first_month": F.trunc(F.date_sub("event_date", days), "month"),
        "last_month": F.trunc(F.date_add("event_date", days - 1), "month"),
    })
    for side, currency in (("base", base_currency("pair")), ("quote", quote_currency("pair"))):
        result = result.withColumn("currency", currency).join(currencies.select("currency", "country"), "currency", "left")
        for month in ("first_month", "last_month"):
            rate = deduped_rates.select(
                F.col("location").alias("country"), F.col("date").alias(month), F.col("value").cast("double").alias(f"{side}_{month}")
            )
            result = result.join(rate, ["country", month], "left")
        result = result.drop("country", "currency")
    return result.select(
        "event_date", "pair", "before_price", "after_price",
        (F.try_divide(F.col("after_price") - F.col("before_price"), F.col("before_price")) * 100).alias("percent_change"),
        "before_range", "after_range",
        *[(F.col(f"{side}_last_month") - F.col(f"{side}_first_month")).alias(f"{side}_rate_change") for side in ("base", "quote")],
    )


# DuckDB: stored daily rows brought up to date with those of the landed ticks.
WHOLE_HISTORY_SQL = f"""
WITH fresh AS ({LISTED_DAILY_QUOTES_SQL})
SELECT pair, date, avg_bid, avg_ask, min_ask, max_ask FROM fresh
UNION ALL
SELECT pair, date, avg_bid, avg_ask, min_ask, max_ask FROM ({DEDUPE_DAILY_KEYS_SQL}) s
WHERE NOT EXISTS (SELECT 1 FROM fresh f WHERE f.pair = s.pair AND f.date IS NOT DISTINCT FROM s.date)
"""

# DuckDB: the whole daily history with both economies' rates of the month.
DAILY_PRICES_WITH_RATES_SQL = f"""
WITH r AS ({DEDUPE_RATES_SQL})
SELECT h.pair, h.date, avg_bid, avg_ask, b.country AS base_country, q.country AS quote_country,
       (SELECT value FROM r WHERE r.location = b.country AND r.date = date_trunc('month', h.date)) AS base_rate,
       (SELECT value FROM r WHERE r.location = q.country AND r.date = date_trunc('month', h.date)) AS quote_rate
FROM ({WHOLE_HISTORY_SQL}) h
LEFT JOIN currencies b ON b.currency = h.pair[1:3]
LEFT JOIN currencies q ON q.currency = h.pair[4:6]
"""

# DuckDB: monthly price changes against changes of the rate differential, month by month.
RATE_PRICE_LINK_SQL = f"""
WITH d AS ({PAIR_RATE_DIFFERENTIAL_SQL}),
p AS (SELECT pair, date_trunc('month', date) AS date, avg(avg_ask) AS price FROM ({WHOLE_HISTORY_SQL})
      WHERE date IS NOT NULL GROUP BY ALL),
m AS (SELECT pair, date, differential, price FROM d JOIN p USING (pair, date)
      WHERE differential IS NOT NULL AND price IS NOT NULL),
c AS (SELECT a.pair, a.differential - b.differential AS x, (a.price - b.price) / b.price * 100 AS y
      FROM m a JOIN m b ON a.pair = b.pair AND a.date = b.date + INTERVAL 1 MONTH WHERE b.price <> 0)
SELECT k.pair, count(x) AS months,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM (SELECT DISTINCT pair FROM d) k LEFT JOIN c ON c.pair = k.pair GROUP BY k.pair
"""

# DuckDB: correlation of daily changes between any two pairs.
PAIR_CORRELATION_SQL = f"""
WITH h AS (SELECT pair, date, avg_ask FROM ({WHOLE_HISTORY_SQL}) WHERE date IS NOT NULL AND avg_ask IS NOT NULL),
c AS (SELECT pair, date, lag(date) OVER w AS since, (avg_ask / nullif(lag(avg_ask) OVER w, 0) - 1) * 100 AS change
      FROM h WINDOW w AS (PARTITION BY pair ORDER BY date)),
b AS (SELECT l.pair, r.pair AS other_pair, l.change AS x, r.change AS y FROM c l JOIN c r USING (date, since)
      WHERE l.change IS NOT NULL AND r.change IS NOT NULL),
k AS (SELECT DISTINCT pair FROM h)
SELECT l.pair, r.pair AS other_pair, count(x) AS days,
       CASE WHEN min(round(x, 9)) < max(round(x, 9)) AND min(round(y, 9)) < max(round(y, 9)) THEN corr(x, y) END AS correlation
FROM k l JOIN k r ON l.pair < r.pair LEFT JOIN b ON b.pair = l.pair AND b.other_pair = r.pair GROUP BY l.pair, r.pair
"""

# DuckDB: prices and rates 30 days before and after two events.
EVENT_RESPONSE_SQL = f"""
WITH h AS (SELECT * FROM ({WHOLE_HISTORY_SQL}) WHERE date IS NOT NULL),
r AS (SELECT c.currency, d.date, d.value FROM ({DEDUPE_RATES_SQL}) d JOIN currencies c ON c.country = d.location),
e AS (SELECT unnest([DATE '2016-06-24', DATE '2020-03-11']) AS event_date),
s AS (SELECT event_date, pair,
        avg(avg_ask) FILTER (date < event_date) AS before_price, avg(avg_ask) FILTER (date >= event_date) AS after_price,
        avg((max_ask - min_ask) / nullif(avg_ask, 0) * 100) FILTER (date < event_date) AS before_range,
        avg((max_ask - min_ask) / nullif(avg_ask, 0) * 100) FILTER (date >= event_date) AS after_range
      FROM e JOIN h ON date BETWEEN event_date - 30 AND event_date + 29 GROUP BY ALL),
k AS (SELECT event_date, pair, date_trunc('month', event_date - 30) AS m0, date_trunc('month', event_date + 29) AS m1
      FROM e, (SELECT DISTINCT pair FROM h))
SELECT event_date, pair, before_price, after_price,
       (after_price - before_price) / nullif(before_price, 0) * 100 AS percent_change, before_range, after_range,
       (SELECT CAST(value AS DOUBLE) FROM r WHERE currency = pair[1:3] AND date = m1)
         - (SELECT CAST(value AS DOUBLE) FROM r WHERE currency = pair[1:3] AND date = m0) AS base_rate_change,
       (SELECT CAST(value AS DOUBLE) FROM r WHERE currency = pair[4:6] AND date = m1)
         - (SELECT CAST(value AS DOUBLE) FROM r WHERE currency = pair[4:6] AND date = m0) AS quote_rate_change
FROM k LEFT JOIN s USING (event_date, pair)
"""
