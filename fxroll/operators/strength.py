"""Relative strength: how each currency moved against an anchor country over a window.

For an anchor country A with currency C, every loaded pair quoting C (as base or as quote) gives
one counterpart row: the percent change of its mean ask between the window's start and end,
oriented so that a positive number means the counterpart gained against C, together with the
counterpart's map code and interest rate on the end date. The anchor itself leads with a change
of 0.0 and its own rate.

The price work is one aggregation over the daily rows: each pair's start and end price are picked
with conditional max_by, so there is no self join, and the window dates enter as scalar
subqueries evaluated once. Everything after that is keyed by pair and joins only small, bounded
dimensions (currencies and the per-month rate lookup).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxroll.functions.pairs import (
    base_currency,
    gain_or_loss,
    negate,
    percent_change,
    quote_currency,
    reciprocal_change,
)
from fxroll.operators.quotes import LISTED_DAILY_QUOTES_SQL, DEDUPE_DAILY_KEYS_SQL
from fxroll.operators.rates import RATE_WINDOW_SQL, rate_lookup, rate_window, window_bounds
from fxroll.session import materialize
from fxroll.sources.rates import LOAD_RATES_SQL
from fxroll.sources.ticks import SCAN_TICKS_SQL

STRENGTH_COLUMNS = ["pair", "country", "percent_change", "code", "interest_rate"]


def _date(value) -> Column:
    return value if isinstance(value, Column) else F.lit(value).cast("date")


def endpoint_prices(daily: DataFrame, start, end, match: str = "exact") -> DataFrame:
    """Each pair's avg_ask at the window start and end, side by side: (pair, start_value, end_value).

    match="exact" takes the row dated exactly on each endpoint; match="asof" the row with the
    latest date on or before it (its avg_ask even when null). Rows with a null date are never
    chosen. daily must hold one row per pair and date.
    """
    d = F.col("date")
    s, e = _date(start), _date(end)
    if match == "exact":
        s_key, e_key = F.when(d == s, d), F.when(d == e, d)
    elif match == "asof":
        s_key, e_key = F.when(d <= s, d), F.when(d <= e, d)
    else:
        raise ValueError(f"match must be 'exact' or 'asof', not {match!r}")
    return daily.groupBy("pair").agg(
        F.max_by("avg_ask", s_key).alias("start_value"),
        F.max_by("avg_ask", e_key).alias("end_value"),
    )


def _pair_sides(prices: DataFrame, keys: list[str]) -> DataFrame:
    """Each pair twice, once keyed by its quote currency and once by its base currency.

    When both are the same currency only the quote entry is kept, since the quote orientation
    takes precedence.
    """
    base, quote = base_currency("pair"), quote_currency("pair")
    sides = F.filter(
        F.array(
            F.struct(F.lit("quote").alias("side"), quote.alias("anchor_currency")),
            F.struct(F.lit("base").alias("side"), base.alias("anchor_currency")),
        ),
        lambda s: (s["side"] == "quote") | (base != quote),
    )
    return prices.select(
        *keys, "pair", "start_value", "end_value", "end_date", F.explode(sides).alias("_s")
    ).select(*keys, "pair", "start_value", "end_value", "end_date", "_s.side", "_s.anchor_currency")


def assemble_strength(
    prices: DataFrame,
    anchors: DataFrame,
    currencies: DataFrame,
    rates: DataFrame,
    orientation: str = "negate",
    keys: tuple[str, ...] = (),
) -> DataFrame:
    """Turn endpoint prices into relative-strength rows for each anchor.

    prices: keys + (pair, start_value, end_value, end_date).
    anchors: keys + (anchor, currency, code, end_date); one row per anchor country and window.
    Returns keys + (anchor, pair, country, percent_change, code, interest_rate). Counterpart rates
    are looked up by the counterpart's map code and the anchor's by its country, both on end_date.
    """
    keys = list(keys)
    if orientation not in ("negate", "reciprocal"):
        raise ValueError(f"orientation must be 'negate' or 'reciprocal', not {orientation!r}")
    sides = _pair_sides(prices, keys)
    anchor_keys = anchors.select(*keys, "anchor", F.col("currency").alias("anchor_currency"))
    matched = sides.join(anchor_keys, keys + ["anchor_currency"])

    quote_side = F.col("side") == "quote"
    pct = percent_change("start_value", "end_value")
    if orientation == "negate":
        other = negate(pct)
    else:
        other = reciprocal_change("start_value", "end_value")
    counterparts = matched.select(
        *keys,
        "anchor",
        "pair",
        F.when(quote_side, base_currency("pair")).otherwise(quote_currency("pair")).alias("_cur"),
        F.when(quote_side, pct).otherwise(other).alias("percent_change"),
        "end_date",
    )
    dim = currencies.select(F.col("currency").alias("_cur"), "country", "code")
    counterparts = counterparts.join(dim, "_cur", "left")

    rate_at = rate_lookup(rates).select(
        F.col("location").alias("_loc"), F.col("date").alias("end_date"), F.col("rate")
    )
    counterparts = counterparts.join(
        rate_at, (counterparts["code"] == rate_at["_loc"]) & (counterparts["end_date"] == rate_at["end_date"]), "left"
    ).select(*[counterparts[k] for k in keys], counterparts["anchor"], counterparts["pair"],
             counterparts["country"], counterparts["percent_change"], counterparts["code"],
             rate_at["rate"].alias("interest_rate"))

    anchor_rows = anchors.select(
        *keys,
        "anchor",
        F.lit(None).cast("string").alias("pair"),
        F.col("anchor").alias("country"),
        F.lit(0.0).alias("percent_change"),
        "code",
        "end_date",
    )
    anchor_rows = anchor_rows.join(
        rate_at, (anchor_rows["country"] == rate_at["_loc"]) & (anchor_rows["end_date"] == rate_at["end_date"]), "left"
    ).select(*[anchor_rows[k] for k in keys], anchor_rows["anchor"], anchor_rows["pair"],
             anchor_rows["country"], anchor_rows["percent_change"], anchor_rows["code"],
             rate_at["rate"].alias("interest_rate"))
    return anchor_rows.unionByName(counterparts)


def _window_dates(rates: DataFrame, start, end) -> tuple[Column, Column]:
    if start is None or end is None:
        s, e = window_bounds(rate_window(rates))
        return (s if start is None else _date(start)), (e if end is None else _date(end))
    return _date(start), _date(end)


def relative_strength_anchors(
    daily: DataFrame,
    rates: DataFrame,
    currencies: DataFrame,
    anchors: DataFrame,
    start=None,
    end=None,
    match: str = "exact",
    orientation: str = "negate",
) -> DataFrame:
    """Relative strength for every anchor country in `anchors` (a subset of currencies rows).

    The window defaults to the rate window (30th-latest to 2nd-latest rate date).
    """
    s, e = _window_dates(rates, start, end)
    prices = endpoint_prices(daily, s, e, match).withColumn("end_date", e)
    anchor_rows = anchors.select(
        F.col("country").alias("anchor"), "currency", "code", e.alias("end_date")
    )
    return assemble_strength(prices, anchor_rows, currencies, rates, orientation)


def relative_strength(
    daily: DataFrame,
    rates: DataFrame,
    currencies: DataFrame,
    anchor: str = "USA",
    start=None,
    end=None,
    match: str = "exact",
    orientation: str = "negate",
) -> DataFrame:
    """The flagship: anchor row plus one row per pair quoting the anchor's currency.

    An anchor country missing from currencies gives no rows.
    """
    anchors = currencies.where(F.col("country") == anchor)
    return relative_strength_anchors(
        daily, rates, currencies, anchors, start, end, match, orientation
    ).select(*STRENGTH_COLUMNS)


def relative_strength_all_anchors(
    daily: DataFrame, rates: DataFrame, currencies: DataFrame, **kwargs
) -> DataFrame:
    """Relative strength with every country of the currency dimension as anchor, in one pass."""
    return relative_strength_anchors(daily, rates, currencies, currencies, **kwargs).select(
        "anchor", *STRENGTH_COLUMNS
    )


def shortest_paths(prices: DataFrame, starts: DataFrame) -> DataFrame:
    """The cheapest way, in pairs crossed, from each start currency to every currency that quoted pairs lead to.

    prices: (pair, start_value, end_value). Returns (start, currency, path, start_value, end_value): path has the
    pairs crossed in alphabetical order (of equally short ones the smallest text), and the values are the start
    currency's in units of the other. Each round crosses one more pair, so there are few, over a table that has at most
    one row for two currencies.
    """
    quoted = prices.where("start_value <> 0 AND end_value <> 0")
    base, quote = base_currency("pair"), quote_currency("pair")
    edges = quoted.select(base.alias("currency"), quote.alias("next"), "pair", F.col("start_value").alias("s"), F.col("end_value").alias("e"))
    edges = materialize(
        edges.union(quoted.select(quote, base, "pair", 1 / F.col("start_value"), 1 / F.col("end_value"))), "quoted-pairs"
    )
    reached = starts.select(
        F.col("currency").alias("start"), "currency", F.array().cast("array<string>").alias("pairs"),
        F.lit(1.0).alias("start_value"), F.lit(1.0).alias("end_value"), F.lit(0).alias("crossed"),
    )
    crossed = 0
    while True:
        reached = materialize(reached, "currency-paths")
        last = reached.where(F.col("crossed") == crossed)
        if last.isEmpty():
            return reached.select("start", "currency", F.array_join("pairs", ",").alias("path"), "start_value", "end_value")
        crossed += 1
        further = last.join(edges, "currency").select(
            "start", F.col("next").alias("currency"), F.array_sort(F.concat("pairs", F.array("pair"))).alias("pairs"),
            (F.col("start_value") * F.col("s")).alias("start_value"), (F.col("end_value") * F.col("e")).alias("end_value"),
        ).join(reached.select("start", "currency"), ["start", "currency"], "left_anti")
        best = further.groupBy("start", "currency").agg(F.min(F.struct("pairs", "start_value", "end_value")).alias("best"))
        reached = reached.unionByName(best.select("start", "currency", "best.*", F.lit(crossed).alias("crossed")))


def strength_matrix(daily: DataFrame, rates: DataFrame, currencies: DataFrame, start=None, end=None) -> DataFrame:
    """How every country's currency moved against every other's, through cross rates where no pair quotes both.

    Returns (anchor, country, path, percent_change, code, interest_rate) with as-of prices on the window dates, by
    default those of the rate window. Two currencies that no chain of pairs joins have a null path and change.
    """
    s, e = _window_dates(rates, start, end)
    paths = shortest_paths(endpoint_prices(daily, s, e, "asof"), currencies.select("currency"))
    countries = currencies.agg(F.collect_list(F.struct("country", "currency")).alias("all")).scalar()
    rate = rate_lookup(rates).where(F.col("date") == e).select(F.col("location").alias("code"), "rate")
    pairs = currencies.select("country", F.col("currency").alias("start"), "code", F.explode(countries).alias("anchor"))
    return (
        pairs.where("country <> anchor.country")
        .select("country", "start", "code", F.col("anchor.country").alias("anchor"), F.col("anchor.currency").alias("currency"))
        .join(paths, ["start", "currency"], "left").join(rate, "code", "left")
        .select(
            "anchor", "country", "path", ((F.col("end_value") / F.col("start_value") - 1) * 100).alias("percent_change"),
            "code", F.col("rate").alias("interest_rate"),
        )
    )


def strength_map(strength: DataFrame) -> DataFrame:
    """Map view: pair, country, code, percent_change and whether the country gained or lost."""
    return strength.select(
        "pair", "country", "code", "percent_change",
        gain_or_loss("percent_change").alias("gain_or_loss"),
    )


def mean_spreads(ticks: DataFrame, start, end) -> DataFrame:
    """Each pair's mean bid-ask spread between two dates, in per cent of the ask: (pair, spread_percent).

    Every tick weighs the same; those without both prices, or with an ask of 0, do not count.
    """
    bid, ask = F.col("bid").cast("double"), F.col("ask").cast("double")
    return (
        ticks.where(F.col("date").between(_date(start), _date(end)))
        .groupBy("pair").agg(F.avg(F.try_divide(ask - bid, ask) * 100).alias("spread_percent"))
    )


def monthly_asof_prices(daily: DataFrame) -> DataFrame:
    """Each pair's as-of mean ask on the first day of every month of the daily span.

    Returns (pair, month_start, price). The span runs from the earliest to the latest month with a
    dated row, over all pairs. A month's first-day price is the row dated that day when there is
    one, else the latest row of an earlier month. Work per pair is one row per month, so the
    window below stays small whatever the tick volume.
    """
    dated = daily.where(F.col("date").isNotNull()).withColumn(
        "month_start", F.trunc("date", "month").cast("date")
    )
    bounds = dated.agg(F.min("month_start").alias("lo"), F.max("month_start").alias("hi"))
    lo, hi = bounds.select("lo").scalar(), bounds.select("hi").scalar()
    grid = daily.select("pair").distinct().select(
        "pair", F.explode(F.sequence(lo, hi, F.expr("interval 1 month"))).alias("month_start")
    )
    monthly = dated.groupBy("pair", "month_start").agg(
        F.max(F.col("date") == F.col("month_start")).alias("has_first"),
        F.max_by("avg_ask", F.when(F.col("date") == F.col("month_start"), F.col("date"))).alias("first_price"),
        F.max_by(F.struct("avg_ask"), "date").alias("last_row"),
    )
    joined = grid.join(monthly, ["pair", "month_start"], "left")
    earlier = Window.partitionBy("pair").orderBy("month_start").rowsBetween(Window.unboundedPreceding, -1)
    carried = F.last("last_row", ignorenulls=True).over(earlier)
    return joined.select(
        "pair",
        "month_start",
        F.when(F.coalesce(F.col("has_first"), F.lit(False)), F.col("first_price"))
        .otherwise(carried["avg_ask"])
        .alias("price"),
    )


def relative_strength_by_month(
    daily: DataFrame, rates: DataFrame, currencies: DataFrame, anchor: str = "USA"
) -> DataFrame:
    """Month-by-month history of as-of relative strength against one anchor.

    Every month m of the daily span except the latest is a window from its first day to the first
    day of the next month, with interest rates taken on that end date.

    The daily rows (one per pair and day, whatever the tick volume) feed several scalar
    subqueries and aggregates, so they are saved once to the checkpoint folder and every use
    reads that copy instead of re-aggregating the ticks.
    """
    daily = materialize(daily.select("pair", "date", "avg_ask"), "daily_prices")
    asof = monthly_asof_prices(daily)
    by_pair = Window.partitionBy("pair").orderBy("month_start")
    months = asof.select(
        "pair",
        "month_start",
        F.col("price").alias("start_value"),
        F.lead("price").over(by_pair).alias("end_value"),
        F.lead("month_start").over(by_pair).alias("end_date"),
    ).where(F.col("end_date").isNotNull())
    prices = months.select(
        F.date_format("month_start", "yyyyMM").alias("month"),
        "pair", "start_value", "end_value", "end_date",
    )
    dated = daily.where(F.col("date").isNotNull()).select(F.trunc("date", "month").cast("date").alias("m"))
    bounds = dated.agg(F.min("m").alias("lo"), F.max("m").alias("hi"))
    window_months = bounds.select(
        F.explode(F.sequence("lo", "hi", F.expr("interval 1 month"))).alias("month_start"), "hi"
    ).where(F.col("month_start") < F.col("hi"))
    anchor_dim = currencies.where(F.col("country") == anchor)
    currency = anchor_dim.agg(F.min("currency")).scalar()
    code = anchor_dim.agg(F.min("code")).scalar()
    anchors = window_months.select(
        F.date_format("month_start", "yyyyMM").alias("month"),
        F.lit(anchor).alias("anchor"),
        currency.alias("currency"),
        code.alias("code"),
        F.add_months("month_start", 1).alias("end_date"),
    ).where(F.col("currency").isNotNull())
    return assemble_strength(prices, anchors, currencies, rates, keys=("month",)).select(
        "month", *STRENGTH_COLUMNS
    )


def relevant_pairs(pairs: DataFrame, currencies: DataFrame, anchor: str = "USA") -> DataFrame:
    """Pairs whose base or quote is the anchor country's currency, with that side."""
    currency = currencies.where(F.col("country") == anchor).agg(F.min("currency")).scalar()
    base, quote = base_currency("pair"), quote_currency("pair")
    return pairs.where((base == currency) | (quote == currency)).select(
        "pair", F.when(base == currency, "base").otherwise("quote").alias("side")
    )


# ---- DuckDB checks -------------------------------------------------------------------------


def strength_sql(
    daily_sql: str = LISTED_DAILY_QUOTES_SQL,
    anchor_filter: str = "country = 'USA'",
    start_sql: str = "(SELECT start_date FROM w)",
    end_sql: str = "(SELECT end_date FROM w)",
    match: str = "exact",
    orientation: str = "negate",
) -> str:
    """DuckDB relative strength over table views, with the anchor column included."""
    if match == "exact":
        prices = f"""SELECT pair,
            max(CASE WHEN date = {start_sql} THEN avg_ask END) AS p0,
            max(CASE WHEN date = {end_sql} THEN avg_ask END) AS p1
          FROM d GROUP BY pair"""
    else:
        prices = f"""SELECT k.pair,
            (SELECT avg_ask FROM d d2 WHERE d2.pair = k.pair AND d2.date <= {start_sql}
             ORDER BY d2.date DESC LIMIT 1) AS p0,
            (SELECT avg_ask FROM d d2 WHERE d2.pair = k.pair AND d2.date <= {end_sql}
             ORDER BY d2.date DESC LIMIT 1) AS p1
          FROM (SELECT DISTINCT pair FROM d) k"""
    if orientation == "negate":
        other = "0 - pct"
    else:
        other = "CASE WHEN p0 IS NULL OR p1 IS NULL OR p1 = 0 THEN NULL ELSE (p0 / p1 - 1) * 100 END"
    return f"""
WITH d AS ({daily_sql}),
r AS ({LOAD_RATES_SQL}),
w AS (SELECT
   (SELECT date FROM (SELECT DISTINCT date FROM r WHERE date IS NOT NULL) ORDER BY date DESC LIMIT 1 OFFSET 29) AS start_date,
   (SELECT date FROM (SELECT DISTINCT date FROM r WHERE date IS NOT NULL) ORDER BY date DESC LIMIT 1 OFFSET 1) AS end_date),
rate_at AS (SELECT location, min(value) AS rate FROM r
            WHERE date = {end_sql} AND value IS NOT NULL GROUP BY location),
a AS (SELECT currency, country, code FROM currencies WHERE {anchor_filter}),
p AS ({prices}),
m AS (SELECT p.pair, p0, p1, a.country AS anchor,
        CASE WHEN substr(p.pair, 4, 3) = a.currency THEN 'quote' ELSE 'base' END AS side
      FROM p JOIN a ON substr(p.pair, 1, 3) = a.currency OR substr(p.pair, 4, 3) = a.currency),
x AS (SELECT anchor, pair, side, p0, p1,
        CASE WHEN side = 'quote' THEN substr(pair, 1, 3) ELSE substr(pair, 4, 3) END AS cur,
        CASE WHEN p0 IS NULL OR p1 IS NULL OR p0 = 0 THEN NULL
             ELSE (p1 - p0) / p0 * 100 END AS pct
      FROM m)
SELECT a.country AS anchor, NULL::VARCHAR AS pair, a.country, 0.0::DOUBLE AS percent_change,
       a.code, (SELECT rate FROM rate_at WHERE location = a.country) AS interest_rate
FROM a
UNION ALL
SELECT x.anchor, x.pair, c.country,
       CASE WHEN side = 'quote' THEN pct ELSE {other} END AS percent_change,
       c.code, ra.rate AS interest_rate
FROM x LEFT JOIN currencies c ON c.currency = x.cur
       LEFT JOIN rate_at ra ON ra.location = c.code
"""


def _without_anchor(sql: str) -> str:
    return f"SELECT pair, country, percent_change, code, interest_rate FROM ({sql})"


# DuckDB: the flagship with the default anchor USA.
RELATIVE_STRENGTH_SQL = _without_anchor(strength_sql())

# DuckDB: the flagship with as-of prices.
RELATIVE_STRENGTH_ASOF_SQL = _without_anchor(strength_sql(match="asof"))

# DuckDB: the flagship with the true (reciprocal) move when the anchor is the base.
RELATIVE_STRENGTH_RECIPROCAL_SQL = _without_anchor(strength_sql(orientation="reciprocal"))

# DuckDB: the flagship for every anchor country.
RELATIVE_STRENGTH_ALL_ANCHORS_SQL = strength_sql(anchor_filter="TRUE")

# DuckDB: the flagship over the stored daily table and the window 2016-06-01 to 2017-06-01.
RELATIVE_STRENGTH_WINDOW_SQL = _without_anchor(
    strength_sql(
        daily_sql=DEDUPE_DAILY_KEYS_SQL,
        start_sql="DATE '2016-06-01'",
        end_sql="DATE '2017-06-01'",
    )
)

# DuckDB: the map view of the flagship.
STRENGTH_MAP_SQL = f"""
SELECT pair, country, code, percent_change,
       CASE WHEN percent_change > 0 THEN 'gain' WHEN percent_change < 0 THEN 'loss'
            WHEN percent_change = 0 THEN 'flat' END AS gain_or_loss
FROM ({RELATIVE_STRENGTH_SQL})
"""


# DuckDB: month-by-month as-of relative strength against USA.
RELATIVE_STRENGTH_BY_MONTH_SQL = f"""
WITH d AS ({LISTED_DAILY_QUOTES_SQL}),
r AS ({LOAD_RATES_SQL}),
b AS (SELECT min(date_trunc('month', date)) AS lo, max(date_trunc('month', date)) AS hi
      FROM d WHERE date IS NOT NULL),
months AS (SELECT CAST(m AS DATE) AS s, CAST(m + INTERVAL 1 MONTH AS DATE) AS e
           FROM b, generate_series(b.lo, b.hi - INTERVAL 1 MONTH, INTERVAL 1 MONTH) t(m)),
a AS (SELECT currency, country, code FROM currencies WHERE country = 'USA'),
k AS (SELECT DISTINCT pair FROM d),
p AS (SELECT months.s, months.e, k.pair,
        (SELECT avg_ask FROM d d2 WHERE d2.pair = k.pair AND d2.date <= months.s
         ORDER BY d2.date DESC LIMIT 1) AS p0,
        (SELECT avg_ask FROM d d2 WHERE d2.pair = k.pair AND d2.date <= months.e
         ORDER BY d2.date DESC LIMIT 1) AS p1
      FROM months, k),
rate_at AS (SELECT location, date, min(value) AS rate FROM r
            WHERE value IS NOT NULL AND date IS NOT NULL GROUP BY location, date),
x AS (SELECT p.s, p.e, p.pair, p0, p1,
        CASE WHEN substr(p.pair, 4, 3) = a.currency THEN 'quote' ELSE 'base' END AS side,
        CASE WHEN p0 IS NULL OR p1 IS NULL OR p0 = 0 THEN NULL ELSE (p1 - p0) / p0 * 100 END AS pct
      FROM p JOIN a ON substr(p.pair, 1, 3) = a.currency OR substr(p.pair, 4, 3) = a.currency)
SELECT strftime(months.s, '%Y%m') AS month, NULL::VARCHAR AS pair, a.country,
       0.0::DOUBLE AS percent_change, a.code, ra.rate AS interest_rate
FROM months CROSS JOIN a LEFT JOIN rate_at ra ON ra.location = a.country AND ra.date = months.e
UNION ALL
SELECT strftime(x.s, '%Y%m'), x.pair, c.country,
       CASE WHEN side = 'quote' THEN pct ELSE 0 - pct END, c.code, ra.rate
FROM x LEFT JOIN currencies c
       ON c.currency = CASE WHEN side = 'quote' THEN substr(x.pair, 1, 3) ELSE substr(x.pair, 4, 3) END
     LEFT JOIN rate_at ra ON ra.location = c.code AND ra.date = x.e
"""

# DuckDB: the flagship with each pair's mean spread over the same window.
RELATIVE_STRENGTH_SPREAD_SQL = f"""
WITH w AS ({RATE_WINDOW_SQL}),
spreads AS (
  SELECT pair, avg((ask::DOUBLE - bid::DOUBLE) / ask::DOUBLE * 100) AS spread_percent
  FROM ({SCAN_TICKS_SQL}), w
  WHERE date BETWEEN start_date AND end_date AND bid IS NOT NULL AND ask <> 0
  GROUP BY pair)
SELECT s.*, spread_percent FROM ({RELATIVE_STRENGTH_SQL}) s LEFT JOIN spreads ON s.pair = spreads.pair
"""
