"""Dimension lookups and dashboard pickers: pair -> economies, codes, options, extents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxroll.functions.pairs import base_currency, quote_currency
from fxroll.operators.quotes import LISTED_DAILY_QUOTES_SQL as _D
from fxroll.operators.rates import RATE_WINDOW_SQL as _W
from fxroll.operators.rates import rate_lookup
from fxroll.sources.rates import LOAD_RATES_SQL as _R
from fxroll.sources.pairs import SCAN_PAIR_LIST_SQL


def _split(pairs: DataFrame) -> DataFrame:
    return pairs.select(
        "pair", base_currency("pair").alias("base"), quote_currency("pair").alias("quote")
    )


def pair_countries(pairs: DataFrame, currencies: DataFrame) -> DataFrame:
    """(pair, base, quote, base_country, quote_country); unknown currencies give null countries."""
    b = currencies.select(F.col("currency").alias("base"), F.col("country").alias("base_country"))
    q = currencies.select(F.col("currency").alias("quote"), F.col("country").alias("quote_country"))
    return (
        _split(pairs)
        .join(b, "base", "left")
        .join(q, "quote", "left")
        .select("pair", "base", "quote", "base_country", "quote_country")
    )


def pair_codes(pairs: DataFrame, currencies: DataFrame) -> DataFrame:
    """(pair, base_code, quote_code): map codes of the pair's two economies."""
    b = currencies.select(F.col("currency").alias("base"), F.col("code").alias("base_code"))
    q = currencies.select(F.col("currency").alias("quote"), F.col("code").alias("quote_code"))
    return (
        _split(pairs)
        .join(b, "base", "left")
        .join(q, "quote", "left")
        .select("pair", "base_code", "quote_code")
    )


def country_currency(countries: DataFrame, currencies: DataFrame) -> DataFrame:
    """(country, currency) for each country; null when the country is not in the dimension."""
    return countries.select("country").join(
        currencies.select("country", "currency"), "country", "left"
    )


def country_code(countries: DataFrame, currencies: DataFrame) -> DataFrame:
    """(country, code): the map code of each country (the euro area maps to one member)."""
    return countries.select("country").join(currencies.select("country", "code"), "country", "left")


def rated_countries(rates: DataFrame, currencies: DataFrame) -> DataFrame:
    """(country, currency, code) of every economy with interest rates; null where the dimension lacks it."""
    countries = rates.select(F.col("location").alias("country")).where("country IS NOT NULL").distinct()
    return country_currency(countries, currencies).join(country_code(countries, currencies), "country")


def pair_rates_on_date(pairs: DataFrame, currencies: DataFrame, rates: DataFrame, date) -> DataFrame:
    """Each pair's base and quote economies with their smallest non-null rate on one date."""
    d = date if not isinstance(date, str) else F.lit(date).cast("date")
    at = rate_lookup(rates).where(F.col("date") == d)
    b = at.select(F.col("location").alias("base_country"), F.col("rate").alias("base_rate"))
    q = at.select(F.col("location").alias("quote_country"), F.col("rate").alias("quote_rate"))
    return (
        pair_countries(pairs, currencies)
        .join(b, "base_country", "left")
        .join(q, "quote_country", "left")
        .select("pair", "base_country", "quote_country", "base_rate", "quote_rate")
    )


def price_on_date(daily: DataFrame, pair: str, date) -> DataFrame:
    """One row: a pair's avg_ask on one day, null when there is no such daily row."""
    d = F.lit(date).cast("date")
    found = daily.where((F.col("pair") == pair) & (F.col("date") == d)).agg(
        F.max("avg_ask").alias("avg_ask")
    )
    return found.select(F.lit(pair).alias("pair"), d.alias("date"), "avg_ask")


def date_extent(fx_daily: DataFrame, rates: DataFrame) -> DataFrame:
    """First and last non-null date of the stored prices and of the rates, one row each."""
    prices = fx_daily.agg(F.min("date").alias("min_date"), F.max("date").alias("max_date"))
    rate_dates = rates.agg(F.min("date").alias("min_date"), F.max("date").alias("max_date"))
    return prices.select(F.lit("prices").alias("series"), "*").unionByName(
        rate_dates.select(F.lit("rates").alias("series"), "*")
    )


def default_pair(fx_daily: DataFrame) -> DataFrame:
    """The alphabetically first stored pair; no row for an empty table."""
    return fx_daily.agg(F.min("pair").alias("pair")).where(F.col("pair").isNotNull())


def pair_options(fx_daily: DataFrame) -> DataFrame:
    """One (label, value) option per distinct stored pair."""
    return fx_daily.select("pair").distinct().select(
        F.col("pair").alias("label"), F.col("pair").alias("value")
    )


def country_options(currencies: DataFrame) -> DataFrame:
    """One (label, value) option per distinct country of the currency dimension."""
    return currencies.select("country").distinct().select(
        F.col("country").alias("label"), F.col("country").alias("value")
    )


# DuckDB: pair countries of the cleaned pair list.
PAIR_COUNTRIES_SQL = f"""
SELECT p.pair, substr(p.pair, 1, 3) AS base, substr(p.pair, 4, 3) AS quote,
       b.country AS base_country, q.country AS quote_country
FROM ({SCAN_PAIR_LIST_SQL}) p
LEFT JOIN currencies b ON b.currency = substr(p.pair, 1, 3)
LEFT JOIN currencies q ON q.currency = substr(p.pair, 4, 3)
"""

# DuckDB: pair map codes of the cleaned pair list.
PAIR_CODES_SQL = f"""
SELECT p.pair, b.code AS base_code, q.code AS quote_code
FROM ({SCAN_PAIR_LIST_SQL}) p
LEFT JOIN currencies b ON b.currency = substr(p.pair, 1, 3)
LEFT JOIN currencies q ON q.currency = substr(p.pair, 4, 3)
"""

# DuckDB: stored-table pickers.
DEFAULT_PAIR_SQL = "SELECT min(pair) AS pair FROM fx_daily HAVING min(pair) IS NOT NULL"
PAIR_OPTIONS_SQL = "SELECT DISTINCT pair AS label, pair AS value FROM fx_daily"
COUNTRY_OPTIONS_SQL = "SELECT DISTINCT country AS label, country AS value FROM currencies"


# DuckDB: currency and map code of every economy with interest rates.
RATED_COUNTRIES_SQL = f"""
SELECT country, currency, code
FROM (SELECT DISTINCT location AS country FROM ({_R}) WHERE location IS NOT NULL) LEFT JOIN currencies USING (country)
"""


# DuckDB: each loaded pair's avg_ask on the rate window's start and end dates.
ENDPOINT_PRICES_SQL = f"""
WITH d AS ({_D}), w AS ({_W})
SELECT pair,
  max(CASE WHEN date = (SELECT start_date FROM w) THEN avg_ask END) AS start_value,
  max(CASE WHEN date = (SELECT end_date FROM w) THEN avg_ask END) AS end_value
FROM d GROUP BY pair
"""

# DuckDB: loaded pairs quoting the default anchor's currency (USA).
RELEVANT_PAIRS_SQL = f"""
WITH d AS (SELECT DISTINCT pair FROM ({_D})),
c AS (SELECT min(currency) AS cur FROM currencies WHERE country = 'USA')
SELECT pair, CASE WHEN substr(pair, 1, 3) = c.cur THEN 'base' ELSE 'quote' END AS side
FROM d, c WHERE substr(pair, 1, 3) = c.cur OR substr(pair, 4, 3) = c.cur
"""

# DuckDB: each loaded pair's economies and their rates on the window's end date.
PAIR_RATES_ON_DATE_SQL = f"""
WITH d AS (SELECT DISTINCT pair FROM ({_D})), w AS ({_W}),
rate_at AS (SELECT location, min(value) AS rate FROM ({_R})
       WHERE date = (SELECT end_date FROM w) AND value IS NOT NULL GROUP BY location)
SELECT d.pair, b.country AS base_country, q.country AS quote_country,
       rb.rate AS base_rate, rq.rate AS quote_rate
FROM d LEFT JOIN currencies b ON b.currency = substr(d.pair, 1, 3)
       LEFT JOIN currencies q ON q.currency = substr(d.pair, 4, 3)
       LEFT JOIN rate_at rb ON rb.location = b.country
       LEFT JOIN rate_at rq ON rq.location = q.country
"""

# DuckDB: the default price lookup (EURUSD on 2020-10-01).
PRICE_ON_DATE_SQL = f"""
SELECT 'EURUSD' AS pair, DATE '2020-10-01' AS date,
  (SELECT max(avg_ask) FROM ({_D}) WHERE pair = 'EURUSD' AND date = DATE '2020-10-01') AS avg_ask
"""

# DuckDB: first and last dates of stored prices and of rates.
DATE_EXTENT_SQL = f"""
SELECT 'prices' AS series, min(date) AS min_date, max(date) AS max_date FROM fx_daily
UNION ALL
SELECT 'rates', min(date), max(date) FROM ({_R})
"""
