"""Long-form chart series: daily prices and the rates of each pair's economies, with presets."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxroll.functions.pairs import base_currency, quote_currency, series_label
from fxroll.operators.lookups import PAIR_COUNTRIES_SQL
from fxroll.sources.rates import LOAD_RATES_SQL

# Trailing range presets of the charts, in months; ALL keeps everything.
RANGE_PRESETS = {"6M": 6, "1Y": 12, "3Y": 36, "5Y": 60, "10Y": 120, "ALL": None}


def price_series(fx_daily: DataFrame, pairs: Iterable[str]) -> DataFrame:
    """Two rows per stored row of a chosen pair: side 'Bid' (avg_bid) and 'Ask' (avg_ask)."""
    chosen = list(pairs)
    sides = F.array(
        F.struct(F.lit("Bid").alias("side"), F.col("avg_bid").alias("value")),
        F.struct(F.lit("Ask").alias("side"), F.col("avg_ask").alias("value")),
    )
    rows = fx_daily.where(F.col("pair").isin(chosen)).select(
        "pair", "date", F.explode(sides).alias("_s")
    )
    return rows.select(
        "pair",
        F.col("_s.side").alias("side"),
        series_label("pair", F.col("_s.side")).alias("label"),
        "date",
        F.col("_s.value").alias("value"),
    )


def trailing_range(series: DataFrame, latest: Column, preset: str = "1Y") -> DataFrame:
    """Keep rows dated on or after latest minus the preset's months; ALL keeps every row.

    add_months keeps the day of the month, or takes the month's last day when it is shorter.
    Null dates are dropped except under ALL.
    """
    if preset not in RANGE_PRESETS:
        raise ValueError(f"preset must be one of {sorted(RANGE_PRESETS)}, not {preset!r}")
    months = RANGE_PRESETS[preset]
    if months is None:
        return series
    return series.where(F.col("date") >= F.add_months(latest, -months))


def latest_date(df: DataFrame) -> Column:
    """The latest non-null date of a whole table, as a scalar subquery."""
    return df.agg(F.max("date")).scalar()


def chosen_pairs(spark, pairs: Iterable[str]) -> DataFrame:
    """The pairs chosen by a caller, as a one-column DataFrame."""
    return spark.createDataFrame([(p,) for p in pairs], "pair string")


def pair_rate_series(chosen: DataFrame, currencies: DataFrame, rates: DataFrame) -> DataFrame:
    """Rate rows of each chosen pair's base and quote economies: pair, side, location, date, value."""
    sides = chosen.select(
        "pair",
        F.explode(
            F.array(
                F.struct(F.lit("base").alias("side"), base_currency("pair").alias("currency")),
                F.struct(F.lit("quote").alias("side"), quote_currency("pair").alias("currency")),
            )
        ).alias("_s"),
    ).select("pair", "_s.side", "_s.currency")
    economies = sides.join(currencies.select("currency", "country"), "currency")
    return economies.join(rates, economies["country"] == rates["location"]).select(
        "pair", "side", "location", "date", "value"
    )


def pair_rate_differential(pair_economies: DataFrame, deduped_rates: DataFrame) -> DataFrame:
    """Monthly base-minus-quote rate differential of each pair with two known economies.

    pair_economies: (pair, base_country, quote_country). deduped_rates: one value per location and
    date. One row per pair and non-null date on which either economy has a rate row.
    """
    known = pair_economies.where(
        F.col("base_country").isNotNull() & F.col("quote_country").isNotNull()
    )
    sides = known.select(
        "pair",
        F.explode(
            F.array(
                F.struct(F.lit("base").alias("side"), F.col("base_country").alias("location")),
                F.struct(F.lit("quote").alias("side"), F.col("quote_country").alias("location")),
            )
        ).alias("_s"),
    ).select("pair", "_s.side", "_s.location")
    dated = deduped_rates.where(F.col("date").isNotNull())
    joined = sides.join(dated, "location")
    wide = joined.groupBy("pair", "date").agg(
        F.max(F.when(F.col("side") == "base", F.col("value"))).alias("base_rate"),
        F.max(F.when(F.col("side") == "quote", F.col("value"))).alias("quote_rate"),
    )
    return wide.select(
        "pair",
        "date",
        "base_rate",
        "quote_rate",
        (F.col("base_rate").cast("double") - F.col("quote_rate").cast("double")).alias("differential"),
    )


# ---- DuckDB checks -------------------------------------------------------------------------


def _price_series_sql(pairs: tuple[str, ...] = ("EURUSD", "GBPUSD")) -> str:
    chosen = ", ".join(f"'{p}'" for p in pairs)
    return f"""
SELECT pair, 'Bid' AS side, pair || ' Bid' AS label, date, avg_bid AS value
FROM fx_daily WHERE pair IN ({chosen})
UNION ALL
SELECT pair, 'Ask' AS side, pair || ' Ask' AS label, date, avg_ask AS value
FROM fx_daily WHERE pair IN ({chosen})
"""


# DuckDB: the default price series (EURUSD and GBPUSD).
PRICE_SERIES_SQL = _price_series_sql()

# DuckDB: the default price series cut to the default 1Y preset.
PRICE_SERIES_RANGE_SQL = f"""
SELECT * FROM ({PRICE_SERIES_SQL})
WHERE date >= (SELECT max(date) FROM fx_daily) - INTERVAL 12 MONTH
"""


def _pair_rate_series_sql(pairs: tuple[str, ...] = ("EURUSD", "USDJPY")) -> str:
    chosen = " UNION ALL ".join(f"SELECT '{p}' AS pair" for p in pairs)
    return f"""
WITH chosen AS ({chosen}),
sides AS (
  SELECT pair, 'base' AS side, substr(pair, 1, 3) AS currency FROM chosen
  UNION ALL SELECT pair, 'quote', substr(pair, 4, 3) FROM chosen)
SELECT s.pair, s.side, r.location, r.date, r.value
FROM sides s JOIN currencies c ON c.currency = s.currency
JOIN ({LOAD_RATES_SQL}) r ON r.location = c.country
"""


# DuckDB: the default pair rate series (EURUSD and USDJPY).
PAIR_RATE_SERIES_SQL = _pair_rate_series_sql()

# DuckDB: the default pair rate series cut to the default 1Y preset.
PAIR_RATE_SERIES_RANGE_SQL = f"""
SELECT * FROM ({PAIR_RATE_SERIES_SQL})
WHERE date >= (SELECT max(date) FROM ({LOAD_RATES_SQL})) - INTERVAL 12 MONTH
"""


# DuckDB: monthly base-minus-quote rate differential of listed pairs.
PAIR_RATE_DIFFERENTIAL_SQL = f"""
WITH pc AS (SELECT * FROM ({PAIR_COUNTRIES_SQL})
            WHERE base_country IS NOT NULL AND quote_country IS NOT NULL),
dr AS (SELECT location, date, min(value) AS value FROM ({LOAD_RATES_SQL})
       WHERE date IS NOT NULL GROUP BY location, date),
keys AS (
  SELECT pc.pair, dr.date FROM pc JOIN dr ON dr.location = pc.base_country
  UNION
  SELECT pc.pair, dr.date FROM pc JOIN dr ON dr.location = pc.quote_country)
SELECT k.pair, k.date, b.value AS base_rate, q.value AS quote_rate,
       CAST(b.value AS DOUBLE) - CAST(q.value AS DOUBLE) AS differential
FROM keys k JOIN pc ON pc.pair = k.pair
LEFT JOIN dr b ON b.location = pc.base_country AND b.date = k.date
LEFT JOIN dr q ON q.location = pc.quote_country AND q.date = k.date
"""
