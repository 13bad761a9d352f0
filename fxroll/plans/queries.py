"""Named analytical queries over a data folder: each takes (spark, tables_dir) -> DataFrame.

These are the read-only questions of the dashboard and of data quality; jobs that write tables
live in fxroll.plans.jobs (named, over a data folder) and fxroll.plans.loads (over DataFrames).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxroll.operators import intraday, lookups, series
from fxroll.operators import strength as st
from fxroll.operators.ordering import asc_nulls_last, with_global_position, with_group_position
from fxroll.operators.quotes import daily_quotes, dedupe_daily_keys
from fxroll.operators.rates import (
    dedupe_rates,
    rate_history,
    rate_on_date,
    rate_window,
    window_bounds,
)
from fxroll.plans.inputs import Tables
from fxroll.schemas import DAILY_STAT_COLUMNS
from fxroll.session import materialize
from fxroll.sources.ticks import scan_tick_range

DEFAULT_ANCHOR = "USA"


def scan_ticks_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed tick rows of every validly named landed file."""
    return Tables(spark, tables_dir).ticks()


def scan_tick_range_query(
    spark: SparkSession,
    tables_dir: str,
    pairs=("EURUSD", "USDJPY"),
    months=("201901", "201902"),
) -> DataFrame:
    """Tick rows of chosen pairs and months only."""
    return scan_tick_range(Tables(spark, tables_dir).tick_lines(), pairs, months)


def scan_pair_list_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned, de-duplicated list of pairs to load."""
    return Tables(spark, tables_dir).pairs()


def daily_quotes_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily bid/ask statistics per pair and date over every validly named tick file."""
    return daily_quotes(Tables(spark, tables_dir).ticks())


def rates_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rate table derived from the export (what the rate load writes)."""
    return Tables(spark, tables_dir).rates()


def dedupe_daily_keys_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored daily table reduced to one row per pair and date."""
    return dedupe_daily_keys(Tables(spark, tables_dir).fx_daily())


def dedupe_rates_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rate table reduced to one value per location and month."""
    return dedupe_rates(Tables(spark, tables_dir).rates())


def rate_window_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship's comparison window from the rate dates."""
    return rate_window(Tables(spark, tables_dir).rates())


def rate_history_query(spark: SparkSession, tables_dir: str, locations=("USA",)) -> DataFrame:
    """Full monthly rate history of the chosen economies."""
    return rate_history(Tables(spark, tables_dir).rates(), locations)


def rate_on_date_query(
    spark: SparkSession, tables_dir: str, location: str = "USA", date: str = "2020-10-01"
) -> DataFrame:
    """One economy's interest rate for one month."""
    return rate_on_date(Tables(spark, tables_dir).rates(), location, date)


def _window_daily(t: Tables):
    """The rate window and the listed pairs' daily rows on its two dates (see Tables.daily_on)."""
    s, e = window_bounds(rate_window(t.rates()))
    return s, e, t.daily_on(s, e)


def relative_strength_query(
    spark: SparkSession, tables_dir: str, anchor: str = DEFAULT_ANCHOR
) -> DataFrame:
    """Flagship: each counterpart currency's change against the anchor over the rate window.

    Exact-date prices need only the two window days, so only those days' lines are parsed.
    """
    t = Tables(spark, tables_dir)
    s, e, daily = _window_daily(t)
    return st.relative_strength(daily, t.rates(), t.currencies(), anchor, start=s, end=e)


def relative_strength_spread_query(
    spark: SparkSession, tables_dir: str, anchor: str = DEFAULT_ANCHOR
) -> DataFrame:
    """Flagship with each pair's mean bid-ask spread, to tell real moves from illiquid quotes."""
    t = Tables(spark, tables_dir)
    s, e, daily = _window_daily(t)
    strength = st.relative_strength(daily, t.rates(), t.currencies(), anchor, start=s, end=e)
    return strength.join(st.mean_spreads(t.listed_ticks(), s, e), "pair", "left")


def relative_strength_asof_query(
    spark: SparkSession, tables_dir: str, anchor: str = DEFAULT_ANCHOR
) -> DataFrame:
    """Flagship with as-of prices on the window dates."""
    t = Tables(spark, tables_dir)
    return st.relative_strength(t.daily(), t.rates(), t.currencies(), anchor, match="asof")


def strength_matrix_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every currency's change against every other, through cross rates where needed."""
    t = Tables(spark, tables_dir)
    return st.strength_matrix(materialize(t.daily(), "fresh-daily"), t.rates(), t.currencies())


def quote_gaps_query(spark: SparkSession, tables_dir: str, hours: int = 72) -> DataFrame:
    """Stretches in which a pair had no quotes for longer than a weekend."""
    return intraday.quote_gaps(Tables(spark, tables_dir).ticks(), int(hours))


def relative_strength_reciprocal_query(
    spark: SparkSession, tables_dir: str, anchor: str = DEFAULT_ANCHOR
) -> DataFrame:
    """Flagship reporting the true move where the anchor's currency is the pair's base."""
    t = Tables(spark, tables_dir)
    s, e, daily = _window_daily(t)
    return st.relative_strength(
        daily, t.rates(), t.currencies(), anchor, start=s, end=e, orientation="reciprocal"
    )


def relative_strength_all_anchors_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship with every country of the currency dimension as anchor."""
    t = Tables(spark, tables_dir)
    s, e, daily = _window_daily(t)
    return st.relative_strength_all_anchors(daily, t.rates(), t.currencies(), start=s, end=e)


def relative_strength_window_query(
    spark: SparkSession,
    tables_dir: str,
    anchor: str = DEFAULT_ANCHOR,
    start: str = "2016-06-01",
    end: str = "2017-06-01",
) -> DataFrame:
    """Flagship over an explicit window on the stored daily table (history before the ticks)."""
    t = Tables(spark, tables_dir)
    daily = dedupe_daily_keys(t.fx_daily())
    return st.relative_strength(daily, t.rates(), t.currencies(), anchor, start=start, end=end)


def relative_strength_by_month_query(
    spark: SparkSession, tables_dir: str, anchor: str = DEFAULT_ANCHOR
) -> DataFrame:
    """Month-by-month as-of relative strength against the anchor over the tick span."""
    t = Tables(spark, tables_dir)
    return st.relative_strength_by_month(t.daily(), t.rates(), t.currencies(), anchor)


def strength_map_query(
    spark: SparkSession, tables_dir: str, anchor: str = DEFAULT_ANCHOR
) -> DataFrame:
    """Map view of the flagship with gain/loss labels."""
    return st.strength_map(relative_strength_query(spark, tables_dir, anchor))


def relevant_pairs_query(
    spark: SparkSession, tables_dir: str, anchor: str = DEFAULT_ANCHOR
) -> DataFrame:
    """Loaded pairs that quote the anchor country's currency, as base or as quote."""
    t = Tables(spark, tables_dir)
    return st.relevant_pairs(t.loaded_pairs(), t.currencies(), anchor)


def endpoint_prices_query(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    """Each loaded pair's mean ask on the window's start and end dates (default: rate window)."""
    t = Tables(spark, tables_dir)
    s, e = window_bounds(rate_window(t.rates()))
    s = s if start is None else F.lit(start).cast("date")
    e = e if end is None else F.lit(end).cast("date")
    return st.endpoint_prices(t.daily_on(s, e), s, e)


def pair_rates_on_date_query(spark: SparkSession, tables_dir: str, date=None) -> DataFrame:
    """Each loaded pair's base and quote economies with their rates on one date."""
    t = Tables(spark, tables_dir)
    d = window_bounds(rate_window(t.rates()))[1] if date is None else date
    return lookups.pair_rates_on_date(t.loaded_pairs(), t.currencies(), t.rates(), d)


def price_on_date_query(
    spark: SparkSession, tables_dir: str, pair: str = "EURUSD", date: str = "2020-10-01"
) -> DataFrame:
    """A pair's mean ask on one day from the listed pairs' daily quotes (that day's lines only)."""
    t = Tables(spark, tables_dir)
    return lookups.price_on_date(t.daily_on(F.lit(date).cast("date")), pair, date)


def pair_countries_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each listed pair's base and quote currency and economy."""
    t = Tables(spark, tables_dir)
    return lookups.pair_countries(t.pairs(), t.currencies())


def pair_codes_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each listed pair's base and quote map codes."""
    t = Tables(spark, tables_dir)
    return lookups.pair_codes(t.pairs(), t.currencies())


def date_extent_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last date of stored prices and of rates."""
    t = Tables(spark, tables_dir)
    return lookups.date_extent(t.fx_daily(), t.rates())


def default_pair_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The alphabetically first stored pair."""
    return lookups.default_pair(Tables(spark, tables_dir).fx_daily())


def pair_options_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard pair options."""
    return lookups.pair_options(Tables(spark, tables_dir).fx_daily())


def rated_countries_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Currency and map code of every economy with interest rates; nulls show what the dimension lacks."""
    t = Tables(spark, tables_dir)
    return lookups.rated_countries(t.rates(), t.currencies())


def country_options_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard anchor-country options."""
    return lookups.country_options(Tables(spark, tables_dir).currencies())


def price_series_query(
    spark: SparkSession, tables_dir: str, pairs=("EURUSD", "GBPUSD")
) -> DataFrame:
    """Long-form daily mean bid and ask series of chosen pairs."""
    return series.price_series(Tables(spark, tables_dir).fx_daily(), pairs)


def price_series_range_query(
    spark: SparkSession, tables_dir: str, pairs=("EURUSD", "GBPUSD"), preset: str = "1Y"
) -> DataFrame:
    """Price series cut to a trailing preset counted back from the whole table's last date."""
    fx = Tables(spark, tables_dir).fx_daily()
    return series.trailing_range(series.price_series(fx, pairs), series.latest_date(fx), preset)


def pair_rate_series_query(
    spark: SparkSession, tables_dir: str, pairs=("EURUSD", "USDJPY")
) -> DataFrame:
    """Rate history of each chosen pair's base and quote economies."""
    t = Tables(spark, tables_dir)
    return series.pair_rate_series(series.chosen_pairs(spark, pairs), t.currencies(), t.rates())


def pair_rate_series_range_query(
    spark: SparkSession, tables_dir: str, pairs=("EURUSD", "USDJPY"), preset: str = "1Y"
) -> DataFrame:
    """Pair rate series cut to a trailing preset counted back from the rate table's last date."""
    t = Tables(spark, tables_dir)
    rates = t.rates()
    rows = series.pair_rate_series(series.chosen_pairs(spark, pairs), t.currencies(), rates)
    return series.trailing_range(rows, series.latest_date(rates), preset)


def pair_rate_differential_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly base-minus-quote interest-rate differential of each listed pair."""
    t = Tables(spark, tables_dir)
    economies = lookups.pair_countries(t.pairs(), t.currencies())
    return series.pair_rate_differential(economies, dedupe_rates(t.rates()))


def sort_daily_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored daily table in pair, date, statistics order, each row with its position."""
    fx = Tables(spark, tables_dir).fx_daily()
    order = [F.col("pair").asc_nulls_last(), F.col("date").asc_nulls_last()]
    return with_global_position(fx, order + asc_nulls_last(DAILY_STAT_COLUMNS))


def sort_ticks_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every tick row in time order, each with its position."""
    ticks = Tables(spark, tables_dir).ticks().select("pair", "date", "timestamp", "bid", "ask")
    order = asc_nulls_last(["date", "timestamp", "pair", "bid", "ask"])
    return with_global_position(ticks, order)


def lookup_pair_daily_query(spark: SparkSession, tables_dir: str, pairs=("EURUSD",)) -> DataFrame:
    """Stored daily rows of chosen pairs in date order, numbered per pair."""
    fx = Tables(spark, tables_dir).fx_daily().where(F.col("pair").isin(list(pairs)))
    order = asc_nulls_last(["date"] + DAILY_STAT_COLUMNS)
    return with_group_position(fx, ["pair"], order)
