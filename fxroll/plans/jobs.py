"""Named write jobs over a data folder: each takes (spark, tables_dir) and returns its output.

Outputs go to the folder given as out_dir, or to a fresh folder under the session's output root
(spark.fxroll.outputDir, else beside spark.checkpoint.dir) when none is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxroll.operators import deliveries, intraday, price_ranges, quality, research
from fxroll.operators.rates import dedupe_rates
from fxroll.plans import loads, queries
from fxroll.plans.inputs import Tables
from fxroll.session import materialize, new_output_dir
from fxroll.sources.archives import archive_check, archive_lines, archive_summary


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return out_dir.rstrip("/") if out_dir else new_output_dir(spark, name)


def _whole_history(t: Tables) -> DataFrame:
    """The stored daily rows brought up to date with those of the landed ticks."""
    return loads.merged_daily(t.fx_daily(), materialize(t.daily(), "fresh-daily"))


def load_daily_job(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    first_month: str | None = None,
    last_month: str | None = None,
) -> DataFrame:
    """Load listed pairs' tick files into <out_dir>/fx_daily_by_file."""
    t = Tables(spark, tables_dir)
    path = _out(spark, out_dir, "load_daily") + "/fx_daily_by_file"
    return loads.load_daily(
        spark, t.tick_lines(), t.read("pair_list"), path, first_month, last_month
    )


def load_rates_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replace <out_dir>/rates with the rate export."""
    t = Tables(spark, tables_dir)
    path = _out(spark, out_dir, "load_rates") + "/rates"
    return loads.load_rates(spark, t.read("rate_rows"), path)


def load_all_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Daily load and rate load in one run, with the row counts each wrote."""
    t = Tables(spark, tables_dir)
    root = _out(spark, out_dir, "load_all")
    return loads.load_all(
        spark,
        t.tick_lines(),
        t.read("pair_list"),
        t.read("rate_rows"),
        root + "/fx_daily_by_file",
        root + "/rates",
    )


def store_daily_by_pair_job(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Copy the stored daily table into the by-pair, date-sorted layout at <out_dir>/fx_daily."""
    path = _out(spark, out_dir, "store_daily_by_pair") + "/fx_daily"
    return loads.store_daily_by_pair(spark, Tables(spark, tables_dir).fx_daily(), path)


def daily_prices_with_rates_job(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the whole daily history, stored and fresh, with both economies' rates to
    <out_dir>/daily_prices_with_rates."""
    t = Tables(spark, tables_dir)
    rows = research.daily_prices_with_rates(_whole_history(t), t.currencies(), dedupe_rates(t.rates()))
    path = _out(spark, out_dir, "daily_prices_with_rates") + "/daily_prices_with_rates"
    return loads.save_research_table(rows, path)


def rate_price_link_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pair, the correlation of monthly price changes with changes of the rate differential."""
    t = Tables(spark, tables_dir)
    return research.rate_price_link(_whole_history(t), queries.pair_rate_differential_query(spark, tables_dir))


def pair_correlation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which currency pairs move together over the whole price history, so that risks add up or cancel."""
    return research.pair_correlation(_whole_history(Tables(spark, tables_dir)))


def event_response_job(
    spark: SparkSession, tables_dir: str, events=("2016-06-24", "2020-03-11"), days: int = 30
) -> DataFrame:
    """How prices, price ranges and rates of each pair changed around global events."""
    t = Tables(spark, tables_dir)
    return research.event_response(_whole_history(t), t.currencies(), dedupe_rates(t.rates()), events, int(days))


def hourly_bars_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write hourly price bars of every pair to <out_dir>/hourly_bars, one folder per pair."""
    path = _out(spark, out_dir, "hourly_bars") + "/hourly_bars"
    return loads.save_research_table(intraday.hourly_bars(Tables(spark, tables_dir).ticks()), path)


def monthly_price_quantiles_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write a price summary per pair and day to <out_dir>/daily_price_summaries, and combine them into months."""
    path = _out(spark, out_dir, "monthly_price_quantiles") + "/daily_price_summaries"
    days = loads.write_output(price_ranges.daily_price_summaries(Tables(spark, tables_dir).ticks()), path)
    return price_ranges.price_quantiles(days, F.date_format("date", "yyyyMM").alias("month"))


def archive_landing_diff_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines lost, added or changed between the latest archives and the tick files that landed from them."""
    t = Tables(spark, tables_dir)
    archives = t.read("tick_archives")
    summary = materialize(archive_summary(archives), "archive_summary")
    chosen = materialize(loads.chosen_archives(summary), "chosen-archives")
    return deliveries.archive_landing_diff(chosen, archive_lines(archives, summary), t.tick_lines())


def load_daily_archives_job(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the latest readable archive of each listed pair and month into daily rows."""
    t = Tables(spark, tables_dir)
    root = _out(spark, out_dir, "load_daily_archives")
    return loads.load_daily_archives(
        spark,
        t.read("tick_archives"),
        t.read("pair_list"),
        root + "/fx_daily_by_file",
        root + "/quarantine",
    )


def unzip_ticks_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Tick rows of every readable archive; unreadable ones recorded in <out_dir>/quarantine."""
    root = _out(spark, out_dir, "unzip_ticks")
    return loads.unzip_ticks_with_quarantine(
        spark, Tables(spark, tables_dir).read("tick_archives"), root + "/quarantine"
    )


def archive_check_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One status row per delivered archive."""
    return archive_check(Tables(spark, tables_dir).read("tick_archives"))


def tick_quality_report_job(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Per-file landing report, written to <out_dir>/tick_quality_report beside the daily table."""
    report = quality.tick_quality_report(Tables(spark, tables_dir).tick_lines())
    return loads.write_output(report, _out(spark, out_dir, "tick_quality_report") + "/tick_quality_report")


def quarantine_ticks_job(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Lines with a problem and their reason, written to <out_dir>/quarantine_ticks."""
    rows = quality.quarantine_ticks(Tables(spark, tables_dir).tick_lines())
    return loads.write_output(rows, _out(spark, out_dir, "quarantine_ticks") + "/quarantine_ticks")
