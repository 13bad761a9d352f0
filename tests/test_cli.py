"""The command-line runner finds every named query and job and parses parameters."""

from __future__ import annotations

from fxroll.plans import cli


def test_catalogue_names():
    named = cli.catalogue()
    for name in ["relative_strength", "daily_quotes", "load_daily", "load_all", "tick_quality_report",
                 "quarantine_ticks", "store_daily_by_pair", "archive_check", "price_series_range"]:
        assert name in named


def test_parse_params():
    assert cli.parse_params(["anchor=EA19", "pairs=EURUSD,USDJPY", "preset=5Y"]) == {
        "anchor": "EA19",
        "pairs": ("EURUSD", "USDJPY"),
        "preset": "5Y",
    }


def test_runs_a_query_to_parquet(spark, sf001, out_dir):
    cli.main(["relevant_pairs", "--tables", sf001, "--param", "anchor=EA19", "--output", out_dir + "/r"])
    rows = spark.read.parquet(out_dir + "/r").collect()
    assert rows and all(r.pair.startswith("EUR") or r.pair.endswith("EUR") for r in rows)


def test_a_single_value_is_a_list_where_the_query_takes_one():
    named = cli.catalogue()
    assert cli.as_lists(named["rate_history"], {"locations": "USA"}) == {"locations": ("USA",)}
    assert cli.as_lists(named["relative_strength"], {"anchor": "USA"}) == {"anchor": "USA"}
