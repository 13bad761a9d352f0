"""Physical plans: one shuffle for the roll-up, pushdown to the scan, no Python in SQL paths."""

from __future__ import annotations

import re
from fxroll.plans import queries as q
from fxroll.plans.inputs import Tables
from fxroll.plans.loads import chosen_archives, latest_archive_rows
from fxroll.sources.archives import archive_summary
from fxroll.sources.ticks import spread_lines


CROSS_JOINS = ("CartesianProduct", "BroadcastNestedLoopJoin")


def whole_plan(df) -> str:
    """The physical plan after adaptive execution has run, subqueries included."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def plan(df) -> str:
    """The final plan of a query without subqueries, for counting its steps."""
    text = whole_plan(df)
    assert text.count("== Initial Plan ==") == 1
    return text.split("== Initial Plan ==")[0]


def test_daily_quotes_one_shuffle_no_sort(spark, sf001):
    text = plan(q.daily_quotes_query(spark, sf001))
    assert text.count("Exchange hashpartitioning") == 1
    assert "Sort [" not in text and "SortAggregate" not in text
    assert "partial_min" in text or "HashAggregate" in text


def test_scan_reads_only_needed_columns(spark, sf001):
    df = q.daily_quotes_query(spark, sf001)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<file_name:string,line:string>" in text


def test_tick_range_pushes_file_filter(spark, sf001):
    text = whole_plan(q.scan_tick_range_query(spark, sf001))
    assert "PushedFilters: [In(file_name" in text


def test_flagship_no_cross_join(spark, sf001):
    for fn in [q.relative_strength_query, q.relative_strength_all_anchors_query,
               q.relative_strength_by_month_query]:
        text = whole_plan(fn(spark, sf001))
        assert not any(join in text for join in CROSS_JOINS), fn.__name__


def test_a_cross_join_behind_a_subquery_is_seen(spark, sf001):
    df = q.relative_strength_query(spark, sf001)
    assert any(join in whole_plan(df.crossJoin(Tables(spark, sf001).currencies().select("currency"))) for join in CROSS_JOINS)


def test_no_exchange_carries_archive_bytes(spark, sf001, capsys):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        t = Tables(spark, sf001)
        summary = archive_summary(t.read("tick_archives"))
        chosen = chosen_archives(summary, t.pairs())
        rows = latest_archive_rows(t.read("tick_archives"), summary, chosen, ["EURUSD", "USDJPY"])
        rows.explain("formatted")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    carried = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", capsys.readouterr().out)
    assert carried and not any("content#" in columns for columns in carried)


def test_listed_pairs_semi_join_is_broadcast(spark, sf001):
    text = plan(Tables(spark, sf001).daily())
    assert "BroadcastHashJoin" in text and "LeftSemi" in text


def test_flagship_parses_only_window_days(spark, sf001):
    df = q.relative_strength_query(spark, sf001)
    optimized = df._jdf.queryExecution().optimizedPlan().toString()
    assert "StartsWith(line" in optimized


def test_loaded_pairs_read_file_names_only(spark, sf001):
    df = q.relevant_pairs_query(spark, sf001)
    text = whole_plan(df)
    assert "ReadSchema: struct<file_name:string>" in text
    assert "split(" not in text


def test_lines_of_one_row_group_are_spread(spark, tmp_path):
    spark.range(1000).selectExpr("'DAT_ASCII_EURUSD_T_202001.csv' AS file_name", "CAST(id AS STRING) AS line").coalesce(1).write.parquet(
        str(tmp_path / "lines")
    )
    lines = spark.read.parquet(str(tmp_path / "lines"))
    spread = spread_lines(lines, per_task=100)
    assert "RepartitionByExpression" in spread._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(spread.collect()) == sorted(lines.collect())
    assert spread_lines(lines) is lines
    assert spread_lines(lines.limit(0)).count() == 0
