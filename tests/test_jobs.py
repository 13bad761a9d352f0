"""Write jobs: round trips, idempotent reloads and the stored layout."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from conftest import collect_sorted
from fxroll.functions.ticks import tick_date
from fxroll.plans import loads
from fxroll.plans.inputs import Tables
from fxroll.schemas import RATE_ROWS


def test_load_daily_twice_equals_once(spark, odd, out_dir):
    t = Tables(spark, odd)
    path = out_dir + "/daily"
    once = collect_sorted(loads.load_daily(spark, t.tick_lines(), t.read("pair_list"), path).collect())
    twice = collect_sorted(loads.load_daily(spark, t.tick_lines(), t.read("pair_list"), path).collect())
    assert once == twice
    parts = sorted(os.listdir(path))
    assert all(p.startswith("pair=") or p.startswith("_") or p.startswith(".") for p in parts)
    month_dirs = os.listdir(os.path.join(path, "pair=EURUSD"))
    assert "file_month=201801" in month_dirs


def test_month_range_reads_and_returns_its_files_only(spark, odd, out_dir):
    t = Tables(spark, odd)
    path = out_dir + "/daily"
    full = loads.load_daily(spark, t.tick_lines(), t.read("pair_list"), path).count()
    part = loads.daily_load_rows(t.tick_lines(), t.read("pair_list"), "201901", "201903")
    months = {r.file_month for r in part.select("file_month").distinct().collect()}
    assert months == {"201901", "201902", "201903"}
    again = loads.load_daily(spark, t.tick_lines(), t.read("pair_list"), path, "201901", "201903")
    assert collect_sorted(again.collect()) == collect_sorted(part.collect())
    assert loads.read_daily_partitions(spark, path).count() == full
    assert "PushedFilters: [In(file_name" in part._jdf.queryExecution().executedPlan().toString()


def test_load_counts_leave_out_pairs_no_longer_listed(spark, out_dir):
    lines = spark.createDataFrame(
        [(f"DAT_ASCII_{p}_T_202001.csv", "20200102 0,1.0,1.5,0") for p in ("EURUSD", "USDJPY")],
        "file_name string, line string",
    )
    rates = spark.createDataFrame([], RATE_ROWS)
    counts = []
    for listed in (["EURUSD", "USDJPY"], ["EURUSD"]):
        pairs = spark.createDataFrame([(p,) for p in listed], "pairs string")
        got = loads.load_all(spark, lines, pairs, rates, out_dir + "/d", out_dir + "/r")
        counts.append({r.target: r.rows for r in got.collect()}["daily"])
    assert counts == [2, 1]


def test_early_years_are_dates(spark):
    texts = ["00180102 0,1,1", "00000101", "0018010a", "20190229", "+0180102"]
    rows = spark.createDataFrame(list(enumerate(texts)), "k int, t string")
    got = [r.d for r in rows.orderBy("k").select(tick_date("t").alias("d")).collect()]
    assert got == [dt.date(18, 1, 2), None, None, None, None]


def test_append_twice_appends_twice(spark, odd, out_dir):
    t = Tables(spark, odd)
    stored = out_dir + "/stored"
    base = loads.append_daily(spark, t.fx_daily(), stored).count()
    fresh = loads.daily_load_rows(t.tick_lines(), t.read("pair_list")).drop("file_month")
    n = fresh.count()
    assert loads.append_daily(spark, fresh, stored).count() == base + n
    assert loads.append_daily(spark, fresh, stored).count() == base + 2 * n


def test_merge_is_idempotent_and_unique(spark, odd, out_dir):
    t = Tables(spark, odd)
    stored = out_dir + "/stored"
    loads.append_daily(spark, t.fx_daily(), stored)
    first = collect_sorted(loads.merge_daily_history(spark, t.daily(), stored).collect())
    second = collect_sorted(loads.merge_daily_history(spark, t.daily(), stored).collect())
    assert first == second
    keys = [(r[0], r[1]) for r in first]
    assert len(keys) == len(set(keys))


def test_reload_month_is_idempotent(spark, odd, out_dir):
    t = Tables(spark, odd)
    stored = out_dir + "/stored"
    loads.append_daily(spark, t.fx_daily(), stored)
    first = collect_sorted(loads.reload_daily_month(spark, t.tick_lines(), stored).collect())
    second = collect_sorted(loads.reload_daily_month(spark, t.tick_lines(), stored).collect())
    assert first == second
    other = [r for r in first if r[0] != "EURUSD"]
    original = collect_sorted(t.fx_daily().where(F.col("pair") != "EURUSD").collect())
    assert other == original


def test_reload_absent_file_removes_month(spark, odd, out_dir):
    t = Tables(spark, odd)
    stored = out_dir + "/stored"
    loads.append_daily(spark, t.fx_daily(), stored)
    got = loads.reload_daily_month(spark, t.tick_lines(), stored, "EURUSD", "201612")
    left = got.where((F.col("pair") == "EURUSD") & (F.date_format("date", "yyyyMM") == "201612"))
    assert left.count() == 0


def test_store_by_pair_layout_and_pruning(spark, odd, out_dir):
    t = Tables(spark, odd)
    path = out_dir + "/stored"
    stored = loads.store_daily_by_pair(spark, t.fx_daily(), path)
    assert collect_sorted(stored.collect()) == collect_sorted(t.fx_daily().collect())
    one = stored.where(F.col("pair") == "EURUSD")
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(pair" in plan and "EURUSD" in plan
    folder = os.path.join(path, "pair=EURUSD")
    files = [f for f in os.listdir(folder) if f.endswith(".parquet")]
    assert 1 <= len(files) <= 8
    dates = [r.date for r in spark.read.parquet(folder).collect()]
    dated = [d for d in dates if d is not None]
    assert dated == sorted(dated) and dates[len(dated):] == [None] * (len(dates) - len(dated))


def test_load_all_counts(spark, odd, out_dir):
    t = Tables(spark, odd)
    got = {r.target: r.rows for r in loads.load_all(
        spark, t.tick_lines(), t.read("pair_list"), t.read("rate_rows"), out_dir + "/d", out_dir + "/r"
    ).collect()}
    assert got == {"daily": loads.daily_load_rows(t.tick_lines(), t.read("pair_list")).count(),
                   "rates": t.read("rate_rows").count()}


def test_load_daily_archives_picks_latest(spark, out_dir):
    from test_archives import make_zip

    old = make_zip({"DAT_ASCII_EURUSD_T_202001.csv": b"20200102 0,1.0,1.0,0\n"})
    new = make_zip({"DAT_ASCII_EURUSD_T_202001.csv": b"20200102 0,2.0,2.0,0\n"})
    archives = spark.createDataFrame(
        [
            ("a/FXARCHIVE_ASCII_EURUSD_T_T202001.zip", dt.datetime(2020, 2, 1), old),
            ("b/FXARCHIVE_ASCII_EURUSD_T_T202001.zip", dt.datetime(2020, 3, 1), new),
            ("c/FXARCHIVE_ASCII_EURUSD_T_T202001.zip", dt.datetime(2020, 4, 1), new[:20]),
            ("d/FXARCHIVE_ASCII_GBPJPY_T_T202001.zip", dt.datetime(2020, 4, 1), old),
        ],
        "path string, modified timestamp, content binary",
    )
    pairs = spark.createDataFrame([("EURUSD",)], "pairs string")
    got = loads.load_daily_archives(spark, archives, pairs, out_dir + "/d", out_dir + "/q").collect()
    assert [(r.pair, r.file_month, r.min_bid) for r in got] == [("EURUSD", "202001", 2.0)]
    quarantined = [r.path for r in spark.read.parquet(out_dir + "/q").collect()]
    assert quarantined == ["c/FXARCHIVE_ASCII_EURUSD_T_T202001.zip"]
