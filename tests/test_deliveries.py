"""Archives, raw files and the tables kept from them, on made-up deliveries."""

from __future__ import annotations

import collections
import datetime as dt
import os

from pyspark.sql import functions as F
from test_archives import make_zip

from fxroll.operators.deliveries import archive_landing_diff
from fxroll.plans import loads
from fxroll.sources.archives import archive_lines, archive_summary
from fxroll.streaming.archives import read_zip_stream, refresh_daily_archives


def tick(day: int, price: float) -> str:
    return f"202001{day:02d} 100000000,{price},{price},0"


def archive(name: str, month_day: int, *lines: str):
    pair, month = name.split("-")
    content = make_zip({f"DAT_ASCII_{pair}_T_{month}.csv": "\r\n".join(lines).encode()})
    return f"in/{month_day}/FXARCHIVE_ASCII_{pair}_T_T{month}.zip", dt.datetime(2020, 3, month_day), content


def table(spark, rows):
    return spark.createDataFrame(rows, "path string, modified timestamp, content binary")


def files_of(folder: str) -> dict[str, float]:
    return {
        os.path.join(at, f): os.stat(os.path.join(at, f)).st_mtime_ns for at, _, files in os.walk(folder) for f in files if f.endswith(".parquet")
    }


def test_landing_diff_counts_repeated_lines(spark):
    archived = {"EURUSD-202001": ["a", "a", "a", "b", "é"], "USDJPY-202001": [], "GBPUSD-202001": ["only here"]}
    landed = {"EURUSD-202001": ["a", "é", "c", "c"], "USDJPY-202001": ["x"], "AUDUSD-202001": ["no archive"]}
    rows = [archive(name, 2, *lines) for name, lines in archived.items()]
    rows += [archive("EURUSD-202001", 1, "older"), ("in/9/FXARCHIVE_ASCII_EURUSD_T_T202001.zip", dt.datetime(2020, 3, 9), b"no zip")]
    archives = table(spark, rows)
    ticks = spark.createDataFrame(
        [(f"DAT_ASCII_{n.replace('-', '_T_')}.csv", line) for n, lines in landed.items() for line in lines], "file_name string, line string"
    )
    summary = archive_summary(archives)
    found = archive_landing_diff(loads.chosen_archives(summary), archive_lines(archives, summary), ticks).collect()
    expected = set()
    for name, lines in archived.items():
        one, other = collections.Counter(lines), collections.Counter(landed.get(name, []))
        expected.add((*name.split("-"), one.total(), other.total(), (one - other).total(), (other - one).total()))
    assert {tuple(r) for r in found} == expected and len(found) == 3


def test_archive_loads_into_a_table_in_use(spark, out_dir):
    def load(archives, pairs):
        listed = spark.createDataFrame([(p,) for p in pairs], "pairs string")
        got = loads.load_daily_archives(spark, table(spark, archives), listed, out_dir + "/d", out_dir + "/q").collect()
        stored = loads.read_daily_partitions(spark, out_dir + "/d").collect()
        return [{(r.pair, r.file_month, r.min_bid) for r in rows} for rows in (got, stored)]

    both = [archive("EURUSD-202001", 1, tick(2, 1.5)), archive("USDJPY-202001", 1, tick(2, 100))]
    assert load(both, ["EURUSD", "USDJPY"]) == [{("EURUSD", "202001", 1.5), ("USDJPY", "202001", 100)}] * 2
    # A pair that left the list keeps its stored month, but this run returns none of its rows.
    assert load(both, ["EURUSD"]) == [{("EURUSD", "202001", 1.5)}, {("EURUSD", "202001", 1.5), ("USDJPY", "202001", 100)}]
    # A later archive without lines clears its month.
    assert load([*both, archive("EURUSD-202001", 5)], ["EURUSD"]) == [set(), {("USDJPY", "202001", 100)}]


def test_zip_stream_takes_the_latest_archive_in_any_batches(spark, out_dir):
    deliveries = [
        archive("EURUSD-202001", 1, tick(2, 1.5)), archive("USDJPY-202001", 2, tick(3, 100)), archive("EURUSD-202001", 3, tick(2, 1.25), tick(3, 2)),
        archive("USDJPY-202001", 4), archive("GBPUSD-202001", 5, tick(2, 3)), archive("EURUSD-202002", 6, tick(2, 7)),
    ]
    deliveries.append(("in/7/FXARCHIVE_ASCII_EURUSD_T_T202001.zip", dt.datetime(2020, 3, 7), b"broken"))
    pairs = spark.createDataFrame([("EURUSD",), ("USDJPY",)], "pairs string")
    want = {("EURUSD", "202001", 1.25), ("EURUSD", "202001", 2.0), ("EURUSD", "202002", 7.0)}
    for size, orders in ((None, [deliveries]), (1, [deliveries[:3], deliveries[3:]]), (2, [deliveries[2:], deliveries[:2]])):
        root = f"{out_dir}/{size}"
        for run in orders:  # a restart after the first part, once with late files
            for path, stored, content in run:
                os.makedirs(os.path.dirname(f"{root}/landing/{path}"), exist_ok=True)
                with open(f"{root}/landing/{path}", "wb") as file:
                    file.write(content)
                os.utime(f"{root}/landing/{path}", (stored.timestamp(), stored.timestamp()))
            stream = read_zip_stream(spark, root + "/landing", size)
            got = refresh_daily_archives(spark, stream, pairs, root + "/d", root + "/q", root + "/c")
        assert {(r.pair, r.file_month, r.min_bid) for r in got.collect()} == want
        assert [r.path.split("/in/")[1][:1] for r in spark.read.parquet(root + "/q").collect()] == ["7"]


def test_clearing_a_month_reads_no_other_part_of_the_table(spark, out_dir):
    days = loads.DAILY_TOTALS_BY_FILE
    month = spark.createDataFrame([("EURUSD", "202001"), ("EURUSD", "202002")], "pair string, file_month string")
    rows = month.select("*", *(F.lit(None).cast(f.dataType).alias(f.name) for f in days if f.name not in month.columns))
    loads.write_daily_partitions(rows, out_dir)
    # Made up for the test: a file that no reader can open, in a month that is not due.
    os.makedirs(out_dir + "/pair=EURUSD/file_month=201912")
    with open(out_dir + "/pair=EURUSD/file_month=201912/part-0.parquet", "w") as file:
        file.write("not a table")
    due = spark.createDataFrame([("EURUSD", "202001"), ("EURUSD", "202002"), ("USDJPY", "202001")], month.schema)
    loads.empty_partitions(spark, out_dir, days, month.columns, month.where("file_month = '202002'"), due)
    left = [spark.read.parquet(f"{out_dir}/pair=EURUSD/file_month={m}").count() for m in ("202001", "202002")]
    assert left == [0, 1] and not os.path.exists(out_dir + "/pair=USDJPY")


def test_maintained_table_rewrites_only_the_months_concerned(spark, out_dir):
    def rows(*keys):
        return spark.createDataFrame(
            [(p, d and dt.date.fromisoformat(d), *[v] * 6) for p, d, v in keys], spark.table("shape").schema
        )

    spark.createDataFrame([], loads.FX_DAILY).createOrReplaceTempView("shape")
    path = out_dir + "/daily"
    loads.append_daily(spark, rows(
        ("EURUSD", "2019-12-31", 1.0), ("EURUSD", "2020-01-05", 1.0), ("EURUSD", "2020-02-01", 1.0), ("EURUSD", None, 1.0),
        ("USDJPY", "2020-01-05", 1.0), ("USDJPY", "2020-03-05", 1.0), ("USDJPY", "2020-03-05", 0.5),
    ), path)
    before = files_of(path)
    lines = spark.createDataFrame([("DAT_ASCII_EURUSD_T_202001.csv", tick(2, 2)), ("DAT_ASCII_EURUSD_T_202001.csv", "20191231 0,3,3,0")], "file_name string, line string")
    got = loads.reload_daily_month(spark, lines, path, "EURUSD", "202001")
    assert {(str(r.date), r.min_bid) for r in got.where("pair = 'EURUSD'").collect()} == {
        ("2019-12-31", 3), ("2020-01-02", 2), ("2020-02-01", 1), ("None", 1)}
    changed = {k for k in before if files_of(path).get(k) != before[k]}
    assert {k.split("month=")[1][:6] for k in changed} == {"201912", "202001"} and not any("USDJPY" in k for k in changed)
    # An absent file empties its month; the rest stays.
    before = files_of(path)
    got = loads.reload_daily_month(spark, lines, path, "EURUSD", "202002")
    assert got.where("pair = 'EURUSD' AND date >= '2020-02-01'").count() == 0
    assert all("pair=EURUSD/month=202002" in k for k in before if files_of(path).get(k) != before[k])
    # A merge touches the months of fresh rows, and those with repeated keys.
    before = files_of(path)
    got = loads.merge_daily_history(spark, rows(("EURUSD", None, 9.0)), path)
    assert {(r.pair, str(r.date), r.min_bid) for r in got.collect()} == {
        ("EURUSD", "2019-12-31", 3), ("EURUSD", "2020-01-02", 2), ("EURUSD", "None", 9), ("USDJPY", "2020-01-05", 1), ("USDJPY", "2020-03-05", 0.5)}
    changed = {k.split("pair=")[1][:19] for k in before if files_of(path).get(k) != before[k]}
    assert changed == {"EURUSD/month=__HIVE", "USDJPY/month=202003"}


def test_raw_files_load_into_both_tables(spark, out_dir):
    os.makedirs(out_dir + "/landing")
    for name, text in {
        "landing/DAT_ASCII_EURUSD_T_202001.csv": tick(2, 1.5) + "\r\n" + tick(2, 2.5) + "\r\n",
        "landing/DAT_ASCII_GBPUSD_T_202001.csv": tick(2, 9), "landing/DAT_ASCII_EURUSD_T_202001 (1).csv": tick(2, 9),
        "pairs.csv": "pairs\nEURUSD\nUSDJPY\neurusd \n",
        "rates.csv": "LOCATION,INDICATOR,SUBJECT,MEASURE,FREQUENCY,TIME,Value,Flag Codes\nUSA,STINT,TOT,PC_PA,M,2020-01,1.5,\nUSA,STINT,TOT,PC_PA,A,2020,,E\n",
    }.items():
        with open(f"{out_dir}/{name}", "w", newline="") as file:
            file.write(text)
    paths = [f"{out_dir}/{n}" for n in ("landing", "pairs.csv", "rates.csv", "daily", "rates")]
    got = {(r.target, r.name, r.file_month, str(r.date), r.avg_bid, r.value) for r in loads.load_raw_files(spark, *paths).collect()}
    assert got == {
        ("daily", "EURUSD", "202001", "2020-01-02", 2.0, None), ("rates", "USA", None, "2020-01-01", None, 1.5), ("rates", "USA", None, "None", None, None)}
    assert loads.read_daily_partitions(spark, out_dir + "/daily").count() == 1 and spark.read.parquet(out_dir + "/rates").count() == 2
