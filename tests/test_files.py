"""Raw landed files: tick CSVs, the rate export, the pair list and archives read from disk."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from conftest import collect_sorted
from fxroll.plans import loads
from fxroll.sources.archives import read_archive_files, unzip_ticks
from fxroll.sources.pairs import read_pair_list_csv, scan_pair_list
from fxroll.sources.rates import rates_from_rows, read_rate_csv
from fxroll.sources.ticks import read_tick_files
from test_archives import archives as made_up_archives

# Made-up tick files, including CRLF line ends, a missing last line end and odd names.
TICK_FILES = {
    "DAT_ASCII_EURUSD_T_202001.csv": b"20200102 0,1.0,1.5,0\r\n20200102 1,2.0,2.5,0\r\nnot-a-time,9,9.5,0",
    "DAT_ASCII_EURUSD_T_202002.csv": b"20200131 9,1.25,1.5,0\n20200203 0,1.5,1.75,0\n",
    "DAT_ASCII_USDJPY_T_202001.csv": b"20200103 0,108,109,0\n",
    "DAT_ASCII_GBPUSD_T_202001.csv": b"20200103 0,1.3,1.31,0\n",
    "DAT_ASCII_EURUSD_T_202001 (1).csv": b"20200102 0,7,7,0\n",
    "DAT_ASCII_EURUSD_T_202001.csv.part": b"20200102 0,8,8,0\n",
}


def land(root: str) -> str:
    landing = os.path.join(root, "landing", "2020")
    os.makedirs(landing)
    for name, data in TICK_FILES.items():
        with open(os.path.join(landing, name), "wb") as fh:
            fh.write(data)
    return os.path.join(root, "landing")


def as_table(spark):
    rows = []
    for name, data in TICK_FILES.items():
        for line in data.decode().replace("\r\n", "\n").split("\n"):
            if line:
                rows.append((name, line, dt.datetime(2020, 3, 1)))
    return spark.createDataFrame(rows, "file_name string, line string, landed_at timestamp")


def test_glob_reads_only_chosen_files(spark, out_dir):
    landing = land(out_dir)
    lines = read_tick_files(spark, landing, ["EURUSD", "USDCHF"], ["202001", "202003"])
    names = {r.file_name for r in lines.select("file_name").distinct().collect()}
    assert names == {"DAT_ASCII_EURUSD_T_202001.csv"}
    assert lines.count() == 3
    assert read_tick_files(spark, landing, ["USDCHF"], ["202001"]).count() == 0


def test_load_from_files_equals_table_load(spark, out_dir):
    landing = land(out_dir)
    pairs = spark.createDataFrame([("EURUSD",), ("USDJPY",), ("USDCHF",)], "pairs string")
    got = loads.load_daily_from_files(spark, landing, pairs, out_dir + "/daily", "202001", "202002")
    expected = loads.daily_load_rows(as_table(spark), pairs, "202001", "202002")
    assert collect_sorted(got.collect()) == collect_sorted(expected.collect())
    assert {r.pair for r in got.collect()} == {"EURUSD", "USDJPY"}


def test_rate_csv(spark, out_dir):
    path = os.path.join(out_dir, "rates.csv")
    with open(path, "w", newline="") as fh:
        fh.write(
            '"LOCATION","INDICATOR","SUBJECT","MEASURE","FREQUENCY","TIME","Value","Flag Codes"\r\n'
            '"USA","STINT","TOT","PC_PA","M","2020-06",0.5,\r\n'
            '"EA19","STINT","TOT","PC_PA","M","2020-07",-0.5,"E"\r\n'
            '"JPN","STINT","TOT","PC_PA","M","2020-07",,\r\n'
            '"USA","STINT","TOT","PC_PA","Q","2020-Q2",0.75,\r\n'
        )
    got = [tuple(r) for r in rates_from_rows(read_rate_csv(spark, path)).collect()]
    assert got == [
        ("USA", 0.5, dt.date(2020, 6, 1)),
        ("EA19", -0.5, dt.date(2020, 7, 1)),
        ("JPN", None, dt.date(2020, 7, 1)),
        ("USA", 0.75, None),
    ]


def test_pair_list_csv_with_bom_and_crlf(spark, out_dir):
    path = os.path.join(out_dir, "pairs.csv")
    with open(path, "wb") as fh:
        fh.write("\ufeffPairs\r\nEURUSD\r\nEURJPY\r\nEURJPY\r\n usdjpy\r\nEUR/USD\r\nNZDUSD".encode())
    got = sorted(r.pair for r in scan_pair_list(read_pair_list_csv(spark, path)).collect())
    assert got == ["EURJPY", "EURUSD", "NZDUSD", "USDJPY"]


def test_archive_files_match_table(spark, out_dir):
    df, rows = made_up_archives(spark)
    folder = os.path.join(out_dir, "incoming")
    for path, _, blob in rows:
        target = os.path.join(folder, path)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "wb") as fh:
            fh.write(blob)
    from_files = read_archive_files(spark, folder).withColumn(
        "path", F.regexp_extract("path", r"incoming/(.*)$", 1)
    )
    assert collect_sorted(unzip_ticks(from_files).collect()) == collect_sorted(unzip_ticks(df).collect())
