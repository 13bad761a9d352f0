"""Streaming refresh and archive stream: restarts neither lose nor repeat a delivery."""

from __future__ import annotations

import datetime as dt

from conftest import collect_sorted
from fxroll.plans import loads
from fxroll.streaming import archives as archive_stream
from fxroll.streaming import refresh
from test_archives import archives as made_up_archives


def _deliveries(spark):
    # Made-up deliveries: a month file, a late delivery for the same file, an odd name.
    rows = [
        ("DAT_ASCII_EURUSD_T_202001.csv", "20200102 0,1.0,1.5,0", dt.datetime(2020, 2, 2)),
        ("DAT_ASCII_EURUSD_T_202001.csv", "20200102 1,2.0,2.5,0", dt.datetime(2020, 2, 2)),
        ("DAT_ASCII_USDJPY_T_202001.csv", "20200103 0,108,109,0", dt.datetime(2020, 2, 3)),
        ("DAT_ASCII_EURUSD_T_202002.csv", "20200131 9,1.2,1.3,0", dt.datetime(2020, 3, 3)),
        ("DAT_ASCII_EURUSD_T_202001.csv", "20200102 2,0.5,3.5,0", dt.datetime(2020, 6, 1)),
        ("DAT_ASCII_EURUSD_T_202001.csv", "bad,x,y", dt.datetime(2020, 6, 1)),
        ("dat_ascii_eurusd_t_202001.csv", "20200102 3,9.0,9.0,0", dt.datetime(2020, 6, 2)),
        ("DAT_ASCII_GBPUSD_T_202001.csv", "20200102 3,9.0,9.0,0", dt.datetime(2020, 6, 2)),
    ]
    return rows, "file_name string, line string, landed_at timestamp"


def test_refresh_stream_with_restart_equals_batch_load(spark, out_dir):
    rows, schema = _deliveries(spark)
    pairs = spark.createDataFrame([("EURUSD",), ("USDJPY",)], "pairs string")
    landing = out_dir + "/landing"
    for i, part in enumerate([rows[:2], rows[2:4]]):
        spark.createDataFrame(part, schema).coalesce(1).write.parquet(f"{landing}/chunk-{i:04d}")
    table, ckpt = out_dir + "/daily", out_dir + "/ckpt"
    stream = refresh.read_line_stream(spark, landing + "/chunk-*")
    first = refresh.refresh_daily_stream(spark, stream, pairs, table, ckpt).count()
    assert first == 3
    for i, part in enumerate([rows[4:6], rows[6:]], start=2):
        spark.createDataFrame(part, schema).coalesce(1).write.parquet(f"{landing}/chunk-{i:04d}")
    stream = refresh.read_line_stream(spark, landing + "/chunk-*")
    got = refresh.refresh_daily_stream(spark, stream, pairs, table, ckpt)
    expected = loads.daily_load_rows(spark.createDataFrame(rows, schema), pairs)
    assert collect_sorted(got.collect()) == collect_sorted(expected.collect())
    eur = [r for r in got.collect() if r.pair == "EURUSD" and r.file_month == "202001" and r.date is not None]
    assert [(r.min_bid, r.max_bid, r.avg_bid) for r in eur] == [(0.5, 2.0, 3.5 / 3)]


def test_refresh_adds_late_delivery_to_a_loaded_table_once(spark, out_dir):
    rows, schema = _deliveries(spark)
    pairs = spark.createDataFrame([("EURUSD",), ("USDJPY",)], "pairs string")
    table, landing = out_dir + "/daily", out_dir + "/landing"
    loads.load_daily(spark, spark.createDataFrame(rows[:4], schema), pairs, table)
    late = spark.createDataFrame(rows[4:], schema)
    late.write.parquet(landing)
    for _ in range(2):
        got = refresh.refresh_daily_stream(
            spark, refresh.read_line_stream(spark, landing), pairs, table, out_dir + "/ckpt"
        )
    expected = collect_sorted(loads.daily_load_rows(spark.createDataFrame(rows, schema), pairs).collect())
    assert collect_sorted(got.collect()) == expected
    # The same batch again, as after a failure between the table's write and the stream's commit.
    refresh.merge_batch(pairs.withColumnRenamed("pairs", "pair"), table, out_dir + "/ckpt/staging")(late, 0)
    assert collect_sorted(loads.read_daily_partitions(spark, table).collect()) == expected


def test_archive_stream_takes_each_archive_once(spark, out_dir):
    df, rows = made_up_archives(spark)
    landing = out_dir + "/landing"
    df.limit(3).coalesce(1).write.parquet(f"{landing}/chunk-0000")
    run = lambda: archive_stream.stream_archive_ticks(
        spark,
        archive_stream.read_archive_stream(spark, landing + "/chunk-*"),
        out_dir + "/store",
        out_dir + "/quarantine",
        out_dir + "/ckpt",
    )
    run()
    rest = df.join(df.limit(3).select("path"), "path", "left_anti")
    rest.coalesce(1).write.parquet(f"{landing}/chunk-0001")
    got = run()
    from fxroll.sources.archives import unzip_ticks

    assert collect_sorted(got.collect()) == collect_sorted(unzip_ticks(df).collect())
    quarantined = sorted(r.path for r in spark.read.parquet(out_dir + "/quarantine").collect())
    assert quarantined == [
        "in/3/FXARCHIVE_ASCII_EURUSD_T_T202002.zip",
        "in/3/FXARCHIVE_ASCII_EURUSD_T_T202003.zip",
    ]


def test_refresh_from_landed_csv_files(spark, out_dir):
    import os

    from test_files import TICK_FILES, as_table

    landing = os.path.join(out_dir, "landing")
    os.makedirs(landing)
    pairs = spark.createDataFrame([("EURUSD",), ("USDJPY",)], "pairs string")
    names = sorted(TICK_FILES)
    table, ckpt = out_dir + "/daily", out_dir + "/ckpt"
    for batch in (names[:3], names[3:]):
        for name in batch:
            with open(os.path.join(landing, name), "wb") as fh:
                fh.write(TICK_FILES[name])
        got = refresh.refresh_daily_stream(
            spark, refresh.read_landed_file_stream(spark, landing), pairs, table, ckpt
        )
    expected = loads.daily_load_rows(as_table(spark), pairs)
    assert collect_sorted(got.collect()) == collect_sorted(expected.collect())
