"""Hand-sized inputs with known answers, covering the parsing and flagship decisions."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from fxroll.operators import strength as st
from fxroll.operators.quotes import daily_quotes, dedupe_daily_keys
from fxroll.operators.rates import rate_window
from fxroll.operators.series import trailing_range
from fxroll.sources.pairs import scan_pair_list
from fxroll.sources.rates import rates_from_rows
from fxroll.sources.ticks import scan_ticks, scan_tick_range

D = dt.date
LANDED = dt.datetime(2020, 2, 3, 4, 5, 6)

EURUSD_LINES = [
    "20200102 000000000,1.000,1.250,0",
    "20200102 120000500,1.500,1.750,0",
    "20200102 235959999,1.250,1.500,0",
    "20200103 000000000,1.125,1.375",
    "20200103 090000000,oops,1.625,0",
    "20200106 090000000,,2.000,0",
    "not-a-time,9.000,9.500,0",
]
USDJPY_LINES = [
    "20200102 100000000,108.500,108.750,0",
    "20200102 100000000,108.500,108.750,0",
    "20200102 110000000,110.000,110.250,0",
]


def lines_df(spark, files: dict[str, list[str]]):
    rows = [(name, line, LANDED) for name, lines in files.items() for line in lines]
    return spark.createDataFrame(rows, "file_name string, line string, landed_at timestamp")


def test_daily_quotes_golden(spark):
    lines = lines_df(
        spark,
        {"DAT_ASCII_EURUSD_T_202001.csv": EURUSD_LINES, "DAT_ASCII_USDJPY_T_202001.csv": USDJPY_LINES},
    )
    got = {(r.pair, r.date): tuple(r)[2:] for r in daily_quotes(scan_ticks(lines)).collect()}
    assert got == {
        ("EURUSD", D(2020, 1, 2)): (1.0, 1.5, 1.25, 1.25, 1.75, 1.5),
        ("EURUSD", D(2020, 1, 3)): (1.125, 1.125, 1.125, 1.375, 1.625, 1.5),
        ("EURUSD", D(2020, 1, 6)): (None, None, None, 2.0, 2.0, 2.0),
        ("EURUSD", None): (9.0, 9.0, 9.0, 9.5, 9.5, 9.5),
        ("USDJPY", D(2020, 1, 2)): (108.5, 110.0, 109.0, 108.75, 110.25, 109.25),
    }


def test_scan_ticks_fields_and_names(spark):
    # Made-up dirty lines and file names for the parser.
    lines = lines_df(
        spark,
        {
            "DAT_ASCII_EURUSD_T_202001.csv": [
                "20200230 000000000,1.0,1.1,0",
                " 1.5,x",
                "20200131 000000000, 1.25 ,1.5e2,0",
                "20200131 000000000,-0.5,1.,0",
                "",
                "20200131 000000000,\t1.5,1.2.3",
            ],
            "DAT_ASCII_EURUSD_T_202013.csv": ["20200101 0,1,1,0"],
            "dat_ascii_eurusd_t_202001.csv": ["20200101 0,1,1,0"],
            "DAT_ASCII_EURUSD_T_202001 (1).csv": ["20200101 0,1,1,0"],
            "DAT_ASCII_EURUSD_T_202001.csv.part": ["20200101 0,1,1,0"],
        },
    )
    got = [tuple(r) for r in scan_ticks(lines).orderBy("timestamp", "bid").collect()]
    f = "DAT_ASCII_EURUSD_T_202001.csv"
    assert sorted(got, key=str) == sorted(
        [
            (f, "EURUSD", "202001", "20200230 000000000", 1.0, 1.100000023841858, None),
            (f, "EURUSD", "202001", " 1.5", None, None, None),
            (f, "EURUSD", "202001", "20200131 000000000", 1.25, None, D(2020, 1, 31)),
            (f, "EURUSD", "202001", "20200131 000000000", -0.5, None, D(2020, 1, 31)),
            (f, "EURUSD", "202001", None, None, None, None),
            (f, "EURUSD", "202001", "20200131 000000000", None, None, D(2020, 1, 31)),
        ],
        key=str,
    )


def test_scan_tick_range_skips_absent(spark):
    lines = lines_df(
        spark,
        {"DAT_ASCII_EURUSD_T_201901.csv": ["20190101 0,1,1,0"], "DAT_ASCII_GBPUSD_T_201901.csv": ["20190101 0,1,1,0"]},
    )
    got = scan_tick_range(lines, ["EURUSD", "USDJPY"], ["201901", "201902"])
    assert [r.pair for r in got.collect()] == ["EURUSD"]
    assert scan_tick_range(lines, ["USDJPY"], ["201901"]).count() == 0


def test_rates_month_dates(spark):
    rows = [
        ("USA", "STINT", "TOT", "PC_PA", "M", "2020-06", 0.5, None),
        ("USA", "STINT", "TOT", "PC_PA", "M", "2020-07", 0.25, None),
        ("EA19", "STINT", "TOT", "PC_PA", "M", "2020-07", -0.5, "E"),
        ("JPN", "STINT", "TOT", "PC_PA", "M", "2020-07", None, None),
        ("USA", "STINT", "TOT", "PC_PA", "Q", "2020-Q2", 0.75, None),
        ("USA", "STINT", "TOT", "PC_PA", "A", "2020", 0.75, None),
        ("USA", "STINT", "TOT", "PC_PA", "M", "2020-13", 0.75, None),
    ]
    df = spark.createDataFrame(
        rows,
        "location string, indicator string, subject string, measure string, frequency string, "
        "time string, value float, flag_codes string",
    )
    got = [tuple(r) for r in rates_from_rows(df).collect()]
    assert got == [
        ("USA", 0.5, D(2020, 6, 1)),
        ("USA", 0.25, D(2020, 7, 1)),
        ("EA19", -0.5, D(2020, 7, 1)),
        ("JPN", None, D(2020, 7, 1)),
        ("USA", 0.75, None),
        ("USA", 0.75, None),
        ("USA", 0.75, None),
    ]


def test_pair_list_cleaning(spark):
    raw = ["\ufeffEURGBP", "GBPUSD\r", " EURCHF", "EURUSD ", "usdcad", "EUR/USD", "", "EURJPY", "EURJPY", "\tUSDJPY\n"]
    df = spark.createDataFrame([(p,) for p in raw], "pairs string")
    got = sorted(r.pair for r in scan_pair_list(df).collect())
    assert got == ["EURCHF", "EURGBP", "EURJPY", "EURUSD", "GBPUSD", "USDCAD", "USDJPY"]


# ---- relative strength -------------------------------------------------------------------


@pytest.fixture
def strength_inputs(spark):
    daily = spark.createDataFrame(
        [
            ("EURUSD", D(2020, 6, 1), 1.0),
            ("EURUSD", D(2020, 7, 1), 1.25),
            ("USDJPY", D(2020, 6, 1), 100.0),
            ("USDJPY", D(2020, 7, 1), 125.0),
            ("EURJPY", D(2020, 6, 1), 100.0),
            ("EURJPY", D(2020, 7, 1), 156.25),
            ("GBPUSD", D(2020, 5, 29), 2.0),
            ("GBPUSD", D(2020, 7, 1), 1.5),
            ("GBPUSD", None, 9.0),
        ],
        "pair string, date date, avg_ask double",
    )
    rates = spark.createDataFrame(
        [
            ("USA", 0.25, D(2020, 7, 1)),
            ("EA19", -0.5, D(2020, 7, 1)),
            ("FRA", -0.375, D(2020, 7, 1)),
            ("FRA", 9.0, D(2020, 7, 1)),
            ("JPN", 0.0, D(2020, 7, 1)),
            ("GBR", 0.125, D(2020, 7, 1)),
            ("GBR", None, D(2020, 7, 1)),
            ("USA", 5.0, D(2020, 6, 1)),
        ],
        "location string, value float, date date",
    )
    currencies = spark.createDataFrame(
        [("EUR", "EA19", "FRA"), ("USD", "USA", "USA"), ("GBP", "GBR", "GBR"),
         ("JPY", "JPN", "JPN"), ("CHF", "CHE", "CHE")],
        "currency string, country string, code string",
    )
    return daily, rates, currencies


def _rows(df):
    return {r.country: (r.pair, r.percent_change, r.code, r.interest_rate) for r in df.collect()}


def test_relative_strength_usa(strength_inputs):
    daily, rates, cur = strength_inputs
    got = _rows(st.relative_strength(daily, rates, cur, "USA", "2020-06-01", "2020-07-01"))
    assert got == {
        "USA": (None, 0.0, "USA", 0.25),
        "EA19": ("EURUSD", 25.0, "FRA", -0.375),
        "JPN": ("USDJPY", -25.0, "JPN", 0.0),
        "GBR": ("GBPUSD", None, "GBR", 0.125),
    }


def test_relative_strength_asof_and_anchor_ea19(strength_inputs):
    daily, rates, cur = strength_inputs
    asof = _rows(st.relative_strength(daily, rates, cur, "USA", "2020-06-01", "2020-07-01", match="asof"))
    assert asof["GBR"] == ("GBPUSD", -25.0, "GBR", 0.125)
    ea = st.relative_strength(daily, rates, cur, "EA19", "2020-06-01", "2020-07-01").collect()
    got = {(r.pair, r.country): (r.percent_change, r.code, r.interest_rate) for r in ea}
    assert got == {
        (None, "EA19"): (0.0, "FRA", -0.5),
        ("EURUSD", "USA"): (-25.0, "USA", 0.25),
        ("EURJPY", "JPN"): (-56.25, "JPN", 0.0),
    }


def test_relative_strength_reciprocal(strength_inputs):
    daily, rates, cur = strength_inputs
    got = _rows(
        st.relative_strength(daily, rates, cur, "USA", "2020-06-01", "2020-07-01", orientation="reciprocal")
    )
    assert got["JPN"][1] == pytest.approx(-20.0)
    assert got["JPN"][0] == "USDJPY" and got["JPN"][3] == 0.0
    assert got["EA19"] == ("EURUSD", 25.0, "FRA", -0.375)


def test_unknown_anchor_gives_no_rows(strength_inputs):
    daily, rates, cur = strength_inputs
    assert st.relative_strength(daily, rates, cur, "XXX", "2020-06-01", "2020-07-01").count() == 0


def test_unchanged_and_zero_prices(spark, strength_inputs):
    _, rates, cur = strength_inputs
    daily = spark.createDataFrame(
        [("USDJPY", D(2020, 6, 1), 100.0), ("USDJPY", D(2020, 7, 1), 100.0),
         ("USDCHF", D(2020, 6, 1), 0.0), ("USDCHF", D(2020, 7, 1), 1.0)],
        "pair string, date date, avg_ask double",
    )
    got = _rows(st.relative_strength(daily, rates, cur, "USA", "2020-06-01", "2020-07-01"))
    jpn = got["JPN"][1]
    assert jpn == 0.0 and math.copysign(1.0, jpn) == 1.0
    assert got["CHE"][1] is None


def test_rate_window_positions(spark):
    rates = spark.createDataFrame(
        [("USA", 1.0, D(2000 + i // 12, i % 12 + 1, 1)) for i in range(40)]
        + [("USA", None, D(2010, 1, 1)), ("USA", 1.0, None)],
        "location string, value float, date date",
    )
    row = rate_window(rates).collect()[0]
    assert (row.start_date, row.end_date) == (D(2000, 12, 1), D(2003, 4, 1))
    few = rates.where(F.col("date") < F.lit("2001-01-01").cast("date"))
    row = rate_window(few).collect()[0]
    assert row.start_date is None and row.end_date == D(2000, 11, 1)


def test_trailing_range_bounds(spark):
    days = [D(2020, 8, 31), D(2020, 2, 29), D(2020, 2, 28), D(2019, 8, 31), D(2019, 8, 30),
            D(2017, 8, 31), D(2017, 8, 30), D(2015, 8, 31), D(2015, 8, 30), D(2010, 8, 31),
            D(2010, 8, 30), None]
    df = spark.createDataFrame([(d,) for d in days], "date date")
    latest = df.agg(F.max("date")).scalar()
    first = {
        p: min(r.date for r in trailing_range(df, latest, p).collect())
        for p in ["6M", "1Y", "3Y", "5Y", "10Y"]
    }
    assert first == {"6M": D(2020, 2, 29), "1Y": D(2019, 8, 31), "3Y": D(2017, 8, 31),
                     "5Y": D(2015, 8, 31), "10Y": D(2010, 8, 31)}
    assert trailing_range(df, latest, "ALL").count() == len(days)


def test_dedupe_daily_keys_nulls_last(spark):
    rows = [
        ("EURUSD", D(2020, 1, 2), None, 2.0, 1.5, 1.0, 2.0, 1.5),
        ("EURUSD", D(2020, 1, 2), 1.0, 2.0, 1.5, 1.0, 2.0, 1.5),
        ("EURUSD", D(2020, 1, 2), 1.0, 2.0, 1.5, 1.0, 2.0, None),
        ("EURUSD", None, 3.0, 3.0, 3.0, 3.0, 3.0, 3.0),
        ("EURUSD", None, 2.0, 3.0, 3.0, 3.0, 3.0, 3.0),
    ]
    df = spark.createDataFrame(
        rows,
        "pair string, date date, min_bid float, max_bid float, avg_bid double, "
        "min_ask float, max_ask float, avg_ask double",
    )
    got = {r.date: tuple(r)[2:] for r in dedupe_daily_keys(df).collect()}
    assert got == {D(2020, 1, 2): (1.0, 2.0, 1.5, 1.0, 2.0, 1.5), None: (2.0, 3.0, 3.0, 3.0, 3.0, 3.0)}


def test_country_lookups(spark, strength_inputs):
    from fxroll.operators.lookups import country_code, country_currency

    _, _, cur = strength_inputs
    countries = spark.createDataFrame([("USA",), ("EA19",), ("XXX",)], "country string")
    assert {r.country: r.currency for r in country_currency(countries, cur).collect()} == {
        "USA": "USD", "EA19": "EUR", "XXX": None
    }
    assert {r.country: r.code for r in country_code(countries, cur).collect()} == {
        "USA": "USA", "EA19": "FRA", "XXX": None
    }
