"""Research questions against plain Python versions or worked examples, on made-up prices."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from fxroll.operators import intraday, price_ranges, research, strength
from fxroll.sources.ticks import scan_ticks

TICKS = "pair string, timestamp string, bid float, ask float, date date"
DAILY = "pair string, date date, avg_ask double, min_ask float, max_ask float"


def ticks_of(spark, rows):
    """Ticks from (pair, time or text, bid, ask)."""
    def written(t):
        return t if isinstance(t, str) else t.strftime("%Y%m%d %H%M%S") + f"{t.microsecond // 1000:03d}"

    return spark.createDataFrame([(p, written(t), b, a, t.date() if isinstance(t, dt.datetime) else None) for p, t, b, a in rows], TICKS)


def test_price_at_equals_a_plain_search(spark):
    pick, start = random.Random(1), dt.datetime(2020, 3, 28)
    def moment():
        return start + dt.timedelta(milliseconds=pick.randrange(0, 5 * 86_400_000, 3_600_000 // 4))

    quotes = [(pick.choice(["EURUSD", "USDJPY"]), moment(), pick.choice([None, 1.0, 1.5]), pick.choice([None, 2.0, 2.5])) for _ in range(300)]
    asked = [(i, pick.choice(["EURUSD", "USDJPY", "GBPUSD", None]), pick.choice([moment(), start - dt.timedelta(1), None])) for i in range(200)]
    requests = spark.createDataFrame(asked + asked[:3], "id int, pair string, moment timestamp_ntz")
    bad = [("EURUSD", "20200329 250000000", 9.0, 9.0), ("EURUSD", "20200230 100000000", 9.0, 9.0), ("EURUSD", "20200329 1000", 9.0, 9.0)]
    found = intraday.price_at(requests, ticks_of(spark, quotes + bad)).collect()
    want = []
    for i, pair, at in asked + asked[:3]:
        known = [(-(t - start).total_seconds(), b, a, t) for p, t, b, a in quotes if at and p == pair and t <= at and b and a]
        want.append((i, pair, at, *((min(known)[3], *min(known)[1:3]) if known else (None, None, None))))
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, want))


def test_gaps_longer_than_allowed(spark):
    start = dt.datetime(2020, 1, 1)
    hours = {"EURUSD": [0, 1, 73, 145.5, 300], "USDJPY": [10, 10, 200], "GBPUSD": [228]}
    rows = [(p, start + dt.timedelta(hours=h), None, 1.0) for p, own in hours.items() for h in own]
    rows += [("EURUSD", start + dt.timedelta(hours=100), None, None), ("USDJPY", "20200105", 1.0, 1.0)]
    found = {(r.pair, r.gap_start, r.gap_end) for r in intraday.quote_gaps(ticks_of(spark, rows)).collect()}
    def at(h):
        return None if h is None else start + dt.timedelta(hours=h)

    assert found == {(p, at(a), at(b)) for p, a, b in [("EURUSD", 73, 145.5), ("EURUSD", 145.5, 300), ("USDJPY", 10, 200), ("USDJPY", 200, None)]}


def test_hourly_bars_take_the_smallest_price_of_a_tied_time(spark):
    at = dt.datetime(2020, 1, 2, 9)
    minutes = [(0, None, 5.0), (1, 3.0, None), (1, 2.0, 4.0), (30, 9.0, 1.0), (59, 4.0, None), (59, 6.0, None)]
    bar = intraday.hourly_bars(ticks_of(spark, [("EURUSD", at + dt.timedelta(minutes=m), b, a) for m, b, a in minutes])).first()
    assert tuple(bar) == ("EURUSD", at.date(), 9, 6, 2.0, 9.0, 2.0, 4.0, 5.0, 5.0, 1.0, 1.0)


def test_quantiles_of_combined_days_are_close(spark):
    pick = random.Random(2)
    rows = [("EURUSD", dt.date(2020, 1, d), pick.choice([1.0, pick.gauss(5, 1), pick.random() * 100])) for d in range(1, 29) for _ in range(1_500)]
    ticks = spark.createDataFrame([*rows, ("EURUSD", None, 7.0), ("EURUSD", dt.date(2020, 1, 3), None)], "pair string, date date, ask float")
    found = price_ranges.price_quantiles(price_ranges.daily_price_summaries(ticks), F.date_format("date", "yyyyMM").alias("month")).collect()
    assert [(r.pair, r.month, r.asks) for r in found] == [("EURUSD", "202001", len(rows))]
    asks = [r.ask for r in ticks.where("date IS NOT NULL AND ask IS NOT NULL").collect()]
    for name, q in (("p05", 0.05), ("p50", 0.5), ("p95", 0.95)):
        value = found[0][name]
        assert sum(a < value for a in asks) / len(asks) <= q + 0.01 and sum(a <= value for a in asks) / len(asks) >= q - 0.01


CURRENCIES = [("USD", "USA", "USA"), ("EUR", "EA19", "DEU"), ("JPY", "JPN", "JPN"), ("GBP", "GBR", "GBR"), ("SEK", "SWE", "SWE")]


def test_strength_goes_through_cross_rates(spark):
    # EURUSD doubles, USDJPY halves; the yen is quoted against the dollar only, the krona not at all.
    prices = {"EURUSD": (1.0, 2.0), "USDJPY": (100.0, 50.0), "EURGBP": (0.5, 0.5), "GBPUSD": (2.0, None), "XAUUSD": (1000.0, 2000.0)}
    days = [dt.date(2020, 1, 1), dt.date(2020, 2, 1)]
    daily = spark.createDataFrame([(p, d, v, None, None) for p, own in prices.items() for d, v in zip(days, own)], DAILY)
    rates = spark.createDataFrame([("DEU", 0.5, days[1]), ("DEU", 0.25, days[1]), ("USA", 2.0, days[0])], "location string, value float, date date")
    currencies = spark.createDataFrame(CURRENCIES, "currency string, country string, code string")
    found = {(r.anchor, r.country): r for r in strength.strength_matrix(daily, rates, currencies, *days).collect()}
    assert len(found) == 20
    assert found["USA", "EA19"][2:] == ("EURUSD", 100.0, "DEU", 0.25)
    assert found["EA19", "USA"][2:4] == ("EURUSD", -50.0) and found["USA", "JPN"][2:4] == ("USDJPY", 100.0)
    assert found["JPN", "GBR"][2:4] == ("EURGBP,EURUSD,USDJPY", pytest.approx(0.0))
    assert found["USA", "SWE"][2:4] == (None, None)
    for (anchor, country), r in found.items():
        if r.path:
            back = found[country, anchor]
            assert back.path == r.path and (1 + r.percent_change / 100) * (1 + back.percent_change / 100) == pytest.approx(1)


def test_event_response_worked_example(spark):
    day = dt.date(2020, 3, 11)
    days = {-31: 99.0, -30: 1.0, -1: 3.0, 0: 4.0, 29: 5.0, 30: 99.0}
    rows = [("EURUSD", day + dt.timedelta(n), v, 1.0, 1.0 + v / 100) for n, v in days.items()] + [("USDJPY", None, 1.0, 1.0, 1.0), ("GBPUSD", day, 0.0, 1.0, 2.0)]
    currencies = spark.createDataFrame(CURRENCIES, "currency string, country string, code string")
    months = {("EA19", 2): 1.0, ("EA19", 4): 0.5, ("USA", 2): 2.0}
    rates = spark.createDataFrame([(c, dt.date(2020, m, 1), v) for (c, m), v in months.items()], "location string, date date, value float")
    found = research.event_response(spark.createDataFrame(rows, DAILY), currencies, rates, ["2020-03-11", "2020-03-11"]).collect()
    by_pair = {r.pair: tuple(r)[2:] for r in found}
    assert len(found) == 2
    assert by_pair["EURUSD"] == (2.0, 4.5, 125.0, pytest.approx(1, 1e-5), pytest.approx(1, 1e-5), -0.5, None)
    assert by_pair["GBPUSD"] == (None, 0.0, None, None, None, None, None)


def test_pairs_are_compared_over_the_same_days_only(spark):
    days = [dt.date(2020, 1, d) for d in (1, 2, 3, 4)]
    prices = {"AAABBB": [1.0, 2.0, 2.0, 4.0], "CCCDDD": [4.0, 2.0, 2.0, 1.0], "EEEFFF": [1.0, None, 3.0, 6.0], "GGGHHH": [5.0] * 4}
    rows = [(pair, day, price) for pair, own in prices.items() for day, price in zip(days, own)]
    found = research.pair_correlation(spark.createDataFrame(rows, "pair string, date date, avg_ask double")).collect()
    got = {(r.pair[0], r.other_pair[0]): (r.days, r.correlation and round(r.correlation, 9)) for r in found}
    # The third pair lacks a day, so only its last change covers the same days as the others'.
    assert got == {
        ("A", "C"): (3, -1.0), ("A", "E"): (1, None), ("A", "G"): (3, None), ("C", "E"): (1, None), ("C", "G"): (3, None), ("E", "G"): (1, None),
    }


@pytest.mark.parametrize("question", ["price_at", "quote_gaps", "hourly_bars"])
def test_no_filter_repeats_the_parse_of_lines(spark, monkeypatch, question):
    saved = []
    monkeypatch.setattr(intraday, "materialize", lambda df, name: saved.append(df) or df)
    lines = [("DAT_ASCII_EURUSD_T_202001.csv", line) for line in ("20200102 000000000,1.1,1.2,0", "not-a-time,1.1,1.2,0")]
    ticks = scan_ticks(spark.createDataFrame(lines, "file_name string, line string"))
    requests = spark.sql("SELECT 'EURUSD' AS pair, TIMESTAMP_NTZ '2020-01-02 01:00:00' AS moment")
    found = intraday.price_at(requests, ticks) if question == "price_at" else getattr(intraday, question)(ticks)
    for df in [found, *saved]:
        steps = df._jdf.queryExecution().optimizedPlan().toString().splitlines()
        assert not [s for s in steps if "Filter" in s and "split(" in s]
