"""Properties that hold for any input: statistics order, partitioning independence, symmetry."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from conftest import collect_sorted
from fxroll.operators import strength
from fxroll.operators.quotes import daily_quotes
from fxroll.sources.ticks import scan_ticks

PRICE = st.one_of(
    st.none(),
    st.integers(min_value=1, max_value=400_000).map(lambda n: f"{n / 4096:.5f}"),
)
LINE = st.tuples(st.integers(min_value=1, max_value=28), PRICE, PRICE)
FILES = st.sampled_from(["DAT_ASCII_EURUSD_T_202001.csv", "DAT_ASCII_USDJPY_T_202001.csv"])


def _lines(spark, rows):
    data = [
        (name, f"202001{day:02d} 000000000,{bid or ''},{ask or ''},0", dt.datetime(2020, 2, 1))
        for name, (day, bid, ask) in rows
    ]
    return spark.createDataFrame(data, "file_name string, line string, landed_at timestamp")


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=st.lists(st.tuples(FILES, LINE), min_size=1, max_size=40))
def test_min_avg_max_and_partitioning(spark, rows):
    lines = _lines(spark, rows)
    daily = daily_quotes(scan_ticks(lines))
    for r in daily.collect():
        for lo, mean, hi in [(r.min_bid, r.avg_bid, r.max_bid), (r.min_ask, r.avg_ask, r.max_ask)]:
            assert (lo is None) == (mean is None) == (hi is None)
            if lo is not None:
                assert lo - 1e-9 <= mean <= hi + 1e-9
    spread = daily_quotes(scan_ticks(lines.repartition(7)))
    assert collect_sorted(spread.collect()) == collect_sorted(daily.collect())


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(p0=st.integers(min_value=1, max_value=10_000), p1=st.integers(min_value=1, max_value=10_000))
def test_change_against_each_other_is_negated(spark, p0, p1):
    daily = spark.createDataFrame(
        [("EURUSD", dt.date(2020, 6, 1), p0 / 64), ("EURUSD", dt.date(2020, 7, 1), p1 / 64)],
        "pair string, date date, avg_ask double",
    )
    rates = spark.createDataFrame([], "location string, value float, date date")
    currencies = spark.createDataFrame(
        [("EUR", "EA19", "DEU"), ("USD", "USA", "USA")], "currency string, country string, code string"
    )
    usa = strength.relative_strength(daily, rates, currencies, "USA", "2020-06-01", "2020-07-01")
    ea = strength.relative_strength(daily, rates, currencies, "EA19", "2020-06-01", "2020-07-01")
    a = usa.where(F.col("pair").isNotNull()).first().percent_change
    b = ea.where(F.col("pair").isNotNull()).first().percent_change
    assert a == 0.0 - b
