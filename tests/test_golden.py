"""A hand-worked example: holidays, gaps, volumes above 32 bits, zero prices, a dual listing."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from closingbell.operators import calendar, daily, history, monthly
from closingbell.schemas import BAR_SCHEMA

# Made-up bars for the test: (xchange, symbol, date, open, high, low, close, volume).
GOLDEN = """\
NASDAQ,AAA,2016-01-12,50.00,99.00,1.00,50.00,100
NASDAQ,AAA,2016-01-14,40.00,90.00,2.00,40.00,100
NASDAQ,AAA,2016-01-15,10.00,10.50,9.50,10.00,1000
NASDAQ,AAA,2016-07-01,12.00,12.50,11.50,12.00,2000
NASDAQ,AAA,2016-11-29,14.00,14.50,13.50,14.00,3000
NASDAQ,AAA,2016-12-19,15.00,15.50,14.50,15.00,4000
NASDAQ,AAA,2017-01-06,16.00,18.00,15.50,16.00,5000
NASDAQ,AAA,2017-01-13,16.00,17.25,15.75,17.00,6000
NASDAQ,AAA,2017-01-16,17.00,17.00,17.00,17.00,0
NASDAQ,AAA,2017-01-17,17.10,17.90,16.80,17.50,7002
NASDAQ,AAA,2017-01-18,20.00,30.00,19.00,25.00,8000
NASDAQ,BBB,2017-01-13,5.00,5.20,4.90,5.00,2000000000
NASDAQ,BBB,2017-01-17,5.00,5.10,3.90,4.00,2000000000
NASDAQ,CCC,2017-01-06,8.00,8.00,8.00,8.00,300
NASDAQ,CCC,2017-01-17,8.00,8.50,8.00,8.40,400
NASDAQ,DDD,2017-01-17,0.00,0.00,0.00,0.00,0
NASDAQ,EEE,2017-01-13,0.10,1.50,0.10,1.50,50
NYSE,AAA,2017-01-06,100.00,100.00,100.00,100.00,10
NYSE,AAA,2017-01-18,100.00,100.00,90.00,90.00,10
"""


@pytest.fixture(scope="module")
def bars(spark):
    rows = []
    for line in GOLDEN.splitlines():
        x, s, d, o, h, lo, c, v = line.split(",")
        rows.append((s, dt.date.fromisoformat(d), D(o), D(h), D(lo), D(c), int(v), x))
    return spark.createDataFrame(rows, BAR_SCHEMA)


def test_anchors(bars):
    row = calendar.lookback_anchors(bars, "NASDAQ", "2017-01-17").first()
    assert [row[f"anchor_{k}"].isoformat() for k in (1, 9, 29, 49, 199, 365)] == [
        "2017-01-13", "2017-01-06", "2016-12-19", "2016-11-29", "2016-07-01", "2016-01-15"]


def test_snapshot(bars):
    rows = {r.symbol: r for r in daily.daily_statistics(bars, "2017-01-17", "NASDAQ").collect()}
    assert sorted(rows) == ["AAA", "BBB"]
    aaa, bbb = rows["AAA"], rows["BBB"]
    assert (aaa.prev_close, aaa.open, aaa.close, aaa.day_low, aaa.day_high, aaa.volume) == (
        D("17.00"), D("17.10"), D("17.50"), D("16.80"), D("17.90"), 7002)
    assert (aaa.low_52w, aaa.high_52w) == (D("9.50"), D("18.00"))
    # 5500.5 rounds half up to 5501.
    assert (aaa.avg_volume_30d, aaa.avg_volume_10d) == (5501, 6001)
    assert aaa.change_52w_pct == D("75.00")
    assert (aaa.moving_avg_200d, aaa.moving_avg_50d) == (D("15.25"), D("15.90"))
    assert (bbb.avg_volume_30d, bbb.change_52w_pct) == (2000000000, D("0.00"))
    assert (bbb.moving_avg_200d, bbb.moving_avg_50d) == (D("4.50"), D("4.50"))


def test_holiday_gives_no_rows(bars):
    assert daily.daily_statistics(bars, "2017-01-16").count() == 0


def test_all_dates_agree_with_snapshot(bars):
    one_day = daily.daily_statistics(bars, "2017-01-17")
    backfill = history.statistics_backfill(bars, "2017-01-17", "2017-01-17")
    assert sorted(map(tuple, one_day.collect())) == sorted(map(tuple, backfill.collect()))


def _report(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.orderBy("rank").collect()]


def test_monthly_reports(bars):
    mb = monthly.month_bars(bars, "NASDAQ", "2017-01")
    assert _report(monthly.top_month_change(mb), "symbol", "change_pct") == [
        ("BBB", D("20.00")), ("EEE", D("0.00")), ("CCC", D("-5.00")), ("AAA", D("-56.25")), ("DDD", None)]
    assert _report(monthly.bottom_month_change(mb), "symbol", "change_pct") == [
        ("AAA", D("-56.25")), ("CCC", D("-5.00")), ("EEE", D("0.00")), ("BBB", D("20.00")), ("DDD", None)]
    assert _report(monthly.top_month_volume(mb), "symbol", "total_volume") == [
        ("BBB", 4000000000), ("AAA", 26002), ("CCC", 700), ("EEE", 50), ("DDD", 0)]
    assert _report(monthly.bottom_month_volume(mb), "symbol", "total_volume") == [
        ("DDD", 0), ("EEE", 50), ("CCC", 700), ("AAA", 26002), ("BBB", 4000000000)]
    gains = _report(monthly.top_intraday_gain(mb), "symbol", "trade_date", "prcchgpct")
    assert [(s, d.day, g) for s, d, g in gains] == [
        ("AAA", 18, D("25.00")), ("AAA", 13, D("6.25")), ("CCC", 17, D("5.00")), ("AAA", 17, D("2.34")),
        ("AAA", 6, D("0.00")), ("AAA", 16, D("0.00")), ("BBB", 13, D("0.00")), ("CCC", 6, D("0.00")),
        ("BBB", 17, D("-20.00")), ("DDD", 17, None)]
    reports = monthly.monthly_reports(mb)
    assert reports.count() == 5 + 5 + 5 + 5 + 10


def test_conflicting_versions_are_quarantined(spark, bars):
    from closingbell.operators import cleaning
    # Made-up rows for the test: one exact repeat and one corrected second version.
    repeat = bars.where("symbol = 'CCC'")
    corrected = bars.where("symbol = 'BBB' AND trade_date = '2017-01-13'").selectExpr(
        "symbol", "trade_date", "open", "high", "low", "close", "volume + 1 AS volume", "xchange")
    dirty = bars.unionByName(repeat).unionByName(corrected)
    clean = cleaning.clean_bars(dirty)
    assert clean.count() == bars.count() - 1
    assert clean.where("symbol = 'BBB' AND trade_date = '2017-01-13'").count() == 0
    assert cleaning.conflicting_bars(dirty).count() == 2
