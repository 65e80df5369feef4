"""The 52-week low and high of every bar: how often bars are sorted for them, and gaps and missing prices."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from closingbell.operators import history
from closingbell.schemas import BAR_SCHEMA


def test_yearly_extremes_sort_the_bars_once_each_way(spark):
    bars = spark.createDataFrame([], BAR_SCHEMA)
    clean, ranges = (df._jdf.queryExecution().executedPlan().toString().count("Sort [xchange")
                     for df in (history.active_with_anchors(bars), history.range_52w_history(bars)))
    assert ranges - clean == 2


def test_yearly_range_over_gaps_and_missing_prices(spark):
    days = [dt.date(2020, 1, 1) + dt.timedelta(days=d) for d in range(0, 1500, 7) if not 400 < d < 900]
    price = lambda n: None if n % 5 < 2 or 60 < n < 75 else Decimal(n * 37 % 101 + 1)
    rows = [("S", day, price(n), price(n + 3), price(n), price(n), 5, "ALDER") for n, day in enumerate(days)]
    found = {r.trade_date: (r.low_52w, r.high_52w) for r in
             history.range_52w_history(spark.createDataFrame(rows, BAR_SCHEMA)).collect()}
    for day in days:
        # Trading days come every week, so the window starts at the last one on or before a year ago, if within 370 days.
        start = max((d for d in days if 365 <= (day - d).days <= 370), default=day - dt.timedelta(days=365))
        lows, highs = ([r[i] for r in rows if start <= r[1] <= day and r[i] is not None] for i in (4, 3))
        assert found[day] == (min(lows, default=None), max(highs, default=None))
