"""Landing-line parsing edge cases, the text record, and plan shape checks."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import re

from closingbell.functions.text import statistics_text_lines
from closingbell.operators import daily, history
from closingbell.sources.tables import read_bars
from tests.conftest import data_root
from tests.test_golden import bars  # fixture

# Made-up vendor lines for the test, one per edge case.
LINES = [
    "Symbol,Date,Open,High,Low,Close,Volume",
    "AAA,30-Feb-2017,1,1,1,1,1",
    "AAA,17-Jan-2017 00:00,1,1,1,1,1",
    "BBB,17-JAN-2017,1,1,1,1,1",
    "CCC,3-Jan-2017,1,1,1,1,1",
    "DDD,17-Jan-2017,17.105,*,1,2,7",
    "EEE,17-Jan-2017,1,2",
    "FFF,17-Jan-2017,99999999.99,1,1,1,1,extra",
    "GGG,17-Jan-2017,12.5,12,,1e5,99999999999999999999",
    "",
]


def test_text_record(bars):
    lines = {r.symbol: r.line for r in statistics_text_lines(
        daily.daily_statistics(bars, "2017-01-17", "NASDAQ")).collect()}
    assert lines["AAA"] == ("AAA,17.00,17.10,17.50,'16.80-17.90',7002,'9.5-18.0',0000005501,"
                            "0000006001,'+75.00',000015.25,000015.90,'NASDAQ','2017-01-17'")
    assert lines["BBB"] == ("BBB,5.00,5.00,4.00,'3.90-5.10',2000000000,'3.9-5.2',2000000000,"
                            "2000000000,'+0.00',000004.50,000004.50,'NASDAQ','2017-01-17'")


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_snapshot_scan_is_pruned(spark):
    bars = read_bars(spark, data_root("sf0.01"))
    plan = _plan(daily.daily_statistics(bars, "2026-11-30", "CEDAR"))
    assert "GreaterThanOrEqual(trade_date,2025-11-25)" in plan
    assert "LessThanOrEqual(trade_date,2026-11-30)" in plan
    assert "EqualTo(xchange,CEDAR)" in plan


def test_no_python_in_the_hot_path(spark):
    bars = read_bars(spark, data_root("sf0.01"))
    for df in (daily.daily_statistics(bars, "2026-11-30"), history.rolling_statistics(bars)):
        plan = _plan(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan
