"""Scheduled monthly jobs over a table root.

Single-month jobs default to the busiest exchange and the month of its latest
trading day (:mod:`closingbell.plans.defaults`); history jobs cover every
exchange and month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from closingbell.operators import monthly
from closingbell.operators.periods import period_bars
from closingbell.plans.defaults import busiest_exchange_and_day, latest_month
from closingbell.sources.tables import read_bars


def _month_bars(spark: SparkSession, root: str, xchange: str | None, month: str | None):
    bars = read_bars(spark, root)
    if xchange is None:
        xchange, busiest_day = busiest_exchange_and_day(bars)
        month = month or (busiest_day.strftime("%Y-%m") if busiest_day else None)
    month = month or latest_month(bars, xchange)
    if month is None:  # no traded bar, so no latest month to report on
        bars = bars.where("false")
    return monthly.month_bars(bars, xchange, month)


def run_month_bounds(spark, root, xchange=None, month=None) -> DataFrame:
    return monthly.month_bounds(_month_bars(spark, root, xchange, month))


def run_month_first_last_bars(spark, root, xchange=None, month=None) -> DataFrame:
    return monthly.month_first_last_bars(_month_bars(spark, root, xchange, month))


def run_month_price_change(spark, root, xchange=None, month=None) -> DataFrame:
    return monthly.month_price_change(_month_bars(spark, root, xchange, month))


def run_month_total_volume(spark, root, xchange=None, month=None) -> DataFrame:
    return monthly.month_total_volume(_month_bars(spark, root, xchange, month))


def run_intraday_gain(spark, root, xchange=None, month=None) -> DataFrame:
    return monthly.intraday_gain(_month_bars(spark, root, xchange, month))


def run_top_month_change(spark, root, xchange=None, month=None, k: int = 10) -> DataFrame:
    return monthly.top_month_change(_month_bars(spark, root, xchange, month), k)


def run_bottom_month_change(spark, root, xchange=None, month=None, k: int = 10) -> DataFrame:
    return monthly.bottom_month_change(_month_bars(spark, root, xchange, month), k)


def run_top_month_volume(spark, root, xchange=None, month=None, k: int = 10) -> DataFrame:
    return monthly.top_month_volume(_month_bars(spark, root, xchange, month), k)


def run_bottom_month_volume(spark, root, xchange=None, month=None, k: int = 10) -> DataFrame:
    return monthly.bottom_month_volume(_month_bars(spark, root, xchange, month), k)


def run_top_intraday_gain(spark, root, xchange=None, month=None, k: int = 10) -> DataFrame:
    return monthly.top_intraday_gain(_month_bars(spark, root, xchange, month), k)


def run_month_price_change_history(spark: SparkSession, root: str) -> DataFrame:
    return monthly.month_price_change(monthly.month_bars(read_bars(spark, root)))


def run_monthly_rankings_history(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return monthly.monthly_reports(monthly.month_bars(read_bars(spark, root)), k)


def run_period_bars(spark: SparkSession, root: str, xchange: str | None = None) -> DataFrame:
    """Weekly, monthly and yearly bars of every symbol."""
    return period_bars(read_bars(spark, root), xchange)
