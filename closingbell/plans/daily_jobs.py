"""Scheduled bar-quality, calendar and statistics jobs over a table root.

Each ``run_*`` function reads the stored tables under ``root`` and returns the
job's result as a DataFrame. Jobs that need an exchange, a date or a month and
are not given one use the defaults of :mod:`closingbell.plans.defaults`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closingbell.operators import calendar, cleaning, daily, history, listings, risk, signals
from closingbell.plans.defaults import busiest_exchange_and_day, latest_trading_day
from closingbell.session import new_run_folder
from closingbell.sources.tables import read_bars


def run_dedupe_bars(spark: SparkSession, root: str, quarantine_dir: str | None = None) -> DataFrame:
    """Clean bars: one row per key whose stored versions agree.

    Every row of a key with conflicting versions is written to a quarantine
    folder (a fresh run folder unless one is given) for inspection.
    """
    bars = read_bars(spark, root)
    quarantine_dir = quarantine_dir or new_run_folder(spark, "bar-conflicts")
    cleaning.conflicting_bars(bars).write.mode("overwrite").parquet(quarantine_dir)
    return cleaning.clean_bars(bars)


def run_bar_key_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.bar_key_duplicates(read_bars(spark, root))


def run_invalid_bars(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.invalid_bars(read_bars(spark, root))


def run_trading_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Every exchange's trading days, newest first."""
    return (calendar.trading_calendar(read_bars(spark, root))
            .orderBy(F.asc("xchange"), F.desc("trade_date")))


def run_lookback_anchors(spark: SparkSession, root: str, xchange: str | None = None,
                         day=None) -> DataFrame:
    bars = read_bars(spark, root)
    if xchange is None:
        xchange, busiest_day = busiest_exchange_and_day(bars)
        day = day or busiest_day
    day = day or latest_trading_day(bars, xchange)
    return calendar.lookback_anchors(bars, xchange, day)


def run_lookback_anchors_history(spark: SparkSession, root: str) -> DataFrame:
    return calendar.lookback_anchors_history(read_bars(spark, root))


def run_quote_with_prev_close(spark: SparkSession, root: str, xchange: str | None = None,
                              day=None) -> DataFrame:
    bars = read_bars(spark, root)
    if xchange is None:
        xchange, busiest_day = busiest_exchange_and_day(bars)
        day = day or busiest_day
    day = day or latest_trading_day(bars, xchange)
    return daily.quote_with_prev_close(bars, xchange, day)


def run_daily_statistics(spark: SparkSession, root: str, day=None,
                         xchange: str | None = None) -> DataFrame:
    """The statistics snapshot of the latest trading day, on every exchange."""
    bars = read_bars(spark, root)
    day = day or latest_trading_day(bars, xchange) or " "  # any date gives no rows without a traded bar
    return daily.daily_statistics(bars, day, xchange)


def run_moving_averages_history(spark: SparkSession, root: str) -> DataFrame:
    return history.moving_averages_history(read_bars(spark, root))


def run_volume_averages_history(spark: SparkSession, root: str) -> DataFrame:
    return history.volume_averages_history(read_bars(spark, root))


def run_range_52w_history(spark: SparkSession, root: str) -> DataFrame:
    return history.range_52w_history(read_bars(spark, root))


def run_change_52w_history(spark: SparkSession, root: str) -> DataFrame:
    return history.change_52w_history(read_bars(spark, root))


def run_prev_close_history(spark: SparkSession, root: str) -> DataFrame:
    return history.prev_close_history(read_bars(spark, root))


def run_dual_listings(spark: SparkSession, root: str) -> DataFrame:
    return listings.dual_listings(read_bars(spark, root))


def run_symbol_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Trading days each symbol skipped between its first and last bar, as runs."""
    return calendar.symbol_gaps(read_bars(spark, root))


def run_price_signals_history(spark: SparkSession, root: str, xchange: str | None = None) -> DataFrame:
    return signals.price_signals_history(read_bars(spark, root), xchange)


def run_market_breadth_history(spark: SparkSession, root: str, xchange: str | None = None) -> DataFrame:
    return signals.market_breadth_history(read_bars(spark, root), xchange)


def run_crossover_trades(spark: SparkSession, root: str, xchange: str | None = None) -> DataFrame:
    return signals.crossover_trades(read_bars(spark, root), xchange)


def run_risk_statistics(spark: SparkSession, root: str, day=None, xchange: str | None = None) -> DataFrame:
    """Risk figures beside the statistics snapshot of the latest trading day."""
    bars = read_bars(spark, root)
    day = day or latest_trading_day(bars, xchange) or " "
    return risk.risk_statistics(bars, day, xchange)
