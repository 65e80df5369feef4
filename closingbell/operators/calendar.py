"""Trading calendars and look-back anchors.

An exchange's trading days are the dates on which at least one of its symbols
traded with volume above zero; holidays on which only zero-volume bars were
printed are not trading days. The "N-day" windows of the statistics start at
an anchor: the latest trading day on or before ``T - k`` calendar days, among
the trading days from ``T - 370`` on, or ``T - k`` itself when there is none.

Calendars are tiny (exchanges x days), so every join of bars against one is a
broadcast: the bars stay where cleaning has put them.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closingbell.functions.dates import HORIZON_DAYS, LOOKBACK_DAYS, as_date
from closingbell.operators.cleaning import active_bars

ANCHOR_COLUMNS = [f"anchor_{k}" for k in LOOKBACK_DAYS]


def calendar_from_active(active: DataFrame) -> DataFrame:
    """Distinct (xchange, trade_date) of already-active bars."""
    return active.select("xchange", "trade_date").distinct()


def trading_calendar(bars: DataFrame, xchange: str | None = None,
                     since=None) -> DataFrame:
    """Trading days per exchange, optionally for one exchange and from a first date on."""
    scoped = bars
    if xchange is not None:
        scoped = scoped.where(F.col("xchange") == xchange)
    if since is not None:
        scoped = scoped.where(F.col("trade_date") >= F.lit(as_date(since)))
    return calendar_from_active(active_bars(scoped))


def _anchor_aggregates(trade_date: Column, day: Column) -> list[Column]:
    return [
        F.coalesce(F.max(F.when(trade_date <= F.date_sub(day, k), trade_date)),
                   F.date_sub(day, k)).alias(f"anchor_{k}")
        for k in LOOKBACK_DAYS
    ]


def anchors_for_date(calendar: DataFrame, day, by_exchange: bool = True) -> DataFrame:
    """Anchors of date ``day`` per exchange present in ``calendar``.

    ``calendar`` must already be limited to ``[day - 370, day]``.
    """
    t = F.lit(as_date(day))
    aggs = _anchor_aggregates(F.col("trade_date"), t)
    grouped = calendar.groupBy("xchange") if by_exchange else calendar
    return grouped.agg(*aggs)


def lookback_anchors(bars: DataFrame, xchange: str, day) -> DataFrame:
    """Exactly one row of anchors for (xchange, day), even with an empty calendar."""
    t = as_date(day)
    scoped = bars.where(
        (F.col("xchange") == xchange)
        & F.col("trade_date").between(t - _dt.timedelta(days=HORIZON_DAYS), t)
    )
    cal = calendar_from_active(active_bars(scoped))
    # A global aggregate always yields one row, which is the one we want.
    anchors = cal.agg(*_anchor_aggregates(F.col("trade_date"), F.lit(t)))
    return anchors.select(
        F.lit(xchange).alias("xchange"),
        F.lit(t).alias("trade_date"),
        F.lit(t - _dt.timedelta(days=HORIZON_DAYS)).alias("horizon_start"),
        *ANCHOR_COLUMNS,
    )


def anchors_history(calendar: DataFrame) -> DataFrame:
    """Anchors for every (xchange, trade_date) of a calendar.

    anchor_k is the latest calendar date in ``[T - 370, T - k]``: a maximum over
    a range frame of the exchange's calendar, ordered by day number. The window
    is partitioned by exchange; a calendar holds one row per trading day, so a
    partition stays a few thousand rows however many symbols trade.
    """
    day_no = F.unix_date("trade_date")
    w = Window.partitionBy("xchange").orderBy(day_no)
    cols = [
        F.coalesce(
            F.max("trade_date").over(w.rangeBetween(-HORIZON_DAYS, -k)),
            F.date_sub("trade_date", k),
        ).alias(f"anchor_{k}")
        for k in LOOKBACK_DAYS
    ]
    return calendar.select(
        "xchange", "trade_date",
        F.date_sub("trade_date", HORIZON_DAYS).alias("horizon_start"),
        *cols,
    )


def lookback_anchors_history(bars: DataFrame, xchange: str | None = None) -> DataFrame:
    """Anchors for every exchange and every one of its trading days."""
    return anchors_history(trading_calendar(bars, xchange))


def symbol_gaps(bars: DataFrame, xchange: str | None = None) -> DataFrame:
    """Runs of the exchange's trading days a symbol skipped between two of its bars.

    Each trading day gets its number within the exchange's calendar (a small
    table, joined as a broadcast); a symbol's bars,
    ordered by date, skipped ``n`` days wherever consecutive numbers differ by
    ``n + 1``. One row per gap: the first and last skipped day and how many.
    """
    scoped = bars if xchange is None else bars.where(F.col("xchange") == xchange)
    active = active_bars(scoped)
    numbered = calendar_from_active(active).withColumn(
        "day_no", F.row_number().over(Window.partitionBy("xchange").orderBy("trade_date")))
    per_bar = active.select("xchange", "symbol", "trade_date").join(
        F.broadcast(numbered), ["xchange", "trade_date"])
    w = Window.partitionBy("xchange", "symbol").orderBy("day_no")
    gaps = per_bar.select(
        "xchange", "symbol", "day_no", F.lag("day_no").over(w).alias("prev_no")
    ).where(F.col("day_no") - F.col("prev_no") > 1)
    first_day = numbered.select("xchange", F.col("day_no").alias("first_no"),
                                F.col("trade_date").alias("first_missing"))
    last_day = numbered.select("xchange", F.col("day_no").alias("last_no"),
                               F.col("trade_date").alias("last_missing"))
    return (gaps.withColumn("first_no", F.col("prev_no") + 1)
            .withColumn("last_no", F.col("day_no") - 1)
            .join(F.broadcast(first_day), ["xchange", "first_no"])
            .join(F.broadcast(last_day), ["xchange", "last_no"])
            .select("xchange", "symbol", "first_missing", "last_missing",
                    (F.col("day_no") - F.col("prev_no") - 1).cast("bigint").alias("missing_days")))
