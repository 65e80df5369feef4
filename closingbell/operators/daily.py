"""Statistics snapshot for one trade date.

For an exchange and a date T, each symbol that traded on T and on the
exchange's previous trading day gets one row: previous close, the day's bar,
52-week low and high, 10- and 30-day mean volume, 52-week change of the
close, and 50- and 200-day moving averages of the close. Window k holds the
symbol's active bars dated from anchor_k to T.

Plan: the scan keeps only ``[T - 370, T]`` (pushed into Parquet, pruned by
exchange), the bars are cleaned by one keyed aggregate, the per-exchange
anchors (one small row per exchange) are joined back, and every metric comes
out of a single conditional ``groupBy(xchange, symbol).agg``. That replaces
the seven keyed aggregations and eight joins a per-metric design would need,
and each (xchange, symbol) group holds at most one bar per day of the horizon,
so no group can grow with the data.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closingbell.functions.dates import HORIZON_DAYS, as_date
from closingbell.functions.numbers import mean_price, mean_volume, pct_change_2dp
from closingbell.operators.calendar import anchors_for_date, calendar_from_active
from closingbell.operators.cleaning import active_bars
from closingbell.schemas import CHANGE, STATISTICS_COLUMNS


def snapshot_scope(bars: DataFrame, day, xchange: str | None = None,
                   horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Active bars a snapshot of ``day`` can read: ``[day - horizon, day]``."""
    t = as_date(day)
    scoped = bars.where(F.col("trade_date").between(t - _dt.timedelta(days=horizon_days), t))
    if xchange is not None:
        scoped = scoped.where(F.col("xchange") == xchange)
    return active_bars(scoped)


def _with_anchors(active: DataFrame, day) -> DataFrame:
    anchors = anchors_for_date(calendar_from_active(active), day)
    return active.join(anchors, "xchange")


def quote_with_prev_close(bars: DataFrame, xchange: str, day) -> DataFrame:
    """Each symbol's bar on ``day`` with its close on the exchange's previous trading day."""
    t = F.lit(as_date(day))
    # Only T and its previous trading day matter; anchor_1 lies in [T - 370, T - 1].
    joined = _with_anchors(snapshot_scope(bars, day, xchange), day)
    d = F.col("trade_date")
    on_t, on_prev = d == t, d == F.col("anchor_1")
    agg = joined.groupBy("xchange", "symbol").agg(
        F.count(F.when(on_t, 1)).alias("_on_t"),
        F.count(F.when(on_prev, 1)).alias("_on_prev"),
        F.max(F.when(on_prev, F.col("close"))).alias("prev_close"),
        *[F.max(F.when(on_t, F.col(c))).alias(c) for c in ("open", "high", "low", "close", "volume")],
    )
    return agg.where((F.col("_on_t") > 0) & (F.col("_on_prev") > 0)).select(
        "xchange", t.alias("trade_date"), "symbol", "prev_close",
        "open", "high", "low", "close", "volume",
    )


def daily_statistics(bars: DataFrame, day, xchange: str | None = None) -> DataFrame:
    """The statistics snapshot of ``day``, for one exchange or for each exchange."""
    t = F.lit(as_date(day))
    joined = _with_anchors(snapshot_scope(bars, day, xchange), day)
    d = F.col("trade_date")
    on_t = d == t

    def in_window(k: int):
        return d >= F.col(f"anchor_{k}")

    def when_in(k: int, c: str):
        return F.when(in_window(k), F.col(c))

    agg = joined.groupBy("xchange", "symbol").agg(
        F.count(F.when(on_t, 1)).alias("_on_t"),
        F.count(F.when(d == F.col("anchor_1"), 1)).alias("_on_prev"),
        F.max(F.when(d == F.col("anchor_1"), F.col("close"))).alias("prev_close"),
        F.max(F.when(on_t, F.col("open"))).alias("open"),
        F.max(F.when(on_t, F.col("close"))).alias("close"),
        F.max(F.when(on_t, F.col("low"))).alias("day_low"),
        F.max(F.when(on_t, F.col("high"))).alias("day_high"),
        F.max(F.when(on_t, F.col("volume"))).alias("volume"),
        F.min(when_in(365, "low")).alias("low_52w"),
        F.max(when_in(365, "high")).alias("high_52w"),
        F.sum(when_in(29, "volume").cast("decimal(38,0)")).alias("_vol30"),
        F.count(when_in(29, "volume")).alias("_nvol30"),
        F.sum(when_in(9, "volume").cast("decimal(38,0)")).alias("_vol10"),
        F.count(when_in(9, "volume")).alias("_nvol10"),
        F.sum(when_in(199, "close")).alias("_close200"),
        F.count(when_in(199, "close")).alias("_nclose200"),
        F.sum(when_in(49, "close")).alias("_close50"),
        F.count(when_in(49, "close")).alias("_nclose50"),
        F.count(F.when(d == F.col("anchor_365"), 1)).alias("_on_base"),
        F.max(F.when(d == F.col("anchor_365"), F.col("close"))).alias("_base_close"),
    )
    change = F.when(F.col("_on_base") == 0, F.lit(0).cast(CHANGE)).otherwise(
        pct_change_2dp(F.col("_base_close"), F.col("close")))
    return agg.where((F.col("_on_t") > 0) & (F.col("_on_prev") > 0)).select(
        "symbol", "prev_close", "open", "close", "day_low", "day_high", "volume",
        "low_52w", "high_52w",
        mean_volume(F.col("_vol30"), F.col("_nvol30")).alias("avg_volume_30d"),
        mean_volume(F.col("_vol10"), F.col("_nvol10")).alias("avg_volume_10d"),
        change.alias("change_52w_pct"),
        mean_price(F.col("_close200"), F.col("_nclose200")).alias("moving_avg_200d"),
        mean_price(F.col("_close50"), F.col("_nclose50")).alias("moving_avg_50d"),
        "xchange", t.alias("trade_date"),
    ).select(*STATISTICS_COLUMNS)
