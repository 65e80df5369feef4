"""Statistics for every symbol on every day it traded, in one pass.

Window k of date T runs from anchor_k to T. No trading day lies after anchor_k
and on or before T - k, so the window is every bar after T - k plus at most one:
the symbol's last bar on or before T - k (the bar *before* the window), which
counts only if it is dated exactly anchor_k. That one bar also gives the
previous close (k = 1) and the 52-week base (k = 365).

No window is added up again from bar to bar:

* sums and counts are differences of running totals, here and at the bar before;
* highs and lows come from running extremes inside fixed blocks of k days. T - k
  lies in the block before T's, so a window is the start of one block, up to T,
  and the end of the other, after the bar before. Extremes carry the number of
  their block, so that a running extreme over the whole listing starts anew with
  each block. One pass goes backwards, all others forwards: bars are sorted twice.

The windows are partitioned by (xchange, symbol). After cleaning, a partition
holds at most one bar per day of history, so even the busiest symbol stays a
few thousand rows per task. Cleaning leaves the bars dealt out and sorted that
way; the per-date anchors come from the exchange calendar, which is small and
joins as a broadcast, so that the bars stay in place.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closingbell.functions.dates import HORIZON_DAYS, as_date
from closingbell.functions.numbers import mean_price, mean_volume, pct_change_2dp
from closingbell.operators.calendar import ANCHOR_COLUMNS, anchors_history, calendar_from_active
from closingbell.operators.cleaning import active_bars
from closingbell.schemas import CHANGE, STATISTICS_COLUMNS


YEAR = 365  # the window of highs and lows, and the length of their blocks

# The values of a bar before a window that its sums and counts need.
CLOSES, VOLUMES = (["close", "_close_total", "_close_count"], ["volume", "_volume_total", "_volume_count"])
AVERAGES = {49: CLOSES, 199: CLOSES}


def _symbol_days():
    """A symbol's bars on one exchange, in the order in which cleaning leaves them."""
    return Window.partitionBy("xchange", "symbol").orderBy("trade_date")


def _last_bar(k: int, columns: list[str]) -> Column:
    """The columns named of the symbol's last bar on or before T - k."""
    # Written in SQL, where a range of days may go by the date itself.
    return F.expr(f"last(struct({', '.join(columns)})) over (partition by xchange, symbol order by trade_date "
                  f"range between unbounded preceding and {k} preceding)")


def _totals(*columns: str) -> dict[str, Column]:
    """Running totals and counts, from the symbol's first bar on."""
    so_far = _symbol_days().rowsBetween(Window.unboundedPreceding, 0)
    # Prices add up as whole cents, which is fast; a total of volumes may pass 64 bits.
    whole = {"close": (F.col("close") * 100).cast("bigint"), "volume": F.col("volume").cast("decimal(28,0)")}
    return ({f"_{c}_total": F.coalesce(F.sum(whole[c]).over(so_far), F.lit(0)) for c in columns}
            | {f"_{c}_count": F.count(c).over(so_far) for c in columns})


def _with_later_extremes(active: DataFrame) -> DataFrame:
    """Adds ``_low_after`` and ``_high_after``: the extremes of the bars after a bar in its block."""
    later = Window.partitionBy("xchange", "symbol").orderBy(F.desc("trade_date")).rowsBetween(Window.unboundedPreceding, -1)
    nearest = {"low": F.min(_in_block("low", F.col("_block"))), "high": F.max(_in_block("high", -F.col("_block")))}
    return active.withColumns({f"_{c}_after": extreme.over(later) for c, extreme in nearest.items()}).withColumns(
        {f"_{c}_after": _if_block(f"_{c}_after", F.col("_block") * sign, c) for c, sign in (("low", 1), ("high", -1))})


def _with_earlier_extremes(rows: DataFrame) -> DataFrame:
    """Adds the extremes of the bars ahead of a bar in its block, and of the whole block before."""
    ahead, so_far = (_symbol_days().rowsBetween(Window.unboundedPreceding, end) for end in (-1, 0))
    latest = {"low": F.min(_in_block("low", -F.col("_block"))), "high": F.max(_in_block("high", F.col("_block")))}
    rows = rows.withColumns({f"_{c}_latest": extreme.over(ahead) for c, extreme in latest.items()})
    blocks = {"low": -F.col("_block"), "high": F.col("_block")}
    # Where a block begins, the bars ahead still give the extreme of the whole block before.
    begun = {f"_{c}_begun": F.last(F.when(F.col(f"_{c}_latest.block") != block, F.col(f"_{c}_latest")), ignorenulls=True).over(so_far)
             for c, block in blocks.items()}
    one_before = {"low": 1 - F.col("_block"), "high": F.col("_block") - 1}
    return rows.withColumns(begun).withColumns(
        {f"_{c}_ahead": _if_block(f"_{c}_latest", blocks[c], c) for c in blocks}
        | {f"_{c}_last_block": _if_block(f"_{c}_begun", one_before[c], c) for c in blocks}).drop(
        *[f"_{c}_{name}" for c in blocks for name in ("latest", "begun")])


def _in_block(c: str, block: Column) -> Column:
    """A value behind the number of its block: the extreme of such pairs is that of the first block by this number."""
    return F.when(F.col(c).isNotNull(), F.struct(block.alias("block"), F.col(c)))


def _if_block(pair: str, block: Column, c: str) -> Column:
    return F.when(F.col(f"{pair}.block") == block, F.col(f"{pair}.{c}"))


def with_look_backs(active: DataFrame, before: dict[int, list[str]], totals: tuple[str, ...] = (),
                    extremes: bool = False) -> DataFrame:
    """Adds what the expressions below read, in two steps over the same partitioning.

    For each k in ``before``: ``_before_k``, the symbol's last bar on or before T - k
    with the columns named, and ``_on_anchor_k``, whether it counts. With ``totals``
    and ``extremes`` these bars also carry running totals and block extremes.
    """
    if extremes:
        active = active.withColumn("_block", F.floor(F.unix_date("trade_date") / YEAR))
        before = before | {YEAR: [*before.get(YEAR, []), "_block", "low", "high", "_low_after", "_high_after"]}
        active = _with_earlier_extremes(_with_later_extremes(active))
    running = active.withColumns(_totals(*totals)) if totals else active
    looked = running.withColumns({
        f"_before_{k}": _last_bar(k, ["trade_date", *columns]) for k, columns in before.items()})
    return looked.withColumns({
        f"_on_anchor_{k}": F.coalesce(F.col(f"_before_{k}.trade_date") == F.col(f"anchor_{k}"), F.lit(False))
        for k in before})


def anchor_value(k: int, c: str) -> Column:
    """The anchor_k bar's value of column ``c``; NULL without such a bar."""
    return F.when(F.col(f"_on_anchor_{k}"), F.col(f"_before_{k}.{c}"))


def _window_sum(k: int, c: str) -> Column:
    since = F.col(f"_{c}_total") - F.coalesce(F.col(f"_before_{k}._{c}_total"), F.lit(0))
    since = since.cast("decimal(20,0)") / 100 if c == "close" else since
    return since + F.coalesce(anchor_value(k, c), F.lit(0))


def _window_count(k: int, c: str) -> Column:
    since = F.col(f"_{c}_count") - F.coalesce(F.col(f"_before_{k}._{c}_count"), F.lit(0))
    return since + F.when(anchor_value(k, c).isNotNull(), 1).otherwise(0)


def moving_avg(k: int) -> Column:
    return mean_price(_window_sum(k, "close"), _window_count(k, "close"))


def avg_volume(k: int) -> Column:
    return mean_volume(_window_sum(k, "volume"), _window_count(k, "volume"))


def earlier_extreme(c: str) -> Column:
    """The lowest ``low`` or highest ``high`` of the bars before T dated anchor_365 or later; NULL if none has one."""
    pick = F.least if c == "low" else F.greatest
    bar = f"_before_{YEAR}"
    last_block = F.when(F.col(f"{bar}._block") == F.col("_block") - 1, F.col(f"{bar}._{c}_after")).otherwise(
        F.col(f"_{c}_last_block"))
    return pick(f"_{c}_ahead", last_block, anchor_value(YEAR, c))


def low_52w() -> Column:
    return F.least("low", earlier_extreme("low"))


def high_52w() -> Column:
    return F.greatest("high", earlier_extreme("high"))


def change_52w() -> Column:
    return F.when(~F.col(f"_on_anchor_{YEAR}"), F.lit(0).cast(CHANGE)).otherwise(
        pct_change_2dp(anchor_value(YEAR, "close"), F.col("close")))


def active_with_anchors(bars: DataFrame, xchange: str | None = None,
                        first=None, last=None) -> DataFrame:
    """Active bars joined to the anchors of their own date.

    With ``first``/``last`` the scan keeps ``[first - 370, last]``: everything
    the windows of dates in ``[first, last]`` can reach.
    """
    scoped = bars
    if xchange is not None:
        scoped = scoped.where(F.col("xchange") == xchange)
    if first is not None:
        scoped = scoped.where(
            F.col("trade_date") >= F.lit(as_date(first) - _dt.timedelta(days=HORIZON_DAYS)))
    if last is not None:
        scoped = scoped.where(F.col("trade_date") <= F.lit(as_date(last)))
    active = active_bars(scoped)
    anchors = anchors_history(calendar_from_active(active)).select(
        "xchange", "trade_date", *ANCHOR_COLUMNS)
    return active.join(F.broadcast(anchors), ["xchange", "trade_date"])


def moving_averages_history(bars: DataFrame, xchange: str | None = None) -> DataFrame:
    return with_look_backs(active_with_anchors(bars, xchange), AVERAGES, ("close",)).select(
        "xchange", "symbol", "trade_date",
        moving_avg(49).alias("moving_avg_50d"), moving_avg(199).alias("moving_avg_200d"))


def volume_averages_history(bars: DataFrame, xchange: str | None = None) -> DataFrame:
    return with_look_backs(active_with_anchors(bars, xchange), {9: VOLUMES, 29: VOLUMES}, ("volume",)).select(
        "xchange", "symbol", "trade_date",
        avg_volume(9).alias("avg_volume_10d"), avg_volume(29).alias("avg_volume_30d"))


def range_52w_history(bars: DataFrame, xchange: str | None = None) -> DataFrame:
    return with_look_backs(active_with_anchors(bars, xchange), {}, extremes=True).select(
        "xchange", "symbol", "trade_date", low_52w().alias("low_52w"), high_52w().alias("high_52w"))


def change_52w_history(bars: DataFrame, xchange: str | None = None) -> DataFrame:
    return with_look_backs(active_with_anchors(bars, xchange), {YEAR: ["close"]}).select(
        "xchange", "symbol", "trade_date", change_52w().alias("change_52w_pct"))


def prev_close_history(bars: DataFrame, xchange: str | None = None) -> DataFrame:
    return with_look_backs(active_with_anchors(bars, xchange), {1: ["close"]}).where("_on_anchor_1").select(
        "xchange", "symbol", "trade_date", anchor_value(1, "close").alias("prev_close"), "close")


def rolling_statistics(bars: DataFrame, xchange: str | None = None,
                       first=None, last=None) -> DataFrame:
    """Every snapshot row of every date (in ``[first, last]`` when given).

    Restricting to the output dates happens after the windows, so windows of
    the first dates still reach back before ``first``.
    """
    return statistics_rows(active_with_anchors(bars, xchange, first, last), first)


def statistics_rows(active: DataFrame, first=None) -> DataFrame:
    """The snapshot rows of active bars with their anchors, from date ``first`` on."""
    before = AVERAGES | {9: VOLUMES, 29: VOLUMES, 1: ["close"], YEAR: ["close"]}
    rows = with_look_backs(active, before, ("close", "volume"), extremes=True).where("_on_anchor_1").select(
        "symbol", anchor_value(1, "close").alias("prev_close"), "open", "close",
        F.col("low").alias("day_low"), F.col("high").alias("day_high"), "volume",
        low_52w().alias("low_52w"), high_52w().alias("high_52w"),
        avg_volume(29).alias("avg_volume_30d"), avg_volume(9).alias("avg_volume_10d"),
        change_52w().alias("change_52w_pct"),
        moving_avg(199).alias("moving_avg_200d"), moving_avg(49).alias("moving_avg_50d"), "xchange", "trade_date")
    if first is not None:
        rows = rows.where(F.col("trade_date") >= F.lit(as_date(first)))
    return rows.select(*STATISTICS_COLUMNS)


def statistics_backfill(bars: DataFrame, first, last, xchange: str | None = None) -> DataFrame:
    """Snapshots for every exchange and every date of ``[first, last]`` in one job."""
    return rolling_statistics(bars, xchange, first, last)
