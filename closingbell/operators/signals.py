"""Price signals of every symbol on every day, and what follows from them.

A signal is a new 52-week high or low, or the 50-day average crossing the
200-day one. All of them come from the running totals and block extremes of
:mod:`closingbell.operators.history`, in one pass over each symbol's bars.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closingbell.operators import history


def _listing() -> Window:
    return Window.partitionBy("xchange", "symbol").orderBy("trade_date")


def _new_high() -> Column:
    return F.col("high") > history.earlier_extreme("high")


def _new_low() -> Column:
    return F.col("low") < history.earlier_extreme("low")


def _bars_with_signals(bars: DataFrame, xchange: str | None) -> DataFrame:
    """Every traded bar with its open, its close and the array of its signals."""
    active = history.active_with_anchors(bars, xchange)
    rows = history.with_look_backs(active, history.AVERAGES, ("close",), extremes=True)
    above = history.moving_avg(49) - history.moving_avg(199)
    rows = rows.select("xchange", "symbol", "trade_date", "open", "close", _new_high().alias("new_high"),
                       _new_low().alias("new_low"), F.when(above != 0, F.signum(above)).alias("side"))
    earlier_side = F.last("side", ignorenulls=True).over(_listing().rowsBetween(Window.unboundedPreceding, -1))
    turned = F.col("side") != F.col("earlier_side")
    found = {"new_high": F.col("new_high"), "new_low": F.col("new_low"),
             "cross_up": turned & (F.col("side") > 0), "cross_down": turned & (F.col("side") < 0)}
    signals = F.array_compact(F.array(*[F.when(applies, F.lit(name)) for name, applies in found.items()]))
    return rows.withColumn("earlier_side", earlier_side).select(
        "xchange", "symbol", "trade_date", "open", "close", signals.alias("signals"))


def price_signals_history(bars: DataFrame, xchange: str | None = None) -> DataFrame:
    """One row per traded bar and signal: ``new_high``, ``new_low``, ``cross_up``, ``cross_down``.

    A high or low must pass every earlier one since anchor_365. A crossing compares
    the averages with the latest earlier bar on which they differed, however old.
    """
    return _bars_with_signals(bars, xchange).select(
        "xchange", "symbol", "trade_date", F.explode("signals").alias("signal"), "close")


def market_breadth_history(bars: DataFrame, xchange: str | None = None) -> DataFrame:
    """Per exchange and trading day: rises and falls against the day before, new 52-week highs and lows,
    and the running sum of rises minus falls."""
    rows = history.with_look_backs(history.active_with_anchors(bars, xchange), {1: ["close"]}, extremes=True)
    change = F.col("close") - history.anchor_value(1, "close")
    days = rows.groupBy("xchange", "trade_date").agg(
        F.count_if(change > 0).alias("advances"), F.count_if(change < 0).alias("declines"),
        F.count_if(change == 0).alias("unchanged"),
        F.count_if(_new_high()).alias("new_highs"), F.count_if(_new_low()).alias("new_lows"))
    so_far = Window.partitionBy("xchange").orderBy("trade_date").rowsBetween(Window.unboundedPreceding, 0)
    return days.withColumn("ad_line", F.sum(F.col("advances") - F.col("declines")).over(so_far))


def crossover_trades(bars: DataFrame, xchange: str | None = None) -> DataFrame:
    """What buying at every upward crossing and selling at the next downward one would have earned.

    An order is carried out at the listing's next open above 0. Trades without an
    exit so far have no return; signals that no bar follows yet are left out.
    """
    # The next open, looked up from the last bar backwards.
    later = Window.partitionBy("xchange", "symbol").orderBy(F.desc("trade_date")).rowsBetween(Window.unboundedPreceding, -1)
    fill = F.when(F.col("open") > 0, F.struct("trade_date", F.col("open").alias("price")))
    orders = (_bars_with_signals(bars, xchange).withColumn("fill", F.last(fill, ignorenulls=True).over(later))
              .select("xchange", "symbol", "trade_date", "fill", F.explode("signals").alias("signal"))
              .where("signal like 'cross_%'"))
    # Upward and downward crossings of a listing take turns.
    sale = F.lead("fill").over(_listing())
    trades = orders.withColumn("sale", sale).where("signal = 'cross_up' and fill is not null")
    gain = F.col("sale.price") - F.col("fill.price")
    return trades.select(
        "xchange", "symbol", F.col("trade_date").alias("signal_date"), F.col("fill.trade_date").alias("entry_date"),
        F.col("fill.price").alias("entry_price"), F.col("sale.trade_date").alias("exit_date"),
        F.col("sale.price").alias("exit_price"),
        (gain.cast("double") * 100 / F.col("fill.price").cast("double")).alias("return_pct"))
