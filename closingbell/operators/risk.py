"""Risk figures of a snapshot's symbols over the 52 weeks up to its date."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closingbell.functions.dates import as_date
from closingbell.operators import history


def risk_statistics(bars: DataFrame, day, xchange: str | None = None) -> DataFrame:
    """Volatility, beta against the exchange and largest fall, for each symbol of the snapshot of ``day``.

    A return is the close over the close of the exchange's previous trading day,
    minus 1. The market's return on a day is the mean over all its symbols, which
    combines before the shuffle; days are joined back to them by exchange and date.
    """
    t = as_date(day)
    # Returns of the first days need closes from before the year.
    active = history.active_with_anchors(bars, xchange, t - _dt.timedelta(days=history.YEAR), t)
    rows = history.with_look_backs(active, {1: ["close"]})
    today = F.col("trade_date") == F.lit(t)
    # One row per exchange that traded on the day.
    years = rows.where(today).groupBy("xchange").agg(F.max(f"anchor_{history.YEAR}").alias("year_start"))
    close, before = F.col("close").cast("double"), history.anchor_value(1, "close").cast("double")
    change = F.when((F.col("trade_date") > F.col("year_start")) & (close > 0) & (before > 0), close / before - 1)
    peak = F.max(F.when(close > 0, close)).over(
        Window.partitionBy("xchange", "symbol").orderBy("trade_date").rowsBetween(Window.unboundedPreceding, -1))
    year = (rows.join(years, "xchange").where("trade_date >= year_start")
            .select("xchange", "symbol", "trade_date", change.alias("change"), (today & F.col("_on_anchor_1")).alias("quoted"),
                    F.when(close > 0, 100 * (peak - close) / peak).alias("fall")))
    market = year.groupBy("xchange", "trade_date").agg(F.avg("change").alias("market"))
    with_market = year.join(market, ["xchange", "trade_date"]).withColumn(
        "market", F.when(F.col("change").isNotNull(), F.col("market")))
    figures = with_market.groupBy("xchange", "symbol").agg(
        F.count("change").alias("return_days"), F.stddev_samp("change").alias("deviation"),
        F.covar_samp("change", "market").alias("shared"), F.var_samp("market").alias("spread"),
        (F.min("market") < F.max("market")).alias("moved"),
        F.greatest(F.max("fall"), F.lit(0.0)).alias("max_drawdown_pct"), F.bool_or("quoted").alias("quoted"))
    enough = F.col("return_days") >= 2
    return figures.where("quoted").select(
        "xchange", F.lit(t).alias("trade_date"), "symbol", "return_days",
        F.when(enough, F.col("deviation")).alias("volatility_52w"),
        F.when(enough & F.col("moved"), F.try_divide("shared", "spread")).alias("beta_52w"), "max_drawdown_pct")
