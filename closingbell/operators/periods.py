"""Rolls daily bars up into weekly, monthly and yearly bars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closingbell.operators.cleaning import clean_bars

PERIODS = ("week", "month", "year")


def period_bars(bars: DataFrame, xchange: str | None = None) -> DataFrame:
    """One bar per exchange, symbol and period with a clean daily bar, quiet days included.

    Open and close are those of the period's first and last day, even if NULL.
    """
    if xchange is not None:
        bars = bars.where(F.col("xchange") == xchange)
    periods = F.explode(F.array(*[
        F.struct(F.lit(p).alias("period"), F.trunc("trade_date", p).alias("period_start")) for p in PERIODS]))
    return (clean_bars(bars).select("*", periods.alias("p"))
            .groupBy("xchange", "symbol", F.col("p.period").alias("period"), F.col("p.period_start").alias("period_start"))
            .agg(F.min_by("open", "trade_date").alias("open"), F.max("high").alias("high"), F.min("low").alias("low"),
                 F.max_by("close", "trade_date").alias("close"), F.sum("volume").alias("volume"),
                 F.count("*").alias("bar_count")))
