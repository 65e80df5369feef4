"""Monthly figures and the five monthly top-k reports.

Month bars are the clean bars of one exchange in one calendar month, zero-volume
bars included. Everything is keyed by (xchange, month, symbol), so a month of
one exchange and every month of every exchange run the same plan; a single
month only adds a date-range filter that reaches the Parquet scan.

First and last bars come from ``min_by``/``max_by`` on the trade date, which
is unique per symbol and exchange in clean bars, inside the same hash
aggregate that finds the month bounds and volume totals. Rankings use
``row_number`` over (xchange, month) windows with a ``rank <= k`` filter, which
Spark turns into a partial per-group limit before the shuffle.

The project's monthly change is ``100 * (first close - last close) / first
close``: a rise is negative, so the "top" change report lists the largest
falls and the "bottom" report the largest rises.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closingbell.functions.dates import month_key, month_start, next_month_start
from closingbell.functions.numbers import gain_pct
from closingbell.operators.cleaning import clean_bars
from closingbell.schemas import CHANGE, REPORT_COLUMNS

# Types of the report columns a report may lack.
REPORT_TYPES = {"change_pct": "decimal(14,2)", "total_volume": "bigint", "trade_date": "date",
                "open": "decimal(9,2)", "close": "decimal(9,2)", "prcchgpct": "decimal(5,2)"}

REPORTS = ("high_change_month", "low_change_month", "high_volume", "low_volume",
           "high_change_day")


def month_bars(bars: DataFrame, xchange: str | None = None, month: str | None = None) -> DataFrame:
    """Clean bars tagged with their calendar month, optionally one exchange and month."""
    scoped = bars
    if xchange is not None:
        scoped = scoped.where(F.col("xchange") == xchange)
    if month is not None:
        scoped = scoped.where((F.col("trade_date") >= F.lit(month_start(month)))
                              & (F.col("trade_date") < F.lit(next_month_start(month))))
    return clean_bars(scoped).withColumn("month", month_key(F.col("trade_date")))


def _change_exact(first_close: Column, last_close: Column) -> Column:
    return F.try_divide((first_close - last_close) * F.lit(100),
                        F.when(first_close != 0, first_close))


def month_summary(mbars: DataFrame) -> DataFrame:
    """Per (xchange, month, symbol): bounds, first and last close, total volume, change."""
    return mbars.groupBy("xchange", "month", "symbol").agg(
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
        F.min_by("close", "trade_date").alias("first_close"),
        F.max_by("close", "trade_date").alias("last_close"),
        F.sum("volume").alias("total_volume"),
    ).withColumn("change_exact", _change_exact(F.col("first_close"), F.col("last_close")))


def month_bounds(mbars: DataFrame) -> DataFrame:
    return mbars.groupBy("xchange", "month", "symbol").agg(
        F.min("trade_date").alias("first_date"), F.max("trade_date").alias("last_date"))


def month_first_last_bars(mbars: DataFrame) -> DataFrame:
    """Two rows per symbol: its whole bar on its first and on its last date of the month."""
    cols = ["trade_date", "open", "high", "low", "close", "volume"]
    agg = mbars.groupBy("xchange", "month", "symbol").agg(
        *[F.min_by(c, "trade_date").alias(f"first_{c}") for c in cols],
        *[F.max_by(c, "trade_date").alias(f"last_{c}") for c in cols],
    )
    sides = F.array(
        F.struct(F.lit("first").alias("which"), *[F.col(f"first_{c}").alias(c) for c in cols]),
        F.struct(F.lit("last").alias("which"), *[F.col(f"last_{c}").alias(c) for c in cols]),
    )
    return agg.select("xchange", "month", "symbol", F.explode(sides).alias("bar")).select(
        "xchange", "month", "symbol", "bar.which", *[f"bar.{c}" for c in cols])


def month_price_change(mbars: DataFrame) -> DataFrame:
    return month_summary(mbars).select(
        "xchange", "month", "symbol",
        F.round("change_exact", 2).try_cast(CHANGE).alias("change_pct"))


def month_total_volume(mbars: DataFrame) -> DataFrame:
    return mbars.groupBy("xchange", "month", "symbol").agg(
        F.sum("volume").cast("bigint").alias("total_volume"))


def intraday_gain(mbars: DataFrame) -> DataFrame:
    return mbars.select("xchange", "month", "symbol", "trade_date", "open", "close",
                        gain_pct(F.col("open"), F.col("close")).alias("prcchgpct"))


def _ranked(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    w = Window.partitionBy("xchange", "month").orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def top_month_change(mbars: DataFrame, k: int = 10, summary: DataFrame | None = None) -> DataFrame:
    """Highest monthly change (the largest falls, by the project's sign)."""
    s = month_summary(mbars) if summary is None else summary
    return _ranked(s, [F.col("change_exact").desc_nulls_last(), F.col("symbol").asc()], k).select(
        "xchange", "month", "rank", "symbol",
        F.round("change_exact", 2).try_cast(CHANGE).alias("change_pct"))


def bottom_month_change(mbars: DataFrame, k: int = 10, summary: DataFrame | None = None) -> DataFrame:
    """Lowest monthly change (the largest rises, by the project's sign)."""
    s = month_summary(mbars) if summary is None else summary
    return _ranked(s, [F.col("change_exact").asc_nulls_last(), F.col("symbol").asc()], k).select(
        "xchange", "month", "rank", "symbol",
        F.round("change_exact", 2).try_cast(CHANGE).alias("change_pct"))


def top_month_volume(mbars: DataFrame, k: int = 10, summary: DataFrame | None = None) -> DataFrame:
    s = month_summary(mbars) if summary is None else summary
    return _ranked(s, [F.col("total_volume").desc_nulls_last(), F.col("symbol").asc()], k).select(
        "xchange", "month", "rank", "symbol", F.col("total_volume").cast("bigint"))


def bottom_month_volume(mbars: DataFrame, k: int = 10, summary: DataFrame | None = None) -> DataFrame:
    s = month_summary(mbars) if summary is None else summary
    return _ranked(s, [F.col("total_volume").asc_nulls_last(), F.col("symbol").asc()], k).select(
        "xchange", "month", "rank", "symbol", F.col("total_volume").cast("bigint"))


def top_intraday_gain(mbars: DataFrame, k: int = 10) -> DataFrame:
    """Bars with the highest open-to-close gain; a symbol may appear more than once."""
    gains = intraday_gain(mbars)
    order = [F.col("prcchgpct").desc_nulls_last(), F.col("symbol").asc(), F.col("trade_date").asc()]
    return _ranked(gains, order, k).select(
        "xchange", "month", "rank", "symbol", "trade_date", "open", "close", "prcchgpct")


def monthly_reports(mbars: DataFrame, k: int = 10) -> DataFrame:
    """The five reports as one table, tagged by report name.

    The three symbol-level reports share one month summary; the day report
    ranks the bars themselves.
    """
    summary = month_summary(mbars)

    def tagged(report: str, df: DataFrame) -> DataFrame:
        return df.select(*[
            F.lit(report).alias(c) if c == "report"
            else F.col(c) if c in df.columns
            else F.lit(None).cast(REPORT_TYPES[c]).alias(c)
            for c in REPORT_COLUMNS
        ])

    parts = [
        tagged("high_change_month", top_month_change(mbars, k, summary)),
        tagged("low_change_month", bottom_month_change(mbars, k, summary)),
        tagged("high_volume", top_month_volume(mbars, k, summary)),
        tagged("low_volume", bottom_month_volume(mbars, k, summary)),
        tagged("high_change_day", top_intraday_gain(mbars, k)),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
