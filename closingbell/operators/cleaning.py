"""Clean bars: one trustworthy row per (xchange, symbol, trade_date).

The bar table is appended to blindly, so it holds repeated loads of the same
bar and, for some keys, a second version with other values. Clean bars drop
rows without a date or symbol, collapse identical rows and drop keys whose
versions conflict, since there is no way to tell which one is right.

The stored rows are dealt out once, by (xchange, symbol), and each listing's
rows are sorted by date. Equal keys then stand side by side, so telling whether
their rows agree takes no table in memory, and what follows (windows and sums
over a listing) finds its rows in place and in order. Rows travel as they are
stored: nearly every key is there once, so that collapsing them before the
shuffle would take much memory and save nothing. Repeats of a key compress well
and pass through one after the other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closingbell.schemas import BAR_COLUMNS, BAR_KEY, BAR_VALUES
from closingbell.session import stored_bytes

TASK_BYTES = 4 << 20  # of stored Parquet: 300,000 bars, or a million that compress well; a task sorts those in some 130 MB


def keyed_bars(bars: DataFrame) -> DataFrame:
    """Bars that carry both a date and a symbol."""
    return bars.where(F.col("trade_date").isNotNull() & F.col("symbol").isNotNull())


def by_listing(rows: DataFrame) -> DataFrame:
    """``rows`` with all those of a listing, an exchange's symbol, in one partition.

    Large tables get a number of partitions that follows their size, so that a task
    sorts what it holds in memory. Without a number, Spark would merge the session's
    partitions into some of 64 MB, which hold millions of bars. They get at most as many as Spark writes
    straight to files (``spark.shuffle.sort.bypassMergeThreshold``): with one more,
    each reading task would hold and sort all the rows it deals out.
    """
    unsorted = int(rows.sparkSession.sparkContext.getConf().get("spark.shuffle.sort.bypassMergeThreshold", "200"))
    needed = min(stored_bytes(rows) // TASK_BYTES, unsorted)
    return rows.repartition(*([needed] if needed > 1 else []), "xchange", "symbol")


def _listing_bars(bars: DataFrame) -> DataFrame:
    return by_listing(keyed_bars(bars).select(*BAR_COLUMNS))


def clean_bars(bars: DataFrame) -> DataFrame:
    """One row per key whose stored rows all agree; columns unchanged."""
    # Rows agree, NULL equal to NULL, exactly when the smallest is also the largest.
    versions = _listing_bars(bars).groupBy(*BAR_KEY).agg(
        F.min(F.struct(*BAR_VALUES)).alias("_least"), F.max(F.struct(*BAR_VALUES)).alias("_most"))
    return versions.where(F.col("_least").eqNullSafe(F.col("_most"))).select(
        *[F.col(f"_least.{c}").alias(c) if c in BAR_VALUES else F.col(c) for c in BAR_COLUMNS])


def active_bars(bars: DataFrame) -> DataFrame:
    """Clean bars that traded: volume above zero (a NULL volume is not active)."""
    return clean_bars(bars).where(F.col("volume") > 0)


def conflicting_bars(bars: DataFrame) -> DataFrame:
    """Quarantine: every stored row of each key whose versions conflict."""
    key = Window.partitionBy(*BAR_KEY)
    versions = _listing_bars(bars).withColumns({
        "_least": F.min(F.struct(*BAR_VALUES)).over(key), "_most": F.max(F.struct(*BAR_VALUES)).over(key)})
    return versions.where(~F.col("_least").eqNullSafe(F.col("_most"))).select(*BAR_COLUMNS)


def bar_key_duplicates(bars: DataFrame) -> DataFrame:
    """Keys held by more than one row: how many rows, and how many distinct versions.

    ``versions = 1`` is a plain repeat; above 1 the versions conflict.
    """
    versions = keyed_bars(bars).groupBy(*BAR_KEY, *BAR_VALUES).agg(F.count(F.lit(1)).alias("n"))
    return (
        versions.groupBy(*BAR_KEY)
        .agg(F.sum("n").alias("row_count"), F.count(F.lit(1)).alias("versions"))
        .where(F.col("row_count") > 1)
        .select("xchange", "symbol", "trade_date",
                F.col("row_count").cast("bigint"), F.col("versions").cast("bigint"))
    )


def invalid_bars(bars: DataFrame) -> DataFrame:
    """Every stored row that breaks a basic rule, with the first rule it breaks.

    Rules in order: no date, no symbol, a NULL price, a NULL volume, a negative
    price or volume, and a range error (low above high, or open or close
    outside low to high). Bars with all prices 0 pass.
    """
    o, h, lo, c, v = (F.col(x) for x in BAR_VALUES)
    reason = (
        F.when(F.col("trade_date").isNull(), "no_date")
        .when(F.col("symbol").isNull(), "no_symbol")
        .when(o.isNull() | h.isNull() | lo.isNull() | c.isNull(), "null_price")
        .when(v.isNull(), "null_volume")
        .when((o < 0) | (h < 0) | (lo < 0) | (c < 0) | (v < 0), "negative")
        .when((lo > h) | (o < lo) | (o > h) | (c < lo) | (c > h), "range")
    )
    return bars.select(*BAR_COLUMNS, reason.alias("reason")).where(F.col("reason").isNotNull())
