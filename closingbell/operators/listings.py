"""Symbol lists: the master list, duplicates, coverage, dual listings, column statistics.

Symbol lists are small next to the bars, but nothing here assumes it: every
step is a grouped aggregate or a keyed join that Spark partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closingbell.operators.cleaning import active_bars, clean_bars


def symbol_master(symbol_lists: DataFrame) -> DataFrame:
    """Every exchange's list stacked with its exchange code, duplicates kept."""
    return symbol_lists.select("xchange", "symbol", "company")


def stack_symbol_lists(lists: dict[str, DataFrame]) -> DataFrame:
    """Union of per-exchange ``(symbol, company)`` lists, each tagged with its exchange."""
    frames = [df.select(F.lit(x).alias("xchange"), "symbol", "company") for x, df in lists.items()]
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out


def symbol_list_duplicates(symbol_lists: DataFrame) -> DataFrame:
    """Symbols listed more than once on one exchange, and how many spellings they carry."""
    return (
        symbol_lists.where(F.col("symbol").isNotNull())
        .groupBy("xchange", "symbol")
        .agg(F.count(F.lit(1)).alias("listings"),
             F.count_distinct("company").alias("companies"))
        .where(F.col("listings") > 1)
        .select("xchange", "symbol", F.col("listings").cast("bigint"),
                F.col("companies").cast("bigint"))
    )


def listing_coverage(symbol_lists: DataFrame, bars: DataFrame) -> DataFrame:
    """Traded symbols against listed ones, per exchange."""
    listed = (symbol_lists.where(F.col("symbol").isNotNull())
              .select("xchange", "symbol").distinct().withColumn("listed", F.lit(True)))
    traded = clean_bars(bars).groupBy("xchange", "symbol").agg(
        F.count(F.lit(1)).alias("bar_count"),
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
    )
    return listed.join(traded, ["xchange", "symbol"], "full_outer").select(
        "xchange", "symbol",
        F.coalesce("listed", F.lit(False)).alias("listed"),
        F.coalesce("bar_count", F.lit(0)).cast("bigint").alias("bar_count"),
        "first_date", "last_date",
    )


def dual_listings(bars: DataFrame) -> DataFrame:
    """Symbols with active bars on at least two exchanges.

    Distinct (symbol, xchange) pairs are reduced first, so the per-symbol
    collect only ever holds one entry per exchange.
    """
    pairs = active_bars(bars).select("symbol", "xchange").distinct()
    return (
        pairs.groupBy("symbol")
        .agg(F.sort_array(F.collect_list("xchange")).alias("exchanges"))
        .select("symbol", F.size("exchanges").alias("exchange_count"), "exchanges")
        .where(F.col("exchange_count") >= 2)
    )


def analyze_symbol_lists(symbol_lists: DataFrame) -> DataFrame:
    """Column statistics of each exchange's list, one row per exchange and column.

    The distinct estimate is HyperLogLog++ with a 2% target error, well inside
    a 10% bound; every other figure is exact.
    """
    stacked = symbol_lists.select(
        "xchange",
        F.explode(F.array(
            F.struct(F.lit("symbol").alias("column_name"), F.col("symbol").alias("value")),
            F.struct(F.lit("company").alias("column_name"), F.col("company").alias("value")),
        )).alias("cell"),
    ).select("xchange", "cell.column_name", "cell.value")
    return stacked.groupBy("xchange", "column_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("row_count"),
        F.count_if(F.col("value").isNull()).cast("bigint").alias("null_count"),
        F.approx_count_distinct("value", 0.02).cast("double").alias("distinct_approx"),
        F.avg(F.char_length("value")).cast("double").alias("avg_len"),
        F.max(F.char_length("value")).cast("int").alias("max_len"),
    )
