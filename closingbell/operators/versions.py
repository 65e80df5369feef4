"""Compares the stored versions of statistics snapshots."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closingbell.schemas import STATISTICS_VALUES

SNAPSHOT = ["xchange", "trade_date"]
ANY_VALUE = "decimal(21,2)"  # holds prices, changes and volumes


def snapshot_diff(stored: DataFrame, xchange: str | None = None, trade_date: dt.date | None = None) -> DataFrame:
    """Every statistics value that differs between a stored version and the one before it.

    A symbol in only one of the two versions gives a single row, for column
    ``all``. Each stored row is sent once as the newer and once as the older side
    of a comparison, so one shuffle brings both sides together.
    """
    if xchange is not None:
        stored = stored.where(F.col("xchange") == xchange)
    if trade_date is not None:
        stored = stored.where(F.col("trade_date") == F.lit(trade_date))
    in_order = Window.partitionBy(*SNAPSHOT).orderBy("version")
    versions = (stored.select(*SNAPSHOT, "version").distinct()
                .withColumn("before", F.lag("version").over(in_order))
                .withColumn("after", F.lead("version").over(in_order)))
    sides = F.explode(F.array(
        F.struct(F.col("before").alias("old_version"), F.col("version").alias("new_version"), F.lit(True).alias("newer")),
        F.struct(F.col("version").alias("old_version"), F.col("after").alias("new_version"), F.lit(False).alias("newer"))))
    rows = (stored.join(versions, [*SNAPSHOT, "version"]).select("*", sides.alias("side"))
            .where("side.old_version is not null and side.new_version is not null"))
    newer = F.col("side.newer")
    # Repeated rows are equal, so the maximum is their value.
    both = rows.groupBy(*SNAPSHOT, F.col("side.old_version").alias("old_version"),
                        F.col("side.new_version").alias("version"), "symbol").agg(
        F.max(newer).alias("in_new"), F.max(~newer).alias("in_old"),
        *[F.max(F.when(newer, F.col(c))).alias(f"new_{c}") for c in STATISTICS_VALUES],
        *[F.max(F.when(~newer, F.col(c))).alias(f"old_{c}") for c in STATISTICS_VALUES])

    def difference(change, name, old, new):
        return F.struct(change.alias("change"), F.lit(name).alias("column_name"),
                        old.cast(ANY_VALUE).alias("old_value"), new.cast(ANY_VALUE).alias("new_value"))

    values = F.array(*[difference(F.lit("changed"), c, F.col(f"old_{c}"), F.col(f"new_{c}")) for c in STATISTICS_VALUES])
    whole = F.array(difference(F.when(F.col("in_new"), "added").otherwise("removed"), "all", F.lit(None), F.lit(None)))
    differences = F.when(F.col("in_new") & F.col("in_old"), F.filter(
        values, lambda d: ~d["old_value"].eqNullSafe(d["new_value"]))).otherwise(whole)
    return (both.select(*SNAPSHOT, "old_version", "version", "symbol", F.explode(differences).alias("d"))
            .select(*SNAPSHOT, "old_version", "version", "symbol", "d.*"))
