"""Jobs that change stored tables: the daily run, exports, backfills and refreshes.

They take the locations of the tables they change: the bar table folder, the
statistics table, the export target and its staging table, and a work folder
for what they stage. Every step is safe to rerun: loads append only new keys,
snapshot writes replace whole partitions, and exports replace whole snapshots.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closingbell.functions.dates import as_date
from closingbell.operators import daily, history, ingest
from closingbell.operators.reconcile import snapshots_for
from closingbell.plans.defaults import latest_trading_day
from closingbell.schemas import STATISTICS_COLUMNS, STATISTICS_SCHEMA
from closingbell.sinks import bar_store, export, statistics_store


def _staged(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def daily_run(spark: SparkSession, spool: DataFrame, bars_dir: str, work_dir: str,
              statistics_table: str, export_target: str, export_staging: str,
              xchange: str, day=None) -> DataFrame:
    """The daily job of one exchange: load, compute, store, register and export a snapshot.

    ``day`` of ``None`` means the exchange's latest trading day after the load;
    a single space means today (UTC).
    """
    bar_store.load_lines(spark, spool.where(F.col("xchange") == xchange), bars_dir,
                         f"{work_dir}/load")
    bars = bar_store.read_bar_table(spark, bars_dir)
    t = as_date(day) if day is not None else latest_trading_day(bars, xchange)
    if t is None:
        return spark.createDataFrame([], STATISTICS_SCHEMA)
    stats = _staged(spark, daily.daily_statistics(bars, t, xchange), f"{work_dir}/snapshot")
    statistics_store.write_snapshot(spark, stats, statistics_table, xchange, t)
    export.export_snapshot(spark, stats, export_target, export_staging, xchange, t)
    return stats.select(*STATISTICS_COLUMNS)


def export_latest_snapshot(spark: SparkSession, bars: DataFrame, export_target: str,
                           export_staging: str, xchange: str, day, work_dir: str) -> DataFrame:
    """Compute one snapshot and replace it in the export target; return the target."""
    t = as_date(day)
    stats = _staged(spark, daily.daily_statistics(bars, t, xchange), f"{work_dir}/snapshot")
    export.export_snapshot(spark, stats, export_target, export_staging, xchange, t)
    return spark.table(export_target)


def backfill_export(spark: SparkSession, bars: DataFrame, statistics_table: str,
                    export_target: str, export_staging: str, first, last,
                    work_dir: str, xchange: str | None = None) -> DataFrame:
    """Compute, store and export every snapshot of ``[first, last]``; return the target.

    Every stored or exported snapshot in the range is replaced, including those that now
    have no rows.
    """
    f, l = as_date(first), as_date(last)
    stats = _staged(spark, history.statistics_backfill(bars, f, l, xchange), f"{work_dir}/backfill")

    def in_range(table: str) -> list[tuple[str, _dt.date]]:
        return [(x, d) for x, d in statistics_store.stored_snapshots(spark, table)
                if f <= d <= l and (xchange is None or x == xchange)]

    statistics_store.write_snapshots(spark, stats, statistics_table, in_range(statistics_table))
    export.export_snapshots(spark, stats, export_target, export_staging, in_range(export_target))
    return spark.table(export_target)


def refresh_stale_snapshots(spark: SparkSession, spool: DataFrame, bars_dir: str, work_dir: str,
                            statistics_table: str, export_target: str,
                            export_staging: str) -> DataFrame:
    """Append late bars, then recompute and re-export every exported snapshot they change."""
    exported = spark.table(export_target)
    new = bar_store.load_lines(spark, spool, bars_dir, f"{work_dir}/load")
    stale = _staged(spark, ingest.stale_snapshots(exported, new), f"{work_dir}/stale")
    bars = bar_store.read_bar_table(spark, bars_dir)
    stats = _staged(spark, snapshots_for(stale, bars), f"{work_dir}/recomputed")
    pairs = [(r.xchange, r.trade_date) for r in stale.collect()]
    statistics_store.write_snapshots(spark, stats, statistics_table, pairs)
    export.export_snapshots(spark, stats, export_target, export_staging, pairs)
    return stats.select(*STATISTICS_COLUMNS)
