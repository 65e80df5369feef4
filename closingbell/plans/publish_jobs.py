"""Scheduled publishing jobs: text records, statistics partitions, report folders, catalog.

Jobs that write put their tables and folders in a fresh run folder under the
session's shared root (:func:`closingbell.session.new_run_folder`) and return
what they wrote, read back, so the result shows what a reader would see.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closingbell.functions.dates import as_date
from closingbell.functions.text import statistics_text_lines
from closingbell.operators import daily, history, monthly, reconcile, requests, versions
from closingbell.plans.defaults import busiest_exchange_and_day, latest_month, latest_trading_day
from closingbell.plans.listing_jobs import run_distinct_run_requests
from closingbell.session import new_run_folder
from closingbell.sinks import catalog, reports, statistics_store
from closingbell.sources.tables import read_bars, read_exported_stats, read_stored_stats


def fresh_database(spark: SparkSession, label: str) -> tuple[str, str]:
    """A new database with the project's tables, in a new run folder."""
    folder = new_run_folder(spark, label)
    database = f"closingbell_{label}_{uuid.uuid4().hex[:8]}"
    catalog.create_tables(spark, database, folder)
    return database, folder


def _snapshot_args(spark, root, xchange, day):
    bars = read_bars(spark, root)
    if xchange is None:
        xchange, busiest_day = busiest_exchange_and_day(bars)
        day = day or busiest_day
    day = day or latest_trading_day(bars, xchange)
    return bars, xchange, day


def run_statistics_text_lines(spark: SparkSession, root: str, xchange=None, day=None) -> DataFrame:
    bars, xchange, day = _snapshot_args(spark, root, xchange, day)
    return statistics_text_lines(daily.daily_statistics(bars, day, xchange))


def run_write_statistics_partitions(spark: SparkSession, root: str, xchange=None,
                                    day=None) -> DataFrame:
    """Store the snapshot as partition (xchange, day) and read that partition back."""
    bars, xchange, day = _snapshot_args(spark, root, xchange, day)
    database, _ = fresh_database(spark, "statistics")
    table = f"{database}.statistics"
    statistics_store.write_snapshot(spark, daily.daily_statistics(bars, day, xchange), table,
                                    xchange, day)
    return statistics_store.read_snapshot(spark, table, xchange, day)


def run_read_statistics_text(spark: SparkSession, root: str, xchange=None, day=None) -> DataFrame:
    """Store the snapshot as text records and read them back as a table."""
    bars, xchange, day = _snapshot_args(spark, root, xchange, day)
    folder = new_run_folder(spark, "statistics-text")
    statistics_store.write_text_snapshots(daily.daily_statistics(bars, day, xchange), folder)
    return statistics_store.read_text_snapshots(spark, folder)


def backfill_range(bars: DataFrame, xchange: str | None = None) -> tuple[_dt.date, _dt.date]:
    """Default backfill range: the month of the latest trading day, up to that day."""
    last = latest_trading_day(bars, xchange) or as_date(" ")  # any range is empty without a traded bar
    return last.replace(day=1), last


def run_statistics_backfill(spark: SparkSession, root: str, first=None, last=None,
                            xchange: str | None = None) -> DataFrame:
    """Compute every snapshot of a date range in one job, store each as its own partition."""
    bars = read_bars(spark, root)
    if first is None or last is None:
        first, last = backfill_range(bars, xchange)
    database, _ = fresh_database(spark, "backfill")
    table = f"{database}.statistics"
    statistics_store.write_snapshots(
        spark, history.statistics_backfill(bars, first, last, xchange), table)
    return spark.table(table).where(F.col("trade_date").between(first, last))


def _report_args(spark, root, xchange, month):
    bars = read_bars(spark, root)
    if xchange is None:
        xchange, busiest_day = busiest_exchange_and_day(bars)
        month = month or (busiest_day.strftime("%Y-%m") if busiest_day else None)
    month = month or latest_month(bars, xchange)
    if month is None:  # no traded bar, so no latest month to report on
        bars = bars.where("false")
    return bars, xchange, month


def run_monthly_reports(spark: SparkSession, root: str, xchange=None, month=None,
                        k: int = 10) -> DataFrame:
    """Compute the five reports of one month and write each as a CSV folder."""
    bars, xchange, month = _report_args(spark, root, xchange, month)
    result = monthly.monthly_reports(monthly.month_bars(bars, xchange, month), k)
    folder = new_run_folder(spark, "monthly-reports")
    reports.write_report_folders(result, folder, [(xchange, month)])
    return result


def run_write_monthly_report_csv(spark: SparkSession, root: str, xchange=None, month=None,
                                 k: int = 10) -> DataFrame:
    """Write the report folders and read back each record with its rank."""
    bars, xchange, month = _report_args(spark, root, xchange, month)
    result = monthly.monthly_reports(monthly.month_bars(bars, xchange, month), k)
    folder = new_run_folder(spark, "report-csv")
    reports.write_report_folders(result, folder, [(xchange, month)])
    return reports.read_report_folders(spark, folder).select("report", "rank", "line")


def run_catalog_setup(spark: SparkSession, root: str) -> DataFrame:
    """Create the project's database and tables; report what the catalog holds."""
    database, _ = fresh_database(spark, "catalog")
    return catalog.describe_tables(spark, database)


def run_requested_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Snapshots of every distinct valid daily request, each stored as its partition."""
    runs = run_distinct_run_requests(spark, root)
    result = requests.requested_statistics(runs, read_bars(spark, root))
    database, _ = fresh_database(spark, "requested")
    table = f"{database}.statistics"
    statistics_store.write_snapshots(spark, result, table)
    return spark.table(table)


def run_requested_monthly_reports(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Reports of every distinct valid monthly request, written as CSV folders."""
    runs = run_distinct_run_requests(spark, root)
    folder = new_run_folder(spark, "requested-reports")
    requests.requested_monthly_reports(runs, read_bars(spark, root), k).write.parquet(f"{folder}/table")
    result = spark.read.parquet(f"{folder}/table")  # computed once, for the folders and the answer
    reports.write_report_folders(result, f"{folder}/reports")
    return result


def run_export_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Compare the export table with snapshots recomputed from the bars."""
    return reconcile.export_reconciliation(read_exported_stats(spark, root), read_bars(spark, root))


def run_snapshot_diff(spark: SparkSession, root: str, xchange=None, day=None) -> DataFrame:
    """What each stored version of a snapshot changed against the one before."""
    return versions.snapshot_diff(read_stored_stats(spark, root), xchange, day)


def run_unfinished_runs(spark: SparkSession, root: str, xchange=None, first=None, last=None) -> DataFrame:
    """Exchange days whose daily run never finished, so that a backfill can complete them."""
    return reconcile.unfinished_runs(read_bars(spark, root), read_stored_stats(spark, root), read_exported_stats(spark, root),
                                     xchange, first, last)
