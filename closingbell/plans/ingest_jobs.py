"""Scheduled ingest jobs: spool lines to bars, with quarantine and audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from closingbell.operators import ingest
from closingbell.sources.tables import read_bars, read_exported_stats, read_spool_lines, read_stored_stats


def run_parse_landing_lines(spark: SparkSession, root: str) -> DataFrame:
    return ingest.parse_landing_lines(read_spool_lines(spark, root))


def run_parse_trade_date(spark: SparkSession, root: str) -> DataFrame:
    return ingest.parse_trade_dates(read_spool_lines(spark, root))


def run_normalize_bars(spark: SparkSession, root: str, xchange: str | None = None) -> DataFrame:
    return ingest.normalize_bars(read_spool_lines(spark, root), xchange)


def run_landing_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return ingest.landing_quarantine(read_spool_lines(spark, root))


def run_load_audit(spark: SparkSession, root: str) -> DataFrame:
    return ingest.load_audit(read_spool_lines(spark, root))


def planned_new_bars(spark: SparkSession, root: str) -> DataFrame:
    """Bars the spool would append to the stored table: new keys, earliest line each."""
    candidates = ingest.load_candidates(read_spool_lines(spark, root))
    return ingest.new_bars(read_bars(spark, root), candidates)


def run_bar_corrections_merge(spark: SparkSession, root: str) -> DataFrame:
    """The upsert each spool key would make: latest line, insert/update/unchanged."""
    candidates = ingest.load_candidates(read_spool_lines(spark, root))
    return ingest.bar_corrections(read_bars(spark, root), candidates)


def run_stale_snapshots(spark: SparkSession, root: str) -> DataFrame:
    return ingest.stale_snapshots(read_exported_stats(spark, root), planned_new_bars(spark, root))


def run_stale_snapshots_all_dates(spark: SparkSession, root: str) -> DataFrame:
    """Every stored snapshot, exported or not, that the new bars would change."""
    return ingest.stale_snapshots(read_stored_stats(spark, root), planned_new_bars(spark, root))
