"""Readers for the stored tables.

Every table lives as Parquet under one root folder, one dataset per table
(``<root>/<name>.parquet``). Reads are lazy, so the filters and projections a
job applies later reach the Parquet scan (partition pruning on ``xchange``,
row-group skipping on ``trade_date``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from closingbell.schemas import BAR_COLUMNS

TABLES = ("bars", "spool_lines", "symbol_lists", "run_requests", "exported_stats", "stored_stats")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def read_bars(spark: SparkSession, root: str) -> DataFrame:
    """The stored bar table, columns in their canonical order."""
    return read_table(spark, root, "bars").select(*BAR_COLUMNS)


def read_spool_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "spool_lines")


def read_symbol_lists(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "symbol_lists")


def read_run_requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "run_requests")


def read_exported_stats(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "exported_stats")


def read_stored_stats(spark: SparkSession, root: str) -> DataFrame:
    """Statistics snapshots with every stored version."""
    return read_table(spark, root, "stored_stats")
