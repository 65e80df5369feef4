"""Snapshot writes and the catalog in a session with Spark's own defaults."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest

from closingbell.operators.history import rolling_statistics
from closingbell.schemas import BAR_SCHEMA

DAY = dt.date(2026, 3, 2)


@pytest.fixture
def plain(spark):
    """The overwrite mode, time zone and temporary view that any session may have."""
    key, zone = "spark.sql.sources.partitionOverwriteMode", "spark.sql.session.timeZone"
    before = spark.conf.get(key), spark.conf.get(zone)
    spark.conf.set(key, "static")
    spark.conf.set(zone, "America/New_York")
    spark.range(1).createOrReplaceTempView("someone_elses_view")
    yield spark
    spark.conf.set(key, before[0])
    spark.conf.set(zone, before[1])
    spark.catalog.dropTempView("someone_elses_view")


def test_moving_average_when_only_the_anchor_bar_has_a_close(spark):
    days = [DAY + dt.timedelta(days=i) for i in range(50)]
    rows = [("AA", day, None, None, None, 8 if i == 0 else None, 10, "CEDAR") for i, day in enumerate(days)]
    bars = spark.createDataFrame([], BAR_SCHEMA).unionByName(spark.createDataFrame(
        rows, "symbol string, trade_date date, open int, high int, low int, close int, volume long, xchange string")
        .selectExpr("symbol", "trade_date", *[f"cast({c} as decimal(9,2)) {c}" for c in ("open", "high", "low", "close")],
                    "volume", "xchange"))
    last = rolling_statistics(bars).where(f"trade_date = '{days[-1]}'").first()
    assert last.moving_avg_50d == 8
