"""Large bar tables are dealt out to more tasks, so that none has to hold more bars."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from closingbell.operators import cleaning, signals
from closingbell.schemas import BAR_SCHEMA
from closingbell.session import stored_bytes


@pytest.fixture
def bars(spark, tmp_path, monkeypatch):
    """A stored table of 40 listings that counts as large."""
    price = Decimal("10.00")
    rows = [{"symbol": f"S{s}", "trade_date": dt.date(2026, 1, 1) + dt.timedelta(days=d), "open": price, "high": price,
             "low": price, "close": price + (d * s) % 7, "volume": 5, "xchange": "ALDER"} for s in range(40) for d in range(9)]
    spark.createDataFrame(rows, BAR_SCHEMA).coalesce(1).write.parquet(f"{tmp_path}/bars")
    bars = spark.read.schema(BAR_SCHEMA).parquet(f"{tmp_path}/bars")
    monkeypatch.setattr(cleaning, "TASK_BYTES", stored_bytes(bars) // 20)
    return bars


def test_partitions_follow_the_stored_size(spark, bars):
    clean = cleaning.clean_bars(bars)
    assert clean.count() == 360
    assert clean.rdd.getNumPartitions() >= 20 > int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert cleaning.clean_bars(spark.createDataFrame([], BAR_SCHEMA)).count() == 0  # a table of unknown size


def test_reading_tasks_never_sort_what_they_deal_out(spark, bars, monkeypatch):
    # With more partitions than this, Spark holds and sorts all rows of a reading task.
    unsorted = int(spark.sparkContext.getConf().get("spark.shuffle.sort.bypassMergeThreshold", "200"))
    monkeypatch.setattr(cleaning, "TASK_BYTES", max(1, stored_bytes(bars) // (5 * unsorted)))
    clean = cleaning.clean_bars(bars)
    assert clean.rdd.getNumPartitions() == unsorted
    assert clean.count() == 360


def test_trades_need_no_join_of_all_bars(bars):
    trades = signals.crossover_trades(bars)
    # The one join brings the calendar's anchors to the bars.
    assert trades._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 1


def test_partitions_follow_the_size_below_the_usual_number_too(spark, bars, monkeypatch):
    monkeypatch.setattr(cleaning, "TASK_BYTES", stored_bytes(bars) // 3)
    assert int(spark.conf.get("spark.sql.shuffle.partitions")) >= 3
    assert cleaning.clean_bars(bars).rdd.getNumPartitions() == 3  # not merged into one
