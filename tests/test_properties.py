"""Properties of the snapshot on real tables: what must not change it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from closingbell.operators import daily
from closingbell.sources.tables import read_bars
from tests.conftest import data_root

DAY = dt.date(2026, 6, 15)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_row_order_and_later_bars_do_not_matter(spark):
    bars = read_bars(spark, data_root("odd"))
    base = _rows(daily.daily_statistics(bars, DAY))
    assert base
    shuffled = bars.orderBy(F.rand(7))
    later = bars.where(F.col("trade_date") > F.lit(DAY)).withColumn(
        "close", F.col("close") + F.lit(1))
    # Bars after the snapshot date, even contradicting ones, are outside every window.
    assert _rows(daily.daily_statistics(shuffled.unionByName(later), DAY)) == base


def test_zero_volume_bars_of_new_symbols_do_not_matter(spark):
    bars = read_bars(spark, data_root("odd"))
    base = _rows(daily.daily_statistics(bars, DAY))
    # Made-up flat bars with no volume, for symbols that do not exist.
    quiet = (bars.where(F.col("trade_date").between(F.lit(DAY - dt.timedelta(days=30)), F.lit(DAY)))
             .withColumn("symbol", F.concat(F.col("symbol"), F.lit("_QUIET")))
             .withColumn("volume", F.lit(0).cast("bigint")))
    assert _rows(daily.daily_statistics(bars.unionByName(quiet), DAY)) == base


def test_loading_twice_equals_loading_once(spark):
    bars = read_bars(spark, data_root("odd"))
    base = _rows(daily.daily_statistics(bars, DAY))
    assert _rows(daily.daily_statistics(bars.unionByName(bars), DAY)) == base
