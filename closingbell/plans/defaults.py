"""Default run parameters, derived from the stored bars.

The scheduled jobs take an exchange, a trade date or a month. When a job runs
without them, it reports on the most recent data of the busiest venue:

* exchange: the ``xchange`` with the most stored rows (ties by name);
* trade date: the latest date with a traded bar (volume above 0 and a symbol),
  on that exchange or, for all-exchange jobs, anywhere;
* month: the calendar month of that exchange's trade date.

Each is a single aggregate that Spark reduces to one row, so only a scalar
reaches the driver.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def busiest_exchange(bars: DataFrame) -> str | None:
    row = (bars.groupBy("xchange").agg(F.count(F.lit(1)).alias("n"))
           .orderBy(F.desc("n"), F.asc("xchange")).select("xchange").first())
    return None if row is None else row[0]


def latest_trading_day(bars: DataFrame, xchange: str | None = None) -> _dt.date | None:
    traded = bars.where((F.col("volume") > 0) & F.col("symbol").isNotNull())
    if xchange is not None:
        traded = traded.where(F.col("xchange") == xchange)
    return traded.agg(F.max("trade_date")).first()[0]


def busiest_exchange_and_day(bars: DataFrame) -> tuple[str | None, _dt.date | None]:
    """The busiest exchange and its latest trading day, from one aggregate."""
    traded = (F.col("volume") > 0) & F.col("symbol").isNotNull()
    row = (bars.groupBy("xchange")
           .agg(F.count(F.lit(1)).alias("n"), F.max(F.when(traded, F.col("trade_date"))).alias("day"))
           .orderBy(F.desc("n"), F.asc("xchange")).select("xchange", "day").first())
    return (None, None) if row is None else (row[0], row[1])


def latest_month(bars: DataFrame, xchange: str | None = None) -> str | None:
    day = latest_trading_day(bars, xchange)
    return None if day is None else day.strftime("%Y-%m")


def month_of(day: _dt.date) -> str:
    return day.strftime("%Y-%m")
