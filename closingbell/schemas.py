"""Column layouts shared by the jobs."""

from __future__ import annotations

from pyspark.sql import types as T

PRICE = T.DecimalType(9, 2)
CHANGE = T.DecimalType(14, 2)
GAIN = T.DecimalType(5, 2)

# Key of a stored bar: one bar per exchange, symbol and day.
BAR_KEY = ["xchange", "symbol", "trade_date"]
BAR_PRICES = ["open", "high", "low", "close"]
BAR_VALUES = BAR_PRICES + ["volume"]
BAR_COLUMNS = ["symbol", "trade_date", "open", "high", "low", "close", "volume", "xchange"]

BAR_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("trade_date", T.DateType()),
    T.StructField("open", PRICE),
    T.StructField("high", PRICE),
    T.StructField("low", PRICE),
    T.StructField("close", PRICE),
    T.StructField("volume", T.LongType()),
    T.StructField("xchange", T.StringType()),
])

# The vendor's seven comma-separated landing fields.
LANDING_FIELDS = ["symbol", "tdate", "open", "high", "low", "close", "volume"]

SPOOL_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
    T.StructField("xchange", T.StringType()),
    T.StructField("arrived_at", T.TimestampType()),
])

SYMBOL_LIST_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("company", T.StringType()),
    T.StructField("xchange", T.StringType()),
])

# One statistics snapshot row, typed.
STATISTICS_COLUMNS = [
    "symbol", "prev_close", "open", "close", "day_low", "day_high", "volume",
    "low_52w", "high_52w", "avg_volume_30d", "avg_volume_10d", "change_52w_pct",
    "moving_avg_200d", "moving_avg_50d", "xchange", "trade_date",
]
STATISTICS_VALUES = STATISTICS_COLUMNS[1:14]

STATISTICS_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("prev_close", PRICE),
    T.StructField("open", PRICE),
    T.StructField("close", PRICE),
    T.StructField("day_low", PRICE),
    T.StructField("day_high", PRICE),
    T.StructField("volume", T.LongType()),
    T.StructField("low_52w", PRICE),
    T.StructField("high_52w", PRICE),
    T.StructField("avg_volume_30d", T.LongType()),
    T.StructField("avg_volume_10d", T.LongType()),
    T.StructField("change_52w_pct", CHANGE),
    T.StructField("moving_avg_200d", PRICE),
    T.StructField("moving_avg_50d", PRICE),
    T.StructField("xchange", T.StringType()),
    T.StructField("trade_date", T.DateType()),
])

# The statistics table as stored in text: twelve data fields, with the ranges
# and the change kept as text, plus the two partition columns.
STATISTICS_TEXT_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("prev_close", PRICE),
    T.StructField("open", PRICE),
    T.StructField("close", PRICE),
    T.StructField("day_range", T.StringType()),
    T.StructField("volume", T.LongType()),
    T.StructField("range_52w", T.StringType()),
    T.StructField("avg_volume_30d", T.LongType()),
    T.StructField("avg_volume_10d", T.LongType()),
    T.StructField("chg_52w", T.StringType()),
    T.StructField("moving_avg_200d", PRICE),
    T.StructField("moving_avg_50d", PRICE),
])

REPORT_COLUMNS = [
    "report", "xchange", "month", "rank", "symbol", "change_pct", "total_volume",
    "trade_date", "open", "close", "prcchgpct",
]
