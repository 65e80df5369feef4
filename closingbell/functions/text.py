"""The statistics text record.

One line per snapshot row, fourteen comma-separated fields:

    symbol, prev_close, open, close, 'day_low-day_high', volume,
    '52-week low-high', avg_volume_30d, avg_volume_10d, 'change',
    moving_avg_200d, moving_avg_50d, 'xchange', 'trade_date'

Prices have two decimals; average volumes are zero-padded to ten digits
(``0000005501``); the change is signed with two decimals (``+75.00``); moving
averages are zero-padded to nine characters with two decimals
(``000015.25``). The 52-week range prints each bound as the shortest decimal
text that reads back as the same 32-bit float, with at least one decimal
(``9.5-18.0``). A NULL value is written ``*``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NULL_TEXT = "*"
QUOTE = "'"
# Most decimals a 32-bit float can need to read back as itself.
FLOAT_MAX_DECIMALS = 9


def _or_null(text: Column) -> Column:
    return F.coalesce(text, F.lit(NULL_TEXT))


def plain(c: Column) -> Column:
    """Numbers as plain text: decimals keep their scale, integers their digits."""
    return _or_null(c.cast("string"))


def zero_padded_int(c: Column, width: int = 10) -> Column:
    return _or_null(F.format_string(f"%0{width}d", c))


def zero_padded_price(c: Column, width: int = 9) -> Column:
    # A two-decimal value converts to a double that formats back to itself.
    return _or_null(F.format_string(f"%0{width}.2f", c.cast("double")))


def signed(c: Column) -> Column:
    return _or_null(F.concat(F.when(c >= 0, F.lit("+")).otherwise(F.lit("")), c.cast("string")))


def shortest_float_text(c: Column) -> Column:
    """Shortest fixed-point text (at least one decimal) that reads back as the same float."""
    as_float = c.cast("float")
    as_double = as_float.cast("double")
    candidates = [
        F.when(F.format_string(f"%.{d}f", as_double).cast("float") == as_float,
               F.format_string(f"%.{d}f", as_double))
        for d in range(1, FLOAT_MAX_DECIMALS + 1)
    ]
    return _or_null(reduce(lambda a, b: F.coalesce(a, b), candidates))


def quoted(text: Column) -> Column:
    return F.concat(F.lit(QUOTE), text, F.lit(QUOTE))


def price_range(low: Column, high: Column, render) -> Column:
    return quoted(F.concat(render(low), F.lit("-"), render(high)))


def statistics_line(stats: DataFrame) -> Column:
    """The text record of a typed statistics row."""
    c = F.col
    fields = [
        _or_null(c("symbol")),
        plain(c("prev_close")), plain(c("open")), plain(c("close")),
        price_range(c("day_low"), c("day_high"), plain),
        plain(c("volume")),
        price_range(c("low_52w"), c("high_52w"), shortest_float_text),
        zero_padded_int(c("avg_volume_30d")), zero_padded_int(c("avg_volume_10d")),
        quoted(signed(c("change_52w_pct"))),
        zero_padded_price(c("moving_avg_200d")), zero_padded_price(c("moving_avg_50d")),
        quoted(_or_null(c("xchange"))),
        quoted(_or_null(F.date_format(c("trade_date"), "yyyy-MM-dd"))),
    ]
    return F.concat_ws(",", *fields)


def statistics_text_lines(stats: DataFrame) -> DataFrame:
    return stats.select("xchange", "trade_date", "symbol", statistics_line(stats).alias("line"))


def csv_field(c: Column) -> Column:
    """A report CSV field: plain text, NULL as an empty field."""
    return F.coalesce(c.cast("string"), F.lit(""))
