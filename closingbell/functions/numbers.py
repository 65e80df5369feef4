"""Exact decimal arithmetic used by the statistics and reports.

Spark runs with ANSI mode on, so division by zero and decimal overflow would
throw; these helpers use the ``try_`` forms and give NULL instead. ``round``
on decimals rounds half up (away from zero), which is the rounding every
published figure uses.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from closingbell.schemas import CHANGE, GAIN, PRICE

WIDE_INT = "decimal(38,0)"


def rounded_mean(total: Column, count: Column, scale: int) -> Column:
    """``total / count`` rounded half up to ``scale`` places; NULL when count is 0."""
    return F.round(F.try_divide(total, F.when(count > 0, count)), scale)


def mean_volume(total: Column, count: Column) -> Column:
    """Mean volume rounded half up to a whole number (sums never wrap)."""
    return rounded_mean(total.cast(WIDE_INT), count, 0).cast("bigint")


def mean_price(total: Column, count: Column) -> Column:
    """Mean price rounded half up to cents."""
    return rounded_mean(total, count, 2).cast(PRICE)


def pct_change(start: Column, end: Column) -> Column:
    """Unrounded ``100 * (end - start) / start``; NULL for a zero or NULL start."""
    return F.try_divide((end - start) * F.lit(100), F.when(start != 0, start))


def pct_change_2dp(start: Column, end: Column) -> Column:
    """``pct_change`` rounded half up to two places, as ``decimal(14,2)``."""
    return F.round(pct_change(start, end), 2).try_cast(CHANGE)


def gain_pct(open_: Column, close: Column) -> Column:
    """Open-to-close gain in percent, two places, NULL unless it fits ``decimal(5,2)``."""
    return F.round(pct_change(open_, close), 2).try_cast(GAIN)
