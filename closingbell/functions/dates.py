"""Date expressions: vendor date text, look-back offsets and month keys."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Calendar days back from the trade date T that start each look-back window:
# previous trading day, 10-day, 30-day, 50-day and 200-day windows, 52 weeks.
LOOKBACK_DAYS = (1, 9, 29, 49, 199, 365)
# Oldest bar any snapshot reads: T minus 370 calendar days.
HORIZON_DAYS = 370

# Vendor date text: a day of one or two digits, an English month abbreviation
# in any case and a four-digit year, such as 07-Dec-2026 or 7-DEC-2026.
VENDOR_DATE_PATTERN = r"^[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}$"


def parse_trade_date(tdate: Column) -> Column:
    """Vendor date text to a date, NULL for anything that is not a real date.

    Only the first eleven characters count, trailing spaces dropped, so
    ``07-Dec-2026 00:00`` reads as 2026-12-07.
    """
    head = F.rtrim(F.substring(tdate, 1, 11))
    canonical = F.concat(
        F.split_part(head, F.lit("-"), F.lit(1)), F.lit("-"),
        F.initcap(F.split_part(head, F.lit("-"), F.lit(2))), F.lit("-"),
        F.split_part(head, F.lit("-"), F.lit(3)),
    )
    return F.when(head.rlike(VENDOR_DATE_PATTERN),
                  F.try_to_date(canonical, "d-MMM-yyyy"))


def parse_iso_date(text: Column) -> Column:
    """Strict ``yyyy-MM-dd`` text to a date; NULL unless it names a real date."""
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
                  F.try_to_date(text, "yyyy-MM-dd"))


def month_key(day: Column) -> Column:
    """Calendar month of a date as ``yyyy-MM``."""
    return F.date_format(day, "yyyy-MM")


def month_start(month: str) -> _dt.date:
    year, mon = month.split("-")
    return _dt.date(int(year), int(mon), 1)


def next_month_start(month: str) -> _dt.date:
    first = month_start(month)
    return _dt.date(first.year + (first.month == 12), first.month % 12 + 1, 1)


def as_date(value) -> _dt.date:
    """A ``datetime.date`` from a date or ``yyyy-MM-dd`` text; a single space means today (UTC)."""
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    if isinstance(value, str) and value == " ":
        return _dt.datetime.now(_dt.timezone.utc).date()
    return _dt.date.fromisoformat(str(value))
