"""Locale- and timezone-independent helpers for yyyyMM keys, fiscal periods and send times."""

from calendar import monthrange
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

SHORT_MONTH_NAMES = "Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec".split()

# The full Thai month names, January to December.
THAI_MONTH_NAMES = (
    "มกราคม กุมภาพันธ์ มีนาคม เมษายน พฤษภาคม มิถุนายน "
    "กรกฎาคม สิงหาคม กันยายน ตุลาคม พฤศจิกายน ธันวาคม"
).split()

FISCAL_START_MONTH = 10


def wall_clock(moment: datetime) -> Column:
    """Return ``moment`` as a ``timestamp_ntz`` literal, regardless of the session time zone."""
    return F.lit(moment.isoformat()).cast("timestamp_ntz")


def to_month_key(date_col: Column | str) -> Column:
    """Convert a date or timestamp to a yyyyMM month key."""
    return F.year(date_col) * 100 + F.month(date_col)


def year_from_month_key(month_key: Column) -> Column:
    """Extract the year from a yyyyMM month key."""
    return F.floor(month_key / 100).cast("int")


def has_valid_month_number(month_key: Column) -> Column:
    """Check that the last two digits of the month key are between 01 and 12."""
    return (month_key % 100).between(1, 12)


def in_calendar(month_key: Column, calendar_range: tuple[int, int]) -> Column:
    """Check that the month key is valid and within the inclusive range; false for null."""
    return F.coalesce(
        month_key.between(*calendar_range) & has_valid_month_number(month_key),
        F.lit(False),
    )


def month_ordinal(month_key: Column) -> Column:
    """Convert a month key to months since year zero, for calendar month arithmetic."""
    return year_from_month_key(month_key) * 12 + month_key % 100 - 1


def month_from_ordinal(ordinal: Column) -> Column:
    """Convert an ordinal from :func:`month_ordinal` back to a month key."""
    return (F.floor(ordinal / 12) * 100 + ordinal % 12 + 1).cast("int")


def fiscal_year(month_key: Column, start_month: int = FISCAL_START_MONTH) -> Column:
    """Return the fiscal year: the calendar year, plus one from ``start_month`` onward."""
    return year_from_month_key(month_key) + (month_key % 100 >= start_month).cast("int")


def fiscal_quarter(month_key: Column, start_month: int = FISCAL_START_MONTH) -> Column:
    """Return the fiscal quarter (1 to 4), where quarter 1 begins in ``start_month``."""
    return (F.floor(F.pmod(month_key % 100 - start_month, 12) / 3) + 1).cast("int")


def scheduled_send_time(
    year: int, month: int, day: Column | str, hour: Column | str
) -> Column:
    """Return a recipient's send time in a month. Day 31 is clamped to the month's last day."""
    clamped_day = F.least(F.greatest(day, F.lit(1)), F.lit(monthrange(year, month)[1]))
    clamped_hour = F.least(F.greatest(hour, F.lit(0)), F.lit(23))
    return F.make_timestamp_ntz(
        F.lit(year), F.lit(month), clamped_day, clamped_hour, F.lit(0), F.lit(0)
    )
