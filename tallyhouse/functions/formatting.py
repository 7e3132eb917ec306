"""Locale-independent display formatting for reports and dashboards."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.measures import clamp
from tallyhouse.functions.periods import SHORT_MONTH_NAMES, year_from_month_key
from tallyhouse.model import DONE, GREEN, RED, YELLOW

NO_VALUE = "-"
MAX_DECIMAL_PLACES = 4
KILOBYTE = 1024
MEGABYTE = 1024 * 1024

# Display label for each traffic light status.
STATUS_LABELS = {GREEN: "On Target", YELLOW: "Watch", RED: "Below Target"}


def number_text(value: Column, places: Column) -> Column:
    """Format a number as ``1,234.50``, rounding half away from zero to ``places`` (clamped to 0-4).

    Spark's ``round`` requires a constant scale, and ``format_number`` alone rounds half to even.
    """
    clamped_places = clamp(places, 0, MAX_DECIMAL_PLACES)
    branches = [
        F.when(clamped_places == scale, F.format_number(F.round(value, scale), scale))
        for scale in range(MAX_DECIMAL_PLACES + 1)
    ]
    return F.coalesce(*branches, F.lit(NO_VALUE))


def percent_text(part: Column, whole: Column, signed: bool = False) -> Column:
    """Format 100 * part / whole with one decimal place and a percent sign.

    If ``signed`` is true, always include the sign, even when the magnitude rounds to zero.
    """
    magnitude = _abs_percent(part, whole)
    is_negative = F.signum(part) * F.signum(whole) < 0
    if signed:
        sign = F.when(is_negative, "-").otherwise("+")
    else:
        sign = F.when(is_negative & (magnitude > 0), "-").otherwise("")
    return F.coalesce(
        F.concat(sign, F.format_number(magnitude, 1), F.lit("%")), F.lit(NO_VALUE)
    )


def _abs_percent(part: Column, whole: Column) -> Column:
    """Return the absolute percentage, rounded half up to one decimal place using exact division."""
    divisor = F.abs(whole) * 2
    dividend = F.abs(part) * 2000 + F.abs(whole)
    tenths = F.try_divide(dividend - F.try_mod(dividend, divisor), divisor)
    return tenths.cast("decimal(24,0)") / 10


def status_text(status_flag: Column) -> Column:
    """Map a traffic light status to its display label."""
    branches = [
        F.when(status_flag == flag, label) for flag, label in STATUS_LABELS.items()
    ]
    return F.coalesce(*branches, F.lit("N/A"))


def month_label(month_key: Column) -> Column:
    """Format a month key as ``2026-08``."""
    year = year_from_month_key(month_key).cast("string")
    month = (month_key % 100).cast("string")
    return F.concat(F.lpad(year, 4, "0"), F.lit("-"), F.lpad(month, 2, "0"))


def month_text(month_key: Column) -> Column:
    """Format a month key as ``Aug 2026``."""
    month_name = F.get(F.lit(SHORT_MONTH_NAMES), month_key % 100 - 1)
    return F.concat(
        month_name, F.lit(" "), year_from_month_key(month_key).cast("string")
    )


def format_cell(
    actual: Column, status: Column, places: Column, unit: Column, is_checklist: Column
) -> Column:
    """Format an employee KPI as a value with its unit, a check mark (checklist done) or a dash."""
    return (
        F.when(is_checklist & (status == DONE), "✓")
        .when(is_checklist | actual.isNull(), "—")
        .otherwise(
            F.concat_ws(" ", number_text(actual, places), F.nullif(unit, F.lit("")))
        )
    )


def size_text(size_bytes: Column) -> Column:
    """Format a file size in B, KB or MB to one decimal place, omitting a trailing ``.0``."""

    def format_in_unit(unit_bytes: int, unit: str) -> Column:
        amount = F.round(size_bytes.cast("decimal(19,0)") / unit_bytes, 1).cast(
            "string"
        )
        return F.concat(F.replace(amount, F.lit(".0")), F.lit(f" {unit}"))

    return (
        F.when(size_bytes >= MEGABYTE, format_in_unit(MEGABYTE, "MB"))
        .when(size_bytes >= KILOBYTE, format_in_unit(KILOBYTE, "KB"))
        .when(size_bytes > 0, format_in_unit(1, "B"))
        .otherwise(NO_VALUE)
    )
