"""Parse months, numbers, dates and shifts from dirty strings. Unparseable input returns null.

Each parser validates the format before casting, because a plain cast also accepts formats that
are not allowed in the feeds, such as ``1e3``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.periods import SHORT_MONTH_NAMES
from tallyhouse.functions.text import is_blank, remove_chars
from tallyhouse.model import MEASURE_TYPE

# Thousands separators and the baht sign, which are stripped before parsing.
NUMBER_NOISE_CHARS = ", ฿"

# Two-digit years below the pivot map to the 2000s, all others to the 1900s.
CENTURY_PIVOT = 50

_MONTH_FROM_190001_TO_299912 = r"^0*(?!190000|2999(1[3-9]|[2-9]))(19|2\d)\d{4}\z"
_PLAIN_NUMBER_PATTERN = r"^[+-]?(\d++\.?\d*|\.\d+)\z"
_PARENTHESIZED_PATTERN = rf"^\([{NUMBER_NOISE_CHARS}]*+[+-]?+(.*)\)\z"

_YEAR_PATTERN = r"(?!0000)\d{4}"
_YEAR_FIRST_PATTERN = rf"^{_YEAR_PATTERN}([-/])\d\d\1\d\d\z"
_DAY_FIRST_PATTERN = rf"^\d\d?/(0?[1-9]|1[0-2])/{_YEAR_PATTERN}\z"
_MONTH_FIRST_PATTERN = rf"^\d\d?/\d\d?/{_YEAR_PATTERN}\z"
_NAMED_MONTH_PATTERN = (
    rf"(?i)^\d\d?[- ]({'|'.join(SHORT_MONTH_NAMES)})[- ](\d\d|{_YEAR_PATTERN})\z"
)


def parse_month(text: Column | str) -> Column:
    """Parse ``2026-01``, ``2026/01`` or ``202601`` into a yyyyMM integer from 190001 to 299912.

    The month part is not validated: ``2026-13`` parses to 202613 and fails the later calendar check.
    """
    digits = remove_chars(F.trim(text), "-/")
    return F.regexp_substr(digits, F.lit(_MONTH_FROM_190001_TO_299912)).try_cast("int")


def parse_number(text: Column | str) -> Column:
    """Parse a decimal with scale 4. Accounting-style parentheses negate the absolute value."""
    trimmed = F.trim(text)
    negated = F.regexp_replace(trimmed, _PARENTHESIZED_PATTERN, "-$1")
    signed = F.when(trimmed.startswith("("), negated).otherwise(trimmed)
    return F.regexp_substr(
        remove_chars(signed, NUMBER_NOISE_CHARS), F.lit(_PLAIN_NUMBER_PATTERN)
    ).try_cast(MEASURE_TYPE)


def parse_date(text: Column | str) -> Column:
    """Parse a year-first, named-month or day-first date, falling back to month-first."""
    trimmed = F.trim(text)
    normalized = F.replace(
        F.replace(trimmed, F.lit("/"), F.lit("-")), F.lit(" "), F.lit("-")
    )
    first_part = F.substring_index(normalized, "-", 1)
    year = F.substring_index(normalized, "-", -1)
    second_part = F.substring_index(F.substring_index(normalized, "-", 2), "-", -1)

    month_number = F.find_in_set(
        F.lower(second_part), F.lit(",".join(SHORT_MONTH_NAMES).lower())
    )
    century = F.when(year < str(CENTURY_PIVOT), "20").otherwise("19")
    full_year = F.lpad(year, 4, century)
    iso_text = (
        F.when(trimmed.rlike(_YEAR_FIRST_PATTERN), normalized)
        .when(
            trimmed.rlike(_DAY_FIRST_PATTERN),
            F.concat_ws("-", year, second_part, first_part),
        )
        .when(
            trimmed.rlike(_MONTH_FIRST_PATTERN),
            F.concat_ws("-", year, first_part, second_part),
        )
        .when(
            trimmed.rlike(_NAMED_MONTH_PATTERN),
            F.concat_ws("-", full_year, month_number, first_part),
        )
    )
    return iso_text.try_cast("date")


def parse_shift(text: Column | str) -> Column:
    """Extract the trailing shift number (1 to 3) from a string such as ``Shift 2`` or ``S2``."""
    last_char = F.substring(F.trim(text), -1, 1)
    return F.when(last_char.isin("1", "2", "3"), last_char.cast("int"))


def parse_failed(text: Column | str, parsed_value: Column | str) -> Column:
    """Check whether non-blank input parsed to null."""
    return F.isnull(parsed_value) & ~is_blank(text)
