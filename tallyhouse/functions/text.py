"""Column helpers for normalizing, splitting and escaping strings."""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separator characters that are used inconsistently in manually entered codes.
SEPARATORS = " \t-_."

# Markup characters and their entities. Escape the ampersand first to avoid double escaping.
MARKUP_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;", "'": "&#39;"}


def remove_chars(text: Column, chars: str) -> Column:
    """Remove all occurrences of each character in ``chars`` from ``text``."""
    return reduce(lambda acc, char: F.replace(acc, F.lit(char)), chars, text)


def normal_form(text: Column | str) -> Column:
    """Lowercase and remove separators, so that ``LINE-A`` and ``line a`` compare equal."""
    return remove_chars(F.lower(text), SEPARATORS)


def is_blank(text: Column | str) -> Column:
    """Check whether ``text`` is null, empty or contains only spaces."""
    return F.coalesce(F.trim(text) == "", F.lit(True))


def null_safe_array_contains(array_col: Column | str, value: Column | str) -> Column:
    """Check whether an array contains ``value``, returning false instead of null."""
    return F.coalesce(F.array_contains(array_col, value), F.lit(False))


def split_codes(text: Column | str) -> Column:
    """Split a comma-separated string into distinct, trimmed, non-empty codes, preserving order."""
    tokens = F.transform(
        F.split(F.coalesce(text, F.lit("")), ","), lambda token: F.trim(token)
    )
    return F.array_distinct(F.array_remove(tokens, ""))


def sorted_distinct_codes(codes: Column | str) -> Column:
    """Drop nulls, deduplicate and sort an array of codes, so that equal sets compare equal."""
    return F.sort_array(F.array_distinct(F.array_compact(codes)))


def escape_markup(text: Column) -> Column:
    """Escape ``text`` for use in HTML or XML."""
    for char, entity in MARKUP_ENTITIES.items():
        text = F.replace(text, F.lit(char), F.lit(entity))
    return text
