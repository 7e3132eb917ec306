"""Fuzz the parsers with random typos and compare them with plain Python reference parsers."""

import re
from contextlib import suppress
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest

from tallyhouse.functions import parsing
from tallyhouse.functions.periods import SHORT_MONTH_NAMES
from tallyhouse.runtime import create_literal_df
from tests.awkward import DATE_TEXTS, MONTH_TEXTS, NUMBER_TEXTS
from tests.support import generate_typos, values

DATE_PATTERNS = [
    r"(?P<y>\d{4})-(?P<m>\d\d)-(?P<d>\d\d)",
    r"(?P<y>\d{4})/(?P<m>\d\d)/(?P<d>\d\d)",
    r"(?P<d>\d\d?)[- ](?P<m>[A-Za-z]{3})[- ](?P<y>\d\d|\d{4})",
    r"(?P<d>\d\d?)/(?P<m>\d\d?)/(?P<y>\d{4})",
    r"(?P<m>\d\d?)/(?P<d>\d\d?)/(?P<y>\d{4})",
]


def month_by_hand(text: str) -> int | None:
    digits = re.sub("[-/]", "", text)
    is_valid = re.fullmatch("[0-9]+", digits) and 190001 <= int(digits) <= 299912
    return int(digits) if is_valid else None


def number_by_hand(text: str) -> Decimal | None:
    is_parenthesized = text.startswith("(") and text.endswith(")")
    cleaned = re.sub("[, ฿]", "", text[1:-1] if is_parenthesized else text)
    if not (
        re.fullmatch(r"[+-]?[0-9]*\.?[0-9]*", cleaned) and re.search("[0-9]", cleaned)
    ):
        return None
    value = Decimal(cleaned).quantize(Decimal("0.0001"), ROUND_HALF_UP)
    if abs(value) >= 10**14:
        return None
    return -abs(value) if is_parenthesized else value


def date_by_hand(text: str) -> date | None:
    for match in filter(
        None, (re.fullmatch(pattern, text, re.ASCII) for pattern in DATE_PATTERNS)
    ):
        year, month = int(match["y"]), match["m"].title()
        if len(match["y"]) == 2:
            year += 2000 if year < 50 else 1900
        with suppress(ValueError):
            month_number = (
                int(month) if month.isdigit() else SHORT_MONTH_NAMES.index(month) + 1
            )
            return date(year, month_number, int(match["d"]))
    return None


@pytest.mark.parametrize(
    ("parse", "by_hand", "examples"),
    [
        (parsing.parse_month, month_by_hand, MONTH_TEXTS),
        (parsing.parse_number, number_by_hand, NUMBER_TEXTS),
        (parsing.parse_date, date_by_hand, DATE_TEXTS),
    ],
    ids=["month", "number", "date"],
)
def test_parser_matches_python_reference(spark, parse, by_hand, examples):
    texts = generate_typos(
        list(filter(None, examples)), "00112349-/ .,()+฿e\n\t๕", 30_000
    )
    texts_df = create_literal_df(
        spark, [{"text": text} for text in texts], "text string"
    )
    parsed = dict(values(texts_df.withColumn("value", parse("text"))))
    assert parsed == {text: by_hand(text.strip(" ")) for text in texts}
    assert sum(value is not None for value in parsed.values()) > 300
