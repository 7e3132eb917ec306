from random import Random

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.bpe import compile_codec
from tallyhouse.llm.frames import whole_text
from tallyhouse.llm.token_counts import (
    ATTRIBUTION_RULES,
    count_tokens,
    split_line_sections,
    aggregate_by_section,
    with_joined_fields,
)
from tallyhouse.llm.vocabulary import get_tokenizer_path
from tests.llm.corpora import documents, table
from tests.llm.test_bpe import generate_random_texts
from tests.support import values

SECTIONED_DOC_SCHEMA = (
    "doc_id long, text string, parts array<struct<name string, start long, end long>>"
)


@pytest.fixture(scope="module")
def codec(spark):
    return compile_codec(
        documents(spark, list(enumerate(generate_random_texts(300)))),
        get_tokenizer_path(),
    )


@pytest.mark.parametrize("rule", ATTRIBUTION_RULES)
def test_section_token_counts_match_library_tokenizer_offsets(
    spark, codec, library_tokenizer, rule
):
    def compute_token_share(token, start, end):
        positions = {"first": token[:1], "last": token[-1:], "proportional": token}[
            rule
        ]
        return sum(start <= pos < end for pos in positions) / len(positions)

    random, rows, expected = Random(12), [], []
    for doc_id, text in enumerate(generate_random_texts(600)):
        tokens = [range(*span) for span in library_tokenizer.encode(text).offsets]
        sections = [
            ("part", *sorted(random.choices(range(len(text) + 1), k=2)))
            for _ in range(4)
        ]
        expected_sections = []
        for name, start, end in sections:
            num_boundary_tokens = sum(
                len({start <= pos < end for pos in token}) == 2 for token in tokens
            )
            total = pytest.approx(
                sum(compute_token_share(token, start, end) for token in tokens)
            )
            expected_sections.append((name, start, end, total, num_boundary_tokens))
        rows.append((doc_id, text, sections))
        expected.append((doc_id, len(tokens), expected_sections))
    counts_df = count_tokens(
        table(spark, rows, SECTIONED_DOC_SCHEMA), codec, F.col("parts"), rule
    )
    assert values(counts_df, "doc_id", "n_tokens", "sections") == expected


@pytest.mark.parametrize(
    ("rule", "title", "body"),
    [("first", 2, 0), ("last", 1, 1), ("proportional", 7 / 6, 5 / 6)],
)
def test_token_spanning_two_fields_follows_attribution_rule(
    spark, codec, rule, title, body
):
    df = table(spark, [("Hello", "world")] * 2, "title string, body string")
    counts_df = count_tokens(
        with_joined_fields(df, ["title", "body"], " "), codec, F.col("sections"), rule
    )
    assert values(aggregate_by_section(counts_df)) == [
        ("body", 2, pytest.approx(2 * body), 2),
        ("title", 2, pytest.approx(2 * title), 2),
    ]


def test_null_fields_count_as_empty_and_empty_input_returns_no_totals(spark, codec):
    df = table(
        spark, [(None, None, "world")], "source string, title string, body string"
    )
    counts_df = count_tokens(
        with_joined_fields(df, ["title", "body"]), codec, F.col("sections")
    )
    totals_df = aggregate_by_section(counts_df, ["source"])
    assert values(totals_df, "source", "section", "tokens") == [
        (None, "body", 1),
        (None, "title", 1),
    ]
    assert aggregate_by_section(counts_df.limit(0)).count() == 0


def test_line_token_counts_sum_to_total_for_long_text(spark, codec, library_tokenizer):
    text = "\n".join(generate_random_texts(20_000))
    docs_df = documents(
        spark, [(1, text), (2, None), (None, "")], "n_tokens", "sections"
    )
    long_row, *empty_rows = values(
        count_tokens(docs_df, codec, split_line_sections(whole_text())),
        "doc_id",
        "n_tokens",
        "sections",
    )
    assert (
        long_row[1]
        == sum(line.tokens for line in long_row[2])
        == len(library_tokenizer.encode(text))
    )
    assert [
        text[line.start : line.end].rstrip("\n") for line in long_row[2]
    ] == text.removesuffix("\n").split("\n")
    assert empty_rows == [(2, 0, []), (None, 0, [])]


def test_invalid_section_bounds_are_clamped(spark, codec):
    sections = [
        ("open", None, None),
        ("wide", -4, 99),
        ("backwards", 3, 1),
        (None, 0, 1),
    ]
    df = table(spark, [(1, "a b c", sections), (2, "a", None)], SECTIONED_DOC_SCHEMA)
    assert values(count_tokens(df, codec, F.col("parts")), "doc_id", "sections") == [
        (
            1,
            [
                ("open", 0, 5, 3, 0),
                ("wide", 0, 5, 3, 0),
                ("backwards", 3, 3, 0, 0),
                (None, 0, 1, 1, 0),
            ],
        ),
        (2, []),
    ]
    assert (
        count_tokens(
            table(spark, [], SECTIONED_DOC_SCHEMA), codec, F.col("parts")
        ).count()
        == 0
    )
