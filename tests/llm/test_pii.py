"""Tests for PII detection and redaction. All addresses, numbers and credentials are synthetic."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.boosting import BoostedTrees
from tallyhouse.llm.calibration import Calibration
from tallyhouse.llm.pii import find_pii, fit_pii_model, redact
from tallyhouse.llm.pii_examples import generate_synthetic_examples
from tests.llm.corpora import documents, physical_plan, table
from tests.support import generate_typos, values


@pytest.fixture(scope="module")
def model(spark):
    return fit_pii_model(generate_synthetic_examples(spark))


def find_reference_spans(text):
    def is_valid_card_number(value):
        digits = [int(digit) for digit in reversed(re.sub(r"\D", "", value))]
        luhn_sum = sum(digits[::2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[1::2]
        )
        return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        ("card", r"[0-9]([ -]?[0-9])+", is_valid_card_number),
        (
            "phone",
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda v: 10 <= len(re.findall(r"\d", v)) <= 15,
        ),
    ]
    spans = [
        (kind, *m.span())
        for kind, pattern, is_valid in rules
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_base_spans_match_reference_regexes(spark, model):
    examples = [
        "😀 a.b@c.example_x@y.z 10.0.0255.1.2.3.4.5",
        "é4111 1111-1111 1111 +1 (555) 010-9999.",
        "1.2.3.4@h.example +41111111111114",
    ]
    texts = generate_typos(examples, "0159 .-+@(a😀\n", 2500)
    pii_df = find_pii(documents(spark, list(enumerate(texts))), model)
    for doc_id, spans in values(pii_df, "doc_id", "spans"):
        assert [span[:3] for span in spans if span.base] == find_reference_spans(
            texts[doc_id]
        )


def test_classifies_non_base_candidates_by_format_and_context(spark, model):
    expected = {
        "Ring me, my phone is 5550109999.": "Ring me, my phone is [DIAL_NUMBER].",
        "\ufeff😀 card 1234 5678 9012 3456\ufeff!": "\ufeff😀 card [PAYMENT_NUMBER]\ufeff!",
        "token = '0a1b2c3d4e5f60718293a4b5c6d7e8f9'": "token = '[SECRET]'",
        "mail kim (at) works (dot) example": "mail [SPELLED_EMAIL]",
        "SSN: 000-12-3456, a@b.example": "SSN: [NATIONAL_ID], [EMAIL]",
        "+1 (555) 010-9999 from 192.0.2.7": "[PHONE] from [IP]",
        "1.2.3.4@h.example": "[EMAIL]",
    }
    clean_texts = [
        "The file has 5550109999 bytes.",
        "Your order 1234 5678 9012 3456 has left.",
        "commit 0a1b2c3d4e5f60718293a4b5c6d7e8f9",
        "Pi is 3.1415926535897932, noted at 12:30:45 on 2026-09-15 under CC BY 4.0.",
    ]
    expected |= dict(zip(clean_texts, clean_texts))
    redacted_df = redact(find_pii(documents(spark, list(enumerate(expected))), model))
    assert dict(values(redacted_df, "text", "redacted")) == expected
    assert not re.search("Python|Arrow|Exchange", physical_plan(redacted_df))


def test_accuracy_on_unseen_examples(spark, model):
    pii_df = find_pii(generate_synthetic_examples(spark, per_topic=50, seed=1), model)
    # The base rules flag version numbers as IP addresses regardless of the model's prediction.
    has_model_span = F.exists("spans", lambda span: ~span["base"])
    is_correct = F.when(F.size("personal") > 0, F.size("spans") > 0).otherwise(
        ~has_model_span
    )
    assert pii_df.agg(F.avg(is_correct.cast("int"))).first()[0] > 0.99


def test_handles_long_repetitive_text_and_edge_case_rows(spark, model):
    long_texts = [
        "7" * 200_000,
        "7 " * 100_000,
        "a" * 200_000 + " @",
        "a@" + "b." * 100_000 + "c",
    ]
    rows = [
        *enumerate([*long_texts, "é a@b.example" * 20_000, None, ""]),
        *[(None, "a@b.example")] * 2,
    ]
    redacted_df = redact(
        find_pii(documents(spark, rows, "spans", "redacted", "c"), model)
    )
    sizes = values(redacted_df.select("doc_id", F.size("spans"), F.length("redacted")))
    assert [row[1:] for row in sizes] == [
        *[(0, 200_000), (0, 200_000), (0, 200_002), (1, 7), (20_000, 180_000)],
        *[(0, 0), (0, 0), (1, 7), (1, 7)],
    ]
    assert redact(find_pii(documents(spark, []), model)).count() == 0


def test_boosted_trees_learn_feature_interaction_and_sql_margins_match(spark):
    features = np.random.default_rng(0).integers(0, 6, (600, 3)).astype(float)
    labels = (features[:, 0] > 1) != (features[:, 1] > 3)
    trees = BoostedTrees.fit(features[:400], labels[:400], trees=15)
    assert np.array_equal(trees.margins(features[400:]) > 0, labels[400:])
    features_df = table(
        spark, list(enumerate(features.tolist())), "n long, x array<double>"
    )
    sql_margins = [
        margin for _, margin in values(features_df.selectExpr("n", trees.sql("x")))
    ]
    assert sql_margins == pytest.approx(trees.margins(features).tolist())


@pytest.mark.parametrize(("miss_cost", "threshold"), [(1, 0.55), (4, 0.2)])
def test_higher_false_negative_cost_lowers_redaction_threshold(miss_cost, threshold):
    histogram = np.array([[-4, 0, 4], [0, 1, 9], [9, 3, 0]])
    assert Calibration(1, 0, 0).cheapest_threshold(*histogram, miss_cost) == threshold
