"""Detect credentials in text using known patterns and a statistical randomness score.

The *base* patterns, which are always reported, match password or token assignments, cloud access
keys and long hexadecimal runs. Every other long run of key characters is scored with two
character-level Markov chains, one for random strings and one for ordinary identifiers. The score
is the log-likelihood ratio, in bits, of the run's highest-scoring substring, so a long ordinary
path cannot dilute a key at its end.

Training is a single aggregation. Scanning is a single projection with no Python UDFs or shuffle.
"""

import json
import math
import string
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.expressions import let, find_regex_matches, running_max
from tallyhouse.llm.frames import whole_text


class SecretPattern(NamedTuple):
    """A regex whose matches count only if capture ``group`` has at least ``shortest`` chars."""

    pattern: str
    shortest: int
    group: int = 0


BASE_PATTERNS = {
    "assign": SecretPattern(
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([a-z0-9+/_.=-]++)""",
        shortest=12,
        group=2,
    ),
    "access": SecretPattern("AKIA[A-Z0-9]++", shortest=18),
    "hex": SecretPattern("(?<![0-9a-f])[0-9a-f]{16,}+", shortest=16),
}
RANDOM_KIND = "random"
KINDS = [*BASE_PATTERNS, RANDOM_KIND]

ALPHABET = string.ascii_letters + string.digits + "+/_-"
_KEY_CHARACTER = "[A-Za-z0-9+/_-]"

# A transition is indexed by the ASCII codes of its two characters; code 0 is the start state.
_NUM_ASCII_CODES = 128

# Smoothing weight of the uniform distribution mixed into each chain. It caps the score that one
# unusual character can contribute, regardless of the number of samples.
_SLACK = 0.02


@dataclass(frozen=True)
class SecretModel:
    """Log-likelihood ratio of each character transition, in bits: random string vs. identifier."""

    bits: tuple[float, ...]


def fit_secret_model(samples: DataFrame) -> SecretModel:
    """Fit both Markov chains on all rows of ``value`` and its ``is_random`` label.

    Rows with a null label or with characters outside ``ALPHABET`` are ignored. Only the transition
    counts (fewer than 9,000 rows) are collected to the driver. If either class has no samples, the
    model scores every string as zero.
    """
    valid_samples = samples.filter(F.col("value").rlike(rf"\A{_KEY_CHARACTER}++\z"))
    transitions = valid_samples.select(
        "is_random", F.explode(_char_transitions(F.col("value"))).alias("step")
    )
    counts = {True: Counter(), False: Counter()}
    for is_random, transition, count in (
        transitions.dropna().groupBy("is_random", "step").count().collect()
    ):
        counts[is_random][transition] = count
    if not all(counts.values()):
        return SecretModel((0.0,) * _NUM_ASCII_CODES**2)
    probabilities = zip(
        _transition_probabilities(counts[True]),
        _transition_probabilities(counts[False]),
        strict=True,
    )
    return SecretModel(
        tuple(
            math.log2(p_random / p_identifier)
            for p_random, p_identifier in probabilities
        )
    )


def find_secrets(
    docs: DataFrame, model: SecretModel, min_bits: float = 20, min_length: int = 16
) -> DataFrame:
    """Add or replace a ``spans`` column listing the secrets found in each full ``text``.

    A span has a ``kind``, and ``start`` and ``end`` offsets in code points. A run of at least
    ``min_length`` key characters that scores at least ``min_bits`` becomes a ``random`` span, with
    its score in ``bits``, unless it is contained in a base span. For text generated by the
    identifier chain, the false positive rate is one per ``2 ** min_bits`` start positions. Spans
    are sorted by start, then in ``KINDS`` order; :func:`tallyhouse.llm.pii.redact` masks them.

    Null or empty text has no spans. Rows are scanned independently, so duplicates are preserved.
    """

    def find_spans(text: Column) -> Column:
        base_spans = [_find_base_spans(text, kind) for kind in BASE_PATTERNS]
        runs = find_regex_matches(
            text, f"(?<!{_KEY_CHARACTER}){_KEY_CHARACTER}{{{min_length},}}+"
        )
        scored = F.transform(
            runs,
            lambda run: _make_span(run, RANDOM_KIND, evidence(run["value"], model)),
        )
        random_spans = F.filter(scored, lambda span: span["bits"] >= min_bits)
        return _sort_and_label_spans(
            let(
                F.sort_array(F.concat(*base_spans, random_spans)),
                _drop_spans_within_base,
            )
        )

    return docs.withColumn("spans", let(whole_text(), find_spans))


def evidence(value: Column, model: SecretModel) -> Column:
    """Return the top substring log-likelihood ratio of ``value``, a string over ``ALPHABET``."""
    bits = F.from_json(F.lit(json.dumps(model.bits)), "array<double>")

    def make_state(ending_here: Column, best: Column) -> Column:
        return F.struct(ending_here.alias("ending_here"), best.alias("best"))

    def update_state(acc: Column, transition: Column) -> Column:
        ending_here = F.greatest(acc["ending_here"] + bits[transition], F.lit(0.0))
        return make_state(ending_here, F.greatest(acc["best"], ending_here))

    return F.aggregate(
        _char_transitions(value), make_state(F.lit(0.0), F.lit(0.0)), update_state
    )["best"]


def _char_transitions(value: Column) -> Column:
    def encode_transitions(codes: Column) -> Column:
        return F.transform(
            codes,
            lambda code, i: F.coalesce(F.get(codes, i - 1), F.lit(0)) * _NUM_ASCII_CODES
            + code,
        )

    return let(
        F.transform(F.split(value, ""), lambda character: F.ascii(character)),
        encode_transitions,
    )


def _transition_probabilities(counts: Counter[int]) -> list[float]:
    """Return smoothed transition probabilities, with one uniform pseudocount per character."""
    totals, p_uniform = Counter(), 1 / len(ALPHABET)
    for transition, count in counts.items():
        totals[transition // _NUM_ASCII_CODES] += count
    return [
        (1 - _SLACK)
        * (counts[transition] + p_uniform)
        / (totals[transition // _NUM_ASCII_CODES] + 1)
        + _SLACK * p_uniform
        for transition in range(_NUM_ASCII_CODES**2)
    ]


def _find_base_spans(text: Column, kind: str) -> Column:
    rule = BASE_PATTERNS[kind]

    def meets_min_length(match: Column) -> Column:
        captured = F.regexp_extract(match["value"], rule.pattern, rule.group)
        return F.length(captured) >= rule.shortest

    valid_matches = F.filter(find_regex_matches(text, rule.pattern), meets_min_length)
    return F.transform(
        valid_matches, lambda match: _make_span(match, kind, F.lit(None).cast("double"))
    )


def _make_span(match: Column, kind: str, bits: Column) -> Column:
    """Build a span struct whose field order sorts it before any span it contains."""
    return F.struct(
        match["start"].alias("start"),
        (-match["end"]).alias("longest_first"),
        F.lit(KINDS.index(kind)).alias("kind"),
        match["end"].alias("end"),
        bits.alias("bits"),
    )


def _drop_spans_within_base(spans: Column) -> Column:
    def drop_contained(max_ends: Column) -> Column:
        return F.filter(
            spans, lambda span, i: span["bits"].isNull() | (span["end"] > max_ends[i])
        )

    return let(running_max(spans["end"]), drop_contained)


def _sort_and_label_spans(spans: Column) -> Column:
    def select_fields(span: Column, *names: str) -> list[Column]:
        return [span[name].alias(name) for name in names]

    def label_span(span: Column) -> Column:
        kind = F.lit(KINDS)[span["kind"]].alias("kind")
        return F.struct(kind, *select_fields(span, "start", "end", "bits"))

    sortable = F.transform(
        spans,
        lambda span: F.struct(*select_fields(span, "start", "kind", "end", "bits")),
    )
    return F.transform(F.sort_array(sortable), label_span)
