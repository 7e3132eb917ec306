"""Detect and redact PII: generators produce candidate spans, and boosted trees classify them.

Well-formed email addresses, IPv4 addresses, card numbers and international phone numbers are
*base* spans, which are always redacted. Looser generators add overlapping candidates, such as
mistyped card numbers, local phone numbers or access tokens. The model scores those on format and
context features.

The trees are compiled into a SQL expression, so detection is a single projection with no Python
UDF or shuffle.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.boosting import BoostedTrees
from tallyhouse.llm.calibration import Calibration
from tallyhouse.llm.expressions import extract_spans, let, running_max
from tallyhouse.llm.frames import temp_column_name, whole_text
from tallyhouse.llm.pii_candidates import GENERATORS, candidates
from tallyhouse.runtime import materialize

BASE_KINDS = [generator.kind for generator in GENERATORS if generator.certain]


@dataclass(frozen=True)
class PiiModel:
    """Boosted trees, a margin-to-probability calibration curve, and a threshold per generator."""

    trees: BoostedTrees
    calibration: Calibration
    thresholds: tuple[float, ...]


def fit_pii_model(
    examples: DataFrame, sample_candidates: int = 50_000, miss_cost: float = 2.0
) -> PiiModel:
    """Train on rows of ``text`` labelled with ``personal`` spans, each a ``start`` and ``end``.

    A candidate is positive if it overlaps a labelled span. Two thirds of the texts form the
    training split, from which at most ``sample_candidates`` feature rows are collected to fit the
    trees. All candidates in the held-out third are aggregated into a histogram for calibration.
    Each generator's threshold minimizes the total cost, where a false negative costs ``miss_cost``
    times as much as a false positive.
    """
    candidates_df = examples.select(
        (F.pmod(F.xxhash64("text"), F.lit(3)) == 0).alias("held_out"),
        F.xxhash64(F.lit("sample"), "text").alias("lot"),
        "personal",
        F.inline(candidates(whole_text())),
    )

    def overlaps(span: Column) -> Column:
        return (span["start"] < F.col("end")) & (span["end"] > F.col("start"))

    label = F.coalesce(F.exists("personal", overlaps), F.lit(False))
    labelled_df = materialize(
        candidates_df.filter("features IS NOT NULL").withColumn("label", label)
    )
    train_df = labelled_df.filter("NOT held_out").orderBy("lot", "generator", "start")
    sample = train_df.limit(sample_candidates).select("features", "label").collect()
    if not sample:
        raise ValueError("the examples have no candidate to learn from")
    trees = BoostedTrees.fit(*(np.array(column, float) for column in zip(*sample)))
    margin = F.round(F.expr(trees.sql("features")), 1)
    histogram = labelled_df.filter("held_out").groupBy("generator", margin)
    counts = histogram.agg(F.count_if("label"), F.count_if(~F.col("label"))).collect()
    generator_indices, margins, positives, negatives = (
        np.array(sorted(counts), float).reshape(-1, 4).T
    )
    calibration = Calibration.fit(margins, positives, negatives)
    thresholds = [
        calibration.cheapest_threshold(
            margins[mask], positives[mask], negatives[mask], miss_cost
        )
        for mask in np.equal.outer(range(len(GENERATORS)), generator_indices)
    ]
    return PiiModel(trees, calibration, tuple(thresholds))


def find_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Add a ``spans`` column with the PII in each ``text``, replacing any column of that name.

    Each span has ``kind``, ``start`` and ``end`` in code points, ``base``, and a ``probability``,
    which is 1 for base spans. Other spans are kept if they meet their generator's threshold and
    are not nested in another kept span. Spans are sorted by start, then by generator order.

    A null or empty text has no spans. Rows are scored independently, so duplicates are preserved.
    """
    candidates_col = temp_column_name()
    margin_sql = model.trees.sql("c.features")
    scored_sql = (
        f"transform({candidates_col}, c -> struct(c AS span, {margin_sql} AS margin))"
    )

    def add_probability(scored: Column) -> Column:
        span = scored["span"]
        is_base = span["features"].isNull()
        probability = F.when(is_base, 1.0).otherwise(
            model.calibration.probability(scored["margin"])
        )
        return F.struct(
            span["start"].alias("start"),
            (-span["end"]).alias("longest_first"),
            span["generator"].alias("generator"),
            span["end"].alias("end"),
            is_base.alias("base"),
            probability.alias("probability"),
        )

    def meets_threshold(span: Column) -> Column:
        threshold = F.lit(list(model.thresholds))[span["generator"]]
        return span["base"] | (span["probability"] >= threshold)

    selected_spans = let(
        F.sort_array(
            F.filter(F.transform(F.expr(scored_sql), add_probability), meets_threshold)
        ),
        _drop_nested_spans,
    )
    with_candidates = docs.withColumn(candidates_col, let(whole_text(), candidates))
    return with_candidates.withColumn(
        "spans", _sort_and_label_spans(selected_spans)
    ).drop(candidates_col)


def redact(df: DataFrame) -> DataFrame:
    """Add a ``redacted`` column: ``text`` with each of its ``spans`` replaced by ``[KIND]``.

    Overlapping spans are merged into one placeholder, named after the first span. A null text
    yields an empty string.
    """
    spans, text = F.col("spans"), whole_text()

    def build_redacted_text(max_ends: Column) -> Column:
        def gap_before(start: Column, index: Column) -> Column:
            next_start = F.coalesce(F.get(spans, index)["start"], F.length(text))
            return F.struct(
                start.alias("start"), F.greatest(start, next_start).alias("end")
            )

        def format_placeholder(span: Column, index: Column) -> Column:
            return F.when(
                span["start"] >= max_ends[index], F.format_string("[%S]", span["kind"])
            )

        gaps = extract_spans(text, F.transform(max_ends, gap_before))
        placeholders = F.transform(spans, format_placeholder)
        segments = F.zip_with(
            gaps,
            placeholders,
            lambda gap, placeholder: F.concat_ws("", gap, placeholder),
        )
        return F.array_join(segments, "")

    redacted = F.when(
        F.size(spans) > 0, let(running_max(spans["end"]), build_redacted_text)
    ).otherwise(text)
    return df.withColumn("redacted", redacted)


def _drop_nested_spans(spans: Column) -> Column:
    def filter_spans(max_ends: Column) -> Column:
        return F.filter(
            spans, lambda span, index: span["base"] | (span["end"] > max_ends[index])
        )

    return let(running_max(spans["end"]), filter_spans)


def _sort_and_label_spans(spans: Column) -> Column:
    kinds = F.lit([generator.kind for generator in GENERATORS])

    def add_sort_key(span: Column) -> Column:
        return F.struct(
            span["start"].alias("start"),
            span["generator"].alias("by"),
            span.alias("span"),
        )

    def add_kind(span: Column) -> Column:
        fields = (
            span[field].alias(field)
            for field in ("start", "end", "base", "probability")
        )
        return F.struct(kinds[span["generator"]].alias("kind"), *fields)

    return F.transform(F.sort_array(F.transform(spans, add_sort_key))["span"], add_kind)
