"""Count tokens per field or section by tokenizing the full text and attributing its tokens.

Tokenizing sections separately would change the tokens at their boundaries, so the total would differ
from what the model sees. Instead, each text is encoded once and the tokens' character spans are
interval-joined to the sections. Both are in the same row, so the join is a binary search and needs
no shuffle.
"""

import sys
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm import arrays
from tallyhouse.llm.bpe import Codec
from tallyhouse.llm.expressions import let, running_sum
from tallyhouse.llm.frames import make_arrow_udf, whole_text, with_struct_fields

# Each rule maps a token's span to the character range used to attribute it to a section.
ATTRIBUTION_RULES = {
    "first": lambda start, end: (start, start + 1),
    "last": lambda start, end: (end - 1, end),
    "proportional": lambda start, end: (start, end),
}

_SECTIONS_SCHEMA = "array<struct<name string, start long, end long>>"
_RESULT_SCHEMA = (
    "n_tokens long, "
    "sections array<struct<name string, start long, end long, tokens double, crossing long>>"
)


def count_tokens(
    docs: DataFrame, codec: Codec, sections: Column, rule: str = "first"
) -> DataFrame:
    """Add ``n_tokens`` for the full ``text``, and ``sections`` with per-section token counts.

    ``sections`` is an array of (name, start, end) in code points, with an exclusive end. Each section
    is returned with its ``tokens`` count and the number of tokens ``crossing`` its boundaries.
    Depending on ``rule``, a crossing token is attributed by its ``first`` or ``last`` character, or
    split into ``proportional`` shares. Under every rule, the counts of sections that partition a
    text sum to its total.

    Sections may overlap or leave gaps, and are clipped to the text. A null start or end defaults to
    that of the text, and a null array has no sections. A null text is treated as empty. Rows are
    processed independently, so duplicates are kept. Existing ``n_tokens`` and ``sections`` columns
    are overwritten.
    """
    if rule not in ATTRIBUTION_RULES:
        raise ValueError(f"rule must be one of {', '.join(ATTRIBUTION_RULES)}")
    attribution_udf = make_arrow_udf(
        docs.sparkSession, partial(_attribute_tokens, codec, rule), _RESULT_SCHEMA
    )
    # Spark cannot pass nested lambdas directly to a Python UDF; explode turns them into a plain column.
    with_sections = docs.withColumn(
        "sections", F.explode(F.array(sections.cast(_SECTIONS_SCHEMA)))
    )
    return with_struct_fields(with_sections, attribution_udf(whole_text(), "sections"))


def split_line_sections(text: Column) -> Column:
    """Split ``text`` into one section per line, newline included: a ``heading``, then ``body`` lines."""

    def build_sections(offsets: Column) -> Column:
        def build_section(end: Column, index: Column) -> Column:
            name = F.when(index == 0, "heading").otherwise("body")
            return F.struct(
                name.alias("name"), offsets[index].alias("start"), end.alias("end")
            )

        return F.transform(F.slice(offsets, 2, F.size(offsets)), build_section)

    lines = F.regexp_extract_all(text, F.lit(r"[^\n]*+\n|[^\n]++"), 0)
    return let(
        running_sum(F.transform(lines, lambda line: F.length(line))), build_sections
    )


def with_joined_fields(
    df: DataFrame, fields: Sequence[str], separator: str = "\n"
) -> DataFrame:
    """Concatenate ``fields`` into ``text`` and add their ``sections``, including trailing separators."""
    start, sections = F.lit(0), []
    for field in fields:
        end = start + F.length(whole_text(field)) + len(separator)
        sections.append(
            F.struct(F.lit(field).alias("name"), start.alias("start"), end.alias("end"))
        )
        start = end
    text = F.concat_ws(separator, *map(whole_text, fields))
    return df.withColumns({"text": text, "sections": F.array(*sections)})


def aggregate_by_section(token_counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum the output of :func:`count_tokens`, grouped by ``section`` name and the ``by`` columns."""
    exploded = token_counts.select(*by, F.explode("sections").alias("section"))
    return exploded.groupBy(*by, F.col("section.name").alias("section")).agg(
        F.count("*").alias("n_sections"),
        F.sum("section.tokens").alias("tokens"),
        F.sum("section.crossing").alias("crossing"),
    )


def _token_spans(
    tokens: pa.Array, token_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the character span of each token in ``token_ids``.

    A multi-byte character split across tokens is included in all of their spans.
    """
    offsets, data = arrays.get_binary_buffers(tokens)
    is_char_start = np.append(data & 0xC0 != 0x80, True)
    chars_started = np.diff(arrays.counts_to_offsets(is_char_start)[offsets]).astype(
        np.int32
    )
    span_lengths = chars_started + ~is_char_start[offsets[:-1]]
    ends = np.cumsum(chars_started[token_ids], dtype=np.int64)
    return ends - span_lengths[token_ids], ends


def _attribute_tokens(
    codec: Codec, rule: str, texts: pa.Array, sections: pa.ListArray
) -> pa.StructArray:
    token_ids = codec.encode(texts)
    token_starts, token_ends = _token_spans(
        codec.vocabulary.value.tokens, token_ids.flatten().to_numpy()
    )
    section_counts = arrays.list_lengths(sections)
    flat_sections = sections.flatten()
    names, raw_starts, raw_ends = flat_sections.flatten()
    lengths = pc.utf8_length(texts).to_numpy()
    text_idx = arrays.counts_to_parent_indices(section_counts)
    start = np.clip(raw_starts.fill_null(0).to_numpy(), 0, lengths[text_idx])
    end = np.clip(raw_ends.fill_null(sys.maxsize).to_numpy(), start, lengths[text_idx])
    text_offset = arrays.counts_to_offsets(lengths)[text_idx]
    low, high = text_offset + start, text_offset + end

    first = np.searchsorted(token_ends, low, "right")
    last = np.where(low < high, np.searchsorted(token_starts, high), first)
    first_inside = np.clip(np.searchsorted(token_starts, low), first, last)
    last_inside = np.clip(
        np.searchsorted(token_ends, high, "right"), first_inside, last
    )
    token_counts = (last_inside - first_inside).astype(float)
    for first_crossing, crossing in (first, first_inside - first), (
        last_inside,
        last - last_inside,
    ):
        token_idx = arrays.concat_ranges(first_crossing, crossing)
        section_idx = arrays.counts_to_parent_indices(crossing)
        span_start, span_end = ATTRIBUTION_RULES[rule](
            token_starts[token_idx], token_ends[token_idx]
        )
        overlap = np.minimum(span_end, high[section_idx]) - np.maximum(
            span_start, low[section_idx]
        )
        token_counts += np.bincount(
            section_idx,
            np.maximum(overlap, 0) / (span_end - span_start),
            len(token_counts),
        )

    crossing = (last - first) - (last_inside - first_inside)
    section_stats = arrays.to_struct_array(
        name=names, start=start, end=end, tokens=token_counts, crossing=crossing
    )
    totals = arrays.list_lengths(token_ids).astype(np.int64)
    return arrays.to_struct_array(
        n_tokens=totals, sections=arrays.to_list_array(section_counts, section_stats)
    )
