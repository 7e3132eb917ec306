"""Column expressions that scale to very large arrays."""

import codecs
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCAN_BLOCK_SIZE = 128


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` once even if it is used per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return the prefix scan of ``numbers`` under the associative ``combine``, with a leading 0.

    Appending to an array copies it, so the scan runs in blocks that are concatenated at the end.
    """
    zero = F.lit(0).cast("long")

    def scan(values: Column, initial: Column) -> Column:
        def step(acc: Column, value: Column) -> Column:
            return F.concat(acc, F.array(combine(F.element_at(acc, -1), value)))

        return F.aggregate(values, F.array(initial).cast("array<long>"), step)

    def split_into_blocks(values: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(values), F.lit(1)), F.lit(_SCAN_BLOCK_SIZE)
        )
        return F.transform(
            starts, lambda start: F.slice(values, start, _SCAN_BLOCK_SIZE)
        )

    def scan_blocks(blocks: Column) -> Column:
        totals = F.transform(blocks, lambda block: F.aggregate(block, zero, combine))
        carries = F.slice(scan(totals, zero), 1, F.size(blocks))
        block_scans = F.zip_with(
            blocks,
            carries,
            lambda block, carry: F.slice(scan(block, carry), 2, _SCAN_BLOCK_SIZE),
        )
        return F.concat(F.array(zero), F.flatten(block_scans))

    return let(let(numbers, split_into_blocks), scan_blocks)


def running_sum(numbers: Column) -> Column:
    """Return the cumulative sum of ``numbers``, with a leading 0."""
    return prefix_scan(numbers, lambda acc, x: acc + x)


def running_max(numbers: Column) -> Column:
    """Return the cumulative maximum of the non-negative ``numbers``, with a leading 0."""
    return prefix_scan(numbers, lambda acc, x: F.greatest(acc, x))


def extract_spans(text: Column, spans: Column) -> Column:
    """Extract the substring of ``text`` for each span, given ``start`` and ``end`` in code points.

    Slicing UTF-8 rescans from the start for every span, so the text is sliced as UTF-32. Each slice
    is prefixed with a byte order mark, because decoding would otherwise drop a leading U+FEFF.
    """

    def extract_all(utf32: Column) -> Column:
        def extract_span(span: Column) -> Column:
            span_bytes = F.substring(
                utf32, 4 * span["start"] + 1, 4 * (span["end"] - span["start"])
            )
            return F.decode(F.concat(F.lit(codecs.BOM_UTF32_BE), span_bytes), "UTF-32")

        return F.transform(spans, extract_span)

    return let(F.encode(text, "UTF-32"), extract_all)


def find_regex_matches(text: Column, pattern: str) -> Column:
    """Return the ``start``, ``end`` and ``value`` of each leftmost match of ``pattern``.

    Matches must be non-empty. Offsets are cumulative sums of the match and gap lengths.
    """

    def add_offsets(values: Column, gaps: Column) -> Column:
        def build_match(end: Column, i: Column) -> Column:
            start = end - F.length(values[i])
            return F.struct(
                start.alias("start"), end.alias("end"), values[i].alias("value")
            )

        lengths = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return F.transform(
            F.slice(running_sum(lengths), 2, F.size(values)), build_match
        )

    def locate_matches(values: Column) -> Column:
        matches = let(F.split(text, pattern), lambda gaps: add_offsets(values, gaps))
        return F.when(F.size(values) > 0, matches).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)
