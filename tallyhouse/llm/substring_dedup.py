"""Deduplicate substrings across documents using difference-cover anchors.

For any two start positions of a repeated passage, a difference cover guarantees a shift of less than
one period that moves both onto cover positions (Burkhardt and Kärkkäinen, CPM 2003). It is
therefore enough to hash *anchors* (``window - period + 1`` words) at cover positions only.

1. Every occurrence of an anchor after the first is a *seed*, which points to the first occurrence.
2. Overlapping seeds with the same source document and offset are chained into a match.
3. Outside those matches, seeds are extended word by word: the full windows around the seed and its
   source are fingerprinted and compared with all other candidate windows.

Step 3 ensures no duplicate is missed when the text around an anchor's first occurrence differs.
Each occurrence is only ever paired with the first, so the total work is linear.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm import arrays
from tallyhouse.llm.frames import select_id_and_text, map_batches, deduplicate_by_id
from tallyhouse.llm.words import WordBatch
from tallyhouse.runtime import materialize_as_table

_SPANS_SCHEMA = "doc_id long, start int, end int, matched boolean"
_RESULT_SCHEMA = (
    "doc_id long, n_words long, n_removed long, removed array<struct<start long, end long>>, "
    "kept_text string"
)


@dataclass(frozen=True)
class DifferenceCover:
    """A set of residues whose pairwise differences cover every residue modulo ``period``."""

    period: int = 21
    remainders: tuple[int, ...] = (0, 1, 4, 14, 16)

    def __post_init__(self) -> None:
        differences = {
            (a - b) % self.period for a in self.remainders for b in self.remainders
        }
        if len(differences) < self.period:
            raise ValueError(
                f"{self.remainders} is no difference cover modulo {self.period}"
            )

    def holds(self, positions: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the ``positions`` that are in the cover."""
        in_cover = np.isin(np.arange(self.period), np.mod(self.remainders, self.period))
        return in_cover[positions % self.period]


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, cover: DifferenceCover = DifferenceCover()
) -> DataFrame:
    """Remove every span of ``window`` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace. Windows are compared against the original input, and repeats
    within a single document are kept. Comparison is by hash: 128 bits per window, and 64 bits per
    anchor along a match. A period of at most half the window works best, as it lets anchors overlap.

    Returns one row per document: ``doc_id``, ``n_words``, ``n_removed``, the half-open word ranges
    ``removed``, and ``kept_text``, whose whitespace is otherwise preserved. Other columns are ignored.
    A null or empty text has no words. Rows with a null id are dropped, and for duplicate ids the row
    whose text sorts first is used.
    """
    if not 1 < cover.period <= window:
        raise ValueError("the cover's period must lie between 2 and the window")
    anchor = window - cover.period + 1
    texts = select_id_and_text(deduplicate_by_id(docs))
    seeds = _find_seed_matches(texts, window, anchor, cover)
    seed_struct = F.struct("position", "source", "shift")
    seeds_by_doc = seeds.groupBy("doc_id").agg(F.collect_list(seed_struct))
    spans = materialize_as_table(
        map_batches(seeds_by_doc, partial(_extend_seeds, window, anchor), _SPANS_SCHEMA)
    )
    matches = spans.filter("matched").drop("matched")
    duplicate_windows = _find_duplicate_windows(
        _join_spans(texts, spans.filter("NOT matched"), "inner"), window
    )
    return map_batches(
        _join_spans(texts, matches.unionByName(duplicate_windows), "left"),
        _remove_spans,
        _RESULT_SCHEMA,
    )


def _join_spans(texts: DataFrame, spans: DataFrame, how: str) -> DataFrame:
    """Join each document to its distinct spans.

    The span set is bounded by the document's length, however many other documents reference it.
    """
    spans_by_doc = spans.groupBy("doc_id").agg(F.collect_set(F.struct("start", "end")))
    return texts.join(spans_by_doc.hint("merge"), "doc_id", how)


def _find_seed_matches(
    texts: DataFrame, window: int, anchor: int, cover: DifferenceCover
) -> DataFrame:
    """Return repeat occurrences of anchors, with the ``source`` document and ``shift`` of the first.

    Only one occurrence per batch is shuffled into the window function that finds the global first.
    The rest get it through a join, whose skewed partitions Spark can split, so a passage that
    appears in every document does not overload a single task.
    """
    anchors = map_batches(
        texts,
        partial(_extract_anchors, window, anchor, cover),
        "key long, doc_id long, position int, leads boolean, repeats boolean",
    )
    location = F.struct("doc_id", "position")
    window_spec = Window.partitionBy("key").orderBy("doc_id", "position")
    first_location = F.first(location).over(
        window_spec.rowsBetween(Window.unboundedPreceding, 0)
    )
    batch_firsts = materialize_as_table(
        anchors.filter("leads")
        .withColumn("first", first_location)
        .filter(F.col("repeats") | (F.col("first") != location))
        .select(
            F.when(F.col("repeats"), F.col("key")).alias("key"),
            "doc_id",
            "position",
            "first",
        )
    )
    first_by_key = (
        batch_firsts.filter("key IS NOT NULL").select("key", "first").distinct()
    )
    batch_repeats = anchors.filter("NOT leads").join(first_by_key.hint("merge"), "key")
    seeds = batch_firsts.filter(F.col("first") != location).unionByName(
        batch_repeats.select(batch_firsts.columns)
    )
    shift = F.col("first.position") - F.col("position")
    return seeds.withColumns({"source": F.col("first.doc_id"), "shift": shift})


def _extract_anchors(
    window: int, anchor: int, cover: DifferenceCover, ids: pa.Array, texts: pa.Array
):
    words, ids = WordBatch(texts), ids.to_numpy()
    id_order = np.argsort(ids)
    counts = np.where(words.counts >= window, words.counts - anchor + 1, 0)[id_order]
    positions = arrays.concat_ranges(0, counts)
    in_cover = cover.holds(positions)
    text_idx = np.repeat(id_order, counts)[in_cover]
    positions = positions[in_cover]
    keys = words.window_hashes(words.first[text_idx] + positions, anchor).view(np.int64)
    _, first_idx, key_counts = np.unique(keys, return_index=True, return_counts=True)
    is_first = np.zeros(len(keys), bool)
    is_repeated = np.ones(len(keys), bool)
    is_first[first_idx], is_repeated[first_idx] = True, key_counts > 1
    return keys, ids[text_idx], positions, is_first, is_repeated


def _extend_seeds(window: int, anchor: int, ids: pa.Array, seeds: pa.ListArray):
    """Return the word ranges matched by seed chains and the window starts still to be verified."""
    fields = arrays.flatten_struct_fields(seeds, "source", "shift", "position")
    order = np.lexsort(fields[::-1])
    row, source, shift, position = (field[order] for field in fields)
    doc_id = ids.to_numpy()[row]
    gap_groups = np.cumsum(np.diff(position, prepend=0) > anchor)
    chain_starts, chain_lengths = arrays.runs(row, source, shift, gap_groups)
    ends = position[chain_starts + chain_lengths - 1] + anchor
    is_match = (ends - position[chain_starts] >= window) & (
        source[chain_starts] < doc_id[chain_starts]
    )
    chain_starts = chain_starts[is_match]
    ends = ends[is_match]

    row_offset = row << 32
    low, high = _trim_ranges(
        row_offset + np.maximum(position - (window - anchor), 0),
        row_offset + position + 1,
        *arrays.merge_intervals(
            row_offset[chain_starts] + position[chain_starts],
            row_offset[chain_starts] + ends - window + 1,
        ),
    )
    unverified = low < high
    low = (low - row_offset)[unverified]
    high = (high - row_offset)[unverified]
    shift = shift[unverified]
    return (
        np.concatenate([doc_id[chain_starts], doc_id[unverified], source[unverified]]),
        np.concatenate([position[chain_starts], low, np.maximum(low + shift, 0)]),
        np.concatenate([ends, high, np.maximum(high + shift, 0)]),
        np.arange(len(chain_starts) + 2 * len(low)) < len(chain_starts),
    )


def _trim_ranges(
    low: np.ndarray, high: np.ndarray, starts: np.ndarray, ends: np.ndarray
):
    """Trim each range [``low``, ``high``) so neither end lies inside the given disjoint intervals."""
    limits = np.iinfo(np.int64)
    ends_before = np.append(limits.min, ends)[np.searchsorted(starts, low, "right")]
    starts_after = np.append(starts, limits.max)[np.searchsorted(ends, high)]
    return np.maximum(low, ends_before), np.minimum(high, starts_after)


def _find_duplicate_windows(candidates: DataFrame, window: int) -> DataFrame:
    """Return the word ranges of candidate windows that also occur in a document with a smaller id."""
    windows = map_batches(
        candidates,
        partial(_fingerprint_windows, window),
        "high long, low long, doc_id long, starts array<int>, repeated boolean",
    )
    salt = F.when(F.col("repeated"), F.col("doc_id"))
    min_doc_id = F.min("doc_id").over(Window.partitionBy("high", "low", salt))
    flagged = windows.withColumn(
        "repeated", F.col("repeated") | (min_doc_id < F.col("doc_id"))
    )
    starts = flagged.filter("repeated").select(
        "doc_id", F.explode("starts").alias("start")
    )
    return starts.withColumn("end", F.col("start") + window)


def _fingerprint_windows(
    window: int, ids: pa.Array, texts: pa.Array, spans: pa.ListArray
):
    """Return one row per document and distinct window, with all its ``starts`` in that document.

    A window is flagged ``repeated`` if a document with a smaller id in the same batch contains it.
    It then needs no comparison across batches.
    """
    normalized = [
        b" ".join(text.split()) for text in texts.cast(pa.binary()).to_pylist()
    ]
    words = WordBatch(pa.array(normalized, pa.binary()))
    row, starts, ends = arrays.flatten_struct_fields(spans, "start", "end")
    counts = np.maximum(np.minimum(ends, words.counts[row] - window + 1) - starts, 0)
    starts = words.first[row] + starts
    starts, ends = arrays.merge_intervals(starts, starts + counts)
    window_starts = arrays.concat_ranges(starts, ends - starts)
    data = words.data.tobytes()
    byte_ranges = zip(
        words.starts[window_starts].tolist(),
        words.ends[window_starts + window - 1].tolist(),
    )
    digests = b"".join(
        [xxhash.xxh3_128_digest(data[start:end]) for start, end in byte_ranges]
    )
    high, low = np.frombuffer(digests, np.int64).reshape(-1, 2).T
    text_idx = arrays.counts_to_parent_indices(words.counts)[window_starts]
    columns = [
        high,
        low,
        ids.to_numpy()[text_idx],
        window_starts - words.first[text_idx],
    ]
    order = np.lexsort(columns[2::-1])
    *keys, start = (column[order] for column in columns)
    distinct_idx, occurrences = arrays.runs(*keys)
    high, low, doc_id = (key[distinct_idx] for key in keys)
    run_starts, run_lengths = arrays.runs(high, low)
    starts = arrays.to_list_array(occurrences, start.astype(np.int32))
    return (
        high,
        low,
        doc_id,
        starts,
        np.repeat(doc_id[run_starts], run_lengths) < doc_id,
    )


def _remove_spans(ids: pa.Array, texts: pa.Array, spans: pa.ListArray):
    """Remove the words in ``spans`` from each text, along with their trailing whitespace."""
    words = WordBatch(texts)
    row, starts, ends = arrays.flatten_struct_fields(spans, "start", "end")
    starts, ends = arrays.merge_intervals((row << 32) + starts, (row << 32) + ends)
    row, starts, ends = starts >> 32, starts & 0xFFFFFFFF, ends & 0xFFFFFFFF
    word_starts = np.append(words.starts, len(words.data))
    byte_starts = word_starts[words.first[row] + starts]
    byte_lengths = (
        np.minimum(word_starts[words.first[row] + ends], words.offsets[row + 1])
        - byte_starts
    )

    def sum_per_text(weights: np.ndarray | None) -> np.ndarray:
        return np.bincount(row, weights, len(ids)).astype(np.int64)

    kept_bytes = np.delete(words.data, arrays.concat_ranges(byte_starts, byte_lengths))
    kept_texts = arrays.to_binary_array(
        words.offsets - arrays.counts_to_offsets(sum_per_text(byte_lengths)), kept_bytes
    )
    removed = arrays.to_list_array(
        sum_per_text(None), arrays.to_struct_array(start=starts, end=ends)
    )
    return (
        ids,
        words.counts,
        sum_per_text(ends - starts),
        removed,
        kept_texts.view(pa.string()),
    )
