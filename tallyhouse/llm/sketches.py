"""MinHash sketches of short items and of the windows of long texts that may contain them.

A sketch is a list of signature entries. Each entry holds a ``shingle`` hash and a ``functions``
bitmask, with a bit set for each hash function under which that shingle is the minimum. Its
``stride`` identifies the size partition: items with at most ``stride`` shingles are searched for in
windows of ``2 * stride`` shingles with 50% overlap. Stride 0 denotes a direct shingle lookup.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm import arrays
from tallyhouse.llm.words import WordBatch

MARKS_SCHEMA = "array<struct<stride: long, shingle: long, functions: long>>"
FILTER_PROBES = 8

# MinHash would select every shingle of a set this small anyway.
_SMALL_SET_SIZE = 8

# Map non-alphanumeric ASCII bytes to spaces, so they only act as word separators.
_BYTE_NORMALIZATION_TABLE = np.array(
    [b if b > 127 or chr(b).isalnum() else 0x20 for b in range(256)], np.uint8
)


class SketchFilter(NamedTuple):
    """The items' (shingle width, stride) partitions and a Bloom filter of their signature shingles."""

    partitions: list[tuple[int, int]]
    bits: np.ndarray

    def passing(self, shingles: np.ndarray) -> np.ndarray:
        """Return the indices of the ``shingles`` that pass the Bloom filter."""
        indices = np.arange(len(shingles))
        for probe in range(FILTER_PROBES):
            word_idx, bit_mask = bloom_filter_positions(
                shingles[indices], probe, len(self.bits)
            )
            indices = indices[self.bits[word_idx] & bit_mask != 0]
        return indices


def bloom_filter_positions(
    shingles: np.ndarray, probe: int, num_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each shingle's word index and bitmask for one Bloom filter ``probe``."""
    hashes = arrays.mix64(shingles.view(np.uint64) + np.uint64(probe)).view(np.int64)
    return (hashes >> 6) % num_words, 1 << (hashes & 63)


def required_hash_count(percent: int, miss_rate: float) -> int:
    """Return the number of hash functions needed to achieve ``miss_rate``.

    A sketched item fills at least a quarter of a window, so ``percent`` containment implies a lower
    bound on Jaccard similarity.
    """
    return math.ceil(math.log(miss_rate) / math.log1p(-percent / (500 - percent)))


def sketch_items(
    width: int, percent: int, functions: int, ids: pa.Array, texts: pa.Array
) -> tuple:
    """Return each item's id, normalized text, shingle width and signature.

    Very short or repetitive items would fill too little of a window. They use direct lookup instead,
    probing one more shingle than a match is allowed to miss.
    """
    normalized = _normalize_bytes(texts)
    words = WordBatch(normalized)
    sizes, shingles = words.shingle_sets(width)
    strides = 2 ** np.ceil(np.log2(np.maximum(words.counts - width + 1, 1))).astype(
        np.int64
    )
    strides[(sizes <= _SMALL_SET_SIZE) | (2 * sizes < strides)] = 0
    item_idx = arrays.counts_to_parent_indices(sizes)
    starts = arrays.counts_to_offsets(sizes)[:-1]
    masks = np.zeros(len(shingles), np.int64)
    for bit, hashes in _iter_shingle_hashes(shingles, functions):
        masks[np.minimum.reduceat(hashes, starts[sizes > 0]) & 0xFFFFFFFF] |= bit
    is_probe = (
        arrays.concat_ranges(0, sizes) <= (sizes * (100 - percent) // 100)[item_idx]
    )
    masks = np.where(strides[item_idx] > 0, masks, -is_probe.astype(np.int64))
    selected = np.flatnonzero(masks)
    signatures = _build_signature_lists(
        len(ids),
        item_idx[selected],
        strides[item_idx[selected]],
        shingles[selected],
        masks[selected],
    )
    return (
        ids,
        _collapse_whitespace(normalized),
        np.minimum(words.counts, width),
        signatures,
    )


def sketch_windows(
    width: int,
    functions: int,
    item_filter: SketchFilter,
    ids: pa.Array,
    texts: pa.Array,
):
    """Return the id, normalized text and signature of each text that may collide with an item."""
    normalized = _normalize_bytes(texts)
    words = WordBatch(normalized)
    entries = [np.zeros((4, 0), np.int64)]
    for shingle_width in {w for w, _ in item_filter.partitions}:
        counts, shingles = words.shingles(shingle_width)
        hits, text_idx = item_filter.passing(shingles), arrays.counts_to_parent_indices(
            counts
        )
        masks = (
            {0: np.full(len(hits), -1)}
            if (shingle_width, 0) in item_filter.partitions
            else {}
        )
        if shingle_width == width and len(hits):
            # Skip texts with no Bloom filter hits: none of their windows can collide with an item.
            candidate_idx = np.flatnonzero(np.isin(text_idx, text_idx[hits]))
            strides = sorted(stride for _, stride in item_filter.partitions if stride)
            window_masks = _window_minima(shingles[candidate_idx], strides, functions)
            masks |= {
                stride: bits[candidate_idx.searchsorted(hits)]
                for stride, bits in window_masks.items()
            }
        for stride, mask in masks.items():
            columns = text_idx[hits], stride, shingles[hits].view(np.int64), mask
            entries.append(np.stack(np.broadcast_arrays(*columns))[:, mask != 0])
    text_idx, *fields = np.unique(np.concatenate(entries, axis=1), axis=1)
    hit_rows, text_idx = np.unique(text_idx, return_inverse=True)
    return (
        ids.take(hit_rows),
        _collapse_whitespace(normalized.take(hit_rows)),
        _build_signature_lists(len(hit_rows), text_idx, *fields),
    )


def _window_minima(shingles: np.ndarray, strides: list[int], functions: int) -> dict:
    """Return, per stride and shingle, a bitmask of the hash functions for which it is a window minimum.

    Windows may span text boundaries. Each stride's minima are derived from the previous stride's,
    so computing all partitions costs little more than computing the first.
    """
    masks = {stride: np.zeros(len(shingles), np.int64) for stride in strides}
    for bit, minima in _iter_shingle_hashes(shingles, functions) if strides else []:
        for prev_stride, stride in zip([1, *strides], strides):
            minima = np.minimum.reduceat(
                minima, np.arange(0, len(minima), stride // prev_stride)
            )
            window_minima = np.minimum(minima, np.append(minima[1:], minima[-1]))
            masks[stride][window_minima & 0xFFFFFFFF] |= bit
    return masks


def _iter_shingle_hashes(
    shingles: np.ndarray, functions: int
) -> Iterator[tuple[np.int64, np.ndarray]]:
    """Yield each hash function's bit and its hashes, with the shingle index in the low 32 bits.

    Multiplying by an odd number permutes the 32-bit integers. Hash functions that share a bit only
    produce extra candidates.
    """
    indices = np.arange(len(shingles))
    high_bits = shingles.view(np.int64) << 32
    for hash_idx, multiplier in enumerate(
        arrays.mix64(np.arange(functions)).view(np.int64) | 1
    ):
        yield np.int64(1) << hash_idx % 64, high_bits * multiplier | indices


def _normalize_bytes(texts: pa.Array) -> pa.Array:
    offsets, data = arrays.get_binary_buffers(pc.utf8_lower(texts))
    return arrays.to_binary_array(offsets, _BYTE_NORMALIZATION_TABLE[data])


def _collapse_whitespace(normalized: pa.Array) -> pa.Array:
    return pc.ascii_trim_whitespace(
        pc.replace_substring_regex(normalized.view("string"), "  +", " ")
    )


def _build_signature_lists(
    num_rows: int, row_idx: np.ndarray, *fields: np.ndarray
) -> pa.ListArray:
    named_fields = dict(
        zip(
            ["stride", "shingle", "functions"],
            (field.view(np.int64) for field in fields),
        )
    )
    return arrays.to_list_array(
        np.bincount(row_idx, minlength=num_rows), arrays.to_struct_array(**named_fields)
    )
