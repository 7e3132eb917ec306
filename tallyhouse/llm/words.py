"""Vectorized word splitting and shingle hashing for batches of texts, using NumPy."""

from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tallyhouse.llm.arrays import (
    get_binary_buffers,
    mix64,
    counts_to_offsets,
    counts_to_parent_indices,
    concat_ranges,
    runs,
)

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
_HASH_MULTIPLIER = np.uint64(0xD1342543DE82EF95)


class WordBatch:
    """A batch of texts split on ASCII whitespace, with words indexed across the whole batch.

    ``starts`` and ``ends`` are the byte offsets of each word in ``data``. Text ``t`` has
    ``counts[t]`` words, starting at word index ``first[t]``.
    """

    def __init__(self, texts: pa.Array) -> None:
        self.offsets, self.data = get_binary_buffers(texts)
        is_word_byte = (self.data != 0x20) & (self.data - np.uint8(0x09) > 4)
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        np.logical_and(is_word_byte[1:], is_word_byte[:-1], out=continues_word[1:-1])
        continues_word[self.offsets] = False
        self.starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        self.ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        word_offsets = np.searchsorted(self.starts, self.offsets)
        self.first = word_offsets[:-1]
        self.counts = np.diff(word_offsets)

    @cached_property
    def hashes(self) -> np.ndarray:
        """The 64-bit hash of each word, computed in eight-byte chunks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        chunks = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        hashes = mix64(chunks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        long_idx = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_idx] - 1) // 8
        word_idx = np.repeat(long_idx, tail_counts)
        offsets = concat_ranges(1, tail_counts) * 8
        masks = _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - offsets, 8)]
        tail_hashes = mix64(
            (chunks[self.starts[word_idx] + offsets] & masks) ^ mix64(offsets)
        )
        hashes[long_idx] += np.add.reduceat(
            tail_hashes, counts_to_offsets(tail_counts)[:-1]
        )
        return hashes + lengths.view(np.uint64)

    def window_hashes(self, start_indices: np.ndarray, width: int) -> np.ndarray:
        """Return a 64-bit hash of the ``width`` words at each word index in ``start_indices``."""
        hashes = np.zeros(len(start_indices), np.uint64)
        for offset in range(width):
            hashes *= _HASH_MULTIPLIER
            hashes += self.hashes[offset:].take(start_indices)
        return mix64(hashes)

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the number of ``width``-word shingles per text and their hashes in text order."""
        counts = np.maximum(self.counts - width + 1, 0)
        return counts, self.window_hashes(concat_ranges(self.first, counts), width)

    def shingle_sets(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the number of distinct shingles per text and their hashes, sorted within each text.

        A text with fewer than ``width`` words yields one shingle, unless it has no words at all.
        """
        counts, hashes = self.shingles(width)
        short_idx = np.flatnonzero((counts == 0) & (self.counts > 0))
        short_hashes = np.zeros(len(short_idx), np.uint64)
        for length in np.unique(self.counts[short_idx]):
            has_length = self.counts[short_idx] == length
            short_hashes[has_length] = self.window_hashes(
                self.first[short_idx[has_length]], length
            )
        hashes = np.insert(hashes, counts_to_offsets(counts)[short_idx], short_hashes)
        counts[short_idx] = 1
        for start, end in pairwise(counts_to_offsets(counts).tolist()):
            hashes[start:end].sort()
        text_idx = counts_to_parent_indices(counts)
        distinct_idx, _ = runs(text_idx, hashes)
        return (
            np.bincount(text_idx[distinct_idx], minlength=len(counts)),
            hashes[distinct_idx],
        )
