"""Pivotal prefix signatures for edit-distance matching, computed on batches of words.

All bigrams are ranked from rare to common. A word's *prefix* is its three rarest bigrams, and its
*pivots* are two of those that do not overlap. One edit changes at most one pivot, so for two words
at edit distance 1, the word whose prefix ends at the lower rank has a pivot in the other's prefix
(Deng, Li and Feng, SIGMOD 2014).
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm import arrays

# Number of hash slots for counting bigrams. Colliding bigrams share a rank, so no match is lost.
NUM_SLOTS = 1 << 16

PREFIX_GRAMS = 3
MIN_WORD_LENGTH = PREFIX_GRAMS + 1

# Rank ties are broken by position, and one edit can insert two new bigrams ahead of a pivot.
_PREFIX_WITH_TIES = PREFIX_GRAMS + 2


def slot_counts(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct hash slots of the bigrams in ``words`` and their counts."""
    return np.unique(_extract_bigrams(words)[1], return_counts=True)


def signatures(frequencies: np.ndarray, words: pa.Array) -> tuple:
    """Return the words with their last prefix rank, prefix positions and both pivot positions."""
    counts, slots = _extract_bigrams(words)
    ranks = np.argsort(np.argsort(frequencies, kind="stable"))[slots]
    rank_order = np.argsort(
        arrays.counts_to_parent_indices(counts) * NUM_SLOTS + ranks, kind="stable"
    )
    word_offsets = arrays.counts_to_offsets(counts)[:-1, None]
    prefix_indices = np.arange(_PREFIX_WITH_TIES)
    rarest = rank_order[word_offsets + np.minimum(prefix_indices, counts[:, None] - 1)]
    last_rank = ranks[rarest[:, PREFIX_GRAMS - 1]]
    in_prefix = (prefix_indices < counts[:, None]) & (
        ranks[rarest] <= last_rank[:, None]
    )
    prefix = arrays.to_list_array(
        in_prefix.sum(axis=1), (rarest - word_offsets)[in_prefix].astype(np.int32)
    )
    pivot_candidates = np.sort(rarest[:, :PREFIX_GRAMS])
    return (
        words,
        last_rank,
        prefix,
        *find_min_weight_pair(
            pivot_candidates - word_offsets, frequencies[slots[pivot_candidates]]
        ),
    )


def find_min_weight_pair(
    positions: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Find the minimum-weight pair of non-overlapping bigrams per row of ascending ``positions``.

    Uses left-to-right dynamic programming: each step either keeps the best pair so far, or pairs
    the current bigram with the lowest-weight bigram that ends before it.
    """
    rows = np.arange(len(positions))
    min_weight = np.full((len(rows), positions.shape[1] + 1), np.inf)
    min_position = np.zeros(min_weight.shape, np.int64)
    pair_weight, (left, right) = np.full(len(rows), np.inf), np.zeros(
        (2, len(rows)), np.int64
    )
    for i, (position, weight) in enumerate(zip(positions.T, weights.T)):
        num_disjoint = (positions[:, :i] + 2 <= position[:, None]).sum(axis=1)
        is_better = min_weight[rows, num_disjoint] + weight < pair_weight
        pair_weight[is_better] = (min_weight[rows, num_disjoint] + weight)[is_better]
        left[is_better], right[is_better] = (
            min_position[rows, num_disjoint][is_better],
            position[is_better],
        )
        is_new_min = weight <= min_weight[:, i]
        min_weight[:, i + 1] = np.where(is_new_min, weight, min_weight[:, i])
        min_position[:, i + 1] = np.where(is_new_min, position, min_position[:, i])
    return left, right


def _extract_bigrams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bigram count of each word and the hash slots of all bigrams, in order."""
    lengths = pc.utf8_length(words).to_numpy().astype(np.int64)
    utf32_bytes = (
        arrays.get_binary_buffers(words)[1].tobytes().decode().encode("utf-32-le")
    )
    code_points = np.frombuffer(utf32_bytes, np.uint32).astype(np.int64)
    starts = arrays.concat_ranges(arrays.counts_to_offsets(lengths)[:-1], lengths - 1)
    return (
        lengths - 1,
        (code_points[starts] * 257 + code_points[starts + 1]) % NUM_SLOTS,
    )
