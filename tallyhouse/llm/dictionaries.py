"""Train a pair of zstandard dictionaries, one on toxic text and one on ordinary text.

zstandard's built-in trainer selects frequent substrings. Toxic text is mostly ordinary, so it would
produce two nearly identical dictionaries whose random differences outweigh the few discriminative
passages. Instead, each dictionary here has two parts:

- Discriminative *segments* from its own class, such as stems, phrases or character sequences from
  scripts written without spaces.
- The substrings of all those segments that both classes use. These have the same content and offset
  in both dictionaries, so a benign near-match compresses to exactly the same length with either.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import zstandard

from tallyhouse.llm import arrays

MIN_MATCH_BYTES = 4

# Lengths of the seeds that are extended into segments, and the maximum segment length, in bytes.
_SEED_LENGTHS = (MIN_MATCH_BYTES, 6, 8, 12, 16, 24)
_SEGMENT_BYTES = 48
# A substring is discriminative if it is this many times more frequent in one class than the other.
_MIN_LIFT = 20
# Cap on the occurrences counted per text, so that repetitive texts do not dominate.
_MAX_PER_TEXT = 4
# A seed is extended by an adjacent byte only if this fraction of its texts agree on that byte.
_MIN_AGREEMENT = 0.9

_SLOT_BITS = 22
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_TEXT_BATCH_SIZE = 32

# Non-alphanumeric ASCII is normalized to spaces, which frees "|" for use as the segment separator.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 0x20 for byte in range(256)
)
_SEPARATOR = b"|"

# zstandard stores input uncompressed unless compression saves enough; this padding ensures it does.
PADDING = bytes(24)

ZSTD_PARAMETERS = {
    "strategy": zstandard.STRATEGY_LAZY,
    "min_match": MIN_MATCH_BYTES,
    "window_log": 20,
    "hash_log": 14,
    "chain_log": 14,
    "search_log": 5,
}


class Dictionaries(NamedTuple):
    """Raw contents of the toxic and ordinary dictionaries."""

    toxic: bytes
    ordinary: bytes


def plain(text: str) -> bytes:
    """Lowercase ``text``, pad it with spaces and replace ASCII punctuation with spaces."""
    return f" {text} ".lower().encode().translate(_NORMALIZATION_TABLE)


def compressor(content: bytes) -> Callable[[bytes], bytes]:
    """Return a compression function that uses ``content`` as its dictionary."""
    parameters = zstandard.ZstdCompressionParameters(**ZSTD_PARAMETERS)
    dictionary = zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=parameters
    ).compress


def train_dictionaries(
    toxic: Sequence[str], ordinary: Sequence[str], max_bytes: int
) -> Dictionaries:
    """Train both dictionaries, limiting each one's class-specific segments to ``max_bytes``."""
    samples = _IndexedSample(toxic), _IndexedSample(ordinary)
    class_parts, shared = [], set()
    for seeds, target, background in zip(
        _find_discriminative_seeds(samples), samples, samples[::-1]
    ):
        segments = list(_select_segments(seeds, target, background, max_bytes))
        class_parts.append(_SEPARATOR.join(reversed(segments)))
        shared.update(
            sub
            for seg in segments
            for sub in _find_shared_substrings(seg, target, background)
        )
    # Pad the end because zstandard does not index the last bytes of a dictionary.
    suffix = _SEPARATOR.join([b"", *sorted(shared), _SEPARATOR * 8])
    return Dictionaries(
        *(
            part.rjust(max(map(len, class_parts)), _SEPARATOR) + suffix
            for part in class_parts
        )
    )


class _IndexedSample:
    """Texts concatenated into ``data``, with a positional index of their byte 4-grams."""

    def __init__(self, texts: Sequence[str]) -> None:
        # Deduplicate by MinHash, or every passage of a widely copied text would look discriminative.
        distinct = {_min_hash(text): text for text in map(plain, texts)}.values()
        padding = _SEPARATOR * _SEGMENT_BYTES
        self.data = np.frombuffer(
            padding + _SEPARATOR.join(distinct) + padding, np.uint8
        )
        self.bounds = arrays.counts_to_offsets(
            [len(text) + 1 for text in distinct]
        ) + len(padding)

    @cached_property
    def _index(self) -> np.ndarray:
        index = np.empty(len(self.data) - 3, "<u8")
        positions, prefixes = index.view("<u4").reshape(-1, 2).T
        positions[:] = np.arange(len(positions), dtype=np.uint32)
        prefixes[:] = np.ndarray(len(prefixes), "<u4", self.data, strides=(1,))
        index.sort()
        return index

    def occurrences(self, substring: bytes) -> Iterator[np.ndarray]:
        """Yield the match positions of each prefix of ``substring``, from four bytes upward."""
        prefix = int.from_bytes(substring[:MIN_MATCH_BYTES], "little") << 32
        start, end = self._index.searchsorted(
            np.array([prefix, prefix | 0xFFFFFFFF], np.uint64)
        )
        yield (positions := self._index[start:end].astype(np.uint32).astype(np.int64))
        for offset in range(MIN_MATCH_BYTES, len(substring)):
            yield (
                positions := positions[
                    self.data[positions + offset] == substring[offset]
                ]
            )

    def texts_at(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Group sorted ``positions`` by text and return each group's start index and size."""
        offsets = positions.searchsorted(self.bounds.astype(positions.dtype))
        counts = np.diff(offsets)
        return offsets[:-1][counts > 0], counts[counts > 0]

    def rate(self, positions: np.ndarray) -> float:
        """Return the occurrences per byte for sorted ``positions``, capping each text's count."""
        return np.minimum(self.texts_at(positions)[1], _MAX_PER_TEXT).sum() / len(
            self.data
        )


class _Substrings:
    """Candidate substrings of a sample, tracked as a mask of active start positions."""

    def __init__(self, sample: _IndexedSample) -> None:
        self._sample = sample
        self._wanted = np.ones(len(sample.data), bool)

    def text_counts(self, length: int) -> np.ndarray:
        """Return the document frequency of each hash slot for substrings of ``length`` bytes."""
        counts = np.zeros(1 << _SLOT_BITS, np.int32)
        for positions, slots in self._hashed(length):
            for start, count in zip(*self._sample.texts_at(positions)):
                # NumPy increments a repeated index only once, so a text counts once per slot.
                counts[slots[start : start + count]] += 1
        return counts

    def narrow(
        self, length: int, candidate_slots: np.ndarray, seed_slots: np.ndarray
    ) -> dict:
        """Prune to ``candidate_slots`` and return an example position for each of ``seed_slots``."""
        examples = {}
        for positions, slots in self._hashed(length):
            self._wanted[positions], is_seed = candidate_slots[slots], seed_slots[slots]
            examples.update(zip(slots[is_seed].tolist(), positions[is_seed].tolist()))
        return examples

    def _hashed(self, length: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        data = self._sample.data
        bounds = self._sample.bounds
        windows = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
        for start, end in pairwise([*bounds[:-1:_TEXT_BATCH_SIZE], bounds[-1]]):
            positions = np.flatnonzero(self._wanted[start:end]) + start
            hashes = np.uint64(0)
            for offset in range(0, length, 8):
                byte_mask = np.uint64((1 << 8 * min(length - offset, 8)) - 1)
                hashes = (
                    hashes + (windows[positions + offset] & byte_mask)
                ) * _HASH_MULTIPLIER
            yield positions, (hashes >> np.uint64(64 - _SLOT_BITS)).view(np.int64)


class _Seed(NamedTuple):
    texts: int
    length: int
    example: int


def _min_hash(text: bytes) -> int:
    windows = np.ndarray(max(len(text), 24) - 7, "<u8", text.ljust(24), strides=(1,))
    return int(arrays.mix64(windows[:-16] + 3 * windows[8:-8] + 5 * windows[16:]).min())


def _find_discriminative_seeds(samples: Sequence[_IndexedSample]) -> list[list[_Seed]]:
    """Find the substrings that are significantly more frequent in each sample than in the other.

    To correct for multiple comparisons, a seed's likelihood ratio must exceed the number of
    substrings tested. Substrings too rare to reach that threshold are pruned from longer lengths.
    """
    substrings = list(map(_Substrings, samples))
    seeds = [[], []]
    priors = [
        len(sample.data) / sum(len(s.data) for s in samples) for sample in samples
    ]
    for length in _SEED_LENGTHS:
        counts = [s.text_counts(length) for s in substrings]
        candidate_slots = False
        seed_masks = []
        for prior, target_counts, background_counts in zip(
            priors, counts, counts[::-1]
        ):
            threshold = math.log1p(np.count_nonzero(target_counts > 1))
            candidate_slots |= (
                mask := target_counts > max(threshold / -math.log(prior), 1)
            )
            n_target = target_counts[mask]
            n_background = background_counts[mask]
            purity = n_target / (n_target + n_background)
            log_ratio = n_target * np.log(purity / prior)
            log_ratio += n_background * np.log(
                np.where(n_background > 0, 1 - purity, 1) / (1 - prior)
            )
            can_reach_lift = (
                _MAX_PER_TEXT * n_target * (1 - prior)
                >= _MIN_LIFT * n_background * prior
            )
            mask[mask.copy()] = can_reach_lift & (log_ratio > threshold)
            seed_masks.append(mask)
        for candidates, class_seeds, target_counts, seed_slots in zip(
            substrings, seeds, counts, seed_masks
        ):
            examples = candidates.narrow(length, candidate_slots, seed_slots)
            class_seeds += [
                _Seed(int(target_counts[slot]), length, pos)
                for slot, pos in examples.items()
            ]
    return seeds


def _select_segments(
    seeds: list[_Seed],
    target: _IndexedSample,
    background: _IndexedSample,
    byte_budget: int,
) -> Iterator[bytes]:
    """Extend seeds by descending document frequency, skipping those that are mostly covered."""
    covered = np.zeros(len(target.data), bool)
    for doc_count, length, start in sorted(seeds, key=lambda seed: -seed.texts):
        seed_bytes = target.data[start : start + length].tobytes()
        if _SEPARATOR in seed_bytes or covered[start : start + length].all():
            continue
        (*_, positions), (*_, background_pos) = target.occurrences(
            seed_bytes
        ), background.occurrences(seed_bytes)
        if target.rate(positions) < _MIN_LIFT * background.rate(background_pos):
            continue
        positions = positions[
            ~covered[positions[:, None] + np.arange(length)].any(axis=1)
        ]
        if 2 * len(target.texts_at(positions)[0]) <= doc_count:
            continue
        positions, length = _extend_seed(target, positions, length)
        if (byte_budget := byte_budget - length - 1) < 0:
            return
        covered[arrays.concat_ranges(positions, np.full(len(positions), length))] = True
        yield target.data[positions[0] : positions[0] + length].tobytes()


def _extend_seed(
    sample: _IndexedSample, positions: np.ndarray, length: int
) -> tuple[np.ndarray, int]:
    for left_step in 1, 0:
        while length < _SEGMENT_BYTES:
            adjacent = sample.data[positions - 1 if left_step else positions + length]
            votes = np.bincount(adjacent[sample.texts_at(positions)[0]])
            if (
                votes.argmax() == _SEPARATOR[0]
                or votes.max() < _MIN_AGREEMENT * votes.sum()
            ):
                break
            positions = positions[adjacent == votes.argmax()] - left_step
            length = length + 1
    return positions, length


def _find_shared_substrings(
    segment: bytes, target: _IndexedSample, background: _IndexedSample
) -> Iterator[bytes]:
    """Yield the maximal substrings of ``segment`` that are not discriminative for ``target``."""
    max_end = 0
    for start in range(len(segment) - MIN_MATCH_BYTES + 1):
        positions = zip(
            target.occurrences(segment[start:]), background.occurrences(segment[start:])
        )
        ends = [
            end
            for end, (target_pos, background_pos) in enumerate(
                positions, start + MIN_MATCH_BYTES
            )
            if target.rate(target_pos) < _MIN_LIFT * background.rate(background_pos)
        ]
        if ends and ends[-1] > max_end:
            yield segment[start : (max_end := ends[-1])]
