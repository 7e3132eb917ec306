"""Load a byte-level BPE vocabulary and encode words by applying its merge rules exactly."""

import heapq
import json
import os
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm import arrays

_NO_MERGE = np.iinfo(np.int32).max

# Longer words are merged individually, in near-linear time in their length.
_MAX_VECTORIZED_LENGTH = 48


def get_tokenizer_path(
    name: str = "byte_bpe_50k.json", directory: str | None = None
) -> Path:
    """Return the path of tokenizer ``name`` in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


class Vocabulary:
    """Tokens and merge rules loaded from a ``tokenizers`` library JSON file.

    ``tokens`` maps each token ID to its bytes, and ``special`` maps the bytes of each added token
    to its ID. Truncation and padding are ignored. Any other setting that would change the token
    IDs is rejected.
    """

    def __init__(self, path: str | Path) -> None:
        config = json.loads(Path(path).read_text("utf-8"))
        _require_plain_byte_bpe(config)
        vocab = config["model"]["vocab"]
        symbol_to_byte = _bytes_by_symbol()
        self.special = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        id_to_bytes = {
            idx: bytes(map(symbol_to_byte.get, token)) for token, idx in vocab.items()
        }
        id_to_bytes |= {idx: token for token, idx in self.special.items()}
        self.tokens = pa.array(
            [id_to_bytes.get(idx, b"") for idx in range(max(id_to_bytes) + 1)]
        )
        self._byte_ids = np.array(
            [vocab[symbol] for symbol in symbol_to_byte], np.int32
        )

        merges = [
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in config["model"]["merges"]
        ]
        pairs = np.array(
            [vocab[left] << 32 | vocab[right] for left, right in merges], np.int64
        )
        self._pair_ranks = np.argsort(pairs).astype(np.int32)
        self._pairs = pairs[self._pair_ranks]
        self._rank_of = dict(zip(pairs.tolist(), count()))
        self._merged_ids = np.array(
            [vocab[left + right] for left, right in merges], np.int32
        )

    def merge(self, words: pa.Array) -> pa.ListArray:
        """Encode non-empty ``words`` as token IDs, merging by lowest rank, then leftmost first."""
        offsets, data = arrays.get_binary_buffers(words)
        byte_ids = self._byte_ids[data]
        lengths = np.diff(offsets)
        is_special = pc.is_in(words, pa.array(list(self.special), words.type)).to_numpy(
            False
        )
        fallback_idx = np.flatnonzero(is_special | (lengths > _MAX_VECTORIZED_LENGTH))
        fallback_ids = [
            self._merge_one(word) for word in words.take(fallback_idx).to_pylist()
        ]
        result_idx = [fallback_idx]
        results = [pa.array(fallback_ids, pa.list_(pa.int32()))]
        lengths[fallback_idx] = 0

        # Batch equal-length words into a matrix. After a merge, they join the next shorter batch.
        max_length = int(lengths.max(initial=1))
        word_idx = np.zeros(0, np.int64)
        ids = np.zeros((0, max_length), np.int32)
        ranks = np.zeros((0, max_length), np.int32)
        for length in range(max_length, 0, -1):
            new_idx = np.flatnonzero(lengths == length)
            new_ids = byte_ids[offsets[new_idx, None] + np.arange(length)]
            new_ranks = np.full_like(new_ids, _NO_MERGE)
            new_ranks[:, :-1] = self._ranks(new_ids[:, :-1], new_ids[:, 1:])
            word_idx = np.concatenate([word_idx, new_idx])
            ids = np.concatenate([ids, new_ids])
            ranks = np.concatenate([ranks, new_ranks])
            best_pos = ranks.argmin(axis=1)
            active = ranks[np.arange(len(best_pos)), best_pos] != _NO_MERGE
            result_idx.append(word_idx[~active])
            results.append(
                arrays.to_list_array(
                    np.full(len(result_idx[-1]), length), ids[~active].ravel()
                )
            )
            word_idx, (ids, ranks) = word_idx[active], self._merge_at(
                ids[active], ranks[active], best_pos[active]
            )
        return pa.concat_arrays(results).take(np.argsort(np.concatenate(result_idx)))

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        found, indices = arrays.lookup_sorted(
            self._pairs, left.astype(np.int64) << 32 | right
        )
        return np.where(found, self._pair_ranks[indices], _NO_MERGE)

    def _merge_at(self, ids: np.ndarray, ranks: np.ndarray, pos: np.ndarray):
        """Merge the pair at ``pos`` in each row. ``ranks`` holds the rank of each adjacent pair."""
        row_idx = np.arange(len(pos))
        width = ids.shape[1] - 1
        ids[row_idx, pos] = self._merged_ids[ranks[row_idx, pos]]
        ranks[row_idx, pos] = _NO_MERGE
        mask = np.ones(ids.shape, bool)
        mask[row_idx, pos + 1] = False
        ids = ids[mask].reshape(len(pos), width)
        ranks = ranks[mask].reshape(len(pos), width)
        for left_pos in pos - 1, pos:
            in_bounds = (left_pos >= 0) & (left_pos < width - 1)
            rows = row_idx[in_bounds]
            cols = left_pos[in_bounds]
            ranks[rows, cols] = self._ranks(ids[rows, cols], ids[rows, cols + 1])
        return ids, ranks

    def _merge_one(self, word: bytes) -> list[int]:
        """Encode one word using a linked list of IDs and a pair heap, skipping stale entries."""
        if word in self.special:
            return [self.special[word]]
        ids = [*self._byte_ids[np.frombuffer(word, np.uint8)].tolist(), -1]
        prev_pos = list(range(-1, len(word)))
        next_pos = list(range(1, len(word) + 2))

        def rank_at(pos: int) -> int | None:
            return (
                self._rank_of.get(ids[pos] << 32 | ids[next_pos[pos]])
                if pos >= 0
                else None
            )

        heap = sorted(
            (rank, i) for i in range(len(word)) if (rank := rank_at(i)) is not None
        )
        while heap:
            rank, pos = heapq.heappop(heap)
            if rank_at(pos) != rank:
                continue
            ids[pos], ids[next_pos[pos]] = int(self._merged_ids[rank]), -1
            next_pos[pos] = next_pos[next_pos[pos]]
            prev_pos[next_pos[pos]] = pos
            for changed_pos in prev_pos[pos], pos:
                if (rank := rank_at(changed_pos)) is not None:
                    heapq.heappush(heap, (rank, changed_pos))
        return [token_id for token_id in ids if token_id >= 0]


def _bytes_by_symbol() -> dict[str, int]:
    """Map symbols to bytes. Visible Latin-1 bytes encode as themselves, the rest from U+0100 up."""
    extra_codepoints = count(256)
    visible = [chr(byte).isprintable() and byte != 0x20 for byte in range(256)]
    return {
        chr(byte if visible[byte] else next(extra_codepoints)): byte
        for byte in range(256)
    }


def _require_plain_byte_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in model_options)
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in token_options
        )
    ):
        raise ValueError("only plain byte-level BPE without a normalizer is supported")
