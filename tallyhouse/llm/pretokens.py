r"""Pre-tokenize a batch of texts into the words within which byte-level BPE applies its merges.

The splits match the standard GPT-2 regex, but are vectorized over all bytes of the batch::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

import re
import sys
from collections.abc import Collection
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from tallyhouse.llm import arrays

_UNKNOWN, _LETTER, _NUMBER, _OTHER, _SPACE = range(5)
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

# Per-process cache of character classes, indexed by code point and populated lazily.
_char_class_cache = np.full(sys.maxunicode + 1, _UNKNOWN, np.uint8)


def split_words(
    texts: pa.Array, special_tokens: Collection[bytes] = ()
) -> tuple[np.ndarray, pa.Array]:
    """Return per-text word offsets and all words as bytes. ``special_tokens`` are never split."""
    offsets, data = arrays.get_binary_buffers(texts)
    starts, ends = _find_special_token_spans(offsets, data, special_tokens)
    hard_splits = np.zeros(len(data) + 3, bool)
    hard_splits[np.concatenate([offsets, starts, ends])] = True

    char_classes = _classify_bytes(data)
    splits = np.zeros_like(hard_splits)
    splits[1 : len(data)] = char_classes[1:] != char_classes[:-1]
    _split_before_last_space(splits, hard_splits, data, char_classes)
    splits |= hard_splits
    _split_after_contractions(splits, hard_splits, data)
    splits[arrays.concat_ranges(starts + 1, ends - starts - 1)] = False
    split_offsets = np.flatnonzero(splits)
    return np.searchsorted(split_offsets, offsets), arrays.to_binary_array(
        split_offsets, data
    )


def _find_special_token_spans(
    offsets: np.ndarray, data: np.ndarray, special_tokens: Collection[bytes]
) -> np.ndarray:
    pattern = re.compile(
        b"|".join(map(re.escape, sorted(special_tokens, key=len, reverse=True)))
    )
    content, spans = data.tobytes(), []
    if any(token in content for token in special_tokens):
        for start, end in pairwise(offsets.tolist()):
            spans += [match.span() for match in pattern.finditer(content, start, end)]
    return np.array(spans, np.int64).reshape(-1, 2).T


def _split_before_last_space(
    splits: np.ndarray,
    hard_splits: np.ndarray,
    data: np.ndarray,
    char_classes: np.ndarray,
) -> None:
    """Split off the last whitespace character before a word; an ASCII space joins that word."""
    size = len(data)
    is_last_space = (
        (char_classes == _SPACE) & splits[1 : size + 1] & ~hard_splits[1 : size + 1]
    )
    is_ascii_space = is_last_space & (data == 0x20)
    splits[1 : size + 1] &= ~is_ascii_space
    splits[:size] |= is_ascii_space
    other_space_offsets = np.flatnonzero(is_last_space & ~is_ascii_space)
    while (is_continuation := data[other_space_offsets] & 0xC0 == 0x80).any():
        other_space_offsets = other_space_offsets - is_continuation
    splits[other_space_offsets] = True


def _split_after_contractions(
    splits: np.ndarray, hard_splits: np.ndarray, data: np.ndarray
) -> None:
    apostrophes = np.flatnonzero((data == ord("'")) & splits[: len(data)])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~hard_splits[matches + offset]]
            matches = matches[data[matches + offset] == letter]
        splits[matches + 1] = False
        splits[matches + 1 + len(suffix)] = True


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Return, for each byte, the class of the UTF-8 character it belongs to."""
    ascii_table = _classify_code_points(np.arange(128)).tobytes().ljust(256, b"\0")
    char_classes = np.frombuffer(bytearray(data).translate(ascii_table), np.uint8)
    non_ascii = np.flatnonzero(data > 127)
    code_points = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    char_classes[non_ascii] = np.repeat(
        _classify_code_points(code_points),
        2 + (code_points > 0x7FF) + (code_points > 0xFFFF),
    )
    return char_classes


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    """Classify via cached ``tokenizers`` lookups, since Unicode versions disagree on letters."""
    for code_point in np.unique(
        code_points[_char_class_cache[code_points] == _UNKNOWN]
    ).tolist():
        pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
        examples = {_LETTER: "a", _NUMBER: "1", _OTHER: "!"}
        matching_classes = (
            char_class
            for char_class, example in examples.items()
            if len(pre_tokenize(example + chr(code_point))) == 1
        )
        _char_class_cache[code_point] = next(matching_classes, _SPACE)
    return _char_class_cache[code_points]
