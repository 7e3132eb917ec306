"""Streaming JSON parser for feed files of any size that preserves each value's original text.

Spark's JSON reader would turn ``12345678.90`` into ``1.23456789E7``, reserialize nested values and
ignore trailing content. This module reads a file in chunks, in two passes:
:func:`scan_file_metadata` validates the whole file and locates its records, then
:func:`iter_record_batches` yields them. A malformed file therefore yields no records, and memory
use is bounded by one chunk plus one value, regardless of file size or nesting depth.

Consecutive flat records take a fast path through Python's JSON decoder. Everything else is parsed
token by token.
"""

import codecs
import json
import re
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import suppress
from functools import partial
from typing import NamedTuple

import pyarrow as pa

CHUNK_BYTES = 1 << 20

# Reads up to the given number of bytes from a file; returns empty bytes at EOF.
ReadFn = Callable[[int], bytes]

_ARRAY_NAMES = ("records", "metrics")
_CLOSERS = {"{": "}", "[": "]"}

_SPACE = r"[ \t\n\r]*+"
_OPEN_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][-+]?[0-9]++)?"
_TOKEN = re.compile(
    rf'{_SPACE}()(?:({_OPEN_STRING}"|{_NUMBER}|true|false|null|[\[\]{{}},:]|\Z)|{_OPEN_STRING}|)'
)
_NEXT_RECORD = re.compile(rf"{_SPACE},{_SPACE}\{{")

# A token this close to the end of a chunk may be truncated: a Unicode escape is six characters.
_LOOKAHEAD = 6


def _raise_invalid_json(what: str) -> None:
    raise ValueError(f"{what[:20]!r} is out of place in JSON")


_AS_WRITTEN = json.JSONDecoder(
    parse_int=str, parse_float=str, parse_constant=_raise_invalid_json
)


class FeedFileMetadata(NamedTuple):
    """A feed file's record count, the character offset of its records and its file-level period."""

    record_count: int
    records_at: int
    period: str | None


def scan_file_metadata(read: ReadFn) -> FeedFileMetadata | None:
    """Validate a feed file and return its metadata, or None if it is malformed.

    A valid file is a single JSON object whose ``records`` field (or ``metrics``, as a fallback) is
    an array of objects.
    """
    scanner, period, arrays = _JsonScanner(read), None, {}
    try:
        scanner.expect("{")
        for name, token in scanner.members():
            arrays.pop(name, None)
            if name == "period":
                period = scanner.text_of(token)
            elif name in _ARRAY_NAMES and token == "[":
                start = scanner.place
                with suppress(_MixedArray):
                    arrays[name] = sum(scanner.records((), len)), start
            else:
                scanner.skip(token)
        scanner.expect("")
    except ValueError:
        return None
    return next(
        (
            FeedFileMetadata(*arrays[name], period)
            for name in _ARRAY_NAMES
            if name in arrays
        ),
        None,
    )


def iter_record_batches(
    read: ReadFn, metadata: FeedFileMetadata, fields: Sequence[str]
) -> Iterator[list[pa.Array]]:
    """Yield string arrays for the period and each of ``fields``, roughly one chunk at a time.

    A record-level period, used for late-arriving data, overrides the file-level period.
    """
    scanner = _JsonScanner(read)
    field_names = ["period", *fields]
    scanner.move_to(metadata.records_at)
    to_struct_array = partial(
        pa.array, type=pa.struct([(name, pa.string()) for name in field_names])
    )
    for batch in scanner.records(field_names, to_struct_array):
        periods, *values = batch.flatten()
        yield [periods.fill_null(pa.scalar(metadata.period, pa.string())), *values]


class _MixedArray(Exception):
    """Raised after consuming an array that contains a non-object element."""


class _JsonScanner:
    """JSON tokenizer over a sliding buffer of file text. Raises ``ValueError`` on invalid JSON."""

    def __init__(self, read: ReadFn) -> None:
        self._read = read
        self._decoder = codecs.getincrementaldecoder("utf-8-sig")("replace")
        self._text = ""
        self._at = 0
        self._dropped = 0
        self._ended = False
        self._kept_from: int | None = None

    @property
    def place(self) -> int:
        """The current character offset from the start of the file."""
        return self._dropped + self._at

    def move_to(self, place: int) -> None:
        """Seek forward to character offset ``place`` without parsing the skipped text."""
        while not self._ended and self._dropped + len(self._text) < place:
            self._at = len(self._text)
            self._refill()
        self._at = place - self._dropped

    def token(self) -> str:
        """Consume and return the next token, or an empty string at EOF."""
        while True:
            match = _TOKEN.match(self._text, self._at)
            if self._ended or match.end() + _LOOKAHEAD <= len(self._text):
                self._at = match.end()
                return (
                    _raise_invalid_json(self._text[self._at :])
                    if match[2] is None
                    else match[2]
                )
            self._at = match.end(1)
            self._refill()

    def expect(self, expected: str) -> None:
        """Consume the next token, raising unless it equals ``expected``."""
        if (token := self.token()) != expected:
            _raise_invalid_json(token)

    def members(self) -> Iterator[tuple[str, str]]:
        """Yield the current object's (key, first value token) pairs; callers consume each value."""
        for token in self._elements("}"):
            yield self._name(token), self.token()

    def records[T](
        self, field_names: Collection[str], convert: Callable[[list], T]
    ) -> Iterator[T]:
        """Yield ``convert(batch)`` over the current array. Only ``field_names`` need be parsed."""
        for token in self._elements("]"):
            if token != "{":
                self.skip(token, within="]")
                raise _MixedArray
            decoded = self._decoded(convert)
            yield convert(self._walked(field_names)) if decoded is None else decoded

    def text_of(self, token: str) -> str | None:
        """Consume the value starting at ``token``. Non-strings keep their raw text; null is None."""
        if token not in _CLOSERS:
            return _parse_scalar(token)
        self._kept_from = start = self.place - 1
        self.skip(token)
        self._kept_from = None
        return self._text[start - self._dropped : self._at]

    def skip(self, token: str, within: str = "") -> None:
        """Skip the value starting at ``token`` and the rest of any container ``within`` closes."""
        closer_stack = list(within)
        while True:
            if token in _CLOSERS:
                closer_stack.append(_CLOSERS[token])
                token = self._first_element(closer_stack[-1])
            else:
                _parse_scalar(token)
                token = self._next_element(closer_stack[-1]) if closer_stack else None
            while token is None:
                del closer_stack[-1:]
                if not closer_stack:
                    return
                token = self._next_element(closer_stack[-1])
            if closer_stack[-1] == "}":
                self._name(token)
                token = self.token()

    def _refill(self) -> None:
        start = self._at if self._kept_from is None else self._kept_from - self._dropped
        # Double the retained buffer so that very long values are read in linear time.
        chunk = self._read(max(CHUNK_BYTES, len(self._text) - start))
        self._ended = not chunk
        self._text = self._text[start:] + self._decoder.decode(chunk, self._ended)
        self._at, self._dropped = self._at - start, self._dropped + start

    def _first_element(self, closer: str) -> str | None:
        return None if (token := self.token()) == closer else token

    def _next_element(self, closer: str) -> str | None:
        if (token := self.token()) == closer:
            return None
        return self.token() if token == "," else _raise_invalid_json(token)

    def _elements(self, closer: str) -> Iterator[str]:
        token = self._first_element(closer)
        while token is not None:
            yield token
            token = self._next_element(closer)

    def _name(self, token: str) -> str:
        self.expect(":")
        return (
            _parse_scalar(token)
            if token.startswith('"')
            else _raise_invalid_json(token)
        )

    def _decoded[T](self, convert: Callable[[list], T]) -> T | None:
        """Bulk-decode records up to one of the buffer's last braces; None unless complete and flat."""
        self._at -= 1
        if not self._ended and len(self._text) - self._at < CHUNK_BYTES // 2:
            self._refill()
        brace_pos = len(self._text)
        for _ in range(3):
            brace_pos = max(self._text.rfind("}", self._at, brace_pos), self._at)
            try:
                rows, end = _AS_WRITTEN.raw_decode(
                    f"[{self._text[self._at : brace_pos + 1]}]"
                )
                if set(map(type, rows)) != {dict}:
                    break
                converted = convert(rows)
            except json.JSONDecodeError:
                continue
            except (ValueError, RecursionError, pa.ArrowTypeError):
                break
            self._at += end - 2
            return converted
        self._at += 1
        return None

    def _walked(self, field_names: Collection[str]) -> list[dict[str, str | None]]:
        rows, end = [], self.place + CHUNK_BYTES
        while True:
            rows.append(row := {})
            for name, token in self.members():
                if name in field_names:
                    row[name] = self.text_of(token)
                else:
                    self.skip(token)
            if self.place >= end or not (
                next_record := _NEXT_RECORD.match(self._text, self._at)
            ):
                return rows
            self._at = next_record.end()


def _parse_scalar(token: str) -> str | None:
    """Parse a scalar token as text. Lone surrogates are not valid UTF-8 and become ``?``."""
    if token.startswith('"'):
        return (
            json.loads(token).encode(errors="replace").decode()
            if "\\" in token
            else token[1:-1]
        )
    if token in ("", "]", "}", ",", ":"):
        _raise_invalid_json(token)
    return None if token == "null" else token
