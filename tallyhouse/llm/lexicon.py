"""A minimal acyclic transducer from words to their token ids (Mihov and Maurel, CIAA 2000).

Each arc consumes one byte and emits the ids common to all words that pass through it. Emitting
output as early as possible lets words that end in the same bytes and ids share suffix states.
The automaton is stored as flat arrays, so all workers on a machine can memory-map a single copy.
"""

from collections.abc import Mapping
from itertools import chain, groupby
from os.path import commonprefix
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tallyhouse.llm import arrays

TokenIds = tuple[int, ...]


class Lexicon(NamedTuple):
    """Transducer arcs, sorted by ``256 * state + byte``, and the token id lists they reference.

    The last state is the start state. A final output of -1 marks a non-accepting state.
    """

    arc_keys: np.ndarray
    arc_targets: np.ndarray
    arc_outputs: np.ndarray
    final_outputs: np.ndarray
    output_offsets: np.ndarray
    output_ids: np.ndarray

    @classmethod
    def compile(cls, ids_by_word: Mapping[bytes, TokenIds]) -> "Lexicon":
        """Build the transducer bottom-up from word endings, deduplicating equivalent states."""
        states: dict[tuple, int] = {}
        outputs: dict[TokenIds, int] = {(): 0}

        def intern_output(ids: TokenIds) -> int:
            return outputs.setdefault(ids, len(outputs))

        def build_state(words: list[bytes], depth: int, num_emitted: int) -> int:
            final_output, arcs = -1, []
            if words and len(words[0]) == depth:
                final_output = intern_output(ids_by_word[words[0]][num_emitted:])
                words = words[1:]
            for byte, group in groupby(words, key=lambda word: word[depth]):
                branch_words = list(group)
                common_ids = commonprefix([ids_by_word[word] for word in branch_words])
                target = build_state(branch_words, depth + 1, len(common_ids))
                arcs.append((byte, target, intern_output(common_ids[num_emitted:])))
            return states.setdefault((final_output, *arcs), len(states))

        build_state(sorted(ids_by_word), 0, 0)
        arcs = [
            (256 * state_id + byte, target, output_index)
            for state_id, (_, *outgoing_arcs) in enumerate(states)
            for byte, target, output_index in outgoing_arcs
        ]
        return cls(
            *np.array(arcs, np.int32).reshape(-1, 3).T,
            np.array([state[0] for state in states], np.int32),
            arrays.counts_to_offsets(np.array([len(ids) for ids in outputs])).astype(
                np.int32
            ),
            np.fromiter(chain.from_iterable(outputs), np.int32),
        )

    def to_bytes(self) -> bytes:
        """Serialize the array lengths followed by the arrays, all as 32-bit integers."""
        return (
            np.concatenate([[len(array) for array in self], *self])
            .astype("<i4")
            .tobytes()
        )

    @classmethod
    def mapped(cls, path: str) -> "Lexicon":
        """Load a lexicon by memory-mapping a local file."""
        data = np.memmap(path, "<i4", "r")
        num_fields = len(cls._fields)
        return cls(
            *np.split(np.asarray(data[num_fields:]), np.cumsum(data[: num_fields - 1]))
        )

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, pa.ListArray]:
        """Return the indices and token ids of known ``words``, advancing all one byte per step."""
        offsets, data = arrays.get_binary_buffers(words)
        active = np.arange(len(words))
        positions = offsets[:-1]
        ends = offsets[1:]
        states = np.full(len(words), len(self.final_outputs) - 1, np.int32)
        is_known = np.zeros(len(words), bool)
        index_chunks = [active[:0]]
        output_chunks = [states[:0]]

        def emit_outputs(word_indices: np.ndarray, outputs: np.ndarray) -> None:
            index_chunks.append(word_indices[outputs > 0])
            output_chunks.append(outputs[outputs > 0])

        while len(active):
            at_end = positions == ends[active]
            final_outputs = self.final_outputs[states[at_end]]
            is_known[active[at_end]] = final_outputs >= 0
            emit_outputs(active[at_end], final_outputs)
            active = active[~at_end]
            positions = positions[~at_end]
            states = states[~at_end]
            found, arcs = arrays.lookup_sorted(
                self.arc_keys, 256 * states + data[positions]
            )
            active = active[found]
            positions = positions[found] + 1
            arcs = arcs[found]
            states = self.arc_targets[arcs]
            emit_outputs(active, self.arc_outputs[arcs])

        word_indices = np.concatenate(index_chunks)
        outputs = np.concatenate(output_chunks)
        order = np.argsort(word_indices, kind="stable")
        order = order[is_known[word_indices[order]]]
        starts = self.output_offsets[outputs[order]]
        counts = self.output_offsets[outputs[order] + 1] - starts
        lengths = np.bincount(word_indices[order], counts, len(words)).astype(np.int64)[
            is_known
        ]
        ids = arrays.to_list_array(
            lengths, self.output_ids[arrays.concat_ranges(starts, counts)]
        )
        return np.flatnonzero(is_known), ids
