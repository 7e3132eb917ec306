"""Compute intersection sizes between blocks of shingle sets, as tiles of a sparse matrix product."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tallyhouse.llm import arrays

# A column contributing to more than 1 in this many output cells is cheaper to multiply densely.
_SPARSE_CELLS = 256
_PANEL_COLUMNS = 4096


class RowBlock(NamedTuple):
    """Rows of the incidence matrix in compressed sparse form; each represents ``copies`` documents."""

    doc_ids: np.ndarray
    copies: np.ndarray
    sizes: np.ndarray
    columns: np.ndarray

    @classmethod
    def of(cls, rows: pa.StructArray) -> "RowBlock":
        """Build a block from structs of ``doc_id``, ``copies`` and ``shingles`` (packed 64-bit hashes)."""
        offsets, data = arrays.get_binary_buffers(rows.field("shingles"))
        doc_ids = rows.field("doc_id").to_numpy()
        copies = rows.field("copies").to_numpy()
        return cls(doc_ids, copies, np.diff(offsets) // 8, data.view(np.uint64))


def compute_intersection_sizes(left: RowBlock, right: RowBlock) -> np.ndarray:
    """Return the pairwise intersection sizes, i.e. ``left`` times the transpose of ``right``.

    The product is computed as a sum of outer products, one per column shared by both blocks.
    """
    left_transposed = _TransposedBlock(left)
    blocks = left_transposed, (
        left_transposed if right is left else _TransposedBlock(right)
    )
    found, indices = arrays.lookup_sorted(blocks[1].columns, blocks[0].columns)
    shared_cols = np.stack([np.flatnonzero(found), indices[found]])
    product = np.zeros((len(left.sizes), len(right.sizes)), np.int64)
    for start in range(0, shared_cols.shape[1], _PANEL_COLUMNS):
        left_cols, right_cols = shared_cols[:, start : start + _PANEL_COLUMNS]
        is_dense = (
            blocks[0].lengths[left_cols] * blocks[1].lengths[right_cols] * _SPARSE_CELLS
            > product.size
        )
        product += (
            blocks[0].panel(left_cols[is_dense])
            @ blocks[1].panel(right_cols[is_dense]).T
        ).astype(np.int64)
        if not is_dense.all():
            left_rows, col_idx = blocks[0].entries(left_cols[~is_dense])
            right_rows, entry_idx = blocks[1].entries(right_cols[~is_dense][col_idx])
            np.add.at(product, (left_rows[entry_idx], right_rows), 1)
    return product


class _TransposedBlock:
    """A :class:`RowBlock` in compressed sparse column form."""

    def __init__(self, block: RowBlock) -> None:
        order = np.argsort(block.columns)
        self.height = len(block.sizes)
        self.rows = arrays.counts_to_parent_indices(block.sizes)[order]
        self.starts, self.lengths = arrays.runs(block.columns[order])
        self.columns = block.columns[order[self.starts]]

    def entries(self, col_idx: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        lengths = self.lengths[col_idx]
        return self.rows[
            arrays.concat_ranges(self.starts[col_idx], lengths)
        ], arrays.counts_to_parent_indices(lengths)

    def panel(self, col_idx: np.ndarray) -> np.ndarray:
        panel = np.zeros((self.height, len(col_idx)), np.float32)
        panel[self.entries(col_idx)] = 1
        return panel


def link_tiles(percent: int, lefts: pa.ListArray, rights: pa.ListArray | None = None):
    """Return the id, component root id and neighbour count of each linked row in each tile.

    Two rows are linked if their Jaccard similarity is at least ``percent`` percent. A tile with no
    right block is on the diagonal. Pairs are never emitted from the task: a tile produces at most
    one row per document, however many links it has.
    """
    results = []
    for tile_idx, rows in enumerate(lefts):
        left = right = RowBlock.of(rows.values)
        if rights is not None and rights[tile_idx].is_valid:
            right = RowBlock.of(rights[tile_idx].values)
        thresholds = percent * np.add.outer(left.sizes, right.sizes)
        adjacency = (100 + percent) * compute_intersection_sizes(
            left, right
        ) >= thresholds
        if right is left:
            np.fill_diagonal(adjacency, False)
            doc_ids = left.doc_ids
            degrees = adjacency @ left.copies
            right_offset = 0
        else:
            doc_ids = np.concatenate([left.doc_ids, right.doc_ids])
            right_offset = len(left.doc_ids)
            degrees = np.concatenate(
                [adjacency @ right.copies, left.copies @ adjacency]
            )
        src, dst = np.nonzero(adjacency)
        roots = doc_ids[_find_component_roots(len(doc_ids), src, dst + right_offset)]
        results.append(np.stack([doc_ids, roots, degrees])[:, degrees > 0])
    return np.concatenate(results, axis=1)


def _find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        unmerged = roots[src] != roots[dst]
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
    return roots
