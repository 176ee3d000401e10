"""Task-local steps of the Jaccard join: intersection sizes for two blocks of sets, and a spanning forest of matches."""

from __future__ import annotations

import numpy as np

from marketlake.llm.arrays import (
    RaggedArray,
    lengths_to_offsets,
    slice_by_size,
    ranges,
    offsets_to_row_indices,
)

# Counting one pair from a posting list costs about as much as this many cells of a matrix product.
_CELLS_PER_PAIR = 200
_COLUMN_BATCH_SIZE = 2_048
_PAIR_BATCH_SIZE = 1 << 19


def compute_overlap_matrix(left: RaggedArray, right: RaggedArray) -> np.ndarray:
    """Return the intersection size of each set in `left` with each set in `right`.

    Values shared by many pairs are counted by multiplying incidence matrices; the rest are counted from posting lists.
    """
    shape = len(left[1]) - 1, len(right[1]) - 1
    values, codes = np.unique(np.concatenate([left[0], right[0]]), return_inverse=True)
    left_codes = codes[: len(left[0])]
    right_codes = codes[len(left[0]) :]
    left_rows = offsets_to_row_indices(left[1])
    right_rows = offsets_to_row_indices(right[1])
    posting_lengths = np.bincount(right_codes, minlength=len(values))
    is_common = (
        np.bincount(left_codes, minlength=len(values))
        * posting_lengths
        * _CELLS_PER_PAIR
        > shape[0] * shape[1]
    )
    code_to_column = np.where(is_common, np.cumsum(is_common) - 1, -1)

    def build_incidence_matrix(
        rows: np.ndarray, row_codes: np.ndarray, n_rows: int, columns: range
    ) -> np.ndarray:
        matrix = np.zeros((n_rows, len(columns)), np.float32)
        column_indices = code_to_column[row_codes] - columns.start
        in_batch = (column_indices >= 0) & (column_indices < len(columns))
        matrix[rows[in_batch], column_indices[in_batch]] = 1
        return matrix

    overlaps = np.zeros(shape, np.int64)
    all_columns = range(np.count_nonzero(is_common))
    for start in all_columns[::_COLUMN_BATCH_SIZE]:
        columns = all_columns[start : start + _COLUMN_BATCH_SIZE]
        left_matrix = build_incidence_matrix(left_rows, left_codes, shape[0], columns)
        overlaps += (
            left_matrix
            @ build_incidence_matrix(right_rows, right_codes, shape[1], columns).T
        ).astype(np.int64)

    rare_indices = np.flatnonzero(
        ~is_common[left_codes] & (posting_lengths[left_codes] > 0)
    )
    if len(rare_indices):
        postings = right_rows[np.argsort(right_codes)]
        posting_offsets = lengths_to_offsets(posting_lengths)
        for batch in slice_by_size(
            posting_lengths[left_codes[rare_indices]], _PAIR_BATCH_SIZE
        ):
            batch_codes = left_codes[rare_indices[batch]]
            cell_indices = np.repeat(
                left_rows[rare_indices[batch]] * shape[1], posting_lengths[batch_codes]
            )
            cell_indices += postings[
                ranges(posting_offsets[batch_codes], posting_lengths[batch_codes])
            ]
            overlaps += np.bincount(cell_indices, minlength=overlaps.size).reshape(
                shape
            )
    return overlaps


def spanning_forest(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return edges with the same connected components, linking each node to the smallest node in its component."""
    nodes, edges = np.unique(np.concatenate([src, dst]), return_inverse=True)
    edges = edges.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (edges := roots[edges[:, roots[edges[0]] != roots[edges[1]]]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    return nodes[non_roots], nodes[roots[non_roots]]
