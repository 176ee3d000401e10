"""Executor-side routines for near-duplicate detection: shingling, MinHash signatures and collision counting."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa

from marketlake.llm.arrays import (
    GOLDEN_GAMMA,
    RaggedArray,
    lengths_to_offsets,
    distinct,
    mix64,
    slice_by_size,
    ranges,
    offsets_to_row_indices,
)
from marketlake.llm.words import shingle_sets

_SHINGLE_BATCH_SIZE = 1 << 15


@dataclass(frozen=True)
class MinHash:
    """Links texts whose word shingle sets have a Jaccard similarity of at least `percent` / 100.

    A pair is only compared if its signatures agree in at least `min_matches` coordinates. This is the highest cutoff
    that keeps the false negative rate below `miss_rate` for a pair exactly at the similarity threshold.
    """

    percent: int = 80
    shingle_words: int = 5
    coordinates: int = 64
    miss_rate: float = 1e-6

    @cached_property
    def min_matches(self) -> int:
        n, p = self.coordinates, self.percent / 100
        binomial_cdf = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n)
        )
        return max(1, sum(probability < self.miss_rate for probability in binomial_cdf))

    @property
    def prefix_matches(self) -> int:
        """Minimum prefix overlap between two signatures that share `min_matches` postings."""
        return min(8, self.min_matches)

    @property
    def suffix_length(self) -> int:
        """Number of a signature's most frequent postings that are excluded from its prefix."""
        return self.min_matches - self.prefix_matches

    def shingle_sets(self, texts: pa.Array) -> RaggedArray:
        return shingle_sets(texts, self.shingle_words)

    def signatures(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return one signature per non-empty set. Each entry is a posting key: a hash of (coordinate, min hash)."""
        offsets = np.unique(offsets)
        salts = np.arange(1, self.coordinates + 1, dtype=np.uint64) * GOLDEN_GAMMA
        min_hashes = np.empty((self.coordinates, len(offsets) - 1), np.uint64)
        for batch in slice_by_size(np.diff(offsets), _SHINGLE_BATCH_SIZE):
            batch_shingles = shingles[offsets[batch.start] : offsets[batch.stop]]
            starts = offsets[batch] - offsets[batch.start]
            permuted = np.empty_like(batch_shingles)
            for coordinate, multiplier in enumerate(mix64(salts) | 1):
                min_hashes[coordinate, batch] = np.minimum.reduceat(
                    np.multiply(batch_shingles, multiplier, out=permuted), starts
                )
        return mix64(min_hashes.T + salts)

    def link(
        self,
        postings: RaggedArray,
        sets: RaggedArray,
        roots: np.ndarray,
        skip_group_ids: np.ndarray,
    ) -> np.ndarray:
        """Merge the components of near-duplicate texts and return the updated `roots`. Each merge keeps the smallest.

        `postings` holds each text's posting keys in ascending order of frequency. Pairs that are already in the same
        component, or that have the same value in `skip_group_ids`, are not compared.
        """
        keys, offsets = postings
        prefix_lengths = np.diff(offsets) - self.suffix_length
        prefix_index = InvertedIndex(
            keys[ranges(offsets[:-1], prefix_lengths)],
            lengths_to_offsets(prefix_lengths),
        )
        signature_index = InvertedIndex(*postings)
        shingle_index = InvertedIndex(*sets)
        sizes = np.diff(sets[1])
        roots = roots.copy()
        for row in range(1, len(roots)):
            candidates = np.flatnonzero(
                (roots[:row] != roots[row])
                & (skip_group_ids[:row] != skip_group_ids[row])
            )
            candidates = candidates[
                prefix_index.collisions(row, candidates) >= self.prefix_matches
            ]
            candidates = candidates[
                signature_index.collisions(row, candidates) >= self.min_matches
            ]
            overlap = shingle_index.collisions(row, candidates)
            matched_roots = roots[
                candidates[
                    100 * overlap
                    >= self.percent * (sizes[row] + sizes[candidates] - overlap)
                ]
            ]
            if len(matched_roots):
                roots_to_merge = distinct(np.append(matched_roots, roots[row]))
                roots[np.isin(roots, roots_to_merge)] = roots_to_merge[0]
        return roots


class InvertedIndex:
    """Counts the keys that a row shares with each of a set of candidate rows.

    Short posting lists are merged at query time. Long ones are stored as bitmaps instead, which are probed only for
    the candidate rows and use no more memory than the keys themselves.
    """

    def __init__(self, keys: np.ndarray, offsets: np.ndarray) -> None:
        self._n_rows = len(offsets) - 1
        rows = offsets_to_row_indices(offsets)
        _, list_ids, lengths = np.unique(keys, return_inverse=True, return_counts=True)
        is_long = lengths > max(1, self._n_rows // 64)

        in_long_list = is_long[list_ids]
        bits = (np.cumsum(is_long) - 1)[list_ids[in_long_list]]
        self._bitmaps = np.zeros((self._n_rows, -(-is_long.sum() // 64)), np.uint64)
        np.bitwise_or.at(
            self._bitmaps,
            (rows[in_long_list], bits >> 6),
            np.uint64(1) << (bits & 63).view(np.uint64),
        )

        self._lengths = np.where(is_long | (lengths == 1), 0, lengths)
        in_short_list = self._lengths[list_ids] > 0
        self._lists = list_ids[in_short_list]
        rows = rows[in_short_list]
        self._list_bounds = np.searchsorted(rows, np.arange(self._n_rows + 1))
        self._members, self._starts = rows[np.argsort(self._lists)], lengths_to_offsets(
            self._lengths
        )

    def collisions(self, row: int, candidates: np.ndarray) -> np.ndarray:
        counts = np.bitwise_count(self._bitmaps[candidates] & self._bitmaps[row]).sum(
            axis=1, dtype=np.int64
        )
        list_ids = self._lists[self._list_bounds[row] : self._list_bounds[row + 1]]
        if len(list_ids) and len(candidates):
            colliding_rows = self._members[
                ranges(self._starts[list_ids], self._lengths[list_ids])
            ]
            counts += np.bincount(colliding_rows, minlength=self._n_rows)[candidates]
        return counts
