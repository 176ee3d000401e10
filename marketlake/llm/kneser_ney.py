"""Executor-side computation for an interpolated modified Kneser-Ney language model (Chen and Goodman, 1998).

The model has one table per n-gram order, mapping sorted hashes to rows of counts. The first column is the raw count
for the highest order, and the continuation count (the number of distinct preceding words) for lower orders. Lower
orders have four more columns that describe the n-gram as a context: the total count of the n-grams extending it, and
how many of those have a count of 1, 2, and 3 or more.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

from marketlake.llm.arrays import GOLDEN_GAMMA, mix64, row_sums
from marketlake.llm.words import Words, hash_spans

_IS_CLAUSE_PUNCTUATION = np.isin(np.arange(256), list(b".,;:"))
_WORD_BATCH_SIZE = 1 << 16


def hash_normalized_words(words: Words) -> np.ndarray:
    """Hash each word after lowercasing ASCII letters and stripping one trailing `.`, `,`, `;` or `:`."""
    lowercased = np.frombuffer(words.data.tobytes().lower(), np.uint8)
    return hash_spans(
        lowercased,
        words.starts,
        words.ends - _IS_CLAUSE_PUNCTUATION[lowercased[words.ends - 1]],
    )


class CountOfCounts(NamedTuple):
    """Statistics for one order: the number of n-grams with counts 1 to 4, the number of types, and the total count."""

    n1: int = 0
    n2: int = 0
    n3: int = 0
    n4: int = 0
    types: int = 0
    total: int = 0

    @classmethod
    def of(cls, counts: np.ndarray) -> CountOfCounts:
        return cls(
            *(int((counts == count).sum()) for count in range(1, 5)),
            int((counts > 0).sum()),
            int(counts.sum()),
        )

    def discounts(self) -> np.ndarray:
        """Return the discounts for counts of 0, 1, 2, and 3 or more, falling back to half the count on sparse data."""
        counts = np.arange(1, 4)
        frequencies = np.array(self[:4], float)
        if frequencies.all():
            estimates = (
                counts
                - (counts + 1)
                * self.n1
                / (self.n1 + 2 * self.n2)
                * frequencies[1:]
                / frequencies[:-1]
            )
            if (estimates > 0).all():
                return np.append(0, estimates)
        return np.arange(4) / 2


class NgramBlock:
    """The 64-bit n-gram hashes of a block of complete documents, each prefixed with a start-of-document token."""

    def __init__(
        self, vocabulary: np.ndarray, codes: np.ndarray, offsets: np.ndarray
    ) -> None:
        """Build a block from dictionary-encoded words, where `codes` index the word hashes in `vocabulary`."""
        self._bounds = offsets
        self._vocabulary = np.append(vocabulary, np.uint64(0))
        self._stream = np.insert(codes.astype(np.int32), offsets[:-1], len(vocabulary))
        self._marks = offsets[:-1] + np.arange(len(offsets) - 1)
        self._places = np.delete(
            np.arange(len(self._stream), dtype=np.int32), self._marks
        )
        self._ngrams: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def keys(self, n: int) -> np.ndarray:
        """Return the distinct n-gram hashes in ascending order, which is the row order of all the block's tables."""
        return self._indexed(n)[0]

    def occurrences(
        self, n: int, key_filter: Callable[[np.ndarray], np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the `keys` selected by `key_filter` and their partial counts for the highest-order table."""
        hashes = self._hashes(n)
        keys, counts = np.unique(hashes[key_filter(hashes)], return_counts=True)
        counts[keys == GOLDEN_GAMMA] -= len(self._marks)
        return keys, counts[:, None]

    def continuations(self, n: int, higher_order_counts: np.ndarray) -> np.ndarray:
        """Build a partial lower-order table from the corpus counts of the (n+1)-grams assigned to this block."""
        (keys, inverse), higher_order_inverse = (
            self._indexed(n),
            self._indexed(n + 1)[1],
        )
        sample_positions = np.zeros(len(higher_order_counts), np.int32)
        sample_positions[higher_order_inverse[self._places]] = self._places
        positions = sample_positions[higher_order_counts > 0]
        counts = higher_order_counts[higher_order_counts > 0]
        table = np.zeros((len(keys), 5), np.int64)
        np.add.at(table[:, 0], inverse[positions], 1)
        np.add.at(table[:, 1], inverse[positions - 1], counts)
        np.add.at(
            table.ravel(),
            inverse[positions - 1] * np.int64(5) + 1 + np.minimum(counts, 3),
            1,
        )
        return table

    def log_probabilities(
        self, tables: Sequence[np.ndarray], order_stats: Sequence[CountOfCounts]
    ) -> np.ndarray:
        """Return each document's natural log probability, given corpus counts for the block's 1-grams, 2-grams, etc.

        Scoring is leave-one-out: each word's own occurrence is excluded from the counts. Otherwise gibberish would
        get a high probability simply because it is in the training data.
        """
        log_probs = np.empty(len(self._places))
        for start in range(0, len(log_probs), _WORD_BATCH_SIZE):
            batch = slice(start, start + _WORD_BATCH_SIZE)
            log_probs[batch] = np.log(
                self._probabilities(self._places[batch], tables, order_stats)
            )
        return row_sums(log_probs, self._bounds, np.float64)

    def _probabilities(
        self,
        positions: np.ndarray,
        tables: Sequence[np.ndarray],
        order_stats: Sequence[CountOfCounts],
    ) -> np.ndarray:
        probability = np.zeros(len(positions))
        weight = np.ones(len(positions))
        left_out = np.ones(len(positions), bool)
        for n in range(len(tables), 0, -1):
            stats = order_stats[n - 1]
            discounts = order_stats[n - 1].discounts()
            if n > 1:
                context = tables[n - 2][self._indexed(n - 1)[1][positions - 1], 1:]
            else:
                context = np.array(
                    [
                        [
                            stats.total,
                            stats.n1,
                            stats.n2,
                            stats.types - stats.n1 - stats.n2,
                        ]
                    ]
                )
            corpus_count = tables[n - 1][self._indexed(n)[1][positions], 0]
            # The count can only be 0 or exceed the context total if there is a hash collision.
            corpus_count = np.minimum(corpus_count, context[:, 0])
            count = np.maximum(corpus_count - left_out, 0)
            total = context[:, 0] - left_out
            discount = discounts.take(count, mode="clip")
            backoff_mass = (
                context[:, 1:] @ discounts[1:]
                - discounts.take(corpus_count, mode="clip")
                + discount
            )
            probability += weight * (count - discount) / np.maximum(total, 1)
            weight *= np.where(
                total > 0,
                np.maximum(backoff_mass, discounts[1:].min()) / np.maximum(total, 1),
                1,
            )
            left_out &= count == 0
        return probability + weight / (order_stats[0].types - left_out + 1).clip(1)

    def _indexed(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct n-gram hashes and the index of the n-gram ending at each position."""
        if n not in self._ngrams:
            keys, inverse = np.unique(
                self._word_hashes() if n == 1 else self._hashes(n), return_inverse=True
            )
            inverse = inverse.astype(np.int32)
            self._ngrams[n] = keys, inverse[self._stream] if n == 1 else inverse
        return self._ngrams[n]

    def _hashes(self, n: int) -> np.ndarray:
        """Return the hash of the n-gram ending at each position."""
        hashes = self._word_hashes()[self._stream]
        for _ in range(n - 1):
            hashes = mix64(
                np.roll(hashes, 1) * GOLDEN_GAMMA + self._vocabulary[self._stream]
            )
            hashes[self._marks] = GOLDEN_GAMMA
        return hashes

    def _word_hashes(self) -> np.ndarray:
        """The hash of each code as a 1-gram. The last code is the start mark's."""
        return np.append(mix64(self._vocabulary[:-1]), GOLDEN_GAMMA)
