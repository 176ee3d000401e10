"""Per-text word, symbol and repetition counts used by the base quality rules."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import col

from marketlake.llm.arrays import GOLDEN_GAMMA, offsets_to_row_indices, row_sums
from marketlake.llm.words import NON_SPACE, Words, hash_spans, hash_windows

STAT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

_IS_SYMBOL = bytes(byte in SYMBOLS for byte in range(256))
_IS_WORD_CHAR_START = bytes(
    NON_SPACE[byte] and not 0x80 <= byte < 0xC0 for byte in range(256)
)


def fails_base_rules() -> Column:
    """Return a predicate on the `STAT_COLUMNS` that is true when a text is too short or too repetitive."""
    return (col("n_words") < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    )


def compute_text_stats(words: Words) -> dict[str, np.ndarray]:
    """Compute `STAT_COLUMNS` per text: words, word code points, symbols, duplicate lines and words in repeated n-grams."""
    raw_bytes = words.data.tobytes()

    def count_matching_bytes(lookup_table: bytes) -> np.ndarray:
        return row_sums(
            np.frombuffer(raw_bytes.translate(lookup_table), np.uint8), words.origins
        )

    counts = (
        count_matching_bytes(_IS_WORD_CHAR_START),
        count_matching_bytes(_IS_SYMBOL),
        _count_repeated_lines(words),
        _count_repeated_words(words),
    )
    return dict(zip(STAT_COLUMNS, (words.counts, *counts)))


def _count_repeated_lines(words: Words) -> np.ndarray:
    ends = np.flatnonzero(words.data == ord("\n"))
    starts = np.append(0, ends + 1)[:-1]
    has_word = np.searchsorted(words.starts, starts) < np.searchsorted(
        words.starts, ends
    )
    starts, ends = starts[has_word], ends[has_word]
    offsets = np.searchsorted(starts, words.origins)
    _, first_indices = np.unique(
        _salt_hashes_by_text(hash_spans(words.data, starts, ends), offsets),
        return_index=True,
    )
    return np.diff(offsets - np.searchsorted(np.sort(first_indices), offsets))


def _count_repeated_words(words: Words) -> np.ndarray:
    starts = np.flatnonzero(words.room() >= REPEAT_WINDOW)
    window_hashes = _salt_hashes_by_text(
        hash_windows(words.hashes, range(REPEAT_WINDOW)), words.bounds
    )[starts]
    _, inverse, counts = np.unique(
        window_hashes, return_inverse=True, return_counts=True
    )
    repeated_starts = starts[counts[inverse] > 1]
    is_covered = np.zeros(len(words.hashes), bool)
    for offset in range(REPEAT_WINDOW):
        is_covered[repeated_starts + offset] = True
    return row_sums(is_covered, words.bounds)


def _salt_hashes_by_text(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Salt each hash with its text's row index, so that equal hashes match only within the same text."""
    return hashes ^ offsets_to_row_indices(offsets).view(np.uint64) * GOLDEN_GAMMA
