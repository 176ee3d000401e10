"""Detect benchmark contamination in training documents using spaced seeds, which tolerate word substitutions.

Words are runs of Unicode letters and digits with their combining marks, compared case-insensitively. In scripts
written without spaces, such as Chinese, Japanese or Thai, each character is a word. A document overlaps a benchmark
item when an ungapped alignment matches at least 13 of 16 consecutive words. Shorter items must match over their full
length, with the same substitution rate allowed. Items of fewer than 8 words must match exactly.

A seed hashes only the words selected by a mask, so substitutions at the other positions do not affect it. The masks
are chosen so that every overlap contains at least one matching seed, which makes the search exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    inline,
    lit,
    octet_length,
    pmod,
    size,
    struct,
    transform,
    xxhash64,
)

from marketlake.execution import (
    broadcast_if_small,
    broadcast_object,
    materialize,
    optimizer_barrier,
    repartition_small_input,
    union_all,
)
from marketlake.llm.arrays import (
    GOLDEN_GAMMA,
    slice_by_size,
    ranges,
    offsets_to_row_indices,
)
from marketlake.llm.memory import limit_arrow_batch_size
from marketlake.llm.tables import row_key
from marketlake.llm.words import (
    ALPHANUMERIC,
    Words,
    map_texts,
    split_words,
    hash_windows,
)

WINDOW_WORDS = 16
MAX_SUBSTITUTIONS = 3
# Items below this length are too short for the masks, so each is indexed as a single contiguous seed.
MIN_MASKED_WORDS = 8
SEED_MASKS = ("111011", "11010011")

# By default, matches on shorter items are reported but do not drop the document, as such phrases are too common.
MIN_DISTINCTIVE_WORDS = 6

# The index for a block of benchmark items takes about ten times their size in memory.
BLOCK_BYTES = 16 << 20

_OVERLAPS_SCHEMA = "array<struct<item_id: long, item_words: long, matched_words: long, first_word: long>>"
_HIT_BATCH_SIZE = 1 << 14

_NON_ASCII_SEPARATOR_PATTERN = r"[^\x00-\x7F\pL\pN\pM]\pM*"
_UNSPACED_SCRIPT_PATTERN = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Bopomofo}\p{Yi}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Tibetan}"
    r"\p{Tai_Le}\p{New_Tai_Lue}\p{Tai_Tham}\p{Tai_Viet}\p{Javanese}\p{Balinese}"
    # Japanese length, voicing and iteration marks, which Unicode does not assign to a specific script.
    r"\x{3006}\x{3031}-\x{3035}\x{303C}\x{30FC}\x{FF70}\x{FF9E}\x{FF9F}]\pM*"
)


def required_matches(item_words: np.ndarray) -> np.ndarray:
    window_size = np.minimum(item_words, WINDOW_WORDS)
    return window_size - (window_size >= MIN_MASKED_WORDS) * (
        window_size * MAX_SUBSTITUTIONS // WINDOW_WORDS
    )


class SeedIndex:
    """Sorted index of benchmark item seeds, with a bitmap prefilter that rejects most document seeds before lookup."""

    def __init__(self, items: pa.Table, min_item_words: int = 1) -> None:
        words = _split_normalized_words(items["text"].combine_chunks())
        self._item_ids = items["item_id"].combine_chunks()
        self._hashes = words.hashes
        self._bounds = words.bounds
        self._items = offsets_to_row_indices(words.bounds)
        lengths = words.counts[self._items]
        self._masks = [
            *SEED_MASKS,
            *("1" * length for length in range(MIN_MASKED_WORDS) if length in lengths),
        ]
        entries = []
        for mask, (seeds, positions) in zip(self._masks, _seeds(words, self._masks)):
            mask_applies = (
                lengths[positions] >= MIN_MASKED_WORDS
                if mask in SEED_MASKS
                else lengths[positions] == len(mask)
            )
            entries.append((seeds[mask_applies], positions[mask_applies]))
        seeds, positions = map(np.concatenate, zip(*entries))
        eligible = np.flatnonzero(lengths[positions] >= min_item_words)
        order = eligible[np.argsort(seeds[eligible])]
        self._seeds = seeds[order]
        self._places = positions[order].astype(np.int32)
        self._shift = 64 - (len(order).bit_length() + 3)
        self._filter = np.zeros(1 << 64 - self._shift, bool)
        self._filter[self._seeds >> self._shift] = True

    def overlaps(self, texts: pa.Array) -> pa.Array:
        """Return the overlapping items for each text, with their matched word count and first match position."""
        words = _split_normalized_words(texts)
        word_to_text = offsets_to_row_indices(words.bounds)
        # Deduplicate matches by (text index, item word position), keeping the earliest position in the text.
        keys = positions = np.empty(0, np.int64)
        for text_pos, item_pos in self._hits(words):
            text_pos, item_pos = self._verified(
                words, word_to_text[text_pos], text_pos, item_pos
            )
            keys = np.concatenate([keys, word_to_text[text_pos] << 32 | item_pos])
            keys, positions, _ = _min_position_and_count_by_key(
                keys, np.concatenate([positions, text_pos])
            )
        pairs, first_pos, counts = _min_position_and_count_by_key(
            keys >> 32 << 32 | self._items[keys & 0xFFFFFFFF], positions
        )
        text_idx = pairs >> 32
        item_idx = pairs & 0xFFFFFFFF
        fields = {
            "item_id": self._item_ids.take(item_idx),
            "item_words": np.diff(self._bounds)[item_idx],
            "matched_words": counts,
            "first_word": first_pos - words.bounds[text_idx],
        }
        offsets = pa.array(
            np.searchsorted(text_idx, np.arange(len(texts) + 1)), pa.int32()
        )
        return pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays(list(fields.values()), list(fields))
        )

    def overlaps_any(self, texts: pa.Array) -> pa.Array:
        """Return whether each text overlaps any item, stopping early so a passage shared by many items is verified once."""
        words = _split_normalized_words(texts)
        word_to_text = offsets_to_row_indices(words.bounds)
        has_overlap = np.zeros(len(texts), bool)
        for positions, starts, counts in self._posting_lists(words):
            n_checked = 0
            while (
                pending := np.flatnonzero(
                    (counts > n_checked) & ~has_overlap[word_to_text[positions]]
                )
            ).size:
                batch_sizes = np.minimum(counts[pending] - n_checked, n_checked + 1)
                for text_pos, item_pos in self._pairs(
                    positions[pending], starts[pending] + n_checked, batch_sizes
                ):
                    has_overlap[
                        word_to_text[
                            self._verified(
                                words, word_to_text[text_pos], text_pos, item_pos
                            )[0]
                        ]
                    ] = True
                n_checked += n_checked + 1
        return pa.array(has_overlap)

    def _hits(self, words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Join texts to items on seed, yielding (text positions, item positions) in bounded batches."""
        return (
            pairs
            for posting_lists in self._posting_lists(words)
            for pairs in self._pairs(*posting_lists)
        )

    def _posting_lists(
        self, words: Words
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each mask, yield candidate text positions with the start and length of each seed's posting list."""
        for seeds, positions in _seeds(words, self._masks):
            candidates = np.flatnonzero(
                self._filter[(seeds >> self._shift).view(np.int64)]
            )
            starts = np.searchsorted(self._seeds, seeds[candidates])
            yield positions[candidates], starts, np.searchsorted(
                self._seeds, seeds[candidates], "right"
            ) - starts

    def _pairs(
        self, positions: np.ndarray, starts: np.ndarray, counts: np.ndarray
    ) -> Iterator[tuple]:
        for chunk in slice_by_size(counts, _HIT_BATCH_SIZE):
            yield np.repeat(positions[chunk], counts[chunk]), self._places[
                ranges(starts[chunk], counts[chunk])
            ]

    def _verified(
        self,
        words: Words,
        text_idx: np.ndarray,
        text_pos: np.ndarray,
        item_pos: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (text, item) positions of matching words in windows around the hits that meet the threshold."""
        item_idx = self._items[item_pos, None]
        offsets = np.arange(1 - WINDOW_WORDS, WINDOW_WORDS)
        text_span = text_pos[:, None] + offsets
        item_span = item_pos[:, None] + offsets
        text_idx = text_idx[:, None]
        is_equal = words.hashes.take(text_span, mode="clip") == self._hashes.take(
            item_span, mode="clip"
        )
        is_equal &= (words.bounds[text_idx] <= text_span) & (
            text_span < words.bounds[text_idx + 1]
        )
        is_equal &= (self._bounds[item_idx] <= item_span) & (
            item_span < self._bounds[item_idx + 1]
        )
        prefix_sums = np.pad(is_equal.cumsum(axis=1), ((0, 0), (1, 0)))
        required = required_matches(self._bounds[item_idx + 1] - self._bounds[item_idx])
        passes = (
            prefix_sums[:, WINDOW_WORDS:] - prefix_sums[:, :WINDOW_WORDS] >= required
        )
        # Every window contains the hit, so it covers an earlier word if it starts at or before that word,
        # and a later word if it ends at or after it.
        covered_left, covered_right = (
            np.logical_or.accumulate(side, axis=1)
            for side in (passes, passes[:, :0:-1])
        )
        is_match = is_equal & np.hstack([covered_left, covered_right[:, ::-1]])
        return text_span[is_match], item_span[is_match]


def find_benchmark_overlaps(
    documents: DataFrame, benchmark: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return one row per overlapping pair from `documents` (doc_id, text) and `benchmark` (item_id, text).

    Each row has the item length (`item_words`), the number of `matched_words`, and the zero-based position of the
    first match in the document (`first_word`). The benchmark is indexed and broadcast in blocks of about `block_bytes`.
    Each block is joined map-side, so documents are not shuffled and a very common passage cannot become a hot key.

    Null and empty texts never match. Null ids are passed through, duplicate documents produce duplicate rows, and
    benchmark items are deduplicated. The result is empty if either input is, and other columns are ignored. Long texts
    are not split, and searching one takes about ten times its size in memory.
    """

    def explode_overlaps(index: Broadcast, texts: DataFrame) -> DataFrame:
        return texts.select("doc_id", inline(_find_overlaps(index)))

    return _search_benchmark_blocks(documents, benchmark, block_bytes, explode_overlaps)


def build_contamination_report(
    documents: DataFrame, benchmark: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return each contaminated document's overlap with the most `matched_words`, and its overlap count, `n_items`.

    An instruction shared by many items therefore adds only one row per document containing it. Ties are broken by the
    smallest item_id and identical documents are deduplicated. Other edge cases follow `find_benchmark_overlaps`.
    """

    def find_best_match(index: Broadcast, texts: DataFrame) -> DataFrame:
        ranked = transform(
            "overlaps",
            lambda x: struct((-x["matched_words"]).alias("rank"), x.alias("item")),
        )
        matches = texts.withColumn(
            "overlaps", optimizer_barrier(_find_overlaps(index))
        ).filter(size("overlaps") > 0)
        summary_cols = array_min(ranked).alias("closest"), size("overlaps").alias(
            "n_items"
        )
        return matches.select("doc_id", "row_key", *summary_cols).distinct()

    grouped = _search_benchmark_blocks(
        documents, benchmark, block_bytes, find_best_match
    ).groupBy("doc_id", "row_key")
    merged = grouped.agg(
        F.min("closest").alias("closest"), F.sum("n_items").alias("n_items")
    )
    return merged.select("doc_id", "closest.item.*", "n_items")


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    block_bytes: int = BLOCK_BYTES,
    min_item_words: int = MIN_DISTINCTIVE_WORDS,
) -> DataFrame:
    """Drop documents that overlap a benchmark item of at least `min_item_words` words, preserving all columns.

    Rows with the same id are evaluated independently, based on their text.
    """

    def find_contaminated_keys(index: Broadcast, texts: DataFrame) -> DataFrame:
        is_contaminated = map_texts(
            col("text"), lambda batch: index.value.overlaps_any(batch), "boolean"
        )
        return texts.filter(is_contaminated).select("row_key")

    contaminated = broadcast_if_small(
        _search_benchmark_blocks(
            documents, benchmark, block_bytes, find_contaminated_keys, min_item_words
        )
    )
    return documents.join(
        contaminated, row_key(documents) == contaminated["row_key"], "left_anti"
    )


def _find_overlaps(index: Broadcast) -> Column:
    return map_texts(
        col("text"), lambda batch: index.value.overlaps(batch), _OVERLAPS_SCHEMA
    )


def _search_benchmark_blocks(
    documents: DataFrame,
    benchmark: DataFrame,
    block_bytes: int,
    search_fn: Callable[[Broadcast, DataFrame], DataFrame],
    min_item_words: int = 1,
) -> DataFrame:
    limit_arrow_batch_size(documents.sparkSession)
    items = benchmark.select(col("item_id").cast("long"), "text").distinct()
    (total_bytes,) = benchmark.select(
        F.sum(coalesce(octet_length("text"), lit(0)) + 16)
    ).first()
    n_blocks = 1 + (total_bytes or 0) // block_bytes
    texts = repartition_small_input(
        documents.select("doc_id", row_key(documents).alias("row_key"), "text")
    )

    def search_block(block: int) -> DataFrame:
        block_items = items.filter(
            pmod(xxhash64("item_id", "text"), lit(n_blocks)) == block
        )
        index = broadcast_object(
            documents.sparkSession, SeedIndex(block_items.toArrow(), min_item_words)
        )
        matches = materialize(search_fn(index, texts), "overlaps")
        index.destroy()
        return matches

    return union_all(map(search_block, range(n_blocks)))


def _split_normalized_words(texts: pa.Array) -> Words:
    """Lowercase and tokenize, first converting non-ASCII word boundaries to spaces since `split_words` is byte-based."""
    separated = pc.replace_substring_regex(
        pc.utf8_lower(texts), _NON_ASCII_SEPARATOR_PATTERN, " "
    )
    return split_words(
        pc.replace_substring_regex(separated, _UNSPACED_SCRIPT_PATTERN, r" \0 "),
        ALPHANUMERIC,
    )


def _seeds(
    words: Words, masks: Sequence[str]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the seed hashes and their starting word positions for each mask."""
    remaining_words = words.room()
    for salt, mask in zip(np.arange(len(masks), dtype=np.uint64) * GOLDEN_GAMMA, masks):
        positions = np.flatnonzero(remaining_words >= len(mask))
        offsets = [offset for offset, bit in enumerate(mask) if bit == "1"]
        yield hash_windows(words.hashes, offsets)[positions] + salt, positions


def _min_position_and_count_by_key(
    keys: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct keys with the minimum position and row count of each."""
    order = np.argsort(positions)
    unique_keys, first_idx, counts = np.unique(
        keys[order], return_index=True, return_counts=True
    )
    return unique_keys, positions[order[first_idx]], counts
