"""Group a vocabulary's spelling variants under their canonical forms, using tiled prefix and suffix comparison.

Two words are one edit apart exactly when the lengths of their common prefix and common suffix sum to at least the
longer word's length minus one. Tasks test all pairs from two blocks (a tile) at once, on padded code point matrices.

Only blocks that can contain such a pair are compared. A pair's edit falls in one half of the shorter word, so the
characters outside that window match and serve as the blocking key. If a group exceeds one block of words, its window
is halved again, so even a prefix shared by much of the vocabulary does not cause skew.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    greatest,
    inline,
    least,
    length,
    lit,
    lower,
    min_by,
    octet_length,
    pmod,
    regexp_extract_all,
    sequence,
    shiftright,
    some,
    struct,
    translate,
    when,
    xxhash64,
)

from marketlake.execution import materialize, repartition_small_input, union_all
from marketlake.llm.arrays import slice_by_size, offsets_to_row_indices, row_sums
from marketlake.llm.groups import ColumnMapping, map_group_batches
from marketlake.operators.keyed import join_lookup

# ASCII and Latin-1 letters.
LETTER_PATTERN = r"[A-Za-zÀ-ÿ]"
MIN_WORD_LENGTH = 6
BLOCK_WORDS = 256

# Small tiles are batched into shared matrices of up to about this many code points.
_SHARED_CODE_POINTS = 768


def extract_word_occurrences(
    documents: DataFrame, min_length: int = MIN_WORD_LENGTH
) -> DataFrame:
    """Return a row (doc_id, word) for each maximal run of at least `min_length` letters in `documents` (doc_id, text).

    Only A-Z are lowercased. Null and empty texts produce no words, duplicate rows are not deduplicated, and other
    columns are ignored. All words of a text are held in memory at once, regardless of its length.
    """
    matches = regexp_extract_all(
        "text", lit(f"{LETTER_PATTERN}{{{max(min_length, 1)},}}"), 0
    )
    word = col("word")
    is_ascii = octet_length(word) == length(word)
    lowercased = when(is_ascii, lower(word)).otherwise(
        translate(word, ascii_uppercase, ascii_lowercase)
    )
    words_df = repartition_small_input(documents.select("doc_id", "text")).select(
        "doc_id", explode(matches).alias("word")
    )
    return words_df.withColumn("word", lowercased)


def group_variants(
    occurrences: DataFrame,
    min_length: int = MIN_WORD_LENGTH,
    min_count: int = 5,
    form_ratio: float = 5,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Return the canonical form of each `word` with at least `min_length` code points and `min_count` `occurrences`.

    `n` is the word's row count, including duplicates, and `n_near` is the number of words one code point insertion,
    deletion or substitution away. `form` is the most frequent of those neighbours, with ties broken in code point
    order, provided its count `form_n` is at least `form_ratio` times `n`; otherwise both are null. `root` is the last
    word in the chain of forms.

    Null and empty words are dropped, empty input returns no rows, and other columns are ignored. Very long words are
    compared without truncation. `block_words` limits the work per task and does not affect the result.
    """
    if form_ratio <= 1:
        raise ValueError("a form must be more frequent than its variants")
    long_words_df = occurrences.select("word").filter(
        length("word") >= max(min_length, 1)
    )
    counts_df = long_words_df.groupBy("word").agg(count("*").alias("n"))
    words_df = materialize(counts_df.filter(col("n") >= min_count), "vocabulary")

    directions = (("word", "other", "other_n"), ("other", "word", "n"))
    symmetric_pairs = array(
        *(
            struct(*columns).cast("struct<word: string, form: string, form_n: long>")
            for columns in directions
        )
    )
    neighbours_by_word = (
        find_single_edit_pairs(words_df, block_words)
        .select(inline(symmetric_pairs))
        .groupBy("word")
    )
    top_neighbour = min_by(struct("form", "form_n"), struct(-col("form_n"), "form"))
    candidates_df = words_df.join(
        neighbours_by_word.agg(count("*").alias("n_near"), top_neighbour.alias("best")),
        "word",
        "left",
    )
    canonical_form = when(col("best.form_n") >= form_ratio * col("n"), col("best"))
    forms_df = materialize(
        candidates_df.withColumn("best", canonical_form).select(
            "word", "n", "n_near", "best.*"
        ),
        "forms",
    )
    resolved_df = forms_df.join(_resolve_roots(forms_df), "word", "left").fillna(
        {"n_near": 0}
    )
    return resolved_df.select(
        "word", "form", coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def find_single_edit_pairs(
    words: DataFrame, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """Return one row (word, n, other, other_n) per pair of distinct `words` (word, n) at edit distance one."""
    n_blocks = ceil(col("members") / block_words)
    blocked_df = _assign_blocking_groups(words, block_words).withColumn(
        "block", pmod(xxhash64("word"), n_blocks)
    )
    # A window of one code point cannot be halved, so a group that is still too large is split into several blocks.
    replicated_df = blocked_df.withColumn(
        "met", explode(sequence(lit(0), n_blocks - 1))
    )
    tile_key = concat_ws(
        ":", least("block", "met"), greatest("block", "met"), "group"
    ).alias("tile")
    tiles_df = replicated_df.select(
        "size", tile_key, "block", "met", "low", "high", "word", "n"
    )
    return map_group_batches(
        tiles_df,
        ["size", "tile"],
        [],
        _compare_tiles,
        "word string, n long, other string, other_n long",
    )


def _assign_blocking_groups(words: DataFrame, block_words: int) -> DataFrame:
    """Assign each word to every `group` that may contain a neighbour, with the group's word count as `members`.

    A group covers the pairs whose shorter word has `size` code points and whose edit position is in [`low`, `high`).
    """
    word, size, low, high = map(col, ("word", "size", "low", "high"))
    midpoint = shiftright(low + high, 1)
    halves = array(
        struct(low, midpoint.alias("high")), struct(midpoint.alias("low"), high)
    )
    blocking_key = concat_ws(
        ":", size, low, high, concat(F.left(word, low), F.right(word, size - high))
    )
    needs_split = (col("members") > block_words) & (high - low > 1)

    pending_df = words.select(
        word, "n", explode(array(length(word), length(word) - 1)).alias("size")
    )
    pending_df = pending_df.withColumns({"low": lit(0), "high": size})
    completed_dfs = []
    while not completed_dfs or not pending_df.isEmpty():
        split_df = (
            pending_df.select(word, "n", size, inline(halves))
            .filter(low < high)
            .withColumn("group", blocking_key)
        )
        groups_df = split_df.groupBy("group").agg(
            count("*").alias("members"), some(length(word) == size).alias("met")
        )
        groups_df = groups_df.filter("members > 1 AND met").drop("met")
        assigned_df = materialize(
            join_lookup(split_df, groups_df.hint("merge"), "group", "inner"),
            "spelling-groups",
        )
        completed_dfs.append(assigned_df.filter(~needs_split))
        pending_df = assigned_df.filter(needs_split)
    return union_all(completed_dfs)


def _compare_tiles(
    tiles: pa.RecordBatch, bounds: np.ndarray
) -> Iterator[ColumnMapping]:
    words = tiles["word"].to_pylist()
    lengths = pc.utf8_length(tiles["word"]).to_numpy()
    tile_ids = offsets_to_row_indices(bounds)
    size, block, paired_block, low, high = (
        tiles[name].to_numpy() for name in ("size", "block", "met", "low", "high")
    )
    pairs = []
    for batch in slice_by_size(row_sums(lengths, bounds), _SHARED_CODE_POINTS):
        start, stop = bounds[batch.start], bounds[batch.stop]
        shorter_rows = np.flatnonzero(lengths[start:stop] == size[start:stop])
        left = start + shorter_rows[:, None]
        right = np.arange(start, stop)
        prefix_lengths = _common_prefix_lengths(words[start:stop], shorter_rows)
        suffix_lengths = _common_prefix_lengths(
            [word[::-1] for word in words[start:stop]], shorter_rows
        )
        within_one_edit = (
            np.minimum(prefix_lengths, size[left])
            + np.minimum(suffix_lengths, size[left])
            >= lengths[right] - 1
        )
        # A pair can appear in several groups; to avoid duplicates, only the group covering its first mismatch emits it.
        edit_pos = np.minimum(prefix_lengths, size[left] - 1)
        owns_pair = (
            (tile_ids[left] == tile_ids[right])
            & (paired_block[left] == block[right])
            & (low[left] <= edit_pos)
            & (edit_pos < high[left])
        )
        rows, columns = np.nonzero(
            within_one_edit
            & owns_pair
            & ((lengths[right] > size[left]) | (left < right))
        )
        pairs.append([left[rows, 0], right[columns]])
    left_records, right_records = (
        tiles.take(indices) for indices in np.concatenate(pairs, axis=1)
    )
    yield {
        "word": left_records["word"],
        "n": left_records["n"],
        "other": right_records["word"],
        "other_n": right_records["n"],
    }


def _common_prefix_lengths(words: Sequence[str], rows: np.ndarray) -> np.ndarray:
    """Return the common prefix lengths, including padding, between the words at indices `rows` and all `words`."""
    padded = np.array(words, np.str_).view(np.uint32).reshape(len(words), -1)
    prefix_matches = np.ones((len(rows), len(words)), bool)
    lengths = np.zeros((len(rows), len(words)), np.int32)
    for code_points in np.ascontiguousarray(padded.T):
        prefix_matches &= code_points[rows, None] == code_points
        lengths += prefix_matches
    return lengths


def _resolve_roots(forms_df: DataFrame) -> DataFrame:
    """Find the `root` of each word that has a form, using pointer jumping.

    Counts grow geometrically along a chain, so chains are short, and each iteration halves their remaining length.
    """
    roots_df = forms_df.filter("form IS NOT NULL").select(
        "word", col("form").alias("root")
    )
    while True:
        joined_df = materialize(
            join_lookup(roots_df, roots_df.toDF("root", "further"), "root"), "roots"
        )
        roots_df = joined_df.select("word", coalesce("further", "root").alias("root"))
        if joined_df.filter("further IS NOT NULL").isEmpty():
            return roots_df
