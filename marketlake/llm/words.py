"""Vectorized word splitting and hashing for Arrow text batches, without allocating a Python object per word."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    lit,
    make_valid_utf8,
    regexp_count,
)

from marketlake.llm.arrays import (
    GOLDEN_GAMMA,
    RaggedArray,
    lengths_to_offsets,
    distinct,
    from_binary,
    mix64,
    slice_by_size,
    ranges,
)
from marketlake.llm.memory import release_unused

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Lookup tables of word bytes: everything except ASCII whitespace, or only letters, digits and non-ASCII bytes.
NON_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))

# Small enough for a slice's intermediate arrays to fit in the CPU cache.
SLICE_BYTES = 1 << 19
# Each `MemoCache` call scans the whole cache, so use larger slices to amortize the cost.
CACHE_SLICE_BYTES = 3 << 20

_LANE_BYTES = 8
_LANE_MASKS = np.array(
    [(1 << 8 * width) - 1 for width in range(_LANE_BYTES + 1)], np.uint64
)


def word_count(text: Column) -> Column:
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def slice_texts_by_bytes(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> list[slice]:
    """Return contiguous slices of about `max_bytes` each, without splitting any text."""
    return slice_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy() + 64, max_bytes
    )


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about `max_bytes` in its `text` column."""
    for batch in batches:
        yield from (
            batch[part]
            for part in slice_texts_by_bytes(batch["text"], max_bytes)
            if batch.num_rows
        )
    release_unused()


def map_texts(
    text: Column,
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    max_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply `func` to slices of whole texts in an Arrow UDF, producing one value per text.

    Nulls become empty strings, and invalid UTF-8 bytes become the replacement character.
    """

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        values = [
            func(texts[part].fill_null(""))
            for part in slice_texts_by_bytes(texts, max_bytes)
        ]
        release_unused()
        return pa.concat_arrays(values)

    return arrow_udf(apply_in_slices, result_type)(make_valid_utf8(text))


class Words(NamedTuple):
    """The words of a text batch as 64-bit hashes and byte spans in `data`, where text `i` starts at `origins[i]`."""

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray
    origins: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def room(self) -> np.ndarray:
        """Return, for each word, the number of words remaining in its text, including itself."""
        return np.repeat(self.bounds[1:], self.counts) - np.arange(len(self.hashes))


def split_words(texts: pa.Array, alphabet: bytes = NON_SPACE) -> Words:
    """Split texts into words, defined as runs of bytes in `alphabet`. A null text has no words."""
    # Padding separates the texts, terminates their last line and allows a full 8-byte lane read at their last word.
    padding = "\n" * _LANE_BYTES
    data, text_offsets = from_binary(
        pc.binary_join_element_wise(texts.cast(pa.string()).fill_null(""), padding, "")
    )
    in_word = np.frombuffer(b"\0" + data.tobytes().translate(alphabet), bool)
    starts, ends = np.flatnonzero(in_word[1:] != in_word[:-1]).reshape(-1, 2).T.copy()
    return Words(
        hash_spans(data, starts, ends),
        np.searchsorted(starts, text_offsets),
        starts,
        ends,
        data,
        text_offsets,
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash byte ranges eight bytes at a time. At least seven bytes of `data` must follow the last range."""
    lanes = np.ndarray(max(len(data) - _LANE_BYTES + 1, 0), "<u8", data, strides=(1,))
    lengths = ends - starts
    hashes = (
        mix64(lanes[starts] & _LANE_MASKS[np.minimum(lengths, _LANE_BYTES)])
        + lengths.view(np.uint64) * GOLDEN_GAMMA
    )
    long_spans = np.flatnonzero(lengths > _LANE_BYTES)
    extra_lane_counts = (lengths[long_spans] - 1) // _LANE_BYTES
    span_ids = np.repeat(long_spans, extra_lane_counts)
    offsets = ranges(1, extra_lane_counts) * _LANE_BYTES
    extra_lanes = (
        lanes[starts[span_ids] + offsets]
        & _LANE_MASKS[np.minimum(lengths[span_ids] - offsets, _LANE_BYTES)]
    )
    hashes[long_spans] += np.add.reduceat(
        mix64(extra_lanes + offsets.view(np.uint64) * GOLDEN_GAMMA),
        lengths_to_offsets(extra_lane_counts)[:-1],
    )
    return hashes


def hash_windows(hashes: np.ndarray, offsets: Sequence[int]) -> np.ndarray:
    """Hash the words at `offsets` from each word. Use `Words.room` to drop windows that cross a text boundary."""
    padded = np.concatenate([hashes, np.zeros(max(offsets), np.uint64)])
    combined = np.zeros(len(hashes), np.uint64)
    for offset in offsets:
        combined *= GOLDEN_GAMMA
        combined += padded[offset : offset + len(hashes)]
    return mix64(combined)


def shingle_sets(texts: pa.Array, shingle_size: int) -> RaggedArray:
    """Return each text's distinct 64-bit shingle hashes, sorted. A text with too few words forms a single shingle."""
    words = split_words(pc.ascii_lower(texts))
    # Zero-pad after each text so that a short text's first window holds all its words and none from the next text.
    padding = shingle_size - 1
    starts = words.bounds[:-1] + padding * np.arange(len(texts))
    padded = np.zeros(len(words.hashes) + padding * len(texts), np.uint64)
    padded[ranges(starts, words.counts)] = words.hashes
    shingles = hash_windows(padded, range(shingle_size))
    counts = np.maximum(words.counts - padding, words.counts > 0)
    sets = [
        distinct(shingles[start : start + count])
        for start, count in zip(starts.tolist(), counts.tolist())
    ]
    return np.concatenate([shingles[:0], *sets]), lengths_to_offsets(
        np.fromiter(map(len, sets), int)
    )


class MemoCache:
    """Memoize a function of byte strings, caching up to `max_bytes` of keys so that frequent ones are computed once."""

    def __init__(self, value_type: pa.DataType, max_bytes: int = 12 << 20) -> None:
        self._keys = pa.array([], pa.binary())
        self._values = pa.array([], value_type)
        self._max_bytes = max_bytes

    def apply(
        self, func: Callable[[list[str]], pa.Array], inputs: pa.Array
    ) -> pa.Array:
        encoded = inputs.dictionary_encode()
        # Looking up the cached keys in the batch's dictionary needs a much smaller hash table than the reverse.
        batch_indices = (
            pc.index_in(self._keys, encoded.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(encoded.dictionary), -1, np.int32)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        misses = encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._keys) + np.arange(len(misses))
        computed = func(
            misses.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        )
        keys = pa.concat_arrays([self._keys, misses])
        values = pa.concat_arrays([self._values, computed])
        results = values.take(cache_indices).take(encoded.indices)
        # Frequent keys tend to appear early, so evict the newest entries first.
        num_retained = len(keys)
        while keys[:num_retained].nbytes > self._max_bytes and num_retained:
            num_retained = num_retained * 3 // 4
        self._keys, self._values = keys[:num_retained], values[:num_retained]
        # Arrow would otherwise retain the memory of every previous copy of the two arrays.
        release_unused()
        return results
