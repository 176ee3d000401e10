import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from marketlake.llm import arrays
from marketlake.llm.words import MemoCache, split_words, slice_texts_by_bytes
from tests.llm.support import words_of

deterministic_settings = settings(
    max_examples=200, deadline=None, database=None, derandomize=True
)


@given(st.lists(st.none() | st.text("ab\0é🚀 \n\x0b\x1c", max_size=60), max_size=6))
@deterministic_settings
def test_splits_words_and_hashes_match_only_for_equal_words(texts):
    words = split_words(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [word for text in texts for word in words_of(text)]
    assert [
        words.data[start:end].tobytes().decode()
        for start, end in zip(words.starts, words.ends)
    ] == expected
    assert words.counts.tolist() == [len(words_of(text)) for text in texts]
    assert (
        len(set(zip(expected, words.hashes)))
        == len(set(expected))
        == len(set(words.hashes))
    )


@given(
    st.lists(
        st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 300), max_size=8),
        max_size=5,
    )
)
@deterministic_settings
def test_packed_integers_round_trip(rows):
    values = np.array([value for row in rows for value in row], np.uint64)
    offsets = arrays.lengths_to_offsets([len(row) for row in rows])
    for pack, unpack in (
        (arrays.pack, arrays.unpack),
        (arrays.pack_steps, arrays.unpack_steps),
    ):
        unpacked, unpacked_offsets = unpack(pack(values, offsets))
        assert (unpacked.tolist(), unpacked_offsets.tolist()) == (
            values.tolist(),
            offsets.tolist(),
        )


def test_slices_cover_all_texts_without_splitting_any():
    texts = pa.array(["a" * 5000, None, *["b" * 300] * 9])
    slices = slice_texts_by_bytes(texts, 1000)
    assert pa.concat_arrays([texts[part] for part in slices]) == texts
    assert max(part.stop - part.start for part in slices) <= 4


def test_full_memo_cache_evicts_entries_and_returns_correct_results():
    cache_misses = []

    def compute_lengths(keys):
        cache_misses.extend(keys)
        return pa.array(map(len, keys), pa.int32())

    cache = MemoCache(pa.int32(), max_bytes=30)
    for keys in (["a", "bb", "a"], ["bb", "c" * 40, "a"], ["c" * 40, "a"], []):
        assert cache.apply(
            compute_lengths, pa.array(keys, pa.binary())
        ).to_pylist() == list(map(len, keys))
    assert cache_misses == ["a", "bb", "c" * 40, "c" * 40]
