"""Count the tokens a unigram tokenizer would produce, without materializing them."""

from __future__ import annotations

import math
from collections.abc import Iterable
from functools import cached_property
from heapq import merge
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from marketlake.execution import broadcast_object, repartition_small_input
from marketlake.llm.arrays import from_binary, row_sums, to_binary
from marketlake.llm.words import CACHE_SLICE_BYTES, MemoCache, map_texts

METASPACE_MARKER = "▁"
# Unigram tokenizers score an unknown character this far below the lowest-scoring piece.
UNKNOWN_PENALTY = 10.0


def read_pieces(model_file: str) -> list[tuple[str, float]]:
    """Read a SentencePiece model's pieces and scores, excluding control, unknown, byte and unused pieces."""
    model = SentencePieceProcessor(model_file=model_file)
    special_checks = model.is_control, model.is_unknown, model.is_byte, model.is_unused
    normal_ids = (
        piece_id
        for piece_id in range(len(model))
        if not any(check(piece_id) for check in special_checks)
    )
    return [
        (model.id_to_piece(piece_id), model.get_score(piece_id))
        for piece_id in normal_ids
    ]


class UnigramCounter:
    """Token counter matching the `tokenizers` Unigram model with byte fallback and a Metaspace pre-tokenizer.

    A word begins at the start of the text and at every space. Each word is segmented into the pieces with the highest
    total score, with ties at a position broken in favour of the longest last piece. A character that has no piece of
    its own can fall back to one token per byte.
    """

    def __init__(self, pieces: Iterable[tuple[str, float]]) -> None:
        self._scores = dict(pieces)
        self._characters = {piece for piece in self._scores if len(piece) == 1}
        self._unknown_score = min(self._scores.values()) - UNKNOWN_PENALTY
        self._memo = MemoCache(pa.int32())

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for piece, score in self._scores.items():
            automaton.add_word(piece, (len(piece), score, 1))
        automaton.make_automaton()
        return automaton

    def count(self, texts: pa.Array) -> pa.Array:
        data, text_offsets = from_binary(
            pc.replace_substring(texts, METASPACE_MARKER, " ")
        )
        is_boundary = np.append(data == ord(" "), True)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        counts = self._memo.apply(self._count_words, to_binary(data, word_offsets))
        return pa.array(
            row_sums(counts.to_numpy(), np.searchsorted(word_offsets, text_offsets))
        )

    def _count_words(self, words: list[str]) -> pa.Array:
        return pa.array(
            [
                self._viterbi(METASPACE_MARKER + word.removeprefix(" "))
                for word in words
            ],
            pa.int32(),
        )

    def _viterbi(self, word: str) -> int:
        # Matches are ordered by end position, then by descending length, so ties go to the longest piece.
        matches = self._automaton.iter(word)
        if not self._characters.issuperset(word):
            unknown_matches = [
                (position, (1, self._unknown_score, len(character.encode())))
                for position, character in enumerate(word)
                if character not in self._characters
            ]
            matches = merge(matches, unknown_matches, key=itemgetter(0))
        # Both lists are indexed by the position of a prefix's last character; index -1 represents the empty prefix.
        scores = [-math.inf] * len(word) + [0.0]
        counts = [0] * (len(word) + 1)
        for end, (length, score, n_tokens) in matches:
            total_score = scores[end - length] + score
            if total_score > scores[end]:
                scores[end], counts[end] = total_score, counts[end - length] + n_tokens
        return counts[-2]


def with_token_counts(
    documents: DataFrame, pieces: Iterable[tuple[str, float]]
) -> DataFrame:
    """Add `n_tokens`, the token count of each untruncated `text` under the unigram vocabulary `pieces`.

    Counting needs no shuffle. Null and empty texts have a count of 0, duplicate rows are all counted, and an existing
    `n_tokens` column is replaced. Empty input returns no rows. A very long text uses about four times its size in memory.
    """
    counter = broadcast_object(documents.sparkSession, UnigramCounter(pieces))
    counts = map_texts(
        col("text"), lambda texts: counter.value.count(texts), "long", CACHE_SLICE_BYTES
    )
    return repartition_small_input(documents).withColumn("n_tokens", counts)
