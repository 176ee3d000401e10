"""Detect licenses in documents by aligning their text with license templates using patience diff."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, get, lit
from pyspark.sql.pandas.types import from_arrow_type

from marketlake.execution import repartition_small_input
from marketlake.llm.arrays import offsets_to_row_indices
from marketlake.llm.license_texts import TEMPLATES
from marketlake.llm.patience import align
from marketlake.llm.words import ALPHANUMERIC, map_texts, split_words

_FILTER_BITS = 18


class Match(NamedTuple):
    """A template match spanning `first_word` to `last_word`, inclusive.

    `score` is the number of aligned words minus the number of missing and inserted words.
    """

    license: str
    coverage: float
    first_word: int
    last_word: int
    score: int


_MATCHES_TYPE = pa.list_(
    pa.struct(
        zip(
            Match._fields,
            [pa.string(), pa.float64(), pa.int64(), pa.int64(), pa.int64()],
        )
    )
)


class LicenseScanner:
    """Finds text spans that align with at least `min_coverage` of a template's words.

    Words are case-insensitive alphanumeric tokens. Alignment uses a sliding window of three template lengths with a
    stride of one template length, so a notice is found even if its words recur elsewhere or insertions double its
    length. A bag-of-words prefilter skips texts and windows that cannot reach the required coverage. Template phrases
    in square brackets, such as a name or version, must also appear verbatim within the aligned span.
    """

    def __init__(
        self, templates: Mapping[str, Sequence[str]], min_coverage: float
    ) -> None:
        named_templates = [
            (name, template)
            for name, variants in templates.items()
            for template in variants
        ]
        words = split_words(
            pc.utf8_lower(
                pa.array([template for _, template in named_templates], pa.string())
            ),
            ALPHANUMERIC,
        )
        if not named_templates or not words.counts.all():
            raise ValueError("there must be templates, and each must have words")
        self._names = [name for name, _ in named_templates]
        self._vocabulary, token_ids = np.unique(words.hashes, return_inverse=True)
        self._templates = np.split(token_ids, words.bounds[1:-1])
        self._bags = [
            np.unique(template, return_counts=True) for template in self._templates
        ]
        self._required = np.maximum(
            np.ceil(np.round(min_coverage * words.counts, 9)), 1
        )
        self._filter = np.zeros(1 << _FILTER_BITS, bool)
        self._filter[self._vocabulary >> 64 - _FILTER_BITS] = True
        self._phrases = [
            list(map(self._codes_of, re.findall(r"\[(.*?)]", template)))
            for _, template in named_templates
        ]

    def scan(self, texts: pa.Array) -> pa.Array:
        """Return each text's matches by descending score, keeping only the best of any overlapping matches."""
        words = split_words(pc.utf8_lower(texts), ALPHANUMERIC)
        token_ids = self._encode(words.hashes)
        term_counts = _bincount_2d(
            offsets_to_row_indices(words.bounds),
            token_ids,
            (len(texts), len(self._vocabulary) + 1),
        )
        matches: list[set[Match]] = [set() for _ in range(len(texts))]
        for template_idx, (unique_ids, counts) in enumerate(self._bags):
            for row in np.flatnonzero(
                np.minimum(term_counts[:, unique_ids], counts).sum(axis=1)
                >= self._required[template_idx]
            ):
                matches[row].update(
                    self._matches(
                        token_ids[words.bounds[row] : words.bounds[row + 1]],
                        template_idx,
                    )
                )
        return pa.array(map(_select_best_non_overlapping, matches), _MATCHES_TYPE)

    def _codes_of(self, phrase: str) -> list[int]:
        return self._encode(
            split_words(pc.utf8_lower(pa.array([phrase])), ALPHANUMERIC).hashes
        ).tolist()

    def _encode(self, hashes: np.ndarray) -> np.ndarray:
        """Map word hashes to token ids in the template vocabulary. Unknown words get the id `len(vocabulary)`."""
        token_ids = np.full(len(hashes), len(self._vocabulary))
        candidates = np.flatnonzero(
            self._filter[(hashes >> 64 - _FILTER_BITS).view(np.int64)]
        )
        vocab_indices = np.searchsorted(self._vocabulary, hashes[candidates])
        is_known = (
            self._vocabulary.take(vocab_indices, mode="clip") == hashes[candidates]
        )
        token_ids[candidates[is_known]] = vocab_indices[is_known]
        return token_ids

    def _matches(self, token_ids: np.ndarray, template_idx: int) -> Iterator[Match]:
        template, (unique_ids, counts) = (
            self._templates[template_idx].tolist(),
            self._bags[template_idx],
        )
        length = len(template)
        min_aligned = self._required[template_idx]
        positions = np.flatnonzero(np.isin(token_ids, unique_ids, kind="table"))
        shape = len(token_ids) // length + 3, len(unique_ids)
        chunk_counts = _bincount_2d(
            positions // length,
            np.searchsorted(unique_ids, token_ids[positions]),
            shape,
        )
        window_overlaps = np.minimum(
            chunk_counts[:-2] + chunk_counts[1:-1] + chunk_counts[2:], counts
        ).sum(axis=1)
        for start in (np.flatnonzero(window_overlaps >= min_aligned) * length).tolist():
            pairs = align(token_ids[start : start + 3 * length].tolist(), template)
            if len(pairs) < min_aligned:
                continue
            first, last = start + pairs[0][0], start + pairs[-1][0]
            if all(
                _contains_phrase(token_ids[first : last + 1].tolist(), phrase)
                for phrase in self._phrases[template_idx]
            ):
                score = (
                    len(pairs) - (length - len(pairs)) - (last + 1 - first - len(pairs))
                )
                yield Match(
                    self._names[template_idx], len(pairs) / length, first, last, score
                )


def with_licenses(
    documents: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Scan the full `text` and add `license_matches` (see `Match`), plus the best match's `license` and `coverage`.

    Ties are broken by license name, then by position. Texts with no match, including null and empty ones, get a null
    license and coverage 0. Existing columns with these three names are overwritten, and empty input gives empty output.

    The scan needs no shuffle, and duplicate rows are scanned independently. Long texts are not chunked; scanning one
    takes about eight times its size in memory.
    """
    scanner = LicenseScanner(templates, min_coverage)
    matches = map_texts(
        col("text"), scanner.scan, from_arrow_type(_MATCHES_TYPE).simpleString()
    )
    best_match = get("license_matches", 0)
    scanned = repartition_small_input(documents).withColumn("license_matches", matches)
    return scanned.withColumns(
        {
            "license": best_match["license"],
            "coverage": coalesce(best_match["coverage"], lit(0.0)),
        }
    )


def _contains_phrase(token_ids: list[int], phrase: list[int]) -> bool:
    return any(
        token_ids[start : start + len(phrase)] == phrase
        for start in range(len(token_ids))
    )


def _bincount_2d(
    rows: np.ndarray, columns: np.ndarray, shape: tuple[int, int]
) -> np.ndarray:
    return np.bincount(
        rows * shape[1] + columns, minlength=shape[0] * shape[1]
    ).reshape(shape)


def _select_best_non_overlapping(matches: Iterable[Match]) -> list[Match]:
    selected, covered_positions = [], set()
    for match in sorted(
        matches,
        key=lambda match: (
            -match.score,
            match.license,
            match.first_word,
            match.last_word,
        ),
    ):
        span = range(match.first_word, match.last_word + 1)
        if covered_positions.isdisjoint(span):
            selected.append(match)
            covered_positions.update(span)
    return selected
