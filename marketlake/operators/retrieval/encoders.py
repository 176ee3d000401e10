"""Text embedding with pluggable encoders."""

from __future__ import annotations

import hashlib
import logging
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import batched
from pathlib import PurePath
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, conv, sha2, substring

from marketlake.functions.vectors import from_matrix, l2_normalize_rows
from marketlake.schemas import EMBEDDING_DIM

# Config key for a directory, present on every executor, with a sentence model's `model.onnx` and `tokenizer.json`.
MODEL_DIR_KEY = "spark.marketlake.encoder.modelDir"

_MAX_WORD_WEIGHT = 8
# Limits for one model call. Inference needs many times the memory of the input texts and their vectors.
_MAX_BATCH_TEXTS = 256
_MAX_BATCH_BYTES = 1 << 20
# Duplicate texts within this many rows share one inference, so at most half as many vectors are cached for reuse.
_DEDUP_WINDOW_SIZE = 10_000

log = logging.getLogger(__name__)


class Encoder(Protocol):
    """A lightweight, picklable model specification. `name` is stored alongside the vectors it produces."""

    name: str

    def load(self) -> Callable[[list[str]], np.ndarray]:
        """Return a function that maps n texts to an n x 384 matrix. Called once per task."""


@dataclass(frozen=True)
class HashEncoder:
    """Random normal vectors seeded by the text's SHA-256. Identical texts match, but the vectors have no semantics."""

    name: str = "sha256-normal-384"

    def load(self) -> Callable[[list[str]], np.ndarray]:
        rng = np.random.RandomState()

        def sample_vector(text: str) -> np.ndarray:
            rng.seed(int(hashlib.sha256(text.encode()).hexdigest()[:8], 16))
            return rng.standard_normal(EMBEDDING_DIM)

        return lambda texts: np.array([sample_vector(text) for text in texts])

    @staticmethod
    def seed(text: Column | str) -> Column:
        """Return the random seed used to generate a text's vector."""
        return conv(substring(sha2(text, 256), 1, 8), 16, 10).cast("bigint")


@dataclass(frozen=True)
class WordEncoder:
    """Bag-of-words feature hashing (Weinberger et al., 2009), where similarity reflects word overlap.

    Requires no model. Words are weighted by length, since longer words tend to be rarer.
    """

    name: str = "hashed-words-384"

    def load(self) -> Callable[[list[str]], np.ndarray]:
        return _hash_word_features


def _hash_word_features(texts: list[str]) -> np.ndarray:
    token_lists = pc.utf8_split_whitespace(pa.array(texts, pa.large_string()))
    tokens = pc.list_flatten(token_lists).dictionary_encode()
    words = pc.replace_substring_regex(
        pc.utf8_lower(tokens.dictionary), r"[^\pL\pN]+", ""
    )
    hashes = np.array(
        [zlib.crc32(word.encode()) for word in words.to_pylist()], dtype=np.int64
    )
    weights = np.minimum(pc.utf8_length(words).to_numpy(), _MAX_WORD_WEIGHT) * np.where(
        hashes >> 31, 1, -1
    )
    rows = pc.list_parent_indices(token_lists).to_numpy()
    word_ids = tokens.indices.to_numpy()
    sums = np.bincount(
        rows * EMBEDDING_DIM + hashes[word_ids] % EMBEDDING_DIM,
        weights[word_ids],
        len(texts) * EMBEDDING_DIM,
    )
    vectors = sums.reshape(-1, EMBEDDING_DIM)
    # A text with no words still needs a non-zero vector so that it can be normalized.
    vectors[~vectors.any(axis=1)] = 1
    return vectors


@dataclass(frozen=True)
class OnnxEncoder:
    """A pretrained sentence model exported to ONNX, such as MiniLM, with mean pooling over the tokens.

    Texts longer than `max_tokens` are split into windows that are pooled together, so nothing is truncated.
    """

    model_dir: str
    max_tokens: int = 256
    windows_per_run: int = 32

    @property
    def name(self) -> str:
        return PurePath(self.model_dir).name

    def load(self) -> Callable[[list[str]], np.ndarray]:
        # Optional dependencies, needed only where this encoder runs.
        import onnxruntime
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(f"{self.model_dir}/tokenizer.json")
        tokenizer.no_padding()
        tokenizer.enable_truncation(self.max_tokens)
        options = onnxruntime.SessionOptions()
        # Spark already runs one task per core.
        options.intra_op_num_threads = 1
        model = onnxruntime.InferenceSession(f"{self.model_dir}/model.onnx", options)

        def encode_texts(texts: list[str]) -> np.ndarray:
            encodings = enumerate(tokenizer.encode_batch(texts))
            windows = [
                (row, window.ids)
                for row, encoding in encodings
                for window in (encoding, *encoding.overflowing)
            ]
            sums = np.zeros((len(texts), EMBEDDING_DIM))
            # Batch windows of similar length together to minimize padding.
            for batch in batched(
                sorted(windows, key=lambda window: len(window[1])), self.windows_per_run
            ):
                rows, token_ids = zip(*batch)
                np.add.at(sums, list(rows), _sum_token_embeddings(model, token_ids))
            return sums

        return encode_texts


def _sum_token_embeddings(model, token_ids: tuple[list[int], ...]) -> np.ndarray:
    lengths = np.array([len(ids) for ids in token_ids])
    mask = np.arange(max(lengths.max(), 1)) < lengths[:, None]
    padded = np.zeros(mask.shape, dtype=np.int64)
    padded[mask] = np.concatenate(token_ids)
    feeds = {
        "input_ids": padded,
        "attention_mask": mask.astype(np.int64),
        "token_type_ids": np.zeros_like(padded),
    }
    hidden_states = model.run(
        None,
        {
            model_input.name: feeds[model_input.name]
            for model_input in model.get_inputs()
        },
    )[0]
    return np.einsum("wt,wtv->wv", mask.astype(hidden_states.dtype), hidden_states)


def get_configured_encoder(spark: SparkSession) -> Encoder:
    """Return the sentence model set in the Spark config, falling back to `WordEncoder`."""
    model_dir = spark.conf.get(MODEL_DIR_KEY, None)
    if model_dir:
        return OnnxEncoder(model_dir)
    log.warning(
        "%s is not set: texts are compared by their words, not by a sentence model",
        MODEL_DIR_KEY,
    )
    return WordEncoder()


def encode_text(text: Column | str, encoder: Encoder) -> Column:
    """Embed text as a unit vector. Null text yields null without inference; invalid model output fails the job.

    Besides the input batch, a task holds only the working memory for one model call and the vectors cached for
    upcoming duplicates. Neither grows with the task's row count or the session's Arrow batch size.
    """

    @arrow_udf("array<float>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = encoder.load()
        for texts in batches:
            for start in range(0, len(texts), _DEDUP_WINDOW_SIZE):
                yield from _encode_window(
                    texts.slice(start, _DEDUP_WINDOW_SIZE), model, encoder.name
                )

    return encode(text)


def _encode_window(
    texts: pa.Array, model: Callable[[list[str]], np.ndarray], encoder_name: str
) -> Iterator[pa.Array]:
    # Duplicate stories are common, so encode each distinct text once and cache its vector until its last occurrence.
    distinct = texts.dictionary_encode()
    last_row = {code: row for row, code in enumerate(distinct.indices.to_pylist())}
    cache: dict[int, np.ndarray] = {}
    for batch_slice in _iter_batch_slices(texts):
        batch_codes = distinct.indices[batch_slice].dictionary_encode()
        codes = batch_codes.dictionary.to_pylist()
        if uncached := [code for code in codes if code not in cache]:
            vectors = np.asarray(model(distinct.dictionary.take(uncached).to_pylist()))
            if (
                vectors.shape != (len(uncached), EMBEDDING_DIM)
                or not np.isfinite(vectors).all()
            ):
                raise ValueError(
                    f"encoder {encoder_name} must give {EMBEDDING_DIM} finite values per text"
                )
            # Copy each row, since a view would keep the whole matrix in memory.
            cache.update(
                (code, vector.astype(np.float32))
                for code, vector in zip(uncached, l2_normalize_rows(vectors))
            )
        unit_vectors = [
            cache.pop(code) if last_row[code] < batch_slice.stop else cache[code]
            for code in codes
        ]
        yield from_matrix(np.reshape(unit_vectors, (-1, EMBEDDING_DIM))).take(
            batch_codes.indices
        )


def _iter_batch_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield slices of `texts` that fit the limits of one model call. An oversized text gets its own slice."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    start = 0
    while start < len(sizes):
        num_within_limit = np.count_nonzero(
            sizes[start : start + _MAX_BATCH_TEXTS].cumsum() <= _MAX_BATCH_BYTES
        )
        stop = start + max(int(num_within_limit), 1)
        yield slice(start, stop)
        start = stop
