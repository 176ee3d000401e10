"""A small byte-level convolutional network for text classification, in NumPy.

Each text is split into overlapping chunks, and each chunk passes through a convolution, max pooling and a hidden
layer. The resulting features are averaged over all chunks to produce one probability per text.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from marketlake.llm.arrays import (
    lengths_to_offsets,
    from_binary,
    ranges,
    offsets_to_row_indices,
)

CHUNK_BYTES = 128
CHUNK_STRIDE = 120

# Pads texts shorter than one chunk. This byte never occurs in valid UTF-8.
_PAD_BYTE = 0xFF
_CHUNK_BATCH_SIZE = 16


def split_into_chunks(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a byte matrix of chunks and each text's offsets into it. A text's last chunk is aligned to its end."""
    data, byte_offsets = from_binary(texts)
    lengths = np.diff(byte_offsets)
    last_start = np.maximum(lengths - CHUNK_BYTES, 0)
    bounds = lengths_to_offsets(1 - (-last_start // CHUNK_STRIDE))
    text_idx = offsets_to_row_indices(bounds)
    starts = byte_offsets[text_idx] + np.minimum(
        ranges(0, np.diff(bounds)) * CHUNK_STRIDE, last_start[text_idx]
    )
    chunks = sliding_window_view(np.pad(data, (0, CHUNK_BYTES)), CHUNK_BYTES)[starts]
    short_idx = np.flatnonzero(lengths[text_idx] < CHUNK_BYTES)
    chunks[short_idx] = np.where(
        np.arange(CHUNK_BYTES) < lengths[text_idx[short_idx], None],
        chunks[short_idx],
        _PAD_BYTE,
    )
    return chunks, bounds


class ByteCnn(NamedTuple):
    """Model weights. Convolution over one-hot bytes reduces to a sum of lookups in `filters[offset, byte, filter]`."""

    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        chunks, bounds = split_into_chunks(texts)
        pooled = np.empty((len(chunks), self.filters.shape[2]), np.float32)
        for start in range(0, len(chunks), _CHUNK_BATCH_SIZE):
            batch = slice(start, start + _CHUNK_BATCH_SIZE)
            self.convolve(chunks[batch]).max(axis=0, out=pooled[batch])
        logit_sums = np.add.reduceat(
            self._features(pooled) @ self.output, bounds[:-1], dtype=np.float64
        )
        return _sigmoid(logit_sums / np.diff(bounds) + self.output_bias)

    def convolve(self, chunks: np.ndarray) -> np.ndarray:
        """Return the filter activations, indexed by `[position, chunk, filter]`."""
        byte_ids = chunks.T.astype(np.intp, order="C")
        n_positions = len(byte_ids) - len(self.filters) + 1
        activations = self.filters[0].take(byte_ids[:n_positions], axis=0)
        for offset, table in enumerate(self.filters[1:], 1):
            activations += table.take(byte_ids[offset : offset + n_positions], axis=0)
        return activations

    def gradients(self, chunks: np.ndarray, labels: np.ndarray) -> ByteCnn:
        """Compute the gradients of the mean log loss. `chunks` must have an equal count per text, in label order."""
        chunks_per_text = len(chunks) // len(labels)
        activations = self.convolve(chunks)
        pooled = activations.max(axis=0)
        features = self._features(pooled)
        logits = (features @ self.output).reshape(-1, chunks_per_text).mean(
            axis=1
        ) + self.output_bias
        grad_logits = np.repeat(
            (_sigmoid(logits) - labels) / len(chunks), chunks_per_text
        )

        grad_hidden = np.outer(grad_logits, self.output) * (features > 0)
        grad_pooled = (grad_hidden @ self.hidden.T).ravel()
        # Max pooling propagates gradients only to the bytes in each filter's highest-activation window.
        max_positions = (activations == pooled).argmax(axis=0)
        width, n_bytes, n_filters = self.filters.shape
        grad_filters = np.empty_like(self.filters)
        for offset in range(width):
            flat_idx = np.take_along_axis(
                chunks, max_positions + offset, axis=1
            ).astype(int) * n_filters + np.arange(n_filters)
            grad_filters[offset] = np.bincount(
                flat_idx.ravel(), grad_pooled, n_bytes * n_filters
            ).reshape(n_bytes, -1)
        return ByteCnn(
            grad_filters,
            pooled.T @ grad_hidden,
            grad_hidden.sum(0),
            grad_logits @ features,
            grad_logits.sum(keepdims=True),
        )

    def _features(self, pooled: np.ndarray) -> np.ndarray:
        return np.maximum(pooled @ self.hidden + self.hidden_bias, 0)


@dataclass(frozen=True)
class TrainingConfig:
    """Model architecture and AdamW hyperparameters. Training is deterministic for a given seed."""

    filter_width: int = 4
    n_filters: int = 32
    n_hidden: int = 32
    steps: int = 500
    texts_per_step: int = 64
    chunks_per_text: int = 3
    learning_rate: float = 0.01
    weight_decay: float = 0.05
    seed: int = 0

    def fit(
        self, chunks: np.ndarray, bounds: np.ndarray, labels: np.ndarray
    ) -> ByteCnn:
        """Train a model on chunked texts labelled 0 or 1. With no training data, the model always predicts 0.5."""
        rng = np.random.default_rng(self.seed)
        model = self._untrained(rng)
        if not len(labels):
            return model
        # Pooled activations are all positive. Center them so the hidden units start near their ReLU threshold.
        mean_activation = (
            model.convolve(rng.choice(chunks, 256)).max(axis=0).mean(axis=0)
        )
        model.filters[0] -= mean_activation

        first_moments, second_moments = (
            [np.zeros_like(weights) for weights in model] for _ in range(2)
        )
        for step in range(1, self.steps + 1):
            batch_idx = rng.integers(len(labels), size=self.texts_per_step)
            text_idx = np.repeat(batch_idx, self.chunks_per_text)
            gradients = model.gradients(
                chunks[rng.integers(bounds[text_idx], bounds[text_idx + 1])],
                labels[batch_idx],
            )
            lr = self.learning_rate * min(1, 2 * (1 - step / self.steps))
            for weights, gradient, first_moment, second_moment in zip(
                model, gradients, first_moments, second_moments
            ):
                first_moment += 0.1 * (gradient - first_moment)
                second_moment += 0.01 * (gradient**2 - second_moment)
                update = (
                    first_moment
                    / (1 - 0.9**step)
                    / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-6)
                )
                weights -= lr * (update + self.weight_decay * weights)
        return model

    def _untrained(self, rng: np.random.Generator) -> ByteCnn:
        def sample_normal(std: float, *shape: int) -> np.ndarray:
            return rng.normal(0, std, shape).astype(np.float32)

        return ByteCnn(
            filters=sample_normal(
                self.filter_width**-0.5, self.filter_width, 256, self.n_filters
            ),
            hidden=sample_normal(self.n_filters**-0.5, self.n_filters, self.n_hidden),
            hidden_bias=np.zeros(self.n_hidden, np.float32),
            output=np.zeros(self.n_hidden, np.float32),
            output_bias=np.zeros(1, np.float32),
        )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
