"""A stub sentence embedding model for tests: a word-level tokenizer and an ONNX embedding lookup graph."""

from pathlib import Path

import numpy as np
from tokenizers import Tokenizer, models, pre_tokenizers

from marketlake.schemas import EMBEDDING_DIM

FLOAT, INT64 = 1, 7


def write_tiny_model(model_dir: Path, vocab: list[str]) -> dict[str, np.ndarray]:
    """Write `tokenizer.json` and `model.onnx`, and return each word's vector."""
    model_dir.mkdir()
    tokenizer = Tokenizer(
        models.WordLevel(
            {word: token_id for token_id, word in enumerate(vocab)}, vocab[0]
        )
    )
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    tokenizer.save(str(model_dir / "tokenizer.json"))

    vectors = (
        np.random.default_rng(0).normal(size=(len(vocab), EMBEDDING_DIM)).astype("<f4")
    )
    # Each tuple is (field number, value), using the field numbers from the ONNX protobuf schema.
    gather_node = _encode_message(
        (1, b"vectors"), (1, b"input_ids"), (2, b"states"), (4, b"Gather")
    )
    weights = _encode_message(
        (1, len(vocab)),
        (1, EMBEDDING_DIM),
        (2, FLOAT),
        (8, b"vectors"),
        (9, vectors.tobytes()),
    )
    io_fields = (11, _encode_tensor(b"input_ids", INT64)), (
        12,
        _encode_tensor(b"states", FLOAT),
    )
    graph = _encode_message((1, gather_node), (2, b"tiny"), (5, weights), *io_fields)
    (model_dir / "model.onnx").write_bytes(
        _encode_message((1, 8), (7, graph), (8, _encode_message((2, 13))))
    )
    return dict(zip(vocab, vectors))


def _encode_tensor(name: bytes, element_type: int) -> bytes:
    return _encode_message(
        (1, name), (2, _encode_message((1, _encode_message((1, element_type)))))
    )


def _encode_message(*fields: tuple[int, int | bytes]) -> bytes:
    return b"".join(
        (
            _encode_varint(field_number << 3) + _encode_varint(value)
            if isinstance(value, int)
            else _encode_varint(field_number << 3 | 2)
            + _encode_varint(len(value))
            + value
        )
        for field_number, value in fields
    )


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )
