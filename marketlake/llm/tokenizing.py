"""Text encoding with a `tokenizers` tokenizer, cached so that each distinct word is tokenized once."""

from __future__ import annotations

import json
import os
import string
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from marketlake.llm.arrays import lengths_to_offsets, from_binary, to_binary
from marketlake.llm.words import MemoCache

_ALPHANUMERIC, _PUNCTUATION, _BLANK, _OTHER = range(4)
_ASCII_CLASSES = {
    **dict.fromkeys(string.ascii_letters + string.digits, _ALPHANUMERIC),
    **dict.fromkeys(string.punctuation, _PUNCTUATION),
    **dict.fromkeys(string.whitespace, _BLANK),
}
_BYTE_CLASSES = bytes(_ASCII_CLASSES.get(chr(byte), _OTHER) for byte in range(256))
# Bytes that cannot start a whitespace character. Non-ASCII whitespace starts with C2, E1, E2 or E3 in UTF-8.
_IS_VISIBLE_CHAR_START = bytes(
    byte > 0x20 and byte not in b"\xc2\xe1\xe2\xe3" for byte in range(256)
)

_WORDS_PER_CALL = 256


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """Encode texts to the same token ids as tokenizing them whole. Special tokens are treated as plain text.

    A byte-level tokenizer never merges across pre-tokenizer boundaries, so texts are split at guaranteed boundaries
    and each distinct piece is encoded once. Other tokenizers receive the full texts.
    """

    def __init__(self, path: str) -> None:
        self._definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(self._definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
            "use_regex", True
        )
        self._by_piece = (
            is_byte_level
            and not pre_tokenizer["add_prefix_space"]
            and not config["normalizer"]
        )
        self._memo = MemoCache(pa.binary())

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated int32 token ids and the offsets of each text. Nulls are treated as empty."""
        texts = texts.fill_null("")
        if not self._by_piece:
            rows = [
                self._tokenizer.encode(text, add_special_tokens=False).ids
                for text in texts.to_pylist()
            ]
            return from_binary(
                pa.array(
                    [np.array(row, np.int32).tobytes() for row in rows], pa.binary()
                ),
                np.int32,
            )
        data, text_offsets = from_binary(texts)
        split_points = _find_safe_split_points(data, text_offsets)
        ids, id_offsets = from_binary(
            self._memo.apply(self._encode_pieces, to_binary(data, split_points)),
            np.int32,
        )
        return ids, id_offsets[np.searchsorted(split_points, text_offsets)]

    def _encode_pieces(self, pieces: list[str]) -> pa.Array:
        ids = [np.empty(0, np.int32)]
        counts = [np.empty(0, np.int64)]
        for start in range(0, len(pieces), _WORDS_PER_CALL):
            batch = pieces[start : start + _WORDS_PER_CALL]
            encoded = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoded.ids, np.int32))
            counts.append(np.bincount(encoded.word_ids, minlength=len(batch)))
        return to_binary(
            np.concatenate(ids), lengths_to_offsets(np.concatenate(counts))
        )


def _find_safe_split_points(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return split offsets at text boundaries, after ASCII words or punctuation runs, and before a leading space."""
    raw = data.tobytes()
    classes = np.frombuffer(raw.translate(_BYTE_CLASSES), np.uint8)
    is_split = np.zeros(len(data) + 1, bool)
    is_split[1:-1] = (classes[:-1] < classes[1:]) & (classes[1:] != _OTHER)
    is_split[:-2] |= (data[:-1] == ord(" ")) & np.frombuffer(
        raw.translate(_IS_VISIBLE_CHAR_START), bool
    )[1:]
    is_split[text_offsets] = True
    return np.flatnonzero(is_split)
