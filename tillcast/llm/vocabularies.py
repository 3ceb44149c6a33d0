"""Tokenizer wrappers that map each token to its bytes, so the output of two tokenizers can be aligned.

Each wrapper holds its model file's contents and is serialized with the tasks, so only the driver needs the file. Both
types encode text with a leading space, add no special tokens, and treat special-token strings as plain text.
``token_bytes`` holds the bytes of every token id. ``splits_words`` is true if splitting a text between a visible
character and a following space leaves its tokenization unchanged.
"""

from __future__ import annotations

import json
import os
import re
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa

# Byte-level vocabularies map these bytes to their Latin-1 characters, and all other bytes to code points from U+0100.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


class ByteLevelVocabulary:
    """A byte-level tokenizer loaded from a Tokenizers ``.json`` file."""

    def __init__(self, model: bytes):
        self._model = model
        config = json.loads(model)
        to_latin_1 = dict(
            enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)), 0x100)
        )
        added_tokens = {
            token["id"]: token["content"].encode() for token in config["added_tokens"]
        }
        vocab_entries = (
            (token_id, token)
            for token, token_id in config["model"]["vocab"].items()
            if token_id not in added_tokens
        )
        bytes_by_id = {
            token_id: token.translate(to_latin_1).encode("latin-1")
            for token_id, token in vocab_entries
        } | added_tokens
        self.token_bytes = pa.array(
            [bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 1)]
        )
        pre_tokenizer = config["pre_tokenizer"] or {}
        uses_regex = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
            "use_regex", True
        )
        has_no_preprocessing = not config["normalizer"] and all(
            token["special"] for token in config["added_tokens"]
        )
        self.splits_words = uses_regex and has_no_preprocessing

    def encode(self, text: str) -> np.ndarray:
        """Return the token ids of ``text`` with a leading space."""
        (encoding,) = self._tokenizer.encode_batch_fast(
            [" " + text], add_special_tokens=False
        )
        return np.array(encoding.ids, int)

    def __getstate__(self) -> dict:
        """Exclude the loaded tokenizer: pickling loses its special-token setting, so each task loads its own."""
        return {
            name: value for name, value in vars(self).items() if name != "_tokenizer"
        }

    @cached_property
    def _tokenizer(self):
        from tokenizers import Tokenizer

        # Spark allocates one core per task, so the library's thread pool would only cause contention.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_buffer(self._model)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = True
        return tokenizer


class PieceVocabulary:
    """A tokenizer loaded from a SentencePiece ``.model`` file. SentencePiece adds the leading space itself."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self._pieces = SentencePieceProcessor(model_proto=model)
        tokens = [
            (
                bytes([int(piece[1:-1], 16)])
                if self._pieces.is_byte(token_id)
                else piece.replace("\N{LOWER ONE EIGHTH BLOCK}", " ")
            )
            for token_id, piece in enumerate(
                map(self._pieces.id_to_piece, range(len(self._pieces)))
            )
        ]
        self.token_bytes = pa.array(tokens, pa.binary())
        self.splits_words = not any(
            re.search(b"[^ ] ", token) for token in self.token_bytes.to_pylist()
        )

    def encode(self, text: str) -> np.ndarray:
        """Return the token ids of ``text`` with a leading space."""
        return np.array(self._pieces.encode(text), int)


Vocabulary = ByteLevelVocabulary | PieceVocabulary

_VOCABULARY_BY_SUFFIX = {".json": ByteLevelVocabulary, ".model": PieceVocabulary}


def load_vocabulary(path: str) -> Vocabulary:
    """Load a tokenizer from ``path``. Only the library for that file type needs to be installed."""
    if Path(path).suffix not in _VOCABULARY_BY_SUFFIX:
        raise ValueError(
            f"A tokenizer file ends in {' or '.join(_VOCABULARY_BY_SUFFIX)}: {path}"
        )
    return _VOCABULARY_BY_SUFFIX[Path(path).suffix](Path(path).read_bytes())
