"""Tokenize a chunk of texts by encoding each distinct word only once, which cuts the work to a quarter for prose."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillcast.llm.texts import pack_binary_array, unpack_binary_array
from tillcast.llm.vocabularies import Vocabulary

_WORDS_PER_CALL, _WORDS_PER_BATCH = 1024, 1 << 15
# Prepended to each tokenizer input so that the first real word is encoded like any other.
_SENTINEL_PREFIX = b" ."


def encode_texts(
    texts: Sequence[bytes], vocabs: Sequence[Vocabulary], id_type: np.dtype
) -> Iterator[list[pa.Array]]:
    """Yield one array of packed token ids per vocabulary for each batch of texts.

    Each text is encoded with a leading space. Texts that are empty or do not round-trip get no ids.
    """
    by_word = all(vocab.splits_words for vocab in vocabs)
    words, text_offsets = _dictionary_encode_words(texts, by_word)
    encoded = [_encode_words(words.dictionary, vocab, by_word) for vocab in vocabs]
    failed_round_trip = np.any([sizes == 0 for _, sizes in encoded], axis=0)
    lookups = [pack_binary_array(ids.astype(id_type), sizes) for ids, sizes in encoded]
    batch_starts = np.flatnonzero(
        np.diff(text_offsets[:-1] // _WORDS_PER_BATCH, prepend=-1)
    )
    for start, end in pairwise([*batch_starts, len(texts)]):
        word_idx = words.indices[text_offsets[start] : text_offsets[end]].to_numpy()
        text_idx = np.repeat(
            np.arange(end - start), np.diff(text_offsets[start : end + 1])
        )
        is_valid = ~np.isin(text_idx, text_idx[failed_round_trip[word_idx]])
        offsets = np.searchsorted(
            text_idx[is_valid], np.arange(end - start + 1)
        ).astype(np.int32)
        yield [
            pc.binary_join(
                pa.ListArray.from_arrays(offsets, lookup.take(word_idx[is_valid])), b""
            )
            for lookup in lookups
        ]


def _dictionary_encode_words(
    texts: Sequence[bytes], by_word: bool
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the dictionary-encoded words, including leading whitespace, and the index of each text's first word."""
    data = np.frombuffer(b" ".join([b"", *filter(None, texts)]), np.uint8)
    text_offsets = np.cumsum([0, *(len(text) + bool(text) for text in texts)])
    is_boundary = (
        _follows_visible_char(data) & np.append(data == ord(" "), False) & by_word
    )
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    return pack_binary_array(
        data, np.diff(word_offsets)
    ).dictionary_encode(), np.searchsorted(word_offsets, text_offsets)


def _follows_visible_char(data: np.ndarray) -> np.ndarray:
    """Return whether each offset, including the end, follows visible ASCII or a character from U+00C0 to U+07FF."""
    padded = np.pad(data, (2, 0))
    lead, last = padded[:-1], padded[1:]
    return (last > 0x20) & (last < 0x7F) | (lead >= 0xC3) & (lead <= 0xDF) & (
        last >= 0x80
    )


def _encode_words(
    words: pa.Array, vocab: Vocabulary, can_concat: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of all words and the token count of each word."""
    data, offsets = unpack_binary_array(words)
    is_boundary = ~(_follows_visible_char(data)[offsets] & can_concat)
    is_boundary[::_WORDS_PER_CALL] = is_boundary[-1] = True
    runs = (
        offsets[start : end + 1] for start, end in pairwise(np.flatnonzero(is_boundary))
    )
    results = [
        np.empty((2, 0), int),
        *(result for run in runs for result in _encode_run(data, run, vocab)),
    ]
    return tuple(map(np.concatenate, zip(*results)))


def _encode_run(
    data: np.ndarray, offsets: np.ndarray, vocab: Vocabulary
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Encode adjacent words in one call. If the round trip fails, bisect to find the failing words, which get no ids."""
    text = _SENTINEL_PREFIX + data[offsets[0] : offsets[-1]].tobytes()
    ids = vocab.encode(text[1:].decode(errors="replace"))
    decoded, token_offsets = unpack_binary_array(vocab.token_bytes.take(ids))
    if decoded.tobytes() == text:
        first_tokens = np.searchsorted(
            token_offsets, offsets - offsets[0] + len(_SENTINEL_PREFIX)
        )
        yield ids[first_tokens[0] :], np.diff(first_tokens)
    elif len(offsets) == 2:
        yield ids[:0], np.zeros(1, int)
    else:
        for half in (offsets[: len(offsets) // 2 + 1], offsets[len(offsets) // 2 :]):
            yield from _encode_run(data, half, vocab)
