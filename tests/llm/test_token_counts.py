"""Test that cached token counts match the tokenizer libraries and that only distinct cache misses are encoded."""

from __future__ import annotations

import os
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.helpers import rows
from tests.llm.corpora import documents, random_text, with_conflicting_columns
from tillcast.llm import rows as row_joins
from tillcast.llm.token_counts import (
    NORMALIZED_NEWLINES_SQL,
    TokenCounter,
    count_tokens,
)

pytestmark = pytest.mark.usefixtures("spark")

EDGE_CASE_DOCS = [
    (1, None),
    (2, ""),
    (3, "  two\r\n words "),
    (4, "<s> <|endoftext|> 😀\0"),
    (5, "a"),
    (5, "a"),
    (None, "b"),
]


def tokenizer_path(name: str = "piece_bpe_32k.model") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def cached_batch_sizes(cache_dir: Path) -> list[int]:
    return sorted(
        pq.read_table(marker.parent).num_rows
        for marker in cache_dir.glob("*/*/_SUCCESS")
    )


@pytest.mark.parametrize(
    "name, most_broadcast", [("piece_bpe_32k.model", 100), ("byte_bpe_50k.json", 0)]
)
def test_counts_match_tokenizer_library(tmp_path, monkeypatch, name, most_broadcast):
    monkeypatch.setattr(row_joins, "MOST_BROADCAST_ROWS", most_broadcast)
    path = tokenizer_path(name)
    records = [*EDGE_CASE_DOCS, (9, random_text(random.Random(0), 200_000))]
    tokenizer = (
        SentencePieceProcessor(path)
        if name.endswith(".model")
        else Tokenizer.from_file(path)
    )
    docs = with_conflicting_columns(
        documents(records), "digest", "content", "n_tokens", "row_key"
    )
    expected = [
        (doc_id, len((text or "").encode()), len(tokenizer.encode(text or "")))
        for doc_id, text in records
    ]
    assert rows(count_tokens(docs, TokenCounter(path), str(tmp_path))) == sorted(
        expected, key=lambda row: row[0] or 0
    )
    assert cached_batch_sizes(tmp_path) == [6]


def test_reruns_encode_only_cache_misses_and_cache_is_per_tokenizer(tmp_path):
    counter = TokenCounter(tokenizer_path())
    cache_dir = str(tmp_path)
    count_tokens(documents(["one", "one", "one two"]), counter, cache_dir)
    for _ in range(2):
        counts = count_tokens(
            documents(["one two three", "one", "one two"]), counter, cache_dir
        )
    assert rows(counts, "doc_id", "n_tokens") == [(0, 3), (1, 1), (2, 2)]
    assert cached_batch_sizes(tmp_path) == [1, 2]
    count_tokens(
        documents(["one"]), TokenCounter(tokenizer_path("byte_bpe_50k.json")), cache_dir
    )
    assert cached_batch_sizes(tmp_path) == [1, 1, 2]


def test_normalized_texts_share_cache_entry_and_uncommitted_batch_is_ignored(tmp_path):
    counter = TokenCounter(tokenizer_path())
    docs = documents(["a\r\nb", "a\nb"])
    count_tokens(docs, counter, str(tmp_path), NORMALIZED_NEWLINES_SQL)
    next(tmp_path.glob("*/*/_SUCCESS")).unlink()
    assert rows(
        count_tokens(docs, counter, str(tmp_path), NORMALIZED_NEWLINES_SQL)
    ) == [(0, 3, 3), (1, 3, 3)]
    assert cached_batch_sizes(tmp_path) == [1]


def test_empty_input_writes_nothing_to_cache(tmp_path):
    assert (
        rows(count_tokens(documents([]), TokenCounter(tokenizer_path()), str(tmp_path)))
        == []
    )
    assert not list(tmp_path.iterdir())
