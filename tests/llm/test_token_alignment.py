"""Test token groups, link counts and scores against a reference implementation that enumerates every link."""

from __future__ import annotations

import os
import random
from collections import Counter
from itertools import accumulate, pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.helpers import make_df, rows
from tests.llm.corpora import documents, random_text, with_conflicting_columns
from tillcast.llm.kernels.token_groups import NO_MATCH
from tillcast.llm.kernels.word_tokens import encode_texts
from tillcast.llm.token_alignment import (
    TokenizerPair,
    align_tokens,
    count_links,
    score_links,
)
from tillcast.llm.vocabularies import load_vocabulary

METRIC_COLUMNS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")


def tokenizer_paths() -> list[str]:
    return [
        os.path.join(os.environ["TOKENIZER_DIR"], name)
        for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")
    ]


class PlainAlignment:
    """Brute-force alignment that encodes whole texts with both tokenizer libraries and enumerates every link."""

    def __init__(self, texts: list[str | None]):
        a_path, b_path = tokenizer_paths()
        self.a = Tokenizer.from_file(a_path)
        self.b = SentencePieceProcessor(b_path)
        self.a.encode_special_tokens = True
        self.token_bytes = [
            load_vocabulary(path).token_bytes.to_pylist() for path in (a_path, b_path)
        ]
        self.groups = [self.groups_of(text) for text in texts]
        self.links = [
            [link for group in doc_groups for link in product(*group)]
            for doc_groups in self.groups
        ]
        self.counts = Counter(
            link for doc_links in self.links for link in set(doc_links)
        )
        self.highest = {
            a: count for (a, _), count in reversed(self.counts.most_common())
        }

    def written(self) -> list[str]:
        return [
            ";".join(
                "|".join(",".join(map(str, ids)) for ids in group)
                for group in doc_groups
            )
            for doc_groups in self.groups
        ]

    def figures(self) -> list[tuple]:
        return [
            (
                *(sum(len(group[side]) for group in groups) for side in (0, 1)),
                len(groups),
                len(links),
                sum(self.counts[link] == self.highest.get(link[0]) for link in links),
                sum(self.counts[link] for link in links),
            )
            for groups, links in zip(self.groups, self.links)
        ]

    def groups_of(self, text: str | None) -> list[tuple[list[int], list[int]]]:
        if not text:
            return []
        sides = self.a.encode(" " + text, add_special_tokens=False).ids, self.b.encode(
            text
        )
        decoded = [
            [vocab[token_id] for token_id in ids]
            for vocab, ids in zip(self.token_bytes, sides)
        ]
        if any(b"".join(tokens) != b" " + text.encode() for tokens in decoded):
            return []
        a_ends, b_ends = (
            {end: n for n, end in enumerate(accumulate(map(len, tokens), initial=0))}
            for tokens in decoded
        )
        spans = pairwise(sorted(a_ends.keys() & b_ends.keys()))
        return [
            (sides[0][a_ends[lo] : a_ends[hi]], sides[1][b_ends[lo] : b_ends[hi]])
            for lo, hi in spans
        ]


@pytest.fixture(scope="module")
def tokenizers() -> TokenizerPair:
    return TokenizerPair(*tokenizer_paths())


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(3)
    edge_cases = [
        None,
        "",
        " ",
        "\n",
        "a ▁ b",
        "<|endoftext|> <s> </s> <0x41>",
        "日本語 🍦 naïve\x00\r\n",
        "a  b   c\t",
    ]
    repetitive_texts = [
        "x" + "a" * 301,
        "=" * 500,
        "ha" * 200,
        "1234567890" * 3,
        "it's the theory of the other, isn't it?",
    ]
    random_texts = [random_text(rng, rng.randint(1, 80)) for _ in range(60)]
    return [
        *edge_cases,
        *repetitive_texts,
        *random_texts,
        *random_texts[:3],
        random_text(rng, 60_000),
    ]


@pytest.fixture(scope="module")
def plain(texts) -> PlainAlignment:
    return PlainAlignment(texts)


@pytest.fixture(scope="module")
def aligned(spark, texts, tokenizers):
    return align_tokens(documents(texts).repartition(3), tokenizers).cache()


def test_token_bytes_match_library_decoding(plain):
    a_bytes, b_bytes = plain.token_bytes
    ids = range(0, 32_000, 7)
    assert [a_bytes[token_id].decode(errors="replace") for token_id in ids] == [
        plain.a.decode([token_id]) for token_id in ids
    ]
    assert (
        b"".join(b_bytes[token_id] for token_id in plain.b.encode("é\n🍦 x"))
        == " é\n🍦 x".encode()
    )


def test_identity_maps_only_tokens_with_equal_bytes(plain, tokenizers):
    a_bytes, b_bytes = plain.token_bytes
    b_vocab = set(b_bytes)
    for token, matching_id in zip(a_bytes, tokenizers.identity.twin, strict=True):
        assert (
            b_bytes[matching_id] == token
            if token in b_vocab
            else matching_id == NO_MATCH
        )


@pytest.mark.parametrize("by_word", [True, False])
def test_encoding_deduplicated_words_matches_whole_text_encoding(
    plain, tokenizers, monkeypatch, by_word
):
    assert all(side.splits_words for side in tokenizers.sides)
    monkeypatch.setattr(tokenizers.sides[0], "splits_words", by_word)
    edge_case_text = st.text(
        "   \n\t\x1c\x85\xa0\u180e\u2003\u3000\u2581'stlé1.-日", max_size=30
    )

    @settings(max_examples=300, deadline=None, database=None)
    @given(
        st.lists(
            edge_case_text | st.text(" a.", max_size=30) | st.text(max_size=30),
            min_size=1,
        )
    )
    def check_encoding(texts):
        encoded = encode_texts(
            [text.encode() for text in texts], tokenizers.sides, np.dtype("<u2")
        )
        for side, column in enumerate(map(pa.concat_arrays, zip(*encoded))):
            expected = [
                [
                    token_id
                    for group in plain.groups_of(text)
                    for token_id in group[side]
                ]
                for text in texts
            ]
            assert [
                np.frombuffer(packed_ids, "<u2").tolist()
                for packed_ids in column.to_pylist()
            ] == expected

    check_encoding()


def test_groups_split_at_shared_token_boundaries(aligned, plain):
    assert [
        groups for _, groups in rows(aligned, "doc_id", "groups")
    ] == plain.written()
    assert [len(doc_groups) for doc_groups in plain.groups[:5]] == [0, 0, 1, 2, 0]


def test_pairs_count_once_per_document_with_identical_tokens_in_multi_token_groups(
    aligned, plain, tokenizers
):
    matching_ids = tokenizers.identity.twin
    multi_token_groups = (
        group
        for doc_groups in plain.groups
        for group in doc_groups
        if len(group[0]) > 1
    )
    assert any(
        matching_ids[a] == b for group in multi_token_groups for a, b in product(*group)
    )
    expected = sorted(
        (a, b, matching_ids[a] == b, count) for (a, b), count in plain.counts.items()
    )
    assert rows(count_links(aligned, tokenizers.identity)) == expected


@pytest.mark.parametrize(
    "most_broadcast", [1, 500, 10**6], ids=["all joined", "some joined", "none joined"]
)
def test_scores_are_independent_of_broadcast_limit(
    aligned, plain, tokenizers, most_broadcast
):
    counts = count_links(aligned, tokenizers.identity)
    scored = score_links(
        aligned.drop("text"), counts, tokenizers.identity, most_broadcast
    )
    assert [
        row[1:] for row in rows(scored, "doc_id", *METRIC_COLUMNS)
    ] == plain.figures()


def test_pairs_missing_from_counts_score_zero(aligned, texts, tokenizers):
    reference = PlainAlignment(texts[:30])
    subset = PlainAlignment(texts[:14])
    reference.counts, reference.highest = subset.counts, subset.highest
    counts = count_links(aligned.where("doc_id < 14"), tokenizers.identity)
    scored = score_links(aligned.where("doc_id < 30"), counts, tokenizers.identity)
    assert [
        row[1:] for row in rows(scored, "doc_id", *METRIC_COLUMNS)
    ] == reference.figures()


def test_large_group_is_counted_without_materializing_links(spark, tokenizers):
    a_vocab, b_vocab = (
        {token: token_id for token_id, token in enumerate(side.token_bytes.to_pylist())}
        for side in tokenizers.sides
    )
    sides = [a_vocab[b"ab"]] * 200_000, [
        b_vocab[b"a"],
        *[b_vocab[b"ba"]] * 199_999,
        b_vocab[b"b"],
    ]
    single_group_df = make_df(
        "a_ids binary, b_ids binary",
        [tuple(np.array(ids, "<u2").tobytes() for ids in sides)],
    )
    scored = score_links(
        single_group_df,
        count_links(single_group_df, tokenizers.identity),
        tokenizers.identity,
    )
    assert rows(scored) == [(200_000, 200_001, 1, *[200_000 * 200_001] * 3)]


def test_handles_edge_case_rows_and_conflicting_columns(spark, tokenizers):
    docs = documents([(None, "the"), (1, "the"), (1, "the"), (2, None)]).union(
        spark.sql("SELECT 3, string(X'61FF')")
    )
    aligned = align_tokens(
        with_conflicting_columns(
            docs, "groups", "kept", "row_no", "n_best", "odd.name"
        ),
        tokenizers,
    )
    scored = score_links(
        aligned.drop("text"),
        count_links(aligned, tokenizers.identity),
        tokenizers.identity,
    )
    one_link, no_links = (1, 1, 1, 1, 1, 3), (0,) * 6
    assert rows(scored, "doc_id", *METRIC_COLUMNS) == [
        (None, *one_link),
        (1, *one_link),
        (1, *one_link),
        (2, *no_links),
        (3, *no_links),
    ]
    assert all(
        row["kept"] == row["row_no"] == row["odd.name"] == {"kept": 1}
        for row in scored.collect()
    )


def test_empty_input_returns_no_pairs_or_scores(spark, tokenizers):
    aligned = align_tokens(documents([]), tokenizers)
    counts = count_links(aligned, tokenizers.identity)
    assert (
        counts.collect()
        == score_links(aligned, counts, tokenizers.identity).collect()
        == []
    )
