"""Test that the q-gram filter finds the same matches as a full alignment. All texts, clean or corrupted, are synthetic."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import make_df, physical_plan, rows
from tests.llm.corpora import documents, random_text, with_conflicting_columns
from tillcast.llm.decontamination import (
    common_items,
    drop_contaminated,
    mark_contamination,
)
from tillcast.llm.kernels import qgrams
from tillcast.llm.kernels.qgrams import MatchRule, PassageIndex

ITEMS_SCHEMA = "item_id bigint, text string"
EXPLODE_MATCHES = ("doc_id", "inline(matches)")


def min_edit_distance(passage: str, text: str) -> int:
    """Return the minimum edit distance from ``passage`` to any substring of ``text``, using the full DP matrix."""
    chars = np.array(list(text), "U1")
    offsets = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, int)
    for i, char in enumerate(passage, 1):
        row = np.append(i, np.minimum(row[:-1] + (chars != char), row[1:] + 1))
        row = np.minimum.accumulate(row - offsets) + offsets
    return row.min()


def corrupt(rng: random.Random, text: str, edits: int) -> str:
    for _ in range(edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "x", "x" + text[pos]]) + text[pos + 1 :]
    return text


def assert_matches_full_alignment(
    items: list[str], texts: list[str], rule: MatchRule
) -> int:
    results = PassageIndex([item.encode() for item in items], rule).search(
        [text.encode() for text in texts]
    )
    for text, matches in zip(texts, results):
        distances = {i: min_edit_distance(item, text) for i, item in enumerate(items)}
        expected = {
            i: d
            for i, d in distances.items()
            if d <= len(items[i]) * rule.error_rate + 1e-9
        }
        partial_word_matches = [
            i
            for i in expected
            if 0 < len(items[i]) * rule.error_rate < 1 and items[i] != text
        ]
        assert {item: edits for item, _, _, edits, _ in matches} == {
            i: edits for i, edits in expected.items() if i not in partial_word_matches
        }
        assert all(
            min_edit_distance(items[item], text[start:end]) == edits
            for item, start, end, edits, _ in matches
        )
    return sum(map(len, results))


@pytest.mark.parametrize("q, hits_at_once", [(8, 1 << 20), (3, 50), (14, 7)])
def test_search_matches_full_alignment_near_edit_threshold(
    monkeypatch, q, hits_at_once
):
    monkeypatch.setattr(qgrams, "_HITS_AT_ONCE", hits_at_once)
    rng = random.Random(q)
    items = [
        random_text(rng, 40).replace(" ", "")[:length]
        for length in (30, 41, 77, 100, 100)
    ]
    padding = ["", "", "z", *(random_text(rng, 9).replace(" ", "") for _ in range(4))]
    texts = [
        rng.choice(padding) + corrupt(rng, item, edits) + rng.choice(padding)
        for item in items
        for edits in range(len(item) // 6)
    ]
    assert 30 < assert_matches_full_alignment(items, texts, MatchRule(q=q)) < len(texts)


@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.text("ab", min_size=4, max_size=20), max_size=3),
    st.lists(st.text("ab", max_size=50), min_size=1, max_size=4),
    st.sampled_from([0.0, 0.1, 0.25, 0.4]),
)
def test_search_matches_full_alignment_on_repetitive_texts(items, texts, error_rate):
    assert_matches_full_alignment(items, texts, MatchRule(20, error_rate, 4))


def assert_matches_passage_alignment(
    items: list[str], texts: list[str], rule: MatchRule
) -> int:
    results = PassageIndex([item.encode() for item in items], rule).search(
        [text.encode() for text in texts]
    )
    size = rule.passage_chars
    passages = [
        [item[pos : pos + size] for pos in range(len(item) - size + 1)]
        for item in items
    ]

    def get_match_distances(item: int, text: str) -> list[int]:
        return [
            d
            for passage in passages[item]
            if (d := min_edit_distance(passage, text)) <= size * rule.error_rate + 1e-9
        ]

    for text, matches in zip(texts, results):
        distances_by_item = {
            item: distances
            for item in range(len(items))
            if (distances := get_match_distances(item, text))
        }
        expected = [
            (item, min(distances), len(distances) / len(passages[item]))
            for item, distances in distances_by_item.items()
        ]
        assert [
            (item, edits, coverage) for item, _, _, edits, coverage in matches
        ] == expected
        assert all(
            get_match_distances(item, text[start:end]) == distances_by_item[item]
            for item, start, end, _, _ in matches
        )
    return sum(map(len, results))


@pytest.mark.parametrize("edits", [0, 5, 10])
def test_finds_excerpt_of_long_item_at_any_offset(edits):
    rng = random.Random(edits)
    item, prefix, suffix = (
        random_text(rng, 90).replace(" ", "")[:length] for length in (300, 40, 40)
    )
    excerpts = [item[pos : pos + 100] for pos in range(len(item) - 99)]
    texts = [prefix + corrupt(rng, excerpt, edits) + suffix for excerpt in excerpts]
    results = PassageIndex([item.encode()], MatchRule()).search(
        [text.encode() for text in texts]
    )
    assert [len(matches) for matches in results] == [1] * 201
    assert all(
        match[3] <= min_edit_distance(excerpt, text)
        for (match,), excerpt, text in zip(results, excerpts, texts)
    )


@pytest.mark.parametrize("q, hits_at_once", [(8, 1 << 20), (3, 50)])
def test_search_matches_passage_alignment_at_every_offset(monkeypatch, q, hits_at_once):
    monkeypatch.setattr(qgrams, "_HITS_AT_ONCE", hits_at_once)
    rng = random.Random(q)
    item = random_text(rng, 40).replace(" ", "")[:80]
    texts = [
        corrupt(rng, item[pos : pos + rng.randint(26, 40)], rng.randrange(7))
        for pos in range(51)
    ]
    texts = [
        "z" * rng.randrange(9) + text + rng.choice(["", "", *texts[::25]])
        for text in texts
    ]
    assert (
        20
        < assert_matches_passage_alignment([item], texts, MatchRule(30, q=q))
        < len(texts)
    )


@settings(max_examples=100, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.text("ab", min_size=10, max_size=30), max_size=3),
    st.lists(st.text("ab", max_size=50), min_size=1, max_size=4),
    st.sampled_from([0.0, 0.1, 0.25, 0.4]),
)
def test_search_matches_passage_alignment_on_long_repetitive_items(
    items, texts, error_rate
):
    assert_matches_passage_alignment(items, texts, MatchRule(10, error_rate, 4))


@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.text("ab ", max_size=9), max_size=4),
    st.lists(st.text("ab ", max_size=60), min_size=1, max_size=4),
)
def test_items_with_zero_edit_budget_match_whole_words_only(items, texts):
    index = PassageIndex(
        [item.encode() for item in [*items, "z" * 100]], MatchRule(q=3)
    )
    patterns = {
        i: rf"\b{' +'.join(item.split())}\b"
        for i, item in enumerate(items)
        if item.strip()
    }
    for text, matches in zip(texts, index.search([text.encode() for text in texts])):
        regex_matches = {i: re.search(pattern, text) for i, pattern in patterns.items()}
        assert matches == [
            (i, *match.span(), 0, 1.0) for i, match in regex_matches.items() if match
        ]


def test_same_error_rate_applies_to_all_item_lengths():
    rng = random.Random(6)
    items = [random_text(rng, 30).replace(" ", "")[:length] for length in range(10, 42)]
    texts = [f"z{corrupt(rng, item, edits)}z" for item in items for edits in range(5)]
    assert assert_matches_full_alignment(items, texts, MatchRule()) >= 3 * len(items)


def test_common_phrase_is_only_reported_while_duplicated_leak_is_dropped(spark):
    leaked_text = random_text(random.Random(7), 20)
    benchmark = make_df(
        ITEMS_SCHEMA,
        [(1, "A"), (2, "Who wrote Kobami?"), (3, leaked_text), (4, "rote"), (5, "?!")],
    )
    docs = documents(
        [*["It is a cone."] * 5, *[leaked_text] * 5, "WHO wrote  Kobani", "Who wrote"]
    )
    assert rows(common_items(docs, benchmark)) == [(1, "A", 5)]
    assert mark_contamination(docs, benchmark).where("size(matches) = 1").count() == 11
    with pytest.warns(UserWarning, match="too common"):
        assert rows(drop_contaminated(docs, benchmark), "doc_id") == [
            (0,),
            (1,),
            (2,),
            (3,),
            (4,),
            (11,),
        ]


def test_does_not_match_across_document_boundaries():
    item = random_text(random.Random(1), 30)[:90].encode()
    assert PassageIndex([item], MatchRule()).search([item[:45], item[45:]]) == [[], []]


def test_finds_case_variants_partial_matches_and_matches_at_end_of_long_text(spark):
    rng = random.Random(2)
    short_item = random_text(rng, 12)
    long_item = random_text(rng, 90)
    uppercase_variant = short_item.upper().replace(" ", "!!\n")
    filler = random_text(rng, 2000) * 100
    docs = documents(
        [
            f"İİ 😀 {uppercase_variant}.",
            long_item[200:400],
            f"{filler} {short_item}",
            filler,
            long_item[200:260],
        ]
    )
    matches = rows(
        mark_contamination(
            docs, make_df(ITEMS_SCHEMA, [(7, short_item), (8, long_item)])
        ).selectExpr(*EXPLODE_MATCHES)
    )
    assert matches[0] == (0, 7, 5, 5 + len(uppercase_variant), 0, 1.0)
    assert matches[1][:2] == (1, 8) and 0 < matches[1][5] < 0.5
    assert matches[2:] == [
        (2, 7, len(filler) + 1, len(filler) + 1 + len(short_item), 0, 1.0)
    ]


@pytest.mark.parametrize("index_chars", [10_000, 100])
def test_edge_case_results_are_independent_of_benchmark_sharding(spark, index_chars):
    first, second, clean = (random_text(random.Random(seed), 14) for seed in range(3))
    benchmark = make_df(
        ITEMS_SCHEMA,
        [(1, first), (1, first), (None, second), (3, None), (4, ""), (5, clean[:9])],
    )
    records = [
        (1, first),
        (1, first),
        (None, f"{second} {first}"),
        (3, None),
        (4, ""),
        (5, clean),
        (6, "?!"),
    ]
    records.append((7, f"z{clean}"))
    docs = with_conflicting_columns(documents(records), "item_id", "start", "matches")
    marked_df = mark_contamination(
        docs, with_conflicting_columns(benchmark, "doc_id"), index_chars=index_chars
    )
    expected = [(None, None), (None, 1), (1, 1), (1, 1), (5, 5)]
    assert rows(marked_df.selectExpr(*EXPLODE_MATCHES), "doc_id", "item_id") == expected
    decontaminated_df = drop_contaminated(docs, benchmark, index_chars=index_chars)
    assert decontaminated_df.columns == docs.columns and rows(
        decontaminated_df, "doc_id"
    ) == [(3,), (4,), (6,), (7,)]
    assert not re.search(
        r"\bExchange" if index_chars == 100 else "Exchange",
        physical_plan(decontaminated_df),
    )


def test_handles_empty_inputs(spark):
    text = random_text(random.Random(3), 20)
    assert (
        rows(mark_contamination(documents([]), make_df(ITEMS_SCHEMA, [(1, text)])))
        == []
    )
    assert rows(drop_contaminated(documents([text]), make_df(ITEMS_SCHEMA, []))) == [
        (0, text)
    ]


@pytest.mark.parametrize(
    "edit", ["x", "", "xy"], ids=["replacing", "deleting", "inserting"]
)
def test_finds_passages_with_worst_case_evenly_spaced_edits(edit):
    item = random_text(random.Random(5), 60).replace(" ", "")[:160]
    texts = []
    for start in range(8):
        for first_pos, step in [
            (first_pos, step) for step in (4, 8, 9, 10) for first_pos in range(10)
        ]:
            chars = list(item[start : start + 100])
            for pos in range(first_pos, first_pos + 10 * step, step):
                chars[pos] = edit.replace("y", chars[pos])
            texts.append("".join(chars).encode())
    assert all(PassageIndex([item.encode()], MatchRule()).search(texts))


def test_shared_boilerplate_rarely_triggers_alignment(monkeypatch):
    rng, aligned_bands = random.Random(6), []
    items, texts = (
        [
            f"{random_text(rng, 25)} which of the following is {random_text(rng, 25)}".encode()
            for _ in range(100)
        ]
        for _ in range(2)
    )
    monkeypatch.setattr(
        PassageIndex,
        "_align",
        lambda self, text, bands, lengths: aligned_bands.extend(bands.T) or (),
    )
    assert not any(PassageIndex(items, MatchRule()).search(texts))
    assert len({(text, item) for text, item, *_ in aligned_bands}) < 0.1 * len(
        items
    ) * len(texts)
