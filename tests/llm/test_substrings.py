"""Test repeated passage removal against a sequential scan, and the sharded count-min sketch against a dense one."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from tests.helpers import physical_plan, rows
from tests.llm.corpora import documents, random_text, with_conflicting_columns
from tillcast.llm.kernels.count_min import CountMinSketch, merge_shard_counters
from tillcast.llm.substrings import (
    PrefilterConfig,
    remove_repeated_passages,
    find_candidate_windows,
)


def reference_windows(text: str | None, window_size: int) -> list[tuple]:
    words = (text or "").encode().split()
    return [
        tuple(words[start : start + window_size])
        for start in range(len(words) - window_size + 1)
    ]


def reference_removed_positions(
    texts: list[str | None], window_size: int
) -> list[set[int]]:
    seen, removed = set(), []
    for text in texts:
        removed.append(set())
        for start, window in enumerate(reference_windows(text, window_size)):
            if window in seen:
                removed[-1].update(range(start, start + window_size))
            seen.add(window)
    return removed


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(5)
    passages = [random_text(rng, size) for size in (19, 20, 21, 60)]

    def make_segment() -> str:
        words = (
            rng.choice(passages)
            if rng.random() < 0.3
            else random_text(rng, rng.randint(0, 60))
        ).split()
        return "".join(
            word + rng.choice([" ", " ", "\n", " \t\r\n", "\x0b\x0c"]) for word in words
        )

    mixed_texts = [
        "".join(make_segment() for _ in range(rng.randint(1, 4))) for _ in range(150)
    ]
    edge_cases = [
        None,
        "",
        " \n",
        "la " * 19,
        "la " * 20,
        "\t" + "la " * 5000,
        "a\xa0b " * 30,
        passages[1].upper(),
    ]
    return [
        *mixed_texts,
        *edge_cases,
        *mixed_texts[:5],
        random_text(rng, 30_000) + " " + passages[3],
    ]


@pytest.mark.parametrize(
    ("size", "prefilter"),
    [
        (20, PrefilterConfig()),
        (20, PrefilterConfig(1, 0.001, 10_000)),
        (3, PrefilterConfig(3, 100, 50_000)),
        (1, PrefilterConfig()),
    ],
    ids=["default", "saturated", "many shards", "single words"],
)
def test_result_matches_reference_for_any_prefilter_config(
    spark, texts, size, prefilter
):
    result = sorted(
        remove_repeated_passages(
            documents(texts).repartition(5), size, prefilter
        ).collect()
    )
    for row, text, removed in zip(
        result, texts, reference_removed_positions(texts, size), strict=True
    ):
        words = (text or "").encode().split()
        assert (row.n_words, row.n_removed) == (len(words), len(removed))
        assert [
            pos for span in row.removed for pos in range(span.start, span.end)
        ] == sorted(removed)
        assert (row.text or "").encode().split() == [
            word for pos, word in enumerate(words) if pos not in removed
        ]
        assert removed or row.text == text


def test_prefilter_has_no_false_negatives_and_few_false_positives(spark, texts):
    windows = {
        (doc_id, start): words
        for doc_id, text in enumerate(texts)
        for start, words in enumerate(reference_windows(text, 20))
    }
    counts = Counter(windows.values())
    repeated = {key for key, words in windows.items() if counts[words] > 1}
    candidates = set(rows(find_candidate_windows(documents(texts))))
    assert repeated <= candidates and len(candidates - repeated) < 0.01 * (
        len(windows) - len(repeated)
    )


def test_merged_partition_sketches_match_dense_sketch_estimates():
    count_min = CountMinSketch(width=20_000_000, depth=2)
    rng = np.random.default_rng(0)
    partitions = rng.integers(0, 4_000_000, (3, 500_000)).astype(np.uint64)
    dense = np.bincount(count_min._counters(partitions.ravel()).ravel())
    sketches = [count_min.sketch(items) for items in partitions]
    combined = pa.concat_tables(
        sketch.append_column("owner", pa.repeat(i, len(sketch)))
        for i, sketch in enumerate(sketches)
    )
    shards = [combined.filter(pc.field("shard") == shard_id) for shard_id in range(3)]
    merged = pa.concat_tables(
        shard.append_column("totals", merge_shard_counters(shard)) for shard in shards
    )
    for i, items in enumerate(partitions):
        estimates = count_min.estimates(items, merged.filter(pc.field("owner") == i))
        np.testing.assert_array_equal(
            estimates, dense[count_min._counters(items)].min(axis=0).clip(max=2)
        )


def test_petabyte_wide_sketch_fits_in_memory():
    count_min = CountMinSketch(width=10**15, depth=2)
    items = np.arange(5000, dtype=np.uint64) % 4990
    sketch = count_min.sketch(items)
    totals = [
        np.packbits(np.frombuffer(counts, np.uint8) - 1).tobytes()
        for counts in sketch["counts"].to_pylist()
    ]
    estimates = count_min.estimates(
        items, sketch.append_column("totals", pa.array(totals))
    )
    np.testing.assert_array_equal(estimates, 1 + (items < 10))


def test_preserves_whitespace_of_remaining_words(spark):
    result = remove_repeated_passages(
        documents(["a b c", " x\n\na  b\tc y\n", "z a b c \n"]), 3
    )
    assert rows(result, "doc_id", "text") == [(0, "a b c"), (1, " x\n\ny\n"), (2, "z ")]


def test_handles_edge_case_ids_duplicate_rows_and_conflicting_columns(spark):
    docs = documents(
        [
            (None, "a b c"),
            (-5, "a b d"),
            (7, "p q"),
            (7, "p q"),
            (7, "r s"),
            (None, None),
        ]
    )
    result = remove_repeated_passages(
        with_conflicting_columns(
            docs, "block", "row", "content", "n_words", "odd.name"
        ),
        2,
    )
    assert rows(result, "doc_id", "text", "n_words", "n_removed") == [
        (None, None, 0, 0),
        (None, "a b c", 3, 0),
        (-5, "d", 3, 2),
        (7, "", 2, 2),
        (7, "p q", 2, 0),
        (7, "r s", 2, 0),
    ]
    assert all(
        row["block"] == row["row"] == row["odd.name"] == {"kept": 1}
        for row in result.collect()
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents([])).collect() == []


def test_plan_reuses_text_shuffle_and_has_no_broadcast(spark, texts):
    result = remove_repeated_passages(documents(texts[:20]))
    result.collect()
    final_plan = physical_plan(result).split("Initial Plan")[0]
    assert (
        final_plan.count("ReusedExchange [doc_id") >= 2
        and "Broadcast" not in final_plan
    )
