"""Test source targets, recursive shard quota splitting and the resulting data mix."""

from __future__ import annotations

import random
from functools import partial
from math import ceil

import numpy as np
import pytest

from tests.helpers import make_df, rows
from tests.llm.corpora import with_conflicting_columns
from tillcast.llm.kernels.feistel import FeistelPermutation
from tillcast.llm.mixing import (
    MixConfig,
    compute_capped_targets,
    cycled_weights,
    mix_sources,
    plan_mix,
    compute_shard_quotas,
)

DOCS_SCHEMA = "doc_id bigint, source string, text string"
SMALL_SHARD_CONFIG = MixConfig(shard_words=6000, block_words=60)
WEIGHTS = {"hot": 1, "mid": 2, "rare": 3, None: 1}


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(0)
    sources = (
        ["hot"] * 1200
        + ["mid"] * 400
        + ["rare"] * 20
        + [None] * 300
        + ["unweighted"] * 50
    )
    return make_df(
        DOCS_SCHEMA,
        [
            (doc_id, source, "w " * rng.randint(1, 40))
            for doc_id, source in enumerate(sources)
        ],
    )


def test_excess_is_redistributed_until_no_source_exceeds_its_cap():
    sizes = {"a": 1000, "b": 100, "c": 10, "empty": 0}
    weights = cycled_weights(list(sizes), [1, 2, 3])
    assert compute_capped_targets(sizes, weights, MixConfig()) == dict(
        zip(sizes, [780, 300, 30, 0])
    )
    assert compute_capped_targets(sizes, {"c": 1}, MixConfig()) == dict(
        zip(sizes, [0, 0, 30, 0])
    )
    assert compute_capped_targets(
        {"a": 60, "b": 60}, {"a": 1, "b": 2}, MixConfig(share=0.5)
    ) == {"a": 20, "b": 40}


@pytest.mark.parametrize("n_shards", [1, 2, 7, 64, 1500])
def test_shard_quotas_are_balanced_with_disjoint_ranges_and_exact_totals(n_shards):
    quotas = np.array([700, 0, 1, 299])
    offsets, counts = np.array(
        [compute_shard_quotas(quotas, n_shards, shard, 3) for shard in range(n_shards)]
    ).transpose(1, 0, 2)
    assert (counts.sum(axis=0) == quotas).all() and np.ptp(counts.sum(axis=1)) <= 1
    assert (offsets == counts.cumsum(axis=0) - counts).all()


def test_shard_quotas_follow_hypergeometric_distribution():
    counts = np.array(
        [
            compute_shard_quotas(np.array([60, 140]), 5, 3, seed)[1][0]
            for seed in range(3000)
        ]
    )
    assert counts.mean() == pytest.approx(40 * 0.3, rel=0.02)
    assert counts.var() == pytest.approx(40 * 0.3 * 0.7 * 160 / 199, rel=0.08)


@pytest.mark.usefixtures("many_partitions")
def test_sources_meet_targets_with_whole_documents_in_balanced_shards(docs):
    plan = (
        plan_mix(docs, WEIGHTS, SMALL_SHARD_CONFIG)
        .by_document()
        .join(docs, "doc_id")
        .toPandas()
        .fillna({"source": "?"})
    )
    by_source = plan.groupby("source").agg(
        taken=("taken", "sum"), target=("target", "max"), size=("size", "sum")
    )
    assert (by_source.taken - by_source.target).abs().max() <= 1
    assert by_source.target.sum() == pytest.approx(by_source["size"].sum())
    assert (
        by_source.taken["rare"] == 3 * by_source["size"]["rare"]
        and by_source.taken["unweighted"] == 0
    )
    assert (
        by_source.target["mid"]
        == pytest.approx(2 * by_source.target["hot"])
        == 2 * by_source.target["?"]
    )
    copies = plan.taken / plan["size"]
    assert (copies % 1 == 0).all() and copies.groupby(plan.source).agg(
        np.ptp
    ).max() == 1

    mix = mix_sources(docs.orderBy("text").repartition(5), WEIGHTS, SMALL_SHARD_CONFIG)
    mix = mix.selectExpr(
        "*", "spark_partition_id() AS task", "length(text) DIV 2 AS words"
    ).toPandas()
    assert dict(mix.groupby("doc_id").words.sum()) == dict(
        plan[plan.taken > 0].set_index("doc_id").taken
    )
    assert (mix.task == mix.shard).all() and (
        mix.position == mix.groupby("shard").cumcount()
    ).all()
    shard_words = mix.groupby("shard").words.sum()
    assert len(shard_words) == 7 and shard_words.max() < 1.1 * shard_words.min()
    mid_share = mix[mix.source == "mid"].groupby("shard").words.sum() / shard_words
    assert (mid_share - by_source.target["mid"] / shard_words.sum()).abs().max() < 0.15
    assert (mix.source != mix.source.shift()).sum() > 300


def reference_source_stream(source_docs: list, target: float) -> list:
    """Return a source's documents in selection order: cycle while they fit, then fill the gap by best fit."""
    selected, remaining = [], target
    while source_docs[len(selected) % len(source_docs)].size <= remaining:
        selected.append(source_docs[len(selected) % len(source_docs)])
        remaining -= selected[-1].size
    unused = source_docs[len(selected) % len(source_docs) :]
    while candidates := [doc for doc in unused if doc.size < 2 * remaining]:
        selected.append(min(candidates, key=lambda doc: abs(doc.size - remaining)))
        unused.remove(selected[-1])
        if (remaining := remaining - selected[-1].size) <= 0.01 * target:
            break
    return selected


def reference_shard_blocks(
    source_blocks: list[list], low: int, high: int, boundaries: list[int]
) -> list[list]:
    """Return the shuffled blocks of shards ``[low, high)`` by recursively splitting each source's block list."""
    if high - low == 1:
        blocks = sum(source_blocks, [])
        return [
            [
                blocks[i]
                for i in np.argsort(
                    np.random.default_rng([0, low, high]).permutation(len(blocks))
                )
            ]
        ]
    middle = (low + high) // 2
    rng = np.random.default_rng([0, low, high])
    splits = rng.multivariate_hypergeometric(
        [len(block_list) for block_list in source_blocks],
        boundaries[middle] - boundaries[low],
    )
    left, right = zip(
        *(
            (block_list[:split], block_list[split:])
            for block_list, split in zip(source_blocks, splits)
        )
    )
    return reference_shard_blocks(
        left, low, middle, boundaries
    ) + reference_shard_blocks(right, middle, high, boundaries)


def test_shards_match_reference_implementation(docs):
    plan = plan_mix(docs, WEIGHTS, SMALL_SHARD_CONFIG)
    docs_by_block = {}
    source_blocks = []
    listing = plan.listing.orderBy("start").collect()
    for source in range(5):
        source_docs = [doc for doc in listing if doc.source_no == source]
        offset = 0
        for doc in reference_source_stream(source_docs, source_docs[0].target):
            docs_by_block.setdefault(
                (source, offset // SMALL_SHARD_CONFIG.block_words), []
            ).append(doc.row_key.doc_id)
            offset += doc.size
        quota = ceil(source_docs[0].target / SMALL_SHARD_CONFIG.block_words)
        source_blocks.append(
            [
                (source, FeistelPermutation(b"0", f"blocks {source}", quota)(i))
                for i in range(quota)
            ]
        )
    boundaries = [
        sum(map(len, source_blocks)) * shard // plan.n_shards
        for shard in range(plan.n_shards + 1)
    ]
    shard_blocks = reference_shard_blocks(source_blocks, 0, plan.n_shards, boundaries)
    expected = [
        (shard, doc)
        for shard, blocks in enumerate(shard_blocks)
        for block in blocks
        for doc in docs_by_block.get(block, [])
    ]
    placements = rows(plan.placements.select("shard", "position", "row_key.doc_id"))
    assert [(shard, doc) for shard, _, doc in placements] == expected


@pytest.mark.parametrize("seed", [0, 1])
def test_small_documents_fill_target_when_large_document_does_not_fit(spark, seed):
    docs = make_df(
        DOCS_SCHEMA,
        [
            (doc_id, "a", "w " * size)
            for doc_id, size in enumerate([*[1000] * 9, *[100] * 10])
        ],
    )
    selected = (
        plan_mix(docs, {"a": 1}, MixConfig(share=0.04, seed=seed))
        .by_document()
        .where("taken > 0")
    )
    assert rows(selected, "taken") == [(100,)] * 4


def test_different_seed_changes_mix(docs):
    assert rows(plan_mix(docs, WEIGHTS).by_document()) != rows(
        plan_mix(docs, WEIGHTS, MixConfig(seed=1)).by_document()
    )


def test_edge_case_rows(spark):
    records = [
        (1, "b", "x y"),
        (1, "b", "x y"),
        (None, "B", "x y\tz"),
        (2, None, "w " * 300_000),
        (3, "", None),
    ]
    docs = with_conflicting_columns(
        make_df(DOCS_SCHEMA, records), "size", "shard", "row_key"
    )
    weights = partial(cycled_weights, pattern=[1])
    sizes = [
        (None, 2, 2, 6),
        (1, 2, 4, 6),
        (1, 2, 4, 6),
        (2, 300_000, 300_000, 300_000),
        (3, 0, 0, 0),
    ]
    assert (
        rows(
            plan_mix(docs, weights).by_document(),
            "doc_id",
            "size",
            "source_size",
            "taken",
        )
        == sizes
    )
    mix = mix_sources(docs, weights)
    assert mix.columns == [
        "doc_id",
        "source",
        "text",
        "size",
        "row_key",
        "epoch",
        "shard",
        "position",
    ]
    assert rows(mix.groupBy("doc_id").count()) == [(None, 3), (1, 6), (2, 1)]


def test_empty_table(spark):
    assert rows(mix_sources(make_df(DOCS_SCHEMA, []), WEIGHTS)) == []
