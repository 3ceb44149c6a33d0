"""Test SimHash fingerprints, links and connected components against brute-force reference implementations."""

from __future__ import annotations

import random
import re
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from tests.helpers import make_df, rows
from tests.llm.corpora import documents, random_text, with_conflicting_columns
from tillcast.llm import components
from tillcast.llm.simhash import (
    drop_near_duplicates,
    fingerprint_texts,
    group_near_duplicates,
    link_fingerprints,
)

pytestmark = pytest.mark.usefixtures("spark")


def to_signed_int64(value: int) -> int:
    return (value + 2**63) % 2**64 - 2**63


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, 1)) if words
    ]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
        )
    )


def brute_force_close_pairs(
    fingerprints: dict[int, int], max_distance: int
) -> set[tuple[int, int]]:
    pairs = combinations(sorted(fingerprints), 2)
    return {
        (a, b)
        for a, b in pairs
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance
    }


def reference_components(edges) -> dict[int, int]:
    groups: dict[int, set[int]] = {}
    for a, b in edges:
        merged = groups.get(a, {a}) | groups.get(b, {b})
        groups.update(dict.fromkeys(merged, merged))
    return {node: min(group) for node, group in groups.items() if node != min(group)}


def test_fingerprints_match_reference():
    texts = [
        "",
        " \t\n",
        "One",
        "one TWO",
        "É é x\x0bb\x1cc d",
        "a b a b a b",
        random_text(random.Random(0), 70_000),
    ]
    assert fingerprint_texts([text.encode() for text in texts]) == list(
        map(plain_fingerprint, texts)
    )


@pytest.mark.parametrize("distance", range(5))
def test_links_connect_exactly_the_fingerprints_within_hamming_distance(distance):
    rng, values = random.Random(distance), set()
    for center in [0, -1, 2**63, *(rng.getrandbits(64) for _ in range(120))]:
        values.add(to_signed_int64(center))
        for _ in range(rng.choice([1, 1, 6])):
            values.add(
                to_signed_int64(
                    center
                    ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
                )
            )
    links = rows(
        link_fingerprints(
            make_df("fingerprint bigint", [(value,) for value in values]), distance
        )
    )
    expected = brute_force_close_pairs({value: value for value in values}, distance)
    assert set(links) <= expected and len(set(links)) == len(links)
    assert reference_components(links) == reference_components(expected)


@pytest.mark.usefixtures("many_partitions")
def test_connected_components_handles_long_chain_large_star_and_degenerate_edges(
    spark, monkeypatch
):
    rng = random.Random(1)
    chain = rng.sample(range(-200, 200), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((5000, leaf) for leaf in range(1000, 1400)),
        (900, 901),
        (901, 900),
    ]
    monkeypatch.setattr(components, "_BATCHES_AT_ONCE", 2)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "11")
    try:
        actual = rows(
            components.connected_components(
                make_df("a bigint, b bigint", [*edges, (7000, 7000), (None, 3)])
            )
        )
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert actual == sorted(reference_components(edges).items())


def test_near_duplicate_groups_match_brute_force():
    rng, texts = random.Random(2), [None, "", " "]
    for _ in range(12):
        words = random_text(rng, 300).split()
        for _ in range(8):
            texts += [" ".join(words)] * rng.choice([1, 1, 3])
            words[rng.randrange(300)] = "edited"
    rng.shuffle(texts)
    fingerprints = dict(enumerate(map(plain_fingerprint, texts)))
    roots = reference_components(brute_force_close_pairs(fingerprints, 3))
    expected = [
        (doc_id, fingerprint, roots.get(doc_id, doc_id))
        for doc_id, fingerprint in fingerprints.items()
    ]
    assert rows(group_near_duplicates(documents(texts))) == expected
    assert any(
        fingerprints[doc_id] != fingerprints[root] for doc_id, root in roots.items()
    )


def test_keeps_one_row_per_group_with_null_and_duplicate_ids():
    a, b, c, d = (random_text(random.Random(seed), 40) for seed in range(4))
    records = [(5, a), (5, a), (6, a), (None, a), (None, b), (None, b), (5, c)]
    records += [(7, d), (7, d + " "), (8, None), (9, "")]
    docs = with_conflicting_columns(
        documents(records), "fingerprint", "row_key", "component_id"
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = [(None, b), *sorted([(5, a), (5, c)]), (7, d), (8, None)]
    assert rows(deduplicated_df.selectExpr("doc_id", "trim(text) AS text")) == expected


def test_empty_input_returns_no_groups():
    assert rows(group_near_duplicates(documents([]))) == []
