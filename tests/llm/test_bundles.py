"""Test the in-task aggregation, lookup and substring hash kernels against plain Python dicts and slices."""

from __future__ import annotations

from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tillcast.llm.kernels.bundles import Counts, HashLookup, partition_tables
from tillcast.llm.kernels.characters import SubstringHashes
from tillcast.llm.relay import ShuffleRelay

DETERMINISTIC_SETTINGS = settings(deadline=None, derandomize=True, database=None)
WORDS = st.integers(0, 3) | st.sampled_from(
    [-1, (1 << 32) - 1, 1 << 48, (1 << 63) - 1, -(1 << 63)]
)
PAIRS = st.lists(st.tuples(WORDS, WORDS), max_size=40)


def table(pairs: list[tuple[int, int]]) -> np.ndarray:
    return np.array(pairs, np.int64).reshape(-1, 2).T


@DETERMINISTIC_SETTINGS
@given(st.lists(PAIRS, min_size=1, max_size=4))
def test_packed_partial_counts_sum_to_global_counts(partitions):
    total = Counts.total(
        Counts.unpack(Counts.of(table(partition)).pack()) for partition in partitions
    )
    expected = Counter(pair for partition in partitions for pair in partition)
    assert sorted(
        zip(map(tuple, total.keys.T.tolist()), total.sums[0].tolist())
    ) == sorted(expected.items())


@DETERMINISTIC_SETTINGS
@given(PAIRS, PAIRS)
def test_hash_lookup_matches_dict(stored_keys, query_keys):
    counts = Counts.of(table(stored_keys))
    expected = Counter(stored_keys)
    (actual,) = HashLookup(counts.keys, *counts.sums, missing=-1)(
        table(query_keys + stored_keys)
    )
    assert actual.tolist() == [
        expected.get(pair, -1) for pair in query_keys + stored_keys
    ]


def test_partitioning_routes_each_entry_exactly_once_across_batches():
    entries = np.arange(3_000_000)
    batches = list(
        partition_tables(
            (chunk % 3 * 500, chunk[None]) for chunk in np.array_split(entries, 7)
        )
    )
    assert len(batches) > 3 and all(
        (batch % 3 * 500 == destination).all() for destination, batch in batches
    )
    np.testing.assert_array_equal(
        np.sort(np.hstack([batch for _, batch in batches])[0]), entries
    )


def test_relay_keeps_batches_large_and_preserves_routing_for_40k_destinations():
    entries = np.arange(1_000_000)
    relay = ShuffleRelay.among(40_000)
    batches = list(partition_tables([relay.to_hubs(entries % 40_000, entries[None])]))
    assert {batch.shape[1] for _, batch in batches} == {5000}
    for destinations, (values,) in (
        relay.from_hub(*hub_batch) for hub_batch in batches
    ):
        assert (destinations == values % 40_000).all() and len(set(destinations)) == 200


def test_substring_hash_is_position_independent():
    codes = np.random.default_rng(0).integers(1, 4, 5000, np.uint8)
    starts = np.tile(np.arange(len(codes) - 4), 5)
    lengths = np.repeat(np.arange(1, 6), len(codes) - 4)
    hashes = SubstringHashes(codes)(starts, starts + lengths).tolist()
    substrings = [
        codes[start : start + length].tobytes()
        for start, length in zip(starts, lengths)
    ]
    assert len(set(zip(substrings, hashes))) == len(set(substrings)) == len(set(hashes))
