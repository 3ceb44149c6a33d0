"""Align two tokenizations of a chunk of texts at shared token boundaries and count the links within each group."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillcast.llm.kernels.characters import concat_ranges
from tillcast.llm.texts import unpack_binary_array

NO_MATCH = -1

_PAIRS_PER_BATCH = 1 << 21


class LinkCounts(NamedTuple):
    """Link counts (``n_links``) by text index (``owner``) and ``key``, which is an A id or an encoded id pair."""

    owner: np.ndarray
    key: np.ndarray
    n_links: np.ndarray


class IdentityMap:
    """Token lengths of two vocabularies, plus a mapping (``twin``) from each A id to the B id with identical bytes.

    If several B ids match, the highest is used: byte-fallback tokens have lower ids and are not emitted when an
    equivalent regular token exists.
    """

    def __init__(self, a_bytes: Sequence[bytes], b_bytes: Sequence[bytes]):
        b_ids = {token: token_id for token_id, token in enumerate(b_bytes)}
        self.twin = np.array([b_ids.get(token, NO_MATCH) for token in a_bytes])
        self.a_lengths, self.b_lengths = (
            np.array([*map(len, vocab)], np.int32) for vocab in (a_bytes, b_bytes)
        )
        self.n_a, self.n_b = len(a_bytes), len(b_bytes)
        self.id_type = np.dtype("<u2" if max(self.n_a, self.n_b) <= 1 << 16 else "<u4")


class AlignmentGroups:
    """Alignment groups for two columns of packed token ids. Both columns must cover the same bytes for each text."""

    def __init__(self, identity_map: IdentityMap, a_ids: pa.Array, b_ids: pa.Array):
        self._identity = identity_map
        (a, text_offsets), (b, _) = (
            unpack_binary_array(ids, identity_map.id_type) for ids in (a_ids, b_ids)
        )
        self._a = a.astype(np.intp)
        self._b = b.astype(np.intp)
        a_ends = np.cumsum(identity_map.a_lengths[self._a])
        b_ends = np.cumsum(identity_map.b_lengths[self._b])
        self._a_starts, self._b_starts = (
            np.append(0, np.flatnonzero(np.isin(ends, other_ends, kind="table")) + 1)
            for ends, other_ends in ((a_ends, b_ends), (b_ends, a_ends))
        )
        self._text_starts = np.searchsorted(self._a_starts, text_offsets)
        self.per_text = np.diff(self._text_starts)

    def links(self) -> tuple[LinkCounts, LinkCounts]:
        """Return identity links keyed by A id, and all other links keyed by ``a_id * n_b + b_id``.

        A key may appear more than once per text. Groups with a single identical token on each side are detected with
        one lookup. Only the remaining groups are expanded into pairs, and identical pairs found there count as
        identity links, so the two results are disjoint.
        """
        a_to_b = self._identity.twin
        text_idx = np.repeat(np.arange(len(self.per_text)), self.per_text)
        first_a = self._a[self._a_starts[:-1]]
        first_b = self._b[self._b_starts[:-1]]
        # Identical tokens with the same start offset also end at the same offset, so they make up the entire group.
        is_exact = a_to_b[first_a] == first_b
        identity_links = [
            LinkCounts(
                text_idx[is_exact], first_a[is_exact], np.ones(is_exact.sum(), np.int64)
            )
        ]
        other_links = []
        for group, a, b, n_links in self._expanded(np.flatnonzero(~is_exact)):
            is_match = a_to_b[a] == b
            identity_links.append(
                LinkCounts(text_idx[group[is_match]], a[is_match], n_links[is_match])
            )
            other_links.append(
                LinkCounts(
                    text_idx[group[~is_match]],
                    (a * self._identity.n_b + b)[~is_match],
                    n_links[~is_match],
                )
            )
        return tuple(
            LinkCounts(*map(np.concatenate, zip(*batches)))
            for batches in (identity_links, other_links)
        )

    def written(self, labels: pa.Array) -> pa.Array:
        """Serialize each text's groups as ``a1,a2|b1;a3|b2,b3``, using the ``id_labels`` of both vocabularies."""
        a_sizes = np.diff(self._a_starts)
        b_sizes = np.diff(self._b_starts)
        starts = self._a_starts + self._b_starts
        label_idx = np.empty(starts[-1], np.intp)
        label_idx[concat_ranges(starts[:-1], a_sizes)] = 4 * self._a
        label_idx[concat_ranges(starts[:-1] + a_sizes, b_sizes)] = 4 * self._b
        label_idx[starts[:-1] + a_sizes] += 1
        label_idx[starts[:-1]] += 2
        label_idx[starts[self._text_starts[:-1][self.per_text > 0]]] += 1
        labels_by_text = pa.ListArray.from_arrays(
            starts[self._text_starts].astype(np.int32), labels.take(label_idx)
        )
        return pc.binary_join(labels_by_text, "")

    def _expanded(self, groups: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield ``(group, a, b, n_links)`` for each distinct id pair in each group, in batches of bounded size.

        In a long run of one character, the two tokenizations may never share a boundary. Such a group has a huge
        number of links but few distinct ids, so each side is aggregated first and the counts are multiplied.
        """
        a_group, a, a_counts = _count_ids_per_group(
            self._a, self._a_starts, groups, self._identity.n_a
        )
        b_group, b, b_counts = _count_ids_per_group(
            self._b, self._b_starts, groups, self._identity.n_b
        )
        b_sizes = np.bincount(b_group)
        b_offsets = (np.cumsum(b_sizes) - b_sizes)[a_group]
        n_pairs = b_sizes[a_group]
        split_points = (
            np.flatnonzero(np.diff(np.cumsum(n_pairs) // _PAIRS_PER_BATCH)) + 1
        )
        for rows in np.split(np.arange(len(a)), split_points):
            left = np.repeat(rows, n_pairs[rows])
            right = concat_ranges(b_offsets[rows], n_pairs[rows])
            yield a_group[left], a[left], b[right], a_counts[left] * b_counts[right]


def id_labels(identity_map: IdentityMap) -> pa.Array:
    """Return four decimal labels per id, prefixed for use within a side or at the start of side B, a group or a text."""
    return pa.array(
        [
            f"{prefix}{token_id}"
            for token_id in range(max(identity_map.n_a, identity_map.n_b))
            for prefix in (*",|;", "")
        ]
    )


def _count_ids_per_group(
    ids: np.ndarray, starts: np.ndarray, groups: np.ndarray, n_ids: int
) -> tuple[np.ndarray, ...]:
    """Return sorted ``(group, id, count)`` arrays for one side of the given groups."""
    sizes = starts[groups + 1] - starts[groups]
    id_bits = n_ids.bit_length()
    keys = (
        np.repeat(groups << id_bits, sizes) | ids[concat_ranges(starts[groups], sizes)]
    )
    unique_keys, counts = np.unique(keys, return_counts=True)
    return unique_keys >> id_bits, unique_keys & (1 << id_bits) - 1, counts
