"""Integer tables that are aggregated by key within a task and shuffled between tasks as compressed bundles.

A table is an ``int64`` array of shape ``(n_columns, n_entries)``.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import zstandard

_UINT32_MAX = (1 << 32) - 1
_MAX_BUFFERED_ENTRIES = 1 << 20
_HASH_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


@dataclass(frozen=True)
class Counts:
    """A table of distinct ``keys``, typically the words of n-grams, and a table of their ``sums``."""

    keys: np.ndarray
    sums: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, value_columns: Sequence[np.ndarray] = ()) -> Counts:
        """Sum ``value_columns`` by key, or count each key's occurrences if none are given."""
        hashes = hash_keys(keys)
        order = np.argsort(hashes)
        hashes = hashes.take(order)
        starts = np.flatnonzero(np.append(len(order) > 0, hashes[1:] != hashes[:-1]))
        sums = [
            np.add.reduceat(column.take(order), starts, dtype=np.int64)
            for column in value_columns
        ]
        return cls(
            keys.take(order.take(starts), axis=1),
            np.array(sums or [np.diff(starts, append=len(order))]),
        )

    @classmethod
    def total(cls, parts: Iterable[Counts]) -> Counts:
        """Merge one or more partial counts incrementally, keeping memory use close to the size of the result."""
        buffer, n_buffered = [], 0
        for part in parts:
            buffer.append(part)
            n_buffered += part.keys.shape[1]
            if n_buffered > max(buffer[0].keys.shape[1], _MAX_BUFFERED_ENTRIES):
                buffer, n_buffered = [cls._merged(buffer)], 0
        return cls._merged(buffer) if len(buffer) > 1 else buffer[0]

    @classmethod
    def unpack(cls, packed: bytes) -> Counts:
        """Deserialize the output of ``pack``."""
        return cls(*np.split(unpack(packed[1:]), [packed[0]]))

    def pack(self) -> bytes:
        """Serialize as the number of key columns followed by both tables in one compressed bundle."""
        order = np.argsort(self.keys[0])
        return bytes([len(self.keys)]) + pack(
            np.vstack([self.keys, self.sums]).take(order, axis=1)
        )

    def where(self, selector: np.ndarray) -> Counts:
        """Select entries by boolean mask or index array."""
        indices = np.flatnonzero(selector) if selector.dtype == bool else selector
        return Counts(self.keys.take(indices, axis=1), self.sums.take(indices, axis=1))

    @classmethod
    def _merged(cls, parts: Sequence[Counts]) -> Counts:
        return cls.of(
            np.hstack([part.keys for part in parts]),
            np.hstack([part.sums for part in parts]),
        )


class HashLookup:
    """A lookup table that maps distinct keys to ``values`` and returns ``missing`` for unknown keys.

    Key hashes are stored sorted, and a hash's leading bits select the bucket where its linear probe starts.
    """

    def __init__(self, keys: np.ndarray, *values: np.ndarray, missing: float = 0):
        hashes = hash_keys(keys)
        n_bits = keys.shape[1].bit_length() + 1
        order = np.argsort(hashes)
        self._hashes = np.append(hashes.take(order), ~np.uint64(0))
        self._shift = 64 - n_bits
        self._starts = np.cumsum(
            np.bincount(self._leading_bits(self._hashes) + 1), dtype=np.int32
        )
        self._values = [np.append(column.take(order), missing) for column in values]

    def __call__(self, keys: np.ndarray) -> list[np.ndarray]:
        query_hashes = hash_keys(keys)
        indices = self._starts.take(self._leading_bits(query_hashes)).astype(np.intp)
        pending = np.flatnonzero(self._hashes.take(indices) < query_hashes)
        while len(pending):
            indices[pending] = next_indices = indices.take(pending) + 1
            pending = pending.compress(
                self._hashes.take(next_indices) < query_hashes.take(pending)
            )
        indices = (indices + 1) * (self._hashes.take(indices) == query_hashes) - 1
        return [column.take(indices) for column in self._values]

    def _leading_bits(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> self._shift).view(np.int64)


def hash_keys(keys: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each table entry. Single-column keys never collide."""
    hashes = np.ones(keys.shape[1], np.uint64)
    for column in keys:
        hashes += column.view(np.uint64)
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> 29
    return hashes


def partition_tables(
    batches: Iterable[tuple[np.ndarray, np.ndarray]],
) -> Iterator[tuple[int, np.ndarray]]:
    """Partition ``(destinations, table)`` batches into one table per destination, flushing every million entries."""
    buffers, n_buffered = defaultdict(list), 0
    for destinations, table in batches:
        for destination, indices in group_by_destination(destinations):
            buffers[destination].append(table.take(indices, axis=1))
        n_buffered += len(destinations)
        if n_buffered >= _MAX_BUFFERED_ENTRIES:
            yield from (
                (destination, np.hstack(tables))
                for destination, tables in buffers.items()
            )
            buffers, n_buffered = defaultdict(list), 0
    yield from (
        (destination, np.hstack(tables)) for destination, tables in buffers.items()
    )


def group_by_destination(destinations: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct destination with its indices in ascending order."""
    order = np.argsort(
        destinations.astype(np.min_scalar_type(destinations.max(initial=0))),
        kind="stable",
    )
    for indices in (
        np.split(order, np.flatnonzero(np.diff(destinations[order])) + 1)
        if len(order)
        else ()
    ):
        yield int(destinations[indices[0]]), indices


def pack(table: np.ndarray) -> bytes:
    """Compress each byte plane of each column separately, since the high bytes of small values are nearly all zero.

    The first column is delta-encoded, so it compresses well when sorted. Values that need more than four bytes are
    replaced with a zero placeholder and appended at the end.
    """
    narrow_columns, overflow_values = [], []
    for column in (np.diff(table[0], prepend=0), *table[1:]):
        overflow_indices = np.flatnonzero(column.view(np.uint64) >= _UINT32_MAX)
        narrow_columns.append(column.astype("<u4") + 1)
        narrow_columns[-1][overflow_indices] = 0
        overflow_values.append(column.take(overflow_indices))
    columns = (*narrow_columns, np.concatenate(overflow_values, dtype="<i8"))
    planes = [
        plane
        for encoded in columns
        for plane in encoded.view(np.uint8).reshape(-1, encoded.itemsize).T
    ]
    parts = [np.array(table.shape, "<i8"), *planes]
    stream = zstandard.ZstdCompressor(level=1).compressobj(
        sum(part.nbytes for part in parts)
    )
    blocks = [
        stream.compress(part.tobytes())
        + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for part in parts
    ]
    return b"".join([*blocks, stream.flush()])


def unpack(packed: bytes) -> np.ndarray:
    """Decompress a table produced by ``pack``."""
    shape, planes = np.split(
        np.frombuffer(zstandard.decompress(packed), np.uint8), [16]
    )
    n_columns, length = shape.view("<i8")
    narrow, overflow = np.split(planes, [4 * n_columns * length])
    table = np.stack(narrow.reshape(n_columns, 4, length).swapaxes(0, 1), axis=2).view(
        "<u4"
    )[..., 0] - np.int64(1)
    table.put(
        np.flatnonzero(table < 0), np.stack(overflow.reshape(8, -1), axis=1).view("<i8")
    )
    np.cumsum(table[0], out=table[0])
    return table
