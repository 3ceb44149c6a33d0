"""A distributed count-min sketch (Cormode and Muthukrishnan, 2005) that is too wide to fit in a single task.

The counters are sharded. Each partition's sketch is sparse, so it stores only its non-zero counters, grouped by shard.
Merging returns the global totals of just those counters to each partition, which is enough to estimate the counts of
its own items. Counts saturate at 2, since the sketch only has to detect whether an item occurs more than once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillcast.llm.kernels.characters import concat_ranges, splitmix64
from tillcast.llm.texts import pack_binary_array

REPEATED = 2

# Counter indices are delta-encoded. Each byte of the delta has its own column because the high bytes compress well.
GAP_BYTES = ("gap_low", "gap_middle", "gap_high")


@dataclass(frozen=True)
class CountMinSketch:
    """Sketch shape for all partitions: ``depth`` rows of ``width`` counters, in at least ``min_shards`` shards."""

    width: int
    depth: int
    min_shards: int = 1

    def sketch(self, hashes: np.ndarray) -> pa.Table:
        """Build a sparse sketch as ``(shard, counts, *GAP_BYTES)`` rows holding counter values and index deltas."""
        counters, counts = np.unique(self._counters(hashes), return_counts=True)
        shards, offsets = np.divmod(counters, self._shard_counters)
        deltas = np.minimum(np.diff(counters, prepend=0), offsets)
        shards, sizes = _run_length_encode(shards)
        arrays = {"counts": counts.clip(max=REPEATED)} | {
            name: deltas >> 8 * i for i, name in enumerate(GAP_BYTES)
        }
        columns = {
            name: pack_binary_array(values.astype(np.uint8), sizes)
            for name, values in arrays.items()
        }
        return pa.table({"shard": shards.astype(np.int32), **columns})

    def estimates(self, hashes: np.ndarray, merged: pa.Table) -> np.ndarray:
        """Estimate each item's count as its minimum counter, which never underestimates the saturated count.

        ``merged`` must hold the merged rows of the sketch built from the same ``hashes``.
        """
        counters, order = _sort_with_indices(self._counters(hashes).ravel())
        is_new = np.diff(counters, prepend=-1) > 0
        _, sizes = _run_length_encode(counters[is_new] // self._shard_counters)
        totals = (
            1
            + np.unpackbits(_concat_binary(merged.sort_by("shard")["totals"]))[
                _bit_positions(sizes)
            ]
        )
        values = np.empty(len(counters), np.uint8)
        values[order] = totals[np.cumsum(is_new) - 1]
        return values.reshape(self.depth, -1).min(axis=0)

    @property
    def _shard_counters(self) -> int:
        return min(
            self.width * self.depth // self.min_shards + 1, 256 ** len(GAP_BYTES)
        )

    def _counters(self, hashes: np.ndarray) -> np.ndarray:
        columns = (
            splitmix64(hashes + np.uint64(row)) % np.uint64(self.width)
            for row in range(self.depth)
        )
        return np.stack(
            [
                column.view(np.int64) + row * self.width
                for row, column in enumerate(columns)
            ]
        )


def merge_shard_counters(shard: pa.Table) -> pa.Array:
    """Sum one shard's counters across partitions and return each row's totals as a bitmap, one bit per total (1 or 2)."""
    deltas = sum(
        _concat_binary(shard[name]).astype(np.intp) << 8 * i
        for i, name in enumerate(GAP_BYTES)
    )
    prefix_sums = np.cumsum(np.append(0, deltas))
    sizes = pc.binary_length(shard["counts"]).to_numpy()
    offsets = prefix_sums[1:] - np.repeat(prefix_sums[np.cumsum(sizes) - sizes], sizes)
    totals = np.zeros(offsets.max() + 1, np.uint32)
    np.add.at(totals, offsets, _concat_binary(shard["counts"]).astype(np.uint32))
    bits = np.zeros(sizes.sum() + 8 * len(sizes), bool)
    bits[_bit_positions(sizes)] = totals[offsets] >= REPEATED
    return pack_binary_array(np.packbits(bits), (sizes + 7) // 8)


def _sort_with_indices(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted values and their original indices.

    When a value and its index fit in one integer, sorting the packed integers is several times faster than ``argsort``.
    """
    index_bits = len(values).bit_length()
    if int(values.max(initial=0)).bit_length() + index_bits > 63:
        order = np.argsort(values)
        return values[order], order
    packed = np.sort(values << index_bits | np.arange(len(values)))
    return packed >> index_bits, packed & (1 << index_bits) - 1


def _run_length_encode(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    run_starts = np.flatnonzero(np.diff(sorted_values, prepend=-1))
    return sorted_values[run_starts], np.diff(run_starts, append=len(sorted_values))


def _bit_positions(sizes: np.ndarray) -> np.ndarray:
    """Return the bit positions for rows of the given sizes when each row is byte-aligned."""
    padded_sizes = (sizes + 7) // 8 * 8
    return concat_ranges(np.cumsum(padded_sizes) - padded_sizes, sizes)


def _concat_binary(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_numpy()), np.uint8)
