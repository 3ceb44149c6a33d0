"""Gradient-boosted regression trees with squared loss (Friedman, 2001), grown level-wise with exact splits."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# Residuals are quantized to integer multiples of this fraction of their range. Their sums are then exact, so splits
# do not depend on which other ensembles are in the same batch.
_RESOLUTION = 2.0**-32
# Maximum training rows per batch of ensembles. Bounds the histogram size and the bits needed for row counts.
_MAX_ROWS_PER_BATCH = 24_000


class Tree(NamedTuple):
    """Tree node arrays, root first. A row goes right if its feature exceeds the threshold. Leaves have feature -1."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray


class Ensemble(NamedTuple):
    """A fitted ensemble. Predicts ``base`` plus each tree's leaf value. Trees are at most ``depth`` splits deep."""

    base: float
    depth: int
    trees: list[Tree]


class _SplitHistogram:
    """Histogram of the training rows in open nodes, with one cell per (node, feature, value), in that order.

    Each cell packs the row count (low bits) and the residual sum (high bits) into one integer, so a single pass
    accumulates both. A run is the contiguous cells of one node and feature. On a split, the larger child reuses the
    parent's cells and new cells are appended for the smaller child. Only the smaller child's rows need to be
    re-aggregated (histogram subtraction).
    """

    def __init__(self, features: np.ndarray, root_ids: np.ndarray, max_depth: int):
        self.at_roots = np.empty(features.shape, np.intp)
        values = []
        offsets = [0]
        for rows in np.split(
            np.arange(len(root_ids)), np.flatnonzero(np.diff(root_ids)) + 1
        ):
            for feature, column in enumerate(features[rows].T):
                distinct, ranks = np.unique(column, return_inverse=True)
                self.at_roots[rows, feature] = offsets[-1] + ranks
                values.append(distinct)
                offsets.append(offsets[-1] + len(distinct))
        self.n_root_cells = offsets[-1]
        self.n_root_runs = len(values)
        self.count_bits = int(np.bincount(root_ids).max()).bit_length()
        # A row only moves to a node at most half the size of its current one, which bounds the number of moves.
        capacity = offsets[-1] + features.size * min(
            max_depth, len(root_ids).bit_length()
        )
        self.sums = np.empty(capacity, np.int64)
        self.values = np.empty(capacity)
        self.run = np.empty(capacity, np.int32)
        self.successor = np.empty(capacity, np.intp)
        self.values[: offsets[-1]] = np.concatenate(values)
        self.run[: offsets[-1]] = np.arange(len(values)).repeat(np.diff(offsets))

    def restart(self, residual: np.ndarray) -> None:
        """Reset every row to its root node and rebuild the histogram from new residuals."""
        self.shares = (residual.astype(np.int64) << self.count_bits) + 1
        self.of_rows, self.n_runs, self.sums[: self.n_root_cells] = (
            self.at_roots.copy(),
            self.n_root_runs,
            0,
        )
        np.add.at(
            self.sums, self.of_rows.ravel(), self.shares.repeat(self.of_rows.shape[1])
        )
        self.filled = np.ones(self.n_root_cells, bool)

    def unpack(self, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Unpack ``sums`` into residual totals and row counts."""
        return (sums >> self.count_bits).astype(float), (
            sums & (1 << self.count_bits) - 1
        ).astype(float)

    def left_sides(
        self, node_sums: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the non-empty cells, each run's last index among them, and per-run cumulative sums for open nodes."""
        (filled,) = self.filled.nonzero()
        run_ends = self._run_ends(filled)
        left_sums = self.sums.take(filled)
        left_sums[run_ends[:-1] + 1] -= node_sums.repeat(self.of_rows.shape[1])[:-1]
        return filled, run_ends, left_sums.cumsum(out=left_sums)

    def keep_open(self, starts: np.ndarray, is_open: np.ndarray) -> None:
        """Drop the cells of leaf nodes. ``starts`` holds the first non-empty cell of each previously open node."""
        self.filled[starts[0] :] &= is_open.repeat(
            np.append(starts[1:], len(self.filled)) - starts
        )

    def move(self, rows: np.ndarray) -> None:
        """Move ``rows`` out of their current nodes, creating one new node per source node."""
        old_cells = self.of_rows.take(rows, axis=0)
        n_cells = len(self.filled)
        is_touched = np.zeros(n_cells, bool)
        is_touched[old_cells.ravel()] = True
        (touched,) = is_touched.nonzero()
        added = slice(n_cells, n_cells + len(touched))
        run_ends = self._run_ends(touched)
        self.successor[touched] = np.arange(added.start, added.stop)
        self.of_rows[rows] = new_cells = self.successor.take(old_cells)
        self.sums[added], self.values[added] = 0, self.values.take(touched)
        np.add.at(
            self.sums,
            new_cells.ravel(),
            self.shares.take(rows).repeat(old_cells.shape[1]),
        )
        self.sums[touched] = remaining = self.sums.take(touched) - self.sums[added]
        self.filled[touched] = remaining != 0
        self.filled = np.concatenate([self.filled, np.ones(len(touched), bool)])
        run_ids = np.arange(self.n_runs, self.n_runs + len(run_ends), dtype=np.int32)
        self.run[added], self.n_runs = run_ids.repeat(
            run_ends - np.append(-1, run_ends[:-1])
        ), self.n_runs + len(run_ends)

    def _run_ends(self, cells: np.ndarray) -> np.ndarray:
        run_ids = self.run.take(cells)
        is_last = np.ones(len(cells), bool)
        np.not_equal(run_ids[:-1], run_ids[1:], out=is_last[:-1])
        return is_last.nonzero()[0]


@dataclass(frozen=True)
class BoostedTrees:
    """Gradient boosting hyperparameters. ``shrinkage`` is the L2 penalty on leaf values, in units of rows.

    By default a node can split between any two distinct values, down to single-row leaves. ``min_leaf_rows`` sets the
    minimum leaf size, and ``n_bins`` restricts splits to the edges of that many quantile bins per feature.
    """

    n_trees: int = 100
    max_depth: int = 10
    learning_rate: float = 0.1
    min_leaf_rows: int = 1
    shrinkage: float = 1.0
    n_bins: int | None = None

    def fit_predict(
        self, inputs: list[np.ndarray], targets: list[np.ndarray]
    ) -> list[np.ndarray]:
        """Fit one ensemble per input matrix, on its first ``len(target)`` rows, and predict all its rows.

        The ensembles are independent. They are batched only to amortize NumPy call overhead.
        """
        return [
            prediction
            for batch in _batch_training_sets(inputs, targets)
            for prediction in self._boost(*batch)
        ]

    def fit(
        self, inputs: list[np.ndarray], targets: list[np.ndarray]
    ) -> list[Ensemble]:
        """Fit and return the same ensembles that ``fit_predict`` uses."""
        return [
            ensemble
            for batch in _batch_training_sets(inputs, targets)
            for ensemble in self._ensembles(*batch)
        ]

    def _ensembles(
        self, inputs: list[np.ndarray], targets: list[np.ndarray]
    ) -> list[Ensemble]:
        scales = np.array([self.learning_rate * _quantization_unit(y) for y in targets])
        bin_edges = [
            self._bin_edges(rows[: len(y)]) if self.n_bins else None
            for rows, y in zip(inputs, targets)
        ]
        ensembles = [Ensemble(y.mean(), self.max_depth, []) for y in targets]

        def collect_trees(node_values: list[np.ndarray], splits: list[tuple]) -> None:
            for ensemble, edges, tree in zip(
                ensembles, bin_edges, _unstack_trees(node_values, splits, scales)
            ):
                if edges is not None:
                    tree = tree._replace(
                        threshold=edges[tree.threshold.astype(int), tree.feature]
                    )
                ensemble.trees.append(tree)

        self._boost(inputs, targets, collect_trees)
        return ensembles

    def _boost(
        self,
        inputs: list[np.ndarray],
        targets: list[np.ndarray],
        callback: Callable | None = None,
    ) -> list[np.ndarray]:
        n_train = [len(y) for y in targets]
        y_train = np.concatenate(targets)
        x_train, x_test = zip(
            *(np.split(self._binned(rows, n), [n]) for rows, n in zip(inputs, n_train))
        )
        features = np.ascontiguousarray(np.concatenate([*x_train, *x_test]))
        root_ids = np.tile(np.arange(len(inputs)), 2).repeat(
            [*map(len, x_train), *map(len, x_test)]
        )
        histogram = _SplitHistogram(
            features[: len(y_train)], root_ids[: len(y_train)], self.max_depth
        )
        prediction, unit = np.array(
            [(y.mean(), _quantization_unit(y)) for y in targets]
        )[root_ids].T.copy()
        for _ in range(self.n_trees):
            residual = np.rint(
                (y_train - prediction[: len(y_train)]) / unit[: len(y_train)]
            )
            leaf_values, *levels = self._grow(features, histogram, root_ids, residual)
            prediction += self.learning_rate * unit * leaf_values
            if callback:
                callback(*levels)
        return [prediction[root_ids == i] for i in range(len(inputs))]

    def _binned(self, rows: np.ndarray, n_train: int) -> np.ndarray:
        if self.n_bins is None:
            return rows
        bin_edges = self._bin_edges(rows[:n_train])
        return np.column_stack(
            [
                np.searchsorted(edges, column)
                for edges, column in zip(bin_edges.T, rows.T)
            ]
        )

    def _bin_edges(self, rows: np.ndarray) -> np.ndarray:
        return np.quantile(rows, np.arange(1, self.n_bins) / self.n_bins, axis=0)

    def _grow(
        self,
        features: np.ndarray,
        histogram: _SplitHistogram,
        root_ids: np.ndarray,
        residual: np.ndarray,
    ) -> tuple[np.ndarray, list[np.ndarray], list[tuple]]:
        """Grow one tree per root and return each row's leaf value. ``residual`` covers the leading (training) rows.

        Also returns the node values and splits of each level. Nodes are numbered level by level, left children first.
        """
        histogram.restart(residual)
        node = root_ids.copy()
        train_roots = root_ids[: len(residual)]
        row_starts = features.shape[1] * np.arange(len(root_ids))
        sums = np.add.reduceat(
            histogram.shares, train_roots.searchsorted(np.arange(train_roots[-1] + 1))
        )
        # A row's ``node`` changes only when the row moves. ``node_ids`` maps each value to its current tree node.
        node_ids = np.arange(len(sums))
        open_nodes = np.arange(len(sums))
        splits = []
        node_values = [self._value(*histogram.unpack(sums))]
        for depth in range(1, self.max_depth + 1):
            is_split, feature, threshold, left = self._best_cuts(histogram, sums)
            parents = open_nodes[is_split]
            right = sums[is_split] - left
            n_nodes = len(node_ids)
            if not parents.size:
                break
            totals, counts = histogram.unpack(np.concatenate([left, right]))
            left_moves = counts[: len(left)] < counts[len(left) :]
            new_nodes = np.arange(n_nodes, n_nodes + len(parents))
            node_feature = np.zeros(n_nodes, int)
            node_threshold = np.full(n_nodes, np.inf)
            stays_right = np.zeros(n_nodes, bool)
            node_feature[parents], node_threshold[parents], stays_right[parents] = (
                feature,
                threshold,
                left_moves,
            )
            goes_right = features.take(
                row_starts + node_feature.take(node)
            ) > node_threshold.take(node)
            (moved,), destination = (
                goes_right != stays_right.take(node)
            ).nonzero(), np.empty(n_nodes, int)
            destination[parents] = new_nodes
            node[moved] = destination.take(node.take(moved))
            if depth < self.max_depth:
                histogram.move(moved[: moved.searchsorted(len(residual))])

            splits.append((node_ids[parents], feature, threshold))
            children = sum(map(len, node_values)) + np.arange(len(parents))
            node_values.append(self._value(totals, counts))
            node_ids[parents] = children + len(parents) * left_moves
            node_ids = np.concatenate([node_ids, children + len(parents) * ~left_moves])
            open_nodes = np.concatenate([parents, new_nodes])
            sums = np.concatenate(
                [np.where(left_moves, right, left), np.where(left_moves, left, right)]
            )
        return (
            np.concatenate(node_values).take(node_ids).take(node),
            node_values,
            splits,
        )

    def _value(self, totals: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return totals / (counts + self.shrinkage)

    def _best_cuts(
        self, histogram: _SplitHistogram, sums: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return a mask of open nodes with positive split gain, and their features, thresholds and left sums.

        The other nodes become leaves. A split's score, the sum of squared total / weight over both children, is
        quadratic in the left total. Ties are broken by the fewest rows on the left, then by the lowest feature index.
        """
        filled, run_ends, left_sums = histogram.left_sides(sums)
        (totals, counts), (left_totals, left_counts) = histogram.unpack(
            sums
        ), histogram.unpack(left_sums)
        n_features = histogram.of_rows.shape[1]
        starts = np.append(0, run_ends[n_features - 1 :: n_features] + 1)
        weights = counts + 2 * self.shrinkage
        cells_per_node = starts[1:] - starts[:-1]
        left_weight = left_counts + self.shrinkage
        right_weight = counts.repeat(cells_per_node)
        right_weight -= left_counts
        gain = (totals / weights).repeat(cells_per_node)
        gain *= left_weight
        np.subtract(left_totals, np.rint(gain, out=gain), out=gain)
        gain *= gain
        gain[run_ends] = 0
        if self.min_leaf_rows > 1:
            gain *= np.minimum(left_counts, right_weight) >= self.min_leaf_rows
        right_weight += self.shrinkage
        right_weight[run_ends] = 1
        gain *= np.add(
            np.divide(1, left_weight, out=left_weight),
            np.divide(1, right_weight, out=right_weight),
            out=left_weight,
        )
        best_gain = np.maximum.reduceat(gain, starts[:-1])
        is_split = best_gain > totals**2 * (1 / (counts + self.shrinkage) - 1 / weights)
        histogram.keep_open(filled[starts[:-1]], is_split)
        (tied,) = (
            gain == np.where(is_split, best_gain, -1).repeat(cells_per_node)
        ).nonzero()
        sort_keys = left_counts.take(tied).astype(int) * len(gain) + tied
        best_idx = np.minimum.reduceat(
            sort_keys, tied.searchsorted(starts[:-1][is_split])
        ) % len(gain)
        lower = histogram.values[filled[best_idx]]
        upper = histogram.values[filled[best_idx + 1]]
        threshold = np.minimum((lower + upper) / 2, np.nextafter(upper, lower))
        return (
            is_split,
            histogram.run[filled[best_idx]] % n_features,
            threshold,
            left_sums[best_idx],
        )


def _batch_training_sets(
    inputs: list[np.ndarray], targets: list[np.ndarray]
) -> Iterator[tuple[list, list]]:
    """Yield consecutive batches of up to ``_MAX_ROWS_PER_BATCH`` training rows. A longer series gets its own batch."""
    start = 0
    for stop in range(1, len(targets) + 1):
        if (
            stop == len(targets)
            or sum(map(len, targets[start : stop + 1])) > _MAX_ROWS_PER_BATCH
        ):
            yield inputs[start:stop], targets[start:stop]
            start = stop


def _quantization_unit(target: np.ndarray) -> float:
    """Return the residual quantization step. It grows from 65,536 rows on, so a packed sum and count fit in 64 bits."""
    return max(_RESOLUTION, 4.0 ** (len(target).bit_length() - 32)) * (
        np.ptp(target) or 1
    )


def _unstack_trees(
    node_values: list[np.ndarray], splits: list[tuple], scales: np.ndarray
) -> list[Tree]:
    """Separate a batch into individual trees, renumbering each tree's nodes and multiplying its values by its scale."""
    value, offset = np.concatenate(node_values), 0
    (feature, left, right), threshold = np.full(
        (3, len(value)), -1, np.int32
    ), np.zeros(len(value))
    tree_ids = np.arange(len(value))
    for level, (parents, *split) in zip(node_values, splits):
        offset += len(level)
        children = offset + np.arange(2 * len(parents)).reshape(2, -1)
        (feature[parents], threshold[parents]), (left[parents], right[parents]) = (
            split,
            children,
        )
        tree_ids[children] = tree_ids[parents]
    trees = []
    local_ids = np.full(len(value) + 1, -1, np.int32)
    for tree_id, scale in enumerate(scales):
        nodes = np.flatnonzero(tree_ids == tree_id)
        local_ids[nodes] = np.arange(len(nodes))
        trees.append(
            Tree(
                feature[nodes],
                threshold[nodes],
                local_ids[left[nodes]],
                local_ids[right[nodes]],
                scale * value[nodes],
            )
        )
    return trees
