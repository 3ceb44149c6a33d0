"""Pearson correlations between hundreds of columns with missing values, computed from masked Gram matrices.

Each task multiplies its values and their validity mask into a few square matrices that hold the counts, sums and
cross products of every column pair. Tasks emit only these partial aggregates, so the per-row cost is that of a matrix
product and the shuffle size does not grow with the row count.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tillcast.functions.sql import aggregate, with_columns, literal, quoted
from tillcast.operators.correlation import symmetrize_matrix, stabilize_correlation
from tillcast.operators.joins import join_on_common_columns
from tillcast.session import materialize

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MOMENTS_SCHEMA = """
    _a bigint, _b bigint, _n bigint, _mean_a double, _mean_b double, _square_a double, _square_b double,
    _noise_a double, _noise_b double, _product double"""
# Relative tolerance for floating-point rounding error in a sum.
_TOLERANCE = 1e-13


def wide_correlation_matrix(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute ``correlation_matrix`` for many columns and groups of any size, or the whole table if ``keys`` is empty.

    Each pair uses the rows where both columns are finite. Its correlation is null if either column is constant on
    those rows, or if its variance is within floating-point rounding error.
    """
    values_expr = (
        f"array({', '.join(f'double({quoted(name)})' for name in columns)}) AS _values"
    )
    vectors_df = df.selectExpr(
        *keys, values_expr, f"to_json(struct({', '.join([*keys, '0'])})) AS _series"
    )
    if keys:
        vectors_df = vectors_df.hint("rebalance", "_series").sortWithinPartitions(
            "_series"
        )

    def compute_partial_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, series_batches in groupby(
            _split_batches_by_series(batches), itemgetter(0)
        ):
            accumulator = _GramAccumulator(len(columns))
            for _, batch in series_batches:
                accumulator.add(
                    batch["_values"]
                    .flatten()
                    .to_numpy(zero_copy_only=False)
                    .reshape(len(batch), -1)
                )
            pair_moments = accumulator.pairs()
            yield pa.record_batch(
                {key: pa.repeat(batch[key][0], len(pair_moments["_n"])) for key in keys}
                | pair_moments
            )

    schema = StructType(
        [*(df.schema[key] for key in keys), *StructType.fromDDL(_MOMENTS_SCHEMA)]
    ).toNullable()
    upper_triangle_df = _merged(
        materialize(vectors_df.mapInArrow(compute_partial_moments, schema)),
        [*keys, "_a", "_b"],
    )
    return symmetrize_matrix(
        with_columns(
            upper_triangle_df,
            _first=f"{literal(columns)}[_a]",
            _second=f"{literal(columns)}[_b]",
        ),
        keys,
    )


def _merged(moments_df: DataFrame, pair_keys: Sequence[str]) -> DataFrame:
    """Merge partial moments into correlations, adjusting for differences between task means (Chan et al., 1983)."""
    mean_exprs = {
        f"_all_{side}": f"try_divide(sum(_n * _mean_{side}), sum(_n))" for side in "ab"
    }
    joined_df = join_on_common_columns(
        moments_df, aggregate(moments_df, pair_keys, **mean_exprs), "inner"
    )
    sum_squares_exprs = {
        side: f"sum(_square_{side} + _n * pow(_mean_{side} - _all_{side}, 2))"
        for side in "ab"
    }
    comoment_expr = "sum(_product + _n * (_mean_a - _all_a) * (_mean_b - _all_b))"
    has_variance = " AND ".join(
        f"{sum_squares} > sum(_noise_{side})"
        for side, sum_squares in sum_squares_exprs.items()
    )
    pearson_expr = f"try_divide({comoment_expr}, sqrt({sum_squares_exprs['a']}) * sqrt({sum_squares_exprs['b']}))"
    return aggregate(
        joined_df,
        pair_keys,
        n="sum(_n)",
        correlation=stabilize_correlation(pearson_expr, has_variance),
    )


def _split_batches_by_series(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.RecordBatch]]:
    for batch in batches:
        runs = pc.run_end_encode(batch["_series"])
        for series_key, (start, stop) in zip(
            runs.values.to_pylist(), pairwise([0, *runs.run_ends.to_pylist()])
        ):
            yield series_key, batch[start:stop]


class _GramAccumulator:
    """Accumulate count, sum(a), sum(a * a) and sum(a * b) at ``[a, b]``, over rows where both columns are finite.

    Each column is shifted by the mean of its first values to avoid losing precision when the mean is large.
    """

    def __init__(self, width: int):
        self._shift = np.zeros(width)
        self._n, self._sums, self._squares, self._products = np.zeros((4, width, width))

    def add(self, rows: np.ndarray) -> None:
        is_finite = np.isfinite(rows)
        unseen_columns = self._n.diagonal() == 0
        self._shift[unseen_columns] = (
            rows.sum(axis=0, where=is_finite) / is_finite.sum(axis=0).clip(1)
        )[unseen_columns]
        mask = is_finite.astype(float)
        values = np.where(is_finite, rows - self._shift, 0)
        self._n += mask.T @ mask
        self._sums += values.T @ mask
        self._squares += np.square(values).T @ mask
        self._products += values.T @ values

    def pairs(self) -> dict[str, np.ndarray]:
        """Return the ``_MOMENTS_SCHEMA`` columns for the upper triangle, centred on each pair's means."""
        a, b = np.triu_indices(len(self._shift))
        shifted_mean = self._sums / self._n.clip(1)
        mean = shifted_mean + self._shift[:, None]
        noise_floor = _TOLERANCE * self._squares + self._n * np.square(
            _TOLERANCE * mean
        )
        moments = {"_a": a, "_b": b, "_n": self._n[a, b].astype(np.int64)}
        for name, matrix in {
            "mean": mean,
            "square": self._squares - shifted_mean * self._sums,
            "noise": noise_floor,
        }.items():
            moments |= {f"_{name}_a": matrix[a, b], f"_{name}_b": matrix[b, a]}
        return moments | {
            "_product": (self._products - shifted_mean * self._sums.T)[a, b]
        }
