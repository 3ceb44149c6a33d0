"""Boosted tree and neural network forecasts, which predict revenue from a day's features rather than its date."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tillcast.models.batches import Batch, is_finite, map_batches
from tillcast.models.kernels.boosting import BoostedTrees
from tillcast.models.kernels.network import DenseNetwork

Learner = BoostedTrees | DenseNetwork

TREES = BoostedTrees()
TANH_NETWORK = DenseNetwork()
RELU_NETWORK = DenseNetwork(activations=("relu", "relu"), loss="squared")

# Number of models trained together in one vectorized stack, whether for different origins or different series.
STACK_SIZE = 10
_STACKS_PER_SORT_BUFFER = 20


def forecast_from_features(
    history: DataFrame,
    future: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    learner: Learner,
    max_origins: int | None = None,
) -> DataFrame:
    """Add ``yhat`` and ``train_mae`` to ``future``, using one model per series and ``origin``.

    Each model is trained from scratch on the series' complete rows before the origin. Rows with a missing feature get
    a null prediction. See ``map_batches`` for ``max_origins``.
    """

    def forecast_batches(batches: Iterator[Batch]) -> Iterator[pa.Table]:
        for stack in stack_by_length(_split_by_origin(batches)):
            yield from _forecast_stack(stack, features, learner)

    train_df = history.selectExpr(*keys, "ds", "y", *features).where(
        is_finite(["y", *features])
    )
    schema = StructType(
        [*future.schema, *StructType.fromDDL("yhat double, train_mae double")]
    )
    return map_batches(
        train_df, future, keys, STACK_SIZE, forecast_batches, schema, max_origins
    )


def feature_matrix(table: pa.Table, features: Sequence[str]) -> np.ndarray:
    """Return the feature columns as a float matrix, with nulls converted to NaN."""
    return np.column_stack([table[name].to_numpy().astype(float) for name in features])


def stack_by_length(models: Iterable[tuple]) -> Iterator[tuple]:
    """Group models into stacks of similar training size. Each model is a tuple whose first item is its training rows.

    A stack of networks takes as many steps as its longest member. Sorting uses a bounded buffer to limit memory.
    """
    for buffer in batched(models, STACK_SIZE * _STACKS_PER_SORT_BUFFER):
        yield from batched(sorted(buffer, key=lambda model: -len(model[0])), STACK_SIZE)


def _split_by_origin(batches: Iterator[Batch]) -> Iterator[Batch]:
    """Yield one batch per model, with the history truncated to the rows before its origin."""
    for batch in batches:
        sizes = batch.training_sizes()
        for n in np.unique(sizes):
            yield Batch(batch.past[:n], batch.wanted.filter(sizes == n))


def _forecast_stack(
    stack: Sequence[Batch], features: Sequence[str], learner: Learner
) -> Iterator[pa.Table]:
    trainable = [batch for batch in stack if batch.past.num_rows]
    inputs = [
        np.concatenate([feature_matrix(table, features) for table in batch])
        for batch in trainable
    ]
    targets = [history["y"].to_numpy() for history, _ in trainable]
    outputs = learner.fit_predict(inputs, targets) if trainable else []
    for (_, future), x, y, output in zip(trainable, inputs, targets, outputs):
        fitted, yhat = np.split(
            np.where(np.isfinite(x).all(axis=1), output, np.nan), [len(y)]
        )
        yield _append_predictions(future, yhat, np.abs(fitted - y).mean())
    yield from (
        _append_predictions(future, np.nan, np.nan)
        for history, future in stack
        if not history.num_rows
    )


def _append_predictions(
    table: pa.Table, yhat: np.ndarray | float, train_mae: float
) -> pa.Table:
    for name, values in {"yhat": yhat, "train_mae": train_mae}.items():
        table = table.append_column(
            name, pa.array(np.full(table.num_rows, values), from_pandas=True)
        )
    return table
