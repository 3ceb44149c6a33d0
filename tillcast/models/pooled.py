"""A single gradient-boosted tree model pooled across all series, with distributed training by MLlib.

A per-series model only sees its own history. The pooled model can also forecast series with little or no history.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr

from tillcast.functions.numeric import exact_mean
from tillcast.functions.sql import aggregate, with_columns
from tillcast.models.batches import is_finite
from tillcast.models.kernels.boosting import BoostedTrees
from tillcast.session import materialize

DEFAULT_BINS = 32

_ROWS_PER_TASK = 200_000


@dataclass(frozen=True)
class PooledTrees:
    """An ensemble trained on ``n_train`` rows to predict ``y`` from ``features``. With no rows, ``model`` is None."""

    features: Sequence[str]
    n_train: int
    model: GBTRegressionModel | None

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``yhat``, which is null where a feature is missing. Does not trigger a shuffle."""
        if self.model is None:
            return with_columns(df, yhat="double(NULL)")
        scored = self.model.transform(
            df.withColumn("_features", _assemble_feature_vector(self.features))
        )
        return with_columns(
            scored, yhat=f"if({is_finite(self.features)}, _output, NULL)"
        ).drop("_features", "_output")


def fit_pooled_trees(
    history: DataFrame, features: Sequence[str], params: BoostedTrees
) -> PooledTrees:
    """Train one ensemble on the complete rows of ``history`` across all series.

    Rows with identical features, such as a town's shops on one day, are aggregated into one weighted row, which
    preserves the optimum of the squared loss. Each tree level then takes one pass that merges per-task histograms.
    Rows are repartitioned and sorted by feature values, so the result does not depend on the input partitioning.

    Unlike the per-series trees, these split only at the boundaries of ``n_bins`` quantile bins, do not regularize
    leaf values, and are initialized with a full-weight first tree instead of the mean.
    """
    complete_df = history.where(is_finite(["y", *features]))
    distinct_df = materialize(
        aggregate(complete_df, features, _mean=exact_mean("y"), _copies="count(*)")
    )
    n_distinct, n_train = distinct_df.selectExpr(
        "count(*)", "coalesce(sum(_copies), 0)"
    ).first()
    if not n_train:
        return PooledTrees(features, 0, None)
    sorted_df = distinct_df.repartition(
        ceil(n_distinct / _ROWS_PER_TASK) + 1, *features
    ).sortWithinPartitions(*features)
    estimator = GBTRegressor(
        featuresCol="_features",
        labelCol="_mean",
        weightCol="_copies",
        predictionCol="_output",
        maxIter=params.n_trees,
        maxDepth=params.max_depth,
        # MLlib fits each tree to twice the residual.
        stepSize=params.learning_rate / 2,
        maxBins=params.n_bins or DEFAULT_BINS,
        minInstancesPerNode=params.min_leaf_rows,
        # Checkpoint often, because all trees built since the last checkpoint are serialized with every task.
        checkpointInterval=2,
        seed=0,
    )
    train_df = materialize(
        sorted_df.select(
            _assemble_feature_vector(features).alias("_features"), "_mean", "_copies"
        )
    )
    return PooledTrees(features, n_train, estimator.fit(train_df))


def _assemble_feature_vector(features: Sequence[str]) -> Column:
    return array_to_vector(
        array(*(expr(f"coalesce(double({name}), 0)") for name in features))
    )
