"""Fit trend and seasonality models and return them as a model table."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructType

from tillcast.functions.sql import literal
from tillcast.models.batches import Batch, to_epoch_days, is_finite, map_batches
from tillcast.models.kernels.trend import PreparedSeries
from tillcast.models.spec import ModelSpec, required_features
from tillcast.operators.cleaning import drop_duplicate_rows

# Model table schema, excluding the leading key columns. Time is scaled to 0..1 by ``t_start`` and ``t_days``, and
# revenue by ``y_scale``. The trend has slope ``k`` and offset ``m``, and ``sigma`` is the noise standard deviation.
MODEL_SCHEMA = """
    origin date, config_no int, status string, converged boolean, n_train bigint, growth string,
    t_start timestamp_ntz, t_days double, y_scale double, floor double, cap double, k double, m double, sigma double,
    changepoints array<struct<s: double, delta: double>>,
    waves array<struct<name: string, mode: string, period: double, n: int, a: double, b: double>>,
    regressors array<struct<name: string, mode: string, mu: double, std: double, beta: double>>"""

TAILORING = "tailoring"

# Each batch needs its own copy of the series and fits run fastest together, so size batches for a few seconds of work.
_FITS_PER_BATCH, _ORIGINS_PER_BATCH = 1000, 50


def fit_models(
    history: DataFrame,
    splits: DataFrame,
    keys: Sequence[str],
    *specs: ModelSpec,
    max_origins: int | None = None,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Fit one model per spec for each ``(*keys, origin)`` row of ``splits``. ``config_no`` is the 1-based spec index.

    Each model is trained on its series' complete rows before the origin, and derives all scales and bounds from those
    rows only. A series that cannot be fitted does not fail the job: its ``status`` is ``short`` or ``failed`` instead
    of ``ok``, and its predictions are null. ``converged`` indicates whether an ``ok`` fit converged.

    If ``splits`` has a ``tailoring`` struct column, its fields are passed to ``ModelSpec.tailored`` as per-row
    overrides. The ``carried`` columns of ``splits`` are passed through to that row's models. See ``map_batches`` for
    ``max_origins``.
    """
    features = required_features(specs)
    string_cols = [
        name
        for name in features
        if isinstance(history.schema[name].dataType, StringType)
    ]
    numeric_cols = ["y", *(name for name in features if name not in string_cols)]
    training_df = history.selectExpr(
        *keys,
        "ds",
        *string_cols,
        *(f"double({name}) AS {name}" for name in numeric_cols),
    )
    schema = StructType(
        [*(splits.schema[key] for key in keys), *StructType.fromDDL(MODEL_SCHEMA)]
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def resolve_specs(split: dict) -> Sequence[ModelSpec]:
        return (
            [spec.tailored(**split[TAILORING]) for spec in specs]
            if split.get(TAILORING)
            else specs
        )

    def fit_batch(batch: Batch) -> pa.Table:
        batch_history = batch.past
        series = PreparedSeries(
            to_epoch_days(batch_history["ds"]),
            batch_history["y"].to_numpy(),
            {name: batch_history[name].to_numpy() for name in features},
        )
        batch_splits = batch.wanted.drop_columns(list(carried)).to_pylist()
        training_sizes = batch.training_sizes().tolist()
        fitted_models = series.fit_each(
            [
                (n_train, spec)
                for split, n_train in zip(batch_splits, training_sizes)
                for spec in resolve_specs(split)
            ]
        )
        model_keys = product(batch_splits, range(1, len(specs) + 1))
        model_rows = [
            {**split, "config_no": config_no, **model}
            for (split, config_no), model in zip(model_keys, fitted_models)
        ]
        table = pa.Table.from_pylist(model_rows, arrow_schema)
        split_indices = np.arange(len(batch_splits)).repeat(len(specs))
        for name in carried:
            table = table.append_column(name, batch.wanted[name].take(split_indices))
        return table

    valid_df = training_df.where(is_finite(numeric_cols))
    requests = splits.selectExpr(
        *keys, "origin", *{TAILORING}.intersection(splits.columns), *carried
    )
    output_schema = StructType([*schema, *(splits.schema[name] for name in carried)])
    origins_per_batch = min(max(_FITS_PER_BATCH // len(specs), 1), _ORIGINS_PER_BATCH)
    return map_batches(
        valid_df,
        requests,
        keys,
        origins_per_batch,
        partial(map, fit_batch),
        output_schema,
        max_origins,
    )


def fit_all_series(
    history: DataFrame, keys: Sequence[str], origin: date, spec: ModelSpec
) -> DataFrame:
    """Run ``fit_models`` for every series in ``history`` at a single origin."""
    splits = drop_duplicate_rows(history, [*keys, f"{literal(origin)} AS origin"])
    return fit_models(history, splits, keys, spec, max_origins=1)


def config_label(labels: Iterable) -> str:
    """Return a SQL expression that looks up a model's label by ``config_no``. ``labels`` must be in spec order."""
    return f"get({literal(labels)}, config_no - 1)"
