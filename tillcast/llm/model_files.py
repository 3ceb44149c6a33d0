"""Save and load fitted models and indexes, so they can be built once and applied to many corpora.

Each is stored as one Parquet snapshot under its path. Writes are atomic, and readers load the latest snapshot.
"""

from __future__ import annotations

from dataclasses import asdict, astuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillcast.llm.kernels.cells import VoronoiCells
from tillcast.llm.kernels.crf import CrfTagger
from tillcast.llm.kernels.trigrams import ShardLayout, Smoothing
from tillcast.llm.language_model import LanguageModel
from tillcast.llm.neighbours import GraphIndex
from tillcast.llm.toxicity import ToxicityModel
from tillcast.operators.cleaning import union_tables
from tillcast.sources.snapshots import read_latest_snapshot, write_snapshot


def save_toxicity_model(spark: SparkSession, model: ToxicityModel, path: str) -> None:
    """Save the CRF weights and the score calibration parameters."""
    tagger = model.tagger
    features = tagger.features.to_numpy().view(np.int64)
    chain_params = [tagger.bias, tagger.coupling]
    write_snapshot(
        _arrays_to_row(
            spark,
            features=features,
            weights=tagger.weights,
            chain=chain_params,
            pooling=model.pooling,
        ),
        path,
    )


def load_toxicity_model(spark: SparkSession, path: str) -> ToxicityModel:
    """Load the latest model saved by ``save_toxicity_model``."""
    arrays = _row_to_arrays(_newest(spark, path))
    tagger = CrfTagger(
        pd.Index(arrays["features"].view(np.uint64)),
        arrays["weights"],
        *arrays["chain"],
    )
    return ToxicityModel(tagger, tuple(arrays["pooling"]))


def save_language_model(model: LanguageModel, path: str) -> None:
    """Save the shards, plus one metadata row with a null ``shard`` for the parameters shared by all tasks."""
    metadata = _arrays_to_row(
        model.shards.sparkSession,
        **asdict(model.layout),
        continuations=model.continuations.value,
        classes=model.smoothing.classes,
    )
    write_snapshot(union_tables([model.shards, metadata]), path)


def load_language_model(spark: SparkSession, path: str) -> LanguageModel:
    """Load the latest model saved by ``save_language_model``. The n-gram counts are read lazily from the snapshot."""
    snapshot = _newest(spark, path)
    broadcast = spark.sparkContext.broadcast
    shards = snapshot.where("shard IS NOT NULL").select("shard", "part", "counts")
    metadata = _row_to_arrays(snapshot.where("shard IS NULL").drop(*shards.columns))
    layout = ShardLayout(
        metadata["frequent"],
        metadata["edges"],
        metadata["n_words"].item(),
        metadata["shard_words"].item(),
    )
    smoothing = Smoothing(metadata["classes"].reshape(3, -1))
    return LanguageModel(
        shards,
        smoothing,
        broadcast(astuple(layout)),
        broadcast(metadata["continuations"]),
    )


def save_index(index: GraphIndex, path: str) -> None:
    """Save the graphs as one row per node, plus one metadata row with a null ``node`` for the Voronoi cells."""
    centres = index.cells.centres
    metadata = _arrays_to_row(
        index.nodes.sparkSession,
        centres=centres,
        shape=centres.shape,
        shard_counts=index.shard_counts,
    )
    write_snapshot(union_tables([index.nodes, metadata]), path)


def load_index(spark: SparkSession, path: str) -> GraphIndex:
    """Load the latest index saved by ``save_index``."""
    snapshot = _newest(spark, path)
    metadata = _row_to_arrays(
        snapshot.where("node IS NULL").select("centres", "shape", "shard_counts")
    )
    cells = VoronoiCells(metadata["centres"].reshape(metadata["shape"]))
    return GraphIndex(
        snapshot.where("node IS NOT NULL").drop(*metadata),
        cells,
        metadata["shard_counts"],
    )


def _newest(spark: SparkSession, path: str) -> DataFrame:
    snapshot = read_latest_snapshot(spark, path)
    if snapshot is None:
        raise FileNotFoundError(f"Nothing has been saved under {path}")
    return snapshot


def _arrays_to_row(spark: SparkSession, **arrays) -> DataFrame:
    return spark.createDataFrame(
        pa.table({name: [np.ravel(values)] for name, values in arrays.items()})
    )


def _row_to_arrays(row_df: DataFrame) -> dict[str, np.ndarray]:
    table = row_df.toArrow()
    return {name: table[name][0].values.to_numpy() for name in table.column_names}
