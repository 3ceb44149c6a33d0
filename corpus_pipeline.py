"""Build a training mix from raw documents, removing toxic text, near-duplicates, benchmark contamination and PII.

Each stage consumes the output of the previous one. All stages but the last preserve the schema; the last adds each
copy's position in the mix. Null or blank texts pass the filters, are treated as duplicates of each other, and are
excluded from the mix because they contribute no words. See the operators' docstrings for other edge cases.
"""

from __future__ import annotations

import hashlib
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillcast.functions.sql import with_columns
from tillcast.llm.decontamination import drop_contaminated
from tillcast.llm.jobs import (
    WEIGHT_PATTERN,
    load_pseudonym_key,
    train_toxicity_model_from_labels,
)
from tillcast.llm.mixing import cycled_weights, mix_sources
from tillcast.llm.pseudonyms import pseudonymize
from tillcast.llm.simhash import drop_near_duplicates
from tillcast.llm.tables import load_table
from tillcast.llm.toxicity import drop_toxic
from tillcast.session import resolve_output_dir
from tillcast.sources.snapshots import run_cached_query, compute_cache_key
from tillcast.sources.tables import get_table_path
from tillcast.sources.versions import compute_files_digest


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled documents in ``sf_dir``."""
    return drop_toxic(docs, train_toxicity_model_from_labels(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash fingerprint, keeping the first document of each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the benchmark in ``sf_dir``."""
    return drop_contaminated(docs, load_table(spark, sf_dir, "benchmark"))


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pseudonymize PII, adjusting ``n_chars`` when a replaced date changes the text length."""
    length_expr = "coalesce(length(text), 0)"
    pseudonymized_df = pseudonymize(
        with_columns(docs, n_chars=f"n_chars - {length_expr}"),
        load_pseudonym_key(spark),
    )
    return with_columns(pseudonymized_df, n_chars=f"n_chars + {length_expr}")


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample whole documents to match the target source weights, and assign them to shards."""
    return mix_sources(docs, partial(cycled_weights, pattern=WEIGHT_PATTERN))


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("pii", replace_personal_data),
    ("mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the training mix.

    Each stage's output is checkpointed to Parquet and read back by the next stage. A rerun with the same ``output_dir``
    resumes after the last completed stage, unless an input file or the pseudonym key it depends on has changed.
    """
    checkpoint_dir = resolve_output_dir(spark, output_dir)
    cache_key = ""
    docs = load_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        cache_key = compute_cache_key(
            cache_key, _stage_inputs_digest(spark, sf_dir, name)
        )
        docs, _ = run_cached_query(
            spark,
            partial(stage, spark, docs, sf_dir),
            f"{checkpoint_dir}/{name}/{cache_key}",
        )
    return docs


def _stage_inputs_digest(spark: SparkSession, sf_dir: str, name: str) -> str:
    """Return a digest of a stage's inputs, excluding the previous stage's output."""
    if name == "pii":
        return hashlib.sha256(b"resume " + load_pseudonym_key(spark)).hexdigest()
    tables = {
        "toxicity": ("documents", "labels"),
        "decontamination": ("benchmark",),
    }.get(name)
    return (
        compute_files_digest(spark, [get_table_path(sf_dir, table) for table in tables])
        if tables
        else ""
    )
