"""Corpus table schemas and loading. Each table is a Parquet file or directory at ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, StructType

from tillcast.sources.tables import get_table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "preferences": "pair_id bigint, side string, turn bigint, role string, text string",
}


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a corpus table and cast its scalar columns to the declared types. Array and extra columns are unchanged."""
    scalar_fields = (
        field
        for field in StructType.fromDDL(SCHEMAS[name])
        if not isinstance(field.dataType, ArrayType)
    )
    raw_df = spark.read.parquet(get_table_path(data_dir, name))
    return raw_df.withColumns(
        {field.name: raw_df[field.name].cast(field.dataType) for field in scalar_fields}
    )
