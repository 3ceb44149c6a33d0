"""Token counting with a cache keyed by content digest, so the same tokenizer never encodes a text twice.

The cache is a directory of Parquet batches at ``tokenizer=<digest>/<batch>`` with rows ``(digest, n_tokens)``. Each run
only appends its own batches and reads only committed ones, so runs can safely overlap or be interrupted at any point.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from functools import cached_property
from importlib.metadata import version
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tillcast.functions.sql import aggregate
from tillcast.llm.rows import deduplicate_by_key, join_key_table
from tillcast.llm.texts import map_texts
from tillcast.session import materialize
from tillcast.sources.folders import HadoopDirectory

# Normalisation expressions for ``text``. The normalised text is both hashed and encoded, so they can share one cache.
RAW_TEXT_SQL = "make_valid_utf8(coalesce(text, ''))"
NORMALIZED_NEWLINES_SQL = rf"regexp_replace({RAW_TEXT_SQL}, '\r\n?', '\n')"

_LIBRARY_BY_SUFFIX = {".model": "sentencepiece", ".json": "tokenizers"}
_ROW_KEY = "struct(doc_id, unhex(sha2(content, 256)) AS digest)"


class TokenCounter:
    """Counts tokens using a SentencePiece ``.model`` or Tokenizers ``.json`` file, needed only on the driver.

    No BOS, EOS or other special tokens are added, and truncation and padding are disabled.
    """

    def __init__(self, path: str):
        if Path(path).suffix not in _LIBRARY_BY_SUFFIX:
            raise ValueError(
                f"A tokenizer file ends in {' or '.join(_LIBRARY_BY_SUFFIX)}: {path}"
            )
        self._library = _LIBRARY_BY_SUFFIX[Path(path).suffix]
        self._model = Path(path).read_bytes()

    @property
    def digest(self) -> str:
        """Hash of the file contents and library version, which identifies the tokenizer version."""
        return hashlib.sha256(
            f"{self._library} {version(self._library)}\n".encode() + self._model
        ).hexdigest()

    def __call__(self, texts: list[bytes]) -> list[int]:
        return [len(self._encode(text.decode())) for text in texts]

    @cached_property
    def _encode(self) -> Callable:
        """Load the encode function, importing lazily so only the library for this file type must be installed."""
        if self._library == "sentencepiece":
            from sentencepiece import SentencePieceProcessor

            return SentencePieceProcessor(model_proto=self._model).encode
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_buffer(self._model)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda text: tokenizer.encode(text, add_special_tokens=False)


class TokenCountCache:
    """Persistent cache of token counts for one tokenizer version."""

    def __init__(self, spark: SparkSession, path: str, tokenizer_digest: str):
        self._spark = spark
        self._folder = HadoopDirectory(spark, f"{path}/tokenizer={tokenizer_digest}")

    def read(self) -> DataFrame:
        """Read ``(digest, n_tokens)`` from all committed batches. Concurrent runs may have written duplicates."""
        committed_batches = [
            name
            for name in self._folder.names()
            if self._folder.has(f"{name}/_SUCCESS")
        ]
        return self._spark.read.schema("digest binary, n_tokens bigint").parquet(
            *map(self._folder.child, committed_batches)
        )

    def append(self, counts_df: DataFrame) -> None:
        """Write ``(digest, n_tokens)`` rows as a new batch."""
        writer = counts_df.hint("rebalance").write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(self._folder.child(self._folder.claim()))


def count_tokens(
    docs: DataFrame,
    counter: TokenCounter,
    cache_dir: str,
    normalize_expr: str = RAW_TEXT_SQL,
) -> DataFrame:
    """Return ``(doc_id, n_bytes, n_tokens)`` for every row of ``docs``, which must have ``doc_id`` and ``text``.

    Both counts cover the full text after applying ``normalize_expr``. The default only replaces null with an empty
    string and repairs invalid UTF-8. Each distinct text missing from the cache is encoded once and then cached.
    Duplicate rows and null ids are preserved, other columns are ignored, and empty input leaves the cache unchanged.

    Duplicates are grouped by digest rather than by full text. With no cache misses, the texts are scanned only once.
    """
    cache = TokenCountCache(docs.sparkSession, cache_dir, counter.digest)
    normalized_df = docs.selectExpr("doc_id", f"{normalize_expr} AS content")
    row_keys_df = materialize(
        normalized_df.selectExpr(
            f"{_ROW_KEY} AS row_key", "bigint(octet_length(content)) AS n_bytes"
        )
    )
    digests_df = row_keys_df.select("row_key.*", "n_bytes")
    distinct_digests_df = aggregate(digests_df, ["digest"], doc_id="min(doc_id)")
    cache_misses_df = materialize(
        distinct_digests_df.join(cache.read(), "digest", "left_anti")
    )
    if not cache_misses_df.isEmpty():
        missing_keys_df = cache_misses_df.selectExpr(
            "struct(doc_id, digest) AS row_key"
        )
        uncached_df = join_key_table(
            deduplicate_by_key(normalized_df, _ROW_KEY, row_keys_df),
            _ROW_KEY,
            missing_keys_df,
            "left_semi",
        )
        new_counts_df = uncached_df.withColumn(
            "n_tokens", map_texts(counter, "bigint", "content")
        )
        cache.append(
            new_counts_df.selectExpr(f"{_ROW_KEY}.digest AS digest", "n_tokens")
        )
    # Materialize both sides of the join so AQE can split partitions skewed by heavily duplicated texts.
    cached_counts_df = cache.read().join(distinct_digests_df, "digest", "left_semi")
    counts_df = materialize(
        aggregate(cached_counts_df, ["digest"], n_tokens="min(n_tokens)")
    )
    return digests_df.join(counts_df.hint("merge"), "digest").select(
        "doc_id", "n_bytes", "n_tokens"
    )
