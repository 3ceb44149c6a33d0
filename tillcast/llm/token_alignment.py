"""Cross-tokenizer token alignment and id co-occurrence counts for cross-tokenizer distillation.

A text is split into alignment groups at the byte offsets where both an A token and a B token end. Within a group,
every A token is linked to every B token. Most groups are identity pairs (``is_twin``): one token from each side with
the same bytes. These are detected with an A-to-B id lookup array and counted in dense vectors the size of A's
vocabulary, so only non-identity pairs are shuffled as individual pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, expr, lit, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillcast.functions.sql import aggregate, with_columns, quoted
from tillcast.llm.kernels.token_groups import (
    AlignmentGroups,
    IdentityMap,
    LinkCounts,
    id_labels,
)
from tillcast.llm.kernels.word_tokens import encode_texts
from tillcast.llm.texts import iter_chunk_slices, build_struct_lists, to_utf8_bytes
from tillcast.llm.vocabularies import load_vocabulary
from tillcast.session import materialize

MAX_BROADCAST_PAIRS = 2_000_000

_ALIGNMENT_COLUMN_TYPES = {"a_ids": "binary", "b_ids": "binary", "groups": "string"}
_METRIC_COLUMNS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
# Chunk sizes in bytes. Repeated words are encoded once per text chunk; id chunks are sized to fit in the CPU cache.
_ENCODED_AT_ONCE = 16 << 20
_GROUPED_AT_ONCE = 1 << 18
_CHUNKS_PER_AGGREGATION = 64


class TokenizerPair:
    """Tokenizers A and B, each loaded from a byte-level ``.json`` or a SentencePiece ``.model`` file."""

    def __init__(self, a_path: str, b_path: str):
        self.sides = [load_vocabulary(path) for path in (a_path, b_path)]
        self.identity = IdentityMap(
            *(vocab.token_bytes.to_pylist() for vocab in self.sides)
        )


def align_tokens(docs: DataFrame, tokenizers: TokenizerPair) -> DataFrame:
    """Replace the ``text`` column with ``a_ids``, ``b_ids`` and ``groups`` (formatted as ``a1,a2|b1;a3|b2,b3``).

    Ids are packed as in training files: unsigned little-endian integers, two bytes each if both vocabularies fit.
    A text has no tokens or groups if it is null or empty, or if it does not round-trip through both tokenizers (for
    example, invalid UTF-8). Texts are never truncated. The output columns overwrite existing columns of the same name.
    All rows and other columns are preserved, and no shuffle is needed.
    """
    identity = tokenizers.identity
    passthrough_cols = _passthrough_columns(docs, "text")

    def align_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labels = id_labels(identity)
        for chunk in (
            batch[rows]
            for batch in batches
            for rows in iter_chunk_slices(batch["text"], _ENCODED_AT_ONCE)
        ):
            remaining = chunk["kept"]
            for a_ids, b_ids in encode_texts(
                chunk["text"].to_pylist(), tokenizers.sides, identity.id_type
            ):
                group_strings = AlignmentGroups(identity, a_ids, b_ids).written(labels)
                yield pa.record_batch(
                    [remaining[: len(a_ids)], a_ids, b_ids, group_strings],
                    ["kept", *_ALIGNMENT_COLUMN_TYPES],
                )
                remaining = remaining[len(a_ids) :]

    packed_df = docs.select(
        _pack_columns(passthrough_cols), to_utf8_bytes().alias("text")
    )
    schema = StructType(
        [
            packed_df.schema["kept"],
            *StructType.fromDDL(
                ", ".join(map(" ".join, _ALIGNMENT_COLUMN_TYPES.items()))
            ),
        ]
    )
    return packed_df.mapInArrow(align_partition, schema).select(
        *(f"kept.{name}" for name in passthrough_cols), *_ALIGNMENT_COLUMN_TYPES
    )


def count_links(aligned_df: DataFrame, identity: IdentityMap) -> DataFrame:
    """Return ``(a_id, b_id, is_twin, n_docs)``, the document frequency of each linked id pair in ``aligned_df``.

    Duplicate rows are counted separately, and empty input produces no pairs. Counts are pre-aggregated within each
    task before the shuffle, so a pair that occurs in every document does not cause skew.
    """
    schema = StructType.fromDDL("pair bigint, n_docs bigint, twin_docs array<bigint>")
    arrow_schema = to_arrow_schema(schema)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        identity_counts = np.zeros(identity.n_a, np.int64)

        def count_chunk(groups: AlignmentGroups) -> pa.Table:
            identity_links, other_links = groups.links()
            np.add.at(identity_counts, *_count_texts_by_key(identity_links))
            return pa.table(list(_count_texts_by_key(other_links)), ["pair", "n_docs"])

        chunks = (
            groups
            for batch in batches
            for groups in _iter_group_chunks(identity, *batch.columns)
        )
        for tables in batched(map(count_chunk, chunks), _CHUNKS_PER_AGGREGATION):
            totals = (
                pa.concat_tables(tables)
                .group_by("pair", use_threads=False)
                .aggregate([("n_docs", "sum")])
            )
            columns = [totals["pair"], totals["n_docs_sum"], pa.nulls(len(totals))]
            yield from pa.table(columns, arrow_schema.names).cast(
                arrow_schema
            ).to_batches()
        yield pa.RecordBatch.from_pylist([{"twin_docs": identity_counts}], arrow_schema)

    partial_counts_df = materialize(
        aligned_df.select("a_ids", "b_ids").mapInArrow(count_partition, schema)
    )
    exploded_df = partial_counts_df.selectExpr(
        "posexplode(twin_docs) AS (a_id, n_docs)"
    ).where("n_docs > 0")
    id_mapping = pa.table(
        {
            "a_id": np.arange(identity.n_a, dtype=np.int32),
            "b_id": identity.twin.astype(np.int32),
        }
    )
    identity_pairs_df = aggregate(exploded_df, ["a_id"], n_docs="sum(n_docs)")
    identity_pairs_df = identity_pairs_df.join(
        broadcast(aligned_df.sparkSession.createDataFrame(id_mapping)), "a_id"
    )
    other_pairs_df = aggregate(
        partial_counts_df.where("pair IS NOT NULL"), ["pair"], n_docs="sum(n_docs)"
    )
    other_pairs_df = other_pairs_df.selectExpr(
        f"int(pair div {identity.n_b})",
        f"int(pair % {identity.n_b})",
        "false",
        "n_docs",
    )
    return identity_pairs_df.selectExpr(
        "a_id", "b_id", "true AS is_twin", "n_docs"
    ).union(other_pairs_df)


def score_links(
    aligned_df: DataFrame,
    counts_df: DataFrame,
    identity: IdentityMap,
    max_broadcast_pairs: int = MAX_BROADCAST_PAIRS,
) -> DataFrame:
    """Replace the token and group columns with alignment metrics, using the pair counts from ``count_links``.

    ``n_a``, ``n_b``, ``n_groups`` and ``n_links`` count a text's tokens, groups and links. ``count_sum`` is the sum of
    the pair counts over all links, and ``n_best`` is the number of links whose pair has the maximum count for its A id,
    including ties. Pairs missing from ``counts_df`` contribute to neither. Texts without tokens get zeros. The metrics
    overwrite existing columns of the same name. All rows and other columns are preserved and are shuffled once.

    Identity pairs and frequent pairs (fewer than ``max_broadcast_pairs``) are resolved with a broadcast lookup. Only
    rare pairs are joined, so the join has no hot keys.
    """
    counts_df = materialize(
        with_columns(counts_df, pair=f"bigint(a_id) * {identity.n_b} + b_id")
    )
    max_counts_df = materialize(
        aggregate(
            counts_df,
            ["a_id"],
            highest="max(n_docs)",
            as_twin="max(if(is_twin, n_docs, 0))",
        )
    )
    lookup = _FrequentPairLookup.of(
        counts_df, max_counts_df, identity.n_a, max_broadcast_pairs
    )
    broadcast_lookup = aligned_df.sparkSession.sparkContext.broadcast(tuple(lookup))
    metric_fields = ", ".join(f"{name} bigint" for name in _METRIC_COLUMNS[2:])

    @arrow_udf(f"{metric_fields}, rare array<struct<pair: bigint, n_links: bigint>>")
    def score_with_lookup(a_ids: pa.Array, b_ids: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _FrequentPairLookup(*broadcast_lookup.value).score(groups)
                for groups in _iter_group_chunks(identity, a_ids, b_ids)
            ]
        )

    passthrough_cols = _passthrough_columns(aligned_df, *_METRIC_COLUMNS)
    projected_df = aligned_df.select(
        _pack_columns(passthrough_cols),
        *(
            expr(f"length({side}_ids) div {identity.id_type.itemsize} AS n_{side}")
            for side in "ab"
        ),
        score_with_lookup("a_ids", "b_ids").alias("found"),
    )
    partial_scores_df = materialize(
        projected_df.selectExpr(
            "monotonically_increasing_id() AS row_no", "kept", "n_a", "n_b", "found.*"
        )
    )
    other_pairs_df = counts_df.where("NOT is_twin").join(
        broadcast(max_counts_df), "a_id"
    )
    rare_scores_df = aggregate(
        partial_scores_df.selectExpr("row_no", "inline(rare)").join(
            other_pairs_df, "pair"
        ),
        ["row_no"],
        more_best="sum(if(n_docs = highest, n_links, 0))",
        more_sum="sum(n_links * n_docs)",
    )
    return partial_scores_df.join(rare_scores_df, "row_no", "left").selectExpr(
        *(f"kept.{name}" for name in passthrough_cols),
        *_METRIC_COLUMNS[:-2],
        "n_best + coalesce(more_best, 0) AS n_best",
        "count_sum + coalesce(more_sum, 0) AS count_sum",
    )


class _FrequentPairLookup(NamedTuple):
    """Broadcast lookup of the maximum and identity-pair counts per A id, plus the frequent non-identity pairs."""

    highest: np.ndarray
    as_twin: np.ndarray
    pairs: pd.Index
    n_docs: np.ndarray
    is_best: np.ndarray

    @classmethod
    def of(
        cls, counts_df: DataFrame, max_counts_df: DataFrame, n_ids: int, max_pairs: int
    ) -> _FrequentPairLookup:
        """Build the lookup from pairs above ``1 / max_pairs`` of the total count; fewer than ``max_pairs`` qualify."""
        max_counts = max_counts_df.toArrow()
        counts_by_id = np.zeros((2, n_ids), np.int64)
        counts_by_id[:, max_counts["a_id"].to_numpy()] = (
            max_counts["highest"].to_numpy(),
            max_counts["as_twin"].to_numpy(),
        )
        other_pairs_df = counts_df.where("NOT is_twin")
        total = other_pairs_df.selectExpr("coalesce(sum(n_docs), 0)").first()[0]
        frequent_pairs = (
            other_pairs_df.where(f"n_docs > {total // max_pairs}")
            .select("a_id", "pair", "n_docs")
            .toArrow()
        )
        a_ids, pairs, n_docs = (column.to_numpy() for column in frequent_pairs.columns)
        return cls(
            *counts_by_id, pd.Index(pairs), n_docs, n_docs == counts_by_id[0, a_ids]
        )

    def score(self, groups: AlignmentGroups) -> pa.Array:
        """Return each text's partial metrics from the lookup, plus the ``rare`` links that still need a join."""
        (identity_links, other_links), n_texts = groups.links(), len(groups.per_text)
        indices = self.pairs.get_indexer(other_links.key)
        frequent_links, rare_links = (
            LinkCounts(*(column[mask] for column in other_links))
            for mask in (indices >= 0, indices < 0)
        )
        indices, identity_counts = (
            indices[indices >= 0],
            self.as_twin[identity_links.key],
        )

        def sum_per_text(
            *weighted_links: tuple[LinkCounts, np.ndarray | int]
        ) -> np.ndarray:
            sums = np.zeros(n_texts, np.int64)
            for links, weights in weighted_links:
                np.add.at(sums, links.owner, links.n_links * weights)
            return sums

        identity_is_best = (identity_counts == self.highest[identity_links.key]) & (
            identity_counts > 0
        )
        metrics = {
            "n_groups": groups.per_text,
            "n_links": sum_per_text((identity_links, 1), (other_links, 1)),
            "n_best": sum_per_text(
                (identity_links, identity_is_best),
                (frequent_links, self.is_best[indices]),
            ),
            "count_sum": sum_per_text(
                (identity_links, identity_counts),
                (frequent_links, self.n_docs[indices]),
            ),
            "rare": build_struct_lists(
                rare_links.owner,
                n_texts,
                pair=rare_links.key,
                n_links=rare_links.n_links,
            ),
        }
        return pa.StructArray.from_arrays(list(metrics.values()), list(metrics))


def _iter_group_chunks(
    identity: IdentityMap, a_ids: pa.Array, b_ids: pa.Array
) -> Iterator[AlignmentGroups]:
    return (
        AlignmentGroups(identity, a_ids[rows], b_ids[rows])
        for rows in iter_chunk_slices(a_ids, _GROUPED_AT_ONCE)
    )


def _passthrough_columns(df: DataFrame, *excluded: str) -> list[str]:
    return [
        quoted(name)
        for name in df.columns
        if name.lower() not in (*_ALIGNMENT_COLUMN_TYPES, *excluded)
    ]


def _pack_columns(columns: list[str]) -> Column:
    """Pack ``columns``, which may be empty, into a single struct column named ``kept``."""
    return struct(lit(0).alias("groups"), *columns).alias("kept")


def _count_texts_by_key(links: LinkCounts) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys and the number of texts containing each."""
    text_index_bits = int(links.owner.max(initial=0)).bit_length()
    packed = np.sort(links.key << text_index_bits | links.owner)
    keys = packed[np.diff(packed, prepend=-1) > 0] >> text_index_bits
    run_starts = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[run_starts], np.diff(run_starts, append=len(keys))
