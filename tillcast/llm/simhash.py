"""Near-duplicate detection with SimHash and a meet-in-the-middle Hamming distance search.

Two fingerprints within a Hamming radius share a bit-flipped variant within half that radius of each. Every distinct
fingerprint emits its variants, and a shuffle on the variant co-locates all close pairs. Fingerprints are deduplicated
first and each variant can only come from a few neighbors, so there are no hot buckets even in a skewed corpus.
"""

from __future__ import annotations

from functools import partial
from itertools import repeat
from math import comb

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr
from xxhash import xxh64_intdigest

from tillcast.functions.sql import aggregate
from tillcast.llm.components import connected_components
from tillcast.llm.rows import DOCUMENT_KEY, deduplicate_by_key, join_key_table
from tillcast.llm.texts import map_texts
from tillcast.operators.cleaning import union_tables
from tillcast.session import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

_HASH_SEED = 42
_VARIANTS_PER_TASK = 400_000


def fingerprint_texts(
    texts: list[bytes], shingle_words: int = SHINGLE_WORDS
) -> list[int]:
    """Compute the signed 64-bit SimHash of each text: the bits set in more than half of its shingles' XXH64 hashes.

    Texts are split on ASCII whitespace, and only ASCII letters are lowercased. A text with fewer than ``shingle_words``
    words forms a single shingle, and a text with no words has fingerprint 0.
    """
    fingerprints = []
    for text in texts:
        words = text.lower().split()
        shingles = map(
            b" ".join,
            zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64
        )
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        fingerprints.append(
            np.packbits(bit_counts > len(hashes) // 2).view(np.int64).item()
        )
    return fingerprints


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for every row of ``docs``, which needs ``doc_id`` and ``text``.

    Fingerprints cover the full text and are linked if their Hamming distance is at most ``max_distance``.
    ``component_id`` is the smallest ``doc_id`` in the connected component. Null and blank texts have fingerprint 0 and
    are linked like any other. Rows with null ids are included, but ``component_id`` is null only if every id in the
    component is null. Duplicate rows are preserved, and other columns are ignored.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    return fingerprints.join(
        _find_component_representatives(fingerprints, max_distance).hint("merge"),
        "fingerprint",
    ).selectExpr("row_key.doc_id", "fingerprint", "leader.doc_id AS component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per ``group_near_duplicates`` component: the one with the lowest id.

    Ties between different texts with the same id are broken by text hash.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    representatives = (
        _find_component_representatives(fingerprints, max_distance)
        .where("is_root")
        .selectExpr("leader AS row_key")
    )
    return join_key_table(
        deduplicate_by_key(docs, DOCUMENT_KEY, fingerprints),
        DOCUMENT_KEY,
        representatives,
        "left_semi",
    )


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return verified edges ``(a, b)`` that connect all distinct fingerprints within ``max_distance`` bits.

    Instead of generating all pairs in a bucket, each member is linked to a hub: the smallest fingerprint within half
    the radius of the variant. The hub is within range of every member, so any two close members connect through it.

    An odd radius 2h + 1 leaves a one-bit gap between two Hamming balls of radius h. One of the two fingerprints has at
    least h + 1 of the differing bits set, so the variants that clear h + 1 set bits are enough to cover the gap.
    """
    if not 0 <= max_distance <= 7:
        raise ValueError(f"The distance must lie between 0 and 7 bits: {max_distance}")
    half_radius = max_distance // 2
    n_variants = fingerprints.count() * sum(
        comb(64, n_flips) for n_flips in range(half_radius + 1)
    )
    tasks = max(
        n_variants // _VARIANTS_PER_TASK,
        fingerprints.sparkSession.sparkContext.defaultParallelism,
    )
    centers = fingerprints.select("fingerprint").repartition(tasks, "fingerprint")
    hamming_ball = union_tables(
        _generate_bit_flips(centers, n_bits) for n_bits in range(half_radius + 1)
    )
    members = (
        hamming_ball.union(
            _generate_bit_flips(centers, half_radius + 1, only_set_bits=True)
        )
        if max_distance % 2
        else hamming_ball
    )
    hubs = aggregate(
        _repartition_by_variant(hamming_ball, half_radius, tasks),
        ["variant"],
        hub="min(fingerprint)",
    )
    candidate_pairs = _repartition_by_variant(members, half_radius + 1, tasks).join(
        hubs.hint("shuffle_hash"), "variant"
    )
    verified_pairs = candidate_pairs.where(
        f"bit_count(fingerprint ^ hub) BETWEEN 1 AND {max_distance}"
    )
    return verified_pairs.selectExpr(
        "least(fingerprint, hub) AS a", "greatest(fingerprint, hub) AS b"
    ).distinct()


def _generate_bit_flips(
    fingerprints: DataFrame, n_bits: int, only_set_bits: bool = False
) -> DataFrame:
    """Return ``(fingerprint, flips)`` for every way to flip ``n_bits`` bits.

    Each byte of ``flips`` holds the 1-based position of one flipped bit.
    """
    variants = fingerprints.selectExpr("fingerprint", "0 AS flips")
    for _ in range(n_bits):
        variants = variants.selectExpr("*", "explode(sequence(1, 64)) AS bit").where(
            "bit > (flips & 255)"
        )
        if only_set_bits:
            variants = variants.where("getbit(fingerprint, bit - 1) = 1")
        variants = variants.selectExpr("fingerprint", "flips * 256 + bit AS flips")
    return variants


def _repartition_by_variant(
    flips_df: DataFrame, max_flips: int, tasks: int
) -> DataFrame:
    """Return ``(fingerprint, variant)``, partitioned by variant.

    The shuffle carries the compact ``flips`` encoding rather than the 8-byte variant, which is recomputed afterwards.
    """
    bit_positions = (
        f"(shiftright(flips, {8 * byte_index}) & 255)"
        for byte_index in range(max_flips)
    )
    variant = expr(
        " ^ ".join(
            [
                "fingerprint",
                *(f"shiftleft(bigint({bit} > 0), {bit} - 1)" for bit in bit_positions),
            ]
        )
    )
    return flips_df.repartition(tasks, variant).select(
        "fingerprint", variant.alias("variant")
    )


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    fingerprint = map_texts(
        partial(fingerprint_texts, shingle_words=shingle_words), "bigint"
    )
    return materialize(
        docs.select(
            expr(DOCUMENT_KEY).alias("row_key"), fingerprint.alias("fingerprint")
        )
    )


def _find_component_representatives(
    fingerprints: DataFrame, max_distance: int
) -> DataFrame:
    """Return ``(fingerprint, leader, is_root)`` for each distinct fingerprint.

    ``leader`` is the smallest document key in the fingerprint's component, with null ids last. Both sides of every join
    are materialized so that adaptive query execution can split the skewed partition of a very large component.
    """
    min_key_expr = "min(struct(row_key.doc_id IS NULL AS unnamed, row_key)).row_key"
    distinct_df = materialize(
        aggregate(fingerprints, ["fingerprint"], row_key=min_key_expr)
    )
    roots = connected_components(
        link_fingerprints(distinct_df, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    components = distinct_df.join(roots.hint("merge"), "fingerprint", "left")
    components = materialize(
        components.withColumn("root", coalesce("root", "fingerprint"))
    )
    representatives = materialize(aggregate(components, ["root"], leader=min_key_expr))
    joined_df = components.join(representatives.hint("merge"), "root")
    return materialize(
        joined_df.selectExpr("fingerprint", "leader", "fingerprint = root AS is_root")
    )
