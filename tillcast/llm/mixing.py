"""Mix sources to target weights, producing output shards that are each a uniform random sample of the mix.

Each source's documents are shuffled with a seed and repeated for as many epochs as its target requires, and this stream
is split into blocks of words. A binary tree over the shards divides the sources' exact block quotas: each node samples
its left half from the multivariate hypergeometric distribution. Each shard thus gets a range of every source's blocks
under a keyed permutation, disjoint from all other shards' ranges, and shuffles those blocks locally. The result has
the same distribution as a global shuffle of all blocks, but needs no coordination between shards.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import cycle
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from tillcast.functions.sql import aggregate, with_columns, over
from tillcast.llm.kernels.feistel import FeistelPermutation
from tillcast.llm.rows import deduplicate_by_key, join_key_table
from tillcast.operators.cleaning import union_tables
from tillcast.operators.ranking import add_running_total
from tillcast.session import materialize

Weights = Mapping[str | None, float]

MAX_SOURCES = 100_000

_WORD_COUNT_EXPR = r"coalesce(bigint(regexp_count(text, r'[^\x20\x09-\x0D]+')), 0)"
_ROW_KEY_EXPR = "struct(doc_id, xxhash64(source IS NULL, source, text) AS text_hash)"
# NumPy's hypergeometric sampler requires a population of fewer than a billion items.
_MAX_BLOCKS = 900_000_000
_CLOSING_DOCUMENTS, _NEAR_ENOUGH = 16, 0.01


@dataclass(frozen=True)
class MixConfig:
    """Size and shard layout of a mix.

    The mix targets ``share`` times the corpus word count and repeats no document more than ``max_epochs`` times. Shards
    hold about ``shard_words`` words. Blocks hold ``block_words``, or more if needed to stay under a billion blocks.
    """

    share: float = 1.0
    max_epochs: int = 3
    shard_words: int = 1 << 23
    block_words: int = 1 << 10
    seed: int = 0

    def __post_init__(self):
        if (
            self.share < 0
            or self.seed < 0
            or min(self.max_epochs, self.shard_words, self.block_words) < 1
        ):
            raise ValueError(f"Impossible recipe: {self}")


@dataclass(frozen=True)
class MixPlan:
    """Sampling and shard assignments for a mix, without the document texts.

    ``listing`` has ``(row_key, source_no, start, size, source_size, target)`` for every input row, and ``placements``
    has ``(row_key, start, size, epoch, shard, position)`` for every sampled copy.
    """

    listing: DataFrame
    placements: DataFrame
    n_shards: int

    def by_document(self) -> DataFrame:
        """Return ``(doc_id, size, source_size, target, taken, shards)`` for every input row. Sizes are in words."""
        join_keys = ["row_key", "start"]
        copy_stats = aggregate(
            self.placements,
            join_keys,
            taken="sum(size)",
            shards="sort_array(collect_list(shard))",
        )
        return self.listing.join(copy_stats, join_keys, "left").selectExpr(
            "row_key.doc_id",
            "size",
            "source_size",
            "target",
            "coalesce(taken, 0) AS taken",
            "coalesce(shards, array()) AS shards",
        )


def mix_sources(
    docs: DataFrame,
    weights: Weights | Callable[[list], Weights],
    config: MixConfig = MixConfig(),
) -> DataFrame:
    """Return the rows of ``docs`` sampled by ``plan_mix``, one partition per shard, each sorted in training order.

    Adds or replaces the zero-based columns ``epoch``, ``shard`` and ``position``.
    """
    plan = plan_mix(docs, weights, config)
    placement_cols = ["epoch", "shard", "position"]
    unique_docs = deduplicate_by_key(
        docs.drop(*placement_cols), _ROW_KEY_EXPR, plan.listing
    )
    mixed = join_key_table(
        unique_docs,
        _ROW_KEY_EXPR,
        plan.placements.select("row_key", *placement_cols),
        "inner",
    )
    return mixed.repartitionById(plan.n_shards, "shard").sortWithinPartitions(
        "shard", "position"
    )


def plan_mix(
    docs: DataFrame,
    weights: Weights | Callable[[list], Weights],
    config: MixConfig = MixConfig(),
) -> MixPlan:
    """Compute how often to sample each row of ``docs`` (``doc_id``, ``source``, ``text``) and assign copies to shards.

    ``weights`` maps sources to their relative weights, or is a function that builds that map from the sorted sources.
    Null is treated as a regular source and sorts last. Sources without a weight are excluded. Raises an error if there
    are more than ``MAX_SOURCES`` sources.

    Documents are never split. Within a source, copy counts differ by at most one, and the sampled word count is within
    half a document of the target. Null or blank texts have size 0 and are never sampled. Every row counts as a
    document, including duplicates and rows with a null id. The plan depends on the rows and the seed, not on row order.
    """
    spark = docs.sparkSession
    doc_sizes = materialize(
        docs.selectExpr(
            f"{_ROW_KEY_EXPR} AS row_key", "source", f"{_WORD_COUNT_EXPR} AS size"
        )
    )
    source_sizes = _collect_source_sizes(doc_sizes)
    targets = compute_capped_targets(
        source_sizes,
        weights(list(source_sizes)) if callable(weights) else weights,
        config,
    )
    sources = pa.table(
        {
            "source_no": pa.array(range(len(source_sizes)), pa.int32()),
            "name": pa.array(list(source_sizes), pa.string()),
            "source_size": pa.array(source_sizes.values(), pa.int64()),
            "target": pa.array(targets.values(), pa.float64()),
        }
    )
    with_targets = doc_sizes.join(
        broadcast(spark.createDataFrame(sources)), expr("source <=> name")
    ).drop("source", "name")
    with_sort_key = with_columns(
        with_targets, lot=f"struct(xxhash64({config.seed}L, row_key) AS draw, row_key)"
    )
    with_offsets = add_running_total(with_sort_key, ["source_no"], "lot", "size", "end")
    listing = materialize(
        with_columns(with_offsets, start="end - size").drop("lot", "end")
    )

    total_words = sum(targets.values())
    block_words = max(config.block_words, ceil(total_words / _MAX_BLOCKS))
    quotas = np.array(
        [ceil(target / block_words) for target in targets.values()], np.int64
    )
    n_shards = max(1, ceil(total_words / config.shard_words))
    n_partitions = min(
        n_shards, max(spark.sparkContext.defaultParallelism, n_shards // 100)
    )
    blocks = spark.range(0, n_shards, 1, n_partitions).mapInArrow(
        partial(_draw_blocks, quotas=quotas, n_shards=n_shards, seed=config.seed),
        "source_no int, block bigint, shard int, slot bigint",
    )
    copies = with_columns(_copies(listing), block=f"offset DIV {block_words}")
    placements = copies.join(
        blocks.hint("shuffle_hash"), ["source_no", "block"]
    ).selectExpr(
        "row_key",
        "start",
        "size",
        "epoch",
        "shard",
        f"row_number() {over(['shard'], 'slot, offset')} - 1 AS position",
    )
    return MixPlan(listing, placements, n_shards)


def cycled_weights(sources: Sequence[str | None], pattern: Sequence[float]) -> Weights:
    """Assign weights to the sources by cycling through ``pattern``."""
    return dict(zip(sources, cycle(pattern)))


def compute_capped_targets(
    sizes: Mapping[str | None, int], weights: Weights, config: MixConfig
) -> dict[str | None, float]:
    """Allocate words to sources by weight, capping each at ``max_epochs`` and redistributing the excess to the rest."""
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("A weight is negative")
    exact_weights = {
        source: Fraction(weights[source]) for source in sizes if weights.get(source)
    }
    remaining_words = Fraction(config.share) * sum(sizes.values())
    remaining_weight = sum(exact_weights.values())
    targets = dict.fromkeys(sizes, 0.0)
    for source in sorted(
        exact_weights, key=lambda source: sizes[source] / exact_weights[source]
    ):
        target = min(
            remaining_words * exact_weights[source] / remaining_weight,
            config.max_epochs * sizes[source],
        )
        targets[source] = float(target)
        remaining_words = remaining_words - target
        remaining_weight = remaining_weight - exact_weights[source]
    return targets


def compute_shard_quotas(
    quotas: np.ndarray, n_shards: int, shard: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per source, the number of blocks assigned to earlier shards and the number assigned to this shard.

    Only the path from the root to the shard is traversed. Each node's RNG is seeded by its shard range, so all shards
    under that node compute the same split.
    """
    total_blocks = int(quotas.sum())
    offsets = np.zeros_like(quotas)
    low = 0
    high = n_shards
    while high - low > 1:
        middle = (low + high) // 2
        left_capacity = (
            total_blocks * middle // n_shards - total_blocks * low // n_shards
        )
        left_quotas = np.random.default_rng(
            [seed, low, high]
        ).multivariate_hypergeometric(quotas, left_capacity)
        if shard < middle:
            quotas, high = left_quotas, middle
        else:
            quotas = quotas - left_quotas
            offsets = offsets + left_quotas
            low = middle
    return offsets, quotas


def _draw_blocks(
    batches: Iterator[pa.RecordBatch], quotas: np.ndarray, n_shards: int, seed: int
) -> Iterator[pa.RecordBatch]:
    """Yield the blocks assigned to each shard in the ``id`` column, with their shuffled ``slot`` within the shard."""
    for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
        offsets, shard_quotas = compute_shard_quotas(quotas, n_shards, shard, seed)
        blocks = []
        for source in np.flatnonzero(shard_quotas):
            permute = FeistelPermutation(
                str(seed).encode(), f"blocks {source}", int(quotas[source])
            )
            blocks += map(
                permute, range(offsets[source], offsets[source] + shard_quotas[source])
            )
        yield pa.record_batch(
            {
                "source_no": np.repeat(
                    np.arange(len(shard_quotas), dtype=np.int32), shard_quotas
                ),
                "block": np.array(blocks, np.int64),
                "shard": np.full(len(blocks), shard, np.int32),
                "slot": np.random.default_rng([seed, shard, shard + 1]).permutation(
                    len(blocks)
                ),
            }
        )


def _collect_source_sizes(doc_sizes: DataFrame) -> dict[str | None, int]:
    source_sizes = (
        aggregate(doc_sizes, ["source"], words="sum(size)")
        .limit(MAX_SOURCES + 1)
        .collect()
    )
    if len(source_sizes) > MAX_SOURCES:
        raise ValueError(
            f"There are more than {MAX_SOURCES} sources; group them before mixing"
        )
    return dict(sorted(source_sizes, key=lambda row: (row.source is None, row.source)))


def _copies(listing: DataFrame) -> DataFrame:
    """Return one row per sampled copy, with its ``epoch`` and its word ``offset`` in the source's stream.

    The final, partial epoch takes documents in order while they fit. It is then topped up with the remaining document
    whose size is closest to the shortfall, provided that this brings the total closer to the target. While the
    shortfall exceeds 1% of the target, up to 15 more documents are added in the same way.
    """
    docs = with_columns(
        listing.where("size > 0"), epochs="int(floor(target / source_size))"
    )
    docs = with_columns(docs, room="target - epochs * source_size")
    base_copies = docs.selectExpr(
        "*",
        "posexplode(array_repeat(start, epochs + int(start + size <= room))) AS (epoch, at)",
    )
    remaining_docs = docs.where("start + size > room")
    return with_columns(
        union_tables([base_copies, *_select_top_up_docs(remaining_docs)]),
        offset="epoch * source_size + at",
    )


def _select_top_up_docs(remaining_docs: DataFrame) -> Iterator[DataFrame]:
    """Yield top-up documents, one per source per round. Only sources with few or very uneven documents need several."""
    gaps = with_columns(
        aggregate(remaining_docs, ["source_no"], at="min(start)"),
        used="array()::array<bigint>",
    )
    best_fit_expr = (
        "min_by(struct(*, epochs AS epoch), struct(abs(at + size - room), start))"
    )
    for _ in range(_CLOSING_DOCUMENTS):
        unused = remaining_docs.join(broadcast(gaps), "source_no").where(
            "NOT array_contains(used, start)"
        )
        candidates = unused.where("size < 2 * (room - at)")
        selected = materialize(
            aggregate(candidates, ["source_no"], nearest=best_fit_expr).select(
                "nearest.*"
            )
        )
        yield selected.drop("used")
        below_target = selected.where(f"room - at - size > {_NEAR_ENOUGH} * target")
        if below_target.isEmpty():
            return
        gaps = below_target.selectExpr(
            "source_no", "at + size AS at", "array_append(used, start) AS used"
        )
