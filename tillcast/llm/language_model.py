"""Train an interpolated modified Kneser-Ney trigram model whose counts are sharded across the cluster.

There is no pruning, sampling or vocabulary limit: the counts cover the whole training corpus and stay in a table.
Trigrams ending in a frequent word are sharded by context. Trigrams ending in a rare word are sharded by that word, so
their context only needs aggregated totals. Shard size therefore does not grow with hot words, hot contexts or the
vocabulary.

N-grams are shuffled in compressed bundles, one per shard per million words. With one row per n-gram, every shuffle
would be several times the size of the corpus. When there are very many shards, a ``ShuffleRelay`` keeps bundles large.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import astuple, dataclass
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tillcast.functions.sql import aggregate
from tillcast.llm.kernels import trigrams
from tillcast.llm.kernels.bundles import Counts, group_by_destination, partition_tables
from tillcast.llm.kernels.trigrams import N_COUNT_CLASSES, ShardLayout, Smoothing
from tillcast.llm.relay import ShuffleRelay
from tillcast.llm.scratch import scratch_tables
from tillcast.llm.texts import iter_chunk_slices, to_utf8_bytes
from tillcast.session import materialize

WORDS_PER_SHARD = 1_000_000
MIN_FREQUENT_SHARE = 5e-7

# The parts of a shard. All but TRIGRAMS hold counts that cannot be derived locally and come from other shards.
TRIGRAMS = "trigrams"
BIGRAMS = "bigrams"
TRIGRAM_CONTEXTS = "trigram contexts"
BIGRAM_CONTEXTS = "bigram contexts"

_CHUNK_BYTES = 1 << 18
_CHUNKS_PER_BATCH = 64
_COUNTS_DDL = "shard int, part string, counts binary"
_COUNTS_SCHEMA = pa.schema(
    {"shard": pa.int32(), "part": pa.string(), "counts": pa.binary()}
)


@dataclass(frozen=True)
class LanguageModel:
    """A sharded trigram model. ``shards`` holds the packed ``counts`` for each ``shard`` and ``part``.

    The layout fields and the frequent words' continuation counts (``continuations``) are broadcast to every task.
    """

    shards: DataFrame
    smoothing: Smoothing
    layout_fields: Broadcast
    continuations: Broadcast

    @property
    def layout(self) -> ShardLayout:
        """The shard layout, rebuilt from its broadcast fields."""
        return ShardLayout(*self.layout_fields.value)


def train_language_model(
    corpus_df: DataFrame,
    shard_words: int = WORDS_PER_SHARD,
    frequent_share: float = MIN_FREQUENT_SHARE,
) -> LanguageModel:
    """Count all trigrams in the ``text`` column of ``corpus_df`` into shards of about ``shard_words`` words each.

    Words that make up at least ``frequent_share`` of the corpus are broadcast, so there are at most
    ``1 / frequent_share`` of them. Neither setting affects the scores.

    Each text is one sequence between start and end markers, and null is treated as empty text. Texts are not
    deduplicated. All out-of-vocabulary words are scored as one unknown word, which has probability 1 if the corpus is
    empty.
    """
    if shard_words < 1 or frequent_share <= 0:
        raise ValueError(
            f"The shard size and the frequent share must be positive: {shard_words}, {frequent_share}"
        )
    texts_df = corpus_df.select(lit(0).alias("document"), to_utf8_bytes().alias("text"))
    broadcast = corpus_df.sparkSession.sparkContext.broadcast
    with scratch_tables(corpus_df.sparkSession) as store:
        word_counts_df = store(
            aggregate(
                texts_df.mapInArrow(_count_words, "key bigint, n bigint"),
                ["key"],
                n="sum(n)",
            )
        )
        layout = _build_layout(word_counts_df, shard_words, frequent_share)
        layout_fields = broadcast(astuple(layout))
        relay = ShuffleRelay.among(layout.word_shards.stop)
        count_fn, emit_fn = (
            bind_layout(partial(step, relay=relay), layout_fields)
            for step in (_count_trigrams, _emit_context_counts)
        )
        trigrams_df = store(
            _sum_parts(texts_df.mapInArrow(count_fn, _COUNTS_DDL), layout, relay)
        )
        cross_shard_df = store(
            _sum_parts(trigrams_df.mapInArrow(emit_fn, _COUNTS_DDL), layout, relay)
        )
        stats = trigrams_df.union(cross_shard_df).mapInArrow(
            bind_layout(_compute_count_stats, layout_fields),
            "order int, key bigint, n bigint",
        )
        stats = store(aggregate(stats, ["order", "key"], n="sum(n)")).toArrow()
        shards_df = materialize(
            trigrams_df.union(
                cross_shard_df.mapInArrow(
                    bind_layout(_replicate_split_words, layout_fields), _COUNTS_DDL
                )
            )
        )
    word_stats, *class_stats = (
        stats.filter(stats["order"].to_numpy() == order) for order in range(4)
    )
    continuations = to_dense(word_stats, len(layout.frequent))
    count_classes = np.array(
        [to_dense(table, N_COUNT_CLASSES) for table in class_stats]
    )
    count_classes[0] += trigrams.count_of_counts(continuations)
    return LanguageModel(
        shards_df, Smoothing(count_classes), layout_fields, broadcast(continuations)
    )


def bind_layout(func: Callable, layout_fields: Broadcast) -> Callable:
    """Wrap a task function to read the layout from a shared broadcast. A closure would re-ship it for every step."""
    return lambda batches: func(batches, ShardLayout(*layout_fields.value))


def to_dense(sums: pa.Table, length: int) -> np.ndarray:
    """Return a dense array with the values ``n`` at the indices ``key`` and zeros elsewhere."""
    values = np.zeros(length, np.int64)
    values[sums["key"].to_numpy()] = sums["n"].to_numpy()
    return values


def read_words(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the ``document`` id and hash of each token in ``text``, in chunks of whole texts that fit the CPU cache."""
    for chunk in (
        batch[rows]
        for batch in batches
        for rows in iter_chunk_slices(batch["text"], _CHUNK_BYTES)
    ):
        hashes, lengths = trigrams.hash_words(chunk["text"].to_pylist())
        yield np.repeat(chunk["document"].to_numpy(), lengths), hashes


def read_parts(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, str, Counts]]:
    """Yield the ``shard``, ``part`` and unpacked ``counts`` of each row."""
    for batch in batches:
        counts = (Counts.unpack(packed.as_py()) for packed in batch["counts"])
        yield from zip(batch["shard"].to_pylist(), batch["part"].to_pylist(), counts)


def _make_part_batch(shard: int, part: str, packed: bytes) -> pa.RecordBatch:
    return pa.record_batch([[shard], [part], [packed]], schema=_COUNTS_SCHEMA)


def _emit_to_shards(
    part: str, shards: np.ndarray, keys: np.ndarray, sums: np.ndarray
) -> Iterator[pa.RecordBatch]:
    counts = Counts(keys, sums)
    return (
        _make_part_batch(shard, part, counts.where(rows).pack())
        for shard, rows in group_by_destination(shards)
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunk_counts = (
        np.unique(hashes, return_counts=True) for _, hashes in read_words(batches)
    )
    for partial_counts in batched(chunk_counts, _CHUNKS_PER_BATCH):
        total = Counts.total(
            Counts(words[None], counts[None]) for words, counts in partial_counts
        )
        yield pa.record_batch([*total.keys, *total.sums], ["key", "n"])


def _build_layout(
    word_counts_df: DataFrame, shard_words: int, frequent_share: float
) -> ShardLayout:
    n_words = word_counts_df.selectExpr("coalesce(sum(n), 0)").first()[0]
    frequent = word_counts_df.where(col("n") >= n_words * frequent_share).toArrow()
    frequent = frequent.sort_by([("n", "descending"), ("key", "ascending")])
    return ShardLayout(
        frequent["key"].to_numpy(),
        np.append(0, frequent["n"].to_numpy().cumsum()),
        n_words,
        shard_words,
    )


def _count_trigrams(
    batches: Iterator[pa.RecordBatch], layout: ShardLayout, relay: ShuffleRelay
) -> Iterator[pa.RecordBatch]:
    tables = (layout.trigrams(hashes) for _, hashes in read_words(batches))
    for shard, shard_trigrams in partition_tables(
        relay.to_hubs(layout.shard_of_trigram(table), table) for table in tables
    ):
        yield _make_part_batch(shard, TRIGRAMS, Counts.of(shard_trigrams).pack())


def _sum_parts(
    partial_counts_df: DataFrame, layout: ShardLayout, relay: ShuffleRelay
) -> DataFrame:
    """Aggregate partial counts into one row per shard and part, summing them incrementally as they stream in."""

    def sum_counts(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        total = Counts.total(counts for _, _, counts in read_parts(batches))
        yield _make_part_batch(key[0].as_py(), key[1].as_py(), total.pack())

    def repack(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        total = Counts.total(counts for _, _, counts in read_parts(batches))
        return _emit_to_shards(
            key[1].as_py(), *relay.from_hub(key[0].as_py(), total.keys), total.sums
        )

    partitioned_df = relay.forward(partial_counts_df, repack).repartitionById(
        layout.word_shards.stop, "shard"
    )
    return partitioned_df.groupBy("shard", "part").applyInArrow(sum_counts, _COUNTS_DDL)


def _emit_context_counts(
    batches: Iterator[pa.RecordBatch], layout: ShardLayout, relay: ShuffleRelay
) -> Iterator[pa.RecordBatch]:
    """Send context totals from word shards to context shards, and each split word's bigrams to its first shard."""
    for shard, _, counts in read_parts(batches):
        bigrams = trigrams.continuations(counts)
        if shard in layout.word_shards:
            for part, ngrams in {
                TRIGRAM_CONTEXTS: counts,
                BIGRAM_CONTEXTS: bigrams,
            }.items():
                totals = trigrams.aggregate_contexts(ngrams)
                yield from _emit_to_shards(
                    part,
                    *relay.to_hubs(layout.shard_of_context(totals.keys), totals.keys),
                    totals.sums,
                )
        else:
            split_bigrams = bigrams.where(layout.is_divided(bigrams.keys[0]))
            first_shards = layout.shard_of_context(split_bigrams.keys[:1])
            yield from _emit_to_shards(
                BIGRAMS,
                *relay.to_hubs(first_shards, split_bigrams.keys),
                split_bigrams.sums,
            )


def _replicate_split_words(
    batches: Iterator[pa.RecordBatch], layout: ShardLayout
) -> Iterator[pa.RecordBatch]:
    """Replicate a split word's totals from its first shard to its others. At most one split word starts per shard."""
    for shard, part, counts in read_parts(batches):
        yield _make_part_batch(shard, part, counts.pack())
        if (
            part != TRIGRAM_CONTEXTS
            and (
                split_counts := counts.where(layout.is_divided(counts.keys[0]))
            ).keys.size
        ):
            packed = split_counts.pack()
            yield from (
                _make_part_batch(other_shard, part, packed)
                for other_shard in layout.shards_of_word(split_counts.keys[0, 0])[1:]
            )


def _compute_count_stats(
    batches: Iterator[pa.RecordBatch], layout: ShardLayout
) -> Iterator[pa.RecordBatch]:
    """Yield count-of-counts by order for each part's complete counts, and frequent-word continuations as order 0."""
    for shard, part, counts in read_parts(batches):
        if part not in (TRIGRAMS, BIGRAMS):
            continue
        bigrams = counts if part == BIGRAMS else trigrams.continuations(counts)
        if part == TRIGRAMS and shard in layout.context_shards:
            bigrams = bigrams.where(~layout.is_divided(bigrams.keys[0]))
        complete_counts = [counts, bigrams] if part == TRIGRAMS else [bigrams]
        unigrams = trigrams.continuations(bigrams)
        if shard in layout.word_shards:
            complete_counts.append(unigrams)
        else:
            yield _make_stats_batch(0, unigrams.keys[0], unigrams.sums[0])
        for ngrams in complete_counts:
            yield _make_stats_batch(
                len(ngrams.keys),
                np.arange(N_COUNT_CLASSES),
                trigrams.count_of_counts(ngrams.sums[0]),
            )


def _make_stats_batch(order: int, keys: np.ndarray, sums: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {"order": np.full(len(keys), order, np.int32), "key": keys, "n": sums}
    )
