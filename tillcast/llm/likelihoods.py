"""Score documents with a sharded language model by joining their trigrams to its counts.

Each trigram is routed to its context's shard, which computes the full score if the last word is frequent. Otherwise it
computes only the context's terms and forwards the trigram to the rare word's shard. Responses are summed by document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tillcast.functions.sql import aggregate
from tillcast.llm.kernels import bundles
from tillcast.llm.kernels.bundles import Counts
from tillcast.llm.kernels.trigrams import (
    BackoffWeights,
    NgramEstimates,
    ShardLayout,
    Smoothing,
    aggregate_contexts,
    continuations,
    is_rare,
)
from tillcast.llm.language_model import (
    BIGRAM_CONTEXTS,
    BIGRAMS,
    TRIGRAM_CONTEXTS,
    TRIGRAMS,
    LanguageModel,
    to_dense,
    bind_layout,
    read_parts,
    read_words,
)
from tillcast.llm.relay import ShuffleRelay
from tillcast.llm.scratch import scratch_tables
from tillcast.llm.texts import to_utf8_bytes
from tillcast.operators.cleaning import union_tables
from tillcast.session import materialize

WORDS_PER_TASK = 4_000_000
N_PASSES = 4

_LOAD_SAMPLE_FRACTION = 0.02
_LOG_FIXED_POINT_SCALE = 1 << 28
_MESSAGES_DDL = "task int, is_answer boolean, bundle binary"
_MESSAGES_SCHEMA = pa.schema(
    {"task": pa.int32(), "is_answer": pa.bool_(), "bundle": pa.binary()}
)


def compute_log_likelihoods(
    texts_df: DataFrame,
    model: LanguageModel,
    n_passes: int = N_PASSES,
    words_per_task: int = WORDS_PER_TASK,
) -> DataFrame:
    """Return ``(document, n_tokens, log_likelihood)`` for ``(document, text)`` rows, summed by document.

    ``document`` must be a non-null bigint. Tokens are the words plus one end marker per text. The full set of trigrams
    is larger than the compressed corpus, so documents are hash-partitioned into ``n_passes`` passes, each of which
    frees its scratch space before the next begins.

    To handle skew, a shard that receives more than ``words_per_task`` trigrams per pass, as estimated from a sample, is
    replicated across as many tasks as needed. Neither the number of passes nor the sample affects the result.
    """
    spark = texts_df.sparkSession
    layout = model.layout
    texts_df = texts_df.select("document", to_utf8_bytes().alias("text"))
    measure_fn = bind_layout(_measure_load, model.layout_fields)
    shard_load = aggregate(
        texts_df.sample(_LOAD_SAMPLE_FRACTION, 0).mapInArrow(
            measure_fn, "key bigint, n bigint"
        ),
        ["key"],
        n="sum(n)",
    )
    shard_load = (
        to_dense(shard_load.toArrow(), layout.word_shards.stop)
        / _LOAD_SAMPLE_FRACTION
        / n_passes
    )
    task_offsets = np.cumsum([0, *(shard_load // words_per_task + 1)]).astype(np.int32)
    tasks = _TaskRouter(task_offsets, ShuffleRelay.among(int(task_offsets[-1])))
    request_fn = bind_layout(partial(_build_requests, tasks=tasks), model.layout_fields)
    results = []
    with scratch_tables(spark) as store_result:
        for pass_idx in range(n_passes):
            requests = texts_df.where(
                f"pmod(xxhash64(document), {n_passes}) = {pass_idx}"
            ).mapInArrow(request_fn, _MESSAGES_DDL)
            with scratch_tables(spark) as store_intermediate:
                context_messages_df = store_intermediate(
                    _join_counts(
                        requests,
                        model,
                        layout.context_shards,
                        tasks,
                        _serve_context_requests,
                    )
                )
                word_messages_df = _join_counts(
                    context_messages_df.where("NOT is_answer"),
                    model,
                    layout.word_shards,
                    tasks,
                    _serve_word_requests,
                )
                grouped_responses = tasks.deliver(
                    context_messages_df.where("is_answer").union(word_messages_df)
                ).groupBy("task")
                results.append(
                    store_result(
                        grouped_responses.applyInArrow(
                            _sum_responses, "document bigint, n bigint, units bigint"
                        )
                    )
                )
        totals_df = union_tables(results)
        return materialize(
            totals_df.selectExpr(
                "document",
                "n AS n_tokens",
                f"units / {_LOG_FIXED_POINT_SCALE} AS log_likelihood",
            )
        )


@dataclass(frozen=True)
class _TaskRouter:
    """Routes messages to tasks. Shard ``s`` is served by the tasks in ``range(edges[s], edges[s + 1])``."""

    edges: np.ndarray
    relay: ShuffleRelay

    def ask(
        self, routed_requests: Iterable[tuple[np.ndarray, np.ndarray]]
    ) -> Iterator[pa.RecordBatch]:
        """Bundle ``(shards, table)`` requests, using the sender's partition id to select each shard's replica."""
        task_by_shard = self.edges[:-1] + TaskContext.get().partitionId() % np.diff(
            self.edges
        )
        return _encode_requests(
            self.relay.to_hubs(task_by_shard.take(shards), table)
            for shards, table in routed_requests
        )

    def answer(self, sums: Counts) -> Iterator[pa.RecordBatch]:
        """Bundle partial sums, hash-partitioned by document so that each document's sums reach the same task."""
        return _encode_responses(
            *self.relay.to_hubs(
                bundles.hash_keys(sums.keys) % int(self.edges[-1]), sums.keys
            ),
            sums.sums,
        )

    def deliver(self, messages_df: DataFrame) -> DataFrame:
        """Forward messages from ``ask`` and ``answer`` through the relay so that ``task`` is their final destination."""

        def repack(
            key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            hub = key[0].as_py()
            payloads = (
                bundle.as_py() for batch in batches for bundle in batch["bundle"]
            )
            if not key[1].as_py():
                return _encode_requests(
                    self.relay.from_hub(hub, bundles.unpack(payload))
                    for payload in payloads
                )
            total = Counts.total(map(Counts.unpack, payloads))
            return _encode_responses(*self.relay.from_hub(hub, total.keys), total.sums)

        return self.relay.forward(messages_df, repack)


@dataclass(frozen=True)
class _Shard:
    """The stored parts of one shard, plus the model state shared by all shards."""

    parts: list[tuple[str, Counts]]
    layout: ShardLayout
    smoothing: Smoothing
    frequent_continuations: np.ndarray

    @property
    def trigrams(self) -> Counts:
        return self.completed(Counts.of(np.empty((3, 0), np.int64)), TRIGRAMS)

    def completed(self, local_counts: Counts, part: str) -> Counts:
        """Merge ``local_counts`` with all stored counts for ``part``."""
        stored = [counts for name, counts in self.parts if name == part]
        return Counts.total(
            [local_counts, *stored] if local_counts.keys.size or not stored else stored
        )


def _make_message(task: int, is_answer: bool, bundle: bytes) -> pa.RecordBatch:
    return pa.record_batch([[task], [is_answer], [bundle]], schema=_MESSAGES_SCHEMA)


def _encode_requests(
    routed_requests: Iterable[tuple[np.ndarray, np.ndarray]],
) -> Iterator[pa.RecordBatch]:
    return (
        _make_message(task, False, bundles.pack(table))
        for task, table in bundles.partition_tables(routed_requests)
    )


def _encode_responses(
    tasks: np.ndarray, documents: np.ndarray, sums: np.ndarray
) -> Iterator[pa.RecordBatch]:
    counts = Counts(documents, sums)
    return (
        _make_message(task, True, counts.where(rows).pack())
        for task, rows in bundles.group_by_destination(tasks)
    )


def _measure_load(
    batches: Iterator[pa.RecordBatch], layout: ShardLayout
) -> Iterator[pa.RecordBatch]:
    for _, hashes in read_words(batches):
        *context, last = layout.trigrams(hashes)
        shards = np.append(
            layout.shard_of_context(np.array(context)),
            layout.shard_of_rare_word(last[is_rare(last)]),
        )
        yield pa.record_batch(list(np.unique(shards, return_counts=True)), ["key", "n"])


def _build_requests(
    batches: Iterator[pa.RecordBatch], layout: ShardLayout, tasks: _TaskRouter
) -> Iterator[pa.RecordBatch]:
    tables = (
        np.vstack([documents, layout.trigrams(hashes)])
        for documents, hashes in read_words(batches)
    )
    return tasks.ask((layout.shard_of_context(table[1:3]), table) for table in tables)


def _join_counts(
    requests: DataFrame,
    model: LanguageModel,
    shards: range,
    tasks: _TaskRouter,
    handler: Callable,
) -> DataFrame:
    """Cogroup the requests with the counts of the given shards and return the messages produced by ``handler``."""
    layout_fields = model.layout_fields
    smoothing = model.smoothing
    frequent_continuations = model.continuations

    def serve_requests(request_table: pa.Table, counts_table: pa.Table) -> pa.Table:
        if not len(request_table):
            return _MESSAGES_SCHEMA.empty_table()
        parts = [
            (part, counts) for _, part, counts in read_parts(counts_table.to_batches())
        ]
        shard = _Shard(
            parts,
            ShardLayout(*layout_fields.value),
            smoothing,
            frequent_continuations.value,
        )
        tables = (bundles.unpack(bundle.as_py()) for bundle in request_table["bundle"])
        return pa.Table.from_batches(handler(shard, tables, tasks))

    shard_ids = np.array(shards, np.int32)
    task_ranges = pa.table(
        {
            "shard": shard_ids,
            "first": tasks.edges[shard_ids],
            "end": tasks.edges[shard_ids + 1],
        }
    )
    counts_df = model.shards.join(
        broadcast(requests.sparkSession.createDataFrame(task_ranges)), "shard"
    )
    counts_df = counts_df.selectExpr(
        "explode(sequence(first, end - 1)) AS task", *model.shards.columns
    )
    n_tasks = int(tasks.edges[shards.stop] - tasks.edges[shards.start])
    grouped_requests, grouped_counts = (
        df.repartitionById(n_tasks, "task").groupBy("task")
        for df in (tasks.deliver(requests), counts_df)
    )
    return grouped_requests.cogroup(grouped_counts).applyInArrow(
        serve_requests, _MESSAGES_DDL
    )


def _serve_context_requests(
    shard: _Shard, requests: Iterator[np.ndarray], tasks: _TaskRouter
) -> Iterator[pa.RecordBatch]:
    """Count and score tokens on a context shard, forwarding trigrams that end in a rare word with their two divisors.

    No n-gram starts with an unseen context, so the first word of such a context is replaced with ``no_word``.
    """
    backoff_weights, ngram_estimates = _context_estimates(shard)
    partial_sums, forwarded_requests = [], []
    for table in requests:
        documents = table[:1]
        trigrams = table[1:]
        rare_mask = is_rare(table[-1])
        backoff, divisors, is_seen = backoff_weights(trigrams)
        ngram_terms = np.where(rare_mask, 1, ngram_estimates(trigrams, divisors))
        partial_sums.append(
            Counts.of(
                documents,
                [
                    np.ones_like(rare_mask),
                    _fixed_point_log(backoff) + _fixed_point_log(ngram_terms),
                ],
            )
        )
        context = np.where(is_seen, trigrams[:2], shard.layout.no_word)
        rare_requests = np.vstack(
            [documents, context, trigrams[2], divisors.view(np.int64)]
        ).compress(rare_mask, axis=1)
        forwarded_requests.append(
            (shard.layout.shard_of_rare_word(rare_requests[3]), rare_requests)
        )
    yield from tasks.ask(forwarded_requests)
    yield from tasks.answer(Counts.total(partial_sums))


def _context_estimates(shard: _Shard) -> tuple[BackoffWeights, NgramEstimates]:
    bigrams = continuations(shard.trigrams)
    bigrams = shard.completed(
        bigrams.where(~shard.layout.is_divided(bigrams.keys[0])), BIGRAMS
    )
    unigrams = Counts(
        np.arange(len(shard.frequent_continuations))[None],
        shard.frequent_continuations[None],
    )
    trigram_contexts = shard.completed(
        aggregate_contexts(shard.trigrams), TRIGRAM_CONTEXTS
    )
    bigram_contexts = shard.completed(aggregate_contexts(bigrams), BIGRAM_CONTEXTS)
    return BackoffWeights(
        trigram_contexts, bigram_contexts, shard.smoothing
    ), NgramEstimates(shard.trigrams, bigrams, unigrams, shard.smoothing)


def _serve_word_requests(
    shard: _Shard, requests: Iterator[np.ndarray], tasks: _TaskRouter
) -> Iterator[pa.RecordBatch]:
    """Score forwarded trigrams. A word shard holds all trigrams ending in its words, so it can derive lower orders."""
    bigrams = continuations(shard.trigrams)
    ngram_estimates = NgramEstimates(
        shard.trigrams, bigrams, continuations(bigrams), shard.smoothing
    )
    partial_sums = (
        Counts.of(
            documents,
            [
                *np.zeros_like(documents),
                _fixed_point_log(ngram_estimates(trigrams, divisors.view(np.float64))),
            ],
        )
        for documents, trigrams, divisors in (
            np.split(table, [1, 4]) for table in requests
        )
    )
    return tasks.answer(Counts.total(partial_sums))


def _fixed_point_log(factors: np.ndarray) -> np.ndarray:
    """Return logarithms as fixed-point integers, so that sums do not depend on the order of summation."""
    return np.rint(np.log(factors) * _LOG_FIXED_POINT_SCALE).astype(np.int64)


def _sum_responses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = Counts.total(
        Counts.unpack(packed.as_py()) for batch in batches for packed in batch["bundle"]
    )
    yield pa.record_batch([*total.keys, *total.sums], ["document", "n", "units"])
