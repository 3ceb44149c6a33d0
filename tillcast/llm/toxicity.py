"""Toxic span detection and document scoring with a linear-chain conditional random field (CRF).

The CRF is trained on a bounded sample of labelled words and shipped to the executors, so scoring needs no shuffle.
The forward-backward algorithm gives each word's marginal probability of being toxic. Runs of high-probability words
form the toxic spans. The document score is pooled from the top marginals, so it does not scale with text length.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr, xxhash64

from tillcast.functions.sql import aggregate
from tillcast.llm.kernels.crf import CrfTagger, TokenizedTexts, fit_tagger, minimize
from tillcast.llm.span_labels import select_cues, tag_by_cues, tag_by_spans
from tillcast.llm.texts import (
    iter_chunk_slices,
    build_struct_lists,
    map_texts,
    to_utf8_bytes,
)
from tillcast.session import materialize

TOXICITY_THRESHOLD = 0.5
MAX_DOCUMENTS = 20_000
MAX_BYTES = 100_000_000
MAX_PASSAGES = 8_000

_PASSAGE_WORDS = 16
_N_PEAKS = 3
_SUSPICION_THRESHOLD = 0.2
_RESULT_SCHEMA = """
    struct<score: double, peaks: array<double>, spans: array<struct<start: int, end: int, probability: double>>>"""


@dataclass(frozen=True)
class ToxicityModel:
    """A CRF tagger and the logistic weights (intercept first) that pool its top three marginals into a score."""

    tagger: CrfTagger
    pooling: tuple[float, ...] = (-4.0, 6.0, 2.0, 1.0)

    def __call__(self, texts: list[bytes]) -> pa.Array:
        words = TokenizedTexts(texts)
        marginals = self.tagger.marginals(words)
        top_marginals = np.zeros((len(texts), _N_PEAKS))
        for text_marginals, row in zip(
            np.split(marginals, words.edges[1:-1]), top_marginals
        ):
            row[: len(text_marginals)] = np.sort(text_marginals)[::-1][:_N_PEAKS]
        # Round off floating-point noise, which depends on a text's position in its chunk.
        top_marginals = top_marginals.round(9)
        scores = _sigmoid(
            self.pooling[0] + (top_marginals * self.pooling[1:]).sum(axis=1)
        )
        columns = [
            scores,
            pa.array(top_marginals.tolist()),
            _extract_spans(words, marginals),
        ]
        return pa.StructArray.from_arrays(columns, ["score", "peaks", "spans"])


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``(doc_id, score, spans)`` for every row of ``docs``, based only on its full ``text``.

    Each span has character offsets ``start`` (0-based) and ``end`` (exclusive), and the maximum ``probability`` of its
    words. Texts that are null, empty or contain no words get no spans and the intercept-only score. Ids are passed
    through, duplicate rows are preserved, other columns are ignored, and empty input produces empty output.
    """
    scored_df = docs.select("doc_id", _toxicity_column(model).alias("assessment"))
    return scored_df.select("doc_id", "assessment.score", "assessment.spans")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Filter ``docs`` to rows that score below ``threshold``, preserving all columns."""
    return docs.where(_toxicity_column(model)["score"] < threshold)


def train_on_spans(
    annotated_df: DataFrame, max_passages: int = MAX_PASSAGES
) -> ToxicityModel:
    """Train the CRF on ``(text, spans)`` rows. A word is toxic if it overlaps a span's ``start`` to ``end`` range.

    Texts are split into 16-word passages. Training uses at most ``max_passages`` toxic passages and twice as many clean
    ones, sampled by hash. Null spans are ignored. If no word is labelled toxic, the model predicts none.
    """
    spans_expr = (
        "coalesce(filter(spans, span -> span.start < span.end), array()) AS spans"
    )
    return _fit(
        annotated_df.select(to_utf8_bytes().alias("text"), expr(spans_expr)),
        tag_by_spans,
        max_passages,
    )


def train_on_documents(
    docs: DataFrame,
    labels_df: DataFrame,
    max_documents: int = MAX_DOCUMENTS,
    max_passages: int = MAX_PASSAGES,
    max_bytes: int = MAX_BYTES,
) -> ToxicityModel:
    """Train a model from the document-level labels ``(doc_id, toxic)`` in ``labels_df``.

    Documents are sampled by hash, up to ``max_documents`` and a total of ``max_bytes`` of text. The CRF is trained on
    word labels derived from the sample, and the score is then calibrated against the document labels.
    Labels other than 0 and 1 are ignored, as are null ids and texts. Duplicates count once, as toxic if any copy is.
    """
    valid_labels_df = aggregate(
        labels_df.where("toxic IN (0, 1) AND doc_id IS NOT NULL"),
        ["doc_id"],
        toxic="int(max(toxic))",
    )
    sampled_labels_df = valid_labels_df.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_documents
    )
    labelled_df = (
        docs.select("doc_id", "text")
        .where("text IS NOT NULL")
        .join(broadcast(sampled_labels_df), "doc_id")
    )
    sample_df = _limit_sample_bytes(
        materialize(aggregate(labelled_df, ["text"], toxic="max(toxic)")), max_bytes
    )
    tag = partial(tag_by_cues, cues=select_cues(sample_df))
    model = _fit(
        sample_df.select(to_utf8_bytes().alias("text"), "toxic"), tag, max_passages
    )
    scored_rows = sample_df.select(
        _toxicity_column(model)["peaks"].alias("peaks"), "toxic"
    ).collect()
    calibration_data = np.array(
        sorted((1, *row.peaks, row.toxic) for row in scored_rows)
    ).reshape(-1, _N_PEAKS + 2)
    return replace(
        model,
        pooling=_calibrate(
            calibration_data[:, :-1], calibration_data[:, -1], np.array(model.pooling)
        ),
    )


def _limit_sample_bytes(sample_df: DataFrame, max_bytes: int) -> DataFrame:
    """Keep the lowest-hash texts that fit in ``max_bytes``. The row count is bounded, so sizes are safe to collect."""
    sizes = (
        sample_df.selectExpr("xxhash64(text) AS hash", "octet_length(text) AS size")
        .toArrow()
        .sort_by("hash")
    )
    n_within_limit = np.searchsorted(
        sizes["size"].to_numpy().cumsum(dtype=np.int64), max_bytes, "right"
    )
    return (
        sample_df
        if n_within_limit == len(sizes)
        else sample_df.where(xxhash64("text") < sizes["hash"][n_within_limit].as_py())
    )


def _toxicity_column(model: ToxicityModel) -> Column:
    return map_texts(model, _RESULT_SCHEMA)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _calibrate(
    features: np.ndarray, labels: np.ndarray, prior: np.ndarray
) -> tuple[float, ...]:
    """Fit a logistic regression, regularised towards the ``prior`` weights to stabilise small samples."""

    def loss_and_gradient(delta: np.ndarray) -> tuple[float, np.ndarray]:
        logits = features @ (prior + delta)
        return (
            np.logaddexp(0, logits).sum() - logits @ labels,
            (_sigmoid(logits) - labels) @ features,
        )

    return tuple(
        (prior + minimize(loss_and_gradient, len(prior), penalty=1.0)).tolist()
    )


def _extract_spans(words: TokenizedTexts, marginals: np.ndarray) -> pa.Array:
    is_toxic = marginals >= 0.5
    first_words = np.flatnonzero(is_toxic & ~words.from_previous(is_toxic))
    last_words = np.flatnonzero(is_toxic & ~words.from_next(is_toxic))
    probability = np.maximum.reduceat(marginals, first_words).round(9)
    offsets = {"start": words.starts[first_words], "end": words.ends[last_words]}
    return build_struct_lists(
        words.owners[first_words],
        len(words.edges) - 1,
        **offsets,
        probability=probability,
    )


def _fit(labelled_df: DataFrame, tag: Callable, max_passages: int) -> ToxicityModel:
    """Train on a sample of passages, then retrain with hard negatives: clean passages the first model scores highly.

    Hard negative mining is needed because harmless words that resemble toxic ones are too rare for the first sample.
    """
    split_passages = partial(_split_into_passages, tag=tag)
    passages_df = materialize(
        labelled_df.mapInArrow(
            split_passages, "text binary, tags binary, toxic boolean"
        )
    )

    def sample_passages(df: DataFrame) -> pa.Table:
        return df.orderBy(xxhash64("text"), "tags").limit(max_passages).toArrow()

    def fit(*samples: pa.Table) -> ToxicityModel:
        sample = pa.concat_tables(samples)
        tags = np.frombuffer(b"".join(sample["tags"].to_pylist()), bool).astype(float)
        return ToxicityModel(
            fit_tagger(TokenizedTexts(sample["text"].to_pylist()), tags)
        )

    positives = sample_passages(passages_df.where("toxic"))
    negatives = sample_passages(passages_df.where("NOT toxic"))
    model = fit(positives, negatives)
    hard_negatives = sample_passages(
        passages_df.where("NOT toxic").where(
            _toxicity_column(model)["peaks"][0] >= _SUSPICION_THRESHOLD
        )
    )
    return fit(positives, negatives, hard_negatives) if len(hard_negatives) else model


def _split_into_passages(
    batches: Iterator[pa.RecordBatch], tag: Callable
) -> Iterator[pa.RecordBatch]:
    """Split texts into passages, yielding each one's text, word tags (one byte each) and whether any word is toxic."""
    schema = pa.schema({"text": pa.binary(), "tags": pa.binary(), "toxic": pa.bool_()})
    for chunk in (
        batch[rows] for batch in batches for rows in iter_chunk_slices(batch["text"])
    ):
        texts, passages = chunk["text"].to_pylist(), []
        words = TokenizedTexts(texts)
        tags = tag(words, chunk).tobytes()
        for text, word_start, word_end in zip(texts, words.edges, words.edges[1:]):
            decoded = text.decode(errors="replace")
            boundaries = [
                *words.starts[word_start:word_end:_PASSAGE_WORDS].tolist(),
                None,
            ]
            for word_idx, (start, stop) in zip(
                range(word_start, word_end, _PASSAGE_WORDS), pairwise(boundaries)
            ):
                passage_tags = tags[word_idx : min(word_idx + _PASSAGE_WORDS, word_end)]
                passages.append(
                    {
                        "text": decoded[start:stop],
                        "tags": passage_tags,
                        "toxic": any(passage_tags),
                    }
                )
        yield pa.RecordBatch.from_pylist(passages, schema)
