"""Derive word-level labels from annotated spans or, without them, from cues mined from toxic documents.

A cue is a word, prefix or suffix that occurs mostly in toxic documents, with an association that remains significant
after correcting for multiple comparisons. Rare words in a document with many near-duplicates also pass that test, so
cues are selected greedily by document coverage, and a document's weight decays with each word already covered.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, inline, xxhash64

from tillcast.functions.sql import aggregate, with_columns, literal, over
from tillcast.llm.kernels.crf import TokenizedTexts
from tillcast.llm.texts import (
    iter_chunk_slices,
    build_struct_lists,
    map_texts,
    to_utf8_bytes,
)
from tillcast.operators.joins import broadcast_if_small
from tillcast.session import materialize

_LEAST_USES = 3
_CREDIT_LEFT_PER_WORD = 0.6
_LEAST_GAIN = 0.2
_CUES_AT_ONCE = 256


def select_cues(labelled_df: DataFrame) -> pd.Index:
    """Select the cues that predict toxicity in ``(text, toxic)`` and return their hashes.

    ``labelled_df`` is a materialized sample of distinct texts with 0/1 labels. Each round computes the gains of all
    cues in Spark. Gains never increase, so several top-ranked cues can be selected per round, as long as they beat the
    best cue outside the batch. Only per-text counts of those cues are collected, regardless of text length.
    """
    toxic_rate = labelled_df.selectExpr("avg(toxic)").first()[0] or 0.0
    chunk_counts = labelled_df.select(
        to_utf8_bytes().alias("text"), "toxic"
    ).mapInArrow(_count_cue_occurrences, "cue bigint, toxic double, n double")
    cue_counts = materialize(
        aggregate(chunk_counts, ["cue"], toxic="sum(toxic)", n="sum(n)").where(
            f"n >= {_LEAST_USES}"
        )
    )
    log_likelihood_ratio = " + ".join(
        f"coalesce({observed} * ln(try_divide({observed}, n * {base_rate}D)), 0)"
        for observed, base_rate in {
            "toxic": toxic_rate,
            "(n - toxic)": 1 - toxic_rate,
        }.items()
    )
    is_significant = f"precision >= {(1 + toxic_rate) / 2} AND {log_likelihood_ratio} > ln({cue_counts.count() + 1})"
    candidates = with_columns(cue_counts, precision="toxic / (n + 1)").where(
        is_significant
    )
    occurrences_col = map_texts(
        _list_cue_occurrences, "array<struct<word: bigint, cue: bigint>>"
    )
    occurrences = labelled_df.where("toxic = 1").select(
        xxhash64("text").alias("text_no"), inline(occurrences_col)
    )
    candidate_occurrences = occurrences.join(broadcast_if_small(candidates), "cue")
    words = aggregate(
        candidate_occurrences, ["text_no", "word"], cues="sort_array(collect_list(cue))"
    )
    word_counts = materialize(aggregate(words, ["text_no", "cues"], n_words="count(*)"))
    selected_cues = []
    has_more = True
    while has_more:
        next_cues, has_more = _select_next_cues(word_counts, candidates, selected_cues)
        selected_cues += next_cues
    return pd.Index(np.array(selected_cues, np.int64).view(np.uint64))


def tag_by_cues(
    words: TokenizedTexts, chunk: pa.RecordBatch, cues: pd.Index
) -> np.ndarray:
    """Return a mask of the chunk's words that match a cue and belong to a text whose ``toxic`` label is 1."""
    return (_lookup_cue_indices(words, cues) >= 0).any(axis=1)[words.types] & (
        chunk["toxic"].to_numpy() == 1
    )[words.owners]


def tag_by_spans(words: TokenizedTexts, chunk: pa.RecordBatch) -> np.ndarray:
    """Return a mask of the chunk's words that overlap one of their text's ``spans``."""
    tags = np.zeros(len(words.owners), bool)
    for spans, start, end in zip(
        chunk["spans"].to_pylist(), words.edges, words.edges[1:]
    ):
        word_starts = words.starts[start:end]
        word_ends = words.ends[start:end]
        text_tags = tags[start:end]
        for span in spans:
            text_tags[
                np.searchsorted(word_ends, span["start"], "right") : np.searchsorted(
                    word_starts, span["end"]
                )
            ] = True
    return tags


def _distinct_words_per_text(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, word type) pairs as two arrays, in order of first occurrence."""
    packed_pairs = pd.unique(words.owners << 32 | words.types)
    return packed_pairs >> 32, packed_pairs & 0xFFFFFFFF


def _count_cue_occurrences(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count the words matching each cue per chunk, in toxic texts and overall. A word counts once per text."""
    for chunk in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_chunk_slices(batch["text"])
    ):
        words = TokenizedTexts(chunk["text"].to_pylist())
        text_indices, word_types = _distinct_words_per_text(words)
        word_indices, feature_indices = np.nonzero(words.spellings[word_types])
        cue_indices, cues = pd.factorize(
            words.spellings[word_types[word_indices], feature_indices].view(np.int64)
        )
        toxic_counts = np.bincount(
            cue_indices, chunk["toxic"].to_numpy()[text_indices[word_indices]]
        ).astype(float)
        yield pa.record_batch(
            {
                "cue": cues,
                "toxic": toxic_counts,
                "n": np.bincount(cue_indices).astype(float),
            }
        )


def _lookup_cue_indices(words: TokenizedTexts, cues: pd.Index) -> np.ndarray:
    return cues.get_indexer(words.spellings.ravel()).reshape(words.spellings.shape)


def _list_cue_occurrences(texts: list[bytes]) -> pa.Array:
    words = TokenizedTexts(texts)
    text_indices, word_types = _distinct_words_per_text(words)
    features = words.spellings[word_types].view(np.int64)
    word_indices, feature_indices = np.nonzero(features)
    return build_struct_lists(
        text_indices[word_indices],
        len(texts),
        word=features[word_indices, 0],
        cue=features[word_indices, feature_indices],
    )


def _select_next_cues(
    word_counts: DataFrame, candidates: DataFrame, selected_cues: list[int]
) -> tuple[list[int], bool]:
    """Return the next batch of cues after ``selected_cues``, and whether more may remain.

    ``word_counts`` holds the number of words per text and cue set.
    """
    is_covered = f"arrays_overlap(cues, {literal(selected_cues)}::array<bigint>)"
    decay = literal(_CREDIT_LEFT_PER_WORD)
    weighted_df = with_columns(
        word_counts,
        credit=f"pow({decay}, sum(if({is_covered}, n_words, 0)) {over(['text_no'])})",
    )
    uncovered_df = weighted_df.where(f"NOT {is_covered}")
    text_cols = ["text_no", "credit"]
    by_text = aggregate(
        with_columns(uncovered_df, cue="explode(cues)"),
        [*text_cols, "cue"],
        n_words="sum(n_words)",
    )
    by_cue = aggregate(
        by_text, ["cue"], used=f"sum(credit * (1 - pow({decay}, n_words)))"
    ).join(candidates, "cue")
    eligible_df = with_columns(
        by_cue, gain="round(used * precision * precision, 9)"
    ).where(f"gain >= {_LEAST_GAIN}")
    ranked_cues = (
        eligible_df.orderBy(desc("gain"), desc("toxic"), "cue")
        .limit(_CUES_AT_ONCE + 1)
        .toArrow()
    )
    if not len(ranked_cues):
        return [], False
    top_cues = ranked_cues[:_CUES_AT_ONCE].sort_by(
        [("toxic", "descending"), ("cue", "ascending")]
    )
    cues = top_cues["cue"].to_pylist()
    excluded_gains = ranked_cues["gain"].to_pylist()[_CUES_AT_ONCE:]
    filtered_df = with_columns(
        uncovered_df, cues=f"array_intersect(cues, {literal(cues)})"
    ).where("size(cues) > 0")
    counts_df = aggregate(filtered_df, [*text_cols, "cues"], n_words="sum(n_words)")
    occurrences = counts_df.selectExpr(
        *text_cols, "n_words", "xxhash64(cues) AS word", "explode(cues) AS cue"
    ).toArrow()
    occurrences_pdf = occurrences.to_pandas().assign(
        cue_no=pd.Index(cues).get_indexer(occurrences["cue"].to_numpy())
    )
    selected_indices = _select_cues_greedily(
        occurrences_pdf,
        top_cues["precision"].to_numpy(),
        excluded_gains[0] + 1e-9 if excluded_gains else _LEAST_GAIN,
    )
    return [cues[index] for index in selected_indices], bool(excluded_gains)


def _select_cues_greedily(
    occurrences: pd.DataFrame, precisions: np.ndarray, min_gain: float
) -> list[int]:
    """Repeatedly select the cue with the highest gain until it drops below ``min_gain``, selecting at least one.

    A cue's gain is the remaining weight (``credit``) of toxic texts that it covers, scaled by its squared precision.
    """
    occurrences = occurrences.sort_values(["cue_no", "text_no", "word"])
    cues = occurrences["cue_no"].to_numpy()
    texts = pd.factorize(occurrences["text_no"])[0]
    words, pairs = (
        occurrences.groupby(keys).ngroup().to_numpy()
        for keys in (["text_no", "word"], ["cue_no", "text_no"])
    )
    pair_starts = np.flatnonzero(np.diff(pairs, prepend=-1))
    n_words = occurrences["n_words"].to_numpy()
    text_weights = occurrences["credit"].groupby(texts).first().to_numpy(copy=True)
    is_uncovered = np.ones(len(occurrences), bool)
    selected_indices = []
    while True:
        decay = _CREDIT_LEFT_PER_WORD ** np.bincount(
            pairs, is_uncovered[words] * n_words
        )
        gains = (
            np.bincount(
                cues[pair_starts],
                text_weights[texts[pair_starts]] * (1 - decay),
                len(precisions),
            )
            * precisions**2
        )
        if gains[best_cue := int(gains.argmax())] < min_gain and selected_indices:
            return selected_indices
        selected_indices.append(best_cue)
        has_best_cue = cues[pair_starts] == best_cue
        text_weights[texts[pair_starts[has_best_cue]]] *= decay[has_best_cue]
        is_uncovered[words[cues == best_cue]] = False
