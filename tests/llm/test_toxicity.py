"""Test the CRF against brute-force enumeration and on unseen texts. The "insults" are made-up nonsense words."""

from __future__ import annotations

import random
import re
from dataclasses import replace
from itertools import product

import numpy as np
import pytest

from tests.helpers import make_df, physical_plan, rows
from tests.llm.corpora import (
    documents,
    random_text,
    random_words,
    with_conflicting_columns,
)
from tillcast.llm import span_labels, toxicity
from tillcast.llm.kernels import crf
from tillcast.llm.kernels.crf import TokenizedTexts, fit_tagger, forward_backward
from tillcast.llm.model_files import load_toxicity_model, save_toxicity_model
from tillcast.llm.toxicity import (
    drop_toxic,
    score_toxicity,
    train_on_documents,
    train_on_spans,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"
INSULTS = ["Grumph", "snarfle", "zorkwit", "zorkface", "zorkling"]


def random_toxic_text(rng: random.Random) -> str:
    words = random_words(rng, 60) + rng.choices(INSULTS, k=rng.randint(1, 3))
    return " ".join(rng.sample(words, len(words)))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    texts = [
        random_toxic_text(rng) if doc_id % 5 == 0 else random_text(rng, 60)
        for doc_id in range(400)
    ]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(402)]
    labels += [(0, 1), (1, None), (2, 7), (None, 1), (999, 1)]
    docs = with_conflicting_columns(documents([*texts, None, ""]), "toxic", "spans")
    return train_on_documents(
        docs,
        with_conflicting_columns(make_df(LABELS_SCHEMA, labels), "text"),
        max_documents=350,
    )


@pytest.mark.parametrize("length", range(10))
def test_forward_backward_matches_brute_force(length):
    rng = np.random.default_rng(length)
    emissions = rng.normal(0, 3, length)
    couplings = rng.normal(0, 2, length) * (np.arange(length) % 6 > 0)
    tag_sequences = np.array(list(product([0, 1], repeat=length)))
    pairs = tag_sequences * np.roll(tag_sequences, 1, axis=1)
    weights = np.exp(tag_sequences @ emissions + pairs @ couplings)
    marginals, pair_marginals, log_partition = forward_backward(emissions, couplings)
    np.testing.assert_allclose(marginals, weights @ tag_sequences / weights.sum())
    np.testing.assert_allclose(
        pair_marginals[1:], (weights @ pairs / weights.sum())[1:]
    )
    assert log_partition == pytest.approx(np.log(weights.sum()))


def test_tagger_uses_word_context():
    rng = random.Random(1)
    phrases = {
        "you utter turnip": [1, 1, 1],
        "a boiled turnip": [0, 0, 0],
        "you are kind": [0, 0, 0],
    }
    examples = [
        (f"{random_text(rng, 2)} {phrase} {random_text(rng, 2)}", tags)
        for phrase, tags in [*phrases.items()] * 40
    ]
    tags = np.concatenate([[0, 0, *tags, 0, 0] for _, tags in examples]).astype(float)
    tagger = fit_tagger(TokenizedTexts([text.encode() for text, _ in examples]), tags)
    unseen = TokenizedTexts([f"so {phrase} then".encode() for phrase in phrases])
    assert tagger.marginals(unseen).round().tolist() == [
        tag for phrase_tags in phrases.values() for tag in (0, *phrase_tags, 0)
    ]
    assert (
        tagger.marginals(unseen)[2] > replace(tagger, coupling=0.0).marginals(unseen)[2]
    )


def test_training_on_spans_predicts_one_merged_span(spark):
    rng = random.Random(2)
    records = [(None, None), ("", []), ("ko", [(None, 2), None])]
    for _ in range(60):
        prefix = random_text(rng, 20)
        records.append(
            (
                f"{prefix} utter turnip {random_text(rng, 20)}",
                [(len(prefix) + 3, len(prefix) + 9)],
            )
        )
    model = train_on_spans(
        make_df("text string, spans array<struct<start: int, end: int>>", records)
    )
    ((_, score, spans),) = rows(
        score_toxicity(documents(["İ😀 ko, UTTER turnip! mi"]), model)
    )
    assert score > 0.9 and [span[:2] for span in spans] == [(7, 19)]


def test_training_on_document_labels_finds_toxic_words_in_unseen_texts(model):
    rng = random.Random(3)
    texts = [
        random_toxic_text(rng) if doc_id % 2 else random_text(rng, 60)
        for doc_id in range(100)
    ]
    for (doc_id, score, spans), text in zip(
        rows(score_toxicity(documents(texts), model)), texts
    ):
        assert (score >= 0.5) == doc_id % 2
        flagged_text = " ".join(text[span.start : span.end] for span in spans)
        assert flagged_text.split() == re.findall("|".join(INSULTS), text)


def test_scores_and_spans_match_brute_force(model):
    rng, tagger = random.Random(6), model.tagger
    texts = [
        " ".join(rng.choices(random_words(rng, 6) + INSULTS, k=size))
        for size in [*range(1, 11)] * 3
    ]
    for (_, score, spans), text in zip(
        rows(score_toxicity(documents(texts), model)), texts, strict=True
    ):
        words, offsets = TokenizedTexts([text.encode()]), [
            match.span() for match in re.finditer(r"\S+", text)
        ]
        emissions = tagger.bias + crf._emission_scores(
            words, tagger.weights[crf._feature_indices(tagger.features, words)]
        )
        tag_sequences = np.array(list(product([0, 1], repeat=len(offsets))))
        weights = np.exp(
            tag_sequences @ emissions
            + tagger.coupling
            * (tag_sequences[:, 1:] * tag_sequences[:, :-1]).sum(axis=1)
        )
        marginals = weights @ tag_sequences / weights.sum()
        top_marginals = [*sorted(marginals, reverse=True), 0, 0][:3]
        assert score == pytest.approx(
            1 / (1 + np.exp(-np.dot([1, *top_marginals], model.pooling)))
        )
        toxic_runs = re.finditer(
            "1+", "".join(str(int(marginal >= 0.5)) for marginal in marginals)
        )
        assert [span[:2] for span in spans] == [
            (offsets[run.start()][0], offsets[run.end() - 1][1]) for run in toxic_runs
        ]


def test_cue_selection_is_independent_of_batch_size(spark, monkeypatch):
    rng = random.Random(3)
    records = [
        (random_toxic_text(rng), 1) if i % 4 == 0 else (random_text(rng, 60), 0)
        for i in range(240)
    ]
    labeled_df = make_df("text string, toxic int", records)
    expected = span_labels.select_cues(labeled_df)
    monkeypatch.setattr(span_labels, "_CUES_AT_ONCE", 2)
    assert len(expected) >= 3 and list(span_labels.select_cues(labeled_df)) == list(
        expected
    )


def test_minimize_warns_when_not_converged():
    with pytest.warns(RuntimeWarning, match="not settled"):
        crf.minimize(
            lambda x: (np.exp(9 - x).sum(), -np.exp(9 - x)),
            1,
            penalty=1e-3,
            most_steps=2,
        )


def test_training_sample_respects_byte_limit(spark):
    sample = documents(random_text(random.Random(size), size) for size in range(100))
    assert (
        4000
        < sum(
            len(text.encode())
            for _, text in rows(toxicity._limit_sample_bytes(sample, 5000))
        )
        <= 5000
    )


def test_save_and_load_preserves_scores(spark, model, tmp_path):
    with pytest.raises(FileNotFoundError):
        load_toxicity_model(spark, str(tmp_path))
    save_toxicity_model(spark, model, str(tmp_path))
    docs = documents([random_toxic_text(random.Random(5)), "ko mi"])
    assert rows(
        score_toxicity(docs, load_toxicity_model(spark, str(tmp_path)))
    ) == rows(score_toxicity(docs, model))


def test_handles_edge_case_rows_and_toxic_words_at_end_of_long_text(model):
    filler = random_text(random.Random(4), 200_000)
    records = [
        (None, "ko snarfle grumph mi"),
        (1, None),
        (2, ""),
        (3, "?!"),
        (3, "?!"),
        (4, filler),
    ]
    docs = with_conflicting_columns(
        documents([*records, (5, f"{filler} snarfle ko grumph")]), "score", "assessment"
    )
    scored = rows(score_toxicity(docs, model))
    assert [score >= 0.5 for _, score, _ in scored] == [
        True,
        False,
        False,
        False,
        False,
        False,
        True,
    ]
    assert (
        scored[1][1:] == scored[2][1:] == scored[3][1:]
        and scored[-1][2][-1].end == len(filler) + 18
    )
    filtered_df = drop_toxic(docs, model)
    assert filtered_df.columns == docs.columns and rows(filtered_df, "doc_id") == [
        (1,),
        (2,),
        (3,),
        (3,),
        (4,),
    ]
    assert "Exchange" not in physical_plan(filtered_df)
    assert rows(score_toxicity(documents([]), model)) == []


@pytest.mark.parametrize("labels", [[], [(0, 0)], [(1, 1)]])
def test_drops_nothing_when_training_data_has_no_toxic_words(spark, labels):
    docs = documents(["snarfle", ""])
    assert (
        drop_toxic(
            docs, train_on_documents(docs, make_df(LABELS_SCHEMA, labels))
        ).count()
        == 2
    )
