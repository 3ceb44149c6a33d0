"""Test the corpus jobs on the sample tables against SQL or Python reference implementations."""

from __future__ import annotations

import os
from functools import partial
from hashlib import sha256
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

from tests.helpers import (
    make_arrow_table,
    assert_same_rows,
    rows,
    run_sql,
    run_concurrently,
)
from tests.llm.test_conversation_repair import reference_report
from tests.llm.test_simhash import (
    brute_force_close_pairs,
    plain_fingerprint,
    reference_components,
)
from tests.llm.test_token_alignment import METRIC_COLUMNS, PlainAlignment
from tillcast import cli
from tillcast.llm import jobs, jobs_sql
from tillcast.llm.tables import SCHEMAS
from tillcast.sources.tables import get_table_path

pytestmark = pytest.mark.filterwarnings("ignore:.*anybody can undo the pseudonyms")

JOBS_WITH_OTHER_INPUTS = (jobs.archive_revisits, jobs.preference_examples)


@pytest.fixture(scope="module")
def result(spark, medium_dir):
    table_jobs = (
        job
        for job in cli.find_module_jobs(jobs).values()
        if job not in JOBS_WITH_OTHER_INPUTS
    )
    futures = run_concurrently(
        {job.__name__: partial(job, spark, medium_dir) for job in table_jobs}
    )
    return lambda job: futures[job.__name__].result()


@pytest.fixture(scope="module")
def by_document(result, medium_dir):
    docs = pq.read_table(
        get_table_path(medium_dir, "documents"), columns=["doc_id", "text"]
    ).to_pandas()
    docs = docs.merge(
        pq.read_table(get_table_path(medium_dir, "labels")).to_pandas(), how="left"
    )

    def join_job_result(job):
        joined = docs.merge(
            result(job).to_pandas(),
            on="doc_id",
            validate="1:1",
            suffixes=("", "_after"),
        )
        assert len(joined) == len(docs) == len(result(job))
        return joined

    return join_job_result


def test_contamination_finds_all_verbatim_items_with_few_extra_matches(
    by_document, medium_dir
):
    docs = by_document(jobs.benchmark_contamination)
    detected = {
        (doc.doc_id, match["item_id"])
        for doc in docs.itertuples()
        for match in doc.matches
    }
    verbatim = {
        tuple(row.values())
        for row in run_sql(jobs_sql.VERBATIM_BENCHMARK_ITEMS, medium_dir).to_pylist()
    }
    assert verbatim and verbatim <= detected and len(detected) <= 1.1 * len(verbatim)
    assert set(docs.doc_id[docs.contaminated]) == {doc_id for doc_id, _ in detected}


def test_token_counts(by_document):
    docs = by_document(jobs.document_token_counts)
    tokenizer = SentencePieceProcessor(
        os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    )
    assert list(docs.n_tokens) == list(map(len, tokenizer.encode(list(docs.text))))
    assert docs.over_limit.any() and (docs.over_limit == (docs.n_tokens > 4096)).all()


def test_source_mix_meets_targets(result, medium_dir):
    expected = run_sql(jobs_sql.MIX_TARGETS, medium_dir)
    mix = result(jobs.source_mix)
    assert_same_rows(mix.select(expected.column_names), expected)
    sources = (
        mix.to_pandas().groupby(["source_size", "target"]).taken.sum().reset_index()
    )
    np.testing.assert_allclose(sources.taken, sources.target, rtol=0.05)


def test_pseudonymization_changes_only_reported_spans(by_document):
    docs = by_document(jobs.pseudonymized_documents)
    assert {span["kind"] for spans in docs.replacements for span in spans} == {
        "email",
        "phone",
        "card",
        "ip",
    }
    for doc in docs.itertuples():
        restored = doc.text_after
        for span in doc.replacements:
            bounds = slice(span["start"], span["end"])
            assert restored[bounds] != doc.text[bounds]
            restored = (
                restored[: bounds.start] + doc.text[bounds] + restored[bounds.stop :]
            )
        assert restored == doc.text


def test_quality_filter_keeps_90_percent_per_language_and_all_good_documents(
    by_document,
):
    docs = by_document(jobs.document_quality)
    assert docs.groupby("lang").keep.mean().between(0.9, 0.93).all()
    assert (
        docs.keep[docs.quality == 1].all() and docs.keep[docs.quality == 0].mean() < 0.4
    )


def test_toxicity_is_predicted_for_held_out_documents(by_document):
    docs = by_document(jobs.document_toxicity)
    assert list(docs.held_out) == [
        crc32(str(doc_id).encode()) % 5 == 0 for doc_id in docs.doc_id
    ]
    assert (
        docs.score.between(0, 1).all() and (docs.predicted == (docs.score >= 0.5)).all()
    )
    positive_rate = docs[docs.held_out].groupby("toxic").predicted.mean()
    assert positive_rate[1] > 0.8 and positive_rate[0] < 0.05


def test_near_duplicate_groups(by_document):
    docs = by_document(jobs.near_duplicate_groups)
    fingerprints = dict(zip(docs.doc_id, map(plain_fingerprint, docs.text)))
    roots = reference_components(brute_force_close_pairs(fingerprints, 3))
    assert list(docs.fingerprint) == [
        f"{fingerprint % 2**64:016x}" for fingerprint in fingerprints.values()
    ]
    assert list(docs.component_id) == [
        roots.get(doc_id, doc_id) for doc_id in docs.doc_id
    ]


def test_nearest_embeddings(result, medium_dir):
    assert_same_rows(
        result(jobs.nearest_embeddings),
        run_sql(jobs_sql.NEAREST_EMBEDDINGS, medium_dir),
    )


def test_repeated_passages(result, medium_dir):
    expected = run_sql(jobs_sql.REPEATED_PASSAGE_REPORT, medium_dir)
    assert_same_rows(
        result(jobs.repeated_passage_report).select(expected.column_names), expected
    )
    assert_same_rows(
        result(jobs.deduplicated_passages).select(expected.column_names[:3]),
        expected.select([0, 1, 2]),
    )


def test_tokenizer_alignment(by_document):
    docs = by_document(jobs.tokenizer_alignment)
    reference = PlainAlignment(list(docs.text))
    assert (
        list(docs[list(METRIC_COLUMNS)].itertuples(index=False, name=None))
        == reference.figures()
    )
    assert list(docs.groups_sha256) == [
        groups and sha256(groups.encode()).hexdigest() for groups in reference.written()
    ]


def test_conversation_faults(result, medium_dir):
    conversations = (
        pq.read_table(get_table_path(medium_dir, "conversations"))
        .to_pandas()
        .groupby("conv_id")
    )
    expected = [
        (conv_id, *reference_report(turns[["turn", "role", "text"]].values.tolist()))
        for conv_id, turns in conversations
    ]
    assert sorted(
        tuple(row.values()) for row in result(jobs.conversation_faults).to_pylist()
    ) == sorted(expected)


def test_preference_examples_reads_preferences_table(spark, tmp_path):
    # The turns are synthetic.
    turns = [
        (1, "chosen", 0, "assistant", "Yes."),
        (1, "rejected", 0, "assistant", "No."),
    ]
    pq.write_table(
        make_arrow_table(SCHEMAS["preferences"], turns),
        get_table_path(str(tmp_path), "preferences"),
    )
    assert rows(
        jobs.preference_examples(spark, str(tmp_path)), "pair_id", "prompt", "usable"
    ) == [(1, "", True)]


def test_missing_pseudonym_key_warns(spark):
    with pytest.warns(UserWarning, match=jobs.KEY_FILE_SETTING):
        jobs.load_pseudonym_key(spark)


def test_cli_runs_corpus_job(spark, small_dir, tmp_path):
    argv = [
        "nearest_embeddings",
        "--data-dir",
        small_dir,
        "--k",
        "2",
        "--save",
        str(tmp_path / "found"),
    ]
    cli.main(argv, cli.build_parser(cli.find_module_jobs(jobs)))
    assert set(pq.read_table(tmp_path / "found")["rank"].to_pylist()) == {1, 2}
