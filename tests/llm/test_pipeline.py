"""Test that each corpus pipeline stage is applied and that an interrupted run resumes."""

from __future__ import annotations

import random
import re
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.helpers import make_arrow_table, make_df, rows
from tests.llm.corpora import random_text, with_conflicting_columns
from tillcast.llm import jobs
from tillcast.llm.tables import SCHEMAS, load_table
from tillcast.session import materialize
from tillcast.sources.snapshots import read_latest_snapshot


@pytest.fixture(autouse=True)
def secret_key(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("secret") / "key"
    path.write_bytes(b"made-up test key")
    spark.conf.set(jobs.KEY_FILE_SETTING, str(path))
    yield
    spark.conf.unset(jobs.KEY_FILE_SETTING)


def count_results_by_stage(output_dir: Path) -> list[int]:
    return [
        len(list((output_dir / name).rglob("_SUCCESS")))
        for name, _ in corpus_pipeline.STAGES
    ]


def test_changed_benchmark_or_key_recomputes_affected_stages(
    spark, small_dir, tmp_path
):
    data_dir = shutil.copytree(
        small_dir, tmp_path / "tables", copy_function=shutil.copyfile
    )
    output_dir = tmp_path / "out"
    corpus_pipeline.run(spark, str(data_dir), str(output_dir))
    Path(spark.conf.get(jobs.KEY_FILE_SETTING)).write_bytes(b"another made-up key")
    leaked_doc = (
        corpus_pipeline.run(spark, str(data_dir), str(output_dir))
        .where("n_chars > 200")
        .first()
    )
    assert count_results_by_stage(output_dir) == [1, 1, 1, 2, 2]
    pq.write_table(
        make_arrow_table(SCHEMAS["benchmark"], [(1, leaked_doc.text[:200])]),
        data_dir / "benchmark.parquet",
    )
    assert (
        corpus_pipeline.run(spark, str(data_dir), str(output_dir))
        .where(f"doc_id = {leaked_doc.doc_id}")
        .isEmpty()
    )
    assert count_results_by_stage(output_dir) == [1, 1, 2, 3, 3]


def test_mix_is_unchanged_when_broadcast_is_disabled(spark, small_dir, monkeypatch):
    with_broadcast = rows(corpus_pipeline.run(spark, small_dir))
    monkeypatch.setattr("tillcast.llm.rows.MOST_BROADCAST_ROWS", -1)
    assert rows(corpus_pipeline.run(spark, small_dir)) == with_broadcast


def test_each_stage_consumes_previous_stage_output(
    spark, medium_dir, tmp_path, monkeypatch
):
    def fail_stage(*_):
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(corpus_pipeline, "drop_contaminated", fail_stage)
        corpus_pipeline.run(spark, medium_dir, str(tmp_path))
    mix = corpus_pipeline.run(spark, medium_dir, str(tmp_path)).toPandas()
    assert count_results_by_stage(tmp_path) == [1] * 5

    input_tables = ("documents", "labels", "benchmark")
    raw, labels, benchmark = (
        load_table(spark, medium_dir, name).toPandas() for name in input_tables
    )
    stage_dirs = (
        next((tmp_path / name).iterdir()) for name, _ in corpus_pipeline.STAGES[:4]
    )
    snapshots = [
        read_latest_snapshot(spark, str(stage_dir)).toPandas()
        for stage_dir in stage_dirs
    ]
    non_toxic, deduplicated, decontaminated, pseudonymized = snapshots
    assert all(list(snapshot) == list(raw) for snapshot in snapshots)
    assert (
        set(raw.doc_id)
        > set(non_toxic.doc_id)
        > set(deduplicated.doc_id)
        > set(decontaminated.doc_id)
        == set(pseudonymized.doc_id)
    )
    retention_rate = labels.doc_id.isin(non_toxic.doc_id).groupby(labels.toxic).mean()
    assert retention_rate[0] > 0.98 and retention_rate[1] < 0.15
    assert (
        non_toxic.text.duplicated().any() and not deduplicated.text.duplicated().any()
    )
    is_contaminated = deduplicated.text.map(
        lambda text: any(item in text for item in benchmark.text)
    )
    assert (
        not set(deduplicated.doc_id[is_contaminated]) & set(decontaminated.doc_id)
        and len(decontaminated) >= (~is_contaminated).sum() - 2
    )
    emails = [
        set(re.findall(r"\S+@\S+", " ".join(snapshot.text)))
        for snapshot in (decontaminated, pseudonymized)
    ]
    assert len(emails[0]) == len(emails[1]) > 0 and not emails[0] & emails[1]
    assert (
        len(mix.merge(pseudonymized)) == len(mix)
        and mix.doc_id.value_counts().between(1, 3).all()
    )


@pytest.mark.parametrize("n_rows", [0, 7])
def test_each_stage_handles_edge_case_rows_and_empty_input(spark, small_dir, n_rows):
    short_text = "the and of to in that is " * 9
    long_text = random_text(random.Random(0), 1000) * 200
    records = [
        {},
        (1, None, "en", "a", 0),
        (2, "", None, None, None),
        *[(3, short_text, "en", "a", 5)] * 2,
    ]
    records += [(None, "it was for this", "en", "a", 1), (5, long_text, "xx", None, 1)]
    docs = with_conflicting_columns(
        make_df(SCHEMAS["documents"], records[:n_rows]),
        "score",
        "fingerprint",
        "size",
        "row_key",
    )
    counts = []
    for name, stage in corpus_pipeline.STAGES:
        result = materialize(stage(spark, docs, small_dir))
        assert result.columns[: len(docs.columns)] == docs.columns, name
        counts.append(result.count())
    assert counts == ([7, 4, 7, 7, 10] if n_rows else [0] * 5)
