"""Tests for persisted scalers and category indexes, and for sparse one-hot encoding of high-cardinality columns."""

from __future__ import annotations

import pytest
from pyspark.ml.linalg import SparseVector

from tests.helpers import assert_same_rows, make_df, rows
from tillcast.operators.preprocessing import (
    apply_category_index,
    apply_scalers,
    to_ml_vector,
    fit_category_index,
    fit_scalers,
    sparse_one_hot,
)
from tillcast.plans.preprocessing import apply_saved_preprocessing, preprocess_from_path


@pytest.mark.parametrize("keys", [["shop"], []], ids=["per series", "without keys"])
def test_scalers_use_only_training_statistics(spark, keys):
    schema = "shop int, x double, level double, spiky double"
    train_df = make_df(
        schema,
        [
            (1, x, 5.0, spiky)
            for x, spiky in [(10.0, 1.0), (30.0, 2.0), (None, 3.0), (20.0, 10.0)]
        ],
    )
    test_df = make_df(
        schema, [(1, 40.0, 7.0, 8.5), (1, None, 5.0, 2.5), (2, 10.0, 5.0, 2.5)]
    )
    scaled_rows = rows(
        apply_scalers(
            test_df, fit_scalers(train_df, keys, ["x", "level"], ["spiky"]), keys
        )
    )
    unseen_shop_row = (2, None, None, None, 0) if keys else (2, 0.0, 0.0, 0.0, 4)
    assert scaled_rows == [
        (1, None, 0.0, 0.0, 4),
        (1, 1.5, 2.0, 2.0, 4),
        unseen_shop_row,
    ]


@pytest.mark.usefixtures("many_partitions")
def test_encodes_high_cardinality_column_without_collecting_to_driver(
    spark, monkeypatch
):
    train_df = spark.range(300_000).selectExpr(
        "if(id < 100000, 0, id % 100000 * 2) AS article"
    )
    test_df = spark.range(-1, 200_000).selectExpr("nullif(id, -1) AS article")
    with monkeypatch.context() as patch:
        for method in ("collect", "toArrow", "toPandas", "toLocalIterator"):
            patch.setattr(type(train_df), method, None)
        encoded_df = sparse_one_hot(
            apply_category_index(
                test_df, fit_category_index(train_df, (), "article"), ()
            )
        )
    expected = "struct(100001, array(int(if(article % 2 = 0, article / 2, 100000))), array(1D))"
    assert encoded_df.where(f"vector = {expected}").count() == 200_001
    vectors = (
        encoded_df.where("article IN (6, 7)")
        .orderBy("article")
        .select(to_ml_vector("vector"))
        .collect()
    )
    assert [vector for (vector,) in vectors] == [
        SparseVector(100_001, {index: 1.0}) for index in (3, 100_000)
    ]


def test_preprocessing_is_reproducible_from_saved_path(spark, awkward_dir, tmp_path):
    expected_df = apply_saved_preprocessing(
        spark, awkward_dir, output_dir=str(tmp_path)
    )
    assert_same_rows(
        preprocess_from_path(spark, awkward_dir, str(tmp_path / "preprocessing")),
        expected_df,
    )
