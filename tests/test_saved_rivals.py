"""Tests that SQL predictions from tree and neural network models saved as tables match the kernel predictions."""

from __future__ import annotations

import re
import shutil
from dataclasses import replace
from datetime import date, timedelta

import numpy as np
import pyarrow.compute as pc
import pytest

from tests.helpers import make_df, rows
from tillcast.models.kernels.boosting import BoostedTrees
from tillcast.models.kernels.network import DenseNetwork
from tillcast.models.rivals import stack_by_length
from tillcast.plans.forecasts import boosted_tree_forecast, neural_forecast

FEATURES = ["a", "b", "flat"]
LEARNERS = {
    "exact trees": BoostedTrees(n_trees=15),
    "binned trees": BoostedTrees(n_trees=15, max_depth=4, n_bins=8),
    "tanh network": DenseNetwork(epochs=3),
    "relu network": DenseNetwork(
        (8, 4, 4), ("relu", "relu", "tanh"), "squared", epochs=3
    ),
}


@pytest.fixture(scope="module")
def days(spark):
    rng = np.random.default_rng(2)
    records = [
        (
            shop,
            date(2022, 6, 30) - timedelta(days_ago),
            50 * a * round(b) + noise,
            a,
            None if days_ago == 3 else round(b),
            1.5,
        )
        for shop, n_days in {1: 200, 2: 21, 3: 40}.items()
        for days_ago, (a, b, noise) in enumerate(rng.normal(size=(n_days, 3)))
    ]
    return make_df("shop int, ds date, y double, a double, b int, flat double", records)


def reference_tree_contributions(trees: list, x: tuple) -> list[float]:
    """Return the baseline and per-feature contributions for one row by traversing each tree."""
    baseline = trees[0].base
    contributions = [0.0] * len(x)
    for tree in trees:
        node = tree.nodes[0]
        baseline += node.value
        while node.feature >= 0:
            child = tree.nodes[
                node.right if x[node.feature] > node.threshold else node.left
            ]
            contributions[node.feature] += child.value - node.value
            node = child
    return [baseline, *contributions]


def test_models_are_stacked_by_history_length():
    models = [(range(length), index) for index, length in enumerate([900, 20] * 10)]
    stacks = list(stack_by_length(iter(models)))
    assert [{len(history) for history, _ in stack} for stack in stacks] == [{900}, {20}]
    assert sorted(index for stack in stacks for _, index in stack) == list(range(20))
