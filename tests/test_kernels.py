"""Tests for the numerical kernels, checked against naive reference implementations."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tillcast.models import spec
from tillcast.models.kernels import boosting, trend, uncertainty
from tillcast.models.kernels.boosting import BoostedTrees
from tillcast.models.kernels.network import DenseNetwork
from tillcast.models.kernels.posterior import FitProblem, maximize_posterior
from tillcast.models.kernels.stacked import _CandidateStack
from tillcast.models.kernels.trend import PreparedSeries
from tillcast.models.kernels.uncertainty import deviation_quantiles


def negative_log_posterior(
    problem: FitProblem, weights: np.ndarray, sigma: float
) -> float:
    trend_end = 2 + problem.n_changes
    trend_terms, multiplicative, additive = np.split(
        weights[:, None] * problem.design,
        [trend_end, trend_end + problem.n_multiplicative],
    )
    trend = trend_terms.sum(axis=0)
    if problem.limits:
        trend = problem.limits[0] + (problem.limits[1] - problem.limits[0]) / (
            1 + np.exp(-trend)
        )
    residual = (
        problem.y - trend * (1 + multiplicative.sum(axis=0)) - additive.sum(axis=0)
    )
    return (
        ((residual / sigma) ** 2 / 2 + np.log(sigma)).sum()
        + (sigma / 0.5) ** 2 / 2
        + ((weights[:2] / 5) ** 2).sum() / 2
        + np.abs(weights[2:trend_end]).sum() / problem.change_prior
        + ((weights[trend_end:] / problem.term_priors) ** 2).sum() / 2
    )


@pytest.mark.parametrize("limits", [None, (0.1, 1.2)])
@pytest.mark.parametrize("n_multiplicative", [0, 2, 4])
def test_fit_is_local_maximum_of_posterior(limits, n_multiplicative):
    rng = np.random.default_rng(0)
    t = np.linspace(0, 1, 400)
    terms = rng.normal(size=(4, 400))
    design = np.vstack(
        [t, np.ones(400), np.maximum(t - np.linspace(0.05, 0.8, 12)[:, None], 0), terms]
    )
    y = (
        (0.3 + 0.6 * np.minimum(t, 0.5)) * (1 + 0.2 * terms[0])
        + 0.05 * terms[3]
        + rng.normal(0, 0.03, 400)
    )
    problem = FitProblem(
        y, design, 12, n_multiplicative, 0.1, np.array([0.1, 10, 0.01, 10]), limits
    )
    weights, sigma, converged = maximize_posterior(problem, 1000)
    assert converged and not maximize_posterior(problem, 1).converged
    best_loss = negative_log_posterior(problem, weights, sigma)
    axes = np.eye(len(weights) + 1)
    for direction in [*axes, *-axes, *rng.normal(size=(100, len(axes)))]:
        for step_size in (1e-5, 1e-4, 1e-3):
            perturbed = np.append(weights, sigma) + step_size * direction
            assert (
                negative_log_posterior(problem, perturbed[:-1], perturbed[-1])
                > best_loss - 1e-6
            )
    assert 0 < np.count_nonzero(weights[2:14]) < 12


def test_seasonalities_and_changepoints_depend_on_history_length():
    series = PreparedSeries(
        np.arange(800.0), np.random.default_rng(1).uniform(100, 200, 800), {}
    )
    for n, seasonalities, n_changepoints in [
        (2, set(), 0),
        (14, set(), 10),
        (15, {"weekly"}, 11),
        (730, {"weekly"}, 25),
    ]:
        (model,) = series.fit(n, [spec.BASELINE])
        assert ({term[0] for term in model["waves"]}, len(model["changepoints"])) == (
            seasonalities,
            n_changepoints,
        )
    (model,) = series.fit(731, [spec.BASELINE])
    assert len(model["waves"]) == 13
    assert model["changepoints"][-1][0] == pytest.approx(0.8, abs=0.002)
    assert [
        model["status"] for n in (0, 1) for model in series.fit(n, [spec.BASELINE])
    ] == ["short", "short"]


@pytest.mark.parametrize("n", [12, 150, 900])
def test_fit_is_independent_of_batching_and_spec_order(n):
    rng = np.random.default_rng(2)
    days = np.flatnonzero(np.arange(3000) % 365 < 120)[:n].astype(float)
    x = rng.normal(size=n)
    y = (
        (500 + 0.2 * days) * (1 + 0.3 * np.sin(2 * np.pi * days / 365.25))
        + 40 * x
        + 60 * rng.standard_t(3, n)
    )
    series = PreparedSeries(days, y, {"x": x, "never": np.zeros(n)})
    specs = [
        spec.MULTIPLICATIVE_SEASONALITY.plus("x"),
        replace(
            spec.MULTIPLICATIVE_SEASONALITY,
            changepoint_prior=1.0,
            seasonality_prior=10.0,
        ),
        spec.BASELINE,
        spec.SATURATING,
    ]
    individual_fits = [next(series.fit(n, [model_spec])) for model_spec in specs]
    assert (
        list(series.fit(n, specs))
        == individual_fits
        == list(series.fit(n, specs[::-1]))[::-1]
    )
    zero_regressor_specs = [
        specs[0].plus("never", mode=mode)
        for mode in (spec.ADDITIVE, spec.MULTIPLICATIVE)
    ]
    assert all(
        model["waves"] == individual_fits[0]["waves"]
        for model in series.fit(n, zero_regressor_specs)
    )


@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(
    st.dictionaries(
        st.integers(0, 1500),
        st.sampled_from([60.0, 60.01, 333.33, 2300.0]),
        min_size=2,
        max_size=40,
    )
)
def test_short_series_fit_is_no_worse_than_mean_baseline(points):
    days, y = np.array(sorted(points.items())).T
    features = dict.fromkeys(spec.MAIN_REGRESSORS, np.full(len(y), 180.0))
    features |= {"temp": days % 5, "rain": np.zeros(len(y))}
    for model_spec in (
        spec.BASELINE,
        spec.SATURATING,
        spec.MULTIPLICATIVE_SEASONALITY,
        spec.MAIN,
        spec.TUNED,
    ):
        (model,) = PreparedSeries(days, y, features).fit(len(y), [model_spec])
        assert model["status"] == "ok"
        assert model["sigma"] * model["y_scale"] <= y.std(ddof=1) + 1
        assert all(
            beta == 0 for name, *_, beta in model["regressors"] if name == "rain"
        )


@pytest.mark.parametrize("changes", [0.0, 0.02, 0.5, 4.0, 900.0])
@pytest.mark.parametrize("line", [np.nan, 1.5])
@pytest.mark.parametrize("noise", [1e-3, 0.3])
def test_interval_bounds_match_simulated_percentiles(changes, line, noise):
    rng = np.random.default_rng(3)
    n_samples = 10000
    scale = 1 / max(changes, 1) ** 0.5
    shift = np.array(
        [
            scale * rng.laplace(size=n) @ rng.random(n)
            for n in rng.poisson(changes, n_samples)
        ]
    )
    if not np.isnan(line):
        shift = 1 / (1 + np.exp(-line - shift)) - 1 / (1 + np.exp(-line))
    outcomes = -2 * shift + rng.normal(0, noise, n_samples)
    inputs = np.array([[changes, scale * (2 * changes / 3) ** 0.5, line, -2, noise]]).T
    ((lower, upper),) = deviation_quantiles(*inputs, 0.8, 0)
    assert lower < 0 < upper
    assert ((outcomes < lower).mean(), (outcomes < upper).mean()) == pytest.approx(
        (0.1, 0.9), abs=0.025
    )


def reference_tree(
    x: np.ndarray, residual: np.ndarray, depth: int, min_leaf_rows: int
) -> np.ndarray:
    def score(mask: np.ndarray) -> float:
        return residual[mask].sum() ** 2 / (mask.sum() + 1)

    splits = [column <= value for column in x.T for value in np.unique(column)]
    valid_splits = [
        split
        for split in splits
        if min_leaf_rows <= split.sum() <= len(x) - min_leaf_rows
    ]
    left = max(
        valid_splits, key=lambda split: score(split) + score(~split), default=None
    )
    values = np.full(len(x), residual.sum() / (len(x) + 1))
    if depth and left is not None and score(left) + score(~left) > score(left | ~left):
        for child in (left, ~left):
            values[child] = reference_tree(
                x[child], residual[child], depth - 1, min_leaf_rows
            )
    return values


@pytest.mark.parametrize("depth, least", [(1, 1), (4, 1), (10, 7), (10, 1)])
def test_boosting_matches_exhaustive_search(depth, least):
    rng = np.random.default_rng(4)
    x = np.c_[rng.integers(0, 7, (300, 3)), rng.normal(size=300)]
    y = x[:, 0] * x[:, 1] + rng.normal(size=300)
    expected = np.full(300, y.mean())
    for _ in range(5):
        expected += 0.1 * reference_tree(x, y - expected, depth, least)
    (actual,) = BoostedTrees(
        n_trees=5, max_depth=depth, min_leaf_rows=least
    ).fit_predict([np.vstack([x, x[:9]])], [y])
    np.testing.assert_allclose(actual, np.r_[expected, expected[:9]], atol=1e-4)


def test_trees_fit_short_history_and_rare_holiday():
    rng = np.random.default_rng(8)
    temp = rng.normal(20, 5, 600)
    holiday = np.arange(600) % 40 == 0
    x = np.c_[temp, holiday]
    y = 30 * temp + 600 * holiday + rng.normal(0, 10, 600)
    short_pred, full_pred = BoostedTrees().fit_predict(
        [x[1:31], np.r_[x, np.c_[temp[holiday], np.zeros(15)]]], [y[1:31], y]
    )
    assert np.abs(short_pred - y[1:31]).mean() < 0.05 * y[1:31].std()
    assert (full_pred[:600][holiday] - full_pred[600:]).mean() == pytest.approx(
        600, abs=30
    )


@pytest.mark.parametrize(
    "activations, loss",
    [(("tanh", "linear"), "absolute"), (("relu", "relu"), "squared")],
)
def test_training_matches_reference_adam_with_numerical_gradients(activations, loss):
    network = DenseNetwork((12, 4), activations, loss, epochs=6, learning_rate=0.01)
    rng = np.random.default_rng(5)
    x = rng.normal(3, 2, (20, 3))
    y = rng.normal(500, 100, 20)

    def forward(flat_weights: np.ndarray) -> np.ndarray:
        hidden = (x - x.mean(axis=0)) / x.std(axis=0)
        for layer, activation in zip(
            np.split(flat_weights, [48, 100]), [*activations, "linear"]
        ):
            hidden = np.c_[hidden, np.ones(20)] @ layer.reshape(hidden.shape[1] + 1, -1)
            hidden = {
                "tanh": np.tanh(hidden),
                "relu": hidden.clip(0),
                "linear": hidden,
            }[activation]
        return hidden[:, 0]

    def compute_loss(flat_weights: np.ndarray) -> float:
        return (
            np.abs(forward(flat_weights) - (y - y.mean()) / y.std())
            ** (1 if loss == "absolute" else 2)
        ).mean()

    weights, moment1, moment2 = network.initial_weights(3).astype(float), 0, 0
    for step in range(1, 7):
        deltas = 1e-6 * np.eye(len(weights))
        gradient = (
            np.array(
                [
                    compute_loss(weights + delta) - compute_loss(weights - delta)
                    for delta in deltas
                ]
            )
            / 2e-6
        )
        moment1 = 0.9 * moment1 + 0.1 * gradient
        moment2 = 0.999 * moment2 + 0.001 * gradient**2
        weights -= (
            0.01
            * moment1
            / (1 - 0.9**step)
            / (np.sqrt(moment2 / (1 - 0.999**step)) + 1e-7)
        )
    (actual,) = network.fit_predict([x], [y])
    np.testing.assert_allclose(actual, y.mean() + y.std() * forward(weights), atol=0.05)


@pytest.mark.parametrize("learner", [BoostedTrees(n_trees=20), DenseNetwork(epochs=20)])
def test_batched_training_matches_individual_training(learner):
    rng = np.random.default_rng(6)
    inputs = [
        np.c_[rng.normal(size=(n + 5, 3)), np.full(n + 5, 0.1)] for n in (70, 1, 200, 2)
    ]
    targets = [100 * np.abs(x[:-5, 0]) for x in inputs]
    for x, y, batched_pred in zip(
        inputs, targets, learner.fit_predict(inputs, targets)
    ):
        assert np.isfinite(batched_pred).all()
        np.testing.assert_array_equal(batched_pred, learner.fit_predict([x], [y])[0])


@pytest.mark.parametrize("learner", [BoostedTrees(n_trees=20), DenseNetwork(epochs=20)])
def test_predictions_are_independent_of_test_row_order(learner):
    x_train, x_test = np.split(np.random.default_rng(7).normal(size=(123, 11)), [107])
    pred, reversed_pred = (
        learner.fit_predict([np.r_[x_train, x]], [x_train[:, 0]])[0]
        for x in (x_test, x_test[::-1])
    )
    np.testing.assert_allclose(
        pred[107:], reversed_pred[107:][::-1], rtol=0, atol=1e-13
    )


@pytest.mark.parametrize(
    "build",
    [
        lambda: spec.ModelSpec(growth="flat"),
        lambda: spec.BASELINE.plus("temp", mode="Additive"),
        lambda: spec.BASELINE.plus("temp", prior=0),
        lambda: spec.BASELINE.plus("temp", "temp"),
        lambda: spec.ModelSpec(floor=10, cap=10),
        lambda: DenseNetwork(loss="cubed"),
        lambda: DenseNetwork(activations=("relu",)),
    ],
)
def test_invalid_settings_raise_value_error(build):
    with pytest.raises(ValueError):
        build()


def make_seasonal_series(n: int) -> PreparedSeries:
    rng = np.random.default_rng(9)
    days = np.arange(float(n))
    x = rng.normal(size=n)
    y = (
        (500 + days.clip(max=300)) * (1 + 0.3 * np.sin(2 * np.pi * days / 365.25))
        + 40 * x
        + rng.normal(0, 60, n)
    )
    return PreparedSeries(days, y, {"x": x})


def test_fit_from_moments_matches_fit_from_rows(monkeypatch):
    def flatten_params(model: dict) -> list[float]:
        coefficients = (
            entry[-1]
            for name in ("changepoints", "waves", "regressors")
            for entry in model[name]
        )
        return [
            model["converged"],
            model["k"],
            model["m"],
            model["sigma"],
            *coefficients,
        ]

    modes = (spec.ADDITIVE, spec.MULTIPLICATIVE)
    series = make_seasonal_series(800)
    specs = [
        spec.MULTIPLICATIVE_SEASONALITY.plus("x", mode=mode, prior=prior)
        for mode in modes
        for prior in (0.1, 10.0)
    ]
    specs += [
        spec.BASELINE,
        spec.ModelSpec(),
        replace(specs[0], n_changepoints=0),
        replace(specs[0], max_steps=2),
    ]
    requests = [(n, model_spec) for n in (200, 790, 800) for model_spec in specs]
    with monkeypatch.context() as patch:
        patch.delattr(trend, "maximize_posterior")
        stacked_fits = series.fit_each(requests)
        assert stacked_fits == [
            next(series.fit(n, [model_spec])) for n, model_spec in requests
        ]
    monkeypatch.setattr(
        trend, "maximize_posteriors", lambda candidates: [None] * len(candidates)
    )
    for actual, expected in zip(stacked_fits, series.fit_each(requests), strict=True):
        np.testing.assert_allclose(
            flatten_params(actual), flatten_params(expected), rtol=0, atol=1e-7
        )


def test_histogram_is_recomputed_only_for_smaller_child(monkeypatch):
    moved_rows = []
    original_move = boosting._SplitHistogram.move
    monkeypatch.setattr(
        boosting._SplitHistogram,
        "move",
        lambda self, rows: (
            moved_rows.append(rows.tolist()),
            original_move(self, rows),
        ),
    )
    x = np.c_[np.arange(500.0), np.arange(500.0)]
    y = 100.0 * (np.arange(500) >= 497)
    (ensemble,) = BoostedTrees(n_trees=1).fit([x], [y])
    assert moved_rows == [[497, 498, 499]]
    assert (
        ensemble.trees[0].feature.tolist() == [0, -1, -1]
        and ensemble.trees[0].threshold[0] == 496.5
    )


def test_prior_grid_computes_moments_once_per_fold(monkeypatch):
    row_counts, sum_moments = [], trend.sum_moments
    monkeypatch.setattr(
        trend,
        "sum_moments",
        lambda t, *args: row_counts.append(len(t)) or sum_moments(t, *args),
    )
    grid = [
        replace(
            spec.MULTIPLICATIVE_SEASONALITY, changepoint_prior=a, seasonality_prior=b
        )
        for a in (0.01, 1)
        for b in (0.1, 10)
    ]
    models = make_seasonal_series(800).fit_each(
        [(n, model_spec) for n in (784, 800) for model_spec in grid]
    )
    assert row_counts == [784, 800] and len({model["sigma"] for model in models}) == 8


def test_ensembles_are_trained_in_batches_bounded_by_row_count(monkeypatch):
    batch_sizes = []
    restart = boosting._SplitHistogram.restart
    monkeypatch.setattr(
        boosting._SplitHistogram,
        "restart",
        lambda self, rows: (batch_sizes.append(len(rows)), restart(self, rows)),
    )
    inputs = [
        np.random.default_rng(n).normal(size=(n, 2))
        for n in (30000, 10000, 9000, 8000, 5)
    ]
    learner = BoostedTrees(n_trees=1)
    targets = [x[:, 0] ** 2 for x in inputs]
    batched_preds = learner.fit_predict(inputs, targets)
    assert batch_sizes == [30000, 19000, 8005]
    assert [ensemble.base for ensemble in learner.fit(inputs, targets)] == [
        y.mean() for y in targets
    ]
    for x, y, actual in zip(inputs, targets, batched_preds, strict=True):
        np.testing.assert_array_equal(actual, learner.fit_predict([x], [y])[0])


@pytest.mark.parametrize("n", [65534, 65536, 131070, 400000])
def test_histogram_sums_do_not_overflow_on_long_series(n):
    y = 1000.0 * (np.arange(n) % 2)
    (actual,) = BoostedTrees(n_trees=1, learning_rate=1, shrinkage=0).fit_predict(
        [y[:, None]], [y]
    )
    np.testing.assert_array_equal(actual, y)


def test_prior_grid_shares_initial_derivatives_and_solves_only_active_changepoints(
    monkeypatch,
):
    batch_sizes = []
    rhs_shapes = []
    derivatives = _CandidateStack._derivatives
    solve = np.linalg.solve
    monkeypatch.setattr(
        _CandidateStack,
        "_derivatives",
        lambda *args: batch_sizes.append(len(args[1])) or derivatives(*args),
    )
    monkeypatch.setattr(
        np.linalg,
        "solve",
        lambda matrix, rhs: rhs_shapes.append(rhs.shape) or solve(matrix, rhs),
    )
    grid = [
        replace(
            spec.MULTIPLICATIVE_SEASONALITY,
            changepoint_prior=0.01,
            seasonality_prior=prior,
        )
        for prior in (0.1, 1, 10)
    ]
    models = make_seasonal_series(800).fit_each(
        [(n, model_spec) for n in (784, 800) for model_spec in grid]
    )
    assert batch_sizes[:2] == [2, 6] and all(model["converged"] for model in models)
    assert (
        max(size for _, size, n_rhs in rhs_shapes if n_rhs == 1)
        < grid[0].n_changepoints
    )


def test_training_steps_reuse_matmul_output_buffers(monkeypatch):
    buffers, matmul = [], np.matmul
    monkeypatch.setattr(
        np,
        "matmul",
        lambda *operands, out: buffers.append(out) or matmul(*operands, out=out),
    )
    x = np.random.default_rng(10).normal(size=(70, 11))
    DenseNetwork(activations=("relu", "relu"), loss="squared", epochs=4).fit(
        [x], [x[:, 0]]
    )
    first_layer_buffers = [buffer for buffer in buffers if buffer.shape == (1, 32, 64)]
    assert (
        len(first_layer_buffers) == 2 * 4 * 3
        and len({buffer.ctypes.data for buffer in first_layer_buffers}) == 2
    )


def test_intervals_sort_few_samples_and_match_unpruned_result(monkeypatch):
    rng = np.random.default_rng(11)
    sorted_sizes = []
    sort = np.sort
    changes = rng.choice([0, 0.1, 0.5, 30], 4000)
    drift = rng.uniform(0, 1e-3, 4000)
    logit = rng.choice([np.nan, -1, 2], 4000)
    trend_scale = rng.uniform(-500, 2000, 4000)
    noise = rng.uniform(100, 300, 4000)
    degenerate_noise = np.r_[0, np.nan, noise[2:]]
    cases = [
        (changes, case_drift, logit, trend_scale, case_noise)
        for case_drift in (drift, 1e4 * drift)
        for case_noise in (noise, degenerate_noise)
    ]
    with monkeypatch.context() as patch:
        patch.setattr(
            np,
            "sort",
            lambda samples: sorted_sizes.append(samples.size) or sort(samples),
        )
        deviation_quantiles(*cases[0], 0.8, 0)
    assert sum(sorted_sizes) < 50 * len(changes)
    actual = [
        deviation_quantiles(*case, width, 0)
        for case in cases
        for width in (0.001, 0.8, 0.999)
    ]
    monkeypatch.setattr(
        uncertainty, "_contenders", lambda *args: (slice(None), args[-1])
    )
    expected = [
        deviation_quantiles(*case, width, 0)
        for case in cases
        for width in (0.001, 0.8, 0.999)
    ]
    np.testing.assert_array_equal(actual, expected)
