"""Monte Carlo quantiles of the forecast error caused by future slope changes and observation noise."""

from __future__ import annotations

from statistics import NormalDist

import numpy as np

_DRAWS = 1000
_ROWS_AT_ONCE = 256
# Expected changepoint counts are rounded to a geometric grid. Above its range the sum of the changes is approximately
# normal; below it, effectively no changes occur.
_LEVELS_PER_DOUBLING = 8
_FEWEST_CHANGES, _MOST_CHANGES = 2.0**-12, 2.0**7


def deviation_quantiles(
    expected_changes: np.ndarray,
    drift_std: np.ndarray,
    line: np.ndarray,
    scale: np.ndarray,
    noise: np.ndarray,
    width: float,
    seed: int,
) -> np.ndarray:
    """Return the lower and upper quantile of the outcome's deviation from the prediction, for each row.

    A Poisson number of slope changes, with mean ``expected_changes``, shifts the linear trend with standard deviation
    ``drift_std``. The shift is passed through the logistic curve at ``line``, unless that is NaN, and multiplied by
    ``scale``. Gaussian noise with standard deviation ``noise`` is added. All rows use common random numbers, so each
    row's result is independent of the other rows.
    """
    unit_noise = np.array(
        [NormalDist().inv_cdf((draw + 0.5) / _DRAWS) for draw in range(_DRAWS)]
    )
    n_tail = max(round(_DRAWS * (1 - width) / 2), 1)
    ranks = np.array([n_tail - 1, _DRAWS - n_tail, n_tail, _DRAWS - n_tail - 1])
    with np.errstate(all="ignore"):
        drift_to_noise = scale * drift_std / np.maximum(noise, 0)
    doublings = np.log2(
        np.clip(expected_changes, _FEWEST_CHANGES, _MOST_CHANGES) / _FEWEST_CHANGES
    )
    levels = np.rint(_LEVELS_PER_DOUBLING * doublings)
    quantiles = np.full((len(expected_changes), 2), np.nan)
    for level in np.unique(levels[~np.isnan(levels)]):
        unit_drift = _sample_unit_drift(int(level), seed)
        level_rows = np.flatnonzero(levels == level)
        for rows in np.array_split(level_rows, 1 + len(level_rows) // _ROWS_AT_ONCE):
            candidate_mask, positions = _contenders(
                unit_drift, unit_noise, drift_to_noise[rows], ranks
            )
            shift = drift_std[rows, None] * unit_drift[candidate_mask]
            base = line[rows, None]
            logistic = ~np.isnan(line[rows])
            shift[logistic] = (
                np.tanh((base[logistic] + shift[logistic]) / 2)
                - np.tanh(base[logistic] / 2)
            ) / 2
            draws = np.sort(
                scale[rows, None] * shift
                + noise[rows, None] * unit_noise[candidate_mask]
            )
            quantiles[rows] = (draws[:, positions[:2]] + draws[:, positions[2:]]) / 2
    return quantiles


def _contenders(
    unit_drift: np.ndarray,
    unit_noise: np.ndarray,
    drift_to_noise: np.ndarray,
    ranks: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the draws that can have one of the ``ranks`` in any row, and the ranks' positions among them.

    In units of a row's noise, a draw lies between its own noise and that plus ``drift_to_noise`` times its drift,
    since the logistic curve can only shrink a shift. The sorted endpoints of these intervals bound each rank's value.
    """
    if not np.isfinite(drift_to_noise).all():
        return np.ones(_DRAWS, bool), ranks
    endpoints = unit_noise + np.outer(
        [drift_to_noise.min(initial=0), drift_to_noise.max(initial=0)], unit_drift
    )
    lower = np.minimum(*endpoints)
    upper = np.maximum(*endpoints)
    below = upper < np.sort(lower)[ranks, None]
    above = lower > np.sort(upper)[ranks, None]
    pruned = (below | above).all(axis=0)
    return ~pruned, ranks - (below & pruned).sum(axis=1)


def _sample_unit_drift(level: int, seed: int) -> np.ndarray:
    """Sample unit-variance sums of Laplace slope changes, each active for a uniform random fraction of the horizon.

    The draws are antithetic, like the noise, so that the interval always contains the prediction.
    """
    expected_changes = _FEWEST_CHANGES * 2 ** (level / _LEVELS_PER_DOUBLING)
    rng = np.random.default_rng([seed, level])
    draw_ids = np.repeat(
        np.arange(_DRAWS // 2), rng.poisson(expected_changes, _DRAWS // 2)
    )
    half = np.bincount(
        draw_ids,
        rng.laplace(size=len(draw_ids)) * rng.random(len(draw_ids)),
        _DRAWS // 2,
    )
    return np.concatenate([half, -half[::-1]]) / (2 * expected_changes / 3) ** 0.5
