"""A linear-chain conditional random field (Lafferty et al., 2001) that tags each word as toxic or not.

A tag sequence's score is the sum of its toxic words' emission scores, plus a transition weight (``coupling``) for each
pair of adjacent toxic words. With only two tags, this scalar replaces the full transition matrix, and each forward or
backward message reduces to a single odds ratio.
"""

from __future__ import annotations

import warnings
from collections import deque
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd

from tillcast.llm.kernels.characters import (
    SubstringHashes,
    casefold_code_points,
    find_runs,
)

_PREFIX_LENGTHS = range(3, 11)
_SUFFIX_LENGTHS = (3, 4)
_AS_PREVIOUS = np.uint64(101)
_AS_NEXT = np.uint64(102)
_PRIOR_BIAS = -6.0


class TokenizedTexts:
    """A batch of texts tokenized into lowercase alphanumeric words.

    Word ``i`` spans ``starts[i]`` to ``ends[i]`` in text ``owners[i]``, and ``edges`` delimits each text's words.
    ``types[i]`` is the word's vocabulary id. That row of ``spellings`` holds the hashes of the word, its prefixes and
    its suffixes, with 0 where the word is shorter than the affix.
    """

    def __init__(self, texts: Sequence[bytes]):
        codes, text_starts = casefold_code_points(texts)
        starts, ends = find_runs(codes != 0)
        self.edges = np.searchsorted(starts, text_starts)
        self.owners = np.repeat(np.arange(len(texts)), np.diff(self.edges))
        self.starts, self.ends = (
            starts - text_starts[self.owners],
            ends - text_starts[self.owners],
        )
        self.has_previous = np.diff(self.owners, prepend=-1) == 0
        hasher = SubstringHashes(codes)
        self.types, word_hashes = pd.factorize(hasher(starts, ends))
        start, end = np.empty((2, len(word_hashes)), np.intp)
        start[self.types], end[self.types] = starts, ends
        prefixes = [
            (hasher(start, np.minimum(start + n, end)) + n) * (end - start >= n)
            for n in _PREFIX_LENGTHS
        ]
        suffixes = [
            (hasher(np.maximum(end - n, start), end) - n) * (end - start >= n)
            for n in _SUFFIX_LENGTHS
        ]
        self.spellings = np.column_stack([word_hashes, *prefixes, *suffixes])

    def features(self) -> np.ndarray:
        """Return each word type's spelling features, then its context features for the next and the previous word."""
        return np.column_stack(
            [
                self.spellings,
                self.spellings[:, 0] + _AS_PREVIOUS,
                self.spellings[:, 0] + _AS_NEXT,
            ]
        )

    def from_previous(self, values: np.ndarray) -> np.ndarray:
        """Return the previous word's value for each word, or 0 at the start of a text."""
        return np.roll(values, 1) * self.has_previous

    def from_next(self, values: np.ndarray) -> np.ndarray:
        """Return the next word's value for each word, or 0 at the end of a text."""
        return np.roll(values * self.has_previous, -1)


@dataclass(frozen=True)
class CrfTagger:
    """A fitted CRF. ``weights`` has one entry per feature, plus a trailing zero for unknown features."""

    features: pd.Index
    weights: np.ndarray
    bias: float
    coupling: float

    def marginals(self, words: TokenizedTexts) -> np.ndarray:
        """Return each word's marginal probability of being toxic, given its whole text."""
        emissions = self.bias + _emission_scores(
            words, self.weights[_feature_indices(self.features, words)]
        )
        return forward_backward(emissions, self.coupling * words.has_previous)[0]


def fit_tagger(
    words: TokenizedTexts, tags: np.ndarray, penalty: float = 0.3, min_count: int = 3
) -> CrfTagger:
    """Fit a CRF by maximizing the conditional likelihood of the words' 0/1 tags with an L2 ``penalty``.

    A feature is kept if it occurs on any toxic word or on at least ``min_count`` words.
    """
    feature_ids, all_features = pd.factorize(words.features().ravel())
    feature_ids = feature_ids.reshape(words.features().shape)
    support = _feature_sums(
        words, feature_ids, 1.0 + min_count * tags, len(all_features)
    )
    features = pd.Index(all_features[(support >= min_count) & (all_features != 0)])
    indices = _feature_indices(features, words)
    toxic_pairs = tags @ words.from_previous(tags)

    def build_tagger(params: np.ndarray) -> CrfTagger:
        return CrfTagger(
            features, np.append(params[2:], 0), _PRIOR_BIAS + params[0], params[1]
        )

    def loss(params: np.ndarray) -> tuple[float, np.ndarray]:
        tagger = build_tagger(params)
        emissions = tagger.bias + _emission_scores(words, tagger.weights[indices])
        unary, pairwise, log_partition = forward_backward(
            emissions, tagger.coupling * words.has_previous
        )
        weight_grad = _feature_sums(words, indices, unary - tags, len(features) + 1)[
            :-1
        ]
        gradient = np.concatenate(
            [
                [np.sum(unary - tags), pairwise @ words.has_previous - toxic_pairs],
                weight_grad,
            ]
        )
        return (
            log_partition - emissions @ tags - tagger.coupling * toxic_pairs,
            gradient,
        )

    return build_tagger(minimize(loss, len(features) + 2, penalty))


def forward_backward(
    emissions: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return the unary marginals, the pairwise marginals and the log partition function.

    The marginals are the probabilities that a word is toxic and that both it and the previous word are.
    ``transitions[i]`` is the weight between words ``i - 1`` and ``i``. A zero weight breaks the chain, so multiple
    texts can be processed as one sequence.
    """
    odds = np.exp(np.clip(emissions, -60, 60))
    edge_potentials = np.exp(np.clip(transitions, -30, 30))
    forward = _propagate_messages(odds * edge_potentials, odds, 1.0)
    backward = _propagate_messages(
        (odds * np.roll(edge_potentials, -1))[::-1], odds[::-1], 1.0
    )[::-1]
    prev_forward = np.concatenate([[0.0], forward])[:-1]
    joint = forward * backward
    pairwise = edge_potentials * prev_forward * backward
    return (
        joint / (joint + odds),
        pairwise / (1 + prev_forward + backward + pairwise),
        float(np.log1p(forward).sum()),
    )


def minimize(
    loss: Callable, n_parameters: int, penalty: float, most_steps: int = 1000
) -> np.ndarray:
    """Minimize a convex ``loss`` plus an L2 penalty using L-BFGS. ``loss`` must return its value and gradient."""

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        value, gradient = loss(params)
        return value + penalty * params @ params / 2, gradient + penalty * params

    params, history = np.zeros(n_parameters), deque(maxlen=8)
    value, gradient = objective(params)
    for _ in range(most_steps):
        direction = _lbfgs_direction(gradient, history)
        if gradient @ direction <= 1e-5 * max(value, 1):
            break
        while (trial := objective(params - direction))[
            0
        ] > value - 1e-4 * gradient @ direction:
            direction /= 2
        history.append((-direction, trial[1] - gradient))
        params, (value, gradient) = params - direction, trial
    else:
        warnings.warn(
            f"The fit had not settled after {most_steps} steps",
            RuntimeWarning,
            stacklevel=2,
        )
    return params


def _lbfgs_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(1.0, np.linalg.norm(gradient))
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for step, grad_diff in history:
        direction += (alphas.pop() - grad_diff @ direction / (step @ grad_diff)) * step
    return direction


def _propagate_messages(
    a: np.ndarray, b: np.ndarray, c: np.ndarray | float
) -> np.ndarray:
    """Evaluate the recurrence m[i] = (a[i] m[i - 1] + b[i]) / (c[i] m[i - 1] + 1), starting from 0.

    Two steps compose into one of the same form, so a recursive, vectorized prefix scan replaces a per-word loop.
    """
    if len(b) < 2:
        return b
    c = np.broadcast_to(c, b.shape)
    (a1, b1, c1), (a2, b2, c2) = (
        (a[idx], b[idx], c[idx]) for idx in (slice(0, -1, 2), slice(1, None, 2))
    )
    scale = 1 / (c2 * b1 + 1)
    messages = b.copy()
    messages[1::2] = _propagate_messages(
        (a2 * a1 + b2 * c1) * scale, (a2 * b1 + b2) * scale, (c2 * a1 + c1) * scale
    )
    messages[2::2] = (a[2::2] * messages[1:-1:2] + b[2::2]) / (
        c[2::2] * messages[1:-1:2] + 1
    )
    return messages


def _feature_indices(features: pd.Index, words: TokenizedTexts) -> np.ndarray:
    word_features = words.features()
    indices = features.get_indexer(word_features.ravel()).reshape(word_features.shape)
    return np.where(indices < 0, len(features), indices)


def _emission_scores(words: TokenizedTexts, weights: np.ndarray) -> np.ndarray:
    current = weights[:, :-2].sum(axis=1)
    as_previous = weights[:, -2]
    as_next = weights[:, -1]
    return (
        current[words.types]
        + words.from_previous(as_previous[words.types])
        + words.from_next(as_next[words.types])
    )


def _feature_sums(
    words: TokenizedTexts, indices: np.ndarray, values: np.ndarray, n_features: int
) -> np.ndarray:
    """For each feature, sum ``values`` over the words whose emission score includes that feature."""
    current, as_previous, as_next = (
        np.bincount(words.types, by_word)
        for by_word in (values, words.from_next(values), words.from_previous(values))
    )
    by_type = np.column_stack(
        [*[current] * (indices.shape[1] - 2), as_previous, as_next]
    )
    return np.bincount(indices.ravel(), by_type.ravel(), n_features)
