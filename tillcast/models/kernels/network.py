"""A small dense regression network trained with Adam (Kingma and Ba, 2015)."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np

_MEAN_DECAY = 0.9
_SQUARE_DECAY = 0.999
_EPSILON = 1e-7
# A dead unit's first moment decays into subnormal floats, which are slow. Flush it to zero well before that.
_CLEAR_EVERY, _NEGLIGIBLE = 100, 1e-25


class TrainedNetwork(NamedTuple):
    """A trained network: input scaling, ``(activation, matrix, bias)`` per layer, and output scaling."""

    center: np.ndarray
    spread: np.ndarray
    layers: list[tuple[str, np.ndarray, np.ndarray]]
    base: float
    y_spread: float

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """Return the prediction for each input row."""
        x = _standardized(rows, self.center, self.spread)
        for layer in self.layers:
            x = _layer_output(x, *layer)
        return self.base + self.y_spread * x.ravel()


@dataclass(frozen=True)
class DenseNetwork:
    """Dense network hyperparameters.

    Hidden layer activations are ``tanh``, ``relu`` or ``linear``. The loss is ``absolute`` or ``squared``.
    """

    units: tuple[int, ...] = (64, 32)
    activations: tuple[str, ...] = ("tanh", "linear")
    loss: str = "absolute"
    epochs: int = 100
    batch_size: int = 32
    learning_rate: float = 0.001
    seed: int = 0

    def __post_init__(self) -> None:
        if len(self.units) != len(self.activations) or not set(self.activations) <= {
            "tanh",
            "relu",
            "linear",
        }:
            raise ValueError(
                f"Need one of tanh, relu or linear per hidden layer, not {self.activations}"
            )
        if self.loss not in ("absolute", "squared"):
            raise ValueError(f"Unknown loss: {self.loss}")

    def fit_predict(
        self, inputs: list[np.ndarray], targets: list[np.ndarray]
    ) -> list[np.ndarray]:
        """Fit one network per input matrix, on its first ``len(target)`` rows, and predict all its rows.

        Inputs and target are standardized on the training rows. The networks are independent; they are stacked only to
        amortize NumPy call overhead.
        """
        return [
            network.predict(rows)
            for network, rows in zip(self.fit(inputs, targets), inputs)
        ]

    def fit(
        self, inputs: list[np.ndarray], targets: list[np.ndarray]
    ) -> list[TrainedNetwork]:
        """Fit and return the same networks that ``fit_predict`` uses."""
        x_train = [rows[: len(y)] for rows, y in zip(inputs, targets)]
        datasets = [
            np.column_stack(
                [_standardized(arr, *_compute_scaling(arr)) for arr in pair]
            )
            for pair in zip(x_train, targets)
        ]
        longest_first = np.argsort([-len(y) for y in targets], kind="stable")
        weights = self._train([datasets[i] for i in longest_first])[
            np.argsort(longest_first)
        ]
        networks = []
        # Predict in double precision: in single precision, a row's rounding would depend on its position in the matrix.
        for flat_weights, rows, y in zip(weights.astype(float), x_train, targets):
            stacked = zip(
                (*self.activations, "linear"),
                self._layers(flat_weights[None], rows.shape[1]),
            )
            layers = [
                (activation, matrix[0], bias[0, 0])
                for activation, (matrix, bias) in stacked
            ]
            networks.append(
                TrainedNetwork(*_compute_scaling(rows), layers, y.mean(), y.std())
            )
        return networks

    def _train(self, datasets: list[np.ndarray]) -> np.ndarray:
        """Train one weight row per dataset (inputs plus target). Shorter ones finish first, so must come last."""
        n_inputs = datasets[0].shape[1] - 1
        samples = np.ascontiguousarray(np.concatenate(datasets))
        weights = np.tile(self.initial_weights(n_inputs), (len(datasets), 1))
        optimizer_state = np.zeros((3, *weights.shape), np.float32)
        schedule = self._schedule([len(dataset) for dataset in datasets])
        mask = schedule[..., None] >= 0
        batch_sizes = mask.sum(axis=2, keepdims=True, dtype=np.float32)
        active_counts = mask[:, :, 0, 0].sum(axis=1).tolist()
        sample_weights = mask * (
            (1 if self.loss == "absolute" else 2) / batch_sizes.clip(1)
        )
        for n_active, steps in groupby(range(len(schedule)), active_counts.__getitem__):
            active_weights, (gradient, moment1, moment2) = (
                weights[:n_active],
                optimizer_state[:, :n_active],
            )
            workspace = _Workspace(
                self,
                self._layers(active_weights, n_inputs),
                self._layers(gradient, n_inputs),
            )
            for step in steps:
                error = workspace.misses(samples, schedule[step, :n_active])
                if self.loss == "absolute":
                    np.sign(error, out=error)
                error *= sample_weights[step, :n_active]
                workspace.propagate()
                active_weights -= _adam_step(
                    gradient, moment1, moment2, step + 1, self.learning_rate
                )
        return weights

    def _schedule(self, sizes: list[int]) -> np.ndarray:
        """Return row indices per ``(step, network)``, shuffled each epoch. -1 pads short batches and finished networks."""
        batch_counts = [-(-size // self.batch_size) for size in sizes]
        schedule = np.full(
            (self.epochs * batch_counts[0], len(sizes), self.batch_size), -1, np.int32
        )
        for i, (size, n_batches) in enumerate(zip(sizes, batch_counts)):
            indices = np.tile(sum(sizes[:i]) + np.arange(size), (self.epochs, 1))
            shuffled = np.random.default_rng(self.seed).permuted(indices, axis=1)
            padded = np.pad(
                shuffled,
                ((0, 0), (0, n_batches * self.batch_size - size)),
                constant_values=-1,
            )
            schedule[: self.epochs * n_batches, i] = padded.reshape(-1, self.batch_size)
        return schedule

    def initial_weights(self, n_inputs: int) -> np.ndarray:
        """Return a flat vector of Glorot-uniform matrices and zero biases, in layer order."""
        rng, parts = np.random.default_rng(self.seed), []
        for fan_in, fan_out in pairwise((n_inputs, *self.units, 1)):
            parts += [
                rng.uniform(-1, 1, fan_in * fan_out) * (6 / (fan_in + fan_out)) ** 0.5,
                np.zeros(fan_out),
            ]
        return np.concatenate(parts, dtype=np.float32)

    def _layers(
        self, flat: np.ndarray, n_inputs: int
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return each layer's stacked matrices and biases as views into the flattened weights."""
        layers, start = [], 0
        for fan_in, fan_out in pairwise((n_inputs, *self.units, 1)):
            block = flat[:, start : start + (fan_in + 1) * fan_out].reshape(
                len(flat), fan_in + 1, fan_out
            )
            layers.append((block[:, :-1], block[:, -1:]))
            start += (fan_in + 1) * fan_out
        return layers


class _Workspace:
    """Preallocated buffers and views for training a stack of networks, reused across steps."""

    def __init__(self, config: DenseNetwork, layers: list, layer_grads: list):
        n_networks, n_inputs, _ = layers[0][0].shape
        self.rows = np.empty((n_networks, config.batch_size, n_inputs + 1), np.float32)
        self.ones, self.targets = (
            np.ones((1, config.batch_size), np.float32),
            self.rows[:, :, -1:],
        )
        self.forward, self.backward, x, grad_input = [], [], self.rows[:, :, :-1], None
        for (matrix, bias), grads, activation in zip(
            layers, layer_grads, (*config.activations, "linear")
        ):
            # np.maximum is much faster against an array of zeros than against a scalar zero.
            output, grad_output, zeros = np.zeros(
                (3, n_networks, config.batch_size, matrix.shape[2]), np.float32
            )
            self.forward.append((activation, x, matrix, bias, zeros, output))
            self.backward.insert(
                0,
                (activation, output, grad_output, x.mT, *grads, matrix.mT, grad_input),
            )
            x, grad_input = output, grad_output
        self.outputs, self.errors = x, grad_input

    def misses(self, samples: np.ndarray, batch_indices: np.ndarray) -> np.ndarray:
        """Run the forward pass on each network's batch from ``samples`` and return outputs minus targets."""
        samples.take(batch_indices, axis=0, out=self.rows, mode="wrap")
        for activation, x, matrix, bias, zeros, output in self.forward:
            np.matmul(x, matrix, out=output)
            output += bias
            if activation == "tanh":
                np.tanh(output, out=output)
            elif activation == "relu":
                np.maximum(output, zeros, out=output)
        return np.subtract(self.outputs, self.targets, out=self.errors)

    def propagate(self) -> None:
        """Backpropagate. The errors returned by ``misses`` must first be overwritten with the loss gradient."""
        for (
            activation,
            output,
            grad_output,
            x_t,
            grad_matrix,
            grad_bias,
            matrix_t,
            grad_input,
        ) in self.backward:
            if activation == "tanh":
                grad_output *= np.subtract(1, np.square(output, out=output), out=output)
            elif activation == "relu":
                grad_output *= output > 0
            np.matmul(x_t, grad_output, out=grad_matrix)
            np.matmul(self.ones, grad_output, out=grad_bias)
            if grad_input is not None:
                (np.multiply if grad_output.shape[2] == 1 else np.matmul)(
                    grad_output, matrix_t, out=grad_input
                )


def _adam_step(
    gradient: np.ndarray, moment1: np.ndarray, moment2: np.ndarray, step: int, lr: float
) -> np.ndarray:
    """Update the unnormalized first and second moments in place, and overwrite ``gradient`` with the weight update."""
    moment1 *= _MEAN_DECAY
    moment1 += gradient
    moment2 *= _SQUARE_DECAY
    moment2 += np.square(gradient, out=gradient)
    if step % _CLEAR_EVERY == 0:
        moment1[np.abs(moment1) < _NEGLIGIBLE] = 0
    correction1, correction2 = (
        (1 - decay) / (1 - decay**step) for decay in (_MEAN_DECAY, _SQUARE_DECAY)
    )
    update = np.sqrt(moment2, out=gradient)
    update += _EPSILON / correction2**0.5
    np.divide(moment1, update, out=update)
    update *= lr * correction1 / correction2**0.5
    return update


def _layer_output(
    x: np.ndarray, activation: str, matrix: np.ndarray, bias: np.ndarray
) -> np.ndarray:
    x = x @ matrix
    x += bias
    if activation == "tanh":
        np.tanh(x, out=x)
    elif activation == "relu":
        np.maximum(x, 0, out=x)
    return x


def _compute_scaling(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean and std. Constant columns are uninformative, so they get an infinite std and scale to 0."""
    return values.mean(axis=0), np.where(
        np.ptp(values, axis=0) > 0, values.std(axis=0), np.inf
    )


def _standardized(values: np.ndarray, mean: np.ndarray, std: np.ndarray) -> np.ndarray:
    return ((values - mean) / std).astype(np.float32)
