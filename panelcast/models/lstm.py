"""NumPy forward and backward passes of the LSTM network for a single minibatch.

The network has two LSTM layers, batch normalisation, a dense ReLU layer and a linear output.
Distributed training is implemented in ``panelcast.models.recurrent``.
"""

import math

import numpy as np

_NORM_EPSILON = 1e-3
_NORM_MOMENTUM = 0.9


class Network:
    """LSTM network whose layers are views of one flat ``weights`` vector, for easy averaging."""

    def __init__(
        self,
        inputs: int,
        units: tuple[int, int, int],
        weights: np.ndarray | None = None,
    ):
        lstm1_units, lstm2_units, dense_units = units
        self.shapes = {
            "lstm1": (inputs + lstm1_units + 1, 4 * lstm1_units),
            "lstm2": (lstm1_units + lstm2_units + 1, 4 * lstm2_units),
            "norm": (2, lstm2_units),
            "running_moments": (2, lstm2_units),
            "dense": (lstm2_units + 1, dense_units),
            "output": (dense_units + 1, 1),
        }
        self.ends = np.cumsum([math.prod(shape) for shape in self.shapes.values()])
        self.weights = (
            np.zeros(self.ends[-1], np.float32) if weights is None else weights.copy()
        )
        self.layers = self._views(self.weights)

    def _views(self, flat: np.ndarray) -> dict[str, np.ndarray]:
        parts = zip(self.shapes, np.split(flat, self.ends))
        return {name: part.reshape(self.shapes[name]) for name, part in parts}

    def initialise(self, rng: np.random.Generator) -> "Network":
        """Apply Glorot initialisation with forget gate bias 1. A matrix's last row is its bias."""
        for name in ("lstm1", "lstm2", "dense", "output"):
            kernel = self.layers[name][:-1]
            kernel[:] = rng.uniform(-1, 1, kernel.shape) * math.sqrt(
                6 / sum(kernel.shape)
            )
        for name in ("lstm1", "lstm2"):
            self.layers[name][-1].reshape(4, -1)[1] = 1
        self.layers["norm"][0] = self.layers["running_moments"][1] = 1
        return self

    def predict(self, windows: np.ndarray) -> np.ndarray:
        """Return one prediction per window for an array of shape (windows, years, inputs)."""
        layers = self.layers
        states, _ = _lstm_forward(
            layers["lstm2"], _lstm_forward(layers["lstm1"], windows)[0]
        )
        (mean, variance), (gamma, beta) = layers["running_moments"], layers["norm"]
        x_hat = (states[:, -1] - mean) / np.sqrt(variance + _NORM_EPSILON)
        hidden = np.maximum(_affine_forward(layers["dense"], x_hat * gamma + beta), 0)
        return _affine_forward(layers["output"], hidden)[:, 0]

    def gradients(
        self,
        windows: np.ndarray,
        targets: np.ndarray,
        dropout: float,
        rng: np.random.Generator,
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the minibatch MSE and its gradients with respect to the weights and windows."""
        layers, batch_size = self.layers, len(windows)

        def dropout_mask(*shape: int) -> np.ndarray:
            return ((rng.random(shape) >= dropout) / (1 - dropout)).astype(
                windows.dtype
            )

        input_mask = dropout_mask(batch_size, 1, windows.shape[2])
        h1, cache1 = _lstm_forward(layers["lstm1"], windows * input_mask)
        h1_mask = dropout_mask(batch_size, 1, h1.shape[2])
        h2, cache2 = _lstm_forward(layers["lstm2"], h1 * h1_mask)

        moments = np.stack([h2[:, -1].mean(0), h2[:, -1].var(0)])
        layers["running_moments"] += (1 - _NORM_MOMENTUM) * (
            moments - layers["running_moments"]
        )
        std, (gamma, beta) = np.sqrt(moments[1] + _NORM_EPSILON), layers["norm"]
        x_hat = (h2[:, -1] - moments[0]) / std
        dense = _affine_forward(layers["dense"], x_hat * gamma + beta)
        dense_mask = (dense > 0) * dropout_mask(*dense.shape)
        errors = (
            _affine_forward(layers["output"], dense * dense_mask) - targets[:, None]
        )

        grad_weights = np.zeros_like(self.weights)
        grads = self._views(grad_weights)
        grad = _affine_backward(
            layers["output"],
            grads["output"],
            dense * dense_mask,
            2 * errors / batch_size,
        )
        grad = _affine_backward(
            layers["dense"], grads["dense"], x_hat * gamma + beta, grad * dense_mask
        )
        grads["norm"][:] = (grad * x_hat).sum(0), grad.sum(0)
        grad = (grad - grad.mean(0) - x_hat * (grad * x_hat).mean(0)) * gamma / std

        grad_h2 = np.zeros_like(h2)
        grad_h2[:, -1] = grad
        grad_h1 = (
            _lstm_backward(layers["lstm2"], grads["lstm2"], cache2, grad_h2) * h1_mask
        )
        grad_windows = (
            _lstm_backward(layers["lstm1"], grads["lstm1"], cache1, grad_h1)
            * input_mask
        )
        return float(np.mean(errors**2)), grad_weights, grad_windows


class Adam:
    """Adam optimiser (Kingma and Ba, 2015) that updates an array in place."""

    def __init__(self, values: np.ndarray, rate: float):
        self.values = values
        self.rate = rate
        self.steps = 0
        self.mean = np.zeros_like(values)
        self.square = np.zeros_like(values)

    def step(
        self, gradient: np.ndarray, rows: np.ndarray | slice = slice(None)
    ) -> None:
        """Apply one update to the given rows (all rows by default)."""
        self.steps += 1
        self.mean[rows] += 0.1 * (gradient - self.mean[rows])
        self.square[rows] += 0.001 * (gradient * gradient - self.square[rows])
        step_size = self.rate * math.sqrt(1 - 0.999**self.steps) / (1 - 0.9**self.steps)
        self.values[rows] -= (
            step_size * self.mean[rows] / (np.sqrt(self.square[rows]) + 1e-7)
        )


def _affine_forward(weights: np.ndarray, x: np.ndarray) -> np.ndarray:
    return x @ weights[:-1] + weights[-1]


def _affine_backward(
    weights: np.ndarray,
    grad_weights: np.ndarray,
    x: np.ndarray,
    grad_output: np.ndarray,
) -> np.ndarray:
    """Accumulate the weight gradient in ``grad_weights`` and return the input gradient."""
    grad_weights[:-1] += x.T @ grad_output
    grad_weights[-1] += grad_output.sum(0)
    return grad_output @ weights[:-1].T


def _lstm_forward(
    weights: np.ndarray, windows: np.ndarray
) -> tuple[np.ndarray, list[tuple]]:
    """Return the hidden state at each time step and the cache needed by ``_lstm_backward``."""
    units = weights.shape[1] // 4
    hidden = cell = np.zeros((len(windows), units), windows.dtype)
    states, cache = [], []
    for t in range(windows.shape[1]):
        concat = np.hstack([windows[:, t], hidden])
        z = (
            _affine_forward(weights, concat)
            .reshape(len(windows), 4, units)
            .swapaxes(0, 1)
        )
        (in_gate, forget_gate, out_gate), candidate = 0.5 + 0.5 * np.tanh(
            0.5 * z[:3]
        ), np.tanh(z[3])
        prev_cell = cell
        cell = forget_gate * cell + in_gate * candidate
        tanh_cell = np.tanh(cell)
        hidden = out_gate * tanh_cell
        states.append(hidden)
        cache.append(
            (concat, in_gate, forget_gate, out_gate, candidate, prev_cell, tanh_cell)
        )
    return np.stack(states, axis=1), cache


def _lstm_backward(
    weights: np.ndarray,
    grad_weights: np.ndarray,
    cache: list[tuple],
    grad_states: np.ndarray,
) -> np.ndarray:
    """Backpropagate through time and return the gradient with respect to the layer's inputs."""
    units = grad_states.shape[2]
    grad_hidden = grad_cell = 0
    grad_inputs = []
    for t in reversed(range(len(cache))):
        concat, in_gate, forget_gate, out_gate, candidate, prev_cell, tanh_cell = cache[
            t
        ]
        grad_hidden = grad_hidden + grad_states[:, t]
        grad_cell = grad_cell + grad_hidden * out_gate * (1 - tanh_cell**2)
        grad_z = [
            grad_cell * candidate * in_gate * (1 - in_gate),
            grad_cell * prev_cell * forget_gate * (1 - forget_gate),
            grad_hidden * tanh_cell * out_gate * (1 - out_gate),
            grad_cell * in_gate * (1 - candidate**2),
        ]
        grad_concat = _affine_backward(weights, grad_weights, concat, np.hstack(grad_z))
        grad_inputs.append(grad_concat[:, :-units])
        grad_hidden = grad_concat[:, -units:]
        grad_cell = grad_cell * forget_gate
    return np.stack(grad_inputs[::-1], axis=1)
