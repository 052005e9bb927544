"""A small convolutional classifier for token sequences (Kim, 2014), implemented in NumPy.

The layers are an embedding, convolution filters of several widths, global max pooling and a softmax
output. Each example consists of one or more fixed-length windows. Each position holds one or more
token ids, whose embeddings are summed. Id 0 is reserved for padding.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# Number of positions convolved at a time, chosen so the activations fit in the CPU cache.
_POSITIONS_PER_BATCH = 4_096

_MOMENTUM = 0.9
_ENERGY_DECAY = 0.999
_EPSILON = 1e-8


def split_into_windows(token_ids: np.ndarray, stride: int, overlap: int) -> np.ndarray:
    """Split a sequence into one or more zero-padded windows of ``stride + overlap`` positions."""
    num_windows = max(1, -(-len(token_ids) // stride))
    padded = np.zeros(((num_windows + 1) * stride, token_ids.shape[1]), token_ids.dtype)
    padded[: len(token_ids)] = token_ids
    blocks = padded.reshape(num_windows + 1, stride, -1)
    return np.concatenate([blocks[:-1], blocks[1:, :overlap]], axis=1)


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to probabilities."""
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


@dataclass
class ConvNet:
    """Network weights. ``kernel`` holds all filters, and ``reach`` masks each one to its width."""

    embeddings: np.ndarray
    kernel: np.ndarray
    reach: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def start(
        cls,
        embeddings: np.ndarray,
        widths: Sequence[int],
        filters_per_width: int,
        num_classes: int,
        rng: np.random.Generator,
    ) -> Self:
        """Initialize an untrained network with the given embeddings."""
        fan_ins = np.repeat(widths, filters_per_width) * embeddings.shape[1]
        mask = np.arange(fan_ins.max())[:, None] < fan_ins
        kernel = mask * rng.standard_normal(mask.shape) / np.sqrt(fan_ins)
        output = rng.standard_normal((len(fan_ins), num_classes)) / len(fan_ins)
        weights = (
            embeddings,
            kernel,
            mask,
            np.zeros(len(fan_ins)),
            output,
            np.zeros(num_classes),
        )
        network = cls(*(array.astype(np.float32) for array in weights))
        network.embeddings[0] = 0
        return network

    @property
    def overlap(self) -> int:
        """Number of positions windows must overlap for every filter to cover their boundaries."""
        return len(self.kernel) // self.embeddings.shape[1] - 1

    def peaks(self, windows: np.ndarray) -> np.ndarray:
        """Return the max-pooled activation of each filter in each window."""
        batch_size = max(1, _POSITIONS_PER_BATCH // windows.shape[1])
        batches = (
            self._patches(windows[i : i + batch_size])
            for i in range(0, len(windows), batch_size)
        )
        return np.concatenate(
            [self._respond(patches).max(axis=0) for patches in batches]
        )

    def logits(self, pooled: np.ndarray) -> np.ndarray:
        """Compute class logits for each row of pooled activations."""
        return np.maximum(pooled + self.filter_bias, 0) @ self.output + self.output_bias

    def train(
        self,
        batches: Iterable[tuple[Sequence[np.ndarray], np.ndarray]],
        rate: float,
        embedding_rate: float,
    ) -> None:
        """Train on (examples, labels) batches: Adam for dense weights, plain SGD for embeddings."""
        dense_params = [self.kernel, self.filter_bias, self.output, self.output_bias]
        moments = [np.zeros((2, *param.shape), np.float32) for param in dense_params]
        for step, (examples, labels) in enumerate(batches, 1):
            dense_grads, token_ids, embedding_grads = self.gradients(examples, labels)
            step_size = rate * (1 - _ENERGY_DECAY**step) ** 0.5 / (1 - _MOMENTUM**step)
            for param, grad, (first_moment, second_moment) in zip(
                dense_params, dense_grads, moments
            ):
                first_moment += (1 - _MOMENTUM) * (grad - first_moment)
                second_moment += (1 - _ENERGY_DECAY) * (grad**2 - second_moment)
                param -= step_size * first_moment / (np.sqrt(second_moment) + _EPSILON)
            np.subtract.at(self.embeddings, token_ids, embedding_rate * embedding_grads)
            self.embeddings[0] = 0

    def gradients(
        self, examples: Sequence[np.ndarray], labels: np.ndarray
    ) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """Return dense gradients, token ids and their embedding gradients for mean cross-entropy."""
        token_ids = np.array([self._winning_symbols(windows) for windows in examples])
        patches = (
            self.embeddings[token_ids].sum(axis=-2).reshape(*token_ids.shape[:2], -1)
        )
        pooled = (patches * self.kernel.T).sum(axis=-1)
        hidden = np.maximum(pooled + self.filter_bias, 0)

        logit_grads = softmax(self.logits(pooled))
        logit_grads[np.arange(len(labels)), labels] -= 1
        logit_grads /= len(labels)
        pooled_grads = logit_grads @ self.output.T * (hidden > 0)
        kernel_grads = np.einsum("efp,ef->pf", patches, pooled_grads) * self.reach
        embedding_grads = (pooled_grads[..., None] * self.kernel.T).reshape(
            *token_ids.shape[:3], 1, -1
        )
        dense_grads = [
            kernel_grads,
            pooled_grads.sum(axis=0),
            hidden.T @ logit_grads,
            logit_grads.sum(axis=0),
        ]
        return dense_grads, token_ids, embedding_grads

    def _winning_symbols(self, windows: np.ndarray) -> np.ndarray:
        """Return the token span in an example that maximizes each filter's activation."""
        activations = self._respond(self._patches(windows))
        window_indices = activations.max(axis=0).argmax(axis=0)
        offsets = activations[:, window_indices, np.arange(len(window_indices))].argmax(
            axis=0
        )
        return windows[
            window_indices[:, None], offsets[:, None] + np.arange(self.overlap + 1)
        ]

    def _patches(self, windows: np.ndarray) -> np.ndarray:
        """Extract kernel-sized patches of embeddings, indexed by position and window."""
        embedded = self.embeddings.take(windows[..., 0], axis=0)
        for channel in range(1, windows.shape[-1]):
            embedded += self.embeddings.take(windows[..., channel], axis=0)
        patches = sliding_window_view(
            embedded.reshape(len(windows), -1), len(self.kernel), axis=1
        )
        return patches[:, :: self.embeddings.shape[1]].swapaxes(0, 1)

    def _respond(self, patches: np.ndarray) -> np.ndarray:
        flat_patches = np.ascontiguousarray(patches).reshape(-1, len(self.kernel))
        return (flat_patches @ self.kernel).reshape(*patches.shape[:2], -1)
