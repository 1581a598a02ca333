"""A small convolutional classifier of byte windows: filters of several widths, max pooling and softmax."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

# Number of windows per convolution batch, small enough for the activations to stay in the CPU cache.
_BATCH_SIZE = 32


@dataclass(frozen=True)
class ByteNetwork:
    """Byte-level CNN with `filters` of shape (width, 256, channels). Bytes are one-hot, so convolution is a row lookup."""

    filters: list[np.ndarray]
    output: np.ndarray
    bias: np.ndarray

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the class probabilities for each byte window."""
        pooled = np.empty((len(windows), len(self.output)), np.float32)
        for start in range(0, len(windows), _BATCH_SIZE):
            feature_maps = self._convolve(windows[start : start + _BATCH_SIZE])
            pooled[start : start + _BATCH_SIZE] = np.hstack(
                [activations.max(axis=0) for activations in feature_maps]
            )
        return self._softmax(np.maximum(pooled, 0))

    def parameters(self) -> list[np.ndarray]:
        """Return all trainable parameters."""
        return [*self.filters, self.output, self.bias]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradient of the mean cross-entropy loss with respect to each array in `parameters`."""
        feature_maps = self._convolve(windows)
        features = np.maximum(
            np.hstack([activations.max(axis=0) for activations in feature_maps]), 0
        )
        logit_grads = self._softmax(features)
        logit_grads[np.arange(len(labels)), labels] -= 1
        logit_grads /= len(labels)
        pooled_grads = np.hsplit(
            logit_grads @ self.output.T * (features > 0), len(feature_maps)
        )

        kernel_grads = []
        for kernel, activations, pooled_grad in zip(
            self.filters, feature_maps, pooled_grads, strict=True
        ):
            max_indices = activations.argmax(axis=0)
            kernel_grad = np.zeros_like(kernel)
            for offset, tap_grad in enumerate(kernel_grad):
                np.add.at(
                    tap_grad,
                    (
                        np.take_along_axis(windows, max_indices + offset, axis=1),
                        np.arange(tap_grad.shape[1]),
                    ),
                    pooled_grad,
                )
            kernel_grads.append(kernel_grad)
        return [*kernel_grads, features.T @ logit_grads, logit_grads.sum(axis=0)]

    def _convolve(self, windows: np.ndarray) -> list[np.ndarray]:
        """Return one feature map of shape (position, window, channel) per filter width."""
        by_position = np.ascontiguousarray(windows.T, np.intp)
        feature_maps = []
        for kernel in self.filters:
            num_positions = len(by_position) - len(kernel) + 1
            activations = kernel[0].take(by_position[:num_positions], axis=0)
            for offset in range(1, len(kernel)):
                activations += kernel[offset].take(
                    by_position[offset : offset + num_positions], axis=0
                )
            feature_maps.append(activations)
        return feature_maps

    def _softmax(self, features: np.ndarray) -> np.ndarray:
        logits = features @ self.output + self.bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def train_network(
    windows: np.ndarray,
    labels: np.ndarray,
    widths: Sequence[int] = (2, 3, 4),
    channels: int = 16,
    steps: int = 1_000,
    learning_rate: float = 0.02,
    seed: int = 0,
) -> ByteNetwork:
    """Train a network on byte windows and zero-based class labels, using Adam with linear learning rate decay."""
    rng = np.random.default_rng(seed)
    network = ByteNetwork(
        [
            rng.normal(0, 0.05, (width, 256, channels)).astype(np.float32)
            for width in widths
        ],
        rng.normal(0, 0.1, (len(widths) * channels, labels.max() + 1)),
        np.zeros(labels.max() + 1),
    )
    moments = [
        (np.zeros_like(param), np.zeros_like(param)) for param in network.parameters()
    ]
    for step in range(1, steps + 1):
        batch_indices = rng.integers(len(windows), size=2 * _BATCH_SIZE)
        step_size = (
            learning_rate
            * (1 - (step - 1) / steps)
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        grads = network.gradients(windows[batch_indices], labels[batch_indices])
        for param, grad, (first_moment, second_moment) in zip(
            network.parameters(), grads, moments, strict=True
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.001 * (grad**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network
