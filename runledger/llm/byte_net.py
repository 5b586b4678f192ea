"""A small byte-level CNN with multiple kernel widths, max pooling and a softmax output.

See Kim, "Convolutional Neural Networks for Sentence Classification" (EMNLP 2014). The input is one
byte per position, so a convolution reduces to a sum of table lookups and needs no multiplication.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

WINDOW_BYTES = 64
PADDING = 0x20

# Sized so that the activations of one filter bank fit in the CPU cache.
_WINDOWS_PER_BATCH = 64


def _convolve(bank: np.ndarray, inputs: np.ndarray) -> np.ndarray:
    """Return activations shaped (position, window, filter). ``bank`` is (offset, byte, filter)."""
    output_length = len(inputs) - len(bank) + 1
    activations = bank[0].take(inputs[:output_length], axis=0)
    for offset in range(1, len(bank)):
        activations += bank[offset].take(
            inputs[offset : offset + output_length], axis=0
        )
    return activations


def _to_position_major(windows: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(windows.T, np.intp)


@dataclass(frozen=True)
class ByteNet:
    """CNN with one filter bank per kernel width and a linear classifier on the pooled outputs."""

    banks: list[np.ndarray]
    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def untrained(
        cls, num_classes: int, widths: Sequence[int], num_filters: int, seed: int
    ) -> "ByteNet":
        """Create a randomly initialized network with ``num_filters`` filters per kernel width."""
        normal = np.random.default_rng(seed).standard_normal
        return cls(
            [0.1 * normal((width, 256, num_filters), np.float32) for width in widths],
            0.1 * normal((len(widths) * num_filters, num_classes), np.float32),
            np.zeros(num_classes, np.float32),
        )

    @property
    def parameters(self) -> list[np.ndarray]:
        """The trainable parameters, in the same order as ``gradients``."""
        return [*self.banks, self.weights, self.bias]

    def _softmax(self, pooled: np.ndarray) -> np.ndarray:
        logits = np.maximum(pooled, 0) @ self.weights + self.bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)

    def predict(self, windows: np.ndarray) -> np.ndarray:
        """Return the class probabilities for each byte window."""
        probabilities = np.empty((len(windows), len(self.bias)), self.bias.dtype)
        for start in range(0, len(windows), _WINDOWS_PER_BATCH):
            batch_slice = slice(start, start + _WINDOWS_PER_BATCH)
            inputs = _to_position_major(windows[batch_slice])
            pooled = [_convolve(bank, inputs).max(axis=0) for bank in self.banks]
            probabilities[batch_slice] = self._softmax(np.hstack(pooled))
        return probabilities

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Compute the gradients of the mean cross-entropy loss.

        Max pooling routes each filter's gradient only to its argmax position.
        """
        activations = [
            _convolve(bank, _to_position_major(windows)) for bank in self.banks
        ]
        pooled = np.hstack([activation.max(axis=0) for activation in activations])
        logit_grads = self._softmax(pooled)
        logit_grads[np.arange(len(labels)), labels] -= 1
        logit_grads /= len(labels)
        pooled_grads = np.hsplit(
            (logit_grads @ self.weights.T) * (pooled > 0), len(self.banks)
        )
        bank_grads = [np.zeros_like(bank) for bank in self.banks]
        for bank_grad, activation, pooled_grad in zip(
            bank_grads, activations, pooled_grads
        ):
            max_positions = activation.argmax(axis=0)
            filter_ids = np.arange(pooled_grad.shape[1])
            for offset, table in enumerate(bank_grad):
                np.add.at(
                    table,
                    (
                        np.take_along_axis(windows, max_positions + offset, 1),
                        filter_ids,
                    ),
                    pooled_grad,
                )
        return [
            *bank_grads,
            np.maximum(pooled, 0).T @ logit_grads,
            logit_grads.sum(axis=0),
        ]

    def fit(
        self,
        windows: np.ndarray,
        labels: np.ndarray,
        num_steps: int,
        seed: int,
        batch_size: int = 128,
        learning_rate: float = 0.02,
    ) -> None:
        """Train in place with Adam, truncating about half the windows to mimic text endings."""
        rng = np.random.default_rng(seed)
        moments = [
            (np.zeros_like(param), np.zeros_like(param)) for param in self.parameters
        ]
        for step in range(1, num_steps + 1):
            batch_idx = rng.integers(len(windows), size=batch_size)
            lengths = rng.integers(8, 2 * WINDOW_BYTES, size=(batch_size, 1))
            inputs = np.where(
                np.arange(WINDOW_BYTES) < lengths, windows[batch_idx], PADDING
            )
            step_size = (
                learning_rate
                * (1 - (step - 1) / num_steps)
                * (1 - 0.999**step) ** 0.5
                / (1 - 0.9**step)
            )
            gradients = self.gradients(inputs, labels[batch_idx])
            for param, gradient, (first_moment, second_moment) in zip(
                self.parameters, gradients, moments
            ):
                first_moment += 0.1 * (gradient - first_moment)
                second_moment += 0.001 * (gradient * gradient - second_moment)
                param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
