"""A small convolutional network that classifies fixed-length windows of UTF-8 bytes.

The network applies a byte embedding, convolution filters of several widths, global max pooling
and a softmax layer that outputs class probabilities.
"""

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

FILTER_WIDTHS = (2, 3, 4, 5)
FILTERS_PER_WIDTH = 16
EMBEDDING_SIZE = 8

_MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
WINDOW_BYTES = 128
# Windows overlap just enough for every filter to be applied to every byte n-gram once.
WINDOW_STRIDE = WINDOW_BYTES - _MAX_FILTER_WIDTH + 1
# This byte never occurs in valid UTF-8.
PADDING = b"\xff"

_TRAINING_BATCH_SIZE = 96
_LEARNING_RATE = 0.02
_TRUNCATION_RATE = 0.3

# Narrower filters are zero-padded to the maximum filter width.
_FILTER_MASK = np.arange(_MAX_FILTER_WIDTH).repeat(EMBEDDING_SIZE)[:, None] < np.repeat(
    FILTER_WIDTHS, FILTERS_PER_WIDTH
)


@dataclass
class ByteNetwork:
    """The network's weights, a few kilobytes in total."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return class probabilities for each row of ``WINDOW_BYTES`` bytes."""
        return self._classify(self._convolve(windows)[2].max(axis=0))[1]

    def gradients(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Return the gradients of the mean cross-entropy loss, keyed by weight name."""
        ngrams, patches, activations = self._convolve(windows)
        max_positions = activations.argmax(axis=0)[None]
        features, grad_logits = self._classify(
            np.take_along_axis(activations, max_positions, 0)[0]
        )
        grad_logits[np.arange(len(labels)), labels] -= 1
        grad_logits /= len(labels)

        grad_pooled = grad_logits @ self.output.T * (features > 0)
        grad_activations = np.zeros_like(activations)
        np.put_along_axis(grad_activations, max_positions, grad_pooled[None], 0)
        grad_embedded = (grad_activations @ self.filters.T.copy()).reshape(
            -1, EMBEDDING_SIZE
        )
        byte_ids = ngrams.ravel().astype(np.intp)
        return {
            "embedding": np.column_stack(
                [np.bincount(byte_ids, grad, 256) for grad in grad_embedded.T]
            ),
            "filters": (patches.swapaxes(1, 2) @ grad_activations).sum(axis=0)
            * _FILTER_MASK,
            "filter_bias": grad_pooled.sum(axis=0),
            "output": features.T @ grad_logits,
            "output_bias": grad_logits.sum(axis=0),
        }

    def _convolve(
        self, windows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the byte n-grams, their embeddings and (position, window, filter) activations."""
        ngrams = sliding_window_view(windows.T, _MAX_FILTER_WIDTH, axis=0)
        patches = self.embedding.take(ngrams, axis=0).reshape(
            WINDOW_STRIDE, len(windows), -1
        )
        # One small matmul per position stays single-threaded, avoiding stalls under CPU contention.
        return ngrams, patches, patches @ self.filters

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        features = np.maximum(pooled + self.filter_bias, 0)
        logits = features @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return features, exp_logits / exp_logits.sum(axis=1, keepdims=True)


def init_network(class_count: int, rng: np.random.Generator) -> ByteNetwork:
    """Initialise a network with small random weights."""

    def init_weights(scale: float, *shape: int) -> np.ndarray:
        return rng.normal(scale=scale, size=shape).astype(np.float32)

    filter_count = _FILTER_MASK.shape[1]
    return ByteNetwork(
        embedding=init_weights(0.5, 256, EMBEDDING_SIZE),
        filters=init_weights(0.2, *_FILTER_MASK.shape) * _FILTER_MASK,
        filter_bias=np.zeros(filter_count, np.float32),
        output=init_weights(0.1, filter_count, class_count),
        output_bias=np.zeros(class_count, np.float32),
    )


def train_network(
    windows: np.ndarray, labels: np.ndarray, steps: int, seed: int
) -> ByteNetwork:
    """Train a network with Adam, using class-balanced sampling over the labels 0, 1, ...

    Some windows are randomly truncated so that the network also learns to classify short texts.
    """
    rng = np.random.default_rng(seed)
    class_sizes = np.bincount(labels)
    network = init_network(len(class_sizes), rng)
    first_moments = dict.fromkeys(vars(network), 0.0)
    second_moments = dict.fromkeys(vars(network), 0.0)
    sample_probs = 1 / (len(class_sizes) * class_sizes[labels])
    batches = rng.choice(len(labels), (steps, _TRAINING_BATCH_SIZE), p=sample_probs)

    for step, batch in enumerate(batches, start=1):
        lengths = rng.integers(
            _MAX_FILTER_WIDTH, int(WINDOW_BYTES / _TRUNCATION_RATE), (len(batch), 1)
        )
        inputs = np.where(np.arange(WINDOW_BYTES) < lengths, windows[batch], PADDING[0])
        learning_rate = _LEARNING_RATE * (1 - (step - 1) / steps)
        for name, gradient in network.gradients(inputs, labels[batch]).items():
            first_moments[name] = 0.9 * first_moments[name] + 0.1 * gradient
            second_moments[name] = 0.99 * second_moments[name] + 0.01 * gradient**2
            m_hat = first_moments[name] / (1 - 0.9**step)
            v_hat = second_moments[name] / (1 - 0.99**step)
            getattr(network, name)[...] -= (
                learning_rate * m_hat / (np.sqrt(v_hat) + 1e-8)
            )
    return network
