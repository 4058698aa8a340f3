"""A small byte-level convolutional neural network for text classification, in NumPy.

Each text is split into overlapping chunks. Learned filters are convolved over a chunk's bytes and
max-pooled per cell (one sixteenth of the chunk). The hidden layer takes three features per filter:
the maximum over cells, its margin over the second highest cell, which vanishes for repetitive text,
and the mean over cells. The network outputs one logit per chunk, and a text's probability is the
sigmoid of its mean chunk logit.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil
from typing import NamedTuple, Self

import numpy as np

CELLS = 16
CELL_BYTES = 64
FILTER_BYTES = 4
FILTERS = 32
HIDDEN = 32
CHUNK_BYTES = CELLS * CELL_BYTES + FILTER_BYTES - 1
MIN_OVERLAP = 32
PADDING = 0xFF
"""Padding byte for short chunks. It never occurs in valid UTF-8."""

CHUNKS_PER_BATCH = 32
FEATURES = 3 * FILTERS + 1


def chunks_of(text: bytes) -> list[bytes]:
    """Split a text into evenly spaced, overlapping chunks. An empty text gives one padded chunk."""
    last_start = len(text) - CHUNK_BYTES
    if last_start <= 0:
        return [text.ljust(CHUNK_BYTES, bytes([PADDING]))]
    steps = -(-last_start // (CHUNK_BYTES - MIN_OVERLAP))
    starts = (last_start * step // steps for step in range(steps + 1))
    return [text[start : start + CHUNK_BYTES] for start in starts]


def as_matrix(chunks: Sequence[bytes]) -> np.ndarray:
    """Convert chunks to a matrix of byte values with one row per chunk."""
    return np.frombuffer(b"".join(chunks), np.uint8).reshape(-1, CHUNK_BYTES)


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for mini-batch Adam with linear learning rate decay to zero.

    Training runs for ``steps`` steps or one full epoch, whichever is longer.
    """

    steps: int = 700
    batch: int = 32
    learning_rate: float = 0.007
    seed: int = 0

    def batches(self, n_chunks: int) -> np.ndarray:
        """Return one row of chunk indices per training step, reshuffling for each epoch."""
        if not n_chunks:
            return np.empty((0, self.batch), int)
        rng = np.random.default_rng(self.seed)
        n_samples = max(self.steps, ceil(n_chunks / self.batch)) * self.batch
        epochs = [rng.permutation(n_chunks) for _ in range(ceil(n_samples / n_chunks))]
        return np.concatenate(epochs)[:n_samples].reshape(-1, self.batch)


class ByteNetwork(NamedTuple):
    """The network's parameters. ``filters`` is indexed by kernel offset, byte value and filter.

    ``usual`` is not a trainable weight but the running mean of the pooled features. Max-pooled
    values are far from zero and would saturate the hidden layer unless this mean is subtracted.
    """

    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray
    usual: np.ndarray

    @classmethod
    def trained(
        cls, texts: Sequence[bytes], labels: Sequence[float], config: TrainingConfig
    ) -> Self:
        """Train a network with cross-entropy loss, giving each chunk its text's label in [0, 1].

        Without training data, the network always predicts 0.5.
        """
        chunks, text_indices = _chunk_texts(texts)
        targets = np.asarray(labels, float)[text_indices]
        rng = np.random.default_rng(config.seed)
        network = cls(
            filters=rng.normal(0, 0.4, (FILTER_BYTES, 256, FILTERS)).astype(np.float32),
            hidden=rng.normal(0, FEATURES**-0.5, (FEATURES, HIDDEN)).astype(np.float32),
            hidden_bias=np.zeros(HIDDEN, np.float32),
            output=np.zeros(HIDDEN, np.float32),
            output_bias=np.zeros(1, np.float32),
            usual=np.zeros(FEATURES, np.float32),
        )
        moments = [
            (np.zeros_like(weights), np.zeros_like(weights)) for weights in network
        ]
        batches = config.batches(len(chunks))
        for step, batch in enumerate(batches, start=1):
            step_size = config.learning_rate * (1 - (step - 1) / len(batches))
            step_size *= (1 - 0.999**step) ** 0.5 / (1 - 0.9**step)
            gradients, features = network.gradients(chunks[batch], targets[batch])
            network.usual[:] += features.mean(axis=0) * max(1 / step, 0.05)
            for weights, gradient, (exp_avg, exp_avg_sq) in zip(
                network, gradients, moments
            ):
                exp_avg += 0.1 * (gradient - exp_avg)
                exp_avg_sq += 0.001 * (gradient**2 - exp_avg_sq)
                weights -= step_size * exp_avg / (np.sqrt(exp_avg_sq) + 1e-8)
        return network

    def probabilities(self, texts: Sequence[bytes]) -> np.ndarray:
        """Predict the positive-class probability of each text."""
        chunks, text_indices = _chunk_texts(texts)
        logits = np.empty(len(chunks))
        for start in range(0, len(chunks), CHUNKS_PER_BATCH):
            batch = slice(start, start + CHUNKS_PER_BATCH)
            logits[batch] = self.logits(chunks[batch])
        return _sigmoid(np.bincount(text_indices, logits) / np.bincount(text_indices))

    def logits(self, chunks: np.ndarray) -> np.ndarray:
        """Run the forward pass and return one logit per chunk."""
        windows = _build_windows(chunks)
        pooled = self._responses(windows, 0)
        for position in range(1, CELL_BYTES):
            np.maximum(pooled, self._responses(windows, position), out=pooled)
        features = _compute_features(pooled, chunks)[0] - self.usual
        return (
            np.tanh(features @ self.hidden + self.hidden_bias) @ self.output
            + self.output_bias
        )

    def gradients(
        self, chunks: np.ndarray, labels: np.ndarray
    ) -> tuple[list, np.ndarray]:
        """Return the weight gradients of the mean cross-entropy loss, and the centred features."""
        windows = _build_windows(chunks)
        pooled = self._responses(windows, 0)
        argmax = np.zeros(pooled.shape, np.uint8)
        for position in range(1, CELL_BYTES):
            responses = self._responses(windows, position)
            np.maximum(argmax, (responses > pooled) * np.uint8(position), out=argmax)
            np.maximum(pooled, responses, out=pooled)
        features, cell_weights = _compute_features(pooled, chunks)
        features -= self.usual
        hidden = np.tanh(features @ self.hidden + self.hidden_bias)

        d_logits = (_sigmoid(hidden @ self.output + self.output_bias) - labels) / len(
            labels
        )
        d_hidden = np.outer(d_logits, self.output) * (1 - hidden**2)
        d_features = np.split(
            (d_hidden @ self.hidden.T)[:, :-1], len(cell_weights), axis=1
        )
        d_pooled = sum(
            grad[:, None] * weights for grad, weights in zip(d_features, cell_weights)
        )

        # Max pooling backpropagates only through the argmax window of each cell.
        cell_starts = (
            np.arange(len(chunks))[:, None] * CHUNK_BYTES
            + np.arange(CELLS) * CELL_BYTES
        )
        max_indices = cell_starts[:, :, None] + argmax
        flat_bytes = chunks.ravel().astype(np.intp)
        d_filters = np.empty(self.filters.shape)
        for offset, offset_grad in enumerate(d_filters):
            weight_indices = flat_bytes[max_indices + offset] * FILTERS + np.arange(
                FILTERS
            )
            offset_grad.flat = np.bincount(
                weight_indices.ravel(), d_pooled.ravel(), offset_grad.size
            )
        d_head = [features.T @ d_hidden, d_hidden.sum(axis=0), hidden.T @ d_logits]
        return [d_filters, *d_head, d_logits.sum(keepdims=True)], features

    def _responses(self, windows: np.ndarray, position: int) -> np.ndarray:
        """Compute the filter responses at one position per cell, indexed by chunk, cell and filter.

        Convolving one-hot bytes reduces to a sum of table lookups. Processing one position at a
        time keeps the intermediate results small enough for the CPU cache.
        """
        responses = self.filters[0].take(windows[position], axis=0)
        for offset in range(1, FILTER_BYTES):
            responses += self.filters[offset].take(windows[position + offset], axis=0)
        return responses


def _chunk_texts(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return all chunks as a matrix, along with the index of each chunk's source text."""
    chunks_by_text = list(map(chunks_of, texts))
    text_indices = np.array(
        [i for i, chunks in enumerate(chunks_by_text) for _ in chunks], int
    )
    return (
        as_matrix([chunk for chunks in chunks_by_text for chunk in chunks]),
        text_indices,
    )


def _build_windows(chunks: np.ndarray) -> np.ndarray:
    """Arrange bytes as (position, chunk, cell). A cell's last windows overlap the next cell."""
    positions = (
        np.arange(CELL_BYTES + FILTER_BYTES - 1)[:, None]
        + np.arange(CELLS) * CELL_BYTES
    )
    return np.ascontiguousarray(chunks[:, positions].transpose(1, 0, 2), np.intp)


def _compute_features(
    pooled: np.ndarray, chunks: np.ndarray
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the hidden layer's input and the cell weights of its max, margin and mean features."""
    is_text = chunks[:, : CELLS * CELL_BYTES : CELL_BYTES, None] != PADDING
    is_text[:, 0] = True
    n_cells = is_text.sum(axis=1, keepdims=True, dtype=np.float32)
    cells = np.arange(CELLS)[:, None]
    masked = np.where(is_text, pooled, -np.inf)
    is_max = cells == masked.argmax(axis=1, keepdims=True)
    is_second = cells == np.where(is_max, -np.inf, masked).argmax(axis=1, keepdims=True)
    cell_weights = [is_max, is_max.astype(np.float32) - is_second, is_text / n_cells]
    feature_groups = [(pooled * weights).sum(axis=1) for weights in cell_weights]
    return np.hstack([*feature_groups, n_cells[:, 0] / CELLS]), cell_weights


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
