"""A small byte-level convolutional network for text classification, and its training loop.

Each text is split into overlapping chunks. Learned filters are convolved over each chunk and max-pooled,
a hidden layer maps the pooled values to the chunk's log-odds, and these are averaged per text. Pooling
per chunk lets the network detect absent features, such as variety, as well as present ones.
"""

from typing import NamedTuple

import numpy as np

from presslake.llm.arrays import expand_counts

CHUNK_BYTES = 128
CHUNK_STRIDE = 112
KERNEL_SIZE = 4
NUM_FILTERS = 48
HIDDEN_UNITS = 32
PADDING_ID = 256
UNTRAINED_LOG_ODDS = 2.0
# Approximate growth of a filter's maximum with the logarithm of the number of positions.
MAX_GROWTH = 0.6

CHUNKS_PER_BATCH = 32
TEXTS_PER_STEP = 48
CHUNKS_PER_TEXT = 2
LEARNING_RATE = 0.02
WEIGHT_DECAY = 0.02


class ByteNetwork(NamedTuple):
    """Network weights. `filters[i, b, f]` is the weight of byte b at kernel position i in filter f."""

    filters: np.ndarray
    hidden: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def probabilities(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each text `data[offsets[i]:offsets[i + 1]]`, using all its bytes."""
        chunk_counts = _count_chunks(offsets)
        text_idx, chunk_idx = expand_counts(chunk_counts)
        log_odds = np.empty(len(text_idx))
        for batch_start in range(0, len(text_idx), CHUNKS_PER_BATCH):
            batch = slice(batch_start, batch_start + CHUNKS_PER_BATCH)
            chunks = _extract_chunks(data, offsets, text_idx[batch], chunk_idx[batch])
            pooled = _build_hidden_input(self.responses(chunks).max(axis=0), chunks)
            log_odds[batch] = np.maximum(pooled @ self.hidden, 0) @ self.output
        return _sigmoid(
            np.bincount(text_idx, log_odds, len(chunk_counts)) / chunk_counts
            + self.bias
        )

    def responses(self, chunks: np.ndarray) -> np.ndarray:
        """Return the convolution outputs, indexed by position, chunk and filter."""
        num_positions = CHUNK_BYTES - KERNEL_SIZE + 1
        total = self.filters[0].take(chunks[:num_positions], axis=0)
        for shift in range(1, KERNEL_SIZE):
            total += self.filters[shift].take(
                chunks[shift : shift + num_positions], axis=0
            )
        return total


def train_network(
    data: np.ndarray, offsets: np.ndarray, labels: np.ndarray, steps: int, seed: int
) -> ByteNetwork:
    """Minimise the log loss on labelled texts with Adam.

    Each step estimates a text's mean log-odds from randomly sampled chunks, so its cost is independent
    of text length. With no training texts, the network predicts `UNTRAINED_LOG_ODDS` for every input.
    """
    rng = np.random.default_rng(seed)
    network = ByteNetwork(
        # Initialise filter maxima near 0 on varied text, so repetitive text stands out from the first step.
        rng.normal(-0.55, 0.5, (KERNEL_SIZE, PADDING_ID + 1, NUM_FILTERS)).astype(
            np.float32
        ),
        rng.normal(0, NUM_FILTERS**-0.5, (NUM_FILTERS + 2, HIDDEN_UNITS)),
        np.zeros(HIDDEN_UNITS),
        np.full(1, UNTRAINED_LOG_ODDS),
    )
    if not len(labels):
        return network
    chunk_counts = _count_chunks(offsets)
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step in range(1, steps + 1):
        sample_idx = rng.integers(len(labels), size=TEXTS_PER_STEP)
        text_idx = np.repeat(sample_idx, CHUNKS_PER_TEXT)
        grads = compute_gradients(
            network,
            _extract_chunks(
                data, offsets, text_idx, rng.integers(chunk_counts[text_idx])
            ),
            labels[sample_idx],
        )
        learning_rate = LEARNING_RATE * min(10 * step / steps, 1 - (step - 1) / steps)
        for weights, grad, m, v in zip(
            network, grads, first_moments, second_moments, strict=True
        ):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            update = m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)
            weights -= learning_rate * (update + WEIGHT_DECAY * weights)
    return network


def compute_gradients(
    network: ByteNetwork, chunks: np.ndarray, labels: np.ndarray
) -> ByteNetwork:
    """Return the gradient of the mean log loss with respect to each weight.

    Each label must correspond to the same number of consecutive chunks.
    """
    responses = network.responses(chunks)
    max_positions = responses.argmax(axis=0)
    pooled = _build_hidden_input(responses.max(axis=0), chunks)
    activations = np.maximum(pooled @ network.hidden, 0)
    errors = (
        _sigmoid(
            (activations @ network.output).reshape(len(labels), -1).mean(axis=1)
            + network.bias
        )
        - labels
    )

    grad_log_odds = np.repeat(errors, len(pooled) // len(labels)) / len(pooled)
    grad_hidden = np.outer(grad_log_odds, network.output) * (activations > 0)
    grad_pooled = (grad_hidden @ network.hidden[:NUM_FILTERS].T).astype(np.float32)
    grad_filters = np.zeros_like(network.filters)
    for shift in range(KERNEL_SIZE):
        flat_idx = np.take_along_axis(
            chunks.T, max_positions + shift, axis=1
        ) * NUM_FILTERS + np.arange(NUM_FILTERS)
        np.add.at(grad_filters[shift].ravel(), flat_idx.ravel(), grad_pooled.ravel())
    return ByteNetwork(
        grad_filters,
        pooled.T @ grad_hidden,
        grad_log_odds @ activations,
        grad_log_odds.sum(keepdims=True),
    )


def _count_chunks(offsets: np.ndarray) -> np.ndarray:
    return 1 + -(-np.maximum(np.diff(offsets) - CHUNK_BYTES, 0) // CHUNK_STRIDE)


def _extract_chunks(
    data: np.ndarray, offsets: np.ndarray, text_idx: np.ndarray, chunk_idx: np.ndarray
) -> np.ndarray:
    """Return one column of token IDs per chunk. A text's last chunk aligns to its end; only short texts are padded."""
    text_starts = offsets[text_idx]
    text_ends = offsets[text_idx + 1]
    chunk_starts = np.maximum(
        text_starts,
        np.minimum(text_starts + chunk_idx * CHUNK_STRIDE, text_ends - CHUNK_BYTES),
    )
    positions = chunk_starts + np.arange(CHUNK_BYTES)[:, None]
    token_ids = np.full(positions.shape, PADDING_ID)
    in_bounds = positions < text_ends
    token_ids[in_bounds] = data[positions[in_bounds]]
    return token_ids


def _build_hidden_input(pooled: np.ndarray, chunks: np.ndarray) -> np.ndarray:
    """Stack the pooled filter outputs, each chunk's non-padding ratio and a bias term.

    The pooled values are adjusted for length so that short texts do not look repetitive.
    """
    fill_ratio = ((chunks != PADDING_ID).sum(axis=0) + 1) / (CHUNK_BYTES + 1)
    return np.column_stack(
        [
            pooled - MAX_GROWTH * np.log(fill_ratio)[:, None],
            1 - fill_ratio,
            np.ones(len(pooled)),
        ]
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
