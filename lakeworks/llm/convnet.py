"""A small byte-level convolutional network for binary text classification.

Each text is split into overlapping chunks that cover all of it. Every chunk passes through a byte embedding, a
convolution, global max pooling and a hidden layer to produce a logit. The logits are averaged, weighted by chunk
length, and converted to one probability, so all parts of a long text contribute equally.
"""

from dataclasses import astuple, dataclass
from typing import Self

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from lakeworks.llm.arrow import concat_ranges

CHUNK_BYTES = 128
FILTER_WIDTH = 8
# Chunks overlap just enough for every convolution window to fit entirely within one chunk.
CHUNK_STRIDE = CHUNK_BYTES - FILTER_WIDTH + 1
# Pads the last chunk of a text. This byte never occurs in UTF-8.
PADDING = 0xFF
_SYMBOLS = 2 * 256
_EMBEDDING_SIZE = 8
_FILTERS = 32
_HIDDEN_UNITS = 16
# Process this many chunks at a time so that intermediate arrays fit in the CPU cache.
_CHUNKS_PER_BLOCK = 32


def compute_chunk_starts(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and start offset of each chunk, given the byte ``offsets`` of the texts."""
    chunk_counts = np.maximum(
        -((FILTER_WIDTH - 1 - np.diff(offsets)) // CHUNK_STRIDE), 1
    )
    text_indices = np.repeat(np.arange(len(chunk_counts)), chunk_counts)
    return text_indices, offsets[text_indices] + CHUNK_STRIDE * concat_ranges(
        np.zeros_like(chunk_counts), chunk_counts
    )


def extract_chunks(
    data: np.ndarray, starts: np.ndarray, text_ends: np.ndarray
) -> np.ndarray:
    """Return one row of bytes per chunk, padded past the end of its text."""
    padded = np.concatenate([data, np.full(CHUNK_BYTES, PADDING, np.uint8)])
    chunks = sliding_window_view(padded, CHUNK_BYTES)[starts]
    chunks[np.arange(CHUNK_BYTES) >= (text_ends - starts)[:, None]] = PADDING
    return chunks


@dataclass(frozen=True, eq=False)
class ByteConvNet:
    """Byte-level CNN classifier with about 30 KB of weights."""

    embedding: np.ndarray
    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, prior: float, rng: np.random.Generator) -> Self:
        """Initialize a network that predicts the probability ``prior`` for every text."""

        def init_weights(rows: int, columns: int, std: float) -> np.ndarray:
            return std * rng.standard_normal((rows, columns), np.float32)

        fan_in = FILTER_WIDTH * _EMBEDDING_SIZE
        return cls(
            embedding=init_weights(_SYMBOLS, _EMBEDDING_SIZE, 0.1),
            filters=init_weights(fan_in, _FILTERS, fan_in**-0.5),
            hidden=init_weights(_FILTERS, _HIDDEN_UNITS, _FILTERS**-0.5),
            hidden_bias=np.zeros(_HIDDEN_UNITS, np.float32),
            output=np.zeros(_HIDDEN_UNITS, np.float32),
            output_bias=np.float32([np.log(prior / (1 - prior))]),
        )

    def probabilities(self, chunks: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each text. ``text_indices`` maps each chunk to its text."""
        blocks = np.split(
            _encode_symbols(chunks),
            range(_CHUNKS_PER_BLOCK, len(chunks), _CHUNKS_PER_BLOCK),
        )
        pooled = np.vstack(
            [self._respond(self._windows(block)).max(axis=0) for block in blocks]
        )
        return self._combine(
            self._activate(pooled),
            _compute_chunk_weights(chunks, text_indices),
            text_indices,
        )

    def gradients(
        self, chunks: np.ndarray, text_indices: np.ndarray, labels: np.ndarray
    ) -> Self:
        """Compute the gradient of the mean cross-entropy loss over texts with respect to each weight."""
        symbols = _encode_symbols(chunks)
        chunk_weights = _compute_chunk_weights(chunks, text_indices)
        windows = self._windows(symbols)
        feature_maps = self._respond(windows)
        pooled = feature_maps.max(axis=0)
        max_positions = feature_maps.argmax(axis=0)
        activations = self._activate(pooled)

        grad_logits = (
            (self._combine(activations, chunk_weights, text_indices) - labels)[
                text_indices
            ]
            * chunk_weights
            / len(labels)
        )
        grad_hidden = np.outer(grad_logits, self.output) * (1 - activations**2)
        grad_pooled = (grad_hidden @ self.hidden.T).astype(np.float32)
        # Max pooling backpropagates only through the window with each filter's highest activation.
        rows = np.arange(len(chunks))[:, None]
        grad_windows = (grad_pooled[:, :, None] * self.filters.T).reshape(
            -1, _EMBEDDING_SIZE
        )
        window_symbols = sliding_window_view(symbols, FILTER_WIDTH, axis=1)[
            rows, max_positions
        ].ravel()
        return type(self)(
            embedding=np.stack(
                [
                    np.bincount(window_symbols, column, _SYMBOLS)
                    for column in grad_windows.T
                ],
                axis=1,
            ),
            filters=np.einsum("cfw,cf->wf", windows[max_positions, rows], grad_pooled),
            hidden=pooled.T @ grad_hidden,
            hidden_bias=grad_hidden.sum(axis=0),
            output=activations.T @ grad_logits,
            output_bias=grad_logits.sum(keepdims=True),
        )

    def _windows(self, symbols: np.ndarray) -> np.ndarray:
        """Return the embeddings in each convolution window, indexed by position and chunk."""
        embedded = self.embedding.take(symbols, axis=0).reshape(len(symbols), -1)
        windows = sliding_window_view(embedded, FILTER_WIDTH * _EMBEDDING_SIZE, axis=1)[
            :, ::_EMBEDDING_SIZE
        ]
        return np.ascontiguousarray(windows.transpose(1, 0, 2))

    def _respond(self, windows: np.ndarray) -> np.ndarray:
        return (windows.reshape(-1, windows.shape[2]) @ self.filters).reshape(
            *windows.shape[:2], -1
        )

    def _activate(self, pooled: np.ndarray) -> np.ndarray:
        return np.tanh(pooled @ self.hidden + self.hidden_bias)

    def _combine(
        self,
        activations: np.ndarray,
        chunk_weights: np.ndarray,
        text_indices: np.ndarray,
    ) -> np.ndarray:
        logits = (
            np.bincount(text_indices, activations @ self.output * chunk_weights)
            + self.output_bias
        )
        return (1 + np.tanh(logits / 2)) / 2


def _encode_symbols(chunks: np.ndarray) -> np.ndarray:
    """Encode bytes as symbols, adding 256 if the 7-gram starting at a byte occurred earlier in the chunk.

    The filters are too narrow to detect repetition, so learning it without this feature takes thousands of labels.
    """
    packed_windows = np.ascontiguousarray(sliding_window_view(chunks, 8, axis=1)).view(
        "<u8"
    )[:, :, 0]
    # Drop the eighth byte to make room for the position, so that one sort groups duplicate 7-grams in text order.
    sorted_keys = np.sort(
        packed_windows << 8 | np.arange(packed_windows.shape[1], dtype=np.uint64),
        axis=1,
    )
    rows, ranks = np.nonzero(sorted_keys[:, 1:] >> 8 == sorted_keys[:, :-1] >> 8)
    positions = sorted_keys[rows, ranks + 1].astype(np.uint8)
    symbols = chunks.astype(np.int16)
    symbols[rows, positions] += 256 * (chunks[rows, positions] != PADDING)
    return symbols


def _compute_chunk_weights(chunks: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    lengths = np.maximum((chunks != PADDING).sum(axis=1), 1)
    return lengths / np.bincount(text_indices, lengths)[text_indices]


def fit(
    texts: list[np.ndarray], labels: np.ndarray, steps: int, seed: int = 0
) -> ByteConvNet:
    """Train on chunked, labelled texts with AdamW. Each step samples a mini-batch of texts and a few chunks of each."""
    batch_size = 64
    chunks_per_text = 2
    max_learning_rate = 0.01
    weight_decay = 0.1
    rng = np.random.default_rng(seed)
    model = ByteConvNet.untrained((labels.sum() + 1) / (len(labels) + 2), rng)
    if len(np.unique(labels)) < 2:
        return model
    weights = astuple(model)
    first_moments, second_moments = (
        [np.zeros_like(weight) for weight in weights] for _ in range(2)
    )
    text_indices = np.repeat(np.arange(batch_size), chunks_per_text)
    for step in range(1, steps + 1):
        batch_indices = rng.integers(len(texts), size=batch_size)
        chunks = np.vstack(
            [rng.choice(texts[index], chunks_per_text) for index in batch_indices]
        )
        gradients = astuple(
            ByteConvNet(*weights).gradients(chunks, text_indices, labels[batch_indices])
        )
        learning_rate = max_learning_rate * min(1, 2 * (1 - step / steps))
        for weight, gradient, first_moment, second_moment in zip(
            weights, gradients, first_moments, second_moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            update = (
                first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
            )
            weight -= learning_rate * (update + weight_decay * weight)
    return ByteConvNet(*weights)
