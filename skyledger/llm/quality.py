"""Document quality scoring with a small byte-level convolutional network.

Each text is split into overlapping chunks. Each byte is embedded with a repeat flag, set if the 4-gram ending at it
also occurred shortly before, since a short filter cannot detect repetition on its own. Learned filters are convolved
over each chunk and max-pooled; mean and max pooling across chunks then feed a single output probability.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame

from skyledger.llm.labelled import LabelledSample, fit_on_executor
from skyledger.llm.tasks import (
    map_texts,
    lengths_to_offsets,
    lengths_to_parent_indices,
    slices,
)
from skyledger.session import pickle_module_by_value

pickle_module_by_value(__name__)

EMBEDDING, FILTERS, WIDTH, STRIDE = 4, 32, 16, 4
# Chunks start every CHUNK_STEP bytes and overlap enough for every filter window to fit entirely in one chunk.
CHUNK_STEP = 256
CHUNK_SIZE = CHUNK_STEP + WIDTH - STRIDE

_ECHO_BYTES, _ECHO_REACH = 4, 24
# This byte never occurs in valid UTF-8.
_PADDING_SYMBOL = 0xFF
_CHUNKS_PER_BATCH = 64


class QualityModel(NamedTuple):
    """Parameters of the quality classifier network."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def __call__(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is high quality."""
        chunks, chunk_counts = _chunk_texts(texts.cast(pa.large_binary()).to_pylist())
        batches = (
            chunks[start : start + _CHUNKS_PER_BATCH]
            for start in range(0, len(chunks), _CHUNKS_PER_BATCH)
        )
        max_responses = np.concatenate(
            [self._responses(batch).max(axis=0) for batch in batches]
        )
        return pa.array(
            self._probabilities(
                _mean_max_pool(
                    np.maximum(max_responses + self.filter_bias, 0), chunk_counts
                )
            )
        )

    def gradient(self, texts: list[bytes], labels: np.ndarray) -> QualityModel:
        """Compute the mean cross-entropy gradient, backpropagating only through each filter's argmax position."""
        chunks, chunk_counts = _chunk_texts(texts)
        responses = self._responses(chunks)
        text_indices = lengths_to_parent_indices(chunk_counts)
        pooled = np.maximum(responses.max(axis=0) + self.filter_bias, 0)
        features = _mean_max_pool(pooled, chunk_counts)
        grad_logits = ((self._probabilities(features) - labels) / len(labels)).astype(
            np.float32
        )

        is_max = pooled == features[text_indices, FILTERS:]
        tie_counts = np.add.reduceat(
            is_max, lengths_to_offsets(chunk_counts)[:-1], dtype=np.int64
        )
        pooled_weights = (
            self.output[:FILTERS] / chunk_counts[text_indices, None]
            + self.output[FILTERS:] * is_max / tie_counts[text_indices]
        )
        grad_max_responses = (
            grad_logits[text_indices, None] * pooled_weights * (pooled > 0)
        ).astype(np.float32)

        windows = sliding_window_view(chunks, WIDTH, axis=1)
        symbols = windows[
            np.arange(len(chunks))[:, None], responses.argmax(axis=0) * STRIDE
        ]
        flat_indices = (
            np.arange(FILTERS * WIDTH).reshape(FILTERS, WIDTH) * len(self.embedding)
            + symbols
        ).ravel()
        grad_by_symbol = np.bincount(
            flat_indices,
            np.repeat(grad_max_responses, WIDTH),
            FILTERS * WIDTH * len(self.embedding),
        )
        grad_by_symbol = grad_by_symbol.reshape(FILTERS * WIDTH, -1).astype(np.float32)
        return QualityModel(
            embedding=grad_by_symbol.T @ self.filters.reshape(-1, EMBEDDING),
            filters=(grad_by_symbol @ self.embedding).reshape(self.filters.shape),
            filter_bias=grad_max_responses.sum(axis=0),
            output=grad_logits @ features,
            output_bias=grad_logits.sum(keepdims=True),
        )

    def _responses(self, chunks: np.ndarray) -> np.ndarray:
        """Return the convolution outputs, with shape (position, chunk, filter)."""
        embedded = self.embedding.take(chunks, axis=0).reshape(len(chunks), -1)
        windows = sliding_window_view(embedded, WIDTH * EMBEDDING, axis=1)[
            :, :: STRIDE * EMBEDDING
        ]
        flat_windows = windows.swapaxes(0, 1).reshape(-1, WIDTH * EMBEDDING)
        return (flat_windows @ self.filters.T).reshape(-1, len(chunks), FILTERS)

    def _probabilities(self, features: np.ndarray) -> np.ndarray:
        return 0.5 + 0.5 * np.tanh(
            ((features.astype(np.float64) * self.output).sum(axis=1) + self.output_bias)
            / 2
        )


def quality(text: Column | str, model: QualityModel) -> Column:
    """Return the probability that the full text is high quality. Null or empty text is scored as one padding chunk."""
    return map_texts(text, lambda: model, "double", slice_bytes=2**18)


def fit_quality(examples: DataFrame, **hyperparams: float) -> QualityModel:
    """Run ``train_quality`` on an executor, using a ``training_sample`` and the given hyperparameters."""
    return QualityModel(
        *fit_on_executor(examples, lambda sample: train_quality(sample, **hyperparams))
    )


def train_quality(
    sample: LabelledSample,
    steps: int = 600,
    batch_bytes: int = 32_768,
    learning_rate: float = 0.02,
    seed: int = 0,
) -> QualityModel:
    """Train the network on a bounded sample with Adam, using mini-batches of about ``batch_bytes`` of untruncated text.

    If the sample is empty, the model scores every text 0.5.
    """
    rng = np.random.default_rng(seed)
    # Initialize the repeat flag in its own embedding dimension so that its learned effect generalizes to all bytes.
    embedding = np.tile(rng.normal(0, 0.3, (256, EMBEDDING)), (2, 1))
    embedding[:, 0] = np.repeat([0, 1], 256)
    filters = rng.normal(0, (WIDTH * EMBEDDING) ** -0.5, (FILTERS, WIDTH * EMBEDDING))
    initial_params = (
        embedding,
        filters,
        np.zeros(FILTERS),
        np.zeros(2 * FILTERS),
        np.zeros(1),
    )
    model = QualityModel(*(param.astype(np.float32) for param in initial_params))
    first_moments, second_moments = (
        [np.zeros_like(param) for param in model] for _ in range(2)
    )

    texts = sample.texts.cast(pa.large_binary()).to_pylist()
    sizes = np.array([len(text) + CHUNK_STEP for text in texts])
    for step in range(1, steps + 1) if texts else ():
        order = rng.permutation(len(texts))
        batch_indices = order[next(slices(sizes[order], batch_bytes))]
        grads = model.gradient(
            [texts[i] for i in batch_indices], sample.positive[batch_indices]
        )
        step_size = (
            learning_rate
            * (1 - (step - 1) / steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for param, grad, first_moment, second_moment in zip(
            model, grads, first_moments, second_moments, strict=True
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-6)
    return model


def _chunk_texts(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return a symbol matrix with one row per chunk, and the number of chunks per text."""
    # Pad enough that neither the chunk overlap nor the repeat lookback crosses into another text.
    chunk_counts = np.array(
        [(len(text) + CHUNK_STEP - 1) // CHUNK_STEP or 1 for text in texts]
    )
    padded_sizes = chunk_counts * CHUNK_STEP + _ECHO_REACH + _ECHO_BYTES
    padded = (
        text.ljust(size, bytes([_PADDING_SYMBOL]))
        for text, size in zip(texts, padded_sizes.tolist(), strict=True)
    )
    data = np.frombuffer(
        bytes([_PADDING_SYMBOL]) * (_ECHO_REACH + _ECHO_BYTES) + b"".join(padded),
        np.uint8,
    )

    ngrams = np.ndarray(
        len(data) - _ECHO_BYTES, np.uint32, data, offset=1, strides=1
    ).copy()
    data = data[_ECHO_REACH + _ECHO_BYTES :]
    is_repeat = np.zeros(len(data), bool)
    for lag in range(1, _ECHO_REACH + 1):
        is_repeat |= ngrams[_ECHO_REACH:] == ngrams[_ECHO_REACH - lag : -lag]
    symbols = data + (is_repeat & (data != _PADDING_SYMBOL)) * np.uint16(256)

    starts = np.arange(chunk_counts.sum()) * CHUNK_STEP + lengths_to_parent_indices(
        chunk_counts
    ) * (_ECHO_REACH + _ECHO_BYTES)
    return sliding_window_view(symbols, CHUNK_SIZE)[starts], chunk_counts


def _mean_max_pool(activations: np.ndarray, chunk_counts: np.ndarray) -> np.ndarray:
    """Concatenate the per-filter means and maxima over each text's chunks."""
    starts = lengths_to_offsets(chunk_counts)[:-1]
    means = np.add.reduceat(activations, starts) / chunk_counts[:, None].astype(
        np.float32
    )
    return np.hstack([means, np.maximum.reduceat(activations, starts)])
