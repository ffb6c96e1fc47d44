"""Gap-weighted subsequence kernel for words (Lodhi et al., JMLR 2002).

Similarity is based on shared subsequences, and each skipped character multiplies a subsequence's weight by ``DECAY``.
Subsequences are enumerated explicitly instead of matched pairwise. A weighted sum of kernels against many landmarks
then reduces to one lookup table, so the cost of scoring a word does not depend on the number of landmarks.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skyledger.llm.tasks import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    run_starts,
    slices,
)
from skyledger.llm.words import mix64
from skyledger.session import pickle_module_by_value

pickle_module_by_value(__name__)

# Subsequence length. A word's start and end markers count as characters.
SUBSEQUENCE_LENGTH = 5
MAX_GAPS = 2
DECAY = 0.7

# Sort key layout, from high to low bits: subsequence hash, word index within the slice, gap count.
_WORD_BITS, _GAP_BITS = 12, 2
_CHARACTERS_PER_SLICE = 2 * 2**_WORD_BITS


class SubsequenceVectors(NamedTuple):
    """Sparse unit vectors, one per word, with entries sorted by subsequence hash."""

    keys: np.ndarray
    words: np.ndarray
    weights: np.ndarray


class KernelExpansion(NamedTuple):
    """A weighted sum of kernels against landmarks, stored as one weight per landmark subsequence."""

    keys: np.ndarray
    weights: np.ndarray

    def __call__(self, words: pa.Array) -> np.ndarray:
        """Evaluate the expansion for each word."""
        values = np.zeros(len(words))
        for chunk, vectors in _iter_subsequence_slices(words) if len(self.keys) else ():
            key_indices = np.searchsorted(self.keys[:-1], vectors.keys)
            products = (
                vectors.weights
                * self.weights[key_indices]
                * (self.keys[key_indices] == vectors.keys)
            )
            values[chunk] = np.bincount(
                vectors.words, products, chunk.stop - chunk.start
            )
        return values


class Landmarks:
    """A non-empty set of reference words, indexed by subsequence, that other words are compared against."""

    def __init__(self, words: pa.Array):
        self.words = words
        parts = [
            vectors._replace(words=vectors.words + chunk.start)
            for chunk, vectors in _iter_subsequence_slices(words)
        ]
        keys, word_indices, weights = map(np.concatenate, zip(*parts, strict=True))
        order = np.argsort(keys, kind="stable")
        self.owners = word_indices[order]
        self.weights = weights[order]
        self.keys, self.firsts, self.counts = np.unique(
            keys[order], return_index=True, return_counts=True
        )

    def expansion(self, coefficients: np.ndarray) -> KernelExpansion:
        """Build the sum of the landmark kernels, weighted by ``coefficients``."""
        return KernelExpansion(
            self.keys,
            np.add.reduceat(self.weights * coefficients[self.owners], self.firsts),
        )


class KernelMatrix:
    """Normalized word-by-landmark kernel matrix, stored as shared subsequences. Requires at least one word."""

    def __init__(self, words: pa.Array, landmarks: Landmarks):
        self._landmarks, parts = landmarks, []
        for chunk, vectors in _iter_subsequence_slices(words):
            key_indices = np.searchsorted(landmarks.keys[:-1], vectors.keys).astype(
                np.int32
            )
            shared = np.flatnonzero(landmarks.keys[key_indices] == vectors.keys)
            shared = shared[
                np.argsort(vectors.words[shared].astype(np.int16), kind="stable")
            ]
            counts = np.bincount(
                vectors.words[shared], minlength=chunk.stop - chunk.start
            )
            parts.append(
                (
                    key_indices[shared],
                    vectors.weights[shared].astype(np.float32),
                    counts,
                )
            )
        self._places, self._weights, self._counts = map(
            np.concatenate, zip(*parts, strict=True)
        )

    def times(self, coefficients: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a vector of landmark coefficients, returning one value per word."""
        products = (
            self._landmarks.expansion(coefficients).weights.astype(np.float32)[
                self._places
            ]
            * self._weights
        )
        sums = np.zeros(len(self._counts))
        nonempty_rows = np.flatnonzero(self._counts)
        sums[nonempty_rows] = np.add.reduceat(
            products, lengths_to_offsets(self._counts)[nonempty_rows]
        )
        return sums

    def row_sums(self, words: np.ndarray, group_sizes: np.ndarray) -> np.ndarray:
        """Sum the rows indexed by ``words`` in consecutive groups whose lengths are given by ``group_sizes``."""
        landmarks = self._landmarks
        n_landmarks = len(self._landmarks.words)
        entries = concat_ranges(
            lengths_to_offsets(self._counts)[words], self._counts[words]
        )
        key_indices = self._places[entries]
        match_counts = landmarks.counts[key_indices]
        landmark_entries = concat_ranges(landmarks.firsts[key_indices], match_counts)
        flat_indices = (
            np.repeat(
                np.repeat(
                    lengths_to_parent_indices(group_sizes) * n_landmarks,
                    self._counts[words],
                ),
                match_counts,
            )
            + landmarks.owners[landmark_entries]
        )
        products = (
            np.repeat(self._weights[entries], match_counts)
            * landmarks.weights[landmark_entries]
        )
        return np.bincount(
            flat_indices, products, len(group_sizes) * n_landmarks
        ).reshape(-1, n_landmarks)


def _iter_subsequence_slices(
    words: pa.Array,
) -> Iterator[tuple[slice, SubsequenceVectors]]:
    lengths = pc.utf8_length(words).to_numpy() + 2
    strings = words.to_numpy(zero_copy_only=False)
    for chunk in slices(lengths, _CHARACTERS_PER_SLICE):
        code_points = np.frombuffer(
            f" {'  '.join(strings[chunk])} ".encode("utf-32-le"), "<u4"
        )
        yield chunk, _build_subsequence_vectors(
            mix64(code_points.astype(np.uint64)),
            lengths_to_parent_indices(lengths[chunk]),
        )


def _build_subsequence_vectors(
    char_hashes: np.ndarray, char_to_word: np.ndarray
) -> SubsequenceVectors:
    n_chars = len(char_hashes)
    max_span = SUBSEQUENCE_LENGTH + MAX_GAPS
    padded_hashes = np.pad(char_hashes, (0, max_span))
    padded_char_to_word = np.pad(char_to_word, (0, max_span), constant_values=-1)
    hash_shift = _WORD_BITS + _GAP_BITS
    word_tags = char_to_word.astype(np.uint64) << _GAP_BITS

    # Each gap pattern holds one hash per start position and the offset of its last character from that position.
    gap_patterns = [(char_hashes, 0)]
    for length in range(2, SUBSEQUENCE_LENGTH + 1):
        gap_patterns = [
            (hashes * 0x9E3779B97F4A7C15 + padded_hashes[end : end + n_chars], end)
            for hashes, prev_end in gap_patterns
            for end in range(prev_end + 1, length + MAX_GAPS)
        ]
    packed_keys = [
        (hashes << hash_shift | word_tags | (end + 1 - SUBSEQUENCE_LENGTH))[
            padded_char_to_word[end : end + n_chars] == char_to_word
        ]
        for hashes, end in gap_patterns
    ]

    occurrences = np.sort(np.concatenate(packed_keys))
    group_starts = run_starts(occurrences >> _GAP_BITS)
    weights = np.add.reduceat(
        (DECAY ** np.arange(MAX_GAPS + 1))[occurrences & (2**_GAP_BITS - 1)],
        group_starts,
    )
    word_indices = (
        occurrences[group_starts] >> _GAP_BITS & (2**_WORD_BITS - 1)
    ).astype(np.int64)
    norms = np.sqrt(np.bincount(word_indices, weights**2))
    return SubsequenceVectors(
        occurrences[group_starts] >> hash_shift,
        word_indices,
        weights / norms[word_indices],
    )
