"""64-bit word shingle hashes and MinHash hash functions."""

from __future__ import annotations

import itertools

import numpy as np

from skyledger.llm.tasks import lengths_to_offsets, concat_ranges, run_starts
from skyledger.llm.words import mix64
from skyledger.session import pickle_module_by_value

pickle_module_by_value(__name__)


def shingles(
    word_hashes: np.ndarray, offsets: np.ndarray, width: int, keep_short: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all shingles of ``width`` words and each text's offset into them.

    With ``keep_short``, a text with at least one but fewer than ``width`` words produces one shingle of all its words.
    """
    lengths = np.diff(offsets)
    counts = np.maximum(lengths - width + 1, np.minimum(lengths, keep_short))
    padded = np.insert(word_hashes, np.repeat(offsets[1:], width - 1), 0)
    n_windows = len(padded) - width + 1
    hashes = padded[:n_windows]
    for shift in range(1, width):
        hashes = mix64(hashes) + padded[shift : shift + n_windows]
    return hashes[
        concat_ranges(offsets[:-1] + (width - 1) * np.arange(len(lengths)), counts)
    ], lengths_to_offsets(counts)


def to_shingle_sets(hashes: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Return the distinct hashes of each text in ascending order."""
    sorted_hashes = (
        np.sort(hashes[start:end])
        for start, end in itertools.pairwise(offsets.tolist())
    )
    return [values[run_starts(values)] for values in sorted_hashes]


def permutation_multipliers(count: int) -> np.ndarray:
    """Return odd 32-bit multipliers, each defining a pseudorandom permutation of well-mixed hashes."""
    return mix64(np.arange(1, count + 1, dtype=np.uint64)).astype(np.uint32) | 1
