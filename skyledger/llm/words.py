"""Dictionary-encode texts as word ids, so expensive work runs once per distinct word rather than per occurrence."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skyledger.llm.tasks import lengths_to_offsets, concat_ranges
from skyledger.session import pickle_module_by_value

pickle_module_by_value(__name__)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded texts. Text ``i`` consists of the words ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def respelled(self, vocabulary: pa.Array) -> TokenizedTexts:
        """Replace the vocabulary entry by entry, and drop tokens that become empty."""
        keep_mask = (pc.binary_length(vocabulary).to_numpy() > 0)[self.codes]
        offset_shifts = np.searchsorted(np.flatnonzero(~keep_mask), self.offsets)
        return TokenizedTexts(
            vocabulary, self.codes[keep_mask], self.offsets - offset_shifts
        )


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize on ASCII whitespace: space, and the characters from tab to carriage return."""
    token_lists = pc.ascii_split_whitespace(texts)
    encoded = token_lists.flatten().dictionary_encode()
    tokenized = TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        lengths_to_offsets(token_lists.value_lengths().to_numpy()),
    )
    return tokenized.respelled(tokenized.vocabulary)


def normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase each word and keep only its letters, combining marks and digits."""
    return pc.replace_substring_regex(pc.utf8_lower(words), r"[^\pL\pM\pN]+", "")


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def hash_words(words: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each word in 8-byte blocks. Hashes are deterministic across processes."""
    if len(words) == 0:
        return np.zeros(0, np.uint64)
    words = words.cast(pa.large_binary())
    offsets = np.frombuffer(
        words.buffers()[1], np.int64, len(words) + 1, 8 * words.offset
    )
    data = words.buffers()[2].to_pybytes() + bytes(8)
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=1)

    block_counts = np.maximum((np.diff(offsets) + 7) >> 3, 1)
    block_starts = np.repeat(offsets[:-1], block_counts) + 8 * concat_ranges(
        0, block_counts
    )
    remaining_bytes = (np.repeat(offsets[1:], block_counts) - block_starts).astype(
        np.uint64
    )
    # The shift discards bytes past the end of the word. Adding the remaining length makes each block position-dependent.
    blocks = (
        mix64(uint64_view[block_starts] << (64 - 8 * np.minimum(remaining_bytes, 8)))
        + remaining_bytes
    )
    return np.diff(
        np.cumsum(mix64(blocks))[np.cumsum(block_counts) - 1], prepend=np.uint64(0)
    )


class WordCache:
    """Memoizes a function for up to ``capacity`` words. There is no eviction, since frequent words appear early."""

    def __init__(
        self, function: Callable[[pa.Array], pa.Array], capacity: int = 1_000_000
    ):
        self._function = function
        self._capacity = capacity
        self._words = pa.array([""])
        self._values = function(self._words)
        self._sorted_hashes = hash_words(self._words)
        self._rows = np.zeros(1, np.int32)

    def __call__(self, words: pa.Array) -> pa.Array:
        """Return the function's value for each of ``words``, which must be distinct."""
        hashes = hash_words(words)
        order = np.argsort(hashes)
        insert_positions = np.empty(len(words), np.int64)
        insert_positions[order] = np.searchsorted(self._sorted_hashes, hashes[order])
        cache_indices = self._rows.take(insert_positions, mode="clip")
        is_miss = pc.not_equal(self._words.take(cache_indices), words).to_numpy(
            zero_copy_only=False
        )
        miss_indices = order[is_miss[order]]

        new_words = words.take(miss_indices).cast(pa.string())
        cache_indices[miss_indices] = len(self._words) + np.arange(len(miss_indices))
        values = pa.concat_arrays([self._values, self._function(new_words)])
        if len(values) <= self._capacity:
            self._words, self._values = (
                pa.concat_arrays([self._words, new_words]),
                values,
            )
            self._sorted_hashes = np.insert(
                self._sorted_hashes,
                insert_positions[miss_indices],
                hashes[miss_indices],
            )
            self._rows = np.insert(
                self._rows, insert_positions[miss_indices], cache_indices[miss_indices]
            )
        return values.take(cache_indices)
