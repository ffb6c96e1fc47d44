"""Encode texts as token ids using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

import itertools
import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from skyledger.llm.tasks import lengths_to_offsets, cache_per_worker
from skyledger.llm.words import WordCache, split_words
from skyledger.session import pickle_module_by_value

pickle_module_by_value(__name__)

# A whitespace-sensitive tokenizer encodes this text differently as a whole than word by word.
_PROBE_TEXT = " It's  one\ttext,\nof 12 \r\n words . Él\x0bva\x0c(x) \n\n"
# Per-call overhead exceeds the cost of encoding a word, so words are batched and joined by a single-token separator.
_WORDS_PER_CALL = 128
_SEPARATOR = "~"
_IDS_ARROW_TYPE = pa.list_(pa.int32())


class Encoder:
    """Encodes each full text without special tokens and appends ``end_id``.

    If the tokenizer discards whitespace, each distinct word is encoded only once, which is several times faster.
    """

    def __init__(self, tokenizer_json: str, end_id: int):
        # Disable tokenizer parallelism because Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._end_id = end_id
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._divider = self._ids(_SEPARATOR)
        ignores_whitespace = self._ids(_PROBE_TEXT) == [
            token for word in _PROBE_TEXT.split() for token in self._ids(word)
        ]
        self._word_ids = (
            WordCache(self._encode_words)
            if ignores_whitespace and len(self._divider) == 1
            else None
        )

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        if self._word_ids is None:
            id_lists = pa.array(map(self._ids, texts.to_pylist()), _IDS_ARROW_TYPE)
            list_offsets = np.arange(len(texts) + 1)
        else:
            words = split_words(texts)
            id_lists = self._word_ids(words.vocabulary).take(words.codes)
            list_offsets = words.offsets
        offsets = lengths_to_offsets(id_lists.value_lengths().to_numpy())[list_offsets]
        return np.insert(
            id_lists.flatten().to_numpy(), offsets[1:], self._end_id
        ), offsets + np.arange(len(offsets))

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        encoded_batches = [pa.array([], _IDS_ARROW_TYPE)]
        for batch in itertools.batched(
            words.to_numpy(zero_copy_only=False), _WORDS_PER_CALL
        ):
            ids = np.array(self._ids(f" {_SEPARATOR} ".join([*batch, ""])), np.int32)
            separator_positions = np.flatnonzero(ids == self._divider[0])
            if len(separator_positions) == len(batch):
                offsets = np.append(
                    0, separator_positions - np.arange(len(separator_positions))
                ).astype(np.int32)
                encoded_batches.append(
                    pa.ListArray.from_arrays(
                        offsets, np.delete(ids, separator_positions)
                    )
                )
            else:
                # A word contains the separator, so fall back to encoding each word individually.
                encoded_batches.append(pa.array(map(self._ids, batch), _IDS_ARROW_TYPE))
        return pa.concat_arrays(encoded_batches)


def broadcast_encoder(tokenizer_file: str, end_id: int) -> Callable[[], Encoder]:
    """Return a getter for a per-worker encoder. The tokenizer file only needs to exist on the driver."""
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    return cache_per_worker(lambda: Encoder(tokenizer_json, end_id))
