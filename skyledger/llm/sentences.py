"""Split texts into sentences, each represented as a set of words normalized to undo simple obfuscation."""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Sequence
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
from skyledger.llm.words import normalize_words, split_words
from skyledger.session import pickle_module_by_value

pickle_module_by_value(__name__)

# Bound sentence and word length in text without periods or spaces. Longer ones are split, never truncated.
MAX_WORDS = 24
MAX_CHARACTERS = 64
# Minimum number of consecutive single letters to merge into a word.
_MIN_SPELLED_LETTERS = 4
# Keep slices small because splitting needs many times the memory of its output.
_SLICE_BYTES = 2**19
# Match patterns in batches to stay within the regex size limit.
_PATTERNS_PER_BATCH = 64


class Sentences(NamedTuple):
    """Sentence ``i`` is in text ``texts[i]`` and has the words ``vocabulary[words[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    words: np.ndarray
    offsets: np.ndarray
    texts: np.ndarray

    def take(self, indices: np.ndarray) -> Sentences:
        """Select sentences by index, keeping the same vocabulary."""
        lengths = np.diff(self.offsets)[indices]
        word_ids = self.words[concat_ranges(self.offsets[indices], lengths)]
        return Sentences(
            self.vocabulary, word_ids, lengths_to_offsets(lengths), self.texts[indices]
        )

    def sums(self, word_values: np.ndarray) -> np.ndarray:
        """Sum ``word_values`` over the words of each sentence."""
        return np.add.reduceat(word_values[self.words], self.offsets[:-1])

    def highest_of_each_text(self, scores: np.ndarray) -> np.ndarray:
        """Return the index of the top-scoring sentence in each text that has sentences, taking the first on ties."""
        order = np.lexsort((-scores, self.texts))
        return order[run_starts(self.texts[order])]


def split_sentences(texts: pa.Array) -> Sentences:
    """Split texts into non-empty sentences at newlines and after words ending in ``.``, ``!`` or ``?``.

    Words are lowercased and reduced to letters and digits, so ``W.o*rd`` and ``w o r d`` both become ``word``.
    """
    vocabularies, word_ids, lengths, text_indices = [pa.array([], texts.type)], *(
        [np.zeros(0, np.int32)] for _ in range(3)
    )
    for chunk in slices(pc.binary_length(texts).to_numpy(), _SLICE_BYTES):
        sentences = _split_slice(texts[chunk])
        word_ids.append(
            (sentences.words + sum(map(len, vocabularies))).astype(np.int32)
        )
        vocabularies.append(sentences.vocabulary)
        lengths.append(np.diff(sentences.offsets))
        text_indices.append(sentences.texts + chunk.start)
    encoded = pa.concat_arrays(vocabularies).dictionary_encode()
    remapped_ids = encoded.indices.to_numpy()[np.concatenate(word_ids)]
    return Sentences(
        encoded.dictionary,
        remapped_ids,
        lengths_to_offsets(np.concatenate(lengths)),
        np.concatenate(text_indices),
    )


def find_split_words(
    texts: pa.Array, target_words: Sequence[str]
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Yield batches of phrases (two or more adjacent words in a sentence) that spell a target word, with text indices.

    One extra character is allowed between any two letters, so ``wo rd``, ``w or d`` and ``wox rd`` all match ``word``.
    """
    full_patterns = [".?".join(word) for word in target_words]
    prefix_patterns = [
        word[0] + "".join(f".?(?:{letter}|$)" for letter in word[1:])
        for word in target_words
    ]
    for chunk in (
        slices(pc.binary_length(texts).to_numpy(), _SLICE_BYTES) if target_words else ()
    ):
        vocabulary, word_ids, sentence_ids, text_indices = _tokenize_texts(texts[chunk])
        has_next = np.append(np.diff(sentence_ids) == 0, False)
        space = pa.scalar(" ", vocabulary.type)
        ends = np.flatnonzero(
            _matches_any(vocabulary, prefix_patterns)[word_ids] & has_next
        )
        phrases = vocabulary.take(word_ids[ends])
        while len(ends):
            ends = ends + 1
            phrases = pc.binary_join_element_wise(
                phrases, vocabulary.take(word_ids[ends]), space
            )
            joined = pc.replace_substring(phrases, " ", "")
            is_match = _matches_any(joined, full_patterns)
            can_extend = _matches_any(joined, prefix_patterns) & has_next[ends]
            if is_match.any():
                yield phrases.filter(is_match), text_indices[
                    ends[is_match]
                ] + chunk.start
            phrases = phrases.filter(can_extend)
            ends = ends[can_extend]


def _matches_any(words: pa.Array, patterns: Sequence[str]) -> np.ndarray:
    """Return a boolean mask of the words that fully match at least one pattern."""
    is_match = np.zeros(len(words), bool)
    for batch in itertools.batched(patterns, _PATTERNS_PER_BATCH):
        is_match |= pc.match_substring_regex(
            words, f"^(?:{'|'.join(batch)})$"
        ).to_numpy(zero_copy_only=False)
    return is_match


def _tokenize_texts(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return the vocabulary and each token's word id, sentence id and text index."""
    texts = pc.replace_substring_regex(texts, rf"[^\t-\r ]{{{MAX_CHARACTERS}}}", r"\0 ")
    tokens = split_words(pc.replace_substring(texts, "\n", " . "))
    ends_sentence = pc.match_substring_regex(tokens.vocabulary, r"[.!?]$").to_numpy(
        zero_copy_only=False
    )
    starts_sentence = np.append(True, ends_sentence[tokens.codes])
    starts_sentence[tokens.offsets] = True
    sentence_ids = np.cumsum(starts_sentence[:-1])
    text_indices = lengths_to_parent_indices(np.diff(tokens.offsets))

    normalized, codes = _merge_single_letters(
        normalize_words(tokens.vocabulary), tokens.codes, sentence_ids
    )
    is_word = (codes >= 0) & (pc.binary_length(normalized).to_numpy() > 0)[codes]
    encoded = normalized.dictionary_encode()
    word_ids = encoded.indices.to_numpy()[codes[is_word]]
    return encoded.dictionary, word_ids, sentence_ids[is_word], text_indices[is_word]


def _split_slice(texts: pa.Array) -> Sentences:
    vocabulary, word_ids, sentence_ids, text_indices = _tokenize_texts(texts)
    lengths = np.diff(run_starts(sentence_ids), append=len(word_ids))
    starts_sentence = concat_ranges(0, lengths) % MAX_WORDS == 0
    pairs = np.sort((np.cumsum(starts_sentence) - 1) << 32 | word_ids)
    pairs = pairs[run_starts(pairs)]
    offsets = np.append(run_starts(pairs >> 32), len(pairs))
    return Sentences(
        vocabulary, pairs & 0xFFFFFFFF, offsets, text_indices[starts_sentence]
    )


def _merge_single_letters(
    vocabulary: pa.Array, codes: np.ndarray, sentence_ids: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Merge runs of single letters into words. The first letter gets the new word's code and the rest get -1."""
    letter_positions = np.flatnonzero(
        (pc.utf8_length(vocabulary).to_numpy() == 1)[codes]
    )
    run_lengths = np.diff(
        run_starts(
            letter_positions
            - np.arange(len(letter_positions))
            + sentence_ids[letter_positions]
        ),
        append=len(letter_positions),
    )
    merge_positions = letter_positions[
        np.repeat(run_lengths >= _MIN_SPELLED_LETTERS, run_lengths)
    ]
    word_starts = np.flatnonzero(
        concat_ranges(0, run_lengths[run_lengths >= _MIN_SPELLED_LETTERS])
        % MAX_CHARACTERS
        == 0
    )
    letter_lists = pa.LargeListArray.from_arrays(
        np.append(word_starts, len(merge_positions)),
        vocabulary.take(codes[merge_positions]),
    )

    codes = codes.copy()
    codes[merge_positions] = -1
    codes[merge_positions[word_starts]] = len(vocabulary) + np.arange(len(word_starts))
    return (
        pa.concat_arrays(
            [vocabulary, pc.binary_join(letter_lists, pa.scalar("", vocabulary.type))]
        ),
        codes,
    )
