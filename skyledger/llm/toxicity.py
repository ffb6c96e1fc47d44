"""Score toxicity with a sentence-level SVM that uses a subsequence string kernel and Nyström landmarks.

The kernel between two sentences is the sum of the subsequence kernels between their distinct words, so an insult with
an inserted letter stays similar to the original. Landmarks are single-word sentences. A document's score is the
maximum of its sentence scores.

Labels may apply to single sentences or longer texts. Training uses multiple-instance learning: every sentence in a
clean text is clean, and the top-scoring sentence in a toxic text is the toxic one (Andrews, Tsochantaridis and Hofmann,
NIPS 2002). Unambiguous insults are also added as single-word toxic examples, so stronger insults do not mask them.

To catch insults split by spaces, adjacent words that spell one are also scored as one word, unless the phrase occurs
in a clean training text. Joining all adjacent words would cause false positives: many harmless pairs resemble insults.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from skyledger.llm.labelled import LabelledSample, fit_on_executor
from skyledger.llm.sentences import Sentences, find_split_words, split_sentences
from skyledger.llm.string_kernel import KernelExpansion, KernelMatrix, Landmarks
from skyledger.llm.tasks import TextFunction, map_texts, run_starts
from skyledger.llm.words import WordCache
from skyledger.session import pickle_module_by_value

pickle_module_by_value(__name__)

# Maps margins of -1 and 1 to scores of about 0.05 and 0.95.
_STEEPNESS = 3.0
_MAX_NEWTON_STEPS = 20
_SENTENCES_PER_BATCH = 256
_COMMON_PER_LANDMARK = 50
# Insults are assumed to be this many times rarer than neutral words in clean texts.
_INSULT_RARITY_FACTOR = 20
_INSERTION_POSITIONS = (0.25, 0.5, 0.75)


class ToxicityModel(NamedTuple):
    """A fitted SVM. A sentence's margin is ``bias`` plus the sum of ``expansion`` over its distinct words.

    A phrase that spells one of the ``insults`` and is not in ``harmless`` is also scored as a single-word sentence.
    """

    expansion: KernelExpansion
    bias: float
    insults: Sequence[str] = ()
    harmless: Sequence[str] = ()

    def scorer(self) -> TextFunction:
        """Return a function that maps texts to toxicity scores."""
        word_scores = WordCache(lambda words: pa.array(self.expansion(words)))
        allowlist = pa.array(self.harmless, pa.string())

        def score(texts: pa.Array) -> pa.Array:
            sentences = split_sentences(texts)
            sentence_scores = sentences.sums(
                word_scores(sentences.vocabulary).to_numpy()
            )
            top_indices = sentences.highest_of_each_text(sentence_scores)
            margins = np.full(len(texts), self.bias)
            margins[sentences.texts[top_indices]] += sentence_scores[top_indices]
            for phrases, text_indices in find_split_words(texts, self.insults):
                is_candidate = ~pc.is_in(phrases, allowlist).to_numpy(
                    zero_copy_only=False
                )
                joined_margins = self.bias + self.expansion(
                    pc.replace_substring(phrases, " ", "")
                )
                np.maximum.at(
                    margins, text_indices[is_candidate], joined_margins[is_candidate]
                )
            return pa.array(0.5 + 0.5 * np.tanh(_STEEPNESS * margins / 2))

        return score


def toxicity(text: Column | str, model: ToxicityModel) -> Column:
    """Return the toxicity score of each full text, from 0 to 1. Scores of 0.5 and above are toxic.

    Texts that are null, empty or contain no words get the score of an empty sentence.
    """
    return map_texts(text, model.scorer, "double")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep rows whose ``text`` scores below ``threshold``, with all columns. Each row is scored independently."""
    return docs.filter(toxicity("text", model) < threshold)


def fit_toxicity(examples: DataFrame, **hyperparams: float) -> ToxicityModel:
    """Run ``train_toxicity`` with ``hyperparams`` on an executor, using the rows of a ``training_sample``."""

    def fit_parameters(sample: LabelledSample) -> list[np.ndarray]:
        model = train_toxicity(sample, **hyperparams)
        return [
            *model.expansion,
            *map(np.array, (model.bias, model.insults, model.harmless)),
        ]

    keys, weights, bias, insults, allowlist = fit_on_executor(examples, fit_parameters)
    return ToxicityModel(
        KernelExpansion(keys, weights),
        float(bias),
        insults.tolist(),
        allowlist.tolist(),
    )


def train_toxicity(
    sample: LabelledSample,
    landmarks: int = 640,
    passes: int = 8,
    clean_per_pass: int = 400,
    cost: float = 10.0,
) -> ToxicityModel:
    """Train the SVM on a bounded sample, using at most ``landmarks`` landmarks.

    Each pass reselects the toxic sentences and adds the top ``clean_per_pass`` hard negatives, at most one per text.
    If the sample is missing a class, the model is constant: toxic if there are only toxic sentences, otherwise clean.
    """
    sentences = split_sentences(sample.texts)
    pa.default_memory_pool().release_unused()
    in_toxic_text = sample.positive[sentences.texts]
    if in_toxic_text.all() or not in_toxic_text.any():
        return ToxicityModel(
            KernelExpansion(np.zeros(0, np.uint64), np.zeros(0)),
            1.0 if in_toxic_text.any() else -1.0,
        )

    log_ratios = _word_log_likelihood_ratios(sentences, sample.positive)
    selected_landmarks = _choose_landmarks(sentences, log_ratios, landmarks)
    insults = _select_significant_insults(
        sentences.vocabulary, log_ratios, landmarks // 2
    )
    augmented_insults = pa.array(
        insults + _obfuscate_words(insults), sentences.vocabulary.type
    )
    kernel_matrix = KernelMatrix(
        pa.concat_arrays([sentences.vocabulary, augmented_insults]), selected_landmarks
    )
    nystroem = _nystroem_map(selected_landmarks)

    def build_features(word_ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [
                kernel_matrix.row_sums(word_ids, lengths) @ nystroem,
                np.ones(len(lengths)),
            ]
        ).astype(np.float32)

    def build_feature_blocks(indices: np.ndarray) -> list[np.ndarray]:
        batches = map(
            sentences.take,
            np.array_split(indices, 1 + len(indices) // _SENTENCES_PER_BATCH),
        )
        return [
            build_features(batch.words, np.diff(batch.offsets)) for batch in batches
        ]

    # There is no model yet, so initialize each sentence's margin to the highest log-likelihood ratio of its words.
    margins = np.maximum.reduceat(log_ratios[sentences.words], sentences.offsets[:-1])
    weights = np.zeros(nystroem.shape[1] + 1)
    is_mined = np.zeros(len(margins), bool)
    feature_blocks = [
        build_features(
            len(log_ratios) + np.arange(len(augmented_insults)),
            np.ones(len(augmented_insults), int),
        )
    ]
    for _ in range(passes):
        top_indices = sentences.highest_of_each_text(
            np.where(is_mined, -np.inf, margins)
        )
        positives = top_indices[in_toxic_text[top_indices]]
        negatives = top_indices[~in_toxic_text[top_indices] & ~is_mined[top_indices]]
        hard_negatives = negatives[
            np.argsort(-margins[negatives], kind="stable")[:clean_per_pass]
        ]
        is_mined[hard_negatives] = True
        feature_blocks += [-block for block in build_feature_blocks(hard_negatives)]
        weights = _fit_linear_svm(
            [*feature_blocks, *build_feature_blocks(positives)], cost, weights
        )
        margins = sentences.sums(kernel_matrix.times(nystroem @ weights[:-1]))

    clean_matches = find_split_words(sample.texts.filter(~sample.positive), insults)
    allowlist = sorted(
        {phrase for phrases, _ in clean_matches for phrase in phrases.to_pylist()}
    )
    return ToxicityModel(
        selected_landmarks.expansion(nystroem @ weights[:-1]),
        float(weights[-1]),
        insults,
        allowlist,
    )


def _word_log_likelihood_ratios(
    sentences: Sentences, is_toxic: np.ndarray
) -> np.ndarray:
    """Return each word's log-likelihood ratio of being an insult (rare in clean texts) versus neutral.

    Long texts are downweighted because their labels say less about each individual word.
    """
    words_by_text = np.split(
        sentences.words, sentences.offsets[run_starts(sentences.texts)][1:]
    )
    words_by_text = [np.unique(word_ids) for word_ids in words_by_text]
    median_size = np.median([len(word_ids) for word_ids in words_by_text])
    counts = np.zeros((2, len(sentences.vocabulary)))
    for text_index, word_ids in zip(
        np.unique(sentences.texts), words_by_text, strict=True
    ):
        counts[int(is_toxic[text_index]), word_ids] += min(
            median_size / len(word_ids), 1
        )
    clean_counts, toxic_counts = counts
    clean_fraction = clean_counts.sum() / counts.sum()
    return toxic_counts * np.log(
        (1 - clean_fraction / _INSULT_RARITY_FACTOR) / (1 - clean_fraction)
    ) - clean_counts * np.log(_INSULT_RARITY_FACTOR)


def _select_significant_insults(
    vocabulary: pa.Array, log_ratios: np.ndarray, count: int
) -> list[str]:
    """Return up to ``count`` words with the highest log-likelihood ratios, keeping only significant ones."""
    candidate_ids = np.argsort(-log_ratios, kind="stable")[:count]
    return vocabulary.take(
        candidate_ids[log_ratios[candidate_ids] > np.log(len(vocabulary))]
    ).to_pylist()


def _obfuscate_words(words: list[str]) -> list[str]:
    """Return variants of each word with one random letter inserted."""
    rng = np.random.default_rng(0)
    insertions = [
        (word, round(fraction * len(word)))
        for word in words
        for fraction in _INSERTION_POSITIONS
    ]
    return [
        word[:position] + rng.choice(list(ascii_lowercase)) + word[position:]
        for word, position in insertions
    ]


def _choose_landmarks(
    sentences: Sentences, log_ratios: np.ndarray, count: int
) -> Landmarks:
    """Select landmarks: half are the likeliest insults, half are similar common words the model must distinguish."""
    candidate_ids = np.argsort(-log_ratios, kind="stable")[: (count + 1) // 2]
    remaining_ids = np.setdiff1d(
        np.arange(len(log_ratios)), candidate_ids, assume_unique=True
    )
    frequencies = np.bincount(sentences.words, minlength=len(log_ratios))
    common_ids = remaining_ids[
        np.argsort(-frequencies[remaining_ids], kind="stable")[
            : _COMMON_PER_LANDMARK * count
        ]
    ]
    insult_similarity = Landmarks(sentences.vocabulary.take(candidate_ids)).expansion(
        log_ratios[candidate_ids].clip(0)
    )
    weighted_similarity = insult_similarity(
        sentences.vocabulary.take(common_ids)
    ) * np.log1p(frequencies[common_ids])
    similar_ids = common_ids[
        np.argsort(-weighted_similarity, kind="stable")[: count // 2]
    ]
    return Landmarks(sentences.vocabulary.take(np.append(candidate_ids, similar_ids)))


def _nystroem_map(landmarks: Landmarks) -> np.ndarray:
    """Return the projection from landmark kernel values to features whose inner products approximate the kernel."""
    n_landmarks = len(landmarks.words)
    gram_matrix = KernelMatrix(landmarks.words, landmarks).row_sums(
        np.arange(n_landmarks), np.ones(n_landmarks, int)
    )
    eigenvalues, eigenvectors = np.linalg.eigh(gram_matrix)
    above_tolerance = eigenvalues > 1e-4
    return eigenvectors[:, above_tolerance] / np.sqrt(eigenvalues[above_tolerance])


def _fit_linear_svm(
    feature_blocks: list[np.ndarray], cost: float, weights: np.ndarray
) -> np.ndarray:
    """Minimize the L2 penalty plus ``cost`` times the squared hinge loss using Newton's method.

    Each row of a block holds one example's features, negated for clean examples.
    """
    for _ in range(_MAX_NEWTON_STEPS):
        slacks = [1 - block @ weights for block in feature_blocks]
        hessian = np.eye(len(weights)) / cost
        rhs = np.zeros(len(weights))
        for block, slack in zip(feature_blocks, slacks, strict=True):
            support_vectors = block[slack > 0].astype(np.float64)
            hessian += support_vectors.T @ support_vectors
            rhs += support_vectors.sum(axis=0)
        direction = np.linalg.solve(hessian, rhs) - weights
        slack = np.concatenate(slacks)
        margin_delta = np.concatenate([block @ direction for block in feature_blocks])
        step_sizes = 0.5 ** np.arange(10)[:, None]
        losses = ((weights + step_sizes * direction) ** 2).sum(1) + cost * (
            (slack - step_sizes * margin_delta).clip(0) ** 2
        ).sum(1)
        weights = weights + step_sizes[losses.argmin()] * direction
        if np.abs(margin_delta).max() < 1e-2:
            break
    return weights
