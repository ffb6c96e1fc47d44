"""Tests for the toxicity and quality models: numerical correctness, held-out accuracy and training data selection."""

import itertools
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from skyledger.llm import queries
from skyledger.llm.labelled import LabelledSample, training_sample
from skyledger.llm.quality import QualityModel, fit_quality, train_quality
from skyledger.llm.sentences import split_sentences
from skyledger.llm.string_kernel import (
    DECAY,
    SUBSEQUENCE_LENGTH,
    MAX_GAPS,
    KernelMatrix,
    Landmarks,
)
from skyledger.llm.toxicity import drop_toxic, fit_toxicity, train_toxicity
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, stored_rows, table

# Synthetic insults for testing.
INSULTS = ["blorthead", "gruntwit", "snivelrat"]


def is_held_out(doc_id):
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 5 == 0


@pytest.fixture(scope="module")
def toxicity_model():
    rng = random.Random(10)
    toxic = [
        f"{generate_text(rng, 20)} {rng.choice(INSULTS)} {generate_text(rng, 20)}"
        for _ in range(90)
    ]
    return train_toxicity(
        LabelledSample(
            pa.array(toxic + [generate_text(rng, 40) for _ in range(300)]),
            np.arange(390) < 90,
        )
    )


@pytest.fixture(scope="module")
def quality_model():
    rng = random.Random(11)
    low_quality = [
        " ".join(" ".join([generate_text(rng, 1)] * 9) for _ in range(12))
        for _ in range(60)
    ]
    low_quality += [
        f"{generate_text(rng, 150)} {generate_text(rng, 60).replace(' ', '### ')}"
        for _ in range(60)
    ]
    high_quality = [generate_text(rng, rng.randint(20, 400)) for _ in range(120)]
    return train_quality(
        LabelledSample(pa.array(low_quality + high_quality), np.arange(240) >= 120),
        steps=200,
    )


def test_kernel_matches_brute_force_subsequence_sum():
    def build_feature_vector(word):
        padded, weights = f" {word} ", Counter()
        for indices in itertools.combinations(range(len(padded)), SUBSEQUENCE_LENGTH):
            if (gaps := indices[-1] - indices[0] + 1 - SUBSEQUENCE_LENGTH) <= MAX_GAPS:
                weights["".join(padded[i] for i in indices)] += DECAY**gaps
        return {
            key: weight / np.linalg.norm(list(weights.values()))
            for key, weight in weights.items()
        }

    words = ["gruntwit", "grunxtwit", "aaaaaaaa", "aaaa", "żółćżółć", "ab", "", "twit"]
    vectors = list(map(build_feature_vector, words))
    expected = np.array(
        [[sum(a[key] * b.get(key, 0) for key in a) for b in vectors] for a in vectors]
    )
    landmarks = Landmarks(pa.array(words))
    coefficients = np.arange(8.0) - 3
    matrix = KernelMatrix(pa.array(words), landmarks)
    assert matrix.row_sums(np.arange(8), np.ones(8, int)) == pytest.approx(
        expected, abs=1e-5
    )
    assert matrix.times(coefficients) == pytest.approx(
        expected @ coefficients, abs=1e-5
    )
    assert landmarks.expansion(coefficients)(pa.array(words)) == pytest.approx(
        expected @ coefficients
    )


def test_split_sentences_returns_normalized_word_sets():
    sentences = split_sentences(
        pa.array(["No, no! You w o r m\nW.o*rd", "", "...", "end"])
    )
    sentence_word_ids = np.split(sentences.words, sentences.offsets[1:-1])
    word_sets = [
        set(sentences.vocabulary.take(word_ids).to_pylist())
        for word_ids in sentence_word_ids
    ]
    assert word_sets == [{"no"}, {"you", "worm"}, {"word"}, {"end"}]
    assert sentences.texts.tolist() == [0, 0, 0, 3]


@pytest.mark.parametrize(
    "insult",
    ["Gruntwit!", "g r u n t w i t", "g.r.u.n.t.w.i.t", "grunqtwit", "snivvelrat"],
)
def test_detects_obfuscated_insult_at_end_of_long_text(toxicity_model, insult):
    clean = generate_text(random.Random(12), 20_000)
    clean_score, toxic_score = toxicity_model.scorer()(
        pa.array([clean, f"{clean}\nba {insult}"])
    ).to_pylist()
    assert clean_score < 0.5 <= toxic_score


def test_detects_insult_split_by_whitespace_at_any_position(toxicity_model):
    # The split insults are synthetic test data.
    splits = [f"{word[:i]} {word[i:]}" for word in INSULTS for i in range(1, len(word))]
    splits += [
        "gr un tw it",
        "Blo\trth  EAD!",
        "sni - vel - rat",
        "gru nqt wit",
        "g r u n tw it",
    ]
    clean = generate_text(random.Random(27), 200)
    texts = [
        f"{clean}\n{'ba ' * num_prefix_words}{split} ko"
        for split in splits
        for num_prefix_words in (0, 23)
    ]
    scores = toxicity_model.scorer()(pa.array(texts)).to_pylist()
    assert [
        text[-20:] for text, score in zip(texts, scores, strict=True) if score < 0.5
    ] == []
    assert (
        max(
            toxicity_model.scorer()(
                pa.array([clean, "gr un. tw it", "gr un", "tw it"])
            ).to_pylist()
        )
        < 0.5
    )


def test_word_sequence_seen_in_clean_texts_is_not_flagged_as_split_insult(spark):
    # The insult and its benign lookalike are synthetic test data.
    rng = random.Random(28)
    suffixes = ["gruntwit"] * 40 + ["gru ntw it"] * 2 + [""] * 98
    rows = [
        (i < 40, f"{generate_text(rng, 30)} {suffix}", i)
        for i, suffix in enumerate(suffixes)
    ]
    model = fit_toxicity(
        spark.createDataFrame(rows, "positive boolean, text string, turn bigint")
    )
    benign_score, toxic_score = model.scorer()(
        pa.array(["ba gru ntw it", "ba gr un tw it"])
    ).to_pylist()
    assert benign_score < 0.5 <= toxic_score


def test_drop_toxic_preserves_non_toxic_rows_and_input_columns(spark, toxicity_model):
    clean_rows = [*enumerate(EDGE_CASE_TEXTS), (None, "ba ko"), (None, "ba ko")]
    filtered_df = drop_toxic(
        table(spark, "documents", [*clean_rows, (9, "you blorthead")]), toxicity_model
    )
    assert_same_rows(filtered_df, table(spark, "documents", clean_rows))


@pytest.mark.parametrize(
    "texts", [["a", "b"], ["", "..."], ["same words", "same words"]]
)
def test_training_on_indistinguishable_texts_yields_valid_scores(texts):
    sample = LabelledSample(pa.array(texts), np.array([True, False]))
    for model in (train_toxicity(sample).scorer(), train_quality(sample, steps=5)):
        assert all(
            0 <= score <= 1 for score in model(pa.array([*texts, "other"])).to_pylist()
        )


def test_quality_model_detects_repetition_and_noise_anywhere_in_text(quality_model):
    rng = random.Random(13)
    clean, noisy = generate_text(rng, 3_000), generate_text(rng, 60).replace(
        " ", "### "
    )
    scores = quality_model(
        pa.array([clean, "unseen " * 30 + "tokens " * 30, f"{clean} {noisy}"])
    ).to_pylist()
    assert scores[0] > 0.5 > max(scores[1:])


def test_scores_are_independent_of_batching(quality_model, toxicity_model):
    texts = [
        "abcd" * 64,
        "abcd" * 64,
        "",
        "g r",
        "u n t w i t",
        generate_text(random.Random(14), 90),
    ]
    for model in (quality_model, toxicity_model.scorer()):
        unbatched_scores = [model(pa.array([text]))[0].as_py() for text in texts]
        assert model(pa.array(texts)).to_pylist() == pytest.approx(
            unbatched_scores, abs=1e-5
        )


def test_gradient_matches_finite_differences():
    rng = random.Random(15)
    np_rng = np.random.default_rng(15)
    texts, labels = [
        generate_text(rng, 90),
        generate_text(rng, 9),
        "# " * 200,
    ], np.array([True, True, False])
    shapes = [
        param.shape
        for param in train_quality(LabelledSample(pa.array(texts), labels), steps=0)
    ]
    model = QualityModel(*(np_rng.normal(0, 0.2, shape) for shape in shapes))

    def log_loss(candidate):
        scores = candidate(pa.array(texts)).to_numpy()
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    for name, gradient in (
        model.gradient([text.encode() for text in texts], labels)._asdict().items()
    ):
        step = np_rng.normal(0, 1e-7, gradient.shape)
        loss_delta = log_loss(
            model._replace(**{name: getattr(model, name) + step})
        ) - log_loss(model)
        assert loss_delta == pytest.approx((gradient * step).sum(), rel=1e-3)


def test_training_sample_respects_limits_keeps_full_texts_and_excludes_held_out(spark):
    docs_df = table(
        spark, "documents", [(doc_id, f"{doc_id:010}") for doc_id in range(200)]
    )
    labels_df = table(
        spark,
        "labels",
        [(n, None, n % 2 if n < 190 else None) for n in range(-50, 200)],
    )

    def count_by_class(**limits):
        return Counter(
            row.positive
            for row in training_sample(docs_df, labels_df, "toxic", **limits).collect()
        )

    expected = [
        (f"{doc_id:010}", doc_id % 2 == 1)
        for doc_id in range(190)
        if not is_held_out(doc_id)
    ]
    assert_same_rows(
        training_sample(docs_df, labels_df, "toxic").select("text", "positive"),
        expected,
    )
    assert count_by_class(rows_per_class=7) == {True: 7, False: 7}
    assert count_by_class(bytes_per_class=55) == {True: 5, False: 5}


def test_spark_fit_matches_local_training_regardless_of_partitioning(spark):
    rng = random.Random(16)
    rows = [
        (i < 10, generate_text(rng, 30) + " gruntwit" * (i < 10), i) for i in range(40)
    ]
    sample = LabelledSample(pa.array([text for _, text, _ in rows]), np.arange(40) < 10)
    train_df = spark.createDataFrame(
        rows[::-1], "positive boolean, text string, turn bigint"
    ).repartition(5)
    model_pairs = [
        (fit_toxicity(train_df).scorer(), train_toxicity(sample).scorer()),
        (fit_quality(train_df, steps=5), train_quality(sample, steps=5)),
    ]
    for spark_model, local_model in model_pairs:
        assert spark_model(sample.texts).to_pylist() == pytest.approx(
            local_model(sample.texts).to_pylist(), abs=1e-3
        )


@pytest.mark.parametrize(
    ("query", "threshold"),
    [(queries.toxicity_scores, 0.5), (queries.quality_scores, 0.3)],
)
@pytest.mark.parametrize("corpus", ["odd_corpus", "empty_corpus"])
def test_every_row_gets_a_score(spark, request, corpus, query, threshold):
    input_dir = request.getfixturevalue(corpus)
    rows = collect_rows(query(spark, input_dir))
    expected = [
        (doc_id, is_held_out(doc_id))
        for doc_id, _ in stored_rows(input_dir, "documents")
    ]
    assert_same_rows([row[:2] for row in rows], expected)
    assert all(
        0 <= score <= 1 and predicted == (score >= threshold)
        for *_, score, predicted in rows
    )


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.toxicity_scores, "toxic"), (queries.quality_scores, "quality")],
)
def test_held_out_recall_and_accuracy_meet_thresholds(spark, data_root, query, label):
    input_dir = str(data_root / "sf0.1")
    eval_df = (
        query(spark, input_dir)
        .filter("held_out")
        .join(spark.read.parquet(f"{input_dir}/labels.parquet"), "doc_id")
    )
    confusion = Counter(collect_rows(eval_df.select(label, "predicted")))
    recalls = [
        confusion[value, value] / (confusion[value, 0] + confusion[value, 1])
        for value in (0, 1)
    ]
    assert (
        min(recalls) > 0.8
        and (confusion[0, 0] + confusion[1, 1]) / confusion.total() > 0.96
    )
