"""Tests for benchmark decontamination, checked against brute-force containment over all document-item pairs."""

import random
import re
import unicodedata

import pytest

from skyledger.llm import queries
from skyledger.llm.decontamination import (
    ContainmentRule,
    drop_contaminated,
    find_benchmark_items,
)
from tests.comparison import assert_same_rows
from tests.llm.corpus import generate_text, stored_rows, table


def shingle_set(text):
    tokens = re.split(r"[ \t-\r]", (text or "").lower())
    words = [
        "".join(char for char in token if unicodedata.category(char)[0] in "LMN")
        for token in tokens
    ]
    words = list(filter(None, words))
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def brute_force_containments(documents, benchmark):
    items = [
        (item_id, item_shingles)
        for item_id, text in benchmark
        if (item_shingles := shingle_set(text))
    ]
    return [
        (doc_id, item_id, len(item_shingles & doc_shingles) / len(item_shingles))
        for doc_id, doc_shingles in (
            (doc_id, shingle_set(text)) for doc_id, text in documents
        )
        for item_id, item_shingles in items
        if 100 * len(item_shingles & doc_shingles) >= 80 * len(item_shingles)
    ]


def test_contamination_matches_brute_force(spark, corpus_dir):
    documents = stored_rows(corpus_dir, "documents")
    result_df = queries.benchmark_contamination(spark, corpus_dir)
    assert result_df.filter("contaminated = (size(items) > 0)").count() == len(
        documents
    )
    expected = brute_force_containments(documents, stored_rows(corpus_dir, "benchmark"))
    assert_same_rows(result_df.selectExpr("doc_id", "inline(items)"), expected)


def test_detects_full_truncated_and_split_items_of_varying_size_across_blocks(spark):
    rng = random.Random(9)
    benchmark = [
        (size, generate_text(rng, size))
        for size in (4, 5, 6, 7, 9, 14, 19, 20, 35, 68, 150, 900)
    ]
    texts = []
    for size, text in benchmark:
        words = text.upper().replace(",", " -").split(" ")
        head = words[: size // 2]
        tail = words[size // 2 :]
        for parts in ([words], [words[: size * 9 // 10]], [head], [tail, head]):
            texts.append(
                "\n".join(
                    f"{generate_text(rng, rng.choice([0, 3, 3_000]))} {' '.join(part)}"
                    for part in parts
                )
            )
    documents = list(enumerate(texts))
    result_df = find_benchmark_items(
        table(spark, "documents", documents),
        table(spark, "benchmark", benchmark),
        ContainmentRule(block_bytes=4_000),
    )
    expected = brute_force_containments(documents, benchmark)
    assert len({item_id for _, item_id, _ in expected}) == 11 and any(
        containment < 1 for *_, containment in expected
    )
    assert_same_rows(result_df.selectExpr("doc_id", "inline(items)"), expected)


def test_benchmark_larger_than_one_block_is_not_collected_to_driver(
    spark, odd_corpus, many_partitions, monkeypatch
):
    rng = random.Random(26)
    prefix = generate_text(rng, 12)
    similar_items = [(100 + i, f"{prefix} {generate_text(rng, 12)}") for i in range(40)]
    benchmark = stored_rows(odd_corpus, "benchmark") + similar_items
    clean = [row for row in stored_rows(odd_corpus, "documents") if row[0] != 30] + [
        (40, prefix)
    ]
    # Matching 16 of an item's 20 shingles exactly meets the containment threshold; 15 falls below it.
    clean.append((41, " ".join(similar_items[0][1].split()[:19])))
    contaminated = [
        (41, " ".join(similar_items[0][1].split()[:20])),
        *[(None, f"{benchmark[0][1]} {similar_items[1][1]}")] * 2,
    ]
    docs_df = table(spark, "documents", clean + contaminated)
    items_df = table(spark, "benchmark", benchmark)

    rule = ContainmentRule(block_bytes=4_000)
    with monkeypatch.context() as patch:
        patch.setattr(
            type(items_df),
            "toArrow",
            lambda _: pytest.fail("The benchmark was gathered in one place."),
        )
        result_df = find_benchmark_items(docs_df, items_df, rule)
        filtered_df = drop_contaminated(docs_df, items_df, rule)
    assert result_df.count() == len(clean + contaminated)
    assert_same_rows(
        result_df.selectExpr("doc_id", "inline(items)"),
        brute_force_containments(clean + contaminated, benchmark),
    )
    assert_same_rows(filtered_df, table(spark, "documents", clean))


def test_drop_contaminated_preserves_clean_rows_and_input_columns(spark):
    item_text = "what is the capital of the moon"
    clean = [(1, "what is the capital of France"), (2, None), (2, None), (None, "")]
    docs_df = table(spark, "documents", [*clean, (3, f"Quiz: {item_text}?")])
    filtered_df = drop_contaminated(
        docs_df, table(spark, "benchmark", [(0, item_text)])
    )
    assert filtered_df.columns == docs_df.columns
    assert_same_rows(filtered_df, table(spark, "documents", clean))
