from __future__ import annotations

import random

import pytest
from pyspark.sql import SparkSession

from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, write_tables


@pytest.fixture(scope="session")
def odd_corpus(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write an edge-case corpus.

    Covers nulls in every column, empty and very long texts, and duplicate rows and IDs. The password is fake.
    """
    rng = random.Random(1)
    item_text = generate_text(rng, 20)
    dup_text = generate_text(rng, 60)
    html = "<p>é" + "x" * 95
    documents = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, dup_text),
        (20, dup_text),
        (20, generate_text(rng, 9)),
        (-3, dup_text.upper()),
    ]
    documents += [
        (None, dup_text),
        (None, None),
        (30, f"{generate_text(rng, 30_000)} {item_text} password = 'hunter2hunter2'"),
    ]
    vectors = [
        [1.0, -0.5],
        [1.0, -0.5],
        [0.3],
        [],
        None,
        [None, 1.0],
        [float("nan"), 1.0],
        [float("inf")],
        [2.0] * 3,
    ]
    tables = {
        "documents": documents,
        "labels": [
            (20, 1, 0),
            (20, 1, 0),
            (3, 0, 1),
            (1, None, None),
            (None, 0, 1),
            (0, 0, 1),
            (30, 1, 0),
            (99, 1, 1),
        ],
        "benchmark": [
            (1, item_text),
            (1, item_text),
            (None, item_text),
            (2, None),
            (3, ""),
            (4, "x"),
        ],
        "pages": [
            *[
                (page_id, f"http://example.org/{text}", text)
                for page_id, text in enumerate(EDGE_CASE_TEXTS)
            ],
            *[
                (page_id, "HTTPS://A.Example.NET/en/\r\nWARC-Type: x", html)
                for page_id in (12, 11, 11, None, 13)
            ],
            (14, None, html[:-1]),
            (15, "", html[:-1]),
        ],
        "embeddings": [
            *[(20 * i, vector) for i, vector in enumerate(vectors)],
            (0, [1.0]),
            (None, [1.0]),
        ],
    }
    return write_tables(tmp_path_factory.mktemp("odd corpus"), tables)


@pytest.fixture(scope="session")
def empty_corpus(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty_corpus"), {})


@pytest.fixture(params=["sample_dir", "odd_corpus", "empty_corpus"])
def corpus_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the sample, edge-case and empty corpora."""
    return request.getfixturevalue(request.param)
