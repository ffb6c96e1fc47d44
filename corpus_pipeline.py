"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. ``sf_dir`` is the directory containing the ``documents``,
``labels`` and ``benchmark`` tables. All stages except the last preserve their input columns. Null or empty text
passes through them unchanged and is packed as a single end token. An empty input produces no sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from skyledger.llm.decontamination import drop_contaminated
from skyledger.llm.inputs import (
    load_training_sample,
    read_corpus_table,
    read_documents,
    get_word_tokenizer_path,
)
from skyledger.llm.near_duplicates import drop_near_duplicates
from skyledger.llm.packing import tokenize_and_chunk, pack
from skyledger.llm.queries import SEQUENCE_TOKENS
from skyledger.llm.secrets import find_frequent_identifiers, redact_secrets
from skyledger.llm.toxicity import drop_toxic, fit_toxicity
from skyledger.session import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the labelled sample."""
    return drop_toxic(docs, fit_toxicity(load_training_sample(spark, sf_dir, "toxic")))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80 percent of their five-word shingles, keeping the first of each group."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain 80 percent of the five-word shingles of a benchmark item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder, leaving the rest of the document unchanged."""
    return redact_secrets(docs, find_frequent_identifiers(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its token ``ids``, their checksum and its position in the sequences.

    Use ``assemble_sequences`` to convert the result to one row per training sequence.
    """
    chunks = tokenize_and_chunk(
        docs, get_word_tokenizer_path(), SEQUENCE_TOKENS, end_id=0
    )
    return pack(chunks.withColumn("ids_crc32", crc32("ids")), SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("secrets", remove_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order, materializing each result in the shared directory."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
