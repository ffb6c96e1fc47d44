"""Input helpers for the corpus tables and tokenizer vocabulary used by this package's jobs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from skyledger.llm.labelled import training_sample
from skyledger.session import apply_runtime_settings
from skyledger.sources.tables import Inputs, repartition_if_small, table_path

# Spark's default allows 64 MB per Arrow batch of documents, held in both the executor and its Python worker.
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "4m"


def read_corpus_table(
    spark: SparkSession, inputs: Inputs, table_name: str
) -> DataFrame:
    """Read all columns of ``documents``, ``labels``, ``benchmark``, ``pages`` or ``embeddings``."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
    return apply_runtime_settings(spark).read.parquet(table_path(inputs, table_name))


def read_documents(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Read the documents, repartitioning if needed to use all cores."""
    return repartition_if_small(read_corpus_table(spark, inputs, "documents"))


def load_training_sample(
    spark: SparkSession, inputs: Inputs, label_col: str
) -> DataFrame:
    """Load a bounded sample of documents with a ``label_col`` value in ``labels``, excluding the holdout set."""
    docs, labels = (
        read_corpus_table(spark, inputs, table_name)
        for table_name in ("documents", "labels")
    )
    return training_sample(docs, labels, label_col)


def get_word_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the path of the BPE vocabulary with end-of-word markers in ``tokenizer_dir`` (default: $TOKENIZER_DIR)."""
    return os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"
    )
