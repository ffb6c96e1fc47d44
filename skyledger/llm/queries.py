"""Queries that apply each corpus operator to a full input table with production parameters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, substring_index

from skyledger.llm.decontamination import find_benchmark_items
from skyledger.llm.inputs import (
    load_training_sample,
    read_corpus_table,
    read_documents,
    get_word_tokenizer_path,
)
from skyledger.llm.labelled import held_out
from skyledger.llm.near_duplicates import SimilarityConfig, find_near_duplicate_groups
from skyledger.llm.packing import tokenize_and_chunk, pack
from skyledger.llm.quality import fit_quality, quality
from skyledger.llm.search import build_index, quantize, top_k
from skyledger.llm.secrets import (
    NOVEL_KIND,
    PATTERNS,
    find_frequent_identifiers,
    find_secret_spans,
)
from skyledger.llm.token_files import checksum, read_token_files, write_token_files
from skyledger.llm.toxicity import fit_toxicity, toxicity
from skyledger.llm.urls import Rule, classify_urls
from skyledger.llm.warc import read_archives, write_archives
from skyledger.session import scratch_folder
from skyledger.sources.tables import Inputs

SEQUENCE_TOKENS = 2048

URL_RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)


def packed_pieces(
    spark: SparkSession, inputs: Inputs, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the training sequences, with a checksum of its token IDs."""
    chunks = tokenize_and_chunk(
        read_documents(spark, inputs),
        get_word_tokenizer_path(tokenizer_dir),
        SEQUENCE_TOKENS,
        end_id=0,
    )
    return pack(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def archived_pages(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Archive all pages, then read back whether each was stored in full or as a revisit record of a duplicate."""
    archives = write_archives(
        read_corpus_table(spark, inputs, "pages"), scratch_folder(spark)
    )
    return read_archives(archives, with_payloads=False).select(
        "page_id",
        "payload_bytes",
        substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def benchmark_contamination(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return a contamination flag and the matching benchmark items for each document."""
    matches = find_benchmark_items(
        read_documents(spark, inputs), read_corpus_table(spark, inputs, "benchmark")
    )
    return matches.selectExpr("doc_id", "size(items) > 0 AS contaminated", "items")


def toxicity_scores(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Score each document's toxicity with a model trained without the ``held_out`` labels."""
    model = fit_toxicity(load_training_sample(spark, inputs, "toxic"))
    return _predict(
        read_documents(spark, inputs), toxicity("text", model), threshold=0.5
    )


def token_file_contents(
    spark: SparkSession, inputs: Inputs, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to token files, then read back each document's position and token ID checksum."""
    path = scratch_folder(spark)
    write_token_files(
        read_corpus_table(spark, inputs, "documents"),
        path,
        get_word_tokenizer_path(tokenizer_dir),
        end_id=2,
    )
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", checksum("ids").alias("ids_crc32")
    )


def secret_findings(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return each document's secret counts by kind, all ``spans``, and a digest of those matching known patterns."""

    def format_spans_sql(spans_expr: str) -> str:
        return f"array_join(transform({spans_expr}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    def count_spans_sql(kind: str) -> str:
        return f"bigint(size(filter(found, span -> span.kind = '{kind}'))) AS n_{kind}"

    docs = read_corpus_table(spark, inputs, "documents")
    known_spans_expr = f"filter(found, span -> span.kind <> '{NOVEL_KIND}')"
    return docs.select(
        "doc_id",
        find_secret_spans("text", find_frequent_identifiers(docs)).alias("found"),
    ).selectExpr(
        "doc_id",
        *map(count_spans_sql, PATTERNS),
        f"sha2({format_spans_sql(known_spans_expr)}, 256) AS base_sha256",
        f"{format_spans_sql('found')} AS spans",
        count_spans_sql(NOVEL_KIND),
    )


def quality_scores(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Score each document's quality with a model trained without the ``held_out`` labels."""
    model = fit_quality(load_training_sample(spark, inputs, "quality"))
    return _predict(
        read_documents(spark, inputs), quality("text", model), threshold=0.3
    )


def near_duplicate_components(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Assign each document to a near-duplicate group, using an 85% Jaccard threshold on three-word shingles."""
    return find_near_duplicate_groups(
        read_documents(spark, inputs), SimilarityConfig(width=3, percent=85)
    )


def nearest_vectors(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the top 20 other vectors by inner product for each vector whose ID is divisible by 20."""
    vectors = quantize(read_corpus_table(spark, inputs, "embeddings"), scale=64)
    return top_k(build_index(vectors), vectors.filter("vec_id % 20 = 0"), k=20)


def url_verdicts(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Classify each page's URL as allowed or blocked, with the reason."""
    return classify_urls(read_corpus_table(spark, inputs, "pages"), URL_RULES)


def _predict(docs: DataFrame, score: Column, threshold: float) -> DataFrame:
    scored_docs = docs.select(
        "doc_id", held_out().alias("held_out"), score.alias("score")
    )
    return scored_docs.withColumn("predicted", (col("score") >= threshold).cast("int"))
