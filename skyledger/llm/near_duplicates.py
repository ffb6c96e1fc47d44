"""Near-duplicate document detection based on word shingle similarity.

Text is split on ASCII whitespace, and only ASCII letters are lowercased. Each document is represented by its set of
distinct shingles; one shorter than the shingle width becomes a single shingle. Texts that are null or have no words
never match.

Identical sets are deduplicated before comparison. Tensored MinHash banding generates candidate pairs from the rest,
and each match is verified against the two full sets, with shingles represented as 64-bit hashes.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    first,
    isnull,
    md5,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from skyledger.llm.banding import BandingConfig, find_candidates
from skyledger.llm.shingles import to_shingle_sets, shingles
from skyledger.llm.tasks import to_binary_array, map_texts, lengths_to_offsets
from skyledger.llm.verification import TILE_SHINGLES, verify_candidate_pairs
from skyledger.llm.words import hash_words
from skyledger.operators.components import connected_components
from skyledger.operators.joins import broadcast_or_salted_join
from skyledger.session import pickle_module_by_value, materialize

pickle_module_by_value(__name__)

# Each minhash scans all shingles in a slice, so slices should fit in the CPU cache.
_SLICE_BYTES = 2**19


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if their ``width``-word shingles have a Jaccard similarity of at least ``percent``.

    The false negative probability is at most ``max_miss`` at the threshold, and much lower for more similar
    pairs. ``tile_shingles`` bounds per-task memory and does not affect the result.
    """

    width: int = 5
    percent: int = 80
    max_miss: float = 1e-5
    tile_shingles: int = TILE_SHINGLES

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the shingle set of each text."""
        word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
        words = word_lists.flatten()
        is_nonempty = pc.binary_length(words).to_numpy() > 0
        offsets = lengths_to_offsets(is_nonempty)[
            lengths_to_offsets(word_lists.value_lengths().to_numpy())
        ]
        return to_shingle_sets(
            *shingles(
                hash_words(words)[is_nonempty], offsets, self.width, keep_short=True
            )
        )


def find_near_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    ``component_id`` is the smallest ID in the row's connected component, and ``kept`` is true if it equals ``doc_id``.
    Rows with duplicate IDs are treated as separate documents, and null IDs sort last.
    """
    grouped = _with_canonical_ids(docs, config).withColumn(
        "component_id", coalesce("keeper_id", "doc_id")
    )
    return grouped.selectExpr(
        "doc_id", "n_shingles", "component_id", "doc_id <=> component_id AS kept"
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep a single copy of the row with the smallest ID in each near-duplicate group, preserving all columns."""
    duplicate_keys = materialize(
        _with_canonical_ids(docs, config)
        .groupBy("row_key")
        .agg(
            bool_or(col("row_key") == col("keeper_key")).alias("stays"),
            count("*").alias("copies"),
        )
        .filter("NOT stays OR (stays AND copies > 1)")
    )
    keyed_docs = docs.select(
        "doc_id", _row_key().alias("row_key"), struct("*").alias("row")
    )
    unique_docs = broadcast_or_salted_join(
        keyed_docs, duplicate_keys.select("row_key"), ["row_key"], "left_anti"
    ).select("row.*")
    repeated_canonical_keys = duplicate_keys.filter("stays").select("row_key")
    if repeated_canonical_keys.isEmpty():
        return unique_docs
    return unique_docs.union(
        broadcast_or_salted_join(keyed_docs, repeated_canonical_keys, ["row_key"])
        .dropDuplicates(["row_key"])
        .select("row.*")
    )


def _row_key() -> Column:
    """Return a hash key that identifies a row across scans, even if its ID is null or shared with another text."""
    return xxhash64("doc_id", "text")


def _with_canonical_ids(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each row's sketch with its canonical row's ``keeper_id`` and ``keeper_key`` (null for singletons)."""
    sketches = docs.select(
        "doc_id", _row_key().alias("row_key"), _minhash_sketch(config).alias("sketch")
    )
    sketches = materialize(sketches.select("doc_id", "row_key", "sketch.*"))
    distinct_sets = materialize(
        sketches.filter("n_shingles > 0")
        .groupBy("fingerprint", "n_shingles", "half_keys")
        .agg(
            F.min(struct(isnull("doc_id").alias("nameless"), "doc_id", "row_key")),
            count("*"),
        )
        .toDF("fingerprint", "n_shingles", "half_keys", "first", "copies")
        .withColumn("node", monotonically_increasing_id())
    )
    candidates, neighbours = find_candidates(distinct_sets)
    candidates = _with_shingles(candidates.join(distinct_sets, "node"), docs, config)
    components = connected_components(
        verify_candidate_pairs(
            candidates, neighbours, config.percent, config.tile_shingles
        )
    )

    duplicate_sets = distinct_sets.join(components, "node", "left").filter(
        "component IS NOT NULL OR copies > 1"
    )
    duplicate_sets = materialize(
        duplicate_sets.selectExpr(
            "fingerprint", "first", "coalesce(component, node) AS component"
        )
    )
    canonical_rows = duplicate_sets.groupBy("component").agg(
        F.min("first").alias("keeper")
    )
    canonical_rows = canonical_rows.selectExpr(
        "component", "keeper.doc_id AS keeper_id", "keeper.row_key AS keeper_key"
    )
    canonical_lookup = materialize(
        broadcast_or_salted_join(
            duplicate_sets.drop("first"), canonical_rows, ["component"]
        ).drop("component")
    )
    return broadcast_or_salted_join(
        sketches.drop("half_keys"), canonical_lookup, ["fingerprint"], "left"
    )


def _minhash_sketch(config: SimilarityConfig) -> Column:
    banding = BandingConfig.for_similarity(config.percent / 100, config.max_miss)

    def compute_sketches(texts: pa.Array) -> pa.Array:
        sets = config.sets(texts)
        columns = {
            "n_shingles": pa.array(map(len, sets), pa.int64()),
            "fingerprint": pa.array(
                hashlib.md5(shingle_set, usedforsecurity=False).hexdigest()
                for shingle_set in sets
            ),
            "half_keys": pa.array(list(banding.half_keys(sets))),
        }
        return pa.record_batch(columns).to_struct_array()

    schema = "n_shingles bigint, fingerprint string, half_keys array<bigint>"
    return map_texts("text", lambda: compute_sketches, schema, _SLICE_BYTES)


def _with_shingles(
    candidates: DataFrame, docs: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Recompute the candidates' shingle sets. Storing every document's set would take more space than the corpus."""

    def serialize_shingle_sets(texts: pa.Array) -> pa.Array:
        sets = config.sets(texts)
        return to_binary_array(
            np.concatenate(sets),
            lengths_to_offsets([len(shingle_set) for shingle_set in sets]),
        )

    candidate_keys = materialize(
        candidates.select(
            "first.row_key", "fingerprint", "node", "anchor", "n_shingles"
        )
    )
    candidate_docs = broadcast_or_salted_join(
        docs.select("doc_id", _row_key().alias("row_key"), "text"),
        candidate_keys,
        ["row_key"],
    )
    shingled_docs = candidate_docs.withColumn(
        "shingles",
        map_texts("text", lambda: serialize_shingle_sets, "binary", _SLICE_BYTES),
    )
    matching_shingles = first(
        when(md5("shingles") == col("fingerprint"), col("shingles")), ignorenulls=True
    )
    return materialize(
        shingled_docs.groupBy("node", "anchor", "n_shingles").agg(
            matching_shingles.alias("shingles")
        )
    )
