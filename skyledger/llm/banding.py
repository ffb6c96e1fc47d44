"""Tensored MinHash LSH banding (Andoni and Indyk, 2006; Christiani, SISAP 2019).

Each set has a few left and right half keys, each combining several MinHash values. Every left-right pair is the
key of one hash table, so ``m * m`` tables require MinHash values for only ``2 * m`` half keys.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_agg,
    bit_xor,
    col,
    collect_set,
    count,
    explode,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
)

from skyledger.llm.shingles import permutation_multipliers
from skyledger.llm.tasks import lengths_to_offsets
from skyledger.llm.words import mix64
from skyledger.operators.joins import salted_join
from skyledger.session import pickle_module_by_value, materialize

pickle_module_by_value(__name__)


class BandingConfig(NamedTuple):
    """LSH parameters: ``halves`` half keys per side, each built from ``rows`` MinHash values."""

    halves: int
    rows: int

    @classmethod
    def for_similarity(
        cls, similarity: float, max_false_negative_rate: float, rows: int = 4
    ) -> BandingConfig:
        """Return the smallest configuration that meets ``max_false_negative_rate`` for pairs at ``similarity``."""
        mismatch_prob = 1 - similarity**rows
        return cls(
            (
                math.ceil(
                    math.log(max_false_negative_rate / 2) / math.log(mismatch_prob)
                )
                if mismatch_prob
                else 1
            ),
            rows,
        )

    def half_keys(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return one row per set with its left half keys followed by its right ones. Keys of empty sets are meaningless."""
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        values = np.concatenate(shingle_sets).astype(np.uint32)
        offsets = lengths_to_offsets(sizes)[:-1][sizes > 0]
        multipliers = permutation_multipliers(2 * self.halves * self.rows)
        minhashes = np.zeros((len(multipliers), len(shingle_sets)), np.uint64)
        minhashes[:, sizes > 0] = [
            np.minimum.reduceat(values * multiplier, offsets)
            for multiplier in multipliers
        ]
        keys = mix64(np.arange(1, 2 * self.halves + 1, dtype=np.uint64))[:, None]
        for row in minhashes.reshape(self.rows, 2 * self.halves, -1):
            keys = mix64(keys + row)
        return keys.T.astype(np.int64)


class Candidates(NamedTuple):
    """Candidate sets to compare, represented as groups to avoid enumerating every pair.

    ``members`` (``node``, ``anchor``) assigns each set that shares a bucket with another set to an anchor's group.
    Any two sets sharing a bucket are in the same group or in groups linked by ``neighbours`` (``host``, ``guest``).
    """

    members: DataFrame
    neighbours: DataFrame


def find_candidates(signatures: DataFrame) -> Candidates:
    """Find near-duplicate candidates in ``signatures``, where each row has a unique ``node`` and its ``half_keys``.

    A set's anchor is the set with the highest popularity across its buckets. Popularity is the total frequency of a
    set's shared half keys, so in a large group of near-duplicates the anchor is the most central one.
    """
    return build_candidate_groups(_assign_lsh_buckets(signatures))


def build_candidate_groups(bucket_entries: DataFrame) -> Candidates:
    """Build candidate groups from rows of ``bucket``, ``node`` and the node's ``popularity``."""
    bucket_entries = materialize(bucket_entries)
    leader = F.max(struct("popularity", "node")).alias("leader")
    bucket_leaders = bucket_entries.groupBy("bucket").agg(
        leader, count("*").alias("uses")
    )
    entries_with_leader = salted_join(
        bucket_entries.select("bucket", "node"),
        bucket_leaders.filter("uses > 1"),
        ["bucket"],
    )
    members = materialize(
        entries_with_leader.groupBy("node").agg(
            F.max("leader").alias("anchor"), array_agg("bucket").alias("buckets")
        )
    )

    # A bucket has far fewer anchors than sets: its leader anchors every set with no higher-ranked leader elsewhere.
    anchors = members.select(explode("buckets").alias("bucket"), "anchor").distinct()
    anchor_pairs = (
        anchors.toDF("bucket", "host")
        .join(anchors.toDF("bucket", "guest"), "bucket")
        .filter("host > guest")
    )
    return Candidates(
        members.selectExpr("node", "anchor.node AS anchor"),
        anchor_pairs.selectExpr("host.node AS host", "guest.node AS guest").distinct(),
    )


def _assign_lsh_buckets(signatures: DataFrame) -> DataFrame:
    """Assign each set to LSH buckets formed by pairing its left and right half keys.

    Two optimisations keep each set far below one row per hash table without losing candidate pairs: half keys unique
    to one set are dropped, and half keys that occur in exactly the same sets are merged.
    """
    half_keys = signatures.select(
        "node",
        size("half_keys").alias("size"),
        posexplode("half_keys").alias("place", "half"),
    )
    half_keys = half_keys.selectExpr("node", "half", "2 * place < size AS is_left")
    key_stats = half_keys.groupBy("half").agg(
        count("*").alias("uses"), bit_xor(xxhash64("node")).alias("holders")
    )
    keys_by_node = (
        salted_join(half_keys, key_stats.filter("uses > 1"), ["half"])
        .groupBy("node")
        .agg(
            F.sum("uses").alias("popularity"),
            collect_set(when(col("is_left"), col("holders"))).alias("lefts"),
            collect_set(when(~col("is_left"), col("holders"))).alias("rights"),
        )
    )
    key_pairs = keys_by_node.withColumn("left", explode("lefts")).withColumn(
        "right", explode("rights")
    )
    return key_pairs.select(
        xxhash64("left", "right").alias("bucket"), "node", "popularity"
    )
