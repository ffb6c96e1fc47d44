"""Benchmark decontamination using MinHash with items partitioned by size (Zhu et al., VLDB 2016).

MinHash estimates Jaccard similarity, which is tiny between a short item and a long document that contains it. Items
are therefore partitioned by shingle count, and for each partition a document is split into windows of about that
size. An item is a candidate if it shares a minhash with any window, and it is reported only if enough of its
shingles occur in the full document.

A benchmark too large to broadcast is joined with the documents instead. The join treats each document shingle as a
window, which works for any item size and shuffles one key per shingle rather than one per partition and hash.

Word matching is case-insensitive and considers only letters and digits.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    coalesce,
    col,
    count,
    explode,
    expr,
    monotonically_increasing_id,
    octet_length,
    struct,
)

from skyledger.llm.shingles import to_shingle_sets, permutation_multipliers, shingles
from skyledger.llm.tasks import (
    map_texts,
    lengths_to_offsets,
    lengths_to_parent_indices,
    sanitize_text,
    concat_ranges,
    run_starts,
)
from skyledger.llm.words import normalize_words, hash_words, split_words
from skyledger.operators.joins import salted_join
from skyledger.session import pickle_module_by_value, materialize

pickle_module_by_value(__name__)

_MATCHES_TYPE = "array<struct<item_id: bigint, containment: double>>"
_MATCHES_ARROW_TYPE = pa.list_(
    pa.struct({"item_id": pa.int64(), "containment": pa.float64()})
)
# Capping the window size can only improve candidate recall, and avoids padding short documents to a long item's size.
_MAX_WINDOW = 64
# Estimated index overhead per item, in equivalent bytes of text.
_BYTES_PER_ITEM = 256


@dataclass(frozen=True)
class ContainmentRule:
    """A document matches an item if it contains at least ``percent`` of the item's distinct ``width``-word shingles.

    The false negative probability is at most ``max_miss``, regardless of where the shingles occur in the document.
    A benchmark of up to ``block_bytes`` is broadcast as one block; a larger one uses a distributed join.
    """

    width: int = 5
    percent: int = 80
    max_miss: float = 1e-9
    block_bytes: int = 32 * 2**20

    def shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the shingle hashes of all texts in order, and each text's offset."""
        words = split_words(texts)
        words = words.respelled(normalize_words(words.vocabulary))
        return shingles(
            hash_words(words.vocabulary)[words.codes],
            words.offsets,
            self.width,
            keep_short=False,
        )

    def shingle_sets(self, texts: pa.Array) -> pa.Array:
        """Return each text's distinct shingle hashes in ascending order. Requires at least one text."""
        sets = to_shingle_sets(*self.shingles(texts))
        offsets = lengths_to_offsets(
            np.array([len(shingle_set) for shingle_set in sets])
        )
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), np.concatenate(sets).view(np.int64)
        )


def find_benchmark_items(
    docs: DataFrame, benchmark: DataFrame, rule: ContainmentRule = ContainmentRule()
) -> DataFrame:
    """Return ``doc_id`` and the matching ``items``, with exact containment scores, for each row of ``docs``.

    Null text is treated as empty. An item shorter than one shingle is too short to indicate contamination and never
    matches. Every row of ``benchmark`` (``item_id``, ``text``) is a separate item, including duplicates.
    """
    return _with_benchmark_matches(docs, benchmark, rule, ["doc_id"]).select(
        "row.doc_id", array_sort("items").alias("items")
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContainmentRule = ContainmentRule()
) -> DataFrame:
    """Drop documents that match any item of ``benchmark``, preserving all columns."""
    return (
        _with_benchmark_matches(docs, benchmark, rule, ["*"])
        .filter("size(items) = 0")
        .select("row.*")
    )


def _with_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContainmentRule,
    passthrough_cols: list[str],
) -> DataFrame:
    items = benchmark.select(
        col("item_id").cast("bigint"), sanitize_text("text").alias("text")
    )
    estimated_bytes = (
        items.agg(F.sum(octet_length("text") + _BYTES_PER_ITEM)).first()[0] or 1
    )
    rows = docs.select(struct(*passthrough_cols).alias("row"), "text")
    if estimated_bytes > rule.block_bytes:
        return _join_benchmark_items(rows, items, rule)
    index_factory = functools.partial(_BenchmarkIndex, items.toArrow(), rule)
    return rows.select(
        "row", map_texts("text", index_factory, _MATCHES_TYPE).alias("items")
    )


def _join_benchmark_items(
    docs: DataFrame, items: DataFrame, rule: ContainmentRule
) -> DataFrame:
    """Return each ``row`` with the ``items`` that its ``text`` matches, without collecting either side."""
    row_id = monotonically_increasing_id()
    shingle_set = map_texts("text", lambda: rule.shingle_sets, "array<bigint>")
    # IDs may be null or duplicated, so add surrogate keys to both sides and materialize to keep them stable.
    docs = materialize(docs.withColumn("number", row_id))
    items = materialize(
        items.select(row_id.alias("item"), "item_id", shingle_set.alias("shingles"))
    )
    doc_shingles = materialize(
        docs.select("number", explode(shingle_set).alias("shingle"))
    )

    # Each of an item's smallest hashes is absent from a matching document with probability at most ``miss_prob``.
    miss_prob = 1 - rule.percent / 100
    item_minhashes = items.select(
        "item",
        explode(F.slice("shingles", 1, _required_hash_count(miss_prob, rule))).alias(
            "shingle"
        ),
    )
    candidates = materialize(
        salted_join(doc_shingles, item_minhashes, ["shingle"])
        .select("number", "item")
        .distinct()
    )

    candidate_item_shingles = salted_join(candidates, items, ["item"]).selectExpr(
        "number",
        "item",
        "item_id",
        "bigint(size(shingles)) AS size",
        "explode(shingles) AS shingle",
    )
    candidate_doc_shingles = doc_shingles.join(
        candidates.select("number").distinct(), "number", "left_semi"
    )
    verified_matches = (
        candidate_item_shingles.join(
            candidate_doc_shingles, ["number", "shingle"], "left_semi"
        )
        .groupBy("number", "item", "item_id", "size")
        .agg(count("*").alias("shared"))
        .filter(100 * col("shared") >= rule.percent * col("size"))
        .groupBy("number")
        .agg(expr("array_agg(struct(item_id, shared / size AS containment)) AS items"))
    )
    matches = coalesce("items", array().cast(_MATCHES_TYPE))
    return docs.join(verified_matches, "number", "left").select(
        "row", matches.alias("items")
    )


def _required_hash_count(miss_prob: float, rule: ContainmentRule) -> int:
    """Return the number of hashes needed to meet ``rule.max_miss`` if each misses with probability ``miss_prob``."""
    return math.ceil(math.log(rule.max_miss) / math.log(miss_prob)) if miss_prob else 1


class _BenchmarkIndex:
    """In-memory index of a block of benchmark items, partitioned by shingle count."""

    def __init__(self, items: pa.Table, rule: ContainmentRule):
        self._rule = rule
        self._ids = items["item_id"].to_pylist()
        self._sets = (
            to_shingle_sets(*rule.shingles(items["text"].combine_chunks()))
            if len(items)
            else []
        )
        sizes = np.array([len(shingle_set) for shingle_set in self._sets], int)
        window_sizes = np.array(
            [min(2 ** size.bit_length() // 2, _MAX_WINDOW) for size in sizes.tolist()],
            int,
        )
        self._partitions = [
            _MinHashPartition(
                np.flatnonzero(window_sizes == window_size),
                self._sets,
                window_size,
                rule,
            )
            for window_size in np.unique(window_sizes[sizes > 0]).tolist()
        ]

    def __call__(self, texts: pa.Array) -> pa.Array:
        hashes, offsets = self._rule.shingles(texts)
        matches = [[] for _ in range(len(texts))]
        for partition in self._partitions:
            for text_idx, candidates in partition.candidates(
                hashes.astype(np.uint32), offsets
            ):
                matches[text_idx] += self._verified(
                    candidates, hashes[offsets[text_idx] : offsets[text_idx + 1]]
                )
        return pa.array(matches, _MATCHES_ARROW_TYPE)

    def _verified(
        self, candidates: np.ndarray, doc_hashes: np.ndarray
    ) -> list[tuple[int, float]]:
        sets = [self._sets[item_idx] for item_idx in candidates]
        sizes = np.array([len(shingle_set) for shingle_set in sets])
        item_hashes = np.concatenate(sets)
        sorted_doc_hashes = np.sort(doc_hashes)
        is_shared = (
            sorted_doc_hashes[sorted_doc_hashes[:-1].searchsorted(item_hashes)]
            == item_hashes
        )
        shared_counts = np.add.reduceat(
            is_shared, lengths_to_offsets(sizes)[:-1], dtype=np.int64
        )
        match_indices = np.flatnonzero(
            100 * shared_counts >= self._rule.percent * sizes
        )
        return [
            (self._ids[candidates[i]], shared_counts[i] / sizes[i])
            for i in match_indices
        ]


class _MinHashPartition:
    """MinHash index of items that have at least ``window_size`` shingles."""

    def __init__(
        self,
        item_indices: np.ndarray,
        sets: list[np.ndarray],
        window_size: int,
        rule: ContainmentRule,
    ):
        sizes = np.array([len(sets[i]) for i in item_indices])
        # A hash detects an item if a shared shingle is the minimum of both the item and that shingle's window.
        miss_prob = (
            1 - (np.ceil(sizes * rule.percent / 100) / (sizes + window_size - 1)).min()
        )
        self._factors = permutation_multipliers(_required_hash_count(miss_prob, rule))
        self._window = window_size

        hashes = np.concatenate([sets[i] for i in item_indices]).astype(np.uint32)
        starts = lengths_to_offsets(sizes)[:-1]
        minhashes = np.array(
            [
                np.minimum.reduceat(hashes * multiplier, starts)
                for multiplier in self._factors
            ]
        )
        keys = (np.arange(len(minhashes))[:, None] << 32 | minhashes).ravel()
        order = np.argsort(keys)
        self._items = item_indices[order % len(item_indices)]
        self._keys, self._firsts, self._counts = np.unique(
            keys[order], return_index=True, return_counts=True
        )
        # Bitmap prefilter: rejects nearly all minhashes of uncontaminated text with a single lookup.
        self._sieve = np.zeros(2 ** (16 * len(self._keys)).bit_length(), bool)
        self._sieve[minhashes & (len(self._sieve) - 1)] = True

    def candidates(
        self, hashes: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the text index and candidate item indices for each text that shares a minhash with any item."""
        window_counts = -(-np.diff(offsets) // self._window)
        text_indices = lengths_to_parent_indices(window_counts)
        starts = offsets[text_indices] + concat_ranges(0, window_counts) * self._window
        windows = hashes[
            np.minimum(
                starts + np.arange(self._window)[:, None], offsets[text_indices + 1] - 1
            )
        ]

        hits = []
        for hash_idx, multiplier in enumerate(self._factors):
            minhashes = (windows * multiplier).min(axis=0)
            candidate_windows = np.flatnonzero(
                self._sieve.take(minhashes & (len(self._sieve) - 1))
            )
            keys = hash_idx << 32 | minhashes[candidate_windows].astype(np.int64)
            key_indices = self._keys[:-1].searchsorted(keys)
            hits.append(
                (text_indices[candidate_windows] << 32 | key_indices)[
                    self._keys[key_indices] == keys
                ]
            )

        hits = np.unique(np.concatenate(hits))
        for text_hits in np.split(hits, run_starts(hits >> 32))[1:]:
            key_indices = text_hits & 0xFFFFFFFF
            yield text_hits[0] >> 32, np.unique(
                self._items[
                    concat_ranges(self._firsts[key_indices], self._counts[key_indices])
                ]
            )
