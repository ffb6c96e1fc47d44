"""Split large candidate groups by their rarest shingles (prefix filtering; Xiao et al., WWW 2008).

Documents that share a long passage collide in MinHash buckets without being near-duplicates, and comparing all pairs
would take quadratic time. With shingles globally ordered rarest first, two similar sets must share one in a short
prefix of each. Matching only on prefixes retains every similar pair and avoids grouping on the shared passage alone.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_xor,
    col,
    count,
    desc,
    explode,
    xxhash64,
)

from skyledger.llm.banding import Candidates, build_candidate_groups
from skyledger.operators.joins import salted_join
from skyledger.session import pickle_module_by_value, materialize

pickle_module_by_value(__name__)


def split_candidate_group(shingle_sets: DataFrame, threshold_pct: int) -> Candidates:
    """Group sets (``node``, ``n_shingles``, ``shingles``) to cover all pairs with Jaccard similarity >= ``threshold_pct``%."""
    suffix_window = Window.partitionBy("node").orderBy(desc("uses"), "bucket")
    with_suffix_sizes = _group_shared_shingles(shingle_sets).withColumns(
        {
            "rest": F.sum("weight").over(suffix_window),
            "popularity": F.sum(col("uses") * col("weight")).over(
                Window.partitionBy("node")
            )
            / col("n_shingles"),
        }
    )
    prefixes = materialize(
        with_suffix_sizes.filter(f"100 * rest >= {threshold_pct} * n_shingles").drop(
            "uses", "weight"
        )
    )

    # Positional filter: the suffix from the first shared group bounds the overlap; earlier shingles only add to the union.
    min_offsets = prefixes.groupBy("bucket").agg(
        F.min(col("n_shingles") - col("rest")).alias("earliest")
    )
    candidate_entries = salted_join(prefixes, min_offsets, ["bucket"]).filter(
        f"100 * rest >= {threshold_pct} * (n_shingles + earliest)"
    )
    return build_candidate_groups(
        candidate_entries.select("bucket", "node", "popularity")
    )


def _group_shared_shingles(shingle_sets: DataFrame) -> DataFrame:
    """Group each set's shared shingles by the exact sets that contain them. ``weight`` is the group's shingle count."""

    def unpack_shingles(packed: pa.Array) -> pa.Array:
        return pa.array(
            [
                np.frombuffer(shingle_bytes, np.int64)
                for shingle_bytes in packed.to_pylist()
            ],
            pa.list_(pa.int64()),
        )

    shingle = explode(arrow_udf(unpack_shingles, "array<bigint>")("shingles"))
    node_shingles = shingle_sets.select("node", "n_shingles", shingle.alias("shingle"))
    shingle_stats = node_shingles.groupBy("shingle").agg(
        count("*").alias("uses"), bit_xor(xxhash64("node")).alias("bucket")
    )
    shared_shingles = salted_join(
        node_shingles, shingle_stats.filter("uses > 1"), ["shingle"]
    )
    return shared_shingles.groupBy("node", "n_shingles", "bucket", "uses").agg(
        count("*").alias("weight")
    )
