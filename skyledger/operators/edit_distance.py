"""Exact Levenshtein similarity join, implemented as an equi-join on signatures shared by similar strings.

Two strings within two edits become equal after deleting at most two characters from each. Strings that share
such a deletion variant are always nearly equal, so the join yields few false positives, even among names with a
long common substring. The number of variants grows quadratically with length, however, so long strings are split
into three segments instead: two edits leave one segment intact, shifted by at most two positions. When many
strings share a segment, it is removed and signatures are generated recursively for the remainder.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, levenshtein

from skyledger.operators.joins import broadcast_or_salted_join
from skyledger.session import shuffle_partitions, materialize

MAX_DISTANCE = 2

_MAX_SHORT_TEXT_LENGTH = 40
_NUM_SEGMENTS = MAX_DISTANCE + 1
# A segment's signature is a hot key if more than this many strings share it on each side of the join.
_MAX_SHARERS = 16


def edit_distance_join(probes_df: DataFrame, targets_df: DataFrame) -> DataFrame:
    """Return the distinct (``probe``, ``target``) pairs within ``MAX_DISTANCE`` edits, with their ``distance``.

    Each input must be a single column of distinct strings. Edits are counted in code points.
    """
    distance = levenshtein("probe", "target", MAX_DISTANCE)
    return (
        candidate_pairs(probes_df, targets_df)
        .withColumn("distance", distance)
        .filter("distance >= 0")
        .distinct()
    )


def candidate_pairs(probes_df: DataFrame, targets_df: DataFrame) -> DataFrame:
    """Return candidate (``probe``, ``target``) pairs, with one row per shared signature."""
    texts_df = (
        probes_df.toDF("text")
        .selectExpr("*", "true AS is_probe")
        .union(targets_df.selectExpr("*", "false"))
    )
    # ``rest`` is the text still to be hashed, and ``signature`` is the hash of the segments already removed.
    texts_df = texts_df.selectExpr(
        "*",
        f"IF(is_probe, {MAX_DISTANCE}, 0) AS slack",
        "text AS rest",
        "0L AS signature",
    )
    level_dfs = []
    while True:
        # Each string explodes into hundreds of signatures, so sizing partitions by bytes would create far too few.
        texts_df = texts_df.repartition(
            shuffle_partitions(probes_df.sparkSession), "text"
        )
        segments_df = _segment_signatures(
            texts_df.filter(f"length(rest) > {_MAX_SHORT_TEXT_LENGTH} - slack")
        )
        level_dfs.append(
            _deletion_signatures(
                texts_df.filter(f"length(rest) <= {_MAX_SHORT_TEXT_LENGTH} + slack")
            )
        )
        counts_df = segments_df.groupBy("signature").agg(
            expr("least(count_if(is_probe), count_if(NOT is_probe)) AS fewer")
        )
        hot_keys_df = materialize(
            counts_df.filter(col("fewer") > _MAX_SHARERS).select("signature")
        )
        if hot_keys_df.isEmpty():
            break
        level_dfs.append(
            broadcast_or_salted_join(
                segments_df, hot_keys_df, ["signature"], "left_anti"
            )
        )
        texts_df = materialize(
            broadcast_or_salted_join(
                segments_df, hot_keys_df, ["signature"], "left_semi"
            ).distinct()
        )

    signatures_df = reduce(DataFrame.unionByName, level_dfs, segments_df)
    probe_signatures_df = signatures_df.filter("is_probe").selectExpr(
        "text AS probe", "signature"
    )
    target_signatures_df = signatures_df.filter("NOT is_probe").selectExpr(
        "text AS target", "signature"
    )
    # Force a sort-merge join: size estimates ignore the rows added by explode and could trigger an unsafe broadcast.
    return probe_signatures_df.join(
        target_signatures_df.hint("merge"), "signature"
    ).select("probe", "target")


def _deletion_signatures(texts_df: DataFrame) -> DataFrame:
    """Hash every variant with up to two characters deleted. Position 0 means no deletion."""
    remainder_sql = "concat(left(rest, first - 1), substr(rest, first + 1, second - first - 1), substr(rest, second + 1))"
    return (
        texts_df.selectExpr("*", "explode(sequence(0, length(rest))) AS second")
        .selectExpr("*", "explode(sequence(0, greatest(second - 1, 0))) AS first")
        .withColumn("signature", expr(f"xxhash64(signature, {remainder_sql})"))
        .select(texts_df.columns)
    )


def _segment_signatures(texts_df: DataFrame) -> DataFrame:
    """Hash and remove each segment, letting the target length and segment offset vary by up to ``slack``."""
    start = f"int(piece * size div {_NUM_SEGMENTS} + shift)"
    end = f"int((piece + 1) * size div {_NUM_SEGMENTS} + shift)"
    signature_sql = (
        f"xxhash64(signature, size, piece, substr(rest, {start} + 1, {end} - {start}))"
    )
    remainder_sql = f"concat(left(rest, {start}), substr(rest, {end} + 1))"
    return (
        texts_df.selectExpr(
            "*", "explode(sequence(length(rest) - slack, length(rest) + slack)) AS size"
        )
        .selectExpr("*", f"explode(sequence(0, {_NUM_SEGMENTS - 1})) AS piece")
        .selectExpr("*", "explode(sequence(-slack, slack)) AS shift")
        .filter(
            f"{start} >= 0 AND abs(shift) + abs(length(rest) - size - shift) <= slack"
        )
        .withColumns({"signature": expr(signature_sql), "rest": expr(remainder_sql)})
        .select(texts_df.columns)
    )
