"""Compare the skew-resistant operators with brute-force results, using skewed data across many partitions."""

import itertools
import math
import random
import statistics
from collections import defaultdict
from datetime import timedelta

import pytest
from pyspark.sql.functions import col

from skyledger.operators import edit_distance, proximity
from skyledger.operators.clipping import clip_outliers
from skyledger.operators.components import connected_components
from skyledger.operators.edit_distance import candidate_pairs, edit_distance_join
from skyledger.operators.grouping import first_per_key
from skyledger.operators.ordered import (
    CHUNK,
    RunningAggregate,
    with_chunk_id,
    number_rows,
    with_running_aggregates,
)
from skyledger.operators.proximity import cluster_by_distance, neighbour_medians
from skyledger.operators.quantiles import median, percentile, with_ranks
from skyledger.operators.runs import find_runs
from skyledger.operators.time_series import trailing_statistics, with_nearest_earlier
from skyledger.session import create_small_dataframe
from tests.comparison import assert_same_rows, collect_rows, count_shuffled_rows
from tests.rows import time_at, session_settings

pytestmark = pytest.mark.usefixtures("many_partitions")

DAY = timedelta(days=1)


def make_series(rng, count):
    keys = rng.choices(["busy", "a", "b", None], [14, 3, 1, 2], k=count)
    ids = rng.sample(range(-count, count), count)
    times = [
        time_at(minutes=15 * rng.randrange(400), microseconds=rng.choice([0, 0, 1]))
        for _ in ids
    ]
    values = rng.choices([None, 0.0, 1.0, 2.5, -4.0], [1, 1, 12, 1, 1], k=count)
    return list(zip(keys, times, ids, values, strict=True))


SERIES = make_series(random.Random(1), 900)


def group_by_key(rows):
    groups = defaultdict(list)
    for key, *rest in rows:
        groups[key].append(tuple(rest))
    return {key: sorted(group) for key, group in groups.items()}


@pytest.fixture
def series(spark):
    return create_small_dataframe(
        spark, SERIES, "key string, time timestamp_ntz, id bigint, value double"
    ).repartition(3)


def test_hot_key_is_split_into_many_chunks(series):
    chunk_sizes_df = (
        with_chunk_id(series, ["key"], ["time", "id"])
        .filter("key = 'busy'")
        .groupBy(CHUNK)
        .count()
    )
    assert max(count for _, count in collect_rows(chunk_sizes_df)) < len(SERIES) / 5


def test_running_aggregates(series):
    aggregates = {
        "sum_so_far": RunningAggregate("sum", "value"),
        "min_to_come": RunningAggregate("min", "value", "from"),
        "overall_sum": RunningAggregate("sum", "value", "whole"),
    }
    expected = []
    for group in group_by_key(SERIES).values():
        for index, (_, row_id, _) in enumerate(group):
            prefix, suffix, all_values = (
                [value for *_, value in frame if value is not None]
                for frame in (group[: index + 1], group[index:], group)
            )
            expected.append(
                (
                    row_id,
                    sum(prefix) if prefix else None,
                    min(suffix, default=None),
                    sum(all_values),
                )
            )
    assert_same_rows(
        with_running_aggregates(series, ["key"], ["time", "id"], aggregates).select(
            "id", *aggregates
        ),
        expected,
    )


def test_rows_are_numbered_without_gaps(series):
    sorted_rows = sorted((time, row_id) for _, time, row_id, _ in SERIES)
    expected = [
        (row_id, row_number)
        for row_number, (_, row_id) in enumerate(sorted_rows, 2**40 + 1)
    ]
    numbered_df, row_count = number_rows(series, ["time", "id"], "number", after=2**40)
    assert_same_rows(numbered_df.select("id", "number"), expected)
    assert row_count == len(SERIES)


def test_first_row_per_key(series):
    expected = [(key, *group[0]) for key, group in group_by_key(SERIES).items()]
    assert_same_rows(first_per_key(series, ["key"], ["time", "id"]), expected)


@pytest.mark.parametrize(
    "state", ["value", "day(time) > 3"], ids=["short runs", "runs over several chunks"]
)
def test_find_runs_groups_consecutive_rows(series, state):
    df = series.selectExpr("key", "time", "id", f"{state} AS state", "id AS peak")
    expected = []
    for key, group in group_by_key(collect_rows(df)).items():
        runs = [
            [row[1] for row in run]
            for _, run in itertools.groupby(group, lambda row: row[2])
        ]
        for ids, next_ids in zip(runs, [*runs[1:], [None]], strict=True):
            if len(ids) >= 3:
                expected.append((key, ids[0], ids[-1], next_ids[0], len(ids), max(ids)))

    def has_same_state(previous, current):
        return previous["state"].eqNullSafe(current["state"])

    runs = find_runs(
        df,
        ["key"],
        ["time", "id"],
        has_same_state,
        keep=col("length") >= 3,
        peaks=["peak"],
    )
    assert_same_rows(
        runs.selectExpr(
            "key", "first.id a", "last.id b", "following.id c", "length", "peak"
        ),
        expected,
    )


def test_exact_quantiles(spark):
    rng = random.Random(2)
    bins = [
        (key, float(rng.randrange(300)), rng.randint(1, 4)) for key, *_ in SERIES
    ] + [("one", 7.0, 1)]
    histogram_df = create_small_dataframe(
        spark,
        [*bins, ("busy", None, 0), ("none", None, 0)],
        "key string, value double, n int",
    )
    expected = [("none", None, None)]
    for key, group in group_by_key(bins).items():
        values = [value for value, count in group for _ in range(count)]
        expected.append(
            (
                key,
                statistics.median(values),
                values[math.ceil(len(values) * 95 / 100) - 1],
            )
        )
    ranked_df = with_ranks(histogram_df, ["key"], "value", "n")
    assert_same_rows(
        ranked_df.groupBy("key").agg(median("value"), percentile("value", 95)), expected
    )


@pytest.mark.parametrize("span", [DAY, timedelta(minutes=105)])
def test_trailing_window_bounds_are_inclusive(series, span):
    expected = []
    for key, group in group_by_key(SERIES).items():
        for end in {time for time, *_ in group}:
            window = [value for time, _, value in group if end - span <= time <= end]
            values = [value for value in window if value is not None]
            stats = (
                (sum(values), min(values), max(values))
                if values
                else (None, None, None)
            )
            expected.append((key, end, len(window), len(values), *stats))
    assert_same_rows(
        trailing_statistics(series, ["key"], "time", "value", span), expected
    )


def test_nearest_earlier_row_breaks_ties_by_time_then_id(series):
    tolerance, expected = timedelta(minutes=30), []
    for group in group_by_key(SERIES).values():
        for time, row_id, _ in group:
            delta, _, nearest_id = min(
                (abs(time - DAY - other), other, other_id)
                for other, other_id, _ in group
            )
            expected.append((row_id, nearest_id if delta <= tolerance else None))
    matched_df = with_nearest_earlier(series, ["key"], "time", "id", DAY, tolerance)
    assert_same_rows(matched_df.selectExpr("id", "match.id AS match_id"), expected)


@pytest.mark.parametrize(
    "max_values_in_one_row", [1000, 5], ids=["in tasks", "in jobs"]
)
def test_sigma_clipping_iterates_until_convergence(spark, max_values_in_one_row):
    groups = {
        "layered": [float(step % 7) for step in range(80)] + [1e2, 1e4, -1e6],
        "steady": [0.1] * 30,
        "far from zero": [1e9 + step for step in range(9)],
        "single": [5.0],
    }
    expected = []
    for key, values in groups.items():
        remaining = values
        for passes in itertools.count():
            mean, stddev = statistics.fmean(remaining), statistics.pstdev(remaining)
            inliers = [
                value for value in remaining if abs(value - mean) <= 3 * stddev + 1e-6
            ]
            if inliers == remaining:
                expected.append(
                    (
                        key,
                        len(values),
                        len(remaining),
                        passes,
                        mean,
                        stddev,
                        min(remaining),
                        max(remaining),
                    )
                )
                break
            remaining = inliers
    df = create_small_dataframe(
        spark,
        [(key, value) for key in groups for value in groups[key]],
        "key string, value double",
    )
    assert_same_rows(
        clip_outliers(df, "key", "value", 3, 1e-6, max_values_in_one_row), expected
    )


def labels_to_components(node_labels):
    return {
        frozenset(nodes)
        for nodes in group_by_key((label, node) for node, label in node_labels).values()
    }


def brute_force_components(nodes, edges):
    labels = {node: node for node in nodes}
    for a, b in edges:
        if labels[a] != labels[b]:
            old_label, new_label = labels[a], labels[b]
            labels = {
                node: new_label if label == old_label else label
                for node, label in labels.items()
            }
    return labels_to_components(labels.items())


def test_connected_components_of_long_path_star_and_isolated_pairs(spark):
    edges = [(node, node + 1) for node in range(200)] + [
        (1000, node) for node in range(1001, 1200)
    ]
    edges += [(5000, 5001), (5001, 5000), (5002, 5003), (5003, 5003)]
    node_labels = collect_rows(
        connected_components(
            create_small_dataframe(
                spark, [*edges, (9, 9), (-1, -1)], "a bigint, b bigint"
            )
        )
    )
    assert labels_to_components(node_labels) == brute_force_components(
        {node for edge in edges for node in edge}, edges
    )
    assert len(node_labels) == len(dict(node_labels))


@pytest.mark.parametrize("links_per_batch", ["1", "10000"])
def test_connected_components_of_sparse_random_graph_with_struct_nodes(
    spark, links_per_batch
):
    rng = random.Random(5)
    nodes = [
        (name, number)
        for name in ("", "Äsh", None)
        for number in (None, 2**62, *range(2**62 + 1, 2**62 + 300))
    ]
    edges = [tuple(rng.sample(nodes, 2)) for _ in range(700)]
    node_type = "struct<name: string, number: bigint>"
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": links_per_batch}
    ):
        node_labels = connected_components(
            create_small_dataframe(spark, edges, f"a {node_type}, b {node_type}")
        ).collect()
    node_ids = {node: index for index, node in enumerate(nodes)}
    indexed_edges = [(node_ids[a], node_ids[b]) for a, b in edges]
    expected = brute_force_components(
        {node_id for edge in indexed_edges for node_id in edge}, indexed_edges
    )
    assert (
        labels_to_components(
            [(node_ids[node], node_ids[label]) for node, label in node_labels]
        )
        == expected
    )


def scatter(rng, count, latitude, longitude, max_degrees):
    for _ in range(count):
        lat_offset = rng.uniform(-max_degrees, max_degrees)
        lon_offset = rng.uniform(-max_degrees, max_degrees)
        yield min(90.0, latitude + lat_offset), (
            longitude + lon_offset + 180
        ) % 360 - 180


def find_nearby_pairs(positions):
    def haversine_km(a, b):
        (lat_a, lon_a), (lat_b, lon_b) = map(math.radians, a), map(math.radians, b)
        lon_term = (
            math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_a - lon_b) / 2) ** 2
        )
        return (
            2
            * 6371
            * math.asin(
                math.sqrt(min(1, math.sin((lat_a - lat_b) / 2) ** 2 + lon_term))
            )
        )

    return [
        (a, b)
        for (a, p), (b, q) in itertools.product(enumerate(positions), repeat=2)
        if haversine_km(p, q) <= 50
    ]


def make_points_df(spark, positions):
    rows = [(index, *position) for index, position in enumerate(positions)]
    return create_small_dataframe(
        spark, rows, "id bigint, latitude double, longitude double"
    )


@pytest.fixture(scope="module")
def positions():
    rng = random.Random(3)
    polar_points = [(rng.uniform(89, 90), rng.uniform(-180, 180)) for _ in range(15)]
    dense_cluster = [*scatter(rng, 600, 40, 10, 0.01), *scatter(rng, 60, 40, 10, 0.6)]
    return [
        *scatter(rng, 80, 0, 180, 2),
        *polar_points,
        *dense_cluster,
        (-30.0, 20.0),
        (-30.0, 20.0),
    ]


@pytest.fixture
def small_slices(monkeypatch):
    monkeypatch.setattr(proximity, "POINTS_PER_SLICE", 8)
    monkeypatch.setattr(proximity, "VALUES_PER_TASK", 200)


def test_neighbour_medians_use_all_other_points_within_radius(
    spark, positions, small_slices
):
    rng = random.Random(5)
    nearby = group_by_key(find_nearby_pairs(positions))
    keys = itertools.product(range(len(positions)), range(-2, 3))
    values = {key: float(rng.randrange(30)) for key in keys if rng.random() < 0.8}
    expected = []
    for (point, step), value in values.items():
        others = [
            values[other, step]
            for (other,) in nearby[point]
            if other != point and (other, step) in values
        ]
        expected.append(
            (
                point,
                step,
                value,
                len(others),
                statistics.median(others) if others else None,
            )
        )
    series_df = create_small_dataframe(
        spark, [row[:3] for row in expected], "id bigint, step bigint, value double"
    )
    assert_same_rows(
        neighbour_medians(make_points_df(spark, positions), series_df, 50), expected
    )


def test_shuffle_size_scales_linearly_with_points_in_wide_cluster(spark):
    def measure_shuffle(num_points):
        points_df = spark.range(num_points).selectExpr(
            "id", "50 + rand(1) AS latitude", "8 + rand(2) AS longitude"
        )
        series_df = points_df.selectExpr(
            "id", "explode(array(0L, 1L)) AS step", "double(id) AS value"
        )
        return count_shuffled_rows(neighbour_medians(points_df, series_df, 50))

    assert measure_shuffle(2_000) < 2.2 * measure_shuffle(1_000)


def test_distance_clusters_do_not_span_keys(spark, positions, small_slices):
    points_df = make_points_df(spark, positions).withColumn("day", col("id") < 60)
    node_labels = [
        (point, str(label))
        for _, point, label in collect_rows(cluster_by_distance(points_df, ["day"], 50))
    ]
    edges = [(a, b) for a, b in find_nearby_pairs(positions) if (a < 60) == (b < 60)]
    assert labels_to_components(node_labels) == brute_force_components(
        range(len(positions)), edges
    )


def levenshtein(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        previous, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(previous[j] + 1, row[-1] + 1, previous[j - 1] + (x != y)))
    return row[-1]


@pytest.mark.parametrize("max_sharers", [16, 0])
def test_edit_distance_join_finds_all_matches_at_any_length(
    spark, monkeypatch, max_sharers
):
    monkeypatch.setattr(edit_distance, "_MAX_SHARERS", max_sharers)
    rng, alphabet = random.Random(4), "abé🌧"

    def apply_random_edits(text):
        for _ in range(rng.randrange(4)):
            index = rng.randrange(len(text) + 1)
            text = (
                text[:index]
                + rng.choice(["", "", *alphabet])
                + text[index + rng.randrange(2) :]
            )
        return text

    lengths = [0, 1, 2, 3, 5, 38, 39, 40, 41, 42, 43, 70] * 2
    targets = sorted({"".join(rng.choices(alphabet, k=length)) for length in lengths})
    probes = {apply_random_edits(target) for target in targets for _ in range(25)}
    expected = [
        (probe, target, distance)
        for probe, target in itertools.product(probes, targets)
        if abs(len(probe) - len(target)) <= 2
        and (distance := levenshtein(probe, target)) <= 2
    ]
    input_dfs = [
        create_small_dataframe(spark, [(text,) for text in texts], "text string")
        for texts in (probes, targets)
    ]
    assert_same_rows(edit_distance_join(*input_dfs), expected)


def test_long_names_with_common_prefix_yield_few_candidates(spark):
    def make_names_df(start):
        return spark.range(start, start + 4_000).selectExpr(
            "'municipal weather station ' || left(md5(string(id)), 20)"
        )

    pairs = collect_rows(candidate_pairs(make_names_df(0), make_names_df(3_990)))
    # Deduplicate: each of the ten names in both inputs matches once per signature, about 500 times.
    assert len({probe for probe, target in pairs if probe == target}) == 10
    assert sum(probe != target for probe, target in pairs) < 4_000
