"""Tests for near-duplicate grouping, checked against a brute-force pairwise comparison."""

import itertools
import random
import re
from collections import defaultdict

import numpy as np
import pytest

from skyledger.llm import queries, verification
from skyledger.llm.banding import BandingConfig, find_candidates
from skyledger.llm.crowds import split_candidate_group
from skyledger.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from skyledger.session import create_small_dataframe
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpus import generate_text, stored_rows, table


def brute_force_groups(rows, width, percent):
    tokenized = [
        re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        for _, text in rows
    ]
    shingle_sets = [
        {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }
        for words in tokenized
    ]
    groups = [{i} for i in range(len(rows))]
    for a, b in itertools.combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            groups[a] |= groups[b]
            for member in groups[b]:
                groups[member] = groups[a]
    min_ids = [
        min({rows[member][0] for member in group} - {None}, default=None)
        for group in groups
    ]
    return [
        (row[0], len(shingles), min_id, row[0] == min_id)
        for row, shingles, min_id in zip(rows, shingle_sets, min_ids, strict=True)
    ]


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = generate_text(rng, 1)
    return " ".join(words)


def test_components_match_brute_force(spark, corpus_dir):
    expected = brute_force_groups(
        stored_rows(corpus_dir, "documents"), width=3, percent=85
    )
    assert_same_rows(queries.near_duplicate_components(spark, corpus_dir), expected)


def test_dense_clusters_chains_and_shared_passages_match_brute_force_with_small_tiles(
    spark, many_partitions
):
    rng = random.Random(5)
    base_text = generate_text(rng, 120)
    passage = generate_text(rng, 80)
    unique_words = [f"w{i}" for i in range(24)]
    texts = [apply_random_edits(rng, base_text, rng.randrange(6)) for _ in range(250)]
    texts += itertools.accumulate(
        range(80),
        lambda text, _: apply_random_edits(rng, text, 2),
        initial=generate_text(rng, 120),
    )
    texts += [f"{passage} {generate_text(rng, rng.randint(4, 40))}" for _ in range(120)]
    # Sharing 16 of 20 shingles exactly meets the Jaccard threshold; 12 of 16 falls below it.
    texts += [" ".join(unique_words[:size]) for size in (24, 20, 16)]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    groups_df = find_near_duplicate_groups(
        table(spark, "documents", rows), SimilarityConfig(tile_shingles=2**13)
    )
    assert_same_rows(groups_df, brute_force_groups(rows, width=5, percent=80))


@pytest.mark.parametrize(
    ("words", "tile_shingles"), [(280_000, verification.TILE_SHINGLES), (6_000, 2**10)]
)
def test_groups_near_duplicates_larger_than_one_tile(spark, words, tile_shingles):
    rng = random.Random(19)
    text = generate_text(rng, words)
    rows = list(
        enumerate([text, apply_random_edits(rng, text, 20), generate_text(rng, 50)])
    )
    expected = brute_force_groups(rows, width=5, percent=80)
    assert all(
        num_shingles > tile_shingles and component_id == 0
        for _, num_shingles, component_id, _ in expected[:2]
    )
    groups_df = find_near_duplicate_groups(
        table(spark, "documents", rows), SimilarityConfig(tile_shingles=tile_shingles)
    )
    assert_same_rows(groups_df, expected)


def test_tile_count_is_linear_for_dissimilar_documents_sharing_a_passage(
    spark, monkeypatch
):
    rng = random.Random(17)
    tile_counts = []
    original_links_in_tiles = verification._links_in_tiles
    passage = generate_text(rng, 100)
    texts = [
        f"{passage} {generate_text(rng, rng.randint(16, 30))}" for _ in range(1_000)
    ]
    rows = list(enumerate(texts + [f"{text} more" for text in texts[:200]]))

    def spy_links_in_tiles(candidates_df, grids_df, percent):
        tile_counts.extend(row.rows * row.columns for row in grids_df.collect())
        return original_links_in_tiles(candidates_df, grids_df, percent)

    monkeypatch.setattr(verification, "_links_in_tiles", spy_links_in_tiles)
    groups_df = find_near_duplicate_groups(
        table(spark, "documents", rows), SimilarityConfig(tile_shingles=2**12)
    )
    assert_same_rows(groups_df, brute_force_groups(rows, width=5, percent=80))
    assert sum(tile_counts) < len(rows) / 2


def test_split_candidate_group_covers_every_similar_pair(spark):
    rng = random.Random(18)
    sets = [set(rng.sample(range(24), rng.randint(16, 22))) for _ in range(300)]
    sets = [
        shingles | {100 * (node + 1) + i for i in range(rng.randrange(6))}
        for node, shingles in enumerate(sets)
    ]
    # Sharing 16 of 20 shingles exactly meets the threshold, whether the other four are in one set or split across both.
    sets += [
        set(range(-20, 0)),
        set(range(-16, 0)),
        set(range(-50, -32)),
        set(range(-48, -30)),
    ]
    rows = [
        (node, len(shingles), np.array(sorted(shingles)).tobytes())
        for node, shingles in enumerate(sets)
    ]
    members_df, neighbours_df = split_candidate_group(
        create_small_dataframe(
            spark, rows, "node long, n_shingles long, shingles binary"
        ),
        80,
    )
    anchors = dict(collect_rows(members_df))
    anchor_pairs = set(map(frozenset, collect_rows(neighbours_df)))
    pairs = itertools.combinations(range(len(sets)), 2)
    similar_pairs = [
        (a, b)
        for a, b in pairs
        if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    ]
    assert len(similar_pairs) > 100 and len(anchors) < len(sets)
    assert all(
        anchors[a] == anchors[b] or frozenset((anchors[a], anchors[b])) in anchor_pairs
        for a, b in similar_pairs
    )


def test_drop_near_duplicates_keeps_one_row_per_group_and_input_columns(spark):
    rng = random.Random(6)
    text = generate_text(rng, 200)
    other_text = generate_text(rng, 50)
    rows = [
        (4, text),
        (4, text),
        (9, apply_random_edits(rng, text, 1)),
        (None, text),
        (9, other_text),
        (5, None),
        (6, ""),
        (7, ""),
    ]
    docs_df = table(spark, "documents", rows)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_same_rows(
        deduped_df,
        table(
            spark,
            "documents",
            [(4, text), (9, other_text), (5, None), (6, ""), (7, "")],
        ),
    )


@pytest.mark.parametrize("shared", [40, 60, 80])
def test_collision_rate_matches_tensored_lsh_probability(shared):
    rng = np.random.default_rng(7)
    banding = BandingConfig(halves=4, rows=4)
    unions = rng.integers(2**64, size=(3_000, 100), dtype=np.uint64)
    key_matches = banding.half_keys(list(unions)) == banding.half_keys(
        list(unions[:, :shared])
    )
    collisions = key_matches[:, :4].any(axis=1) & key_matches[:, 4:].any(axis=1)
    assert collisions.mean() == pytest.approx(
        (1 - (1 - (shared / 100) ** 4) ** 4) ** 2, abs=0.03
    )


def test_candidates_cover_every_pair_sharing_left_and_right_half_keys(spark):
    rng = random.Random(8)
    keys = [[100 * i + rng.randrange(25) for i in range(4)] for _ in range(300)]
    members_df, neighbours_df = find_candidates(
        create_small_dataframe(
            spark, list(enumerate(keys)), "node long, half_keys array<long>"
        )
    )
    anchors = dict(collect_rows(members_df))
    anchor_pairs = set(map(frozenset, collect_rows(neighbours_df)))
    buckets = defaultdict(list)
    for node, half_keys in enumerate(keys):
        for bucket in itertools.product(half_keys[:2], half_keys[2:]):
            buckets[bucket].append(node)
    pairs = [
        pair for nodes in buckets.values() for pair in itertools.combinations(nodes, 2)
    ]
    assert set(anchors) == set(itertools.chain(*pairs))
    assert all(
        anchors[a] == anchors[b] or frozenset((anchors[a], anchors[b])) in anchor_pairs
        for a, b in pairs
    )
