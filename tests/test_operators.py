"""Tests for skew-tolerant operators against brute-force results. Low thresholds force splitting on small inputs."""

from collections import Counter
from decimal import Decimal
from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support.plans import get_final_plan
from tests.support.rows import assert_rows, create_df
from tracklake.operators import graph, set_overlap, skew
from tracklake.operators.ordered import (
    RunningAggregate,
    previous_row,
    row_count,
    with_island_start,
    with_running_aggregates,
)
from tracklake.operators.skew import tiled_join, with_group_aggregates
from tracklake.operators.survivors import deduplicate_by_max, deduplicate_by_min
from tracklake.plans.collaboration import build_artist_graph
from tracklake.queries.playlists import artist_influence_rank
from tracklake.schema import LONG, PLAYLIST_SNAPSHOTS, STRING, build_struct
from tracklake.sources.scratch import materialize
from tracklake.sources.warehouse import read_tables

KEYED_SCHEMA = build_struct(key=STRING, at=LONG, value=LONG)
PAIR_SCHEMA = build_struct(owner=LONG, element=LONG)

# Three components: a hub with a chain attached to one spoke, a triangle, and an isolated node.
HUB_EDGES = [(0, spoke) for spoke in range(1, 30)]
CHAIN_EDGES = [(node, node + 1) for node in range(29, 39)]
GRAPH_EDGES = [*HUB_EDGES, *CHAIN_EDGES, (50, 51), (51, 52), (52, 50), (60, 60)]


@pytest.fixture(scope="module")
def keyed_rows():
    rng = Random(1)
    return [
        (rng.choice("aaabc"), position, rng.randrange(9))
        for position in rng.sample(range(1000), 120)
    ]


@pytest.fixture(scope="module")
def links(spark):
    return materialize(
        graph.build_undirected_graph(create_df(spark, PAIR_SCHEMA, GRAPH_EDGES))
    )


@pytest.fixture(scope="module")
def sets():
    """Generate sets with many duplicates and near-duplicates, nearly all containing the element 0."""
    rng = Random(1)
    base_sets = [{0, *rng.sample(range(30), rng.randrange(9))} for _ in range(15)]
    return [
        rng.choice(base_sets) ^ set(rng.sample(range(30), rng.randrange(3)))
        for _ in range(70)
    ]


def exact_page_rank(edges_df) -> dict:
    edges = [
        (node, neighbour) for node, neighbour in edges_df.collect() if node != neighbour
    ]
    node_indices = {
        node: index for index, node in enumerate(sorted({node for node, _ in edges}))
    }
    degrees = Counter(node for node, _ in edges)
    transition_matrix = np.zeros((len(node_indices), len(node_indices)))
    for node, neighbour in edges:
        transition_matrix[node_indices[neighbour], node_indices[node]] = (
            1 / degrees[node]
        )
    scores = np.linalg.solve(
        np.eye(len(node_indices)) - 0.85 * transition_matrix,
        np.full(len(node_indices), 0.15),
    )
    return {
        (node, degrees[node]): scores[index] / len(node_indices)
        for node, index in node_indices.items()
    }


def test_deduplication_keeps_whole_rows_regardless_of_partitioning(spark):
    df = create_df(
        spark,
        KEYED_SCHEMA,
        [("a", 1, 9), ("a", 2, None), ("a", None, 5), ("a", 1, None), (None, 1, 1)] * 2,
    )
    for partitioned_df in (df.coalesce(1), df.repartition(7)):
        assert_rows(
            deduplicate_by_max(partitioned_df, ["key"], ["at", "value"]),
            [("a", 2, None), (None, 1, 1)],
        )
        assert_rows(
            deduplicate_by_min(partitioned_df, ["key"], ["at", "value"]),
            [("a", 1, 9), (None, 1, 1)],
        )


@pytest.mark.parametrize("block_width", [1, 70, 1000])
def test_running_aggregates_are_independent_of_block_width(
    spark, keyed_rows, block_width
):
    df = create_df(spark, KEYED_SCHEMA, keyed_rows).withColumn(
        "block", F.floor(F.col("at") / block_width)
    )
    following_sum = RunningAggregate(F.sum, F.col("value"), after=True)
    result = with_running_aggregates(
        df,
        ["key"],
        "block",
        ["at"],
        earlier=row_count(),
        before=previous_row("at"),
        rest=following_sum,
    )

    def compute_expected_row(key, position, _):
        preceding_positions = [
            row[1] for row in keyed_rows if row[0] == key and row[1] < position
        ]
        following_values = [
            row[2] for row in keyed_rows if row[0] == key and row[1] > position
        ]
        return (
            position,
            len(preceding_positions) or None,
            max(preceding_positions, default=None),
            sum(following_values) if following_values else None,
        )

    assert_rows(
        result.select("at", "earlier", "before.at", "rest"),
        [compute_expected_row(*row) for row in keyed_rows],
    )


def test_island_extends_to_maximum_interval_end(spark):
    intervals = create_df(
        spark, build_struct(start=LONG, end=LONG), [(0, 10), (2, 3), (12, 12), (15, 16)]
    )
    islands = with_island_start(
        intervals.withColumn("key", F.lit(1)), ["key"], "start", "end", F.lit(2)
    )
    assert_rows(
        islands.select("start", "chain_start"), [(0, 0), (2, 0), (12, 0), (15, 15)]
    )


def test_group_aggregates_are_added_to_every_row(spark, keyed_rows):
    group_sizes = Counter(key for key, _, _ in keyed_rows)
    result = with_group_aggregates(
        create_df(spark, KEYED_SCHEMA, keyed_rows),
        ["key"],
        "at",
        size=(F.sum, F.lit(1)),
    )
    assert_rows(result, [(*row, group_sizes[row[0]]) for row in keyed_rows])


def test_tiled_join_returns_each_pair_once(spark, keyed_rows):
    df = with_group_aggregates(
        create_df(spark, KEYED_SCHEMA, keyed_rows),
        ["key"],
        "at",
        size=(F.sum, F.lit(1)),
    )
    left_df, right_df = (
        df.select("key", "size", F.col("at").alias(name)) for name in ("left", "right")
    )
    expected = [
        (left[1], right[1])
        for left in keyed_rows
        for right in keyed_rows
        if left[0] == right[0]
    ]
    assert_rows(
        tiled_join(
            left_df, right_df, "key", "size", ("left", "right"), tile_rows=25
        ).drop("key"),
        expected,
    )


def brute_force_overlaps(sets, predicate) -> list[tuple]:
    pairs = combinations(enumerate(sets), 2)
    return [
        (a, b, len(left & right), len(left), len(right))
        for (a, left), (b, right) in pairs
        if predicate(left, right)
    ]


def members(spark, sets):
    return create_df(
        spark,
        PAIR_SCHEMA,
        [
            (set_id, element)
            for set_id, elements in enumerate(sets)
            for element in elements
        ],
    )


def test_overlapping_pairs_match_brute_force(spark, sets):
    expected = brute_force_overlaps(sets, lambda left, right: len(left & right) >= 2)
    assert_rows(set_overlap.find_overlapping_pairs(members(spark, sets)), expected)


@pytest.mark.parametrize("threshold", [1 / 3, 0.8])
def test_finds_all_pairs_meeting_jaccard_threshold(spark, sets, monkeypatch, threshold):
    monkeypatch.setattr(set_overlap, "ELEMENTS_PER_TASK", 4)
    expected = brute_force_overlaps(
        sets,
        lambda left, right: left and len(left & right) / len(left | right) >= threshold,
    )
    assert_rows(
        set_overlap.find_similar_pairs(members(spark, sets), threshold), expected
    )


@pytest.mark.parametrize(
    "few_holders", [0, 10, 100], ids=["by group", "both ways", "directly"]
)
def test_weighted_overlap_pairs_are_found_once_and_only_within_groups(
    spark, sets, monkeypatch, few_holders
):
    monkeypatch.setattr(set_overlap, "ELEMENTS_PER_TASK", 4)
    monkeypatch.setattr(set_overlap, "FEW_HOLDERS", few_holders)
    rng = Random(2)
    frequencies = Counter(element for elements in sets for element in elements)
    weights = [
        {element: Decimal(rng.randrange(11)) / 10 for element in elements}
        for elements in sets
    ]
    groups = [set(rng.sample(range(6), rng.randrange(4))) for _ in sets]
    scored_pairs = [
        (
            a,
            b,
            sum(
                min(weights[a][element], weights[b][element])
                for element in sets[a] & sets[b]
            ),
            len(sets[a] & sets[b]),
        )
        for a, b in combinations(range(len(sets)), 2)
        if groups[a] & groups[b]
    ]

    rows = [
        (set_id, element, set_weights[element], frequencies[element], len(set_weights))
        for set_id, set_weights in enumerate(weights)
        for element in set_weights
    ]
    weighted_df = spark.createDataFrame(
        rows, "owner long, element long, weight decimal(9,6), holders long, size long"
    )
    result = set_overlap.find_weighted_overlap_pairs(
        weighted_df,
        members(spark, groups).toDF("owner", "group"),
        1,
        F.count("element"),
    )
    assert sorted(result.collect()) == [pair for pair in scored_pairs if pair[2] >= 1]


def test_connected_components(links):
    expected = [
        *((node, 0, 40) for node in range(40)),
        *((node, 50, 3) for node in (50, 51, 52)),
        (60, 60, 1),
    ]
    assert_rows(graph.connected_components(links), expected)


@pytest.mark.parametrize("links_per_shard", [8, 40], ids=["hub in shards", "hub whole"])
def test_hop_counts_through_hub_to_end_of_chain(spark, links, links_per_shard):
    hops = graph.compute_hop_counts(
        links, create_df(spark, build_struct(node=LONG), [(1,)]), links_per_shard
    )
    assert_rows(
        hops,
        [(1, 0), (0, 1), *((node, 2 + max(node - 29, 0)) for node in range(2, 40))],
    )


def test_page_rank_with_sharded_hub_is_within_tolerance(links):
    scores = {
        (node, degree): score
        for node, degree, score in graph.page_rank(links, links_per_shard=8).collect()
    }
    assert scores == pytest.approx(exact_page_rank(links), rel=0.005)


def test_artist_influence_matches_page_rank_of_collaboration_graph(spark, data_dir):
    scores = {
        (node, degree): score
        for node, degree, score in artist_influence_rank(spark, data_dir).collect()
    }
    collaborations = build_artist_graph(
        *read_tables(spark, data_dir, PLAYLIST_SNAPSHOTS)
    )
    assert scores == pytest.approx(exact_page_rank(collaborations), rel=0.005)


@pytest.mark.parametrize(
    ("hot_rows", "has_hot_group"), [(20, True), (100, True), (20_000, False)]
)
def test_sparse_group_aggregates_are_exact_for_any_hot_key_threshold(
    spark, monkeypatch, hot_rows, has_hot_group
):
    monkeypatch.setattr(skew, "HOT_GROUP_ROWS", hot_rows)
    group_sizes = {"hot": 1000, "warm": 100, "pair": 2, "alone": 1}
    rows = [
        (key, position, size + position)
        for key, size in group_sizes.items()
        for position in range(size)
    ]
    result = skew.with_sparse_group_aggregates(
        create_df(spark, KEYED_SCHEMA, rows),
        ["key"],
        size=F.count("*"),
        least=F.min("value"),
    )
    assert_rows(
        result, [(*row, group_sizes[row[0]], group_sizes[row[0]]) for row in rows]
    )
    assert ("Broadcast" in get_final_plan(result)) == has_hot_group
