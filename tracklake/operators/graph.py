"""Undirected graph algorithms implemented with joins and aggregations.

A graph is a DataFrame of distinct (`node`, `neighbour`) rows containing every edge in both directions
and a self-loop for every node. Each pass is materialized in the shared scratch folder to truncate
lineage, so losing an executor costs at most one pass. There is no limit on the number of passes.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import reduce
from itertools import count, islice

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklake.operators.combine import union_all
from tracklake.operators.skew import explode_salts, salt, get_shuffle_partitions
from tracklake.sources.scratch import cached, materialize, materialize_with_metrics

# Nodes above this degree have their edges sharded across multiple tasks.
EDGES_PER_SHARD = 200_000

_HOPS_PER_PASS = 4
_RANK_STEPS_PER_PASS = 4


def build_undirected_graph(pairs: DataFrame) -> DataFrame:
    """Build an undirected graph with self-loops from a two-column edge list."""
    endpoints = F.array(*pairs.columns)
    return pairs.select(
        F.explode(endpoints).alias("node"), F.explode(endpoints).alias("neighbour")
    ).distinct()


def compute_degrees(edges: DataFrame) -> DataFrame:
    """Return each `node` and its `degree`, excluding the self-loop."""
    return edges.groupBy("node").agg((F.count("*") - 1).alias("degree"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` with its `component` (the minimum node id in the component) and `component_size`.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node merges into the neighbour with
    the smallest hash, which shrinks the graph by a constant factor, even for long chains. Each ordering is used
    for two passes, enough to collapse a star of any size. The first ordering uses node ids instead of hashes.
    """
    label_mappings = []
    for step in count():
        min_rank = F.least(
            F.min(_build_node_rank("neighbour", step // 2)),
            _build_node_rank("node", step // 2),
        )
        label_mappings.append(
            materialize(edges.groupBy("node").agg(min_rank["node"].alias("label")))
        )
        edges, metrics = materialize_with_metrics(
            _contract_edges(edges, label_mappings[-1]), links=F.count("*")
        )
        if not metrics["links"]:
            break

    labels = materialize(reduce(_compose_labels, reversed(label_mappings)))
    components = labels.groupBy("label").agg(
        F.min("node").alias("component"), F.count("*").alias("component_size")
    )
    return labels.join(materialize(components), "label").drop("label")


def compute_hop_counts(
    edges: DataFrame, source_nodes: DataFrame, links_per_shard: int = EDGES_PER_SHARD
) -> DataFrame:
    """Return each reachable `node` with `hops`, its shortest distance to any node in `source_nodes`.

    Runs a breadth-first search that carries only the last two levels between passes, since in an
    undirected graph no edge can lead to an earlier level.
    """
    hops = F.col("hops")
    recent_levels = source_nodes.select(
        "node", F.lit(0).alias("hops"), F.lit(True).alias("is_new")
    )
    visited = [recent_levels]
    with _prepare_edge_join(edges, links_per_shard) as join_edges:
        for depth in count(0, _HOPS_PER_PASS):
            for _ in range(_HOPS_PER_PASS):
                recent_levels = _run_bfs_step(join_edges(recent_levels))
            recent_levels, metrics = materialize_with_metrics(
                recent_levels, deepest=F.max(hops)
            )
            visited.append(recent_levels.filter(hops > depth))
            if metrics["deepest"] != depth + _HOPS_PER_PASS:
                return union_all(visited).drop("is_new")
            recent_levels = recent_levels.filter(hops >= metrics["deepest"] - 1)


def page_rank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 0.005,
    links_per_shard: int = EDGES_PER_SHARD,
) -> DataFrame:
    """Return `node`, `degree` and PageRank `score` for non-isolated nodes, with relative error below `tolerance`.

    A random walk on an undirected graph has real eigenvalues, so Chebyshev acceleration applies and needs
    about a third as many steps as power iteration. The degree vector is a fixed point of the walk, so a
    residual of at most r * degree bounds the error by r * degree / (1 - damping). Iteration stops once
    this bound guarantees the tolerance for every node.
    """
    degree, score = F.col("degree"), F.col("score")
    state = (
        compute_degrees(edges)
        .filter(degree > 0)
        .withColumns({"score": F.lit(1.0), "last_score": F.lit(1.0)})
    )
    weights = _generate_chebyshev_weights(damping)
    with _prepare_edge_join(edges, links_per_shard) as join_edges:
        while True:
            for weight in islice(weights, _RANK_STEPS_PER_PASS):
                state = _run_page_rank_step(join_edges(state), damping, weight)
            state, metrics = materialize_with_metrics(
                state,
                nodes=F.count("*"),
                residual=F.max(F.abs(F.col("walked") - F.col("last_score")) / degree),
                least_share=F.min(F.col("walked") / degree),
            )
            if not metrics["nodes"]:
                return state.select("node", degree, score)
            error_bound = damping * metrics["residual"] / (1 - damping)
            if error_bound <= tolerance * (metrics["least_share"] - error_bound):
                return state.select(
                    "node", degree, (F.col("walked") / metrics["nodes"]).alias("score")
                )


@contextmanager
def _prepare_edge_join(
    edges: DataFrame, links_per_shard: int
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that joins a DataFrame to the edges on `node`, shuffling the edges only once.

    The edges of a hub are split into shards, and the hub's row is replicated to each shard. A graph that
    fits in one shard is not worth pre-partitioning and uses a plain join.
    """
    if edges.count() <= links_per_shard:
        yield lambda df: df.join(edges, "node")
        return

    hubs, metrics = materialize_with_metrics(
        compute_degrees(edges)
        .filter(F.col("degree") > links_per_shard)
        .select("node", F.ceil(F.col("degree") / links_per_shard).alias("shards")),
        hubs=F.count("*"),
    )
    join_key = ["node", "shard"] if metrics["hubs"] else ["node"]
    num_shards = F.coalesce("shards", F.lit(1))

    def with_shard(df: DataFrame, shard: Column) -> DataFrame:
        return (
            df.join(hubs, "node", "left").withColumn("shard", shard).drop("shards")
            if metrics["hubs"]
            else df
        )

    partitioned_edges = with_shard(edges, salt("neighbour", num_shards)).repartition(
        get_shuffle_partitions(edges), *join_key
    )
    with cached(partitioned_edges.sortWithinPartitions(*join_key)) as cached_edges:
        # Populate the cache first; until then, the planner cannot see its partitioning.
        cached_edges.count()
        yield lambda df: with_shard(df, explode_salts(num_shards)).join(
            cached_edges.hint("merge"), join_key
        )


def _build_node_rank(column: str, seed: int) -> Column:
    rank = F.xxhash64(F.lit(seed), column) if seed else F.lit(0)
    return F.struct(rank.alias("rank"), F.col(column).alias("node"))


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace each endpoint with its label, dropping self-loops and duplicate edges."""
    source_labelled_edges = edges.join(labels, "node").select(
        F.col("label").alias("source"), F.col("neighbour").alias("node")
    )
    cross_label_edges = source_labelled_edges.join(labels, "node").filter(
        F.col("source") != F.col("label")
    )
    return cross_label_edges.select(
        F.col("source").alias("node"), F.col("label").alias("neighbour")
    ).distinct()


def _compose_labels(later: DataFrame, earlier: DataFrame) -> DataFrame:
    final_labels = later.toDF("label", "final")
    return earlier.join(final_labels, "label", "left").select(
        "node", F.coalesce("final", "label").alias("label")
    )


def _run_bfs_step(messages: DataFrame) -> DataFrame:
    """Expand the frontier by one hop, retaining visited nodes through their self-loops."""
    is_self_loop = F.col("node") == F.col("neighbour")
    hops = F.col("hops")
    return (
        messages.filter(is_self_loop | F.col("is_new"))
        .groupBy(F.col("neighbour").alias("node"))
        .agg(
            F.min(F.when(is_self_loop, hops).otherwise(hops + 1)).alias("hops"),
            (~F.bool_or(is_self_loop)).alias("is_new"),
        )
    )


def _generate_chebyshev_weights(spectral_radius: float) -> Iterator[float]:
    yield 1.0
    weight = 2.0
    while True:
        weight = 1 / (1 - spectral_radius**2 * weight / 4)
        yield weight


def _run_page_rank_step(
    messages: DataFrame, damping: float, weight: float
) -> DataFrame:
    """Run one PageRank iteration on scores scaled to a mean of 1. Self-loops carry each node's previous state."""
    is_self_loop = F.col("node") == F.col("neighbour")
    incoming_score = F.sum(F.when(~is_self_loop, F.col("score") / F.col("degree")))
    damped_score = 1 - damping + damping * incoming_score
    previous_score = F.max(F.when(is_self_loop, F.col("last_score")))
    return messages.groupBy(F.col("neighbour").alias("node")).agg(
        F.max(F.when(is_self_loop, F.col("degree"))).alias("degree"),
        damped_score.alias("walked"),
        (previous_score + weight * (damped_score - previous_score)).alias("score"),
        F.max(F.when(is_self_loop, F.col("score"))).alias("last_score"),
    )
