"""Pregel-style graph algorithms: each superstep joins the state to the edges and aggregates per node.

Messages for high-degree nodes are combined before the shuffle, and their edges are salted. The state is
checkpointed to the shared scratch directory every few supersteps, and the previous checkpoint is deleted.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    explode,
    expr,
    least,
    lit,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from scanwise.operators.graph.links import (
    contract,
    get_edge_endpoints,
    get_distinct_nodes,
    reverse_edges,
    with_endpoint_values,
)
from scanwise.operators.scale.joins import join_dimension, prepare_repeated_join
from scanwise.sources.scratch import (
    iterate_until_converged,
    materialize,
    materialized,
    release,
)

_STEPS_PER_WRITE = 6

# Scale the partition count with the edge count, so that a shrinking graph writes fewer files.
_EDGES_PER_TASK = 250_000

# Number of random labels used to separate cycles; more labels mean fewer iterations.
_RANDOM_LABELS = 8

_Join = Callable[[DataFrame], DataFrame]


def distances(seeds: DataFrame, links: DataFrame) -> DataFrame:
    """Extend ``(origin, node, hops)`` seeds to every reachable node, with the shortest distance per origin."""
    return _propagate_min_values(seeds, links, ["hops"], cost=1).select(
        "origin", "node", "hops"
    )


def reachable(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return the given ``node`` rows and all nodes reachable from them, using one multi-source search."""
    return _propagate_min_values(
        nodes.selectExpr("node", "true AS found"), links, ["found"]
    ).select("node")


def longest_paths(links: DataFrame) -> DataFrame:
    """Return ``(node, depth)`` with the length of the longest path to each node. The graph must be acyclic."""
    seeds = get_distinct_nodes(links).withColumn("depth", lit(0))
    return _propagate_min_values(seeds, links, ["depth"], cost=-1).selectExpr(
        "node", "-depth AS depth"
    )


def weak_components(links: DataFrame) -> DataFrame:
    """Return the weakly connected components as ``(node, component)``, for every node with an edge.

    ``component`` is one of the member nodes. Each iteration assigns every node to the neighbour with the
    lowest random priority, itself included, and contracts the resulting clusters. This shrinks even a long
    chain by a constant factor, so there are few iterations and each is cheaper than the last.
    """
    mappings: list[DataFrame] = []

    def random_priority(node_col: str) -> Column:
        return struct(
            xxhash64(node_col, lit(len(mappings))).alias("draw"),
            col(node_col).alias("node"),
        )

    while (edge_count := links.count()) or not mappings:
        num_partitions = edge_count // _EDGES_PER_TASK + 1
        leader = least(random_priority("source"), random_priority("target")).alias(
            "leader"
        )
        candidates = links.select(
            explode(array("source", "target")).alias("node"), leader
        )
        clusters = candidates.groupBy("node").agg(
            F.min("leader")["node"].alias("component")
        )
        mappings.append(materialize(clusters.coalesce(num_partitions)))
        previous_links = links
        links = materialize(contract(links, mappings[-1]).coalesce(num_partitions))
        if mappings[1:]:
            release(previous_links)
    release(links)
    return reduce(_compose_cluster_mappings, reversed(mappings))


def strong_components(links: DataFrame) -> DataFrame:
    """Return the strongly connected components as ``(node, component)``, labelled by their minimum node.

    Each iteration trims nodes with no incoming or no outgoing edges, then gives the rest the minimum labels
    among their ancestors and among their descendants. Nodes in a component share all labels, so edges
    between nodes with different labels are dropped. A node whose minimum ancestor is also its minimum
    descendant is assigned to that component, and the next iteration processes the remaining nodes.
    """
    assignments = get_edge_endpoints(links).withColumn("component", col("node"))
    for level in count():
        if links.isEmpty():
            break
        with materialized(
            _trim_acyclic_edges(links)
        ) as trimmed, _compute_bidirectional_labels(trimmed, level) as labels:
            assignments = assignments.unionByName(
                materialize(labels.filter("node != component").drop("signature"))
            )
            unassigned = labels.filter(col("component").isNull()).select(
                "node", "signature"
            )
            matching_links = with_endpoint_values(trimmed, unassigned).filter(
                "source_value = target_value"
            )
            previous_links, links = links, materialize(
                matching_links.select("source", "target")
            )
        if level:
            release(previous_links)
    return assignments.groupBy("node").agg(F.min("component").alias("component"))


def damped_scores(
    amounts: DataFrame, links: DataFrame, tolerance: float = 1e-12
) -> DataFrame:
    """Solve ``score = amount + sum(weight * score of the source)`` by power iteration.

    ``amounts`` is a materialized ``(node, amount)`` table with a non-negative amount for every node. The
    ``weight`` of each node's outgoing edges must sum to less than 1. Iteration stops once every node's
    latest increment is at most ``tolerance`` times its own score, however small that score is.
    """
    increment = zeroifnull(F.sum(col("arrived") * col("weight")))
    previous_score = F.sum(when(col("stays"), col("score")))

    def propagate_scores(state: DataFrame) -> DataFrame:
        for _ in range(_STEPS_PER_WRITE):
            state = (
                join_edges(state)
                .groupBy(col("target").alias("node"))
                .agg(
                    (previous_score + increment).alias("score"),
                    increment.alias("arrived"),
                )
            )
        return state

    initial_state = amounts.selectExpr(
        "node", "double(amount) AS score", "double(amount) AS arrived"
    )
    with _join_with_self_loops(links, amounts) as join_edges:
        return iterate_until_converged(
            initial_state, propagate_scores, col("arrived") > col("score") * tolerance
        ).select("node", "score")


def _compose_cluster_mappings(later: DataFrame, clusters: DataFrame) -> DataFrame:
    joined = join_dimension(
        clusters, later.toDF("component", "final"), ["component"], "left", stored=True
    )
    composed = materialize(
        joined.select("node", coalesce("final", "component").alias("component"))
    )
    release(later, clusters)
    return composed


def _propagate_min_values(
    seeds: DataFrame, links: DataFrame, value_cols: Sequence[str], cost: int = 0
) -> DataFrame:
    """Propagate the minimum of each of ``value_cols`` until convergence, adding ``cost`` per edge.

    Columns of ``seeds`` other than ``node`` and ``value_cols`` become part of the grouping key.
    """
    nodes = get_edge_endpoints(links).unionByName(seeds.select("node")).distinct()
    initial_state = seeds.withColumn("changed", lit(True))
    with _join_with_self_loops(links, nodes) as join_edges:
        return iterate_until_converged(
            initial_state,
            lambda state: _run_supersteps(state, join_edges, value_cols, cost),
            "changed",
        )


def _run_supersteps(
    state: DataFrame, join_edges: _Join, value_cols: Sequence[str], cost: int
) -> DataFrame:
    """Run ``_STEPS_PER_WRITE`` supersteps. Only the frontier (rows that just changed) sends messages."""
    extra_keys = [
        name for name in state.columns if name not in ("node", "changed", *value_cols)
    ]
    messages = [
        expr(f"if(stays, {name}, {name} + {cost})" if cost else name)
        for name in value_cols
    ]
    min_values = [
        F.min(message).alias(name)
        for name, message in zip(value_cols, messages, strict=True)
    ]
    previous_hash = F.min(when(col("stays"), xxhash64(*value_cols)))
    changed = (~previous_hash.eqNullSafe(xxhash64(*map(F.min, messages)))).alias(
        "changed"
    )
    node = col("target").alias("node")
    for _ in range(_STEPS_PER_WRITE):
        state = (
            join_edges(state)
            .filter("stays OR changed")
            .groupBy(node, *extra_keys)
            .agg(*min_values, changed)
        )
    return state


@contextmanager
def _join_with_self_loops(links: DataFrame, nodes: DataFrame) -> Iterator[_Join]:
    """Yield a function that joins to the edges on ``node``, with self-loops so each node keeps its value."""
    outgoing_edges = links.withColumnRenamed("source", "node").withColumn(
        "stays", lit(False)
    )
    self_loops = nodes.selectExpr("node", "node AS target", "true AS stays")
    with materialized(
        outgoing_edges.unionByName(self_loops, allowMissingColumns=True)
    ) as all_edges:
        yield prepare_repeated_join(all_edges, ["node"])


def _trim_acyclic_edges(links: DataFrame) -> DataFrame:
    """Keep edges that could be in a cycle: the source has an incoming edge and the target an outgoing one."""
    has_incoming, has_outgoing = (
        reverse_edges(links).select(endpoint).distinct()
        for endpoint in ("source", "target")
    )
    return (
        links.join(has_incoming, "source", "left_semi")
        .join(has_outgoing, "target", "left_semi")
        .select("source", "target")
    )


@contextmanager
def _compute_bidirectional_labels(links: DataFrame, level: int) -> Iterator[DataFrame]:
    """Yield ``(node, component, signature)``, derived from the minimum upstream and downstream labels.

    Both directions are searched at once by adding a reversed copy of the edges to the graph.
    """

    def tag_direction(edges: DataFrame, forward: bool) -> DataFrame:
        return edges.selectExpr(
            *(
                f"({endpoint} AS id, {forward} AS forward) AS {endpoint}"
                for endpoint in edges.columns
            )
        )

    tagged_edges = tag_direction(links, True).unionByName(
        tag_direction(reverse_edges(links), False)
    )
    labels = {"least": col("node.id")} | {
        f"draw_{n}": expr(f"xxhash64(node.id, {level}, {n})")
        for n in range(_RANDOM_LABELS)
    }
    propagated = _propagate_min_values(
        get_distinct_nodes(tagged_edges).withColumns(labels), tagged_edges, list(labels)
    )
    combined = propagated.groupBy(col("node.id").alias("node")).agg(
        when(F.min("least") == F.max("least"), F.min("least")).alias("component"),
        bit_xor(xxhash64("node.forward", *labels)).alias("signature"),
    )
    with materialized(combined) as node_labels:
        release(propagated)
        yield node_labels
