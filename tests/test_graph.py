"""Compare the graph algorithms with brute-force results on a long chain, a hub, cycles and random edges."""

import random
from collections import defaultdict
from functools import cache

import numpy as np
import pytest

from scanwise.operators import graph
from scanwise.sources.scratch import materialize
from tests.support import make_df, collect_rows, run_concurrently

_rng = random.Random(11)
CHAIN_EDGES = [(f"c{n:02}", f"c{n + 1:02}") for n in range(70)]
HUB_EDGES = [(f"in{n}", "hub") for n in range(8)] + [
    ("hub", f"out{n}") for n in range(8)
]
CYCLE_EDGES = [
    (f"r{cycle}{n}", f"r{cycle}{(n + 1) % 3}") for cycle in range(5) for n in range(3)
] + [(f"r{cycle}0", f"r{cycle + 1}1") for cycle in range(4)]
RANDOM_EDGES = [tuple(f"t{n}" for n in _rng.sample(range(40), 2)) for _ in range(55)]
EDGES = sorted(
    {
        *CHAIN_EDGES,
        *HUB_EDGES,
        *CYCLE_EDGES,
        *RANDOM_EDGES,
        ("c10", "c14"),
        ("c70", "hub"),
    }
)
ACYCLIC_EDGES = [(source, target) for source, target in EDGES if source < target]
NODES = sorted({node for edge in EDGES for node in edge})

AMOUNTS = {node: float(node in ("c00", "r00", "t1")) for node in NODES}
WEIGHTED_EDGES = [
    (a, b, 0.5 / sum(source == a for source, _ in EDGES)) for a, b in EDGES
]


def compute_hop_distances(origin, edges):
    adjacency = defaultdict(set)
    for source, target in edges:
        adjacency[source].add(target)
    hops, frontier = {origin: 0}, [origin]
    for node in frontier:
        for target in adjacency[node] - hops.keys():
            hops[target] = hops[node] + 1
            frontier.append(target)
    return hops


@pytest.fixture(scope="module")
def found(spark):
    def materialize_rows(rows, schema="source string, target string"):
        return materialize(make_df(spark, rows, schema).repartition(2))

    edges = materialize_rows(EDGES)
    self_distances = materialize_rows(
        [(node, node, 0) for node in NODES], "origin string, node string, hops int"
    )
    amounts = materialize_rows(AMOUNTS.items(), "node string, amount double")
    weights = materialize_rows(
        WEIGHTED_EDGES, "source string, target string, weight double"
    )
    start_nodes = materialize_rows([("c30",), ("r20",), ("unlinked",)], "node string")
    return run_concurrently(
        {
            "scores": lambda: collect_rows(graph.damped_scores(amounts, weights)),
            "strong": lambda: collect_rows(graph.strong_components(edges)),
            "distances": lambda: collect_rows(
                graph.distances(self_distances, edges), "origin", "node", "hops"
            ),
            "all": lambda: collect_rows(
                graph.all_distances(edges).filter("origin != node")
            ),
            "reachable": lambda: collect_rows(graph.reachable(start_nodes, edges)),
            "longest": lambda: collect_rows(
                graph.longest_paths(materialize_rows(ACYCLIC_EDGES))
            ),
            "weak": lambda: collect_rows(graph.weak_components(edges)),
        }
    )


def test_distances(found):
    expected = [
        (a, b, hops)
        for a in NODES
        for b, hops in sorted(compute_hop_distances(a, EDGES).items())
    ]
    assert found["distances"].result() == expected
    assert found["all"].result() == [row for row in expected if row[0] != row[1]]


def test_handles_high_degree_hub_without_transitive_closure(spark):
    hub_edges = spark.range(20_000).selectExpr(
        "stack(2, id + 1, 0L, 0L, -id - 1) AS (source, target)"
    )
    edges = materialize(hub_edges)
    amounts = materialize(
        spark.range(-20_000, 20_001).selectExpr("id AS node", "1 AS amount")
    )
    weights = materialize(
        edges.selectExpr("*", "if(source = 0, 0.5D / 20000, 0.5D) AS weight")
    )
    assert collect_rows(graph.longest_paths(edges).groupBy("depth").count()) == [
        (0, 20_000),
        (1, 1),
        (2, 20_000),
    ]
    assert graph.reachable(spark.range(1, 20_001).toDF("node"), edges).count() == 40_001
    assert graph.strong_components(edges).filter("node = component").count() == 40_001
    assert collect_rows(graph.damped_scores(amounts, weights).filter("node = 0")) == [
        (0, 10_001)
    ]


def test_long_traversal_cleans_up_intermediate_tables(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    edges = materialize(
        session.range(20).selectExpr("id AS source", "id + 1 AS target")
    )
    assert graph.reachable(session.range(1).toDF("node"), edges).count() == 21
    assert len(list(tmp_path.glob("*/table-*"))) == 2


def test_reachable(found):
    expected = {
        "unlinked",
        *compute_hop_distances("c30", EDGES),
        *compute_hop_distances("r20", EDGES),
    }
    assert found["reachable"].result() == [(node,) for node in sorted(expected)]


def test_longest_paths(found):
    @cache
    def compute_depth(node):
        return max(
            (
                compute_depth(source) + 1
                for source, target in ACYCLIC_EDGES
                if target == node
            ),
            default=0,
        )

    nodes = sorted({node for edge in ACYCLIC_EDGES for node in edge})
    assert found["longest"].result() == [(node, compute_depth(node)) for node in nodes]


def test_weak_components(found):
    component_by_node = dict(found["weak"].result())
    undirected_edges = EDGES + [edge[::-1] for edge in EDGES]
    for node in NODES:
        members = {
            other
            for other in NODES
            if component_by_node[other] == component_by_node[node]
        }
        assert members == set(compute_hop_distances(node, undirected_edges))
        assert component_by_node[node] in members


def test_strong_components(found):
    reachable = {node: compute_hop_distances(node, EDGES) for node in NODES}
    expected = [
        (node, min(other for other in reachable[node] if node in reachable[other]))
        for node in NODES
    ]
    assert found["strong"].result() == expected


def test_damped_scores_meet_relative_tolerance_even_for_tiny_values(found):
    transition_matrix = np.zeros((len(NODES), len(NODES)))
    for source, target, weight in WEIGHTED_EDGES:
        transition_matrix[NODES.index(target), NODES.index(source)] = weight
    amounts = expected = np.array([AMOUNTS[node] for node in NODES])
    for _ in range(300):
        expected = amounts + transition_matrix @ expected
    assert 0 < expected[NODES.index("out0")] < 1e-20
    scores = [score for _, score in found["scores"].result()]
    assert scores == pytest.approx(list(expected), rel=1e-9, abs=0)
