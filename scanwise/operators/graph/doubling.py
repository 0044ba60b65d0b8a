"""Transitive closure by path doubling: each join doubles the maximum path length covered."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanwise.operators.scale.joins import join_dimension
from scanwise.sources.scratch import iterate_until_converged


def all_distances(edges: DataFrame) -> DataFrame:
    """Return ``(origin, node, hops)`` with the shortest distance for every reachable pair of nodes."""
    direct_paths = edges.selectExpr(
        "source AS origin", "target AS node", "1 AS hops", "1 AS covered"
    )
    return iterate_until_converged(direct_paths, _double_paths, "hops = covered").drop(
        "covered"
    )


def _double_paths(paths: DataFrame) -> DataFrame:
    """Extend the paths of exactly ``covered`` hops, since every longer shortest path starts with one."""
    suffixes = paths.selectExpr("origin AS node", "node AS target", "hops AS more")
    extended_paths = join_dimension(
        paths.filter("hops = covered"), suffixes, ["node"], stored=True
    ).selectExpr("origin", "target AS node", "hops + more AS hops", "covered")
    return (
        paths.unionByName(extended_paths)
        .groupBy("origin", "node")
        .agg(F.min("hops").alias("hops"), (2 * F.max("covered")).alias("covered"))
    )
