"""Operations on ``(source, target)`` edge tables, shared by the graph algorithms."""

from pyspark.sql import DataFrame

from scanwise.operators.scale.joins import join_dimension


def get_edge_endpoints(edges: DataFrame) -> DataFrame:
    """Return one ``node`` row per edge endpoint, including duplicates."""
    return edges.selectExpr("explode(array(source, target)) AS node")


def get_distinct_nodes(edges: DataFrame) -> DataFrame:
    """Return each distinct ``node`` that appears in an edge."""
    return get_edge_endpoints(edges).distinct()


def reverse_edges(edges: DataFrame) -> DataFrame:
    """Swap the source and target of each edge."""
    return edges.selectExpr("target AS source", "source AS target")


def with_endpoint_values(edges: DataFrame, node_values: DataFrame) -> DataFrame:
    """Add ``source_value`` and ``target_value`` from a ``(node, value)`` table. Both inputs must be materialized."""
    for endpoint in ("source", "target"):
        edges = join_dimension(
            edges,
            node_values.toDF(endpoint, f"{endpoint}_value"),
            [endpoint],
            stored=endpoint == "source",
        )
    return edges


def contract(edges: DataFrame, groups: DataFrame) -> DataFrame:
    """Return the distinct edges between different groups, given a materialized ``(node, group)`` table."""
    group_edges = with_endpoint_values(edges, groups).selectExpr(
        "source_value AS source", "target_value AS target"
    )
    return group_edges.filter("source != target").distinct()
