"""Table-level lineage and the analyses derived from it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, inline, when

from scanwise.functions.common import lower_or_null, table_id, sum_or_zero
from scanwise.functions.times import HOUR, micros_between
from scanwise.operators import graph
from scanwise.operators.scale.joins import join_dimension
from scanwise.operators.statements import (
    READ,
    table_accesses,
    with_resolved,
    with_templates,
    with_table_written,
    with_tables,
    with_tables_read,
)
from scanwise.sources.scratch import materialize, materialize_all


def build_table_lineage(statements: DataFrame) -> DataFrame:
    """Build an edge from each table a successful job reads to the table it writes, excluding self-loops."""
    write_statements = with_table_written(statements.filter(col("jobs") > 0))
    return (
        with_tables_read(write_statements.filter(col("table_written").isNotNull()))
        .withColumn("source_table", explode("tables_read"))
        .filter(col("source_table") != col("table_written"))
        .groupBy("source_table", col("table_written").alias("target_table"))
        .agg(F.sum("jobs").alias("jobs"), F.max("last_ts").alias("last_ts"))
    )


def compute_downstream_impact(lineage: DataFrame) -> DataFrame:
    """Return each table's downstream tables, with the shortest path length in ``hops``."""
    return (
        graph.all_distances(_materialize_edges(lineage))
        .filter(col("origin") != col("node"))
        .selectExpr("origin AS source_table", "node AS target_table", "hops")
    )


def find_lineage_components(lineage: DataFrame, tables: DataFrame) -> DataFrame:
    """Assign each table to a weakly connected component, identified by its smallest table ID."""
    components = graph.weak_components(_materialize_edges(lineage)).toDF(
        "table_id", "component"
    )
    members = materialize(
        tables.select("table_id", "size_bytes")
        .join(components, "table_id", "full")
        .withColumn("component", coalesce("component", "table_id"))
    )
    totals = members.groupBy("component").agg(
        F.min("table_id").alias("component_id"),
        count("*").alias("component_tables"),
        sum_or_zero("size_bytes").alias("component_bytes"),
    )
    return join_dimension(members, materialize(totals), ["component"]).drop(
        "component", "size_bytes"
    )


def compute_build_order(lineage: DataFrame) -> DataFrame:
    """Assign each table in the lineage a topological build level (``wave``), grouping tables in a cycle."""
    edges = _materialize_edges(lineage)
    groups = materialize(graph.strong_components(edges)).toDF("table_id", "group_id")
    waves = graph.longest_paths(materialize(graph.contract(edges, groups))).toDF(
        "group_id", "wave"
    )
    group_stats = (
        groups.groupBy("group_id")
        .agg(count("*").alias("group_size"))
        .join(waves, "group_id", "left")
        .fillna(0)
    )
    return join_dimension(groups, materialize(group_stats), ["group_id"]).select(
        "table_id", "group_id", "group_size", "wave"
    )


def compute_table_importance(
    statements: DataFrame, tables: DataFrame, damping_factor: float = 0.5
) -> DataFrame:
    """Score each catalog table by the queries that read it or any of its downstream tables.

    Each table propagates ``damping_factor`` times its score upstream, split equally among its sources.
    Both input DataFrames must be materialized.
    """
    query_counts = (
        with_tables_read(statements.filter(col("kind") == "QUERY"))
        .select(explode("tables_read").alias("node"), "jobs")
        .groupBy("node")
        .agg(F.sum("jobs").alias("amount"))
    )
    demand = (
        tables.selectExpr("table_id AS node")
        .join(query_counts, "node", "left")
        .fillna(0)
    )
    upstream_edges = build_table_lineage(statements).selectExpr(
        "target_table AS source", "source_table AS target"
    )
    for endpoint in ("source", "target"):
        upstream_edges = join_dimension(
            upstream_edges, tables.selectExpr(f"table_id AS {endpoint}"), [endpoint]
        )
    demand, upstream_edges = materialize_all(demand, upstream_edges)
    weights = materialize(
        upstream_edges.groupBy("source").agg(
            (damping_factor / count("*")).alias("weight")
        )
    )
    scores = graph.damped_scores(
        demand,
        materialize(join_dimension(upstream_edges, weights, ["source"], stored=True)),
    )
    return demand.join(scores, "node").toDF("table_id", "demand", "score")


def find_stale_tables(statements: DataFrame, min_lag_hours: int = 24) -> DataFrame:
    """Find tables that are still queried despite lagging behind a source table.

    Returns one row per table and source where the source's last write is at least ``min_lag_hours`` after
    the table's, and the table was queried after that. Views cannot go stale, so objects last written by
    CREATE VIEW are excluded. ``statements`` must be materialized.
    """
    is_read = col("access") == READ
    last_ts = col("last_ts")
    defines_view = col("template").rlike("^create (?:or replace )?view ")
    access_times = materialize(
        with_tables(statements)
        .select(
            "kind",
            "last_ts",
            defines_view.alias("defines_view"),
            inline(table_accesses()),
        )
        .groupBy("table_id")
        .agg(
            F.max(when(~is_read, last_ts)).alias("last_write_ts"),
            F.max(when(~is_read & col("defines_view"), last_ts)).alias(
                "last_defined_ts"
            ),
            F.max(when(is_read & (col("kind") == "QUERY"), last_ts)).alias(
                "last_query_ts"
            ),
        )
    )
    edges = build_table_lineage(statements).selectExpr(
        "target_table AS table_id", "source_table"
    )
    source_times = access_times.selectExpr(
        "table_id AS source_table", "last_write_ts AS source_write_ts"
    )
    source_write_ts = col("source_write_ts")
    return (
        join_dimension(
            join_dimension(edges, source_times, ["source_table"]),
            access_times,
            ["table_id"],
        )
        .filter(
            micros_between(col("last_write_ts"), source_write_ts)
            >= min_lag_hours * HOUR
        )
        .filter(col("last_query_ts") > source_write_ts)
        .filter("NOT last_defined_ts <=> last_write_ts")
        .select(
            "table_id",
            "source_table",
            "last_write_ts",
            "source_write_ts",
            "last_query_ts",
        )
    )


def parse_view_definitions(catalog_views: DataFrame) -> DataFrame:
    """Parse a snapshot's non-null view definitions into statements with ``view_id`` and ``tables_read``."""
    definitions = catalog_views.filter(col("view_sql").isNotNull()).select(
        table_id().alias("view_id"),
        lower_or_null("dataset").alias("default_dataset"),
        "view_sql",
    )
    return with_tables_read(with_templates(definitions.distinct(), "view_sql")).select(
        "view_id", "default_dataset", "template", "tables_read"
    )


def resolve_view_base_tables(views: DataFrame, tables: DataFrame) -> DataFrame:
    """Resolve each view to its base tables through any nested views, flagging those in the catalog.

    Both input DataFrames must be materialized.
    """
    view_ids = materialize(
        views.selectExpr("view_id AS source", "true AS is_view").distinct()
    )
    reads = views.selectExpr("explode(tables_read) AS source", "view_id AS target")
    reads = materialize(join_dimension(reads, view_ids, ["source"], "left"))
    base_table_reads = reads.filter(col("is_view").isNull())
    distances = graph.distances(
        base_table_reads.selectExpr("source AS origin", "target AS node", "1 AS hops"),
        reads.filter("is_view").select("source", "target"),
    )
    return with_resolved(
        distances.withColumnRenamed("origin", "table_id"), tables
    ).selectExpr(
        "node AS view_id", "table_id AS base_table", "hops AS depth", "resolved"
    )


def _materialize_edges(lineage: DataFrame) -> DataFrame:
    return materialize(
        lineage.selectExpr("source_table AS source", "target_table AS target")
    )
