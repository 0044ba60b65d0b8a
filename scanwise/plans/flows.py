"""Jobs that trace and analyse data lineage."""

from pyspark.sql import DataFrame, SparkSession

from scanwise.operators import lineage, unify
from scanwise.operators.column_lineage import trace_column_lineage
from scanwise.operators.statements import summarise_statements
from scanwise.plans.workload import Workload
from scanwise.sources.extract import SourceLike
from scanwise.sources.scratch import materialize, materialize_all


def table_lineage(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Build table lineage from successful jobs that read one table and write another."""
    return lineage.build_table_lineage(
        summarise_statements(Workload(spark, source).possible_writers)
    )


def column_lineage(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Trace each target column to its source columns through aliases, subqueries, ``SELECT *`` and views."""
    workload = Workload(spark, source)
    catalog = materialize(workload.catalog)
    return trace_column_lineage(
        summarise_statements(workload.possible_writers), catalog, workload.views
    )


def transform_column_lineage(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Trace column lineage for a data modelling tool's jobs, resolving both its views and catalog views."""
    workload = Workload(spark, source)
    jobs = unify.current_jobs(workload.source.read("transform_log"))
    transform_views = unify.filter_latest_snapshot(
        workload.source.read("transform_views"), workload.catalog_tables
    )
    views = workload.views.unionByName(lineage.parse_view_definitions(transform_views))
    return trace_column_lineage(
        summarise_statements(jobs), materialize(workload.catalog), views
    )


def lineage_impact(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return each table's downstream dependents and their distance in the lineage graph."""
    return lineage.compute_downstream_impact(table_lineage(spark, source))


def lineage_components(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Find connected components of the lineage graph, each of which can be migrated or retired as a unit."""
    return lineage.find_lineage_components(
        table_lineage(spark, source), Workload(spark, source).tables
    )


def lineage_build_order(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Group tables into topological levels for rebuilding and identify circular dependencies."""
    return lineage.compute_build_order(table_lineage(spark, source))


def stale_tables(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Find tables that are still queried but are stale relative to an upstream table."""
    return lineage.find_stale_tables(
        materialize(Workload(spark, source).successful_statements)
    )


def view_base_tables(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Resolve each view to its base tables and flag those that no longer exist."""
    workload = Workload(spark, source)
    return lineage.resolve_view_base_tables(
        *materialize_all(workload.views, workload.tables)
    )


def table_importance(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Score each table by its direct and downstream query demand."""
    workload = Workload(spark, source)
    return lineage.compute_table_importance(
        *materialize_all(workload.successful_statements, workload.tables)
    )
