"""Housekeeping checks: missing partition filters, full rebuilds, unused columns, duplicate and dead tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    desc,
    explode,
    get,
    greatest,
    inline,
    least,
    sha2,
    size,
    struct,
    when,
)

from scanwise.functions import sql_text
from scanwise.functions.common import sum_or_zero
from scanwise.functions.times import timestamp_literal
from scanwise.operators.graph import reachable
from scanwise.operators.recommend import (
    is_temporal,
    pruning_columns,
    get_recent_statements,
)
from scanwise.operators.scale.joins import join_dimension
from scanwise.operators.scale.ordered import get_first_per_key
from scanwise.operators.statements import (
    READ,
    table_accesses,
    named_columns,
    with_table_written,
    with_tables_read,
)
from scanwise.operators.unify import column_list
from scanwise.settings import DEFAULTS, Settings
from scanwise.sources.scratch import materialize, materialize_all


def find_missing_partition_filters(
    statements: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Find query templates that read a partitioned table without a pruning filter on its partition column.

    ``statements`` must be resolved and ``catalog`` must be materialized.
    """
    partitioned_tables = catalog.filter(
        array_contains("columns.column_name", col("partition_column"))
    ).select("table_id", "partition_column")
    reads = statements.filter(col("jobs") > 0).select(
        explode("tables_read").alias("table_id"),
        pruning_columns().alias("filtered"),
        "fingerprint",
        "jobs",
        "evidence_bytes",
        "example_job_id",
    )
    partition_key = struct("table_id", col("partition_column").alias("column_name"))
    return (
        join_dimension(reads, partitioned_tables, ["table_id"])
        .filter(~array_contains("filtered", partition_key))
        .groupBy("table_id", "fingerprint", "partition_column")
        .agg(
            F.sum("jobs").alias("jobs"),
            F.sum("evidence_bytes").alias("evidence_bytes"),
            F.min("example_job_id").alias("example_job_id"),
        )
    )


def find_full_rebuilds(
    statements: DataFrame, catalog: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find large tables rebuilt by CREATE OR REPLACE at least ``min_repeats`` times.

    ``increment_column`` is a candidate watermark for an incremental load: the partition column if it is a
    date or timestamp, otherwise the first such column. Tables without one are excluded.
    """
    rebuild_statements = statements.filter(
        col("template").startswith("create or replace table ")
    )
    rebuild_stats = (
        with_table_written(rebuild_statements)
        .groupBy(col("table_written").alias("table_id"))
        .agg(
            F.sum("jobs").alias("rebuilds"),
            F.sum("evidence_bytes").alias("evidence_bytes"),
            F.min("example_job_id").alias("example_job_id"),
        )
        .filter(col("rebuilds") >= settings.min_repeats)
    )
    temporal_cols = F.filter(
        "columns", lambda column: is_temporal(column["data_type"])
    )["column_name"]
    partition_col = col("partition_column")
    watermark_col = when(
        array_contains(temporal_cols, partition_col), partition_col
    ).otherwise(get(temporal_cols, 0))
    large_tables = catalog.filter(col("size_bytes") >= settings.min_bytes)
    return (
        large_tables.select("table_id", watermark_col.alias("increment_column"))
        .dropna()
        .join(rebuild_stats, "table_id")
    )


def find_unused_columns(statements: DataFrame, catalog: DataFrame) -> DataFrame:
    """Find columns that no read statement references by name, in tables that are read.

    ``star_reads`` counts the ``SELECT *`` reads, which may still depend on these columns.
    """
    read_statements, catalog = materialize_all(
        with_tables_read(statements.filter(col("jobs") > 0)), catalog
    )
    read_counts = (
        read_statements.select(
            explode("tables_read").alias("table_id"), "jobs", "template"
        )
        .groupBy("table_id")
        .agg(
            F.sum("jobs").alias("reads"),
            sum_or_zero("jobs", sql_text.selects_star()).alias("star_reads"),
        )
    )
    return (
        catalog.join(read_counts, "table_id")
        .select("table_id", inline("columns"), "reads", "star_reads")
        .join(
            named_columns(read_statements, catalog),
            ["table_id", "column_name"],
            "left_anti",
        )
        .drop("ordinal")
    )


def find_duplicate_tables(
    catalog: DataFrame, usage: DataFrame, size_factor: int = 2
) -> DataFrame:
    """Find likely duplicates of the most-read table with the same dataset and columns.

    ``usage`` is the output of ``table_activity.compute_table_usage``. Sizes may differ by a factor of up to
    ``size_factor`` in either direction. Table contents are not compared.
    """
    group_keys = ["dataset", "columns_hash"]
    candidates = materialize(
        catalog.filter((col("size_bytes") > 0) & (size("columns") > 0))
        .withColumn("columns_hash", sha2(column_list(), 256))
        .join(usage, "table_id")
        .select(*group_keys, "table_id", "reads", "size_bytes")
    )
    canonical_tables = get_first_per_key(
        candidates, group_keys, desc("reads"), "table_id"
    )
    canonical_tables = materialize(
        canonical_tables.toDF(
            *group_keys, "keeper_table", "keeper_reads", "keeper_bytes"
        )
    )
    smaller_size = least("size_bytes", "keeper_bytes")
    larger_size = greatest("size_bytes", "keeper_bytes")
    return (
        join_dimension(candidates, canonical_tables, group_keys, stored=True)
        .filter(
            (col("table_id") != col("keeper_table"))
            & (larger_size <= smaller_size * size_factor)
        )
        .selectExpr(
            "table_id",
            "keeper_table",
            "reads",
            "keeper_reads",
            "size_bytes AS evidence_bytes",
        )
    )


def find_dead_tables(
    jobs: DataFrame, tables: DataFrame, views: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find tables that no recent query depends on, even via other tables or views, with their refresh cost.

    ``views`` is the output of ``lineage.parse_view_definitions``.
    """
    recent_statements = materialize(
        get_recent_statements(jobs, settings).drop("template")
    )
    queried_tables = recent_statements.filter(col("kind") == "QUERY").selectExpr(
        "explode(tables_read) AS node"
    )
    dependencies = (
        recent_statements.filter(col("table_written").isNotNull())
        .selectExpr("table_written AS source", "explode(tables_read) AS target")
        .unionByName(
            views.selectExpr("view_id AS source", "explode(tables_read) AS target")
        )
    )
    live_tables = reachable(
        queried_tables.distinct(), materialize(dependencies.distinct())
    ).toDF("table_id")

    is_read = col("access") == READ
    activity = (
        recent_statements.select("jobs", "evidence_bytes", inline(table_accesses()))
        .groupBy("table_id")
        .agg(
            sum_or_zero("jobs", is_read).alias("reads"),
            sum_or_zero("jobs", ~is_read).alias("writes"),
            sum_or_zero("evidence_bytes", ~is_read).alias("refresh_bytes"),
        )
    )
    return (
        tables.filter(col("created_at") < timestamp_literal(settings.recent_since))
        .select("table_id", "size_bytes")
        .join(live_tables, "table_id", "left_anti")
        .join(activity, "table_id", "left")
        .fillna(0)
    )
