"""The five core recommendation rules and their ranked union.

Only successful jobs count as evidence. ``evidence_bytes`` is the bytes those jobs scanned, or a table's
size. It is not an estimate of savings, and summing it across rows would double-count jobs.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    arrays_overlap,
    bool_and,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    explode,
    inline,
    min_by,
    row_number,
    sort_array,
    struct,
    transform,
    when,
)

from scanwise.functions import sql_text
from scanwise.functions.common import succeeded, sum_or_zero
from scanwise.functions.times import timestamp_literal, within
from scanwise.operators.scale.joins import join_dimension
from scanwise.operators.scale.ordered import get_first_per_key, with_rank
from scanwise.operators.scale.sessions import time_bucket, with_session_start
from scanwise.operators.statements import (
    READ,
    table_accesses,
    statement_id,
    summarise_statements,
    with_templates,
    with_tables,
)
from scanwise.settings import DEFAULTS, Settings
from scanwise.sources.scratch import materialize

RECOMMENDATION_KEY = ["rule", "target", "detail"]

# Maps each rule table to its rule name and the SQL expressions for target and detail in the ranked union.
_RULE_PROJECTIONS = {
    "rec_unused_tables": (
        "UNUSED_TABLE",
        "table_id",
        "if(write_only, 'write_only', 'unused')",
    ),
    "rec_partitioning": ("PARTITION", "table_id", "column_name"),
    "rec_clustering": ("CLUSTER", "table_id", "cluster_by"),
    "rec_materialization": (
        "MATERIALIZE",
        "fingerprint",
        "coalesce(default_dataset, '')",
    ),
    "rec_rewrites": ("REWRITE", "fingerprint", "pattern"),
}


def is_recent(settings: Settings) -> Column:
    """Return whether a job succeeded and started within the lookback window."""
    return succeeded() & within("start_ts", settings.recent_since, settings.as_of)


def get_recent_statements(
    jobs: DataFrame, settings: Settings, parsed: DataFrame | None = None
) -> DataFrame:
    """Return the statements that succeeded in the lookback window, with the tables they read and write.

    Pass the jobs' already ``parsed`` statements to avoid reparsing the SQL. If they include a ``recent``
    flag, aggregated from ``is_recent`` with the same settings, the scan of ``jobs`` is skipped too.
    """
    if parsed is not None and "recent" in parsed.columns:
        return parsed.filter("recent")
    recent_jobs = jobs.filter(is_recent(settings))
    if parsed is None:
        return with_tables(summarise_statements(recent_jobs))
    return parsed.join(
        recent_jobs.select(statement_id()).distinct(), "statement_id", "left_semi"
    )


def find_unused_tables(
    jobs: DataFrame,
    tables: DataFrame,
    settings: Settings = DEFAULTS,
    parsed: DataFrame | None = None,
) -> DataFrame:
    """Find tables created before the lookback window and not read during it.

    ``write_only`` flags those that are still written to. Reads through views are not tracked, so the
    results are candidates for review and are not necessarily safe to drop.
    """
    accessed_tables = (
        get_recent_statements(jobs, settings, parsed)
        .select(inline(table_accesses()))
        .groupBy("table_id")
        .agg(bool_and(col("access") != READ).alias("write_only"))
    )
    return (
        tables.filter(col("created_at") < timestamp_literal(settings.recent_since))
        .join(accessed_tables, "table_id", "left")
        .filter("write_only IS NOT false")
        .selectExpr(
            "table_id",
            "write_only IS true AS write_only",
            "coalesce(size_bytes, 0) AS evidence_bytes",
        )
    )


def recommend_partitioning(
    statements: DataFrame, catalog: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """For each large unpartitioned table, recommend the temporal filter column with the most bytes scanned."""
    filter_usage = (
        statements.select("jobs", "evidence_bytes", inline(pruning_columns()))
        .groupBy("table_id", "column_name")
        .agg(
            F.sum("jobs").alias("jobs"), F.sum("evidence_bytes").alias("evidence_bytes")
        )
    )
    unpartitioned = catalog.filter(col("partition_column").isNull())
    eligible_columns = _get_large_table_columns(unpartitioned, settings).filter(
        is_temporal(col("data_type"))
    )
    candidates = filter_usage.join(
        eligible_columns, ["table_id", "column_name"], "left_semi"
    )
    return get_first_per_key(
        candidates, ["table_id"], desc("evidence_bytes"), "column_name"
    )


def recommend_clustering(
    statements: DataFrame, catalog: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """For each large unclustered table, recommend the top non-temporal filter and join columns by bytes scanned."""

    def get_join_columns(side: str) -> Column:
        return transform(
            "joins",
            lambda j: _column_ref_struct(j[f"{side}_table"], j[f"{side}_column"]),
        )

    used_columns = array_distinct(
        concat(pruning_columns(), get_join_columns("left"), get_join_columns("right"))
    )
    table_columns = F.filter(
        "used", lambda column: column["table_id"] == col("table_id")
    )
    # Aggregate by the set of columns used so each job counts once, however many of them are selected.
    column_sets = materialize(
        statements.withColumn("used", used_columns)
        .withColumn("table_id", explode(array_distinct("used.table_id")))
        .filter(col("jobs") > 0)
        .groupBy(
            "table_id", sort_array(table_columns["column_name"]).alias("column_names")
        )
        .agg(
            F.sum("jobs").alias("jobs"), F.sum("evidence_bytes").alias("evidence_bytes")
        )
    )
    unclustered = catalog.filter(array_join("cluster_columns", ",") == "")
    eligible_columns = _get_large_table_columns(unclustered, settings).filter(
        ~is_temporal(col("data_type"))
    )
    weight_window = Window.partitionBy("table_id").orderBy(
        desc("weight"), "column_name"
    )
    clustering_keys = materialize(
        column_sets.withColumn("column_name", explode("column_names"))
        .groupBy("table_id", "column_name")
        .agg(F.sum("evidence_bytes").alias("weight"))
        .join(eligible_columns, ["table_id", "column_name"], "left_semi")
        .withColumn("place", row_number().over(weight_window))
        .filter(col("place") <= settings.max_cluster_columns)
        .groupBy("table_id")
        .agg(sort_array(collect_list(struct("place", "column_name"))).alias("chosen"))
    )
    return (
        join_dimension(column_sets, clustering_keys, ["table_id"], stored=True)
        .filter(arrays_overlap("column_names", "chosen.column_name"))
        .groupBy("table_id", array_join("chosen.column_name", ",").alias("cluster_by"))
        .agg(
            F.sum("jobs").alias("jobs"), F.sum("evidence_bytes").alias("evidence_bytes")
        )
    )


def recommend_materialization(
    jobs: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Recommend materializing aggregate queries that often rerun within ``ttl_seconds`` of their previous run.

    Jobs are sessionized with that gap, and every job after the first in a session counts as a repeat.
    """
    keys = ["default_dataset", "fingerprint"]
    is_aggregate_query = (col("kind") == "QUERY") & col("template").contains(
        " group by "
    )
    bucket_stats = (
        with_templates(jobs)
        .filter(succeeded() & is_aggregate_query)
        .groupBy(*keys, time_bucket("start_ts", settings.ttl_seconds))
        .agg(
            F.min("start_ts").alias("first_ts"),
            F.max("start_ts").alias("last_ts"),
            count("*").alias("jobs"),
            sum_or_zero("bytes_scanned").alias("bytes"),
            min_by("bytes_scanned", struct("start_ts", "job_id")).alias("first_bytes"),
        )
    )
    is_session_start = col("session_start") == col("first_ts")
    return (
        with_session_start(bucket_stats, keys, settings.ttl_seconds)
        .groupBy(*keys)
        .agg(
            F.sum("jobs").alias("runs"),
            (F.sum("jobs") - count_if(is_session_start)).alias("repeats"),
            (F.sum("bytes") - sum_or_zero("first_bytes", is_session_start)).alias(
                "evidence_bytes"
            ),
        )
        .filter(col("repeats") >= settings.min_repeats)
    )


def recommend_rewrites(statements: DataFrame) -> DataFrame:
    """Summarise runs and bytes scanned per query template and anti-pattern, with the first job as an example."""
    return (
        statements.filter(col("jobs") > 0)
        .withColumn("pattern", explode(sql_text.anti_patterns()))
        .groupBy("fingerprint", "pattern")
        .agg(
            F.sum("jobs").alias("runs"),
            F.sum("evidence_bytes").alias("evidence_bytes"),
            F.min("example_job_id").alias("example_job_id"),
        )
    )


def union_recommendations(rule_tables: dict[str, DataFrame]) -> DataFrame:
    """Union the rule tables, keyed by name, into the schema ``(rule, target, detail, evidence_bytes)``."""
    projections = (
        rule_tables[name].selectExpr(
            f"'{rule}' AS rule",
            f"{target} AS target",
            f"{detail} AS detail",
            "evidence_bytes",
        )
        for name, (rule, target, detail) in _RULE_PROJECTIONS.items()
    )
    return reduce(DataFrame.unionByName, projections)


def rank_recommendations(rule_tables: dict[str, DataFrame]) -> DataFrame:
    """Return all recommendations with their ``rank`` within each rule, by descending ``evidence_bytes``."""
    return with_rank(
        union_recommendations(rule_tables),
        ["rule"],
        "evidence_bytes",
        "target",
        "detail",
    )


def diff_recommendations(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Compare the ranked recommendations of two runs and label each as NEW, KEPT or GONE."""
    before = previous.selectExpr(
        *RECOMMENDATION_KEY, "evidence_bytes AS previous_bytes", "rank AS previous_rank"
    )
    after = current.selectExpr(
        *RECOMMENDATION_KEY, "evidence_bytes AS current_bytes", "rank AS current_rank"
    )
    change_type = (
        when(col("previous_rank").isNull(), "NEW")
        .when(col("current_rank").isNull(), "GONE")
        .otherwise("KEPT")
    )
    measures = ["previous_bytes", "current_bytes", "previous_rank", "current_rank"]
    return before.join(after, RECOMMENDATION_KEY, "full").select(
        *RECOMMENDATION_KEY, change_type.alias("change"), *measures
    )


def pruning_columns() -> Column:
    """Return the distinct ``(table_id, column_name)`` pairs a successful statement can use for data skipping."""
    pruning_predicates = F.filter(
        "predicates", lambda p: (p["op"] != "LIKE") & (col("jobs") > 0)
    )
    return array_distinct(
        transform(
            pruning_predicates,
            lambda p: _column_ref_struct(p["table_id"], p["column_name"]),
        )
    )


def is_temporal(data_type: Column) -> Column:
    """Return whether a lowercase data type is a date or a timestamp."""
    return (data_type == "date") | data_type.startswith("timestamp")


def _column_ref_struct(table_id: Column, column_name: Column) -> Column:
    return struct(table_id.alias("table_id"), column_name.alias("column_name"))


def _get_large_table_columns(catalog: DataFrame, settings: Settings) -> DataFrame:
    large_tables = catalog.filter(col("size_bytes") >= settings.min_bytes)
    return large_tables.select("table_id", inline("columns"))
