"""Estimate the savings of each recommendation without double-counting any job.

The log records the total bytes a job scanned, not the selectivity of its filters. The savings fractions are
therefore explicit assumptions; calibrate them with ``table_activity.measure_layout_change_effect``.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_position,
    bool_and,
    col,
    desc,
    explode,
    expr,
    floor,
    greatest,
    isnotnull,
    lit,
    row_number,
    size,
    split,
    transform,
    when,
    zeroifnull,
)

from scanwise.operators.recommend import RECOMMENDATION_KEY, union_recommendations
from scanwise.operators.scale.joins import join_dimension
from scanwise.operators.scale.ordered import get_first_per_key, with_running_aggregates
from scanwise.operators.statements import statement_id
from scanwise.sources.scratch import iterate_until_converged, materialize, materialized


@dataclass(frozen=True)
class SavingShares:
    """The fraction of scanned bytes that each type of optimization is assumed to save.

    Attributes:
        partition_point: An ``=`` or IN filter on the new partition column.
        partition_range: A range filter on the new partition column.
        cluster_point: An ``=`` or IN filter on the first clustering column. Each subsequent column
            saves half as much as the previous one.
        cluster_range: A range filter on the first clustering column.
        named_columns: Replacing ``SELECT *`` with an explicit column list.
    """

    partition_point: float = 0.95
    partition_range: float = 0.7
    cluster_point: float = 0.6
    cluster_range: float = 0.3
    named_columns: float = 0.5


DEFAULT_SHARES = SavingShares()

# Splits a statement's jobs into two groups: repeated runs, which materialization would avoid, and the rest.
_RUN_GROUP_KEY = ["statement_id", "are_repeats"]


def estimate_savings(
    rule_tables: dict[str, DataFrame],
    statements: DataFrame,
    catalog: DataFrame,
    shares: SavingShares = DEFAULT_SHARES,
    coverage: float = 0.95,
) -> DataFrame:
    """Return each recommendation with the scanned bytes it would have saved over the logged period.

    Only a job's best recommendation counts towards its savings. ``standalone_bytes`` is the saving when a
    recommendation is applied alone. ``priority`` is the greedy ranking, in which each row has the largest
    incremental saving, ``marginal_bytes``, given the rows ranked above it. ``chosen`` flags the fewest top-ranked
    rows that reach ``coverage`` of the total savings, and ``credited_bytes`` attributes each job to the chosen row
    that saves it the most. Marginal and credited bytes are both additive. All inputs must be materialized.
    """
    run_groups = materialize(
        _split_runs(statements, rule_tables["rec_materialization"])
    )
    candidate_dfs = (
        *_estimate_layout_savings(rule_tables, run_groups, catalog, shares),
        *_estimate_statement_savings(rule_tables, run_groups, shares),
    )
    candidates = materialize(
        reduce(DataFrame.unionByName, candidate_dfs).filter(col("saving") > 0)
    )
    estimates = (
        union_recommendations(rule_tables)
        .join(_sum_savings(candidates, "standalone_bytes"), RECOMMENDATION_KEY, "left")
        .join(_compute_marginal_gains(candidates), RECOMMENDATION_KEY, "left")
        .fillna(0)
    )

    marginal_gain = col("marginal_bytes")
    cumulative_df = with_running_aggregates(
        estimates.withColumns({"scope": lit("all"), "descending": -marginal_gain}),
        ["scope"],
        ["descending", *RECOMMENDATION_KEY],
        sum_before={"rows_above": lit(1), "bytes_above": marginal_gain},
        group_total={"all_bytes": marginal_gain},
    )
    is_chosen = (marginal_gain > 0) & (col("bytes_above") < col("all_bytes") * coverage)
    priority = col("rows_above") + 1
    ranked_df = materialize(
        cumulative_df.select(
            *estimates.columns, priority.alias("priority"), is_chosen.alias("chosen")
        )
    )

    chosen_candidates = join_dimension(
        candidates,
        ranked_df.filter("chosen").select(*RECOMMENDATION_KEY),
        RECOMMENDATION_KEY,
        stored=True,
    )
    credited_savings = _sum_savings(
        get_first_per_key(
            chosen_candidates, _RUN_GROUP_KEY, desc("saving"), *RECOMMENDATION_KEY
        ),
        "credited_bytes",
    )
    result_df = ranked_df.join(credited_savings, RECOMMENDATION_KEY, "left").fillna(0)
    return result_df.select(*estimates.columns, "credited_bytes", "priority", "chosen")


def _split_runs(statements: DataFrame, materializations: DataFrame) -> DataFrame:
    """Split each statement by ``are_repeats`` into run groups, each with its own ``evidence_bytes``."""
    repeats = materializations.select(
        statement_id(), col("evidence_bytes").alias("repeated")
    )
    unpivot_sql = "stack(2, true, repeated, false, evidence_bytes - zeroifnull(repeated)) AS (are_repeats, evidence_bytes)"
    statement_columns = (
        "fingerprint",
        "default_dataset",
        "tables_read",
        "table_written",
        "predicates",
        "patterns",
    )
    run_groups = statements.join(repeats, "statement_id", "left").selectExpr(
        "statement_id", *statement_columns, unpivot_sql
    )
    return run_groups.filter(col("evidence_bytes") > 0)


def _compute_marginal_gains(candidates: DataFrame) -> DataFrame:
    """Compute each recommendation's marginal gain under greedy selection.

    If a recommendation outranks all others that affect the same jobs, its gain cannot change before it is selected.
    Each iteration therefore selects all such recommendations and subtracts their savings from competing candidates.
    """
    selected_dfs = []
    run_group_window = Window.partitionBy(*_RUN_GROUP_KEY)
    is_top_ranked = (
        row_number().over(
            run_group_window.orderBy(desc("marginal_bytes"), *RECOMMENDATION_KEY)
        )
        == 1
    )
    selected_saving = zeroifnull(
        F.max(when(isnotnull("marginal_bytes"), col("saving"))).over(run_group_window)
    )

    def select_top_candidates(remaining_df: DataFrame) -> DataFrame:
        with materialized(_sum_savings(remaining_df, "marginal_bytes")) as gains:
            ranked_df = join_dimension(
                remaining_df, gains, RECOMMENDATION_KEY, stored=True
            ).withColumn("leads", is_top_ranked)
            top_ranked_df = (
                ranked_df.groupBy(*gains.columns)
                .agg(bool_and("leads").alias("leads"))
                .filter("leads")
            )
            selected_dfs.append(materialize(top_ranked_df.drop("leads")))
        joined_df = join_dimension(
            remaining_df, selected_dfs[-1], RECOMMENDATION_KEY, "left", stored=True
        )
        return (
            joined_df.withColumn("saving", col("saving") - selected_saving)
            .filter("saving > 0")
            .drop("marginal_bytes")
        )

    iterate_until_converged(candidates, select_top_candidates, lit(True))
    return reduce(DataFrame.unionByName, selected_dfs)


def _sum_savings(candidates: DataFrame, output_column: str) -> DataFrame:
    return candidates.groupBy(*RECOMMENDATION_KEY).agg(
        F.sum("saving").alias(output_column)
    )


def _estimate_layout_savings(
    rule_tables: dict[str, DataFrame],
    statements: DataFrame,
    catalog: DataFrame,
    shares: SavingShares,
) -> list[DataFrame]:
    """Estimate partitioning and clustering savings per statement, prorating its scanned bytes by table size."""
    table_reads = statements.filter(size("predicates") > 0).select(
        *_RUN_GROUP_KEY,
        "evidence_bytes",
        "predicates",
        explode("tables_read").alias("table_id"),
    )
    table_size = greatest("size_bytes", lit(1))
    scan_fraction = table_size / F.sum(table_size).over(
        Window.partitionBy(*_RUN_GROUP_KEY)
    )
    table_scans = materialize(
        join_dimension(
            table_reads, catalog.select("table_id", "size_bytes"), ["table_id"], "left"
        ).withColumn("table_bytes", col("evidence_bytes") * scan_fraction)
    )

    def estimate_rule_savings(
        rule: str, recommendations: DataFrame, point_share: float, range_share: float
    ) -> DataFrame:
        def compute_saving_share(predicate: Column) -> Column:
            column_position = array_position(
                split("detail", ","), predicate["column_name"]
            )
            can_prune = (predicate["table_id"] == col("table_id")) & (
                predicate["op"] != "LIKE"
            )
            base_share = when(predicate["op"] == "RANGE", range_share).otherwise(
                point_share
            )
            return when(
                can_prune & (column_position > 0),
                base_share * F.pow(0.5, column_position - 1),
            )

        saving = col("table_bytes") * array_max(
            transform("predicates", compute_saving_share)
        )
        return _build_candidate_savings(
            join_dimension(table_scans, recommendations, ["table_id"], stored=True),
            rule,
            "table_id",
            "detail",
            saving,
        )

    partitioning_recs = rule_tables["rec_partitioning"].selectExpr(
        "table_id", "column_name AS detail"
    )
    clustering_recs = rule_tables["rec_clustering"].selectExpr(
        "table_id", "cluster_by AS detail"
    )
    return [
        estimate_rule_savings(
            "PARTITION",
            partitioning_recs,
            shares.partition_point,
            shares.partition_range,
        ),
        estimate_rule_savings(
            "CLUSTER", clustering_recs, shares.cluster_point, shares.cluster_range
        ),
    ]


def _estimate_statement_savings(
    rule_tables: dict[str, DataFrame], statements: DataFrame, shares: SavingShares
) -> list[DataFrame]:
    """Estimate savings from materializing repeated queries, replacing ``SELECT *`` and dropping write-only tables."""
    scanned_bytes = col("evidence_bytes")
    repeated_runs = statements.filter("are_repeats")
    select_star_runs = statements.filter(array_contains("patterns", "SELECT_STAR"))
    unused_table_writes = join_dimension(
        statements.selectExpr(
            *_RUN_GROUP_KEY, "evidence_bytes", "table_written AS table_id"
        ),
        rule_tables["rec_unused_tables"].filter("write_only").select("table_id"),
        ["table_id"],
    )
    return [
        _build_candidate_savings(
            repeated_runs,
            "MATERIALIZE",
            "fingerprint",
            "coalesce(default_dataset, '')",
            scanned_bytes,
        ),
        _build_candidate_savings(
            select_star_runs,
            "REWRITE",
            "fingerprint",
            "'SELECT_STAR'",
            scanned_bytes * shares.named_columns,
        ),
        _build_candidate_savings(
            unused_table_writes,
            "UNUSED_TABLE",
            "table_id",
            "'write_only'",
            scanned_bytes,
        ),
    ]


def _build_candidate_savings(
    df: DataFrame, rule: str, target_column: str, detail_sql: str, saving: Column
) -> DataFrame:
    return df.select(
        *_RUN_GROUP_KEY,
        lit(rule).alias("rule"),
        col(target_column).alias("target"),
        expr(detail_sql).alias("detail"),
        floor(saving).alias("saving"),
    )
