"""Approximate metrics from bounded-size sketches and samples, for when exact results are too expensive."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    md5,
    percentile_approx,
    pmod,
    spark_partition_id,
    unix_date,
    xxhash64,
)

from scanwise.functions.common import ceil_div, succeeded
from scanwise.operators.scale.ordered import with_running_aggregates
from scanwise.operators.statements import with_kinds, with_templates, with_tables_read
from scanwise.sources.scratch import materialize

# Per-task sketches are pre-aggregated into this many groups, so that no single task merges them all.
_MERGE_GROUPS = 64


def build_daily_reader_sketches(
    jobs: DataFrame, tables: DataFrame, precision: int = 13
) -> DataFrame:
    """Return the successful read count and a HyperLogLog sketch of readers per catalog table and day.

    A sketch has at most ``2 ** precision`` registers; 13 gives a standard error near 1 percent.
    """
    return (
        with_tables_read(jobs.filter(succeeded()))
        .withColumn("table_id", explode("tables_read"))
        .groupBy("table_id", "day")
        .agg(
            count("*").alias("reads"),
            # Hash first, because the sketch would ignore an empty user name.
            hll_sketch_agg(xxhash64("user_name"), precision).alias("readers"),
        )
        .join(tables, "table_id", "left_semi")
    )


def estimate_rolling_readers(sketches: DataFrame, days: int = 7) -> DataFrame:
    """Estimate each table's distinct readers over a rolling window of ``days`` days from daily sketches."""
    window = (
        Window.partitionBy("table_id")
        .orderBy(unix_date("day"))
        .rangeBetween(1 - days, 0)
    )
    readers = hll_sketch_estimate(hll_union_agg("readers").over(window))
    return sketches.select(
        "table_id", "day", "reads", readers.alias(f"readers_{days}d")
    )


def estimate_duration_quantiles(
    jobs: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate the p50, p95 and p99 durations of successful jobs per dataset and statement kind."""
    quantiles = percentile_approx(
        "duration_ms", [0.5, 0.95, 0.99], round(1 / rank_error)
    )
    return (
        with_kinds(jobs.filter(succeeded() & (col("duration_ms") >= 0)))
        .groupBy("default_dataset", "kind")
        .agg(
            count("*").alias("jobs"),
            quantiles[0].alias("p50_ms"),
            quantiles[1].alias("p95_ms"),
            quantiles[2].alias("p99_ms"),
            F.max("duration_ms").alias("max_ms"),
        )
    )


def find_frequent_templates(
    jobs: DataFrame, min_share: float = 0.0025, max_error: float = 0.0005
) -> DataFrame:
    """Find query templates that account for at least ``min_share`` of all jobs, within ``max_error``.

    Each task keeps a frequent-items sketch, so the long tail of rare templates is never shuffled.
    """
    # The count error is at most 3.5 / max_items_tracked of all rows, regardless of row order.
    max_items_tracked = math.ceil(3.5 / max_error)
    partial_sketches = (
        with_templates(jobs)
        .filter(col("template").isNotNull())
        .withColumn("merge_group", pmod(spark_partition_id(), lit(_MERGE_GROUPS)))
        .groupBy("merge_group")
        .agg(
            expr(f"approx_top_k_accumulate(template, {max_items_tracked})").alias(
                "sketch"
            ),
            count("*").alias("jobs"),
        )
    )
    top_k = math.ceil(1 / (min_share - max_error))
    # Group by a constant, because a global approx_top_k_combine fails on an empty partition.
    merged = partial_sketches.groupBy(lit("all")).agg(
        expr(
            f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {top_k})"
        ).alias("top"),
        F.sum("jobs").alias("total_jobs"),
    )
    return (
        merged.select(inline("top").alias("template", "estimated_runs"), "total_jobs")
        .filter(col("estimated_runs") >= col("total_jobs") * min_share)
        .select(md5("template").alias("fingerprint"), "*")
    )


def workload_sample(
    jobs: DataFrame, downsample_factor: int = 20, seed: int = 0
) -> DataFrame:
    """Return a deterministic sample of successful jobs, stratified by dataset and statement kind.

    Each stratum keeps one in ``downsample_factor`` jobs, rounded up, taking those with the lowest job id
    hashes. ``weight`` is the number of jobs that each sampled row represents.
    """
    strata_keys = ["default_dataset", "kind"]
    eligible = jobs.filter(succeeded() & col("query_text").isNotNull())
    job_hash = xxhash64("job_id", lit(seed)).alias("draw")
    ranked = with_running_aggregates(
        materialize(with_kinds(eligible).select("job_id", *strata_keys, job_hash)),
        strata_keys,
        ["draw", "job_id"],
        sum_before={"place": lit(1)},
        group_total={"population": lit(1)},
    )
    sample_size = ceil_div(col("population"), downsample_factor)
    sampled_ids = ranked.filter(col("place") < sample_size).withColumn(
        "weight", col("population") / sample_size
    )
    sampled_jobs = eligible.select("job_id", "start_ts", "query_text").join(
        sampled_ids, "job_id"
    )
    return sampled_jobs.select(
        "job_id", *strata_keys, "start_ts", "query_text", "weight"
    )
