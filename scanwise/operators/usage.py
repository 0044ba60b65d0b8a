"""Warehouse cost analysis by user, dataset, label and query template."""

from datetime import datetime, timedelta
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    get,
    grouping_id,
    least,
    lit,
    md5,
    min_by,
    nullif,
    size,
    sort_array,
    struct,
    trunc,
    try_divide,
    try_multiply,
    unix_date,
)

from scanwise.functions.common import ceil_div, failed, succeeded, sum_or_zero
from scanwise.functions.times import timestamp_literal, within
from scanwise.operators.scale.joins import join_dimension
from scanwise.operators.scale.ordered import compute_exact_quantiles
from scanwise.operators.statements import pre_aggregate, with_templates
from scanwise.sources.scratch import materialize


def find_top_templates(jobs: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` query templates by bytes scanned in successful jobs."""
    by_user = pre_aggregate(
        jobs.filter(succeeded()),
        ["user_name"],
        count("*").alias("runs"),
        sum_or_zero("bytes_scanned").alias("bytes"),
    )
    return (
        by_user.groupBy("template")
        .agg(
            F.sum("runs").alias("runs"),
            count_distinct("user_name").alias("users"),
            F.sum("bytes").alias("total_bytes"),
        )
        .select(md5("template").alias("fingerprint"), "*")
        .orderBy(desc("total_bytes"), "fingerprint")
        .limit(k)
    )


def compute_usage_rollup(jobs: DataFrame) -> DataFrame:
    """Roll up usage by day, dataset and user (level 0), day and dataset (1), day (2), and overall (3)."""
    keys = ["day", "default_dataset", "user_name"]
    measures = ["jobs", "failures", "total_bytes", "total_duration_ms"]
    base_totals = jobs.groupBy(*keys).agg(
        count("*").alias("jobs"),
        count_if(failed()).alias("failures"),
        sum_or_zero("bytes_scanned").alias("total_bytes"),
        sum_or_zero("duration_ms").alias("total_duration_ms"),
    )
    level = bit_count(grouping_id()).alias("level")
    return (
        base_totals.rollup(*keys)
        .agg(level, *(F.sum(name).alias(name) for name in measures))
        .select("level", *keys, *measures)
    )


def compute_chargeback(jobs: DataFrame, label: str = "team") -> DataFrame:
    """Aggregate monthly bytes scanned by label value. Jobs without the label form a separate group."""
    owner = nullif(col("labels")[label], lit(""))
    usage = materialize(
        jobs.groupBy(trunc("day", "month").alias("month"), owner.alias(label)).agg(
            count("*").alias("jobs"),
            sum_or_zero("bytes_scanned").alias("total_bytes"),
            sum_or_zero("bytes_scanned", failed()).alias("failed_bytes"),
        )
    )
    monthly_totals = materialize(
        usage.groupBy("month").agg(F.sum("total_bytes").alias("month_bytes"))
    )
    share = try_divide("total_bytes", "month_bytes")
    return join_dimension(usage, monthly_totals, ["month"]).select(
        *usage.columns, share.alias("share")
    )


def find_scan_anomalies(
    jobs: DataFrame, history_days: int = 28, min_history_days: int = 7, factor: int = 5
) -> DataFrame:
    """Find days when a dataset's bytes scanned exceeded ``factor`` times its rolling median, with the top user.

    The baseline is the lower median over the preceding ``history_days``, ignoring days without jobs.
    """
    by_user = jobs.groupBy("default_dataset", "day", "user_name").agg(
        sum_or_zero("bytes_scanned").alias("bytes")
    )
    by_day = by_user.groupBy("default_dataset", "day").agg(
        F.sum("bytes").alias("total_bytes"),
        min_by("user_name", struct(-col("bytes"), "user_name")).alias("top_user"),
        F.max("bytes").alias("top_user_bytes"),
    )
    history_window = (
        Window.partitionBy("default_dataset")
        .orderBy(unix_date("day"))
        .rangeBetween(-history_days, -1)
    )
    day_count = size("history").cast("bigint")
    return (
        by_day.withColumn(
            "history", sort_array(collect_list("total_bytes").over(history_window))
        )
        .select(
            "default_dataset",
            "day",
            "total_bytes",
            get("history", ceil_div(day_count, 2).cast("int") - 1).alias("usual_bytes"),
            day_count.alias("history_days"),
            "top_user",
            "top_user_bytes",
        )
        .filter((col("history_days") >= min_history_days) & (col("usual_bytes") > 0))
        .filter(col("total_bytes") > try_multiply("usual_bytes", lit(factor)))
    )


def find_template_regressions(
    jobs: DataFrame,
    as_of: datetime,
    period_days: int = 14,
    min_runs: int = 5,
    factor: int = 2,
) -> DataFrame:
    """Find statements whose median bytes scanned grew at least ``factor`` times between the last two periods."""
    period = timedelta(days=period_days)
    keys = ["default_dataset", "fingerprint"]
    scans = (
        with_templates(
            jobs.filter(succeeded() & within("start_ts", as_of - 2 * period, as_of))
        )
        .filter(col("template").isNotNull())
        .withColumn("after", col("start_ts") >= timestamp_literal(as_of - period))
    )
    medians = compute_exact_quantiles(
        scans, [*keys, "after"], "bytes_scanned", {"median": Fraction(1, 2)}
    )

    is_current_period = col("after")
    period_stats = medians.groupBy(*keys).agg(
        sum_or_zero("observations", ~is_current_period).alias("runs_before"),
        sum_or_zero("observations", is_current_period).alias("runs_after"),
        sum_or_zero("median", ~is_current_period).alias("median_before"),
        sum_or_zero("median", is_current_period).alias("median_after"),
    )
    return period_stats.filter(
        (least("runs_before", "runs_after") >= min_runs)
        & (col("median_before") > 0)
        & (col("median_after") >= try_multiply("median_before", lit(factor)))
    ).withColumn("ratio", col("median_after") / col("median_before"))
