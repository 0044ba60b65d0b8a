"""Time-based workload analysis: concurrency, write conflicts, sessions, retries and schedules."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    sequence,
    sha2,
    stack,
    struct,
    unhex,
    when,
    zeroifnull,
)

from scanwise.functions.common import failed, succeeded, sum_or_zero
from scanwise.functions.times import (
    HOUR,
    MINUTE,
    SECOND,
    floor_time,
    micros_between,
    add_micros,
)
from scanwise.operators.scale.joins import join_dimension
from scanwise.operators.scale.ordered import with_running_aggregates
from scanwise.operators.scale.sessions import time_bucket, with_session_start
from scanwise.operators.statements import with_templates, with_table_written
from scanwise.sources.scratch import materialize

# To limit skew, pair generation is split across tasks for writes with more overlaps than this.
_PARTNERS_PER_TASK = 10_000


def compute_hourly_concurrency(jobs: DataFrame) -> DataFrame:
    """Compute active jobs, peak concurrency and total busy time per clock hour.

    Jobs are split at hour boundaries, and each segment emits +1 at its start and -1 at its end.
    The running sum of these deltas is the concurrency.
    """
    first_hour = floor_time(col("start_ts"), HOUR)
    hours = sequence(first_hour, add_micros(col("end_ts"), -1), expr("INTERVAL 1 HOUR"))
    hour = col("hour_start")
    start_offset = greatest(micros_between(hour, col("start_ts")), lit(0))
    end_offset = least(micros_between(hour, col("end_ts")), lit(HOUR))
    deltas = (
        jobs.filter(col("duration_ms") > 0)
        .withColumn("hour_start", explode(hours))
        .select(
            hour,
            stack(lit(2), start_offset, lit(1), end_offset, lit(-1)).alias(
                "offset", "step"
            ),
        )
        .groupBy(hour, "offset")
        .agg(F.sum("step").alias("step"), count_if(col("step") > 0).alias("entering"))
    )
    concurrency = with_running_aggregates(
        deltas, ["hour_start"], ["offset"], sum_before={"level": col("step")}
    )
    return concurrency.groupBy(hour).agg(
        F.sum("entering").alias("active_jobs"),
        F.max(col("level") + col("step")).alias("peak_jobs"),
        F.sum(-col("step") * col("offset")).alias("busy_us"),
    )


def find_write_conflicts(jobs: DataFrame) -> DataFrame:
    """Find all pairs of jobs that wrote to the same table concurrently.

    Each table's writes are numbered by start time. Writes that start while a job is running have
    consecutive numbers, so only overlapping pairs are generated, avoiding an all-pairs comparison.
    """
    job = struct(
        "job_id", "start_ts", "end_ts", "fingerprint", failed().alias("failed")
    )
    events = (
        with_table_written(jobs.filter(col("duration_ms") > 0))
        .filter(col("table_written").isNotNull())
        .select(
            col("table_written").alias("table_id"),
            "job_id",
            job.alias("job"),
            expr("stack(2, start_ts, 1, end_ts, 0) AS (moment, starts)"),
        )
    )
    numbered_events = with_running_aggregates(
        materialize(events),
        ["table_id"],
        ["moment", "starts", "job_id"],
        sum_before={"started": col("starts")},
    )
    writes = materialize(
        numbered_events.groupBy("table_id", "job").agg(
            F.min("started").alias("number"),
            (F.max("started") - 1).alias("last_partner"),
        )
    )

    first_index = col("number") + 1
    last_index = col("last_partner")
    chunk_size = _PARTNERS_PER_TASK
    overlap_indices = sequence(
        "chunk", least(col("chunk") + (chunk_size - 1), last_index)
    )
    pairs = (
        writes.filter(last_index >= first_index)
        .withColumn(
            "chunk", explode(sequence(first_index, last_index, lit(chunk_size)))
        )
        .repartition("table_id", "number", "chunk")
        .select(
            "table_id",
            col("job").alias("earlier"),
            explode(overlap_indices).alias("number"),
        )
        .join(
            writes.selectExpr("table_id", "number", "job AS later"),
            ["table_id", "number"],
        )
    )
    overlap_end = least("earlier.end_ts", "later.end_ts")
    return pairs.select(
        least("earlier.job_id", "later.job_id").alias("job_a"),
        greatest("earlier.job_id", "later.job_id").alias("job_b"),
        "table_id",
        micros_between(col("later.start_ts"), overlap_end).alias("overlap_us"),
        (col("earlier.fingerprint") == col("later.fingerprint")).alias("same_template"),
        (col("earlier.failed") | col("later.failed")).alias("any_failed"),
    )


def build_user_sessions(jobs: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Group each user's jobs into sessions, with at most ``gap_seconds`` between consecutive starts."""
    template_stats = materialize(
        with_templates(jobs)
        .groupBy("user_name", time_bucket("start_ts", gap_seconds), "fingerprint")
        .agg(
            F.min("start_ts").alias("first_ts"),
            F.max("start_ts").alias("last_ts"),
            count("*").alias("jobs"),
            count_if(failed()).alias("failures"),
            sum_or_zero("bytes_scanned").alias("total_bytes"),
        )
    )
    buckets = template_stats.groupBy("user_name", "cell").agg(
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts")
    )
    sessions = with_session_start(buckets, ["user_name"], gap_seconds).drop(
        "first_ts", "last_ts"
    )
    return (
        template_stats.join(sessions, ["user_name", "cell"])
        .groupBy("user_name", col("session_start").alias("first_ts"))
        .agg(
            F.max("last_ts").alias("last_ts"),
            F.sum("jobs").alias("jobs"),
            F.sum("failures").alias("failures"),
            count_distinct("fingerprint").alias("templates"),
            F.sum("total_bytes").alias("total_bytes"),
        )
    )


def find_retry_chains(jobs: DataFrame, within_seconds: int = 600) -> DataFrame:
    """Find job sequences in which a user resubmitted identical query text shortly after a failure."""
    keys = ["user_name", "text_hash"]
    attempts = jobs.filter(col("query_text").isNotNull()).select(
        "user_name",
        unhex(sha2("query_text", 256)).alias("text_hash"),
        "start_ts",
        "job_id",
        "status",
        when(failed(), col("bytes_scanned")).alias("wasted"),
    )
    attempts = materialize(attempts)
    failed_keys = materialize(attempts.filter(failed()).select(*keys).distinct())
    numbered_attempts = with_running_aggregates(
        join_dimension(attempts, failed_keys, keys, stored=True),
        keys,
        ["start_ts", "job_id"],
        sum_before={"place": lit(1)},
        last_before={"previous": struct("job_id", "start_ts", "status", "wasted")},
    )
    gap_us = micros_between(col("previous.start_ts"), col("start_ts"))
    retries = numbered_attempts.filter(
        (col("previous.status") == "FAILED") & (gap_us <= within_seconds * SECOND)
    )

    # Gaps and islands: the attempt index minus the retry index is constant within a chain.
    numbered_retries = with_running_aggregates(
        retries, keys, ["place"], sum_before={"retry": lit(1)}
    )
    first_attempt = min_by("previous", "place")
    return (
        numbered_retries.groupBy(*keys, col("place") - col("retry"))
        .agg(
            first_attempt["job_id"].alias("first_job_id"),
            first_attempt["start_ts"].alias("first_ts"),
            (count("*") + 1).alias("attempts"),
            max_by("status", "place").alias("final_status"),
            (zeroifnull(first_attempt["wasted"]) + sum_or_zero("wasted")).alias(
                "wasted_bytes"
            ),
        )
        .select(
            "first_job_id",
            "user_name",
            "first_ts",
            "attempts",
            "final_status",
            "wasted_bytes",
        )
    )


def find_scheduled_templates(
    jobs: DataFrame, min_runs: int = 6, min_share: Fraction = Fraction(3, 5)
) -> DataFrame:
    """Find statements that a user runs at a fixed interval.

    At least ``min_share`` of the gaps between runs, rounded to whole minutes, must equal the interval.
    """
    keys = ["user_name", "default_dataset", "fingerprint"]
    runs = (
        with_templates(jobs)
        .filter(succeeded() & col("template").isNotNull())
        .select(*keys, "start_ts", "job_id", "bytes_scanned")
    )
    runs_with_previous = with_running_aggregates(
        materialize(runs),
        keys,
        ["start_ts", "job_id"],
        last_before={"previous": col("start_ts")},
    )
    gap_us = micros_between(col("previous"), col("start_ts"))
    gap_minutes = call_function("div", gap_us + MINUTE // 2, lit(MINUTE))
    by_gap = runs_with_previous.groupBy(*keys, gap_minutes.alias("minutes")).agg(
        count("*").alias("jobs"),
        F.max("start_ts").alias("last_ts"),
        sum_or_zero("bytes_scanned").alias("total_bytes"),
    )
    frequency_sort_key = when(col("minutes") > 0, struct("jobs", -col("minutes")))
    schedules = by_gap.groupBy(*keys).agg(
        max_by("minutes", frequency_sort_key).alias("period_minutes"),
        F.max(frequency_sort_key)["jobs"].alias("on_period"),
        F.sum("jobs").alias("runs"),
        F.max("last_ts").alias("last_ts"),
        F.sum("total_bytes").alias("total_bytes"),
    )
    is_periodic = (
        col("on_period") * min_share.denominator
        >= (col("runs") - 1) * min_share.numerator
    )
    return schedules.filter((col("runs") >= min_runs) & is_periodic)
