"""Streaming jobs over raw query log rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, zeroifnull
from pyspark.sql.streaming import DataStreamWriter

from scanwise.functions.common import failed, sum_or_zero
from scanwise.functions.times import (
    HOUR,
    SECOND,
    floor_time,
    timestamp_literal,
    add_micros,
)
from scanwise.operators.scale.sessions import time_bucket, with_session_start
from scanwise.operators.unify import current_jobs
from scanwise.schemas import get_schema
from scanwise.sources.scratch import materialized
from scanwise.sources.tables import AppendOnceTable, MergedTable
from scanwise.streaming.job import StreamJob

_JOB_STATE_SCHEMA = """
    job_id bigint, batch_id bigint, user_name string, default_dataset string,
    start_ts timestamp_ntz, end_ts timestamp_ntz, bytes_scanned bigint, status string"""
_USAGE_SCHEMA = """
    hour_start timestamp_ntz, default_dataset string,
    jobs bigint, failures bigint, running bigint, total_bytes bigint"""
_FAILURE_SCHEMA = "job_id bigint, user_name string, start_ts timestamp_ntz"
_FAILURE_KEY = ("job_id", "user_name", "start_ts")
_BURST_SCHEMA = (
    "user_name string, first_ts timestamp_ntz, last_ts timestamp_ntz, failures bigint"
)
_IS_NEW_OR_RESTATED = "old_batch_id IS NULL OR batch_id > old_batch_id"


class LandingIngest(StreamJob):
    """Appends the rows of each landing file to the target table exactly once."""

    def read(self) -> DataFrame:
        return self.spark.read.schema(get_schema("query_log")).parquet(
            self._path("query_log")
        )

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.format("parquet").option(
            "path", self._path("query_log")
        )


class UnifiedLog(StreamJob):
    """Maintains the latest state of each job (highest ``batch_id``), regardless of arrival order.

    The target table also serves as the state store: each micro-batch upserts only new or restated jobs.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        super().__init__(spark, base_dir)
        self.jobs = MergedTable(
            spark, self._path("jobs"), _JOB_STATE_SCHEMA, ["job_id"]
        )

    def read(self) -> DataFrame:
        return self.jobs.read()

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.drop("query_text", "labels_json").writeStream.foreachBatch(
            self._apply
        )

    def _apply(self, batch_df: DataFrame, micro_batch_id: int) -> None:
        updates = current_jobs(batch_df).select(*self.jobs.schema.names)
        self.jobs.merge(
            updates,
            lambda jobs: self._take_note(
                jobs.filter(_IS_NEW_OR_RESTATED), micro_batch_id
            ),
        )

    def _take_note(self, changed_jobs: DataFrame, micro_batch_id: int) -> DataFrame:
        """Hook called before the upsert with the changed jobs and their previous values (``old_*`` columns)."""
        return changed_jobs


class HourlyUsage(UnifiedLog):
    """Maintains totals per hour and dataset, retracting a job's previous contribution when it is restated.

    Totals are committed before the job states, and only once per micro-batch, so replaying a
    micro-batch after a crash between the two commits does not double count.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        super().__init__(spark, base_dir)
        self.usage = MergedTable(
            spark, self._path("usage"), _USAGE_SCHEMA, ["hour_start", "default_dataset"]
        )

    def read(self) -> DataFrame:
        return self.usage.read().filter(col("jobs") > 0)

    def _take_note(self, changed_jobs: DataFrame, micro_batch_id: int) -> DataFrame:
        def build_signed_record(prefix: str, sign: int) -> Column:
            usage_columns = ("start_ts", "default_dataset", "status", "bytes_scanned")
            return struct(
                *(col(prefix + name).alias(name) for name in usage_columns),
                lit(sign).alias("sign"),
            )

        corrections = (
            changed_jobs.select(
                inline(
                    array(build_signed_record("", 1), build_signed_record("old_", -1))
                )
            )
            .filter(col("start_ts").isNotNull())
            .groupBy(
                floor_time(col("start_ts"), HOUR).alias("hour_start"), "default_dataset"
            )
            .agg(
                sum_or_zero("sign").alias("jobs"),
                sum_or_zero("sign", failed()).alias("failures"),
                sum_or_zero("sign", col("status") == "RUNNING").alias("running"),
                sum_or_zero(col("sign") * col("bytes_scanned")).alias("total_bytes"),
            )
        )
        self.usage.merge(corrections, _apply_usage_deltas, micro_batch_id)
        return changed_jobs


class FailureBursts(StreamJob):
    """Sessionizes each user's failures into bursts, with at most ``gap_seconds`` between consecutive start times.

    Sessions below ``min_failures`` are also stored, because a late-arriving failure may merge them into a burst.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        gap_seconds: int = 300,
        min_failures: int = 3,
    ):
        super().__init__(spark, base_dir)
        self.gap_seconds = gap_seconds
        self.min_failures = min_failures
        self.failures = AppendOnceTable(
            spark, self._path("failures"), _FAILURE_SCHEMA, _FAILURE_KEY
        )
        self.bursts = MergedTable(
            spark, self._path("bursts"), _BURST_SCHEMA, ["last_ts", "user_name"]
        )

    def read(self) -> DataFrame:
        return self.bursts.read().filter(col("failures") >= self.min_failures)

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return (
            stream.filter(failed())
            .select(*_FAILURE_KEY)
            .writeStream.foreachBatch(self._apply)
        )

    def _apply(self, failures: DataFrame, micro_batch_id: int) -> None:
        new_spans = self.failures.append(failures, micro_batch_id).selectExpr(
            "user_name", "start_ts AS first_ts", "start_ts AS last_ts", "1L AS failures"
        )
        earliest_ts = new_spans.agg(F.min("first_ts")).first()[0]
        if earliest_ts is None:
            return
        within_lookback = col("last_ts") >= add_micros(
            timestamp_literal(earliest_ts), -self.gap_seconds * SECOND
        )
        candidates = self.bursts.read(within_lookback).join(
            new_spans.select("user_name").distinct(), "user_name", "left_semi"
        )
        with materialized(candidates) as existing_spans:
            self.bursts.replace(
                existing_spans,
                self._join_bursts(existing_spans, new_spans),
                micro_batch_id,
            )

    def _join_bursts(
        self, existing_spans: DataFrame, new_spans: DataFrame
    ) -> DataFrame:
        span_aggs = (
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.sum("failures").alias("failures"),
        )
        spans = existing_spans.unionByName(new_spans)
        buckets = spans.groupBy(
            "user_name", time_bucket("first_ts", self.gap_seconds)
        ).agg(*span_aggs)
        sessionized = with_session_start(buckets, ["user_name"], self.gap_seconds)
        return sessionized.groupBy("user_name", "session_start").agg(*span_aggs)


def _apply_usage_deltas(corrections: DataFrame) -> DataFrame:
    measures = ("jobs", "failures", "running", "total_bytes")
    nonzero_deltas = corrections.filter(
        " OR ".join(f"{name} != 0" for name in measures)
    )
    return nonzero_deltas.withColumns(
        {name: col(name) + zeroifnull(f"old_{name}") for name in measures}
    )
