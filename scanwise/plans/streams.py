"""Streaming jobs that process all available source files and then stop.

Rerun a job with the same ``work_dir`` to process only the files that have arrived since its last run.
"""

from pyspark.sql import DataFrame, SparkSession

from scanwise.plans.workload import Workload, resolve_work_folder
from scanwise.sources.extract import SourceLike, as_source
from scanwise.streaming.alerts import ScanAlerts
from scanwise.streaming.log import FailureBursts, HourlyUsage, LandingIngest, UnifiedLog
from scanwise.streaming.runs import RunMonitor


def stream_ingest_landing(
    spark: SparkSession, source: SourceLike, work_dir: str | None = None
) -> DataFrame:
    """Append each new log file to the target table exactly once."""
    job = LandingIngest(spark, _get_stream_folder(spark, work_dir, "ingest"))
    return job.catch_up(as_source(spark, source).stream("query_log"))


def stream_unified_log(
    spark: SparkSession, source: SourceLike, work_dir: str | None = None
) -> DataFrame:
    """Maintain the latest state of each job, handling out-of-order records."""
    job = UnifiedLog(spark, _get_stream_folder(spark, work_dir, "unified_log"))
    return job.catch_up(as_source(spark, source).stream("query_log"))


def stream_hourly_usage(
    spark: SparkSession, source: SourceLike, work_dir: str | None = None
) -> DataFrame:
    """Maintain hourly usage per dataset, correcting for late-arriving and updated jobs."""
    job = HourlyUsage(spark, _get_stream_folder(spark, work_dir, "hourly_usage"))
    return job.catch_up(as_source(spark, source).stream("query_log"))


def stream_scan_alerts(
    spark: SparkSession, source: SourceLike, work_dir: str | None = None
) -> DataFrame:
    """Alert once when a statement with an anti-pattern runs an expensive scan on a large table."""
    workload = Workload(spark, source)
    job = ScanAlerts(
        spark, _get_stream_folder(spark, work_dir, "scan_alerts"), workload.tables
    )
    return job.catch_up(workload.source.stream("query_log"))


def stream_failure_bursts(
    spark: SparkSession, source: SourceLike, work_dir: str | None = None
) -> DataFrame:
    """Track bursts of job failures per user or service account."""
    job = FailureBursts(spark, _get_stream_folder(spark, work_dir, "failure_bursts"))
    return job.catch_up(as_source(spark, source).stream("query_log"))


def stream_run_monitor(
    spark: SparkSession, source: SourceLike, work_dir: str | None = None
) -> DataFrame:
    """Track the progress of each advisor run and detect runs that have stopped logging."""
    job = RunMonitor(spark, _get_stream_folder(spark, work_dir, "run_monitor"))
    return job.catch_up(as_source(spark, source).stream("run_log_lines"))


def _get_stream_folder(spark: SparkSession, work_dir: str | None, name: str) -> str:
    return f"{resolve_work_folder(spark, work_dir)}/streams/{name}"
