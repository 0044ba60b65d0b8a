"""Jobs that report on workload cost, table usage and activity over time."""

from pyspark.sql import DataFrame, SparkSession

from scanwise.functions.common import succeeded
from scanwise.operators import table_activity, timeline, unify, usage, waste
from scanwise.plans.workload import Workload
from scanwise.settings import DEFAULTS, Settings
from scanwise.sources.extract import SourceLike


def top_templates(spark: SparkSession, source: SourceLike, k: int = 10) -> DataFrame:
    """Return the top ``k`` query templates by bytes scanned."""
    return usage.find_top_templates(Workload(spark, source).jobs, k)


def usage_rollup(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Aggregate jobs, failures, bytes and duration by day, dataset and user, with subtotals."""
    return usage.compute_usage_rollup(Workload(spark, source).jobs)


def label_chargeback(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Report monthly bytes scanned by team label, including unlabelled and failed jobs."""
    return usage.compute_chargeback(Workload(spark, source).unified_log)


def daily_scan_anomalies(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Find days with unusually high scan volume per dataset, and the top user by bytes scanned."""
    return usage.find_scan_anomalies(Workload(spark, source).jobs)


def template_regressions(
    spark: SparkSession, source: SourceLike, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find query templates whose typical scan size at least doubled between consecutive two-week periods."""
    return usage.find_template_regressions(Workload(spark, source).jobs, settings.as_of)


def table_usage(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Report each table's read, write and user counts, and its last read time."""
    workload = Workload(spark, source)
    return table_activity.compute_table_usage(workload.jobs, workload.tables)


def broken_references(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Find referenced tables that were removed from the catalog or never appeared in it."""
    workload = Workload(spark, source)
    return table_activity.find_broken_references(workload.jobs, workload.listings)


def dropped_column_usage(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Count later references to each dropped column and their failures, to check whether the drop was safe."""
    workload = Workload(spark, source)
    columns = unify.normalise_column_listings(workload.source.read("catalog_columns"))
    return table_activity.compute_dropped_column_usage(
        workload.jobs, columns, workload.batches
    )


def partition_lookback(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute the query lookback in days for each partitioned table, to help choose a retention period."""
    workload = Workload(spark, source)
    return table_activity.compute_partition_lookback(
        workload.unified_log, workload.tables
    )


def reconcile_table_scans(
    spark: SparkSession, source: SourceLike, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconcile reads parsed from SQL with warehouse scan records to catch tables wrongly flagged as unused."""
    workload = Workload(spark, source)
    scans = workload.source.read("job_table_scans")
    return table_activity.reconcile_scans(
        workload.jobs, scans, workload.tables, settings
    )


def hot_join_keys(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Report the join keys used by the workload, as candidates for table keys or pre-joined tables."""
    workload = Workload(spark, source)
    runs_by_user = table_activity.aggregate_runs_by_user(
        workload.jobs.filter(succeeded())
    )
    return table_activity.find_hot_join_keys(*workload.with_statements(runs_by_user))


def full_scan_share(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compare the bytes scanned from each table with its size at query time."""
    workload = Workload(spark, source)
    return table_activity.compute_full_scan_share(
        workload.jobs, workload.listings, workload.batches
    )


def layout_change_effect(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compare scan volume before and after a table was partitioned or clustered."""
    workload = Workload(spark, source)
    return table_activity.measure_layout_change_effect(
        workload.jobs, workload.listings, workload.batches
    )


def hourly_concurrency(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute peak job concurrency and busy time per hour for capacity planning."""
    return timeline.compute_hourly_concurrency(Workload(spark, source).jobs)


def write_conflicts(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Find concurrent writes to the same table, such as a scheduled job triggered twice."""
    return timeline.find_write_conflicts(Workload(spark, source).possible_writers)


def user_sessions(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Group each user's jobs into sessions and report the cost per session."""
    return timeline.build_user_sessions(Workload(spark, source).jobs)


def retry_chains(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Find retry chains of failed statements, with their final outcome and wasted bytes."""
    return timeline.find_retry_chains(Workload(spark, source).unified_log)


def scheduled_templates(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Find query templates that run on a fixed schedule, with their interval and cost."""
    return timeline.find_scheduled_templates(Workload(spark, source).jobs)


def redundant_reruns(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Find reruns of identical queries whose input tables had not changed."""
    return waste.find_redundant_reruns(Workload(spark, source).unified_log)


def unread_refreshes(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Find tables that are refreshed more often than they are read, and the resulting scan cost."""
    workload = Workload(spark, source)
    return waste.find_unread_refreshes(workload.jobs, workload.tables)
