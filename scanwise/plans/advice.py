"""Jobs that generate optimisation recommendations."""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from scanwise.operators import (
    housekeeping,
    recommend,
    rewrite,
    savings,
    table_activity,
    unify,
)
from scanwise.operators.statements import analysed_jobs, summarise_statements
from scanwise.plans import stages
from scanwise.plans.workload import Workload, open_table_store
from scanwise.session import run_concurrently
from scanwise.settings import DEFAULTS, Settings
from scanwise.sources.extract import SourceLike
from scanwise.sources.tables import Progress, StoreWithViews, TableStore


def rec_unused_tables(
    spark: SparkSession, source: SourceLike, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find tables with no recent reads and flag those that are still being written."""
    workload = Workload(spark, source)
    return recommend.find_unused_tables(workload.jobs, workload.tables, settings)


def rec_partitioning(
    spark: SparkSession, source: SourceLike, settings: Settings = DEFAULTS
) -> DataFrame:
    """Recommend a partition column for each large unpartitioned table, based on observed filters."""
    return recommend.recommend_partitioning(
        *Workload(spark, source).resolved(), settings
    )


def rec_clustering(
    spark: SparkSession, source: SourceLike, settings: Settings = DEFAULTS
) -> DataFrame:
    """Recommend clustering columns for each large unclustered table, based on observed filters and joins."""
    return recommend.recommend_clustering(*Workload(spark, source).resolved(), settings)


def rec_materialization(
    spark: SparkSession, source: SourceLike, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find aggregate queries that run often enough to be worth materializing."""
    return recommend.recommend_materialization(Workload(spark, source).jobs, settings)


def rec_rewrites(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Recommend query templates to rewrite for each anti-pattern, with their cost and an example."""
    return recommend.recommend_rewrites(Workload(spark, source).successful_statements)


def rec_partition_filters(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Find query templates that read a partitioned table without a partition filter."""
    return housekeeping.find_missing_partition_filters(
        *Workload(spark, source).resolved()
    )


def rec_incremental_loads(
    spark: SparkSession, source: SourceLike, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find large tables with repeated full rebuilds and suggest a column for incremental loading."""
    workload = Workload(spark, source)
    return housekeeping.find_full_rebuilds(
        summarise_statements(workload.possible_writers), workload.catalog, settings
    )


def rec_unused_columns(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Find columns of active tables that no statement reading the table references."""
    workload = Workload(spark, source)
    return housekeeping.find_unused_columns(
        workload.successful_statements, workload.catalog
    )


def rec_duplicate_tables(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Find likely duplicates of a more heavily used table in the same dataset."""
    workload = Workload(spark, source)
    usage = table_activity.compute_table_usage(workload.jobs, workload.tables)
    return housekeeping.find_duplicate_tables(workload.catalog, usage)


def rec_dead_tables(
    spark: SparkSession, source: SourceLike, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find chains of tables with no downstream queries and report their refresh cost."""
    workload = Workload(spark, source)
    return housekeeping.find_dead_tables(
        workload.jobs, workload.tables, workload.views, settings
    )


def rewrite_statements(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Generate cheaper, runnable SQL for statements with ``SELECT *``, a non-sargable filter or a redundant sort."""
    workload = Workload(spark, source)
    return rewrite.rewrite_statements(workload.unified_log, workload.catalog)


def recommendation_stage(
    spark: SparkSession,
    source: SourceLike,
    work_dir: str | None = None,
    settings: Settings = DEFAULTS,
    analysis: TableStore | None = None,
) -> DataFrame:
    """Write one table per core rule, then write and return their ranked union.

    The source is analysed first, unless an existing ``analysis`` for these settings is provided.
    """
    analysis = analysis or _get_analysed_store(
        Workload(spark, source), settings, work_dir
    )
    return stages.build_recommendations(
        open_table_store(spark, work_dir), settings, analysis
    )


def rec_savings_estimate(
    spark: SparkSession, source: SourceLike, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate savings per core recommendation and identify the subset that covers nearly all of the total."""
    store = _get_analysed_store(Workload(spark, source), settings)
    rule_tables = stages.apply_rules(open_table_store(spark, None), settings, store)
    return savings.estimate_savings(
        rule_tables, store.read("statements"), store.read("unified_catalog")
    )


def recommendation_changes(
    spark: SparkSession,
    source: SourceLike,
    settings: Settings = DEFAULTS,
    days_between_runs: int = 7,
) -> DataFrame:
    """Classify recommendations as NEW, KEPT or GONE relative to those computed from the previous snapshot."""
    workload = Workload(spark, source)
    snapshot_ids = unify.list_extract_ids(workload.catalog_tables, "snapshot_id")
    analysis = _get_analysed_store(workload, settings)

    def build_current() -> DataFrame:
        return recommendation_stage(spark, source, settings=settings, analysis=analysis)

    def build_previous() -> DataFrame:
        prev_settings = replace(
            settings, as_of=settings.as_of - timedelta(days=days_between_runs)
        )
        prev_workload = Workload(spark, source, snapshot_ids[-2])
        # A completed run may cover only part of the source log, so its jobs cannot be reused here.
        store = (
            _get_analysed_store(prev_workload, prev_settings)
            if workload.analysed
            else _build_previous_extract_store(prev_workload, prev_settings, analysis)
        )
        return stages.build_recommendations(store, prev_settings)

    if len(snapshot_ids) < 2:
        current = build_current()
        return recommend.diff_recommendations(current.limit(0), current)
    return recommend.diff_recommendations(
        *run_concurrently(spark, build_previous, build_current)
    )


def _get_analysed_store(
    workload: Workload, settings: Settings, work_dir: str | None = None
) -> TableStore:
    """Return a store with the rules' input tables, reused from a completed run or built from the raw data."""
    if workload.analysed:
        return workload.analysed
    store = open_table_store(workload.spark, work_dir)
    store.mark(Progress.NONE)
    jobs = analysed_jobs(unify.current_jobs(workload.log, ids_first=True))
    store.write_all({"analysed_jobs": jobs, "unified_catalog": workload.catalog})
    stages.resolve_statements(store, recent=recommend.is_recent(settings))
    return store


def _build_previous_extract_store(
    prev_workload: Workload, settings: Settings, analysis: TableStore
) -> TableStore:
    """Build the analysed store for an earlier extract, reusing the ``analysis`` of the full log.

    Jobs that no later batch updated are identical in both, so only superseded versions are reanalysed.
    """
    store = open_table_store(prev_workload.spark, None)
    jobs = analysis.read("analysed_jobs")
    is_later_batch = col("batch_id") > prev_workload.up_to_extract
    superseded = analysed_jobs(
        unify.superseded_jobs(prev_workload.log, jobs.filter(is_later_batch))
    )
    stored_tables = store.write_all(
        {"superseded_jobs": superseded, "unified_catalog": prev_workload.catalog}
    )
    store = StoreWithViews(
        store,
        analysed_jobs=jobs.filter(~is_later_batch).unionByName(
            stored_tables["superseded_jobs"]
        ),
    )
    stages.resolve_statements(store, recent=recommend.is_recent(settings))
    return store
