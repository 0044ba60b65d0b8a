"""Jobs that extract, validate, load and unify the source tables."""

from collections.abc import Sequence
from contextlib import AbstractContextManager, nullcontext

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    count,
    lit,
    size,
    sort_array,
)

from scanwise.functions.labels import format_labels
from scanwise.operators import incremental, unify, validate
from scanwise.plans.advisor import Advisor
from scanwise.plans.workload import Workload, open_table_store, resolve_work_folder
from scanwise.settings import DEFAULTS, Settings
from scanwise.sources import extract
from scanwise.sources.database import Database, embedded_database
from scanwise.sources.extract import SourceLike, as_source
from scanwise.sources.publish import load_database, publish

JDBC_CONFIG_PREFIX = "spark.scanwise.jdbc."


def extract_catalog(
    spark: SparkSession,
    source: SourceLike,
    work_dir: str | None = None,
    datasets: Sequence[str] | None = None,
) -> DataFrame:
    """Extract the latest catalog snapshot to the landing zone and summarise the landed data per table."""
    landing = Advisor(spark, work_dir).landing
    snapshot_id = extract.extract_catalog(as_source(spark, source), landing, datasets)
    key_cols = ["dataset", "table_name"]

    def group_landed_rows(table: str) -> GroupedData:
        return (
            landing.load(table)
            .filter(col("snapshot_id") == lit(snapshot_id))
            .groupBy(*key_cols)
        )

    tables = group_landed_rows("catalog_tables").agg(
        count("*").alias("table_rows"),
        F.max("size_bytes").alias("size_bytes"),
        F.max("partition_column").alias("partition_column"),
    )
    columns = group_landed_rows("catalog_columns").agg(
        count("*").alias("column_rows"),
        array_join(sort_array(collect_set("column_name")), ",").alias("column_names"),
    )
    return (
        tables.join(columns, key_cols, "full")
        .fillna({"table_rows": 0, "column_rows": 0, "column_names": ""})
        .select(
            *key_cols,
            "table_rows",
            "column_rows",
            "size_bytes",
            "partition_column",
            "column_names",
        )
    )


def extract_query_log(
    spark: SparkSession,
    source: SourceLike,
    work_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Extract log rows within the lookback window to the landing zone and return the landed rows."""
    landing = Advisor(spark, work_dir).landing
    extract.extract_query_log(
        as_source(spark, source), landing, settings.recent_since, settings.as_of
    )
    return landing.load("query_log").drop("source_file")


def archive_snapshots(
    spark: SparkSession, source: SourceLike, work_dir: str | None = None
) -> DataFrame:
    """Backfill the archive by landing each catalog snapshot in order and archiving the previous one.

    Returns all table listings, with their final location (landing or archive) in the ``place`` column.
    """
    advisor = Advisor(spark, work_dir)
    listings = as_source(spark, source).read("catalog_tables")
    for snapshot_id in unify.list_extract_ids(listings, "snapshot_id"):
        advisor.archive.take_from(advisor.landing)
        advisor.landing.replace("catalog_tables", snapshot_id, listings)
    landed = advisor.landing.load("catalog_tables").withColumn("place", lit("landing"))
    archived = advisor.archive.load("catalog_tables").withColumn(
        "place", lit("archive")
    )
    metadata_cols = [
        "dataset",
        "table_name",
        "created_at",
        "size_bytes",
        "partition_column",
    ]
    return landed.unionByName(archived).select(
        "place", "snapshot_id", *metadata_cols, unify.format_cluster_columns()
    )


def load_database_tables(
    spark: SparkSession, source: SourceLike, database: Database | None = None
) -> DataFrame:
    """Load the log and catalog into a database, and return control totals read back from it.

    If ``database`` is omitted, connection options come from the Spark config (``spark.scanwise.jdbc.url``,
    ``.user``, etc.). If no URL is set, a local session does a dry run against a temporary embedded database.
    """
    with _open_target_database(spark, database) as target:
        return load_database(as_source(spark, source), target)


def publish_results(
    spark: SparkSession,
    source: SourceLike,
    work_dir: str | None = None,
    settings: Settings = DEFAULTS,
    database: Database | None = None,
) -> DataFrame:
    """Publish the unified tables and recommendations to a database, and return control totals read back from it.

    The advisor runs first unless the source references a completed run. The database is resolved as in
    ``load_database_tables``.
    """
    source = as_source(spark, source)
    advisor = Advisor(spark, work_dir)
    with _open_target_database(spark, database) as target:
        if not source.analysed:
            advisor.run(source, settings)
        return publish(source.analysed or advisor.tables, target)


def validate_query_log(
    spark: SparkSession, source: SourceLike, work_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid log rows and return all validation errors.

    A single pass writes each row, with its errors, to either ``checked_log/verdict=accepted`` or
    ``checked_log/verdict=quarantined``.
    """
    workload = Workload(spark, source)
    validated_log = validate.with_problems(workload.log, workload.batches)
    return validate.find_log_problems(
        open_table_store(spark, work_dir).write("checked_log", validated_log, "verdict")
    )


def extract_coverage(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Report new and updated records per extract batch, to detect empty batches and measure overlap."""
    workload = Workload(spark, source)
    return validate.compute_extract_coverage(workload.log, workload.batches)


def validate_catalog(
    spark: SparkSession, source: SourceLike, work_dir: str | None = None
) -> DataFrame:
    """Validate every catalog snapshot, then write and return the findings."""
    read = as_source(spark, source).read
    findings = validate.find_catalog_problems(
        read("catalog_tables"), read("catalog_columns")
    )
    return open_table_store(spark, work_dir).write("catalog_findings", findings)


def unify_query_log(
    spark: SparkSession, source: SourceLike, work_dir: str | None = None
) -> DataFrame:
    """Write the unified log (the latest record per job) and return it with labels formatted as strings."""
    jobs = unify.current_jobs(Workload(spark, source).log, ids_first=True)
    unified_log = open_table_store(spark, work_dir).write("unified_log", jobs)
    return unified_log.withColumn("labels", format_labels("labels"))


def unify_catalog(
    spark: SparkSession, source: SourceLike, work_dir: str | None = None
) -> DataFrame:
    """Write the unified catalog (one row per table) and return it with arrays formatted as strings."""
    catalog = open_table_store(spark, work_dir).write(
        "unified_catalog", Workload(spark, source).catalog
    )
    return catalog.select(
        "table_id",
        "dataset",
        "table_name",
        "created_at",
        "size_bytes",
        "partition_column",
        unify.format_cluster_columns(),
        size("columns").cast("bigint").alias("column_count"),
        unify.column_list(),
    )


def merge_log_batches(
    spark: SparkSession, source: SourceLike, work_dir: str | None = None
) -> DataFrame:
    """Upsert log batches sequentially into a stored unified log and return each job's outcome."""
    merged_log = incremental.open_merged_log(
        spark, f"{resolve_work_folder(spark, work_dir)}/merged_log"
    )
    for _, batch in incremental.iter_extracts(Workload(spark, source).log, "batch_id"):
        incremental.merge_log_batch(merged_log, batch)
    outcome_cols = ["start_ts", "status", "duration_ms", "bytes_scanned", "revisions"]
    return merged_log.read().select(
        "job_id", "batch_id", "first_batch_id", *outcome_cols
    )


def _open_target_database(
    spark: SparkSession, database: Database | None
) -> AbstractContextManager[Database]:
    conf_items = spark.conf.getAll.items()
    options = {
        key.removeprefix(JDBC_CONFIG_PREFIX): value
        for key, value in conf_items
        if key.startswith(JDBC_CONFIG_PREFIX)
    }
    if database or "url" in options:
        return nullcontext(database or Database(spark, **options))
    return embedded_database(spark)
