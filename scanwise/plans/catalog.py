"""Jobs that track catalog changes across snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from scanwise.operators import catalog_changes, incremental, unify
from scanwise.plans.workload import Workload, open_table_store, resolve_work_folder
from scanwise.sources.extract import SourceLike, as_source


def detect_catalog_changes(
    spark: SparkSession, source: SourceLike, work_dir: str | None = None
) -> DataFrame:
    """Classify each table as ADDED, REMOVED, CHANGED or UNCHANGED between the two latest snapshots.

    The latest hashes are stored as the baseline for the next comparison.
    """
    workload = Workload(spark, source)
    store = open_table_store(spark, work_dir)
    *_, previous_id, latest_id = (
        None,
        None,
        *unify.list_extract_ids(workload.catalog_tables, "snapshot_id"),
    )

    def compute_hashes(snapshot_id: int | None) -> DataFrame:
        snapshot = workload.listings.filter(col("snapshot_id") == lit(snapshot_id))
        return catalog_changes.table_hashes(snapshot)

    baseline_table = f"catalog_hashes_{previous_id}"
    previous_hashes = (
        store.read(baseline_table)
        if store.has(baseline_table)
        else compute_hashes(previous_id)
    )
    current_hashes = store.write(
        f"catalog_hashes_{latest_id}", compute_hashes(latest_id)
    )
    return catalog_changes.detect_changes(previous_hashes, current_hashes, ["table_id"])


def catalog_history(
    spark: SparkSession, source: SourceLike, work_dir: str | None = None
) -> DataFrame:
    """Merge every new snapshot into a stored history of each table's existence and layout."""
    history = incremental.open_table_history(
        spark, f"{resolve_work_folder(spark, work_dir)}/catalog_history"
    )
    raw_listings = Workload(spark, source).catalog_tables
    for snapshot_id, snapshot in incremental.iter_extracts(raw_listings, "snapshot_id"):
        incremental.merge_snapshot(
            history, unify.normalise_table_listings(snapshot), snapshot_id
        )
    return history.read().drop("superseded")


def column_schema_drift(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Detect added columns, dropped columns and type changes between consecutive snapshots."""
    columns = as_source(spark, source).read("catalog_columns")
    snapshot_ids = unify.list_extract_ids(columns, "snapshot_id")
    return catalog_changes.schema_drift(
        unify.normalise_column_listings(columns), snapshot_ids
    )


def storage_growth(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute storage size and growth rate per dataset and snapshot."""
    workload = Workload(spark, source)
    return catalog_changes.storage_growth(workload.listings, workload.batches)
