"""Incrementally update persisted tables, one extract at a time.

Each merge writes only the rows that its extract changes, so replaying an extract writes nothing.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    expr,
    greatest,
    inline,
    least,
    lit,
    md5,
    struct,
    when,
    zeroifnull,
)

from scanwise.functions import sql_text
from scanwise.functions.common import lower_or_null
from scanwise.operators.statements import statement_id, with_templates
from scanwise.operators.unify import (
    format_cluster_columns,
    current_jobs,
    list_extract_ids,
)
from scanwise.sources.tables import MergedTable

_MERGED_LOG_SCHEMA = """
    job_id bigint, batch_id bigint, user_name string, default_dataset string,
    start_ts timestamp_ntz, end_ts timestamp_ntz, day date, duration_ms bigint,
    bytes_scanned bigint, status string, query_text string, labels map<string, string>,
    first_batch_id bigint, revisions bigint"""
_REGISTRY_SCHEMA = """
    statement_id string, default_dataset string, fingerprint string,
    first_batch_id bigint, last_batch_id bigint, kind string, tables_read array<string>"""
_HISTORY_SCHEMA = """
    table_id string, version int, from_snapshot bigint, to_snapshot bigint,
    created_at timestamp_ntz, partition_column string, cluster_columns string,
    last_size_bytes bigint, superseded int"""


def iter_extracts(df: DataFrame, id_col: str) -> Iterator[tuple[int, DataFrame]]:
    """Yield the id and rows of each batch or snapshot, oldest first."""
    for extract_id in list_extract_ids(df, id_col):
        yield extract_id, df.filter(col(id_col) == extract_id)


def open_merged_log(spark: SparkSession, path: str) -> MergedTable:
    """Open the job log table maintained by ``merge_log_batch``."""
    return MergedTable(spark, path, _MERGED_LOG_SCHEMA, ["job_id"])


def open_statement_registry(spark: SparkSession, path: str) -> MergedTable:
    """Open the registry table maintained by ``register_statements``."""
    return MergedTable(spark, path, _REGISTRY_SCHEMA, ["statement_id"])


def open_table_history(spark: SparkSession, path: str) -> MergedTable:
    """Open the history table maintained by ``merge_snapshot``.

    ``superseded`` is 0 for a table's latest version and the version number for earlier ones. This gives
    historical versions their own keys, which later merges never read.
    """
    return MergedTable(spark, path, _HISTORY_SCHEMA, ["superseded", "table_id"])


def merge_log_batch(table: MergedTable, batch: DataFrame) -> None:
    """Upsert one extract batch into the unified log.

    An existing job is overwritten in full, and only by a row with a higher batch id, so a replayed or older
    batch is a no-op. The table also tracks each job's ``first_batch_id`` and ``revisions``, the number of
    batches that changed its status, duration or bytes scanned.
    """
    # Only file-backed batches are guaranteed to return the same jobs when read again.
    job_ids = batch.select("job_id") if batch.inputFiles() else None
    table.merge(current_jobs(batch), _build_job_upserts, keys=job_ids)


def register_statements(registry: MergedTable, batch: DataFrame) -> None:
    """Upsert a batch's statements into the registry, parsing only the new ones.

    Parse results and batch ids are committed atomically, so a failure writes neither.
    """
    dataset = lower_or_null("default_dataset").alias("default_dataset")
    query_texts = batch.filter(col("query_text").isNotNull()).select(
        dataset, "query_text", "batch_id"
    )
    batch_statements = (
        with_templates(query_texts.distinct())
        .groupBy("default_dataset", "template")
        .agg(
            F.min("batch_id").alias("first_batch_id"),
            F.max("batch_id").alias("last_batch_id"),
        )
        .withColumn("fingerprint", md5("template"))
    )
    registry.merge(
        batch_statements.select("*", statement_id()), _build_registry_upserts
    )


def merge_snapshot(history: MergedTable, tables: DataFrame, snapshot_id: int) -> None:
    """Merge the ``tables`` snapshot into the table version history (SCD Type 2).

    A version stays open while the table is present with the same creation time and layout. Merging a
    snapshot that is not newer than the last one merged is a no-op.
    """
    latest_versions = history.read(col("superseded") == 0)
    snapshot_tables = tables.select(
        "table_id",
        "created_at",
        "partition_column",
        format_cluster_columns(),
        "size_bytes",
    )
    history.replace(
        latest_versions,
        _build_version_upserts(latest_versions, snapshot_tables, snapshot_id),
        snapshot_id,
    )


def _build_job_upserts(jobs: DataFrame) -> DataFrame:
    same_outcome = " AND ".join(
        f"{name} <=> old_{name}" for name in ("status", "duration_ms", "bytes_scanned")
    )
    return jobs.filter("old_batch_id IS NULL OR batch_id > old_batch_id").selectExpr(
        "*",
        "coalesce(old_first_batch_id, batch_id) AS first_batch_id",
        f"coalesce(old_revisions + if({same_outcome}, 0, 1), 0) AS revisions",
    )


def _build_registry_upserts(seen: DataFrame) -> DataFrame:
    is_up_to_date = expr(
        "first_batch_id >= old_first_batch_id AND last_batch_id <= old_last_batch_id"
    )
    # coalesce short-circuits, so only statements without stored results are parsed.
    return seen.filter(~is_up_to_date.eqNullSafe(True)).withColumns(
        {
            "first_batch_id": least("first_batch_id", "old_first_batch_id"),
            "last_batch_id": greatest("last_batch_id", "old_last_batch_id"),
            "kind": coalesce("old_kind", sql_text.kind()),
            "tables_read": coalesce("old_tables_read", sql_text.tables_read()),
        }
    )


def _build_version_upserts(
    latest_versions: DataFrame, snapshot_tables: DataFrame, snapshot_id: int
) -> DataFrame:
    """Build the rows that update or close each table's latest version and open a new one where needed."""
    old = col("old")
    new = col("new")
    snapshot = lit(snapshot_id).cast("bigint")
    layout_cols = ("created_at", "partition_column", "cluster_columns")
    same_layout = struct(*(old[name] for name in layout_cols)) == struct(
        *(new[name] for name in layout_cols)
    )
    is_same_version = (
        old.isNotNull() & new.isNotNull() & old["to_snapshot"].isNull() & same_layout
    )
    closed_version = old.withField(
        "to_snapshot", coalesce("old.to_snapshot", snapshot)
    ).withField("superseded", when(new.isNull(), 0).otherwise(old["version"]))
    new_version = struct(
        "table_id",
        (zeroifnull("old.version") + 1).alias("version"),
        snapshot.alias("from_snapshot"),
        lit(None).cast("bigint").alias("to_snapshot"),
        *(new[name].alias(name) for name in layout_cols),
        new["size_bytes"].alias("last_size_bytes"),
        lit(0).alias("superseded"),
    )
    versions = array(
        when(
            is_same_version, old.withField("last_size_bytes", new["size_bytes"])
        ).otherwise(closed_version),
        when(new.isNotNull() & ~is_same_version, new_version),
    )
    return (
        latest_versions.select("table_id", struct("*").alias("old"))
        .join(
            snapshot_tables.select("table_id", struct("*").alias("new")),
            "table_id",
            "full",
        )
        .select(inline(array_compact(versions)))
    )
