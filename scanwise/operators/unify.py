"""Deduplicate and normalise overlapping extracts to one row per job, table and column."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    desc,
    lit,
    lower,
    sort_array,
    struct,
    transform,
)

from scanwise.functions.common import lower_or_null, table_id
from scanwise.functions.labels import parse_labels
from scanwise.functions.times import MILLISECOND, add_micros
from scanwise.operators.scale.bloom import (
    BLOOM_CAPACITY,
    build_bloom_filter,
    split_by_filter,
)
from scanwise.operators.scale.joins import files_exceed_broadcast_threshold
from scanwise.operators.scale.ordered import get_first_per_key
from scanwise.schemas import conform_to_schema
from scanwise.sources.scratch import materialize


def current_jobs(*batches: DataFrame, ids_first: bool = False) -> DataFrame:
    """Build the unified log, keeping each job's row from the latest batch that contains it.

    Batches may overlap, restate jobs and lack optional columns. The latest row is kept in full; its
    nulls are never filled from older rows.

    With ``ids_first``, an initial pass over the ids finds duplicated jobs so that the rest can skip the
    shuffle. This helps when query text is retained. Small logs are still shuffled in full, as are logs
    that are not file-backed, since those could change between passes.
    """
    log = reduce(
        DataFrame.unionByName,
        (conform_to_schema(batch, "query_log") for batch in batches),
    )
    if not (ids_first and files_exceed_broadcast_threshold(log)):
        return normalise_log(deduplicate_jobs(log))
    duplicate_ids = log.groupBy("job_id").count().filter(col("count") > 1)
    candidates, unique = split_by_filter(
        log, materialize(build_bloom_filter(duplicate_ids, ["job_id"])), ["job_id"]
    )
    return normalise_log(unique.unionByName(deduplicate_jobs(candidates)))


def superseded_jobs(log: DataFrame, later_jobs: DataFrame) -> DataFrame:
    """Return the ``current_jobs`` of ``log`` that also appear in ``later_jobs``, which has one row per job.

    A Bloom filter avoids shuffling the query text of most other jobs. If ``later_jobs`` exceeds the
    filter's capacity, an initial pass over the ids drops those not in ``log``.
    """
    ids = materialize(later_jobs.select("job_id"))
    job_count, id_count = ids.agg(count("*"), count("job_id")).first()
    if job_count > BLOOM_CAPACITY:
        ids = materialize(ids.intersect(log.select("job_id").distinct()))
    candidates, _ = split_by_filter(
        log, build_bloom_filter(ids, ["job_id"]), ["job_id"]
    )
    # Rows with a null id count as one job. A null-safe join would shuffle the query text a second time.
    flagged = current_jobs(candidates).join(
        ids.withColumn("_again", lit(True)), "job_id", "left"
    )
    return flagged.filter(
        col("_again") | (col("job_id").isNull() & lit(job_count > id_count))
    ).drop("_again")


def deduplicate_jobs(log: DataFrame) -> DataFrame:
    """Keep one row per ``job_id``, from its highest ``batch_id``."""
    return get_first_per_key(log, ["job_id"], desc("batch_id"))


def normalise_log(log: DataFrame) -> DataFrame:
    """Convert log rows to the unified schema: normalise the dataset and add end time, day and label map."""
    return log.select(
        "job_id",
        "batch_id",
        "user_name",
        lower_or_null("default_dataset").alias("default_dataset"),
        "start_ts",
        add_micros(col("start_ts"), col("duration_ms") * MILLISECOND).alias("end_ts"),
        col("start_ts").cast("date").alias("day"),
        "duration_ms",
        "bytes_scanned",
        "status",
        "query_text",
        parse_labels("labels_json").alias("labels"),
    )


def filter_latest_snapshot(df: DataFrame, catalog_tables: DataFrame) -> DataFrame:
    """Filter catalog rows to the latest snapshot in ``catalog_tables``."""
    return df.filter(
        col("snapshot_id") == catalog_tables.agg(F.max("snapshot_id")).scalar()
    )


def normalise_table_listings(catalog_tables: DataFrame) -> DataFrame:
    """Return one lower-cased row per snapshot and table, keeping the case variant that sorts last."""
    deduplicated = get_first_per_key(
        catalog_tables.withColumn("table_id", table_id()),
        ["snapshot_id", "table_id"],
        desc("dataset"),
        desc("table_name"),
    )
    cluster_columns = coalesce(array_compact("cluster_columns"), array())
    return deduplicated.select(
        "snapshot_id",
        "table_id",
        lower("dataset").alias("dataset"),
        lower("table_name").alias("table_name"),
        "created_at",
        "size_bytes",
        lower_or_null("partition_column").alias("partition_column"),
        transform(cluster_columns, lower).alias("cluster_columns"),
    )


def normalise_column_listings(catalog_columns: DataFrame) -> DataFrame:
    """Return one lower-cased row per snapshot, table and column, keeping the first by ordinal, then type."""
    normalised = catalog_columns.select(
        "snapshot_id",
        table_id().alias("table_id"),
        "ordinal",
        lower("column_name").alias("column_name"),
        lower("data_type").alias("data_type"),
    )
    keys = ["snapshot_id", "table_id", "column_name"]
    return get_first_per_key(normalised, keys, "ordinal", "data_type")


def unified_catalog(catalog_tables: DataFrame, catalog_columns: DataFrame) -> DataFrame:
    """Return one row per table in the latest snapshot, with ``columns`` as an array in ordinal order.

    Tables without columns are kept with an empty array. Columns of unlisted tables are dropped.
    """
    column = struct("ordinal", "column_name", "data_type")
    columns = (
        normalise_column_listings(
            filter_latest_snapshot(catalog_columns, catalog_tables)
        )
        .groupBy("table_id")
        .agg(sort_array(collect_list(column)).alias("columns"))
    )
    return (
        normalise_table_listings(filter_latest_snapshot(catalog_tables, catalog_tables))
        .join(columns, "table_id", "left")
        .withColumn("columns", coalesce("columns", array()))
    )


def list_extract_ids(df: DataFrame, key: str) -> list[int]:
    """Return the distinct extract ids in ascending order. Collects only one value per extract."""
    return sorted(row[0] for row in df.select(key).distinct().collect())


def format_cluster_columns() -> Column:
    """Format a listing's clustering columns as a comma-separated string."""
    return array_join("cluster_columns", ",").alias("cluster_columns")


def column_list() -> Column:
    """Format a catalog row's columns as ``name type;name type``."""
    column_defs = transform(
        "columns", lambda c: concat_ws(" ", c["column_name"], c["data_type"])
    )
    return array_join(column_defs, ";").alias("column_list")
