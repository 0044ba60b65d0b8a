"""Change detection between catalog snapshots.

Window partitions by table or dataset contain one row per snapshot, regardless of catalog size.
"""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    create_map,
    lag,
    lit,
    md5,
    stack,
    struct,
    to_json,
    when,
)

from scanwise.functions.common import sum_or_zero
from scanwise.functions.times import DAY, epoch_micros, micros_between
from scanwise.operators.scale.joins import join_dimension
from scanwise.operators.unify import format_cluster_columns


def content_hashes(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the key columns and ``content_md5``, a hash of all non-key columns."""
    content = struct(*(name for name in df.columns if name not in keys))
    content_json = to_json(content, {"ignoreNullFields": "false"})
    return df.select(*keys, md5(content_json).alias("content_md5"))


def table_hashes(tables: DataFrame) -> DataFrame:
    """Return ``(table_id, content_md5)``, hashing each table's creation time, size, partitioning and clustering."""
    created_at = epoch_micros(col("created_at")).alias("created_at")
    content = tables.select(
        "table_id",
        created_at,
        "size_bytes",
        "partition_column",
        format_cluster_columns(),
    )
    return content_hashes(content, ["table_id"])


def detect_changes(
    previous: DataFrame, current: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Label each key ADDED, REMOVED, CHANGED or UNCHANGED by comparing previous and current ``content_md5``."""
    previous_md5 = col("previous_md5")
    current_md5 = col("current_md5")
    change = (
        when(previous_md5.isNull(), "ADDED")
        .when(current_md5.isNull(), "REMOVED")
        .when(previous_md5 != current_md5, "CHANGED")
        .otherwise("UNCHANGED")
    )
    return (
        previous.withColumnRenamed("content_md5", "previous_md5")
        .join(
            current.withColumnRenamed("content_md5", "current_md5"), list(keys), "full"
        )
        .select(*keys, change.alias("change"), previous_md5, current_md5)
    )


def schema_drift(columns: DataFrame, snapshot_ids: Sequence[int]) -> DataFrame:
    """Return columns ADDED, DROPPED or RETYPED between consecutive snapshots, for tables present in both.

    ``columns`` is the output of ``unify.normalise_column_listings``; ``snapshot_ids`` lists its snapshots in order.
    """
    next_snapshot_ids = create_map(
        *(
            lit(snapshot_id).cast("bigint")
            for pair in pairwise(snapshot_ids)
            for snapshot_id in pair
        )
    ).cast("map<bigint, bigint>")
    null_string = lit(None).cast("string")
    stacked_types = stack(
        lit(2),
        *("snapshot_id", null_string, "data_type"),
        *(next_snapshot_ids[col("snapshot_id")], "data_type", null_string),
    )
    type_pairs = (
        columns.select(
            "table_id", "column_name", stacked_types.alias("snapshot_id", "old", "new")
        )
        .groupBy("snapshot_id", "table_id", "column_name")
        .agg(F.max("old").alias("old_type"), F.max("new").alias("new_type"))
    )
    old_type = col("old_type")
    new_type = col("new_type")
    table_window = Window.partitionBy("snapshot_id", "table_id")
    in_both_snapshots = (count(old_type).over(table_window) > 0) & (
        count(new_type).over(table_window) > 0
    )
    change = (
        when(old_type.isNull(), "ADDED")
        .when(new_type.isNull(), "DROPPED")
        .otherwise("RETYPED")
    )
    return (
        type_pairs.withColumn("in_both", in_both_snapshots)
        .filter(col("in_both") & ~old_type.eqNullSafe(new_type))
        .select(
            "snapshot_id",
            "table_id",
            "column_name",
            change.alias("change"),
            old_type,
            new_type,
        )
    )


def snapshot_times(batches: DataFrame) -> DataFrame:
    """Return ``(snapshot_id, extracted_at)``, using the timestamp of each snapshot's extract batch."""
    return batches.select(col("batch_id").alias("snapshot_id"), "extracted_at")


def storage_growth(listings: DataFrame, batches: DataFrame) -> DataFrame:
    """Return each dataset's size per snapshot and the change since that dataset's previous snapshot."""
    sizes = listings.groupBy("dataset", "snapshot_id").agg(
        count("*").alias("table_count"), sum_or_zero("size_bytes").alias("total_bytes")
    )
    dataset_window = Window.partitionBy("dataset").orderBy("snapshot_id")
    change_bytes = col("total_bytes") - lag("total_bytes").over(dataset_window)
    elapsed_days = (
        micros_between(lag("extracted_at").over(dataset_window), col("extracted_at"))
        / DAY
    )
    return join_dimension(
        sizes, snapshot_times(batches), ["snapshot_id"], "left"
    ).select(
        *sizes.columns,
        change_bytes.alias("change_bytes"),
        when(elapsed_days > 0, change_bytes / elapsed_days).alias("bytes_per_day"),
    )
