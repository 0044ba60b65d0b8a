"""Data quality checks to run on extracts before generating recommendations."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_max,
    array_min,
    arrays_overlap,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    exists,
    explode,
    flatten,
    greatest,
    lag,
    lit,
    lower,
    size,
    struct,
    when,
)

from scanwise.functions.common import (
    ceil_div,
    true_condition_names,
    succeeded,
    table_id,
)
from scanwise.functions.labels import is_json_object
from scanwise.functions.times import SECOND, micros_between
from scanwise.operators.scale.joins import join_dimension

# The problems that make a log row invalid. All others are warnings.
ERROR_CODES = ("UNKNOWN_BATCH", "BAD_STATUS", "NEGATIVE_MEASURE", "BAD_LABELS")


def with_problems(log: DataFrame, batches: DataFrame) -> DataFrame:
    """Add ``problems`` (the failed row-level checks) and the resulting ``verdict`` to each log row."""
    batch_windows = batches.select("batch_id", "window_start", "window_end")
    duration = col("duration_ms")
    scanned_bytes = col("bytes_scanned")
    problems = true_condition_names(
        {
            "UNKNOWN_BATCH": col("window_start").isNull(),
            "BAD_STATUS": ~col("status").isin("OK", "FAILED", "RUNNING"),
            "NEGATIVE_MEASURE": (duration < 0) | (scanned_bytes < 0),
            "BAD_LABELS": col("labels_json").isNotNull()
            & ~is_json_object("labels_json"),
            "LATE": col("start_ts") < col("window_start"),
            "AFTER_WINDOW": col("start_ts") >= col("window_end"),
            "MISSING_MEASURE": succeeded()
            & (duration.isNull() | scanned_bytes.isNull()),
            "NO_TEXT": col("query_text").isNull() | (col("query_text") == ""),
        }
    )
    verdict = when(
        arrays_overlap("problems", lit(list(ERROR_CODES))), "quarantined"
    ).otherwise("accepted")
    log_with_windows = join_dimension(
        log, batch_windows, ["batch_id"], "left", stored=True
    )
    return log_with_windows.select(*log.columns, problems.alias("problems")).withColumn(
        "verdict", verdict
    )


def find_log_problems(validated_log: DataFrame) -> DataFrame:
    """Return one row per job, batch and problem. Duplicate rows are also flagged as REPEATED."""
    row_counts = validated_log.groupBy("job_id", "batch_id", "problems").agg(
        count("*").alias("copies")
    )
    problems = concat("problems", true_condition_names({"REPEATED": col("copies") > 1}))
    severity = when(col("problem").isin(*ERROR_CODES), "ERROR").otherwise("WARNING")
    return row_counts.withColumn("problem", explode(problems)).select(
        "job_id", "batch_id", "problem", severity.alias("severity"), "copies"
    )


def compute_extract_coverage(log: DataFrame, batches: DataFrame) -> DataFrame:
    """Count total, new, restated and late-arriving new jobs per extract batch.

    Empty batches are included. ``max_lateness_seconds`` is how long before the batch's window its
    earliest new job started, i.e. the window overlap needed to capture every job.
    """
    outcome = struct("status", "duration_ms", "bytes_scanned")
    previous_outcome = lag("outcome").over(
        Window.partitionBy("job_id").orderBy("batch_id")
    )
    job_versions = (
        log.select("job_id", "batch_id", "start_ts", outcome.alias("outcome"))
        .distinct()
        .withColumn("earlier", previous_outcome)
    )
    is_new = col("earlier").isNull()
    lateness = when(is_new, micros_between(col("start_ts"), col("window_start")))
    batch_stats = (
        join_dimension(
            job_versions,
            batches.select("batch_id", "window_start"),
            ["batch_id"],
            "left",
        )
        .groupBy("batch_id")
        .agg(
            count("*").alias("jobs"),
            count_if(is_new).alias("new_jobs"),
            count_if(col("outcome") != col("earlier")).alias("restated_jobs"),
            count_if(lateness > 0).alias("late_jobs"),
            ceil_div(greatest(F.max(lateness), lit(0)), SECOND).alias(
                "max_lateness_seconds"
            ),
        )
    )
    return batches.select("batch_id").join(batch_stats, "batch_id", "full").fillna(0)


def find_catalog_problems(
    catalog_tables: DataFrame, catalog_columns: DataFrame
) -> DataFrame:
    """Return ``(snapshot_id, table_id, problem)`` for incomplete or inconsistent listings."""
    keys = ["snapshot_id", "table_id"]
    layout_columns = array_append(
        coalesce("cluster_columns", array()), col("partition_column")
    )
    tables = (
        catalog_tables.withColumn("table_id", table_id())
        .groupBy(*keys)
        .agg(
            size(collect_set(struct("dataset", "table_name"))).alias("spellings"),
            flatten(collect_set(layout_columns)).alias("layout"),
        )
    )
    columns = (
        catalog_columns.withColumn("table_id", table_id())
        .groupBy(*keys)
        .agg(
            collect_set(lower("column_name")).alias("names"),
            collect_set("ordinal").alias("ordinals"),
        )
    )
    problems = true_condition_names(
        {
            "NO_COLUMNS": col("names").isNull(),
            "ORPHAN_COLUMNS": col("spellings").isNull(),
            "CASE_CLASH": col("spellings") > 1,
            "ORDINAL_GAP": (array_min("ordinals") != 1)
            | (array_max("ordinals") != size("ordinals")),
            "UNKNOWN_LAYOUT_COLUMN": exists(
                "layout",
                lambda name: (name != "") & ~array_contains("names", lower(name)),
            ),
        }
    )
    return tables.join(columns, keys, "full").select(
        *keys, explode(problems).alias("problem")
    )
