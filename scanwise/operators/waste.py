"""Detect wasted work: redundant query reruns and unread table refreshes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    lit,
    sha2,
    size,
    struct,
    unhex,
    when,
)

from scanwise.functions.common import succeeded, sum_or_zero
from scanwise.functions.times import SECOND, micros_between
from scanwise.operators.scale.ordered import with_running_aggregates
from scanwise.operators.statements import tables_accessed, with_tables
from scanwise.sources.scratch import materialize


def find_redundant_reruns(jobs: DataFrame, ttl_seconds: int = 86400) -> DataFrame:
    """Count the runs of each statement that a result cache would have served.

    A run is redundant if it repeats the exact query text within ``ttl_seconds`` and no write to any
    of its source tables started in between.
    """
    statement_keys = ["default_dataset", "fingerprint"]
    successful_jobs = materialize(
        with_tables(jobs.filter(succeeded())).select(
            *statement_keys,
            unhex(sha2("query_text", 256)).alias("text_hash"),
            "job_id",
            "start_ts",
            "bytes_scanned",
            "kind",
            "tables_read",
            "table_written",
        )
    )
    queries = successful_jobs.filter(
        (col("kind") == "QUERY") & (size("tables_read") > 0)
    )
    reruns = with_running_aggregates(
        queries.drop("kind", "table_written"),
        ["text_hash", "default_dataset"],
        ["start_ts", "job_id"],
        last_before={"previous_ts": col("start_ts")},
    ).filter(
        micros_between(col("previous_ts"), col("start_ts")) <= ttl_seconds * SECOND
    )

    # As-of join: union each table's reads and writes and order by time, with writes first on ties.
    reads = reruns.select(
        explode("tables_read").alias("table_id"),
        "start_ts",
        lit(True).alias("is_read"),
        "job_id",
        *statement_keys,
        "previous_ts",
        "bytes_scanned",
    )
    writes = successful_jobs.filter(col("table_written").isNotNull()).selectExpr(
        "table_written AS table_id", "start_ts", "false AS is_read", "job_id"
    )
    accesses_with_last_write = with_running_aggregates(
        reads.unionByName(writes, allowMissingColumns=True),
        ["table_id"],
        ["start_ts", "is_read", "job_id"],
        last_before={"written_ts": when(~col("is_read"), col("start_ts"))},
    )
    redundant_runs = (
        accesses_with_last_write.filter("is_read")
        .groupBy("job_id", *statement_keys, "bytes_scanned")
        .agg(count_if(col("written_ts") >= col("previous_ts")).alias("changed_tables"))
        .filter(col("changed_tables") == 0)
        .select(*statement_keys, "bytes_scanned", lit(True).alias("is_rerun"))
    )
    return (
        redundant_runs.unionByName(
            queries.select(*statement_keys), allowMissingColumns=True
        )
        .groupBy(*statement_keys)
        .agg(
            count_if(col("is_rerun").isNull()).alias("runs"),
            count("is_rerun").alias("reruns"),
            sum_or_zero("bytes_scanned").alias("evidence_bytes"),
        )
        .filter(col("reruns") > 0)
    )


def find_unread_refreshes(jobs: DataFrame, tables: DataFrame) -> DataFrame:
    """Find catalog tables that have consecutive writes with no read in between."""
    accesses = (
        with_tables(jobs.filter(succeeded()))
        .withColumn("table_id", explode(tables_accessed()))
        .withColumn("is_write", col("table_id").eqNullSafe(col("table_written")))
        .select("table_id", "start_ts", "job_id", "is_write", "bytes_scanned")
    )
    accesses_with_previous = with_running_aggregates(
        materialize(accesses),
        ["table_id"],
        ["start_ts", "job_id"],
        last_before={"previous": struct("is_write", "bytes_scanned")},
    )
    is_consecutive_write = col("is_write") & col("previous.is_write")
    table_stats = accesses_with_previous.groupBy("table_id").agg(
        count_if("is_write").alias("writes"),
        count_if(~col("is_write")).alias("reads"),
        count_if(is_consecutive_write).alias("unread_writes"),
        sum_or_zero("previous.bytes_scanned", is_consecutive_write).alias(
            "evidence_bytes"
        ),
    )
    return table_stats.filter(col("unread_writes") > 0).join(
        tables, "table_id", "left_semi"
    )
