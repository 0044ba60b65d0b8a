"""Helpers for creating a Spark session and running independent actions concurrently."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct
from pyspark.sql.types import ArrayType, StructType

T = TypeVar("T")

MAX_CONCURRENT_ACTIONS = 8

# Tuning only: every job gives the same result in a session without these settings.
RECOMMENDED_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Processing SQL text is expensive per byte, so even small shuffles benefit from more partitions.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Jobs run many short queries with similar plans; reuse generated code and reduce planning time.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, config: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended config. ``master`` defaults to the spark-submit value."""
    builder = SparkSession.builder.appName("scanwise")
    if master:
        builder = builder.master(master)
    return builder.config(map=RECOMMENDED_CONFIG | (config or {})).getOrCreate()


def create_literal_df(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    """Build a small DataFrame from literals. Unlike ``createDataFrame``, this needs no Python workers."""
    row_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    row_array = array(
        *(struct(*map(lit, row)).cast(row_type.toNullable()) for row in rows)
    )
    df = spark.range(1, numPartitions=1).select(
        inline(row_array.cast(ArrayType(row_type.toNullable())))
    )
    return df if rows else df.limit(0)


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently, so straggler tasks don't leave the cluster idle.

    Waits for all actions to finish, then returns their results in order or raises the first failure.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
