"""Streaming job that monitors advisor runs from their log lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, greatest, when, zeroifnull
from pyspark.sql.streaming import DataStreamWriter

from scanwise.functions.times import SECOND, micros_between
from scanwise.operators import run_reports
from scanwise.sources.tables import MergedTable
from scanwise.streaming.job import StreamJob

_RUN_STATE_SCHEMA = """
    run_id string, current_step int, error_lines bigint, last_ts timestamp_ntz,
    verdict struct<line_no bigint, message string>"""


class RunMonitor(StreamJob):
    """Tracks each run's state: SUCCESS, FAILURE, RUNNING, or STALLED if idle for more than ``stalled_seconds``.

    Idle time is measured against the latest event time across all runs, not wall-clock time. All state
    is stored in the table, and each micro-batch upserts only the runs that appear in it.
    """

    def __init__(self, spark: SparkSession, base_dir: str, stalled_seconds: int = 3600):
        super().__init__(spark, base_dir)
        self.stalled_seconds = stalled_seconds
        self.runs = MergedTable(
            spark, self._path("runs"), _RUN_STATE_SCHEMA, ["run_id"]
        )

    def read(self) -> DataFrame:
        runs = self.runs.read()
        idle_micros = micros_between(
            col("last_ts"), runs.agg(F.max("last_ts")).scalar()
        )
        unfinished_state = when(
            idle_micros > self.stalled_seconds * SECOND, "STALLED"
        ).otherwise("RUNNING")
        state = coalesce(run_reports.status_of(col("verdict")), unfinished_state)
        return runs.select(
            "run_id", state.alias("state"), "current_step", "error_lines", "last_ts"
        )

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return run_reports.parse(stream).writeStream.foreachBatch(self._apply)

    def _apply(self, messages: DataFrame, micro_batch_id: int) -> None:
        progress = messages.groupBy("run_id").agg(
            zeroifnull(F.max(run_reports.banner_step())).alias("current_step"),
            count_if(col("level") == "ERROR").alias("error_lines"),
            F.max("ts").alias("last_ts"),
            F.max(run_reports.verdict()).alias("verdict"),
        )
        self.runs.merge(progress, _merge_run_progress, micro_batch_id)


def _merge_run_progress(runs: DataFrame) -> DataFrame:
    max_values = {
        name: greatest(name, f"old_{name}")
        for name in ("current_step", "last_ts", "verdict")
    }
    return runs.withColumns(
        max_values | {"error_lines": col("error_lines") + zeroifnull("old_error_lines")}
    )
