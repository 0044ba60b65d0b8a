"""Streaming alerts for large scans by queries that contain SQL anti-patterns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode
from pyspark.sql.streaming import DataStreamWriter

from scanwise.functions import sql_text
from scanwise.functions.common import lower_or_null, succeeded
from scanwise.operators.scale.joins import join_dimension
from scanwise.operators.statements import with_tables_read
from scanwise.settings import GIB
from scanwise.sources.scratch import materialize, materialized
from scanwise.sources.tables import AppendOnceTable
from scanwise.streaming.job import StreamJob

_ALERT_SCHEMA = "job_id bigint, table_id string, pattern string, size_bytes bigint"
_ALERT_KEY = ("job_id", "table_id", "pattern")


class ScanAlerts(StreamJob):
    """Appends one alert per job, large table read and anti-pattern, deduplicated across batches."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        tables_df: DataFrame,
        min_scanned_bytes: int = 4 * GIB,
        min_table_bytes: int = GIB,
    ):
        super().__init__(spark, folder)
        self.min_scanned_bytes = min_scanned_bytes
        large_tables_df = tables_df.filter(col("size_bytes") >= min_table_bytes)
        self.sizes = materialize(large_tables_df.select("table_id", "size_bytes"))
        self.alerts = AppendOnceTable(
            spark, self._path("alerts"), _ALERT_SCHEMA, _ALERT_KEY
        )

    def read(self) -> DataFrame:
        return self.alerts.read().drop("batch")

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        large_scans_df = stream_df.filter(
            succeeded() & (col("bytes_scanned") >= self.min_scanned_bytes)
        )
        candidates_df = (
            with_tables_read(
                large_scans_df.withColumn(
                    "default_dataset", lower_or_null("default_dataset")
                )
            )
            .withColumn("pattern", explode(sql_text.anti_patterns()))
            .withColumn("table_id", explode("tables_read"))
        )
        return candidates_df.select(*_ALERT_KEY).writeStream.foreachBatch(self._apply)

    def _apply(self, candidates_df: DataFrame, micro_batch_id: int) -> None:
        with materialized(candidates_df.distinct()) as materialized_df:
            self.alerts.append(
                join_dimension(materialized_df, self.sizes, ["table_id"], stored=True),
                micro_batch_id,
            )
