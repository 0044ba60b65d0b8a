"""Base class for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from scanwise.sources.location import Location


class StreamJob(ABC):
    """A streaming query whose checkpoint and output table are stored under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = Location(spark, folder)

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current contents of the output table."""

    @abstractmethod
    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations and configure its sink."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the job. Without a trigger ``interval``, it processes available data and stops."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self._writer(stream_df).trigger(**trigger)
        return writer.start(checkpointLocation=self._path("checkpoint"))

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last checkpoint and return the output table."""
        self.start(stream_df).awaitTermination()
        return self.read()

    def _path(self, name: str) -> str:
        return (self.folder / name).uri
