"""Extract catalog metadata and query history from a source into the landing folder."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lower, transform

from scanwise.operators.unify import list_extract_ids
from scanwise.schemas import EXTRACT_KEYS, conform_to_schema, get_schema
from scanwise.session import run_concurrently
from scanwise.sources.database import Database
from scanwise.sources.landing import Landing
from scanwise.sources.location import Location
from scanwise.sources.scope import Scope
from scanwise.sources.scratch import materialize
from scanwise.sources.tables import Progress, TableStore


@dataclass(frozen=True)
class Source:
    """The warehouse's information schema and query history.

    Attributes:
        spark: The Spark session used for reads.
        address: A JDBC URL, or a folder of exports in which each table is a Parquet file or folder
            named ``<table>.parquet``.
        jdbc_options: Spark's JDBC options, such as ``user``, ``password`` and ``numPartitions``.
        analysed: Output tables of a completed advisor run on this source. If set, reports reuse its
            unified and analysed log instead of reprocessing the raw log.
    """

    spark: SparkSession
    address: str
    jdbc_options: Mapping[str, str] = field(default_factory=dict, repr=False)
    analysed: TableStore | None = None

    def __post_init__(self):
        if self.analysed:
            self.analysed.require(Progress.COMPLETE)

    @property
    def is_database(self) -> bool:
        """Whether the address is a JDBC URL."""
        return str(self.address).startswith("jdbc:")

    def read(self, table: str) -> DataFrame:
        """Read a source table and conform it to its schema. Raises if a required column is missing."""
        if self.is_database:
            df = Database(self.spark, self.address, **self.jdbc_options).read(table)
        else:
            df = self.spark.read.parquet(self.path(table))
        return conform_to_schema(df, table)

    def raw_tables(self) -> dict[str, DataFrame]:
        """Return the query log and the table and column metadata, keyed by source table name."""
        return {table: self.read(table) for table in EXTRACT_KEYS}

    def stream(self, table: str, files_per_batch: int | None = None) -> DataFrame:
        """Read an exported table as a file stream."""
        return stream_files(self.spark, self.path(table), table, files_per_batch)

    def path(self, table: str) -> str:
        """Return the path of a table's Parquet export."""
        return f"{self.address}/{table}.parquet"


SourceLike = Source | str


def as_source(spark: SparkSession, source: SourceLike) -> Source:
    """Convert an address to a ``Source``, returning an existing ``Source`` unchanged."""
    return source if isinstance(source, Source) else Source(spark, str(source))


def stream_files(
    spark: SparkSession, path: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream existing and new Parquet files from ``path`` using the declared schema of ``table``."""
    reader = spark.readStream.schema(get_schema(table).toNullable())
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if Location(spark, path).is_file():
        # The file source requires a folder or a glob, so express a single file as a glob pattern.
        folder, separator, file_name = path.rpartition("/")
        path = f"{folder}{separator}{{{file_name}}}"
    # By default Spark skips files modified more than a week before the newest file.
    return reader.option("maxFileAge", "36500d").parquet(path)


def extract_catalog(
    source: Source, landing: Landing, datasets: Sequence[str] | None = None
) -> int | None:
    """Extract the latest snapshot's table and column metadata, lower-casing identifiers.

    ``datasets`` limits the extract to those datasets. Rerunning overwrites only that snapshot.
    Returns the snapshot ID, or None if the source lists no tables.
    """
    tables_df, columns_df = source.read("catalog_tables"), source.read(
        "catalog_columns"
    )
    snapshot_id = tables_df.agg(F.max("snapshot_id")).first()[0]
    if snapshot_id is None:
        return None

    def write_snapshot(table: str, df: DataFrame, identifier_column: str) -> None:
        df = df.withColumns(
            {name: lower(name) for name in ("dataset", "table_name", identifier_column)}
        )
        landing.replace(
            table,
            snapshot_id,
            df,
            Scope(datasets=None if datasets is None else tuple(datasets)),
        )

    tables_df = tables_df.withColumn(
        "cluster_columns", transform("cluster_columns", lower)
    )
    run_concurrently(
        source.spark,
        lambda: write_snapshot("catalog_tables", tables_df, "partition_column"),
        lambda: write_snapshot("catalog_columns", columns_df, "column_name"),
    )
    return snapshot_id


def extract_query_log(
    source: Source,
    landing: Landing,
    start: datetime | None = None,
    end: datetime | None = None,
    batch_id: int | None = None,
) -> None:
    """Extract log rows with ``start <= start_ts < end`` to the landing folder, partitioned by batch.

    Both bounds are optional. Rerunning overwrites only that time window within the re-extracted
    batches, so a batch that spans two adjacent windows keeps the rows of both. If ``batch_id`` is set,
    only that batch is extracted, and it is fully overwritten even if no rows match.
    """
    window = Scope(start, end)
    log_df = source.read("query_log").filter(window.holds())
    if batch_id is not None:
        landing.replace("query_log", batch_id, log_df, window)
        return
    if (start or end) and landing.has("query_log"):
        in_extracted_batches = col("batch_id").isin(
            list_extract_ids(log_df, "batch_id")
        )
        retained_df = (
            landing.load("query_log")
            .drop("source_file")
            .filter(in_extracted_batches & ~window.holds())
        )
        log_df = log_df.unionByName(materialize(retained_df))
    # The write sorts by batch anyway. Also sorting by query text greatly improves compression, here and downstream.
    landing.land(
        "query_log",
        log_df.sortWithinPartitions("batch_id", "default_dataset", "query_text"),
        window,
    )
