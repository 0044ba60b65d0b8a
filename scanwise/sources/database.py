"""Parallel JDBC reads and writes for relational databases."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, log, pmod, to_json, xxhash64
from pyspark.sql.types import ArrayType, MapType, StructType

# The numeric or string column used to range-partition each table's read across connections.
_NUMERIC_PARTITION_COLUMNS = dict.fromkeys(
    ("query_log", "transform_log", "job_table_scans", "unified_log"), "job_id"
)
_STRING_PARTITION_COLUMNS = {
    "catalog_tables": "table_name",
    "catalog_columns": "table_name",
    "catalog_views": "table_name",
    "transform_views": "table_name",
    "run_log_lines": "run_id",
    "unified_catalog": "table_id",
    "recommendations": "target",
}

# Number of values sampled per connection to compute partition bounds for a string column.
_SAMPLE_PER_CONNECTION = 64

# These databases store Spark strings as CLOBs, which must be cast to VARCHAR for comparison.
_VARCHAR_URL_PREFIXES = ("jdbc:db2:", "jdbc:derby:", "jdbc:h2:")

# Derby signals a successful database drop by raising an exception with this SQLSTATE.
_DERBY_DROPPED_SQLSTATE = "08006"


class Database:
    """A JDBC database. ``options`` are Spark's JDBC options, such as ``user`` and ``password``."""

    def __init__(
        self, spark: SparkSession, url: str, max_connections: int = 8, **options: str
    ):
        self.spark = spark
        self.url = url
        self.options = {
            "url": url,
            "numPartitions": str(max_connections),
            "batchsize": "10000",
            "fetchsize": "10000",
            "preferTimestampNTZ": "true",
        } | options

    def write(self, table: str, df: DataFrame, mode: str = "overwrite") -> None:
        """Write ``df`` to a database table, serialising arrays, maps and structs as JSON strings."""
        writer = serialise_nested_columns(df).write.format("jdbc").mode(mode)
        writer.options(dbtable=table, **self.options).save()

    def read(self, table: str) -> DataFrame:
        """Read a database table, using parallel range queries if it has a configured partition column."""
        if table in _STRING_PARTITION_COLUMNS:
            predicates = self._name_ranges(
                table, self._quoted(_STRING_PARTITION_COLUMNS[table])
            )
            return self.spark.read.jdbc(
                self.url, table, predicates=predicates, properties=self.options
            )
        if column := _NUMERIC_PARTITION_COLUMNS.get(table):
            quoted = self._quoted(column)
            low, high = self._scan(
                query=f"SELECT MIN({quoted}) AS low, MAX({quoted}) AS high FROM {table}"
            ).first()
            if low != high:
                return self._scan(
                    dbtable=table,
                    partitionColumn=column,
                    lowerBound=low,
                    upperBound=high,
                )
        return self._scan(dbtable=table)

    def _name_ranges(self, table: str, column: str) -> list[str]:
        """Build one predicate per partition. Each row matches exactly one, regardless of collation."""
        num_partitions = int(self.options["numPartitions"])
        key_expr = (
            f"CAST({column} AS VARCHAR(256))"
            if self.url.startswith(_VARCHAR_URL_PREFIXES)
            else column
        )
        count_query = f"SELECT part, COUNT(*) AS n FROM (SELECT {key_expr} AS part FROM {table}) parts GROUP BY part"
        sampling_key = -log(pmod(xxhash64("name"), lit(2**32)) / 2**32) / col("rows")
        ranked_df = (
            self._scan(query=count_query).toDF("name", "rows").orderBy(sampling_key)
        )
        sample_df = ranked_df.limit(num_partitions * _SAMPLE_PER_CONNECTION)
        # Only each name's prefix of SQL-safe characters is interpolated, so nothing needs escaping.
        prefixes = sorted(
            re.match(r"[A-Za-z0-9_.]*", row.name or "")[0]
            for row in sample_df.collect()
        )
        bounds = sorted(
            {
                prefixes[i * len(prefixes) // num_partitions]
                for i in range(1, num_partitions)
                if prefixes
            }
        )
        when_clauses = " ".join(
            f"WHEN {key_expr} < '{bound}' THEN {i}" for i, bound in enumerate(bounds)
        )
        partition_expr = (
            f"CASE {when_clauses} ELSE {len(bounds)} END" if bounds else "0"
        )
        return [f"{partition_expr} = {i}" for i in range(len(bounds) + 1)]

    def _quoted(self, column: str) -> str:
        return self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            self.url
        ).quoteIdentifier(column)

    def _scan(self, **options) -> DataFrame:
        return self.spark.read.format("jdbc").options(**self.options, **options).load()


def serialise_nested_columns(df: DataFrame) -> DataFrame:
    """Serialise array, map and struct columns as JSON strings for storage in a relational table."""
    nested_types = (ArrayType, MapType, StructType)
    return df.withColumns(
        {
            field.name: to_json(field.name)
            for field in df.schema
            if isinstance(field.dataType, nested_types)
        }
    )


@contextmanager
def embedded_database(spark: SparkSession) -> Iterator[Database]:
    """Yield a temporary in-memory Derby database for testing a load without a server.

    The database runs in the driver JVM, so executors can reach it only in local mode.
    """
    if not spark.sparkContext._jsc.sc().isLocal():
        raise RuntimeError(
            "executors cannot reach an embedded database; give a JDBC address"
        )
    java = spark._jvm.java
    java.lang.System.setProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    url = f"jdbc:derby:memory:scanwise_{uuid.uuid4().hex}"
    java.sql.DriverManager.getConnection(f"{url};create=true").close()
    try:
        # Disable predicate pushdown because Derby cannot compare strings stored as CLOBs.
        yield Database(spark, url, pushDownPredicate="false")
    finally:
        try:
            java.sql.DriverManager.getConnection(f"{url};drop=true")
        except Py4JJavaError as exc:
            if exc.java_exception.getSQLState() != _DERBY_DROPPED_SQLSTATE:
                raise
