"""Test helpers for building small source tables and comparing results."""

import math
from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from scanwise.schemas import get_schema
from scanwise.settings import GIB

TABLES = (
    "query_log",
    "catalog_tables",
    "catalog_columns",
    "catalog_views",
    "extract_batches",
    "run_log_lines",
    "sql_scripts",
    "job_table_scans",
    "transform_log",
    "transform_views",
)

BASE_TIME = datetime(2024, 1, 10, 12)


def timestamp_at(seconds: float) -> datetime:
    """Return a timestamp offset from ``BASE_TIME``, which falls within the default lookback window."""
    return BASE_TIME + timedelta(seconds=seconds)


def make_job(job_id: int, query_text: str | None = "select 1", **changes) -> dict:
    return {
        "job_id": job_id,
        "user_name": "ann",
        "default_dataset": "d",
        "start_ts": timestamp_at(job_id),
        "duration_ms": 1000,
        "bytes_scanned": 100,
        "status": "OK",
        "query_text": query_text,
        "labels_json": None,
        "batch_id": 1,
    } | changes


def make_catalog_table(table_name: str, **changes) -> dict:
    return {
        "dataset": "d",
        "table_name": table_name,
        "created_at": datetime(2023, 1, 1),
        "size_bytes": 2 * GIB,
        "partition_column": None,
        "cluster_columns": None,
        "snapshot_id": 1,
    } | changes


def columns(table_name: str, column_spec: str, **changes) -> list[dict]:
    """Build catalog column rows from a spec such as ``"id, day date"``; the type defaults to bigint."""
    column_defs = [
        [*column_def.split(), "bigint"] for column_def in column_spec.split(", ")
    ]
    return [
        {
            "dataset": "d",
            "table_name": table_name,
            "column_name": column_def[0],
            "ordinal": ordinal,
            "data_type": column_def[1],
            "snapshot_id": 1,
        }
        | changes
        for ordinal, column_def in enumerate(column_defs, start=1)
    ]


def view(table_name: str, view_sql: str | None, **changes) -> dict:
    return {
        "dataset": "d",
        "table_name": table_name,
        "view_sql": view_sql,
        "snapshot_id": 1,
    } | changes


def make_scan(
    job_id: int, table_name: str, table_bytes: int | None = 10, **changes
) -> dict:
    return {
        "job_id": job_id,
        "dataset": "d",
        "table_name": table_name,
        "table_bytes": table_bytes,
    } | changes


def write_table(path: Path, name: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(get_schema(name).toNullable())), path
    )


def write_source(source_dir: Path, **tables: list[dict]) -> str:
    """Write all source tables as Parquet and return the directory; omitted tables are written empty."""
    for name in TABLES:
        write_table(source_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(source_dir)


def make_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def collect_rows(df: DataFrame, *column_names: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return sort_rows(map(tuple, df.select(*(column_names or df.columns)).collect()))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows in ascending order with nulls first."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def count_written_rows(directory: Path) -> int:
    """Count the rows in all Parquet files under a directory, including those from earlier writes."""
    return sum(pq.read_metadata(path).num_rows for path in directory.rglob("*.parquet"))


def connect_duckdb(source_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with the source tables registered as views."""
    connection = duckdb.connect()
    for name in TABLES:
        connection.read_parquet(f"{source_dir}/{name}.parquet").create_view(name)
    return connection


def assert_tables_equal(got: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and small float differences."""
    assert [(f.name, f.type) for f in got.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    got_rows, expected_rows = (
        sort_rows(zip(*t.to_pydict().values())) for t in (got, expected)
    )
    for got_row, expected_row in zip(got_rows, expected_rows):
        assert all(
            map(_values_equal, got_row, expected_row)
        ), f"{got_row} != {expected_row}"
    assert len(got_rows) == len(expected_rows)


def run_concurrently(tasks: dict[str, Callable[[], object]]) -> dict[str, Future]:
    """Run small Spark jobs concurrently, since each alone would leave most cores idle."""
    with ThreadPoolExecutor(5) as pool:
        return {name: pool.submit(task) for name, task in tasks.items()}


def _values_equal(got, expected) -> bool:
    if isinstance(got, float) and isinstance(expected, float):
        return math.isclose(got, expected, rel_tol=1e-9)
    return got == expected
