"""Run this package's Python functions on executors, using size-limited Arrow batches."""

import io
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path
from threading import Lock
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

import scanwise
from scanwise.llm.rows import unique_column_name
from scanwise.sources.location import Location
from scanwise.sources.scratch import new_scratch_path

# Spark's default suits narrow rows; a batch of full documents takes several times more memory in Python.
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20

_prepared_applications: set[str] = set()
_prepare_lock = Lock()


def prepare_workers(spark: SparkSession) -> None:
    """Ship the library to executors once per application, and cap the Arrow batch size if not already set."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
    sc = spark.sparkContext
    with _prepare_lock:
        if sc.applicationId not in _prepared_applications:
            archive = Location(spark, f"{new_scratch_path(spark, 'library')}.zip")
            archive.write_bytes(_zip_library())
            sc.addPyFile(archive.qualified_uri())
            _prepared_applications.add(sc.applicationId)


def with_computed_columns(
    df: DataFrame, input_column: Column, func: Callable[[Any], tuple], schema: str
) -> DataFrame:
    """Apply ``func`` to ``input_column`` in each row and add the results as the columns in ``schema`` (DDL).

    Existing columns with the same names are overwritten. Only ``input_column`` is serialised from the JVM to
    Python. Arrays are passed to ``func`` as NumPy arrays with null elements removed.
    """
    prepare_workers(df.sparkSession)
    row_type = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(row_type)

    @arrow_udf(row_type)
    def compute(values: pa.Array) -> pa.Array:
        return pa.array(
            [tuple(func(item)) for item in _iter_python_values(values)], arrow_type
        )

    # Marked nondeterministic only to stop Catalyst from duplicating the UDF call in downstream filters.
    result_column = unique_column_name(df, "computed")
    computed = df.withColumn(result_column, compute.asNondeterministic()(input_column))
    return computed.withColumns(
        {name: col(result_column)[name] for name in row_type.names}
    ).drop(result_column)


def _iter_python_values(values: pa.Array) -> Iterator[Any]:
    if pa.types.is_list(values.type):
        return (item.values.drop_null().to_numpy() for item in values)
    return (item.as_py() for item in values)


def _zip_library() -> bytes:
    package_dir = Path(scanwise.__file__).parent
    if package_dir.parent.is_file():
        return package_dir.parent.read_bytes()
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.write(source, source.relative_to(package_dir.parent))
    return buffer.getvalue()
