"""Intermediate tables in the cluster's shared checkpoint folder.

Materializing a result that is read more than once truncates its lineage, protects it from executor
loss, and gives the optimiser accurate size statistics.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession

from scanwise.session import run_concurrently
from scanwise.sources.location import Location, TempFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_application_folders: dict[tuple[str, str], str] = {}
_table_folders: WeakKeyDictionary[DataFrame, TempFolder] = WeakKeyDictionary()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path accessible to all executors. It is deleted when the application exits."""
    return f"{_get_application_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write ``rows`` to a scratch table and return a DataFrame that reads from it."""
    spark = rows.sparkSession
    folder = TempFolder(Location(spark, _get_application_folder(spark)), "table")
    rows.write.parquet(folder.uri)
    materialized_df = spark.read.schema(rows.schema).parquet(folder.uri)
    _table_folders[materialized_df] = folder
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete scratch tables returned by ``materialize``. They must not be read afterwards."""
    for df in dfs:
        _table_folders.pop(df).remove()


def iterate_until_converged(
    state_df: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    not_converged: Column | str,
) -> DataFrame:
    """Apply ``step`` until no row matches ``not_converged``, keeping only the latest state materialized."""
    state_df = materialize(step(state_df))
    while not state_df.filter(not_converged).isEmpty():
        previous_df = state_df
        state_df = materialize(step(state_df))
        release(previous_df)
    return state_df


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize several independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, *(partial(materialize, df) for df in dfs)
    )


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` and release it on exit, so long-running streams don't leak scratch files."""
    materialized_df = materialize(rows)
    try:
        yield materialized_df
    finally:
        release(materialized_df)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint folder, falling back to the temp folder in local mode only."""
    context = spark.sparkContext
    checkpoint_folder = (
        spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    )
    if checkpoint_folder:
        return checkpoint_folder
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return tempfile.gettempdir()


def _get_application_folder(spark: SparkSession) -> str:
    root = get_checkpoint_folder(spark)
    cache_key = (spark.sparkContext.applicationId, root)
    if cache_key not in _application_folders:
        _application_folders[cache_key] = (
            Location(spark, root).make_folder_until_exit("scanwise").uri
        )
    return _application_folders[cache_key]
