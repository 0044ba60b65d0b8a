"""Parquet-backed tables with overwrite, append and upsert semantics."""

import json
import uuid
from collections.abc import Callable, Sequence
from enum import IntEnum
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, lit, struct
from pyspark.sql.types import StructType

from scanwise.operators.scale.bloom import build_bloom_filter, split_by_filter
from scanwise.operators.scale.joins import fits_broadcast
from scanwise.operators.scale.ordered import get_first_per_key
from scanwise.session import run_concurrently, create_literal_df
from scanwise.sources.location import Location
from scanwise.sources.parquet import create_compressed_writer
from scanwise.sources.scratch import materialized

_WRITE_SUCCESS_MARKER = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
_PROGRESS_FILE = "_progress.txt"

# Once a level has this many segments, they are compacted into one segment at the next level.
_SEGMENTS_PER_LEVEL = 16


class Progress(IntEnum):
    """The last advisor stage completed for the tables in a folder."""

    NONE = 0
    UNIFIED = 1
    ANALYSED = 2
    COMPLETE = 3


class MissingTableError(LookupError):
    """Raised when a table was never written or its last write did not finish."""


class UnfinishedRunError(RuntimeError):
    """Raised when a folder may contain a mix of tables from an earlier run and an incomplete run."""


class TableStore:
    """A folder of Parquet tables, one per subfolder, used to pass data between pipeline stages.

    A table is visible only after Spark writes its ``_SUCCESS`` marker, so readers never see a partial
    write.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Location(spark, root)

    def has(self, name: str) -> bool:
        """Return whether a fully written table with this name exists."""
        return (self.root / name / "_SUCCESS").exists()

    def names(self) -> list[str]:
        """Return the names of all fully written tables."""
        return [name for name in self.root.names() if self.has(name)]

    def read(self, name: str) -> DataFrame:
        """Read a stored table."""
        if not self.has(name):
            raise MissingTableError(f"no complete table {name} in {self.root.uri}")
        return self.spark.read.parquet((self.root / name).uri)

    def write(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Create or overwrite a table and return a DataFrame that reads from it."""
        path = (self.root / name).uri
        create_compressed_writer(df).option(_WRITE_SUCCESS_MARKER, True).parquet(
            path, "overwrite", partition_by
        )
        return self.spark.read.schema(df.schema).parquet(path)

    def write_all(self, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
        """Write several independent tables concurrently."""
        writes = (partial(self.write, name, df) for name, df in tables.items())
        return dict(zip(tables, run_concurrently(self.spark, *writes), strict=True))

    def mark(self, progress: Progress) -> None:
        """Record the stage up to which the tables are consistent with each other."""
        (self.root / _PROGRESS_FILE).write_text(progress.name)

    def require(self, progress: Progress) -> None:
        """Raise ``UnfinishedRunError`` unless the recorded stage is at least ``progress``."""
        marker = self.root / _PROGRESS_FILE
        if (
            Progress.__members__.get(
                marker.exists() and marker.read_text(), Progress.NONE
            )
            < progress
        ):
            raise UnfinishedRunError(
                f"the tables in {self.root.uri} are not {progress.name.lower()}"
            )


class StoreWithViews(TableStore):
    """A store that also exposes ``views``: cheap queries on stored tables that are not worth materializing."""

    def __init__(self, store: TableStore, **views: DataFrame):
        super().__init__(store.spark, store.root.uri)
        self.views = views

    def read(self, name: str) -> DataFrame:
        """Return the view with this name, falling back to the stored table."""
        return self.views[name] if name in self.views else super().read(name)


class MergedTable:
    """A merge-on-read table that supports batched upserts and stays readable if a merge is interrupted.

    A merge writes only the changed rows as a new segment, then commits a small manifest that lists the
    segments. Reads return the latest row per key. Segments at the same level are periodically compacted,
    so a row is rewritten a logarithmic number of times. Concurrent writers are not supported.

    The first key column must be non-null and should increase over time, so merges can skip most files.
    Pass an increasing ``batch`` number when writes must be idempotent: a batch that is not newer than the
    last committed one is skipped.
    """

    def __init__(
        self, spark: SparkSession, path: str, columns: str, keys: Sequence[str]
    ):
        self.spark = spark
        self.schema = StructType.fromDDL(columns)
        self.keys = list(keys)
        self._stored_schema = StructType.fromDDL(
            f"{columns}, _deleted boolean, _version bigint"
        )
        self._data = Location(spark, path) / "data"
        self._manifests = Location(spark, path) / "manifests"
        self._known_version: int | None = None

    def read(self, key_filter: Column | None = None) -> DataFrame:
        """Return the current rows. ``key_filter`` is pushed down to the scan and may use only key columns."""
        return self._current(
            lambda df: df if key_filter is None else df.filter(key_filter)
        )

    def has_taken(self, batch: int | None) -> bool:
        """Return whether this batch or a later one has already been committed."""
        last_batch = self._manifest()["batch"]
        return None not in (batch, last_batch) and batch <= last_batch

    def beside_stored(
        self, updates_df: DataFrame, keys: DataFrame | None = None
    ) -> DataFrame:
        """Left join ``updates_df`` to the current row for each key, exposed as ``old_<name>`` columns.

        Either ``updates_df`` must be materialized, or ``keys`` must be a materialized DataFrame that
        contains all of its keys.
        """
        first_key = self.schema[self.keys[0]]
        join_key = struct(*self.keys).alias("_key")
        typed_keys = (col(name).cast(self.schema[name].dataType) for name in self.keys)
        keys_df = (updates_df if keys is None else keys).select(*typed_keys)

        def prune_by_keys(df: DataFrame) -> DataFrame:
            # Collect the bounds as strings so the session time zone cannot shift timestamp_ntz values.
            bounds = keys_df.agg(
                *(agg_fn(first_key.name).cast("string") for agg_fn in (F.min, F.max))
            ).first()
            df = df.filter(
                col(first_key.name).between(
                    *(lit(bound).cast(first_key.dataType) for bound in bounds)
                )
            )
            if not fits_broadcast(keys_df.select(join_key)):
                return split_by_filter(
                    df, build_bloom_filter(keys_df, self.keys), self.keys
                )[0]
            return df.select("*", join_key).join(
                broadcast(keys_df.select(join_key)), "_key", "left_semi"
            )

        old_df = self._current(prune_by_keys).select(
            *(col(name).alias(f"old_{name}") for name in self.schema.names)
        )
        # Join on the individual columns to avoid reshuffling a side that is already partitioned by its key.
        other_keys_eq = (
            col(name).eqNullSafe(col(f"old_{name}")) for name in self.keys[1:]
        )
        return updates_df.join(
            old_df,
            [col(first_key.name) == col(f"old_{first_key.name}"), *other_keys_eq],
            "left",
        )

    def merge(
        self,
        updates_df: DataFrame,
        compute_changes: Callable[[DataFrame], DataFrame],
        batch: int | None = None,
        keys: DataFrame | None = None,
    ) -> None:
        """Upsert ``compute_changes(beside_stored(updates_df))``, which should return only new or changed rows.

        The updates are materialized first. If ``keys`` is given, it is materialized instead and must
        contain every key in ``updates_df``.
        """
        if not self.has_taken(batch):
            with materialized(updates_df if keys is None else keys) as materialized_df:
                joined_df = self.beside_stored(
                    materialized_df if keys is None else updates_df, materialized_df
                )
                self._commit(
                    compute_changes(joined_df).withColumn("_deleted", lit(False)), batch
                )

    def replace(
        self, before_df: DataFrame, after_df: DataFrame, batch: int | None = None
    ) -> None:
        """Replace ``before_df``, a subset of the current rows, with ``after_df``, writing only the diff."""
        if self.has_taken(batch):
            return
        old_df, new_df = (
            df.select(
                struct(*self.keys).alias("key"), struct(*self.schema.names).alias(side)
            )
            for df, side in ((before_df, "old"), (after_df, "new"))
        )
        diff_df = old_df.join(new_df, "key", "full").filter("NOT old <=> new")
        changes_df = diff_df.selectExpr(
            "coalesce(new, old) AS row", "new IS NULL AS _deleted"
        )
        self._commit(changes_df.select("row.*", "_deleted"), batch)

    def superseded_folders(self) -> list[str]:
        """List folders not used by the table or an in-progress merge, for cleanup by a retention job."""
        manifest = self._manifest()
        active_segments = {name for name, _ in manifest["segments"]}
        return [
            (self._data / name).uri
            for name in self._data.names()
            if name not in active_segments
            and int(name.partition("-")[0]) <= manifest["version"]
        ]

    def _commit(self, changes_df: DataFrame, batch: int | None) -> None:
        manifest = self._manifest()
        version = manifest["version"] + 1

        def write_segment(df: DataFrame, level: int) -> tuple[str, int]:
            name = f"{version:010d}-{uuid.uuid4().hex}"
            sorted_df = df.to(self._stored_schema).sortWithinPartitions(*self.keys)
            create_compressed_writer(sorted_df).parquet((self._data / name).uri)
            return name, level

        segments = [
            *manifest["segments"],
            write_segment(changes_df.withColumn("_version", lit(version)), 0),
        ]
        while (
            len(
                to_compact := [
                    entry for entry in segments if entry[1] == segments[-1][1]
                ]
            )
            >= _SEGMENTS_PER_LEVEL
        ):
            older = segments[: -len(to_compact)]
            latest_df = self._newest(
                self._scan(to_compact).repartitionByRange(*self.keys)
            )
            segments = [
                *older,
                write_segment(
                    latest_df if older else latest_df.filter("NOT _deleted"),
                    to_compact[0][1] + 1,
                ),
            ]

        staged_manifest = self._data / segments[-1][0] / "_manifest.json"
        last_batch = manifest["batch"] if batch is None else batch
        staged_manifest.write_text(
            json.dumps({"version": version, "batch": last_batch, "segments": segments})
        )
        staged_manifest.move_to(self._manifest_file(version))

    def _current(self, prefilter: Callable[[DataFrame], DataFrame]) -> DataFrame:
        segments = self._manifest()["segments"]
        if not segments:
            return create_literal_df(self.spark, [], self.schema)
        df = prefilter(self._scan(segments))
        return (
            (self._newest(df) if segments[1:] else df)
            .filter("NOT _deleted")
            .select(*self.schema.names)
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        return get_first_per_key(df, self.keys, desc("_version"))

    def _scan(self, segments: Sequence[Sequence]) -> DataFrame:
        paths = ((self._data / name).uri for name, _ in segments)
        return self.spark.read.schema(self._stored_schema).parquet(*paths)

    def _manifest(self) -> dict:
        """Load the latest manifest. The folder is listed once; later calls only probe for newer versions."""
        if self._known_version is None:
            self._known_version = max(
                (int(name[:10]) for name in self._manifests.names()), default=0
            )
        while self._manifest_file(self._known_version + 1).exists():
            self._known_version += 1
        if not self._known_version:
            return {"version": 0, "batch": None, "segments": []}
        return json.loads(self._manifest_file(self._known_version).read_text())

    def _manifest_file(self, version: int) -> Location:
        return self._manifests / f"{version:010d}.json"


class AppendOnceTable(MergedTable):
    """An append-only table that deduplicates by key across batches.

    Each row records the ``batch`` that inserted it. Segments are compacted as in ``MergedTable``,
    so the number of folders listed per batch grows only logarithmically with the number of batches.
    """

    def __init__(
        self, spark: SparkSession, path: str, columns: str, keys: Sequence[str]
    ):
        super().__init__(spark, path, f"{columns}, batch bigint", keys)

    def append(self, df: DataFrame, batch: int) -> DataFrame:
        """Insert and return the rows with new keys. Replaying a batch returns the same rows."""
        incoming_df = (
            df.withColumn("batch", lit(batch))
            .select(*self.schema.names)
            .dropDuplicates(self.keys)
        )
        self.merge(
            incoming_df, lambda joined_df: joined_df.filter("old_batch IS NULL"), batch
        )
        return self.read(col("batch") == batch).drop("batch")

    def _newest(self, df: DataFrame) -> DataFrame:
        """Skip deduplication: keys are unique, so reads need no shuffle and can push down any filter."""
        return df
