"""Tests for table storage, scratch space and database access."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit, raise_error, spark_partition_id, when

from scanwise.operators import incremental, unify
from scanwise.plans import catalog, ingest
from scanwise.sources import tables
from scanwise.sources.database import Database, embedded_database
from scanwise.sources.extract import Source
from scanwise.sources.scratch import materialize, materialized, get_checkpoint_folder
from scanwise.sources.tables import (
    AppendOnceTable,
    MergedTable,
    MissingTableError,
    TableStore,
)
from tests.support import (
    timestamp_at,
    columns,
    make_df,
    make_job,
    collect_rows,
    count_written_rows,
    make_catalog_table,
    write_source,
)


def inject_midway_failure(df):
    return df.withColumn(
        "id", when(col("id") < 5, col("id")).otherwise(raise_error("stop"))
    )


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    assert (
        spark.conf.get("spark.checkpoint.dir")
        in materialize(spark.range(1)).inputFiles()[0]
    )


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_partially_written_table_is_not_readable(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    with pytest.raises(Exception, match="stop"):
        store.write("numbers", inject_midway_failure(spark.range(10)))
    assert store.names() == []
    with pytest.raises(MissingTableError):
        store.read("numbers")
    store.write("numbers", spark.range(2))
    assert collect_rows(store.read("numbers")) == [(0,), (1,)]


def test_merge_is_atomic_and_preserves_existing_files(spark, tmp_path):
    table = MergedTable(spark, tmp_path, "id bigint, seen int", ["id"])

    def increment_count(updates_df):
        return updates_df.selectExpr("id", "zeroifnull(old_seen) + 1 AS seen")

    def upsert(*ids, batch=None):
        table.merge(make_df(spark, zip(ids), "id bigint"), increment_count, batch)

    upsert(1, 11)
    original_files = set(table.read().inputFiles())
    with pytest.raises(Exception, match="stop"):
        table.merge(
            spark.range(10),
            lambda updates_df: inject_midway_failure(increment_count(updates_df)),
        )
    assert collect_rows(table.read()) == [(1, 1), (11, 1)]

    upsert(1, 2, batch=7)
    upsert(1, 2, batch=7)
    assert collect_rows(table.read()) == [(1, 2), (2, 1), (11, 1)]
    assert original_files < set(table.read().inputFiles())
    assert count_written_rows(tmp_path) == 4


def test_compaction_preserves_latest_rows_and_deletes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "_SEGMENTS_PER_LEVEL", 2)
    table = MergedTable(spark, tmp_path, "id bigint, step int", ["id"])
    for step in range(7):
        table.replace(
            table.read(), spark.range(step, step + 3).withColumn("step", lit(step // 2))
        )
        assert collect_rows(table.read()) == [
            (n, step // 2) for n in range(step, step + 3)
        ]
    active_segments = {Path(path).parent.name for path in table.read().inputFiles()}
    assert len(active_segments) == 3
    assert {Path(path).name for path in table.superseded_folders()} == (
        {path.name for path in (tmp_path / "data").iterdir()} - active_segments
    )


def test_append_returns_key_only_for_its_first_batch(spark, tmp_path):
    table = AppendOnceTable(spark, tmp_path / "seen", "id bigint", ["id"])

    def append(batch, *ids):
        return collect_rows(table.append(make_df(spark, zip(ids), "id bigint"), batch))

    assert append(0) == []
    assert append(1, 5, 5, 6) == [(5,), (6,)]
    assert append(2, 6, 7) == append(2, 6, 7) == [(7,)]
    assert collect_rows(table.read()) == [(5, 1), (6, 1), (7, 2)]


def test_append_is_idempotent_after_compaction_and_restart(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "_SEGMENTS_PER_LEVEL", 2)

    def open_table():
        return AppendOnceTable(
            spark, tmp_path / "seen", "id bigint, name string", ["id", "name"]
        )

    def append(batch):
        return collect_rows(
            open_table().append(
                make_df(spark, [(0, None), (batch, None)], "id bigint, name string"),
                batch,
            ),
            "id",
        )

    assert [append(batch) for batch in (0, 1, 2, 3, 1)] == [
        [(0,)],
        [(1,)],
        [(2,)],
        [(3,)],
        [(1,)],
    ]
    assert collect_rows(open_table().read(), "id", "batch") == [
        (0, 0),
        (1, 1),
        (2, 2),
        (3, 3),
    ]
    assert len({Path(file).parent for file in open_table().read().inputFiles()}) == 1


def test_materialized_table_is_deleted_on_context_exit(spark):
    with materialized(spark.range(3)) as df:
        file = Path(df.inputFiles()[0].removeprefix("file:"))
        assert file.exists()
    assert not file.exists()


def test_every_input_row_is_accepted_or_quarantined(spark, tmp_path):
    log = [
        make_job(1),
        make_job(1),
        make_job(2, None),
        make_job(3, status="ok"),
        make_job(3, status="ok"),
        make_job(4, batch_id=9),
    ]
    batches = [
        {
            "batch_id": 1,
            "window_start": timestamp_at(0),
            "window_end": timestamp_at(3),
            "extracted_at": timestamp_at(3),
        }
    ]
    source = write_source(tmp_path / "source", query_log=log, extract_batches=batches)
    ingest.validate_query_log(spark, source, tmp_path)

    def read_partition(verdict):
        partition_path = f"{tmp_path}/tables/checked_log/verdict={verdict}"
        return collect_rows(spark.read.parquet(partition_path), "job_id", "problems")

    assert read_partition("accepted") == [(1, []), (1, []), (2, ["NO_TEXT"])]
    assert read_partition("quarantined") == [
        *[(3, ["BAD_STATUS", "AFTER_WINDOW"])] * 2,
        (4, ["UNKNOWN_BATCH"]),
    ]


def test_merged_log_ignores_replayed_and_older_batches(spark, tmp_path):
    log = [
        make_job(1, status="RUNNING"),
        make_job(1, batch_id=2, bytes_scanned=None),
        make_job(2),
        make_job(2, batch_id=2, user_name="renamed"),
    ]
    source = write_source(tmp_path / "source", query_log=log)
    for _ in range(2):
        merged_df = ingest.merge_log_batches(spark, source, tmp_path / "work")
        assert collect_rows(
            merged_df,
            "job_id",
            "batch_id",
            "first_batch_id",
            "bytes_scanned",
            "revisions",
        ) == [
            (1, 2, 1, None, 1),
            (2, 2, 1, 100, 0),
        ]


def test_registered_statement_is_not_reanalysed(spark, tmp_path):
    log = [
        make_job(1, "select 1 from a"),
        make_job(2, "SELECT 2 FROM a", batch_id=2),
        make_job(3, "select 1 from b", batch_id=2),
    ]
    raw_df = Source(spark, write_source(tmp_path / "source", query_log=log)).read(
        "query_log"
    )
    registry = incremental.open_statement_registry(spark, tmp_path / "registry")
    incremental.register_statements(registry, raw_df.filter("batch_id = 1"))
    registry.replace(
        registry.read(), registry.read().withColumn("tables_read", lit(["marker"]))
    )
    incremental.register_statements(registry, raw_df.filter("batch_id = 2"))
    assert collect_rows(
        registry.read(), "first_batch_id", "last_batch_id", "tables_read"
    ) == [
        (1, 2, ["marker"]),
        (2, 2, ["d.b"]),
    ]


def test_history_adds_version_on_layout_change_or_reappearance_but_not_size_change(
    spark, tmp_path
):
    listings = [
        make_catalog_table("grows"),
        make_catalog_table("returns"),
        make_catalog_table("grows", snapshot_id=3, size_bytes=5),
        make_catalog_table("grows", snapshot_id=4, size_bytes=6, cluster_columns=["k"]),
        make_catalog_table("returns", snapshot_id=4, size_bytes=None),
    ]
    raw_df = Source(
        spark, write_source(tmp_path / "source", catalog_tables=listings)
    ).read("catalog_tables")
    history = incremental.open_table_history(spark, tmp_path / "history")
    for snapshot_id in (1, 3, 4, 4):
        snapshot_df = unify.normalise_table_listings(
            raw_df.filter(col("snapshot_id") == snapshot_id)
        )
        incremental.merge_snapshot(history, snapshot_df, snapshot_id)
    output_columns = [
        "table_id",
        "version",
        "from_snapshot",
        "to_snapshot",
        "last_size_bytes",
    ]
    assert collect_rows(history.read(), *output_columns) == [
        ("d.grows", 1, 1, 4, 5),
        ("d.grows", 2, 4, None, 6),
        ("d.returns", 1, 1, 3, 2**31),
        ("d.returns", 2, 4, None, None),
    ]


def test_first_snapshot_is_marked_added_and_its_hashes_are_reused(spark, tmp_path):
    first_source = write_source(
        tmp_path / "first", catalog_tables=[make_catalog_table("t")]
    )
    assert collect_rows(
        catalog.detect_catalog_changes(spark, first_source, tmp_path), "change"
    ) == [("ADDED",)]
    assert Path(tmp_path, "tables/catalog_hashes_1/_SUCCESS").exists()

    restated_tables = [
        make_catalog_table("t", size_bytes=1),
        make_catalog_table("T", snapshot_id=2, cluster_columns=[]),
    ]
    second_source = write_source(tmp_path / "second", catalog_tables=restated_tables)
    assert collect_rows(
        catalog.detect_catalog_changes(spark, second_source, tmp_path), "change"
    ) == [("UNCHANGED",)]


def test_single_snapshot_read_is_partitioned_across_connections(spark, tmp_path):
    table_names = [*(f"t{n}" for n in range(200)), "", "it's", "Ünï", "ZZ"]
    file_source = Source(
        spark,
        write_source(
            tmp_path, catalog_tables=list(map(make_catalog_table, table_names))
        ),
    )
    with embedded_database(spark) as database:
        database.write("catalog_tables", file_source.read("catalog_tables"))
        catalog_df = Database(spark, database.url, max_connections=4).read(
            "catalog_tables"
        )
        partition_counts = collect_rows(
            catalog_df.groupBy(spark_partition_id()).count(), "count"
        )
        assert len(partition_counts) == 4 and all(
            45 <= count <= 60 for (count,) in partition_counts
        )
        assert collect_rows(catalog_df, "table_name") == sorted(zip(table_names))
