"""Test that stages processing the full query log avoid unnecessary shuffles and writes."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from scanwise.operators import incremental
from scanwise.plans import advice, stages
from scanwise.sources.extract import Source, extract_query_log
from scanwise.sources.tables import TableStore
from tests.support import (
    columns,
    make_job,
    collect_rows,
    make_catalog_table,
    write_source,
)

JOBS = 500


@pytest.fixture(scope="module")
def source(at_scale, tmp_path_factory):
    """Build a source with one duplicate row and a second batch that updates the first and last jobs."""
    log = [
        make_job(n, f"select * from t where a = {n % 7}", default_dataset="de"[n % 2])
        for n in range(JOBS)
    ]
    updates = [
        log[0] | {"batch_id": 2, "bytes_scanned": None},
        log[-1] | {"batch_id": 2, "bytes_scanned": 5},
    ]
    source_dir = write_source(
        tmp_path_factory.mktemp("source"),
        query_log=[*updates, *log, log[3]],
        catalog_tables=[
            make_catalog_table("t"),
            make_catalog_table("t", snapshot_id=2),
        ],
        catalog_columns=[*columns("t", "a"), *columns("t", "a", snapshot_id=2)],
    )
    return Source(at_scale, source_dir)


def iter_shuffles(node):
    """Yield the column names and row count of each shuffle in an executed plan."""
    if node.nodeName() == "AdaptiveSparkPlan":
        yield from iter_shuffles(node.executedPlan())
    elif node.nodeName().endswith("QueryStage"):
        yield from iter_shuffles(node.plan())
    elif node.nodeName() == "Exchange":
        yield list(node.schema().fieldNames()), node.metrics().apply(
            "shuffleRecordsWritten"
        ).value()
    for n in range(node.children().size()):
        yield from iter_shuffles(node.children().apply(n))


def count_shuffled_values(action) -> Counter:
    """Count shuffled values by column name across the tables that ``action`` writes."""
    shuffles = []
    original_write = DataFrameWriter.parquet

    def record_shuffles_and_write(writer, *args, **options):
        writer._df.collect()
        shuffles.extend(
            list(iter_shuffles(writer._df._jdf.queryExecution().executedPlan()))
        )
        original_write(writer, *args, **options)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", record_shuffles_and_write)
        action()
    return sum(
        (
            Counter(dict.fromkeys(column_names, row_count))
            for column_names, row_count in shuffles
        ),
        Counter(),
    )


def capture_written_dfs(action) -> list:
    """Run ``action`` and return the DataFrames it writes to Parquet."""
    written_dfs = []
    original_write = DataFrameWriter.parquet

    def record_df_and_write(writer, *args, **options):
        written_dfs.append(writer._df)
        original_write(writer, *args, **options)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", record_df_and_write)
        action()
    return written_dfs


def get_compression_codecs(directory) -> set[str]:
    file_metadata = map(pq.read_metadata, directory.rglob("*.parquet"))
    return {
        metadata.row_group(0).column(0).compression
        for metadata in file_metadata
        if metadata.num_rows
    }


def test_unify_shuffles_query_text_only_for_duplicate_job_ids(source, tmp_path):
    store = TableStore(source.spark, tmp_path)
    shuffle_counts = count_shuffled_values(
        lambda: stages.unify_tables(source.raw_tables(), store)
    )
    expected = [
        (0, 2, None),
        *((n, 1, 100) for n in range(1, JOBS - 1)),
        (JOBS - 1, 2, 5),
    ]
    assert (
        collect_rows(store.read("unified_log"), "job_id", "batch_id", "bytes_scanned")
        == expected
    )
    assert 0 < shuffle_counts["query_text"] <= 6


def test_merge_shuffles_batch_once_and_only_matching_target_rows(source, tmp_path):
    merged_log = incremental.open_merged_log(source.spark, tmp_path)
    log_df = source.read("query_log")
    incremental.merge_log_batch(merged_log, log_df.filter("batch_id = 1"))
    shuffle_counts = count_shuffled_values(
        lambda: incremental.merge_log_batch(merged_log, log_df.filter("batch_id = 2"))
    )
    expected = [
        (0, None, 1),
        *((n, 100, 0) for n in range(1, JOBS - 1)),
        (JOBS - 1, 5, 1),
    ]
    assert (
        collect_rows(merged_log.read(), "job_id", "bytes_scanned", "revisions")
        == expected
    )
    assert (shuffle_counts["query_text"], shuffle_counts["old_revisions"]) == (2, 2)


def test_analysis_joins_jobs_to_statements_once(source, tmp_path):
    store = TableStore(source.spark, tmp_path)
    stages.unify_tables(source.raw_tables(), store)
    shuffle_counts = count_shuffled_values(lambda: stages.analyse(store))
    row_counts = [
        store.read(name).count()
        for name in ("table_refs", "predicate_columns", "join_pairs", "anti_patterns")
    ]
    assert row_counts == [JOBS, JOBS // 2, 0, JOBS]
    assert shuffle_counts["job_id"] == JOBS


def test_run_comparison_shuffles_query_text_only_for_duplicate_job_ids(source):
    results = []
    shuffle_counts = count_shuffled_values(
        lambda: results.append(advice.recommendation_changes(source.spark, source))
    )
    assert collect_rows(
        results[0], "rule", "change", "previous_bytes", "current_bytes"
    ) == [
        ("CLUSTER", "KEPT", 25_000, 24_900),
        ("REWRITE", "KEPT", 50_000, 49_805),
    ]
    assert 0 < shuffle_counts["query_text"] <= 8


def test_run_comparison_reprocesses_only_updated_jobs(source):
    written_dfs = capture_written_dfs(
        lambda: advice.recommendation_changes(source.spark, source)
    )
    assert (
        sum(
            df.count()
            for df in written_dfs
            if {"job_id", "template"} <= set(df.columns)
        )
        == JOBS + 2
    )
