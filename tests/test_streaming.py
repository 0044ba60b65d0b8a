"""Tests that streaming results match batch results despite out-of-order input and restarts."""

import random
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from scanwise.plans import sql, streams
from scanwise.sources.extract import Source, extract_query_log
from scanwise.streaming.log import FailureBursts, HourlyUsage
from scanwise.streaming.runs import RunMonitor
from tests.awkward import write_edge_case_source
from tests.support import (
    BASE_TIME,
    assert_tables_equal,
    timestamp_at,
    connect_duckdb,
    make_job,
    collect_rows,
    run_concurrently,
    write_source,
    write_table,
)

STREAMS = {
    "stream_ingest_landing": "SELECT * FROM query_log",
    "stream_unified_log": sql.load_statement("stream_unified_log"),
    "stream_hourly_usage": sql.load_statement("stream_hourly_usage"),
    "stream_scan_alerts": sql.load_statement("stream_scan_alerts"),
    "stream_failure_bursts": sql.load_statement("stream_failure_bursts"),
    "stream_run_monitor": sql.load_statement("stream_run_monitor"),
}


@pytest.fixture(scope="module")
def fed_in_pieces(at_scale, tmp_path_factory):
    full_source = write_edge_case_source(tmp_path_factory.mktemp("whole"))
    input_dir = tmp_path_factory.mktemp("arriving")
    work_dir = tmp_path_factory.mktemp("work")
    pq.write_table(
        pq.read_table(f"{full_source}/catalog_tables.parquet"),
        input_dir / "catalog_tables.parquet",
    )

    def restart_stream(name):
        return getattr(streams, name)(at_scale, input_dir, work_dir).toArrow()

    for chunk_id in (0, 1, None, 2):
        for table in ("query_log", "run_log_lines") if chunk_id is not None else ():
            shuffled_rows = pq.read_table(f"{full_source}/{table}.parquet").to_pylist()
            random.Random(1).shuffle(shuffled_rows)
            write_table(
                input_dir / f"{table}.parquet/{chunk_id}.parquet",
                table,
                shuffled_rows[chunk_id::3],
            )
        results = run_concurrently(
            {name: partial(restart_stream, name) for name in STREAMS}
        )
    return full_source, results


@pytest.mark.parametrize("name", STREAMS)
def test_result_is_independent_of_arrival_order_and_restarts(name, fed_in_pieces):
    full_source, results = fed_in_pieces
    assert_tables_equal(
        results[name].result(),
        connect_duckdb(full_source).sql(STREAMS[name]).to_arrow_table(),
    )


def test_crash_between_usage_table_commits_does_not_double_count(spark, tmp_path):
    def append_and_stream_log(name, *log):
        write_table(
            tmp_path / f"query_log.parquet/{name}.parquet", "query_log", list(log)
        )
        return Source(spark, tmp_path).stream("query_log")

    def fail_commit(*_):
        raise OSError("storage is gone")

    HourlyUsage(spark, tmp_path / "usage").catch_up(
        append_and_stream_log("a", make_job(1, status="RUNNING"))
    )
    stream_df = append_and_stream_log(
        "b",
        make_job(
            1, batch_id=2, start_ts=timestamp_at(3600), status="FAILED", bytes_scanned=7
        ),
    )
    failing_job = HourlyUsage(spark, tmp_path / "usage")
    failing_job.jobs._commit = fail_commit
    with pytest.raises(StreamingQueryException, match="storage is gone"):
        failing_job.catch_up(stream_df)

    resumed_job = HourlyUsage(spark, tmp_path / "usage")
    assert collect_rows(resumed_job.catch_up(stream_df)) == [
        (timestamp_at(3600), "d", 1, 1, 0, 7)
    ]
    assert collect_rows(resumed_job.jobs.read(), "batch_id") == [(2,)]


@pytest.mark.parametrize("make", [FailureBursts, RunMonitor])
def test_micro_batch_replay_after_merge_is_idempotent(at_scale, tmp_path, make):
    line = {
        "run_id": "r",
        "line_no": 1,
        "line": f"[{BASE_TIME}] [ERROR] STEP 2 of 7: x",
    }
    log = [make_job(n, status="FAILED") for n in range(3)]
    source = Source(
        at_scale, write_source(tmp_path / "source", query_log=log, run_log_lines=[line])
    )
    stream_df = source.stream("query_log" if make is FailureBursts else "run_log_lines")

    class FailingJob(make):
        def _apply(self, *args):
            super()._apply(*args)
            raise OSError("lost before the checkpoint")

    with pytest.raises(StreamingQueryException, match="lost before"):
        FailingJob(at_scale, tmp_path / "job").catch_up(stream_df)
    expected = (
        ("ann", BASE_TIME, timestamp_at(2), 3)
        if make is FailureBursts
        else ("r", "RUNNING", 2, 1, BASE_TIME)
    )
    assert collect_rows(make(at_scale, tmp_path / "job").catch_up(stream_df)) == [
        expected
    ]


def test_late_arriving_failure_merges_two_sessions_into_burst(at_scale, tmp_path):
    def ingest_and_collect_bursts(name, *start_offsets):
        failures = [make_job(offset, status="FAILED") for offset in start_offsets]
        write_table(
            tmp_path / f"query_log.parquet/{name}.parquet", "query_log", failures
        )
        return collect_rows(
            streams.stream_failure_bursts(at_scale, tmp_path, tmp_path / "work")
        )

    assert ingest_and_collect_bursts("early", 0, 600, 900, 1201) == []
    assert ingest_and_collect_bursts("late", 300, 600) == [
        ("ann", BASE_TIME, timestamp_at(900), 4)
    ]
