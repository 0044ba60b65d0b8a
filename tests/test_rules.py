"""Boundary tests for rules and reports, with hand-calculated expected results."""

from datetime import datetime, timedelta

import pytest

from scanwise.operators import overlap, timeline
from scanwise.plans import advice, analysis, reports
from scanwise.settings import GIB
from tests.support import (
    BASE_TIME,
    timestamp_at,
    columns,
    make_job,
    collect_rows,
    make_catalog_table,
    write_source,
)

ONE_MICROSECOND = 1e-6


@pytest.fixture
def run(spark, tmp_path):
    return lambda plan, **tables: collect_rows(
        plan(spark, write_source(tmp_path, **tables))
    )


def test_only_recent_successful_reads_count_as_table_usage(run):
    window_start = datetime(2024, 1, 1)
    window_end = datetime(2024, 1, 31)
    log = [
        make_job(1, "select 1 from at_start", start_ts=window_start),
        make_job(2, "select 1 from at_end", start_ts=window_end),
        make_job(3, "select 1 from failed", status="FAILED"),
        make_job(4, "insert into written values (1)"),
    ]
    tables = [
        make_catalog_table(name, size_bytes=None)
        for name in ("at_start", "at_end", "failed", "written")
    ]
    tables.append(make_catalog_table("young", created_at=window_start))
    assert run(advice.rec_unused_tables, query_log=log, catalog_tables=tables) == [
        ("d.at_end", False, 0),
        ("d.failed", False, 0),
        ("d.written", True, 0),
    ]


def test_predicate_columns_exclude_ambiguous_columns(run):
    assert run(
        analysis.predicate_columns,
        query_log=[
            make_job(
                1, "delete from t using u where t.shared = 1 and own = -1 and own <> 2"
            )
        ],
        catalog_tables=[make_catalog_table("t"), make_catalog_table("u")],
        catalog_columns=columns("t", "shared, own") + columns("u", "shared"),
    ) == [(1, "d.t", "own", "EQ")]


def test_job_with_two_filters_on_same_column_counts_once(run):
    assert run(
        advice.rec_partitioning,
        query_log=[
            make_job(1, "select 1 from t where a > '1' and a = '2'"),
            make_job(2, "select 1 from t where b = '1'", bytes_scanned=150),
            make_job(3, "select 1 from small where c = '1'"),
        ],
        catalog_tables=[
            make_catalog_table("t", size_bytes=GIB),
            make_catalog_table("small", size_bytes=GIB - 1),
        ],
        catalog_columns=columns("t", "a date, b timestamp")
        + columns("small", "c date"),
    ) == [("d.t", "b", 1, 150)]


def test_clustering_evidence_counts_only_jobs_using_recommended_columns(run):
    assert run(
        advice.rec_clustering,
        query_log=[
            make_job(
                1,
                "select 1 from t join done on d = k where a = 1 and b = 1 and c = 1 and day = 1",
            ),
            make_job(2, "select 1 from t where d in (1)", bytes_scanned=5),
            make_job(3, "select 1 from t where e = 1 and a like 'x'", bytes_scanned=99),
        ],
        catalog_tables=[
            make_catalog_table("t"),
            make_catalog_table("done", cluster_columns=["k"]),
        ],
        catalog_columns=columns("t", "a, b, c, d, e, day date") + columns("done", "k"),
    ) == [("d.t", "d,a,b,c", 2, 105)]


def test_materialization_repeat_window_is_one_hour_inclusive(run):
    start_offsets = [0, 0, 3600, 7200 + ONE_MICROSECOND, 7300]
    log = [
        make_job(
            n,
            "select a from t group by a",
            start_ts=timestamp_at(start),
            bytes_scanned=10**n,
        )
        for n, start in enumerate(start_offsets)
    ]
    assert [row[2:] for row in run(advice.rec_materialization, query_log=log)] == [
        (5, 3, 10110)
    ]


def test_adjacent_jobs_are_not_concurrent(run):
    half_hour_ms = 1_800_000
    log = [
        make_job(1, start_ts=timestamp_at(0), duration_ms=half_hour_ms),
        make_job(2, start_ts=timestamp_at(1800), duration_ms=3 * half_hour_ms),
        make_job(3, start_ts=timestamp_at(7200 - ONE_MICROSECOND), duration_ms=1),
    ]
    assert run(reports.hourly_concurrency, query_log=log) == [
        (BASE_TIME, 2, 1, 3_600_000_000),
        (timestamp_at(3600), 2, 2, 3_600_000_001),
        (timestamp_at(7200), 1, 1, 999),
    ]


def test_finds_all_conflicts_of_long_running_write_across_chunks(run, monkeypatch):
    monkeypatch.setattr(timeline, "_PARTNERS_PER_TASK", 3)
    log = [make_job(n, "update t set a = 1") for n in range(1, 12)]
    log.append(
        make_job(
            99,
            "delete from t",
            start_ts=timestamp_at(0),
            duration_ms=11_000,
            status="FAILED",
        )
    )
    assert run(reports.write_conflicts, query_log=log) == [
        (n, 99, "d.t", 1_000_000, False, True) for n in range(1, 11)
    ]


def test_retry_chain_ends_on_success_or_long_gap(run):
    attempts = [
        (0, "FAILED"),
        (600, "FAILED"),
        (601, "OK"),
        (602, "FAILED"),
        (1202 + ONE_MICROSECOND, "OK"),
    ]
    log = [
        make_job(n, start_ts=timestamp_at(start), status=status)
        for n, (start, status) in enumerate(attempts)
    ]
    assert run(reports.retry_chains, query_log=log) == [
        (0, "ann", BASE_TIME, 3, "OK", 200)
    ]


def test_rerun_is_not_redundant_with_write_at_either_interval_boundary(run):
    day_seconds = timedelta(days=1).total_seconds()
    start_offsets = [
        0,
        10,
        20,
        20 + day_seconds,
        20 + 2 * day_seconds + ONE_MICROSECOND,
    ]
    log = [
        make_job(n, "select 1 from t", start_ts=timestamp_at(s), bytes_scanned=10**n)
        for n, s in enumerate(start_offsets)
    ]
    log.append(make_job(9, "update t set a = 1", start_ts=timestamp_at(10)))
    assert [row[2:] for row in run(reports.redundant_reruns, query_log=log)] == [
        (5, 1, 1000)
    ]


def test_finds_similar_templates_across_blocks_at_exact_threshold(run, monkeypatch):
    monkeypatch.setattr(overlap, "_TEMPLATES_PER_BLOCK", 2)
    log = [make_job(n, f"a b c d e f g h i j last{n}") for n in range(7)]
    log += [make_job(10 + n, f"k l m n o p q r s last{n}") for n in range(3)]
    assert [row[-1] for row in run(analysis.similar_templates, query_log=log)] == [
        0.8
    ] * 21


def test_statement_with_many_tables_contributes_only_to_frequent_sets(run):
    table_names = [f"t{n:03}" for n in range(300)]
    log = [make_job(n, "select 1 from t000, t001, t002") for n in range(19)]
    log += [
        make_job(20, "select 1 from " + ", ".join(table_names)),
        make_job(21, "select 1 from t002"),
    ]
    actual = run(
        analysis.frequent_table_sets,
        query_log=log,
        catalog_tables=list(map(make_catalog_table, table_names)),
    )
    assert actual == [
        ("d.t000,d.t001", 2, 20, 2000, 1.0),
        ("d.t000,d.t001,d.t002", 3, 20, 2000, 20 / 21),
        ("d.t000,d.t002", 2, 20, 2000, 20 / 21),
        ("d.t001,d.t002", 2, 20, 2000, 20 / 21),
    ]


def test_statement_with_thousands_of_tables_and_filters_is_fully_analysed(run):
    joins = " ".join(f"join t{n} on k{n} = j{n}" for n in range(2000))
    filters = " or ".join(f"c{n} = {n}" for n in range(20_000))
    tables = {
        "query_log": [
            make_job(1, f"select 1 from t {joins} where {filters} or last = 1")
        ],
        "catalog_tables": [make_catalog_table("t")],
        "catalog_columns": columns("t", "last, spare"),
    }
    assert run(analysis.predicate_columns, **tables) == [(1, "d.t", "last", "EQ")]
    assert run(advice.rec_unused_columns, **tables) == [
        ("d.t", "spare", "bigint", 1, 0)
    ]


def test_dropped_column_usage_counts_only_jobs_after_drop(run):
    log = [
        make_job(1, "select old from t"),
        make_job(10, "select t.old from t", status="FAILED"),
        make_job(11, "select kept from t -- old"),
    ]
    batches = [
        {
            "batch_id": 2,
            "window_start": BASE_TIME,
            "window_end": BASE_TIME,
            "extracted_at": timestamp_at(10),
        }
    ]
    catalog_columns = columns("t", "kept, old") + columns("t", "kept", snapshot_id=2)
    catalog_columns += columns("unread", "kept, old") + columns(
        "unread", "kept", snapshot_id=2
    )
    actual = run(
        reports.dropped_column_usage,
        query_log=log,
        catalog_columns=catalog_columns,
        extract_batches=batches,
    )
    assert actual == [
        ("d.t", "old", timestamp_at(10), 2, 1, 1, 10),
        ("d.unread", "old", timestamp_at(10), 0, 0, 0, None),
    ]


def test_lookback_uses_earliest_lower_bound_on_partition_column(run):
    log = [
        make_job(
            1, "select 1 from t where t.Day between date '2024-01-03' and '2024-01-09'"
        ),
        make_job(
            2,
            "select 1 from t where day>='2024-01-08' and birthday = '2000-01-01' -- day = '2001-01-01'",
        ),
        make_job(3, "select 1 from t where day <= '2020-01-01' or day <> '2020-01-01'"),
    ]
    tables = [make_catalog_table("t", partition_column="day")]
    assert run(reports.partition_lookback, query_log=log, catalog_tables=tables) == [
        ("d.t", "day", 3, 2, 7)
    ]
