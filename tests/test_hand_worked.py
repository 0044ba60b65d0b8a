"""Test reports on small inputs against hand-computed results, covering ties, nulls and boundary values."""

from datetime import date, datetime, timedelta
from hashlib import md5

import pytest

from scanwise.plans import advice, catalog, flows, ingest, reports
from scanwise.settings import GIB
from tests.support import (
    BASE_TIME,
    timestamp_at,
    columns,
    make_job,
    collect_rows,
    make_scan,
    make_catalog_table,
    view,
    write_source,
)

ONE_MICROSECOND = 1e-6
DAY = 86_400


@pytest.fixture
def run(spark, tmp_path):
    return lambda plan, **tables: collect_rows(
        plan(spark, write_source(tmp_path, **tables))
    )


def fingerprint(template):
    return md5(template.encode()).hexdigest()


def make_batch(batch_id, seconds):
    window = {
        "window_start": timestamp_at(seconds),
        "window_end": timestamp_at(seconds + DAY),
    }
    return {"batch_id": batch_id, "extracted_at": timestamp_at(seconds)} | window


def make_run_log(run_id, start_ts, *messages):
    return [
        {"run_id": run_id, "line_no": n, "line": f"[{start_ts}] {text}"}
        for n, text in enumerate(messages, 1)
    ]


def test_validate_catalog(run):
    tables = [
        *[make_catalog_table("sound", partition_column="A", cluster_columns=["", None])]
        * 2,
        *map(make_catalog_table, ("bare", "twin", "TWIN", "gap")),
        make_catalog_table("hidden", cluster_columns=["a", "z"]),
    ]
    column_rows = [
        row
        for name in ("sound", "sound", "twin", "hidden", "orphan")
        for row in columns(name, "a")
    ]
    column_rows += columns("gap", "a, b, c")[::2]
    assert run(
        ingest.validate_catalog, catalog_tables=tables, catalog_columns=column_rows
    ) == [
        (1, "d.bare", "NO_COLUMNS"),
        (1, "d.gap", "ORDINAL_GAP"),
        (1, "d.hidden", "UNKNOWN_LAYOUT_COLUMN"),
        (1, "d.orphan", "ORPHAN_COLUMNS"),
        (1, "d.twin", "CASE_CLASH"),
    ]


def test_table_usage(run):
    log = [
        make_job(1, "select a from T join t on true"),
        make_job(2, "insert into t select a from t", user_name="Ann"),
        make_job(3, "select a from t", status="FAILED"),
        make_job(4, "update t set a = 1", user_name="bob"),
        make_job(5, "select a from unlisted"),
    ]
    actual = run(
        reports.table_usage,
        query_log=log * 2,
        catalog_tables=[make_catalog_table("t"), make_catalog_table("idle")],
    )
    assert actual == [("d.idle", 0, 0, 0, None), ("d.t", 2, 2, 2, timestamp_at(2))]


def test_usage_rollup(run):
    log = [
        make_job(1, default_dataset="D", duration_ms=-5),
        make_job(2, default_dataset="", status="FAILED", bytes_scanned=None),
    ]
    day = BASE_TIME.date()
    assert run(reports.usage_rollup, query_log=log) == [
        (0, day, None, "ann", 1, 1, 0, 1000),
        (0, day, "d", "ann", 1, 0, 100, -5),
        (1, day, None, None, 1, 1, 0, 1000),
        (1, day, "d", None, 1, 0, 100, -5),
        (2, day, None, None, 2, 1, 100, 995),
        (3, None, None, None, 2, 1, 100, 995),
    ]


def test_rec_partition_filters(run):
    predicates = [
        "day > '1'",
        "day in ('1')",
        "date(day) = '1'",
        "date(day) = '2'",
        "day like '1'",
    ]
    log = [
        make_job(n, f"select a from t where {predicate}", bytes_scanned=n - 2 or None)
        for n, predicate in enumerate(predicates)
    ]
    tables = [
        make_catalog_table("t", partition_column="DAY"),
        make_catalog_table("hidden", partition_column="_load_time"),
    ]
    column_rows = columns("t", "day date") + columns("hidden", "a")
    log.append(make_job(9, "select a from hidden"))
    assert set(
        run(
            advice.rec_partition_filters,
            query_log=log,
            catalog_tables=tables,
            catalog_columns=column_rows,
        )
    ) == {
        ("d.t", fingerprint("select a from t where date ( day ) = ?"), "day", 2, 1, 2),
        ("d.t", fingerprint("select a from t where day like ?"), "day", 1, 2, 4),
    }


def test_column_schema_drift(run):
    column_rows = columns("t", "moved, gone, retyped int") + columns("vanished", "a")
    column_rows += columns("T", "retyped string, new date, MOVED BIGINT", snapshot_id=4)
    assert run(catalog.column_schema_drift, catalog_columns=column_rows) == [
        (4, "d.t", "gone", "DROPPED", "bigint", None),
        (4, "d.t", "new", "ADDED", None, "date"),
        (4, "d.t", "retyped", "RETYPED", "int", "string"),
    ]


def test_storage_growth(run):
    sizes = {1: 10, 3: 40, 4: 35, 5: 36}
    tables = [
        make_catalog_table("t", size_bytes=size, snapshot_id=n)
        for n, size in sizes.items()
    ]
    tables += [
        make_catalog_table("T", size_bytes=999),
        make_catalog_table("a_view", size_bytes=None),
    ]
    batches = [make_batch(1, 0), make_batch(3, DAY // 2), make_batch(4, DAY // 2)]
    assert run(
        catalog.storage_growth, catalog_tables=tables, extract_batches=batches
    ) == [
        ("d", 1, 2, 10, None, None),
        ("d", 3, 1, 40, 30, 60.0),
        ("d", 4, 1, 35, -5, None),
        ("d", 5, 1, 36, 1, None),
    ]


def test_rec_duplicate_tables(run):
    sizes = {
        "a_half": 50,
        "b_less": 49,
        "keeper": 100,
        "tied": 200,
        "x_more": 201,
        "y_empty": 0,
    }
    tables = [
        make_catalog_table(name, size_bytes=size)
        for name, size in (sizes | {"reordered": 100}).items()
    ]
    column_rows = [row for name in sizes for row in columns(name, "a, b")] + columns(
        "reordered", "b, a"
    )
    log = [make_job(1, "select a from keeper, tied")]
    assert run(
        advice.rec_duplicate_tables,
        query_log=log,
        catalog_tables=tables,
        catalog_columns=column_rows,
    ) == [
        ("d.a_half", "d.keeper", 0, 1, 50),
        ("d.tied", "d.keeper", 1, 1, 200),
    ]


def test_full_scan_share(run):
    bytes_by_job = {9: 100, 10: 80, 11: 79, 12: None, 20: 300, 30: 100}
    log = [
        make_job(n, "select a from t", bytes_scanned=size)
        for n, size in bytes_by_job.items()
    ]
    log.append(make_job(13, "select a from t, unlisted"))
    tables = [
        make_catalog_table("t", size_bytes=100),
        make_catalog_table("t", size_bytes=200, snapshot_id=2),
        make_catalog_table("other", snapshot_id=3),
    ]
    batches = [make_batch(1, 10), make_batch(2, 20), make_batch(3, 30)]
    actual = run(
        reports.full_scan_share,
        query_log=log,
        catalog_tables=tables,
        extract_batches=batches,
    )
    assert actual == [("d.t", 3, 2, pytest.approx((0.8 + 0.79 + 1.5) / 3))]


def test_broken_references(run):
    log = [
        make_job(1, "insert into gone select a from gone, kept"),
        make_job(2, "select a from GONE", status="FAILED", user_name="Ann"),
        make_job(3, "select a from kept", default_dataset=None, status="RUNNING"),
    ]
    tables = [
        make_catalog_table("gone"),
        make_catalog_table("Gone", snapshot_id=2),
        make_catalog_table("kept", snapshot_id=3),
    ]
    assert run(reports.broken_references, query_log=log, catalog_tables=tables) == [
        ("d.gone", "VANISHED", 2, 2, 1, 2, timestamp_at(2)),
        ("kept", "NEVER_LISTED", None, 1, 0, 1, timestamp_at(3)),
    ]


def test_layout_change_effect(run):
    start_offsets = [
        -14 * DAY - ONE_MICROSECOND,
        -14 * DAY,
        -ONE_MICROSECOND,
        0,
        DAY,
        15 * DAY,
    ]
    log = [
        make_job(n, "select a from t", start_ts=timestamp_at(offset), bytes_scanned=n)
        for n, offset in enumerate(start_offsets)
    ]
    tables = [make_catalog_table(name) for name in ("t", "unread", "same")] + [
        make_catalog_table("t", partition_column="day", snapshot_id=2),
        make_catalog_table("unread", cluster_columns=["k"], snapshot_id=2),
        make_catalog_table(
            "same", partition_column="", cluster_columns=[], size_bytes=1, snapshot_id=2
        ),
    ]
    batches = [make_batch(1, 0), make_batch(2, DAY)]
    assert run(
        reports.layout_change_effect,
        query_log=log,
        catalog_tables=tables,
        extract_batches=batches,
    ) == [
        ("d.t", 2, 2, 1, 1.5, 4.0),
        ("d.unread", 2, 0, 0, None, None),
    ]


def test_hot_join_keys(run):
    log = [
        make_job(1, "select 1 from t join e.u on a = b and b = a"),
        make_job(
            2, "select 1 from e.u, t where b = a", user_name="Ann", bytes_scanned=None
        ),
        make_job(3, "select 1 from e.u, t where b = a", status="FAILED"),
    ]
    tables = [make_catalog_table("t"), make_catalog_table("u", dataset="e")]
    column_rows = columns("t", "a") + columns("u", "b", dataset="e")
    actual = run(
        reports.hot_join_keys,
        query_log=log,
        catalog_tables=tables,
        catalog_columns=column_rows,
    )
    assert actual == [("d.t", "a", "e.u", "b", 2, 2, 2, 100, True)]


def test_label_chargeback(run):
    labels_without_team = [
        '{"team": ""}',
        '{"team": null}',
        '{"Team": "x"}',
        '{"team": "x"',
        '["team"]',
        None,
    ]
    log = [make_job(n, labels_json=text) for n, text in enumerate(labels_without_team)]
    log.append(
        make_job(7, labels_json='{"team": " X"}', status="FAILED", bytes_scanned=200)
    )
    log.append(
        make_job(
            8,
            labels_json='{"team": 5}',
            start_ts=datetime(2024, 2, 1),
            bytes_scanned=None,
        )
    )
    assert run(reports.label_chargeback, query_log=log) == [
        (date(2024, 1, 1), None, 6, 600, 0, 0.75),
        (date(2024, 1, 1), " X", 1, 200, 200, 0.25),
        (date(2024, 2, 1), "5", 1, 0, 0, None),
    ]


def test_user_sessions(run):
    log = [
        make_job(0),
        make_job(1, None, start_ts=BASE_TIME, status="FAILED", bytes_scanned=None),
        make_job(1800, "select 2", duration_ms=10**7),
        make_job(2, start_ts=timestamp_at(3600 + ONE_MICROSECOND)),
        make_job(3, None, user_name="Ann"),
    ]
    assert run(reports.user_sessions, query_log=log) == [
        ("Ann", timestamp_at(3), timestamp_at(3), 1, 0, 0, 100),
        ("ann", BASE_TIME, timestamp_at(1800), 3, 1, 1, 200),
        (
            "ann",
            timestamp_at(3600 + ONE_MICROSECOND),
            timestamp_at(3600 + ONE_MICROSECOND),
            1,
            0,
            1,
            100,
        ),
    ]


def test_template_regressions(run):
    cutoff = datetime(2024, 1, 17)
    bytes_by_template = {
        "doubled": ([1, 2, 10, 11, 12, 13], [20] * 5),
        "nearly": ([10] * 5, [19] * 5),
        "few": ([10, 10, 10, 10, None], [99] * 5),
        "from_zero": ([0] * 5, [99] * 5),
    }
    job_specs = [
        {"query_text": text, "start_ts": start, "bytes_scanned": size}
        for text, period_sizes in bytes_by_template.items()
        for start, sizes in zip(
            (cutoff - timedelta(days=14), cutoff), period_sizes, strict=True
        )
        for size in sizes
    ]
    log = [make_job(n, **spec) for n, spec in enumerate(job_specs)] + [
        make_job(99, "doubled", start_ts=datetime(2024, 1, 31))
    ]
    assert run(reports.template_regressions, query_log=log) == [
        ("d", fingerprint("doubled"), 6, 5, 10, 20, 2.0)
    ]


def test_scheduled_templates(run):
    # Gaps of 90 to 149 seconds round to 2 minutes; three of five gaps are exactly 60 percent.
    start_offsets = {
        "timer": [0, 90, 239, 359, 359, 509],
        "loose": [0, 120, 240, 329, 479, 479],
        "short": [0, 60, 120, 180, 240],
        "at_once": [0] * 6,
    }
    job_specs = [
        (text, offset) for text, offsets in start_offsets.items() for offset in offsets
    ]
    log = [
        make_job(n, text, start_ts=timestamp_at(offset))
        for n, (text, offset) in enumerate(job_specs)
    ]
    actual = run(reports.scheduled_templates, query_log=log)
    assert actual == [
        ("ann", "d", fingerprint("timer"), 2, 3, 6, timestamp_at(509), 600)
    ]


def test_unread_refreshes(run):
    write_sql = "insert into t values (1)"
    read_sql = "select a from t"
    log = [
        make_job(1, write_sql, bytes_scanned=7),
        make_job(2, "insert into t select a from t", bytes_scanned=None),
        make_job(3, read_sql, status="FAILED"),
        make_job(4, write_sql),
        make_job(5, read_sql, start_ts=timestamp_at(4)),
        make_job(6, write_sql, start_ts=timestamp_at(4)),
    ]
    assert run(
        reports.unread_refreshes,
        query_log=log,
        catalog_tables=[make_catalog_table("t")],
    ) == [("d.t", 4, 1, 2, 7)]


def test_daily_scan_anomalies(run):
    def make_job_specs(dataset, days_ago, today_specs):
        history = [
            {"start_ts": timestamp_at(-days * DAY), "bytes_scanned": 100}
            for days in days_ago
        ]
        return [
            spec | {"default_dataset": dataset}
            for spec in [
                *history,
                *(spec | {"start_ts": BASE_TIME} for spec in today_specs),
            ]
        ]

    spike = [
        {"user_name": "bob", "bytes_scanned": 251},
        {"user_name": "Zed", "bytes_scanned": 251},
    ]
    job_specs = (
        make_job_specs(None, [1, 2, 3, 4, 5, 6, 28], spike)
        + make_job_specs("too_old", [1, 2, 3, 4, 5, 6, 29], spike)
        + make_job_specs("fivefold", range(1, 8), [{"bytes_scanned": 500}])
    )
    actual = run(
        reports.daily_scan_anomalies,
        query_log=[make_job(n, **spec) for n, spec in enumerate(job_specs)],
    )
    assert actual == [(None, BASE_TIME.date(), 502, 100, 7, "Zed", 251)]


def test_rec_dead_tables(run):
    log = [
        make_job(1, "select a from shown"),
        make_job(2, "insert into beneath select a from feed"),
        make_job(3, "insert into ping select a from pong", bytes_scanned=None),
        make_job(4, "insert into pong select a from ping, feed"),
        make_job(5, "select a from ping", start_ts=datetime(2024, 1, 31)),
    ]
    tables = [
        make_catalog_table(name, size_bytes=None)
        for name in ("shown", "beneath", "feed", "ping", "pong")
    ]
    tables.append(make_catalog_table("young", created_at=datetime(2024, 1, 1)))
    views = [view("shown", "select a from beneath")]
    assert run(
        advice.rec_dead_tables,
        query_log=log,
        catalog_tables=tables,
        catalog_views=views,
    ) == [
        ("d.ping", 0, 1, 1, 0),
        ("d.pong", 0, 1, 1, 100),
    ]


def test_extract_coverage(run):
    log = [make_job(1, status="RUNNING"), make_job(2, bytes_scanned=None)] * 2
    log += [
        make_job(1, batch_id=2),
        make_job(2, batch_id=2, bytes_scanned=None),
        make_job(100, batch_id=2),
    ]
    log.append(make_job(3, batch_id=2, start_ts=timestamp_at(90 - ONE_MICROSECOND)))
    batches = [make_batch(1, 0), make_batch(2, 100), make_batch(3, 200)]
    assert run(ingest.extract_coverage, query_log=log, extract_batches=batches) == [
        (1, 2, 2, 0, 0, 0),
        (2, 4, 2, 1, 1, 11),
        (3, 0, 0, 0, 0, 0),
    ]


def test_rec_incremental_loads(run):
    rebuild_counts = {"parted": 3, "plain": 3, "rare": 2, "small": 3, "undated": 3}
    names = [name for name, count in rebuild_counts.items() for _ in range(count)]
    log = [
        make_job(n, f"create or replace table {name} as select 1")
        for n, name in enumerate(names)
    ]
    log.append(
        make_job(99, "create or replace table rare as select 1", status="FAILED")
    )
    tables = [
        make_catalog_table("parted", partition_column="ts"),
        make_catalog_table("plain", size_bytes=GIB, partition_column="k"),
    ]
    tables += [
        make_catalog_table("rare"),
        make_catalog_table("small", size_bytes=GIB - 1),
        make_catalog_table("undated"),
    ]
    column_rows = [
        row
        for name in list(rebuild_counts)[:4]
        for row in columns(name, "k, day date, ts timestamp")
    ]
    assert run(
        advice.rec_incremental_loads,
        query_log=log,
        catalog_tables=tables,
        catalog_columns=column_rows,
    ) == [
        ("d.parted", "ts", 3, 300, 0),
        ("d.plain", "day", 3, 300, 3),
    ]


def test_stale_tables(run):
    log = [
        make_job(0, "insert into stale select a from feed"),
        make_job(
            1, "create or replace view shown as select a from feed", start_ts=BASE_TIME
        ),
        make_job(
            2,
            "insert into nearly select a from feed",
            start_ts=timestamp_at(ONE_MICROSECOND),
        ),
        make_job(3, "insert into forgotten select a from feed", start_ts=BASE_TIME),
        make_job(DAY, "insert into feed values (1)"),
        make_job(4, "select a from forgotten", start_ts=timestamp_at(DAY)),
        make_job(DAY + 1, "select a from stale, shown, nearly"),
    ]
    assert run(flows.stale_tables, query_log=log) == [
        ("d.stale", "d.feed", BASE_TIME, timestamp_at(DAY), timestamp_at(DAY + 1))
    ]


def test_reconcile_table_scans(run):
    log = [
        make_job(1, "select a from shown, t"),
        make_job(2, None),
        make_job(3, status="FAILED"),
    ]
    log.append(make_job(4, None, start_ts=datetime(2024, 1, 31)))
    scans = [
        make_scan(1, "t"),
        make_scan(1, "beneath", 5),
        make_scan(1, "BENEATH", 7),
        make_scan(2, "beneath", None),
        make_scan(2, "t"),
    ]
    scans += [
        make_scan(2, "young"),
        make_scan(2, "unlisted"),
        make_scan(3, "idle"),
        make_scan(4, "idle"),
    ]
    tables = [
        *map(make_catalog_table, ("shown", "t", "beneath", "idle")),
        make_catalog_table("young", created_at=datetime(2024, 1, 1)),
    ]
    assert run(
        reports.reconcile_table_scans,
        query_log=log,
        job_table_scans=scans,
        catalog_tables=tables,
    ) == [
        ("d.beneath", 0, 0, 2, 7, True),
        ("d.idle", 0, 0, 0, 0, False),
        ("d.shown", 0, 1, 0, 0, False),
        ("d.t", 1, 0, 1, 10, False),
        ("d.young", 0, 0, 1, 10, False),
    ]


def test_publish_results(run):
    log = [
        make_job(1, "ü" * 40_000, labels_json='{"a": 1, "b": null, "c": ""}'),
        make_job(2, ""),
    ]
    log.append(make_job(3, None, bytes_scanned=None))
    tables = [
        make_catalog_table("t", partition_column="day", size_bytes=5),
        make_catalog_table("bare", size_bytes=None),
    ]
    column_rows = columns("t", "a, day")
    assert run(
        ingest.publish_results,
        query_log=log,
        catalog_tables=tables,
        catalog_columns=column_rows,
    ) == [
        ("recommendations", "UNUSED_TABLE", 2, 5, 12, 0, 0),
        ("unified_catalog", "d", 2, 5, 3, 1, 2),
        ("unified_log", "OK", 3, 200, 80_000, 1, 2),
    ]
