"""Tests that reused intermediate results match a full recomputation, including on edge-case rows."""

from datetime import timedelta

import pytest
from pyspark.sql.functions import length, lit

from scanwise.operators import recommend, statements, unify
from scanwise.plans import advice
from scanwise.plans.analysis import analysis_stage
from scanwise.plans.workload import Workload
from scanwise.settings import DEFAULTS, Settings
from scanwise.sources.tables import TableStore
from tests.support import (
    BASE_TIME,
    columns,
    make_job,
    collect_rows,
    make_catalog_table,
    write_source,
)


@pytest.mark.parametrize(
    ("last_batch_without_id", "filter_is_full"), [(3, False), (3, True), (2, True)]
)
def test_previous_extract_store_matches_point_in_time_analysis(
    at_scale, tmp_path, monkeypatch, last_batch_without_id, filter_is_full
):
    batches_by_job = {
        1: [1],
        2: [1, 2],
        3: [1, 2, 3],
        4: [1, 4],
        5: [3, 4],
        6: [None],
        7: [None, 3],
        8: [None, 2],
    }
    batches_by_job[None] = [1, last_batch_without_id]
    log = [
        make_job(0, f"select a from t{batch_id}", batch_id=batch_id)
        | {"job_id": job_id}
        for job_id, batch_ids in batches_by_job.items()
        for batch_id in batch_ids
    ]
    log += [
        make_job(9, None, default_dataset=None),
        make_job(9, batch_id=3),
        make_job(10, ""),
        make_job(10, None, batch_id=3),
    ]
    source = write_source(
        tmp_path, query_log=log * 2, catalog_tables=[make_catalog_table("t")]
    )
    full_workload = Workload(at_scale, source)
    previous_workload = Workload(at_scale, source, 2)
    store = TableStore(at_scale, tmp_path)
    store.write("analysed_jobs", statements.analysed_jobs(full_workload.jobs))
    if filter_is_full:
        monkeypatch.setattr(unify, "BLOOM_CAPACITY", 0)
        monkeypatch.setattr(
            unify, "split_by_filter", lambda df, *_: (df, df.filter(lit(False)))
        )
    actual_df = advice._build_previous_extract_store(
        previous_workload, DEFAULTS, store
    ).read("analysed_jobs")
    assert collect_rows(actual_df) == collect_rows(
        statements.analysed_jobs(previous_workload.jobs)
    )
    assert [job_id for (job_id,) in collect_rows(actual_df, "job_id")] == [
        None,
        1,
        2,
        3,
        4,
        8,
        9,
        10,
    ]


def test_finding_counts_avoid_extra_join_and_keep_jobs_with_null_text(
    at_scale, tmp_path
):
    text = (
        "insert into missing select * from t join u on t.a = u.b where a = 1 and b > 2"
    )
    log = [
        make_job(1, text),
        make_job(2, None),
        make_job(3, None, default_dataset=None),
        make_job(4, ""),
        make_job(5, text, status="FAILED"),
    ]
    source = write_source(
        tmp_path,
        query_log=[*log, *log, make_job(0) | {"job_id": None}],
        catalog_tables=[make_catalog_table("t"), make_catalog_table("u")],
        catalog_columns=[*columns("t", "a"), *columns("u", "b")],
    )
    counts_df = analysis_stage(at_scale, source, tmp_path)
    assert "Join" not in counts_df._jdf.queryExecution().executedPlan().toString()
    assert collect_rows(counts_df.withColumn("fingerprint", length("fingerprint"))) == [
        (None, 32, "QUERY", 0, 0, 0, 0, 0, ""),
        (1, 32, "DML", 2, 1, 1, 2, 1, "SELECT_STAR"),
        (2, None, "OTHER", 0, 0, 0, 0, 0, ""),
        (3, None, "OTHER", 0, 0, 0, 0, 0, ""),
        (4, 32, "OTHER", 0, 0, 0, 0, 0, ""),
        (5, 32, "DML", 2, 1, 1, 2, 1, "SELECT_STAR"),
    ]
    store = TableStore(at_scale, tmp_path / "tables")
    for name, rows_per_job in {
        "table_refs": 3,
        "predicate_columns": 2,
        "join_pairs": 1,
        "anti_patterns": 1,
    }.items():
        assert (
            collect_rows(store.read(name), "job_id")
            == [(1,)] * rows_per_job + [(5,)] * rows_per_job
        )


def test_finds_unused_tables_without_rescanning_jobs(spark, tmp_path):
    settings = Settings(as_of=BASE_TIME, recent_days=2)
    one_microsecond = timedelta(microseconds=1)
    window_start = settings.recent_since
    log = [
        make_job(1, "select a from first", start_ts=window_start),
        make_job(
            2,
            "select a from d.last",
            start_ts=BASE_TIME - one_microsecond,
            default_dataset=None,
        ),
        make_job(3, "select a from around", start_ts=window_start - one_microsecond),
        make_job(4, "select a from around", start_ts=BASE_TIME),
        make_job(5, "select a from failed", start_ts=window_start, status="FAILED"),
        make_job(6, "select a from unknown", start_ts=None),
        make_job(7, "select a from unknown", start_ts=window_start, status=None),
        make_job(8, "insert into written select 1", start_ts=window_start),
        make_job(9, None, start_ts=window_start),
    ]
    catalog_tables = [
        make_catalog_table(name)
        for name in ("first", "last", "around", "failed", "unknown", "written")
    ]
    source = write_source(tmp_path, query_log=log * 2, catalog_tables=catalog_tables)
    store = advice._get_analysed_store(Workload(spark, source), settings)
    jobs_df, catalog_df, statements_df = map(
        store.read, ("analysed_jobs", "unified_catalog", "statements")
    )
    unused_df = recommend.find_unused_tables(
        jobs_df, catalog_df, settings, statements_df
    )
    expected = [
        ("d.around", False),
        ("d.failed", False),
        ("d.unknown", False),
        ("d.written", True),
    ]
    assert collect_rows(unused_df, "table_id", "write_only") == expected
    assert not set(unused_df.inputFiles()) & set(jobs_df.inputFiles())
