"""Test that, with default settings, incremental writes are proportional to batch size and reruns write nothing."""

from functools import partial

import pytest

from scanwise.cli import jobs
from tests.support import (
    timestamp_at,
    make_job,
    count_written_rows,
    run_concurrently,
    make_catalog_table,
    write_table,
)

HISTORY = 400


def make_failed_job(n, **overrides):
    return (
        make_job(
            n, f"select c{n} from t", status="FAILED", start_ts=timestamp_at(3600 * n)
        )
        | overrides
    )


def make_log_line(run_no, line_no):
    return {
        "run_id": f"run{run_no:03}",
        "line_no": line_no,
        "line": f"[{timestamp_at(3600 * run_no)}] [ERROR] STEP 1 of 7: x",
    }


# A large initial load, then a small incremental batch with a new row, a late-arriving row and an updated row.
BATCHES = {
    "query_log": (
        [make_failed_job(n) for n in range(1, HISTORY + 1)],
        [
            make_failed_job(HISTORY + 1, batch_id=2),
            make_failed_job(0, batch_id=2),
            make_failed_job(7, batch_id=2, bytes_scanned=5),
        ],
    ),
    "catalog_tables": (
        [make_catalog_table(f"t{n}") for n in range(HISTORY)],
        [make_catalog_table(f"t{n}", snapshot_id=2) for n in range(1, HISTORY + 1)],
    ),
    "run_log_lines": (
        [make_log_line(run_no, 1) for run_no in range(HISTORY)],
        [make_log_line(3, 2), make_log_line(HISTORY, 1)],
    ),
}

# Number of rows each job writes for the incremental batch, summed across its output tables.
EXPECTED_ROWS_WRITTEN = {
    "merge_log_batches": 3,
    "incremental_analysis": 3,
    "catalog_history": 2,
    "stream_unified_log": 3,
    "stream_hourly_usage": 3 + 3,
    "stream_failure_bursts": 2 + 2,
    "stream_run_monitor": 2,
}


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory):
    def measure_cumulative_writes(name, source_dir, work_dir):
        totals = []
        for batch_index in (0, 1, None):
            for table_name, batches in (
                BATCHES.items() if batch_index is not None else ()
            ):
                write_table(
                    source_dir / f"{table_name}.parquet/{batch_index}.parquet",
                    table_name,
                    batches[batch_index],
                )
            jobs()[name](spark, source_dir, work_dir)
            totals.append(count_written_rows(work_dir))
        return totals

    make_temp_dir = partial(tmp_path_factory.mktemp, "incremental")
    return run_concurrently(
        {
            name: partial(
                measure_cumulative_writes, name, make_temp_dir(), make_temp_dir()
            )
            for name in EXPECTED_ROWS_WRITTEN
        }
    )


@pytest.mark.parametrize("name", EXPECTED_ROWS_WRITTEN)
def test_rows_written(written, name):
    after_initial_load, after_batch, after_rerun = written[name].result()
    assert after_initial_load >= HISTORY
    assert (after_batch - after_initial_load, after_rerun - after_batch) == (
        EXPECTED_ROWS_WRITTEN[name],
        0,
    )
