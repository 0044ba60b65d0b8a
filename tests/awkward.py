"""A small edge-case dataset: hot keys, ties, boundary values, nulls, duplicates and malformed records.

All names and text, including the corrupted values, are synthetic test data.
"""

import random
from datetime import datetime, timedelta
from pathlib import Path

from scanwise.settings import GIB
from tests.support import (
    columns,
    make_job,
    make_scan,
    make_catalog_table,
    view,
    write_source,
)

_HOT_QUERY = "SELECT k, count(*) FROM t0 WHERE day0 >= DATE '2024-01-01' GROUP BY k"
_QUERY_TEMPLATES = (
    "select * from t{a} where c{a} = {n} and day{a} between '1' and '2' order by 1",
    "SELECT x.c{a} FROM t{a} x, `p`.D.t{b} AS y, t0 WHERE x.c{a}=y.c{b} and k = -1",
    "select 1 from t{a} join t{b} on c{b} = c{a} join t1 using (k) cross join t2 join t3 limit 1",
    "insert into t{a} select * from t{b} where note{b} like '%from t9 -- ''x''%'",
    "create table if not exists e.t{a} as select c{b} from t{b} where c{b} in (1, 2.5, 'x')",
    "merge into t{a} a using v{b} b on a.k = b.k when matched then update set k = 1",
    "delete from t{a} where date(day{a}) = '2024-01-01' /* from t8 */",
    "with w as (select k from t1 where k in (select k from t2)) select extract(day from d), {n} z{a} from w",
    "select a, b, c, d, e, f, g, h, i, j, k, l, m, n from v{a}",
    "select k from e.plain where day > '1' and day < '2' and ts like '3'",
    "select k from e.plain, e.parted where ts = timestamp '1' and day in ('1')",
    "select old from e.parted where TS>='2024-01-0{a}' and its = '2000-01-01' -- ts = '2001-01-01'",
    "create or replace table e.plain as select {n} from e.parted",
    "update gone set a = 'cut off",
    "(select größe from t{a}",
    "",
    None,
)
_STALE_TABLE_QUERIES = (
    "insert into late select 1 from early",
    "delete from early",
    "select 1 from late",
)
_LABELS = (
    '{"team": "a"}',
    '{"team": "x", "team": " B ", "n": 1.5, "l": [1, {"a": null}]}',
    '{"team": 7, "k\\u00fc": true, "Z": null}',
    '{"team": ""}',
    "{}",
    '{"team": "a"} x',
    "{'team': 'a'}",
    '["team"]',
    "",
    None,
)
_LOG_MESSAGE_TEMPLATES = (
    "[INFO] STEP {n} of 7: work",
    "[INFO] Step {n} completed in {s} seconds",
    "[DEBUG] Step 0{n} completed in {s} seconds",
    "[INFO] Step {n} completed in {s} seconds\n",
    "[INFO] Step {n} completed in 12345678901 seconds",
    "[INFO] Step {n}: 1 minutes and {s} seconds",
    "[ERROR] Step {n} failed with exit code 1",
    "[ERROR] pull failed with exit code 1 failed with exit code {n}",
    "[ERROR] ",
    "[INFO] Status: SUCCESS - x failed at step 1",
    "[ERROR] Status: FAILURE - run failed at step Set-up failed at step {n}",
    "[ERROR] Status: FAILURE - run failed at step ",
    "[info] Step {n} completed in {s} seconds",
    "[WARNING]",
)
_GAP_SECONDS = (
    0,
    0,
    1e-6,
    29.999999,
    30,
    300,
    300.000001,
    600,
    600.000001,
    1800,
    3600,
    3600.000001,
    86400,
)


def write_edge_case_source(output_dir: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    table_rows, column_rows = _generate_catalog(rng)
    week_starts = [datetime(2023, 12, 20) + timedelta(weeks=n) for n in range(7)]
    return write_source(
        output_dir,
        query_log=_generate_query_log(rng),
        catalog_tables=table_rows,
        catalog_columns=column_rows,
        catalog_views=[
            view("v0", "select * from t7 join v1 on 1 = 1", snapshot_id=5),
            view("V0", "select * from nowhere", snapshot_id=5),
            view("v1", "select * from v0, v2, v1", snapshot_id=5),
            view("v2", None, snapshot_id=5),
            view("v3", "select * from v3", snapshot_id=5),
            view("v4", "select * from t8", snapshot_id=4),
        ],
        extract_batches=[
            {
                "batch_id": n,
                "window_start": week_starts[n],
                "window_end": week_starts[n + 1],
                "extracted_at": week_starts[extract_week],
            }
            for n, extract_week in ((1, 1), (3, 3), (4, 4), (5, 4))
        ],
        run_log_lines=_generate_run_logs(rng),
        job_table_scans=[
            make_scan(
                rng.randrange(950),
                f"{rng.choice('tT')}{rng.randrange(11)}",
                rng.choice([None, 0, 5, GIB]),
            )
            for _ in range(3000)
        ],
    )


def _generate_query_log(rng: random.Random) -> list[dict]:
    days = [datetime(2024, 1, day) for day in (1, 3, 10, 17, 24, 31)] + [
        datetime(2024, 3, 10, 2)
    ]
    log_rows = []
    for job_id in range(900):
        query = rng.choice(_QUERY_TEMPLATES)
        day = (
            rng.choice(days)
            if job_id % 5
            else datetime(2023, 12, 20) + timedelta(job_id % 37)
        )
        base_job = make_job(
            job_id * 2**18 - 2**22,
            query and query.format(a=rng.randrange(6), b=rng.randrange(6), n=job_id),
            user_name=rng.choice(["ann", "Ann", "zoë", ""]),
            default_dataset=rng.choice(["d", "d", "D", "e", "", None]),
            start_ts=day
            + timedelta(seconds=rng.choice(_GAP_SECONDS) + rng.choice(_GAP_SECONDS)),
            labels_json=rng.choice(_LABELS),
        )
        if job_id % 3 == 0:
            base_job |= {
                "query_text": _HOT_QUERY,
                "user_name": "board",
                "default_dataset": "d",
            }
        for batch_id in rng.sample(range(1, 6), rng.choice([1, 1, 2, 3])):
            version = base_job | {
                "batch_id": batch_id,
                "status": rng.choice(["OK"] * 6 + ["FAILED"] * 3 + ["RUNNING", "ok"]),
                "bytes_scanned": rng.choice(
                    [None, 0, -5, 1, GIB, 4 * GIB, 4 * GIB, 64 * GIB]
                ),
                "duration_ms": rng.choice(
                    [None, 0, -7, 1, 300_000, 3_600_000, 90_000_000]
                ),
            }
            log_rows += [version] * rng.choice([1, 1, 1, 2])
    for n in range(28):
        start_ts = datetime(2024, 1, 3, 4) + timedelta(days=n, seconds=n % 3 * 15)
        log_rows.append(
            make_job(
                7 + n * 2**18,
                "call nightly()",
                start_ts=start_ts,
                bytes_scanned=1 + n // 14,
            )
        )
    for n, query in enumerate(_STALE_TABLE_QUERIES):
        log_rows.append(make_job(11 + n, query, start_ts=datetime(2024, 1, 5 + n)))
    rng.shuffle(log_rows)
    return log_rows


def _generate_catalog(rng: random.Random) -> tuple[list[dict], list[dict]]:
    table_rows, column_rows = [], []
    for snapshot_id in (1, 2, 4, 5):
        for dataset, n in [
            (dataset, n) for dataset in ("d", "D", "e") for n in range(10)
        ]:
            snapshot_key = {"dataset": dataset, "snapshot_id": snapshot_id}
            if rng.random() < 0.8:
                table_row = make_catalog_table(
                    f"t{n}",
                    created_at=rng.choice(
                        [datetime(2023, 1, 1)] * 7 + [datetime(2024, 1, 1)]
                    ),
                    size_bytes=rng.choice(
                        [None, 0, GIB - 1, GIB, GIB, 2 * GIB, 2 * GIB, 5 * GIB]
                    ),
                    partition_column=rng.choice([None, None, "", f"DAY{n}", "_hidden"]),
                    cluster_columns=rng.choice(
                        [None, None, [], [None], [""], ["K", None, f"c{n}"]]
                    ),
                    **snapshot_key,
                )
                table_rows += [table_row] * rng.choice([1, 1, 2])
            data_type = rng.choice(["date", "TIMESTAMP_NTZ", "date", "array<date>"])
            table_columns = columns(
                f"t{n}",
                f"k, c{n}, day{n} {data_type}, note{n} string, K int",
                **snapshot_key,
            )
            if n < 6:
                column_rows += [
                    column for column in table_columns if rng.random() < 0.9
                ]
            elif rng.random() < 0.9:
                column_rows += columns(f"t{n}", "a, b", **snapshot_key) * 2
    latest_snapshot_key = {"dataset": "e", "snapshot_id": 5}
    table_rows += [
        make_catalog_table("plain", size_bytes=GIB, **latest_snapshot_key),
        make_catalog_table("parted", partition_column="TS", **latest_snapshot_key),
    ]
    column_rows += columns("plain", "day date, ts timestamp, k", **latest_snapshot_key)
    column_rows += columns("parted", "ts timestamp", **latest_snapshot_key)
    column_rows += columns("parted", "ts timestamp, old", dataset="e", snapshot_id=2)
    return table_rows, column_rows


def _generate_run_logs(rng: random.Random) -> list[dict]:
    lines = []
    for run in range(60):
        for line_no in range(1, 2 + (300 if run == 0 else rng.randrange(12))):
            event_ts = datetime(2024, 3, 10, 2, 30) - timedelta(
                days=run // 2, minutes=rng.randrange(90)
            )
            raw_ts = rng.choice(
                [str(event_ts)] * 12 + ["2023-02-29 00:00:00", "2024-01-01 24:00:00"]
            )
            message = rng.choice(_LOG_MESSAGE_TEMPLATES).format(
                n=rng.randrange(1, 4), s=rng.randrange(50)
            )
            lines.append(
                {
                    "run_id": f"run{run}",
                    "line_no": line_no,
                    "line": f"[{raw_ts}] {message}",
                }
            )
    return lines
