"""Tests for savings estimates, with hand-calculated expected results."""

from scanwise.plans.advice import rec_savings_estimate
from scanwise.settings import GIB
from tests.support import (
    columns,
    make_job,
    collect_rows,
    make_catalog_table,
    write_source,
)


def test_each_job_is_credited_to_its_best_recommendation_only(spark, tmp_path):
    dashboard_query = "select k from big where day > '1' and k = 1 group by k"
    log = [
        *(make_job(n, dashboard_query, bytes_scanned=1000) for n in range(4)),
        make_job(5, "select * from big, side where day = '1'", bytes_scanned=8000),
        make_job(6, "insert into idle values (1)", bytes_scanned=10),
        make_job(
            7, "select * from big where day = '1'", bytes_scanned=10**9, status="FAILED"
        ),
    ]
    source = write_source(
        tmp_path,
        query_log=log,
        catalog_tables=[
            make_catalog_table("big", size_bytes=3 * GIB),
            make_catalog_table("side", size_bytes=GIB),
            make_catalog_table("idle"),
        ],
        catalog_columns=columns("big", "day date, k"),
    )
    output_columns = [
        "priority",
        "rule",
        "standalone_bytes",
        "marginal_bytes",
        "credited_bytes",
        "chosen",
    ]
    assert collect_rows(rec_savings_estimate(spark, source), *output_columns) == [
        # Saves 95% of the three quarters of job 5's scan attributed to "big", and 70% of each dashboard run.
        # Of the dashboard runs, only the first is ultimately credited here, because it is not a repeat.
        (1, "PARTITION", 5700 + 2800, 8500, 6400, True),
        # Saves three of the four dashboard runs, of which partitioning already saves 70%.
        (2, "MATERIALIZE", 3000, 900, 3000, True),
        (3, "UNUSED_TABLE", 10, 10, 0, False),
        (4, "CLUSTER", 2400, 0, 0, False),
        (5, "REWRITE", 4000, 0, 0, False),
    ]


def test_prefers_one_broad_recommendation_over_many_slightly_better_narrow_ones(
    spark, tmp_path
):
    # Materialization saves 24 of one statement's 25 runs (96%); partitioning saves 95% across all 100 statements.
    log = [
        make_job(n, f"select c{n % 100} from big where day = '1' group by 1")
        for n in range(2500)
    ]
    source = write_source(
        tmp_path,
        query_log=log,
        catalog_tables=[make_catalog_table("big")],
        catalog_columns=columns("big", "day date"),
    )
    estimate_df = rec_savings_estimate(spark, source)
    assert collect_rows(
        estimate_df.filter("chosen"), "priority", "rule", "credited_bytes"
    ) == [(1, "PARTITION", 237_500)]
    assert (
        collect_rows(
            estimate_df.filter("rule = 'MATERIALIZE'"),
            "standalone_bytes",
            "marginal_bytes",
        )
        == [(2400, 120)] * 100
    )
