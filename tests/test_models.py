"""Test the models on small synthetic job histories with known expected results."""

from datetime import date, datetime, timedelta
from functools import partial

import pytest

from scanwise.plans import forecasts
from tests.support import (
    make_job,
    collect_rows,
    run_concurrently,
    make_catalog_table,
    write_source,
)

HOLDOUT_TS = datetime(2024, 1, 17)


def make_history_with_holdout(*holdout_jobs):
    slow = [make_job(n, "select a from big", duration_ms=100_000) for n in range(40)]
    fast = [make_job(100 + n, "select a from small", duration_ms=10) for n in range(40)]
    failed = [
        make_job(200 + n, f"select a from gone{n}", status="FAILED") for n in range(40)
    ]
    unusable = [
        make_job(300, duration_ms=0),
        make_job(301, None, duration_ms=None),
        make_job(302, status="RUNNING"),
    ]
    return (
        slow
        + fast
        + failed
        + unusable * 2
        + [row | {"start_ts": HOLDOUT_TS} for row in holdout_jobs]
    )


@pytest.fixture(scope="module")
def scores(spark, tmp_path_factory):
    """Score the holdout jobs with each model, once with default outcomes and once with altered outcomes."""
    holdout_jobs = [
        make_job(1000, "SELECT a FROM big"),
        make_job(1001, "select a from small"),
        make_job(
            1002,
            "select b from never_seen",
            user_name="stranger",
            default_dataset="elsewhere",
        ),
        make_job(1003, None, default_dataset=None, labels_json="not json"),
        make_job(
            1004, " union all ".join(f"select a from part{n}" for n in range(20_000))
        ),
    ]

    def train_and_score(plan, **outcome_overrides):
        work_dir = tmp_path_factory.mktemp("models")
        log = make_history_with_holdout(
            *(row | outcome_overrides for row in holdout_jobs)
        )
        tables = [
            make_catalog_table("big", size_bytes=2**40),
            make_catalog_table("small", size_bytes=None),
        ]
        result = plan(
            spark,
            write_source(work_dir, query_log=log, catalog_tables=tables),
            work_dir,
        )
        assert list(work_dir.glob("models/*/metadata"))
        return [row[-1] for row in collect_rows(result)]

    duration_plan = forecasts.predict_job_duration
    failure_plan = forecasts.predict_job_failure
    return run_concurrently(
        {
            "duration": partial(train_and_score, duration_plan),
            "contrary duration": partial(
                train_and_score, duration_plan, duration_ms=10**8, bytes_scanned=None
            ),
            "failure": partial(train_and_score, failure_plan),
            "contrary failure": partial(
                train_and_score, failure_plan, status="FAILED", duration_ms=None
            ),
        }
    )


def test_predicts_duration_from_query_text(scores):
    slow, fast, *unseen = scores["duration"].result()
    assert (slow, fast) == pytest.approx((100_000, 10), rel=0.2)
    assert all(0.1 < value < 1e9 for value in unseen)


def test_predicts_high_failure_risk_for_unseen_table_missing_from_catalog(scores):
    slow, fast, missing_table, no_text, huge_query = scores["failure"].result()
    assert (
        max(slow, fast) < 0.1
        and missing_table > 0.6
        and 0 <= no_text <= 1
        and missing_table <= huge_query <= 1
    )


@pytest.mark.parametrize("model", ["duration", "failure"])
def test_no_target_leakage_from_holdout_jobs(scores, model):
    assert scores[f"contrary {model}"].result() == pytest.approx(
        scores[model].result(), rel=1e-3
    )


def test_forecast_captures_weekly_seasonality_and_skips_low_activity_datasets(
    spark, tmp_path
):
    days = [datetime(2023, 12, 25) + timedelta(days=n) for n in range(30)]
    business_days = [day for day in days if day.weekday() < 5 and day.day != 1]
    log = [make_job(n, start_ts=day) for n, day in enumerate(business_days * 3)]
    log += [
        make_job(100 + n, start_ts=day, default_dataset="rare")
        for n, day in enumerate(days[:13])
    ]
    log += [
        make_job(200 + n, start_ts=day, default_dataset=None)
        for n, day in enumerate(days)
    ]
    assert collect_rows(
        forecasts.forecast_daily_load(spark, write_source(tmp_path, query_log=log))
    ) == [
        ("d", date(2024, 1, day), 0, 0.0 if day in (27, 28) else 3.0)
        for day in range(24, 31)
    ]


def test_forecast_uses_long_term_history(spark, tmp_path):
    def make_history(dataset, older_weekly_count):
        """Build Wednesday job specs: alternately 3 and 5 for the last 8 weeks, and a constant count for the 12 before."""
        counts = [*[3, 5] * 4, *[older_weekly_count] * 12]
        days = [
            datetime(2024, 1, 17) - timedelta(weeks=weeks_ago)
            for weeks_ago, n in enumerate(counts)
            for _ in range(n)
        ]
        return [{"default_dataset": dataset, "start_ts": day} for day in days]

    log = [
        make_job(n, **spec)
        for n, spec in enumerate(make_history("rising", 1) + make_history("falling", 9))
    ]
    forecast = forecasts.forecast_daily_load(
        spark, write_source(tmp_path, query_log=log)
    )
    (_, falling), (_, rising) = collect_rows(
        forecast.filter("day = '2024-01-24'"), "default_dataset", "predicted_jobs"
    )
    assert falling > rising


def test_identical_profiles_share_a_cluster_with_fewer_templates_than_clusters(
    spark, tmp_path
):
    hours_by_template = {
        "night": [2] * 20,
        "also_night": [2] * 30,
        "office": [14, 9] * 20,
        "rare": [2] * 19,
    }
    runs = [
        (text, hour)
        for text, hours in (hours_by_template | {None: [5] * 25}).items()
        for hour in hours
    ]
    log = [
        make_job(n, text, start_ts=datetime(2024, 1, 2, hour))
        for n, (text, hour) in enumerate(runs)
    ]
    result = forecasts.cluster_templates_by_arrival(
        spark, write_source(tmp_path, query_log=log)
    )
    night, also_night, office = collect_rows(result, "runs", "peak_hour", "cluster")
    assert (night[:2], also_night[:2], office[:2]) == ((20, 2), (30, 2), (40, 9))
    assert night[2] == also_night[2] != office[2]
