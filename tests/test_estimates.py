"""Compare sketches and samples with exact results, and evaluate models on holdout jobs."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import date
from functools import partial

import numpy as np
import pytest
from pyspark.sql.functions import col

from scanwise.operators import arrivals, estimates
from scanwise.plans import forecasts
from scanwise.plans.sql import inline_dependencies
from scanwise.plans.workload import Workload
from tests.support import connect_duckdb, collect_rows, run_concurrently

JOBS = (
    "predict_job_duration",
    "predict_job_failure",
    "cluster_templates_by_arrival",
    "forecast_daily_load",
    "approx_table_readers",
    "approx_duration_quantiles",
    "approx_heavy_templates",
    "workload_sample",
)


@pytest.fixture(scope="module")
def result(spark, sample):
    def run_job(name):
        return getattr(forecasts, name)(spark, sample).toPandas()

    futures = run_concurrently({name: partial(run_job, name) for name in JOBS})
    return lambda name: futures[name].result()


@pytest.fixture(scope="module")
def exact(sample):
    return (
        lambda query: connect_duckdb(sample).sql(inline_dependencies(query)).fetchall()
    )


def test_reader_sketches_are_compact_and_accurate_at_high_cardinality(spark):
    jobs = spark.range(200_000).selectExpr(
        "string(id % 150000) AS user_name",
        "date_add('2024-01-01', int(id div 100000)) AS day",
        "'OK' AS status",
        "'d' AS default_dataset",
        "'select a from t' AS template",
    )
    sketches = estimates.build_daily_reader_sketches(
        jobs, spark.sql("SELECT 'd.t' AS table_id")
    )
    assert all(len(row.readers) < 10_000 for row in sketches.collect())
    estimated = [
        row[-1] for row in collect_rows(estimates.estimate_rolling_readers(sketches))
    ]
    assert estimated == pytest.approx([100_000, 150_000], rel=0.05)


def test_quantile_rank_error_is_within_half_a_percent(result, exact):
    groups = exact("""
        SELECT default_dataset, kind, list(duration_ms ORDER BY duration_ms)
        FROM ok_jobs WHERE duration_ms >= 0 GROUP BY ALL""")
    actual = {
        row[:2]: row
        for row in result("approx_duration_quantiles").itertuples(index=False)
    }
    assert len(actual) == len(groups)
    for dataset, kind, durations in groups:
        row, n = actual[dataset, kind], len(durations)
        assert (row.jobs, row.max_ms) == (n, durations[-1])
        for quantile, value in (
            (0.5, row.p50_ms),
            (0.95, row.p95_ms),
            (0.99, row.p99_ms),
        ):
            assert value in durations
            assert bisect_right(durations, value) >= (quantile - 0.005) * n
            assert bisect_left(durations, value) <= (quantile + 0.005) * n


def assert_heavy_hitters(actual, counts):
    total = sum(counts.values())
    assert {row.total_jobs for row in actual} == {total}
    assert {t for t, n in counts.items() if n >= 0.003 * total} <= {
        row.template for row in actual
    }
    for row in actual:
        assert counts[row.template] >= 0.002 * total
        assert abs(row.estimated_runs - counts[row.template]) <= 0.001 * total


def test_finds_heavy_hitter_templates_in_sample_data(result, exact):
    counts = exact(
        "SELECT template, count(*) FROM shaped_jobs WHERE template IS NOT NULL GROUP BY 1"
    )
    assert_heavy_hitters(
        list(result("approx_heavy_templates").itertuples()), dict(counts)
    )


def test_finds_heavy_hitter_templates_when_long_tail_exceeds_sketch_capacity(at_scale):
    template = "if(id % 1000 < 55, concat('heavy', int(sqrt(id % 1000))), string(id)) AS template"
    jobs = at_scale.range(200_000, numPartitions=3).selectExpr(template)
    counts = Counter(jobs.toArrow()["template"].to_pylist())
    assert_heavy_hitters(estimates.find_frequent_templates(jobs).collect(), counts)


def test_sample_covers_all_strata_and_full_time_range(result, exact):
    population = exact("""
        SELECT job_id, default_dataset, kind, start_ts, query_text
        FROM ok_jobs WHERE query_text IS NOT NULL ORDER BY start_ts""")
    sampled = list(
        result("workload_sample").sort_values("start_ts").itertuples(index=False)
    )
    assert len({row[:5] for row in sampled} & set(population)) == len(sampled)

    stratum_sizes = Counter(row[1:3] for row in population)
    quotas = {stratum: math.ceil(size / 20) for stratum, size in stratum_sizes.items()}
    assert Counter(row[1:3] for row in sampled) == quotas
    assert all(
        row.weight == stratum_sizes[row[1:3]] / quotas[row[1:3]] for row in sampled
    )

    start_times = [row[3] for row in population]
    true_counts = np.array([bisect_right(start_times, row.start_ts) for row in sampled])
    assert np.abs(
        np.cumsum([row.weight for row in sampled]) - true_counts
    ).max() < 0.1 * len(population)


def test_sample_does_not_depend_on_partitioning(result, at_scale, sample):
    resampled = collect_rows(forecasts.workload_sample(at_scale, sample), "job_id")
    assert [job_id for (job_id,) in resampled] == sorted(
        result("workload_sample").job_id
    )


def test_duration_model_beats_median_baseline_on_holdout(result, exact):
    scored = result("predict_job_duration")
    from_clause = "FROM ok_jobs WHERE duration_ms > 0 AND start_ts"
    holdout = exact(
        f"SELECT job_id, duration_ms {from_clause} >= '2024-01-17' ORDER BY 1"
    )
    [(median,)] = exact(f"SELECT median(duration_ms) {from_clause} < '2024-01-17'")
    assert sorted(zip(scored.job_id, scored.actual_ms)) == holdout
    assert np.isfinite(np.log(scored.predicted_ms)).all()
    error = np.abs(np.log(scored.predicted_ms / scored.actual_ms)).mean()
    assert error < 0.5 * np.abs(np.log(median / scored.actual_ms)).mean()


def test_failure_model_auc_and_calibration_on_holdout(result, exact):
    scored = result("predict_job_failure")
    assert sorted(zip(scored.job_id, scored.failed)) == exact("""
        SELECT job_id, status = 'FAILED' FROM current_jobs
        WHERE status IN ('OK', 'FAILED') AND start_ts >= '2024-01-17' ORDER BY 1""")
    failures = scored.failed.sum()
    successes = (~scored.failed).sum()
    auc = (scored.risk.rank()[scored.failed].mean() - (failures + 1) / 2) / successes
    assert scored.risk.between(0, 1).all()
    assert auc > 0.7
    assert 1 / 1.5 < scored.risk.mean() / scored.failed.mean() < 1.5


def test_forecast_beats_seasonal_naive_and_mean_baselines(result, exact):
    daily = exact(
        "SELECT default_dataset, day, count(*) FROM current_jobs GROUP BY ALL"
    )
    counts = Counter({(dataset, day): jobs for dataset, day, jobs in daily})
    forecast_start = date(2024, 1, 24)
    log_start = min(day for _, day in counts)
    errors = Counter()
    for dataset, day, actual, predicted in result("forecast_daily_load").itertuples(
        index=False
    ):
        history = [
            n
            for (d, log_day), n in counts.items()
            if d == dataset and log_day < forecast_start
        ]
        assert actual == counts[dataset, day] and predicted >= 0 and len(history) >= 14
        errors["model"] += abs(actual - predicted)
        errors["last week"] += abs(
            actual - counts[dataset, day.replace(day=day.day - 7)]
        )
        errors["mean"] += abs(actual - sum(history) / (forecast_start - log_start).days)
    assert errors["model"] < min(errors["last week"], errors["mean"])


def test_forecast_uses_history_only(result, spark, sample):
    forecast_start = date(2024, 1, 24)
    history = Workload(spark, sample).jobs.where(col("day") < forecast_start)
    output_columns = ["default_dataset", "day", "predicted_jobs"]
    assert collect_rows(
        arrivals.forecast_daily_load(history, forecast_start), *output_columns
    ) == sorted(result("forecast_daily_load")[output_columns].itertuples(index=False))


def test_arrival_clusters_are_compact_and_converged(result, exact):
    hours = dict(exact("""
        SELECT fingerprint, list(hour(start_ts)) FROM shaped_jobs
        WHERE fingerprint IS NOT NULL GROUP BY 1 HAVING count(*) >= 20"""))
    actual = result("cluster_templates_by_arrival")
    assert (
        sorted(actual.fingerprint) == sorted(hours)
        and actual.cluster.between(0, 7).all()
    )
    counts = np.array(
        [
            np.bincount(hours[fingerprint], minlength=24)
            for fingerprint in actual.fingerprint
        ]
    )
    assert (actual.runs == counts.sum(axis=1)).all()
    assert (actual.peak_hour == counts.argmax(axis=1)).all()

    profiles = counts / counts.sum(axis=1, keepdims=True)
    cluster_ids, labels = np.unique(actual.cluster, return_inverse=True)
    centroids = np.array(
        [
            profiles[actual.cluster == cluster_id].mean(axis=0)
            for cluster_id in cluster_ids
        ]
    )
    distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assert ((profiles - centroids[labels]) ** 2).sum() < 0.75 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
