"""Jobs for approximate statistics, sampling and prediction."""

from datetime import timedelta

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from scanwise.functions.common import failed
from scanwise.functions.times import timestamp_literal
from scanwise.operators import arrivals, estimates, predict
from scanwise.plans.workload import Workload, open_table_store, resolve_work_folder
from scanwise.settings import DEFAULTS, Settings
from scanwise.sources.extract import SourceLike

# Models are trained on jobs that started before as_of - HOLDOUT_PERIOD and evaluated on jobs from then on.
HOLDOUT_PERIOD = timedelta(days=14)


def approx_table_readers(
    spark: SparkSession, source: SourceLike, work_dir: str | None = None
) -> DataFrame:
    """Estimate distinct readers per table over a rolling seven-day window, using stored daily sketches."""
    workload = Workload(spark, source)
    sketches = estimates.build_daily_reader_sketches(workload.jobs, workload.tables)
    return estimates.estimate_rolling_readers(
        open_table_store(spark, work_dir).write("reader_sketches", sketches)
    )


def approx_duration_quantiles(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Estimate job duration quantiles per dataset and statement kind."""
    return estimates.estimate_duration_quantiles(Workload(spark, source).jobs)


def approx_heavy_templates(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Find the most frequent query templates (heavy hitters) by job count."""
    return estimates.find_frequent_templates(Workload(spark, source).jobs)


def workload_sample(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return a small weighted sample of logged statements to replay when testing a recommendation."""
    return estimates.workload_sample(Workload(spark, source).unified_log)


def predict_job_duration(
    spark: SparkSession,
    source: SourceLike,
    work_dir: str | None = None,
    settings: Settings = DEFAULTS,
    hash_buckets: int = predict.HASH_BUCKETS,
) -> DataFrame:
    """Train and save a job duration model, and return its predictions for the test set."""
    train_df, test_df = _split_train_test(Workload(spark, source), settings)
    model_path = f"{resolve_work_folder(spark, work_dir)}/models/duration"
    predict.train_duration_model(train_df, hash_buckets).write().overwrite().save(
        model_path
    )
    predictions = predict.predict_duration(
        PipelineModel.load(model_path), test_df.filter(predict.has_duration())
    )
    return predictions.selectExpr("job_id", "duration_ms AS actual_ms", "predicted_ms")


def predict_job_failure(
    spark: SparkSession,
    source: SourceLike,
    work_dir: str | None = None,
    settings: Settings = DEFAULTS,
    hash_buckets: int = predict.HASH_BUCKETS,
) -> DataFrame:
    """Train and save a job failure model, and return its risk scores for the test set."""
    train_df, test_df = _split_train_test(Workload(spark, source), settings)
    model_path = f"{resolve_work_folder(spark, work_dir)}/models/failure"
    predict.train_failure_model(train_df, hash_buckets).write().overwrite().save(
        model_path
    )
    predictions = predict.predict_failure(
        PipelineModel.load(model_path), test_df.filter(predict.has_outcome())
    )
    return predictions.select("job_id", failed().alias("failed"), "risk")


def forecast_daily_load(
    spark: SparkSession, source: SourceLike, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return forecast and actual daily job counts per active dataset for the seven days before ``as_of``."""
    forecast_start = settings.as_of.date() - timedelta(days=7)
    return arrivals.forecast_daily_load(Workload(spark, source).jobs, forecast_start)


def cluster_templates_by_arrival(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Cluster query templates by time of day, e.g. nightly loads, business-hours queries and 24/7 dashboards."""
    return arrivals.cluster_by_arrival(Workload(spark, source).jobs)


def _split_train_test(
    workload: Workload, settings: Settings
) -> tuple[DataFrame, DataFrame]:
    features = predict.build_job_features(workload.unified_log, workload.tables)
    is_train = col("start_ts") < timestamp_literal(settings.as_of - HOLDOUT_PERIOD)
    return features.filter(is_train), features.filter(~is_train)
