"""Job arrival patterns: daily load forecasts per dataset, and query clustering by time of day."""

from datetime import date, timedelta

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    ceil,
    coalesce,
    col,
    collect_list,
    datediff,
    explode,
    expr,
    hour,
    lit,
    map_from_entries,
    percentile,
    sequence,
    struct,
    transform,
    weekday,
    when,
)

from scanwise.functions.common import sum_or_zero
from scanwise.operators.statements import pre_aggregate
from scanwise.sources.scratch import materialize

# Exponential decay half-lives, in days, for the two weighted medians.
_WEEKDAY_HALF_LIFE = 56
_LEVEL_HALF_LIFE = 10
_FULL_WEIGHT = 2**40

_NO_ITERATION_LIMIT = 2**31 - 1


def forecast_daily_load(
    jobs: DataFrame, first_day: date, days: int = 7, min_active_days: int = 14
) -> DataFrame:
    """Forecast job counts per active dataset for ``days`` days from ``first_day``, using only earlier data.

    The forecast averages two medians, which are robust to holidays and spikes. One uses the same day of the
    week to capture weekly seasonality; the other uses the same day type (working day or weekend) to capture
    the current level. Both use the full history with exponentially decaying weights. ``actual_jobs`` is the
    job count recorded in the log for that day.
    """
    daily_counts = materialize(
        jobs.groupBy("default_dataset", "day").agg(F.count("*").alias("jobs"))
    )
    log_start = daily_counts.agg(F.min("day")).first()[0] or first_day
    calendar_start = min(log_start, first_day)
    last_day = first_day + timedelta(days=days - 1)

    day, target = col("day"), col("target")
    is_past = day < first_day
    calendar = (
        daily_counts.filter(is_past & col("default_dataset").isNotNull())
        .groupBy("default_dataset")
        .count()
        .filter(col("count") >= min_active_days)
        .select(
            "default_dataset",
            explode(_date_range(calendar_start, last_day)).alias("day"),
        )
        .join(daily_counts, ["default_dataset", "day"], "left")
        .fillna(0)
    )

    def weighted_median(condition: Column, half_life: int) -> Column:
        weight = ceil(
            _FULL_WEIGHT * F.pow(0.5, F.abs(datediff(lit(first_day), day)) / half_life)
        )
        return percentile(when(is_past & condition, col("jobs")), 0.5, weight)

    seasonal = weighted_median(weekday(day) == weekday(target), _WEEKDAY_HALF_LIFE)
    level = weighted_median(_is_weekend(day) == _is_weekend(target), _LEVEL_HALF_LIFE)
    fallback = weighted_median(lit(True), _LEVEL_HALF_LIFE)
    return (
        calendar.withColumn("target", explode(_date_range(first_day, last_day)))
        .groupBy("default_dataset", "target")
        .agg(
            sum_or_zero("jobs", day == target).alias("actual_jobs"),
            coalesce((seasonal + level) / 2, level, fallback).alias("predicted_jobs"),
        )
        .withColumnRenamed("target", "day")
    )


def cluster_by_arrival(
    jobs: DataFrame, clusters: int = 8, min_runs: int = 20, seed: int = 0
) -> DataFrame:
    """Cluster query fingerprints with k-means on the distribution of their job starts by hour of day."""
    hourly_counts = (
        pre_aggregate(
            jobs, [hour("start_ts").alias("hour")], F.count("*").alias("runs")
        )
        .groupBy("fingerprint", "hour")
        .agg(F.sum("runs").alias("runs"))
    )
    histograms = (
        hourly_counts.groupBy("fingerprint")
        .agg(
            F.sum("runs").alias("runs"),
            map_from_entries(collect_list(struct("hour", "runs"))).alias("hours"),
        )
        .withColumn(
            "by_hour", expr("transform(sequence(0, 23), h -> coalesce(hours[h], 0))")
        )
    )
    profiles = materialize(
        histograms.filter(col("runs") >= min_runs).select(
            "fingerprint",
            "runs",
            (array_position("by_hour", array_max("by_hour")) - 1)
            .cast("int")
            .alias("peak_hour"),
            transform("by_hour", lambda count: count / col("runs")).alias("profile"),
        )
    )
    profiles = profiles.withColumn("profile", array_to_vector(col("profile")))
    if profiles.isEmpty():
        return profiles.drop("profile").withColumn("cluster", lit(0))
    # Unlike the block solver, the row solver handles fewer distinct profiles than clusters.
    k_means = KMeans(
        featuresCol="profile",
        predictionCol="cluster",
        k=clusters,
        seed=seed,
        solver="row",
    )
    return (
        k_means.setMaxIter(_NO_ITERATION_LIMIT)
        .fit(profiles)
        .transform(profiles)
        .drop("profile")
    )


def _date_range(start: date, end: date) -> Column:
    return sequence(lit(start), lit(end))


def _is_weekend(day: Column) -> Column:
    return weekday(day) >= 5
