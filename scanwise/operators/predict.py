"""Predict a statement's duration and failure risk from job history, before it runs.

Both models are linear over hashed features, so their size is bounded regardless of the number of
statements, users and tables, and values unseen in training contribute nothing to a prediction.
"""

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    avg,
    bit_xor,
    col,
    count,
    count_if,
    exp,
    explode,
    greatest,
    hour,
    lit,
    log,
    log1p,
    xxhash64,
)

from scanwise.functions import sql_text
from scanwise.functions.common import failed, succeeded
from scanwise.operators.scale.joins import join_dimension
from scanwise.operators.statements import statement_id, with_templates, with_tables_read
from scanwise.sources.scratch import materialize, materialize_all

# Number of weights per model. Allow a few per distinct statement, table set and user in the warehouse.
HASH_BUCKETS = 2**16

# Training runs until the relative improvement in loss falls below this tolerance, with no iteration limit.
_TOLERANCE = 1e-4
_NO_ITERATION_LIMIT = 2**31 - 1

_OUTCOME_COLUMNS = ("job_id", "start_ts", "status", "duration_ms")
_CATEGORICAL_FEATURES = (
    "statement_id",
    "table_set",
    "user_name",
    "default_dataset",
    "tool",
    "hour",
    "kind",
    "habits",
    "size_class",
)
_NUMERIC_FEATURES = ("log_size", "log_tables", "log_unlisted", "log_pruned")


def build_job_features(jobs: DataFrame, tables: DataFrame) -> DataFrame:
    """Return each job's outcome and its pre-execution features from job metadata, SQL text and the catalog."""
    job_facts = with_templates(jobs).select(
        *_OUTCOME_COLUMNS,
        statement_id(),
        "template",
        "user_name",
        "default_dataset",
        "kind",
        col("labels")["tool"].alias("tool"),
        hour("start_ts").alias("hour"),
    )
    catalog_tables = tables.selectExpr(
        "table_id", "size_bytes", "partition_column", "true AS listed"
    )
    job_facts, catalog_tables = materialize_all(job_facts, catalog_tables)

    parsed = with_tables_read(
        job_facts.select("statement_id", "default_dataset", "template").distinct()
    )
    reads = parsed.withColumns(
        {
            "compared": sql_text.comparisons(),
            "habits": array_join(sql_text.anti_patterns(), ","),
        }
    ).select(
        "statement_id", "compared", "habits", explode("tables_read").alias("table_id")
    )
    has_partition_filter = array_contains(
        "compared.column_name", col("partition_column")
    )
    scan_features = (
        join_dimension(reads, catalog_tables, ["table_id"], "left")
        .groupBy("statement_id", "habits")
        .agg(
            bit_xor(xxhash64("table_id")).alias("table_set"),
            log1p(F.sum(greatest("size_bytes", lit(0)))).alias("log_size"),
            log1p(count("*")).alias("log_tables"),
            log1p(count_if(col("listed").isNull())).alias("log_unlisted"),
            log1p(count_if(has_partition_filter)).alias("log_pruned"),
        )
    )
    return (
        join_dimension(
            job_facts.drop("template"),
            materialize(scan_features),
            ["statement_id"],
            "left",
            stored=True,
        )
        .withColumn("size_class", F.round("log_size"))
        .selectExpr(
            *_OUTCOME_COLUMNS,
            *(
                f"coalesce(string({name}), '') AS {name}"
                for name in _CATEGORICAL_FEATURES
            ),
            *(f"coalesce(double({name}), 0) AS {name}" for name in _NUMERIC_FEATURES),
        )
    )


def has_duration() -> Column:
    """Return whether a job succeeded with a positive duration."""
    return succeeded() & (col("duration_ms") > 0)


def has_outcome() -> Column:
    """Return true for jobs that either succeeded or failed."""
    return succeeded() | failed()


def train_duration_model(
    features: DataFrame, hash_buckets: int = HASH_BUCKETS
) -> PipelineModel:
    """Train a ridge regression model to predict log duration."""
    training_data = features.filter(has_duration()).withColumn(
        "label", log("duration_ms")
    )
    return _fit_pipeline(LinearRegression(solver="l-bfgs"), training_data, hash_buckets)


def train_failure_model(
    features: DataFrame, hash_buckets: int = HASH_BUCKETS
) -> PipelineModel:
    """Train a logistic regression model to predict job failure."""
    training_data = features.filter(has_outcome()).withColumn(
        "label", failed().cast("double")
    )
    return _fit_pipeline(
        LogisticRegression(family="binomial"), training_data, hash_buckets
    )


def predict_duration(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Add the predicted duration to ``features`` as ``predicted_ms``."""
    return model.transform(features).select(
        *features.columns, exp("prediction").alias("predicted_ms")
    )


def predict_failure(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Add the predicted failure probability to ``features`` as ``risk``."""
    risk = vector_to_array(col("probability"))[1]
    return model.transform(features).select(*features.columns, risk.alias("risk"))


def _fit_pipeline(
    estimator: Estimator, training_data: DataFrame, hash_buckets: int
) -> PipelineModel:
    # Aggregate jobs with identical features into one weighted example. This does not change the optimum.
    label_keys = ["label"] if isinstance(estimator, LogisticRegression) else []
    weighted_examples = materialize(
        training_data.groupBy(
            *_CATEGORICAL_FEATURES, *_NUMERIC_FEATURES, *label_keys
        ).agg(avg("label").alias("target"), count("*").alias("weight"))
    )
    job_count = weighted_examples.agg(F.sum("weight")).first()[0]
    if not job_count:
        raise ValueError("there are no finished jobs to learn from")
    hasher = FeatureHasher(
        inputCols=[*_CATEGORICAL_FEATURES, *_NUMERIC_FEATURES],
        outputCol="features",
        numFeatures=hash_buckets,
    )
    estimator.setParams(
        labelCol="target",
        weightCol="weight",
        tol=_TOLERANCE,
        maxIter=_NO_ITERATION_LIMIT,
    )
    # The L2 penalty has the weight of one job, so it only shrinks the coefficients of rare feature values.
    estimator.setParams(regParam=1 / job_count, standardization=False)
    return Pipeline(stages=[hasher, estimator]).fit(weighted_examples)
