"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate, redact and tokenize raw documents.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the output of the previous stage and ``sf_dir``
is the corpus directory, which also contains the ``labels`` and ``benchmark`` tables. Every stage except the
last preserves its input columns, regardless of their names. Texts are never truncated, and an empty input
produces an empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from scanwise.llm.decontaminate import drop_contaminated
from scanwise.llm.jobs import (
    load_default_tokenizer,
    build_line_model,
    read_table,
    read_and_repartition,
)
from scanwise.llm.quality import drop_low_quality
from scanwise.llm.rows import text_or_empty
from scanwise.llm.secret_scan import redact_secrets
from scanwise.llm.simhash import drop_near_duplicates
from scanwise.sources.scratch import materialize, release


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, empty, short, repetitive and mostly boilerplate texts. Duplicate rows are not removed."""
    return drop_low_quality(docs, build_line_model(spark, sf_dir))


def deduplicate_by_simhash(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per SimHash group, choosing the lowest ``doc_id`` (nulls last)."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop every row that contains a benchmark item. Rows with null or empty text are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and update ``n_chars`` for those rows. Other rows are unchanged."""
    return redact_secrets(
        docs, length_column="n_chars" if "n_chars" in docs.columns else None
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``(doc_id, token_ids, n_tokens, round_trip)`` per row. Null text is encoded as an empty string."""
    return (
        load_default_tokenizer(spark)
        .round_trip(docs)
        .select(
            "doc_id",
            "token_ids",
            size("token_ids").cast("long").alias("n_tokens"),
            (col("decoded") == text_or_empty()).alias("round_trip"),
        )
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("simhash_near_dedup", deduplicate_by_simhash),
    ("benchmark_decontamination", decontaminate),
    ("secret_scans", redact),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result to shared storage and releasing the previous one."""
    docs = source_df = read_and_repartition(spark, sf_dir)
    for _, stage in STAGES:
        previous_df = docs
        docs = materialize(stage(spark, docs, sf_dir))
        if previous_df is not source_df:
            release(previous_df)
    return docs
