"""Jobs that run each operator over its full input table and report counts and digests.

``corpus`` is a directory or URI in which each table is a Parquet file or directory named ``<table>.parquet``:
``documents(doc_id, text, ...)``, ``labels(doc_id, quality, toxic)``, ``benchmark(item_id, text)``,
``pages(page_id, url, html)`` and ``conversations(conv_id, turn, role, text)``.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    crc32,
    flatten,
    length,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    sort_array,
    transform,
    trim,
    xxhash64,
)

from scanwise.llm.bpe import Tokenizer
from scanwise.llm.crf import ChainCrf
from scanwise.llm.decontaminate import find_contamination
from scanwise.llm.html_text import extract_main_text
from scanwise.llm.licenses import scan_licenses
from scanwise.llm.quality import PRIOR_MODEL, assess_quality, fit_line_model
from scanwise.llm.secret_scan import PATTERNS, RANDOM, scan_secrets
from scanwise.llm.simhash import near_duplicate_groups
from scanwise.llm.substrings import remove_duplicate_substrings
from scanwise.llm.toxicity import fit_lexicon, score_toxicity
from scanwise.sources.location import Location

TOKENIZER_FILE = "byte_bpe_50k.json"

# Notices that the license report also summarizes separately.
BASE_NOTICES = ("gnu general public license", "apache license", "cc by", "mit license")

_NUM_FOLDS = 5
_SMALL_FILE_BYTES = 128 << 20


def read_table(spark: SparkSession, corpus: str, table_name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{corpus}/{table_name}.parquet")


def read_and_repartition(
    spark: SparkSession, corpus: str, table_name: str = "documents"
) -> DataFrame:
    """Read a table for CPU-heavy work, repartitioning a single small file that would otherwise run as one task."""
    df = read_table(spark, corpus, table_name)
    is_small = (
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        <= _SMALL_FILE_BYTES
    )
    if is_small and len(df.inputFiles()) == 1:
        return df.repartition(
            spark.sparkContext.defaultParallelism, xxhash64(df.columns[0])
        )
    return df


def build_line_model(spark: SparkSession, corpus: str) -> ChainCrf:
    """Train the quality model on the labelled documents, or return the prior model if there is no labels table."""
    if not (Location(spark, corpus) / "labels.parquet").exists():
        return PRIOR_MODEL
    return fit_line_model(
        read_table(spark, corpus, "documents"), read_table(spark, corpus, "labels")
    )


def load_default_tokenizer(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> Tokenizer:
    """Load the byte-level tokenizer from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return Tokenizer(
        spark, f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILE}"
    )


def simhash_groups(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's hex-encoded SimHash and the minimum ``doc_id`` in its near-duplicate group."""
    groups_df = near_duplicate_groups(read_and_repartition(spark, corpus))
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_report(spark: SparkSession, corpus: str) -> DataFrame:
    """Report each document's quality counts, content ratio and whether it passes the quality filter."""
    docs_df = read_and_repartition(spark, corpus).select("doc_id", "text")
    quality_df = assess_quality(docs_df, build_line_model(spark, corpus))
    return quality_df.withColumn(
        "n_boilerplate_lines", _size_as_long("boilerplate_lines")
    ).drop("text", "boilerplate_lines")


def secret_report(spark: SparkSession, corpus: str) -> DataFrame:
    """Report each document's secrets as ``kind:start:end``, with counts and a digest of the pattern matches."""

    def format_spans(secrets: Column | str) -> Column:
        return array_join(
            transform(
                secrets, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def count_secrets(kind: str) -> Column:
        return _size_as_long(
            F.filter("secrets", lambda secret: secret["kind"] == kind)
        ).alias(f"n_{kind}")

    return scan_secrets(read_and_repartition(spark, corpus)).select(
        "doc_id",
        *map(count_secrets, PATTERNS),
        sha2(
            format_spans(F.filter("secrets", lambda secret: secret["kind"] != RANDOM)),
            256,
        ).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def license_report(spark: SparkSession, corpus: str) -> DataFrame:
    """Report each document's license families, ``BASE_NOTICES`` positions and restriction ``score``."""
    licenses_df = scan_licenses(
        read_table(spark, corpus, "documents").select("doc_id", "text")
    )
    return licenses_df.withColumn(
        "base", F.filter("statements", lambda s: s["phrase"].isin(*BASE_NOTICES))
    ).select(
        "doc_id",
        "n_words",
        _size_as_long("base").alias("n_base"),
        array_min("base.word").alias("first_word"),
        array_max("base.word").alias("last_word"),
        array_join(sort_array(array_distinct(flatten("base.labels"))), ",").alias(
            "base_labels"
        ),
        array_join("labels", ",").alias("labels"),
        col("restriction").alias("score"),
    )


def token_report(
    spark: SparkSession, corpus: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's token count, with digests of its token IDs and decoded text."""
    tokenizer = load_default_tokenizer(spark, tokenizer_dir)
    return tokenizer.round_trip(
        read_and_repartition(spark, corpus), packed=True
    ).selectExpr(
        "doc_id",
        "length(token_ids) div 4 AS n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def benchmark_leaks(spark: SparkSession, corpus: str) -> DataFrame:
    """Return the (document, benchmark item) pairs where the document contains the item."""
    return find_contamination(
        read_table(spark, corpus, "documents"), read_table(spark, corpus, "benchmark")
    )


def repeated_passage_report(spark: SparkSession, corpus: str) -> DataFrame:
    """Report each document's count of words removed as duplicates of earlier text, and a digest of the rest."""
    normalized_text = trim(
        regexp_replace("text", r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " ")
    )
    return remove_duplicate_substrings(read_table(spark, corpus, "documents")).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def page_texts(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    extracted_df = extract_main_text(read_and_repartition(spark, corpus, "pages"))
    return extracted_df.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def toxicity_report(spark: SparkSession, corpus: str) -> DataFrame:
    """Report each document's toxicity score. The ``held_out`` fold (one of five) is excluded from the training labels."""
    docs_df = read_and_repartition(spark, corpus)
    is_held_out = coalesce(
        crc32(col("doc_id").cast("string")) % _NUM_FOLDS == 0, lit(False)
    )
    lexicon = fit_lexicon(
        docs_df, read_table(spark, corpus, "labels").filter(~is_held_out)
    )
    return score_toxicity(docs_df, lexicon).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
    )


def _size_as_long(array_col: Column | str) -> Column:
    return size(array_col).cast("long")
