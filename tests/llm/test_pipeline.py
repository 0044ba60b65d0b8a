"""Tests for the corpus pipeline stages in sequence. The password and corrupted text are synthetic test data."""

import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from scanwise.llm.jobs import load_default_tokenizer
from scanwise.sources.scratch import materialize
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    create_documents_df,
    prose,
)
from tests.support import make_df, collect_rows, run_concurrently

BENCHMARK_ITEM = prose(50, 20)
DOCS = [
    (1, prose(1, 2000)),
    (2, f"{prose(1, 2000)} more"),
    (3, " | ".join(prose(3, 100).split())),
    (4, f"{prose(4, 100)} {BENCHMARK_ITEM}"),
    (5, f"{prose(5, 100)} password: made-up-1"),
]
STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    docs_df = make_df(spark, DOCS, DOCUMENT_SCHEMA).withColumn(
        "n_chars", length("text").cast("long")
    )
    docs_df.write.parquet(f"{corpus_dir}/documents.parquet")
    make_df(spark, [(0, BENCHMARK_ITEM)], "item_id long, text string").write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


def test_each_stage_retains_expected_documents(spark, corpus):
    docs_df = source_df = spark.read.parquet(f"{corpus}/documents.parquet")
    for stage, expected_ids in zip(
        STAGES.values(), ([1, 2, 4, 5], [1, 4, 5], [1, 5], [1, 5])
    ):
        docs_df = materialize(stage(spark, docs_df, corpus))
        assert docs_df.dtypes == source_df.dtypes
        assert collect_rows(docs_df.filter("n_chars = length(text)"), "doc_id") == list(
            zip(expected_ids)
        )


def test_tokens_decode_to_cleaned_text(spark, corpus):
    decoded_df = load_default_tokenizer(spark).decode(
        corpus_pipeline.run(spark, corpus)
    )
    assert collect_rows(decoded_df, "doc_id", "decoded", "round_trip") == [
        (1, prose(1, 2000), True),
        (5, f"{prose(5, 100)} password: [SECRET]", True),
    ]


@pytest.mark.parametrize(
    ("docs", "counts"), [(EDGE_CASE_ROWS, [6, 8, 12, 12, 12]), ([], [0] * 5)]
)
def test_stages_handle_edge_case_rows_and_conflicting_columns(
    spark, corpus, docs, counts
):
    input_df = create_documents_df(spark, docs).withColumn(
        "n_chars", lit(None).cast("long")
    )
    futures = run_concurrently(
        {
            name: lambda stage=stage: stage(spark, input_df, corpus).toArrow()
            for name, stage in STAGES.items()
        }
    )
    results = [future.result() for future in futures.values()]
    assert [len(result) for result in results] == counts
    for result in results[:-1]:
        assert result.column_names == input_df.columns
        assert all(
            set(result[name].to_pylist()) <= {name} for name in CONFLICTING_COLUMNS
        )
