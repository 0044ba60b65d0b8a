"""Check that reports with a DuckDB reference query match its results exactly."""

import duckdb
import pytest
from pyarrow.dataset import dataset

from scanwise.llm import jobs, sql
from tests.llm.support import DOCUMENT_SCHEMA, EDGE_CASE_ROWS, prose
from tests.support import assert_tables_equal, make_df

ITEMS = [
    (1, prose(905, 20)),
    (1, prose(905, 20)),
    (None, prose(907, 9)),
    (2, "one"),
    (3, ""),
    (4, None),
]
DOCS = [
    *EDGE_CASE_ROWS,
    (None, prose(905, 30)),
    (910, f"{prose(910, 20)} {prose(907, 40)}"),
    (911, prose(906, 13)),
]


@pytest.fixture(scope="module")
def awkward(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    make_df(spark, DOCS, DOCUMENT_SCHEMA).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    make_df(spark, ITEMS, "item_id long, text string").write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


@pytest.mark.parametrize("tables", ["sample", "awkward"])
@pytest.mark.parametrize(
    ("report", "statement"),
    [
        (jobs.benchmark_leaks, sql.BENCHMARK_LEAKS_SQL),
        (jobs.repeated_passage_report, sql.REPEATED_PASSAGES_SQL),
    ],
    ids=["benchmark_leaks", "repeated_passages"],
)
def test_report_matches_duckdb_query(request, spark, tables, report, statement):
    corpus_dir = request.getfixturevalue(tables)
    connection = duckdb.connect()
    for name in ("documents", "benchmark"):
        connection.register(name, dataset(f"{corpus_dir}/{name}.parquet"))
    expected = connection.sql(statement).to_arrow_table()
    assert expected.num_rows > 0, "the input does not exercise this report"
    assert_tables_equal(report(spark, corpus_dir).toArrow(), expected)
