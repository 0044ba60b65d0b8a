"""Tests that proposed rewrites match the expected SQL and have their declared effect when run in DuckDB."""

import re

import duckdb
import pytest

from scanwise.plans.advice import rewrite_statements
from scanwise.plans.sql import inline_dependencies
from tests.support import (
    assert_tables_equal,
    columns,
    connect_duckdb,
    make_job,
    make_catalog_table,
    write_source,
)

DAY = "'2024-01-02'"
NEXT_DAY = f"DATE {DAY} + INTERVAL '1' DAY"

REWRITE_CASES = {
    "with w as (SELECT * FROM t) select sum(a) from w": (
        "with w as (SELECT a FROM t) select sum(a) from w",
        "SAME_RESULT",
    ),
    "select a from (select * from t order by 3, 1 limit 2) s": (
        "select a from (select a, note, ts, spare from t order by 3, 1 limit 2) s",
        "SAME_RESULT",
    ),
    "select x.* from t x where note <> 'select * from ü -- order by '' ;';": (
        "select a, note, ts from t x where note <> 'select * from ü -- order by '' ;'",
        "FEWER_COLUMNS",
    ),
    "select distinct * from t order by 1 desc -- newest first": (
        "select distinct a, note, ts, spare from t",
        "SAME_ROWS",
    ),
    f"select a from t where not DATE(t.ts) = {DAY}": (
        f"select a from t where not (t.ts >= DATE {DAY} AND t.ts < {NEXT_DAY})",
        "SAME_RESULT",
    ),
    f"select a from t where date(ts) between date {DAY} and {DAY}": (
        f"select a from t where (ts >= DATE {DAY} AND ts < {NEXT_DAY})",
        "SAME_RESULT",
    ),
    f"select a from t where date(ts) > {DAY} or date(ts) < {DAY}": (
        f"select a from t where ts >= {NEXT_DAY} or ts < DATE {DAY}",
        "SAME_RESULT",
    ),
    f"select a from t where date(ts)>={DAY} and date(ts)<={DAY}": (
        f"select a from t where ts >= DATE {DAY} and ts < {NEXT_DAY}",
        "SAME_RESULT",
    ),
    f"select b from u where date(day) in ({DAY})": (
        f"select b from u where day in ({DAY})",
        "SAME_RESULT",
    ),
    "select to_json(s) from (select * from t) s where a = 1": (
        "select to_json(s) from (select a, note, ts, spare from t) s where a = 1",
        "SAME_RESULT",
    ),
    "with w as (select * from t) select a, to_json(r) from w as r": (
        "with w as (select a, note, ts, spare from t) select a, to_json(r) from w as r",
        "SAME_RESULT",
    ),
    "select q from (select * from t where a > 0) s(p, q)": (
        "select q from (select a, note, ts, spare from t where a > 0) s(p, q)",
        "SAME_RESULT",
    ),
    """select a as "it's order by y" from t order by "a" desc nulls last, 1""": (
        """select a as "it's order by y" from t""",
        "SAME_ROWS",
    ),
}

# The last three are synthetic examples of queries truncated in the log.
UNCHANGED_QUERIES = [
    "select a from t order by a limit 3",
    "select rank() over (order by a), count(*) over () from t",
    "select * from t join u on a = b",
    "select * from unlisted",
    f"select a from t where date(note) = {DAY}",
    f"select b from u, events e where date(e.day) = {DAY}",
    f"select b from u, (select ts day from t) e where date(e.day) = {DAY}",
    f"select b from u, (select ts from t) e(day) where date(e.day) = {DAY}",
    f"select a from t where 1 + date(ts) = {DAY}",
    f"select a from t where date(ts) = {DAY} - 1",
    f"select date(ts) from t group by 1 having count(*) > 0 and date(ts) = {DAY}",
    'select a from t where note = "x order by y"',
    "select a from t order by a; delete from t where a = 1",
    "select a from t order by a for update",
    "select distinct on (note) a from t order by note, a",
    "select * from t where note = 'cut",
    "select * from t where a in (1, 2",
    "select * from t where",
]


@pytest.fixture(scope="module")
def proposed(spark, tmp_path_factory):
    source = write_source(
        tmp_path_factory.mktemp("source"),
        query_log=[
            make_job(n, text)
            for n, text in enumerate([*REWRITE_CASES, *UNCHANGED_QUERIES])
        ],
        catalog_tables=[
            make_catalog_table("t", partition_column="ts"),
            make_catalog_table("u", partition_column="day"),
        ],
        catalog_columns=columns("t", "a, note string, ts timestamp, spare")
        + columns("u", "b, day date"),
    )
    return {
        row.original_text: row for row in rewrite_statements(spark, source).collect()
    }


@pytest.fixture(scope="module")
def warehouse():
    connection = duckdb.connect()
    connection.execute("""
        CREATE TABLE t AS SELECT n AS a, 'x' AS note, TIMESTAMP '2024-01-04' - n * INTERVAL 6 HOURS AS ts,
                                 n % 2 AS spare FROM range(14) r(n);
        CREATE TABLE u AS SELECT a AS b, ts::DATE AS day FROM t""")
    return connection


def run_query(connection, text):
    return connection.sql(text).to_arrow_table()


def assert_effect(effect, before, after):
    assert_tables_equal(
        after,
        before.select(after.column_names) if effect == "FEWER_COLUMNS" else before,
    )


@pytest.mark.parametrize("text", REWRITE_CASES)
def test_rewrite_has_expected_sql_and_effect(proposed, warehouse, text):
    row = proposed[text]
    assert (row.proposed_text, row.effect) == REWRITE_CASES[text]
    assert warehouse.sql(text).fetchall()
    assert_effect(
        row.effect, run_query(warehouse, text), run_query(warehouse, row.proposed_text)
    )


def test_unsafe_rewrites_are_not_proposed(proposed):
    assert set(proposed) == set(REWRITE_CASES)


def create_sample_database(source):
    """Create a DuckDB database with the source catalog's tables, each populated with synthetic rows."""
    # Use a single thread so that LIMIT picks among tied rows deterministically.
    connection = duckdb.connect(config={"threads": 1})
    select_lists_sql = inline_dependencies("""
        SELECT table_id, string_agg(
            CASE WHEN data_type = 'date' THEN 'DATE ''2023-12-01'' + n::INT'
                 WHEN data_type LIKE 'timestamp%' THEN 'TIMESTAMP ''2023-12-01'' + n * INTERVAL 25 HOURS'
                 WHEN data_type = 'string' THEN '(n % 3)::VARCHAR'
                 ELSE 'n % (ordinal + 1)'.replace('ordinal', ordinal::VARCHAR) END || ' AS ' || column_name,
            ', ' ORDER BY ordinal)
        FROM current_columns GROUP BY ALL""")
    for table_id, select_list in (
        connect_duckdb(source).sql(select_lists_sql).fetchall()
    ):
        connection.execute(f"CREATE SCHEMA IF NOT EXISTS {table_id.split('.')[0]}")
        connection.execute(
            f"CREATE TABLE {table_id} AS SELECT {select_list} FROM range(60) r(n)"
        )
    return connection


def extract_duckdb_query(text):
    """Extract the query from a sample statement in DuckDB-compatible form."""
    cleaned_sql = re.sub(r"(?i)`|wh_main`?\.", "", text)
    return re.sub(
        r"(?is)\b(?:create\s.*?\sas|insert\s+into\s+\S+(?:\s+\(.*?\))?)\s",
        "",
        cleaned_sql,
        count=1,
    )


def test_rewrites_of_runnable_sample_queries_have_declared_effect(spark, sample):
    connection = create_sample_database(sample)
    proposals = rewrite_statements(spark, sample).collect()
    compared_count = 0
    for row in proposals:
        connection.execute(f"USE {row.default_dataset or 'main'}")
        try:
            before = run_query(connection, extract_duckdb_query(row.original_text))
        except duckdb.Error:
            continue
        assert_effect(
            row.effect,
            before,
            run_query(connection, extract_duckdb_query(row.proposed_text)),
        )
        compared_count += 1
    assert compared_count > 0.9 * len(proposals) > 0
