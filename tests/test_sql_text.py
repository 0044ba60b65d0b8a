"""Tests for SQL text parsing against hand-written cases and a token-based reference implementation.

The malformed statements are synthetic.
"""

import random
import re
import time

import pytest
from pyspark.sql.functions import sort_array

from scanwise.functions import sql_text
from tests.support import make_df

TEMPLATE_CASES = {
    "select 'it''s' -- don't\nfrom t": "select ? from t",
    'SELECT  a,b\r\n\tFROM `P`."T" ;': "select a , b from p.t",
    "a/* 'x */b /*/ */ c": "a b c",
    r"x = 'a\' or 'b'": "x = ? or ?",
    "x = 'a''b": "x = ? ?b",
    "x /* never closed": "x /* never closed",
    "a<=1 or a<>2.50 or a!=-3 or a<=>b or !c": "a <= ? or a <> ? or a != -? or a <= > b or !c",
    "t1.c2 + 1e5 + 1.5x + é7 + 1.2.3": "t1.c2 + 1e5 + ?.5x + é? + ?.?",
    "a IN(1,'x' , 2) and b in () and min(1,2)": "a in ( ? ) and b in ( ) and min ( ? , ? )",
    "a in (1, -2)": "a in ( ? , -? )",
    "GRÖßE X": "größe x",
    "": "",
    " ; ": "",
    None: None,
}

# Maps each statement to (tables read, table written), with "d" as the default dataset.
TABLE_REFERENCE_CASES = {
    "select extract(year from day) from a, b": (["d.a", "d.b"], None),
    "select * from a as x, p.q.b y, c join e using (k), f": (
        ["d.a", "d.c", "d.e", "q.b"],
        None,
    ),
    "with w as (select 1 from a), v as (select 1 from w) select 1 from v, d.w": (
        ["d.a", "d.w"],
        None,
    ),
    "/* from x */ select 'from y' from a -- join z": (["d.a"], None),
    "select 1 from größe, b": ([], None),
    "DELETE FROM A": (["d.a"], "d.a"),
    "merge into a using b on 1 = 1": (["d.b"], "d.a"),
    "create or replace view if not exists q.v as select 1": ([], "q.v"),
    "create table if not exists": ([], None),
    "explain insert into a select 1 from a, d.a": (["d.a"], None),
    "drop table a": ([], None),
    None: ([], None),
}

ANTIPATTERN_CASES = {
    "select distinct t.* from t cross join u order by 1": [
        "CROSS_JOIN",
        "NO_FILTER",
        "SELECT_STAR",
        "SORT_WITHOUT_LIMIT",
    ],
    "select count(*), rank() over (order by a) from t where b = 'select * from x'": [],
    "select a from t where b = 1 order by a limit 1": [],
    "preselect *": [],
}

STATEMENT_TYPE_CASES = {
    "/* insert */ ((SELECT 1))": ("select", "QUERY"),
    "with w as (select 1) insert into t select 1": ("with", "QUERY"),
    "Merge into t": ("merge", "DML"),
    "truncate table t": ("truncate", "DDL"),
    'sel"ect" 1': ("select", "QUERY"),
    "selected": ("selected", "OTHER"),
    "42": (None, "OTHER"),
    None: (None, "OTHER"),
}

LARGE_QUERY_CASES = {
    "x in (" + ", ".join(map(str, range(20_000))) + ")": "x in ( ? )",
    "x = '" + "y" * 200_000 + "' from last": "x = ? from last",
    "x = '" + "''" * 50_000 + "'": "x = ?",
    "/*" + "* " * 100_000 + "*/ x": "x",
    "from " + ",".join(f"t{n} a" for n in range(10_000)): None,
}

_FUZZ_TOKENS = (
    "select from from join using with as as ( ( ) ) , , , = = <= <> in like between not date "
    "? ? -? a b c.d p.q.r é"
).split()
_rng = random.Random(5)
FUZZ_QUERIES = [
    " ".join(_rng.choices(_FUZZ_TOKENS, k=_rng.randrange(40))) for _ in range(8000)
]


@pytest.fixture(scope="module")
def read(spark):
    texts = [
        *TEMPLATE_CASES,
        *TABLE_REFERENCE_CASES,
        *ANTIPATTERN_CASES,
        *STATEMENT_TYPE_CASES,
        *LARGE_QUERY_CASES,
        *FUZZ_QUERIES,
    ]
    queries_df = make_df(
        spark, [(text, "d") for text in texts], "text string, default_dataset string"
    )
    derived_columns = {
        name: getattr(sql_text, name)("text")
        for name in ("template", "mask", "opening")
    }
    parsed_df = queries_df.withColumns(derived_columns).select(
        "text",
        "template",
        sql_text.normalize_layout("mask").alias("in_two_halves"),
        sql_text.keyword("opening").alias("opening_keyword"),
        sql_text.may_write("text").alias("may_write"),
        sql_text.keyword().alias("keyword"),
        sql_text.kind().alias("kind"),
        sort_array(sql_text.tables_read()).alias("tables_read"),
        sql_text.table_written().alias("table_written"),
        sql_text.comparisons().alias("comparisons"),
        sql_text.equalities().alias("equalities"),
        sql_text.anti_patterns().alias("habits"),
        sql_text.subqueries().alias("subqueries"),
    )
    return {row.text: row for row in parsed_df.collect()}


@pytest.mark.parametrize("text", TEMPLATE_CASES)
def test_normalises_query_to_template(read, text):
    assert read[text].template == TEMPLATE_CASES[text]


@pytest.mark.parametrize("text", TABLE_REFERENCE_CASES)
def test_extracts_table_references(read, text):
    assert (read[text].tables_read, read[text].table_written) == TABLE_REFERENCE_CASES[
        text
    ]


@pytest.mark.parametrize("text", ANTIPATTERN_CASES)
def test_detects_anti_patterns(read, text):
    assert read[text].habits == ANTIPATTERN_CASES[text]


@pytest.mark.parametrize("text", STATEMENT_TYPE_CASES)
def test_classifies_statement_type(read, text):
    assert (read[text].keyword, read[text].kind) == STATEMENT_TYPE_CASES[text]


def test_fast_paths_match_full_template(read):
    for row in read.values():
        assert (row.in_two_halves, row.opening_keyword) == (row.template, row.keyword)
        assert row.may_write or row.table_written is None


def test_large_queries_are_parsed_without_truncation(read):
    *collapsible_queries, many_tables_query = LARGE_QUERY_CASES
    assert [read[text].template for text in collapsible_queries] == [
        LARGE_QUERY_CASES[text] for text in collapsible_queries
    ]
    assert len(read[many_tables_query].tables_read) == 10_000


def is_identifier(token):
    return re.fullmatch(r"[a-z_][a-z0-9_.]*", token)


def extract_tables_from_tokens(tokens):
    names = set()
    for i, token in enumerate(tokens):
        while token in ("from", "join", "using") and is_identifier(tokens[i + 1]):
            names.add(tokens[i + 1])
            i += 2
            i += tokens[i] == "as"
            i += bool(is_identifier(tokens[i]))
            token = token if token == "from" and tokens[i] == "," else None
    for i, token in enumerate(tokens):
        if token in ("with", ",") and tokens[i + 2 : i + 4] == ["as", "("]:
            names.discard(tokens[i + 1])
    return {".".join(["d", *name.split(".")][-2:]) for name in names}


def extract_comparisons_from_tokens(tokens):
    ops = {"=": "EQ", "<=": "RANGE", "between": "RANGE", "like": "LIKE", "in": "IN"}
    for i, token in enumerate(tokens):
        op, *operand = tokens[i + 1 : i + 5] or [""]
        if is_identifier(token) and op in ops and (op != "in" or operand.pop(0) == "("):
            if operand[operand[0] == "date"] in ("?", "-?"):
                yield token.split(".")[-1], ops[op]


def extract_equalities_from_tokens(tokens):
    for left, op, right in zip(tokens, tokens[1:], tokens[2:]):
        if op == "=" and is_identifier(left) and is_identifier(right):
            yield left.split(".")[-1], right.split(".")[-1]


def extract_subqueries_from_tokens(tokens):
    paren_stack = []
    for i, token in enumerate(tokens):
        if token == "(":
            paren_stack.append(i + 1)
        elif (
            token == ")"
            and paren_stack
            and tokens[start := paren_stack.pop()] == "select"
        ):
            yield " ".join(tokens[start:i])


@pytest.mark.parametrize(
    "finding, by_token",
    [
        ("tables_read", extract_tables_from_tokens),
        ("comparisons", extract_comparisons_from_tokens),
        ("equalities", extract_equalities_from_tokens),
        ("subqueries", extract_subqueries_from_tokens),
    ],
)
def test_patterns_match_reference_parser_on_fuzzed_queries(read, finding, by_token):
    match_count = 0
    for text in FUZZ_QUERIES:
        expected = sorted(set(by_token(read[text].template.split(" ") + [""] * 5)))
        assert sorted(read[text][finding]) == expected, text
        match_count += len(expected)
    assert match_count > 50


def test_unterminated_comments_do_not_slow_down_parsing(spark):
    def time_template(text):
        start_time = time.monotonic()
        (template,) = (
            make_df(spark, [(text,)], "text string")
            .select(sql_text.template("text"))
            .first()
        )
        return template, time.monotonic() - start_time

    _, baseline_seconds = time_template("ab " * 70_000)
    template, elapsed_seconds = time_template(
        "a /* b */ " + "/* " * 70_000 + "'c' -- d"
    )
    assert template == "a " + "/* " * 70_000 + "?"
    assert elapsed_seconds < baseline_seconds + 2
