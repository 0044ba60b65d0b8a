"""Test column lineage against manually derived expected results.

Expected lineage uses ``column=table.column`` for a direct copy and ``column~table.column`` for a
derived column. An ``@n`` suffix gives the number of views traversed, and ``?`` marks an unresolved
column. In a statement, ``{}`` is a placeholder for its target table.
"""

import pytest

from scanwise.plans.flows import column_lineage, transform_column_lineage
from scanwise.plans.sql import inline_dependencies
from tests.support import (
    columns,
    connect_duckdb,
    make_job,
    collect_rows,
    make_catalog_table,
    view,
    write_source,
)

CASES = {
    "insert into {} (p, q) select x, id from a where y = 1 order by y": "p=a.x q=a.id",
    "insert into {} select x, y + id, 1 from a": "first=a.x second~a.id second~a.y",
    "insert into {} select * from a": "first=a.id second=a.x third=a.y",
    "insert into {} (p) values (1)": "",
    "create table {} as select r.id, l.id as left_id, z total from a l join b as r on x = z": (
        "id=b.id left_id=a.id total=b.z"
    ),
    "create table {} as select b.*, x from `p`.d.a, b": "id=b.id x=a.x z=b.z",
    "create table {} as (select s.n from (select sum(x) as n, y from a group by y) s)": "n~a.x",
    "create table {} as with one as (select * from a), two as (select y as w from one)"
    " select * from two": "w=a.y",
    "create table {} as with a as (select y as x from a) select x from a": "x=a.y",
    "create table {} as select x from a union all select z from b except select y from a": (
        "x=a.x x=b.z"
    ),
    "insert into {} (p) (select x from a) union (select z from b)": "p=a.x p=b.z",
    "create table {} as select (select max(z) from b) as top, coalesce(x, (select id from b)) c"
    " from a": "c~a.x c~b.id top~b.z",
    "create table {} as select x from a where id in (select z from b)": "x=a.x",
    "create table {} as select case when m > 1 then cast(n as date) else date '1' end as c,"
    " extract(year from o) as e from unlisted": "c~unlisted.m c~unlisted.n e~unlisted.o",
    "create table {} as select rank() over (partition by x order by y desc) r, x is null as n,"
    " count(*) as c from a": "n~a.x r~a.x r~a.y",
    "insert into {} select * from unlisted": "*=unlisted.*",
    "create table {} as select doubled, id from outer_view": "doubled~a.x@2 id=a.id@2",
    "create table {} as select * from inner_view": "id=a.id@1 twice~a.x@1",
    "create table {} as select h from hidden_view": "h=hidden_view.h",
    "create table {} as select c from loop_view": "c=loop_view.c",
    "update {} set first = lower(first), second = b.z from b where third = b.id": (
        "first~{}.first second=b.z"
    ),
    "merge into {} t using (select id, x from a) s on t.first = s.id"
    " when matched then update set t.second = case when s.x > 1 then s.x end"
    " when not matched then insert (first, third) values (s.id, coalesce(s.x, s.id))": (
        "first=a.id second~a.x third~a.id third~a.x"
    ),
    "delete from {} where first in (select id from a)": "",
    "insert into {} (p) select x from (select x from a": "?=?",
    "insert into {} (p) select x) from a": "?=?",
    "create table {} as with w (p, q) as (select x, y from a) select p from w": "p=a.x",
    "create table {} as select q from (select x, y from a) as s (p, q)": "q=a.y",
    "insert into {} select * from b join c using (id)": "first=b.id first=c.id second=b.z third=c.w",
    "insert into {} select * from c natural join b": "first=b.id first=c.id second=c.w third=b.z",
    "create table {} as select date_trunc(x, month) as m from a": "m~a.x",
    "create table {} as select date_diff(k, j, day) as m from unlisted": "m~unlisted.j m~unlisted.k",
    "create table {} as select * from outer_view": "doubled~a.x@2 id=a.id@2",
    "insert into {} select * from star_view": "first~a.x@3 second=a.id@3",
    "create table {} as select k from (select * from unlisted) s": "k=unlisted.k",
    "create table {} as select * except (x) from a": "id=a.id y=a.y",
    "create table {} as select x is distinct from y as f, id from a": "f~a.x f~a.y id=a.id",
    "create table {} as select x.f as g, a.y.f.g as h from a": "g~a.x h~a.y",
    "merge into {} t using a on t.first = a.id when not matched then insert values (a.id, 1, a.x + 1)": (
        "first=a.id third~a.x"
    ),
    "create table {} as select gone, x from a": "gone=? x=a.x",
    "create table {} as select k from unlisted, also_unlisted": "k=?",
    "insert into {} (p, q) select u.*, x from unlisted u, a": "*=unlisted.* ?=a.x",
    "create table {} as select * replace (x + 1 as x) from a": "*~?",
    "create table {} as select e from a, unnest(x) e": "e=?",
    "create table {} as with recursive r as (select x from a union all select x from r) select x from r": "x=? x=a.x",
    "create table {} clone a": "?=?",
}


@pytest.fixture(scope="module")
def traced(spark, tmp_path_factory):
    targets = [f"target{n}" for n in range(len(CASES))]
    log = [make_job(n, sql.format(targets[n])) for n, sql in enumerate(CASES)]
    log += [
        log[0] | {"job_id": 100},
        make_job(101, "insert into failed select x from a", status="FAILED"),
    ]
    column_specs = {
        "a": "id, x, y",
        "b": "id, z",
        "c": "w, id",
        "inner_view": "id, twice",
    }
    column_specs |= dict.fromkeys(targets, "first, second, third")
    source_dir = write_source(
        tmp_path_factory.mktemp("source"),
        query_log=log,
        catalog_tables=list(map(make_catalog_table, column_specs)),
        catalog_columns=[
            row for name, spec in column_specs.items() for row in columns(name, spec)
        ],
        catalog_views=[
            view("inner_view", "SELECT id, x * 2 AS twice FROM a -- from b"),
            view("outer_view", "select v.twice doubled, v.id from inner_view v"),
            view("star_view", "select * from outer_view"),
            view("hidden_view", None),
            view("loop_view", "select c from loop_view"),
        ],
    )
    return column_lineage(spark, source_dir).collect()


@pytest.mark.parametrize("number, text", list(enumerate(CASES)))
def test_resolves_source_columns(traced, number, text):
    actual = sorted(
        f"{row.target_column or '?'}{'~' if row.computed else '='}"
        + (f"{row.source_table[2:]}.{row.source_column}" if row.source_table else "?")
        + (f"@{row.views_crossed}" if row.views_crossed else "")
        for row in traced
        if row.target_table == f"d.target{number}"
    )
    assert actual == CASES[text].format(f"target{number}").split()


def test_only_successful_jobs_are_counted(traced):
    assert {row.jobs for row in traced if row.target_table == "d.target0"} == {2}
    assert all(row.target_table.startswith("d.target") for row in traced)


def test_transform_lineage_resolves_to_catalog_columns(spark, sample):
    catalog_columns = set(
        connect_duckdb(sample)
        .sql(inline_dependencies("SELECT table_id, column_name FROM current_columns"))
        .fetchall()
    )
    lineage_rows = collect_rows(
        transform_column_lineage(spark, sample), "source_table", "source_column"
    )
    resolved_sources = [source for source in lineage_rows if source[0]]
    assert len(resolved_sources) > 0.85 * len(lineage_rows)
    assert {
        source for source in resolved_sources if source[0] in dict(catalog_columns)
    } <= catalog_columns
