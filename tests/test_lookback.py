"""Test which statements have a guaranteed partition lookback bound. All run on 2024-01-10; None means unbounded."""

import pytest

from scanwise.plans import sql
from scanwise.plans.reports import partition_lookback
from tests.support import make_job, collect_rows, make_catalog_table, write_source

X, OLDER = "'2024-01-09'", "date '2024-01-01'"

LOOKBACK_CASES = {
    f"select a from {{0}} where day >= {X}": 1,
    f"select a from {{0}} as t where (a = 1 or b = 2) and t.day = {X} and day > {OLDER} order by a": 1,
    f"select a from `d.{{0}}` where case when a then b end = 1 and day between {OLDER} and {X}": 9,
    f"select a from u join {{0}} t on t.k = u.k and t.day >= {X}": 1,
    "with w as (select a from {0} where day > timestamp '2024-01-09 12:00:00') select a from w": 1,
    f"select a from {{0}} where day >= {X} union all select a from {{0}} where day >= {OLDER}": 9,
    f"""select a as "Größe" from {{0}} where day >= {X}""": 1,
    f"delete from {{0}} where day = {X}": 1,
    f"select a from {{0}} where day >= {X} or a = 1": None,
    f"select a from {{0}} where a = 1 or b = 2 and day >= {X}": None,
    f"select a from {{0}} where not day >= {X}": None,
    f"select a from {{0}} where not (a = 1 and day >= {X} and b = 2)": None,
    f"select sum(case when day >= {X} then a end) from {{0}}": None,
    f"select a from {{0}} where case when a and day >= {X} and b then c else d end": None,
    f"select a from {{0}} t join u on t.k = u.k where u.day >= {X}": None,
    f"select a from {{0}} t left join u on t.k = u.k and t.day >= {X}": None,
    f"select a from {{0}} where k in (select k from u where day >= {X})": None,
    f"select a from {{0}} new, {{0}} old where new.day >= {X}": None,
    f"select a from {{0}} where day >= {X} except select a from {{0}}": None,
    f"select a from {{0}} t join (u join {{0}} on true) on true where t.day >= {X}": None,
    f"select a from {{0}} where day >= {X} - interval 5 year": None,
    f'''select a from {{0}} where note = "x and day >= {X} and y"''': None,
}


@pytest.fixture(scope="module")
def found(spark, tmp_path_factory):
    source = write_source(
        tmp_path_factory.mktemp("source"),
        query_log=[
            make_job(n, text.format(f"t{n}")) for n, text in enumerate(LOOKBACK_CASES)
        ],
        catalog_tables=[
            make_catalog_table(f"t{n}", partition_column="day")
            for n in range(len(LOOKBACK_CASES))
        ],
    )
    return {row[0]: row[2:] for row in collect_rows(partition_lookback(spark, source))}


@pytest.mark.parametrize("number, text", list(enumerate(LOOKBACK_CASES)))
def test_partition_lookback(found, number, text):
    assert found[f"d.t{number}"] == (
        1,
        int(LOOKBACK_CASES[text] is not None),
        LOOKBACK_CASES[text],
    )
