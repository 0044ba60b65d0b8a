"""Test that skew-resistant operators match their naive equivalents and distribute a hot key across partitions."""

import math
import random
from collections import defaultdict
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when

from scanwise.operators.scale.joins import (
    fits_broadcast,
    join_dimension,
    prepare_repeated_join,
)
from scanwise.operators.scale.ordered import (
    compute_exact_quantiles,
    with_rank,
    with_running_aggregates,
)
from scanwise.sources.scratch import materialize
from tests.support import make_df, sort_rows, collect_rows

_rng = random.Random(3)
EVENTS = [
    (
        _rng.choice(["hot"] * 30 + [None, "a", "b", "c", f"rare{number}"]),
        number,
        _rng.choice([None, -3, 0, 5, 5, _rng.randrange(100)]),
    )
    for number in range(2000)
]


@pytest.fixture(scope="module")
def events(at_scale):
    return materialize(
        make_df(at_scale, EVENTS, "key string, number bigint, value bigint")
    )


def largest_task_share(df) -> float:
    partition_ids = [row[-1] for row in df.select("*", spark_partition_id()).collect()]
    return max(map(partition_ids.count, set(partition_ids))) / len(partition_ids)


def test_fits_broadcast_respects_size_threshold(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "50k")
    assert fits_broadcast(materialize(session.range(10)))
    assert not fits_broadcast(materialize(session.range(100_000)))


@pytest.mark.parametrize("size", [1500, 5000])
def test_repeated_join_uses_sort_merge_instead_of_broadcast(spark, size):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "50k")
    joined = prepare_repeated_join(materialize(session.range(size)), ["id"])(
        session.range(3)
    )
    assert sorted(joined.collect()) == [(0,), (1,), (2,)]
    plan = joined._jdf.queryExecution().executedPlan().toString().splitlines()
    assert {"SortMergeJoin" in line for line in plan if "Inner" in line} == {True}


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join_and_reduces_skew(at_scale, events, how):
    dimension_rows = [("hot", 1), ("hot", 2), ("a", 3), ("unused", 4), (None, 5)]
    dimension = materialize(make_df(at_scale, dimension_rows, "key string, label int"))
    unsalted = events.join(dimension, "key", how)
    salted = join_dimension(events, dimension, ["key"], how)
    assert collect_rows(salted) == collect_rows(unsalted)
    assert largest_task_share(salted) < 0.5 < 0.85 < largest_task_share(unsalted)


def test_running_aggregates_carry_across_partitions_and_reduce_skew(events):
    sparse_column = when(col("number") == 3, col("number"))
    result = with_running_aggregates(
        events,
        ["key"],
        ["number"],
        sum_before={"earlier_sum": col("value")},
        last_before={"earlier_value": col("value"), "far_back": sparse_column},
        group_total={"size": lit(1)},
    )
    expected, values_by_key = [], defaultdict(list)
    for key, number, value in EVENTS:
        preceding = [v for v in values_by_key[key] if v is not None]
        last_sparse_value = 3 if key == EVENTS[3][0] and number > 3 else None
        expected.append(
            (
                key,
                number,
                value,
                sum(preceding),
                (preceding or [None])[-1],
                last_sparse_value,
            )
        )
        values_by_key[key].append(value)
    assert collect_rows(result) == sort_rows(
        (*row, len(values_by_key[row[0]])) for row in expected
    )
    assert largest_task_share(result) < 0.6


def test_ranks_are_consecutive_within_a_hot_key(events):
    ranked = with_rank(
        events.filter("key = 'hot' AND value IS NOT NULL"), ["key"], "value", "number"
    )
    expected = sorted(
        (-v, number) for key, number, v in EVENTS if key == "hot" and v is not None
    )
    assert collect_rows(ranked, "rank", "number") == [
        (n, row[1]) for n, row in enumerate(expected, start=1)
    ]


def test_quantiles_are_exact(events):
    quantiles = {"median": Fraction(1, 2), "p95": Fraction(95, 100)}
    groups = defaultdict(list)
    for key, _, value in EVENTS:
        if value is not None:
            groups[key].append(value)
    expected = (
        (
            key,
            len(values),
            *(
                sorted(values)[math.ceil(len(values) * q) - 1]
                for q in quantiles.values()
            ),
        )
        for key, values in groups.items()
    )
    assert collect_rows(
        compute_exact_quantiles(events, ["key"], "value", quantiles)
    ) == sort_rows(expected)
