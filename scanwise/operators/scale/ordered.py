"""Order-dependent calculations over groups that are too large for one task.

A regular window sends a whole group to one task. Here the rows are range-partitioned by group key
and sort order, which splits a large group into evenly sized partitions. Only a one-row summary is
carried from each partition to the following ones.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    last,
    lit,
    max_by,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from scanwise.functions.common import ceil_div
from scanwise.sources.scratch import materialize


def get_first_per_key(
    df: DataFrame, keys: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Return the first row for each key in the given sort order.

    Spark also applies this limit before the shuffle, so each input task shuffles at most one row per key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter(col("_place") == 1).drop("_place")


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    sum_before: Mapping[str, Column] | None = None,
    last_before: Mapping[str, Column] | None = None,
    group_total: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running aggregates and totals within each group.

    Args:
        df: The input. It is read twice, so it should be materialized or the result of an aggregation.
        keys: The grouping columns. Null is treated as a regular value.
        order_by: Ascending sort columns that uniquely identify a row within its group.
        sum_before: Maps output column names to values to sum over preceding rows; 0 for the first row.
        last_before: Maps output column names to values to take from the nearest preceding row where
            they are not null.
        group_total: Maps output column names to values to sum over the whole group.
    """
    spec = _RunningAggregateSpec(sum_before or {}, last_before or {}, group_total or {})
    partitioned_df = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_slice", spark_partition_id()
        )
    )
    local_aggs = spec.over(spec.values, [*keys, "_slice"], order_by)
    carried_aggs = dict.fromkeys(local_aggs, lit(None))
    num_partitions = len(partitioned_df.inputFiles())
    if num_partitions > 1:
        carried_aggs = {name: col("_carried")[name] for name in local_aggs}
        partitioned_df = (
            partitioned_df.withColumn("_group", struct(*keys))
            .repartitionById(num_partitions, "_slice")
            .join(
                broadcast(
                    _compute_partition_carry(partitioned_df, keys, order_by, spec)
                ),
                ["_group", "_slice"],
                "left",
            )
        )
    return partitioned_df.select(
        *df.columns,
        *(
            (zeroifnull(carried_aggs[name]) + zeroifnull(local_aggs[name])).alias(name)
            for name in spec.sums
        ),
        *(
            coalesce(local_aggs[name], carried_aggs[name]).alias(name)
            for name in spec.lasts
        ),
        *(
            coalesce(carried_aggs[name], local_aggs[name]).alias(name)
            for name in spec.totals
        ),
    )


def with_rank(
    df: DataFrame, keys: Sequence[str], measure: str, *tiebreakers: str
) -> DataFrame:
    """Add ``rank``, the 1-based row number within each group by descending ``measure``."""
    ranked_df = with_running_aggregates(
        df.withColumn("_descending", -col(measure)),
        keys,
        ["_descending", *tiebreakers],
        sum_before={"rank": lit(1)},
    )
    return ranked_df.select(*df.columns, (col("rank") + 1).alias("rank"))


def compute_exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    quantiles: Mapping[str, Fraction],
) -> DataFrame:
    """Compute the named quantiles and the count (``observations``) of non-null values per group.

    For n values in ascending order, quantile q is the value at position ceil(n * q).
    """
    value_counts = (
        df.filter(col(value_column).isNotNull())
        .groupBy(*keys, value_column)
        .agg(count("*").alias("_count"))
    )
    cumulative_counts = with_running_aggregates(
        value_counts,
        keys,
        [value_column],
        sum_before={"_below": col("_count")},
        group_total={"_all": col("_count")},
    )

    def compute_quantile(probability: Fraction) -> Column:
        position = ceil_div(
            col("_all") * probability.numerator, probability.denominator
        )
        return F.max(when(col("_below") < position, col(value_column)))

    return cumulative_counts.groupBy(*keys).agg(
        F.sum("_count").alias("observations"),
        *(
            compute_quantile(probability).alias(name)
            for name, probability in quantiles.items()
        ),
    )


@dataclass(frozen=True)
class _RunningAggregateSpec:
    """Expressions for running sums, last non-null values and group totals, keyed by output column name."""

    sums: Mapping[str, Column]
    lasts: Mapping[str, Column]
    totals: Mapping[str, Column]

    @property
    def values(self) -> dict[str, Column]:
        return {**self.sums, **self.lasts, **self.totals}

    def over(
        self,
        values: Mapping[str, Column],
        partition_by: Sequence[str],
        order_by: Sequence[str],
    ) -> dict[str, Column]:
        window = Window.partitionBy(*partition_by).orderBy(*order_by)
        preceding_frame = window.rowsBetween(Window.unboundedPreceding, -1)
        full_frame = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return (
            {name: F.sum(values[name]).over(preceding_frame) for name in self.sums}
            | {
                name: last(values[name], ignorenulls=True).over(preceding_frame)
                for name in self.lasts
            }
            | {name: F.sum(values[name]).over(full_frame) for name in self.totals}
        )


def _compute_partition_carry(
    partitioned_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    spec: _RunningAggregateSpec,
) -> DataFrame:
    """Compute the aggregates that each group carries into a partition from its other partitions.

    Only a partition's first and last groups can span its boundaries, so there are at most two rows per partition.
    """
    partition_summaries = partitioned_df.groupBy(*keys, "_slice").agg(
        *(
            F.sum(value).alias(name)
            for name, value in {**spec.sums, **spec.totals}.items()
        ),
        *(
            max_by(value, when(value.isNotNull(), struct(*order_by))).alias(name)
            for name, value in spec.lasts.items()
        ),
    )
    carried_aggs = spec.over(
        {name: col(name) for name in spec.values}, keys, ["_slice"]
    )
    return (
        partition_summaries.select(
            struct(*keys).alias("_group"),
            "_slice",
            struct(*(value.alias(name) for name, value in carried_aggs.items())).alias(
                "_carried"
            ),
            count("*").over(Window.partitionBy(*keys)).alias("_slices"),
        )
        .filter(col("_slices") > 1)
        .drop("_slices")
    )
