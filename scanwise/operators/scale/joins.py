"""Skew-resistant joins for hot keys, such as a dashboard's statement or a heavily read table."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from scanwise.functions.common import ceil_div
from scanwise.sources.scratch import materialize

# A hot key is split into salt buckets of at most the average rows per task divided by this value.
_SALT_BUCKETS_PER_TASK = 4

# Skip measuring the uncompressed size when the files exceed the broadcast threshold by this factor.
_SIZE_CHECK_FACTOR = 8
_BYTES_PER_FIELD = 8

# Each broadcast passes through the driver, so a repeatedly joined table must be smaller by this factor.
_REPEATED_BROADCASTS = 8


def fits_broadcast(df: DataFrame, num_copies: int = 1) -> bool:
    """Whether a stored table's rows, uncompressed, fit so many times in ``spark.sql.autoBroadcastJoinThreshold``."""
    max_bytes = _get_broadcast_threshold(df) // num_copies
    if _estimate_size_bytes(df) > _SIZE_CHECK_FACTOR * max_bytes:
        return False
    row_bytes_sql = (
        f"octet_length(string(struct(*))) + {_BYTES_PER_FIELD * len(df.columns)}"
    )
    return (
        df.coalesce(1).selectExpr(f"zeroifnull(sum({row_bytes_sql}))").collect()[0][0]
        <= max_bytes
    )


def files_exceed_broadcast_threshold(df: DataFrame) -> bool:
    """Whether a table is read from files, and these exceed ``spark.sql.autoBroadcastJoinThreshold``."""
    return bool(df.inputFiles()) and _estimate_size_bytes(
        df
    ) > _get_broadcast_threshold(df)


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    stored: bool = False,
) -> DataFrame:
    """Inner- or left-join ``facts`` to ``dimension``, handling key skew in ``facts``.

    ``dimension`` must be materialized so that its size is known. It is broadcast if small
    enough; otherwise the hot keys are salted. Detecting them takes an extra pass over ``facts``,
    which is written to scratch first unless ``stored`` indicates that it is cheap to reread.
    """
    if fits_broadcast(dimension):
        return facts.join(broadcast(dimension), list(join_keys), how)
    return prepare_salted_join(facts if stored else materialize(facts), join_keys, how)(
        dimension.hint("merge")
    )


def prepare_repeated_join(
    facts: DataFrame, join_keys: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    """Return a reusable function that inner-joins the materialized ``facts`` to a DataFrame.

    Unless ``facts`` is very small, neither side is broadcast, so driver load does not grow with its size.
    """
    if fits_broadcast(facts, _REPEATED_BROADCASTS):
        return lambda other_df: other_df.join(broadcast(facts), list(join_keys))
    return prepare_salted_join(facts, join_keys, "inner", may_broadcast=False)


def prepare_salted_join(
    facts: DataFrame, join_keys: Sequence[str], how: str, may_broadcast: bool = True
) -> Callable[[DataFrame], DataFrame]:
    """Detect hot keys in the materialized ``facts`` and return a function that performs a salted join with it.

    Fact rows with a hot key are salted by a hash of the whole row, so they should include an id. The
    other side's rows for that key are replicated once per salt bucket. Only keys above a fixed share of
    the rows are hot, so the broadcast hot key list has at most a few entries per shuffle partition.
    If ``may_broadcast`` is false, Spark shuffles both sides even when it estimates one to be small.
    """
    join_keys = list(join_keys)
    num_partitions = int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows_per_bucket = facts.count() // (num_partitions * _SALT_BUCKETS_PER_TASK) + 1
    key_hash = xxhash64(*join_keys)
    hot_keys = materialize(
        facts.groupBy(key_hash.alias("_key"))
        .agg(ceil_div(count("*"), rows_per_bucket).alias("_parts"))
        .filter(col("_parts") > 1)
    )
    num_buckets = coalesce("_parts", lit(1))

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined_df = df.withColumn("_key", key_hash).join(
            broadcast(hot_keys), "_key", "left"
        )
        return joined_df.withColumn("_part", salt).drop("_key", "_parts")

    hashable_columns = (
        name for name, data_type in facts.dtypes if "map<" not in data_type
    )
    salted_facts = with_salt(facts, pmod(xxhash64(*hashable_columns), num_buckets))

    def join(other_df: DataFrame) -> DataFrame:
        replicated_df = with_salt(other_df, explode(sequence(lit(0), num_buckets - 1)))
        return salted_facts.join(
            replicated_df if may_broadcast else replicated_df.hint("merge"),
            [*join_keys, "_part"],
            how,
        ).drop("_part")

    return join


def _get_broadcast_threshold(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def _estimate_size_bytes(df: DataFrame) -> int:
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
