"""Column expression helpers shared across operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    call_function,
    coalesce,
    col,
    explode,
    expr,
    lit,
    regexp_extract_all,
    substring_index,
    transform,
    when,
)


def succeeded() -> Column:
    """Return whether a job succeeded."""
    return expr("status = 'OK'")


def failed() -> Column:
    """Return whether a job failed. A running job has neither failed nor succeeded."""
    return expr("status = 'FAILED'")


def sum_or_zero(value: Column | str, where: Column | None = None) -> Column:
    """Sum ``value``, optionally only for rows matching ``where``. Return 0 if there are no non-null values."""
    value = col(value) if isinstance(value, str) else value
    return coalesce(F.sum(value if where is None else when(where, value)), lit(0))


def ceil_div(dividend: Column, divisor: int) -> Column:
    """Divide a non-negative number using exact integer arithmetic, rounding up."""
    return call_function("div", dividend + (divisor - 1), lit(divisor))


def lower_or_null(column_name: str) -> Column:
    """Lowercase an optional identifier, converting an empty string to null."""
    return expr(f"lower(nullif({column_name}, ''))")


def table_id() -> Column:
    """Return the canonical table identifier: ``dataset.table_name`` in lowercase."""
    return expr("lower(concat(dataset, '.', table_name))")


def true_condition_names(conditions: dict[str, Column]) -> Column:
    """Return an array of the names whose condition is true, preserving input order."""
    return array_remove(
        array(
            *(
                when(condition, name).otherwise("")
                for name, condition in conditions.items()
            )
        ),
        "",
    )


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap an expensive expression so that downstream filters and joins do not re-evaluate it.

    Catalyst pushes a filter below a projection by inlining the projected expression. It cannot
    do so with a generator's output, and exploding a one-element array preserves every row.
    Use the result directly in ``select`` or ``withColumn``.
    """
    return explode(array(value))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` references it repeatedly."""
    return transform(array(value), body)[0]


def last_segment(name: Column) -> Column:
    """Strip the qualifiers from a dot-separated name."""
    return substring_index(name, ".", -1)


def extract_all(text: Column, pattern: str, group: int = 1) -> Column:
    """Extract the given capture group from every match of ``pattern``, in order."""
    return regexp_extract_all(text, lit(pattern), group)
