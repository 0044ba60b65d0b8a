"""Extract guaranteed lower date bounds for the tables a statement reads.

Partition expiration recommendations depend on these bounds, so ambiguous cases are treated as unbounded.
A bound is a top-level AND predicate, in a WHERE clause or an inner join's ON clause, that compares one of
the table's own columns with a date literal.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    flatten,
    lit,
    regexp_count,
    regexp_replace,
    right,
    struct,
    substring_index,
    transform,
    when,
)

from scanwise.functions import select_blocks, sql_text
from scanwise.functions.common import last_segment, let, extract_all
from scanwise.functions.select_blocks import CLAUSE_END

_DATE_BOUND = rf"(?:^|(?<= and ))({sql_text.NAME} (?:>=|>|=|between) (?:date |timestamp )?'\d{{4}}-\d\d-\d\d)(?= and | *$)"
_WHERE = rf"(?s) where (.*?){CLAUSE_END}"
_ON = r"(?s) on (.*?)(?= (?:,|(?:inner |cross )?join) |$)"
_OUTER_OR_ANTI_JOIN = r" (?:left|right|full|outer|anti) "
_TABLE_REFERENCE = rf"(?:from|join|using|,|\()(?= ({sql_text.NAME}))"


def extract_read_bounds(dated_template: Column) -> Column:
    """Return ``(table_id, bounds)`` for each table read in a SELECT. Each bound is ``(column_name, since)``."""

    def extract_select_bounds(select: Column) -> Column:
        joins = select_blocks.from_clause(select)
        inner_joins = when(joins.rlike(_OUTER_OR_ANTI_JOIN), "").otherwise(joins)
        predicates = flatten(
            transform(
                concat(extract_all(select, _WHERE), extract_all(inner_joins, _ON)),
                _extract_date_predicates,
            )
        )
        return let(
            predicates,
            lambda preds: transform(
                select_blocks.extract_inputs(select),
                lambda rel: _table_read_struct(rel, preds),
            ),
        )

    selects = flatten(
        transform(
            select_blocks.flatten_blocks(dated_template),
            select_blocks.split_set_operands,
        )
    )
    single_from_selects = F.filter(
        selects, lambda select: regexp_count(select, lit(" from ")) == 1
    )
    return flatten(transform(single_from_selects, extract_select_bounds))


def extract_table_references(dated_template: Column) -> Column:
    """Return a table id for every name that may refer to a source table, including duplicates."""
    return transform(
        extract_all(dated_template, _TABLE_REFERENCE),
        lambda name: sql_text.qualify(name),
    )


def has_plain_quoting(text_col: str) -> Column:
    """Return false if an escaped quote, or quoted text other than a simple identifier, could be parsed as SQL."""
    ignore_pattern = rf"""{sql_text.STRING}|--[^\n]*+|(?U:"[\w.]*+"|`[\w.]*+`)"""
    return ~col(text_col).contains("\\'") & ~regexp_replace(
        text_col, ignore_pattern, ""
    ).rlike('["`]')


def _extract_date_predicates(condition: Column) -> Column:
    masked_condition = regexp_replace(
        condition, r"(?s)(?<![^ ])case (?:.* end(?![^ ])|.*)", "?"
    )
    return extract_all(
        when(condition.rlike(r" x?or |\|\|"), "").otherwise(masked_condition),
        _DATE_BOUND,
    )


def _table_read_struct(relation: Column, predicates: Column) -> Column:
    def extract_column_ref(predicate: Column) -> Column:
        return substring_index(predicate, " ", 1)

    def applies_to_relation(predicate: Column) -> Column:
        name = last_segment(extract_column_ref(predicate))
        return extract_column_ref(predicate).isin(
            name, concat_ws(".", relation["alias"], name)
        )

    def parse_bound(predicate: Column) -> Column:
        start_date = right(predicate, lit(10)).try_cast("date")
        return struct(
            last_segment(extract_column_ref(predicate)).alias("column_name"),
            start_date.alias("since"),
        )

    bounds = transform(F.filter(predicates, applies_to_relation), parse_bound)
    return struct(
        sql_text.qualify(relation["name"]).alias("table_id"), bounds.alias("bounds")
    )
