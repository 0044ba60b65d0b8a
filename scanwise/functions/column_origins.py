"""Column-level lineage: resolve the output columns of a SELECT block from the columns of its inputs.

A column is ``(name, origins)``, and an origin is ``(table_id, column_name, computed)``. The wildcard column
``*`` represents all columns of a table whose schema is not in the catalog. An origin with a null table means
the source of the value cannot be determined from the SQL text and the catalog.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_position,
    array_remove,
    coalesce,
    concat,
    expr,
    flatten,
    get,
    lit,
    size,
    split,
    struct,
    substring_index,
    transform,
    when,
    zip_with,
)

from scanwise.functions.common import let
from scanwise.functions.select_blocks import NATURAL_JOIN_MARKER

COLUMNS_SCHEMA = "array<struct<name string, origins array<struct<table_id string, column_name string, computed boolean>>>>"


def table_column(table_id: Column, name: Column) -> Column:
    """Build a base table column with itself as origin. The origin is unknown if the table or name is null."""
    is_known = table_id.isNotNull() & name.isNotNull()
    origin = struct(
        when(is_known, table_id).alias("table_id"),
        when(is_known, name).alias("column_name"),
        lit(False).alias("computed"),
    )
    return _column_struct(name, array(origin))


def block_columns(branches: Column, column_aliases: Column) -> Column:
    """Resolve the columns of the UNION of ``branches``. Each has select ``items`` and ``inputs`` with ``columns``."""

    def resolve_branch(branch: Column) -> Column:
        inputs = transform(
            branch["inputs"],
            lambda rel: rel.withField(
                "columns", _rename_by_position(rel["columns"], rel["renames"])
            ),
        )
        return let(
            inputs,
            lambda rels: flatten(
                transform(branch["items"], lambda item: _item_columns(item, rels))
            ),
        )

    def union_columns(left: Column, right: Column) -> Column:
        return zip_with(left, right, lambda a, b: _merged(array_compact(array(a, b))))

    return let(
        aggregate(transform(branches, resolve_branch), _empty_columns(), union_columns),
        lambda c: _rename_by_position(c, column_aliases),
    )


def _item_columns(item: Column, inputs: Column) -> Column:
    def resolve_reference(reference: Column) -> Column:
        origins = _resolve_origins(
            reference, inputs, array_contains(item["units"], reference)
        )
        return _mark_computed(origins, item["computed"])

    qualifier = substring_index(substring_index(item["star"], ".", -2), ".", 1)
    wildcard_inputs = F.filter(
        inputs, lambda rel: rel["alias"].isNotNull() & qualifier.isin("*", rel["alias"])
    )
    expanded_columns = _exclude_columns(
        aggregate(wildcard_inputs, _empty_columns(), _merge_join_columns),
        item["excluded"],
    )
    single_column = _column_struct(
        item["name"], flatten(transform(item["uses"], resolve_reference))
    )
    return when(item["star"].isNotNull(), expanded_columns).otherwise(
        array(single_column)
    )


def _merge_join_columns(left: Column, right: Column) -> Column:
    """Return a join's output columns, with the shared join keys deduplicated and listed first."""
    all_columns = concat(left, right["columns"])
    common_names = array_remove(
        array_intersect(left["name"], right["columns"]["name"]), "*"
    )
    join_keys = when(
        (size(left) == 0) | array_contains(right["shared"], NATURAL_JOIN_MARKER),
        common_names,
    ).otherwise(right["shared"])

    def merge_join_key(name: Column) -> Column:
        return _column_struct(
            name,
            _find_origins_by_name(all_columns, name, lit(True), _unknown_origins()),
        )

    return let(
        join_keys,
        lambda names: concat(
            transform(names, merge_join_key), _exclude_columns(all_columns, names)
        ),
    )


def _resolve_origins(
    reference: Column, inputs: Column, may_be_date_part: Column
) -> Column:
    """Resolve the origins of a scalar subquery or a ``[[dataset.]table.]column[.field ...]`` reference."""
    segments = split(reference, r"\.")
    is_alias = transform(
        F.slice(segments, 1, size(segments) - 1),
        lambda s: array_contains(inputs["alias"], s),
    )

    def resolve_column(qualifier_count: Column) -> Column:
        qualifier = get(segments, qualifier_count - 1)
        candidate_inputs = F.filter(
            inputs, lambda rel: rel["alias"] == coalesce(qualifier, rel["alias"])
        )
        is_nested_field = size(segments) > qualifier_count + 1
        is_definite_column = ~may_be_date_part & (
            (qualifier_count > 0) | ~is_nested_field
        )
        default_origins = when(may_be_date_part, array()).otherwise(_unknown_origins())
        origins = _find_origins_by_name(
            flatten(candidate_inputs["columns"]),
            get(segments, qualifier_count),
            is_definite_column,
            default_origins,
        )
        return _mark_computed(origins, is_nested_field)

    subquery = F.filter(inputs, lambda rel: rel["relation"].endswith(reference))
    return when(
        reference.startswith("#"), flatten(flatten(subquery["columns"])["origins"])
    ).otherwise(let(array_position(is_alias, True).cast("int"), resolve_column))


def _find_origins_by_name(
    columns: Column, name: Column, allow_wildcard: Column, default_origins: Column
) -> Column:
    """Look up origins by column name, optionally falling back to the wildcard column if there is exactly one."""
    matches = F.filter(columns, lambda column: column["name"] == name)
    wildcards = F.filter(columns, lambda column: column["name"] == "*")

    def resolve_wildcard(origin: Column) -> Column:
        return table_column(
            when(origin["column_name"] == "*", origin["table_id"]), name
        )["origins"][0]

    return (
        when(size(matches) > 0, flatten(matches["origins"]))
        .when(
            allow_wildcard & (size(wildcards) == 1),
            transform(flatten(wildcards["origins"]), resolve_wildcard),
        )
        .otherwise(default_origins)
    )


def _rename_by_position(columns: Column, names: Column) -> Column:
    """Apply column aliases by position. An unexpanded wildcard makes positions, and therefore origins, unknown."""
    renamed_columns = transform(
        columns, lambda c, i: c.withField("name", coalesce(get(names, i), c["name"]))
    )
    unresolved_columns = transform(
        names, lambda name: _column_struct(name, _unknown_origins())
    )
    return when(
        (size(names) > 0) & array_contains(columns["name"], "*"), unresolved_columns
    ).otherwise(renamed_columns)


def _merged(columns: Column) -> Column:
    return _column_struct(
        columns[0]["name"], array_distinct(flatten(columns["origins"]))
    )


def _exclude_columns(columns: Column, names: Column) -> Column:
    return F.filter(
        columns,
        lambda column: ~array_contains(names, coalesce(column["name"], lit(""))),
    )


def _mark_computed(origins: Column, is_computed: Column) -> Column:
    return transform(
        origins,
        lambda origin: origin.withField("computed", origin["computed"] | is_computed),
    )


def _column_struct(name: Column, origins: Column) -> Column:
    return struct(name.alias("name"), origins.alias("origins"))


def _unknown_origins() -> Column:
    return expr(
        "array(struct(string(NULL) AS table_id, string(NULL) AS column_name, false AS computed))"
    )


def _empty_columns() -> Column:
    return array().cast(COLUMNS_SCHEMA)
