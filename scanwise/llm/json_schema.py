"""Compile a JSON Schema into a column expression over a variant, so that validation stays in the JVM."""

import json
import operator
from collections.abc import Iterable, Mapping
from decimal import Decimal
from functools import partial, reduce
from urllib.parse import unquote

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    forall,
    get,
    length,
    lit,
    map_contains_key,
    map_filter,
    map_values,
    parse_json,
    schema_of_variant,
    size,
    to_json,
    transform,
    try_variant_get,
    when,
)

Schema = Mapping[str, object] | bool

# Maps each JSON type to a regex matching the prefix of its schema_of_variant output.
_TYPES = {
    "null": "^VOID",
    "boolean": "^BOOLEAN",
    "number": "^(BIGINT|DECIMAL|DOUBLE)",
    "string": "^STRING",
    "array": "^ARRAY",
    "object": "^OBJECT",
}
# Maps each keyword to the JSON type it applies to and the operator that compares the value or size to the bound.
_BOUNDS = {
    "minimum": ("number", operator.ge),
    "maximum": ("number", operator.le),
    "exclusiveMinimum": ("number", operator.gt),
    "exclusiveMaximum": ("number", operator.lt),
    "minLength": ("string", operator.ge),
    "maxLength": ("string", operator.le),
    "minItems": ("array", operator.ge),
    "maxItems": ("array", operator.le),
    "minProperties": ("object", operator.ge),
    "maxProperties": ("object", operator.le),
}
# Keywords that add no constraint on their own: annotations, and subschemas applied by another keyword.
_IGNORED_KEYWORDS = frozenset(
    "$schema $comment title description default examples format deprecated readOnly writeOnly discriminator "
    "$defs definitions then else".split()
)


def conforms(value: Column, schema: Schema) -> Column:
    """Return a boolean column indicating whether a non-null variant is valid against ``schema``.

    Unsupported constructs raise an error instead of passing silently: unknown keywords, and external or
    recursive ``$ref`` targets.
    """
    return _conforms((schema,), value, schema)


def has_type(value: Column, json_type: str) -> Column:
    """Return a boolean column indicating whether a variant has the given JSON type."""
    if json_type == "integer":
        return when(
            has_type(value, "number"), _try_cast_variant(value, "double") % 1 == 0
        ).otherwise(False)
    return schema_of_variant(value).rlike(_TYPES[json_type])


def _conforms(trail: tuple[Schema, ...], value: Column, schema: Schema) -> Column:
    """Compile a subschema. ``trail`` holds the root schema, then each ``$ref`` target followed to reach it."""
    if isinstance(schema, bool):
        return lit(schema)
    return _all_of(
        _check_keyword(trail, value, keyword, schema)
        for keyword in schema
        if keyword not in _IGNORED_KEYWORDS
    )


def _check_keyword(
    trail: tuple[Schema, ...], value: Column, keyword: str, schema: Mapping
) -> Column:
    rule = schema[keyword]
    is_valid = partial(_conforms, trail)
    fields, items, text = (
        _try_cast_variant(value, dtype)
        for dtype in ("map<string, variant>", "array<variant>", "string")
    )

    def check_if_type(json_type: str, condition: Column) -> Column:
        return when(has_type(value, json_type), condition).otherwise(True)

    match keyword:
        case "type":
            return _any_of(
                has_type(value, json_type)
                for json_type in ([rule] if isinstance(rule, str) else rule)
            )
        case "enum" | "const":
            allowed = (
                parse_json(lit(json.dumps(option)))
                for option in (rule if keyword == "enum" else [rule])
            )
            return _any_of(to_json(value) == to_json(option) for option in allowed)
        case "$ref":
            target = _resolve_ref(trail, rule)
            return _conforms((*trail, target), value, target)
        case "anyOf":
            return _any_of(is_valid(value, subschema) for subschema in rule)
        case "allOf":
            return _all_of(is_valid(value, subschema) for subschema in rule)
        case "oneOf":
            return (
                sum(
                    (is_valid(value, subschema).cast("int") for subschema in rule),
                    lit(0),
                )
                == 1
            )
        case "not":
            return ~is_valid(value, rule)
        case "if":
            then_check, else_check = (
                is_valid(value, schema.get(branch, True)) for branch in ("then", "else")
            )
            return when(is_valid(value, rule), then_check).otherwise(else_check)
        case "multipleOf":
            # Use decimal arithmetic so that 0.3 is a multiple of 0.1; fall back to double on overflow.
            remainder = _try_cast_variant(value, "decimal(38, 18)") % Decimal(str(rule))
            return check_if_type(
                "number",
                coalesce(
                    remainder == 0, _try_cast_variant(value, "double") % rule == 0
                ),
            )
        case "pattern":
            return check_if_type("string", text.rlike(rule))
        case "prefixItems":
            checks = (
                (size(items) <= i) | is_valid(get(items, i), subschema)
                for i, subschema in enumerate(rule)
            )
            return check_if_type("array", _all_of(checks))
        case "items":
            remaining = (
                F.slice(items, len(schema["prefixItems"]) + 1, size(items))
                if "prefixItems" in schema
                else items
            )
            return check_if_type(
                "array", forall(remaining, lambda item: is_valid(item, rule))
            )
        case "uniqueItems":
            distinct_items = array_distinct(
                transform(items, lambda item: to_json(item))
            )
            return check_if_type(
                "array", lit(not rule) | (size(distinct_items) == size(items))
            )
        case "required":
            return check_if_type(
                "object", _all_of(map_contains_key(fields, name) for name in rule)
            )
        case "properties":
            checks = (
                ~map_contains_key(fields, name) | is_valid(fields[name], rule[name])
                for name in rule
            )
            return check_if_type("object", _all_of(checks))
        case "additionalProperties":
            extra_fields = map_filter(
                fields, lambda name, _: ~name.isin(list(schema.get("properties", ())))
            )
            return check_if_type(
                "object",
                forall(map_values(extra_fields), lambda field: is_valid(field, rule)),
            )
        case _ if keyword in _BOUNDS:
            json_type, compare = _BOUNDS[keyword]
            operands_by_type = {
                "number": _try_cast_variant(value, "double"),
                "string": length(text),
                "array": size(items),
                "object": size(fields),
            }
            return check_if_type(json_type, compare(operands_by_type[json_type], rule))
    raise ValueError(f"the JSON Schema keyword {keyword!r} is not supported")


def _resolve_ref(trail: tuple[Schema, ...], reference: str) -> Schema:
    document, *segments = unquote(reference).split("/")
    target = trail[0] if document == "#" else None
    for segment in segments:
        members = (
            {str(i): item for i, item in enumerate(target)}
            if isinstance(target, list)
            else target
        )
        target = (
            members.get(segment.replace("~1", "/").replace("~0", "~"))
            if isinstance(members, Mapping)
            else None
        )
    if not isinstance(target, Mapping | bool):
        raise ValueError(f"the reference {reference!r} names no part of its schema")
    if any(target is visited for visited in trail):
        raise ValueError(f"the recursive reference {reference!r} is not supported")
    return target


def _try_cast_variant(value: Column, data_type: str) -> Column:
    return try_variant_get(value, "$", data_type)


def _all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, lit(True))


def _any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, lit(False))
