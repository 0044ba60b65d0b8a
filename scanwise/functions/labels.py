"""Parse job labels, which the query log stores as JSON object strings. Arguments are column names."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

_STRICT_JSON = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"


def is_json_object(json_col: str) -> Column:
    """Return whether the string is exactly one well-formed JSON object."""
    return expr(f"{_json_entries_sql(json_col, 'entries')} IS NOT NULL")


def parse_labels(json_col: str) -> Column:
    """Parse labels into a ``map<string, string>``, or null if the string is not a well-formed JSON object.

    Duplicate keys use their last value, null values are dropped, and non-string values are
    serialized as compact JSON.
    """
    deduplicated_entries = """
        filter(entries, (entry, index) ->
            entry.value IS NOT NULL AND array_position(entries.key, entry.key) = index + 1)"""
    return expr(
        f"map_from_entries({_json_entries_sql(json_col, deduplicated_entries)})"
    )


def format_labels(labels_col: str) -> Column:
    """Format a label map as ``key=value,key=value``, sorted by key."""
    entries = f"sort_array(map_entries({labels_col}))"
    return expr(
        f"array_join(transform({entries}, e -> concat(e.key, '=', e.value)), ',')"
    )


def _json_entries_sql(json_col: str, result_expr: str) -> str:
    """Build SQL that evaluates ``result_expr`` with ``entries`` bound to the object's entries in reverse order.

    ``from_json`` ignores trailing content after the first value. To detect it, the string is parsed inside
    an array, followed by its checksum, and is valid only if that checksum is the second element.
    """
    checksum = f"string(xxhash64({json_col}))"
    wrapped = f"""concat('[', {json_col}, ',{{"checksum":', {checksum}, '}}]')"""
    parsed = f"from_json({wrapped}, 'array<map<string, string>>', {_STRICT_JSON})"
    entries = f"if(get(objects, 1)['checksum'] = {checksum}, reverse(map_entries(objects[0])), NULL)"
    return f"transform(transform(array({parsed}), objects -> {entries}), entries -> {result_expr})[0]"
