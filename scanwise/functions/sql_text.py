"""Extract templates, statement types, tables, filters, joins and anti-patterns from SQL text.

``template`` normalizes a statement to tokens separated by single spaces, and the extraction functions
operate on that template. The rules are lexical rather than a full grammar, so they work on truncated
text and on any dialect. Repeated groups use possessive quantifiers so that the JVM can match text of
any length without recursion. ``str`` arguments are column names.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat_ws,
    expr,
    lit,
    lower,
    regexp_extract,
    regexp_substr,
    substring_index,
    transform,
    trim,
    when,
)

# A terminated string literal (capturing its opening quote), and a line or block comment.
STRING = r"(')[^']*+'(?:'[^']*+')*+"
COMMENT = r"--[^\n]*+|/\*(?s:.*?)\*/"

# A complete token that can be a table or column identifier.
NAME = r"[a-z_][a-z0-9_.]*+(?![^ ])"

# Ordered replacements that convert lowercased text to a template. Each pattern starts with a
# simple character class or a literal so that the regex engine can skip other text quickly.
_MASKING_RULES = (
    # Reduce each string literal to a single quote and strip comments.
    (rf"(?=['/-])(?:{STRING}|{COMMENT})", " $1 "),
    # Mask each quote, and each number that is not adjacent to an ASCII letter, digit or underscore.
    (r"['0123456789](?:(?<=')|(?<!\w.)\d*+(?:\.\d++)?(?!\w))", "?"),
)
_LAYOUT_RULES = (
    (r'["`;]', ""),
    (r"(?=[!=<>(),])(?:<=|>=|<>|!=|[=<>(),])", " $0 "),
    (r"\s+", " "),
    (r"in \( (?<!\win \( )[?, ]++\)", "in ( ? )"),
)

_STATEMENT_TYPES = {
    "QUERY": ("select", "with"),
    "DML": ("insert", "update", "delete", "merge"),
    "DDL": ("create", "alter", "drop", "truncate"),
}

WRITE_PREFIX = (
    r"^(?:insert into|update|delete from|merge into"
    r"|create (?:or replace )?(?:table|view)(?: if not exists(?![^ ]))?+)"
)
_FROM_LIST = rf" from(?= ({NAME}(?:(?: as)?(?: {NAME})? , {NAME})*+))"
_EXTRACT_FROM = r" extract \( ([^ ]++) from(?![^ ])"
_FROM_ITEM_NAME = r"(?:^|, )([^ ]+)"
_AFTER_JOIN = rf" join(?= ({NAME}))"
_AFTER_USING = rf" using(?= ({NAME}))"
_CTE_NAME = rf" (?:with|,) ({NAME}) as \("
_COMPARISON = (
    rf" ({NAME} (?:=|<=|>=|<|>|between|like|in(?= \()))"
    r"(?=(?:(?<= in) \()? (?:date |timestamp )?-?\?(?![^ ]))"
)
_EQUALITY = rf" (?=({NAME} = {NAME}))"
_SELECT_STAR = r"select (?<!\wselect )(?:distinct )?(?:\w++\.)?\*"
_TRIGRAM = r" (?=([^ ]++ [^ ]++ [^ ]++))"


def template(text: str) -> Column:
    """Normalize a statement: strip comments, replace literals with ``?``, and standardize case and whitespace.

    IN lists of any length collapse to ``in ( ? )``, so executions of the same query shape share a template.
    """
    return trim(
        expr(_apply_replacements(_lowercase_sql(text), _MASKING_RULES + _LAYOUT_RULES))
    )


def mask(text: str) -> Column:
    """Apply the first stage of ``template``: lowercase, strip comments and replace literals with ``?``."""
    return expr(_apply_replacements(_lowercase_sql(text), _MASKING_RULES))


def normalize_layout(masked: str) -> Column:
    """Apply the second stage of ``template``: normalize whitespace, remove quoting and collapse IN lists."""
    return trim(expr(_apply_replacements(masked, _LAYOUT_RULES)))


def dated_template(text: str) -> Column:
    """Like ``template``, but keep numbers and reduce each string literal to ``'`` plus its leading date, if any."""
    dated_pattern = rf"(?=['/-])(?:(?='(\d{{4}}-\d\d-\d\d)?){STRING}|{COMMENT})"
    return trim(
        expr(
            _apply_replacements(
                _lowercase_sql(text), [(dated_pattern, " $2$1 "), *_LAYOUT_RULES]
            )
        )
    )


def has_unclosed_comment(text: str) -> Column:
    """Check whether a ``/*`` follows the last ``*/``. Matching ``COMMENT`` on such text takes quadratic time."""
    return substring_index(text, "*/", -1).contains("/*")


def opening(text: str) -> Column:
    """Return a cheap substitute for the template that has the same ``keyword`` and ``kind``.

    No rule can change a plain leading word, so the full template is computed only for text without one.
    """
    first_word = regexp_substr(text, lit(r"\A\s*+[A-Za-z]++\s"))
    return coalesce(lower(first_word), template(text))


def may_write(text: str) -> Column:
    """Return false if the raw text is clearly a query, for which ``table_written`` would return null."""
    return ~col(text).rlike(r"(?i)\A[\s(]*+(?:select|with)")


def keyword(template: str = "template") -> Column:
    """Return the first word of a template, or null if there is none."""
    return expr(f"regexp_substr({template}, '[a-z]+')")


def kind(template: str = "template") -> Column:
    """Classify a template as QUERY, DML, DDL or OTHER by its first word."""
    map_entries = ", ".join(
        f"'{word}', '{name}'"
        for name, words in _STATEMENT_TYPES.items()
        for word in words
    )
    return expr(
        f"coalesce(map({map_entries})[regexp_extract({template}, '[a-z]+', 0)], 'OTHER')"
    )


def tables_read(
    template: str = "template", default_dataset: str = "default_dataset"
) -> Column:
    """Return the distinct IDs of the tables after FROM, JOIN and USING, excluding CTE names."""
    padded = _left_pad_sql(template)
    without_extract = (
        f"regexp_replace({padded}, {_quoted(_EXTRACT_FROM)}, ' extract ( $1 ?')"
    )
    from_tables = _all(
        f"array_join({_all(without_extract, _FROM_LIST)}, ' , ')", _FROM_ITEM_NAME
    )
    table_refs = f"concat({from_tables}, {_all(padded, _AFTER_JOIN)}, {_all(padded, _AFTER_USING)})"
    cte_names = f"if(contains({template}, ' as ('), {_all(padded, _CTE_NAME)}, array())"
    table_names = expr(f"array_except({table_refs}, {cte_names})")
    return array_distinct(
        transform(table_names, lambda name: qualify(name, default_dataset))
    )


def table_written(
    template: str = "template", default_dataset: str = "default_dataset"
) -> Column:
    """Return the ID of the table that a statement inserts into, modifies or creates, or null if there is none."""
    name = regexp_extract(template, rf"{WRITE_PREFIX} ({NAME})", 1)
    return when(name != "", qualify(name, default_dataset))


def qualify(name: Column, default_dataset: str = "default_dataset") -> Column:
    """Resolve a name to a table ID: keep its last two segments, or prepend the default dataset if unqualified."""
    return when(name.contains("."), substring_index(name, ".", -2)).otherwise(
        concat_ws(".", default_dataset, name)
    )


def comparisons(template: str = "template") -> Column:
    """Return distinct ``(column_name, op)`` pairs for comparisons with a literal; op is EQ, RANGE, IN or LIKE."""
    op = """
        CASE substring_index(found, ' ', -1)
            WHEN '=' THEN 'EQ' WHEN 'in' THEN 'IN' WHEN 'like' THEN 'LIKE' ELSE 'RANGE' END"""
    return _extract_distinct_pairs(
        template, _COMPARISON, column_name=_column_name_sql(1), op=op
    )


def equalities(template: str = "template") -> Column:
    """Return distinct ``(one, other)`` column name pairs from column-to-column equality predicates."""
    return _extract_distinct_pairs(
        template, _EQUALITY, one=_column_name_sql(1), other=_column_name_sql(-1)
    )


def column_names(template: str = "template") -> Column:
    """Return candidate column names: the last segment of every identifier in a template."""
    return expr(
        _distinct_matches_sql(template, f" ({NAME})", "substring_index(found, '.', -1)")
    )


def hash_token_trigrams(template: str = "template") -> Column:
    """Return the distinct 64-bit hashes of a template's token trigrams."""
    return expr(_distinct_matches_sql(template, _TRIGRAM, "xxhash64(found)"))


def selects_star(template: str = "template") -> Column:
    """Check whether a statement uses ``SELECT *`` anywhere; ``count(*)`` does not match."""
    return col(template).rlike(_SELECT_STAR)


def anti_patterns(template: str = "template") -> Column:
    """Return the sorted names of the anti-patterns in a statement."""
    after_last_parenthesis = f"substring_index({template}, ')', -1)"
    conditions = {
        "CROSS_JOIN": f"contains({template}, ' cross join ')",
        "NO_FILTER": f"contains({template}, ' from ') AND NOT contains({template}, ' where ')",
        "SELECT_STAR": f"{template} RLIKE {_quoted(_SELECT_STAR)}",
        "SORT_WITHOUT_LIMIT": f"contains({after_last_parenthesis}, ' order by ')"
        f" AND NOT contains({template}, ' limit ')",
    }
    checks_sql = ", ".join(
        f"if({condition}, '{name}', '')" for name, condition in conditions.items()
    )
    return expr(f"array_remove(array({checks_sql}), '')")


def subqueries(template: str = "template") -> Column:
    """Return the distinct texts of all complete ``( select ... )`` subqueries, at any nesting depth.

    The template is split before each parenthesis, and a stack matches opening and closing parentheses.
    """
    stack_top = "get(state.open, 0)"
    subquery_text = f"trim(substr(array_join(slice(pieces, {stack_top}, place - {stack_top}), ''), 2))"
    aggregate_sql = f"""
        aggregate(
            sequence(2, size(pieces)),
            struct(array()::array<int> AS open, array()::array<string> AS found),
            (state, place) -> if(
                startswith(element_at(pieces, place), '('),
                struct(array_prepend(state.open, place) AS open, state.found AS found),
                struct(
                    slice(state.open, 2, size(state.open)) AS open,
                    if(startswith(element_at(pieces, {stack_top}), '( select '),
                       array_append(state.found, {subquery_text}), state.found) AS found))).found"""
    subqueries_sql = f"transform(array(split({_left_pad_sql(template)}, '(?=[()])')), pieces -> {aggregate_sql})[0]"
    return expr(
        f"if(contains({template}, '( select '), array_distinct({subqueries_sql}), array())"
    )


def _lowercase_sql(text: str) -> str:
    """Build SQL that lowercases the text and escapes each unclosed ``/*`` to avoid scanning for its terminator.

    The escape inserts a semicolon between the two characters, which the layout rules later remove.
    """
    tail = f"substring_index({text}, '*/', -1)"
    escaped = f"concat(left({text}, length({text}) - length({tail})), replace({tail}, '/*', '/;*'))"
    return f"lower(if(contains({text}, '/*') AND contains({tail}, '/*'), {escaped}, {text}))"


def _apply_replacements(text: str, rules: Sequence[tuple[str, str]]) -> str:
    for pattern, replacement in rules:
        text = f"regexp_replace({text}, {_quoted(pattern)}, {_quoted(replacement)})"
    return text


def _distinct_matches_sql(template: str, pattern: str, result_expr: str) -> str:
    """Build SQL for the distinct values of ``result_expr``, where ``found`` is the text captured by each match."""
    return f"array_distinct(transform({_all(_left_pad_sql(template), pattern)}, found -> {result_expr}))"


def _extract_distinct_pairs(template: str, pattern: str, **fields: str) -> Column:
    """Extract distinct two-field structs using ``_distinct_matches_sql``.

    Pairs are deduplicated as strings first, because Spark hashes strings but compares structs pairwise.
    """
    first, second = fields
    pair_strings = _distinct_matches_sql(
        template, pattern, f"concat_ws(' ', {fields[first]}, {fields[second]})"
    )
    pair_struct = f"struct(substring_index(pair, ' ', 1) AS {first}, substring_index(pair, ' ', -1) AS {second})"
    return expr(f"transform({pair_strings}, pair -> {pair_struct})")


def _column_name_sql(end: int) -> str:
    """Build SQL for the last segment of the first (1) or last (-1) token of ``found``."""
    return f"substring_index(substring_index(found, ' ', {end}), '.', -1)"


def _all(text: str, pattern: str) -> str:
    return f"regexp_extract_all({text}, {_quoted(pattern)}, 1)"


def _left_pad_sql(template: str) -> str:
    """Build SQL that prepends a space to the template, treating null as an empty template."""
    return f"concat_ws('', ' ', {template})"


def _quoted(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
