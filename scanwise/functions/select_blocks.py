"""Split a statement template into flat SELECT blocks.

Within a block, each subquery is replaced by the placeholder ``#n``, where ``n`` is its block number.
Inside other parentheses, spaces become tabs, or newlines at deeper nesting levels. Spaces therefore
separate only top-level tokens, so simple regexes can match a block's clauses and commas.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_distinct,
    array_join,
    array_prepend,
    array_remove,
    coalesce,
    concat,
    element_at,
    expr,
    flatten,
    get,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    size,
    split,
    struct,
    substr,
    substring_index,
    transform,
    translate,
    when,
)

from scanwise.functions.common import last_segment, let, extract_all
from scanwise.functions.sql_text import NAME, WRITE_PREFIX

# Keywords that can appear in an expression and are not column references.
EXPRESSION_KEYWORDS = (
    "all|and|as|asc|between|by|case|current|current_date|current_timestamp|desc|distinct|else|end"
    "|false|following|from|in|interval|is|like|not|null|or|order|partition|preceding|range|row|rows"
    "|then|true|unbounded|when"
)
# Keywords that can follow a table name and are not aliases.
JOIN_KEYWORDS = "cross|full|inner|join|left|natural|on|right|using"
# Unit arguments of date functions. These can also be column names.
_DATE_PARTS = "(?:micro|milli)?second|minute|hour|day|dayofweek|dayofyear|(?:iso)?week|month|quarter|(?:iso)?year"
_DATE_FUNCTION = (
    r"\b(?:(?:date|datetime|time|timestamp)_?(?:add|diff|part|sub|trunc)|last_day)\s\("
)
CLAUSE_END = r"(?= (?:where|group by|having|qualify|window|order by|limit) | *$)"

_REFERENCE = r"[a-z_][a-z0-9_.]*+|#\d++"
_EXPRESSION_REFERENCE = (
    rf"(?<!\S)(?<!\sas\s)(?<!extract\s\(\s)(?<!interval\s\?\s)(?!(?:{EXPRESSION_KEYWORDS})(?!\S))"
    rf"({_REFERENCE})(?!\S)(?!\s[(?])"
)
_ALIAS = (
    rf"(?: as|(?<=[\w)?])(?<!\b(?:{EXPRESSION_KEYWORDS})(?<!end|null))(?<!interval \?))"
    rf" (?!(?:{EXPRESSION_KEYWORDS})$)([^\s\d()?*+/|.#-][^\s().]*)$"
)
_LIST = r" \(\t[^ ]*\t\)"
_INPUT = rf"^({NAME}(?! \()|#\d++)(?: as)?(?: (?!(?:{JOIN_KEYWORDS})(?![^ ]))({NAME})({_LIST})?)?(?: using({_LIST}))?"
_CTE_DEFINITION = rf" (?:with(?: recursive)?|,) ({NAME})({_LIST})? as (#\d+)"
_INSERT = rf" insert({_LIST})? values \(\t([^ ]*)\t\)"
_STAR = rf"^((?:[\w.]+\.)?\*)(?: (?:except|exclude)({_LIST}))?$"

# Marker in a join key list meaning all columns common to both sides.
NATURAL_JOIN_MARKER = "*"
# Prefixed to an index to name a value that a statement assigns by position.
POSITION_MARKER = "@"


def flatten_blocks(template: Column) -> Column:
    """Return the statement's blocks in post-order, so the outermost block is last.

    Return null if a parenthesis is unclosed.
    """

    def consume_segment(state: Column, segment: Column) -> Column:
        stack = state["open"]
        completed_blocks = state["done"]
        segment_text = substr(segment, lit(2))
        stack_top = get(stack, 0)
        is_block = stack_top.rlike(
            r"^ (?:select|with|#\d+(?= (?:union|intersect|except|$))) "
        )
        replacement = when(
            is_block, concat(lit("#"), (size(completed_blocks) + 1).cast("string"))
        ).otherwise(concat(lit("("), translate(stack_top, " \t", "\t\n"), lit(")")))
        popped_stack = array_prepend(
            F.slice(stack, 3, size(stack)),
            concat(get(stack, 1), replacement, segment_text),
        )
        is_open_paren = segment.startswith("(")
        return struct(
            when(is_open_paren, array_prepend(stack, segment_text))
            .otherwise(popped_stack)
            .alias("open"),
            when(~is_open_paren & is_block, array_append(completed_blocks, stack_top))
            .otherwise(completed_blocks)
            .alias("done"),
        )

    def finish(state: Column) -> Column:
        outermost = get(state["open"], 0)
        is_balanced = (size(state["open"]) == 1) & outermost.isNotNull()
        return when(is_balanced, array_append(state["done"], outermost))

    normalized_template = regexp_replace(
        template, " is (?:not )?distinct from ", " <> "
    )
    segments = extract_all(concat(lit("("), normalized_template), r"[()][^()]*", 0)
    initial_state = expr(
        "struct(array()::array<string> AS open, array()::array<string> AS done)"
    )
    return aggregate(segments, initial_state, consume_segment, finish)


def blocks(template: Column) -> Column:
    """Apply ``flatten_blocks`` to a write statement, rewriting UPDATE or MERGE as a SELECT of the assigned values."""

    def rewrite_outermost(flat_blocks: Column) -> Column:
        return array_append(
            F.slice(flat_blocks, 1, size(flat_blocks) - 1),
            _rewrite_as_select(element_at(flat_blocks, -1)),
        )

    return let(flatten_blocks(template), rewrite_outermost)


def block_names(blocks: Column) -> Column:
    """Return ``(name, renames)`` per block: its CTE name and column aliases. Other blocks are named ``#n``."""

    def resolve_name(ctes: Column, index: Column) -> Column:
        placeholder = concat(lit("#"), (index + 1).cast("string"))
        definition = get(F.filter(ctes, lambda cte: cte.endswith(placeholder)), 0)
        name = coalesce(regexp_extract(definition, _CTE_DEFINITION, 1), placeholder)
        return struct(
            name.alias("name"),
            _parse_column_list(regexp_extract(definition, _CTE_DEFINITION, 2)).alias(
                "renames"
            ),
        )

    cte_definitions = extract_all(
        concat(lit(" "), array_join(blocks, " ")), _CTE_DEFINITION, 0
    )
    return let(
        cte_definitions,
        lambda ctes: transform(blocks, lambda _, index: resolve_name(ctes, index)),
    )


def split_set_operands(block: Column) -> Column:
    """Strip a block's WITH clause and split the rest before each UNION, INTERSECT and EXCEPT."""
    body = regexp_replace(block, _CTE_DEFINITION, "")
    return split(
        body, r"(?= (?:union|intersect|except)(?: all| distinct)? (?:select |#))"
    )


def extract_union_branches(block: Column) -> Column:
    """Return the SELECTs that contribute rows to a block. EXCEPT branches are skipped, as they only remove rows."""

    def to_select(operand: Column) -> Column:
        subquery_select = concat(
            lit("select * from "), regexp_substr(operand, lit(r"(?<= )#\d+"))
        )
        select = when(
            operand.contains(" select "),
            regexp_extract(operand, r"(?s) (select .*)", 1),
        )
        return when(~operand.startswith(" except "), coalesce(select, subquery_select))

    return F.filter(
        transform(split_set_operands(block), to_select),
        lambda select: select.isNotNull(),
    )


def items(select: Column) -> Column:
    """Parse the select list into ``(star, excluded, name, uses, units, computed)`` structs.

    For a wildcard, ``star`` is ``*`` or ``a.*`` and ``excluded`` lists the omitted columns. For other items,
    ``uses`` lists the column references and scalar subqueries, ``units`` lists those that may be date parts
    instead of columns, and ``computed`` is true unless the item is a single bare reference. A wildcard with
    any other modifier is returned as an item named ``*``.
    """

    def parse_item(item: Column) -> Column:
        alias = regexp_extract(item, _ALIAS, 1)
        expression = regexp_replace(item, _ALIAS, "")
        is_bare_reference = expression.rlike(rf"^(?:{_REFERENCE})$")
        has_wildcard_modifier = item.rlike(r"^(?:[\w.]+\.)?\* ")
        return struct(
            nullif(regexp_extract(item, _STAR, 1), lit("")).alias("star"),
            _parse_column_list(regexp_extract(item, _STAR, 2)).alias("excluded"),
            when(has_wildcard_modifier, "*")
            .when(alias != "", alias)
            .when(is_bare_reference, last_segment(expression))
            .alias("name"),
            when(has_wildcard_modifier, lit(["*.*"]))
            .otherwise(array_distinct(extract_all(expression, _EXPRESSION_REFERENCE)))
            .alias("uses"),
            extract_all(
                when(item.rlike(_DATE_FUNCTION), item).otherwise(""),
                rf"\b({_DATE_PARTS})\b",
            ).alias("units"),
            (~is_bare_reference).alias("computed"),
        )

    select_list = regexp_extract(
        select, rf"(?s)^select (?:distinct |all )?(.*?)(?: from |{CLAUSE_END})", 1
    )
    return transform(split(select_list, " , "), parse_item)


def extract_inputs(select: Column) -> Column:
    """Return ``(name, alias, renames, shared)`` for each relation in the FROM clause and each scalar subquery.

    ``renames`` holds the column aliases and ``shared`` holds the USING join keys, or ``NATURAL_JOIN_MARKER``
    for a natural join. Scalar subqueries have a null alias. The name is empty for inputs that are neither
    tables nor blocks, such as table functions.
    """

    def parse_input(
        entry: Column, previous_entry: Column, is_scalar: bool = False
    ) -> Column:
        name, alias, column_aliases, join_keys = (
            regexp_extract(entry, _INPUT, group) for group in (1, 2, 3, 4)
        )
        is_natural_join = previous_entry.rlike(
            r" natural(?: inner| left| right| full)?(?: outer)?$"
        )
        return struct(
            name.alias("name"),
            when(
                lit(not is_scalar),
                last_segment(when(alias != "", alias).otherwise(name)),
            ).alias("alias"),
            _parse_column_list(column_aliases).alias("renames"),
            when(is_natural_join, lit([NATURAL_JOIN_MARKER]))
            .otherwise(_parse_column_list(join_keys))
            .alias("shared"),
        )

    def parse_relations(entries: Column) -> Column:
        return transform(
            entries, lambda entry, index: parse_input(entry, get(entries, index - 1))
        )

    scalar_subqueries = extract_all(substring_index(select, " from ", 1), r"#\d+", 0)
    return concat(
        let(
            array_remove(split(from_clause(select), " (?:,|join) "), ""),
            parse_relations,
        ),
        transform(
            scalar_subqueries, lambda name: parse_input(name, lit(""), is_scalar=True)
        ),
    )


def from_clause(select: Column) -> Column:
    """Extract the body of the FROM clause, including joins and their conditions."""
    return regexp_extract(select, rf"(?s) from (.*?){CLAUSE_END}", 1)


def target_columns(template: Column) -> Column:
    """Extract the target table's explicit column list, or an empty array if there is none."""
    pattern = rf"{WRITE_PREFIX} {NAME} \(( {NAME}(?: , {NAME})*+) \)"
    return extract_all(regexp_extract(template, pattern, 1), r"[^ ,]+", 0)


def _parse_column_list(column_list: Column) -> Column:
    return extract_all(column_list, r"[^\s(),]+", 0)


def _rewrite_as_select(statement: Column) -> Column:
    """Strip the write prefix from the outermost block and rewrite assignments as ``value as column``."""
    set_clauses = extract_all(
        statement, r"(?s) set (.*?)(?= (?:from|where|when (?:not )?matched) |$)"
    )
    update_items = transform(
        flatten(transform(set_clauses, lambda clause: split(clause, " , "))),
        lambda assignment: when(assignment == "*", "* row").otherwise(
            regexp_replace(assignment, r"(?s)^(?:\S*\.)?(\S+) = (.*)", "$2 as $1")
        ),
    )

    def parse_insert(clause: Column) -> Column:
        names, values = (regexp_extract(clause, _INSERT, group) for group in (1, 2))

        def alias_value(value: Column, index: Column) -> Column:
            positional_name = concat(lit(POSITION_MARKER), index.cast("string"))
            return concat(
                value,
                lit(" as "),
                coalesce(get(_parse_column_list(names), index), positional_name),
            )

        return transform(split(values, "\t,\t"), alias_value)

    wildcard_items = transform(
        extract_all(statement, r" insert (row|\*)(?![^ ])"), lambda _: lit("* row")
    )
    select_items = concat(
        update_items,
        flatten(transform(extract_all(statement, _INSERT, 0), parse_insert)),
        wildcard_items,
    )
    relations = extract_all(
        statement,
        r"(?s)(?:^update|^merge into| using| from) (.*?)(?= (?:set|using|on|where) |$)",
    )
    rewritten_select = concat(
        lit(" select "),
        array_join(select_items, " , "),
        lit(" from "),
        array_join(relations, " , "),
    )
    return (
        when(statement.rlike("^(?:update|merge) "), rewritten_select)
        .when(statement.startswith("delete "), "")
        .otherwise(regexp_replace(statement, rf"{WRITE_PREFIX} {NAME}|^", " "))
    )
