"""Propose cheaper SQL rewrites for inefficient statements.

Each rewrite starts from the SQL of the statement's first successful job, literals included, so it can be
run as is. During rewriting, all quoted text except simple identifiers is hex-encoded so the regexes
cannot match inside it. A rewrite is skipped unless it is known to be safe.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_intersect,
    array_join,
    array_max,
    array_position,
    array_remove,
    array_size,
    arrays_overlap,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    expr,
    flatten,
    forall,
    get,
    inline,
    lit,
    min_by,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    rlike,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    zip_with,
)

from scanwise.functions import select_blocks, sql_text
from scanwise.functions.common import (
    with_pushdown_barrier,
    let,
    extract_all,
    true_condition_names,
    succeeded,
    sum_or_zero,
)
from scanwise.operators.recommend import is_temporal
from scanwise.operators.scale.joins import join_dimension
from scanwise.operators.statements import (
    named_columns,
    statement_id,
    with_templates,
    with_tables_read,
)
from scanwise.sources.scratch import materialize, materialize_all

_QUOTED_OR_COMMENT = f"""{sql_text.STRING}|"[^"]*+"|`[^`]*+`|{sql_text.COMMENT}"""
_QUOTED_NAME = r"""^["`][\w.]++["`]\z"""
_KEYWORDS = f"{select_blocks.EXPRESSION_KEYWORDS}|{select_blocks.JOIN_KEYWORDS}|select|where|group|having|limit"

# Matched against templates: any star in a select list, and a lone star over a single named table.
_ANY_STAR = r"(?:\bselect|\bdistinct|,) (?:\w+\.)?\*"
_SINGLE_TABLE_STAR = (
    rf"select (?:distinct )?(?:\w+\.)?\* from ({sql_text.NAME})(?: as)?(?: {sql_text.NAME})??"
    r"(?: (?:where|group|order|limit|union|intersect|except|\))(?![^ ])|$)"
)
_INNER_STAR = r"\b(?:(?:with \w+|, \w+) as|from|join) \( select (?:\w+\.)?\*"
_OUTER_STAR = r"^select (?:\w+\.)?\*"
# Constructs whose result depends on which columns the star expands to, or on their order.
_NEEDS_EVERY_COLUMN = (
    r"distinct (?:\w+\.)?\*| (?:union|intersect|except|natural) "
    r"|\* from .* (?:group|order) by (?:[^()]* , )?\?(?: [^()]*)? \)"
    r"|^select (?:\w+\.)?\* .* (?:group|order) by (?:[^()]* , )?\?"
)
_TRUNCATED_END = r"(?:[,.=<>]| (?:select|from|join|on|where|and|or|not|in|like|between|group|order|by|as))$"
_COLUMN_LIST = (
    rf" (?!(?:{_KEYWORDS}) )\w++ \( \w++(?: , \w++)*+ \) as \("
    rf"|(?:\)| (?:from|join) [\w.]++)(?: as)? (?!(?:{_KEYWORDS}|over|values) )\w++ \( \w++(?: , \w++)*+ \)"
)

# Matched against SQL text: a simple list of sort keys, and the boundaries of a complete predicate.
_SORT_KEY = r"""[\w.`"]++(?:\s++(?:asc|desc)\b)?+(?:\s++nulls\s++(?:first|last))?+"""
_TRAILING_ORDER_BY = (
    rf"(?i)(?<!\s)\s++order\s++by\s++{_SORT_KEY}(?:\s*+,\s*+{_SORT_KEY})*+\z"
)
_CONDITION_START = r"(?i)(\b(?:where|on|and|or|not)[\s(]++)"
_CONDITION_END = r"(?=\s*+(?:\z|\)|(?:and|or|group|having|order|limit|union|intersect|except|when|then|where)\b))"

# A hex-encoded date literal, and the range predicates that replace ``DATE(column) <op> literal``.
_DATE_LITERAL = r"(?:date\s*)?('27(?:3\d){4}2D3\d3\d2D3\d3\d27')"
_PLUS_ONE_DAY = (
    " + INTERVAL '273127' DAY"  # '1', hex-encoded like every other string literal
)
_DATE_FILTER_REWRITES = (
    (
        rf"between\s+{_DATE_LITERAL}\s+and\s+{_DATE_LITERAL}",
        f"($2 >= DATE $3 AND $2 < DATE $4{_PLUS_ONE_DAY})",
    ),
    (rf"=\s*{_DATE_LITERAL}", f"($2 >= DATE $3 AND $2 < DATE $3{_PLUS_ONE_DAY})"),
    (rf">=\s*{_DATE_LITERAL}", "$2 >= DATE $3"),
    (rf">\s*{_DATE_LITERAL}", f"$2 >= DATE $3{_PLUS_ONE_DAY}"),
    (rf"<=\s*{_DATE_LITERAL}", f"$2 < DATE $3{_PLUS_ONE_DAY}"),
    (rf"<\s*{_DATE_LITERAL}", "$2 < DATE $3"),
)


def rewrite_statements(jobs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return one proposed rewrite for each statement that can be improved.

    ``changes`` lists the rewrites applied:

    NAMED_COLUMNS     Expands a star over one table: in a subquery, to the columns the statement uses;
                      at the top level, to the columns any query on the table uses; and to all
                      columns where the result depends on them.
    PARTITION_FILTER  Unwraps ``DATE(column)`` on a partition column to enable partition pruning.
    NO_SORT           Drops a trailing ORDER BY that has no limit.

    ``effect`` is SAME_RESULT, SAME_ROWS (order not guaranteed) or FEWER_COLUMNS.
    """
    statements = (
        with_templates(jobs.filter(succeeded() & col("query_text").isNotNull()))
        .groupBy(statement_id(), "default_dataset", "fingerprint", "template", "kind")
        .agg(
            F.min("job_id").alias("example_job_id"),
            count("*").alias("runs"),
            sum_or_zero("bytes_scanned").alias("evidence_bytes"),
            min_by("query_text", "job_id").alias("original_text"),
        )
    )
    examples, catalog = materialize_all(with_tables_read(statements), catalog)
    rewritten = (
        examples.filter(
            _is_rewrite_candidate() & ~sql_text.has_unclosed_comment("original_text")
        )
        .join(_collect_table_metadata(examples, catalog), "statement_id", "left")
        .withColumn(
            "hidden", with_pushdown_barrier(_encode_quoted_text(col("original_text")))
        )
        .withColumn("template", with_pushdown_barrier(sql_text.template("hidden")))
        .filter(_is_single_complete_statement(col("hidden")))
        .withColumn("star_columns", with_pushdown_barrier(_star_columns()))
        .withColumn("named", with_pushdown_barrier(_expand_star(col("hidden"))))
        .withColumn(
            "filtered", with_pushdown_barrier(_rewrite_partition_filters(col("named")))
        )
        .withColumn(
            "unsorted", with_pushdown_barrier(_drop_trailing_order_by(col("filtered")))
        )
    )
    sort_dropped = col("unsorted") != col("filtered")
    changes = true_condition_names(
        {
            "NAMED_COLUMNS": col("named") != col("hidden"),
            "PARTITION_FILTER": col("filtered") != col("named"),
            "NO_SORT": sort_dropped,
        }
    )
    columns_pruned = array_size("star_columns") < array_size("columns")
    effect = (
        when(columns_pruned & ~col("template").rlike(_INNER_STAR), "FEWER_COLUMNS")
        .when(sort_dropped & (col("kind") == "QUERY"), "SAME_ROWS")
        .otherwise("SAME_RESULT")
    )
    return rewritten.filter(col("unsorted") != col("hidden")).select(
        "default_dataset",
        "fingerprint",
        "example_job_id",
        "runs",
        "evidence_bytes",
        array_join(changes, ",").alias("changes"),
        effect.alias("effect"),
        "original_text",
        _decode_quoted_text(col("unsorted")).alias("proposed_text"),
    )


def _is_rewrite_candidate() -> Column:
    return col("template").rlike(rf"{_ANY_STAR}| order by |\bdate \(")


def _collect_table_metadata(examples: DataFrame, catalog: DataFrame) -> DataFrame:
    """Collect the ``columns`` of each statement's input tables; ``described`` counts tables with a full schema."""
    reads = examples.withColumn("table_id", explode("tables_read"))
    referenced_columns = named_columns(
        examples.filter("kind = 'QUERY'"), catalog
    ).withColumn("is_named", lit(True))
    column_metadata = struct(
        "ordinal",
        "column_name",
        "data_type",
        expr("is_named IS true AS is_named"),
        expr("column_name <=> partition_column AS is_partition"),
    )
    table_schemas = (
        catalog.select("table_id", "partition_column", inline("columns"))
        .join(referenced_columns, ["table_id", "column_name"], "left")
        .groupBy("table_id")
        .agg(sort_array(collect_list(column_metadata)).alias("columns"))
    )
    candidate_reads = reads.filter(_is_rewrite_candidate()).select(
        "statement_id", "table_id"
    )
    return (
        join_dimension(candidate_reads, materialize(table_schemas), ["table_id"])
        .groupBy("statement_id")
        .agg(
            flatten(collect_list("columns")).alias("columns"),
            count_if(size("columns") == array_max("columns.ordinal")).alias(
                "described"
            ),
        )
    )


def _encode_quoted_text(text: Column) -> Column:
    """Hex-encode quoted text except simple identifiers, and strip comments and any trailing semicolon."""

    def encode_segment(code: Column, token: Column) -> Column:
        encoded = concat(lit("'"), F.hex(token), lit("'"))
        is_identifier = token.rlike(_QUOTED_NAME)
        is_quoted = token.rlike("^['\"`]")
        return concat(
            code, when(is_identifier, token).when(is_quoted, encoded).otherwise(" ")
        )

    segments = zip_with(
        split(text, _QUOTED_OR_COMMENT),
        extract_all(text, _QUOTED_OR_COMMENT, 0),
        encode_segment,
    )
    return btrim(array_join(segments, ""), lit(" \t\r\n;"))


def _decode_quoted_text(text: Column) -> Column:
    def decode_segment(segment: Column, index: Column) -> Column:
        return when(index % 2 == 1, unhex(segment).cast("string")).otherwise(segment)

    return array_join(transform(split(text, "'"), decode_segment), "")


def _is_single_complete_statement(encoded_text: Column) -> Column:
    """Return false if the SQL is visibly truncated, has multiple statements, or parses differently by dialect."""

    def count_matches(pattern: str) -> Column:
        return regexp_count(encoded_text, lit(pattern))

    return (
        (count_matches("'") % 2 == 0)
        & (count_matches("`") % 2 == 0)
        & (count_matches(r"\(") == count_matches(r"\)"))
        & (count_matches('"') % 2 == 0)
        & ~encoded_text.rlike(r"/\*|[;#$]")
        & ~col("original_text").rlike(r"""\\['"]""")
        & ~col("template").rlike(_TRUNCATED_END)
    )


def _star_columns() -> Column:
    """Return the columns that replace the statement's only star, or null if it should not be expanded."""
    template = col("template")
    star_table = sql_text.qualify(regexp_extract(template, _SINGLE_TABLE_STAR, 1))
    is_replaceable = (
        (regexp_count(template, lit(_ANY_STAR)) == 1)
        & (col("tables_read") == array(star_table))
        & (size("columns") == array_max("columns.ordinal"))
        & forall("columns.column_name", lambda name: name.rlike(r"\A[a-z_]\w*\z"))
    )
    all_columns = col("columns.column_name")
    required_columns = (
        when(template.rlike(f"{_NEEDS_EVERY_COLUMN}|{_COLUMN_LIST}"), all_columns)
        .when(
            template.rlike(_INNER_STAR)
            & let(select_blocks.flatten_blocks(template), _is_used_as_row),
            all_columns,
        )
        .when(
            template.rlike(_INNER_STAR),
            array_intersect(all_columns, sql_text.column_names()),
        )
        .when(
            template.rlike(_OUTER_STAR),
            F.filter("columns", lambda c: c["is_named"])["column_name"],
        )
        .otherwise(all_columns)
    )
    return when(
        is_replaceable,
        when(size(required_columns) > 0, required_columns).otherwise(all_columns),
    )


def _is_used_as_row(blocks: Column) -> Column:
    """Return whether the star subquery's name or alias is used as a whole-row reference, as in ``to_json(s)``."""
    block_index = (
        array_position(
            transform(blocks, lambda block: block.rlike(_ANY_STAR)), True
        ).cast("int")
        - 1
    )
    block_name = get(select_blocks.block_names(blocks), block_index)["name"]
    binding_pattern = concat(
        lit(r"(?<!\S)(?:(?:from|join) \Q"),
        block_name,
        lit(rf"\E(?!\S)(?: as)?(?: (?!(?:{_KEYWORDS}) )(\w++))?|\Q"),
        block_name,
        lit(r"\E as #)"),
    )
    text = array_join(blocks, " ; ")
    names = array_append(
        array_remove(regexp_extract_all(text, binding_pattern, 1), ""), block_name
    )
    return coalesce(
        arrays_overlap(
            names, split(regexp_replace(text, binding_pattern, lit("")), r"\s")
        ),
        lit(True),
    )


def _expand_star(text: Column) -> Column:
    replacement = concat(lit("$1 "), array_join("star_columns", ", "))
    star_pattern = r"(?i)\b(select(?:\s+distinct)?)\s+(?:[\w`]+\.)?\*"
    return coalesce(regexp_replace(text, lit(star_pattern), replacement), text)


def _is_unambiguous_column(name: Column) -> Column:
    """Return whether ``name``, however qualified, can only resolve to the one table known to have that column."""
    template = col("template")
    alias_pattern = concat(
        lit(rf"(?:[)?]| as| end| null| (?!(?:{_KEYWORDS}) )[\w.]++) "),
        name,
        lit("(?![^ ])"),
    )
    qualifiers = regexp_extract_all(
        template, concat(lit(r"(\w+)\."), name, lit("(?![^ ])")), 1
    )
    return (
        ((size("tables_read") == 1) | (col("described") == size("tables_read")))
        & (
            size(
                F.filter("columns.column_name", lambda column_name: column_name == name)
            )
            == 1
        )
        & ~arrays_overlap(qualifiers, col("columns.column_name"))
        & ~rlike(template, alias_pattern)
        & ~template.rlike(_COLUMN_LIST)
    )


def _rewrite_partition_filters(text: Column) -> Column:
    def unwrap_date_calls(current_text: Column, column: Column) -> Column:
        name = column["column_name"]
        call_pattern = concat(
            lit(r"(?i)\bdate\s*\(\s*((?:[\w`]+\.)*`?"), name, lit(r"`?)\s*\)")
        )
        predicate_prefix = concat(lit(_CONDITION_START), call_pattern)
        range_text = current_text
        for comparison, replacement in _DATE_FILTER_REWRITES:
            pattern = concat(predicate_prefix, lit(rf"\s*{comparison}{_CONDITION_END}"))
            range_text = regexp_replace(range_text, pattern, lit(f"$1{replacement}"))
        unwrapped_text = regexp_replace(current_text, predicate_prefix, lit("$1$2"))

        def apply_if_safe(candidate_text: Column) -> Column:
            # If the statement groups by DATE(column), a predicate on the bare column may be invalid.
            groups_by_call = col("template").contains(" group by ") & rlike(
                candidate_text, call_pattern
            )
            return when(
                _is_unambiguous_column(name) & ~groups_by_call, candidate_text
            ).otherwise(current_text)

        return let(
            when(column["data_type"] == "date", unwrapped_text).otherwise(range_text),
            apply_if_safe,
        )

    partition_columns = F.filter(
        "columns",
        lambda c: c["is_partition"]
        & is_temporal(c["data_type"])
        & c["column_name"].rlike(r"^\w+$"),
    )
    rewritten_text = aggregate(partition_columns, text, unwrap_date_calls)
    return coalesce(when(col("template").contains("date ( "), rewritten_text), text)


def _drop_trailing_order_by(text: Column) -> Column:
    is_order_sensitive = col("template").rlike(
        " (?:limit|offset|fetch|top|distinct on) |^(?:update|delete) "
    )
    return when(is_order_sensitive, text).otherwise(
        regexp_replace(text, _TRAILING_ORDER_BY, "")
    )
