"""Column-level lineage: trace each written column back to its source table columns.

Each statement is split into SELECT blocks, and each block into its UNION branches. Blocks are then
resolved iteratively, innermost first, by joining each branch to its input columns from the catalog or
from the previous iteration. Finally, view sources are resolved to their base tables.

Columns used only to filter, join or sort rows are not sources. Unknown sources are left unresolved.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_position,
    array_size,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    flatten,
    forall,
    get,
    inline,
    inline_outer,
    isnotnull,
    isnull,
    lit,
    md5,
    posexplode,
    posexplode_outer,
    size,
    sort_array,
    struct,
    substr,
    to_json,
    transform,
    when,
    zeroifnull,
)

from scanwise.functions import select_blocks, sql_text
from scanwise.functions.column_origins import (
    COLUMNS_SCHEMA,
    block_columns,
    table_column,
)
from scanwise.functions.common import with_pushdown_barrier
from scanwise.operators.graph import distances
from scanwise.operators.scale.joins import join_dimension
from scanwise.operators.statements import with_table_written
from scanwise.sources.scratch import materialize

_EDGE_KEYS = ["target_table", "target_column", "source_table", "source_column"]
_BLOCK_KEYS = ["block", "view_id", "block_renames"]
_ASSIGNS_VALUES = r"^(?!delete ).* (?:select|set|clone|copy) "

# No warehouse allows more columns, so null padding for gaps between ordinals is capped here.
_MAX_TABLE_COLUMNS = 32_768


def trace_column_lineage(
    statements: DataFrame, catalog: DataFrame, views: DataFrame
) -> DataFrame:
    """Return one row per target column and source column, across all successful jobs.

    ``computed`` is false if the value is always copied unchanged. ``views_crossed`` is the minimum number
    of views between the two columns, and ``jobs`` counts the jobs that produce the edge. ``SELECT *`` on a
    table with no schema in the catalog appears as the column ``*``. Untraceable lineage, such as from
    truncated SQL, yields a row with ``resolved`` set to false and nulls in the unknown fields.
    ``catalog`` must be materialized, and ``views`` is the output of ``lineage.parse_view_definitions``.
    """
    write_statements = (
        with_table_written(statements.filter(col("jobs") > 0))
        .filter(col("table_written").isNotNull())
        .selectExpr(
            "table_written AS target_table", "default_dataset", "template", "jobs"
        )
    )
    view_definitions = views.selectExpr(
        "view_id AS target_table", "default_dataset", "template"
    )
    edges = materialize(
        _direct_edges(
            write_statements.unionByName(
                view_definitions.distinct(), allowMissingColumns=True
            ),
            catalog,
        )
    )
    is_job_edge = col("jobs").isNotNull()
    view_lineage = materialize(_resolve_view_columns(edges.filter(~is_job_edge)))
    traced = join_dimension(
        edges.filter(is_job_edge),
        view_lineage,
        ["source_table", "source_column"],
        "left",
    ).select(
        "definition",
        "jobs",
        "target_table",
        "target_column",
        expr("if(hops IS NULL, source_table, origin.table_id) AS source_table"),
        expr("if(hops IS NULL, source_column, origin.column_name) AS source_column"),
        expr("computed OR view_computed IS true").alias("computed"),
        zeroifnull("hops").alias("views_crossed"),
    )
    aggregates = (
        bool_or("computed").alias("computed"),
        F.min("views_crossed").alias("views_crossed"),
    )
    statement_edges = traced.groupBy(*_EDGE_KEYS, "definition", "jobs").agg(*aggregates)
    lineage = statement_edges.groupBy(*_EDGE_KEYS).agg(
        *aggregates, F.sum("jobs").alias("jobs")
    )
    return lineage.withColumn(
        "resolved", isnotnull("target_column") & isnotnull("source_table")
    )


def _direct_edges(definitions: DataFrame, catalog: DataFrame) -> DataFrame:
    """Map the target columns of each statement or view to the table or view columns they read directly."""
    parsed = materialize(
        definitions.select(
            md5(to_json(struct("*"))).alias("definition"),
            "*",
            select_blocks.blocks(col("template")).alias("blocks"),
        )
    )
    catalog_columns = materialize(_get_catalog_columns(catalog))
    roots = parsed.select(
        _block_id(array_size("blocks")).alias("block"),
        "definition",
        "jobs",
        "target_table",
        col("template").startswith("insert ").alias("by_position"),
        col("template").rlike(_ASSIGNS_VALUES).alias("assigns_values"),
        select_blocks.target_columns(col("template")).alias("given_names"),
    ).join(_resolve_blocks(_explode_inputs(parsed, catalog_columns)), "block", "left")

    output_name = col("column.name")
    position = col("place")
    is_position_known = ~array_contains(
        array_compact(F.slice("columns.name", 1, position)), "*"
    )
    target_name = (
        when(output_name == "*", output_name)
        .when(
            output_name.startswith(select_blocks.POSITION_MARKER),
            get("names", substr(output_name, lit(2)).try_cast("int")),
        )
        .when(
            size("given_names") > 0,
            when(is_position_known, get("given_names", position)),
        )
        .when(col("by_position"), when(is_position_known, get("names", position)))
        .otherwise(output_name)
    )
    edge_columns = ["definition", "jobs", "target_table"]
    traced = (
        join_dimension(
            roots,
            catalog_columns.withColumnRenamed("relation", "target_table"),
            ["target_table"],
            "left",
        )
        .select("*", posexplode("columns").alias("place", "column"))
        .select(
            *edge_columns,
            target_name.alias("target_column"),
            inline("column.origins").alias(*_EDGE_KEYS[2:], "computed"),
        )
    )
    unresolved = roots.filter("block IS NULL OR (columns IS NULL AND assigns_values)")
    return traced.unionByName(
        unresolved.selectExpr(*edge_columns, "false AS computed"),
        allowMissingColumns=True,
    )


def _get_catalog_columns(catalog: DataFrame) -> DataFrame:
    """Return column ``names`` by position for each table with a known schema, with nulls for missing ordinals."""
    gap_sql = f"int(least(greatest(bigint(c.ordinal) - zeroifnull(get(columns, n - 1).ordinal) - 1, 0), {_MAX_TABLE_COLUMNS}))"
    names_sql = f"flatten(transform(columns, (c, n) -> array_append(array_repeat(string(NULL), {gap_sql}), c.column_name)))"
    return catalog.filter(size("columns") > 0).selectExpr(
        "table_id AS relation", f"{names_sql} AS names"
    )


def _explode_inputs(parsed: DataFrame, catalog_columns: DataFrame) -> DataFrame:
    """Return one row per SELECT and input, with null ``columns`` if the input depends on another block."""
    named = parsed.withColumn(
        "entries", with_pushdown_barrier(select_blocks.block_names(col("blocks")))
    )
    selects = named.select("*", posexplode("blocks").alias("index", "text")).select(
        "*",
        posexplode(select_blocks.extract_union_branches(col("text"))).alias(
            "branch", "select"
        ),
    )
    index, name = col("index"), col("input.name")
    # A CTE is in scope only after its definition ends; earlier uses of the name refer to a table.
    cte_position = array_position(F.slice("entries.name", 1, index), name)
    is_recursive = col("template").contains("with recursive ") & array_contains(
        "entries.name", name
    )
    relation = (
        when(name.startswith("#"), concat("definition", name))
        .when(cte_position > 0, _block_id(cte_position))
        .when((name != "") & ~is_recursive, sql_text.qualify(name))
    )
    is_view = isnull("jobs") & (index == size("blocks") - 1)
    inputs = (
        selects.withColumn(
            "items", with_pushdown_barrier(select_blocks.items(col("select")))
        )
        .select(
            "*",
            posexplode_outer(select_blocks.extract_inputs(col("select"))).alias(
                "place", "input"
            ),
        )
        .select(
            _block_id(index + 1).alias("block"),
            when(is_view, col("target_table")).alias("view_id"),
            get("entries", index)["renames"].alias("block_renames"),
            "branch",
            "items",
            "place",
            relation.alias("relation"),
            "input.alias",
            "input.renames",
            "input.shared",
        )
    )
    views = (
        parsed.filter("jobs IS NULL")
        .selectExpr("target_table AS relation", "true AS is_view")
        .distinct()
    )
    known_relations = materialize(catalog_columns.join(views, "relation", "full"))
    is_block_or_view = col("relation").contains("#") | col("is_view")
    columns = (
        when(
            isnotnull("names"),
            transform(
                "names", lambda col_name: table_column(col("relation"), col_name)
            ),
        )
        .when(is_block_or_view, lit(None))
        .otherwise(_unknown_schema_columns())
    )
    return join_dimension(inputs, known_relations, ["relation"], "left").select(
        *inputs.columns, columns.alias("columns")
    )


def _resolve_blocks(inputs: DataFrame) -> DataFrame:
    """Return ``(block, columns)`` by iteratively resolving the blocks whose input columns are all known.

    If an iteration makes no progress, as with cyclic views, pending views are treated as tables with an
    unknown schema. If the next makes no progress either, pending input blocks are treated as unknown.
    """
    input_struct = struct("place", "relation", "alias", "renames", "shared", "columns")
    is_ready = forall(
        flatten("branches.inputs"),
        lambda branch_input: branch_input["columns"].isNotNull(),
    )
    columns = when(is_ready, block_columns(col("branches"), col("block_renames"))).cast(
        COLUMNS_SCHEMA
    )
    view_columns = transform(
        "columns.name", lambda name: table_column(col("view_id"), name)
    )
    results, stalled_iterations = [], 0
    while True:
        blocks = materialize(
            inputs.repartition("block")
            .groupBy(*_BLOCK_KEYS, "branch", "items")
            .agg(
                sort_array(collect_list(when(isnotnull("place"), input_struct))).alias(
                    "inputs"
                )
            )
            .groupBy(*_BLOCK_KEYS)
            .agg(
                sort_array(collect_list(struct("branch", "items", "inputs"))).alias(
                    "branches"
                )
            )
            .withColumn("columns", columns)
        )
        resolved_blocks = blocks.filter(isnotnull("columns"))
        results.append(resolved_blocks.select("block", "columns"))
        resolved_count, total_count = blocks.agg(count("columns"), count("*")).first()
        if resolved_count == total_count:
            return reduce(DataFrame.unionByName, results)
        stalled_iterations = 0 if resolved_count else stalled_iterations + 1
        use_fallback = lit(stalled_iterations) > col("relation").contains("#").cast(
            "int"
        )
        resolved_relations = resolved_blocks.groupBy(
            coalesce("view_id", "block").alias("relation")
        ).agg(
            F.max(
                when(isnull("view_id"), col("columns")).otherwise(view_columns)
            ).alias("offered")
        )
        pending_inputs = (
            blocks.filter(isnull("columns"))
            .select(*_BLOCK_KEYS, inline("branches"))
            .select(*_BLOCK_KEYS, "branch", "items", inline_outer("inputs"))
        )
        inputs = join_dimension(
            pending_inputs, resolved_relations, ["relation"], "left", stored=True
        ).withColumn(
            "columns",
            coalesce(
                "columns", "offered", when(use_fallback, _unknown_schema_columns())
            ),
        )


def _unknown_schema_columns() -> Column:
    relation = col("relation")
    return array(table_column(when(~relation.contains("#"), relation), lit("*")))


def _block_id(block_number: Column) -> Column:
    return concat("definition", lit("#"), block_number.cast("string"))


def _resolve_view_columns(view_edges: DataFrame) -> DataFrame:
    """Map each view column to its base table columns, with the number of views crossed.

    Each graph node is a column plus a flag for whether the value was computed anywhere along the path.
    """

    def build_node(endpoint: str, computed: Column) -> Column:
        return struct(
            col(f"{endpoint}_table").alias("table_id"),
            col(f"{endpoint}_column").alias("column_name"),
            computed.alias("computed"),
        )

    view_columns = view_edges.selectExpr(
        "target_table AS source_table",
        "target_column AS source_column",
        "true AS from_view",
    )
    edges = join_dimension(
        view_edges, materialize(view_columns.distinct()), _EDGE_KEYS[2:], "left"
    )
    seeds = edges.filter(col("from_view").isNull()).select(
        build_node("source", lit(False)).alias("origin"),
        build_node("target", col("computed")).alias("node"),
        lit(1).alias("hops"),
    )
    view_to_view_edges = (
        edges.filter("from_view")
        .withColumn("so_far", explode(lit([False, True])))
        .select(
            build_node("source", col("so_far")).alias("source"),
            build_node("target", col("so_far") | col("computed")).alias("target"),
        )
    )
    return distances(seeds, materialize(view_to_view_edges)).selectExpr(
        "node.table_id AS source_table",
        "node.column_name AS source_column",
        "node.computed AS view_computed",
        "origin",
        "hops",
    )
