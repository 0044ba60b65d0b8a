"""Statement analysis: templates, table references, predicates, joins and anti-patterns.

A log has far fewer statements (a template in a default dataset) than jobs, and a few of them run
very often. Catalog lookups are therefore done once per statement, after job costs have been
aggregated, and are joined back only where per-job results are needed.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_size,
    array_union,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_if,
    explode,
    expr,
    inline,
    lit,
    md5,
    shiftright,
    size,
    when,
)

from scanwise.functions import sql_text
from scanwise.functions.common import with_pushdown_barrier, succeeded, sum_or_zero
from scanwise.operators.scale.joins import join_dimension

READ = "READ"
WRITE = "WRITE"

_JOB_RANGE_BITS = 18

_UNAMBIGUOUS_OWNERS_SQL = """
    map_from_entries(transform(
        filter(owned, one -> size(array_remove(owned.name, one.name)) = size(owned) - 1),
        one -> struct(one.name, one.table_id)))"""

_PREDICATES_SQL = """
    filter(
        transform(comparisons, c ->
            struct(owners[c.column_name] AS table_id, c.column_name AS column_name, c.op AS op)),
        predicate -> predicate.table_id IS NOT NULL)"""

_JOINS_SQL = """
    array_distinct(transform(
        filter(
            concat(equalities, transform(equalities, e -> struct(e.other AS one, e.one AS other))),
            e -> owners[e.one] < owners[e.other]),
        e -> struct(owners[e.one] AS left_table, e.one AS left_column,
                    owners[e.other] AS right_table, e.other AS right_column)))"""


def with_templates(df: DataFrame, text_column: str = "query_text") -> DataFrame:
    """Add a statement's ``template``, its MD5 ``fingerprint`` and its ``kind``, unless already present."""
    if "template" in df.columns:
        return df
    return _with_fingerprint_and_kind(
        df.withColumn("template", with_pushdown_barrier(sql_text.template(text_column)))
    )


def analysed_jobs(jobs: DataFrame) -> DataFrame:
    """Prepare jobs to be stored for reporting, replacing query text and labels with the template columns."""
    return with_templates(jobs).drop("query_text", "labels")


def with_kinds(jobs: DataFrame) -> DataFrame:
    """Add only a statement's first ``keyword`` and its ``kind``, which is much cheaper than ``with_templates``."""
    if "template" in jobs.columns:
        return jobs.withColumn("keyword", sql_text.keyword())
    prefix_df = jobs.withColumn(
        "opening", with_pushdown_barrier(sql_text.opening("query_text"))
    )
    kind_columns = {
        "keyword": sql_text.keyword("opening"),
        "kind": sql_text.kind("opening"),
    }
    return prefix_df.withColumns(kind_columns).drop("opening")


def pre_aggregate(
    jobs: DataFrame, group_by: Sequence[Column | str], *aggregates: Column
) -> DataFrame:
    """Compute partial aggregates per query template and ``group_by``, with the columns of ``with_templates``.

    Jobs are grouped as soon as their literals are masked, and the remaining text normalization runs once
    per result row. Several rows may therefore share a template. Jobs without query text are excluded.
    """
    if "template" in jobs.columns:
        return _with_fingerprint_and_kind(
            jobs.dropna(subset="template")
            .groupBy("template", *group_by)
            .agg(*aggregates)
        )
    masked_text = sql_text.mask("query_text").alias("masked")
    aggregated_df = (
        jobs.filter(col("query_text").isNotNull())
        .groupBy(masked_text, *group_by)
        .agg(*aggregates)
    )
    normalized_df = aggregated_df.withColumn(
        "template", with_pushdown_barrier(sql_text.normalize_layout("masked"))
    )
    return _with_fingerprint_and_kind(normalized_df.drop("masked"))


def with_tables_read(df: DataFrame) -> DataFrame:
    """Add ``tables_read``, the ids of the tables a job or statement reads, including any not in the catalog."""
    return with_templates(df).withColumn(
        "tables_read", with_pushdown_barrier(sql_text.tables_read())
    )


def with_table_written(df: DataFrame) -> DataFrame:
    """Add ``table_written``, the id of the table a job or statement writes, or null."""
    return with_templates(df).withColumn(
        "table_written", with_pushdown_barrier(sql_text.table_written())
    )


def with_tables(df: DataFrame) -> DataFrame:
    """Add both ``tables_read`` and ``table_written``."""
    return with_tables_read(with_table_written(df))


def table_accesses() -> Column:
    """Return a row's ``(table_id, access)`` pairs. Requires the columns added by ``with_tables``."""
    return expr(f"""concat(
        transform(tables_read, id -> struct(id AS table_id, '{READ}' AS access)),
        if(table_written IS NULL, array(),
           array(struct(table_written AS table_id, '{WRITE}' AS access))))""")


def tables_accessed() -> Column:
    """Return the distinct ids of the tables read or written. Requires the columns added by ``with_tables``."""
    return array_union("tables_read", array_compact(array("table_written")))


def statement_id() -> Column:
    """Return a non-null key that combines the fingerprint and default dataset."""
    return concat_ws("", "fingerprint", lit(":"), "default_dataset").alias(
        "statement_id"
    )


def summarise_statements(jobs: DataFrame, **flags: Column) -> DataFrame:
    """Return one row per statement with the total cost of its successful jobs.

    ``jobs``, ``evidence_bytes``, ``example_job_id`` and ``last_ts`` cover the successful jobs only;
    a statement that never succeeded has 0 ``jobs``. Each entry in ``flags`` adds a boolean column that is
    true if its condition holds for any job of the statement.
    """
    is_successful = succeeded()
    partial_aggs = pre_aggregate(
        jobs,
        ["default_dataset"],
        count_if(is_successful).alias("jobs"),
        sum_or_zero("bytes_scanned", is_successful).alias("evidence_bytes"),
        F.min(when(is_successful, col("job_id"))).alias("example_job_id"),
        F.max(when(is_successful, col("start_ts"))).alias("last_ts"),
        *(bool_or(condition).alias(name) for name, condition in flags.items()),
    )
    return _with_fingerprint_and_kind(
        partial_aggs.groupBy("template", "default_dataset").agg(
            F.sum("jobs").alias("jobs"),
            F.sum("evidence_bytes").alias("evidence_bytes"),
            F.min("example_job_id").alias("example_job_id"),
            F.max("last_ts").alias("last_ts"),
            *(bool_or(name).alias(name) for name in flags),
        )
    )


def parse(statements: DataFrame) -> DataFrame:
    """Add the columns derived from the SQL text alone: tables, ``patterns``, comparisons and equalities."""
    return with_tables(statements).select(
        "*",
        statement_id(),
        sql_text.anti_patterns().alias("patterns"),
        sql_text.comparisons().alias("comparisons"),
        sql_text.equalities().alias("equalities"),
    )


def resolve_against_catalog(
    parsed_statements: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Resolve parsed statements against the catalog and add the findings as array columns.

    ``refs``        ``(table_id, access, resolved)`` for the tables read and written
    ``predicates``  ``(table_id, column_name, op)`` for the columns compared with a literal
    ``joins``       ``(left_table, left_column, right_table, right_column)``, lower table id on the left

    A column resolves only if exactly one of the tables the statement reads has it. Both inputs must be materialized.
    """
    return (
        parsed_statements.join(
            _resolve_catalog_references(parsed_statements, catalog),
            "statement_id",
            "left",
        )
        .withColumn("refs", coalesce("refs", array()))
        .selectExpr("*", f"{_PREDICATES_SQL} AS predicates", f"{_JOINS_SQL} AS joins")
        .drop("owners", "comparisons", "equalities")
    )


def with_findings(
    jobs: DataFrame, statements: DataFrame, *finding_columns: str
) -> DataFrame:
    """Join each ``job_id`` to its statement's findings, null without query text. Both inputs must be materialized."""
    findings = statements.select("statement_id", *finding_columns)
    return join_dimension(
        jobs.select("job_id", statement_id()),
        findings,
        ["statement_id"],
        "left",
        stored=True,
    )


def collect_job_ids(jobs: DataFrame) -> DataFrame:
    """Collect ``job_ids`` per statement template. Each row covers one id range, which bounds the array size."""
    id_range = shiftright("job_id", _JOB_RANGE_BITS).alias("id_range")
    return pre_aggregate(
        jobs, ["default_dataset", id_range], collect_list("job_id").alias("job_ids")
    )


def explode_findings_per_job(
    job_id_lists: DataFrame, statements: DataFrame, finding_column: str
) -> DataFrame:
    """Return one row per job and element of ``refs``, ``predicates`` or ``joins``. Both inputs must be materialized."""
    findings = statements.filter(size(finding_column) > 0).select(
        "statement_id", finding_column
    )
    joined_df = join_dimension(
        job_id_lists.select("job_ids", statement_id()),
        findings,
        ["statement_id"],
        stored=True,
    )
    return joined_df.withColumn("job_id", explode("job_ids")).select(
        "job_id", inline(finding_column)
    )


def table_refs(jobs: DataFrame, catalog_tables: DataFrame) -> DataFrame:
    """Return ``(job_id, table_id, access, resolved)`` per table reference. ``catalog_tables`` must be materialized."""
    table_refs = with_tables(jobs).select("job_id", inline(table_accesses()))
    return with_resolved(table_refs, catalog_tables).select(
        "job_id", "table_id", "access", "resolved"
    )


def with_resolved(df: DataFrame, catalog_tables: DataFrame) -> DataFrame:
    """Add ``resolved``: whether a row's ``table_id`` exists in the materialized ``catalog_tables``."""
    known_tables = catalog_tables.select("table_id", lit(True).alias("resolved"))
    return join_dimension(df, known_tables, ["table_id"], "left").fillna(
        {"resolved": False}
    )


def named_columns(statements: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the distinct ``(table_id, column_name)`` pairs referenced anywhere in a statement that reads the table.

    ``statements`` must have ``template`` and ``tables_read`` columns; ``catalog`` must be materialized.
    """
    table_reads = statements.withColumn(
        "names", with_pushdown_barrier(sql_text.column_names())
    ).select(explode("tables_read").alias("table_id"), "names")
    return (
        join_dimension(table_reads, _select_column_names(catalog), ["table_id"])
        .selectExpr(
            "table_id", "explode(array_intersect(names, column_names)) AS column_name"
        )
        .distinct()
    )


def anti_patterns(jobs: DataFrame) -> DataFrame:
    """Return ``(job_id, pattern, fingerprint)`` for each anti-pattern in each job."""
    pattern = explode(sql_text.anti_patterns())
    return with_templates(jobs).select(
        "job_id", pattern.alias("pattern"), "fingerprint"
    )


def count_findings(job_findings: DataFrame) -> DataFrame:
    """Summarise each job from ``with_findings``: fingerprint, kind, finding counts and comma-separated anti-patterns."""

    def count_refs(field: str, condition: Callable[[Column], Column]) -> Column:
        return array_size(F.filter(f"refs.{field}", condition))

    # Count a single struct field of each array so that nested column pruning skips the others.
    counts = {
        "tables_read": count_refs("access", lambda access: access == READ),
        "tables_written": count_refs("access", lambda access: access == WRITE),
        "unresolved": count_refs("resolved", lambda resolved: ~resolved),
        "predicates": array_size("predicates.op"),
        "joins": array_size("joins.left_column"),
    }
    counts_df = job_findings.select(
        "job_id",
        "fingerprint",
        "kind",
        *(value.cast("bigint").alias(name) for name, value in counts.items()),
        array_join("patterns", ",").alias("patterns"),
    )
    return counts_df.fillna(
        dict.fromkeys(counts, 0) | {"kind": "OTHER", "patterns": ""}
    )


def _with_fingerprint_and_kind(df: DataFrame) -> DataFrame:
    return df.withColumns({"fingerprint": md5("template"), "kind": sql_text.kind()})


def _select_column_names(catalog: DataFrame) -> DataFrame:
    return catalog.selectExpr("table_id", "columns.column_name AS column_names")


def _resolve_catalog_references(
    parsed_statements: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return each statement's ``refs`` and ``owners``, a map from each compared column to its table.

    The size of both is bounded by the number of tables and columns referenced in the statement's text.
    """
    compared_columns = expr(
        "array_distinct(concat(comparisons.column_name, equalities.one, equalities.other))"
    )
    table_refs = parsed_statements.withColumn(
        "compared", with_pushdown_barrier(compared_columns)
    ).select("statement_id", "compared", inline(table_accesses()))
    ref_sql = "struct(table_id, access, column_names IS NOT NULL AS resolved)"
    owned_columns_sql = "transform(array_intersect(compared, column_names), c -> struct(table_id, c AS name))"
    return (
        join_dimension(table_refs, _select_column_names(catalog), ["table_id"], "left")
        .groupBy("statement_id")
        .agg(
            expr(f"sort_array(collect_list({ref_sql})) AS refs"),
            expr(
                f"flatten(collect_list(if(access = '{READ}', {owned_columns_sql}, NULL))) AS owned"
            ),
        )
        .selectExpr("statement_id", "refs", f"{_UNAMBIGUOUS_OWNERS_SQL} AS owners")
    )
