"""Jobs that analyse the SQL text of logged statements."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, sort_array

from scanwise.operators import incremental, overlap, statements
from scanwise.plans import stages
from scanwise.plans.workload import Workload, open_table_store, resolve_work_folder
from scanwise.sources.extract import SourceLike, as_source
from scanwise.sources.scratch import materialize


def fingerprint_queries(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return each job's query template and the fingerprint shared by all runs of that template."""
    jobs_with_templates = statements.with_templates(Workload(spark, source).jobs)
    return jobs_with_templates.select("job_id", "template", "fingerprint")


def classify_statements(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return each job's leading keyword and statement kind: QUERY, DML, DDL or OTHER."""
    return statements.with_kinds(Workload(spark, source).jobs).select(
        "job_id", "keyword", "kind"
    )


def table_refs(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return the tables that each job reads and writes, and whether they exist in the catalog."""
    workload = Workload(spark, source)
    return statements.table_refs(workload.jobs, materialize(workload.tables))


def predicate_columns(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return the catalog columns that each job compares with a literal, and the comparison type."""
    return _get_findings_per_job(Workload(spark, source), "predicates")


def join_pairs(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return the join key pairs used by each job."""
    return _get_findings_per_job(Workload(spark, source), "joins")


def anti_patterns(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Find each job's anti-patterns: ``SELECT *``, cross joins, missing filters and sorts without a limit."""
    return statements.anti_patterns(Workload(spark, source).jobs)


def analysis_stage(
    spark: SparkSession, source: SourceLike, work_dir: str | None = None
) -> DataFrame:
    """Write the unified tables and their full analysis, and return the number of findings per job."""
    store = open_table_store(spark, work_dir)
    stages.unify_tables(as_source(spark, source).raw_tables(), store)
    return statements.count_findings(stages.analyse(store, keep_findings=True))


def incremental_analysis(
    spark: SparkSession, source: SourceLike, work_dir: str | None = None
) -> DataFrame:
    """Register logged statements batch by batch, analysing each only once, and return the registry."""
    registry = incremental.open_statement_registry(
        spark, f"{resolve_work_folder(spark, work_dir)}/registry"
    )
    for _, batch in incremental.iter_extracts(Workload(spark, source).log, "batch_id"):
        incremental.register_statements(registry, batch)
    return registry.read().select(
        "default_dataset",
        "fingerprint",
        "first_batch_id",
        "last_batch_id",
        "kind",
        array_join(sort_array("tables_read"), ",").alias("tables_read"),
    )


def shared_subqueries(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Find subqueries repeated across query templates that could become a shared view."""
    return overlap.find_shared_subqueries(Workload(spark, source).successful_statements)


def similar_templates(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Find pairs of near-duplicate query templates within a dataset that could be consolidated."""
    return overlap.find_similar_templates(Workload(spark, source).successful_statements)


def frequent_table_sets(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Find sets of tables that are often read together and could be combined into one table."""
    workload = Workload(spark, source)
    return overlap.find_frequent_table_sets(
        workload.successful_statements, materialize(workload.tables)
    )


def _get_findings_per_job(workload: Workload, finding_col: str) -> DataFrame:
    grouped_job_ids, resolved_statements, _ = workload.with_statements(
        statements.collect_job_ids(workload.jobs)
    )
    return statements.explode_findings_per_job(
        grouped_job_ids, resolved_statements, finding_col
    )
