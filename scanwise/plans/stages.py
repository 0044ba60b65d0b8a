"""Advisor pipeline stages. Each reads from files and overwrites its own tables, so it can run independently.

The store's progress marker is rolled back before a stage writes and advanced afterwards, so a stage never
reads a mix of tables from two runs.
"""

from contextlib import nullcontext
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, inline

from scanwise.operators import lineage, recommend, statements, unify
from scanwise.schemas import EXTRACT_KEYS
from scanwise.session import run_concurrently, create_literal_df
from scanwise.settings import DEFAULTS, Settings
from scanwise.sources.landing import Landing
from scanwise.sources.scratch import materialize, materialized
from scanwise.sources.tables import Progress, TableStore


def load(landing: Landing) -> dict[str, DataFrame]:
    """Load ``query_log``, ``catalog_tables`` and ``catalog_columns`` from the landing zone, validated and typed.

    The files are read in place to avoid making another copy of the log.
    """
    return {name: landing.load(name) for name in EXTRACT_KEYS}


def unify_tables(raw_tables: dict[str, DataFrame], store: TableStore) -> None:
    """Write ``unified_log`` and the latest snapshot's ``unified_catalog`` from the raw tables."""
    jobs = unify.current_jobs(raw_tables["query_log"], ids_first=True)
    catalog = unify.unified_catalog(
        raw_tables["catalog_tables"], raw_tables["catalog_columns"]
    )
    store.mark(Progress.NONE)
    store.write_all({"unified_log": jobs, "unified_catalog": catalog})
    store.mark(Progress.UNIFIED)


def analyse(store: TableStore, keep_findings: bool = False) -> DataFrame | None:
    """Write the statement analysis, per-job findings and table lineage from the unified tables.

    If ``keep_findings`` is set, the scratch table of jobs and their findings is returned instead of deleted.
    """
    store.require(Progress.UNIFIED)
    store.mark(Progress.UNIFIED)
    jobs = store.write(
        "analysed_jobs", statements.analysed_jobs(store.read("unified_log"))
    )
    resolved_statements = resolve_statements(store)
    finding_cols = {
        "table_refs": "refs",
        "predicate_columns": "predicates",
        "join_pairs": "joins",
    }
    joined = statements.with_findings(
        jobs,
        resolved_statements,
        *finding_cols.values(),
        "patterns",
        "fingerprint",
        "kind"
    )
    scratch_context = (
        nullcontext(materialize(joined)) if keep_findings else materialized(joined)
    )
    with scratch_context as job_findings:
        store.write_all(
            {
                **{
                    name: job_findings.select("job_id", inline(column))
                    for name, column in finding_cols.items()
                },
                "anti_patterns": job_findings.select(
                    "job_id", explode("patterns").alias("pattern"), "fingerprint"
                ),
                "table_lineage": lineage.build_table_lineage(resolved_statements),
            }
        )
    store.mark(Progress.ANALYSED)
    return job_findings if keep_findings else None


def resolve_statements(store: TableStore, **flags: Column) -> DataFrame:
    """Write and return ``statements``, with findings and ``flags``, from ``analysed_jobs`` and the catalog."""
    parsed = materialize(
        statements.parse(
            statements.summarise_statements(store.read("analysed_jobs"), **flags)
        )
    )
    return store.write(
        "statements",
        statements.resolve_against_catalog(parsed, store.read("unified_catalog")),
    )


def apply_rules(
    store: TableStore,
    settings: Settings = DEFAULTS,
    analysis: TableStore | None = None,
    has_read_coverage: bool = True,
) -> dict[str, DataFrame]:
    """Write and return one table per recommendation rule, reading from ``analysis`` if given, otherwise ``store``.

    Tables are flagged as unused only if the log covers reads for the full lookback window (``has_read_coverage``).
    """
    jobs, resolved_statements, catalog = map(
        (analysis or store).read, ("analysed_jobs", "statements", "unified_catalog")
    )
    covered_tables = catalog if has_read_coverage else catalog.limit(0)
    rules = {
        "rec_unused_tables": lambda: recommend.find_unused_tables(
            jobs, covered_tables, settings, resolved_statements
        ),
        "rec_partitioning": lambda: recommend.recommend_partitioning(
            resolved_statements, catalog, settings
        ),
        "rec_clustering": lambda: recommend.recommend_clustering(
            resolved_statements, catalog, settings
        ),
        "rec_materialization": lambda: recommend.recommend_materialization(
            jobs, settings
        ),
        "rec_rewrites": lambda: recommend.recommend_rewrites(resolved_statements),
    }

    def write_rule_table(name: str) -> tuple[str, DataFrame]:
        return name, store.write(name, rules[name]())

    return dict(
        run_concurrently(
            store.spark, *(partial(write_rule_table, name) for name in rules)
        )
    )


def build_recommendations(
    store: TableStore,
    settings: Settings = DEFAULTS,
    analysis: TableStore | None = None,
    has_read_coverage: bool = True,
) -> DataFrame:
    """Run ``apply_rules``, then write and return the ranked union of the results as ``recommendations``."""
    return store.write(
        "recommendations",
        recommend.rank_recommendations(
            apply_rules(store, settings, analysis, has_read_coverage)
        ),
    )
