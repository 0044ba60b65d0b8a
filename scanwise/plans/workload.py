"""Source tables prepared as input DataFrames for the operators."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from scanwise.functions.common import succeeded
from scanwise.functions.sql_text import may_write
from scanwise.operators import lineage, statements, unify
from scanwise.sources.extract import SourceLike, as_source
from scanwise.sources.scratch import materialize, materialize_all, new_scratch_path
from scanwise.sources.tables import TableStore


class Workload:
    """Lazy access to a source's unified log and latest catalog.

    If ``up_to_extract`` is set, provides a point-in-time view as of that extract.
    """

    def __init__(
        self, spark: SparkSession, source: SourceLike, up_to_extract: int | None = None
    ):
        self.spark = spark
        self.source = as_source(spark, source)
        self.up_to_extract = up_to_extract
        self.analysed = self.source.analysed if up_to_extract is None else None

    @cached_property
    def log(self) -> DataFrame:
        """The raw query log."""
        return self._known(self.source.read("query_log"), "batch_id")

    @cached_property
    def unified_log(self) -> DataFrame:
        """The latest record for each job, including query text and labels."""
        return (
            self.analysed.read("unified_log")
            if self.analysed
            else unify.current_jobs(self.log)
        )

    @cached_property
    def jobs(self) -> DataFrame:
        """The jobs in ``unified_log``, for reports that need query templates but not raw text or labels."""
        return (
            self.analysed.read("analysed_jobs") if self.analysed else self.unified_log
        )

    @cached_property
    def possible_writers(self) -> DataFrame:
        """Jobs that may write to a table. Unless already analysed, clear read-only queries are skipped to save work."""
        return self.jobs if self.analysed else self.jobs.filter(may_write("query_text"))

    @cached_property
    def successful_statements(self) -> DataFrame:
        """Statements with at least one successful run, and their costs."""
        return statements.summarise_statements(self.jobs.filter(succeeded()))

    @cached_property
    def catalog_tables(self) -> DataFrame:
        """The raw table listings from all snapshots."""
        return self._known(self.source.read("catalog_tables"), "snapshot_id")

    @cached_property
    def listings(self) -> DataFrame:
        """Normalised table listings, with one row per table and snapshot."""
        return unify.normalise_table_listings(self.catalog_tables)

    @cached_property
    def tables(self) -> DataFrame:
        """The tables in the latest snapshot."""
        return unify.normalise_table_listings(self._newest(self.catalog_tables))

    @cached_property
    def catalog(self) -> DataFrame:
        """The tables in the latest snapshot, with their columns."""
        return unify.unified_catalog(
            self.catalog_tables, self.source.read("catalog_columns")
        )

    @cached_property
    def views(self) -> DataFrame:
        """The view definitions in the latest snapshot."""
        return lineage.parse_view_definitions(
            self._newest(self.source.read("catalog_views"))
        )

    @cached_property
    def batches(self) -> DataFrame:
        """One row per extract batch, with its time window and extraction timestamp."""
        return self.source.read("extract_batches")

    def resolved(self) -> tuple[DataFrame, DataFrame]:
        """Return the successful statements resolved against the catalog, and the materialized catalog."""
        parsed, catalog = materialize_all(
            statements.parse(self.successful_statements), self.catalog
        )
        return statements.resolve_against_catalog(parsed, catalog), catalog

    def with_statements(self, df: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Materialize and return ``df`` (rows with query templates), its resolved statements and the catalog."""
        df, catalog = materialize_all(df, self.catalog)
        distinct_templates = df.select(
            "default_dataset", "template", "fingerprint"
        ).distinct()
        parsed = materialize(statements.parse(distinct_templates))
        return (
            df,
            materialize(statements.resolve_against_catalog(parsed, catalog)),
            catalog,
        )

    def _known(self, df: DataFrame, extract_id_col: str) -> DataFrame:
        return (
            df
            if self.up_to_extract is None
            else df.filter(col(extract_id_col) <= self.up_to_extract)
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        return unify.filter_latest_snapshot(df, self.catalog_tables)


def resolve_work_folder(spark: SparkSession, work_dir: str | None) -> str:
    """Return ``work_dir`` if set, otherwise a new scratch directory path."""
    return str(work_dir) if work_dir else new_scratch_path(spark, "work")


def open_table_store(spark: SparkSession, work_dir: str | None) -> TableStore:
    """Open the table store in the work directory."""
    return TableStore(spark, f"{resolve_work_folder(spark, work_dir)}/tables")
