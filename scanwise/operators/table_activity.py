"""Per-table usage and access pattern metrics."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_max,
    array_min,
    array_union,
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    expr,
    get,
    inline,
    isnotnull,
    lag,
    map_from_entries,
    map_keys,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
    zeroifnull,
)

from scanwise.functions import date_bounds, sql_text
from scanwise.functions.common import (
    with_pushdown_barrier,
    failed,
    succeeded,
    table_id,
    sum_or_zero,
)
from scanwise.functions.times import DAY, timestamp_literal, add_micros, within
from scanwise.operators.catalog_changes import snapshot_times
from scanwise.operators.scale.joins import join_dimension
from scanwise.operators.statements import (
    READ,
    table_accesses,
    pre_aggregate,
    statement_id,
    tables_accessed,
    with_tables,
    with_tables_read,
)
from scanwise.operators.unify import format_cluster_columns
from scanwise.settings import DEFAULTS, Settings
from scanwise.sources.scratch import materialize


def aggregate_runs_by_user(jobs: DataFrame) -> DataFrame:
    """Pre-aggregate ``jobs``, ``failures``, ``bytes`` and ``last_ts`` by statement and user."""
    return pre_aggregate(
        jobs,
        ["default_dataset", "user_name"],
        count("*").alias("jobs"),
        count_if(failed()).alias("failures"),
        sum_or_zero("bytes_scanned").alias("bytes"),
        F.max("start_ts").alias("last_ts"),
    )


def compute_table_usage(jobs: DataFrame, tables: DataFrame) -> DataFrame:
    """Return successful read and write counts, distinct readers and last read time per catalog table."""
    is_read = col("access") == READ
    usage = (
        with_tables(aggregate_runs_by_user(jobs.filter(succeeded())))
        .select("user_name", "jobs", "last_ts", inline(table_accesses()))
        .groupBy("table_id")
        .agg(
            sum_or_zero("jobs", is_read).alias("reads"),
            sum_or_zero("jobs", ~is_read).alias("writes"),
            count_distinct(when(is_read, col("user_name"))).alias("readers"),
            F.max(when(is_read, col("last_ts"))).alias("last_read_ts"),
        )
    )
    return tables.select("table_id").join(usage, "table_id", "left").fillna(0)


def find_broken_references(jobs: DataFrame, listings: DataFrame) -> DataFrame:
    """Find referenced tables missing from the latest snapshot, flagged as VANISHED or NEVER_LISTED."""
    referenced_tables = (
        with_tables(aggregate_runs_by_user(jobs))
        .withColumn("table_id", explode(tables_accessed()))
        .groupBy("table_id")
        .agg(
            F.sum("jobs").alias("jobs"),
            F.sum("failures").alias("failed_jobs"),
            count_distinct("user_name").alias("users"),
            F.max("last_ts").alias("last_ts"),
        )
    )
    last_listed = listings.groupBy("table_id").agg(
        F.max("snapshot_id").alias("last_snapshot_id")
    )
    last_snapshot = col("last_snapshot_id")
    state = when(last_snapshot.isNull(), "NEVER_LISTED").otherwise("VANISHED")
    return (
        referenced_tables.join(last_listed, "table_id", "left")
        .filter(
            last_snapshot.isNull()
            | (last_snapshot < listings.agg(F.max("snapshot_id")).scalar())
        )
        .select(
            "table_id",
            state.alias("state"),
            last_snapshot,
            "jobs",
            "failed_jobs",
            "users",
            "last_ts",
        )
    )


def compute_dropped_column_usage(
    jobs: DataFrame, columns: DataFrame, batches: DataFrame
) -> DataFrame:
    """For each dropped column, count later reads of its table and those that still reference the column.

    ``columns`` is the output of ``unify.normalise_column_listings``. ``missing_since`` is the time of the
    table's first listing without the column. References are matched by name, so a job counts even if
    another table it reads has a column with the same name.
    """
    table_snapshots = columns.groupBy("table_id").agg(
        collect_set("snapshot_id").alias("listed")
    )
    first_missing_snapshot = array_min(
        F.filter("listed", lambda snapshot: snapshot > col("last_seen"))
    )
    dropped_columns = (
        columns.groupBy("table_id", "column_name")
        .agg(F.max("snapshot_id").alias("last_seen"))
        .join(table_snapshots, "table_id")
        .select("table_id", "column_name", first_missing_snapshot.alias("snapshot_id"))
        .dropna()
    )
    drop_events = materialize(
        join_dimension(
            dropped_columns, snapshot_times(batches), ["snapshot_id"], "left"
        )
    )
    reads = (
        with_tables_read(jobs)
        .withColumn("names", with_pushdown_barrier(sql_text.column_names()))
        .select(
            explode("tables_read").alias("table_id"),
            "job_id",
            "start_ts",
            "status",
            "names",
        )
    )
    return (
        join_dimension(reads, drop_events, ["table_id"])
        .filter(col("start_ts") >= col("extracted_at"))
        .withColumn("names_it", array_contains("names", col("column_name")))
        .unionByName(drop_events, allowMissingColumns=True)
        .groupBy("table_id", "column_name", col("extracted_at").alias("missing_since"))
        .agg(
            count("job_id").alias("reads"),
            count_if("names_it").alias("naming_jobs"),
            count_if(col("names_it") & failed()).alias("failed_jobs"),
            F.min(when(col("names_it"), col("job_id"))).alias("example_job_id"),
        )
    )


def compute_partition_lookback(jobs: DataFrame, tables: DataFrame) -> DataFrame:
    """Compute the maximum lookback of successful reads for each partitioned table.

    A read is bounded if ``date_bounds`` finds a lower bound on the partition column everywhere the job
    reads the table. If all reads are bounded, partitions older than ``max_lookback_days`` could expire or
    move to cold storage. Reads through views are not detected; check for them with ``reconcile_table_scans``.
    """
    template = col("template")
    runs = (
        jobs.filter(succeeded() & col("query_text").isNotNull())
        .groupBy("default_dataset", "query_text", "day")
        .agg(count("*").alias("jobs"), F.min("job_id").alias("job_id"))
    )
    read_bounds = when(
        date_bounds.has_plain_quoting("query_text"),
        date_bounds.extract_read_bounds(template),
    )
    table_bounds = F.filter("places", lambda ref: ref["table_id"] == col("table_id"))[
        "bounds"
    ]
    ref_count = size(F.filter("mentions", lambda ref: ref == col("table_id")))
    reads = (
        with_tables_read(runs)
        .withColumn(
            "template", with_pushdown_barrier(sql_text.dated_template("query_text"))
        )
        .withColumns(
            {
                "places": read_bounds,
                "mentions": date_bounds.extract_table_references(template),
            }
        )
        .withColumn("table_id", explode("tables_read"))
        .select(
            "table_id",
            "job_id",
            "day",
            "jobs",
            when(size(table_bounds) == ref_count, table_bounds).alias("places"),
        )
    )

    def get_max_lower_bound(bounds: Column) -> Column:
        return array_max(
            F.filter(bounds, lambda b: b["column_name"] == col("partition_column"))[
                "since"
            ]
        )

    # An unbounded table reference yields null, which sorts first.
    earliest_bound = get(sort_array(transform("places", get_max_lower_bound)), 0)
    return (
        join_dimension(
            reads,
            materialize(tables.select("table_id", "partition_column").dropna()),
            ["table_id"],
        )
        .withColumn("lookback", datediff("day", earliest_bound))
        .groupBy("table_id", "partition_column")
        .agg(
            F.sum("jobs").alias("reads"),
            sum_or_zero("jobs", isnotnull("lookback")).alias("bounded_reads"),
            F.max("lookback").alias("max_lookback_days"),
        )
    )


def reconcile_scans(
    jobs: DataFrame, scans: DataFrame, tables: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the recent successful jobs that reference each catalog table in SQL, scan it, or both.

    A job is hidden if its read appears only in the warehouse's ``scans``, e.g. a read through a view. A table
    is ``wrongly_unused`` if it has hidden jobs but is reported by ``recommend.find_unused_tables``.
    """
    recent_jobs = jobs.filter(
        succeeded() & within("start_ts", settings.recent_since, settings.as_of)
    )
    scans_by_job = (
        scans.repartition("job_id")
        .groupBy("job_id", table_id().alias("table_id"))
        .agg(zeroifnull(F.max("table_bytes")).alias("bytes"))
        .groupBy("job_id")
        .agg(
            map_from_entries(collect_list(struct("table_id", "bytes"))).alias("scanned")
        )
    )
    table = col("table_id")
    is_referenced = array_contains("tables_read", table)
    scanned_bytes = try_element_at("scanned", table)
    reconciled = (
        with_tables_read(recent_jobs)
        .select("job_id", "tables_read")
        .join(scans_by_job, "job_id", "left")
        .withColumn(
            "table_id",
            explode(array_union("tables_read", coalesce(map_keys("scanned"), array()))),
        )
        .groupBy("table_id")
        .agg(
            count_if(is_referenced & scanned_bytes.isNotNull()).alias("confirmed_jobs"),
            count_if(scanned_bytes.isNull()).alias("unconfirmed_jobs"),
            count_if(~is_referenced).alias("hidden_jobs"),
            sum_or_zero(scanned_bytes, ~is_referenced).alias("hidden_bytes"),
        )
    )
    is_old = col("created_at") < timestamp_literal(settings.recent_since)
    is_reported_unused = is_old & expr("confirmed_jobs + unconfirmed_jobs = 0")
    return (
        tables.join(reconciled, "table_id", "left")
        .fillna(0)
        .select(
            *reconciled.columns,
            (is_reported_unused & (col("hidden_jobs") > 0)).alias("wrongly_unused"),
        )
    )


def find_hot_join_keys(
    runs_by_user: DataFrame, statements: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return job, user and template counts and bytes scanned for each pair of join keys.

    ``runs_by_user`` (from ``aggregate_runs_by_user``), its resolved ``statements`` and ``catalog``
    are stored tables.
    """
    runs = runs_by_user.select(statement_id(), "user_name", "jobs", "bytes")
    join_statements = statements.filter(size("joins") > 0).select(
        "statement_id", "fingerprint", "joins"
    )
    key_pairs = (
        join_dimension(runs, join_statements, ["statement_id"], stored=True)
        .select("user_name", "fingerprint", "jobs", "bytes", inline("joins"))
        .groupBy("left_table", "left_column", "right_table", "right_column")
        .agg(
            F.sum("jobs").alias("jobs"),
            count_distinct("user_name").alias("users"),
            count_distinct("fingerprint").alias("templates"),
            F.sum("bytes").alias("evidence_bytes"),
        )
    )
    enriched_pairs = key_pairs
    for side in ("left", "right"):
        datasets = catalog.selectExpr(
            f"table_id AS {side}_table", f"dataset AS {side}_dataset"
        )
        enriched_pairs = join_dimension(enriched_pairs, datasets, [f"{side}_table"])
    is_cross_dataset = col("left_dataset") != col("right_dataset")
    return enriched_pairs.select(
        *key_pairs.columns, is_cross_dataset.alias("cross_dataset")
    )


def compute_full_scan_share(
    jobs: DataFrame,
    listings: DataFrame,
    batches: DataFrame,
    full_scan_threshold: Fraction = Fraction(4, 5),
) -> DataFrame:
    """Compute the fraction of each table scanned by jobs that read only that table.

    The table size comes from the latest snapshot taken at or before the job's start. Scanning at
    least ``full_scan_threshold`` of that size counts as a full scan.
    """
    sizes = materialize(listings.select("snapshot_id", "table_id", "size_bytes"))
    # One entry per snapshot, newest first, to look up each job's snapshot without a range join.
    timeline = (
        snapshot_times(batches)
        .join(sizes.select("snapshot_id").distinct(), "snapshot_id")
        .agg(sort_array(collect_list(struct("extracted_at", "snapshot_id")), asc=False))
    )
    prior_snapshots = F.filter(
        "timeline", lambda entry: entry["extracted_at"] <= col("start_ts")
    )
    scans = (
        _get_reads_with_scan_bytes(jobs)
        .filter(size("tables_read") == 1)
        .withColumn("timeline", timeline.scalar())
        .select(
            get(prior_snapshots, 0)["snapshot_id"].alias("snapshot_id"),
            get("tables_read", 0).alias("table_id"),
            "job_id",
            "bytes_scanned",
        )
    )
    scanned_bytes = col("bytes_scanned")
    size_bytes = col("size_bytes")
    is_full_scan = (
        scanned_bytes * full_scan_threshold.denominator
        >= size_bytes * full_scan_threshold.numerator
    )
    return (
        join_dimension(scans, sizes.filter(size_bytes > 0), ["snapshot_id", "table_id"])
        .groupBy("table_id")
        .agg(
            count("*").alias("jobs"),
            count_if(is_full_scan).alias("full_scans"),
            avg(scanned_bytes / size_bytes).alias("mean_share"),
        )
    )


def measure_layout_change_effect(
    jobs: DataFrame, listings: DataFrame, batches: DataFrame, window_days: int = 14
) -> DataFrame:
    """Compare bytes scanned before and after each partitioning or clustering change.

    The change happened between two listings, so the "before" window ends at the earlier one and
    the "after" window starts at the later one. Each window spans ``window_days``.
    """
    keys = ["table_id", "snapshot_id"]
    snapshot_window = Window.partitionBy("table_id").orderBy("snapshot_id")
    layout = struct("partition_column", format_cluster_columns())
    changes = materialize(
        join_dimension(listings, snapshot_times(batches), ["snapshot_id"])
        .select(
            *keys,
            lag("extracted_at").over(snapshot_window).alias("old_until"),
            col("extracted_at").alias("new_since"),
            (layout != lag(layout).over(snapshot_window)).alias("differs"),
        )
        .filter("differs")
    )

    def get_bytes_in_window(start: Column) -> Column:
        in_window = (col("start_ts") >= start) & (
            col("start_ts") < add_micros(start, window_days * DAY)
        )
        return when(in_window, col("bytes_scanned"))

    bytes_before = get_bytes_in_window(add_micros(col("old_until"), -window_days * DAY))
    bytes_after = get_bytes_in_window(col("new_since"))
    reads = _get_reads_with_scan_bytes(jobs).select(
        explode("tables_read").alias("table_id"), "job_id", "start_ts", "bytes_scanned"
    )
    reads_by_change = (
        join_dimension(reads, changes, ["table_id"])
        .unionByName(changes, allowMissingColumns=True)
        .groupBy(*keys)
    )
    return reads_by_change.agg(
        count(bytes_before).alias("jobs_before"),
        count(bytes_after).alias("jobs_after"),
        avg(bytes_before).alias("mean_bytes_before"),
        avg(bytes_after).alias("mean_bytes_after"),
    )


def _get_reads_with_scan_bytes(jobs: DataFrame) -> DataFrame:
    return with_tables_read(jobs.filter(succeeded() & col("bytes_scanned").isNotNull()))
