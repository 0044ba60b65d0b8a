"""Schema definitions for all source tables. ``NOT NULL`` marks the required columns."""

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, StringType, StructType

_SCHEMA_DDL = {
    "query_log": """
        job_id bigint NOT NULL, user_name string NOT NULL, default_dataset string,
        start_ts timestamp_ntz NOT NULL, duration_ms bigint, bytes_scanned bigint,
        status string NOT NULL, query_text string, labels_json string, batch_id bigint NOT NULL""",
    "catalog_tables": """
        dataset string NOT NULL, table_name string NOT NULL, created_at timestamp_ntz NOT NULL,
        size_bytes bigint, partition_column string, cluster_columns array<string>,
        snapshot_id bigint NOT NULL""",
    "catalog_columns": """
        dataset string NOT NULL, table_name string NOT NULL, column_name string NOT NULL,
        ordinal int NOT NULL, data_type string NOT NULL, snapshot_id bigint NOT NULL""",
    "catalog_views": """
        dataset string NOT NULL, table_name string NOT NULL, view_sql string,
        snapshot_id bigint NOT NULL""",
    "extract_batches": """
        batch_id bigint NOT NULL, window_start timestamp_ntz NOT NULL,
        window_end timestamp_ntz NOT NULL, extracted_at timestamp_ntz NOT NULL""",
    "run_log_lines": "run_id string NOT NULL, line_no bigint NOT NULL, line string NOT NULL",
    "sql_scripts": "script_path string NOT NULL, sql_text string NOT NULL",
    "job_table_scans": """
        job_id bigint NOT NULL, dataset string NOT NULL, table_name string NOT NULL,
        table_bytes bigint, partitions_read bigint, partitions_total bigint""",
}
# A modelling tool logs its jobs and views separately, using the same schemas.
_SCHEMA_DDL |= {
    "transform_log": _SCHEMA_DDL["query_log"],
    "transform_views": _SCHEMA_DDL["catalog_views"],
}

# The column that identifies which extract a row came from.
EXTRACT_KEYS = {
    "query_log": "batch_id",
    "catalog_tables": "snapshot_id",
    "catalog_columns": "snapshot_id",
}


class MissingColumnError(ValueError):
    """Raised when an input is missing a required column."""


def get_schema(table: str) -> StructType:
    """Return the declared schema of a source table."""
    return StructType.fromDDL(_SCHEMA_DDL[table])


def require_columns(
    actual_schema: StructType, expected_schema: StructType, source_name: str
) -> None:
    """Raise ``MissingColumnError``, naming the source and columns, if any required column is missing."""
    actual_names = {name.lower() for name in actual_schema.names}
    missing = [
        field.name
        for field in expected_schema
        if not (field.nullable or field.name in actual_names)
    ]
    if missing:
        raise MissingColumnError(
            f"{source_name} lacks required column(s): {', '.join(missing)}"
        )


def conform_to_schema(df: DataFrame, table: str, *extra_columns: str) -> DataFrame:
    """Select and cast the columns of ``df`` to the declared schema of ``table``, matching by name.

    Missing optional columns become null and missing required columns raise an error. Unknown columns
    are dropped unless listed in ``extra_columns``. Arrays that arrive as JSON strings, as they do from
    databases, are parsed.
    """
    expected_schema = get_schema(table)
    require_columns(df.schema, expected_schema, table)
    actual_types = {field.name.lower(): field.dataType for field in df.schema}
    if not extra_columns and df.dtypes == [
        (f.name, f.dataType.simpleString()) for f in expected_schema
    ]:
        return df
    select_exprs = []
    for field in expected_schema:
        sql_type = field.dataType.simpleString()
        if (
            isinstance(field.dataType, ArrayType)
            and actual_types.get(field.name) == StringType()
        ):
            expr = f"from_json({field.name}, '{sql_type}')"
        else:
            expr = f"CAST({field.name if field.name in actual_types else 'NULL'} AS {sql_type})"
        select_exprs.append(f"{expr} AS {field.name}")
    return df.selectExpr(*select_exprs, *extra_columns)
