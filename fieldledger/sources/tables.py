"""Readers for the landed tables of one monitoring program.

A *root* is a folder (or URI) holding one Parquet dataset per table, named ``<table>.parquet``.
Readers select only the columns a job uses, so the Parquet scan prunes the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import use_utc

# The landed tables and what each holds.
LANDED_TABLES = {
    "logger_readings": "one data line of a logger CSV: file_id, line_no, time_text, value_text",
    "logger_files": "one landed logger file: file_id, file_path, size_bytes, modified_at, header_line",
    "field_log": "one row of the hand-kept deployment sheet, all text",
    "qa_cells": "one non-banner cell of the QA workbook with its kind and typed value",
    "usable_windows": "FPOD usable window per deployment, all text",
    "stored_deployments": "deployments already stored in the central database",
    "stored_recordings": "recordings already stored",
    "stored_devices": "devices already stored",
    "stored_datasets": "temperature datasets already stored",
    "vocabulary": "long list of codes per vocabulary table",
    "analyses": "submitted analysis rows, all text",
    "detections": "submitted detections",
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def as_instants(df: DataFrame) -> DataFrame:
    """Read zone-less timestamp columns as UTC instants (the landed tables store UTC wall time)."""
    from pyspark.sql import functions as F
    from pyspark.sql.types import TimestampNTZType
    ntz = {f.name for f in df.schema.fields if isinstance(f.dataType, TimestampNTZType)}
    if not ntz:
        return df
    return df.select(*[F.col(c).cast("timestamp").alias(c) if c in ntz else F.col(c) for c in df.columns])


def read_table(spark: SparkSession, root: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read one landed table, optionally projecting ``columns``; times come back as UTC instants."""
    use_utc(spark)
    df = spark.read.parquet(table_path(root, name))
    return as_instants(df.select(*columns) if columns else df)


def read_with_row_id(spark: SparkSession, root: str, name: str, columns: list[str] | None = None,
                     row_id: str = "_row") -> DataFrame:
    """Read a table that has no key of its own, adding a stable source-row identity.

    The identity is the file path and the row's index inside the Parquet file, so it is the same
    on every recomputation, including task retries after a lost executor.
    """
    use_utc(spark)
    df = spark.read.parquet(table_path(root, name))
    cols = columns or [c for c in df.columns]
    from pyspark.sql import functions as F
    ident = F.concat_ws("#", F.col("_metadata.file_path"), F.col("_metadata.row_index").cast("string"))
    return as_instants(df.select(*cols, ident.alias(row_id)))
