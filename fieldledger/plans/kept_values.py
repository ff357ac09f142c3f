"""Stored values that a submission leaves blank, kept in every table that has stored twins.

Each table's cells are compared with their twins in one projection, which also gives the table its final values, so
what the ledger says was kept is what gets written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.codes import organization_from_code
from ..operators import relational as rel
from ..operators.ledger import ledger_rows, union_ledgers
from ..operators.reconcile import keep_stored_values
from ..session import materialize
from ..sources.tables import read_table
from .bundles import RECORDING_HEADERS, RECORDING_KINDS, STORED_NAMES, publish, submission_deployments, submitted_recordings
from .contract import conform
from .qa import load_cells
from .snapshot import device_code_items

KEYS = ["organization_code", "deployment_code"]
# How each column that submitted and stored deployments share is compared.
DEPLOYMENT_KINDS = {
    "project_code": "text", "site_code": "text", "deployment_device_codes": "codes", "deployment_water_depth_m": "number",
    "deployment_datetime": "instant", "recovery_datetime": "instant", "deployment_latitude": "number",
    "deployment_longitude": "number", "deployment_comments": "text",
}


def load_stored_deployments(spark: SparkSession, root: str) -> DataFrame:
    """Stored deployments with their device codes as a comma list."""
    stored = read_table(spark, root, "stored_deployments")
    codes = rel.ordered_list(device_code_items(stored, read_table(spark, root, "stored_devices")), "id", "device_code",
                             ["pos"], "deployment_device_codes")
    return stored.join(codes, "id", "left")


def load_stored_recordings(spark: SparkSession, root: str) -> DataFrame:
    """Stored recordings with their deployment's code and the column names of submitted ones."""
    deployments = read_table(spark, root, "stored_deployments", ["id", "deployment_code"])
    stored = read_table(spark, root, "stored_recordings").join(
        deployments.withColumnRenamed("id", "deployment_id"), "deployment_id")
    return stored.withColumnsRenamed({old: new for new, old in STORED_NAMES.items()})


def kept_deployments(submitted: DataFrame, stored: DataFrame) -> DataFrame:
    """Submitted deployments with stored values where they are blank, and their ``changes``."""
    return keep_stored_values(submitted, stored, KEYS, DEPLOYMENT_KINDS)


def kept_recordings(submitted: DataFrame, stored: DataFrame) -> DataFrame:
    """Submitted recordings with stored values where they are blank, and their ``changes``."""
    kinds = {c: RECORDING_KINDS.get(c, "text") for c in RECORDING_HEADERS}
    return keep_stored_values(submitted, stored, [*KEYS, "recording_code"], kinds)


def change_rows(kept: DataFrame, table: str, row_code: str) -> DataFrame:
    """One row per cell in which a submitted row differs from its stored twin."""
    return kept.select(F.lit(table).alias("table_name"), "deployment_code", F.col(row_code).alias("row_code"),
                       F.inline("changes")).select("table_name", "deployment_code", "row_code", "column_name", "stored_value",
                                                   "final_value", "type")


def change_ledger(kept: DataFrame, table: str, row_code: str) -> DataFrame:
    """The changes as warnings: stored values that stay, and those that the submission replaces."""
    return ledger_rows(change_rows(kept, table, row_code), deployment=F.col("deployment_code"), row=F.col("row_code"),
                       table=table, type=F.col("type"), message=F.concat(
                           "column_name", F.lit(": "), F.coalesce("stored_value", F.lit("NA")), F.lit(" -> "), "final_value"))


def stored_values_kept(spark: SparkSession, root: str) -> DataFrame:
    """Every cell in which the deployments and recordings of a submission differ from their stored twins.

    Writes both tables with their final values, and the warnings.
    """
    cells = load_cells(spark, root)
    recordings = submitted_recordings(cells).withColumn("organization_code", organization_from_code("deployment_code"))
    tables = {
        "deployments": (kept_deployments(submission_deployments(cells, read_table(spark, root, "field_log")),
                                         load_stored_deployments(spark, root)), "deployment_code"),
        "recordings": (kept_recordings(recordings, load_stored_recordings(spark, root)), "recording_code")}
    tables = {name: (materialize(df, f"kept-{name}"), code) for name, (df, code) in tables.items()}
    publish(spark, "stored_values_kept", {name: conform(df, name) for name, (df, _) in tables.items()} | {
        "warnings": union_ledgers(spark, [change_ledger(df, name, code) for name, (df, code) in tables.items()])})
    return rel.union_all([change_rows(df, name, code) for name, (df, code) in tables.items()])
