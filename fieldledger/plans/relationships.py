"""Keys in sheets, files and snapshot that lead to no parent row, or to several where one is expected.

Child and parent keys of all relationships are counted in one aggregation, so no table is joined and each is read once
for each of its keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import relational as rel
from ..operators.ledger import ledger_rows
from ..session import materialize
from ..sources.tables import read_table
from .analyses import SPLIT_QUALIFIED_CODES_SQL, split_qualified_codes
from .bundles import publish
from .fieldlog import HARMONIZED_FIELD_LOG_SQL, load_harmonized
from .loggers import LOGGER_FILE_CATALOGUE_SQL, load_catalogue
from .qa import RECORDING_CODES_NUMBERED_SQL, recording_codes_numbered
from .windows import USABLE_WINDOWS_PARSED_SQL, usable_windows_parsed

_SIDES = {
    "reading_file": ("SELECT file_id FROM logger_readings", "SELECT file_id FROM logger_files"),
    "recording_deployment": ("SELECT deployment_id FROM stored_recordings", "SELECT id FROM stored_deployments"),
    "dataset_deployment": ("SELECT deployment_id FROM stored_datasets", "SELECT id FROM stored_deployments"),
    "deployment_parent": ("SELECT parent_deployment_id FROM stored_deployments", "SELECT id FROM stored_deployments"),
    "deployment_device": ("SELECT unnest(device_ids) FROM stored_deployments", "SELECT id FROM stored_devices"),
    "dataset_device": ("SELECT device_id FROM stored_datasets", "SELECT id FROM stored_devices"),
    **{name: (f"SELECT deployment_code FROM ({sql})", f"SELECT deployment_code FROM ({HARMONIZED_FIELD_LOG_SQL})")
       for name, sql in (("qa_field_log", RECORDING_CODES_NUMBERED_SQL), ("window_field_log", USABLE_WINDOWS_PARSED_SQL),
                         ("file_field_log", LOGGER_FILE_CATALOGUE_SQL), ("analysis_field_log", SPLIT_QUALIFIED_CODES_SQL))},
}
# DuckDB statement of the broken relationships, over the landed tables as views.
BROKEN_RELATIONSHIPS_SQL = " UNION ALL ".join(f"""
SELECT '{name}' AS relationship, CAST(c.k AS VARCHAR) AS child_key, c.n AS n_children, coalesce(p.n, 0) AS n_parents
FROM (SELECT k, count(*) AS n FROM ({child}) x(k) WHERE k IS NOT NULL GROUP BY k) c
LEFT JOIN (SELECT k, count(*) AS n FROM ({parent}) x(k) GROUP BY k) p ON p.k = c.k
WHERE coalesce(p.n, 0) <> 1""" for name, (child, parent) in _SIDES.items())


def broken_keys(relationships: dict[str, tuple[DataFrame, DataFrame]]) -> DataFrame:
    """(relationship, child_key, n_children, n_parents) of child keys whose number of parent rows isn't one.

    Each relationship gives the one-column tables of its child and parent keys. Null keys are left out; keys are
    compared as text.
    """
    def side(name: str, keys: DataFrame, parents: int) -> DataFrame:
        key: Column = F.col(f"`{keys.columns[0]}`").cast("string")
        return keys.select(F.lit(name).alias("relationship"), key.alias("child_key"), F.lit(1 - parents).alias("__child"),
                           F.lit(parents).alias("__parent"))

    keys = rel.union_all([side(name, df, k) for name, pair in relationships.items() for k, df in enumerate(pair)])
    return (keys.where("child_key is not null").groupBy("relationship", "child_key")
            .agg(F.sum("__child").alias("n_children"), F.sum("__parent").alias("n_parents"))
            .where("n_children > 0 and n_parents <> 1"))


def broken_relationships(spark: SparkSession, root: str) -> DataFrame:
    """Keys without a parent row, or with several, over readings, files, sheets, analyses and snapshot.

    Writes one warning for each.
    """
    def keys(table: str, column: str) -> DataFrame:
        return read_table(spark, root, table, [column])

    deployments, devices = keys("stored_deployments", "id"), keys("stored_devices", "id")
    log = load_harmonized(spark, root).select("deployment_code")
    out = materialize(broken_keys({
        "reading_file": (keys("logger_readings", "file_id"), keys("logger_files", "file_id")),
        "recording_deployment": (keys("stored_recordings", "deployment_id"), deployments),
        "dataset_deployment": (keys("stored_datasets", "deployment_id"), deployments),
        "deployment_parent": (keys("stored_deployments", "parent_deployment_id"), deployments),
        "deployment_device": (keys("stored_deployments", "device_ids").select(F.explode("device_ids")), devices),
        "dataset_device": (keys("stored_datasets", "device_id"), devices),
        "qa_field_log": (recording_codes_numbered(spark, root).select("deployment_code"), log),
        "window_field_log": (usable_windows_parsed(spark, root).select("deployment_code"), log),
        "file_field_log": (load_catalogue(spark, root).select("deployment_code"), log),
        "analysis_field_log": (split_qualified_codes(spark, root).select("deployment_code"), log)}), "broken-keys")
    publish(spark, "broken_relationships", {"warnings": ledger_rows(
        out, deployment=F.when(F.col("relationship").endswith("_field_log"), F.col("child_key")), row=F.col("child_key"),
        table=F.col("relationship"), type=F.when(F.col("n_parents") == 0, "Missing Parent").otherwise("Several Parents"),
        message=F.format_string("%d rows lead to %d parent rows", "n_children", "n_parents"))})
    return out
