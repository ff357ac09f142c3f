"""What each deployment has, and what it still lacks before it can be submitted."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.sheets import flatten_sheet_payloads
from ..sources.tables import read_table
from .bundles import ready_rows
from .devices import load_matches
from .fieldlog import load_harmonized
from .qa import KEYS, load_cells, missing_settings, numbered_recordings
from .trackers import TRACKER_TITLES, UPLOAD_SHEET, awaiting_upload

COUNTS = ["n_recorders", "n_missing_settings", "n_devices", "n_missing_files", "n_awaiting_upload"]


def readiness(logs: DataFrame, recorders: DataFrame, ready: DataFrame, stored: DataFrame, missing: DataFrame,
              matches: DataFrame, awaiting: DataFrame) -> DataFrame:
    """Flags and counts of every deployment in the field log or the QA workbook.

    All inputs hold ``deployment_code``, ``matches`` also ``file_id``. Each input is counted by itself in one
    aggregation over their union, so that no input multiplies another.
    """
    def marks(rows: DataFrame, **values: Column) -> DataFrame:
        return rows.select("deployment_code", *[values.get(c, F.lit(0)).cast("long").alias(c)
                                                for c in ("in_field_log", "is_ready", "is_stored", *COUNTS)])

    one = F.lit(1)
    parts = [marks(logs, in_field_log=one), marks(recorders, n_recorders=one), marks(ready, is_ready=one),
             marks(stored, is_stored=one), marks(missing, n_missing_settings=one),
             marks(matches, n_devices=one, n_missing_files=F.col("file_id").isNull()), marks(awaiting, n_awaiting_upload=one)]
    flags = [(F.max(c) > 0).alias(c) for c in ("in_field_log", "is_ready", "is_stored")]
    return (reduce(DataFrame.unionByName, parts).where("deployment_code is not null").groupBy("deployment_code")
            .agg(*flags, *[F.sum(c).alias(c) for c in COUNTS]).where("in_field_log or n_recorders > 0")
            .select("deployment_code", "in_field_log", "n_recorders", "is_ready", "is_stored", *COUNTS[1:]))


def deployment_readiness(spark: SparkSession, root: str) -> DataFrame:
    """Per deployment, what is there and what is still missing before it can be submitted."""
    cells = load_cells(spark, root)
    recorders = numbered_recordings(cells).select(*KEYS, "deployment_code")
    stored = read_table(spark, root, "stored_deployments", ["deployment_code"])
    pages = read_table(spark, root, "sheet_payloads").where(F.col("sheet_name") == UPLOAD_SHEET)
    return readiness(load_harmonized(spark, root), recorders, recorders.join(ready_rows(cells), KEYS, "left_semi"), stored,
                     missing_settings(cells).join(recorders, KEYS), load_matches(spark, root),
                     awaiting_upload(flatten_sheet_payloads(pages, TRACKER_TITLES), stored))
