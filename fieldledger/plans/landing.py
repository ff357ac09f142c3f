"""The landing folder of logger files: reading it whole, and keeping its stored readings up to date.

Stored readings lie in batches, one a refresh. The listing of each refresh tells, for every present file, how large and
how old it was and which batch holds its readings. So a refresh reads and writes only new and changed files; readings of
removed and replaced files are left behind, as no current listing names them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import relational as rel
from ..operators.ledger import ledger_rows
from ..session import materialize
from ..sources.logger_csv import read_file_tree
from .bundles import publish

LISTING = "file_id long, size_bytes long, modified_at timestamp, batch string, n_readings long"
READING = ["file_id", "line_no", "time_text", "value_text"]


def landed_readings(spark: SparkSession, folder: str, files: DataFrame) -> DataFrame:
    """(file_id, time_text, value_text, value_column) of every CSV under ``folder``, each read under its own header.

    A file lies in a folder named by its id. Writes a warning for each of ``files`` (file_id, file_path) that is absent,
    and for each file without a time or value column.
    """
    readings, found = read_file_tree(spark, folder, file_id=F.regexp_extract("file_path", r"([0-9]+)/[^/]+$", 1).cast("long"))
    found = found.drop("file_path")
    absent = files.join(found, "file_id", "left_anti")
    unnamed = found.where("time_column is null or value_column is null").join(files, "file_id", "left")
    warnings = rel.union_all([
        ledger_rows(df, deployment=None, row=F.col("file_id"), table="logger_files", type=kind, message=F.col("file_path"))
        for df, kind in ((absent, "Missing File"), (unnamed, "Missing Time or Value Column"))])
    publish(spark, "landed_readings", {"warnings": warnings})
    return readings.select("file_id", "time_text", "value_text", "value_column")


def last_listing(spark: SparkSession, store: str, run: int) -> DataFrame:
    """The listing that refresh number ``run`` of ``store`` left; empty before the first."""
    return spark.read.schema(LISTING).parquet(f"{store}/listings/run={run}") if run else spark.createDataFrame([], LISTING)


def stored_readings(spark: SparkSession, store: str, run: int) -> DataFrame:
    """The readings of the files that were present at refresh number ``run``."""
    named = last_listing(spark, store, run).where("n_readings > 0").select("file_id", "batch")
    if named.isEmpty():
        return spark.createDataFrame([], "file_id long, line_no long, time_text string, value_text string")
    return spark.read.parquet(f"{store}/readings").join(named, ["batch", "file_id"]).select(*READING)


def refresh(spark: SparkSession, store: str, run: int, present: DataFrame, read: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Refresh number ``run`` (from 1) of the readings in ``store``, for the ``present`` files (file_id, size_bytes, modified_at).

    ``read`` gets the ids of new and changed files and returns their readings; other files aren't read. Returns a row
    per file of this or the last listing: change, and its stored readings before and after. The listing is written
    last, so a refresh that stopped half-way can be run again under the same number.
    """
    old = last_listing(spark, store, run - 1).withColumn("was", F.lit(True))
    now = present.select("file_id", *[F.col(c).alias(f"new_{c}") for c in ("size_bytes", "modified_at")]).withColumn("now", F.lit(True))
    same = F.col("size_bytes").eqNullSafe(F.col("new_size_bytes")) & F.col("modified_at").eqNullSafe(F.col("new_modified_at"))
    change = F.when(F.col("was").isNull(), "new").when(F.col("now").isNull(), "removed").when(same, "unchanged").otherwise("changed")
    files = materialize(old.join(now, "file_id", "full").withColumn("change", change), "listed-files")
    batch = uuid.uuid4().hex
    wanted = files.where("change in ('new', 'changed')").select("file_id")
    read(wanted).select(*READING).write.parquet(f"{store}/readings/batch={batch}")
    written = spark.read.parquet(f"{store}/readings/batch={batch}").groupBy("file_id").agg(F.count(F.lit(1)).alias("n_new"))
    kept = F.col("change") == "unchanged"
    files = materialize(files.join(written, "file_id", "left").withColumns({
        "n_before": F.coalesce("n_readings", F.lit(0)),
        "n_after": F.when(kept, F.col("n_readings")).when(F.col("change") == "removed", 0).otherwise(F.coalesce("n_new", F.lit(0)))}), "refreshed-files")
    files.where("change <> 'removed'").select(
        "file_id", F.col("new_size_bytes").alias("size_bytes"), F.col("new_modified_at").alias("modified_at"),
        F.when(kept, F.col("batch")).otherwise(F.lit(batch)).alias("batch"), F.col("n_after").alias("n_readings")
    ).write.parquet(f"{store}/listings/run={run}")
    return files.select("file_id", "change", "n_before", "n_after")
