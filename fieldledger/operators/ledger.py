"""The warnings ledger: one row per finding, five text columns.

Every check in this library returns ledger rows instead of printing; a run's findings are the
union of those rows and are written beside the submission tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LEDGER_COLUMNS = ["deployment", "row", "table", "type", "message"]
LEDGER_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in LEDGER_COLUMNS])

# Deployment value of findings that concern a whole table rather than a row.
TABLE_WIDE = "All"


def _lit_or_col(v) -> Column:
    if isinstance(v, Column):
        return v
    return F.lit(v)


def ledger_rows(df: DataFrame, *, deployment, row, table, type, message) -> DataFrame:
    """Shape findings in ``df`` as ledger rows; each argument is a Column or a literal."""
    return df.select(*[_lit_or_col(v).cast("string").alias(n) for n, v in zip(
        LEDGER_COLUMNS, [deployment, row, table, type, message])])


def empty_ledger(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], LEDGER_SCHEMA)


def union_ledgers(spark: SparkSession, parts: list[DataFrame]) -> DataFrame:
    """Append findings from many checks into one ledger."""
    parts = [p.select(*LEDGER_COLUMNS) for p in parts]
    if not parts:
        return empty_ledger(spark)
    return reduce(lambda a, b: a.unionByName(b), parts)


def table_wide(spark: SparkSession, table: str, type_: str, message: str) -> DataFrame:
    """A single table-wide finding."""
    return spark.createDataFrame([(TABLE_WIDE, None, table, type_, message)], LEDGER_SCHEMA)
