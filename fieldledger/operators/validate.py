"""Table validation: row rules that yield warnings-ledger rows, schema checks against a column
contract, vocabulary checks and UTF-8 scrubbing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import is_blank
from .ledger import TABLE_WIDE, empty_ledger, ledger_rows, union_ledgers

# Timezone text of the UTC form: UTC, then an optional sign and up to five digits or colons.
TIMEZONE_PATTERN = r"^UTC[+-]?[0-9:]{0,5}$"

# Start and end column pairs checked for future starts and for order.
TIME_PAIRS = [
    ("deployment_datetime", "recovery_datetime"),
    ("recording_start_datetime", "recording_end_datetime"),
    ("recording_usable_start_datetime", "recording_usable_end_datetime"),
    ("analysis_start_datetime", "analysis_end_datetime"),
    ("detection_start_datetime", "detection_end_datetime"),
    ("recording_interval_start_datetime", "recording_interval_end_datetime"),
]


def scrub_utf8(df: DataFrame) -> DataFrame:
    """Delete invalid byte sequences from every text column; valid text is untouched."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.StringType):
            c = F.when(F.is_valid_utf8(c) | c.isNull(), c) \
                .otherwise(F.regexp_replace(F.make_valid_utf8(c), "\ufffd", ""))
        cols.append(c.alias(f.name))
    return df.select(*cols)


def timezone_invalid(c: Column) -> Column:
    """True for a missing timezone or text not of the UTC form."""
    return ~F.coalesce(F.trim(c).rlike(TIMEZONE_PATTERN), F.lit(False))


def out_of_bounds(df: DataFrame, key_cols: list[str], lat: str, lon: str) -> DataFrame:
    """Rows (one per failing coordinate) beyond ±90 latitude or ±180 longitude; bounds pass."""
    la = df.where((F.col(lat) < -90) | (F.col(lat) > 90)).select(
        *key_cols, F.lit("Latitude Out of Bounds").alias("type"), F.col(lat).alias("value"))
    lo = df.where((F.col(lon) < -180) | (F.col(lon) > 180)).select(
        *key_cols, F.lit("Longitude Out of Bounds").alias("type"), F.col(lon).alias("value"))
    return la.unionByName(lo)


def start_after_end(df: DataFrame, start: str, end: str) -> Column:
    return F.col(start).isNotNull() & F.col(end).isNotNull() & (F.col(start) > F.col(end))


def future_start(df: DataFrame, start: str, as_of) -> Column:
    return F.coalesce(F.col(start) > F.lit(as_of).cast("timestamp"), F.lit(False))


def row_rules_ledger(df: DataFrame, table: str, deployment: str, row: str,
                     rules: list[tuple[str, Column, Column]]) -> DataFrame:
    """All row rules of a table in one pass: each rule is (type, failing predicate, message).

    Every rule is evaluated in a single projection over one scan; failing (row, rule) pairs are
    exploded out, so adding rules does not add scans.
    """
    findings = F.array(*[F.when(pred, F.struct(F.lit(t).alias("type"), msg.cast("string").alias("message")))
                         for t, pred, msg in rules])
    hit = df.select(F.col(deployment).cast("string").alias("__dep"), F.col(row).cast("string").alias("__row"),
                    F.explode(F.filter(findings, lambda x: x.isNotNull())).alias("__f"))
    return ledger_rows(hit, deployment=F.col("__dep"), row=F.col("__row"), table=table,
                       type=F.col("__f.type"), message=F.col("__f.message"))


def not_in_vocabulary(df: DataFrame, col: str, vocab: DataFrame, code_col: str = "code") -> DataFrame:
    """Rows of ``df`` whose ``col`` is null or not among the vocabulary codes (exact text)."""
    codes = vocab.select(F.col(code_col).alias("__code")).distinct()
    return df.join(codes, df[col] == codes["__code"], "left_anti")


# ---- column contract -------------------------------------------------------------------------

def check_columns(spark: SparkSession, table: str, columns: list[str], required: list[str],
                  archive: list[str] | None = None, known: list[str] | None = None,
                  keep_extra: bool = False) -> DataFrame:
    """Schema checks of one table: missing mandatory columns, missing archive-profile columns and
    (when extras are kept) extra columns. One table-wide ledger row per finding type."""
    rows = []
    missing = [c for c in required if c not in columns]
    if missing:
        rows.append((TABLE_WIDE, None, table, "Missing Columns", ", ".join(missing)))
    if archive is not None:
        miss_arch = [c for c in archive if c not in columns]
        if miss_arch:
            rows.append((TABLE_WIDE, None, table, "Missing NCEI Columns", ", ".join(miss_arch)))
    if keep_extra and known is not None:
        extra = [c for c in columns if c not in known]
        if extra:
            rows.append((TABLE_WIDE, None, table, "Extra Columns", ", ".join(extra)))
    if not rows:
        return empty_ledger(spark)
    from .ledger import LEDGER_SCHEMA
    return spark.createDataFrame(rows, LEDGER_SCHEMA)


def summarize_warnings(ledger: DataFrame) -> DataFrame:
    """Table-wide versus row-level findings: count, distinct types and distinct deployments."""
    scope = F.when(F.col("deployment") == TABLE_WIDE, F.lit("table")).otherwise(F.lit("row"))
    return ledger.groupBy(scope.alias("scope")).agg(
        F.count(F.lit(1)).alias("n_warnings"),
        F.array_join(F.array_sort(F.collect_set("type")), ", ").alias("types"),
        F.count_distinct("deployment").alias("n_deployments"))


def blank_cell(kind: Column, text: Column) -> Column:
    """A sheet cell that holds nothing: kind missing, or text that is blank after trimming."""
    return (kind == "missing") | ((kind == "text") & is_blank(text))


__all__ = ["scrub_utf8", "timezone_invalid", "out_of_bounds", "start_after_end", "future_start",
           "row_rules_ledger", "not_in_vocabulary", "check_columns", "summarize_warnings", "blank_cell",
           "TIME_PAIRS", "union_ledgers"]
