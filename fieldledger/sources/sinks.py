"""Sinks: the submission folder (one folder of headered CSV files per table) and per-device series files."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.times import ISO_FORMAT


def _as_text(df: DataFrame) -> DataFrame:
    """Format a table for CSV: instants as ISO text, booleans as TRUE/FALSE, whole numbers plain."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.TimestampType) or isinstance(f.dataType, T.TimestampNTZType):
            c = F.date_format(c, ISO_FORMAT)
        elif isinstance(f.dataType, T.BooleanType):
            c = F.when(c, F.lit("TRUE")).when(~c, F.lit("FALSE"))
        elif isinstance(f.dataType, (T.LongType, T.IntegerType)):
            c = c.cast("string")
        cols.append(c.alias(f.name))
    return df.select(*cols)


def write_csv_table(df: DataFrame, path: str) -> None:
    """Write one headered CSV table as a folder of part files; nulls are empty fields and quotes are escaped."""
    (_as_text(df).write.mode("overwrite").option("header", True).option("nullValue", "")
     .option("emptyValue", "").option("escape", '"').csv(path))


def write_submission(bundle: Mapping[str, DataFrame], folder: str, scrub: bool = True) -> dict[str, str]:
    """Write each bundle table, the warnings ledger included, as ``<folder>/<table>``.

    Entries with no columns are skipped; a zero-row table still gets its header. Text columns are
    scrubbed of invalid byte sequences first.
    """
    from ..operators.validate import scrub_utf8
    paths = {}
    for name, df in bundle.items():
        if df is None or not df.columns:
            continue
        path = f"{folder.rstrip('/')}/{name}"
        write_csv_table(scrub_utf8(df) if scrub else df, path)
        paths[name] = path
    return paths


def read_submission_counts(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Rows per written table, read back from the files themselves."""
    reader = spark.read.option("header", True).option("multiLine", True).option("escape", '"')
    parts = [reader.csv(p).select(F.lit(n).alias("table"), F.lit(p).alias("path"))
             for n, p in paths.items()]
    if not parts:
        return spark.createDataFrame([], "table string, path string, n_rows long")
    from functools import reduce
    allrows = reduce(lambda a, b: a.unionByName(b), parts)
    return allrows.groupBy("table", "path").agg(F.count(F.lit(1)).alias("n_rows"))


def write_series(df: DataFrame, folder: str, partition_by: list[str],
                 time_col: str = "reading_time", time_format: str = "yyyy-MM-dd HH:mm:ss") -> None:
    """One CSV folder per partition key (for example deployment and device) of a series.

    Rows are range-partitioned by the keys and then time, so each folder is written by few tasks
    while a device holding a large share of all readings is split by time across several tasks
    instead of landing in one; each file is in time order.
    """
    out = (df.repartitionByRange(*partition_by, time_col).sortWithinPartitions(*partition_by, time_col)
           .withColumn(time_col, F.date_format(time_col, time_format)))
    (out.write.mode("overwrite").partitionBy(*partition_by)
     .option("header", True).option("nullValue", "").csv(folder))
