"""Readers for trees of landed logger files.

``file_inventory`` lists files without reading their content. ``read_file_tree`` reads CSVs under their own
headers; a plain CSV read over files with different headers would map columns by position and silently swap
them. ``record_temperatures`` pulls one record type out of mixed-record vendor logs already loaded as lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import as_number
from ..operators.series import FEW_FILES, VALUE_COLUMNS
from ..session import materialize

# Header names of the time column, in order of preference.
TIME_COLUMNS = ["ChunkEnd", "Datetime_UTC", "Time_UTC"]

# Fields from a record's type to its value, per record type.
RECORD_VALUE_OFFSETS = {"TEMP": 7, "TEMP_STATS": 9}

# Header name of the record-type field in mixed-record logs.
RECORD_TYPE_HEADER = "RECORD TYPE"

# A line that is a CSV record of its own: each field is wholly in quotes or has none, so no quoted text goes on in the next line.
_FIELD = r'(?:(?:"[^"]*+")++|[^",]*+)'
WHOLE_RECORD = rf"^{_FIELD}(?:,{_FIELD})*+\r?\z"
BLANK_LINE = r"^[\x00-\x20]+\z"

FEW_PATHS = 1000
"""Up to so many files with records over several lines are picked by name, so that no other file is opened for them."""


def file_inventory(spark: SparkSession, root: str, pattern: str = "*.csv") -> DataFrame:
    """One row per file under ``root`` matching ``pattern``: path, size and modification time.

    Uses the binary-file source with content pruned away, so only file metadata is read.
    """
    df = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
          .option("pathGlobFilter", pattern).load(root))
    return df.select(F.col("path").alias("file_path"), F.col("length").alias("size_bytes"),
                     F.col("modificationTime").alias("modified_at"))


def file_headers(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """(file_path, names, whole): the comma-separated names in the first line of each file under ``folder``, and whether
    a record may go on over several lines, or a line is blank but not empty, so that the file must be read whole.

    Lines are numbered in reading order within a file's first block, so the first is the smallest. Whether a line needs the
    whole file is gathered as a set of at most two values: with a set, Spark keeps one entry a file in a hash table, while a
    text beside plain flags would have it sort all lines of a task by file.
    """
    first, value = F.col("_metadata.file_block_start") == 0, F.col("value")
    lines = (spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", pattern).option("lineSep", "\n").text(folder)
             .select(F.col("_metadata.file_path").alias("file_path"), F.when(first, value).alias("line"),
                     F.when(first, F.monotonically_increasing_id()).alias("__place"),
                     (value.rlike(BLANK_LINE) | ~value.rlike(WHOLE_RECORD)).alias("whole")))
    found = lines.groupBy("file_path").agg(F.min_by("line", "__place").alias("line"), F.collect_set("whole").alias("whole"))
    return found.select("file_path", F.split(F.regexp_replace("line", "\r$", ""), ",").alias("names"),
                        F.array_contains("whole", True).alias("whole"))


def first_named(names: Column, wanted: list[str]) -> Column:
    """The first of ``wanted`` that the array ``names`` holds, else null."""
    return F.coalesce(*[F.when(F.array_contains(names, w), F.lit(w)) for w in wanted])


def read_file_tree(spark: SparkSession, folder: str, pattern: str = "*", **facts: Column) -> tuple[DataFrame, DataFrame]:
    """All readings of a tree of logger CSVs, each file under its own header, and the headers.

    Returns (file_path, time_text, value_text, value_column) with a row per data line, and (file_path, time_column,
    value_column) with a row per file, both with the ``facts`` about a file, made of its file_path once. Column order and
    number may differ between files: lines are read once by place, and each file's header says which places hold time and
    value. A file without a known time or value column gives no readings. Empty text and ``NA`` are null; other text stays
    as it is, line breaks in quotes included. Only files that may have such line breaks are read by one task from start to
    end; others are read in parts.
    """
    headers = materialize(file_headers(spark, folder, pattern).select(
        "*", first_named(F.col("names"), TIME_COLUMNS).alias("time_column"),
        first_named(F.col("names"), VALUE_COLUMNS).alias("value_column"), *[c.alias(k) for k, c in facts.items()]), "file-headers")
    width, n_files = headers.agg(F.max(F.size("names")), F.count(F.lit(1))).first()
    places = headers.where("time_column is not null and value_column is not null").select(
        F.col("file_path").alias("__path"), "whole", "value_column", *facts,
        (F.array_position("names", F.col("time_column")) - 1).cast("int").alias("__time"),
        (F.array_position("names", F.col("value_column")) - 1).cast("int").alias("__value"))
    if n_files <= FEW_FILES:
        places = F.broadcast(places)
    fields = [f"c{k}" for k in range(width or 1)]
    some = [r[0] for r in places.where("whole").select("__path").limit(FEW_PATHS + 1).collect()]

    def lines(whole_files: bool) -> DataFrame:
        read = (spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", pattern).option("header", "true")
                .option("enforceSchema", "true").option("multiLine", whole_files).option("escape", '"').option("lineSep", "\n")
                .schema(", ".join(f"{c} string" for c in fields)).csv(folder))
        if whole_files and len(some) <= FEW_PATHS:
            read = read.where(F.col("_metadata.file_path").isin(some))
        return read.select(F.col("_metadata.file_path").alias("file_path"), F.array(*fields).alias("__fields")) \
            .join(places, (F.col("file_path") == F.col("__path")) & (F.col("whole") == whole_files))

    def text(place: str) -> Column:
        own = F.get("__fields", F.col(place))
        return F.when(~own.isin("", "NA"), own)

    rows = lines(False).union(lines(True)) if some else lines(False)
    readings = rows.select(
        "file_path", text("__time").alias("time_text"), text("__value").alias("value_text"), "value_column", *facts)
    return readings, headers.select("file_path", "time_column", "value_column", *facts)


def with_record_place(lines: DataFrame) -> DataFrame:
    """Each log's place of the record-type field, counted from one in its header (line 2); 0 without that field."""
    return lines.where("line_no = 2").select("log_id", F.coalesce(
        F.array_position(F.split("line_text", ","), RECORD_TYPE_HEADER), F.lit(0)).cast("int").alias("place"))


def record_temperatures(lines: DataFrame) -> DataFrame:
    """The temperature records of mixed-record logs: (log_id, line_no, file_name, line_text) rows in any order.

    A record's time follows its type; its value lies a fixed number of fields further, by type. Unreadable
    times and values are null. The device is the second part of the file's name.
    """
    fields, place = F.split("line_text", ","), F.col("place")
    record_type = F.get(fields, place - 1)
    records = lines.where("line_no > 2").join(with_record_place(lines).where("place > 0"), "log_id")
    value = F.coalesce(*[F.when(record_type == kind, F.get(fields, place - 1 + offset))
                         for kind, offset in RECORD_VALUE_OFFSETS.items()])
    return records.where(record_type.isin(*RECORD_VALUE_OFFSETS)).select(
        "log_id", "line_no", F.get(F.split("file_name", "[ _]"), F.lit(1)).alias("device_id"), record_type.alias("record_type"),
        F.try_to_timestamp(F.get(fields, place), F.lit("yyyy-MM-dd HH:mm:ss")).alias("reading_time"),
        as_number(value).alias("value"))


def record_type_gaps(lines: DataFrame, records: DataFrame) -> DataFrame:
    """(log_id, reason) of logs that gave no temperature records."""
    known = with_record_place(lines).where("place > 0").withColumn("known", F.lit(True))
    return (lines.select("log_id").distinct().join(records.select("log_id"), "log_id", "left_anti")
            .join(known, "log_id", "left")
            .select("log_id", F.when(F.col("known"), "No Temperature Records").otherwise("No Record Type Field").alias("reason")))
