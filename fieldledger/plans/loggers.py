"""Jobs over landed logger files and their readings: catalogue, time formats, hourly means,
calibration, rates, spikes, trimming and quality screening.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import as_number
from ..operators import series as ser
from ..operators.files import classify_files
from ..operators.ledger import ledger_rows
from ..session import materialize, output_dir
from ..sources.sinks import write_series
from ..sources.tables import read_table
from .fieldlog import first_harmonized_per_code, load_harmonized

READING_COLUMNS = ["file_id", "line_no", "time_text", "value_text"]

# A logger serial inside a file name without its deployment code: a run of digits between separators.
SERIAL_IN_NAME = r"(?:^|_)([0-9]+)(?:_|\.|$)"


# DuckDB statements of what some of these jobs return, over the landed tables as views.
LOGGER_FILE_CATALOGUE_SQL = r"""
WITH catalogue AS (
  SELECT file_id,
         CASE WHEN contains(lower(p[-2]), 'temperature') THEN p[-3] ELSE p[-2] END AS deployment_code,
         p[-1] AS file_name,
         CASE WHEN contains(p[-1], '_ST_') THEN 'SOUNDTRAP'
              WHEN contains(p[-1], '_FPOD_') THEN 'FPOD'
              WHEN contains(p[-1], '_VEMCO_') THEN 'VEMCO'
              WHEN starts_with(p[-1], 'VR2AR') THEN 'VEMCO'
              WHEN contains(p[-1], '_HOBO_') THEN 'HOBO'
              WHEN contains(p[-1], '_CTD_') THEN 'CTD' END AS logger_type,
         contains(p[-1], 'Filtered') AS filtered,
         size_bytes = 0 AS empty
  FROM (SELECT file_id, size_bytes, string_split(file_path, '/') AS p FROM logger_files
        WHERE lower(file_path) LIKE '%csv')
)
SELECT * FROM catalogue
"""

UNTRIMMED_FILE_GROUPS_SQL = r"""
WITH catalogue AS (
  SELECT file_id,
         CASE WHEN contains(lower(p[-2]), 'temperature') THEN p[-3] ELSE p[-2] END AS deployment_code,
         p[-1] AS file_name,
         CASE WHEN contains(p[-1], '_ST_') THEN 'SOUNDTRAP'
              WHEN contains(p[-1], '_FPOD_') THEN 'FPOD'
              WHEN contains(p[-1], '_VEMCO_') THEN 'VEMCO'
              WHEN starts_with(p[-1], 'VR2AR') THEN 'VEMCO'
              WHEN contains(p[-1], '_HOBO_') THEN 'HOBO'
              WHEN contains(p[-1], '_CTD_') THEN 'CTD' END AS logger_type,
         contains(p[-1], 'Filtered') AS filtered,
         size_bytes = 0 AS empty
  FROM (SELECT file_id, size_bytes, string_split(file_path, '/') AS p FROM logger_files
        WHERE lower(file_path) LIKE '%csv')
)
SELECT deployment_code, logger_type, count(*) AS n_files,
       string_agg(file_name, ',' ORDER BY file_name) AS file_names
FROM catalogue
WHERE logger_type IS NOT NULL
GROUP BY deployment_code, logger_type
HAVING NOT bool_or(filtered)
"""

DISTINCT_READINGS_SQL = r"""
SELECT file_id, time_text, value_text, count(*) AS n_copies, min(line_no) AS first_line
FROM logger_readings
GROUP BY file_id, time_text, value_text
"""


def load_catalogue(spark: SparkSession, root: str) -> DataFrame:
    files = read_table(spark, root, "logger_files", ["file_id", "file_path", "size_bytes"])
    return classify_files(files)


def load_readings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "logger_readings", READING_COLUMNS)


def logger_file_catalogue(spark: SparkSession, root: str) -> DataFrame:
    """Every landed CSV classified by deployment, logger type and trimmed flag, from its path."""
    return load_catalogue(spark, root)


def untrimmed_groups(catalogue: DataFrame) -> DataFrame:
    """(deployment, type) groups with files but no trimmed file, with their file names."""
    typed = catalogue.where(F.col("logger_type").isNotNull())
    return (typed.groupBy("deployment_code", "logger_type")
            .agg(F.count(F.lit(1)).alias("n_files"),
                 F.array_join(F.array_sort(F.collect_list("file_name")), ",").alias("file_names"),
                 F.max(F.col("filtered").cast("int")).alias("__any_trimmed"))
            .where("__any_trimmed = 0").drop("__any_trimmed"))


def untrimmed_file_groups(spark: SparkSession, root: str) -> DataFrame:
    """Deployment and logger-type groups that have logger files but no trimmed file yet."""
    return untrimmed_groups(load_catalogue(spark, root))


def typed_files(catalogue: DataFrame) -> DataFrame:
    return catalogue.where(F.col("logger_type").isNotNull())


def file_time_formats(spark: SparkSession, root: str) -> DataFrame:
    """One time format per typed file with readings, and what stays unparsed under it."""
    elected = ser.elect_time_format(load_readings(spark, root), typed_files(load_catalogue(spark, root)))
    return elected.select("file_id", "logger_type", "time_format", "n_readings", "n_blank", "n_unparsed")


def parsed_readings(readings: DataFrame, files: DataFrame, dedupe: bool) -> DataFrame:
    """Readings of ``files`` with reading_time and value, optionally de-duplicated first.

    The format is elected over all of a file's readings (repeats do not change the vote).
    """
    parsed, _ = ser.parse_with_election(readings, files, dedupe)
    return parsed


def fpod_hourly(readings: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Hourly mean temperature per FPOD file; one bad value voids the hour."""
    fpod = catalogue.where(F.col("logger_type") == "FPOD").select("file_id", "logger_type")
    return ser.hourly_mean(parsed_readings(readings, fpod, dedupe=True), ["file_id"])


def fpod_hourly_means(spark: SparkSession, root: str) -> DataFrame:
    """Mean FPOD temperature per file and clock hour; one bad reading voids its hour."""
    return fpod_hourly(load_readings(spark, root), load_catalogue(spark, root))


def soundtrap_readings(spark: SparkSession, root: str) -> DataFrame:
    """SOUNDTRAP readings from files whose header names the temperature column, calibrated."""
    files = read_table(spark, root, "logger_files", ["file_id", "header_line"])
    fields = F.transform(F.split("header_line", ","), lambda x: F.trim(x))
    ok = files.where(F.exists(fields, lambda x: x.isin("Temp_C", "Internal_temp_C"))).select("file_id")
    st = load_catalogue(spark, root).where(F.col("logger_type") == "SOUNDTRAP") \
        .join(ok, "file_id", "left_semi").select("file_id", "logger_type")
    parsed = parsed_readings(load_readings(spark, root), st, dedupe=False)
    return parsed.select("file_id", "line_no", "reading_time", F.col("value").alias("raw_value"),
                         ser.calibrate(F.col("value"), F.col("logger_type")).alias("calibrated_value"))


def calibrated_soundtrap_readings(spark: SparkSession, root: str) -> DataFrame:
    """SOUNDTRAP readings taken from the temperature column, with the recorder's calibration applied."""
    return soundtrap_readings(spark, root)


def reading_rate_rows(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (time, value) readings of typed files with their rate of change per hour."""
    typed = typed_files(load_catalogue(spark, root)).select("file_id", "logger_type")
    parsed = parsed_readings(load_readings(spark, root), typed, dedupe=False)
    kept = parsed.where(F.col("reading_time").isNotNull() & F.col("value").isNotNull())
    # Adding zero turns minus zero into zero.
    return ser.rates(kept.select("file_id", "reading_time", (F.col("value") + 0.0).alias("value")))


def reading_rates(spark: SparkSession, root: str) -> DataFrame:
    """Each logger reading's rate of temperature change per hour since the file's previous reading."""
    return reading_rate_rows(spark, root).select("file_id", "reading_time", "value", "rate_per_hour")


def temperature_spikes(spark: SparkSession, root: str, limit: float = 3.0) -> DataFrame:
    """Readings changing faster than ``limit`` degrees per hour, for quality review."""
    return ser.spikes(reading_rate_rows(spark, root), limit) \
        .select("file_id", "reading_time", "value", "rate_per_hour")


def distinct_readings(spark: SparkSession, root: str) -> DataFrame:
    """Repeated logger readings within a file collapsed to one row with their copy count and first line."""
    return ser.distinct_readings(load_readings(spark, root))


def deployment_windows(spark: SparkSession, root: str) -> DataFrame:
    """Deployment and recovery instants of each code's first harmonised field-log row."""
    return first_harmonized_per_code(load_harmonized(spark, root)) \
        .select("deployment_code", "deployment_datetime", "recovery_datetime")


def trim_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per typed file: readings before, inside and after its deployment's in-water window."""
    windows = deployment_windows(spark, root).where(
        F.col("deployment_datetime").isNotNull() & F.col("recovery_datetime").isNotNull())
    files = materialize(typed_files(load_catalogue(spark, root)).join(windows, "deployment_code").select(
        "file_id", "logger_type", "deployment_code", "deployment_datetime", "recovery_datetime"), "files-in-water")
    readings = load_readings(spark, root).select("file_id", "line_no", "time_text")
    return ser.counts_around_window(ser.with_file_facts(readings, files))


def trim_readings_to_window(spark: SparkSession, root: str) -> DataFrame:
    """Per logger file, how many readings fall inside, before and after the deployment's in-water window."""
    return trim_counts(spark, root)


def temperature_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles per trimmed typed file (repeats included).

    ``percentile_approx`` merges per-partition sketches, so a very long file is summarised in
    parallel; with the default accuracy the rank error is at most n / 10000.
    """
    files = typed_files(load_catalogue(spark, root)).where("filtered").select("file_id")
    vals = load_readings(spark, root).join(files, "file_id", "left_semi") \
        .select("file_id", as_number("value_text").alias("v")).where(F.col("v").isNotNull())
    q = F.percentile_approx("v", [0.05, 0.5, 0.95], accuracy)
    return vals.groupBy("file_id").agg(F.count(F.lit(1)).alias("n_values"), q.alias("__q")) \
        .select("file_id", "n_values", F.col("__q")[0].alias("p05"), F.col("__q")[1].alias("p50"),
                F.col("__q")[2].alias("p95"))


def file_temperature_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 5th, 50th and 95th temperature percentiles per trimmed logger file."""
    return temperature_quantiles(spark, root)


def file_device_code() -> Column:
    """Device code of a catalogue row: its logger type and the serial in its file name, or the file id without one."""
    own_name = F.replace(F.col("file_name"), F.col("deployment_code"), F.lit(""))
    serial = F.regexp_extract(own_name, SERIAL_IN_NAME, 1)
    return F.concat(F.col("logger_type"), F.lit("-"),
                    F.when(serial != "", serial).otherwise(F.col("file_id").cast("string")))


def retrimmed(spark: SparkSession, root: str) -> DataFrame:
    """Readings of untrimmed files, de-duplicated and cut to their in-water window."""
    catalogue = load_catalogue(spark, root)
    groups = untrimmed_groups(catalogue).select("deployment_code", "logger_type")
    files = catalogue.join(groups, ["deployment_code", "logger_type"], "left_semi")
    windows = deployment_windows(spark, root).where(F.col("recovery_datetime").isNotNull())
    files = materialize(files.join(windows, "deployment_code"), "untrimmed-files")
    parsed = parsed_readings(load_readings(spark, root), files.select("file_id", "logger_type"), dedupe=True)
    parsed = ser.with_file_facts(parsed, files.select("file_id", "deployment_code", "file_name", "deployment_datetime",
                                                      "recovery_datetime"))
    inside = ser.in_water_window(F.col("reading_time"), F.col("deployment_datetime"), F.col("recovery_datetime")) == 0
    kept = parsed.where(F.col("reading_time").isNotNull() & inside)
    return kept.select("file_id", "deployment_code", "logger_type", "reading_time", "value",
                       file_device_code().alias("device_code")).dropDuplicates(["file_id", "reading_time", "value"])


def retrim_series(spark: SparkSession, root: str) -> DataFrame:
    """Trim untrimmed series to the in-water window; write one CSV per deployment and device and
    a warning for every file whose trimmed series is empty. Returns the written readings."""
    out = output_dir(spark, "retrim_series")
    rows = retrimmed(spark, root)
    write_series(rows, f"{out}/series", ["deployment_code", "device_code"])
    written = spark.read.option("header", True).schema(
        "file_id long, logger_type string, reading_time string, value double, "
        "deployment_code string, device_code string").csv(f"{out}/series")
    catalogue = load_catalogue(spark, root)
    groups = untrimmed_groups(catalogue).select("deployment_code", "logger_type")
    files = catalogue.join(groups, ["deployment_code", "logger_type"], "left_semi") \
        .join(deployment_windows(spark, root).where(F.col("recovery_datetime").isNotNull()), "deployment_code")
    empty = files.join(written.select("file_id").distinct(), "file_id", "left_anti")
    warnings = ledger_rows(empty, deployment=F.col("deployment_code"), row=None, table="sensor_values",
                           type="Empty Trimmed Series",
                           message=F.concat(F.lit("No readings of "), F.col("file_name"), F.lit(" fall inside the in-water window")))
    warnings.write.mode("overwrite").option("header", True).csv(f"{out}/warnings")
    return written.select("file_id", "deployment_code", "logger_type",
                          F.to_timestamp("reading_time").alias("reading_time"), "value")
