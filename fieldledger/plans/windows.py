"""FPOD usable windows: parsing the window sheet, repairing swapped dates, and the companion FPOD
recording each exportable deployment gets from its window and the instrument's constants.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import is_missing
from ..functions.times import day_first_datetime, month_first_datetime
from ..operators import relational as rel
from ..sources.tables import read_table
from .fieldlog import load_harmonized

# Fixed settings of an FPOD click logger recording.
FPOD_CONSTANTS = {
    "recording_code": "FPOD",
    "recording_duration_secs": 3600.0,
    "recording_interval_secs": 3600.0,
    "recording_sample_rate_khz": 1000.0,
    "recording_bit_depth": 10,
    "recording_n_channels": 1,
    "recording_timezone": "UTC",
    "recording_quality_code": "GOOD",
    "recording_device_lost": False,
}
COMPANION_STATUSES = ["READY", "PENDING", "IMPORTED", "LOST"]


# DuckDB statement of the parsed usable windows, over the landed tables as views.
USABLE_WINDOWS_PARSED_SQL = r"""
SELECT trim(deployment) AS deployment_code,
       CASE WHEN NOT (start_date IS NULL OR upper(trim(start_date)) IN ('', 'NA', 'N/A')) AND regexp_matches(trim(start_date), '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') THEN try_strptime(trim(start_date) || ' ' || (CASE WHEN (start_time IS NULL OR upper(trim(start_time)) IN ('', 'NA', 'N/A')) THEN '0:0:0' WHEN regexp_matches(trim(start_time), '^[0-9]{1,2}$') THEN trim(start_time) || ':0:0' WHEN regexp_matches(trim(start_time), '^[0-9]{1,2}:[0-9]{1,2}$') THEN trim(start_time) || ':0' WHEN regexp_matches(trim(start_time), '^[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}$') THEN trim(start_time) END), '%m/%d/%Y %H:%M:%S') END AS usable_start,
       CASE WHEN NOT (end_date IS NULL OR upper(trim(end_date)) IN ('', 'NA', 'N/A')) AND regexp_matches(trim(end_date), '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') THEN try_strptime(trim(end_date) || ' ' || (CASE WHEN (end_time IS NULL OR upper(trim(end_time)) IN ('', 'NA', 'N/A')) THEN '0:0:0' WHEN regexp_matches(trim(end_time), '^[0-9]{1,2}$') THEN trim(end_time) || ':0:0' WHEN regexp_matches(trim(end_time), '^[0-9]{1,2}:[0-9]{1,2}$') THEN trim(end_time) || ':0' WHEN regexp_matches(trim(end_time), '^[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}$') THEN trim(end_time) END), '%m/%d/%Y %H:%M:%S') END AS usable_end
FROM (SELECT DISTINCT * FROM usable_windows)
WHERE NOT (deployment IS NULL OR upper(trim(deployment)) IN ('', 'NA', 'N/A'))
"""


def parse_windows(windows: DataFrame) -> DataFrame:
    """One row per distinct window row with a deployment: usable start and end as UTC instants."""
    return (windows.distinct().where(~is_missing("deployment"))
            .select(F.trim("deployment").alias("deployment_code"),
                    month_first_datetime("start_date", "start_time").alias("usable_start"),
                    month_first_datetime("end_date", "end_time").alias("usable_end")))


def usable_windows_parsed(spark: SparkSession, root: str) -> DataFrame:
    """The FPOD usable-window sheet parsed into one usable start and end instant per row."""
    return parse_windows(read_table(spark, root, "usable_windows"))


COMPANION_FPOD_RECORDINGS_SQL = r"""
WITH deps AS (
  SELECT DISTINCT upper(regexp_replace(trim(deployment_name), '\s+', '', 'g')) AS deployment_code,
         trim(fpod_serial) AS serial
  FROM field_log
  WHERE NOT (status IS NULL OR upper(trim(status)) IN ('', 'NA', 'N/A')) AND upper(trim(status)) IN ('READY', 'PENDING', 'IMPORTED', 'LOST')
    AND NOT (fpod_serial IS NULL OR upper(trim(fpod_serial)) IN ('', 'NA', 'N/A'))
), w AS (
  SELECT * FROM (""" + USABLE_WINDOWS_PARSED_SQL + r""")
  WHERE usable_start IS NOT NULL OR usable_end IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY deployment_code
                             ORDER BY usable_start NULLS LAST, usable_end NULLS LAST) = 1
)
SELECT d.deployment_code, 'FPOD' AS recording_code, 'FPOD-' || d.serial AS recording_device_codes,
       w.usable_start AS recording_start_datetime, w.usable_end AS recording_end_datetime,
       w.usable_start AS recording_usable_start_datetime, w.usable_end AS recording_usable_end_datetime,
       3600.0::DOUBLE AS recording_duration_secs, 3600.0::DOUBLE AS recording_interval_secs,
       1000.0::DOUBLE AS recording_sample_rate_khz, 10::BIGINT AS recording_bit_depth,
       1::BIGINT AS recording_n_channels, 'UTC' AS recording_timezone, 'GOOD' AS recording_quality_code,
       false AS recording_device_lost
FROM deps d LEFT JOIN w ON w.deployment_code = d.deployment_code
"""


def companions(harmonized: DataFrame, windows: DataFrame) -> DataFrame:
    """One FPOD recording per exportable deployment with an FPOD serial.

    The earliest usable window of the deployment fills both the recording and the usable time
    pairs; the rest are the FPOD's fixed settings.
    """
    deps = harmonized.where(F.col("status").isin(*COMPANION_STATUSES) & ~is_missing("fpod_serial")) \
        .select("deployment_code", F.trim("fpod_serial").alias("__serial")).distinct()
    win = windows.where(F.col("usable_start").isNotNull() | F.col("usable_end").isNotNull())
    first = rel.first_per_key(win, "deployment_code", [F.col("usable_start").asc_nulls_last(),
                                                       F.col("usable_end").asc_nulls_last()])
    out = deps.join(first, "deployment_code", "left")
    c = FPOD_CONSTANTS
    return out.select(
        "deployment_code", F.lit(c["recording_code"]).alias("recording_code"),
        F.concat(F.lit("FPOD-"), F.col("__serial")).alias("recording_device_codes"),
        F.col("usable_start").alias("recording_start_datetime"), F.col("usable_end").alias("recording_end_datetime"),
        F.col("usable_start").alias("recording_usable_start_datetime"),
        F.col("usable_end").alias("recording_usable_end_datetime"),
        F.lit(c["recording_duration_secs"]).alias("recording_duration_secs"),
        F.lit(c["recording_interval_secs"]).alias("recording_interval_secs"),
        F.lit(c["recording_sample_rate_khz"]).alias("recording_sample_rate_khz"),
        F.lit(c["recording_bit_depth"]).cast("long").alias("recording_bit_depth"),
        F.lit(c["recording_n_channels"]).cast("long").alias("recording_n_channels"),
        F.lit(c["recording_timezone"]).alias("recording_timezone"),
        F.lit(c["recording_quality_code"]).alias("recording_quality_code"),
        F.lit(c["recording_device_lost"]).alias("recording_device_lost"))


def companion_fpod_recordings(spark: SparkSession, root: str) -> DataFrame:
    """One FPOD recording per exportable deployment with an FPOD serial, filled from its usable window and
    the instrument's fixed settings.
    """
    return companions(load_harmonized(spark, root), usable_windows_parsed(spark, root))


def repaired_dates(windows: DataFrame, deployments: DataFrame | None = None) -> DataFrame:
    """Usable windows with dates repaired that were typed with day and month swapped.

    A date may read month first or day first. Of the readings of a window's start and end, those win that give a
    span in order, then those that lie within the time in the water (``deployments``: deployment_code,
    deployment_datetime, recovery_datetime; a day's leeway), then those with the fewest swaps. So a swapped date is
    found even if both its numbers are below 13. A side that can't be read is null.

    One row per distinct window row with a deployment, with both instants and whether each was repaired.
    """
    w = windows.distinct().where(~is_missing("deployment")).withColumn("deployment_code", F.trim("deployment"))
    if deployments is None:
        w = w.withColumns({c: F.lit(None).cast("timestamp") for c in ("deployment_datetime", "recovery_datetime")})
    else:
        known = deployments.groupBy("deployment_code").agg(F.min("deployment_datetime").alias("deployment_datetime"),
                                                           F.max("recovery_datetime").alias("recovery_datetime"))
        w = w.join(known, "deployment_code", "left")
    day = F.expr("interval 1 day")

    def outside(time: Column) -> Column:
        """1 for a time before deployment or after recovery, 0 for any other, an unknown one included."""
        early, late = time < F.col("deployment_datetime") - day, time > F.col("recovery_datetime") + day
        return F.when(F.coalesce(early, F.lit(False)) | F.coalesce(late, F.lit(False)), 1).otherwise(0)

    def readings(side: str) -> list[tuple[Column, int]]:
        plain, swapped = (read(f"{side}_date", f"{side}_time") for read in (month_first_datetime, day_first_datetime))
        return [(F.coalesce(plain, swapped), 0), (F.coalesce(swapped, plain), 1)]

    choices = [F.struct(F.coalesce((start > end).cast("int"), F.lit(0)).alias("disorder"), (outside(start) + outside(end)).alias("outside"),
                        F.lit(a + b).alias("swaps"), start.alias("usable_start"), end.alias("usable_end"))
               for start, a in readings("start") for end, b in readings("end")]
    best = w.withColumn("best", F.array_min(F.array(*choices))).select("*", "best.usable_start", "best.usable_end")
    repaired = [(F.col(f"usable_{side}").isNotNull() & ~F.col(f"usable_{side}").eqNullSafe(
        month_first_datetime(f"{side}_date", f"{side}_time"))).alias(f"{side}_repaired") for side in ("start", "end")]
    return best.select("deployment_code", "start_date", "end_date", "usable_start", "usable_end", *repaired)


def repair_day_month(spark: SparkSession, root: str) -> DataFrame:
    """Usable-window dates that a spreadsheet typed with day and month swapped, repaired by the field log's times."""
    return repaired_dates(read_table(spark, root, "usable_windows"), load_harmonized(spark, root))
