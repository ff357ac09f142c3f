"""Reports that set series and detections side by side: device offsets, monthly presence and temperatures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.codes import strip_org_prefix
from ..functions.text import split_items
from ..session import materialize
from ..sources.tables import read_table
from .analyses import DETECTION_TIME_FORMAT
from .devices import sensor_values_series


def hourly_temperatures(values: DataFrame) -> DataFrame:
    """The mean temperature of each device and clock hour with a value."""
    return (values.where("sensor_value_datetime is not null and sensor_value_value is not null")
            .groupBy("deployment_code", "device_code", F.date_trunc("hour", "sensor_value_datetime").alias("hour"))
            .agg(F.avg("sensor_value_value").alias("value")))


def device_offsets(values: DataFrame) -> DataFrame:
    """How far the hourly temperatures of two devices of one deployment lie apart, per pair with a shared hour."""
    hourly = materialize(hourly_temperatures(values), "hourly-temperatures")
    a, b = (hourly.select("deployment_code", "hour", F.col("device_code").alias(f"device_{x}"), F.col("value").alias(x))
            for x in "ab")
    offset = F.col("a") - F.col("b")
    return (a.join(b, ["deployment_code", "hour"]).where("device_a < device_b")
            .groupBy("deployment_code", "device_a", "device_b")
            .agg(F.count(F.lit(1)).alias("n_hours"), F.avg(offset).alias("mean_offset"),
                 F.max(F.abs(offset)).alias("max_abs_offset")))


def colocated_temperature_offsets(spark: SparkSession, root: str) -> DataFrame:
    """Offsets between devices on the same deployment; large ones tell of wrong calibrations or mixed-up files."""
    return device_offsets(sensor_values_series(spark, root))


def monthly_presence(effort: DataFrame, declared: DataFrame, detected: DataFrame) -> DataFrame:
    """Recorded days and days with a detection, per deployment, declared source and month with recordings.

    ``effort``: deployment_code, day; ``declared``: deployment_code, sound_source_code; ``detected``: all three.
    """
    effort = materialize(effort.distinct(), "effort-days")
    month = F.trunc("day", "month").alias("month")
    days = effort.groupBy("deployment_code", month).agg(F.count(F.lit(1)).alias("effort_days"))
    present = (detected.distinct().join(effort, ["deployment_code", "day"], "left_semi")
               .groupBy("deployment_code", "sound_source_code", month).agg(F.count(F.lit(1)).alias("presence_days")))
    keys = ["deployment_code", "sound_source_code", "month"]
    return (days.join(declared.distinct(), "deployment_code").join(present, keys, "left").fillna(0, ["presence_days"])
            .select(*keys, "effort_days", "presence_days"))


def load_effort(spark: SparkSession, root: str) -> DataFrame:
    """(deployment_code, day) of every day within a usable stored recording; overlapping ones repeat a day."""
    codes = read_table(spark, root, "stored_deployments", ["id", "deployment_code"]).withColumnRenamed("id", "deployment_id")
    first, last = (F.to_date(f"recording_{x}_datetime") for x in ("start", "end"))
    usable = (~F.coalesce("recording_device_lost", F.lit(False))
              & (F.coalesce("recording_quality_type_code", F.lit("")) != "UNUSABLE") & (first <= last)
              & (F.col("recording_start_datetime") <= F.col("recording_end_datetime")))
    return (read_table(spark, root, "stored_recordings").where(usable).join(codes, "deployment_id")
            .select("deployment_code", F.explode(F.sequence(first, last)).alias("day")))


def load_declared(spark: SparkSession, root: str) -> DataFrame:
    """(deployment_code, sound_source_code) of every source that an analysis of the deployment declares."""
    return read_table(spark, root, "analyses", ["deployment_code", "analysis_sound_source_codes"]).select(
        strip_org_prefix("deployment_code").alias("deployment_code"),
        F.explode(split_items("analysis_sound_source_codes", trim_items=True)).alias("sound_source_code"))


def load_detected(spark: SparkSession, root: str) -> DataFrame:
    """(deployment_code, sound_source_code, start) of every detection; an unreadable start is null."""
    return read_table(spark, root, "detections").select(
        "deployment_code", F.col("detection_sound_source_code").alias("sound_source_code"),
        F.try_to_timestamp("detection_start_datetime", F.lit(DETECTION_TIME_FORMAT)).alias("start"))


def monthly_detection_presence(spark: SparkSession, root: str) -> DataFrame:
    """On how many recorded days each declared sound source was detected, months without detections included."""
    detected = load_detected(spark, root).select("deployment_code", "sound_source_code", F.to_date("start").alias("day"))
    return monthly_presence(load_effort(spark, root), load_declared(spark, root), detected)


def temperatures_by_presence(hourly: DataFrame, effort: DataFrame, declared: DataFrame, detected: DataFrame) -> DataFrame:
    """Mean temperature of the recorded hours with and without a detection, per deployment and declared source.

    ``hourly``: deployment_code, device_code, hour, value; ``effort``: deployment_code, day; ``declared``:
    deployment_code, sound_source_code; ``detected``: both and start. Devices weigh the same within an hour, and hours
    within a mean. Hours without a detection are all hours less those with one, so no hour is repeated for each source.
    """
    hours = materialize(
        hourly.groupBy("deployment_code", "hour").agg(F.avg("value").alias("value")).withColumn("day", F.to_date("hour"))
        .join(effort.distinct(), ["deployment_code", "day"], "left_semi"), "recorded-hours")
    keys = ["deployment_code", "sound_source_code"]
    both = hours.groupBy("deployment_code").agg(F.count(F.lit(1)).alias("n"), F.sum("value").alias("total"))
    present = (detected.select(*keys, F.date_trunc("hour", "start").alias("hour")).distinct()
               .join(hours, ["deployment_code", "hour"]).groupBy(*keys)
               .agg(F.count(F.lit(1)).alias("hours_present"), F.sum("value").alias("total_present")))
    absent = F.col("n") - F.col("hours_present")
    return (declared.distinct().join(both, "deployment_code").join(present, keys, "left")
            .fillna(0, ["hours_present", "total_present"])
            .select(*keys, "hours_present", absent.alias("hours_absent"),
                    F.when(F.col("hours_present") > 0, F.col("total_present") / F.col("hours_present"))
                    .alias("mean_temperature_present"),
                    F.when(absent > 0, (F.col("total") - F.col("total_present")) / absent).alias("mean_temperature_absent")))


def temperature_at_detections(spark: SparkSession, root: str) -> DataFrame:
    """Water temperature of the hours with and without detections of each sound source, per deployment."""
    return temperatures_by_presence(hourly_temperatures(sensor_values_series(spark, root)), load_effort(spark, root),
                                    load_declared(spark, root), load_detected(spark, root))
