"""The recordings table of a submission, and how much usable sound its recorders give."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.codes import organization_from_code
from ..operators.ledger import ledger_rows
from ..session import materialize
from ..sources.tables import read_table
from .bundles import publish, ready_rows, recordings_with_serials, submitted_recordings
from .contract import conform
from .fieldlog import device_codes_of_row, most_complete_rows
from .qa import KEYS, compromised, load_cells
from .windows import companion_fpod_recordings

RECORDING_COLUMNS = [
    "organization_code", "deployment_code", "recording_code", "recording_device_codes", "recording_start_datetime",
    "recording_end_datetime", "recording_usable_start_datetime", "recording_usable_end_datetime", "recording_duration_secs",
    "recording_interval_secs", "recording_sample_rate_khz", "recording_bit_depth", "recording_n_channels",
    "recording_timezone", "recording_quality_code", "recording_device_lost", "recording_comments"]
RECORDER = "SOUNDTRAP-"


def ready_recordings(cells: DataFrame, field_log: DataFrame) -> DataFrame:
    """The recordings of QA rows marked ready, each with its recorder.

    A row without a serial takes the recorder that the field log lists: for a deployment's only recording the only one,
    else the only one whose serial the row's comments mention.
    """
    recordings = recordings_with_serials(cells)
    several = recordings.groupBy("deployment_code").agg((F.count(F.lit(1)) > 1).alias("__several"))
    listed = (most_complete_rows(field_log).select("deployment_code", "row_id").join(device_codes_of_row(field_log), "row_id")
              .select("deployment_code", F.array_distinct(F.filter(
                  F.split("device_codes", ","), lambda x: x.startswith(RECORDER))).alias("__listed")))
    named = F.filter("__listed", lambda x: F.col("recording_comments").contains(F.substring(x, len(RECORDER) + 1, 1 << 30)))
    fitting = F.when(F.col("__several"), named).otherwise(F.col("__listed"))
    device = F.coalesce(F.concat(F.lit(RECORDER), "st_serial_number"), F.when(F.size(fitting) == 1, fitting[0]))
    return (submitted_recordings(cells).join(ready_rows(cells), KEYS, "left_semi")
            .join(recordings.select(*KEYS, "st_serial_number"), KEYS)
            .join(several, "deployment_code").join(listed, "deployment_code", "left")
            .withColumns({"recording_device_codes": device, "organization_code": organization_from_code("deployment_code")})
            .select(*RECORDING_COLUMNS))


def with_companions(recordings: DataFrame, companions: DataFrame) -> DataFrame:
    """Recordings followed by the FPOD recordings of the same deployments."""
    beside = companions.join(recordings.select("deployment_code").distinct(), "deployment_code", "left_semi")
    return recordings.unionByName(beside.withColumns({
        "organization_code": organization_from_code("deployment_code"),
        "recording_comments": F.lit(None).cast("string")}).select(*RECORDING_COLUMNS))


def recordings_bundle(spark: SparkSession, root: str) -> DataFrame:
    """The recordings table of a submission; recordings whose device isn't known are warned about."""
    own = materialize(ready_recordings(load_cells(spark, root), read_table(spark, root, "field_log")), "ready-recordings")
    out = materialize(with_companions(own, companion_fpod_recordings(spark, root)), "submitted-recordings")
    warnings = ledger_rows(out.where("recording_device_codes is null"), deployment=F.col("deployment_code"),
                           row=F.col("recording_code"), table="recordings", type="Missing Device",
                           message="Neither the QA row nor the field log tells the recorder")
    publish(spark, "recordings_bundle", {"recordings": conform(out, "recordings"), "warnings": warnings})
    return out


def usable_effort(cells: DataFrame) -> DataFrame:
    """Hours of each deployment and month within usable recordings, and those of them that weren't compromised.

    Recorders that were lost or whose sound is unusable don't count. Time that several recorders cover counts once,
    and is usable if it is for one of them. A row has at most ten compromised spans, one for each digit.
    """
    spans = (compromised(cells).where("interval_start < interval_end").groupBy(*KEYS)
             .agg(F.collect_list(F.struct(F.col("interval_start").alias("start"), F.col("interval_end").alias("end")))
                  .alias("bad")))
    recorders = (submitted_recordings(cells)
                 .where(~F.coalesce("recording_device_lost", F.lit(False))
                        & (F.upper(F.coalesce("recording_quality_code", F.lit(""))) != "UNUSABLE"))
                 .select(*KEYS, "deployment_code", F.col("recording_usable_start_datetime").alias("start"),
                         F.col("recording_usable_end_datetime").alias("end"))
                 .where("start < end").join(spans, KEYS, "left")
                 .withColumn("bad", F.coalesce("bad", F.expr("cast(array() as array<struct<start:timestamp,end:timestamp>>)"))))
    # A clean stretch begins with the span or where a compromised one ends, and lasts until the next one begins.
    begins = F.filter(F.array_distinct(F.concat(F.array("start"), F.col("bad")["end"])), lambda x: (
        (x >= F.col("start")) & (x < F.col("end")) & ~F.exists("bad", lambda b: (b["start"] <= x) & (x < b["end"]))))
    clean = F.transform(begins, lambda x: F.struct(
        F.lit(True).alias("clean"), x.alias("start"),
        F.array_min(F.concat(F.array("end"), F.filter(F.col("bad")["start"], lambda b: b > x))).alias("end")))
    whole = F.array(F.struct(F.lit(False).alias("clean"), "start", "end"))
    pieces = recorders.select("deployment_code", F.inline(F.concat(whole, clean)))
    months = F.sequence(F.trunc("start", "month"), F.trunc(F.col("end") - F.expr("interval 1 microsecond"), "month"),
                        F.expr("interval 1 month"))
    pieces = pieces.withColumn("month", F.explode(months)).select(
        "deployment_code", "month", "clean", F.unix_micros(F.greatest("start", F.col("month").cast("timestamp"))).alias("start"),
        F.unix_micros(F.least("end", F.add_months("month", 1).cast("timestamp"))).alias("end"))
    earlier = (Window.partitionBy("deployment_code", "month", "clean").orderBy("start", "end")
               .rowsBetween(Window.unboundedPreceding, -1))
    added = F.greatest(F.lit(0), F.col("end") - F.greatest("start", F.max("end").over(earlier)))

    def hours(is_clean: bool):
        return F.coalesce(F.sum(F.when(F.col("clean") == is_clean, F.col("added"))), F.lit(0)) / 3_600_000_000

    return (pieces.withColumn("added", added).groupBy("deployment_code", "month")
            .agg(hours(False).alias("covered_hours"), hours(True).alias("usable_hours")))


def monthly_usable_effort(spark: SparkSession, root: str) -> DataFrame:
    """For how many hours of each month usable sound was recorded, per deployment."""
    return usable_effort(load_cells(spark, root))
