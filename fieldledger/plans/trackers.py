"""Tracker sheets and vendor logs: station codes, recordings still to upload, receiver temperatures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import as_number, is_blank, present
from ..operators.ledger import ledger_rows, union_ledgers
from ..session import materialize
from ..sources.logger_csv import record_temperatures, record_type_gaps
from ..sources.sheets import flatten_sheet_payloads, sheet_titles, unreadable_payloads
from ..sources.tables import read_table
from .bundles import publish

STATION_ORGANIZATION = "PIF"
UPLOAD_SHEET = "Upload Tracker"
# Column titles of the upload tracker.
TRACKER_TITLES = ["Project Name", "Item", "Instrument Type", "Status", "Remarks"]


def codes_of_stations(stations: DataFrame) -> DataFrame:
    """Deployment, device and recording codes of station sheet rows.

    A recorder named ``H...`` is a hydrophone, one named ``ST`` and a number a SOUNDTRAP; other makes get no code.
    """
    day = F.regexp_extract(present("deployed_at"), "^[0-9]{4}-[0-9]{2}-[0-9]{2}", 0).try_cast("date")
    name = present("recorder_name")
    for old, new in (("-", ""), ("/", "-"), ("SoundTrap SN: ", "ST"), (" ", "")):
        name = F.replace(name, F.lit(old), F.lit(new))
    preamp = F.trim(F.replace(F.regexp_replace(present("preamp_link"), "(?s) ?- ?http.*", ""), F.lit("/"), F.lit("-")))
    hydrophone, soundtrap = name.startswith("H"), name.rlike("^ST[0-9]")
    device = (F.when(hydrophone, F.concat(F.lit("HYDROPHONE_INDIVIDUAL-"), name))
              .when(soundtrap, F.concat(F.lit("SOUNDTRAP-"), F.regexp_replace(name, "^ST", ""))))
    out = stations.select(
        "row_id", F.concat(F.lit(f"{STATION_ORGANIZATION}_"), present("region_code"), F.lit("_"),
                           F.date_format(day, "yyyyMM"), F.lit("_"), present("site_code")).alias("deployment_code"),
        device.alias("device_code"), F.when(preamp != "", F.concat(F.lit("PREAMP-"), preamp)).alias("preamp_code"),
        F.when(hydrophone, "HARU_RECORDING").when(soundtrap, "SOUNDTRAP_RECORDING").alias("recording_code"),
        as_number("recorder_depth_m").alias("recording_device_depth_m"))
    both = F.concat_ws(",", "device_code", "preamp_code")
    return out.select("row_id", "deployment_code", "device_code", "preamp_code", "recording_code",
                      F.when(both != "", both).alias("recording_device_codes"), "recording_device_depth_m")


def station_codes(spark: SparkSession, root: str) -> DataFrame:
    """Deployment, device and recording codes of every station tracker row."""
    return codes_of_stations(read_table(spark, root, "station_tracker"))


def awaiting_upload(tracker: DataFrame, stored_codes: DataFrame) -> DataFrame:
    """Tracker rows of a named deployment whose upload isn't done; a row without a status awaits upload."""
    stored = stored_codes.select("deployment_code").distinct().withColumn("is_stored", F.lit(True))
    status = F.coalesce(F.upper(F.trim("Status")), F.lit(""))
    kind = F.upper("Instrument Type")
    return (tracker.where(~is_blank("Project Name") & (status != "DONE"))
            .select(F.trim("Project Name").alias("deployment_code"), F.col("Item").alias("device_code"),
                    kind.alias("instrument_type"),
                    F.when(~is_blank(kind), F.concat(kind, F.lit("_RECORDING"))).alias("recording_code"),
                    F.col("Status").alias("upload_status"))
            .join(stored, "deployment_code", "left").fillna(False, ["is_stored"]))


def recordings_awaiting_upload(spark: SparkSession, root: str) -> DataFrame:
    """Recordings whose upload isn't done yet; pages of the upload tracker that can't be read are warned about."""
    pages = read_table(spark, root, "sheet_payloads").where(F.col("sheet_name") == UPLOAD_SHEET)
    bad = ledger_rows(unreadable_payloads(pages), deployment=None, row=F.col("page_no"), table=F.col("sheet_name"),
                      type="Unreadable Page", message=F.concat(F.lit("Payload "), F.col("payload_id").cast("string")))
    publish(spark, "recordings_awaiting_upload", {"warnings": bad})
    return awaiting_upload(flatten_sheet_payloads(pages, TRACKER_TITLES),
                           read_table(spark, root, "stored_deployments", ["deployment_code"]))


def flattened_tracker_sheets(spark: SparkSession, root: str) -> DataFrame:
    """Every row of the landed tracker sheets as text, one column a title; titles that a sheet lacks are null."""
    pages = read_table(spark, root, "sheet_payloads")
    return flatten_sheet_payloads(pages, sheet_titles(pages), keys=["sheet_name", "page_no", "payload_id"])


def mixed_record_temperatures(spark: SparkSession, root: str) -> DataFrame:
    """Temperatures of mixed-record vendor logs; logs that give none are warned about."""
    lines = read_table(spark, root, "vendor_log_lines")
    records = materialize(record_temperatures(lines), "vendor-temperatures")
    gaps = record_type_gaps(lines, records)
    publish(spark, "mixed_record_temperatures", {"warnings": union_ledgers(spark, [
        ledger_rows(gaps, deployment=None, row=F.col("log_id"), table="vendor_log_lines", type=F.col("reason"),
                    message=F.concat(F.lit("Log "), F.col("log_id").cast("string"), F.lit(" gives no temperatures")))])})
    return records
