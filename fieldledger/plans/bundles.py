"""The tables of a submission, each built from the sheets and checked against what is stored.

Every job writes its table beside a warnings ledger, one headered CSV folder a table, and returns the
table. Codes are compared exactly throughout.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.codes import device_type, organization_from_code, site_from_code
from ..functions.text import as_number, is_blank, number_text, present
from ..functions.times import year_first_instant, year_first_text
from ..operators import relational as rel
from ..operators.ledger import ledger_rows, union_ledgers
from ..operators.reconcile import PREVENTED, UPDATED, cell_text, cells_equal
from ..operators.series import header_has_value_column
from ..session import materialize, output_dir
from ..sources.sinks import write_submission
from ..sources.tables import read_table
from .contract import conform
from .devices import load_matches, missing_dataset_warnings, series_values, stored_dataset_pairs
from .fieldlog import (combine_comments, device_codes_of_row, first_harmonized_per_code, harmonize, load_harmonized,
                       most_complete_rows)
from .loggers import load_catalogue, load_readings
from .qa import (KEYS, LOST_HEADERS, QUALITY_HEADERS, embedded_serials, interval_rows, load_cells, numbered_recordings,
                 year_sheet_rows)
from .windows import companion_fpod_recordings

STATUS_HEADERS = ["Database Status", "DB status"]
SERIAL_HEADERS = ["ST Serial Number", "SoundTrap SN"]
DEPLOYMENT_TIME_HEADERS = {
    "deployment": ["Deployment Date (UTC)", "Deployment Date GMT"],
    "recovery": ["Recovery Date (UTC)", "Recovery Date GMT"],
}
RECORDING_HEADERS = {
    "recording_start_datetime": ["Recording Start (UTC)", "Recording Start GMT"],
    "recording_end_datetime": ["Recording End (UTC)", "Recording End GMT"],
    "recording_sample_rate_khz": ["Sample Rate (kHz)", "SR kHz"],
    "recording_device_lost": LOST_HEADERS,
    "recording_quality_code": QUALITY_HEADERS,
    "recording_comments": ["Comments", "Notes"],
}
SETTING_HEADERS = {
    "recording_usable_start_datetime": ["Usable Start (UTC)", "Usable Start GMT"],
    "recording_usable_end_datetime": ["Usable End (UTC)", "Usable End GMT"],
    "recording_duration_secs": ["Duration (s)", "Duration secs"],
    "recording_interval_secs": ["Interval (s)", "Interval secs"],
    "recording_bit_depth": ["Bit Depth"],
    "recording_n_channels": ["Channels", "N Channels"],
    "recording_timezone": ["Timezone", "Time Zone"],
}
# How each reconciled recording column is compared, and its name in the stored table where that differs.
RECORDING_KINDS = {"recording_start_datetime": "instant", "recording_end_datetime": "instant",
                   "recording_sample_rate_khz": "number"}
STORED_NAMES = {"recording_quality_code": "recording_quality_type_code"}

PLATFORM = "BOTTOM_MOUNTED_MOORING"
TEMPERATURE_VARIABLE = "TEMP_C"

# What was done to the values of a device type, as said in each dataset's comments.
PROCESSING_NOTES = {
    "SOUNDTRAP": "Calibration applied: Tc = Tm - (-0.060*Tm - 1.26), where Tm is measured temperature",
    "FPOD": "Data have been aggregated to hourly mean values from the original 1-minute resolution. "
            "Full resolution data can be found at the sensor_dataset_uri",
}
LANDING_PREFIX, ARCHIVE_PREFIX = "/landing", "gs://acoustic-landing"


def publish(spark: SparkSession, name: str, tables: Mapping[str, DataFrame]) -> None:
    """Write the tables of one job to a new folder of the session's output place."""
    write_submission(tables, output_dir(spark, name))


def leftmost_cells(cells: DataFrame, fields: Mapping[str, list[str]]) -> DataFrame:
    """Per QA row, the cell of each field: the leftmost one under any of the field's headers."""
    known = [h for headers in fields.values() for h in headers]
    cell = F.struct("kind", "text_value", "number_value", "time_value")
    return year_sheet_rows(cells).where(F.col("header").isin(*known)).groupBy(*KEYS).agg(*[
        F.min_by(cell, F.when(F.col("header").isin(*headers), F.col("col_no"))).alias(name)
        for name, headers in fields.items()])


def cell_instant(c: Column) -> Column:
    """The instant of a datetime cell, or of a text cell holding a valid year-first time."""
    return F.when(c["kind"] == "datetime", c["time_value"]).when(c["kind"] == "text", year_first_instant(c["text_value"]))


def recordings_with_serials(cells: DataFrame) -> DataFrame:
    """Numbered recordings with their recorder's serial: its own cell, else the one in the deployment cell."""
    c = F.col("__serial")
    own = F.trim(F.when(c["kind"] == "text", c["text_value"]).when(c["kind"] == "number", number_text(c["number_value"])))
    embedded = embedded_serials(cells).withColumnRenamed("st_serial_number", "__embedded").drop("deployment_code")
    return (numbered_recordings(cells).select(*KEYS, "deployment_code", "recording_code")
            .join(leftmost_cells(cells, {"__serial": SERIAL_HEADERS}), KEYS, "left").join(embedded, KEYS, "left")
            .select(*KEYS, "deployment_code", "recording_code",
                    F.coalesce(F.when(own != "", own), F.when(F.col("__embedded") != "", F.col("__embedded")))
                    .alias("st_serial_number")))


def deployment_times(cells: DataFrame, harmonized: DataFrame) -> DataFrame:
    """Deployment and recovery time of each QA recorder row, from the field log where the QA cell is empty.

    A cell with unreadable content gives null: it needs mending, not replacing.
    """
    log = first_harmonized_per_code(harmonized).select(
        "deployment_code", *[F.col(f"{side}_datetime").alias(f"__log_{side}") for side in DEPLOYMENT_TIME_HEADERS])
    joined = (numbered_recordings(cells).select(*KEYS, "deployment_code")
              .join(leftmost_cells(cells, DEPLOYMENT_TIME_HEADERS), KEYS, "left").join(log, "deployment_code", "left"))
    times, sources = [], []
    for side in DEPLOYMENT_TIME_HEADERS:
        c = F.col(side)
        empty = c.isNull() | (c["kind"] == "missing") | ((c["kind"] == "text") & is_blank(c["text_value"]))
        time = F.when(empty, F.col(f"__log_{side}")).otherwise(cell_instant(c))
        times.append(time.alias(f"{side}_datetime"))
        sources.append(F.when(time.isNotNull(), F.when(empty, F.lit("field_log")).otherwise(F.lit("qa")))
                       .alias(f"{side}_time_source"))
    return joined.select(*KEYS, "deployment_code", *times, *sources)


def deployment_times_with_fallback(spark: SparkSession, root: str) -> DataFrame:
    """Each QA recorder row's deployment and recovery time, with the field log's where the workbook has none."""
    return deployment_times(load_cells(spark, root), load_harmonized(spark, root))


def ready_rows(cells: DataFrame) -> DataFrame:
    """Keys of the QA rows whose status cell says that they are ready."""
    is_ready = F.col("header").isin(*STATUS_HEADERS) & (F.upper(F.trim("text_value")) == "READY")
    return year_sheet_rows(cells).where(is_ready).select(*KEYS).distinct()


def submission_deployments(cells: DataFrame, field_log: DataFrame) -> DataFrame:
    """One row per deployment with a QA row marked ready; ``row_id`` tells its field-log row, null without one."""
    place = F.struct(*KEYS)
    recordings = recordings_with_serials(cells)
    codes = recordings.join(ready_rows(cells), KEYS, "left_semi").select("deployment_code").distinct()
    times = deployment_times(cells, harmonize(field_log)).groupBy("deployment_code").agg(*[
        F.min_by(c, F.when(F.col(c).isNotNull(), place)).alias(c) for c in ("deployment_datetime", "recovery_datetime")])
    recorders = (recordings.where("st_serial_number is not null")
                 .groupBy("deployment_code", F.concat(F.lit("SOUNDTRAP-"), "st_serial_number").alias("code"))
                 .agg(F.min(place).alias("place")).groupBy("deployment_code")
                 .agg(F.array_sort(F.collect_list(F.struct("place", "code")))["code"].alias("__recorders")))
    best = most_complete_rows(field_log).select("deployment_code", "row_id")
    rows = field_log.join(best, "row_id", "left_semi")
    log = (best.join(rows.select("row_id", present("project").alias("project_code"),
                                 as_number("water_depth_m").alias("deployment_water_depth_m"),
                                 as_number("latitude_dd").alias("deployment_latitude"),
                                 as_number("longitude_dd").alias("deployment_longitude"),
                                 present("vessel").alias("deployment_vessel")), "row_id")
           .join(combine_comments(rows).withColumnRenamed("comments", "deployment_comments"), "row_id")
           .join(device_codes_of_row(rows), "row_id"))
    none = F.array().cast("array<string>")
    devices = F.array_distinct(F.concat(F.coalesce(F.split("device_codes", ","), none), F.coalesce("__recorders", none)))
    return (codes.join(times, "deployment_code", "left").join(recorders, "deployment_code", "left")
            .join(log, "deployment_code", "left")
            .select(organization_from_code("deployment_code").alias("organization_code"), "deployment_code",
                    "project_code", site_from_code("deployment_code").alias("site_code"),
                    F.when(F.size(devices) > 0, F.array_join(devices, ",")).alias("deployment_device_codes"),
                    F.lit(PLATFORM).alias("deployment_platform_type_code"), "deployment_water_depth_m",
                    "deployment_datetime", "recovery_datetime", "deployment_latitude", "deployment_longitude",
                    "deployment_vessel", "deployment_comments", "row_id"))


def deployments_bundle(spark: SparkSession, root: str) -> DataFrame:
    """The deployments table of a submission; deployments that the field log lacks are warned about."""
    out = materialize(submission_deployments(load_cells(spark, root), read_table(spark, root, "field_log")), "deployments")
    warnings = ledger_rows(out.where("row_id is null"), deployment=F.col("deployment_code"), row=None,
                           table="deployments", type="Missing Field Log Row", message="The field log has no such deployment")
    publish(spark, "deployments_bundle", {"deployments": conform(out, "deployments"), "warnings": warnings})
    return out.drop("row_id")


def submission_intervals(intervals: DataFrame, recordings: DataFrame) -> DataFrame:
    """Each interval with its recording: the deployment's only one, else the only one of the interval's serial."""
    single = recordings.groupBy("deployment_code").agg(
        F.count(F.lit(1)).alias("__n"), F.min("recording_code").alias("__single"))
    by_serial = recordings.where("st_serial_number is not null").groupBy("deployment_code", "st_serial_number").agg(
        F.count(F.lit(1)).alias("__m"), F.min("recording_code").alias("__own"))
    return (intervals.join(single, "deployment_code", "left").join(by_serial, ["deployment_code", "st_serial_number"], "left")
            .select(organization_from_code("deployment_code").alias("organization_code"), "deployment_code",
                    F.when(F.col("__n") == 1, F.col("__single")).when(F.col("__m") == 1, F.col("__own"))
                    .alias("recording_code"),
                    *[year_first_text(c).alias(c) for c in
                      ("recording_interval_start_datetime", "recording_interval_end_datetime")],
                    "recording_interval_comments", "row_no"))


def attach_intervals_to_recordings(spark: SparkSession, root: str) -> DataFrame:
    """Each recording interval with its recording and organization: by serial where a deployment has
    several recorders, else by deployment.
    """
    cells = load_cells(spark, root)
    return submission_intervals(interval_rows(cells), recordings_with_serials(cells))


def interval_ledger(spark: SparkSession, intervals: DataFrame) -> DataFrame:
    """Intervals without a recording, with unreadable times, or that end before they start."""
    names = ["recording_interval_start_datetime", "recording_interval_end_datetime"]
    start, end = map(year_first_instant, names)
    about = {"deployment": F.col("deployment_code"), "row": F.col("row_no"), "table": "recording_intervals"}
    return union_ledgers(spark, [
        ledger_rows(intervals.where("recording_code is null"), **about, type="Missing Recording",
                    message="No single recording fits the interval's deployment and serial"),
        *[ledger_rows(intervals.where(F.col(c).isNotNull() & year_first_instant(c).isNull()), **about, type="Invalid Time",
                      message=F.concat(F.lit(f"{c}: "), F.col(c))) for c in names],
        ledger_rows(intervals.where(start > end), **about, type="Start After End",
                    message=F.concat_ws(" is later than ", *names))])


def recording_intervals_bundle(spark: SparkSession, root: str) -> DataFrame:
    """The recording-intervals table of a submission, each interval attached to its recording."""
    cells = load_cells(spark, root)
    out = materialize(submission_intervals(interval_rows(cells), recordings_with_serials(cells)), "intervals")
    publish(spark, "recording_intervals_bundle",
            {"recording_intervals": conform(out, "recording_intervals", keep_time_text=True),
             "warnings": interval_ledger(spark, out)})
    return out.drop("row_no")


def submitted_recordings(cells: DataFrame) -> DataFrame:
    """Numbered recordings with the typed values of their QA cells; unreadable cells are null."""
    def text(c):
        return F.when(F.col(c)["kind"] == "text", present(F.col(c)["text_value"])).alias(c)

    def number(c):
        return (F.when(F.col(c)["kind"] == "number", F.col(c)["number_value"])
                .when(F.col(c)["kind"] == "text", as_number(F.col(c)["text_value"])).alias(c))

    def whole(c):
        return F.when(number(c) == F.floor(number(c)), number(c).cast("long")).alias(c)

    lost = text("recording_device_lost")
    times = [c for c in (*RECORDING_HEADERS, *SETTING_HEADERS) if c.endswith("_datetime")]
    return (numbered_recordings(cells).select(*KEYS, "deployment_code", "recording_code")
            .join(leftmost_cells(cells, RECORDING_HEADERS | SETTING_HEADERS), KEYS, "left")
            .select(*KEYS, "deployment_code", "recording_code", *[cell_instant(F.col(c)).alias(c) for c in times],
                    *map(number, ("recording_duration_secs", "recording_interval_secs", "recording_sample_rate_khz")),
                    *map(whole, ("recording_bit_depth", "recording_n_channels")),
                    F.when(lost == "Y", True).when(lost == "N", False).alias("recording_device_lost"),
                    *map(text, ("recording_timezone", "recording_quality_code", "recording_comments"))))


def reconcile_recordings(submitted: DataFrame, stored: DataFrame, stored_deployments: DataFrame) -> DataFrame:
    """Submitted recordings beside their stored twins: blanks refilled, every difference listed in ``changes``."""
    columns = list(RECORDING_HEADERS)
    old = F.struct("id", *[F.col(STORED_NAMES.get(c, c)).alias(c) for c in columns])
    keys = ["organization_code", "deployment_code", "recording_code"]
    twins = (stored.join(stored_deployments.select(F.col("id").alias("deployment_id"), "deployment_code"), "deployment_id")
             .groupBy(*keys).agg(F.min_by(old, "id").alias("__old")))
    joined = submitted.withColumn("organization_code", organization_from_code("deployment_code")).join(twins, keys, "left")
    changes, values = [], []
    for c in columns:
        new, was, kind = F.col(c), F.col("__old")[c], RECORDING_KINDS.get(c, "text")
        change = (F.when(new.isNull() & was.isNotNull(), F.lit(PREVENTED))
                  .when(new.isNotNull() & was.isNotNull() & ~cells_equal(new, was, kind), F.lit(UPDATED)))
        changes.append(F.when(change.isNotNull(), F.struct(
            change.alias("type"), F.lit(c).alias("column_name"), cell_text(was, kind).alias("old_value"),
            cell_text(new, kind).alias("new_value"))))
        values.append(F.coalesce(new, was).alias(c))
    out = joined.select("deployment_code", "recording_code", F.col("__old")["id"].alias("stored_id"), *values,
                        F.filter(F.array(*changes), lambda x: x.isNotNull()).alias("changes"))
    kinds = F.col("changes")["type"]
    return out.withColumns({name: F.size(kinds) - F.size(F.array_remove(kinds, kind))
                            for name, kind in (("n_updated", UPDATED), ("n_kept", PREVENTED))})


def recording_changes(reconciled: DataFrame) -> DataFrame:
    """One warning per stored recording value that a submission updates, or would have erased."""
    rows = reconciled.select("deployment_code", "recording_code", F.inline("changes"))
    return ledger_rows(rows, deployment=F.col("deployment_code"), row=F.col("recording_code"), table="recordings",
                       type=F.col("type"), message=F.concat(
                           F.col("column_name"), F.lit(": "), F.coalesce("old_value", F.lit("NA")), F.lit(" -> "),
                           F.coalesce("new_value", F.lit("NA"))))


def load_reconciled(spark: SparkSession, root: str) -> DataFrame:
    return materialize(reconcile_recordings(
        submitted_recordings(load_cells(spark, root)), read_table(spark, root, "stored_recordings"),
        read_table(spark, root, "stored_deployments", ["id", "deployment_code"])), "recordings")


def recordings_reconciled(spark: SparkSession, root: str) -> DataFrame:
    """The recordings table of a submission, reconciled with the stored recordings."""
    out = load_reconciled(spark, root)
    table = out.withColumn("organization_code", organization_from_code("deployment_code"))
    publish(spark, "recordings_reconciled", {"recordings": conform(table, "recordings"), "warnings": recording_changes(out)})
    return out.drop("changes")


def new_sensor_datasets(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Temperature datasets of recovered deployments that aren't stored yet, with their file, and the warnings."""
    recovered = load_harmonized(spark, root).where("recovery_datetime is not null").select("deployment_code")
    candidates = (load_matches(spark, root).join(recovered, "deployment_code", "left_semi")
                  .join(stored_dataset_pairs(spark, root), ["deployment_code", "sensor_dataset_code"], "left_anti"))
    files = read_table(spark, root, "logger_files", ["file_id", "file_path", "header_line"])
    candidates = materialize(candidates.select("deployment_code", "device_code", "sensor_dataset_code", "file_id", "note")
                             .join(files, "file_id", "left"), "candidate-datasets")
    kind = device_type("device_code")
    note = F.coalesce(*[F.when(kind == k, F.lit(text)) for k, text in PROCESSING_NOTES.items()])
    found = candidates.where("file_id is not null")
    datasets = found.select(
        organization_from_code("deployment_code").alias("organization_code"), "deployment_code", "sensor_dataset_code",
        F.col("device_code").alias("sensor_dataset_device_code"),
        F.lit(TEMPERATURE_VARIABLE).alias("sensor_dataset_variable_code"), note.alias("sensor_dataset_comments"),
        F.regexp_replace("file_path", f"^{LANDING_PREFIX}", ARCHIVE_PREFIX).alias("sensor_dataset_uri"), "file_id")
    unnamed = found.where(~header_has_value_column(F.col("header_line")))
    return datasets, union_ledgers(spark, [
        missing_dataset_warnings(candidates),
        ledger_rows(unnamed, deployment=F.col("deployment_code"), row=None, table="sensor_datasets",
                    type="Missing Value Column", message=F.concat(F.lit("No temperature column in "), F.col("file_path")))])


def sensor_datasets_bundle(spark: SparkSession, root: str) -> DataFrame:
    """The sensor-datasets table of a submission, with variable, processing note and data address."""
    datasets, warnings = new_sensor_datasets(spark, root)
    publish(spark, "sensor_datasets_bundle", {"sensor_datasets": datasets.drop("file_id"), "warnings": warnings})
    return datasets.drop("file_id")


def submission_series_bundle(spark: SparkSession, root: str) -> DataFrame:
    """New temperature datasets of pending or stored deployments, with all their values."""
    datasets, warnings = new_sensor_datasets(spark, root)
    known = (load_harmonized(spark, root).where("status = 'READY'").select("deployment_code")
             .union(read_table(spark, root, "stored_deployments", ["deployment_code"])))
    datasets = datasets.join(known, "deployment_code", "left_semi")
    values, skipped = series_values(
        load_readings(spark, root), load_catalogue(spark, root),
        read_table(spark, root, "logger_files", ["file_id", "header_line"]),
        datasets.select("deployment_code", F.col("sensor_dataset_device_code").alias("device_code"), "sensor_dataset_code",
                        "file_id"))
    out = materialize(values.select(organization_from_code("deployment_code").alias("organization_code"), "deployment_code",
                                    F.col("device_code").alias("sensor_dataset_device_code"), "sensor_dataset_code",
                                    "sensor_value_datetime", "sensor_value_value"), "submitted-values")
    publish(spark, "submission_series_bundle", {"sensor_datasets": datasets.drop("file_id"), "sensor_values": out,
                                                "warnings": union_ledgers(spark, [warnings, skipped])})
    return out


def merge_bundles(bundles: list[dict[str, DataFrame]]) -> dict[str, DataFrame]:
    """Stack the same-named tables of several bundles without repeats; absent columns are null."""
    names = dict.fromkeys(name for bundle in bundles for name in bundle)
    return {name: rel.union_all([b[name] for b in bundles if name in b]).distinct() for name in names}


def merged_submission_bundles(spark: SparkSession, root: str) -> DataFrame:
    """Recorder, FPOD and temperature submissions merged: each item once, with the number of bundles that hold it."""
    sources = [("recordings", "recording_code", numbered_recordings(load_cells(spark, root)).drop("first_cell")),
               ("recordings", "recording_code", companion_fpod_recordings(spark, root)),
               ("sensor_datasets", "sensor_dataset_code", new_sensor_datasets(spark, root)[0].drop("file_id"))]
    bundles, items = [], []
    for i, (table, code, rows) in enumerate(sources):
        rows = materialize(rows, f"merged-{i}")
        bundles.append({table: rows, "deployments": rows.select("deployment_code").distinct()})
        for name, item in ((table, F.col(code)), ("deployments", F.lit(None).cast("string"))):
            items.append(rows.select(F.lit(name).alias("table_name"), "deployment_code", item.alias("item_code"),
                                     F.lit(i).alias("bundle")))
    publish(spark, "merged_submission_bundles", merge_bundles(bundles))
    return (rel.union_all(items).groupBy("table_name", "deployment_code", "item_code")
            .agg(F.count_distinct("bundle").cast("int").alias("n_bundles")))


def unknown_links(used: DataFrame, owners: DataFrame) -> DataFrame:
    """Codes that their organization doesn't own.

    ``used``: link, kind, deployment_code, code; ``owners``: kind, organization_code, code. A code that one other
    organization owns is rewritten to ``OWNER:code``.
    """
    owners = owners.distinct()
    per_code = owners.groupBy("kind", "code").agg(F.count(F.lit(1)).alias("__n"), F.min("organization_code").alias("__owner"))
    n = F.coalesce("__n", F.lit(0))
    return (used.where(~is_blank("code") & F.col("deployment_code").isNotNull())
            .groupBy("link", "kind", organization_from_code("deployment_code").alias("organization_code"), "code")
            .agg(F.count_distinct("deployment_code").alias("n_deployments"))
            .join(owners, ["kind", "organization_code", "code"], "left_anti").join(per_code, ["kind", "code"], "left")
            .select("link", "organization_code", "code",
                    F.when(n == 0, "unknown").when(n == 1, "replaced").otherwise("ambiguous").alias("outcome"),
                    F.when(n == 1, F.concat("__owner", F.lit(":"), "code")).otherwise(F.col("code")).alias("resolved_code"),
                    "n_deployments"))


def load_unknown_links(spark: SparkSession, root: str, with_datasets: bool = True) -> DataFrame:
    """Unowned project, site and device codes of the sheets and, if asked for, of the matched logger files."""
    logs = load_harmonized(spark, root)
    recorders = recordings_with_serials(load_cells(spark, root))

    def uses(df, link, kind, code):
        return df.select(F.lit(link).alias("link"), F.lit(kind).alias("kind"), "deployment_code", code.alias("code"))

    used = [uses(logs, "project", "project", F.col("project_code")),
            uses(logs, "site", "site", site_from_code("deployment_code")),
            uses(recorders, "recording_device", "device", F.concat(F.lit("SOUNDTRAP-"), "st_serial_number"))]
    if with_datasets:
        used.append(uses(load_matches(spark, root), "dataset_device", "device", F.col("device_code")))
    stored = read_table(spark, root, "stored_deployments", ["organization_code", "project_code", "site_code"])
    devices = read_table(spark, root, "stored_devices", ["organization_code", "device_code"])
    owners = [df.select(F.lit(kind).alias("kind"), "organization_code", F.col(c).alias("code")) for df, kind, c in
              ((stored, "project", "project_code"), (stored, "site", "site_code"), (devices, "device", "device_code"))]
    return materialize(unknown_links(rel.union_all(used), rel.union_all(owners)), "unknown-links")


def link_ledger(links: DataFrame) -> DataFrame:
    return ledger_rows(links, deployment=F.col("organization_code"), row=None, table=F.col("link"),
                       type=F.concat(F.lit("Code "), F.initcap("outcome")),
                       message=F.concat("code", F.lit(" -> "), "resolved_code"))


def unresolved_code_links(spark: SparkSession, root: str) -> DataFrame:
    """Project, site and device codes that the database doesn't know under the submitting organization."""
    links = load_unknown_links(spark, root)
    publish(spark, "unresolved_code_links", {"warnings": link_ledger(links)})
    return links
