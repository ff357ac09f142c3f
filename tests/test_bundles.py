"""Submission tables, tracker sheets and comparison reports on small rows whose results are worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fieldledger.plans import bundles, comparisons, fieldlog, qa, submission, trackers

CELL = ("workbook string, sheet_name string, row_no long, col_no int, header string, kind string, text_value string, "
        "number_value double, time_value timestamp")
FIELD_LOG = ("row_id long, deployment_name string, project string, status string, deploy_date string, recover_date string, "
             "deploy_time string, recover_time string, water_depth_m string, recorder_serial string, recorder_height_m string, "
             "fpod_serial string, release_model string, release_serial string, logger_model string, logger_serial string, "
             "ctd_serial string, lost string, latitude_dd string, longitude_dd string, latitude_ddm string, "
             "longitude_ddm string, vessel string, comments string, recording_uri string")
D1, D2, D3 = "AB_X_202001_S1", "AB_X_202002_S2", "AB_X_202003_S3"
NOON = dt.datetime(2020, 1, 1, 12)


@pytest.fixture(scope="module")
def cells(spark):
    """Made-up QA rows: two recorders on D1, one on D2 with its serial in the deployment cell, one on D3."""
    rows = [
        (6, {"Deployment Code": D1, "ST Serial Number": 11.0, "DB status": " ready", "Deployment Date (UTC)": NOON,
             "Recovery Date (UTC)": "soon", "SR kHz": 48.0, "Lost": "N", "Notes": "n/a", "Recording Start GMT": NOON}),
        (7, {"Deployment Code": D1, "ST Serial Number": "12", "DB status": "HOLD", "Deployment Date (UTC)": "",
             "Recovery Date (UTC)": "2020-05-01 10:00:00", "SR kHz": "96", "Lost": "Y", "Notes": "new"}),
        (8, {"Deployment Code": f"{D2} (13)", "ST Serial Number": None, "DB status": "READY", "Deployment Date (UTC)": 5.0}),
        (9, {"Deployment Code": D3, "DB status": "PENDING"}),
    ]
    out = []
    for row_no, values in rows:
        for col_no, (header, v) in enumerate(values.items(), 1):
            kind = {str: "text", float: "number", dt.datetime: "datetime", type(None): "missing"}[type(v)]
            out.append(("w", "2020 QAQC", row_no, col_no, header, kind, v if kind == "text" else None,
                        v if kind == "number" else None, v if kind == "datetime" else None))
    return spark.createDataFrame(out, CELL)


@pytest.fixture(scope="module")
def field_log(spark):
    row = dict.fromkeys(c.split()[0] for c in FIELD_LOG.split(", "))
    rows = [row | {"row_id": 1, "deployment_name": D1, "project": "P", "status": "READY", "deploy_date": "01/02/2020",
                   "recover_date": "06/01/2020", "water_depth_m": "50", "recorder_serial": "11*", "fpod_serial": "7",
                   "vessel": "Gull"}]
    return spark.createDataFrame([tuple(r.values()) for r in rows], FIELD_LOG)


def test_deployment_times_fall_back_only_for_empty_cells(cells, field_log):
    times = bundles.deployment_times(cells, fieldlog.harmonize(field_log))
    assert {r[2]: tuple(r)[4:] for r in times.collect()} == {
        6: (NOON, None, "qa", None),
        7: (dt.datetime(2020, 1, 2), dt.datetime(2020, 5, 1, 10), "field_log", "qa"),
        8: (None, None, None, None), 9: (None, None, None, None)}


def test_deployments_of_ready_rows(cells, field_log):
    rows = {r.deployment_code: r for r in bundles.submission_deployments(cells, field_log).collect()}
    assert set(rows) == {D1, D2}
    one, two = rows[D1], rows[D2]
    assert one.deployment_device_codes == "SOUNDTRAP-11,FPOD-7,SOUNDTRAP-12"
    assert (one.deployment_datetime, one.recovery_datetime) == (NOON, dt.datetime(2020, 5, 1, 10))
    assert (one.project_code, one.deployment_water_depth_m, one.deployment_vessel, one.deployment_comments) == (
        "P", 50.0, "Gull", "Vessel Gull")
    assert (two.row_id, two.deployment_device_codes, two.deployment_comments) == (None, "SOUNDTRAP-13", None)


def test_intervals_take_the_recording_of_their_serial(spark, cells):
    # made-up intervals
    intervals = spark.createDataFrame([
        (2, D1, "12", "2020/01/05 00:00:00", "2020-01-04"), (3, D1, "99", "", "later"), (4, D1, None, None, None),
        (5, D2, "99", "2020-01-01T01:00:00+01:00", None), (6, "AB_none", "1", None, None)],
        "row_no long, deployment_code string, st_serial_number string, recording_interval_start_datetime string, "
        "recording_interval_end_datetime string").withColumn("recording_interval_comments", F.lit("c"))
    out = bundles.submission_intervals(intervals, bundles.recordings_with_serials(cells))
    assert {r.row_no: tuple(r)[2:5] for r in out.collect()} == {
        2: (f"{D1}_SOUNDTRAP_2", "2020-01-05T00:00:00Z", "2020-01-04T00:00:00Z"), 3: (None, None, "later"),
        4: (None, None, None), 5: (f"{D2}_SOUNDTRAP", "2020-01-01T00:00:00Z", None), 6: (None, None, None)}
    found = sorted((r["type"], r["row"]) for r in bundles.interval_ledger(spark, out).collect())
    assert found == [("Invalid Time", "3"), ("Missing Recording", "3"), ("Missing Recording", "4"),
                     ("Missing Recording", "6"), ("Start After End", "2")]


def test_recordings_keep_stored_values_where_blank(spark, cells):
    stored = spark.createDataFrame([
        (5, 1, "AB", f"{D1}_SOUNDTRAP_1", NOON, None, 48.0000001, True, "GOOD", "old"),
        (6, 1, "AB", f"{D1}_SOUNDTRAP_1", None, None, 1.0, None, None, None),
        (7, 1, "ZZ", f"{D1}_SOUNDTRAP_2", None, None, 1.0, None, None, None)],
        "id long, deployment_id long, organization_code string, recording_code string, recording_start_datetime timestamp, "
        "recording_end_datetime timestamp, recording_sample_rate_khz double, recording_device_lost boolean, "
        "recording_quality_type_code string, recording_comments string")
    out = bundles.reconcile_recordings(bundles.submitted_recordings(cells), stored,
                                       spark.createDataFrame([(1, D1)], "id long, deployment_code string"))
    rows = {r.recording_code: tuple(r)[2:9] + (r.n_updated, r.n_kept) for r in out.collect()}
    assert rows[f"{D1}_SOUNDTRAP_1"] == (5, NOON, None, 48.0, False, "GOOD", "old", 1, 2)
    assert rows[f"{D1}_SOUNDTRAP_2"] == (None, None, None, 96.0, True, None, "new", 0, 0)
    assert sorted((r["type"], r["message"]) for r in bundles.recording_changes(out).collect()) == [
        ("Prevented Overwriting With NA", "recording_comments: old -> NA"),
        ("Prevented Overwriting With NA", "recording_quality_code: GOOD -> NA"),
        ("Update Database Value", "recording_device_lost: true -> false")]


def test_codes_of_other_organizations(spark):
    used = spark.createDataFrame([("l", "device", D1, c) for c in ("own", "other", "both", "none", " ", None)]
                                 + [("l", "device", D2, "none")], "link string, kind string, deployment_code string, code string")
    owners = spark.createDataFrame([("device", "AB", "own"), ("device", "ZZ", "own"), ("device", "ZZ", "other"),
                                    ("device", "ZZ", "other"), ("device", "YY", "both"), ("device", "ZZ", "both"),
                                    ("site", "AB", "none")], "kind string, organization_code string, code string")
    assert sorted(tuple(r)[2:] for r in bundles.unknown_links(used, owners).collect()) == [
        ("both", "ambiguous", "both", 1), ("none", "unknown", "none", 2), ("other", "replaced", "ZZ:other", 1)]


def test_bundles_stack_without_repeats(spark):
    a, b = spark.createDataFrame([(1, "x")], "k int, p string"), spark.createDataFrame([(1, "y"), (1, "y")], "k int, q string")
    merged = bundles.merge_bundles([{"t": a, "u": a}, {"t": b}, {"u": a}])
    assert sorted(map(tuple, merged["t"].collect()), key=str) == [(1, "x", None), (1, None, "y")]
    assert merged["u"].count() == 1


@pytest.mark.parametrize(("row", "codes"), [
    (("R", "S", "2020-03-04T01:02:03", "H-12/3", "PA1/2 - https://x", "7.5"),
     ("PIF_R_202003_S", "HYDROPHONE_INDIVIDUAL-H12-3", "PREAMP-PA1-2", "HARU_RECORDING",
      "HYDROPHONE_INDIVIDUAL-H12-3,PREAMP-PA1-2", 7.5)),
    (("R", "n/a", "2020-03-04", "SoundTrap SN: 12", "-http://x", "deep"),
     (None, "SOUNDTRAP-12", None, "SOUNDTRAP_RECORDING", "SOUNDTRAP-12", None)),
    (("R", "S", "2020-13-04", "STAR 1", None, ""), (None,) * 6)])
def test_station_codes(spark, row, codes):
    stations = spark.createDataFrame([(1, *row)], "row_id long, region_code string, site_code string, deployed_at string, "
                                                  "recorder_name string, preamp_link string, recorder_depth_m string")
    assert tuple(trackers.codes_of_stations(stations).first())[1:] == codes


def test_awaiting_upload(spark):
    tracker = spark.createDataFrame([(" D ", "i", "Fpod", None), ("D", "i", "Fpod", " done "), ("E", None, None, "In Progress"),
                                     ("", "i", "Fpod", None)], "`Project Name` string, Item string, `Instrument Type` string, Status string")
    out = trackers.awaiting_upload(tracker, spark.createDataFrame([("D",), ("D",)], "deployment_code string"))
    assert sorted(map(tuple, out.collect())) == [("D", "i", "FPOD", "FPOD_RECORDING", None, True),
                                                 ("E", None, None, None, "In Progress", False)]


def test_offsets_weigh_hours_alike(spark):
    values = [("D", "a", NOON, 1.0), ("D", "a", NOON.replace(minute=30), 3.0), ("D", "b", NOON, 1.0), ("D", "a", NOON.replace(hour=13), 5.0),
              ("D", "b", NOON.replace(hour=13), 8.0), ("D", "b", NOON.replace(hour=14), 9.0), ("E", "c", NOON, 1.0), ("D", "c", NOON, None)]
    frame = spark.createDataFrame(values, "deployment_code string, device_code string, sensor_value_datetime timestamp, "
                                          "sensor_value_value double")
    assert list(map(tuple, comparisons.device_offsets(frame).collect())) == [("D", "a", "b", 2, -1.0, 3.0)]


def test_presence_counts_recorded_days_once(spark):
    day = dt.date
    effort = spark.createDataFrame([("D", day(2020, 1, 31)), ("D", day(2020, 1, 31)), ("D", day(2020, 2, 1)), ("D", day(2020, 2, 2))],
                                   "deployment_code string, day date")
    declared = spark.createDataFrame([("D", "w"), ("D", "w"), ("E", "w")], "deployment_code string, sound_source_code string")
    detected = spark.createDataFrame([("D", "w", day(2020, 2, 1)), ("D", "w", day(2020, 2, 1)), ("D", "w", day(2020, 2, 9)),
                                      ("D", "x", day(2020, 1, 31)), ("D", "w", None)],
                                     "deployment_code string, sound_source_code string, day date")
    assert sorted(map(tuple, comparisons.monthly_presence(effort, declared, detected).collect())) == [
        ("D", "w", day(2020, 1, 1), 1, 0), ("D", "w", day(2020, 2, 1), 2, 1)]


def test_assembled_tables_hold_ready_deployments_and_patches(spark, cells, field_log):
    windows = spark.createDataFrame([], "deployment string, start_date string, start_time string, end_date string, end_time string")
    patch = spark.createDataFrame([(f"{D1}_SOUNDTRAP_1", "recording_comments", "mended")],
                                  "recording_code string, column_name string, value string")
    tables = submission.assemble(cells, field_log, windows, {"recordings": patch})
    assert {r.deployment_code for r in tables["deployments"].collect()} == {D1, D2}
    assert {r.recording_code: r.recording_comments for r in tables["recordings"].collect()} == {
        f"{D1}_SOUNDTRAP_1": "mended", f"{D1}_SOUNDTRAP_2": "new", f"{D2}_SOUNDTRAP": None, "FPOD": None}


def test_sheet_columns_follow_the_landed_headers(cells):
    found = {r["type"]: r["message"] for r in submission.sheet_column_ledger(cells).collect()}
    assert found["Missing NCEI Columns"] == "recording_bit_depth, recording_quality_code"
    assert "recording_timezone" in found["Missing Columns"] and "sample_rate" not in found["Missing Columns"]


def test_usable_sheets_are_read_alone(spark):
    cells = spark.createDataFrame([("a", "Usable 1", 1), ("a", "Other", 2), ("b", "Other", 3), ("c", "useable", 4), ("c", "USABLE", 5)],
                                  "workbook string, sheet_name string, row_no int")
    assert {r.row_no: r.warning is not None for r in qa.usable_cells(cells).collect()} == {1: False, 3: False, 4: True, 5: True}
