"""Recordings, detections, effort, temperatures and readiness of deployments, on small rows made up for these tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from pyspark.sql import functions as F

from fieldledger.plans import comparisons, detections, readiness, recordings
from test_bundles import CELL, FIELD_LOG

START = dt.datetime(2020, 1, 20)
ONE, TWO = "AB_X_202001_S1", "AB_X_202002_S2"


def qa_cells(spark, rows):
    """Cells of QA rows given as {header: value}, numbered from row 6 on."""
    out = []
    for row_no, values in enumerate(rows, 6):
        for col_no, (header, v) in enumerate(values.items(), 1):
            kind = {str: "text", float: "number", dt.datetime: "datetime", type(None): "missing"}[type(v)]
            out.append(("w", "2020 QAQC", row_no, col_no, header, kind, v if kind == "text" else None,
                        v if kind == "number" else None, v if kind == "datetime" else None))
    return spark.createDataFrame(out, CELL)


def field_log_rows(spark, rows):
    names = [c.split()[0] for c in FIELD_LOG.split(", ")]
    return spark.createDataFrame([tuple(row.get(c) for c in names) for row in rows], FIELD_LOG)


def test_ready_recordings_find_their_recorder(spark):
    ready = {"DB status": " ready"}
    cells = qa_cells(spark, [
        {"Deployment Code": ONE, **ready, "Bit Depth": 16.0, "Channels": "1.5", "SR kHz": "48", "Time Zone": " UTC ",
         "Usable Start GMT": START, "Notes": "swapped for 12 at sea"},
        {"Deployment Code": ONE, **ready, "Notes": "11 or 12"},
        {"Deployment Code": ONE, "DB status": "HOLD", "ST Serial Number": 11.0},
        {"Deployment Code": TWO, **ready, "Lost": "Y"},
        {"Deployment Code": "AB_X_202003_S3", **ready, "ST Serial Number": 9.0}])
    log = field_log_rows(spark, [{"row_id": 1, "deployment_name": ONE, "recorder_serial": "11*, 12"},
                                 {"row_id": 2, "deployment_name": TWO, "recorder_serial": "13"},
                                 {"row_id": 3, "deployment_name": TWO, "recorder_serial": "13"}])
    rows = {r.recording_code: r for r in recordings.ready_recordings(cells, log).collect()}
    assert {k: r.recording_device_codes for k, r in rows.items()} == {
        f"{ONE}_SOUNDTRAP_1": "SOUNDTRAP-12", f"{ONE}_SOUNDTRAP_2": None, f"{TWO}_SOUNDTRAP": "SOUNDTRAP-13",
        "AB_X_202003_S3_SOUNDTRAP": "SOUNDTRAP-9"}
    first = rows[f"{ONE}_SOUNDTRAP_1"]
    assert (first.recording_bit_depth, first.recording_n_channels, first.recording_sample_rate_khz, first.recording_timezone,
            first.recording_usable_start_datetime, first.organization_code) == (16, None, 48.0, "UTC", START, "AB")
    assert rows[f"{TWO}_SOUNDTRAP"].recording_device_lost is True


def test_usable_effort_against_hour_sets(spark):
    draw, rows, covered, usable = random.Random(3), [], Counter(), Counter()
    hours = {ONE: (set(), set()), TWO: (set(), set())}
    for _ in range(24):
        code, a = draw.choice([ONE, TWO]), draw.randrange(1500)
        b = a + draw.randrange(-5, 300)
        row = {"Deployment Code": code, "Usable Start (UTC)": START + dt.timedelta(hours=a),
               "Usable End (UTC)": START + dt.timedelta(hours=b)}
        bad = set()
        for n in range(draw.randrange(4)):
            c = a + draw.randrange(-20, 250)
            d = c + draw.randrange(-5, 90)
            row |= {f"Compromised Data{n} Start": START + dt.timedelta(hours=c),
                    f"Compromised Data{n} End": START + dt.timedelta(hours=d)}
            bad |= set(range(c, d))
        if draw.random() < 0.2:
            row |= draw.choice([{"Lost": "Y"}, {"Quality": "unusable"}])
        else:
            hours[code][0].update(range(a, b))
            hours[code][1].update(set(range(a, b)) - bad)
        rows.append(row)
    for code, sets in hours.items():
        for total, own in zip((covered, usable), sets, strict=True):
            total.update((code, (START + dt.timedelta(hours=h)).date().replace(day=1)) for h in own)
    found = {(r.deployment_code, r.month): (r.covered_hours, r.usable_hours)
             for r in recordings.usable_effort(qa_cells(spark, rows)).collect()}
    assert found == {k: (n, usable[k]) for k, n in covered.items()} and len(found) > 4


def test_span_to_the_end_of_a_month_stays_in_it(spark):
    cells = qa_cells(spark, [{"Deployment Code": ONE, "Usable Start GMT": START, "Usable End GMT": dt.datetime(2020, 2, 1)}])
    assert [tuple(r) for r in recordings.usable_effort(cells).collect()] == [(ONE, dt.date(2020, 1, 1), 288.0, 288.0)]


def test_detections_with_their_warnings(spark):
    given = spark.createDataFrame([
        (ONE, "A", "2020-01-02 00:00:00", "2020-01-02 00:00:00", "FIWH", "UP", 1),
        (ONE, "A", "2020-01-03 00:00:00", "2020-01-02 00:00:00", "NARW", "UP", 1),
        (ONE, "A", "soon", None, None, None, None),
        (TWO, "B", "", "2020-01-02", "FIWH", "DOWN", 2), (None, "A", None, None, "FIWH", "UP", 3)],
        "deployment_code string, analysis_code string, detection_start_datetime string, detection_end_datetime string, "
        "detection_sound_source_code string, detection_call_type_code string, detection_n_validated long")
    analyses = spark.createDataFrame([
        ("X", f"AB:{ONE}", "A", "L1", "FIWH, "), ("AB", ONE, "A", "L2", None), ("AB", ONE, "A", "L2", None), ("AB", None, "A", "L1", "FIWH")],
        "deployment_organization_code string, deployment_code string, analysis_code string, "
        "analysis_organization_code string, analysis_sound_source_codes string")
    sources, calls = (spark.createDataFrame([(c,) for c in codes], "code string") for codes in
                      (["FIWH", "NARW"], ["UP:FIWH", "UP:NARW"]))
    undeclared = "detection_sound_source_code not present in analysis_sound_source_codes"
    orphan = "analysis_code not present in analyses"
    rows = [tuple(r) for r in detections.checked_detections(given, analyses, sources, calls).orderBy(
        "detection_n_validated", "detection_start_datetime").select(
        "deployment_organization_code", "analysis_organization_code", "detection_start_datetime", "problems").collect()]
    assert rows == [
        ("AB", None, "soon", ["Invalid Time", "Invalid Sound Source", "Invalid Call Type", undeclared]),
        ("AB", None, "2020-01-02T00:00:00Z", []),
        ("AB", None, "2020-01-03T00:00:00Z", ["Start After End", undeclared]),
        (None, None, None, ["Invalid Call Type", orphan, undeclared]), (None, None, None, [orphan, undeclared])]


def test_temperatures_with_and_without_detections(spark):
    hourly = spark.createDataFrame(
        [(ONE, "a", START, 1.0), (ONE, "b", START, 3.0), (ONE, "a", START + dt.timedelta(hours=1), 8.0),
         (ONE, "a", START + dt.timedelta(days=1), 99.0), (TWO, "a", START, 1.0)],
        "deployment_code string, device_code string, hour timestamp, value double")
    effort = spark.createDataFrame([(ONE, START.date())] * 2, "deployment_code string, day date")
    declared = spark.createDataFrame([(ONE, "X"), (ONE, "X"), (ONE, "Y"), (TWO, "X")],
                                     "deployment_code string, sound_source_code string")
    detected = spark.createDataFrame(
        [(ONE, "X", START + dt.timedelta(minutes=m)) for m in (0, 5, 24 * 60)] + [(ONE, "Z", START), (ONE, "Y", None)],
        "deployment_code string, sound_source_code string, start timestamp")
    found = comparisons.temperatures_by_presence(hourly, effort, declared, detected)
    assert {tuple(r) for r in found.collect()} == {(ONE, "X", 1, 1, 2.0, 8.0), (ONE, "Y", 0, 2, None, 5.0)}


def test_readiness_counts_do_not_multiply(spark):
    def codes(*values):
        return spark.createDataFrame([(v,) for v in values], "deployment_code string")

    matches = codes(ONE, ONE, ONE, "else").withColumn("file_id", F.when(F.rand(1) > 2, F.lit(1)))
    found = readiness.readiness(codes(ONE, ONE, None), codes(ONE, ONE, TWO), codes(TWO), codes(ONE, "else"),
                                codes(TWO, TWO), matches, codes(ONE, "else"))
    assert {tuple(r) for r in found.collect()} == {(ONE, True, 2, False, True, 0, 3, 3, 1),
                                                   (TWO, False, 1, True, False, 2, 0, 0, 0)}
