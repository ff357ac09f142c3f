"""The submission folder: one headered CSV per table, nulls as empty fields, every row written."""

from __future__ import annotations

import glob
import os

import pytest

from fieldledger.plans import submission


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_submission_folder_round_trip(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    written = submission.write_submission_folder(spark, folder).collect()
    tables = {r.table: r for r in written}
    assert "warnings" in tables and "deployments" in tables
    for r in written:
        parts = [p for p in glob.glob(os.path.join(r.path, "*.csv"))]
        assert parts, r.table
        for part in parts:
            with open(part, encoding="utf-8") as fh:
                lines = fh.read().splitlines()
            header = lines[0].split(",")
            assert len(header) == len(set(header)) and all(header)
            assert not any(",null," in f",{line}," for line in lines[1:])
        assert r.n_rows == len(spark.read.option("header", True).option("multiLine", True)
                                .option("escape", '"').csv(r.path).collect())


def test_summary_splits_table_wide_and_row_findings(spark):
    from fieldledger.operators.validate import summarize_warnings
    ledger = spark.createDataFrame([
        ("All", None, "deployments", "Missing Columns", "x"),
        ("All", None, "recordings", "Extra Columns", "y"),
        ("D1", "3", "deployments", "Start After End", "z"),
        ("D1", "4", "deployments", "Start After End", "z"),
        ("D2", "7", "detections", "Invalid Call Type", "w"),
    ], "deployment string, row string, table string, type string, message string")
    got = {r.scope: (r.n_warnings, r.types, r.n_deployments) for r in summarize_warnings(ledger).collect()}
    assert got == {"table": (2, "Extra Columns, Missing Columns", 1),
                   "row": (3, "Invalid Call Type, Start After End", 2)}


def test_blank_recording_cells_take_stored_values(spark):
    recordings = spark.createDataFrame([
        ("D1", "R1", None, "2024-03-01T00:00:00Z"), ("D1", "R2", "not a time", " "), ("D2", "R1", None, None)],
        "deployment_code string, recording_code string, recording_start_datetime string, recording_end_datetime string")
    reconciled = spark.sql("""
        SELECT *, CAST(NULL AS double) AS recording_sample_rate_khz, CAST(NULL AS boolean) AS recording_device_lost,
               CAST(NULL AS string) AS recording_quality_code, 'kept' AS recording_comments
        FROM VALUES ('D1', 'R1', TIMESTAMP '2024-01-01 00:00:00', TIMESTAMP '2024-03-01 00:00:00'),
                    ('D1', 'R2', TIMESTAMP '2024-01-02 00:00:00', TIMESTAMP '2024-03-02 00:00:00')
             AS t(deployment_code, recording_code, recording_start_datetime, recording_end_datetime)""")
    rows = submission.refilled_recordings(recordings, reconciled, keep_time_text=True).collect()
    found = {(r.deployment_code, r.recording_code): (r.recording_start_datetime, r.recording_end_datetime, r.recording_comments)
             for r in rows}
    assert found == {("D1", "R1"): ("2024-01-01T00:00:00Z", "2024-03-01T00:00:00Z", "kept"),
                     ("D1", "R2"): ("not a time", "2024-03-02T00:00:00Z", "kept"), ("D2", "R1"): (None, None, None)}
