"""QA workbook sheet jobs against plain Python over the cells, on the odd tables and a medium scale."""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd
import pytest


def _number_text(v):
    return str(int(v)) if float(v).is_integer() and abs(v) < 1e15 else repr(float(v))


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_interval_sheet_matches_python(spark, data_dir, scale):
    from fieldledger.plans import qa
    folder = os.path.join(data_dir, scale)
    cells = pd.read_parquet(os.path.join(folder, "qa_cells.parquet"))
    cells = cells[(cells.sheet_name == "Recording Intervals") & (cells.row_no > 1) & (cells.col_no <= 5)]
    rows = {}
    for c in cells.itertuples():
        rows.setdefault((c.workbook, c.row_no), {})[c.col_no] = c

    def code(c):
        if c is None or c.kind == "missing":
            return None
        if c.kind == "number":
            return _number_text(c.number_value).strip(" ")
        return c.text_value.strip(" ") if c.kind == "text" and c.text_value is not None else None

    def when(c):
        if c is None or c.kind == "missing":
            return ""
        if c.kind == "datetime":
            return pd.Timestamp(c.time_value).strftime("%Y-%m-%dT%H:%M:%SZ")
        if c.kind == "text":
            return c.text_value.strip(" ")
        return None

    expected = []
    for (wb, row_no), by_col in rows.items():
        first = code(by_col.get(1))
        if first is None or first == "":
            continue
        comments = by_col.get(5)
        expected.append((wb, row_no, first, code(by_col.get(2)), when(by_col.get(3)), when(by_col.get(4)),
                         comments.text_value if comments is not None and comments.kind == "text" else None))
    got = [tuple(r) for r in qa.harmonize_interval_sheet(spark, folder).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_harmonized_qa_rows_are_the_recorder_rows(spark, data_dir, scale):
    from fieldledger.plans import qa
    folder = os.path.join(data_dir, scale)
    harmonized = {(r.workbook, r.sheet_name, r.row_no): r.deployment_code
                  for r in qa.harmonize_qa_sheets(spark, folder).collect()}
    recorders = {(r.workbook, r.sheet_name, r.row_no): r.deployment_code
                 for r in qa.recording_codes_numbered(spark, folder).collect()}
    assert len(harmonized) > 0
    assert harmonized == recorders


def test_every_compromised_interval_is_kept(spark):
    from fieldledger.plans import qa
    day = dt.datetime(2021, 3, 1)
    row = qa.YEAR_HEADER_ROW + 1
    cells = [("b", "2021", row, 1, "Deployment Code", "text", "ORG_R_202101_S1", None),
             ("b", "2021", row + 1, 1, "Deployment Code", "text", "ORG_R_202101_S2", None)]
    for n in (1, 2, 3, 7):
        for side, hours in (("Start", 0), ("End", 5)):
            cells.append(("b", "2021", row, 10 * n + hours, f"Compromised Data{n} {side}", "datetime", None,
                          day + dt.timedelta(days=n, hours=hours)))
    df = spark.createDataFrame(cells, "workbook string, sheet_name string, row_no int, col_no int, header string, "
                                      "kind string, text_value string, time_value timestamp") \
        .selectExpr("*", "CAST(NULL AS DOUBLE) AS number_value")
    got = {r.deployment_code: r.compromised_data for r in qa.harmonize_sheets(df)[0].collect()}
    assert [tuple(x) for x in got["ORG_R_202101_S1"]] == [
        (n, day + dt.timedelta(days=n), day + dt.timedelta(days=n, hours=5)) for n in (1, 2, 3, 7)]
    assert got["ORG_R_202101_S2"] is None


def test_device_code_takes_serials_of_any_length(spark):
    from fieldledger.plans import loggers
    files = spark.createDataFrame([
        (1, "ORG_R_202101_S1", "ORG_R_202101_S1_4711_ST_t.csv", "SOUNDTRAP"),
        (2, "ORG_R_202101_S1", "VR2AR_600000320_ORG_R_202101_S1_t.csv", "VEMCO"),
        (3, "ORG_R_202101_S1", "ORG_R_202101_S1_HOBO_t.csv", "HOBO"),
    ], "file_id long, deployment_code string, file_name string, logger_type string")
    got = [r.d for r in files.orderBy("file_id").select(loggers.file_device_code().alias("d")).collect()]
    assert got == ["SOUNDTRAP-4711", "VEMCO-600000320", "HOBO-3"]
