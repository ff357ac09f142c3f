"""Kept stored values, excluded devices, broken relationships and repaired windows on small rows worked out by hand."""

from __future__ import annotations

import datetime as dt
import fnmatch
import os
import random

from fieldledger.operators.patterns import matched_patterns
from fieldledger.operators.reconcile import PREVENTED, UPDATED, keep_stored_values
from fieldledger.plans import exclusions, kept_values, relationships, submission, windows
from fieldledger.sources.tables import read_table
from helpers import duckdb_rows, spark_rows

DAY = dt.datetime(2020, 1, 2)


def test_blanks_take_stored_values(spark):
    kinds = {"note": "text", "depth": "number", "start": "instant", "devices": "codes", "lost": "text"}
    schema = "k string, note string, depth double, start timestamp, devices string, lost boolean"
    new = spark.createDataFrame([("a", " ", None, None, "X-1, X-2", None), ("b", "n", 5.0, DAY, None, True),
                                 ("c", None, None, None, None, None), (None, "", None, None, None, None)], schema)
    old = spark.createDataFrame([(2, "a", "late", 9.0, DAY, "Y", True), (1, "a", "kept", 7.0, DAY, "X-2,X-1", False),
                                 (3, "b", "", 5.00000000001, DAY, "Z-1", False), (4, None, "x", 1.0, DAY, "Q", True)], "id long, " + schema)
    out = {r.k: r for r in keep_stored_values(new, old, ["k"], kinds).collect()}
    assert tuple(out["a"])[1:6] == ("kept", 7.0, DAY, "X-1, X-2", False)
    assert [tuple(c) for c in out["a"].changes] == [
        (PREVENTED, "note", "kept", "kept"), (PREVENTED, "depth", "7", "7"),
        (PREVENTED, "start", "2020-01-02T00:00:00Z", "2020-01-02T00:00:00Z"), (PREVENTED, "lost", "false", "false")]
    assert [tuple(c) for c in out["b"].changes] == [
        (UPDATED, "note", None, "n"), (PREVENTED, "devices", "Z-1", "Z-1"), (UPDATED, "lost", "false", "true")]
    assert out["b"].devices == "Z-1"
    assert tuple(out["c"])[1:] == (None,) * 5 + ([],) and tuple(out[None])[1:] == (None,) * 5 + ([],)


def test_no_written_table_lacks_a_stored_value(spark, data_dir, monkeypatch):
    written = {}
    monkeypatch.setattr(submission, "publish", lambda session, name, tables: written.update(tables))
    root = os.path.join(data_dir, "odd")
    ledger = submission.check_submission(spark, root)
    assert {"deployment", "row", "table", "type", "message"} == set(ledger.columns) and ledger.count() > 0
    for table, stored, keys, kinds in (
            ("deployments", kept_values.load_stored_deployments(spark, root), kept_values.KEYS, list(kept_values.DEPLOYMENT_KINDS)),
            ("recordings", kept_values.load_stored_recordings(spark, root), [*kept_values.KEYS, "recording_code"],
             ["recording_start_datetime", "recording_end_datetime", "recording_sample_rate_khz", "recording_quality_code"])):
        old = {tuple(r[k] for k in keys): r for r in stored.orderBy("id", ascending=False).collect()}
        both = [(r, old[key]) for r in written[table].collect() if (key := tuple(r[k] for k in keys)) in old]
        assert both
        assert not [c for new, was in both for c in kinds if new[c] in (None, "") and was[c] not in (None, "")]


def test_losses_take_devices_at_two_levels(spark):
    roster = spark.createDataFrame(
        [(d, f"{t}-{d}", t, f"TEMP_DATA_{t}") for d in "abcde" for t in ("SOUNDTRAP", "HOBO")] + [("f", "HOBO-f", "HOBO", "TEMP_DATA_HOBO")],
        ", ".join(f"{c} string" for c in exclusions.ROSTER_COLUMNS))
    schema = "deployment_code string, recording_code string, recording_device_lost boolean, recording_quality_code string"
    submitted = spark.createDataFrame([("a", "a_SOUNDTRAP", True, None), ("b", "b_SOUNDTRAP_2", None, "UNUSABLE"), ("b", "b_SOUNDTRAP_2", None, "UNUSABLE"),
                                       ("c", "FPOD", None, "UNUSABLE"), ("d", "d_SOUNDTRAP", False, "GOOD"), ("f", "FPOD", True, None)], schema)
    deployments = spark.createDataFrame([(1, "d"), (2, "e")], "id long, deployment_code string")
    stored = spark.createDataFrame([(1, "d_SOUNDTRAP", True, "UNUSABLE"), (2, "e_SOUNDTRAP", None, None)],
                                   "deployment_id long, recording_code string, recording_device_lost boolean, recording_quality_type_code string")
    found = exclusions.dropped_for_losses(roster, exclusions.known_recordings(stored, deployments, submitted)).collect()
    assert {r.device_code: r.dropped_for for r in found} == {
        "SOUNDTRAP-a": "lost", "HOBO-a": "lost", "SOUNDTRAP-b": "unusable", "HOBO-b": None, "SOUNDTRAP-c": None, "HOBO-c": None,
        "SOUNDTRAP-d": "lost", "HOBO-d": "lost", "SOUNDTRAP-e": None, "HOBO-e": None, "HOBO-f": None}


def test_patterns_equal_plain_matching(spark):
    random.seed(1)
    codes = ["".join(random.choices("AB_%", k=random.randrange(7))) for _ in range(150)]
    patterns = ["".join(random.choices("AB_%***", k=random.randrange(6))) for _ in range(60)]
    rows = spark.createDataFrame([(k, c) for k, c in enumerate([*codes, None])], "k long, code string")
    rules = spark.createDataFrame([(p,) for p in {*patterns, None}], "pattern string")
    found = sorted((r.k, r.pattern) for r in matched_patterns(rows, "code", rules).collect())
    assert found == sorted((k, p) for k, c in enumerate(codes) for p in set(patterns) if fnmatch.fnmatchcase(c, p))
    assert matched_patterns(rows, "code", rules.limit(0)).count() == 0


def test_rules_count_the_devices_they_take(spark):
    roster = spark.createDataFrame([("AB_1_S1", "V-1", "VEMCO", "T"), ("AB_1_S1", "H-1", "HOBO", "T"), ("AB_2_S2", "V-2", "VEMCO", "T"),
                                    ("ab_1_S1", "V-3", "VEMCO", "T")], ", ".join(f"{c} string" for c in exclusions.ROSTER_COLUMNS))
    rules = spark.createDataFrame([("AB_*_S1", "VEMCO"), ("AB_*_S1", "VEMCO"), ("AB*", None), ("ZZ*", None)], "pattern string, device_type string")
    devices, counted = exclusions.excluded_by_rules(roster, rules)
    assert {r.device_code: r.n_rules for r in devices.collect()} == {"V-1": 2, "H-1": 1, "V-2": 1, "V-3": 0}
    assert {tuple(r) for r in counted.collect()} == {("AB_*_S1", "VEMCO", 1), ("AB*", None, 3), ("ZZ*", None, 0)}


def test_broken_keys(spark):
    child = spark.createDataFrame([(1,), (1,), (2,), (3,), (None,)], "file long")
    parent = spark.createDataFrame([(1,), (3,), (3,), (4,), (4,), (None,)], "id long")
    found = relationships.broken_keys({"x": (child, parent), "y": (parent, parent)}).collect()
    assert {tuple(r) for r in found} == {("x", "2", 1, 0), ("x", "3", 1, 2), ("y", "3", 2, 2), ("y", "4", 2, 2)}


def test_broken_relationships_match_sql(spark, tmp_path, data_dir):
    root = os.path.join(data_dir, "odd")
    tables = ["logger_readings", "logger_files", "field_log", "qa_cells", "usable_windows", "stored_deployments",
              "stored_recordings", "stored_devices", "stored_datasets", "analyses"]
    for name in tables:  # leave some parents out and repeat others, so that keys break
        df = read_table(spark, root, name)
        if name in ("logger_files", "stored_devices", "field_log"):
            key = df.columns[0]
            df = df.where(df[key] % 3 != 0).union(df.where(df[key] % 5 == 1))
        df.coalesce(1).write.parquet(str(tmp_path / f"{name}.parquet"))
    found = spark_rows(relationships.broken_relationships(spark, str(tmp_path)))
    views = " ".join(f"CREATE VIEW {n} AS SELECT * FROM read_parquet('{tmp_path}/{n}.parquet/*.parquet');" for n in tables)
    assert found and found == duckdb_rows(views + relationships.BROKEN_RELATIONSHIPS_SQL, str(tmp_path), [])[1]


def test_swapped_dates_are_found_by_the_time_in_the_water(spark):
    rows = [("D1", "03/04/2020", "10:00", "06/05/2020", None), ("D1", "04/03/2020", "10:00", "05/06/2020", None),
            ("D1", "04/03/2020", "10:00", "06/05/2020", None), ("D2", "03/04/2020", None, "05/06/2020", None),
            ("D3", "25/04/2020", None, "26/05/2020", None), ("D3", "bad", None, None, None), ("D4", "07/02/2020", None, "03/04/2020", None)]
    sheet = spark.createDataFrame(rows, "deployment string, start_date string, start_time string, end_date string, end_time string")
    log = spark.createDataFrame([("D1", dt.datetime(2020, 4, 1), dt.datetime(2020, 5, 20))],
                                "deployment_code string, deployment_datetime timestamp, recovery_datetime timestamp")
    found = {(r.deployment_code, r.start_date, r.end_date): tuple(r)[3:] for r in windows.repaired_dates(sheet, log).collect()}
    april, may = dt.datetime(2020, 4, 3, 10), dt.datetime(2020, 5, 6)
    assert found["D1", "03/04/2020", "06/05/2020"] == (april, may, True, True)
    assert found["D1", "04/03/2020", "05/06/2020"] == (april, may, False, False)
    assert found["D1", "04/03/2020", "06/05/2020"] == (april, may, False, True)
    assert found["D2", "03/04/2020", "05/06/2020"] == (dt.datetime(2020, 3, 4), may, False, False)
    assert found["D3", "25/04/2020", "26/05/2020"] == (dt.datetime(2020, 4, 25), dt.datetime(2020, 5, 26), True, True)
    assert found["D3", "bad", None] == (None, None, False, False)
    assert found["D4", "07/02/2020", "03/04/2020"] == (dt.datetime(2020, 2, 7), dt.datetime(2020, 3, 4), True, False)
