"""Device-to-file matching and substring hits on small rows built here, against brute force."""

from __future__ import annotations

import itertools
import random

from fieldledger.operators.files import classify_files, match_files, substring_hits


def test_match_rules(spark):
    devices = spark.createDataFrame([
        # one device, one file: they pair whatever the names
        ("D1", "HOBO-111", "HOBO"),
        # two devices, two files: serial 222 is in one name, the other pairs by position
        ("D1", "SOUNDTRAP-222", "SOUNDTRAP"), ("D1", "SOUNDTRAP-999", "SOUNDTRAP"),
        # counts differ: nothing pairs
        ("D2", "FPOD-5", "FPOD"), ("D2", "FPOD-6", "FPOD"),
    ], "deployment_code string, device_code string, device_type string")
    files = spark.createDataFrame([
        (10, "D1", "x_HOBO_000_Filtered.csv", "HOBO"),
        (20, "D1", "a_ST_555_Filtered.csv", "SOUNDTRAP"), (21, "D1", "b_ST_222_Filtered.csv", "SOUNDTRAP"),
        (30, "D2", "c_FPOD_5_Filtered.csv", "FPOD"),
    ], "file_id long, deployment_code string, file_name string, logger_type string")
    got = {r.device_code: (r.file_id, r.note) for r in match_files(devices, files).collect()}
    assert got["HOBO-111"] == (10, None)
    assert got["SOUNDTRAP-222"] == (21, None)
    assert got["SOUNDTRAP-999"] == (20, "paired by position")
    assert got["FPOD-5"] == (None, "devices 2 files 1")
    assert got["FPOD-6"] == (None, "devices 2 files 1")


def test_serial_inside_a_longer_serial(spark):
    devices = spark.createDataFrame([("D1", f"HOBO-{s}", "HOBO") for s in ("12", "123")]
                                    + [("D2", f"HOBO-{s}", "HOBO") for s in ("45", "67")],
                                    "deployment_code string, device_code string, device_type string")
    files = spark.createDataFrame([
        (1, "D1", "b_HOBO_123_Filtered.csv", "HOBO"), (2, "D1", "c_HOBO_999_Filtered.csv", "HOBO"),
        # both serials of D2 are in one name and equally long: neither claims it
        (3, "D2", "b_HOBO_45_67_Filtered.csv", "HOBO"), (4, "D2", "a_HOBO_999_Filtered.csv", "HOBO"),
    ], "file_id long, deployment_code string, file_name string, logger_type string")
    got = {r.device_code: (r.file_id, r.note) for r in match_files(devices, files).collect()}
    assert got == {"HOBO-123": (1, None), "HOBO-12": (2, "paired by position"),
                   "HOBO-45": (4, "paired by position"), "HOBO-67": (3, "paired by position")}


def test_substring_hits_equal_brute_force(spark):
    rnd = random.Random(3)
    texts = [(g, i, "".join(rnd.choice("0123_ab") for _ in range(rnd.randint(0, 12))))
             for g in ("g1", "g2") for i in range(40)]
    pats = [(g, j, "".join(rnd.choice("0123") for _ in range(rnd.randint(1, 3))))
            for g in ("g1", "g2") for j in range(15)] + [("g1", 99, None), ("g2", 98, "")]
    t = spark.createDataFrame(texts, "grp string, tid int, text string")
    p = spark.createDataFrame(pats, "grp string, pid int, pat string")
    got = sorted((r.grp, r.tid, r.pid) for r in substring_hits(t, "text", p, "pat", ["grp"]).collect())
    expected = sorted((g, i, j) for (g, i, s), (h, j, q) in itertools.product(texts, pats)
                      if g == h and q and q in s)
    assert got == expected


def test_catalogue_rules(spark):
    files = spark.createDataFrame([
        (1, "/landing/loggers/ORG_R_202101_S1/Temperature/ORG_R_202101_S1_ST_123_Filtered.csv", 10),
        (2, "/landing/loggers/ORG_R_202101_S1/VR2AR_555.CSV", 0),
        (3, "/landing/loggers/ORG_R_202101_S1/notes.txt", 5),
        (4, "/landing/loggers/ORG_R_202101_S1/temperature/x_HOBO_9.csv", 5),
        (5, "/landing/loggers/ORG_R_202101_S1/readme.csv", 5),
    ], "file_id long, file_path string, size_bytes long")
    got = {r.file_id: r for r in classify_files(files).collect()}
    assert set(got) == {1, 2, 4, 5}
    assert got[1].deployment_code == "ORG_R_202101_S1" and got[1].logger_type == "SOUNDTRAP" and got[1].filtered
    assert got[2].logger_type == "VEMCO" and got[2].empty
    assert got[4].deployment_code == "ORG_R_202101_S1" and got[4].logger_type == "HOBO"
    assert got[5].logger_type is None
