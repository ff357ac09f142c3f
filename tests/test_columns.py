"""Table-shaping operators on small rows built here."""

from __future__ import annotations

import datetime as dt

import pytest

from fieldledger.functions.codes import soundtrap_label_serial
from fieldledger.operators import columns as cols


def test_rename_chains_and_ignores_absent(spark):
    df = spark.createDataFrame([(1, 2, 3)], "Deployment string, SN long, other long")
    out = cols.rename_columns(df, [("deployment_name", ["Deployment", "Deployment ID"]),
                                   ("deployment_code", ["deployment_name"]), ("serial", ["SN"])])
    assert out.columns == ["deployment_code", "serial", "other"]
    canonical = spark.createDataFrame([(1,)], "deployment_code long")
    assert cols.rename_columns(canonical, [("deployment_code", ["Deployment"])]).columns == ["deployment_code"]
    assert cols.rename_columns(canonical, [("deployment_code", ["Deployment"])], invert=True).columns == ["Deployment"]


def test_recode_and_sentinels(spark):
    df = spark.createDataFrame([("a", " NA "), ("b", "NAVY1"), (None, "n/A"), ("c", "")], "k string, v string")
    out = cols.null_sentinels(cols.recode_values(df, "k", {"a": "A", "b": None}), ["v"]).collect()
    assert [r.k for r in out] == ["A", None, None, "c"]
    # whole values only: a serial containing NA is kept
    assert [r.v for r in out] == [None, "NAVY1", None, None]


def test_clean_names_unique(spark):
    df = spark.createDataFrame([(1, 2, 3, 4)], "`Deploy Date (UTC)` long, `deploy date utc` long, `2nd` long, `Lat.DD` long")
    assert cols.clean_names(df).columns == ["deploy_date_utc", "deploy_date_utc_2", "x2nd", "lat_dd"]


def test_select_columns(spark):
    df = spark.createDataFrame([(1, 2)], "a long, b long")
    assert cols.select_columns(df, ["b", "z"], strict=False).columns == ["b"]
    with pytest.raises(ValueError):
        cols.select_columns(df, ["b", "z"])


def test_overrides_with_guard_and_null(spark):
    df = spark.createDataFrame([("D1", "READY", 10.0), ("D2", "LOST", 20.0), ("D3", None, 30.0)],
                               "code string, status string, depth double")
    patches = spark.createDataFrame([
        ("D1", "depth", "11.5", None, None),
        ("D2", "depth", "99", "status", "READY"),      # guard fails: status is LOST
        ("D3", "status", None, "status", None),        # null-safe guard on a null cell; sets null
        ("D3", "depth", None, None, None),
    ], "code string, column_name string, value string, guard_column string, guard_value string")
    got = {r.code: (r.status, r.depth) for r in cols.apply_overrides(df, patches, "code").collect()}
    assert got == {"D1": ("READY", 11.5), "D2": ("LOST", 20.0), "D3": (None, None)}


def test_exclusions(spark):
    df = spark.createDataFrame([("D1", "READY"), ("D2", "LOST"), ("D3", "READY"), ("D4", None)],
                               "code string, status string")
    rules = spark.createDataFrame([("D1", None), (None, "LOST"), ("D3", "PENDING")], "code string, status string")
    assert sorted(r.code for r in cols.apply_exclusions(df, rules).collect()) == ["D3", "D4"]


def test_checked_join(spark):
    x = spark.createDataFrame([(1, "a"), (None, "b")], "k long, x string")
    y = spark.createDataFrame([(1, "one"), (None, "none")], "k long, y string")
    got = sorted((r.x, r.y) for r in cols.checked_join(x, y, ["k"]).collect())
    assert got == [("a", "one"), ("b", "none")]
    y2 = y.unionByName(spark.createDataFrame([(1, "uno")], "k long, y string"))
    with pytest.raises(ValueError):
        cols.checked_join(x, y2, ["k"])


def test_pack_intervals_pairs_before_dropping(spark):
    t = dt.datetime(2021, 1, 1)
    df = spark.createDataFrame([(t, None, None, t)], "s1 timestamp, e1 timestamp, s2 timestamp, e2 timestamp")
    r = cols.pack_intervals(df, r"s(\d)", r"e(\d)").collect()[0]
    assert r.starts == "2021-01-01 00:00:00;" and r.ends == ";2021-01-01 00:00:00"


def test_date_parts_and_label_serial(spark):
    df = spark.createDataFrame([(dt.datetime(2021, 3, 4, 5, 6, 7), "ST-67 1(copy)"), (None, "ST-1-2")],
                               "t timestamp, label string")
    r = cols.date_parts(df, "t").withColumn("serial", soundtrap_label_serial("label")).collect()
    assert (r[0].t_month, r[0].t_year, r[0].t_time_text, r[0].serial) == (3, 2021, "05:06:07", "671")
    assert r[1].serial is None and r[1].t_date is None
