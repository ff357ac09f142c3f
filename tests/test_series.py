"""Logger series operators on small rows built here, and on the test tables against brute force."""

from __future__ import annotations

import datetime as dt
import math
import os
import re

import numpy as np
import pandas as pd

from fieldledger.operators import series as ser
from fieldledger.plans import loggers


def _readings(spark, rows):
    return spark.createDataFrame(rows, "file_id long, line_no long, time_text string, value_text string")


def _files(spark, rows):
    return spark.createDataFrame(rows, "file_id long, logger_type string")


def test_time_format_election(spark):
    rows = [
        # month-first SOUNDTRAP times: the first candidate parses all of them
        (1, 2, "03-25-2021_10:00:00", "1.0"), (1, 3, "03-26-2021_10:00:00", "2.0"), (1, 4, "  ", "3.0"),
        # day-first SOUNDTRAP times: month 25 rejects the first candidate
        (2, 2, "25-03-2021_10:00:00", "1.0"), (2, 3, "01-04-2021_10:00:00", "1.0"),
        # HOBO with seconds left out
        (3, 2, "03/25/2021 10:00", "1.0"), (3, 3, "03/25/2021 11:00:30", "1.0"),
        # nothing parses: the last candidate is chosen and both rows count as unparsed
        (4, 2, "garbage", "1.0"), (4, 3, "also bad", "1.0"),
        # FPOD day-first with hours and minutes
        (5, 2, "25/03/2021 10:00", "1.0"), (5, 3, None, "NA"),
    ]
    files = [(1, "SOUNDTRAP"), (2, "SOUNDTRAP"), (3, "HOBO"), (4, "VEMCO"), (5, "FPOD")]
    got = {r.file_id: r for r in ser.elect_time_format(_readings(spark, rows), _files(spark, files)).collect()}
    assert got[1].time_format == "mdy_hms" and got[1].n_blank == 1 and got[1].n_unparsed == 0
    assert got[2].time_format == "dmy_hms" and got[2].n_unparsed == 0
    assert got[3].time_format == "mdy_hms" and got[3].n_unparsed == 0
    assert got[4].time_format == "mdy_hm" and got[4].n_unparsed == 2
    assert got[5].time_format == "dmy_hm" and got[5].n_blank == 1 and got[5].n_readings == 2


def test_parsed_times_and_calibration(spark):
    rows = [(1, 2, "25-03-2021_10:05:07", "10.0"), (1, 3, "26-03-2021_00:00:00", "ERR")]
    r = _readings(spark, rows)
    f = _files(spark, [(1, "SOUNDTRAP")])
    parsed = ser.parse_readings(r, ser.elect_time_format(r, f)).orderBy("line_no").collect()
    assert parsed[0].reading_time == dt.datetime(2021, 3, 25, 10, 5, 7)
    assert parsed[1].value is None
    v = 10.0
    out = spark.createDataFrame([(v, "SOUNDTRAP"), (v, "HOBO"), (None, "SOUNDTRAP")], "v double, t string") \
        .select(ser.calibrate(ser.F.col("v"), ser.F.col("t")).alias("c")).collect()
    assert out[0].c == v - (-0.060 * v - 1.26)
    assert out[1].c == v and out[2].c is None


def _tasks_of(df) -> int:
    """How many tasks hold rows of ``df``, joins and groupings planned as for tables too large to send around."""
    spark = df.sparkSession
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    old = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        return df.select(ser.F.spark_partition_id()).distinct().count()
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)


def test_long_file_is_spread_over_tasks(spark):
    rows = [(1, n, f"03/25/2021 {n % 24}:{n // 24}:00", str(n)) for n in range(400)]
    parsed = loggers.parsed_readings(_readings(spark, rows), _files(spark, [(1, "CTD")]), dedupe=True)
    assert _tasks_of(parsed) > 1
    assert parsed.where("reading_time is not null").count() == 400


def test_file_facts_are_the_same_for_few_and_many_files(spark):
    rows = _readings(spark, [(n % 3, n, None if n % 5 == 0 else f"t{n}", "1") for n in range(300)])
    files = _files(spark, [(0, "CTD"), (1, None), (7, "HOBO")])
    few, many = ser.with_file_facts(rows, files), ser.with_file_facts(rows, files, few=0)
    assert few.columns == many.columns and few.count() == 200
    assert few.exceptAll(many).isEmpty() and many.exceptAll(few).isEmpty()
    assert _tasks_of(many.where("file_id = 0")) > 1


def test_hourly_mean_voids_bad_hours(spark):
    rows = [(7, 2, "01/02/2021 10:00", "1.0"), (7, 3, "01/02/2021 10:30", "3.0"),
            (7, 4, "01/02/2021 11:00", "NA"), (7, 5, "01/02/2021 11:10", "5.0"),
            (7, 6, "bad", "2.0"), (7, 7, "01/02/2021 10:30", "3.0")]
    hourly = loggers.fpod_hourly(_readings(spark, rows),
                                 spark.createDataFrame([(7, "FPOD")], "file_id long, logger_type string"))
    got = {r.hour_start: (r.mean_value, r.n_readings) for r in hourly.collect()}
    # the repeated 10:30 reading counts once
    assert got[dt.datetime(2021, 2, 1, 10)] == (2.0, 2)
    assert got[dt.datetime(2021, 2, 1, 11)] == (None, 2)
    assert got[None] == (2.0, 1)


def test_rates_and_spikes(spark):
    t0 = dt.datetime(2021, 1, 1)
    rows = [(1, t0, 10.0), (1, t0 + dt.timedelta(hours=2), 12.0), (1, t0 + dt.timedelta(hours=2), 20.0),
            (1, t0 + dt.timedelta(hours=3), 10.0), (2, t0, 5.0)]
    df = spark.createDataFrame(rows, "file_id long, reading_time timestamp, value double")
    r = ser.rates(df)
    got = {(x.file_id, x.reading_time, x.value): x.rate_per_hour for x in r.collect()}
    assert got[(1, t0, 10.0)] == 0.0
    assert got[(1, t0 + dt.timedelta(hours=2), 12.0)] == 1.0
    assert got[(1, t0 + dt.timedelta(hours=2), 20.0)] is None
    assert got[(1, t0 + dt.timedelta(hours=3), 10.0)] == -10.0
    assert got[(2, t0, 5.0)] == 0.0
    spikes = {(x.file_id, x.value) for x in ser.spikes(r, 3.0).collect()}
    assert spikes == {(1, 20.0), (1, 10.0)}


def test_repeated_readings_have_one_rate(spark):
    t0 = dt.datetime(2021, 1, 1, 23)
    rows = [(1, t0 + dt.timedelta(hours=h), v) for h, v in ((0, 10.0), (2, 12.0), (2, 12.0), (2, 13.0), (2, 12.0), (3, 15.0), (0, 10.0))]
    r = ser.rates(spark.createDataFrame(rows, "file_id long, reading_time timestamp, value double"))
    assert sorted((x.value, x.rate_per_hour) for x in r.collect()) == [(10.0, 0.0), (12.0, 1.0), (13.0, None), (15.0, 2.0)]


def _brute_fpod(readings: pd.DataFrame) -> dict:
    """Hourly means of FPOD readings in plain Python, reading dd/MM/yyyy HH:mm by hand."""
    out = {}
    pat = re.compile(r"^([0-9]{1,2})[-/_ :]+([0-9]{1,2})[-/_ :]+([0-9]{4})[-/_ :]+([0-9]{1,2})[-/_ :]+([0-9]{1,2})$")
    num = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")
    for (fid, t, v), _ in readings.groupby(["file_id", "time_text", "value_text"], dropna=False):
        hour = None
        m = pat.match(t.strip()) if isinstance(t, str) else None
        if m:
            d, mo, y, h, mi = map(int, m.groups())
            try:
                hour = dt.datetime(y, mo, d, h) if h < 24 and mi < 60 else None
            except ValueError:
                hour = None
        value = float(v.strip()) if isinstance(v, str) and num.match(v.strip()) else None
        out.setdefault((fid, hour), []).append(value)
    return {k: (None if any(x is None for x in vs) else sum(vs) / len(vs), len(vs)) for k, vs in out.items()}


def test_fpod_hourly_matches_brute_force(spark, mid_dir):
    cat = loggers.load_catalogue(spark, mid_dir).where("logger_type = 'FPOD'").select("file_id").toPandas()
    raw = pd.read_parquet(os.path.join(mid_dir, "logger_readings.parquet"))
    raw = raw[raw.file_id.isin(cat.file_id)]
    expected = _brute_fpod(raw)
    got = {(r.file_id, r.hour_start): (r.mean_value, r.n_readings)
           for r in loggers.fpod_hourly_means(spark, mid_dir).collect()}
    assert set(got) == set(expected)
    for k, (mean, n) in expected.items():
        assert got[k][1] == n
        assert (mean is None and got[k][0] is None) or math.isclose(got[k][0], mean, rel_tol=1e-12)


def test_quantiles_within_rank_error(spark, mid_dir):
    got = loggers.file_temperature_quantiles(spark, mid_dir).toPandas()
    raw = pd.read_parquet(os.path.join(mid_dir, "logger_readings.parquet"))
    assert len(got) > 0
    for row in got.itertuples():
        v = pd.to_numeric(raw.loc[raw.file_id == row.file_id, "value_text"].str.strip(), errors="coerce").dropna()
        v = np.sort(v[np.isfinite(v)].to_numpy())
        n = len(v)
        assert row.n_values == n
        for q, val in ((0.05, row.p05), (0.5, row.p50), (0.95, row.p95)):
            exact = math.ceil(q * n)
            ranks = np.nonzero(v == val)[0] + 1
            assert len(ranks) and np.min(np.abs(ranks - exact)) <= 0.01 * n + 1


# Candidate formats per logger type in order: (name, field order, fewest and most time fields).
BRUTE_FORMATS = {
    "FPOD": [("dmy_hm", "dmy", 2, 2)],
    "SOUNDTRAP": [("mdy_hms", "mdy", 3, 3), ("dmy_hms", "dmy", 3, 3), ("ymd_hms", "ymd", 3, 3)],
    "HOBO": [("mdy_hms", "mdy", 2, 3), ("ymd_hms", "ymd", 3, 3)],
    "VEMCO": [("ymd_hms", "ymd", 0, 3), ("mdy_hm", "mdy", 2, 2)],
    "CTD": [("mdy_hms", "mdy", 3, 3)],
}


def _brute_parse(text: str, order: str, tmin: int, tmax: int):
    fields = re.split(r"[-/_ :]+", text.strip(" "))
    if not all(re.fullmatch(r"[0-9]+", f) for f in fields) or not 3 + tmin <= len(fields) <= 3 + tmax:
        return None
    date = dict(zip(order, fields[:3]))
    clock = fields[3:] + ["0"] * (6 - len(fields))
    if len(date["y"]) != 4 or len(date["m"]) > 2 or len(date["d"]) > 2 or any(len(x) > 2 for x in clock):
        return None
    try:
        return dt.datetime(int(date["y"]), int(date["m"]), int(date["d"]), *map(int, clock))
    except ValueError:
        return None


def test_time_formats_match_brute_force(spark, mid_dir):
    cat = loggers.load_catalogue(spark, mid_dir).where("logger_type IS NOT NULL") \
        .select("file_id", "logger_type").toPandas()
    raw = pd.read_parquet(os.path.join(mid_dir, "logger_readings.parquet"))
    raw = raw.merge(cat, on="file_id")
    expected = {}
    for (fid, ltype), g in raw.groupby(["file_id", "logger_type"]):
        texts = [t for t in g.time_text if isinstance(t, str) and t.strip(" ") != ""]
        fails = [sum(_brute_parse(t, o, a, b) is None for t in texts) for _, o, a, b in BRUTE_FORMATS[ltype]]
        pick = next((i for i, f in enumerate(fails) if f == 0), len(fails) - 1)
        expected[fid] = (ltype, BRUTE_FORMATS[ltype][pick][0], len(g), len(g) - len(texts), fails[pick])
    got = {r.file_id: (r.logger_type, r.time_format, r.n_readings, r.n_blank, r.n_unparsed)
           for r in loggers.file_time_formats(spark, mid_dir).collect()}
    assert got == expected


def test_sensor_values_match_brute_force(spark, mid_dir):
    from fieldledger.plans import devices
    matches = devices.match_logger_files(spark, mid_dir).where("file_id IS NOT NULL").toPandas()
    cat = loggers.load_catalogue(spark, mid_dir).select("file_id", "logger_type").toPandas()
    files = pd.read_parquet(os.path.join(mid_dir, "logger_files.parquet"))[["file_id", "header_line"]]
    raw = pd.read_parquet(os.path.join(mid_dir, "logger_readings.parquet"))
    num = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")
    value_cols = {"Temp", "Temp_C", "Internal_temp_C", "Temperature_C"}
    expected = []
    for m in matches.merge(cat, on="file_id").merge(files, on="file_id").itertuples():
        header = [h.strip(" ") for h in (m.header_line or "").split(",")]
        if not value_cols & set(header):
            continue
        g = raw[raw.file_id == m.file_id][["time_text", "value_text"]].drop_duplicates()
        texts = [t for t in g.time_text if isinstance(t, str) and t.strip(" ") != ""]
        formats = BRUTE_FORMATS[m.logger_type]
        fails = [sum(_brute_parse(t, o, a, b) is None for t in texts) for _, o, a, b in formats]
        _, order, a, b = formats[next((i for i, f in enumerate(fails) if f == 0), len(fails) - 1)]
        rows = []
        for t, v in zip(g.time_text, g.value_text):
            when = _brute_parse(t, order, a, b) if isinstance(t, str) and t.strip(" ") != "" else None
            val = float(v.strip(" ")) if isinstance(v, str) and num.match(v.strip(" ")) else None
            if val is not None and m.logger_type == "SOUNDTRAP":
                val = val - (-0.060 * val - 1.26)
            rows.append((when, val))
        if m.logger_type == "FPOD":
            hours = {}
            for when, val in rows:
                hours.setdefault(when.replace(minute=0, second=0) if when else None, []).append(val)
            out = [(h, None if any(x is None for x in vs) else sum(vs) / len(vs)) for h, vs in hours.items()]
        else:
            out = [(w, v) for w, v in rows if w is not None]
        for when, val in out:
            expected.append((m.deployment_code, m.device_code, m.sensor_dataset_code, when,
                             None if val is None else round(val, 9)))
    got = [(r.deployment_code, r.device_code, r.sensor_dataset_code, r.sensor_value_datetime,
            None if r.sensor_value_value is None else round(r.sensor_value_value, 9))
           for r in devices.sensor_values_series(spark, mid_dir).collect()]
    assert len(expected) > 0
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_trim_counts_match_brute_force(spark, mid_dir):
    from fieldledger.plans import fieldlog
    first = {}
    for r in fieldlog.harmonize_field_log(spark, mid_dir).collect():
        if r.deployment_code is not None and (r.deployment_code not in first or r.row_id < first[r.deployment_code].row_id):
            first[r.deployment_code] = r
    cat = loggers.load_catalogue(spark, mid_dir).where("logger_type IS NOT NULL").toPandas()
    raw = pd.read_parquet(os.path.join(mid_dir, "logger_readings.parquet"))
    expected = {}
    for f in cat.itertuples():
        w = first.get(f.deployment_code)
        if w is None or w.deployment_datetime is None or w.recovery_datetime is None:
            continue
        g = raw[raw.file_id == f.file_id]
        texts = [t for t in g.time_text if isinstance(t, str) and t.strip(" ") != ""]
        if len(g) == 0:
            continue
        formats = BRUTE_FORMATS[f.logger_type]
        fails = [sum(_brute_parse(t, o, a, b) is None for t in texts) for _, o, a, b in formats]
        _, order, a, b = formats[next((i for i, x in enumerate(fails) if x == 0), len(fails) - 1)]
        start = w.deployment_datetime.date() + dt.timedelta(days=2)
        end = w.recovery_datetime.date() - dt.timedelta(days=1)
        counts = [0, 0, 0]
        for t in texts:
            when = _brute_parse(t, order, a, b)
            if when is not None:
                counts[0 if when.date() < start else 2 if when.date() > end else 1] += 1
        if sum(counts):
            expected[f.file_id] = (f.deployment_code, counts[1], counts[0], counts[2])
    got = {r.file_id: (r.deployment_code, r.n_kept, r.n_before, r.n_after)
           for r in loggers.trim_readings_to_window(spark, mid_dir).collect()}
    assert len(expected) > 0
    assert got == expected


def _brute_rates(spark, mid_dir):
    cat = loggers.load_catalogue(spark, mid_dir).where("logger_type IS NOT NULL") \
        .select("file_id", "logger_type").toPandas()
    raw = pd.read_parquet(os.path.join(mid_dir, "logger_readings.parquet")).merge(cat, on="file_id")
    num = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")
    out = []
    for (fid, ltype), g in raw.groupby(["file_id", "logger_type"]):
        g = g[["time_text", "value_text"]].drop_duplicates()
        texts = [t for t in g.time_text if isinstance(t, str) and t.strip(" ") != ""]
        formats = BRUTE_FORMATS[ltype]
        fails = [sum(_brute_parse(t, o, a, b) is None for t in texts) for _, o, a, b in formats]
        _, order, a, b = formats[next((i for i, x in enumerate(fails) if x == 0), len(fails) - 1)]
        kept = set()
        for t, v in zip(g.time_text, g.value_text):
            when = _brute_parse(t, order, a, b) if isinstance(t, str) and t.strip(" ") != "" else None
            if when is not None and isinstance(v, str) and num.match(v.strip(" ")):
                kept.add((when, float(v.strip(" "))))
        prev = None
        for when, val in sorted(kept):
            if prev is None:
                rate = 0.0
            else:
                hours = (when - prev[0]).total_seconds() / 3600
                rate = None if hours == 0 else (val - prev[1]) / hours
            out.append((fid, when, val, rate, prev[1] if prev else None))
            prev = (when, val)
    return out


def test_rates_and_spikes_match_brute_force(spark, mid_dir):
    expected = _brute_rates(spark, mid_dir)
    def r9(x):
        return None if x is None else round(x, 9)
    got = sorted((r.file_id, r.reading_time, r.value, r9(r.rate_per_hour))
                 for r in loggers.reading_rates(spark, mid_dir).collect())
    assert got == sorted((f, w, v, r9(r)) for f, w, v, r, _ in expected)
    spikes = sorted((r.file_id, r.reading_time, r.value) for r in loggers.temperature_spikes(spark, mid_dir).collect())
    expected_spikes = sorted((f, w, v) for f, w, v, r, p in expected
                             if (r is not None and abs(r) > 3.0) or (r is None and v != p))
    assert len(expected_spikes) > 0
    assert spikes == expected_spikes


def test_soundtrap_calibration_matches_brute_force(spark, mid_dir):
    cat = loggers.load_catalogue(spark, mid_dir).where("logger_type = 'SOUNDTRAP'").select("file_id").toPandas()
    files = pd.read_parquet(os.path.join(mid_dir, "logger_files.parquet"))
    ok = {f for f, h in zip(files.file_id, files.header_line)
          if isinstance(h, str) and {"Temp_C", "Internal_temp_C"} & {x.strip(" ") for x in h.split(",")}}
    raw = pd.read_parquet(os.path.join(mid_dir, "logger_readings.parquet"))
    raw = raw[raw.file_id.isin(set(cat.file_id) & ok)]
    num = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")
    expected = []
    for fid, g in raw.groupby("file_id"):
        texts = [t for t in g.time_text if isinstance(t, str) and t.strip(" ") != ""]
        formats = BRUTE_FORMATS["SOUNDTRAP"]
        fails = [sum(_brute_parse(t, o, a, b) is None for t in texts) for _, o, a, b in formats]
        _, order, a, b = formats[next((i for i, x in enumerate(fails) if x == 0), len(fails) - 1)]
        for line, t, v in zip(g.line_no, g.time_text, g.value_text):
            when = _brute_parse(t, order, a, b) if isinstance(t, str) and t.strip(" ") != "" else None
            rawv = float(v.strip(" ")) if isinstance(v, str) and num.match(v.strip(" ")) else None
            cal = None if rawv is None else rawv - (-0.060 * rawv - 1.26)
            expected.append((fid, line, when, rawv, cal))
    got = [tuple(r) for r in loggers.calibrated_soundtrap_readings(spark, mid_dir).collect()]
    assert len(expected) > 0
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_retrim_matches_brute_force(spark, mid_dir):
    from fieldledger.plans import fieldlog
    first = {}
    for r in fieldlog.harmonize_field_log(spark, mid_dir).collect():
        if r.deployment_code is not None and (r.deployment_code not in first
                                              or r.row_id < first[r.deployment_code].row_id):
            first[r.deployment_code] = r
    cat = loggers.load_catalogue(spark, mid_dir).where("logger_type IS NOT NULL").toPandas()
    trimmed_groups = {(d, t) for d, t, f in zip(cat.deployment_code, cat.logger_type, cat.filtered) if f}
    raw = pd.read_parquet(os.path.join(mid_dir, "logger_readings.parquet"))
    num = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")
    expected = set()
    for f in cat.itertuples():
        w = first.get(f.deployment_code)
        if (f.deployment_code, f.logger_type) in trimmed_groups or w is None or w.recovery_datetime is None:
            continue
        g = raw[raw.file_id == f.file_id][["time_text", "value_text"]].drop_duplicates()
        texts = [t for t in g.time_text if isinstance(t, str) and t.strip(" ") != ""]
        if len(g) == 0:
            continue
        formats = BRUTE_FORMATS[f.logger_type]
        fails = [sum(_brute_parse(t, o, a, b) is None for t in texts) for _, o, a, b in formats]
        _, order, a, b = formats[next((i for i, x in enumerate(fails) if x == 0), len(fails) - 1)]
        start = w.deployment_datetime.date() + dt.timedelta(days=2) if w.deployment_datetime else None
        end = w.recovery_datetime.date() - dt.timedelta(days=1)
        for t, v in zip(g.time_text, g.value_text):
            when = _brute_parse(t, order, a, b) if isinstance(t, str) and t.strip(" ") != "" else None
            if when is None or (start is not None and when.date() < start) or when.date() > end:
                continue
            val = float(v.strip(" ")) if isinstance(v, str) and num.match(v.strip(" ")) else None
            expected.add((f.file_id, f.deployment_code, f.logger_type, when, val))
    got = [tuple(r) for r in loggers.retrim_series(spark, mid_dir).collect()]
    assert len(expected) > 0
    assert len(got) == len(set(got))
    assert set(got) == expected
