"""Reconciliation with the stored snapshot against plain Python over the tables."""

from __future__ import annotations

import os
import re

import pandas as pd
import pytest

from fieldledger.plans import fieldlog, snapshot

PAIRS = [("deployment_datetime", "deployment_datetime", "deployment_datetime", "instant"),
         ("recovery_datetime", "recovery_datetime", "recovery_datetime", "instant"),
         ("water_depth_m", "water_depth_m", "deployment_water_depth_m", "number"),
         ("latitude", "latitude", "deployment_latitude", "number"),
         ("longitude", "longitude", "deployment_longitude", "number")]


def _org(code):
    m = re.match(r"^([A-Z]+)_", code)
    return m.group(1) if m else code


def _missing(v):
    return v is None or (isinstance(v, float) and pd.isna(v)) or v is pd.NaT


def _instant(v):
    if _missing(v):
        return None
    return pd.Timestamp(v).to_pydatetime().replace(tzinfo=None, microsecond=0)


def _equal(new, old, kind):
    if _missing(new) and _missing(old):
        return True
    if _missing(new) or _missing(old):
        return False
    if kind == "instant":
        return _instant(new) == _instant(old)
    return abs(new - old) <= 1.5e-8 * abs(new) or (abs(new) < 1.5e-8 and abs(new - old) <= 1.5e-8)


def _text(v, kind):
    if _missing(v):
        return None
    return _instant(v).strftime("%Y-%m-%dT%H:%M:%SZ") if kind == "instant" else float(v)


@pytest.mark.parametrize("scale", ["odd", "sf0.01", "sf0.1"])
def test_cell_diffs_match_python(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    first = {}
    for r in fieldlog.harmonize_field_log(spark, folder).collect():
        if r.deployment_code is not None and (r.deployment_code not in first
                                              or r.row_id < first[r.deployment_code].row_id):
            first[r.deployment_code] = r
    stored = pd.read_parquet(os.path.join(folder, "stored_deployments.parquet"))
    once = stored.groupby("deployment_code").filter(lambda g: len(g) == 1)
    expected = []
    for s in once.itertuples():
        n = first.get(s.deployment_code)
        if n is None or _org(n.deployment_code) != s.organization_code:
            continue
        for name, new_col, old_col, kind in PAIRS:
            new, old = getattr(n, new_col), getattr(s, old_col)
            if not _equal(new, old, kind):
                expected.append((s.deployment_code, name, _text(old, kind), _text(new, kind)))
    def as_read(name, v):
        return float(v) if v is not None and name in ("water_depth_m", "latitude", "longitude") else v
    got = [(r.deployment_code, r.column_name, as_read(r.column_name, r.old_value), as_read(r.column_name, r.new_value))
           for r in snapshot.cell_diffs_deployments(spark, folder).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
    if scale == "sf0.1":
        assert len(expected) > 0


@pytest.mark.parametrize("scale", ["odd", "sf0.1"])
def test_merge_never_erases_stored_values(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    stored = pd.read_parquet(os.path.join(folder, "stored_deployments.parquet"))
    merged = snapshot.merge_into_snapshot_deployments(spark, folder).toPandas()
    kept = merged[merged.id.notna()].set_index("id")
    assert len(kept) == len(stored)
    assert (merged[merged.id.isna()].is_new).all() and not kept.is_new.any()
    for s in stored.itertuples():
        m = kept.loc[s.id]
        for col in ("deployment_water_depth_m", "deployment_latitude", "deployment_longitude",
                    "deployment_datetime", "recovery_datetime"):
            if not _missing(getattr(s, col)):
                assert not _missing(m[col]), (s.id, col)


def test_backfill_datasets_match_python(spark, data_dir):
    from fieldledger.plans import devices
    folder = os.path.join(data_dir, "sf0.01")
    matches = devices.match_logger_files(spark, folder).where("file_id IS NOT NULL").toPandas()
    series = devices.sensor_values_series(spark, folder).toPandas()
    dep = pd.read_parquet(os.path.join(folder, "stored_deployments.parquet"))
    ds = pd.read_parquet(os.path.join(folder, "stored_datasets.parquet"))
    stored_keys = set(zip(ds.deployment_id, ds.sensor_dataset_code, ds.organization_code))
    expected = []
    for m in matches.itertuples():
        twins = dep[dep.deployment_code == m.deployment_code].sort_values("id")
        if twins.empty:
            continue
        if any((t.id, m.sensor_dataset_code, t.organization_code) in stored_keys for t in twins.itertuples()):
            continue
        rows = series[(series.deployment_code == m.deployment_code) & (series.device_code == m.device_code)]
        first = rows.sensor_value_datetime.min() if len(rows) else None
        last = rows.sensor_value_datetime.max() if len(rows) else None
        expected.append((m.deployment_code, m.device_code, m.sensor_dataset_code, twins.iloc[0].organization_code,
                         len(rows), _instant(first), _instant(last)))
    got = [(r.deployment_code, r.device_code, r.sensor_dataset_code, r.organization_code, r.n_values,
            _instant(r.first_value_at), _instant(r.last_value_at))
           for r in devices.backfill_series(spark, folder).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
