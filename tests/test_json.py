"""JSON column jobs against Python's json module, on the odd tables and a medium scale."""

from __future__ import annotations

import json
import os
import re

import pandas as pd
import pytest

from fieldledger.plans import snapshot

BARE_NA = re.compile(r'([:\[,]\s*)NA(?=\s*[,}\]])')


def _na_keys(doc):
    if not isinstance(doc, str) or doc.strip() == "":
        return []
    try:
        pairs = json.loads(BARE_NA.sub(r'\1"NA"', doc), object_pairs_hook=list)
    except ValueError:
        return []
    if not isinstance(pairs, list) or (pairs and not isinstance(pairs[0], tuple)):
        return []

    def is_na(v):
        return v is None or v == "NA"
    return [k for k, v in pairs if is_na(v) or (isinstance(v, list) and any(is_na(x) for x in v))]


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_na_keys_match_python_json(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    expected = []
    a = pd.read_parquet(os.path.join(folder, "analyses.parquet"))
    for code, doc in zip(a.analysis_code, a.analysis_json):
        keys = _na_keys(doc)
        if keys:
            expected.append(("analyses", code, ",".join(keys)))
    d = pd.read_parquet(os.path.join(folder, "stored_deployments.parquet"))
    for code, doc in zip(d.deployment_code, d.deployment_json):
        keys = _na_keys(doc)
        if keys:
            expected.append(("deployments", code, ",".join(keys)))
    got = [(r.source, r.code, r.na_keys) for r in snapshot.json_na_key_report(spark, folder).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_json_set_field_matches_python_json(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    d = pd.read_parquet(os.path.join(folder, "stored_deployments.parquet"))
    expected = {}
    for i, doc, depth in zip(d.id, d.deployment_json, d.deployment_water_depth_m):
        text = "{}" if doc is None else doc.replace("'", '"')
        try:
            obj = json.loads(text)
        except ValueError:
            obj = None
        if obj is not None and depth is not None and not pd.isna(depth):
            obj = dict(obj)
            obj["water_depth_m"] = float(depth)
        expected[int(i)] = obj
    got = {r.id: (None if r.deployment_json is None else json.loads(r.deployment_json))
           for r in snapshot.json_set_field(spark, folder).collect()}
    assert got == expected

