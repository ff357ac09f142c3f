"""Values that must survive a job unchanged: numbers as text, JSON documents, and readings that repeat."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fieldledger.functions.jsoncols import json_na_keys, json_set_number
from fieldledger.functions.text import number_text
from fieldledger.streaming.series_stream import SeriesUpsert


@pytest.mark.parametrize(("number", "text"), [
    (5.0, "5"), (0.0005, "0.0005"), (12345678.5, "12345678.5"), (1e15, "1000000000000000"),
    (1234567890123456.0, "1234567890123456"), (-0.1, "-0.1"), (100.0, "100"), (0.0, "0"), (None, None)])
def test_number_text(spark, number, text):
    row = spark.createDataFrame([(number,)], "x double").select(number_text("x")).first()
    assert row[0] == text


@pytest.mark.parametrize(("document", "keys"), [
    ('{"note": "depth, NA, x", "b": null}', ["b"]), ('{"a": NA, "b": 1}', ["a"]), ('{"a": [1, NA]}', ["a"]),
    ('{"a": "say \\": NA,", "c": "NA"}', ["c"]), ("", []), (None, []), ("not json", [])])
def test_na_keys(spark, document, keys):
    assert spark.createDataFrame([(document,)], "x string").select(json_na_keys("x")).first()[0] == keys


@pytest.mark.parametrize(("document", "value", "result"), [
    ('{"a":"it\'s"}', 2, '{"a":"it\'s","k":2}'), ("{'a':1}", 2, '{"a":1,"k":2}'), ("[1,2]", 2, "[1,2]"),
    ("not json", 2, "not json"), ("not json", None, "not json"), ('{"k":1}', 3, '{"k":3}'), (None, 1, '{"k":1}')])
def test_set_number(spark, document, value, result):
    frame = spark.createDataFrame([(document, value)], "x string, v int")
    assert frame.select(json_set_number("x", "k", "v")).first()[0] == result


def test_stream_batches_with_nothing_new(spark, tmp_path):
    schema = "file_id long, line_no long, time_text string, value_text string"
    batches = [[(9, 2, "t0", "1")], [(1, 2, "t1", "1"), (1, 3, "t2", "2")], [(1, 7, "t1", "1")], [(9, 3, "t1", "1")],
               [(1, 8, "t3", "3")]]
    keep = spark.createDataFrame([(1,)], "file_id long")
    for epoch, rows in enumerate(batches):
        sink = SeriesUpsert(str(tmp_path), keep, lambda x: x.groupBy("file_id").agg(F.count("time_text").alias("n")))
        sink(spark.createDataFrame(rows, schema), epoch)
    series = spark.read.parquet(f"{tmp_path}/series")
    assert series.orderBy(F.desc("epoch")).first()["n"] == 3
