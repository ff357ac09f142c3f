"""Landed file trees and their refresh, with small CSV files that each test writes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from fieldledger.plans import landing
from fieldledger.session import output_dir
from fieldledger.sources.logger_csv import file_headers, read_file_tree


def write(folder, file_id, text):
    (folder / str(file_id)).mkdir()
    (folder / str(file_id) / "log.csv").write_bytes(text.encode())


def test_files_are_read_under_their_own_headers(spark, tmp_path, monkeypatch):
    write(tmp_path, 1, "Time_UTC,Temp\n01,5\nNA,\n")
    write(tmp_path, 2, 'x,Temp_C,Datetime_UTC\r\n0,6,"a, b"\r\n0, 7 ,"say ""hi""\nthere"\r\n')
    write(tmp_path, 3, "Temperature_C,Time_UTC,ChunkEnd,Temp\n9,late,early,8\n")
    write(tmp_path, 4, "Time_UTC,Depth\n01,5\n")
    write(tmp_path, 5, "")
    warnings = {}
    monkeypatch.setattr(landing, "publish", lambda session, name, tables: warnings.update(tables))
    files = spark.createDataFrame([(k, f"/x/{k}.csv") for k in (1, 2, 3, 4, 9)], "file_id long, file_path string")
    found = {tuple(r) for r in landing.landed_readings(spark, str(tmp_path), files).collect()}
    assert found == {(1, "01", "5", "Temp"), (1, None, None, "Temp"), (2, "a, b", "6", "Temp_C"), (2, 'say "hi"\nthere', " 7 ", "Temp_C"),
                     (3, "early", "8", "Temp")}
    assert {(r.row, r.type) for r in warnings["warnings"].collect()} == {("4", "Missing Time or Value Column"), ("9", "Missing File"),
                                                                        }


def test_a_long_file_is_read_in_parts(spark, tmp_path):
    write(tmp_path, 1, "Time_UTC,Temp\n" + "".join(f'"t{n}","{n}"\n' for n in range(500)))
    write(tmp_path, 2, 'Time_UTC,Temp\n"a\nb","1"\n' + "".join(f'"u{n}","{n}"\n' for n in range(500)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        rows = read_file_tree(spark, str(tmp_path))[0].withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted((r.time_text, r.value_text) for r in rows) == sorted(
        [("a\nb", "1")] + [(f"{c}{n}", str(n)) for c in "tu" for n in range(500)])
    assert len({r.task for r in rows if r.time_text.startswith("t")}) > 1


def test_headers_are_found_without_sorting_all_lines(spark, tmp_path):
    write(tmp_path, 1, "Time_UTC,Temp\r\n02,5\r\n01,6\r\n")
    write(tmp_path, 2, 'Temp,Time_UTC\n5,"a\nb"\n6,c\n')
    write(tmp_path, 3, "Time_UTC,Temp\n01,5\n \n")
    write(tmp_path, 4, "\nTime_UTC,Temp\n")
    write(tmp_path, 5, "")
    headers = file_headers(spark, str(tmp_path))
    assert {(r.file_path.split("/")[-2], *r.names, r.whole) for r in headers.collect()} == {
        ("1", "Time_UTC", "Temp", False), ("2", "Temp", "Time_UTC", True), ("3", "Time_UTC", "Temp", True), ("4", "", False)}
    plan = headers._jdf.queryExecution().sparkPlan().toString()
    assert "ObjectHashAggregate" in plan and "SortAggregate" not in plan


def test_an_empty_tree_gives_no_readings(spark, tmp_path):
    write(tmp_path, 1, "")
    readings, headers = read_file_tree(spark, str(tmp_path))
    assert readings.count() == 0 and headers.count() == 0


def test_refresh_reads_only_what_changed(spark):
    store, old, new = output_dir(spark, "refresh-test"), dt.datetime(2020, 1, 1), dt.datetime(2020, 1, 2)
    source = {1: ["a", "b"], 2: ["c"], 3: ["d"], 4: []}
    asked = []

    def read(ids):
        asked.append({r.file_id for r in ids.collect()})
        rows = [(f, k, t, "1") for f in asked[-1] for k, t in enumerate(source[f], 2)]
        return spark.createDataFrame(rows, "file_id long, line_no long, time_text string, value_text string")

    def run(n, *files):
        present = spark.createDataFrame(list(files), "file_id long, size_bytes long, modified_at timestamp")
        return {r.file_id: tuple(r)[1:] for r in landing.refresh(spark, store, n, present, read).collect()}

    assert run(1, (1, 10, old), (2, 10, old), (4, 0, old)) == {1: ("new", 0, 2), 2: ("new", 0, 1), 4: ("new", 0, 0)}
    source[1] = ["a", "b", "x"]
    assert run(2, (1, 10, new), (3, 5, old), (4, 0, old)) == {
        1: ("changed", 2, 3), 2: ("removed", 1, 0), 3: ("new", 0, 1), 4: ("unchanged", 0, 0)}
    current = sorted((r.file_id, r.line_no, r.time_text) for r in landing.stored_readings(spark, store, 2).collect())
    assert current == [(1, 2, "a"), (1, 3, "b"), (1, 4, "x"), (3, 2, "d")]
    assert {k: v[0] for k, v in run(3, (1, 10, new), (3, 5, old), (4, 0, old)).items()} == dict.fromkeys((1, 3, 4), "unchanged")
    assert asked == [{1, 2, 4}, {1, 3}, set()]
    assert sorted((r.file_id, r.line_no, r.time_text) for r in landing.stored_readings(spark, store, 3).collect()) == current
