"""The streaming jobs end where the one-shot jobs do, whatever the batching, and resume after a
stop without losing or repeating readings."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq

from fieldledger.plans import devices, loggers
from fieldledger.streaming import series_stream as ss
from helpers import spark_rows

STATIC = ["logger_files", "field_log", "stored_deployments", "stored_devices", "stored_datasets"]


def _landing(src: str) -> tuple[str, str, list]:
    """A landing folder whose readings arrive as several files, shuffled, with repeats across files."""
    root = tempfile.mkdtemp(prefix="landing-")
    for t in STATIC:
        os.symlink(os.path.join(src, f"{t}.parquet"), os.path.join(root, f"{t}.parquet"))
    table = pq.read_table(os.path.join(src, "logger_readings.parquet")).to_pandas()
    table = table.sample(frac=1.0, random_state=7).reset_index(drop=True)
    folder = os.path.join(root, "logger_readings.parquet")
    os.makedirs(folder)
    parts = [table.iloc[i::4] for i in range(4)]
    # the first rows of part 0 arrive again in the last file
    parts.append(parts[0].head(50))
    return root, folder, parts


def _write(folder, parts, idx):
    for i in idx:
        parts[i].to_parquet(os.path.join(folder, f"part-{i}.parquet"), index=False)


def test_stream_fpod_hourly_with_restart(spark, small_dir):
    root, folder, parts = _landing(small_dir)
    _write(folder, parts, [0, 1])
    out = tempfile.mkdtemp(prefix="stream-out-")
    ss.run_stream(spark, root, "fpod", ss.fpod_hourly_sink, folder=out, checkpoint=f"{out}/_checkpoint")
    _write(folder, parts, [2, 3, 4])
    ss.run_stream(spark, root, "fpod", ss.fpod_hourly_sink, folder=out, checkpoint=f"{out}/_checkpoint")
    got = ss.read_fpod_hourly(spark, out)
    expected = loggers.fpod_hourly_means(spark, small_dir)
    assert spark_rows(got.select(*expected.columns)) == spark_rows(expected)


def test_stream_sensor_values_with_restart(spark, small_dir):
    root, folder, parts = _landing(small_dir)
    _write(folder, parts, [3])
    out = tempfile.mkdtemp(prefix="stream-out-")
    ss.run_stream(spark, root, "values", ss.sensor_values_sink, folder=out, checkpoint=f"{out}/_checkpoint")
    _write(folder, parts, [0, 1, 2, 4])
    ss.run_stream(spark, root, "values", ss.sensor_values_sink, folder=out, checkpoint=f"{out}/_checkpoint")
    got = ss.read_sensor_values(spark, out)
    expected = devices.sensor_values_series(spark, small_dir)
    assert spark_rows(got.select(*expected.columns)) == spark_rows(expected)


def test_readings_are_handed_on_without_repeats(spark):
    schema = "file_id long, line_no long, time_text string, value_text string"
    given = []

    def compute(readings):
        given.append(sorted(map(tuple, readings.collect()), key=str))
        return readings

    sink = ss.SeriesUpsert(tempfile.mkdtemp(prefix="stream-out-"), spark.createDataFrame([(1,), (1,), (2,)], "file_id long"), compute)
    sink(spark.createDataFrame([(1, 1, "a", "5"), (1, 2, "a", "5"), (1, 3, None, None), (1, 4, None, None), (3, 1, "a", "5")], schema), 0)
    sink(spark.createDataFrame([(1, 5, None, None), (1, 6, "a", None), (2, 1, "a", "5"), (2, 2, "a", "5")], schema), 1)
    first = [(1, "a", "5"), (1, None, None)]
    assert given == [sorted(first, key=str), sorted([*first, (1, "a", None), (2, "a", "5")], key=str)]


def test_stored_readings_are_not_searched_for_repeats_again(spark, small_dir):
    sink = ss.sensor_values_sink(spark, small_dir, tempfile.mkdtemp(prefix="stream-out-"))
    series = sink.compute(loggers.load_readings(spark, small_dir).drop("line_no"))
    grouped = [line for line in series._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Aggregate [" in line]
    assert grouped and not any("value_text" in line for line in grouped)
