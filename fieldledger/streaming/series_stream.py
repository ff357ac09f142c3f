"""Keep temperature series current while logger readings arrive as a stream.

Readings may arrive in any order and batching, repeated, and late. Each micro-batch (run through
``foreachBatch``) does four things, all as Spark jobs:

1. de-duplicates its readings and keeps those not seen in earlier batches (anti join against the
   ``seen`` table, read only in the hash buckets of the batch's files);
2. appends them to ``seen`` under a folder named by the batch id, partitioned by file bucket;
3. recomputes the series of every file the batch touched from all its readings seen so far, with
   the same batch operators as the one-shot job (so a late reading revises its FPOD hour and a
   file's time format is re-elected over all its readings);
4. writes those files' rows under ``series/epoch=<id>`` and records (epoch, file) in a manifest.

Readers take each file's rows from its latest epoch (merge on read), which makes the series an
upsert by file. Every write of a batch overwrites only that batch's own folders, so a batch that is
replayed after a failure or restart rewrites the same content: no loss and no duplicates. Progress
is checkpointed in the query's checkpoint folder.

A file touched by a batch is recomputed whole; a very long file that keeps receiving readings is
therefore rewritten at each batch that touches it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from ..operators import series as ser
from ..plans.devices import load_matches, series_values
from ..plans.loggers import READING_COLUMNS, load_catalogue
from ..session import checkpoint_dir, materialize, output_dir
from ..sources.tables import read_table, table_path


def readings_stream(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The landed readings table read as a stream (a folder of files, or one file)."""
    path = table_path(root, "logger_readings")
    schema = spark.read.parquet(path).select(*READING_COLUMNS).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.getFileStatus(jvm_path).isDirectory():
        return reader.parquet(path).select(*READING_COLUMNS)
    parent, name = path.rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(parent).select(*READING_COLUMNS)


def _latest(folder: str, spark: SparkSession, value_cols: list[str]) -> DataFrame:
    """Rows of each file from the latest epoch that wrote it."""
    manifest = spark.read.parquet(f"{folder}/manifest")
    latest = manifest.groupBy("file_id").agg(F.max("epoch").alias("epoch"))
    rows = spark.read.parquet(f"{folder}/series")
    return ser.with_file_facts(rows, latest.withColumnRenamed("epoch", "__latest")).where("epoch = __latest").select(*value_cols)


# Buckets of the seen-readings table: each batch reads only the buckets of the files it touched.
SEEN_BUCKETS = 256


def file_bucket(file_id: Column) -> Column:
    """The seen-table bucket of a file: a hash of its id over a fixed number of buckets."""
    return F.pmod(F.xxhash64(file_id), F.lit(SEEN_BUCKETS)).cast("int")


class SeriesUpsert:
    """``foreachBatch`` sink that maintains a series table by file, as described above.

    ``compute(readings, spark)`` returns the series rows (with ``file_id``) of the given distinct
    readings; ``keep`` is a static DataFrame of the file ids this stream serves.
    """

    def __init__(self, folder: str, keep: DataFrame, compute: Callable[[DataFrame], DataFrame]):
        self.folder = folder.rstrip("/")
        self.keep = keep
        self.compute = compute

    def _seen(self, spark: SparkSession, readings: StructType) -> DataFrame | None:
        """The readings stored so far; none before the first batch. A batch may have stored no file."""
        try:
            return spark.read.schema(StructType([*readings, StructField("epoch", LongType())])) \
                .parquet(f"{self.folder}/seen")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def __call__(self, batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        batch = ser.with_file_facts(batch, self.keep.select("file_id"))
        rows = ser.dedupe_readings(batch).withColumn("file_bucket", file_bucket(F.col("file_id")))
        seen = self._seen(spark, rows.schema)
        if seen is not None:
            touched = materialize(batch.select("file_id").distinct(), "touched-files")
            # At most SEEN_BUCKETS small numbers: filtering on them prunes ``seen`` to those folders.
            buckets = [r[0] for r in touched.select(file_bucket(F.col("file_id"))).distinct().collect()]
            earlier = ser.with_file_facts(seen.where((F.col("epoch") < epoch) & F.col("file_bucket").isin(buckets)), touched)
            rows = rows.join(earlier, [rows[c].eqNullSafe(earlier[c]) for c in ("file_id", "time_text", "value_text")],
                             "left_anti")
        rows.write.mode("overwrite").partitionBy("file_bucket").parquet(f"{self.folder}/seen/epoch={epoch}")
        new = spark.read.schema(rows.schema).parquet(f"{self.folder}/seen/epoch={epoch}")
        files = materialize(new.select("file_id").distinct(), "new-files")
        buckets = [r[0] for r in files.select(file_bucket(F.col("file_id"))).distinct().collect()]
        everything = self._seen(spark, rows.schema).where((F.col("epoch") <= epoch) & F.col("file_bucket").isin(buckets))
        everything = ser.with_file_facts(everything, files).drop("epoch", "file_bucket")
        self.compute(everything).withColumn("epoch", F.lit(epoch)).write.mode("overwrite") \
            .parquet(f"{self.folder}/series/epoch={epoch}")
        files.withColumn("epoch", F.lit(epoch)).write.mode("overwrite") \
            .parquet(f"{self.folder}/manifest/epoch={epoch}")


def start_series_stream(stream: DataFrame, sink: SeriesUpsert, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Start the upserting stream; ``available_now`` processes what has landed, then stops."""
    writer = stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


SERIES_COLUMNS = ["deployment_code", "device_code", "sensor_dataset_code", "sensor_value_datetime",
                  "sensor_value_value"]
HOURLY_COLUMNS = ["file_id", "hour_start", "mean_value", "n_readings"]


def sensor_values_sink(spark: SparkSession, root: str, folder: str) -> SeriesUpsert:
    matches = load_matches(spark, root).where(F.col("file_id").isNotNull()).cache()
    catalogue = load_catalogue(spark, root).cache()
    files = read_table(spark, root, "logger_files", ["file_id", "header_line"]).cache()

    def compute(readings: DataFrame) -> DataFrame:
        values, _ = series_values(readings, catalogue, files, matches, dedupe=False)
        return values
    return SeriesUpsert(folder, matches.select("file_id"), compute)


def fpod_hourly_sink(spark: SparkSession, root: str, folder: str) -> SeriesUpsert:
    fpod = load_catalogue(spark, root).where(F.col("logger_type") == "FPOD").select("file_id", "logger_type").cache()

    def compute(readings: DataFrame) -> DataFrame:
        parsed, _ = ser.parse_with_election(readings, fpod)
        return ser.hourly_mean(parsed, ["file_id"])
    return SeriesUpsert(folder, fpod.select("file_id"), compute)


def run_stream(spark: SparkSession, root: str, name: str, make_sink, folder: str | None = None,
               checkpoint: str | None = None) -> str:
    """Run a stream over the landed readings until it has consumed them; returns the sink folder.

    Passing the same ``folder`` and ``checkpoint`` again resumes where the last run stopped.
    """
    folder = folder or output_dir(spark, name)
    checkpoint = checkpoint or f"{folder}/_checkpoint"
    q = start_series_stream(readings_stream(spark, root), make_sink(spark, root, folder), checkpoint)
    q.awaitTermination()
    return folder


def read_sensor_values(spark: SparkSession, folder: str) -> DataFrame:
    return _latest(folder, spark, SERIES_COLUMNS)


def read_fpod_hourly(spark: SparkSession, folder: str) -> DataFrame:
    return _latest(folder, spark, HOURLY_COLUMNS)


def stream_sensor_values(spark: SparkSession, root: str) -> DataFrame:
    """The temperature series kept current from a stream of readings (run to completion)."""
    checkpoint_dir(spark)
    return read_sensor_values(spark, run_stream(spark, root, "stream_sensor_values", sensor_values_sink))


def stream_fpod_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Hourly FPOD means kept current from a stream of readings (run to completion)."""
    checkpoint_dir(spark)
    return read_fpod_hourly(spark, run_stream(spark, root, "stream_fpod_hourly", fpod_hourly_sink))
