"""Session helpers: a UTC Spark session, the shared checkpoint folder and output folders.

Every job in this library reads times as UTC instants, so each entry point pins the session time
zone. Lineage is cut by writing to the folder the cluster names in ``spark.checkpoint.dir``; only
when that setting is absent (a laptop or a test) do we pick a private folder of our own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"
OUTPUT_KEY = "fieldledger.output.dir"


def build_session(master: str | None = None, app_name: str = "fieldledger",
                  shuffle_partitions: int | None = None, driver_memory: str | None = None) -> SparkSession:
    """Create (or reuse) a session configured for these jobs: UTC, AQE on, no UI."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.ui.enabled", "false"))
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    use_utc(spark)
    return spark


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC; all instants in these tables are UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from ``spark.checkpoint.dir`` (or a folder already registered with the context); when
    neither is set in a local run a fresh private folder is created and registered with the
    context, so later calls and ``DataFrame.checkpoint`` use the same place.
    """
    sc = spark.sparkContext
    current = sc.getConf().get(CHECKPOINT_KEY, None)
    if not current:
        current = sc.getCheckpointDir()
    if not current:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError(f"set {CHECKPOINT_KEY} to a folder that all executors share")
        current = tempfile.mkdtemp(prefix="fieldledger-ckpt-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(current)
    return current


def output_dir(spark: SparkSession, name: str) -> str:
    """A new, run-unique folder for a job's written output.

    Under ``fieldledger.output.dir`` when the session sets it, else under the checkpoint folder.
    """
    base = spark.conf.get(OUTPUT_KEY, None) or checkpoint_dir(spark).rstrip("/") + "/outputs"
    return f"{base.rstrip('/')}/{name}/{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back, cutting its lineage.

    Used between stages of long jobs so a lost executor recomputes from the written table rather
    than from the start, and so two consumers of one stage do not compute it twice.
    """
    spark = df.sparkSession
    path = output_dir(spark, f"stage-{name}")
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
