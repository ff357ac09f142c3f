"""Devices taken off the list of expected temperature series: for bad recordings, and by standing rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.patterns import matched_patterns
from ..session import materialize
from ..sources.tables import read_table
from .bundles import load_reconciled, publish
from .devices import load_roster

ROSTER_COLUMNS = ["deployment_code", "device_code", "device_type", "sensor_dataset_code"]


def known_recordings(stored: DataFrame, stored_deployments: DataFrame, submitted: DataFrame) -> DataFrame:
    """(deployment_code, recording_code, lost, quality) of all stored and all submitted recordings."""
    old = stored.join(stored_deployments.select(F.col("id").alias("deployment_id"), "deployment_code"), "deployment_id")
    return (old.select("deployment_code", "recording_code", F.col("recording_device_lost").alias("lost"),
                       F.col("recording_quality_type_code").alias("quality"))
            .union(submitted.select("deployment_code", "recording_code", "recording_device_lost", "recording_quality_code")))


def dropped_for_losses(roster: DataFrame, recordings: DataFrame) -> DataFrame:
    """``roster`` with ``dropped_for``: why a device has no usable series, null if it stays.

    A lost recorder takes all devices of a deployment with a SOUNDTRAP along; an unusable SOUNDTRAP recording takes
    only the SOUNDTRAPs.
    """
    bad = recordings.groupBy("deployment_code").agg(
        F.max(F.coalesce("lost", F.lit(False))).alias("__lost"),
        F.max(F.coalesce(F.col("recording_code").contains("SOUNDTRAP") & (F.col("quality") == "UNUSABLE"), F.lit(False)))
        .alias("__unusable"))
    soundtraps = roster.where("device_type = 'SOUNDTRAP'").select("deployment_code").distinct().withColumn("__recorder", F.lit(True))
    reason = (F.when(F.col("__lost") & F.col("__recorder"), "lost")
              .when(F.col("__unusable") & (F.col("device_type") == "SOUNDTRAP"), "unusable"))
    return (roster.join(bad, "deployment_code", "left").join(soundtraps, "deployment_code", "left")
            .select(*ROSTER_COLUMNS, reason.alias("dropped_for")))


def roster_after_losses(spark: SparkSession, root: str) -> DataFrame:
    """The device roster, telling which devices go for a lost or unusable recording; writes those that stay."""
    recordings = known_recordings(read_table(spark, root, "stored_recordings"),
                                  read_table(spark, root, "stored_deployments", ["id", "deployment_code"]),
                                  load_reconciled(spark, root))
    out = materialize(dropped_for_losses(load_roster(spark, root), recordings), "roster-losses")
    publish(spark, "roster_after_losses", {"roster": out.where("dropped_for is null").drop("dropped_for")})
    return out


def excluded_by_rules(roster: DataFrame, rules: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``roster`` with the number of rules against each device, and the rules with the number of devices each takes.

    A rule has a ``pattern`` for deployment codes and a ``device_type``; a null type stands for all. Rules that are
    repeated count once.
    """
    rules = rules.select("pattern", "device_type").distinct()
    against = F.col("rule_type").isNull() | (F.col("rule_type") == F.col("device_type"))
    hits = matched_patterns(roster.select("deployment_code", "device_code", "device_type"), "deployment_code",
                            rules.withColumnRenamed("device_type", "rule_type")).where(against)
    hits = materialize(hits.select("deployment_code", "device_code", "pattern", "rule_type"), "rule-hits")
    per_device = hits.groupBy("deployment_code", "device_code").agg(F.count(F.lit(1)).alias("n_rules"))
    per_rule = hits.groupBy("pattern", F.col("rule_type").alias("__type")).agg(F.count(F.lit(1)).alias("n_devices"))
    counted = (rules.join(per_rule.withColumnRenamed("pattern", "__pattern"), F.col("pattern").eqNullSafe(F.col("__pattern"))
                          & F.col("device_type").eqNullSafe(F.col("__type")), "left")
               .select("pattern", "device_type", F.coalesce("n_devices", F.lit(0)).alias("n_devices")))
    return (roster.join(per_device, ["deployment_code", "device_code"], "left")
            .select(*ROSTER_COLUMNS, F.coalesce("n_rules", F.lit(0)).alias("n_rules"))), counted


def roster_after_rules(spark: SparkSession, root: str, rules: DataFrame) -> DataFrame:
    """The device roster with the number of standing rules against each device.

    Writes the devices that stay, and how many devices each rule takes.
    """
    roster, counted = excluded_by_rules(load_roster(spark, root), rules)
    out = materialize(roster, "roster-rules")
    publish(spark, "roster_after_rules", {"roster": out.where("n_rules = 0").drop("n_rules"), "rules": counted})
    return out
