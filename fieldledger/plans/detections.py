"""The detections table of a submission, each detection checked against its analyses and the vocabulary."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.codes import split_qualified
from ..functions.text import is_blank, split_items
from ..functions.times import year_first_instant, year_first_text
from ..operators.ledger import ledger_rows
from ..session import materialize
from ..sources.tables import read_table
from .analyses import vocabulary_codes
from .bundles import publish

KEYS = ["deployment_code", "analysis_code"]
TIMES = ["detection_start_datetime", "detection_end_datetime"]
ORGANIZATIONS = ["deployment_organization_code", "analysis_organization_code"]


def _agreed(c: str) -> Column:
    """The value that all rows of a group share, else null."""
    return F.when((F.min(c) == F.max(c)) & (F.count(c) == F.count(F.lit(1))), F.min(c)).alias(c)


def checked_detections(detections: DataFrame, analyses: DataFrame, sources: DataFrame, calls: DataFrame) -> DataFrame:
    """Every detection with the organizations of its analyses, UTC times and the list of ``problems`` that it raises.

    ``sources`` and ``calls`` hold the allowed codes, a call as ``CALL:SOURCE``. Where several analyses have a
    detection's codes, an organization is told only if they agree on it, and a source is declared if one declares it.
    """
    code, organization = split_qualified("deployment_code", ORGANIZATIONS[0])
    own = (analyses.select(organization.alias(ORGANIZATIONS[0]), code.alias("deployment_code"), "analysis_code",
                           ORGANIZATIONS[1], "analysis_sound_source_codes"))
    parents = own.groupBy(*KEYS).agg(*map(_agreed, ORGANIZATIONS)).withColumn("__parent", F.lit(True))
    source = "detection_sound_source_code"
    declared = (own.select(*KEYS, F.explode(split_items("analysis_sound_source_codes", trim_items=True)).alias(source))
                .distinct().withColumn("__declared", F.lit(True)))
    start, end = map(year_first_instant, TIMES)
    unreadable = (~is_blank(TIMES[0]) & start.isNull()) | (~is_blank(TIMES[1]) & end.isNull())
    problems = F.array(
        F.when(unreadable, "Invalid Time"), F.when(start > end, "Start After End"),
        F.when(F.col("__source").isNull(), "Invalid Sound Source"), F.when(F.col("__call").isNull(), "Invalid Call Type"),
        F.when(F.col("__parent").isNull(), "analysis_code not present in analyses"),
        F.when(F.col("__declared").isNull(), "detection_sound_source_code not present in analysis_sound_source_codes"))
    call = F.concat("detection_call_type_code", F.lit(":"), source)
    return (detections.join(parents, KEYS, "left").join(declared, [*KEYS, source], "left")
            .join(sources.select(F.col("code").alias("__source")).distinct(), F.col(source) == F.col("__source"), "left")
            .join(calls.select(F.col("code").alias("__call")).distinct(), call == F.col("__call"), "left")
            .select(ORGANIZATIONS[0], "deployment_code", ORGANIZATIONS[1], "analysis_code",
                    *[year_first_text(c).alias(c) for c in TIMES], source, "detection_call_type_code",
                    "detection_n_validated", F.filter(problems, lambda x: x.isNotNull()).alias("problems")))


def detections_bundle(spark: SparkSession, root: str) -> DataFrame:
    """The detections table of a submission, with the warnings that each detection raises."""
    checked = materialize(checked_detections(
        read_table(spark, root, "detections"), read_table(spark, root, "analyses"),
        vocabulary_codes(spark, root, "sound_sources"), vocabulary_codes(spark, root, "call_types")), "detections")
    each = checked.withColumn("problem", F.explode("problems"))
    said = F.concat_ws(", ", "analysis_code", *TIMES, "detection_sound_source_code", "detection_call_type_code")
    publish(spark, "detections_bundle", {
        "detections": checked.drop("problems"),
        "warnings": ledger_rows(each, deployment=F.col("deployment_code"), row=None, table="detections",
                                type=F.col("problem"), message=said)})
    return checked.withColumn("warnings", F.when(F.size("problems") > 0, F.array_join("problems", ", "))).drop("problems")
