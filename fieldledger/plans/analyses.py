"""Checks on submitted analyses and detections: source lists, vocabularies, times, orphans and
repeated keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.codes import split_qualified, strip_org_prefix
from ..functions.text import is_blank
from ..functions.times import year_first_instant, year_first_text
from ..operators import relational as rel
from ..sources.tables import read_table, read_with_row_id
from .fieldlog import HARMONIZED_FIELD_LOG_SQL, load_harmonized

DETECTION_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
ANALYSIS_TIME_COLUMNS = ["analysis_start_datetime", "analysis_end_datetime"]


# DuckDB statement of the exploded sound-source lists, over the landed tables as views.
ANALYSIS_SOURCE_ITEMS_SQL = r"""
WITH a AS (
  SELECT deployment_code, analysis_code,
         list_filter(string_split(analysis_sound_source_codes, ','), lambda x: x <> '') AS items
  FROM analyses WHERE analysis_sound_source_codes IS NOT NULL
)
SELECT deployment_code, analysis_code, CAST(generate_subscripts(items, 1) AS INTEGER) AS position,
       unnest(items) AS item
FROM a
UNION ALL
SELECT deployment_code, analysis_code, CAST(NULL AS INTEGER), CAST(NULL AS VARCHAR)
FROM analyses WHERE analysis_sound_source_codes IS NULL
"""


REPEATED_ANALYSIS_KEYS_SQL = r"""
SELECT deployment_code, analysis_code, count(*) AS n_rows
FROM analyses
WHERE deployment_code IS NOT NULL AND analysis_code IS NOT NULL
GROUP BY deployment_code, analysis_code
HAVING count(*) >= 2
"""

SPLIT_QUALIFIED_CODES_SQL = r"""
SELECT CASE WHEN contains(deployment_code, ':') THEN split_part(deployment_code, ':', 1)
            ELSE deployment_organization_code END AS deployment_organization_code,
       CASE WHEN contains(deployment_code, ':') THEN substr(deployment_code, strpos(deployment_code, ':') + 1)
            ELSE deployment_code END AS deployment_code,
       analysis_code
FROM analyses
"""

INVALID_DETECTION_VOCABULARY_SQL = r"""
WITH sources AS (SELECT DISTINCT code FROM vocabulary WHERE table_name = 'sound_sources'),
     calls AS (SELECT DISTINCT code FROM vocabulary WHERE table_name = 'call_types'),
     d AS (SELECT deployment_code, analysis_code, detection_start_datetime, detection_sound_source_code AS src,
                  detection_call_type_code || ':' || detection_sound_source_code AS pair
           FROM detections)
SELECT deployment_code, analysis_code, detection_start_datetime, 'Invalid Sound Source' AS type, src AS value
FROM d WHERE src IS NULL OR src NOT IN (SELECT code FROM sources)
UNION ALL
SELECT deployment_code, analysis_code, detection_start_datetime, 'Invalid Call Type', pair
FROM d WHERE pair IS NULL OR pair NOT IN (SELECT code FROM calls)
"""

ORPHAN_DETECTIONS_SQL = r"""
WITH triples AS (
  SELECT DISTINCT deployment_code, analysis_code, detection_sound_source_code AS sound_source_code FROM detections
), an AS (
  SELECT CASE WHEN contains(deployment_code, ':') THEN substr(deployment_code, strpos(deployment_code, ':') + 1)
              ELSE deployment_code END AS deployment_code, analysis_code
  FROM analyses
)
SELECT * FROM triples t
WHERE NOT EXISTS (SELECT 1 FROM an WHERE an.deployment_code = t.deployment_code
                                     AND an.analysis_code = t.analysis_code)
"""

START_AFTER_END_SQL = r"""
WITH h AS (""" + HARMONIZED_FIELD_LOG_SQL + r"""),
d AS (
  SELECT deployment_code, try_strptime(detection_start_datetime, '%Y-%m-%d %H:%M:%S') AS s,
         try_strptime(detection_end_datetime, '%Y-%m-%d %H:%M:%S') AS e
  FROM detections
)
SELECT 'detections' AS "table", deployment_code, s AS start_time, e AS end_time FROM d WHERE s > e
UNION ALL
SELECT 'deployments', deployment_code, deployment_datetime, recovery_datetime FROM h
WHERE deployment_datetime > recovery_datetime
"""


INVALID_ANALYSIS_SOURCES_SQL = r"""
WITH a AS (SELECT row_number() OVER () AS rid, deployment_code, analysis_code, analysis_sound_source_codes AS l
           FROM analyses),
raw AS (SELECT rid, deployment_code, analysis_code, unnest(string_split(l, ',')) AS item,
               generate_subscripts(string_split(l, ','), 1) AS pos
        FROM a WHERE l IS NOT NULL)
SELECT deployment_code, analysis_code, string_agg(trim(item), ',' ORDER BY pos) AS bad_codes
FROM raw
WHERE trim(item) <> ''
  AND trim(item) NOT IN (SELECT code FROM vocabulary WHERE table_name = 'sound_sources')
GROUP BY rid, deployment_code, analysis_code
"""

UNDECLARED_DETECTION_SOURCES_SQL = r"""
WITH triples AS (
  SELECT DISTINCT deployment_code, analysis_code, detection_sound_source_code AS sound_source_code FROM detections
), declared AS (
  SELECT DISTINCT dep, analysis_code, trim(raw) AS item FROM (
    SELECT CASE WHEN contains(deployment_code, ':') THEN substr(deployment_code, strpos(deployment_code, ':') + 1)
                ELSE deployment_code END AS dep,
           analysis_code, unnest(string_split(analysis_sound_source_codes, ',')) AS raw
    FROM analyses WHERE analysis_sound_source_codes IS NOT NULL)
  WHERE trim(raw) <> ''
)
SELECT * FROM triples t
WHERE NOT EXISTS (SELECT 1 FROM declared d WHERE d.dep = t.deployment_code AND d.analysis_code = t.analysis_code
                  AND d.item = t.sound_source_code)
"""


EXAMPLE_OFFENDERS_SQL = r"""
WITH d AS (SELECT DISTINCT type, value FROM (""" + INVALID_DETECTION_VOCABULARY_SQL + r""") WHERE value IS NOT NULL),
r AS (SELECT type, value, row_number() OVER (PARTITION BY type ORDER BY value) AS rn,
             count(*) OVER (PARTITION BY type) AS n
      FROM d)
SELECT type, string_agg(value, ', ' ORDER BY rn) AS examples, CAST(greatest(max(n) - 6, 0) AS BIGINT) AS n_more
FROM r WHERE rn <= 6 GROUP BY type
"""


def vocabulary_codes(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Distinct codes of one vocabulary table (a small, fixed-size list)."""
    v = read_table(spark, root, "vocabulary", ["table_name", "code"])
    return v.where(F.col("table_name") == table).select("code").distinct()


def source_items(analyses: DataFrame) -> DataFrame:
    """One row per item of each analysis's comma list of sources: untrimmed, empty items dropped,
    1-based position among kept items; a null list gives one row with null item and position."""
    items = F.filter(F.split("analysis_sound_source_codes", ","), lambda x: x != "")
    arr = F.when(F.col("analysis_sound_source_codes").isNull(), F.array(F.lit(None).cast("string"))).otherwise(items)
    exploded = analyses.select("deployment_code", "analysis_code", F.posexplode(arr).alias("__pos", "item"))
    return exploded.select("deployment_code", "analysis_code",
                           F.when(F.col("item").isNotNull(), F.col("__pos") + 1).cast("int").alias("position"), "item")


def analysis_source_items(spark: SparkSession, root: str) -> DataFrame:
    """One row per item of each analysis's comma list of sound sources, with its position."""
    return source_items(read_table(spark, root, "analyses", ["deployment_code", "analysis_code",
                                                             "analysis_sound_source_codes"]))


def invalid_analysis_sources(spark: SparkSession, root: str) -> DataFrame:
    """Per analysis row, the declared sources missing from the vocabulary, in list order."""
    an = read_with_row_id(spark, root, "analyses", ["deployment_code", "analysis_code", "analysis_sound_source_codes"])
    items = an.select("_row", "deployment_code", "analysis_code",
                      F.posexplode(F.filter(F.transform(F.split("analysis_sound_source_codes", ","), lambda x: F.trim(x)),
                                            lambda x: x != "")).alias("pos", "item"))
    vocab = vocabulary_codes(spark, root, "sound_sources")
    bad = items.join(vocab, items["item"] == vocab["code"], "left_anti")
    return rel.ordered_list(bad, ["_row", "deployment_code", "analysis_code"], "item", ["pos"], "bad_codes") \
        .select("deployment_code", "analysis_code", "bad_codes")


def invalid_detection_rows(spark: SparkSession, root: str) -> DataFrame:
    """Detections whose sound source or call type (as ``CALL:SOURCE``) is not in the vocabulary."""
    det = read_table(spark, root, "detections", ["deployment_code", "analysis_code", "detection_start_datetime",
                                                 "detection_sound_source_code", "detection_call_type_code"])
    sources = vocabulary_codes(spark, root, "sound_sources").withColumn("__src_ok", F.lit(True))
    calls = (vocabulary_codes(spark, root, "call_types").withColumn("__call_ok", F.lit(True))
             .withColumnRenamed("code", "__call"))
    pair = F.concat(F.col("detection_call_type_code"), F.lit(":"), F.col("detection_sound_source_code"))
    d = det.withColumn("__pair", pair) \
        .join(sources, det["detection_sound_source_code"] == sources["code"], "left").drop("code") \
        .join(calls, F.col("__pair") == F.col("__call"), "left")
    keys = ["deployment_code", "analysis_code", "detection_start_datetime"]
    src = d.where(F.col("__src_ok").isNull()).select(
        *keys, F.lit("Invalid Sound Source").alias("type"), F.col("detection_sound_source_code").alias("value"))
    call = d.where(F.col("__call_ok").isNull()).select(
        *keys, F.lit("Invalid Call Type").alias("type"), F.col("__pair").alias("value"))
    return src.unionByName(call)


def invalid_detection_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """Detections whose sound source or call type is not in the stored vocabulary."""
    return invalid_detection_rows(spark, root)


def example_offenders(spark: SparkSession, root: str, n: int = 6) -> DataFrame:
    """Up to ``n`` example invalid values per vocabulary warning type, and how many more."""
    return rel.capped_examples(invalid_detection_rows(spark, root), "type", "value", n)


def normalized_times(analyses: DataFrame) -> DataFrame:
    """Analysis time text rewritten as UTC ISO-8601; invalid non-blank text is kept, blank is null."""
    return analyses.select("deployment_code", "analysis_code", *[year_first_text(c).alias(c) for c in ANALYSIS_TIME_COLUMNS])


def normalize_analysis_times(spark: SparkSession, root: str) -> DataFrame:
    """Analysis start and end times rewritten as UTC ISO-8601 text; text that is not a valid year-first
    time is kept.
    """
    return normalized_times(read_table(spark, root, "analyses", ["deployment_code", "analysis_code",
                                                                 *ANALYSIS_TIME_COLUMNS]))


def invalid_times(analyses: DataFrame) -> DataFrame:
    """One row per analysis time cell holding non-blank text that is not a valid time."""
    parts = [analyses.where(~is_blank(c) & year_first_instant(c).isNull())
             .select("deployment_code", "analysis_code", F.lit(c).alias("column_name"), F.col(c).alias("value"))
             for c in ANALYSIS_TIME_COLUMNS]
    return parts[0].unionByName(parts[1])


def invalid_time_text(spark: SparkSession, root: str) -> DataFrame:
    """A warning for each analysis time cell holding non-blank text that is not a valid time."""
    return invalid_times(read_table(spark, root, "analyses", ["deployment_code", "analysis_code",
                                                              *ANALYSIS_TIME_COLUMNS]))


def detection_triples(spark: SparkSession, root: str) -> DataFrame:
    det = read_table(spark, root, "detections", ["deployment_code", "analysis_code", "detection_sound_source_code"])
    return det.select("deployment_code", "analysis_code",
                      F.col("detection_sound_source_code").alias("sound_source_code")).distinct()


def orphan_detections(spark: SparkSession, root: str) -> DataFrame:
    """Detection groups whose (deployment, analysis) matches no submitted analysis row."""
    an = read_table(spark, root, "analyses", ["deployment_code", "analysis_code"]).select(
        strip_org_prefix("deployment_code").alias("deployment_code"), "analysis_code").distinct()
    return detection_triples(spark, root).join(an, ["deployment_code", "analysis_code"], "left_anti")


def undeclared_detection_sources(spark: SparkSession, root: str) -> DataFrame:
    """Detection sources that their analysis did not declare (orphans and null sources included)."""
    an = read_table(spark, root, "analyses", ["deployment_code", "analysis_code", "analysis_sound_source_codes"])
    declared = an.select(strip_org_prefix("deployment_code").alias("deployment_code"), "analysis_code",
                         F.explode(F.filter(F.transform(F.split("analysis_sound_source_codes", ","), lambda x: F.trim(x)),
                                            lambda x: x != "")).alias("sound_source_code")).distinct()
    triples = detection_triples(spark, root)
    keys = ["deployment_code", "analysis_code", "sound_source_code"]
    return triples.join(declared, [triples[k] == declared[k] for k in keys], "left_anti")


def repeated_analysis_keys(spark: SparkSession, root: str) -> DataFrame:
    """(deployment, analysis) keys on two or more submitted analysis rows."""
    an = read_table(spark, root, "analyses", ["deployment_code", "analysis_code"]) \
        .where(F.col("deployment_code").isNotNull() & F.col("analysis_code").isNotNull())
    return an.groupBy("deployment_code", "analysis_code").agg(F.count(F.lit(1)).alias("n_rows")).where("n_rows > 1")


def split_qualified_codes(spark: SparkSession, root: str) -> DataFrame:
    """Analyses with ``ORG:CODE`` deployment codes split into bare code and organization."""
    an = read_table(spark, root, "analyses", ["deployment_organization_code", "deployment_code", "analysis_code"])
    code, org = split_qualified("deployment_code", "deployment_organization_code")
    return an.select(org.alias("deployment_organization_code"), code.alias("deployment_code"), "analysis_code")


def start_after_end(spark: SparkSession, root: str) -> DataFrame:
    """Detections and deployments whose start is later than their end (equal passes)."""
    det = read_table(spark, root, "detections", ["deployment_code", "detection_start_datetime", "detection_end_datetime"])
    d = det.select(F.lit("detections").alias("table"), "deployment_code",
                   F.try_to_timestamp(F.trim("detection_start_datetime"), F.lit(DETECTION_TIME_FORMAT)).alias("start_time"),
                   F.try_to_timestamp(F.trim("detection_end_datetime"), F.lit(DETECTION_TIME_FORMAT)).alias("end_time"))
    dep = load_harmonized(spark, root).select(F.lit("deployments").alias("table"), "deployment_code",
                                              F.col("deployment_datetime").alias("start_time"),
                                              F.col("recovery_datetime").alias("end_time"))
    both = d.unionByName(dep)
    return both.where(F.col("start_time").isNotNull() & F.col("end_time").isNotNull()
                      & (F.col("start_time") > F.col("end_time")))
