"""Jobs against the stored snapshot: denormalising it, rolling up device codes, and reconciling
submitted deployments with their stored twins (existence, cell diffs, protection, upsert, fills).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.codes import organization_from_code
from ..functions.jsoncols import json_na_keys, json_set_number
from ..operators import reconcile as rec
from ..operators import relational as rel
from ..session import output_dir
from ..sources.sinks import write_csv_table
from ..sources.tables import read_table
from .fieldlog import HARMONIZED_FIELD_LOG_SQL, first_harmonized_per_code, load_harmonized

# Submitted deployment columns compared with their stored twins:
# (reported name, submitted column, stored column, kind).
DEPLOYMENT_DIFF_COLUMNS = [
    ("deployment_datetime", "deployment_datetime", "deployment_datetime", "instant"),
    ("recovery_datetime", "recovery_datetime", "recovery_datetime", "instant"),
    ("water_depth_m", "water_depth_m", "deployment_water_depth_m", "number"),
    ("latitude", "latitude", "deployment_latitude", "number"),
    ("longitude", "longitude", "deployment_longitude", "number"),
]


# DuckDB statements of what some of these jobs return, over the landed tables as views.
PARENT_DEPLOYMENT_CODES_SQL = r"""
SELECT d.id, d.deployment_code, p.deployment_code AS parent_deployment_code
FROM stored_deployments d LEFT JOIN stored_deployments p ON p.id = d.parent_deployment_id
"""

SNAPSHOT_DEVICE_CODES_SQL = r"""
WITH links AS (
  SELECT id, unnest(device_ids) AS device_id, generate_subscripts(device_ids, 1) AS pos
  FROM stored_deployments
)
SELECT d.id, d.deployment_code, string_agg(v.device_code, ',' ORDER BY l.pos) AS deployment_device_codes
FROM stored_deployments d
LEFT JOIN links l ON l.id = d.id
LEFT JOIN stored_devices v ON v.id = l.device_id
GROUP BY d.id, d.deployment_code
"""

DENORMALIZED_SNAPSHOT_SQL = r"""
SELECT 'recording' AS kind, r.id, r.organization_code, r.recording_code AS child_code,
       d.deployment_code, d.organization_code AS deployment_organization_code,
       CAST(NULL AS VARCHAR) AS device_code
FROM stored_recordings r LEFT JOIN stored_deployments d ON d.id = r.deployment_id
UNION ALL
SELECT 'dataset', s.id, s.organization_code, s.sensor_dataset_code, d.deployment_code, d.organization_code,
       v.device_code
FROM stored_datasets s
LEFT JOIN stored_deployments d ON d.id = s.deployment_id
LEFT JOIN stored_devices v ON v.id = s.device_id
"""

SPLIT_VOCABULARIES_SQL = r"""
SELECT table_name, regexp_replace(table_name, 's$', '') || '_code' AS code_column,
       CASE WHEN table_name = 'call_types' AND contains(code, ':') THEN split_part(code, ':', 1) ELSE code END AS code,
       CASE WHEN table_name = 'call_types' AND contains(code, ':')
            THEN substr(code, strpos(code, ':') + 1) END AS sound_source_code
FROM vocabulary
"""


_ORG_OF_CODE = (r"CASE WHEN regexp_matches(deployment_code, '^[A-Z]+_') "
                r"THEN regexp_extract(deployment_code, '^([A-Z]+)_', 1) ELSE deployment_code END")

MARK_NEW_DEPLOYMENTS_SQL = r"""
WITH h AS (SELECT row_id, deployment_code, """ + _ORG_OF_CODE + r""" AS organization_code
           FROM (""" + HARMONIZED_FIELD_LOG_SQL + r"""))
SELECT row_id, deployment_code, organization_code,
       NOT EXISTS (SELECT 1 FROM stored_deployments s
                   WHERE s.organization_code = h.organization_code AND s.deployment_code = h.deployment_code) AS is_new
FROM h
"""

DROP_ALREADY_STORED_SQL = r"""
SELECT row_id, deployment_code, organization_code FROM (""" + MARK_NEW_DEPLOYMENTS_SQL + r""") WHERE is_new
"""

BACKFILL_CANDIDATES_SQL = r"""
WITH h AS (""" + HARMONIZED_FIELD_LOG_SQL + r"""),
s AS (SELECT deployment_code, max(CAST(recovery_datetime AS TIMESTAMP)) AS stored_recovery
      FROM stored_deployments WHERE recovery_datetime IS NOT NULL GROUP BY deployment_code)
SELECT h.row_id, h.deployment_code, s.stored_recovery
FROM h JOIN s ON s.deployment_code = h.deployment_code
WHERE h.recovery_datetime IS NULL
"""

FILL_FROM_SNAPSHOT_SQL = r"""
WITH h AS (""" + HARMONIZED_FIELD_LOG_SQL + r"""),
s AS (SELECT deployment_code, count(*) AS n, max(deployment_water_depth_m) AS depth,
             count(deployment_water_depth_m) AS n_depth
      FROM stored_deployments GROUP BY deployment_code)
SELECT h.row_id, h.deployment_code,
       CASE WHEN s.n = 1 AND s.n_depth = 1 THEN s.depth ELSE h.water_depth_m END AS water_depth_m,
       coalesce(s.n = 1 AND s.n_depth = 1, false) AS filled,
       coalesce(s.n > 1, false) AS multiple
FROM h LEFT JOIN s ON s.deployment_code = h.deployment_code
"""

NEW_ORGANIZATIONS_SQL = r"""
WITH used AS (
  SELECT """ + _ORG_OF_CODE + r""" AS code FROM (""" + HARMONIZED_FIELD_LOG_SQL + r""")
  UNION SELECT deployment_organization_code FROM analyses
  UNION SELECT analysis_organization_code FROM analyses
), known AS (
  SELECT code FROM vocabulary WHERE table_name = 'organizations'
  UNION SELECT organization_code FROM stored_deployments
)
SELECT DISTINCT code AS organization_code FROM used
WHERE code IS NOT NULL AND code NOT IN (SELECT code FROM known WHERE code IS NOT NULL)
"""


MERGED_DEVICE_CODES_SQL = r"""
WITH own AS (
  SELECT u.id, 0 AS src, CAST(0 AS BIGINT) AS rid, u.pos, v.device_code
  FROM (SELECT id, unnest(device_ids) AS device_id, generate_subscripts(device_ids, 1) AS pos
        FROM stored_deployments) u
  JOIN stored_devices v ON v.id = u.device_id
), rec AS (
  SELECT deployment_id AS id, 1 AS src, id AS rid,
         generate_subscripts(string_split(regexp_replace(recording_device_codes, '\s', '', 'g'), ','), 1) AS pos,
         unnest(string_split(regexp_replace(recording_device_codes, '\s', '', 'g'), ',')) AS device_code
  FROM stored_recordings WHERE recording_device_codes IS NOT NULL
), items AS (
  SELECT id, src, rid, pos, regexp_replace(device_code, '\s', '', 'g') AS device_code
  FROM (SELECT * FROM own UNION ALL SELECT * FROM rec)
  WHERE device_code IS NOT NULL AND regexp_replace(device_code, '\s', '', 'g') <> ''
  QUALIFY row_number() OVER (PARTITION BY id, regexp_replace(device_code, '\s', '', 'g') ORDER BY src, rid, pos) = 1
)
SELECT d.id, string_agg(i.device_code, ',' ORDER BY i.src, i.rid, i.pos) AS device_codes
FROM stored_deployments d LEFT JOIN items i ON i.id = d.id
GROUP BY d.id
"""


def stored_deployments(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "stored_deployments")


def denormalize(recordings: DataFrame, datasets: DataFrame, deployments: DataFrame, devices: DataFrame) -> DataFrame:
    """Stored recordings and datasets with their deployment's code and organization, and (for
    datasets) their device code."""
    dep = deployments.select(F.col("id").alias("__dep_id"), "deployment_code",
                             F.col("organization_code").alias("deployment_organization_code"))
    dev = devices.select(F.col("id").alias("__dev_id"), "device_code")
    r = recordings.select(F.lit("recording").alias("kind"), "id", "organization_code",
                          F.col("recording_code").alias("child_code"), "deployment_id",
                          F.lit(None).cast("long").alias("device_id"))
    d = datasets.select(F.lit("dataset").alias("kind"), "id", "organization_code",
                        F.col("sensor_dataset_code").alias("child_code"), "deployment_id", "device_id")
    both = r.unionByName(d)
    return (both.join(dep, both["deployment_id"] == dep["__dep_id"], "left")
            .join(dev, both["device_id"] == dev["__dev_id"], "left")
            .select("kind", "id", "organization_code", "child_code", "deployment_code",
                    "deployment_organization_code", "device_code"))


def denormalized_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Stored recordings and datasets resolved to their deployment and device codes."""
    return denormalize(read_table(spark, root, "stored_recordings"), read_table(spark, root, "stored_datasets"),
                       stored_deployments(spark, root), read_table(spark, root, "stored_devices"))


def parent_codes(deployments: DataFrame) -> DataFrame:
    """Each stored deployment with its parent's code, one hop."""
    parents = deployments.select(F.col("id").alias("__pid"), F.col("deployment_code").alias("parent_deployment_code"))
    d = deployments.select("id", "deployment_code", "parent_deployment_id")
    return d.join(parents, d["parent_deployment_id"] == parents["__pid"], "left") \
        .select("id", "deployment_code", "parent_deployment_code")


def parent_deployment_codes(spark: SparkSession, root: str) -> DataFrame:
    """Each stored deployment with the code of its parent deployment, one hop."""
    return parent_codes(stored_deployments(spark, root))


def device_code_items(deployments: DataFrame, devices: DataFrame) -> DataFrame:
    """(deployment id, position, device code) for each linked device that is stored."""
    links = deployments.select("id", F.posexplode("device_ids").alias("pos", "device_id"))
    dev = devices.select(F.col("id").alias("device_id"), "device_code")
    return links.join(dev, "device_id").select("id", "pos", "device_code")


def snapshot_device_codes(spark: SparkSession, root: str) -> DataFrame:
    """Stored deployments' device links rolled up to a comma list in list order."""
    dep = stored_deployments(spark, root)
    items = device_code_items(dep, read_table(spark, root, "stored_devices"))
    codes = rel.ordered_list(items, "id", "device_code", ["pos"], "deployment_device_codes")
    return dep.select("id", "deployment_code").join(codes, "id", "left")


def merged_codes(deployments: DataFrame, devices: DataFrame, recordings: DataFrame) -> DataFrame:
    """The deployment's device codes, then its recordings' codes in recording id order; spaces
    removed, empty items dropped, first occurrence kept."""
    own = device_code_items(deployments, devices).select(
        "id", F.lit(0).alias("__src"), F.lit(0).cast("long").alias("__rid"), F.col("pos").cast("long").alias("__pos"),
        "device_code")
    rec_items = recordings.select(F.col("deployment_id").alias("id"), F.col("id").alias("__rid"),
                                  F.posexplode(F.split(F.regexp_replace("recording_device_codes", r"\s", ""), ","))
                                  .alias("__pos", "device_code")) \
        .select("id", F.lit(1).alias("__src"), "__rid", F.col("__pos").cast("long"), "device_code")
    items = own.unionByName(rec_items).where(F.col("device_code").isNotNull()) \
        .withColumn("device_code", F.regexp_replace("device_code", r"\s", "")).where(F.col("device_code") != "")
    codes = rel.ordered_list(items, "id", "device_code", ["__src", "__rid", "__pos"], "device_codes", distinct=True)
    return deployments.select("id").join(codes, "id", "left")


def merged_device_codes(spark: SparkSession, root: str) -> DataFrame:
    """A stored deployment's device codes merged with its recordings' device codes, first occurrence kept."""
    return merged_codes(stored_deployments(spark, root), read_table(spark, root, "stored_devices"),
                        read_table(spark, root, "stored_recordings"))


def split_vocabulary(vocab: DataFrame) -> DataFrame:
    """The long vocabulary as per-table code lists; call types split into call and source codes."""
    code_col = F.concat(F.regexp_replace("table_name", "s$", ""), F.lit("_code"))
    is_call = (F.col("table_name") == "call_types") & F.col("code").contains(":")
    return vocab.select("table_name", code_col.alias("code_column"),
                        F.when(is_call, F.substring_index("code", ":", 1)).otherwise(F.col("code")).alias("code"),
                        F.when(is_call, F.substring(F.col("code"), F.instr(F.col("code"), ":") + 1, F.length("code")))
                        .alias("sound_source_code"))


def split_vocabularies(spark: SparkSession, root: str) -> DataFrame:
    """The long vocabulary split into per-table code lists, call types split into call and source codes."""
    return split_vocabulary(read_table(spark, root, "vocabulary"))


def json_set_field(spark: SparkSession, root: str, key: str = "water_depth_m") -> DataFrame:
    """Each stored deployment's JSON document with ``key`` set to its water depth."""
    dep = read_table(spark, root, "stored_deployments", ["id", "deployment_json", "deployment_water_depth_m"])
    return dep.select("id", json_set_number("deployment_json", key, "deployment_water_depth_m").alias("deployment_json"))


def na_key_rows(docs: DataFrame, source: str, code: str, doc: str) -> DataFrame:
    keys = json_na_keys(doc)
    return docs.select(F.lit(source).alias("source"), F.col(code).alias("code"), keys.alias("__k")) \
        .where(F.size("__k") > 0).select("source", "code", F.array_join("__k", ",").alias("na_keys"))


def json_na_key_report(spark: SparkSession, root: str) -> DataFrame:
    """Top-level JSON keys holding NA in analyses and stored deployments."""
    a = read_table(spark, root, "analyses", ["analysis_code", "analysis_json"])
    d = read_table(spark, root, "stored_deployments", ["deployment_code", "deployment_json"])
    return na_key_rows(a, "analyses", "analysis_code", "analysis_json") \
        .unionByName(na_key_rows(d, "deployments", "deployment_code", "deployment_json"))


def submitted_with_org(harmonized: DataFrame) -> DataFrame:
    return harmonized.withColumn("organization_code", organization_from_code("deployment_code"))


def marked_new(spark: SparkSession, root: str) -> DataFrame:
    sub = submitted_with_org(load_harmonized(spark, root)).select("row_id", "deployment_code", "organization_code")
    stored = read_table(spark, root, "stored_deployments", ["organization_code", "deployment_code"])
    return rel.mark_new(sub, stored, ["organization_code", "deployment_code"])


def mark_new_deployments(spark: SparkSession, root: str) -> DataFrame:
    """Each submitted deployment with ``is_new``: its organization and code are not stored yet."""
    return marked_new(spark, root).select("row_id", "deployment_code", "organization_code", "is_new")


def drop_already_stored(spark: SparkSession, root: str) -> DataFrame:
    """Submitted deployments not yet stored, for incremental export."""
    return marked_new(spark, root).where("is_new").select("row_id", "deployment_code", "organization_code")


def matched_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Submitted deployments (first row per code) joined to their single stored twin on code and
    organization; codes stored more than once are skipped."""
    sub = submitted_with_org(first_harmonized_per_code(load_harmonized(spark, root)))
    stored = stored_deployments(spark, root)
    once = stored.groupBy("deployment_code").agg(F.count(F.lit(1)).alias("__n")).where("__n = 1").drop("__n")
    stored = stored.join(once, "deployment_code", "left_semi")
    s = stored.select("deployment_code", F.col("organization_code").alias("__stored_org"), "id",
                      *[F.col(o).alias(f"old__{o}") for _, _, o, _ in DEPLOYMENT_DIFF_COLUMNS])
    n = sub.select("row_id", "deployment_code", "organization_code",
                   *[F.col(c).alias(f"new__{c}") for _, c, _, _ in DEPLOYMENT_DIFF_COLUMNS])
    return n.join(s, (n["deployment_code"] == s["deployment_code"]) & (n["organization_code"] == s["__stored_org"])) \
        .drop(s["deployment_code"]).drop("__stored_org")


def deployment_diffs(spark: SparkSession, root: str) -> DataFrame:
    pairs = matched_pairs(spark, root)
    cols = [(name, f"new__{n}", f"old__{o}", kind) for name, n, o, kind in DEPLOYMENT_DIFF_COLUMNS]
    return rec.diff_cells(pairs, ["deployment_code", "row_id"], cols)


def cell_diffs_deployments(spark: SparkSession, root: str) -> DataFrame:
    """Every cell where a submitted deployment differs from its stored twin."""
    return deployment_diffs(spark, root).select("deployment_code", "column_name", "old_value", "new_value")


def protect_stored_values(spark: SparkSession, root: str) -> DataFrame:
    """Ledger of stored values a submission would change: prevented null overwrites and updates."""
    return rec.protect_ledger(deployment_diffs(spark, root), "deployment_code", "row_id", "deployments")


def merge_deployments(spark: SparkSession, root: str) -> DataFrame:
    stored = stored_deployments(spark, root)
    pairs = matched_pairs(spark, root)
    merged_cols = [(o, f"new__{n}") for _, n, o, _ in DEPLOYMENT_DIFF_COLUMNS]
    matched = pairs.select("id", *[F.col(n) for _, n in merged_cols])
    updated = rec.merge_rows(stored, matched, ["id"], merged_cols).withColumn("is_new", F.lit(False))
    sub = submitted_with_org(first_harmonized_per_code(load_harmonized(spark, root)))
    twins = stored.select("deployment_code", "organization_code")
    inserted = sub.join(twins, ["deployment_code", "organization_code"], "left_anti").select(
        F.lit(None).cast("long").alias("id"), "organization_code", "deployment_code", "deployment_datetime",
        "recovery_datetime", F.col("water_depth_m").alias("deployment_water_depth_m"),
        F.col("latitude").alias("deployment_latitude"), F.col("longitude").alias("deployment_longitude"),
        F.lit(True).alias("is_new"))
    cols = ["id", "organization_code", "deployment_code", "deployment_datetime", "recovery_datetime",
            "deployment_water_depth_m", "deployment_latitude", "deployment_longitude", "is_new"]
    return updated.select(*cols).unionByName(inserted.select(*cols))


def merge_into_snapshot_deployments(spark: SparkSession, root: str) -> DataFrame:
    """Upsert submitted deployments into the stored ones; write the merged table and the change
    ledger, and return the merged table as written."""
    folder = output_dir(spark, "merge_into_snapshot_deployments")
    merge_deployments(spark, root).write.mode("overwrite").parquet(f"{folder}/deployments")
    write_csv_table(protect_stored_values(spark, root), f"{folder}/warnings")
    return spark.read.parquet(f"{folder}/deployments")


def fill_from_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Submitted water depths filled from the single matching stored deployment (never null)."""
    sub = load_harmonized(spark, root).select("row_id", "deployment_code", "water_depth_m")
    stored = read_table(spark, root, "stored_deployments", ["deployment_code", "deployment_water_depth_m"])
    return rec.single_match_fill(sub, stored, "deployment_code", "water_depth_m", "deployment_water_depth_m") \
        .select("row_id", "deployment_code", "water_depth_m", "filled", "multiple")


def backfill_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Submitted deployments with no recovery time whose stored twin has one (the latest)."""
    sub = load_harmonized(spark, root).where(F.col("recovery_datetime").isNull()).select("row_id", "deployment_code")
    stored = read_table(spark, root, "stored_deployments", ["deployment_code", "recovery_datetime"]) \
        .where(F.col("recovery_datetime").isNotNull()) \
        .groupBy("deployment_code").agg(F.max("recovery_datetime").alias("stored_recovery"))
    return sub.join(stored, "deployment_code").select("row_id", "deployment_code", "stored_recovery")


def new_organizations(spark: SparkSession, root: str) -> DataFrame:
    """Organization codes used by the submission that the database does not know."""
    fl = load_harmonized(spark, root).select(organization_from_code("deployment_code").alias("organization_code"))
    an = read_table(spark, root, "analyses", ["deployment_organization_code", "analysis_organization_code"])
    used = fl.unionByName(an.select(F.col("deployment_organization_code").alias("organization_code"))) \
        .unionByName(an.select(F.col("analysis_organization_code").alias("organization_code"))) \
        .where(F.col("organization_code").isNotNull()).distinct()
    vocab = read_table(spark, root, "vocabulary", ["table_name", "code"]).where(F.col("table_name") == "organizations") \
        .select(F.col("code").alias("organization_code"))
    known = vocab.unionByName(read_table(spark, root, "stored_deployments", ["organization_code"]))
    return used.join(known, "organization_code", "left_anti")



