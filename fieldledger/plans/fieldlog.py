"""Jobs over the hand-kept field log: harmonising it into typed deployments and the checks,
roll-ups and fills that work on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.codes import organization_from_code, project_from_code, recorder_serials, site_from_code
from ..functions.text import as_number, clean_code, is_missing, join_nonempty, present
from ..functions.times import month_first_datetime
from ..operators import relational as rel
from ..sources.tables import read_table

# Statuses exported by default; a missing status counts as NA.
EXPORT_STATUSES = ["READY", "PENDING", "IMPORTED", "LOST", "NA"]

# Contract columns of the harmonised deployments table.
HARMONIZED_COLUMNS = ["row_id", "deployment_code", "project_code", "status", "deployment_datetime",
                      "recovery_datetime", "water_depth_m", "device_depth_m", "latitude", "longitude",
                      "lost"]

# Raw device columns carried along for the device roster.
DEVICE_COLUMNS = ["recorder_serial", "fpod_serial", "release_model", "release_serial", "logger_model",
                  "logger_serial", "ctd_serial"]


# DuckDB statements of what some of these jobs return, over the landed tables as views; the tests
# compare each job with its statement.
HARMONIZED_FIELD_LOG_SQL = r"""
SELECT row_id,
       upper(regexp_replace(trim(deployment_name), '\s+', '', 'g')) AS deployment_code,
       CASE WHEN NOT (project IS NULL OR upper(trim(project)) IN ('', 'NA', 'N/A')) THEN trim(project) END AS project_code,
       upper(trim(status)) AS status,
       CASE WHEN NOT (deploy_date IS NULL OR upper(trim(deploy_date)) IN ('', 'NA', 'N/A')) AND regexp_matches(trim(deploy_date), '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') THEN try_strptime(trim(deploy_date) || ' ' || (CASE WHEN (deploy_time IS NULL OR upper(trim(deploy_time)) IN ('', 'NA', 'N/A')) THEN '0:0:0' WHEN regexp_matches(trim(deploy_time), '^[0-9]{1,2}$') THEN trim(deploy_time) || ':0:0' WHEN regexp_matches(trim(deploy_time), '^[0-9]{1,2}:[0-9]{1,2}$') THEN trim(deploy_time) || ':0' WHEN regexp_matches(trim(deploy_time), '^[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}$') THEN trim(deploy_time) END), '%m/%d/%Y %H:%M:%S') END AS deployment_datetime,
       CASE WHEN NOT (recover_date IS NULL OR upper(trim(recover_date)) IN ('', 'NA', 'N/A')) AND regexp_matches(trim(recover_date), '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') THEN try_strptime(trim(recover_date) || ' ' || (CASE WHEN (recover_time IS NULL OR upper(trim(recover_time)) IN ('', 'NA', 'N/A')) THEN '0:0:0' WHEN regexp_matches(trim(recover_time), '^[0-9]{1,2}$') THEN trim(recover_time) || ':0:0' WHEN regexp_matches(trim(recover_time), '^[0-9]{1,2}:[0-9]{1,2}$') THEN trim(recover_time) || ':0' WHEN regexp_matches(trim(recover_time), '^[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}$') THEN trim(recover_time) END), '%m/%d/%Y %H:%M:%S') END AS recovery_datetime,
       CASE WHEN regexp_matches(trim(water_depth_m), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(trim(water_depth_m) AS DOUBLE) END AS water_depth_m,
       CASE WHEN regexp_matches(trim(water_depth_m), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(trim(water_depth_m) AS DOUBLE) END - coalesce(CASE WHEN regexp_matches(trim(recorder_height_m), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(trim(recorder_height_m) AS DOUBLE) END, 0.0) AS device_depth_m,
       CASE WHEN regexp_matches(trim(latitude_dd), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(trim(latitude_dd) AS DOUBLE) END AS latitude,
       CASE WHEN regexp_matches(trim(longitude_dd), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(trim(longitude_dd) AS DOUBLE) END AS longitude,
       coalesce(upper(trim(lost)) = 'Y', false) AS lost
FROM field_log
WHERE NOT (status IS NULL OR upper(trim(status)) IN ('', 'NA', 'N/A'))
"""

FIELD_LOG_ORGANIZATIONS_SQL = r"""
SELECT row_id, trim(deployment_name) AS deployment_code,
       CASE WHEN regexp_matches(trim(deployment_name), '^[A-Z]+_')
            THEN regexp_extract(trim(deployment_name), '^([A-Z]+)_', 1)
            ELSE trim(deployment_name) END AS organization_code
FROM field_log
WHERE deployment_name IS NOT NULL
"""

PROJECT_SITE_CODES_SQL = r"""
WITH codes AS (
  SELECT DISTINCT upper(regexp_replace(trim(deployment_name), '\s+', '', 'g')) AS deployment_code
  FROM field_log WHERE NOT (status IS NULL OR upper(trim(status)) IN ('', 'NA', 'N/A'))
)
SELECT deployment_code,
       CASE WHEN len(string_split(deployment_code, '_')) >= 3
            THEN split_part(deployment_code, '_', 1) || '_' || split_part(deployment_code, '_', 2) END AS project_code,
       CASE WHEN len(string_split(deployment_code, '_')) >= 3
            THEN string_split(deployment_code, '_')[-1] END AS site_code
FROM codes
"""

EXPORTABLE_DEPLOYMENTS_SQL = r"""
SELECT row_id, deployment_code, status FROM (
  SELECT row_id, upper(regexp_replace(trim(deployment_name), '\s+', '', 'g')) AS deployment_code,
         CASE WHEN status IS NULL OR upper(trim(status)) IN ('', 'N/A') THEN 'NA' ELSE upper(trim(status)) END AS status
  FROM field_log)
WHERE status IN ('READY', 'PENDING', 'IMPORTED', 'LOST', 'NA')
"""

REPEATED_DEPLOYMENT_ROWS_SQL = r"""
SELECT upper(trim(deployment_name)) AS deployment_code, count(*) AS n_rows, min(row_id) AS first_row_id
FROM field_log
WHERE deployment_name IS NOT NULL
GROUP BY 1
HAVING count(*) >= 2
"""

MOST_COMPLETE_FIELD_LOG_ROW_SQL = r"""
SELECT deployment_code, row_id, n_null FROM (
  SELECT upper(trim(deployment_name)) AS deployment_code, row_id,
         CAST(deployment_name IS NULL AS BIGINT) + CAST(project IS NULL AS BIGINT) + CAST(status IS NULL AS BIGINT) + CAST(deploy_date IS NULL AS BIGINT) + CAST(deploy_time IS NULL AS BIGINT) + CAST(recover_date IS NULL AS BIGINT) + CAST(recover_time IS NULL AS BIGINT) + CAST(water_depth_m IS NULL AS BIGINT) + CAST(recorder_serial IS NULL AS BIGINT) + CAST(recorder_height_m IS NULL AS BIGINT) + CAST(fpod_serial IS NULL AS BIGINT) + CAST(release_model IS NULL AS BIGINT) + CAST(release_serial IS NULL AS BIGINT) + CAST(logger_model IS NULL AS BIGINT) + CAST(logger_serial IS NULL AS BIGINT) + CAST(ctd_serial IS NULL AS BIGINT) + CAST(lost IS NULL AS BIGINT) + CAST(latitude_dd IS NULL AS BIGINT) + CAST(longitude_dd IS NULL AS BIGINT) + CAST(latitude_ddm IS NULL AS BIGINT) + CAST(longitude_ddm IS NULL AS BIGINT) + CAST(vessel IS NULL AS BIGINT) + CAST(comments IS NULL AS BIGINT) + CAST(recording_uri IS NULL AS BIGINT) AS n_null
  FROM field_log WHERE deployment_name IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY deployment_code ORDER BY n_null, row_id) = 1
"""


COORDINATES_OUT_OF_BOUNDS_SQL = r"""
WITH h AS (""" + HARMONIZED_FIELD_LOG_SQL + r""")
SELECT row_id, deployment_code, 'Latitude Out of Bounds' AS type, latitude AS value FROM h
WHERE latitude < -90 OR latitude > 90
UNION ALL
SELECT row_id, deployment_code, 'Longitude Out of Bounds', longitude FROM h
WHERE longitude < -180 OR longitude > 180
"""

FUTURE_START_TIMES_SQL = r"""
WITH h AS (""" + HARMONIZED_FIELD_LOG_SQL + r""")
SELECT row_id, deployment_code, deployment_datetime FROM h
WHERE deployment_datetime > TIMESTAMP '2025-01-01 00:00:00'
"""


COMBINED_FIELD_COMMENTS_SQL = r"""
SELECT row_id,
       concat_ws('; ', CASE WHEN comments <> '' THEN comments END,
                 CASE WHEN vessel <> '' THEN 'Vessel ' || vessel END,
                 CASE WHEN recording_uri <> '' THEN 'URI ' || recording_uri END) AS comments
FROM field_log
"""

DEPLOYMENT_DEVICE_CODES_SQL = r"""
WITH parts AS (
  SELECT row_id,
         coalesce(list_transform(
             list_filter(list_transform(string_split(recorder_serial, ','),
                                        lambda x: regexp_replace(x, '[*\s]', '', 'g')),
                         lambda x: x <> '' AND upper(x) NOT IN ('NA', 'N/A')),
             lambda s: 'SOUNDTRAP-' || s), CAST([] AS VARCHAR[])) AS recorders,
         CASE WHEN NOT (fpod_serial IS NULL OR upper(trim(fpod_serial)) IN ('', 'NA', 'N/A')) THEN 'FPOD-' || trim(fpod_serial) END AS fpod,
         CASE WHEN NOT (release_model IS NULL OR upper(trim(release_model)) IN ('', 'NA', 'N/A')) AND contains(upper(trim(release_model)), 'VR2AR')
                   AND NOT (release_serial IS NULL OR upper(trim(release_serial)) IN ('', 'NA', 'N/A')) THEN 'VEMCO-' || trim(release_serial)
              WHEN NOT (release_model IS NULL OR upper(trim(release_model)) IN ('', 'NA', 'N/A')) AND (release_serial IS NULL OR upper(trim(release_serial)) IN ('', 'NA', 'N/A')) THEN upper(trim(release_model)) END AS release,
         CASE WHEN NOT (logger_serial IS NULL OR upper(trim(logger_serial)) IN ('', 'NA', 'N/A'))
              THEN upper(coalesce(CASE WHEN NOT (logger_model IS NULL OR upper(trim(logger_model)) IN ('', 'NA', 'N/A')) THEN trim(logger_model) END, 'TIDBIT'))
                   || '-' || trim(logger_serial) END AS logger,
         CASE WHEN NOT (ctd_serial IS NULL OR upper(trim(ctd_serial)) IN ('', 'NA', 'N/A')) THEN 'CTD-' || trim(ctd_serial) END AS ctd
  FROM field_log
), items AS (
  SELECT row_id, list_concat(recorders, list_filter([fpod, release, logger, ctd], lambda x: x IS NOT NULL)) AS items
  FROM parts
)
SELECT row_id, CASE WHEN len(items) > 0 THEN array_to_string(items, ',') END AS device_codes FROM items
"""

FILL_STATUS_WITHIN_DEPLOYMENT_SQL = r"""
WITH n AS (
  SELECT row_id, upper(trim(deployment_name)) AS deployment_code,
         CASE WHEN NOT (status IS NULL OR upper(trim(status)) IN ('', 'NA', 'N/A')) THEN upper(trim(status)) END AS s
  FROM field_log WHERE deployment_name IS NOT NULL
), g AS (
  SELECT deployment_code, count(DISTINCT s) AS n_status FROM n GROUP BY deployment_code
)
SELECT n.row_id, n.deployment_code,
       coalesce(n.s, first_value(n.s IGNORE NULLS) OVER (
           PARTITION BY n.deployment_code ORDER BY n.row_id
           ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS status,
       g.n_status > 1 AS conflict
FROM n JOIN g ON g.deployment_code = n.deployment_code
"""


def harmonize(field_log: DataFrame) -> DataFrame:
    """Field-log rows to typed deployments.

    Rows with a missing status are dropped. Codes are cleaned, times combined from date and time
    text as UTC, depths and decimal-degree coordinates read as numbers (degree-minute text is not
    converted), and the device depth is water depth minus the recorder's height above bottom, a
    missing height counting as zero. Repeated deployment codes all stay.
    """
    depth = as_number("water_depth_m")
    height = as_number("recorder_height_m")
    return (field_log.where(~is_missing("status"))
            .select(
                "row_id",
                clean_code("deployment_name").alias("deployment_code"),
                present("project").alias("project_code"),
                F.upper(F.trim("status")).alias("status"),
                month_first_datetime("deploy_date", "deploy_time").alias("deployment_datetime"),
                month_first_datetime("recover_date", "recover_time").alias("recovery_datetime"),
                depth.alias("water_depth_m"),
                (depth - F.coalesce(height, F.lit(0.0))).alias("device_depth_m"),
                as_number("latitude_dd").alias("latitude"),
                as_number("longitude_dd").alias("longitude"),
                F.coalesce(F.upper(F.trim("lost")) == "Y", F.lit(False)).alias("lost"),
                *DEVICE_COLUMNS,
            ))


def first_harmonized_per_code(harmonized: DataFrame) -> DataFrame:
    """The harmonised row with the lowest row_id for each deployment code."""
    return rel.first_per_key(harmonized.where(F.col("deployment_code").isNotNull()),
                             "deployment_code", [F.col("row_id").asc()])


def load_harmonized(spark: SparkSession, root: str) -> DataFrame:
    return harmonize(read_table(spark, root, "field_log"))


def harmonize_field_log(spark: SparkSession, root: str) -> DataFrame:
    """Typed deployments from the field log (one row per row with a status)."""
    return load_harmonized(spark, root).select(*HARMONIZED_COLUMNS)


def organization_codes(spark: SparkSession, root: str) -> DataFrame:
    """Each named field-log row's organization: the leading capitals of its deployment code."""
    fl = read_table(spark, root, "field_log", ["row_id", "deployment_name"])
    code = F.trim("deployment_name")
    return (fl.where(F.col("deployment_name").isNotNull())
            .select("row_id", code.alias("deployment_code"),
                    organization_from_code(code).alias("organization_code")))


def project_site_codes(spark: SparkSession, root: str) -> DataFrame:
    """Project and site code of each distinct harmonised deployment code."""
    codes = load_harmonized(spark, root).select("deployment_code").distinct()
    return codes.select("deployment_code", project_from_code("deployment_code").alias("project_code"),
                        site_from_code("deployment_code").alias("site_code"))


def exportable(field_log: DataFrame, statuses: list[str] = EXPORT_STATUSES) -> DataFrame:
    """Rows whose status is listed; a null, blank or N/A status counts as ``NA``."""
    status = F.upper(F.trim("status"))
    status = F.when(F.col("status").isNull() | status.isin("", "N/A"), F.lit("NA")).otherwise(status)
    return (field_log.select("row_id", clean_code("deployment_name").alias("deployment_code"),
                             status.alias("status"))
            .where(F.col("status").isin(*statuses)))


def exportable_deployments(spark: SparkSession, root: str) -> DataFrame:
    """Field-log rows whose status is in the export list."""
    return exportable(read_table(spark, root, "field_log", ["row_id", "deployment_name", "status"]))


def combine_comments(field_log: DataFrame) -> DataFrame:
    """Fold vessel and recording link into the comment text, with labels, joined by ``; ``."""
    def part(c, label=None):
        v = F.when(F.col(c).isNotNull() & (F.col(c) != ""), F.col(c))
        return F.concat(F.lit(label), v) if label else v
    return field_log.select("row_id", join_nonempty(
        [part("comments"), part("vessel", "Vessel "), part("recording_uri", "URI ")], "; ").alias("comments"))


def combined_field_comments(spark: SparkSession, root: str) -> DataFrame:
    """Each field-log row's comment text with its vessel and recording link folded in under labels."""
    return combine_comments(read_table(spark, root, "field_log", ["row_id", "comments", "vessel", "recording_uri"]))


def device_codes_of_row(field_log: DataFrame) -> DataFrame:
    """Each field-log row's comma list of device codes, from its model and serial columns.

    Order: recorder serials (SOUNDTRAP), FPOD, release (VEMCO for a VR2AR model, else the model
    alone when it has no serial), logger (its model, TIDBIT by default), CTD. Missing parts are
    skipped; none gives null.
    """
    recorders = F.transform(recorder_serials("recorder_serial"), lambda s: F.concat(F.lit("SOUNDTRAP-"), s))
    fpod = F.when(~is_missing("fpod_serial"), F.concat(F.lit("FPOD-"), F.trim("fpod_serial")))
    model = F.upper(F.trim("release_model"))
    release = (F.when(~is_missing("release_model") & model.contains("VR2AR") & ~is_missing("release_serial"),
                      F.concat(F.lit("VEMCO-"), F.trim("release_serial")))
               .when(~is_missing("release_model") & is_missing("release_serial"), model))
    logger_model = F.upper(F.coalesce(present("logger_model"), F.lit("TIDBIT")))
    logger = F.when(~is_missing("logger_serial"), F.concat(logger_model, F.lit("-"), F.trim("logger_serial")))
    ctd = F.when(~is_missing("ctd_serial"), F.concat(F.lit("CTD-"), F.trim("ctd_serial")))
    singles = F.filter(F.array(fpod, release, logger, ctd), lambda x: x.isNotNull())
    items = F.concat(F.coalesce(recorders, F.array().cast("array<string>")), singles)
    return field_log.select("row_id", F.when(F.size(items) > 0, F.array_join(items, ",")).alias("device_codes"))


def deployment_device_codes(spark: SparkSession, root: str) -> DataFrame:
    """Each field-log row's comma list of device codes, built from its model and serial columns."""
    return device_codes_of_row(read_table(spark, root, "field_log"))


def fill_status(field_log: DataFrame) -> DataFrame:
    """Fill a missing status from the first present status of the same deployment (by row_id)."""
    named = field_log.where(F.col("deployment_name").isNotNull()).select(
        "row_id", F.upper(F.trim("deployment_name")).alias("deployment_code"),
        F.upper(F.trim("status")).alias("__status"), is_missing("status").alias("__missing"))
    out = rel.fill_within_group(named, "deployment_code", "__status", [F.col("row_id").asc()],
                                F.col("__missing"), "status", "conflict")
    return out.select("row_id", "deployment_code", "status", "conflict")


def fill_status_within_deployment(spark: SparkSession, root: str) -> DataFrame:
    """A missing field-log status filled from other rows of the same deployment, flagging conflicting
    donors.
    """
    return fill_status(read_table(spark, root, "field_log", ["row_id", "deployment_name", "status"]))


def most_complete_rows(field_log: DataFrame) -> DataFrame:
    """Per deployment name (trimmed, upper-cased), the row with the fewest null cells."""
    named = field_log.where(F.col("deployment_name").isNotNull()) \
        .withColumn("__code", F.upper(F.trim("deployment_name")))
    n_null = rel.null_count(field_log, ["row_id"])
    named = named.withColumn("n_null", n_null)
    best = rel.first_per_key(named, "__code", [F.col("n_null").asc(), F.col("row_id").asc()])
    return best.select(F.col("__code").alias("deployment_code"), "row_id", "n_null")


def most_complete_field_log_row(spark: SparkSession, root: str) -> DataFrame:
    """Per deployment, the field-log row with the fewest null cells (ties to the earliest row)."""
    return most_complete_rows(read_table(spark, root, "field_log"))


def repeated_deployments(field_log: DataFrame) -> DataFrame:
    """Deployment codes (trimmed, upper-cased) entered on more than one row."""
    codes = field_log.where(F.col("deployment_name").isNotNull()) \
        .select("row_id", F.upper(F.trim("deployment_name")).alias("deployment_code"))
    return rel.repeated_keys(codes, "deployment_code", "row_id")


def repeated_deployment_rows(spark: SparkSession, root: str) -> DataFrame:
    """Deployment codes entered on more than one field-log row."""
    return repeated_deployments(read_table(spark, root, "field_log", ["row_id", "deployment_name"]))


def scrub_invalid_utf8(spark: SparkSession, root: str) -> DataFrame:
    """Every field-log column with invalid byte sequences deleted from text cells."""
    from ..operators.validate import scrub_utf8
    return scrub_utf8(read_table(spark, root, "field_log"))


def coordinates_out_of_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Harmonised deployments whose latitude or longitude lies outside valid bounds."""
    from ..operators.validate import out_of_bounds
    return out_of_bounds(load_harmonized(spark, root), ["row_id", "deployment_code"], "latitude", "longitude")


def future_start_times(spark: SparkSession, root: str, as_of: str = "2025-01-01 00:00:00") -> DataFrame:
    """Harmonised deployments whose start lies strictly after ``as_of`` (UTC); null never fails."""
    h = load_harmonized(spark, root)
    return h.where(F.col("deployment_datetime") > F.lit(as_of).cast("timestamp")) \
        .select("row_id", "deployment_code", "deployment_datetime")
