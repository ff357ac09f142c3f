"""Device roster, logger-file matching and temperature-dataset jobs.

The roster lists every device of a deployment that should yield a temperature series: a stored
deployment's linked devices, otherwise the devices named on its field-log rows. Devices are then
paired with trimmed logger files, and matched files are read into one long series table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.codes import (TEMPERATURE_DEVICE_TYPES, bare_serial, dataset_code, device_code,
                               device_type, organization_from_code, recorder_serials)
from ..operators import series as ser
from ..operators.files import match_files, substring_hits
from ..operators.ledger import ledger_rows, union_ledgers
from ..session import materialize, output_dir
from ..sources.sinks import write_csv_table, write_submission
from ..sources.tables import read_table
from .fieldlog import first_harmonized_per_code, load_harmonized
from .loggers import LOGGER_FILE_CATALOGUE_SQL, load_catalogue, load_readings


# DuckDB statement of the typed stored devices, over the landed tables as views.
DEVICE_TYPE_OF_CODE_SQL = r"""
SELECT id, device_code, device_type, 'TEMP_DATA_' || device_type AS sensor_dataset_code FROM (
  SELECT id, device_code,
         CASE WHEN contains(device_code, 'CTD') THEN 'CTD'
              WHEN split_part(device_code, '-', 1) = 'TIDBIT' THEN 'HOBO'
              ELSE split_part(device_code, '-', 1) END AS device_type
  FROM stored_devices)
WHERE device_type IN ('SOUNDTRAP', 'FPOD', 'VEMCO', 'HOBO', 'CTD', 'TEMPERATURE_SENSOR')
"""


DEVICE_ROSTER_SQL = r"""
WITH fl AS (
  SELECT upper(regexp_replace(trim(deployment_name), '\s+', '', 'g')) AS deployment_code,
         coalesce(upper(trim(lost)) = 'Y', false) AS lost,
         recorder_serial, fpod_serial, release_serial, logger_serial, ctd_serial
  FROM field_log WHERE NOT (status IS NULL OR upper(trim(status)) IN ('', 'NA', 'N/A'))
),
codes AS (SELECT DISTINCT deployment_code FROM fl WHERE deployment_code IS NOT NULL),
from_store AS (
  SELECT l.deployment_code, v.device_code, 'stored' AS source
  FROM (SELECT deployment_code, unnest(device_ids) AS device_id FROM stored_deployments
        WHERE deployment_code IN (SELECT deployment_code FROM codes)) l
  JOIN stored_devices v ON v.id = l.device_id
),
sheet_rows AS (
  SELECT * FROM fl WHERE deployment_code IS NOT NULL
                     AND deployment_code NOT IN (SELECT deployment_code FROM stored_deployments)
),
recorders AS (
  SELECT deployment_code, regexp_replace(item, '[*\s]', '', 'g') AS s
  FROM (SELECT deployment_code, unnest(string_split(recorder_serial, ',')) AS item FROM sheet_rows
        WHERE recorder_serial IS NOT NULL)
),
from_sheet AS (
  SELECT deployment_code, 'SOUNDTRAP-' || s AS device_code FROM recorders
  WHERE s <> '' AND upper(s) NOT IN ('NA', 'N/A')
  UNION ALL SELECT deployment_code, 'FPOD-' || trim(fpod_serial) AS device_code FROM sheet_rows WHERE NOT (fpod_serial IS NULL OR upper(trim(fpod_serial)) IN ('', 'NA', 'N/A'))
  UNION ALL SELECT deployment_code, 'VEMCO-' || trim(release_serial) AS device_code FROM sheet_rows WHERE NOT (release_serial IS NULL OR upper(trim(release_serial)) IN ('', 'NA', 'N/A'))
  UNION ALL SELECT deployment_code, 'HOBO-' || trim(logger_serial) AS device_code FROM sheet_rows WHERE NOT (logger_serial IS NULL OR upper(trim(logger_serial)) IN ('', 'NA', 'N/A'))
  UNION ALL SELECT deployment_code, 'CTD-' || trim(ctd_serial) AS device_code FROM sheet_rows WHERE NOT (ctd_serial IS NULL OR upper(trim(ctd_serial)) IN ('', 'NA', 'N/A'))
),
typed AS (
  SELECT DISTINCT deployment_code, device_code, source,
         CASE WHEN split_part(device_code, '-', 1) = 'TIDBIT' THEN 'HOBO'
              ELSE split_part(device_code, '-', 1) END AS device_type
  FROM (SELECT * FROM from_store UNION ALL SELECT deployment_code, device_code, 'sheet' FROM from_sheet)
),
dropped AS (
  SELECT DISTINCT deployment_code FROM fl WHERE lost
  INTERSECT SELECT deployment_code FROM typed WHERE device_type = 'SOUNDTRAP'
),
kept AS (
  SELECT * FROM typed
  WHERE deployment_code NOT IN (SELECT deployment_code FROM dropped)
    AND device_type IN ('SOUNDTRAP', 'FPOD', 'VEMCO', 'HOBO', 'CTD', 'TEMPERATURE_SENSOR')
)
SELECT deployment_code, device_code, device_type,
       CASE WHEN count(*) OVER (PARTITION BY deployment_code, device_type) > 1
            THEN 'TEMP_DATA_' || device_type
                 || CAST(row_number() OVER (PARTITION BY deployment_code, device_type ORDER BY device_code) AS VARCHAR)
            ELSE 'TEMP_DATA_' || device_type END AS sensor_dataset_code,
       source
FROM kept
"""


MATCH_LOGGER_FILES_SQL = r"""
WITH roster AS (""" + DEVICE_ROSTER_SQL + r"""),
files AS (SELECT file_id, deployment_code, file_name, logger_type AS device_type
          FROM (""" + LOGGER_FILE_CATALOGUE_SQL + r""") WHERE filtered),
d AS (SELECT deployment_code, device_code, device_type, sensor_dataset_code,
             CASE WHEN contains(device_code, '-') THEN substr(device_code, strpos(device_code, '-') + 1) END AS serial
      FROM roster),
nd AS (SELECT deployment_code, device_type, count(*) AS n_dev FROM d GROUP BY deployment_code, device_type),
nf AS (SELECT deployment_code, device_type, count(*) AS n_file FROM files GROUP BY deployment_code, device_type),
cnt AS (SELECT nd.deployment_code, nd.device_type, nd.n_dev, coalesce(nf.n_file, 0) AS n_file
        FROM nd LEFT JOIN nf ON nf.deployment_code = nd.deployment_code AND nf.device_type = nd.device_type),
multi AS (SELECT deployment_code, device_type FROM cnt WHERE n_dev = n_file AND n_dev > 1),
hits AS (SELECT DISTINCT d.deployment_code, d.device_type, d.device_code, length(d.serial) AS len, f.file_id
         FROM d
         JOIN multi m ON m.deployment_code = d.deployment_code AND m.device_type = d.device_type
         JOIN files f ON f.deployment_code = d.deployment_code AND f.device_type = d.device_type
         WHERE d.serial IS NOT NULL AND d.serial <> '' AND contains(f.file_name, d.serial)),
per_dev AS (SELECT deployment_code, device_type, device_code, max(len) AS len, count(*) AS nf, min(file_id) AS fid
            FROM hits GROUP BY deployment_code, device_type, device_code),
sure0 AS (SELECT * FROM per_dev WHERE nf = 1),
sure AS (SELECT s.deployment_code, s.device_type, s.device_code, s.fid AS serial_file FROM sure0 s
         WHERE (SELECT count(*) FROM sure0 t WHERE t.deployment_code = s.deployment_code
                AND t.device_type = s.device_type AND t.fid = s.fid AND t.len >= s.len) = 1),
left_dev AS (SELECT d.deployment_code, d.device_type, d.device_code,
                    row_number() OVER (PARTITION BY d.deployment_code, d.device_type ORDER BY d.device_code) AS rn
             FROM d JOIN multi m ON m.deployment_code = d.deployment_code AND m.device_type = d.device_type
             WHERE NOT EXISTS (SELECT 1 FROM sure s WHERE s.deployment_code = d.deployment_code
                               AND s.device_type = d.device_type AND s.device_code = d.device_code)),
left_file AS (SELECT f.deployment_code, f.device_type, f.file_id,
                     row_number() OVER (PARTITION BY f.deployment_code, f.device_type ORDER BY f.file_name, f.file_id) AS rn
              FROM files f JOIN multi m ON m.deployment_code = f.deployment_code AND m.device_type = f.device_type
              WHERE NOT EXISTS (SELECT 1 FROM sure s WHERE s.deployment_code = f.deployment_code
                                AND s.device_type = f.device_type AND s.serial_file = f.file_id)),
pos AS (SELECT l.deployment_code, l.device_type, l.device_code, r.file_id AS pos_file
        FROM left_dev l JOIN left_file r ON r.deployment_code = l.deployment_code
                                        AND r.device_type = l.device_type AND r.rn = l.rn),
single AS (SELECT f.deployment_code, f.device_type, f.file_id AS single_file
           FROM files f JOIN cnt c ON c.deployment_code = f.deployment_code AND c.device_type = f.device_type
           WHERE c.n_dev = 1 AND c.n_file = 1)
SELECT d.deployment_code, d.device_code, d.sensor_dataset_code,
       CASE WHEN c.n_dev <> c.n_file THEN NULL
            WHEN c.n_dev = 1 THEN sg.single_file
            ELSE coalesce(s.serial_file, p.pos_file) END AS file_id,
       CASE WHEN c.n_dev <> c.n_file
            THEN 'devices ' || CAST(c.n_dev AS VARCHAR) || ' files ' || CAST(c.n_file AS VARCHAR)
            WHEN c.n_dev > 1 AND s.serial_file IS NULL THEN 'paired by position' END AS note
FROM d
JOIN cnt c ON c.deployment_code = d.deployment_code AND c.device_type = d.device_type
LEFT JOIN sure s ON s.deployment_code = d.deployment_code AND s.device_type = d.device_type
                AND s.device_code = d.device_code
LEFT JOIN pos p ON p.deployment_code = d.deployment_code AND p.device_type = d.device_type
               AND p.device_code = d.device_code
LEFT JOIN single sg ON sg.deployment_code = d.deployment_code AND sg.device_type = d.device_type
"""


RESOLVE_DEVICE_CODES_SQL = r"""
WITH items AS (SELECT deployment_code, device_code, CASE WHEN regexp_matches(deployment_code, '^[A-Z]+_') THEN regexp_extract(deployment_code, '^([A-Z]+)_', 1) ELSE deployment_code END AS organization_code
               FROM (""" + DEVICE_ROSTER_SQL + r""") WHERE source = 'sheet'),
per_code AS (SELECT device_code, count(*) AS n, min(organization_code) AS owner
             FROM stored_devices GROUP BY device_code)
SELECT i.deployment_code, i.device_code,
       CASE WHEN EXISTS (SELECT 1 FROM stored_devices s WHERE s.organization_code = i.organization_code
                         AND s.device_code = i.device_code) THEN 'known'
            WHEN coalesce(p.n, 0) = 0 THEN 'unknown'
            WHEN p.n = 1 THEN 'replaced' ELSE 'ambiguous' END AS outcome,
       CASE WHEN NOT EXISTS (SELECT 1 FROM stored_devices s WHERE s.organization_code = i.organization_code
                             AND s.device_code = i.device_code) AND p.n = 1
            THEN p.owner || ':' || i.device_code ELSE i.device_code END AS resolved_code
FROM items i LEFT JOIN per_code p ON p.device_code = i.device_code
"""

KNOWN_DEVICE_KEYS_SQL = r"""
SELECT organization_code, device_code FROM stored_devices
UNION
SELECT CASE WHEN regexp_matches(deployment_code, '^[A-Z]+_') THEN regexp_extract(deployment_code, '^([A-Z]+)_', 1) ELSE deployment_code END, device_code FROM (""" + DEVICE_ROSTER_SQL + r""") WHERE source = 'sheet'
"""

STORED_PLUS_PENDING_DEVICES_SQL = r"""
SELECT organization_code, device_code, 'stored' AS source FROM stored_devices
UNION ALL
SELECT CASE WHEN regexp_matches(first_code, '^[A-Z]+_') THEN regexp_extract(first_code, '^([A-Z]+)_', 1) ELSE first_code END, device_code, 'sheet'
FROM (SELECT device_code, min(deployment_code) AS first_code FROM (""" + DEVICE_ROSTER_SQL + r""")
      WHERE source = 'sheet' AND device_code NOT IN (SELECT device_code FROM stored_devices)
      GROUP BY device_code)
"""

DATASET_COVERAGE_REPORT_SQL = r"""
WITH cand AS (SELECT DISTINCT deployment_code, sensor_dataset_code FROM (""" + MATCH_LOGGER_FILES_SQL + r""")
              WHERE file_id IS NOT NULL),
stored AS (SELECT DISTINCT d.deployment_code, s.sensor_dataset_code
           FROM stored_datasets s JOIN stored_deployments d ON d.id = s.deployment_id)
SELECT 'not_reproduced' AS direction, * FROM (SELECT * FROM stored EXCEPT SELECT * FROM cand)
UNION ALL
SELECT 'not_stored', * FROM (SELECT * FROM cand EXCEPT SELECT * FROM stored)
"""

DATASET_COMPLETENESS_COUNTS_SQL = r"""
SELECT deployment_code IN (SELECT deployment_code FROM stored_deployments) AS deployment_stored,
       file_id IS NOT NULL AS has_file, count(*) AS n
FROM (""" + MATCH_LOGGER_FILES_SQL + r""")
GROUP BY 1, 2
"""


def roster(harmonized: DataFrame, stored_deployments: DataFrame, stored_devices: DataFrame) -> DataFrame:
    """Expected temperature devices per harmonised deployment code.

    Stored deployments contribute their linked devices (source ``stored``); others the devices
    named on their field-log rows (source ``sheet``). Only temperature-capable types are kept; a
    deployment marked lost that has a SOUNDTRAP loses all its devices. Types with several devices
    on one deployment get their dataset codes numbered in device-code order.
    """
    codes = harmonized.where(F.col("deployment_code").isNotNull()).select("deployment_code").distinct()
    stored = stored_deployments.select("deployment_code", "device_ids").join(codes, "deployment_code", "left_semi")
    from_store = (stored.select("deployment_code", F.explode("device_ids").alias("device_id"))
                  .join(stored_devices.select(F.col("id").alias("device_id"), "device_code"), "device_id")
                  .select("deployment_code", "device_code", F.lit("stored").alias("source")))
    sheet_rows = harmonized.where(F.col("deployment_code").isNotNull()) \
        .join(stored_deployments.select("deployment_code"), "deployment_code", "left_anti")
    items = F.concat(
        F.coalesce(F.transform(recorder_serials("recorder_serial"), lambda s: F.concat(F.lit("SOUNDTRAP-"), s)),
                   F.array().cast("array<string>")),
        F.array(device_code("FPOD", "fpod_serial"), device_code("VEMCO", "release_serial"),
                device_code("HOBO", "logger_serial"), device_code("CTD", "ctd_serial")))
    from_sheet = sheet_rows.select("deployment_code", F.explode(items).alias("device_code")) \
        .where(F.col("device_code").isNotNull()).withColumn("source", F.lit("sheet"))
    devices = from_store.unionByName(from_sheet).withColumn("device_type", device_type("device_code"))

    lost = harmonized.where("lost").select("deployment_code").distinct()
    has_st = devices.where(F.col("device_type") == "SOUNDTRAP").select("deployment_code").distinct()
    dropped = lost.join(has_st, "deployment_code")
    devices = (devices.join(dropped, "deployment_code", "left_anti")
               .where(F.col("device_type").isin(*TEMPERATURE_DEVICE_TYPES))
               .dropDuplicates(["deployment_code", "device_code"]))
    w = Window.partitionBy("deployment_code", "device_type")
    n = F.count(F.lit(1)).over(w)
    rn = F.row_number().over(w.orderBy("device_code"))
    return devices.withColumn("sensor_dataset_code", F.when(n > 1, F.concat(dataset_code("device_type"), rn.cast("string")))
                              .otherwise(dataset_code("device_type"))) \
        .select("deployment_code", "device_code", "device_type", "sensor_dataset_code", "source")


def load_roster(spark: SparkSession, root: str) -> DataFrame:
    """The roster, written once to the checkpoint folder: it is device-sized and feeds several
    branches of each job, which would otherwise each recompute its joins."""
    return materialize(roster(load_harmonized(spark, root), read_table(spark, root, "stored_deployments"),
                              read_table(spark, root, "stored_devices")), "roster")


def device_roster(spark: SparkSession, root: str) -> DataFrame:
    """Every device per deployment expected to yield a temperature series, with its dataset code."""
    return load_roster(spark, root)


def load_matches(spark: SparkSession, root: str) -> DataFrame:
    trimmed = load_catalogue(spark, root).where("filtered")
    return materialize(match_files(load_roster(spark, root), trimmed), "matches")


def match_logger_files(spark: SparkSession, root: str) -> DataFrame:
    """Each roster device with its trimmed logger file, and a note where the pairing is unsure."""
    return load_matches(spark, root).select("deployment_code", "device_code", "sensor_dataset_code", "file_id", "note")


def audit(roster_df: DataFrame, harmonized: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Roster devices with their deployment's status, lost flag and candidate files."""
    first = first_harmonized_per_code(harmonized).select("deployment_code", "status", "lost")
    devs = roster_df.select("deployment_code", "device_code", bare_serial("device_code").alias("__serial"))
    hits = substring_hits(catalogue.select("deployment_code", "file_id", "file_name", "filtered"), "file_name",
                          devs, "__serial", ["deployment_code"])
    counts = hits.groupBy("deployment_code", "device_code").agg(
        F.count_distinct("file_id").alias("n_files"),
        F.count_distinct(F.when(F.col("filtered"), F.col("file_id"))).alias("n_filtered"))
    return (roster_df.select("deployment_code", "device_code")
            .join(first, "deployment_code", "left")
            .join(counts, ["deployment_code", "device_code"], "left")
            .fillna(0, ["n_files", "n_filtered"]))


def device_audit(spark: SparkSession, root: str) -> DataFrame:
    """Each deployment's expected devices with status, lost flag and counts of candidate logger files."""
    return audit(load_roster(spark, root), load_harmonized(spark, root), load_catalogue(spark, root))


def device_type_of_code(spark: SparkSession, root: str) -> DataFrame:
    """Stored devices of temperature-capable types with their dataset code."""
    d = read_table(spark, root, "stored_devices", ["id", "device_code"])
    d = d.withColumn("device_type", device_type("device_code", ctd_anywhere=True))
    return d.where(F.col("device_type").isin(*TEMPERATURE_DEVICE_TYPES)) \
        .withColumn("sensor_dataset_code", dataset_code("device_type"))


def known_device_keys(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (organization, device) keys, stored or pending from the sheets."""
    stored = read_table(spark, root, "stored_devices", ["organization_code", "device_code"])
    pending = load_roster(spark, root).where(F.col("source") == "sheet").select(
        organization_from_code("deployment_code").alias("organization_code"), "device_code")
    return stored.unionByName(pending).distinct()


def stored_plus_pending(stored_devices: DataFrame, roster_df: DataFrame) -> DataFrame:
    stored = stored_devices.select("organization_code", "device_code", F.lit("stored").alias("source"))
    sheet = roster_df.where(F.col("source") == "sheet") \
        .join(stored_devices.select("device_code"), "device_code", "left_anti") \
        .groupBy("device_code").agg(F.min("deployment_code").alias("__dep")) \
        .select(organization_from_code("__dep").alias("organization_code"), "device_code",
                F.lit("sheet").alias("source"))
    return stored.unionByName(sheet)


def stored_plus_pending_devices(spark: SparkSession, root: str) -> DataFrame:
    """All stored devices plus sheet devices whose code is not stored, tagged by source."""
    return stored_plus_pending(read_table(spark, root, "stored_devices"), load_roster(spark, root))


def resolve_codes(items: DataFrame, stored_devices: DataFrame) -> DataFrame:
    """Check (organization, device_code) items against stored devices.

    ``known`` when stored under the item's organization; otherwise by code alone: no stored row is
    ``unknown``, one is ``replaced`` (rewritten to ``OWNER:code``), several are ``ambiguous``.
    """
    owned = stored_devices.select("organization_code", "device_code").distinct().withColumn("__own", F.lit(True))
    per_code = stored_devices.groupBy("device_code").agg(
        F.count(F.lit(1)).alias("__n"), F.min("organization_code").alias("__owner"))
    out = items.join(owned, ["organization_code", "device_code"], "left").join(per_code, "device_code", "left")
    outcome = (F.when(F.col("__own"), F.lit("known"))
               .when(F.coalesce(F.col("__n"), F.lit(0)) == 0, F.lit("unknown"))
               .when(F.col("__n") == 1, F.lit("replaced"))
               .otherwise(F.lit("ambiguous")))
    return out.withColumn("outcome", outcome).withColumn(
        "resolved_code", F.when(F.col("outcome") == "replaced",
                                F.concat(F.col("__owner"), F.lit(":"), F.col("device_code")))
        .otherwise(F.col("device_code"))).drop("__own", "__n", "__owner")


def resolve_device_codes(spark: SparkSession, root: str) -> DataFrame:
    """Each sheet device code checked against stored devices under its organization; codes owned by one
    other organization are rewritten.
    """
    items = load_roster(spark, root).where(F.col("source") == "sheet").select(
        "deployment_code", "device_code", organization_from_code("deployment_code").alias("organization_code"))
    return resolve_codes(items, read_table(spark, root, "stored_devices")) \
        .select("deployment_code", "device_code", "outcome", "resolved_code")


def missing_dataset_warnings(matches: DataFrame) -> DataFrame:
    """One ledger row per expected dataset with no logger file."""
    miss = matches.where(F.col("file_id").isNull())
    return ledger_rows(miss, deployment=F.col("deployment_code"), row=None, table="sensor_datasets",
                       type="Missing Temperature Dataset",
                       message=F.concat(F.lit("No logger file for "), F.col("device_code"), F.lit(" ("),
                                        F.col("sensor_dataset_code"), F.lit(")"),
                                        F.when(F.col("note").isNotNull(), F.concat(F.lit(": "), F.col("note")))
                                        .otherwise(F.lit(""))))


def missing_temperature_datasets(spark: SparkSession, root: str) -> DataFrame:
    """A warning for every expected temperature dataset with no logger file; such datasets stay out of the
    submission.
    """
    return missing_dataset_warnings(load_matches(spark, root))


def stored_dataset_pairs(spark: SparkSession, root: str) -> DataFrame:
    ds = read_table(spark, root, "stored_datasets", ["deployment_id", "sensor_dataset_code"])
    dep = read_table(spark, root, "stored_deployments", ["id", "deployment_code"])
    return ds.join(dep, ds["deployment_id"] == dep["id"]).select("deployment_code", "sensor_dataset_code")


def dataset_coverage_report(spark: SparkSession, root: str) -> DataFrame:
    """Stored datasets not reproduced by the candidates, and candidates not yet stored."""
    cand = load_matches(spark, root).where(F.col("file_id").isNotNull()) \
        .select("deployment_code", "sensor_dataset_code").distinct()
    stored = stored_dataset_pairs(spark, root).distinct()
    keys = ["deployment_code", "sensor_dataset_code"]
    return (stored.join(cand, keys, "left_anti").select(F.lit("not_reproduced").alias("direction"), *keys)
            .unionByName(cand.join(stored, keys, "left_anti").select(F.lit("not_stored").alias("direction"), *keys)))


def dataset_completeness_counts(spark: SparkSession, root: str) -> DataFrame:
    """Expected datasets cross-counted by stored deployment and found file."""
    m = load_matches(spark, root)
    stored = read_table(spark, root, "stored_deployments", ["deployment_code"]).distinct() \
        .withColumn("__s", F.lit(True))
    m = m.join(stored, "deployment_code", "left")
    return m.groupBy(F.coalesce(F.col("__s"), F.lit(False)).alias("deployment_stored"),
                     F.col("file_id").isNotNull().alias("has_file")).agg(F.count(F.lit(1)).alias("n"))


def series_values(readings: DataFrame, catalogue: DataFrame, files: DataFrame,
                  matches: DataFrame, dedupe: bool = True) -> tuple[DataFrame, DataFrame]:
    """Parse, calibrate and resample the readings of matched files into the long series table.

    ``matches``: deployment_code, device_code, sensor_dataset_code, file_id. Files whose header
    names no temperature column are skipped with a warning. Repeated readings count once. FPOD
    readings become hourly means (an hour with a bad value is null; unparsed times form one null
    hour); other types keep one row per reading with a parsed time. Without ``dedupe`` the readings
    must hold no repeats. Returns (values, warnings).
    """
    m = matches.where(F.col("file_id").isNotNull()) \
        .select("deployment_code", "device_code", "sensor_dataset_code", "file_id")
    info = materialize(m.join(catalogue.select("file_id", "logger_type", "file_name"), "file_id")
                       .join(files.select("file_id", "header_line"), "file_id"), "matched-files")
    usable = info.where(ser.header_has_value_column(F.col("header_line")))
    skipped = info.where(~ser.header_has_value_column(F.col("header_line")))
    warnings = ledger_rows(skipped, deployment=F.col("deployment_code"), row=None, table="sensor_values",
                           type="Missing Value Column",
                           message=F.concat(F.lit("No temperature column in "), F.col("file_name")))
    parsed, _ = ser.parse_with_election(readings, usable.select("file_id", "logger_type"), dedupe)
    parsed = parsed.withColumn("value", ser.calibrate(F.col("value"), F.col("logger_type")))
    hourly = ser.hourly_mean(parsed.where(F.col("logger_type") == "FPOD"), ["file_id"]) \
        .select("file_id", F.col("hour_start").alias("sensor_value_datetime"),
                F.col("mean_value").alias("sensor_value_value"))
    single = parsed.where((F.col("logger_type") != "FPOD") & F.col("reading_time").isNotNull()) \
        .select("file_id", F.col("reading_time").alias("sensor_value_datetime"),
                F.col("value").alias("sensor_value_value"))
    values = ser.with_file_facts(hourly.unionByName(single), usable.select("file_id", "deployment_code", "device_code",
                                                                           "sensor_dataset_code"))
    return values.select("deployment_code", "device_code", "sensor_dataset_code", "sensor_value_datetime",
                         "sensor_value_value", "file_id"), warnings


def load_series(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return series_values(load_readings(spark, root), load_catalogue(spark, root),
                         read_table(spark, root, "logger_files", ["file_id", "header_line"]),
                         load_matches(spark, root))


def sensor_values_series(spark: SparkSession, root: str) -> DataFrame:
    """The long temperature series of every matched logger file; files without a value column are warned about."""
    values, warnings = load_series(spark, root)
    write_submission({"warnings": warnings}, output_dir(spark, "sensor_values_series"))
    return values.drop("file_id")


def backfill(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Series-only submission: datasets with a file on stored deployments, minus stored datasets.

    Returns (datasets with value counts and time range, values, warnings). The values are written
    once to the checkpoint folder and reused by the counts and the CSV sink.
    """
    matches = load_matches(spark, root).where(F.col("file_id").isNotNull())
    dep = read_table(spark, root, "stored_deployments", ["id", "organization_code", "deployment_code"])
    ds = read_table(spark, root, "stored_datasets", ["deployment_id", "sensor_dataset_code", "organization_code"]) \
        .withColumnRenamed("sensor_dataset_code", "__ds_code").withColumnRenamed("organization_code", "__ds_org")
    cand = matches.join(dep.select("deployment_code"), "deployment_code", "left_semi") \
        .select("deployment_code", "device_code", "sensor_dataset_code", "file_id")
    twins = cand.join(dep, "deployment_code")
    stored = twins.join(ds, (F.col("id") == F.col("deployment_id")) & (F.col("sensor_dataset_code") == F.col("__ds_code"))
                        & (F.col("organization_code") == F.col("__ds_org")), "left_semi") \
        .select("deployment_code", "device_code").distinct()
    org = twins.groupBy("deployment_code", "device_code").agg(
        F.min_by("organization_code", "id").alias("organization_code"))
    keep = materialize(cand.join(stored, ["deployment_code", "device_code"], "left_anti")
                       .join(org, ["deployment_code", "device_code"]), "backfill-datasets")
    values, warnings = series_values(load_readings(spark, root), load_catalogue(spark, root),
                                     read_table(spark, root, "logger_files", ["file_id", "header_line"]),
                                     keep.select("deployment_code", "device_code", "sensor_dataset_code", "file_id"))
    values = materialize(ser.with_file_facts(values, keep.select("file_id", "organization_code")), "backfill-values")
    stats = values.groupBy("deployment_code", "device_code").agg(
        F.count(F.lit(1)).alias("n_values"), F.min("sensor_value_datetime").alias("first_value_at"),
        F.max("sensor_value_datetime").alias("last_value_at"))
    datasets = keep.join(stats, ["deployment_code", "device_code"], "left").fillna(0, ["n_values"]) \
        .select("deployment_code", "device_code", "sensor_dataset_code", "organization_code", "n_values",
                "first_value_at", "last_value_at")
    return datasets, values, warnings


def backfill_series(spark: SparkSession, root: str) -> DataFrame:
    """Build and write a series-only submission (datasets, values and warnings as headered CSV);
    returns the datasets with their value counts and time ranges."""
    datasets, values, warnings = backfill(spark, root)
    folder = output_dir(spark, "backfill_series")
    write_submission({"sensor_datasets": datasets.select("organization_code", "deployment_code", "sensor_dataset_code",
                                                         F.col("device_code").alias("sensor_dataset_device_code")),
                      "warnings": warnings}, folder)
    write_csv_table(values.drop("file_id"), f"{folder}/sensor_values")
    return datasets


__all__ = ["roster", "audit", "resolve_codes", "series_values", "union_ledgers"]
