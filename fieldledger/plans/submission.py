"""Submission bundle jobs: assemble deployments, recordings and intervals from the sheets; validate
and reconcile them against the contract and the stored snapshot; write the submission folder.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.codes import organization_from_code, project_from_code, site_from_code
from ..functions.text import is_blank, split_items
from ..functions.times import to_iso, year_first_instant
from ..operators import relational as rel
from ..operators.columns import apply_overrides
from ..operators.ledger import TABLE_WIDE, ledger_rows, union_ledgers
from ..operators.validate import (check_columns, row_rules_ledger, scrub_utf8, summarize_warnings,
                                  timezone_invalid)
from ..session import materialize, output_dir
from ..sources.sinks import read_submission_counts, write_submission
from ..sources.tables import read_table
from . import analyses as an
from .bundles import (RECORDING_HEADERS, link_ledger, load_reconciled, load_unknown_links, publish, recording_changes,
                      recordings_with_serials, submission_deployments, submission_intervals)
from .contract import CONTRACT, TABLE_KEYS, WAIVED_WHEN_LOST, conform
from .devices import resolve_codes
from .fieldlog import combine_comments, device_codes_of_row, first_harmonized_per_code, harmonize
from .kept_values import change_ledger, kept_deployments, load_stored_deployments
from .qa import (COMPROMISED_HEADER, INTERVAL_SHEET, canonical_header, harmonize_sheets, interval_rows,
                 load_cells, numbered_recordings)
from .windows import companions, parse_windows

AS_OF = "2025-01-01 00:00:00"
TIME_COLS = {"deployments": [("deployment_datetime", "recovery_datetime")],
             "recordings": [("recording_start_datetime", "recording_end_datetime"),
                            ("recording_usable_start_datetime", "recording_usable_end_datetime")],
             "recording_intervals": [("recording_interval_start_datetime", "recording_interval_end_datetime")]}


def build_bundle(field_log: DataFrame, cells: DataFrame, windows: DataFrame | None = None) -> dict[str, DataFrame]:
    """Deployments, recordings and recording intervals from the field log, the QA workbook and
    the usable-window sheet. Recording times stay text so invalid values can be reported."""
    h = harmonize(field_log)
    first = first_harmonized_per_code(h)
    extras = device_codes_of_row(field_log).join(combine_comments(field_log), "row_id") \
        .join(field_log.select("row_id", F.trim("vessel").alias("deployment_vessel")), "row_id")
    deployments = first.join(extras, "row_id", "left").select(
        organization_from_code("deployment_code").alias("organization_code"), "deployment_code",
        project_from_code("deployment_code").alias("project_code"), site_from_code("deployment_code").alias("site_code"),
        F.col("device_codes").alias("deployment_device_codes"), F.col("water_depth_m").alias("deployment_water_depth_m"),
        "deployment_datetime", F.col("latitude").alias("deployment_latitude"),
        F.col("longitude").alias("deployment_longitude"), "deployment_vessel",
        F.col("comments").alias("deployment_comments"), "recovery_datetime", "row_id")

    qa, _ = harmonize_sheets(cells)
    codes = numbered_recordings(cells).select("workbook", "sheet_name", "row_no", "recording_code")
    qa = qa.join(codes, ["workbook", "sheet_name", "row_no"], "left")
    recordings = qa.select(
        organization_from_code("deployment_code").alias("organization_code"), "deployment_code", "recording_code",
        F.when(F.col("st_serial_number").isNotNull() & (F.col("st_serial_number") != ""),
               F.concat(F.lit("SOUNDTRAP-"), F.col("st_serial_number"))).alias("recording_device_codes"),
        "recording_start_datetime", "recording_end_datetime", "recording_duration_secs", "recording_interval_secs",
        "recording_sample_rate_khz", F.col("recording_bit_depth").cast("long").alias("recording_bit_depth"),
        "recording_channel", F.col("recording_n_channels").cast("long").alias("recording_n_channels"),
        "recording_timezone", "recording_usable_start_datetime", "recording_usable_end_datetime",
        "recording_quality_code", "recording_device_lost", "recording_comments",
        F.concat_ws(":", "sheet_name", F.col("row_no").cast("string")).alias("row_id"))
    if windows is not None:
        fpod = companions(h, parse_windows(windows))
        fpod = fpod.select(organization_from_code("deployment_code").alias("organization_code"), "*",
                           F.concat_ws(":", F.lit("usable_windows"), F.col("deployment_code")).alias("row_id"))
        iso = ["recording_start_datetime", "recording_end_datetime", "recording_usable_start_datetime",
               "recording_usable_end_datetime"]
        fpod = fpod.select(*[F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss'Z'").alias(c) if c in iso else F.col(c)
                             for c in fpod.columns])
        recordings = rel.union_all([recordings, fpod]).dropDuplicates(["deployment_code", "recording_device_codes",
                                                                       "recording_code"])
    intervals = submission_intervals(interval_rows(cells), recordings_with_serials(cells)).withColumn(
        "row_id", F.concat_ws(":", F.lit("intervals"), F.col("row_no").cast("string")))
    return {"deployments": deployments, "recordings": recordings, "recording_intervals": intervals}


def load_bundle(spark: SparkSession, root: str, with_windows: bool = False) -> dict[str, DataFrame]:
    windows = read_table(spark, root, "usable_windows") if with_windows else None
    return build_bundle(read_table(spark, root, "field_log"), read_table(spark, root, "qa_cells"), windows)


def contract_ledger(spark: SparkSession, bundle: dict[str, DataFrame], keep_extra: bool = False,
                    archive: bool = True) -> DataFrame:
    """Missing mandatory, missing archive-profile and (if kept) extra columns of each table."""
    parts = []
    for table, df in bundle.items():
        if table not in CONTRACT:
            continue
        cols = [c for c in df.columns if c != "row_id"]
        spec = CONTRACT[table]
        parts.append(check_columns(spark, table, cols, [c.name for c in spec if c.required],
                                   [c.name for c in spec if c.archive] if archive else None,
                                   [c.name for c in spec], keep_extra))
    return union_ledgers(spark, parts)


def row_ledger(table: str, df: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """All row rules of one table in a single pass: mandatory values, time text, future starts,
    start after end, coordinates and (recordings) the timezone form."""
    spec = {c.name: c for c in CONTRACT[table]}
    present_cols = set(df.columns)
    lost = F.coalesce(F.col("recording_device_lost"), F.lit(False)) if "recording_device_lost" in present_cols else F.lit(False)
    unusable = F.upper(F.coalesce(F.col("recording_quality_code"), F.lit(""))) == "UNUSABLE" \
        if "recording_quality_code" in present_cols else F.lit(False)
    rules = []
    for name, c in spec.items():
        if not c.required or name not in present_cols:
            continue
        missing = is_blank(F.col(name).cast("string"))
        if table == "recordings" and name in WAIVED_WHEN_LOST:
            missing = missing & ~lost & ~unusable
        rules.append(("NA in Mandatory Field", missing, F.lit(f"{name} is empty")))
    if table == "recordings" and "recording_timezone" in present_cols:
        rules.append(("Invalid Timezone", timezone_invalid(F.col("recording_timezone")),
                      F.concat(F.lit("Timezone "), F.coalesce(F.col("recording_timezone"), F.lit("NA")))))

    def instant(c):
        dt = dict((f.name, f.dataType) for f in df.schema.fields)[c]
        return F.col(c) if dt.typeName() == "timestamp" else year_first_instant(c)

    for start, end in TIME_COLS.get(table, []):
        for c in (start, end):
            if c in present_cols and dict((f.name, f.dataType.typeName()) for f in df.schema.fields)[c] == "string":
                bad = ~is_blank(c) & year_first_instant(c).isNull()
                rules.append(("Invalid Time", bad, F.concat(F.lit(f"{c}: "), F.col(c))))
        if start in present_cols:
            rules.append(("Start Time in Future", F.coalesce(instant(start) > F.lit(as_of).cast("timestamp"), F.lit(False)),
                          F.concat(F.lit(f"{start} after {as_of}"))))
        if start in present_cols and end in present_cols:
            rules.append(("Start After End", F.coalesce(instant(start) > instant(end), F.lit(False)),
                          F.lit(f"{start} is later than {end}")))
    for col in [c for c in df.columns if "latitude" in c]:
        rules.append(("Latitude Out of Bounds", F.coalesce(F.abs(F.col(col)) > 90, F.lit(False)),
                      F.concat(F.lit(f"{col} = "), F.col(col).cast("string"))))
    for col in [c for c in df.columns if "longitude" in c]:
        rules.append(("Longitude Out of Bounds", F.coalesce(F.abs(F.col(col)) > 180, F.lit(False)),
                      F.concat(F.lit(f"{col} = "), F.col(col).cast("string"))))
    return row_rules_ledger(df, table, "deployment_code", "row_id", rules)


def duplicate_ledger(table: str, df: DataFrame) -> DataFrame:
    """One warning per repeated table key, at its lowest source row."""
    key = TABLE_KEYS[table]
    dup = df.groupBy(*key).agg(F.count(F.lit(1)).alias("__n"), F.min("row_id").alias("__row")).where("__n > 1")
    return ledger_rows(dup, deployment=F.col("deployment_code"), row=F.col("__row"), table=table,
                       type=F.lit("Duplicated " + ", ".join(key)),
                       message=F.concat(F.lit("Key on "), F.col("__n").cast("string"), F.lit(" rows")))


def snapshot_ledger(spark: SparkSession, root: str, bundle: dict[str, DataFrame]) -> DataFrame:
    """Findings that need the stored snapshot: rows already stored, unknown organizations and
    device codes, and stored values the submission would change."""
    parts = []
    stored = read_table(spark, root, "stored_deployments", ["organization_code", "deployment_code"])
    dep = rel.mark_new(bundle["deployments"], stored, ["organization_code", "deployment_code"])
    counts = dep.groupBy().agg(F.count_if(~F.col("is_new")).alias("n_old"), F.count(F.lit(1)).alias("n"))
    parts.append(ledger_rows(counts, deployment=TABLE_WIDE, row=None, table="deployments", type="Already in Database",
                             message=F.format_string("%d of %d deployments are already stored", "n_old", "n")))
    vocab = read_table(spark, root, "vocabulary", ["table_name", "code"]).where(F.col("table_name") == "organizations") \
        .select(F.col("code").alias("organization_code"))
    known = vocab.unionByName(read_table(spark, root, "stored_deployments", ["organization_code"])).distinct()
    used = rel.union_all([df.select("organization_code") for df in bundle.values()]) \
        .where(F.col("organization_code").isNotNull()).distinct()
    new_orgs = rel.capped_examples(used.join(known, "organization_code", "left_anti").withColumn("__k", F.lit(1)),
                                   "__k", "organization_code")
    parts.append(ledger_rows(new_orgs, deployment=TABLE_WIDE, row=None, table="deployments",
                             type="New 'organization_code'",
                             message=F.concat(F.col("examples"), F.when(F.col("n_more") > 0, F.format_string(
                                 " and %d more", "n_more")).otherwise(F.lit("")))))
    items = bundle["deployments"].select("organization_code", "deployment_code", "row_id",
                                         F.explode(split_items("deployment_device_codes", ",", trim_items=True))
                                         .alias("device_code"))
    resolved = resolve_codes(items, read_table(spark, root, "stored_devices")).where(F.col("outcome") != "known")
    parts.append(ledger_rows(resolved, deployment=F.col("deployment_code"), row=F.col("row_id"), table="deployments",
                             type=F.concat(F.lit("Device Code "), F.initcap("outcome")),
                             message=F.concat(F.col("device_code"), F.lit(" -> "), F.col("resolved_code"))))
    kept = kept_deployments(bundle["deployments"], load_stored_deployments(spark, root))
    parts.append(change_ledger(kept, "deployments", "deployment_code"))
    return union_ledgers(spark, parts)


def check(spark: SparkSession, root: str, bundle: dict[str, DataFrame], with_snapshot: bool = True) -> DataFrame:
    """The full validate-and-reconcile pass over a bundle; returns the warnings ledger."""
    parts = [contract_ledger(spark, bundle)]
    for table, df in bundle.items():
        parts.append(row_ledger(table, df))
        parts.append(duplicate_ledger(table, df))
    if with_snapshot:
        parts.append(snapshot_ledger(spark, root, bundle))
    return union_ledgers(spark, parts)


def refilled_recordings(recordings: DataFrame, reconciled: DataFrame, keep_time_text: bool = False) -> DataFrame:
    """Recordings with the reconciled values, which hold the stored ones where the submission is blank.

    With ``keep_time_text`` times are text: as submitted, even if invalid, and where blank the stored time.
    """
    keys = ["deployment_code", "recording_code"]
    values = reconciled.select(*keys, *[F.col(c).alias(f"__{c}") for c in RECORDING_HEADERS])
    own = conform(recordings, "recordings", keep_time_text=keep_time_text).join(values, keys, "left")
    filled = {c: F.coalesce(F.when(~is_blank(c), F.col(c)), to_iso(f"__{c}")) if keep_time_text and c.endswith("_datetime")
              else F.coalesce(f"__{c}", c) for c in RECORDING_HEADERS}
    return conform(own.withColumns(filled), "recordings", keep_time_text=keep_time_text)


def check_submission(spark: SparkSession, root: str) -> DataFrame:
    """Validate the bundle built from the sheets and reconcile it with what is stored.

    Writes the typed tables beside the warnings ledger, with stored values of deployments and recordings filled in
    where the submission is blank; returns the ledger.
    """
    bundle = {k: materialize(v, f"bundle-{k}") for k, v in load_bundle(spark, root).items()}
    reconciled = load_reconciled(spark, root)
    ledger = materialize(union_ledgers(spark, [
        check(spark, root, bundle), recording_changes(reconciled),
        link_ledger(load_unknown_links(spark, root, with_datasets=False))]), "ledger")
    publish(spark, "check_submission", {
        "deployments": conform(kept_deployments(bundle["deployments"], load_stored_deployments(spark, root)), "deployments"),
        "recordings": refilled_recordings(bundle["recordings"], reconciled),
        "recording_intervals": conform(bundle["recording_intervals"], "recording_intervals"), "warnings": ledger})
    return ledger


def assemble(cells: DataFrame, field_log: DataFrame, windows: DataFrame,
             patches: Mapping[str, DataFrame] | None = None) -> dict[str, DataFrame]:
    """The three metadata tables of every deployment marked ready, in contract order.

    ``patches`` holds cell corrections by table name, keyed by deployment_code for deployments and by
    recording_code for the others (see ``apply_overrides``).
    """
    deployments = submission_deployments(cells, field_log)
    ready = deployments.select("deployment_code")
    recordings = build_bundle(field_log, cells, windows)["recordings"]
    intervals = submission_intervals(interval_rows(cells), recordings_with_serials(cells))
    tables = {"deployments": deployments, "recordings": recordings.join(ready, "deployment_code", "left_semi"),
              "recording_intervals": intervals.join(ready, "deployment_code", "left_semi")}
    tables = {name: conform(df, name, keep_time_text=name != "deployments") for name, df in tables.items()}
    for name, patch in (patches or {}).items():
        tables[name] = apply_overrides(tables[name], patch, "deployment_code" if name == "deployments" else "recording_code")
    return tables


def assemble_submission_metadata(spark: SparkSession, root: str) -> DataFrame:
    """Assemble and write the deployments, recordings and recording intervals of a submission.

    Returns one row per row of each table, with its codes, times and whether its deployment or recording is new.
    """
    tables = {name: materialize(df, f"assembled-{name}") for name, df in assemble(
        load_cells(spark, root), read_table(spark, root, "field_log"), read_table(spark, root, "usable_windows")).items()}
    publish(spark, "assemble_submission_metadata", tables)
    deployments = read_table(spark, root, "stored_deployments", ["id", "organization_code", "deployment_code"])
    recordings = (read_table(spark, root, "stored_recordings", ["deployment_id", "organization_code", "recording_code"])
                  .join(deployments.select(F.col("id").alias("deployment_id"), "deployment_code"), "deployment_id"))
    spans = {"deployments": ("deployment_datetime", "recovery_datetime"),
             "recordings": ("recording_start_datetime", "recording_end_datetime"),
             "recording_intervals": ("recording_interval_start_datetime", "recording_interval_end_datetime")}
    parts = []
    for name, (start, end) in spans.items():
        own, stored = (TABLE_KEYS["deployments"], deployments) if name == "deployments" else (TABLE_KEYS["recordings"], recordings)
        df = rel.mark_new(tables[name], stored, own, flag="is_new")
        code = F.lit(None).cast("string") if name == "deployments" else F.col("recording_code")
        times = [(to_iso(c) if name == "deployments" else F.col(c)).alias(alias) for c, alias in ((start, "start_time"), (end, "end_time"))]
        parts.append(df.select(F.lit(name).alias("table_name"), "organization_code", "deployment_code",
                               code.alias("recording_code"), *times, "is_new"))
    return rel.union_all(parts)


def sheet_column_ledger(cells: DataFrame) -> DataFrame:
    """Per year sheet: the mandatory and archive columns that its headers lack, and headers without a known column."""
    numbered = F.col("header").rlike(COMPROMISED_HEADER)
    headers = cells.where((F.col("sheet_name") != INTERVAL_SHEET) & F.col("header").isNotNull() & ~numbered) \
        .select("workbook", "sheet_name", "header").distinct().withColumn("column", canonical_header(F.col("header")))
    sheets = headers.groupBy("workbook", "sheet_name").agg(
        F.collect_set("column").alias("known"), F.collect_set(F.when(F.col("column").isNull(), F.col("header"))).alias("extra"))
    spec = [c for c in CONTRACT["recordings"] if c.name not in ("organization_code", "recording_code")]
    wanted = {"Missing Columns": [c.name for c in spec if c.required],
              "Missing NCEI Columns": [c.name for c in spec if c.archive and not c.required]}
    found = [F.struct(F.lit(kind).alias("type"), F.array_except(F.array(*map(F.lit, names)), "known").alias("columns"))
             for kind, names in wanted.items()]
    found.append(F.struct(F.lit("Extra Columns").alias("type"), F.array_sort("extra").alias("columns")))
    rows = sheets.select("workbook", "sheet_name", F.inline(F.array(*found))).where(F.size("columns") > 0)
    return ledger_rows(rows, deployment=TABLE_WIDE, row=F.concat_ws(":", "workbook", "sheet_name"), table="recordings",
                       type=F.col("type"), message=F.array_join("columns", ", "))


def contract_column_checks(spark: SparkSession, root: str) -> DataFrame:
    """Column findings against the contract: of each landed QA sheet, and of each table built from the sheets."""
    return union_ledgers(spark, [sheet_column_ledger(load_cells(spark, root)),
                                 contract_ledger(spark, load_bundle(spark, root), keep_extra=True)])


def write_submission_folder(spark: SparkSession, root: str) -> DataFrame:
    """Write each conformed bundle table and the warnings ledger as a folder of headered CSV files
    (nulls empty, text scrubbed, stored values where the submission is blank); returns the rows written per table,
    read back from the files."""
    bundle = {k: materialize(v, f"bundle-{k}") for k, v in load_bundle(spark, root).items()}
    ledger = check(spark, root, bundle)
    bundle["deployments"] = kept_deployments(bundle["deployments"], load_stored_deployments(spark, root))
    out = {k: conform(scrub_utf8(v), k, keep_time_text=(k != "deployments")) for k, v in bundle.items()}
    out["recordings"] = refilled_recordings(scrub_utf8(bundle["recordings"]), scrub_utf8(load_reconciled(spark, root)),
                                            keep_time_text=True)
    out["warnings"] = ledger
    folder = output_dir(spark, "submission")
    return read_submission_counts(spark, write_submission(out, folder))


def warning_summary(spark: SparkSession, root: str) -> DataFrame:
    """Counts, types and deployments of table-wide versus row-level findings over the bundle
    checks and the analysis and detection checks."""
    bundle = load_bundle(spark, root)
    parts = [check(spark, root, bundle, with_snapshot=False)]
    bad_src = an.invalid_analysis_sources(spark, root)
    parts.append(ledger_rows(bad_src, deployment=F.col("deployment_code"), row=None, table="analyses",
                             type="Invalid Sound Source", message=F.col("bad_codes")))
    bad_time = an.invalid_time_text(spark, root)
    parts.append(ledger_rows(bad_time, deployment=F.col("deployment_code"), row=None, table="analyses",
                             type="Invalid Time", message=F.concat(F.col("column_name"), F.lit(": "), F.col("value"))))
    det = an.invalid_detection_rows(spark, root)
    parts.append(ledger_rows(det, deployment=F.col("deployment_code"), row=None, table="detections",
                             type=F.col("type"), message=F.coalesce(F.col("value"), F.lit("NA"))))
    return summarize_warnings(union_ledgers(spark, parts))
