"""Jobs over the QA workbook, landed as one row per non-banner cell.

Year sheets (``YYYY QAQC``) carry their header on row 5 and one recorder per data row; the
``Recording Intervals`` sheet carries its header on row 1. Headers differ between sheets, so rows
are rebuilt by pivoting cells onto canonical column names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import is_blank, is_missing, number_text
from ..functions.times import to_iso
from ..operators import relational as rel
from ..operators.files import substring_hits
from ..operators.ledger import ledger_rows
from ..operators.validate import blank_cell, timezone_invalid
from ..sources.tables import read_table
from .fieldlog import load_harmonized

INTERVAL_SHEET = "Recording Intervals"
YEAR_HEADER_ROW = 5
KEYS = ["workbook", "sheet_name", "row_no"]

# Header text (trimmed, lower-cased, with any " gmt" or " (utc)" ending removed) to canonical name.
HEADER_ALIASES = {
    "deployment code": "deployment_code",
    "soundtrap sn": "st_serial_number",
    "st serial number": "st_serial_number",
    "db status": "db_status",
    "database status": "db_status",
    "deployment date": "deployment_datetime",
    "recovery date": "recovery_datetime",
    "recording start": "recording_start_datetime",
    "recording end": "recording_end_datetime",
    "usable start": "recording_usable_start_datetime",
    "usable end": "recording_usable_end_datetime",
    "duration secs": "recording_duration_secs",
    "duration (s)": "recording_duration_secs",
    "interval secs": "recording_interval_secs",
    "interval (s)": "recording_interval_secs",
    "sr khz": "recording_sample_rate_khz",
    "sample rate (khz)": "recording_sample_rate_khz",
    "bit depth": "recording_bit_depth",
    "n channels": "recording_n_channels",
    "channels": "recording_n_channels",
    "time zone": "recording_timezone",
    "timezone": "recording_timezone",
    "soundfile type 1": "soundfile_type_1",
    "soundfile type 2": "soundfile_type_2",
    "recording quality": "recording_quality_code",
    "quality": "recording_quality_code",
    "lost": "recording_device_lost",
    "device lost?": "recording_device_lost",
    "notes": "recording_comments",
    "comments": "recording_comments",
}
COMPROMISED_HEADER = r"^Compromised Data([0-9]) (Start|End)$"
TIME_COLUMNS = ["deployment_datetime", "recovery_datetime", "recording_start_datetime",
                "recording_end_datetime", "recording_usable_start_datetime", "recording_usable_end_datetime"]
NUMBER_COLUMNS = ["recording_duration_secs", "recording_interval_secs", "recording_sample_rate_khz",
                  "recording_bit_depth", "recording_n_channels"]
TEXT_COLUMNS = ["deployment_code", "st_serial_number", "db_status", "recording_timezone",
                "soundfile_type_1", "soundfile_type_2", "recording_quality_code", "recording_device_lost",
                "recording_comments"]

# Recording settings that must be filled unless the recorder was lost or is unusable.
MANDATORY_SETTING_HEADERS = ["Duration (s)", "Duration secs", "Interval (s)", "Interval secs",
                             "Sample Rate (kHz)", "SR kHz", "Channels", "N Channels", "Timezone",
                             "Time Zone"]
LOST_HEADERS = ["Device Lost?", "Lost"]
QUALITY_HEADERS = ["Quality", "Recording Quality"]


# DuckDB statements of what some of these jobs return, over the landed tables as views.
_QA_RECORDER_ROWS = r"""
SELECT workbook, sheet_name, row_no, split_part(trim(text_value), ' ', 1) AS deployment_code
FROM qa_cells
WHERE sheet_name <> 'Recording Intervals' AND row_no > 5 AND col_no = 1 AND kind = 'text'
  AND text_value IS NOT NULL AND trim(text_value) <> ''
"""

FIRST_QA_ROW_PER_DEPLOYMENT_SQL = r"""
SELECT deployment_code, workbook, sheet_name, row_no,
       count(*) OVER (PARTITION BY deployment_code) AS n_rows
FROM (""" + _QA_RECORDER_ROWS + r""")
QUALIFY row_number() OVER (PARTITION BY deployment_code ORDER BY workbook, sheet_name, row_no) = 1
"""

RECORDING_CODES_NUMBERED_SQL = r"""
SELECT workbook, sheet_name, row_no, deployment_code,
       CASE WHEN count(*) OVER (PARTITION BY deployment_code) > 1
            THEN deployment_code || '_SOUNDTRAP_'
                 || CAST(row_number() OVER (PARTITION BY deployment_code ORDER BY workbook, sheet_name, row_no) AS VARCHAR)
            ELSE deployment_code || '_SOUNDTRAP' END AS recording_code
FROM (""" + _QA_RECORDER_ROWS + r""")
"""

QA_EMBEDDED_SERIALS_SQL = r"""
SELECT workbook, sheet_name, row_no,
       string_split_regex(trim(text_value), ' +')[1] AS deployment_code,
       regexp_replace(string_split_regex(trim(text_value), ' +')[-1], '[()]', '', 'g') AS st_serial_number
FROM qa_cells
WHERE sheet_name <> 'Recording Intervals' AND row_no > 5 AND col_no = 1 AND contains(text_value, '(')
"""

INVALID_TIMEZONES_SQL = r"""
WITH year AS (SELECT * FROM qa_cells WHERE sheet_name <> 'Recording Intervals'),
tz_sheets AS (SELECT DISTINCT workbook, sheet_name FROM year
              WHERE lower(trim(header)) IN ('timezone', 'time zone')),
data_rows AS (SELECT DISTINCT y.workbook, y.sheet_name, y.row_no
              FROM year y JOIN tz_sheets t ON t.workbook = y.workbook AND t.sheet_name = y.sheet_name
              WHERE y.row_no > 5),
tz AS (SELECT workbook, sheet_name, row_no, kind, text_value FROM year
       WHERE row_no > 5 AND lower(trim(header)) IN ('timezone', 'time zone'))
SELECT r.workbook, r.sheet_name, r.row_no, tz.text_value AS value
FROM data_rows r
LEFT JOIN tz ON tz.workbook = r.workbook AND tz.sheet_name = r.sheet_name AND tz.row_no = r.row_no
WHERE tz.kind IS NULL OR tz.kind = 'missing'
   OR NOT coalesce(regexp_matches(trim(tz.text_value), '^UTC[+-]?[0-9:]{0,5}$'), false)
"""


COMPROMISED_INTERVALS_SQL = r"""
WITH c AS (
  SELECT workbook, sheet_name, row_no, kind, time_value,
         CAST(regexp_extract(header, '^Compromised Data([0-9]) (Start|End)$', 1) AS INTEGER) AS n,
         regexp_extract(header, '^Compromised Data([0-9]) (Start|End)$', 2) AS side
  FROM qa_cells
  WHERE sheet_name <> 'Recording Intervals' AND row_no > 5
    AND regexp_matches(header, '^Compromised Data([0-9]) (Start|End)$')
)
SELECT workbook, sheet_name, row_no, n,
       max(CASE WHEN kind = 'datetime' AND side = 'Start' THEN time_value END) AS interval_start,
       max(CASE WHEN kind = 'datetime' AND side = 'End' THEN time_value END) AS interval_end
FROM c
GROUP BY workbook, sheet_name, row_no, n
HAVING bool_or(kind = 'datetime')
"""

MISSING_MANDATORY_RECORDING_VALUES_SQL = r"""
WITH data AS (SELECT * FROM qa_cells WHERE sheet_name <> 'Recording Intervals' AND row_no > 5),
waived AS (
  SELECT DISTINCT workbook, sheet_name, row_no FROM data
  WHERE (header IN ('Device Lost?', 'Lost') AND upper(trim(text_value)) = 'Y')
     OR (header IN ('Quality', 'Recording Quality') AND upper(trim(text_value)) = 'UNUSABLE')
)
SELECT d.workbook, d.sheet_name, d.row_no, d.header
FROM data d
WHERE d.header IN ('Duration (s)', 'Duration secs', 'Interval (s)', 'Interval secs', 'Sample Rate (kHz)',
                   'SR kHz', 'Channels', 'N Channels', 'Timezone', 'Time Zone')
  AND (d.kind = 'missing' OR (d.kind = 'text' AND (d.text_value IS NULL OR trim(d.text_value) = '')))
  AND NOT EXISTS (SELECT 1 FROM waived w WHERE w.workbook = d.workbook AND w.sheet_name = d.sheet_name
                  AND w.row_no = d.row_no)
"""


def load_cells(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "qa_cells")


def year_sheet_rows(cells: DataFrame) -> DataFrame:
    """Cells of data rows (below the header row) of the year sheets."""
    return cells.where((F.col("sheet_name") != INTERVAL_SHEET) & (F.col("row_no") > YEAR_HEADER_ROW))


def cell_text(kind: Column | None = None) -> Column:
    """A cell as text: text as is, whole numbers without ``.0``, instants as ISO text."""
    return (F.when(F.col("kind") == "text", F.col("text_value"))
            .when(F.col("kind") == "number", number_text("number_value"))
            .when(F.col("kind") == "datetime", to_iso("time_value")))


def recorder_rows(cells: DataFrame) -> DataFrame:
    """Year-sheet data rows whose first cell has non-blank text, with the deployment code (the
    text trimmed, up to the first space) and the full first-cell text."""
    first = year_sheet_rows(cells).where((F.col("col_no") == 1) & (F.col("kind") == "text")
                                         & ~is_blank("text_value"))
    return first.select(*KEYS, F.col("text_value").alias("first_cell"),
                        F.substring_index(F.trim("text_value"), " ", 1).alias("deployment_code"))


def first_qa_row_per_deployment(spark: SparkSession, root: str) -> DataFrame:
    """The first QA row of each deployment (by workbook, sheet and row) and its row count."""
    rows = recorder_rows(load_cells(spark, root))
    first = rel.first_per_key(rows, "deployment_code", [F.col(k).asc() for k in KEYS], count_col="n_rows")
    return first.select("deployment_code", *KEYS, "n_rows")


def numbered_recordings(cells: DataFrame) -> DataFrame:
    rows = recorder_rows(cells).withColumn("__base", F.concat(F.col("deployment_code"), F.lit("_SOUNDTRAP")))
    return rel.suffix_duplicates(rows, "deployment_code", "__base", "_", [F.col(k).asc() for k in KEYS],
                                 "recording_code").drop("__base")


def recording_codes_numbered(spark: SparkSession, root: str) -> DataFrame:
    """A recording code per QA recorder row, numbered where a deployment has several recorders."""
    return numbered_recordings(load_cells(spark, root)).select(*KEYS, "deployment_code", "recording_code")


def header_key(c: Column) -> Column:
    return F.lower(F.trim(c))


def invalid_timezone_rows(cells: DataFrame) -> DataFrame:
    """Data rows of sheets with a timezone column whose timezone is absent, missing or not UTC."""
    year = cells.where(F.col("sheet_name") != INTERVAL_SHEET)
    is_tz = header_key(F.col("header")).isin("timezone", "time zone")
    sheets = year.where(is_tz).select("workbook", "sheet_name").distinct()
    data = year_sheet_rows(cells)
    rows = data.select(*KEYS).distinct().join(sheets, ["workbook", "sheet_name"], "left_semi")
    tz = data.where(is_tz).select(*KEYS, "kind", "text_value")
    joined = rows.join(tz, KEYS, "left")
    bad = F.col("kind").isNull() | (F.col("kind") == "missing") | timezone_invalid(F.col("text_value"))
    return joined.where(bad).select(*KEYS, F.col("text_value").alias("value"))


def invalid_timezones(spark: SparkSession, root: str) -> DataFrame:
    """QA recording rows whose timezone is missing or not of the UTC form."""
    return invalid_timezone_rows(load_cells(spark, root))


def missing_settings(cells: DataFrame) -> DataFrame:
    """Blank mandatory recording settings, waived on rows of lost or unusable recorders."""
    data = year_sheet_rows(cells)
    val = F.upper(F.trim("text_value"))
    waived = data.groupBy(*KEYS).agg(F.bool_or(
        (F.col("header").isin(*LOST_HEADERS) & (val == "Y"))
        | (F.col("header").isin(*QUALITY_HEADERS) & (val == "UNUSABLE"))).alias("__waived"))
    failing = data.where(F.col("header").isin(*MANDATORY_SETTING_HEADERS)
                         & blank_cell(F.col("kind"), F.col("text_value")))
    return failing.join(waived, KEYS, "left").where(~F.coalesce("__waived", F.lit(False))) \
        .select(*KEYS, "header")


def missing_mandatory_recording_values(spark: SparkSession, root: str) -> DataFrame:
    """Mandatory recording settings left blank on QA rows, waived for lost or unusable recorders."""
    return missing_settings(load_cells(spark, root))


def compromised(cells: DataFrame) -> DataFrame:
    """Numbered compromised-data start and end columns to one row per (row, N) interval."""
    c = year_sheet_rows(cells).where(F.col("header").rlike(COMPROMISED_HEADER))
    n = F.regexp_extract("header", COMPROMISED_HEADER, 1).cast("int")
    side = F.regexp_extract("header", COMPROMISED_HEADER, 2)
    is_dt = F.col("kind") == "datetime"
    return (c.groupBy(*KEYS, n.alias("n")).agg(
        F.max(F.when(is_dt & (side == "Start"), F.col("time_value"))).alias("interval_start"),
        F.max(F.when(is_dt & (side == "End"), F.col("time_value"))).alias("interval_end"),
        F.bool_or(is_dt).alias("__any"))
        .where("__any").drop("__any"))


def compromised_intervals(spark: SparkSession, root: str) -> DataFrame:
    """The numbered compromised-data start and end columns of QA rows, one row per interval."""
    return compromised(load_cells(spark, root))


def embedded_serials(cells: DataFrame) -> DataFrame:
    """Deployment cells carrying a recorder serial in parentheses, split into code and serial."""
    first = year_sheet_rows(cells).where((F.col("col_no") == 1) & F.col("text_value").contains("("))
    tokens = F.split(F.trim("text_value"), " +")
    return first.select(*KEYS, F.get(tokens, 0).alias("deployment_code"),
                        F.regexp_replace(F.element_at(tokens, -1), r"[()]", "").alias("st_serial_number"))


def qa_embedded_serials(spark: SparkSession, root: str) -> DataFrame:
    """QA deployment cells carrying a recorder serial in parentheses, split into code and serial."""
    return embedded_serials(load_cells(spark, root))


def _cell_struct() -> Column:
    return F.struct("kind", "text_value", "number_value", "time_value")


def interval_rows(cells: DataFrame) -> DataFrame:
    """The recording-intervals sheet as text rows: deployment, serial, start, end, comments."""
    c = cells.where((F.col("sheet_name") == INTERVAL_SHEET) & (F.col("row_no") > 1) & F.col("col_no").between(1, 5))
    wide = c.groupBy("workbook", "row_no").agg(*[
        F.first(F.when(F.col("col_no") == i, _cell_struct()), ignorenulls=True).alias(f"c{i}") for i in range(1, 6)])

    def txt(i):
        s = F.col(f"c{i}")
        return (F.when(s["kind"] == "text", s["text_value"])
                .when(s["kind"] == "number", number_text(s["number_value"])))

    def when_(i):
        s = F.col(f"c{i}")
        return (F.when(s["kind"] == "datetime", to_iso(s["time_value"]))
                .when(s["kind"] == "text", F.trim(s["text_value"]))
                .when(s["kind"] == "number", F.lit(None).cast("string"))
                .otherwise(F.lit("")))

    return (wide.where(~is_blank(txt(1)))
            .select("workbook", "row_no", F.trim(txt(1)).alias("deployment_code"),
                    F.trim(txt(2)).alias("st_serial_number"),
                    when_(3).alias("recording_interval_start_datetime"),
                    when_(4).alias("recording_interval_end_datetime"),
                    F.when(F.col("c5")["kind"] != "missing", F.col("c5")["text_value"]).alias("recording_interval_comments")))


def harmonize_interval_sheet(spark: SparkSession, root: str) -> DataFrame:
    """The recording-intervals sheet of the QA workbook as a text table of interval rows."""
    return interval_rows(load_cells(spark, root))


def canonical_header(header: Column) -> Column:
    """Header text to its canonical column name, or null when it is not a known column."""
    key = F.regexp_replace(header_key(header), r"\s+(gmt|\(utc\))$", "")
    mapping = F.create_map(*[F.lit(x) for kv in HEADER_ALIASES.items() for x in kv])
    return F.try_element_at(mapping, key)


def harmonize_sheets(cells: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Year sheets with differing headers to one canonical recordings-QA table plus warnings.

    Cells are pivoted onto canonical names (an explicit column list, so the pivot plans in one
    pass). Times become ISO text (text cells are kept as written, missing cells ``''``, numbers
    null with a warning); settings become numbers; a deployment cell carrying ``(serial)`` is split.
    ``compromised_data`` lists every numbered interval of the row as (n, start, end), null when it has none.
    """
    names = TEXT_COLUMNS + TIME_COLUMNS + NUMBER_COLUMNS
    data = year_sheet_rows(cells).withColumn("__name", canonical_header(F.col("header"))) \
        .where(F.col("__name").isNotNull())
    intervals = compromised(cells).groupBy(*KEYS).agg(
        F.sort_array(F.collect_list(F.struct("n", "interval_start", "interval_end"))).alias("compromised_data"))
    wide = data.groupBy(*KEYS).pivot("__name", names).agg(F.first(_cell_struct())).join(intervals, KEYS, "left")

    def time_text(c):
        s = F.col(c)
        return (F.when(s["kind"] == "datetime", to_iso(s["time_value"]))
                .when(s["kind"] == "text", F.trim(s["text_value"]))
                .when(s["kind"] == "number", F.lit(None).cast("string"))
                .otherwise(F.lit("")))

    def text(c):
        s = F.col(c)
        return F.when(s["kind"] == "text", F.trim(s["text_value"])) \
            .when(s["kind"] == "number", number_text(s["number_value"]))

    def number(c):
        s = F.col(c)
        return F.when(s["kind"] == "number", s["number_value"]) \
            .when(s["kind"] == "text", F.trim(s["text_value"]).try_cast("double"))

    code_text = text("deployment_code")
    embedded = code_text.contains("(")
    tokens = F.split(code_text, " +")
    out = wide.select(
        *KEYS,
        F.when(embedded, F.get(tokens, 0)).otherwise(F.substring_index(code_text, " ", 1)).alias("deployment_code"),
        F.when(embedded, F.regexp_replace(F.element_at(tokens, -1), r"[()]", ""))
        .otherwise(text("st_serial_number")).alias("st_serial_number"),
        *[text(c).alias(c) for c in TEXT_COLUMNS if c not in ("deployment_code", "st_serial_number",
                                                               "recording_device_lost")],
        (F.upper(text("recording_device_lost")) == "Y").alias("recording_device_lost"),
        *[time_text(c).alias(c) for c in TIME_COLUMNS],
        *[number(c).alias(c) for c in NUMBER_COLUMNS],
        "compromised_data",
        F.array(*[F.when(F.col(c)["kind"] == "number", F.lit(c)) for c in TIME_COLUMNS]).alias("__numeric_times"),
    ).where(F.col("deployment_code").isNotNull() & (F.col("deployment_code") != ""))
    n_ch = F.col("recording_n_channels")
    out = out.withColumn("recording_channel", F.when(n_ch == 1, F.lit(1)).cast("long"))
    bad = out.select("deployment_code", "row_no", "sheet_name",
                     F.explode(F.filter("__numeric_times", lambda x: x.isNotNull())).alias("__col"))
    warnings = ledger_rows(bad, deployment=F.col("deployment_code"), row=F.col("row_no"), table="recordings",
                           type="Invalid Time",
                           message=F.concat(F.lit("A number was typed in "), F.col("__col"), F.lit(" on sheet "),
                                            F.col("sheet_name")))
    return out.drop("__numeric_times"), warnings


def harmonize_qa_sheets(spark: SparkSession, root: str) -> DataFrame:
    """The QA workbook's year sheets as one canonical recordings-QA table."""
    return harmonize_sheets(load_cells(spark, root))[0]


def usable_sheet_choice(cells: DataFrame) -> DataFrame:
    """Per workbook: use the sheets named usable (or useable) if any, else all sheets.

    One row per (workbook, sheet) with ``selected`` and a warning when several usable sheets exist.
    """
    sheets = cells.select("workbook", "sheet_name").distinct()
    usable = F.lower("sheet_name").rlike("usable|useable")
    w = Window.partitionBy("workbook")
    n_usable = F.sum(usable.cast("int")).over(w)
    return sheets.select("workbook", "sheet_name", usable.alias("usable"), n_usable.alias("n_usable")) \
        .withColumn("selected", (F.col("n_usable") == 0) | F.col("usable")) \
        .withColumn("warning", F.when(F.col("n_usable") > 1, F.format_string(
            "%d usable sheets; all are read", F.col("n_usable"))))


def usable_cells(cells: DataFrame) -> DataFrame:
    """The cells of the sheets to read, with the warning of workbooks that have several usable sheets."""
    chosen = usable_sheet_choice(cells).where("selected").select("workbook", "sheet_name", "warning")
    return cells.join(chosen, ["workbook", "sheet_name"])


def select_usable_sheets(spark: SparkSession, root: str) -> DataFrame:
    """Per workbook, the cells of the sheets named usable (or useable) when there are any, else of all sheets."""
    return usable_cells(load_cells(spark, root))


def qa_with_field_log(qa: DataFrame, harmonized: DataFrame) -> DataFrame:
    """Join QA recorder rows to field-log rows by deployment.

    A deployment with one QA row joins its first field-log row. With several: when every QA row has
    a serial, rows join the field-log row listing that recorder serial; otherwise a field-log serial
    found inside the QA comments (the last such field-log row wins) picks the row.
    """
    fl = harmonized.where(F.col("deployment_code").isNotNull())
    serials = fl.select("deployment_code", "row_id",
                        F.explode(F.split(F.regexp_replace("recorder_serial", r"[*\s]", ""), ",")).alias("serial")) \
        .where(~is_missing("serial"))
    w = Window.partitionBy("deployment_code")
    q = qa.withColumn("__n", F.count(F.lit(1)).over(w)) \
        .withColumn("__all_serial", F.bool_and(F.col("st_serial_number").isNotNull()
                                               & (F.col("st_serial_number") != "")).over(w))
    first = rel.first_per_key(fl, "deployment_code", [F.col("row_id").asc()]).select(
        "deployment_code", F.col("row_id").alias("__first_row"))
    by_serial = serials.select("deployment_code", F.col("serial").alias("st_serial_number"),
                               F.col("row_id").alias("__serial_row"))
    by_serial = by_serial.groupBy("deployment_code", "st_serial_number").agg(F.min("__serial_row").alias("__serial_row"))
    comments = q.where((F.col("__n") > 1) & ~F.col("__all_serial")).select(*KEYS, "deployment_code",
                                                                             "recording_comments")
    hits = substring_hits(comments.where(F.col("recording_comments").isNotNull()), "recording_comments",
                          serials.select("deployment_code", F.col("serial").alias("__s"), F.col("row_id").alias("__hit_row")),
                          "__s", ["deployment_code"])
    last_hit = hits.groupBy(*KEYS).agg(F.max("__hit_row").alias("__comment_row"))
    out = q.join(first, "deployment_code", "left").join(by_serial, ["deployment_code", "st_serial_number"], "left") \
        .join(last_hit, KEYS, "left")
    row_id = (F.when(F.col("__n") == 1, F.col("__first_row"))
              .when(F.col("__all_serial"), F.col("__serial_row"))
              .otherwise(F.col("__comment_row")))
    method = (F.when(F.col("__n") == 1, F.lit("deployment"))
              .when(F.col("__all_serial"), F.lit("serial"))
              .otherwise(F.lit("comments")))
    return out.withColumn("row_id", row_id).withColumn("match_method", method) \
        .drop("__n", "__all_serial", "__first_row", "__serial_row", "__comment_row")


def match_qa_to_field_log(spark: SparkSession, root: str) -> DataFrame:
    """QA recorder rows joined to field-log rows by deployment, using serials or comment text where a
    deployment has several recorders.
    """
    qa, _ = harmonize_sheets(load_cells(spark, root))
    out = qa_with_field_log(qa, load_harmonized(spark, root))
    return out.select(*KEYS, "deployment_code", "st_serial_number", "row_id", "match_method")
