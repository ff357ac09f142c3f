"""Logger series operators: time-format election, value parsing, calibration, hourly means,
rates of change, spikes and trimming to the in-water window.

Readings arrive as (file_id, line_no, time_text, value_text). Every per-file decision is an
aggregate with map-side partial aggregation, so a file holding a large share of all readings
does not become one straggler task; the per-file results are small and joined back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import as_number, is_blank
from ..functions.times import (FIELD_ORDERS, MAX_CANDIDATES, digits_only, logger_format_count, logger_format_name,
                               logger_format_order, logger_time, logger_time_candidate, logger_tokens, order_instant)
from ..session import materialize
from .relational import ordered_lag

# SOUNDTRAP internal temperature correction: v - (slope * v + offset), kept in this form because
# the algebraically equal 1.06 * v + 1.26 differs in the last bit.
SOUNDTRAP_SLOPE = -0.060
SOUNDTRAP_OFFSET = -1.26

# Header names of the temperature value column.
VALUE_COLUMNS = ["Temp", "Temp_C", "Internal_temp_C", "Temperature_C"]

FEW_FILES, FILE_PARTS = 200_000, 64
"""So many files at most (some 20 MB of facts) are sent to every task; with more, each file is joined in so many parts."""


def with_time_fields(df: DataFrame, text_col: str = "time_text") -> DataFrame:
    """Split each time text once and read it once per field order (``__ts_dmy`` and so on)."""
    out = (df.withColumn("__tok", logger_tokens(text_col)).withColumn("__n", F.size("__tok"))
           .withColumn("__digits", digits_only(text_col)))
    for order in FIELD_ORDERS:
        out = out.withColumn(f"__ts_{order}", order_instant(F.col("__tok"), order, F.col("__digits")))
    return out


def _instants() -> dict:
    return {o: F.col(f"__ts_{o}") for o in FIELD_ORDERS}


def timed_readings(readings: DataFrame, files: DataFrame) -> DataFrame:
    """Readings of ``files`` (file_id, logger_type) with their time text read once per field order."""
    return with_time_fields(with_file_facts(readings, files.select("file_id", "logger_type")))


def elected_index() -> Column:
    """The first format under which ``__fail<i>`` is 0, else the last of the logger type."""
    n_cand = logger_format_count("logger_type")
    choice = n_cand - 1
    for i in reversed(range(MAX_CANDIDATES)):
        choice = F.when((F.lit(i) < n_cand) & (F.col(f"__fail{i}") == 0), F.lit(i)).otherwise(choice)
    return choice


def of_elected(prefix: str) -> Column:
    """The column ``<prefix><i>`` of the format with index ``format_index``."""
    return F.coalesce(*[F.when(F.col("format_index") == i, F.col(f"{prefix}{i}")) for i in range(MAX_CANDIDATES)])


def elect_from_timed(timed: DataFrame) -> DataFrame:
    """The per-file format election over readings from :func:`timed_readings`."""
    blank = is_blank("time_text")
    fails = [F.sum(F.when(~blank & logger_time_candidate("logger_type", "__n", _instants(), i).isNull(), 1)
                   .otherwise(0)).alias(f"__fail{i}") for i in range(MAX_CANDIDATES)]
    agg = timed.groupBy("file_id", "logger_type").agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.sum(blank.cast("long")).alias("n_blank"),
        *fails)
    agg = agg.withColumn("format_index", elected_index())
    unparsed = of_elected("__fail")
    return agg.select("file_id", "logger_type", "format_index",
                      logger_format_name("logger_type", "format_index").alias("time_format"),
                      "n_readings", "n_blank", unparsed.cast("long").alias("n_unparsed"))


def elect_time_format(readings: DataFrame, files: DataFrame) -> DataFrame:
    """Choose one time format per file: the first of its type's formats that parses every
    non-blank time in the file; if none does, the last. Blank times do not vote.

    ``files``: file_id, logger_type. Returns file_id, logger_type, format_index, time_format,
    n_readings, n_blank, n_unparsed (non-blank times the chosen format rejects).
    """
    return elect_from_timed(timed_readings(readings.select("file_id", "time_text"), files))


def parse_readings(readings: DataFrame, elected: DataFrame) -> DataFrame:
    """Add reading_time (by the file's chosen format) and value (the number, else null)."""
    e = elected.select("file_id", "logger_type", "format_index")
    return _parse(with_file_facts(readings, e))


def _parse(readings: DataFrame) -> DataFrame:
    """Add reading_time and value to readings that carry their file's logger_type and format_index.

    The time is exploded from an array of one, so that no later filter on it repeats the whole parse.
    """
    out = readings.withColumn("__tok", logger_tokens("time_text"))
    out = out.withColumn("__order", logger_format_order("logger_type", "format_index"))
    suits = logger_time("logger_type", "format_index", F.size("__tok"), {o: F.lit(True) for o in FIELD_ORDERS})
    time = F.when(suits, order_instant(F.col("__tok"), F.col("__order"), digits_only("time_text")))
    return out.select("*", F.explode(F.array(time)).alias("reading_time"), as_number("value_text").alias("value")) \
        .drop("__tok", "__order")


def parse_with_election(readings: DataFrame, files: DataFrame, dedupe: bool = False) -> tuple[DataFrame, DataFrame]:
    """Elect the format of each of ``files`` (one row a file) over all its readings, then parse them by it.

    With ``dedupe``, repeated (time_text, value_text) within a file count once; repeats don't change the vote. The
    election is one small row a file and is written once. Returns (parsed readings with logger_type, reading_time and
    value; the election table).
    """
    elected = materialize(elect_time_format(readings, files), "time-formats")
    rows = with_file_facts(readings, elected.select("file_id", "logger_type", "format_index"))
    return _parse(rows.drop("line_no").distinct() if dedupe else rows), elected


def with_file_facts(rows: DataFrame, files: DataFrame, few: int = FEW_FILES, parts: int = FILE_PARTS) -> DataFrame:
    """``rows`` of ``files`` (one row a file) with the columns that ``files`` has about their file.

    A join by file alone would bring a long file to a single task, and every later grouping within files with it. So
    up to ``few`` files are sent to every task. With more, the rows of each file are dealt over ``parts`` parts by
    their content, and the facts are repeated for each part.
    """
    if files.count() <= few:
        return rows.join(F.broadcast(files), "file_id")
    part = F.pmod(F.xxhash64(*rows.columns), F.lit(parts)).cast("int")
    dealt = files.withColumn("__part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    return rows.withColumn("__part", part).join(dealt, ["file_id", "__part"]).drop("__part")


def counts_around_window(readings: DataFrame) -> DataFrame:
    """Per file, its readings inside, before and after the in-water window, all in one pass.

    ``readings`` carry their file's logger_type, deployment_code, deployment_datetime and recovery_datetime. They are counted
    under each time format that the file may have, and the elected format's counts are kept. Files without a
    readable time have no row.
    """
    blank, counts = is_blank("time_text"), []
    for i in range(MAX_CANDIDATES):
        time = logger_time_candidate("logger_type", "__n", _instants(), i)
        place = F.when(time.isNotNull(), in_water_window(time, F.col("deployment_datetime"), F.col("recovery_datetime")))
        counts += [F.count_if(~blank & time.isNull()).alias(f"__fail{i}"), F.count_if(place == 0).alias(f"__kept{i}"),
                   F.count_if(place < 0).alias(f"__before{i}"), F.count_if(place > 0).alias(f"__after{i}")]
    found = with_time_fields(readings).groupBy("file_id", "logger_type", "deployment_code").agg(*counts)
    found = found.withColumn("format_index", elected_index()).select(
        "file_id", "deployment_code", *[of_elected(f"__{name}").alias(f"n_{name}") for name in ("kept", "before", "after")])
    return found.where("n_kept + n_before + n_after > 0")


def distinct_readings(readings: DataFrame) -> DataFrame:
    """One row per distinct (file_id, time_text, value_text) with copy count and first line."""
    return readings.groupBy("file_id", "time_text", "value_text").agg(
        F.count(F.lit(1)).alias("n_copies"), F.min("line_no").alias("first_line"))


def dedupe_readings(readings: DataFrame) -> DataFrame:
    """Repeated (time_text, value_text) within a file count once."""
    return readings.select("file_id", "time_text", "value_text").dropDuplicates()


def calibrate(value: Column, logger_type: Column) -> Column:
    """SOUNDTRAP values get the recorder's correction; other types pass unchanged."""
    corrected = value - (F.lit(SOUNDTRAP_SLOPE) * value + F.lit(SOUNDTRAP_OFFSET))
    return F.when(logger_type == "SOUNDTRAP", corrected).otherwise(value)


def header_has_value_column(header: Column, names: list[str] = VALUE_COLUMNS) -> Column:
    """True when the file's header names one of the temperature value columns."""
    fields = F.transform(F.split(header, ","), lambda x: F.trim(x))
    return F.coalesce(F.exists(fields, lambda x: x.isin(*names)), F.lit(False))


def hourly_mean(parsed: DataFrame, keys: list[str], skip_nulls: bool = False) -> DataFrame:
    """Average values per key and clock hour. One null value voids the hour unless ``skip_nulls``.

    Unparsed times form one group with a null hour. Empty hours are absent.
    """
    hour = F.date_trunc("hour", "reading_time")
    mean = F.avg("value") if skip_nulls else \
        F.when(F.count("value") == F.count(F.lit(1)), F.avg("value"))
    return parsed.groupBy(*keys, hour.alias("hour_start")).agg(
        mean.alias("mean_value"), F.count(F.lit(1)).alias("n_readings"))


def rates(parsed: DataFrame, key: str = "file_id") -> DataFrame:
    """Rate of change per hour since the previous reading of the same key.

    Input: key, reading_time, value (non-null). Order is by time, equal times by value. The first
    reading's rate is 0; zero elapsed time gives null. The window is bucketed by day so one long
    series does not go to a single task. Repeated (time, value) of a key count once: they follow each
    other in that order, so they are told by the reading before, without a table of all readings in memory.
    """
    lagged = ordered_lag(parsed, [key], ["reading_time", "value"], ["reading_time", "value"],
                         F.to_date("reading_time"))
    repeats = F.col("__has_prev") & (F.col("prev_reading_time") == F.col("reading_time")) & (F.col("prev_value") == F.col("value"))
    lagged = lagged.where(~repeats)
    hours = (F.unix_micros(F.col("reading_time")) - F.unix_micros(F.col("prev_reading_time"))) / F.lit(3.6e9)
    rate = F.when(~F.col("__has_prev"), F.lit(0.0)) \
        .otherwise(F.try_divide(F.col("value") - F.col("prev_value"), F.when(hours != 0, hours)))
    return lagged.withColumn("rate_per_hour", rate).drop("__has_prev")


def spikes(with_rates: DataFrame, limit: float = 3.0) -> DataFrame:
    """Readings whose absolute rate exceeds ``limit``, or whose value changed in zero time."""
    return with_rates.where((F.abs("rate_per_hour") > limit)
                            | (F.col("rate_per_hour").isNull() & (F.col("value") != F.col("prev_value"))))


def in_water_window(ts: Column, deployed: Column, recovered: Column, lead_days: int = 2,
                    tail_days: int = 1) -> Column:
    """-1, 0 or 1: the reading's UTC date is before, inside or after [deployed + lead, recovered - tail]."""
    d = F.to_date(ts)
    start = F.date_add(F.to_date(deployed), lead_days)
    end = F.date_sub(F.to_date(recovered), tail_days)
    return F.when(d < start, F.lit(-1)).when(d > end, F.lit(1)).otherwise(F.lit(0))
