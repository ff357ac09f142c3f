"""Logger-file catalogue and device-to-file matching.

File attributes come from the path alone. Matching a device serial to file names is a substring
test; instead of pairing every device with every file of its group (quadratic in a large group),
each file name is exploded into its substrings of the serial lengths in play and equi-joined to
the serials, which is linear in the number of files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.codes import bare_serial

# Logger type by file-name token, first hit wins: (how to test, token, type).
FILE_TYPE_RULES = [
    ("contains", "_ST_", "SOUNDTRAP"),
    ("contains", "_FPOD_", "FPOD"),
    ("contains", "_VEMCO_", "VEMCO"),
    ("startswith", "VR2AR", "VEMCO"),
    ("contains", "_HOBO_", "HOBO"),
    ("contains", "_CTD_", "CTD"),
]

# File names containing this marker hold series already trimmed to the in-water window.
TRIMMED_MARKER = "Filtered"


def classify_files(files: DataFrame, path_col: str = "file_path", size_col: str = "size_bytes") -> DataFrame:
    """One row per CSV file (path ending in ``csv``, any case) with its deployment, name, type,
    trimmed flag and emptiness.

    The deployment is the parent folder, or the grandparent when the parent's name contains
    ``temperature`` in any case.
    """
    parts = F.split(F.col(path_col), "/")
    n = F.size(parts)
    parent = F.element_at(parts, n - 1)
    grand = F.element_at(parts, F.greatest(n - 2, F.lit(1)))
    name = F.element_at(parts, -1)
    ltype = None
    for how, token, t in FILE_TYPE_RULES:
        cond = name.contains(token) if how == "contains" else name.startswith(token)
        ltype = F.when(cond, F.lit(t)) if ltype is None else ltype.when(cond, F.lit(t))
    return (files.where(F.lower(F.col(path_col)).endswith("csv"))
            .select("file_id",
                    F.when(F.lower(parent).contains("temperature"), grand).otherwise(parent).alias("deployment_code"),
                    name.alias("file_name"),
                    ltype.alias("logger_type"),
                    name.contains(TRIMMED_MARKER).alias("filtered"),
                    (F.col(size_col) == 0).alias("empty")))


def substring_hits(texts: DataFrame, text_col: str, patterns: DataFrame, pattern_col: str,
                   group: list[str]) -> DataFrame:
    """Pairs (text row, pattern row) of the same group where the pattern occurs in the text.

    Both sides keep their columns but for the text itself (pattern columns must not clash). Each text is exploded into
    its distinct substrings of every pattern length present in its group, then joined on equality, so no group is
    expanded into all text-pattern pairs.
    """
    lengths = (patterns.where(F.col(pattern_col).isNotNull() & (F.length(pattern_col) > 0))
               .select(*group, F.length(pattern_col).alias("__len")).distinct())
    places = F.sequence(F.lit(1), F.length(text_col) - F.col("__len") + 1)
    parts = F.array_distinct(F.transform(places, lambda at: F.substring(F.col(text_col), at, F.col("__len"))))
    grams = (texts.join(lengths, group, "inner").where(F.length(text_col) >= F.col("__len"))
             .select(*[c for c in texts.columns if c != text_col], F.explode(parts).alias("__gram")))
    pats = patterns.select(*[F.col(c).alias(f"__p_{c}") if c in group else F.col(c) for c in patterns.columns])
    cond = [F.col(g) == F.col(f"__p_{g}") for g in group] + [F.col("__gram") == F.col(pattern_col)]
    return grams.join(pats, cond, "inner").drop(*[f"__p_{g}" for g in group], "__gram").distinct()


def match_files(devices: DataFrame, files: DataFrame) -> DataFrame:
    """Pair each device with a trimmed logger file of its deployment and type.

    ``devices``: deployment_code, device_code, device_type, plus any other columns.
    ``files``: file_id, deployment_code, file_name, logger_type (trimmed files only).

    Per (deployment, type) group: when device and file counts differ nothing is matched and each
    device gets the note ``devices N files M``. One device and one file pair. Otherwise a device
    whose bare serial occurs in exactly one file name of the group takes that file. When several
    devices claim one file, the longest serial wins (12 is part of 123); equally long ones leave it
    unclaimed. Remaining devices and files pair in ascending device code and file name order with the
    note ``paired by position``. One output row per device; file_id is null when unmatched.
    """
    g = ["deployment_code", "device_type"]
    f = files.select("file_id", "deployment_code", F.col("logger_type").alias("device_type"), "file_name")
    d = devices.withColumn("__serial", bare_serial("device_code"))

    n_dev = d.groupBy(*g).agg(F.count(F.lit(1)).alias("n_dev"))
    n_file = f.groupBy(*g).agg(F.count(F.lit(1)).alias("n_file"))
    counts = n_dev.join(n_file, g, "left").fillna(0, ["n_file"])
    d = d.join(counts, g, "left")

    # Serial hits, only in groups with equal counts of two or more.
    multi = counts.where((F.col("n_dev") == F.col("n_file")) & (F.col("n_dev") > 1)).select(*g)
    fm = f.join(multi, g, "left_semi")
    dm = d.join(multi, g, "left_semi").select(*g, "device_code", "__serial")
    hits = substring_hits(fm, "file_name", dm, "__serial", g).select(*g, "device_code", "file_id").distinct()
    per_dev = hits.groupBy(*g, "device_code").agg(F.count(F.lit(1)).alias("__nf"), F.first("file_id").alias("__fid"))
    # A short serial can be part of a longer one: the longest serial that a file name holds claims the file.
    claims = Window.partitionBy(*g, "__fid")
    sure = (per_dev.where("__nf = 1").withColumn("__len", F.length(bare_serial("device_code")))
            .withColumn("__longest", F.max("__len").over(claims)).where("__len = __longest")
            .withColumn("__nd", F.count(F.lit(1)).over(claims)).where("__nd = 1")
            .select(*g, "device_code", F.col("__fid").alias("__serial_file")))

    d = d.join(sure, g + ["device_code"], "left")
    # Leftovers pair by position.
    left_dev = d.where((F.col("n_dev") == F.col("n_file")) & (F.col("n_dev") > 1) & F.col("__serial_file").isNull()) \
        .select(*g, "device_code")
    left_file = fm.join(sure.select(*g, F.col("__serial_file").alias("file_id")), g + ["file_id"], "left_anti")
    wd = Window.partitionBy(*g).orderBy("device_code")
    wf = Window.partitionBy(*g).orderBy("file_name", "file_id")
    pos = left_dev.withColumn("__rn", F.row_number().over(wd)).join(
        left_file.withColumn("__rn", F.row_number().over(wf)).select(*g, "__rn", F.col("file_id").alias("__pos_file")),
        g + ["__rn"], "inner").select(*g, "device_code", "__pos_file")
    d = d.join(pos, g + ["device_code"], "left")

    single = f.join(counts.where((F.col("n_dev") == 1) & (F.col("n_file") == 1)).select(*g), g, "left_semi") \
        .select(*g, F.col("file_id").alias("__single_file"))
    d = d.join(single, g, "left")

    equal = F.col("n_dev") == F.col("n_file")
    file_id = (F.when(~equal, F.lit(None).cast("long"))
               .when(F.col("n_dev") == 1, F.col("__single_file"))
               .otherwise(F.coalesce(F.col("__serial_file"), F.col("__pos_file"))))
    note = (F.when(~equal, F.format_string("devices %d files %d", F.col("n_dev"), F.col("n_file")))
            .when((F.col("n_dev") > 1) & F.col("__serial_file").isNull(), F.lit("paired by position")))
    return d.withColumn("file_id", file_id).withColumn("note", note) \
        .drop("__serial", "n_dev", "n_file", "__serial_file", "__pos_file", "__single_file")
