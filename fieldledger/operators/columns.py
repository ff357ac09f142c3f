"""Table-shaping operators for hand-kept sheets: renames through alias lists, value recodes, clean
headers, tolerant projections, missing-value sentinels, constants, keyed cell patches, exclusions,
checked joins, interval packing and date parts.

All are DataFrame transforms built from built-in expressions and joins; patch and exclusion lists
are DataFrames too, so Spark decides by their size whether to broadcast them.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Whole cell values that mean "no value" in the sheets (compared after trimming).
SENTINELS = ["N/A", "NA", "n/a"]


def rename_columns(df: DataFrame, mapping: Iterable[tuple[str, Iterable[str]]], invert: bool = False) -> DataFrame:
    """Rename through alias lists, applied in order so a rename can feed a later one.

    ``mapping`` is a sequence of (target, aliases). Absent aliases are ignored. With ``invert``,
    when no alias of the whole mapping is present but some target is, the mapping is applied the
    other way (target back to its first alias); this is off by default because it renames an
    already canonical table back to its aliases.
    """
    pairs = [(target, list(aliases)) for target, aliases in mapping]
    names = list(df.columns)
    if invert and not any(a in names for _, aliases in pairs for a in aliases) \
            and any(t in names for t, _ in pairs):
        pairs = [(aliases[0], [target]) for target, aliases in pairs if aliases]
    for target, aliases in pairs:
        names = [target if n in aliases else n for n in names]
    return df.toDF(*names)


def recode_values(df: DataFrame, col: str, mapping: Mapping[str, str | None]) -> DataFrame:
    """Map values of ``col`` through ``mapping``; unmapped values pass through unchanged."""
    if not mapping:
        return df
    keys = list(mapping)
    m = F.create_map(*[x for k in keys for x in (F.lit(k), F.lit(mapping[k]).cast("string"))])
    recoded = F.when(F.map_contains_key(m, F.col(col)), F.element_at(m, F.col(col))).otherwise(F.col(col))
    return df.withColumn(col, recoded)


def clean_name(name: str) -> str:
    """Free header text as snake_case: lower case, non-alphanumerics to ``_``, trimmed."""
    s = re.sub(r"([a-z0-9])([A-Z])", r"\1_\2", name.strip())
    s = re.sub(r"[^0-9a-zA-Z]+", "_", s).strip("_").lower()
    if not s:
        s = "x"
    return "x" + s if s[0].isdigit() else s


def unique_names(names: Iterable[str]) -> list[str]:
    """``names`` with ``_2``, ``_3`` ... behind repeats, skipping what is taken; case doesn't tell names apart."""
    taken: set[str] = set()
    out = []
    for name in names:
        own, n = name, 1
        while own.lower() in taken:
            n += 1
            own = f"{name}_{n}"
        taken.add(own.lower())
        out.append(own)
    return out


def clean_names(df: DataFrame) -> DataFrame:
    """Headers to unique snake_case names; repeats get ``_2``, ``_3`` ... in column order."""
    return df.toDF(*unique_names(map(clean_name, df.columns)))


def select_columns(df: DataFrame, cols: list[str], strict: bool = True) -> DataFrame:
    """Project ``cols`` in order; ``strict`` fails on an absent column, otherwise it is skipped."""
    missing = [c for c in cols if c not in df.columns]
    if strict and missing:
        raise ValueError(f"absent columns: {', '.join(missing)}")
    return df.select(*[c for c in cols if c in df.columns])


def null_sentinel(c, tokens: list[str] = SENTINELS) -> Column:
    """A text cell with sentinel values and blanks made null. Whole values only: a serial that
    merely contains ``NA`` is kept."""
    c = F.col(c) if isinstance(c, str) else c
    t = F.trim(c)
    return F.when(c.isNull() | (t == "") | t.isin(*tokens) | (F.lower(t) == "n/a"),
                  F.lit(None).cast("string")).otherwise(c)


def null_sentinels(df: DataFrame, cols: list[str] | None = None, tokens: list[str] = SENTINELS,
                   serial_cols: list[str] = (), code_cols: list[str] = ()) -> DataFrame:
    """Sentinels and blanks to null in ``cols`` (default: every string column); ``*`` removed
    from serial columns and spaces from code columns first."""
    cols = cols if cols is not None else [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    out = df
    for c in serial_cols:
        out = out.withColumn(c, F.regexp_replace(F.col(c), r"\*", ""))
    for c in code_cols:
        out = out.withColumn(c, F.regexp_replace(F.col(c), r"\s+", ""))
    return out.withColumns({c: null_sentinel(c, tokens) for c in cols})


def with_constants(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Add or replace columns holding fixed values (per-instrument settings)."""
    return df.withColumns({k: F.lit(v) for k, v in values.items()})


def apply_overrides(df: DataFrame, patches: DataFrame, key: str) -> DataFrame:
    """Apply keyed cell patches.

    ``patches``: (key, column_name, value) and optionally (guard_column, guard_value): the patch
    applies only where that column of the row equals the guard value (null-safe). A patch may set
    null. Values are text and are cast to each column's type. Patches are unique per (key,
    column); each key's patches are gathered into one small map, so the join stays an equi-join.
    """
    cols = [c for c in df.columns if c != key]
    has_guard = "guard_column" in patches.columns
    p = patches.withColumnRenamed(key, "__pkey") if key in patches.columns else patches
    base = df.withColumn("__rowkey", F.col(key))
    by_col = p.groupBy("__pkey").agg(F.map_from_entries(F.collect_list(F.struct(
        "column_name", F.struct(F.col("value").cast("string").alias("value"),
                                (F.col("guard_column") if has_guard else F.lit(None).cast("string")).alias("gc"),
                                (F.col("guard_value") if has_guard else F.lit(None).cast("string")).alias("gv"))
    ))).alias("__patch"))
    joined = base.join(by_col, base["__rowkey"].eqNullSafe(by_col["__pkey"]), "left")
    out = {}
    for c in cols:
        entry = F.element_at(F.col("__patch"), F.lit(c))
        guard_ok = F.lit(True)
        if has_guard:
            guard_ok = entry["gc"].isNull()
            for g in cols:
                guard_ok = guard_ok | ((entry["gc"] == g) & F.col(g).cast("string").eqNullSafe(entry["gv"]))
        hit = F.col("__patch").isNotNull() & F.map_contains_key(F.col("__patch"), F.lit(c)) & guard_ok
        out[c] = F.when(hit, entry["value"].cast(df.schema[c].dataType)).otherwise(F.col(c))
    return joined.withColumns(out).select(*df.columns)


def apply_exclusions(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Drop rows matching any exclusion rule; ``rules`` columns are a subset of ``df``'s and a
    null rule cell matches anything.

    Rules are grouped by which of their cells are set (at most one group per subset of the rule
    columns, found by a tiny distinct query); each group is one equi anti join on its set columns,
    so no row is compared with every rule.
    """
    flags = [F.col(c).isNotNull().alias(c) for c in rules.columns]
    shapes = [tuple(c for c in rules.columns if r[c]) for r in rules.select(*flags).distinct().collect()]
    out = df
    for shape in shapes:
        if not shape:
            return df.where(F.lit(False))
        exact = [F.col(c).isNotNull() if c in shape else F.col(c).isNull() for c in rules.columns]
        part = rules.where(reduce(lambda a, b: a & b, exact)) \
            .select(*[F.col(c).alias(f"__r_{c}") for c in shape]).distinct()
        cond = [out[c] == F.col(f"__r_{c}") for c in shape]
        out = out.join(part, cond, "left_anti")
    return out


def relationship_violations(x: DataFrame, y: DataFrame, on: list[str], relationship: str) -> DataFrame:
    """Keys breaking a declared ``one_to_one`` or ``many_to_one`` relationship (null keys count
    as equal): keys repeated in ``y``, and for one-to-one also keys repeated in ``x``."""
    def repeated(df, side):
        return df.groupBy(*on).agg(F.count(F.lit(1)).alias("n")).where("n > 1").withColumn("side", F.lit(side))
    out = repeated(y, "right")
    if relationship == "one_to_one":
        out = out.unionByName(repeated(x, "left"))
    return out


def checked_join(x: DataFrame, y: DataFrame, on: list[str], relationship: str = "many_to_one") -> DataFrame:
    """Left join on ``on`` (null keys match) that fails when the relationship is broken.

    The check is one aggregate job returning only whether any key repeats; the join itself stays
    lazy.
    """
    if relationship not in ("one_to_one", "many_to_one"):
        raise ValueError(f"unknown relationship {relationship}")
    if not relationship_violations(x, y, on, relationship).isEmpty():
        raise ValueError(f"{relationship} relationship on {on} is broken")
    yr = y.select(*[F.col(c).alias(f"__y_{c}") if c in on else F.col(c) for c in y.columns])
    cond = None
    for c in on:
        part = x[c].eqNullSafe(F.col(f"__y_{c}"))
        cond = part if cond is None else cond & part
    return x.join(yr, cond, "left").drop(*[f"__y_{c}" for c in on])


def pack_intervals(df: DataFrame, start_pattern: str, end_pattern: str, start_out: str = "starts",
                   end_out: str = "ends", sep: str = ";") -> DataFrame:
    """Numbered start and end columns to two delimited lists.

    Columns are paired by the number captured in the patterns (group 1) before nulls are dropped,
    so a start never pairs with another interval's end; a pair with both sides null is dropped.
    """
    def numbered(pat):
        out = {}
        for c in df.columns:
            m = re.fullmatch(pat, c)
            if m:
                out[int(m.group(1))] = c
        return out
    starts, ends = numbered(start_pattern), numbered(end_pattern)
    nums = sorted(set(starts) | set(ends))

    def side(d, n):
        return F.col(d[n]).cast("string") if n in d else F.lit(None).cast("string")
    pairs = F.array(*[F.struct(side(starts, n).alias("s"), side(ends, n).alias("e")) for n in nums]) \
        if nums else F.array().cast("array<struct<s:string,e:string>>")
    kept = F.filter(pairs, lambda p: p["s"].isNotNull() | p["e"].isNotNull())

    def text(f):
        return F.when(F.size(kept) > 0, F.array_join(F.transform(kept, lambda p: F.coalesce(p[f], F.lit(""))), sep))
    return df.withColumn(start_out, text("s")).withColumn(end_out, text("e"))


def date_parts(df: DataFrame, col: str, prefix: str | None = None) -> DataFrame:
    """Date, month and year of an instant column, and its date and time as separate text."""
    p = prefix or col
    c = F.col(col)
    return df.withColumns({
        f"{p}_date": F.to_date(c), f"{p}_month": F.month(c), f"{p}_year": F.year(c),
        f"{p}_date_text": F.date_format(c, "yyyy-MM-dd"), f"{p}_time_text": F.date_format(c, "HH:mm:ss"),
    })
