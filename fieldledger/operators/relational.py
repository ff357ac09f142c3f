"""Generic relational operators: existence marks, checked joins, fills, keep-first, numbering,
code roll-ups and unions.

All are plain DataFrame plans. Joins are left to the planner: with AQE on, a side whose shuffled
size falls under ``spark.sql.adaptive.autoBroadcastJoinThreshold`` is broadcast at run time and a
larger side stays a sort-merge join, so no side is broadcast without its size being measured.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(cols) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def mark_new(x: DataFrame, y: DataFrame, left_on, right_on=None, flag: str = "is_new") -> DataFrame:
    """Add ``flag``: true when the row's key is absent from ``y``.

    Never adds or drops rows: ``y`` is reduced to its distinct keys first. A null key never
    matches, so such a row is new.
    """
    left_on = _cols(left_on)
    right_on = _cols(right_on or left_on)
    keys = y.select(*[F.col(r).alias(f"__k{i}") for i, r in enumerate(right_on)]) \
        .where(reduce(lambda a, b: a & b, [F.col(f"__k{i}").isNotNull() for i in range(len(right_on))])) \
        .distinct().withColumn("__hit", F.lit(True))
    cond = reduce(lambda a, b: a & b, [x[l] == keys[f"__k{i}"] for i, l in enumerate(left_on)])
    out = x.join(keys, cond, "left")
    return out.withColumn(flag, F.col("__hit").isNull()).drop("__hit", *[f"__k{i}" for i in range(len(right_on))])


def keep_matching(x: DataFrame, y: DataFrame, left_on, right_on=None) -> DataFrame:
    """Rows of ``x`` whose key occurs in ``y`` (semi join)."""
    return _membership(x, y, left_on, right_on, "left_semi")


def drop_matching(x: DataFrame, y: DataFrame, left_on, right_on=None) -> DataFrame:
    """Rows of ``x`` whose key does not occur in ``y`` (anti join)."""
    return _membership(x, y, left_on, right_on, "left_anti")


def _membership(x, y, left_on, right_on, how):
    left_on = _cols(left_on)
    right_on = _cols(right_on or left_on)
    ys = y.select(*[F.col(r).alias(f"__m{i}") for i, r in enumerate(right_on)])
    cond = reduce(lambda a, b: a & b, [x[l] == ys[f"__m{i}"] for i, l in enumerate(left_on)])
    return x.join(ys, cond, how)


def first_per_key(df: DataFrame, key, order: list[Column], count_col: str | None = None) -> DataFrame:
    """Keep the first row of each key by ``order``; optionally count the key's rows."""
    key = _cols(key)
    w = Window.partitionBy(*key).orderBy(*order)
    out = df.withColumn("__rn", F.row_number().over(w))
    if count_col:
        out = out.withColumn(count_col, F.count(F.lit(1)).over(Window.partitionBy(*key)))
    return out.where("__rn = 1").drop("__rn")


def null_count(df: DataFrame, exclude: list[str]) -> Column:
    """Number of null cells in a row, over all columns not in ``exclude``."""
    cols = [c for c in df.columns if c not in exclude]
    return reduce(lambda a, b: a + b, [F.col(c).isNull().cast("long") for c in cols], F.lit(0).cast("long"))


def most_complete_per_key(df: DataFrame, key, tie_order: list[Column], exclude: list[str],
                          count_col: str = "n_null") -> DataFrame:
    """Keep, per key, the row with the fewest null cells; ties go to ``tie_order``."""
    out = df.withColumn(count_col, null_count(df, exclude + _cols(key)))
    return first_per_key(out, key, [F.col(count_col).asc()] + tie_order)


def repeated_keys(df: DataFrame, key, first_of: str) -> DataFrame:
    """Keys on more than one row, with their row count and smallest ``first_of``."""
    key = _cols(key)
    return (df.groupBy(*key)
            .agg(F.count(F.lit(1)).alias("n_rows"), F.min(first_of).alias(f"first_{first_of}"))
            .where("n_rows > 1"))


def suffix_duplicates(df: DataFrame, key, col: str, sep: str, order: list[Column], out: str) -> DataFrame:
    """In groups of two or more rows, append 1..n to ``col`` in ``order``; singletons unchanged."""
    key = _cols(key)
    w = Window.partitionBy(*key)
    n = F.count(F.lit(1)).over(w)
    rn = F.row_number().over(w.orderBy(*order))
    return df.withColumn(out, F.when(n > 1, F.concat(F.col(col), F.lit(sep), rn.cast("string")))
                         .otherwise(F.col(col)))


def ordered_list(df: DataFrame, key, value: str, order: list[str], out: str, sep: str = ",",
                 distinct: bool = False) -> DataFrame:
    """Roll ``value`` up per key as delimited text in ``order``; null when there is none.

    Nulls are skipped. Items are gathered with their sort keys and sorted inside each group, so
    no global ordering of the input is needed.
    """
    key = _cols(key)
    packed = F.struct(*[F.col(o).alias(f"o{i}") for i, o in enumerate(order)], F.col(value).alias("v"))
    agg = (df.where(F.col(value).isNotNull())
           .groupBy(*key).agg(F.array_sort(F.collect_list(packed)).alias("__items")))
    vals = F.transform("__items", lambda s: s["v"])
    if distinct:
        vals = F.array_distinct(vals)
    return agg.select(*key, F.when(F.size(vals) > 0, F.array_join(vals, sep)).alias(out))


def capped_examples(df: DataFrame, key, value: str, n: int = 6, sep: str = ", ") -> DataFrame:
    """Per key: the first ``n`` distinct non-null values in ascending order, and how many more.

    The count is a distributed aggregate; the examples come from a rank filter (``row_number() <=
    n``), which Spark runs as a per-partition group limit before the shuffle, so a key with very
    many distinct values never sends them all to one task.
    """
    key = _cols(key)
    d = df.where(F.col(value).isNotNull()).select(*key, value).distinct()
    counts = d.groupBy(*key).agg(F.count(F.lit(1)).alias("__n"))
    w = Window.partitionBy(*key).orderBy(F.col(value).asc())
    top = d.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") <= n)
    examples = top.groupBy(*key).agg(F.array_join(F.transform(F.array_sort(F.collect_list(
        F.struct(F.col("__rn"), F.col(value).alias("v")))), lambda s: s["v"]), sep).alias("examples"))
    return examples.join(counts, key).select(
        *key, "examples", F.greatest(F.col("__n") - F.lit(n), F.lit(0)).cast("long").alias("n_more"))


def fill_within_group(df: DataFrame, key, col: str, order: list[Column], missing: Column,
                      out: str, conflict: str) -> DataFrame:
    """Fill a missing value from the group's first present value; flag conflicting donors.

    ``conflict`` is true when the group holds more than one distinct present value.
    """
    key = _cols(key)
    donor = F.when(~missing, F.col(col))
    whole = Window.partitionBy(*key).orderBy(*order).rowsBetween(Window.unboundedPreceding,
                                                                 Window.unboundedFollowing)
    first_donor = F.first(donor, ignorenulls=True).over(whole)
    n_distinct = F.size(F.collect_set(donor).over(Window.partitionBy(*key)))
    return (df.withColumn(out, F.when(~missing, F.col(col)).otherwise(first_donor))
            .withColumn(conflict, n_distinct > 1))


def union_all(dfs: list[DataFrame]) -> DataFrame:
    """Union by column name; columns absent from a part are null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def priority_union(primary: DataFrame, secondary: DataFrame, key, source: str = "source",
                   labels: tuple[str, str] = ("stored", "sheet")) -> DataFrame:
    """All primary rows, plus secondary rows whose key the primary lacks, tagged by source."""
    key = _cols(key)
    extra = drop_matching(secondary, primary, key)
    return union_all([primary.withColumn(source, F.lit(labels[0])),
                      extra.withColumn(source, F.lit(labels[1]))])


def ordered_lag(df: DataFrame, part: list[str], order: list[str], cols: list[str],
                bucket: Column, prefix: str = "prev_") -> DataFrame:
    """Add, for each row, the ``cols`` of the previous row within ``part`` by ``order``.

    A plain window over ``part`` sends every row of a part to one task, which a single hot key
    (for example one long-running logger file) turns into a straggler. Here rows are windowed per
    (part, bucket) instead, where ``bucket`` is monotone in ``order`` (such as the day of a
    timestamp). The first row of each bucket then takes the last row of the nearest earlier
    non-empty bucket, found from a per-bucket aggregate that is small (one row per bucket).
    Rows are dealt by (part, bucket) once, for the window and the aggregate alike.
    """
    b = "__bucket"
    data = df.withColumn(b, bucket).repartition(*part, b)
    w = Window.partitionBy(*part, b).orderBy(*order)
    for c in cols:
        data = data.withColumn(prefix + c, F.lag(c).over(w))
    data = data.withColumn("__first", F.row_number().over(w) == 1)

    last = (data.groupBy(*part, b)
            .agg(F.max_by(F.struct(*cols), F.struct(*order)).alias("__last")))
    wb = Window.partitionBy(*part).orderBy(b)
    carry = last.select(*part, b, F.lag("__last").over(wb).alias("__carry"))
    data = data.join(carry, part + [b], "left")
    for c in cols:
        data = data.withColumn(prefix + c, F.when(F.col("__first"), F.col("__carry")[c])
                               .otherwise(F.col(prefix + c)))
    return data.withColumn("__has_prev", ~F.col("__first") | F.col("__carry").isNotNull()) \
        .drop("__first", "__carry", b)
