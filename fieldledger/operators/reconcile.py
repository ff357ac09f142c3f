"""Reconciliation with what the database already stores: cell diffs, null-overwrite protection,
upserts and single-match fills.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import is_blank, number_text
from ..functions.times import to_iso
from .ledger import ledger_rows

# Relative tolerance for numbers, as in an all-equal test relative to the new value.
NUMBER_TOLERANCE = 1.5e-8

PREVENTED = "Prevented Overwriting With NA"
UPDATED = "Update Database Value"


def _blank_as_null(c: Column) -> Column:
    return F.when(c.cast("string") != "", c)


def cells_equal(new: Column, old: Column, kind: str) -> Column:
    """Null-safe cell equality by kind: ``instant`` (whole seconds), ``number`` (relative
    tolerance), ``json`` (key order ignored), ``codes`` (a set, spaces ignored) or ``text`` (blank
    equals null)."""
    if kind == "instant":
        n, o = F.date_trunc("second", new), F.date_trunc("second", old)
        return n.eqNullSafe(o)
    if kind == "number":
        diff = F.abs(new - old)
        close = diff <= F.lit(NUMBER_TOLERANCE) * F.abs(new)
        return (new.isNull() & old.isNull()) | F.coalesce(close, F.lit(False))
    if kind == "json":
        def norm(c):
            t = F.regexp_replace(c, "'", '"')
            return F.coalesce(F.to_json(F.try_parse_json(t)), t)
        return _blank_as_null(norm(new)).eqNullSafe(_blank_as_null(norm(old)))
    if kind == "codes":
        def norm(c):
            return F.array_sort(F.array_distinct(F.filter(F.split(F.regexp_replace(c, r"\s", ""), ","),
                                                          lambda x: x != "")))
        return _blank_as_null(new).isNull() & _blank_as_null(old).isNull() | norm(new).eqNullSafe(norm(old))
    return _blank_as_null(new).eqNullSafe(_blank_as_null(old))


def cell_text(c: Column, kind: str) -> Column:
    """A cell as text for the diff: instants in ISO form, numbers in shortest decimal form."""
    if kind == "instant":
        return to_iso(c)
    if kind == "number":
        return number_text(c)
    return c.cast("string")


def diff_cells(joined: DataFrame, keys: list[str], columns: list[tuple[str, str, str, str]]) -> DataFrame:
    """One row per changed cell of matched rows.

    ``joined`` holds the matched pairs; ``columns`` lists (reported name, new column, old column,
    kind). All columns are compared in one projection and the differing ones exploded.
    """
    cells = F.array(*[
        F.when(~cells_equal(F.col(n), F.col(o), kind),
               F.struct(F.lit(name).alias("column_name"), cell_text(F.col(o), kind).alias("old_value"),
                        cell_text(F.col(n), kind).alias("new_value")))
        for name, n, o, kind in columns])
    return joined.select(*keys, F.explode(F.filter(cells, lambda x: x.isNotNull())).alias("__c")) \
        .select(*keys, "__c.column_name", "__c.old_value", "__c.new_value")


def protect_ledger(diffs: DataFrame, deployment: str, row: str, table: str) -> DataFrame:
    """Ledger each change: a null that would erase a stored value is prevented, the rest update."""
    prevented = F.col("new_value").isNull() & F.col("old_value").isNotNull()
    return ledger_rows(
        diffs, deployment=F.col(deployment), row=F.col(row), table=table,
        type=F.when(prevented, F.lit(PREVENTED)).otherwise(F.lit(UPDATED)),
        message=F.when(prevented, F.concat(F.lit("Kept stored "), F.col("column_name"), F.lit(" = "),
                                           F.col("old_value"), F.lit("; the submission has no value")))
        .otherwise(F.concat(F.col("column_name"), F.lit(": "), F.coalesce(F.col("old_value"), F.lit("NA")),
                            F.lit(" -> "), F.coalesce(F.col("new_value"), F.lit("NA")))))


def keep_stored_when_null(new: str, old: str) -> Column:
    """The submitted value unless it is null; a null never erases a stored value."""
    return F.coalesce(F.col(new), F.col(old))


def keep_stored_values(submitted: DataFrame, stored: DataFrame, keys: list[str], kinds: Mapping[str, str]) -> DataFrame:
    """``submitted`` with every null or blank cell taken from its stored twin, and the differing cells as ``changes``.

    ``kinds`` names the columns that both tables have and how each is compared (see :func:`cells_equal`). The
    twin is the stored row with equal ``keys`` and, of several, the lowest ``id``. A change holds type,
    column_name, stored_value and final_value; rows without a twin have none.
    """
    texts = {f.name for df in (submitted, stored) for f in df.schema.fields if f.dataType.typeName() == "string"}

    def filled(c: Column, name: str) -> Column:
        return F.when(~is_blank(c), c) if name in texts else c

    twins = stored.groupBy(*keys).agg(F.min_by(F.struct("id", *kinds), "id").alias("__twin"))
    changes, values = [], {}
    for name, kind in kinds.items():
        new, old = filled(F.col(name), name), filled(F.col("__twin")[name], name)
        final = F.coalesce(new, old)
        differs = F.col("__twin").isNotNull() & ~cells_equal(new, old, kind)
        changes.append(F.when(differs, F.struct(
            F.when(new.isNull(), PREVENTED).otherwise(UPDATED).alias("type"), F.lit(name).alias("column_name"),
            cell_text(old, kind).alias("stored_value"), cell_text(final, kind).alias("final_value"))))
        values[name] = final
    listed = F.filter(F.array(*changes), lambda x: x.isNotNull())
    return submitted.join(twins, keys, "left").withColumn("changes", listed).withColumns(values).drop("__twin")


def single_match_fill(x: DataFrame, y: DataFrame, on: str, col: str, source_col: str,
                      overwrite: bool = True) -> DataFrame:
    """Copy ``source_col`` of the single matching ``y`` row into ``col``; several matches leave the
    row alone. Never writes a null. Adds ``filled`` and ``multiple``."""
    per_key = y.groupBy(F.col(on).alias("__k")).agg(
        F.count(F.lit(1)).alias("__n"), F.first(source_col).alias("__v"))
    out = x.join(per_key, x[on] == per_key["__k"], "left")
    can = (F.col("__n") == 1) & F.col("__v").isNotNull()
    if not overwrite:
        can = can & F.col(col).isNull()
    can = F.coalesce(can, F.lit(False))
    return (out.withColumn(col, F.when(can, F.col("__v")).otherwise(F.col(col)))
            .withColumn("filled", can)
            .withColumn("multiple", F.coalesce(F.col("__n") > 1, F.lit(False)))
            .drop("__k", "__n", "__v"))


def merge_rows(stored: DataFrame, matched_new: DataFrame, key: list[str], pairs: list[tuple[str, str]]) -> DataFrame:
    """Upsert: stored rows take submitted values (``pairs`` of stored, submitted columns) unless
    the submitted value is null. ``matched_new`` holds one submitted row per matched stored key."""
    m = matched_new.select(*[F.col(k) for k in key], *[F.col(n).alias(f"__new_{s}") for s, n in pairs],
                           F.lit(True).alias("__matched"))
    out = stored.join(m, key, "left")
    for s, _ in pairs:
        out = out.withColumn(s, F.coalesce(F.col(f"__new_{s}"), F.col(s)))
    return out.drop("__matched", *[f"__new_{s}" for s, _ in pairs])


__all__ = ["cells_equal", "diff_cells", "protect_ledger", "keep_stored_when_null", "keep_stored_values", "single_match_fill",
           "merge_rows", "reduce"]
