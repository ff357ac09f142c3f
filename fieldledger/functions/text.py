"""Text cleaning expressions for hand-kept sheets: missing tokens, numbers, code lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell texts that mean "no value" in the field sheets, compared after trimming and upper-casing.
MISSING_TOKENS = ["", "NA", "N/A"]

# A plain decimal number, optionally signed, with an optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c) -> Column:
    """True for null or for text that is blank, ``NA`` or ``N/A`` in any case after trimming."""
    c = col_(c)
    return c.isNull() | F.upper(F.trim(c)).isin(*MISSING_TOKENS)


def present(c) -> Column:
    """The trimmed text, or null when the cell is missing."""
    c = col_(c)
    return F.when(is_missing(c), F.lit(None).cast("string")).otherwise(F.trim(c))


def is_blank(c) -> Column:
    """True for null or for text that is empty after trimming."""
    c = col_(c)
    return c.isNull() | (F.trim(c) == "")


def as_number(c) -> Column:
    """The number written in a text cell, or null when the text is not a plain decimal number.

    A regex guard runs before the cast, because a bare cast would accept forms such as ``12d``.
    """
    t = F.trim(col_(c))
    return F.when(t.rlike(NUMBER_PATTERN), t.cast("double"))


def clean_code(c) -> Column:
    """A code as entered by hand: trimmed, inner spaces removed, upper-cased."""
    return F.upper(F.regexp_replace(F.trim(col_(c)), r"\s+", ""))


def split_items(c, sep: str = ",", trim_items: bool = False, remove: str | None = None) -> Column:
    """Split a delimited list into an array, dropping empty items.

    ``remove`` is a regex of characters deleted from each item first. A null list stays null.
    """
    items = F.split(col_(c), sep)
    if remove:
        items = F.transform(items, lambda x: F.regexp_replace(x, remove, ""))
    if trim_items:
        items = F.transform(items, lambda x: F.trim(x))
    return F.filter(items, lambda x: x != "")


def join_nonempty(parts: list[Column], sep: str) -> Column:
    """Join the non-null, non-empty parts with ``sep``; all skipped gives ``''``."""
    return F.concat_ws(sep, *[F.when(p != "", p) for p in parts])


def number_text(c) -> Column:
    """A number as plain decimal text, in the shortest form that reads back as the same number.

    Whole values have no decimal point, and no size is written with an exponent unless 38 digits can't
    hold it.
    """
    c = col_(c)
    forms = []
    for scale in (20, 0, 37):
        plain = c.cast("string").try_cast(f"decimal(38,{scale})")
        text = F.regexp_replace(plain.cast("string"), r"(\.\d*?)0+$", "$1") if scale else plain.cast("string")
        forms.append(F.when(plain.cast("double") == c.cast("double"), F.regexp_replace(text, r"\.$", "")))
    return F.coalesce(*forms, c.cast("string"))
