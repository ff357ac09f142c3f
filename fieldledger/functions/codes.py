"""Expressions over the structured codes of this domain.

A deployment code reads ``ORG_REGION_YYYYMM_SITE``; a device code reads ``TYPE-serial``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col_, present, split_items

# Device types that can yield a temperature series.
TEMPERATURE_DEVICE_TYPES = ["SOUNDTRAP", "FPOD", "VEMCO", "HOBO", "CTD", "TEMPERATURE_SENSOR"]

# Prefix of a temperature dataset code; the device type follows.
DATASET_PREFIX = "TEMP_DATA_"


def organization_from_code(c) -> Column:
    """The leading run of capitals before the first ``_``; a code that does not fit is kept whole."""
    c = col_(c)
    return F.when(c.rlike(r"^[A-Z]+_"), F.regexp_extract(c, r"^([A-Z]+)_", 1)).otherwise(c)


def site_from_code(c) -> Column:
    """Text after the last ``_``; null when the code has fewer than two ``_``."""
    c = col_(c)
    return F.when(F.size(F.split(c, "_")) >= 3, F.substring_index(c, "_", -1))


def project_from_code(c) -> Column:
    """First two ``_`` tokens joined by ``_``; null when the code has fewer than two ``_``."""
    c = col_(c)
    return F.when(F.size(F.split(c, "_")) >= 3, F.substring_index(c, "_", 2))


def device_type(code_c, ctd_anywhere: bool = False) -> Column:
    """The type prefix of a device code; TIDBIT reads as HOBO.

    With ``ctd_anywhere``, any code containing ``CTD`` is a CTD.
    """
    code_c = col_(code_c)
    prefix = F.substring_index(code_c, "-", 1)
    t = F.when(prefix == "TIDBIT", F.lit("HOBO")).otherwise(prefix)
    if ctd_anywhere:
        t = F.when(code_c.contains("CTD"), F.lit("CTD")).otherwise(t)
    return t


def bare_serial(code_c) -> Column:
    """The serial of a device code: the text after the first ``-``."""
    code_c = col_(code_c)
    return F.when(code_c.contains("-"), F.substring(code_c, F.instr(code_c, "-") + 1, F.length(code_c)))


def dataset_code(type_c) -> Column:
    return F.concat(F.lit(DATASET_PREFIX), col_(type_c))


def device_code(prefix: str, serial_c) -> Column:
    """``PREFIX-serial`` for a present serial, else null."""
    s = present(serial_c)
    return F.when(s.isNotNull(), F.concat(F.lit(prefix + "-"), s))


def recorder_serials(c) -> Column:
    """Recorder serial list: comma items with ``*`` and spaces removed, empty and missing dropped."""
    items = split_items(c, ",", remove=r"[*\s]")
    return F.filter(items, lambda x: ~F.upper(x).isin("NA", "N/A"))


def split_qualified(code_c, org_c) -> tuple[Column, Column]:
    """``ORG:CODE`` gives (``CODE``, ``ORG``); other codes pass with the given organization."""
    code_c, org_c = col_(code_c), col_(org_c)
    qualified = code_c.contains(":")
    bare = F.when(qualified, F.substring(code_c, F.instr(code_c, ":") + 1, F.length(code_c))).otherwise(code_c)
    org = F.when(qualified, F.substring_index(code_c, ":", 1)).otherwise(org_c)
    return bare, org


def strip_org_prefix(code_c) -> Column:
    """A code with any ``ORG:`` qualifier removed."""
    return split_qualified(code_c, F.lit(None))[0]


def soundtrap_label_serial(c) -> Column:
    """The lower-cased serial of a SOUNDTRAP label of exactly two ``-`` parts (``ST-1234``), with
    spaces and ``(copy)`` removed; null for any other label."""
    t = F.regexp_replace(F.regexp_replace(col_(c), r"\(copy\)", ""), r"\s+", "")
    parts = F.split(t, "-")
    return F.when((F.size(parts) == 2) & (F.get(parts, 1) != ""), F.lower(F.get(parts, 1)))
