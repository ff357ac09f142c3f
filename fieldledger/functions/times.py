"""Date and time expressions: sheet dates, logger time formats, ISO-8601 text.

All parsing yields UTC instants (the session time zone is UTC). Nothing here runs Python per row:
each parser is a composition of built-in expressions, so it stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col_, is_blank, is_missing

ISO_FORMAT = "yyyy-MM-dd'T'HH:mm:ss'Z'"

# Time formats tried for each logger type, in order of preference:
# (format name, field order of the date, fewest and most time fields after the date).
# FPOD dmy_hm; SOUNDTRAP mdy_hms, dmy_hms, ymd_hms; HOBO mdy_hms with optional seconds, ymd_hms;
# VEMCO ymd_hms with optional time parts, mdy_hm; TEMPERATURE_SENSOR mdy_hms, ymd_hms; CTD mdy_hms.
LOGGER_TIME_FORMATS: dict[str, list[tuple[str, str, int, int]]] = {
    "FPOD": [("dmy_hm", "dmy", 2, 2)],
    "SOUNDTRAP": [("mdy_hms", "mdy", 3, 3), ("dmy_hms", "dmy", 3, 3), ("ymd_hms", "ymd", 3, 3)],
    "HOBO": [("mdy_hms", "mdy", 2, 3), ("ymd_hms", "ymd", 3, 3)],
    "VEMCO": [("ymd_hms", "ymd", 0, 3), ("mdy_hm", "mdy", 2, 2)],
    "TEMPERATURE_SENSOR": [("mdy_hms", "mdy", 3, 3), ("ymd_hms", "ymd", 3, 3)],
    "CTD": [("mdy_hms", "mdy", 3, 3)],
}
MAX_CANDIDATES = max(len(v) for v in LOGGER_TIME_FORMATS.values())

# Any run of these characters separates the fields of a logger time.
LOGGER_FIELD_SEPARATORS = r"[-/_ :]+"


def to_iso(c) -> Column:
    """An instant as whole-second UTC text ending in ``Z``."""
    return F.date_format(col_(c), ISO_FORMAT)


def _time_part(t: Column) -> Column:
    """``H``, ``H:m`` or ``H:m:s`` text completed to ``H:m:s``; a missing time is midnight."""
    return (F.when(is_missing(t), F.lit("0:0:0"))
            .when(F.trim(t).rlike(r"^[0-9]{1,2}$"), F.concat(F.trim(t), F.lit(":0:0")))
            .when(F.trim(t).rlike(r"^[0-9]{1,2}:[0-9]{1,2}$"), F.concat(F.trim(t), F.lit(":0")))
            .when(F.trim(t).rlike(r"^[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}$"), F.trim(t)))


def month_first_datetime(date_c, time_c=None) -> Column:
    """A ``MM/dd/yyyy`` date plus an optional ``HH[:mm[:ss]]`` time as a UTC instant.

    Missing time parts are zero and a missing time is midnight. A missing or unparseable date,
    or a time that is present but unreadable, gives null.
    """
    d = F.trim(col_(date_c))
    t = _time_part(col_(time_c)) if time_c is not None else F.lit("0:0:0")
    text = F.concat(d, F.lit(" "), t)
    return F.when(~is_missing(d) & d.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"),
                  F.try_to_timestamp(text, F.lit("M/d/yyyy H:m:s")))


def day_first_datetime(date_c, time_c=None) -> Column:
    """As :func:`month_first_datetime` but reading the date as ``dd/MM/yyyy``."""
    d = F.trim(col_(date_c))
    t = _time_part(col_(time_c)) if time_c is not None else F.lit("0:0:0")
    text = F.concat(d, F.lit(" "), t)
    return F.when(~is_missing(d) & d.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"),
                  F.try_to_timestamp(text, F.lit("d/M/yyyy H:m:s")))


def logger_tokens(text_c) -> Column:
    """The numeric fields of a logger time; null for blank text."""
    t = F.trim(col_(text_c))
    return F.when(t.isNotNull() & (t != ""), F.split(t, LOGGER_FIELD_SEPARATORS))


def digits_only(text_c) -> Column:
    """True when a logger time is only digit fields joined by separators (computed once per row)."""
    return F.trim(col_(text_c)).rlike(r"^[0-9]+(" + LOGGER_FIELD_SEPARATORS + r"[0-9]+)*$")


def order_instant(tokens_c, order: str | Column, digits_c=None) -> Column:
    """Read a token array as a date in field ``order`` followed by up to three time fields.

    ``order`` is text such as ``dmy``, or a column of it where rows differ.

    The year must have four digits, the other fields one or two; missing time fields are zero and
    a second of 60 is rejected. ``digits_c`` tells whether every token is made of digits (see
    :func:`digits_only`); pass it precomputed so the check runs once per row, not once per order.
    Whether the number of time fields suits a format is checked separately (it is cheap), so each
    row is parsed once per field order rather than once per format.
    """
    tokens = col_(tokens_c)
    digits = F.forall(tokens, lambda x: x.rlike(r"^[0-9]+$")) if digits_c is None else col_(digits_c)
    n = F.size(tokens)
    pos = {k: order.index(k) if isinstance(order, str) else F.instr(order, k) - 1 for k in "ymd"}
    y, m, d = F.get(tokens, pos["y"]), F.get(tokens, pos["m"]), F.get(tokens, pos["d"])
    hh = F.coalesce(F.get(tokens, 3), F.lit("0"))
    mi = F.coalesce(F.get(tokens, 4), F.lit("0"))
    ss = F.coalesce(F.get(tokens, 5), F.lit("0"))
    shape_ok = (digits & (n >= 3) & (n <= 6)
                & (F.length(y) == 4) & (F.length(m) <= 2) & (F.length(d) <= 2)
                & (F.length(hh) <= 2) & (F.length(mi) <= 2) & (F.length(ss) <= 2))
    second = ss.cast("int")
    return F.when(shape_ok & (second < 60),
                  F.try_make_timestamp(y.cast("int"), m.cast("int"), d.cast("int"), hh.cast("int"),
                                       mi.cast("int"), second.cast("decimal(8,6)")))


FIELD_ORDERS = ["dmy", "mdy", "ymd"]


def _pick(type_c, n_c, instants: dict[str, Column], pairs) -> Column:
    out = None
    for cond_type, cond_extra, (order, tmin, tmax) in pairs:
        cond = (type_c == cond_type) & cond_extra & (n_c >= 3 + tmin) & (n_c <= 3 + tmax)
        out = F.when(cond, instants[order]) if out is None else out.when(cond, instants[order])
    return out


def logger_time_candidate(type_c, n_c, instants: dict[str, Column], index: int) -> Column:
    """The instant read by the ``index``-th format of the row's logger type, else null.

    ``n_c`` is the number of time fields plus three; ``instants`` maps each field order to the
    row's instant read in that order (see :func:`order_instant`).
    """
    type_c, n_c = col_(type_c), col_(n_c)
    pairs = [(t, F.lit(True), f[index][1:]) for t, f in LOGGER_TIME_FORMATS.items() if index < len(f)]
    return _pick(type_c, n_c, instants, pairs)


def logger_time(type_c, index_c, n_c, instants: dict[str, Column]) -> Column:
    """The instant read by the format chosen for a file (its type and format index)."""
    type_c, index_c, n_c = col_(type_c), col_(index_c), col_(n_c)
    pairs = [(t, index_c == i, spec[1:]) for t, f in LOGGER_TIME_FORMATS.items() for i, spec in enumerate(f)]
    return _pick(type_c, n_c, instants, pairs)


def logger_format_name(type_c, index_c) -> Column:
    """The name of a logger type's ``index``-th format."""
    type_c, index_c = col_(type_c), col_(index_c)
    out = None
    for ltype, formats in LOGGER_TIME_FORMATS.items():
        for i, (name, *_rest) in enumerate(formats):
            cond = (type_c == ltype) & (index_c == i)
            out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    return out


def logger_format_order(type_c, index_c) -> Column:
    """The field order of a logger type's ``index``-th format, with which the format's name begins."""
    return F.substring(logger_format_name(type_c, index_c), 1, 3)


def logger_format_count(type_c) -> Column:
    """How many formats a logger type tries."""
    type_c = col_(type_c)
    out = None
    for ltype, formats in LOGGER_TIME_FORMATS.items():
        out = F.when(type_c == ltype, F.lit(len(formats))) if out is None \
            else out.when(type_c == ltype, F.lit(len(formats)))
    return out


# Year-first text accepted as a valid time: a date with '-' or '/', an optional time with
# trailing parts optional, and for the 'T' form a 'Z' or a +hh:mm / +hhmm offset.
_YEAR_FIRST = (
    r"^([0-9]{4})([-/])([0-9]{2})\2([0-9]{2})"
    r"(?:([ T])([0-9]{2})(?::([0-9]{2})(?::([0-9]{2}))?)?)?"
    r"(Z|[+-][0-9]{2}:?[0-9]{2})?$"
)


def year_first_instant(text_c) -> Column:
    """Parse year-first time text to a UTC instant, else null.

    Accepted: ``yyyy-MM-dd HH:mm:ss``, ``yyyy/MM/dd HH:mm:ss``, ``yyyy-MM-ddTHH:mm:ssZ`` and
    ``yyyy-MM-ddTHH:mm:ss`` with a ``+hh:mm`` or ``+hhmm`` offset; trailing time parts may be
    absent and count as zero. Month-first text is not accepted.
    """
    t = F.trim(col_(text_c))

    def g(i: int) -> Column:
        return F.regexp_extract(t, _YEAR_FIRST, i)

    matched = t.rlike(_YEAR_FIRST)
    sep, tsep, zone = g(2), g(5), g(9)
    form_ok = (
        # 'T' needs a zone; a space or a bare date takes none; the '/' date has no 'T' form.
        ((tsep == "T") & (zone != "") & (sep == "-"))
        | ((tsep != "T") & (zone == ""))
    )
    hh = F.when(g(6) == "", "00").otherwise(g(6))
    mi = F.when(g(7) == "", "00").otherwise(g(7))
    ss = F.when(g(8) == "", "00").otherwise(g(8))
    offset = (F.when((zone == "") | (zone == "Z"), F.lit("Z"))
              .otherwise(F.concat(F.substring(zone, 1, 3), F.lit(":"),
                                  F.substring(F.regexp_replace(zone, ":", ""), 4, 2))))
    text = F.concat(g(1), F.lit("-"), g(3), F.lit("-"), g(4), F.lit(" "), hh, F.lit(":"), mi,
                    F.lit(":"), ss, offset)
    return F.when(matched & form_ok, F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ssXXX")))


def year_first_text(text_c) -> Column:
    """Year-first time text as UTC ISO-8601; other non-blank text is kept, blank becomes null."""
    instant = year_first_instant(text_c)
    return F.when(is_blank(text_c), None).when(instant.isNotNull(), to_iso(instant)).otherwise(col_(text_c))
