"""Expressions over JSON documents stored as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col_


def _quote_bare_na(doc: Column) -> Column:
    """Turn a bare ``NA`` value token into the string ``"NA"`` so the document parses.

    A token is bare when only whole strings follow it; text inside a string stays as it is.
    """
    whole_strings = r'''(?=(?:[^"\\]++|\\.|"(?:[^"\\]++|\\.)*+")*+$)'''
    return F.regexp_replace(doc, r'(?s)([:\[,]\s*)NA(?=\s*[,}\]])' + whole_strings, '$1"NA"')


def _element_is_na(v: Column) -> Column:
    return v.isNull() | (v == "NA")


def json_na_keys(doc_c) -> Column:
    """Top-level keys whose value is NA: null, the text ``NA``, a bare ``NA`` token, or an array
    holding such an element. Keys come in document order; blank or unreadable documents give an
    empty array.
    """
    doc = _quote_bare_na(col_(doc_c))
    m = F.from_json(doc, "map<string,string>", {"mode": "PERMISSIVE"})
    entries = F.coalesce(F.map_entries(m), F.array().cast("array<struct<key:string,value:string>>"))

    def is_na(e: Column) -> Column:
        v = e["value"]
        arr = F.from_json(v, "array<string>")
        return _element_is_na(v) | (F.trim(v).startswith("[") & F.coalesce(
            F.exists(arr, _element_is_na), F.lit(False)))

    return F.transform(F.filter(entries, is_na), lambda e: e["key"])


def json_set_number(doc_c, key: str, value_c) -> Column:
    """Set ``key`` to a number in a JSON object, replacing any existing value.

    A document that only parses with its single quotes read as double quotes is read so, and a null
    document starts as ``{}``. A null value leaves the document unchanged. The result is compact JSON text;
    a document that isn't a readable object keeps its text.
    """
    text = F.coalesce(col_(doc_c), F.lit("{}"))
    document = F.coalesce(F.try_parse_json(text), F.try_parse_json(F.regexp_replace(text, "'", '"')))
    parsed = F.try_variant_get(document, "$", "map<string,variant>")
    value = col_(value_c)
    kept = F.map_filter(parsed, lambda k, v: k != F.lit(key))
    updated = F.map_concat(kept, F.create_map(F.lit(key), F.parse_json(value.cast("string"))))
    return F.coalesce(F.when(value.isNull(), F.to_json(parsed)).otherwise(F.to_json(updated)), text)
