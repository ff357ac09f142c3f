"""Readers for landed spreadsheet exports.

A sheet payload is the JSON a sheet service returns: ``columns[].title`` and
``rows[].cells[].value``. Large sheets arrive as many payloads (pages), one per row of the input
DataFrame, so flattening is spread over tasks; no payload is gathered on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.columns import unique_names

PAYLOAD_SCHEMA = ("struct<columns: array<struct<title: string>>, "
                  "rows: array<struct<cells: array<struct<value: string>>>>>")


def sheet_titles(payloads: DataFrame, payload_col: str = "payload") -> list[str]:
    """All column titles of the pages, in the order of their places."""
    titles = payloads.select(F.posexplode(F.from_json(payload_col, PAYLOAD_SCHEMA)["columns"]["title"]).alias("place", "title"))
    first = titles.where("title is not null").groupBy("title").agg(F.min("place").alias("place"))
    return [r.title for r in first.orderBy("place", "title").collect()]


def flatten_sheet_payloads(payloads: DataFrame, titles: list[str], payload_col: str = "payload",
                           keys: list[str] | None = None) -> DataFrame:
    """Sheet payloads to an all-text table: one row a sheet row, one column a title.

    A page's cells belong to its own titles by position, so column order may differ between pages. Absent
    cells and titles are null; a payload that isn't such an object gives no rows. A title that repeats a key or, but for
    case, another title gets a number behind it.
    """
    keys = keys or []
    page = payloads.select(*keys, F.from_json(payload_col, PAYLOAD_SCHEMA).alias("__page"))
    rows = page.select(*keys, F.col("__page.columns.title").alias("__titles"), F.posexplode("__page.rows").alias("row_index", "__row"))
    return rows.select(*keys, "row_index", *[
        F.get("__row.cells", (F.array_position("__titles", t) - 1).cast("int"))["value"] for t in titles]).toDF(
        *unique_names([*keys, "row_index", *titles]))


def unreadable_payloads(payloads: DataFrame, payload_col: str = "payload") -> DataFrame:
    """The payloads that aren't an object with columns and rows."""
    page = F.from_json(payload_col, PAYLOAD_SCHEMA)
    return payloads.where(page["columns"].isNull() | page["rows"].isNull())
