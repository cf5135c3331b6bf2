"""Parse a chamber's index pages, which have one HTML table row per sitting linking to its vote document."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, lit, pandas_udf, posexplode, size, when

from quorate.functions.dates import spanish_date
from quorate.functions.measures import document_url
from quorate.functions.text import (
    single_element_or_null,
    first_matching_label,
    strip,
    whole_number,
)
from quorate.operators.skew import join_skewed
from quorate.sources.archive import is_ok_response
from quorate.sources.markup import select_elements, parse_html, get_text

TABLE_ROWS = "array<struct<cells: array<string>, links: array<struct<href: string, label: string>>>>"


def _parse_table_rows(html: str) -> list[dict]:
    rows = []
    for row in select_elements(parse_html(html), "table", "tbody", "tr"):
        cells = [cell for cell in row if cell.tag in ("td", "th")]
        links = cells[0].iter("a") if cells else ()
        rows.append(
            {
                "cells": [get_text(cell) for cell in cells],
                "links": [
                    {"href": link.get("href"), "label": get_text(link)}
                    for link in links
                ],
            }
        )
    return rows


def _parse_table_rows_batch(pages: pd.Series) -> pd.Series:
    return pages.map(_parse_table_rows, na_action="ignore")


def index_rows(pages: DataFrame) -> DataFrame:
    """Parse all table rows from successfully fetched pages, keeping duplicates.

    ``reason`` holds the validation error and is null for valid rows. The raw ``cells`` are retained so
    invalid rows can be corrected.
    """
    table_rows = pandas_udf(_parse_table_rows_batch, TABLE_ROWS)("html")
    rows = pages.where(is_ok_response() & col("html").isNotNull()).select(
        "page_id",
        "chamber_id",
        "fetched_at",
        posexplode(table_rows).alias("place", "row"),
    )
    cells = col("row.cells")
    link = single_element_or_null(col("row.links"))
    parsed_rows = rows.select(
        "page_id",
        (col("place") + 1).alias("row_no"),
        "chamber_id",
        "fetched_at",
        spanish_date(link["label"], at_end=True).alias("sitting_date"),
        link["href"].alias("href"),
        whole_number(strip(get(cells, 1))).alias("index_no"),
        get(cells, 2).alias("assembly"),
        get(cells, 3).alias("session_label"),
        cells.alias("cells"),
    )
    error_conditions = {
        "missing_cells": size("cells") < 4,
        "link": col("href").isNull(),
        "sitting_date": col("sitting_date").isNull(),
        "index_no": col("index_no").isNull(),
    }
    return parsed_rows.withColumn("reason", first_matching_label(error_conditions))


def get_failed_fetches(pages: DataFrame) -> DataFrame:
    """Return the pages that are skipped because the server did not respond with status 200."""
    return (
        pages.where(~is_ok_response())
        .drop("html")
        .withColumn("reason", lit("http_status"))
    )


def with_document_url(
    rows: DataFrame, chambers: DataFrame, pages: DataFrame
) -> DataFrame:
    """Add ``pdf_url`` to index rows parsed from ``pages``; it is null for an unknown chamber."""
    hosts = chambers.select("chamber_id", "host")
    with_host = join_skewed(
        rows,
        hosts,
        ["chamber_id"],
        "left",
        spread_by=["page_id", "row_no"],
        skew_like=pages,
    )
    return with_host.withColumn("pdf_url", document_url(col("host"), col("href")))


def index_entries(pages: DataFrame, chambers: DataFrame) -> DataFrame:
    """Return the listed sittings with their document URLs. Invalid rows are kept with null fields and ``ok`` false."""
    ok = col("reason").isNull()
    fields = ("sitting_date", "pdf_url", "index_no", "assembly", "session_label")
    return with_document_url(index_rows(pages), chambers, pages).select(
        "page_id",
        "row_no",
        "chamber_id",
        ok.alias("ok"),
        *(when(ok, col(name)).alias(name) for name in fields),
    )
