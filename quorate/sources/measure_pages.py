"""Parse measure web pages to extract the title and the committees of the first referral."""

from __future__ import annotations

from xml.etree.ElementTree import Element

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    pandas_udf,
    posexplode,
    sort_array,
    when,
)

from quorate.functions.text import WHITE_SPACE
from quorate.operators.ordered import (
    latest,
    with_row_number,
    with_previous_row,
    with_range_bucket,
)
from quorate.operators.skew import join_sized
from quorate.session import materialize
from quorate.sources.archive import is_ok_response
from quorate.sources.markup import select_elements, parse_html, get_text

# Selectors for event fields and committee names, and the text that marks a referral.
EVENT_FIELD_SELECTOR = (".DataGridItemSyle", "td", "div", "div", ".col-12", "div")
REFERRAL_MARKER = "Comisión(es):"
COMMITTEE_NAME_SELECTOR = ("div", ".smalltxt")
TITLE_XPATH = ".//*[@id='titulo']"

FETCH_ORDER = ["fetched_at", "page_id"]


def _extract_first_referral(page: Element) -> list[str] | None:
    """Return the committee names after the first referral marker, or None if no event field follows it."""
    marker_found = False
    for field in select_elements(page, *EVENT_FIELD_SELECTOR):
        if marker_found:
            names = (
                get_text(element).strip(WHITE_SPACE)
                for element in select_elements(field, *COMMITTEE_NAME_SELECTOR)
            )
            return [name for name in names if name]
        marker_found = get_text(field).startswith(REFERRAL_MARKER)
    return None if marker_found else []


def _extract_title(page: Element) -> str:
    element = page.find(TITLE_XPATH)
    return "" if element is None else get_text(element)


def _parse_pages(pages: pd.Series) -> pd.DataFrame:
    trees = map(parse_html, pages)
    return pd.DataFrame(
        [(_extract_title(tree), _extract_first_referral(tree)) for tree in trees],
        columns=["title", "committees"],
    )


def is_usable_page() -> Column:
    return is_ok_response() & col("html").isNotNull()


def parse_measure_pages(pages: DataFrame) -> DataFrame:
    """Extract ``title`` and ``committees`` from each usable page without shuffling the HTML.

    A page with no event field after its referral marker gets null committees and a rejection ``reason``.
    """
    # Marked non-deterministic only to stop the optimizer from re-evaluating the UDF in filters.
    parse_udf = pandas_udf(
        _parse_pages, "title string, committees array<string>"
    ).asNondeterministic()
    parsed = pages.where(is_usable_page()).select(
        "page_id", "measure_id", "fetched_at", parse_udf("html").alias("page")
    )
    reason = when(col("page.committees").isNull(), "nothing_after_marker")
    return parsed.select(
        "page_id", "measure_id", "fetched_at", "page.*", reason.alias("reason")
    )


def get_latest_pages(parsed_pages: DataFrame) -> DataFrame:
    """Return the most recently fetched parsed page for each measure."""
    return latest(parsed_pages, ["measure_id"], FETCH_ORDER)


def explode_referrals(parsed_pages: DataFrame) -> DataFrame:
    """Return one row per committee on each parsed page, numbered in page order and keeping duplicates."""
    exploded = parsed_pages.select(
        "measure_id", posexplode("committees").alias("place", "committee")
    )
    return exploded.select(
        "measure_id", (col("place") + 1).alias("position"), "committee"
    )


def build_referral_history(pages: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each measure's committee set across page fetches."""
    measure_key = ["measure_id"]
    valid_pages = parse_measure_pages(pages).where(col("reason").isNull())
    committee_sets = valid_pages.select(
        *measure_key,
        *FETCH_ORDER,
        sort_array(array_distinct("committees")).alias("committees"),
    )
    fetches = with_range_bucket(
        materialize(committee_sets, "committee-sets"), measure_key, FETCH_ORDER
    )
    changes = (
        with_previous_row(fetches, measure_key, FETCH_ORDER)
        .where(~col("committees").eqNullSafe(col("previous.committees")))
        .drop("previous")
    )
    periods = with_row_number(
        materialize(changes, "referral-changes"), measure_key, FETCH_ORDER
    ).select(
        *measure_key,
        col("position").cast("int").alias("version"),
        "committees",
        col("fetched_at").alias("valid_from"),
    )
    period_ends = periods.where(col("version") > 1).select(
        *measure_key,
        (col("version") - 1).alias("version"),
        col("valid_from").alias("valid_to"),
    )
    return join_sized(periods, period_ends, [*measure_key, "version"], "left")
