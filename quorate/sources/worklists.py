"""Build worklists of pending downloads and lookups. Fetching itself happens outside Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, concat, count, lit, max_by, struct

from quorate.functions.measures import (
    document_file_name,
    format_measure_identifier,
    measure_url,
)
from quorate.functions.ratios import zero_fill
from quorate.operators.ordered import (
    get_first_per_group,
    with_row_number,
    with_range_bucket,
)
from quorate.operators.skew import join_sized, join_skewed
from quorate.schemas import SITTING
from quorate.sources.index_pages import with_document_url
from quorate.sources.measure_pages import FETCH_ORDER, is_usable_page

LISTING_ORDER = ["fetched_at", "page_id", "row_no"]


def get_first_listings(listings: DataFrame) -> DataFrame:
    """Deduplicate valid index page rows, keeping the first listing of each sitting."""
    return get_first_per_group(listings, SITTING, LISTING_ORDER)


def find_pending_downloads(
    listings: DataFrame, chambers: DataFrame, documents: DataFrame
) -> DataFrame:
    """Return listed sittings with no downloaded document, each with the URL from its first listing."""
    downloaded = documents.select(*SITTING).distinct()
    pending = join_sized(
        get_first_listings(listings[*SITTING, *LISTING_ORDER, "href"]),
        downloaded,
        SITTING,
        "left_anti",
    )
    return with_document_url(pending, chambers, listings).select(
        *SITTING, "pdf_url", document_file_name(col("sitting_date")).alias("file_name")
    )


def build_lookup_worklist(ballots: DataFrame, chambers: DataFrame) -> DataFrame:
    """Return the distinct bills to look up, aliased '_1', '_2', ... for one batched request per chamber."""
    chamber_key = ["chamber_id"]
    order_cols = ["identifier"]
    measures = (
        ballots.select(*chamber_key, "measure_type", "measure_no").dropna().distinct()
    )
    identifier = format_measure_identifier(col("measure_type"), col("measure_no"))
    identifiers = with_range_bucket(
        measures.select(*chamber_key, identifier.alias("identifier")),
        chamber_key,
        order_cols,
    )
    sessions = chambers.select(*chamber_key, "jurisdiction", "session_name")
    ranked = with_row_number(identifiers, chamber_key, order_cols)
    return join_skewed(
        ranked, sessions, chamber_key, spread_by=order_cols, skew_like=identifiers
    ).select(
        *chamber_key,
        "identifier",
        concat(lit("_"), "position").alias("request_alias"),
        "jurisdiction",
        "session_name",
    )


def find_pending_measure_pages(
    sources: DataFrame, measure_pages: DataFrame, chambers: DataFrame
) -> DataFrame:
    """Return known measures with no usable page, with their URL, fetch attempt count and last status."""
    attempts = measure_pages.groupBy("measure_id").agg(
        count("*").alias("n_attempts"),
        bool_or(is_usable_page()).alias("fetched"),
        max_by("status", struct(*FETCH_ORDER)).alias("last_status"),
    )
    measures = sources.select("chamber_id", "measure_id").distinct()
    with_attempts = join_skewed(
        measures,
        attempts,
        ["measure_id"],
        "left",
        spread_by=["chamber_id"],
        skew_like=sources,
    )
    pending = with_attempts.filter(~col("fetched").eqNullSafe(True))
    chamber_urls = chambers.select("chamber_id", "measure_page_url")
    return join_skewed(
        pending,
        chamber_urls,
        ["chamber_id"],
        "left",
        spread_by=["measure_id"],
        skew_like=sources,
    ).select(
        "chamber_id",
        "measure_id",
        measure_url(col("measure_page_url"), col("measure_id")).alias("measure_url"),
        zero_fill("n_attempts").alias("n_attempts"),
        "last_status",
    )
