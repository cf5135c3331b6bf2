"""Queries over the archived inputs. Each function takes the directory containing the input tables.

Queries that write accept an ``output`` directory, which defaults to a new one in the shared scratch space.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quorate.functions.measures import format_measure_identifier
from quorate.functions.text import clean_lines
from quorate.operators.constraints import filter_valid, filter_rejected
from quorate.plans.listings import Listings
from quorate.schemas import LINE, SITTING
from quorate.session import materialize, new_scratch_path
from quorate.sources import ballot_files, index_pages, measure_pages, sheets, worklists
from quorate.sources.archive import Archive
from quorate.storage.snapshots import quarantine

PAGE = ["doc_id", "page_no"]


def _load_parsed_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    return sheets.parse_sheets(
        sheets.split_text_pages(Archive(spark, data_dir).sitting_docs)
    )


def index_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sittings listed on archived index pages, with date, URL, number, assembly and session."""
    archive = Archive(spark, data_dir)
    return index_pages.index_entries(archive.index_pages, archive.chambers)


def document_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned lines of each document page, with a flag marking vote sheets."""
    pages = sheets.split_text_pages(Archive(spark, data_dir).sitting_docs)
    text = col("text")
    return pages.select(
        *PAGE, clean_lines(text).alias("lines"), sheets.is_sheet(text).alias("is_sheet")
    )


def sheet_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the measure type, number and identifiers for each vote sheet."""
    measure_type = col("measure_type")
    measure_no = col("measure_no")
    return _load_parsed_sheets(spark, data_dir).select(
        *PAGE,
        measure_type,
        measure_no,
        format_measure_identifier(measure_type, measure_no).alias("identifier"),
        format_measure_identifier(measure_type, measure_no, padded=True).alias(
            "padded_identifier"
        ),
    )


def sheet_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome, roll number and date of each vote sheet; unparseable fields are null."""
    return _load_parsed_sheets(spark, data_dir).select(
        *PAGE, "outcome", "roll_no", "vote_date"
    )


def sheet_ballots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per ballot on each valid vote sheet, with the sheet's header fields."""
    return sheets.sheet_ballots(_load_parsed_sheets(spark, data_dir)).select(
        *PAGE, "line_no", *LINE
    )


def sheet_rejects(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Return unparseable vote sheets with their rejection reasons, and quarantine their text."""
    output = output or new_scratch_path(spark, "sheet-rejects")
    rejects = quarantine(
        sheets.get_rejected_sheets(_load_parsed_sheets(spark, data_dir)),
        output,
        "sheets",
    )
    return rejects.select(*PAGE, *SITTING, "reason")


def compile_ballot_files(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    csv_root: str | None = None,
) -> DataFrame:
    """Combine the chambers' per-sitting CSV files into one typed table, quarantining invalid records.

    Files are read from ``<csv_root>/<chamber id>`` if given, or else restored from the archive to scratch directories.
    """
    output = output or new_scratch_path(spark, "compiled-ballots")
    if csv_root is None:
        files = ballot_files.restore_files(
            Archive(spark, data_dir).ballot_files, new_scratch_path(spark, "csv-files")
        )
    else:
        files = ballot_files.read_ballot_files(spark, csv_root)
    records = materialize(ballot_files.parse_ballot_files(files), "records")
    quarantine(
        filter_rejected(records).select("chamber_id", "file_name", "record", "reason"),
        output,
        "csv_records",
    )
    return filter_valid(records).drop("record")


def referral_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of each measure's committees across page fetches."""
    return measure_pages.build_referral_history(Archive(spark, data_dir).measure_pages)


def pending_downloads(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Return the sittings listed on index pages whose documents have not been downloaded.

    Given the ``output`` of an earlier run or ingest, only index pages fetched since then are parsed.
    """
    archive = Archive(spark, data_dir)
    listings = Listings(spark, output or new_scratch_path(spark, "listings"))
    return worklists.find_pending_downloads(
        listings.update(archive.index_pages), archive.chambers, archive.sitting_docs
    )


def lookup_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bill lookups to request for the parsed ballots."""
    archive = Archive(spark, data_dir)
    return worklists.build_lookup_worklist(archive.staged_ballots, archive.chambers)
