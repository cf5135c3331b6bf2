"""Ingest saved index pages and sitting documents into ballot files, one folder per chamber and sitting.

Invalid input is written to ``<output>/quarantine`` with a reason and fails the run only if ``strict`` is set.
A strict run fails before writing any ballots.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, max_by, min_by, struct

from quorate.functions.ratios import zero_fill
from quorate.operators.constraints import filter_rejected
from quorate.operators.skew import join_shuffled, join_sized
from quorate.plans.listings import Listings
from quorate.schemas import BIGINT, DATE, SITTING, columns
from quorate.session import materialize, run_concurrently
from quorate.sources.pdf import Decoder, decode_documents, decode_pdf, explode_pdf_pages
from quorate.sources.sheets import (
    parse_sheets,
    sheet_ballots,
    get_rejected_sheets,
    split_text_pages,
)
from quorate.storage.batches import BATCH_COLUMN, BatchTable
from quorate.storage.sitting_folders import SittingFolders
from quorate.storage.snapshots import quarantine, write_with_quarantine

EDITION_ORDER = ["fetched_at", "doc_id"]
FINISHED_SCHEMA = columns(chamber_id=BIGINT, sitting_date=DATE, doc_id=BIGINT)


def get_editions(documents: DataFrame) -> DataFrame:
    """Return the metadata of the downloaded documents that have extracted text."""
    return documents.filter(col("text").isNotNull()).select(*SITTING, *EDITION_ORDER)


def get_first_editions(documents: DataFrame) -> DataFrame:
    """Return the ``doc_id`` of each sitting's earliest edition."""
    return (
        get_editions(documents)
        .groupBy(*SITTING)
        .agg(min_by("doc_id", struct(*EDITION_ORDER)).alias("doc_id"))
    )


def get_corrected_editions(documents: DataFrame) -> DataFrame:
    """Return the latest ``doc_id`` for each sitting with more than one edition."""
    latest_id = max_by("doc_id", struct(*EDITION_ORDER)).alias("doc_id")
    return (
        get_editions(documents)
        .groupBy(*SITTING)
        .agg(latest_id, count("*").alias("n"))
        .filter(col("n") > 1)
        .drop("n")
    )


def _get_listed_first_editions(
    index_pages: DataFrame, documents: DataFrame, output: str, strict: bool
) -> DataFrame:
    sittings = (
        Listings(documents.sparkSession, output)
        .update(index_pages, strict=strict)
        .select(*SITTING)
    )
    # The aggregation has already partitioned the editions by sitting, so a broadcast would save nothing.
    return join_shuffled(get_first_editions(documents), sittings, SITTING, "left_semi")


def write_editions(
    editions: DataFrame,
    documents: DataFrame,
    output: str,
    *,
    strict: bool = False,
    rejects_name: str = "sheets",
) -> SittingFolders:
    """Parse the documents listed in ``editions`` and overwrite each sitting's folder with its ballots."""
    selected_docs = join_sized(
        documents, editions.select("doc_id"), ["doc_id"], "left_semi"
    )
    sheets = materialize(parse_sheets(split_text_pages(selected_docs)), "sheets")
    folders = SittingFolders(documents.sparkSession, output)
    write = partial(folders.replace, editions, sheets)
    write_with_quarantine(
        get_rejected_sheets(sheets), output, rejects_name, write, strict=strict
    )
    return folders


def ingest_sittings(
    index_pages: DataFrame, documents: DataFrame, output: str, *, strict: bool = False
) -> SittingFolders:
    """Write the ballots from the first edition of every sitting listed in an index."""
    editions = materialize(
        _get_listed_first_editions(index_pages, documents, output, strict), "editions"
    )
    return write_editions(editions, documents, output, strict=strict)


def apply_corrections(
    documents: DataFrame, output: str, *, strict: bool = False
) -> SittingFolders:
    """Overwrite each republished sitting with its latest edition, even if that edition has no ballots."""
    editions = materialize(get_corrected_editions(documents), "editions")
    return write_editions(
        editions, documents, output, strict=strict, rejects_name="corrected_sheets"
    )


def _finished_sittings_table(spark: SparkSession, output: str) -> BatchTable:
    return BatchTable(spark, f"{output}/finished_sittings", FINISHED_SCHEMA)


def resume_ingest(
    index_pages: DataFrame, documents: DataFrame, output: str, *, strict: bool = False
) -> None:
    """Ingest like ``ingest_sittings``, skipping the sittings that earlier runs have finished.

    A sitting is marked as finished only after its folder is fully written. If a run is interrupted before that,
    the next run overwrites the partial output.
    """
    finished = _finished_sittings_table(documents.sparkSession, output)
    run_no = finished.next_batch_no()
    listed = _get_listed_first_editions(index_pages, documents, output, strict)
    pending = materialize(
        join_sized(listed, finished.read(), SITTING, "left_anti"), "editions"
    )
    if not pending.isEmpty():
        write_editions(
            pending,
            documents,
            output,
            strict=strict,
            rejects_name=f"sheets_by_run/run_no={run_no}",
        )
    finished.write(pending, run_no)


def get_ingest_progress(
    spark: SparkSession, output: str, *, last_run: bool = False
) -> DataFrame:
    """Return each finished sitting with its document id, the run that finished it, and its current ballot count.

    With ``last_run``, return only the latest run's sittings. Only the folders of the returned sittings are read.
    """
    runs = _finished_sittings_table(spark, output)
    finished = runs.read(runs.batches()[-1:] if last_run else None)
    counts = SittingFolders(spark, output).read(finished).groupBy(*SITTING).count()
    return join_sized(
        finished, materialize(counts, "ballot-counts"), SITTING, "left"
    ).select(
        *SITTING,
        "doc_id",
        col(BATCH_COLUMN).cast("int").alias("run_no"),
        zero_fill("count").alias("n_ballots"),
    )


def ingest_pdf_files(
    documents: DataFrame,
    output: str,
    *,
    decoder: Decoder = decode_pdf,
    strict: bool = False,
) -> DataFrame:
    """Extract ballots from the ``pdf`` column of a table or ``read_pdf_folder`` result, keeping file identifiers."""
    decoded = materialize(decode_documents(documents, decoder), "pdf-pages")
    sheets = parse_sheets(explode_pdf_pages(decoded))
    run_concurrently(
        documents.sparkSession,
        lambda: quarantine(
            filter_rejected(decoded.drop("pages")), output, "pdf_files", strict=strict
        ),
        lambda: quarantine(
            get_rejected_sheets(sheets), output, "pdf_sheets", strict=strict
        ),
    )
    return sheet_ballots(sheets)
