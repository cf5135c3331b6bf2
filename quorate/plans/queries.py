"""Job entry points. Each runs end to end on a directory of input tables and returns its results.

Each writes to ``output``, which defaults to a new directory in the shared scratch space. Load jobs use the store in
that directory. If the target table is missing, they initialize it with a copy of the input table, which is never
modified. Any existing view, reports and SQL names in the store are refreshed as well.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from quorate.functions.votes import FOCUS_PARTY
from quorate.plans import (
    coverage,
    ingest,
    lookups,
    recurring,
    revisions,
    stored_view,
)
from quorate.plans.project import Pipeline
from quorate.reports.view import VIEW_ORDER
from quorate.schemas import MEASURES, NAME_ALIASES, NAME_CORRECTIONS, ROSTER, TIME
from quorate.session import empty_df, run_concurrently, new_scratch_path
from quorate.sources import ballot_files, measure_pages
from quorate.sources.archive import Archive
from quorate.sources.pdf import read_pdf_folder
from quorate.storage.parts import RangePartitionedTable
from quorate.storage.store import Store, open_existing_store


def _before(df: DataFrame, column: str, cutoff: str) -> DataFrame:
    return df.filter(col(column) < lit(cutoff).cast(TIME))


def ingest_sittings(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Parse the listed sittings' documents into CSV directories and return the ballots read back from them."""
    archive = Archive(spark, data_dir)
    output = output or new_scratch_path(spark, "ingest")
    sitting_folders = ingest.ingest_sittings(
        archive.index_pages, archive.sitting_docs, output, strict=strict
    )
    return sitting_folders.read().drop("doc_id")


def ingest_pdf_files(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    pdf_folder: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Extract ballots from the archive's PDF-only documents, or from the files in ``pdf_folder`` if given."""
    archive = Archive(spark, data_dir)
    documents = (
        read_pdf_folder(spark, pdf_folder)
        if pdf_folder
        else archive.sitting_docs.select("doc_id", "pdf")
    )
    return ingest.ingest_pdf_files(
        documents, output or new_scratch_path(spark, "pdf-ingest"), strict=strict
    )


def resume_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    stopped_at: str = "2023-01-01",
) -> DataFrame:
    """Ingest fetches before ``stopped_at``, resume twice on all input, and report which run processed each sitting."""
    archive = Archive(spark, data_dir)
    output = output or new_scratch_path(spark, "resumed-ingest")
    inputs = [archive.index_pages, archive.sitting_docs]
    ingest.resume_ingest(
        *(_before(df, "fetched_at", stopped_at) for df in inputs), output
    )
    for _ in range(2):
        ingest.resume_ingest(*inputs, output)
    return ingest.get_ingest_progress(spark, output)


def replace_sitting_files(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write every sitting's first edition, apply the corrected editions, and return the stored rows."""
    documents = Archive(spark, data_dir).sitting_docs
    output = output or new_scratch_path(spark, "corrected-ingest")
    ingest.write_editions(ingest.get_first_editions(documents), documents, output)
    return ingest.apply_corrections(documents, output).read()


def document_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ballots that a chamber added or removed when it republished a sitting's document."""
    return revisions.document_revisions(Archive(spark, data_dir).sitting_docs)


def sitting_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the processing status of each known sitting: listed, downloaded, parsed, staged or stored."""
    return coverage.sitting_coverage(Archive(spark, data_dir))


def _load_ballot_files(
    archive: Archive, csv_root: str | None, written_before: str | None = None
) -> DataFrame:
    """Read the files under ``csv_root``, or else restore the archived ones, optionally filtering by write time."""
    if csv_root:
        files = ballot_files.read_ballot_files(archive.spark, csv_root)
        return _before(files, "written_at", written_before) if written_before else files
    archived_files = (
        _before(archive.ballot_files, "written_at", written_before)
        if written_before
        else archive.ballot_files
    )
    return ballot_files.restore_files(
        archived_files, new_scratch_path(archive.spark, "csv-files")
    )


def _namespace(store_dir: str | None) -> str:
    """Return the SQL namespace. Scratch stores get a random suffix to avoid collisions with a persistent store."""
    return "roll_calls" if store_dir else f"roll_calls_{uuid.uuid4().hex[:8]}"


def votes_view(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Materialize the denormalized view of ballots with party, committees and outcome, and return it sorted."""
    archive = Archive(spark, data_dir)
    output = output or new_scratch_path(spark, "view")
    return stored_view.write_view(archive, output).orderBy(*VIEW_ORDER)


def refresh_votes_view(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    first_stored_at: str = "2024-01-01",
) -> DataFrame:
    """Build the view as of ``first_stored_at``, refresh it incrementally, and return row counts before and after."""
    archive = Archive(spark, data_dir)
    view = stored_view.IncrementalView(
        spark, output or new_scratch_path(spark, "growing-view")
    )
    ballots, results = (
        _before(df, "loaded_at", first_stored_at)
        for df in (archive.ballots, archive.results)
    )
    view.refresh(ballots, archive.roster, archive.measures, results)
    return view.growth(
        view.refresh(archive.ballots, archive.roster, archive.measures, archive.results)
    )
