"""Scheduled jobs. Unlike queries, they reuse the same output location across runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quorate import filesystem, schemas
from quorate.functions.votes import FOCUS_PARTY
from quorate.plans import (
    build,
    history,
    ingest,
    lookups,
    publish,
    recurring,
    upkeep,
    verification,
)
from quorate.plans.corrections import propagate, read_corrections
from quorate.session import materialize
from quorate.sources.archive import Archive
from quorate.storage.database import Database, credentials
from quorate.storage.sitting_folders import SittingFolders
from quorate.storage.store import Store, open_existing_store
from quorate.streaming.agreement import PairAgreement
from quorate.streaming.attendance import AbsenceCounts, WeeklyTurnout
from quorate.streaming.feeds import Feed, catch_up
from quorate.streaming.intake import CurrentReferrals, LatestBallots, SheetIngest
from quorate.streaming.outcomes import BallotOutcomes


def update(
    spark: SparkSession, data_dir: str, *, output: str, strict: bool = False
) -> DataFrame:
    """Ingest pending sittings from the index into CSV folders and report their progress."""
    archive = Archive(spark, data_dir)
    ingest.resume_ingest(
        archive.index_pages, archive.sitting_docs, output, strict=strict
    )
    return ingest.get_ingest_progress(spark, output, last_run=True)


def load_store(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str,
    term: int = build.DEFAULT_TERM,
    party: str = FOCUS_PARTY,
    ingested: str | None = None,
    corrections: bool = False,
    part_rows: int | None = None,
) -> DataFrame:
    """Load the roster and all staged ballots into the store at ``output`` and refresh its view and main reports.

    If ``ingested`` is set to the output folder of ``update``, ballots are loaded from there instead. A row that
    conflicts with a stored vote is quarantined, or overwrites it if ``corrections`` is set. Returns row counts by
    status, or by action for corrections. Tables are split into parts of at most ``part_rows`` rows; aim for a few
    hundred megabytes per part.
    """
    if ingested and corrections:
        raise ValueError(
            "Corrections need staged lines, which say when they were received."
        )
    if ingested and not filesystem.exists(spark, SittingFolders(spark, ingested).path):
        raise FileNotFoundError(f"No sittings have been ingested into {ingested}.")
    archive = Archive(spark, data_dir)
    store = Store(spark, output, part_rows)
    ballots_df = (
        materialize(SittingFolders(spark, ingested).read(), "lines")
        if ingested
        else archive.staged_ballots
    )
    table_build = build.Build(
        ballots_df, lookups.refresh_referrals(store, archive), archive.name_aliases
    )
    load_status_df = recurring.load_build(
        store, table_build, archive.roster, term, party, corrections=corrections
    )
    return load_status_df.groupBy("action" if corrections else "status").count()


def correct_store(
    spark: SparkSession, store_dir: str, *, corrections_dir: str
) -> DataFrame:
    """Apply corrections to a store's tables, view and reports, and count the view rows affected by each.

    ``corrections_dir`` may contain any of names, votes, results, referrals, roster, withdrawn_ballots and
    withdrawn_results, each as ``.csv`` or ``.parquet``.
    """
    store = open_existing_store(spark, store_dir)
    return propagate(
        store,
        read_corrections(spark, corrections_dir),
        upkeep.report_party(store) or FOCUS_PARTY,
    )


def compact_store(
    spark: SparkSession, store_dir: str, *, part_rows: int | None = None
) -> DataFrame:
    """Compact the small parts of a store's tables and return each table's part count before and after.

    Rows are unchanged and derived data is not recomputed. Increase ``part_rows`` if the store has outgrown its limit.
    """
    counts = [
        (name, *n_parts)
        for name, n_parts in open_existing_store(spark, store_dir, part_rows)
        .compact()
        .items()
    ]
    return spark.createDataFrame(counts, "table_name string, n_before int, n_after int")


def verify_store(
    spark: SparkSession, store_dir: str, *, mend: bool = False
) -> DataFrame:
    """Count a store's column constraint, key and layout violations, and the dates for which its view is stale.

    Returns no rows for a valid store. If ``mend`` is set, inconsistencies in the view and reports are repaired.
    """
    return verification.verify(open_existing_store(spark, store_dir), mend=mend)


def store_history(
    spark: SparkSession, store_dir: str, *, last: int = 20, since: int | None = None
) -> DataFrame:
    """List the tables changed in a store's ``last`` versions, or count the rows changed ``since`` a given version."""
    store = open_existing_store(spark, store_dir)
    return (
        history.get_recent_versions(store, last)
        if since is None
        else history.changes_since(store, since)
    )


def restore_store(spark: SparkSession, store_dir: str, *, version: int) -> DataFrame:
    """Roll back all loads and corrections after ``version`` and count the rows added and removed by the rollback."""
    store = open_existing_store(spark, store_dir)
    previous_version = store.manifest.next_number - 1
    history.restore(store, version)
    return history.changes_since(store, previous_version)


def retired_folders(spark: SparkSession, store_dir: str) -> DataFrame:
    """List the store folders superseded by newer versions, for a cleanup job to delete."""
    paths = open_existing_store(spark, store_dir).retired_folders()
    return spark.createDataFrame([(path,) for path in paths], "path string")


def publish_store(
    spark: SparkSession,
    store_dir: str,
    *,
    url: str | None = None,
    user: str | None = None,
    password_variable: str | None = None,
    connections: int = 8,
) -> DataFrame:
    """Sync a store's four tables to the database at a JDBC ``url``, or by default to CSV in its ``export`` folder."""
    tables = Archive(spark, open_existing_store(spark, store_dir).manifest.folder)
    if url is None:
        return publish.export_tables(tables, store_dir)
    database = Database(spark, url, credentials(user, password_variable), connections)
    publish.mirror_to_database(tables, database, store_dir)
    return publish.verify_database(tables, database)


def follow(
    spark: SparkSession, landing_dir: str, *, output: str, table: str
) -> DataFrame:
    """Incrementally update a streaming table from the files that have landed since its last run.

    ``table`` is sheet_ballots, latest_ballots, current_referrals, absence_counts, weekly_turnout, pair_agreement
    or ballot_outcomes. Input lands in one subfolder per table, such as ``ballots``, alongside ``roster.parquet``.
    """
    jobs = {
        "sheet_ballots": lambda: (SheetIngest(spark, output), schemas.SITTING_DOCS),
        "latest_ballots": lambda: (
            LatestBallots(spark, output),
            schemas.STAGED_BALLOTS,
        ),
        "current_referrals": lambda: (
            CurrentReferrals(spark, output),
            schemas.MEASURE_PAGES,
        ),
        "absence_counts": lambda: (
            AbsenceCounts(spark, output, Archive(spark, landing_dir).roster),
            schemas.BALLOTS,
        ),
        "weekly_turnout": lambda: (WeeklyTurnout(spark, output), schemas.BALLOTS),
        "pair_agreement": lambda: (PairAgreement(spark, output), schemas.BALLOTS),
        "ballot_outcomes": lambda: (
            BallotOutcomes(spark, output),
            schemas.BALLOTS,
            schemas.RESULTS,
        ),
    }
    if table not in jobs:
        raise ValueError(
            f"There is no streamed table {table!r}; choose from {', '.join(jobs)}."
        )
    job, *input_specs = jobs[table]()
    catch_up(
        job.writers(*(Feed(spark, landing_dir, spec).stream() for spec in input_specs))
    )
    return job.read()


LOAD_COMMANDS = update, load_store, correct_store, publish_store, follow
MAINTENANCE_COMMANDS = (
    verify_store,
    store_history,
    restore_store,
    compact_store,
    retired_folders,
)
COMMANDS = {job.__name__: job for job in (*LOAD_COMMANDS, *MAINTENANCE_COMMANDS)}
