"""Incremental loads into a persistent store, preserving earlier loads in its tables, view and reports.

Each load commits the tables and the view atomically, then refreshes the reports. Names are corrected using the given
aliases and the name repairs saved in the store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from quorate.plans import file_ledger, load, upkeep
from quorate.plans.build import Build, invalid_lines
from quorate.plans.name_repair import corrected_build, corrections_in_force
from quorate.session import run_concurrently
from quorate.storage.snapshots import quarantine
from quorate.storage.store import Store


def _append_to_tables(
    store: Store, table_build: Build, term: int, *, corrections: bool = False
) -> DataFrame:
    def load_ballots() -> DataFrame:
        if corrections:
            return load.merge_ballots(
                store, table_build.ballot_lines("received_at", "line_id")
            )
        return load.append_ballots(store, table_build.ballots())

    load_statuses, *_ = run_concurrently(
        store.spark,
        load_ballots,
        lambda: load.append_results(store, table_build.results()),
        lambda: load.merge_measures(store, table_build.measures(term)),
    )
    return load_statuses


def load_build(
    store: Store,
    table_build: Build,
    roster: DataFrame,
    term: int,
    party: str,
    *,
    corrections: bool = False,
) -> DataFrame:
    """Load a build and any new roster members into a store, and return each ballot's load status.

    A line that conflicts with a stored vote is quarantined, or overwrites that vote if ``corrections`` is set.
    """
    with store.transaction():
        table_build = corrected_build(store, table_build)
        load_statuses, *_ = run_concurrently(
            store.spark,
            lambda: _append_to_tables(
                store, table_build, term, corrections=corrections
            ),
            lambda: load.load_roster(store, roster),
            lambda: quarantine(invalid_lines(table_build.lines), store.folder, "lines"),
        )
        upkeep.refresh_view(store)
    upkeep.refresh_reports(store, party)
    return load_statuses


def load_files(
    store: Store,
    files: DataFrame,
    roster: DataFrame,
    referrals: DataFrame,
    aliases: DataFrame,
    term: int,
    party: str,
) -> None:
    """Load records from the chambers' CSV files and sync the stored roster to match ``roster``.

    Pass all files on every run. Only new and changed files are parsed, and a previously seen line is still loaded
    once its measure has an id and a committee. Nothing is written if there is no new input.
    """

    def load_lines() -> None:
        if table_build := file_ledger.prepare_incremental_build(
            store, files, referrals, corrections_in_force(store, aliases), term
        ):
            _append_to_tables(store, table_build, term)

    with store.transaction():
        run_concurrently(store.spark, load_lines, lambda: store.roster.mirror(roster))
        upkeep.refresh_view(store)
    upkeep.refresh_reports(store, party)
