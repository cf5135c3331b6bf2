"""Track the chambers' loaded CSV files, so an incremental load parses and processes only what has changed.

The ledger stores each file's name, size and modification time, its parsed records, and the ids, committees and
corrections they were loaded with. Every stored key includes a measure id, so measures are independent of each other.
A load therefore reprocesses only the measures whose inputs have changed, with all their lines, and produces the same
result as a full reload.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from quorate.operators.bloom import might_match
from quorate.operators.constraints import filter_valid, count_keys_by_side
from quorate.operators.skew import join_sized, join_skewed
from quorate.plans.build import Build, invalid_lines
from quorate.plans.name_repair import as_aliases
from quorate.schemas import LINE, LOADED_FILES, NUMBERED, PERSON
from quorate.session import materialize, run_concurrently
from quorate.sources import ballot_files
from quorate.storage.parts import RangePartitionedTable
from quorate.storage.snapshots import quarantine
from quorate.storage.store import Store
from quorate.storage.versions import VersionPointer

LOAD = "load"
TERM = "loaded_term"
QUARANTINE = "quarantine"
SIDE_TABLES = BROKEN_RECORDS, INVALID_LINES = "csv_records", "lines"
FILE = LOADED_FILES.columns


def _lines(records: DataFrame) -> DataFrame:
    return filter_valid(records).select("chamber_id", "file_name", *LINE)


def _parse_new_files(files: DataFrame, new_files: DataFrame) -> DataFrame | None:
    """Parse ``new_files``, or return None if there are none. Files older than the oldest new file are not opened."""
    (min_written_at,) = new_files.agg(F.min(unix_micros("written_at"))).first()
    if min_written_at is None:
        return None
    recent = files.filter(col("written_at") >= timestamp_micros(lit(min_written_at)))
    return materialize(
        ballot_files.parse_ballot_files(
            join_sized(recent, new_files, FILE, "left_semi"), FILE
        ),
        "records",
    )


def _refresh_quarantine(store: Store) -> None:
    """Quarantine the records that cannot be loaded, reading only those from files changed since the last refresh.

    Falls back to a full refresh if the quarantine versions differ from those recorded, for example after an
    interrupted run or a load of staged lines.
    """

    def get_quarantine_versions() -> list[int]:
        return [
            VersionPointer(store.spark, f"{store.folder}/quarantine/{name}").latest()[0]
            for name in SIDE_TABLES
        ]

    if store.manifest.get(QUARANTINE) == get_quarantine_versions():
        changed_files = materialize(
            store.loaded_files.changed_keys(QUARANTINE, ballot_files.FILE_KEY),
            "changed-files",
        )
        existing_files = join_sized(
            store.loaded_files.read(), changed_files, changed_files.columns, "left_semi"
        )
        records = store.loaded_records.matching(
            materialize(existing_files, "present-files")
        )
    else:
        changed_files, records = None, store.loaded_records.read()
    malformed = records.dropna(subset="reason")[
        "chamber_id", "file_name", "record", "reason"
    ]
    run_concurrently(
        store.spark,
        lambda: quarantine(
            malformed, store.folder, BROKEN_RECORDS, examined=changed_files
        ),
        lambda: quarantine(
            invalid_lines(_lines(records)),
            store.folder,
            INVALID_LINES,
            examined=changed_files,
        ),
    )
    store.manifest.set(QUARANTINE, get_quarantine_versions())
    store.loaded_files.mark_seen(QUARANTINE)


def sync_file_records(store: Store, files: DataFrame) -> None:
    """Sync the stored records with ``files``, parsing only files with a new name, size or modification time."""
    key_counts = count_keys_by_side(
        FILE, n_known=store.loaded_files.read(), n_listed=files
    )
    changed = materialize(
        key_counts.filter("n_known = 0 OR n_listed = 0"), "changed-files"
    )
    if changed.isEmpty():
        return
    new_files, removed_files = (
        changed.filter(col(side) == 0).select(*FILE) for side in ("n_known", "n_listed")
    )
    with store.transaction():
        run_concurrently(
            store.spark,
            lambda: store.loaded_files.edit(removed=removed_files, added=new_files),
            lambda: store.loaded_records.edit(
                removed=removed_files, added=_parse_new_files(files, new_files)
            ),
        )
        _refresh_quarantine(store)


def _find_measures_with_changed_names(store: Store) -> DataFrame:
    """Return the measure numbers with a line whose member name correction has changed. Reads the records once."""
    changed_names = materialize(
        store.loaded_corrections.changed_keys(LOAD, PERSON), "changed-names"
    )
    candidates = might_match(
        _lines(store.records_by_person.around(changed_names)), changed_names, PERSON
    )
    candidates = materialize(
        candidates.select(*NUMBERED, "member").distinct(), "named-measures"
    )
    return join_skewed(
        candidates, changed_names, PERSON, "left_semi", spread_by=NUMBERED
    ).select(*NUMBERED)


def _find_changed_measures(store: Store) -> DataFrame:
    """Return the ids of measures whose lines, numbers, committees or name corrections changed since the last load."""
    numbers = store.loaded_records.changed_keys(LOAD, NUMBERED)
    if store.loaded_corrections.has_changed(LOAD):
        numbers = numbers.union(_find_measures_with_changed_names(store))
    numbers = materialize(numbers.distinct(), "changed-measures")
    with_changed_lines = join_sized(
        store.loaded_referrals.read(), numbers, NUMBERED, "left_semi"
    ).select("measure_id")
    with_changed_referrals = store.loaded_referrals.changed_keys(LOAD, ["measure_id"])
    return materialize(
        with_changed_lines.union(with_changed_referrals).distinct(), "due"
    )


def _get_input_tables(store: Store) -> list[RangePartitionedTable]:
    return [store.loaded_records, store.loaded_referrals, store.loaded_corrections]


def mark_loaded(store: Store, term: int | None) -> None:
    """Mark the store as up to date with the recorded inputs for ``term``. Pass None if nothing was ever loaded."""
    store.manifest.set(TERM, term)
    for table in _get_input_tables(store):
        table.mark_seen(LOAD)


def prepare_incremental_build(
    store: Store,
    files: DataFrame,
    referrals: DataFrame,
    corrections: DataFrame,
    term: int,
) -> Build | None:
    """Record a load's inputs and return a build of the affected measures, or None if nothing has changed.

    The caller must load that build within the same transaction.
    """
    run_concurrently(
        store.spark,
        lambda: sync_file_records(store, files),
        lambda: store.loaded_referrals.mirror(referrals),
        lambda: store.loaded_corrections.mirror(corrections),
    )
    referrals = store.loaded_referrals.read()
    if store.manifest.get(TERM) == term:
        if not any(table.has_changed(LOAD) for table in _get_input_tables(store)):
            return None
        affected = join_skewed(
            referrals,
            _find_changed_measures(store),
            ["measure_id"],
            "left_semi",
            spread_by=NUMBERED,
        )
        referrals = materialize(affected, "due-referrals")
        candidates = _lines(store.records_by_measure.around(referrals))
        # The build joins its lines to the affected referrals, which removes the Bloom filter's false positives.
        lines = materialize(might_match(candidates, referrals, NUMBERED), "due-lines")
    else:
        lines = _lines(store.loaded_records.read())
    mark_loaded(store, term)
    return Build(lines, referrals, as_aliases(store.loaded_corrections.read()))
