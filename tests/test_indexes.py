"""Test partition pruning for lookups by voter, chamber or measure. All rows are synthetic."""

import shutil
from datetime import date
from pathlib import Path

import pytest
from quorate.schemas import BALLOTS, NAME_CORRECTIONS, ROSTER
from quorate.storage import indexes
from quorate.storage.parts import RangePartitionedTable
from quorate.storage.store import Store
from tests.comparison import collect_sorted
from tests.samples import make_ballot


@pytest.fixture(autouse=True)
def always_indexed(monkeypatch):
    monkeypatch.setattr(indexes, "LEAST_INDEXED_PARTS", 1)


@pytest.fixture
def opened(monkeypatch):
    """Record which partition directories are read."""
    paths = set()
    original_read = RangePartitionedTable._read

    def spy_read(table, folders):
        folders = list(folders)
        paths.update(Path(table.path, folder) for folder in folders)
        return original_read(table, folders)

    monkeypatch.setattr(RangePartitionedTable, "_read", spy_read)
    return paths


def test_index_stays_in_sync_after_edit_cleanup_compaction_and_restore(
    spark, output, opened, no_broadcast
):
    def make_ballots_df(*member_days):
        rows = [
            make_ballot(member, "x", vote_date=date(2021, 5, day))
            for member, day in member_days
        ]
        return spark.createDataFrame(rows, BALLOTS.schema).coalesce(1)

    def get_scanned_days(*members):
        keys = spark.createDataFrame(
            [(1, member) for member in members], "chamber_id int, member string"
        )
        return {
            day.day
            for (day,) in collect_sorted(
                store.ballots_by_person.around(keys), "vote_date"
            )
        }

    store = Store(spark, output, part_rows=3)
    table = store.ballots
    daily_votes = [(member, day) for day in (1, 2, 3, 4) for member in ("Ana", "Omar")]
    table.replace(make_ballots_df(*daily_votes, ("Anna", 2)))
    assert (
        get_scanned_days("Anna"),
        get_scanned_days("Ana"),
        get_scanned_days("Eva", None),
    ) == ({2}, {1, 2, 3, 4}, set())

    original_paths = {Path(table.path, folder) for folder in table.folders()}
    table.edit(
        removed=make_ballots_df(("Anna", 2)).select(*BALLOTS.key),
        added=make_ballots_df(("Anna", 4)),
    )
    for folder in store.retired_folders():
        shutil.rmtree(folder)
    version = store.manifest.next_number - 1
    opened.clear()
    assert get_scanned_days() == set() and store.manifest.next_number == version + 1
    assert get_scanned_days("Anna") == {4} and not opened & original_paths

    Store(spark, output, part_rows=100).compact()
    assert get_scanned_days("Anna") == {1, 2, 3, 4}
    table.restore(store.as_of(version).ballots)
    assert get_scanned_days("Anna") == {4}
