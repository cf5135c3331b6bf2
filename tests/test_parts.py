"""Tests for range-partitioned tables and versioned publishing of tables and snapshots."""

import shutil
from bisect import bisect_right
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from quorate import commands
from quorate.operators.ranges import find_range_start
from quorate.schemas import BALLOTS, ROSTER
from quorate.sources.archive import Archive
from quorate.storage.sql_names import PartitionFiles
from quorate.storage.store import Store
from quorate.storage.versions import ConcurrentWriteError
from tests.comparison import get_file_mtimes, collect_sorted
from tests.samples import make_ballot

ANA = (1, "Ana", "MVC", 0)
OMAR = (1, "Omar", "AZR", 1)


def make_roster_df(spark, *rows):
    return spark.createDataFrame(rows, ROSTER.schema).coalesce(1)


def generate_ballots(spark, n_chambers):
    """Generate synthetic ballots: each chamber has 20 members and 10 roll calls a day on the same 20 days."""
    return spark.range(n_chambers * 4_000).selectExpr(
        "id div 20 AS measure_id",
        "date_add('2021-05-01', int(id div 200 % 20)) AS vote_date",
        "id div 20 % 10 AS roll_no",
        "string(id % 20) AS member",
        "'A favor' AS vote",
        "id div 4000 AS chamber_id",
        "timestamp_ntz'2021-06-01' AS loaded_at",
    )


@pytest.mark.parametrize("starts", [[0], [3, 4], [0, 2, 3, 9, 2**62]])
def test_find_range_start_matches_bisect(spark, starts):
    actual = collect_sorted(
        spark.range(12).select("id", find_range_start(col("id"), starts))
    )
    assert dict(actual) == {
        n: starts[max(bisect_right(starts, n) - 1, 0)] for n in range(12)
    }


def test_edit_write_amplification_is_independent_of_store_size(spark, tmp_path):
    rows_written = []
    for n_chambers in (3, 30):
        table = Store(spark, str(tmp_path / str(n_chambers)), part_rows=4_000).ballots
        table.replace(generate_ballots(spark, n_chambers))
        mtimes_before = get_file_mtimes(table.path)
        sitting = table.read().filter("chamber_id = 1 AND vote_date = '2021-05-08'")
        table.edit(
            removed=sitting.select(*BALLOTS.key),
            added=sitting.replace("A favor", "En contra"),
        )
        vote_counts = dict(collect_sorted(table.read().groupBy("vote").count()))
        assert vote_counts == {"A favor": n_chambers * 4_000 - 200, "En contra": 200}
        rows_written.append(
            spark.read.parquet(
                *map(str, get_file_mtimes(table.path).keys() - mtimes_before.keys())
            ).count()
        )
    # A sitting spans at most two partitions, and partitions are split to about half the row limit.
    assert max(rows_written) < 6_000


def test_oversized_partition_is_split_within_single_measure_and_date(spark, output):
    table = Store(spark, output, part_rows=200).ballots
    rows = [
        make_ballot(str(member), "x", roll_no=roll_no)
        for roll_no in range(400)
        for member in range(3)
    ]
    for batch in (rows[:150], rows[150:]):
        table.append(spark.createDataFrame(batch, BALLOTS.schema))
    row_counts = [
        count
        for (count,) in table.read()
        .groupBy("_metadata.file_path")
        .count()
        .select("count")
        .collect()
    ]
    assert sum(row_counts) == 1_200 and max(row_counts) <= 200
    assert Store(spark, output).ballots.part_rows == 200


def test_mirror_drops_empty_partitions_and_reuses_unchanged_partitions(spark, output):
    table = Store(spark, output, part_rows=2).roster
    rows = [(chamber, "Ana", "MVC", 0) for chamber in range(4)]
    table.replace(make_roster_df(spark, *rows))
    folders_before = table.folders()
    expected = [rows[0], rows[0], rows[2], rows[3]]
    table.mirror(make_roster_df(spark, *expected))
    assert collect_sorted(table.read()) == expected
    assert (len(folders_before), len(table.folders()), table.folders()[1:]) == (
        4,
        3,
        folders_before[2:],
    )


def test_compaction_merges_only_small_partitions_and_preserves_change_tracking(
    spark, output
):
    store = Store(spark, output, part_rows=1_000)
    table = store.ballots
    table.replace(generate_ballots(spark, 1))
    table.mark_seen("behind")
    table.remove(
        table.read()
        .filter("vote_date < '2021-05-11' AND member <> '0'")
        .select(*BALLOTS.key)
    )
    table.mark_seen("current")
    store.create_tables("compacted")
    folders_before = table.folders()
    rows = collect_sorted(table.read())

    ((_, n_before, n_after),) = collect_sorted(commands.compact_store(spark, output))
    assert n_after == len(table.folders()) <= n_before - 3 and set(
        folders_before
    ) & set(table.folders())
    assert (
        collect_sorted(table.read())
        == rows
        == collect_sorted(spark.table("compacted.ballots"))
    )
    assert collect_sorted(table.matching(table.read().select(*BALLOTS.key))) == rows
    assert not table.has_changed("current") and table.changes("behind").count() == 1_900
    assert collect_sorted(commands.compact_store(spark, output)) == [
        ("ballots", n_after, n_after)
    ]
    assert collect_sorted(commands.compact_store(spark, output, part_rows=10_000)) == [
        ("ballots", n_after, 1)
    ]


def test_restore_writes_only_changed_partitions_and_requires_version_folders(
    spark, output
):
    table = Store(spark, output, part_rows=2).roster
    rows = [(chamber, "Ana", "MVC", 0) for chamber in range(4)]
    table.replace(make_roster_df(spark, *rows))
    table.append(make_roster_df(spark, OMAR))
    assert ("roster", 1, 0) in collect_sorted(
        commands.store_history(spark, output, since=1)
    )
    commands.restore_store(spark, output, version=1)
    assert collect_sorted(table.read()) == rows
    assert collect_sorted(
        commands.store_history(spark, output), "version", "n_written"
    ) == [(1, 4), (2, 1), (3, 1)]

    for folder in table.retired_folders():
        shutil.rmtree(folder)
    for version, message in ((2, "PATH_NOT_FOUND"), (4, "no version 4")):
        with pytest.raises(Exception, match=message):
            commands.restore_store(spark, output, version=version)
    assert (
        collect_sorted(table.read()) == rows
        and Store(spark, output).manifest.next_number == 4
    )


def test_transaction_is_atomic_and_isolated(spark, output):
    store = Store(spark, output)
    concurrent_store = Store(spark, output)
    with pytest.raises(ZeroDivisionError), store.transaction():
        store.roster.append(make_roster_df(spark, ANA))
        assert (
            collect_sorted(store.roster.read()),
            collect_sorted(concurrent_store.roster.read()),
        ) == ([ANA], [])
        raise ZeroDivisionError
    assert not store.exists()
    with pytest.raises(ConcurrentWriteError), store.transaction():
        store.roster.append(make_roster_df(spark, ANA))
        concurrent_store.roster.append(make_roster_df(spark, OMAR))
    assert collect_sorted(store.roster.read()) == [OMAR]


def test_archive_reads_all_tables_from_same_store_version(spark, output):
    store = Store(spark, output)
    store.roster.replace(make_roster_df(spark, ANA))
    archive = Archive(spark, output)
    assert collect_sorted(archive.roster) == [ANA]
    store.ballots.replace(
        spark.createDataFrame([make_ballot("Omar", "x")], BALLOTS.schema)
    )
    assert (archive.ballots.count(), Archive(spark, output).ballots.count()) == (0, 1)


def test_catalog_tables_stay_consistent_and_recover_after_interrupted_sync(
    spark, tmp_path, monkeypatch
):
    store = Store(spark, str(tmp_path / "the clerk's store"))
    original_add = PartitionFiles.add
    store.ballots.append(
        spark.createDataFrame([make_ballot("Ana", "x")], BALLOTS.schema)
    )
    store.create_tables("following")

    def add_then_fail(files, name, folders):
        original_add(files, name, folders)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(PartitionFiles, "add", add_then_fail)
        store.ballots.append(
            spark.createDataFrame(
                [make_ballot("Omar", "x", vote_date=date(2024, 1, 9))], BALLOTS.schema
            )
        )
    assert collect_sorted(spark.sql("SELECT member FROM following.ballots")) == [
        ("Ana",)
    ]
    with Store(spark, store.folder).transaction():
        pass
    assert collect_sorted(spark.sql("SELECT member FROM following.ballots")) == [
        ("Ana",),
        ("Omar",),
    ]
    assert spark.table("following.ballots").columns == BALLOTS.columns
