import itertools
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from quorate import session
from quorate.schemas import BALLOTS, BIGINT, MEASURES, ROSTER, TEXT, columns
from quorate.storage.batches import BatchTable, KeyedTable
from quorate.storage.store import Store
from quorate.storage.versions import VersionPointer
from tests.comparison import get_file_mtimes, sort_rows, collect_sorted
from tests.samples import make_ballot

KEY_VALUE_SCHEMA = columns(key=BIGINT, value=TEXT)
JUNE_1 = date(2021, 6, 1)


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert session.new_scratch_path(spark, "trial").startswith(
        spark.conf.get(session.CHECKPOINT_SETTING)
    )


def test_scratch_path_requires_shared_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(session, "CHECKPOINT_SETTING", "spark.quorate.unset")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="every executor"):
        session.new_scratch_path(spark, "trial")


def test_batch_table_overwrites_replayed_batch_and_ignores_incomplete_batch(
    spark, output
):
    table = BatchTable(spark, output, KEY_VALUE_SCHEMA)
    assert table.read().isEmpty()
    for batch_no, value in ((0, "old"), (0, "a"), (1, "half written")):
        table.write(spark.createDataFrame([(1, value)], KEY_VALUE_SCHEMA), batch_no)
    for marker in get_file_mtimes(f"{output}/batch_no=1", "_SUCCESS"):
        marker.unlink()
    assert collect_sorted(table.read()) == [(1, "a", 0)]


def test_keyed_table_upserts_correctly_after_replayed_compaction(spark, output):
    table = KeyedTable(spark, output, KEY_VALUE_SCHEMA, ["key"], compact_every=2)
    upserts = [
        (0, [(1, "a"), (2, "a")]),
        (1, [(9, "replaced")]),
        (1, [(2, "b"), (3, "b")]),
        (2, [(3, "c")]),
    ]
    for batch_no, rows in upserts:
        table.upsert(spark.createDataFrame(rows, KEY_VALUE_SCHEMA), batch_no)
    assert collect_sorted(table.read()) == [(1, "a"), (2, "b"), (3, "c")]
    assert collect_sorted(table.read(before=1)) == [(1, "a"), (2, "a")]
    assert not any("changes/batch_no=0" in path for path in table.read().inputFiles())


def test_compaction_rewrites_only_changed_buckets_and_deletes_old_versions(
    spark, output
):
    table = KeyedTable(
        spark,
        output,
        KEY_VALUE_SCHEMA,
        ["key"],
        col("key").cast("string"),
        compact_every=1,
    )
    table.upsert(spark.createDataFrame([(1, "a"), (2, "a")], KEY_VALUE_SCHEMA), 0)
    mtimes_before = get_file_mtimes(f"{output}/buckets/bucket=1")
    for batch_no, value in enumerate("bcd", start=1):
        table.upsert(spark.createDataFrame([(2, value)], KEY_VALUE_SCHEMA), batch_no)
    assert collect_sorted(table.read()) == [(1, "a"), (2, "d")]
    assert get_file_mtimes(f"{output}/buckets/bucket=1") == mtimes_before
    assert collect_sorted(
        spark.read.parquet(f"{output}/buckets/bucket=2"), "value"
    ) == [("c",), ("d",)]
    assert all(
        "bucket=1" in path
        for path in table.read(matching=spark.range(1, 2).toDF("key")).inputFiles()
    )


def test_rewrite_interrupted_before_publish_preserves_data(spark, output, stopped_at):
    table = Store(spark, output, part_rows=2).ballots
    initial_rows = [
        make_ballot("A", "x"),
        make_ballot("B", "x"),
        make_ballot("A", "x", vote_date=JUNE_1),
    ]
    table.replace(spark.createDataFrame(initial_rows, BALLOTS.schema))
    may_df, (_, june_folder) = (
        table.read().filter("month(vote_date) = 5"),
        table.folders(),
    )
    with stopped_at(VersionPointer, "publish"):
        table.edit(removed=may_df.select(*BALLOTS.key), added=may_df.replace("x", "y"))
    assert collect_sorted(table.read()) == sort_rows(initial_rows)

    table.edit(removed=may_df.select(*BALLOTS.key), added=may_df.replace("x", "y"))
    table.append(spark.createDataFrame([make_ballot("C", "z")], BALLOTS.schema))
    assert collect_sorted(table.read(), "member", "vote") == [
        ("A", "x"),
        ("A", "y"),
        ("B", "y"),
        ("C", "z"),
    ]
    assert table.folders()[-1] == june_folder


def test_append_does_not_publish_orphan_files_from_interrupted_append(
    spark, output, stopped_at
):
    table = Store(spark, output).roster
    table.append(spark.createDataFrame([(1, "A", "MVC", 0)], ROSTER.schema))
    with stopped_at(VersionPointer, "publish"):
        table.append(spark.createDataFrame([(1, "killed", "MVC", 0)], ROSTER.schema))
    table.append(spark.createDataFrame([(1, "B", "MVC", 0)], ROSTER.schema))
    assert len(get_file_mtimes(table.path)) == 3 and collect_sorted(
        table.read(), "member"
    ) == [("A",), ("B",)]


def test_stored_tables_are_queryable_with_spark_sql(spark, output):
    store = Store(spark, output)
    store.create_tables("floor")
    store.ballots.append(spark.createDataFrame([make_ballot("A", "x")], BALLOTS.schema))
    store.create_tables("floor")
    assert collect_sorted(
        spark.sql(
            "SELECT member FROM floor.ballots UNION ALL SELECT member FROM floor.roster"
        )
    ) == [("A",)]
