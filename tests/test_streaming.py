"""Tests that streaming output is unaffected by batch boundaries, input order or a crash between write and commit."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import expr

from quorate import schemas
from quorate.reports.affinity import group_by_roll_call
from quorate.sources.archive import Archive
from quorate.streaming import queries
from quorate.streaming.agreement import PairAgreement
from tests.comparison import connect, get_file_mtimes, sort_rows, collect_sorted
from tests.samples import at, make_ballot, result


def remove_last_checkpoint_commit(output):
    """Delete each checkpoint's latest commit to simulate a crash between writing a batch and committing it."""
    for commits_dir in get_file_mtimes(f"{output}/progress", "commits"):
        last_batch_no = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        for name in (f"{last_batch_no}", f".{last_batch_no}.crc"):
            (commits_dir / name).unlink()


@pytest.fixture
def archive(spark, awkward_dir):
    return Archive(spark, awkward_dir)


def make_ballots_df(spark, *rows):
    return spark.createDataFrame(list(rows), schemas.BALLOTS.schema.toNullable())


def test_batch_scans_stored_pairs_once_and_pushes_down_date_filter(
    spark, output, settings, scans
):
    job = PairAgreement(spark, output)
    june_1 = date(2021, 6, 1)
    job._update(
        make_ballots_df(
            spark,
            make_ballot("A", "x"),
            make_ballot("B", "x"),
            make_ballot("A", "x", vote_date=june_1),
        ),
        0,
    )
    second_batch = make_ballots_df(
        spark,
        *(make_ballot("B", "y", vote_date=june_1, roll_no=n) for n in range(2_000)),
    )
    with settings(
        {"spark.sql.autoBroadcastJoinThreshold": "1k"}
    ), scans() as scan_counts:
        job._update(second_batch, 1)
    assert collect_sorted(job.read()) == [(1, "A", "B", 2, 1)]
    assert scan_counts["pair_agreement"] == 1
    joined = job._with_earlier_votes(group_by_roll_call(second_batch), 1)
    plan = spark._jvm.PythonSQLUtils.explainString(
        joined._jdf.queryExecution(), "formatted"
    )
    assert "EqualTo(vote_date,2021-06-01)" in plan


def test_pair_agreement_handles_null_keys_duplicates_extreme_dates_and_empty_batches(
    spark, output
):
    def make_batch(*members):
        key_overrides = (
            {"vote_date": None},
            {"chamber_id": None},
            {"chamber_id": 2},
            {"chamber_id": 3},
        )
        df = make_ballots_df(
            spark,
            *(
                make_ballot(member, "x", **override)
                for member in members
                for override in key_overrides
            ),
        )
        return df.withColumn(
            "vote_date", expr("if(chamber_id = 3, DATE '+10000-01-01', vote_date)")
        )

    job = PairAgreement(spark, output)
    for batch_no, members in enumerate(["AB", "", "CC"]):
        job._update(make_batch(*members), batch_no)
    # A roll call with a null in its join key never matches one from an earlier batch.
    within_batch_pairs = [(chamber, "A", "B", 1, 1) for chamber in (None, 1, 2, 3)]
    cross_batch_pairs = [
        (chamber, member, "C", 2, 2) for chamber in (2, 3) for member in "AB"
    ]
    assert collect_sorted(job.read()) == sort_rows(
        within_batch_pairs + cross_batch_pairs
    )
