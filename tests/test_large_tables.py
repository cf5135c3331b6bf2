"""Test large-table optimizations using small tables with broadcast joins disabled."""

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, floor, spark_partition_id, when

from quorate import session
from quorate.catalog import QUERIES
from quorate.models.drift import DriftModel, DriftSettings
from quorate.operators import constraints, skew
from quorate.session import new_scratch_path
from quorate.sources.archive import Archive
from quorate.sources.ballot_files import restore_files
from tests.comparison import assert_matches_sql, sort_rows, collect_sorted
from tests.samples import at, make_ballot, result

N_SEATS, N_ROLL_CALLS = 12, 100
N_BALLOTS = N_SEATS * N_ROLL_CALLS


@pytest.fixture
def chambers(archive_of):
    """Build two chambers with the same member names but different parties. The larger has one misspelled ballot."""
    names = [letter * (4 + seat) for seat, letter in enumerate("abcdefghijkl")]
    votes = ["A favor", "En contra"]
    roll_calls = [
        {"roll_no": n, "chamber_id": 1 + (n > 90), "measure_id": n}
        for n in range(N_ROLL_CALLS)
    ]
    ballots = [
        make_ballot(
            name,
            "Ausente" if (n + seat) % 5 == 0 else votes[(n * seat + n // 3) % 7 % 2],
            **roll_call,
        )
        for n, roll_call in enumerate(roll_calls)
        for seat, name in enumerate(names)
    ]
    return archive_of(
        ballots=[make_ballot("aaax", "A favor", **roll_calls[0]), *ballots[1:]],
        roster=[
            (n, name, ["MVC", "A", "B"][(seat + n) % 3], 0)
            for n in (1, 2)
            for seat, name in enumerate(names)
        ],
        roll_results=[result("Aprobada", **roll_call) for roll_call in roll_calls],
        measure_committees=[
            (n, 2021, "PS", n, f"Comisión {n % 2}") for n in range(N_ROLL_CALLS)
        ],
    )


@pytest.fixture
def sorted_rows(monkeypatch, no_broadcast):
    """Record the fact-side row count of each join that requires a shuffle and sort."""
    row_counts = [0]
    original_join = skew.join_shuffled

    def spy_join(facts, *args):
        row_counts.append(facts.count())
        return original_join(facts, *args)

    monkeypatch.setattr(skew, "join_shuffled", spy_join)
    return row_counts


def test_checksum_diff_detects_moved_nulls_and_duplicates(spark):
    common_rows = [(n, "a", "b", ["c"]) for n in range(10, 50)]
    differing_rows = (
        [
            (1, "a", None, []),
            (2, "a", "b", []),
            (3, "a", "b", [None, "c"]),
            (4, "", "", None),
            (None, "a", "b", []),
        ],
        [
            (1, None, "a", []),
            (2, "a", "b", [None]),
            (3, "a", "b", ["c", None]),
            (4, "", "", []),
            common_rows[0],
        ],
    )
    schema = "key long, first string, second string, list array<string>"
    before, after = (
        spark.createDataFrame(common_rows + rows, schema) for rows in differing_rows
    )
    actual = collect_sorted(constraints.diff_rows_sparse(before, after, col("key")))
    assert len(actual) == 10 and actual == collect_sorted(
        constraints.diff_rows(before, after)
    )


@pytest.mark.parametrize("key", [["key"], ["key", "first"]])
def test_diff_keys_matches_diff_rows_with_one_shuffle(spark, key):
    common_rows = [(5, "a", "b"), (6, None, None), (6, None, None)]
    differing_rows = [(1, "a", None), (2, "", "b"), (None, "a", "b")], [
        (1, None, "a"),
        (2, None, "b"),
        (3, "a", "b"),
        common_rows[0],
    ]
    before, after = (
        spark.createDataFrame(
            common_rows + rows, "key long, first string, second string"
        )
        for rows in differing_rows
    )
    assert (
        get_physical_plan(constraints.diff_keys(before, after, key)).count("Exchange")
        == 1
    )
    for tables in (
        (before, after),
        (before, before),
        (before.limit(0), after),
        (before, after.limit(0)),
    ):
        expected = constraints.diff_rows(*tables).select(*key).distinct()
        assert collect_sorted(constraints.diff_keys(*tables, key)) == collect_sorted(
            expected
        )


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("how", ["inner", "left"])
def test_join_in_groups_bounds_partition_size_and_matches_plain_join(
    spark, no_broadcast, monkeypatch, how
):
    monkeypatch.setattr(skew, "TASK_ROWS", 500)
    skewed_group = (
        when(col("id") < 3_000, 1).when(col("id") > 3_050, col("id") % 40).cast("int")
    )
    facts = (
        spark.range(4_000)
        .select(skewed_group, col("id") % 7, floor(col("id") / 7))
        .toDF("group", "key", "row")
    )
    lookup_rows = [
        (1, 0, "a"),
        (1, 0, "b"),
        (1, 3, "c"),
        (2, 3, "d"),
        (None, 3, "e"),
        (99, 1, "f"),
    ]
    lookup = spark.createDataFrame(lookup_rows, "group long, key long, value string")
    join_keys = ["group", "key"]
    joined = skew.join_in_groups(
        facts, lookup, join_keys, how, together=["group", "row"]
    )
    assert collect_sorted(joined) == collect_sorted(facts.join(lookup, join_keys, how))
    joined_pd = joined.withColumn("task", spark_partition_id()).toPandas()
    assert (
        joined_pd.task.value_counts().max() < 1_000
        and joined_pd.groupby(["group", "row"]).task.nunique().max() == 1
    )


def test_cutting_lines_do_not_reaggregate_ballots(spark, chambers):
    tables = Archive(spark, chambers)
    lines = DriftModel(
        tables.ballots, tables.roster, DriftSettings(most_passes=1)
    ).cutting_lines()
    assert (
        "collect_list" not in get_physical_plan(lines) and lines.count() == N_ROLL_CALLS
    )


def test_large_chamber_iterations_shuffle_positions_instead_of_ballots(
    spark, chambers, sorted_rows
):
    tables = Archive(spark, chambers)

    def fit_positions(**task_limits):
        model = DriftModel(
            tables.ballots,
            tables.roster,
            DriftSettings(tolerance=0.5, most_passes=4, **task_limits),
        )
        return (
            model.positions()
            .orderBy("chamber_id", "member")
            .toPandas()
            .select_dtypes("number")
            .to_numpy()
        )

    np.testing.assert_allclose(
        fit_positions(task_ballots=60), fit_positions(), atol=1e-4
    )
    assert max(sorted_rows) < N_BALLOTS / 4


def test_unsampled_ballots_are_not_shuffled(spark, chambers, sorted_rows):
    assert (
        collect_sorted(QUERIES["sampled_party_agreement"](spark, chambers), "n_sampled")
        == [(11,)] * 3
    )
    assert max(sorted_rows) < N_BALLOTS / 4


def joins_unaggregated_ballots(df):
    """Return whether any join in the optimized plan takes unaggregated ballots as input."""

    def search(node, below_join):
        if node.nodeName() == "LogicalRelation":
            return below_join and "vote#" in node.toString()
        below_join = node.nodeName() == "Join" or (
            below_join and node.nodeName() != "Aggregate"
        )
        return any(
            search(node.children().apply(n), below_join)
            for n in range(node.children().size())
        )

    return search(df._jdf.queryExecution().optimizedPlan(), False)


def test_missing_ballots_aggregates_before_joining_roster(spark, chambers):
    assert not joins_unaggregated_ballots(QUERIES["missing_ballots"](spark, chambers))


def test_party_affinity_aggregates_pairs_in_one_shuffle(spark, chambers, no_broadcast):
    result_df = QUERIES["committee_affinity_all_parties"](spark, chambers)
    assert (
        get_physical_plan(result_df).partition("MapInArrow")[0].count("Exchange") == 1
    )
    assert_matches_sql(result_df, "committee_affinity_all_parties", chambers)


def test_archived_files_are_restored_in_place(spark, archive_of, monkeypatch):
    monkeypatch.delattr(DataFrameWriter, "text")
    rows = [(n, n % 50, f"{n}.csv", at(), "año\r\n" * (n % 3)) for n in range(200)]
    restored = restore_files(
        Archive(spark, archive_of(ballot_files=rows)).ballot_files,
        new_scratch_path(spark, "csv"),
    )
    expected = (
        (chamber, name, len(content.encode()), content)
        for _, chamber, name, _, content in rows
    )
    assert collect_sorted(restored.drop("written_at")) == sort_rows(expected)


@pytest.fixture
def stored_steps(monkeypatch):
    """Record the intermediate DataFrames that a job materializes."""
    materialized_dfs = []
    original_write = session._written

    def spy_write(df, folder):
        materialized_dfs.append(df)
        return original_write(df, folder)

    monkeypatch.setattr(session, "_written", spy_write)
    return materialized_dfs


def test_infer_party_scans_ballots_once(spark, chambers, stored_steps, no_broadcast):
    assert QUERIES["infer_party"](spark, chambers).count() == 7
    (predictions,) = (df for df in stored_steps if "likeliest" in df.columns)
    assert get_physical_plan(predictions).count("FileScan parquet [measure_id") == 1


def assert_correct_without_merge_joins(spark, query_name, data_dir):
    result_df = QUERIES[query_name](spark, data_dir)
    assert "SortMergeJoin" not in get_physical_plan(result_df)
    assert_matches_sql(result_df, query_name, data_dir)


def test_winning_coalitions_avoids_sort_merge_join(spark, chambers, no_broadcast):
    assert_correct_without_merge_joins(spark, "winning_coalitions", chambers)


def test_party_line_votes_avoids_sort_merge_join(spark, chambers, no_broadcast):
    assert_correct_without_merge_joins(spark, "party_line_votes", chambers)


def test_party_agreement_trend_avoids_sort_merge_join(spark, chambers, no_broadcast):
    assert_correct_without_merge_joins(spark, "party_agreement_trend", chambers)


def test_decisive_absences_avoids_sort_merge_join(spark, chambers, no_broadcast):
    assert_correct_without_merge_joins(spark, "decisive_absences", chambers)


def test_party_cohesion_avoids_sort_merge_join(spark, chambers, no_broadcast):
    assert_correct_without_merge_joins(spark, "party_cohesion", chambers)


def shuffles_roll_calls(df):
    return any(
        "Exchange" in line and "roll_no" in line
        for line in get_physical_plan(df).splitlines()
    )


def test_winning_coalitions_avoids_roll_call_shuffle(spark, chambers, no_broadcast):
    assert not shuffles_roll_calls(QUERIES["winning_coalitions"](spark, chambers))


def test_party_line_votes_avoids_roll_call_shuffle(spark, chambers, no_broadcast):
    assert not shuffles_roll_calls(QUERIES["party_line_votes"](spark, chambers))


def test_party_agreement_trend_avoids_roll_call_shuffle_and_range_partitioning(
    spark, chambers, no_broadcast
):
    result_df = QUERIES["party_agreement_trend"](spark, chambers)
    assert not shuffles_roll_calls(
        result_df
    ) and "rangepartitioning" not in get_physical_plan(result_df)


def test_decisive_absences_avoids_roll_call_shuffle(spark, chambers, no_broadcast):
    assert not shuffles_roll_calls(QUERIES["decisive_absences"](spark, chambers))


def test_party_cohesion_avoids_roll_call_shuffle_with_many_ballots_and_small_roster(
    spark, chambers, monkeypatch
):
    monkeypatch.setattr(skew, "TASK_ROWS", N_BALLOTS // 10)
    result_df = QUERIES["party_cohesion"](spark, chambers)
    assert not shuffles_roll_calls(result_df)
    assert_matches_sql(result_df, "party_cohesion", chambers)
