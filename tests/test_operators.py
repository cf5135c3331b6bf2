import itertools
import random
from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import hypothesis
import pyarrow as pa
import pytest
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    floor,
    lag,
    lit,
    repeat,
    row_number,
    spark_partition_id,
    when,
)

from quorate.operators import agreement
from quorate.operators.bloom import might_match
from quorate.operators.constraints import key_violations
from quorate.operators.ordered import (
    get_first_per_group,
    latest,
    with_row_number,
    with_previous_row,
    with_range_bucket,
)
from quorate.operators.skew import (
    fits_broadcast,
    find_hot_keys,
    join_sized,
    join_skewed,
    estimate_size_bytes,
    with_group_totals,
)
from quorate.session import materialize, working_tables
from tests.comparison import collect_sorted


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where two thirds of the rows have key 0 and some have a null key."""
    key = when(col("id") % 3 > 0, 0).when(col("id") % 50 > 0, col("id") % 97)
    return spark.range(3_000).select(key.cast("int").alias("key"), "id")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(spark, skewed, no_broadcast, how):
    lookup = spark.createDataFrame(
        [(0, "a"), (0, "b"), (5, "c"), (None, "d"), (500, "e")],
        "key long, value string",
    )
    salted = join_skewed(skewed, lookup, ["key"], how, spread_by=["id"])
    assert collect_sorted(salted) == collect_sorted(skewed.join(lookup, "key", how))


def test_salted_join_distributes_hot_key_across_partitions(
    spark, skewed, no_broadcast, settings
):
    with settings(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "16"}
    ):
        joined = join_skewed(
            skewed, spark.range(97).toDF("key"), ["key"], spread_by=["id"]
        )
        assert (
            max(
                count
                for _, count in joined.groupBy(spark_partition_id()).count().collect()
            )
            < 3_000 / 5
        )


def test_find_hot_keys_scales_salt_count_by_frequency_and_ignores_uniform_keys(
    spark, settings
):
    key = (
        when(col("id") % 2 == 0, -1).when(col("id") % 20 == 1, -2).otherwise(col("id"))
    )
    with settings({"spark.sql.shuffle.partitions": "100"}):
        assert sorted(
            find_hot_keys(
                spark.range(100_000).select(key.alias("key")), ["key"]
            ).values()
        ) == [32, 256]
    with settings({"spark.sql.shuffle.partitions": "8000"}):
        assert find_hot_keys(spark.range(100_000), ["id"]) == {}


def test_find_hot_keys_caches_result(spark, skewed):
    hot_keys = find_hot_keys(skewed, ["key"])
    get_job_ids = spark.sparkContext.statusTracker().getJobIdsForGroup
    latest_job_id = max(get_job_ids())
    assert find_hot_keys(skewed, ["key"]) == hot_keys
    assert max(get_job_ids()) == latest_job_id


def test_large_highly_compressed_tables_are_not_broadcast(spark):
    keys = materialize(
        spark.range(2_000_000).select((col("id") / 1000).cast("long").alias("id")),
        "keys",
    )
    texts = materialize(
        spark.range(200).select("id", array(repeat(lit("x"), 100_000)).alias("texts")),
        "texts",
    )
    for lookup in (keys, texts):
        assert estimate_size_bytes(lookup) < 2_000_000
        assert (
            "Broadcast"
            not in join_sized(keys, lookup, ["id"])
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )
    assert fits_broadcast(keys.filter("id < 5"))


def test_summary_joins_reuse_source_table_size_estimate(spark, skewed, settings):
    table = materialize(skewed, "table")
    summaries = table.groupBy("key").count(), table.select("key").distinct()

    def get_broadcast_flags():
        joins = (
            join_sized(skewed, summary, ["key"], summary_of=table)
            for summary in summaries
        )
        return [
            "Broadcast" in join._jdf.queryExecution().executedPlan().toString()
            for join in joins
        ]

    assert fits_broadcast(table)
    get_job_ids = spark.sparkContext.statusTracker().getJobIdsForGroup
    latest_job_id = max(get_job_ids())
    assert all(get_broadcast_flags())
    assert max(get_job_ids()) == latest_job_id
    with settings({"spark.sql.autoBroadcastJoinThreshold": estimate_size_bytes(table)}):
        assert not any(get_broadcast_flags())


def test_group_totals_match_window_aggregates(skewed):
    totals = with_group_totals(
        skewed, ["key"], spread_by=["id"], least=(F.min, "id"), total=(F.sum, "id")
    )
    window = Window.partitionBy("key")
    assert collect_sorted(totals) == collect_sorted(
        skewed.dropna().select("*", F.min("id").over(window), F.sum("id").over(window))
    )


def test_working_tables_are_deleted_on_context_exit(spark):
    with working_tables(spark) as store:
        (path,) = (
            Path(urlparse(uri).path)
            for uri in store(spark.range(3, numPartitions=1)).inputFiles()
        )
        assert path.exists()
    assert not path.exists()


def test_range_bucketed_row_number_and_lag_match_window_functions(skewed):
    df = skewed.dropna()
    window = Window.partitionBy("key").orderBy("id")
    bucketed_df = with_range_bucket(df.repartition(3), ["key"], ["id"])
    assert bucketed_df.filter("key = 0").select("stretch").distinct().count() > 1
    assert collect_sorted(
        with_row_number(bucketed_df, ["key"], ["id"]), "id", "position"
    ) == collect_sorted(df.select("id", row_number().over(window)))
    for input_df in (
        bucketed_df,
        df.withColumn("stretch", when(col("key") == 0, floor(col("id") / 100))),
    ):
        assert collect_sorted(
            with_previous_row(input_df, ["key"], ["id"]), "id", "previous.id"
        ) == collect_sorted(df.select("id", lag("id").over(window)))


def test_first_and_latest_per_group_return_complete_rows(spark):
    rows = [(None, 1, 2, 1), ("b", 1, 1, 9), ("c", 1, 2, 0), ("d", 2, 0, 0)]
    df = spark.createDataFrame(rows, "v string, k int, t int, n int")
    assert collect_sorted(get_first_per_group(df, ["k"], ["t", "n"])) == [
        ("b", 1, 1, 9),
        ("d", 2, 0, 0),
    ]
    assert collect_sorted(latest(df, ["k"], ["t", "n"])) == [
        ("d", 2, 0, 0),
        (None, 1, 2, 1),
    ]


def brute_force_pair_counts(roll_calls):
    shared, agreed = Counter(), Counter()
    for group, weight, votes in roll_calls:
        for (a, a_vote), (b, b_vote) in itertools.product(votes, repeat=2):
            if a < b:
                shared[group, a, b] += weight
                agreed[group, a, b] += weight * (a_vote == b_vote)
    return {pair: (shared[pair], agreed[pair]) for pair in shared}


@hypothesis.settings(deadline=None)
@hypothesis.given(
    st.lists(
        st.tuples(
            st.sampled_from(["x", "y", None]),
            st.integers(1, 4),
            st.lists(
                st.tuples(
                    st.sampled_from(["", "a", "a ", "B", "é", "ｚ", "𝒜"]),
                    st.sampled_from("yn?"),
                )
            ),
        ),
        min_size=1,
    )
)
def test_matrix_pair_counts_match_brute_force(roll_calls):
    groups, weights, votes = zip(*roll_calls)
    votes = pa.array(
        votes, pa.list_(pa.struct({"voter": pa.string(), "vote": pa.string()}))
    )
    batch = pa.record_batch(
        {
            "group": pa.array(groups, pa.string()),
            "weight": map(float, weights),
            "votes": votes,
        }
    )
    shared, agreed = Counter(), Counter()
    for partial_counts in agreement._count_pairs([batch], ["group"], with_self=False):
        for row in partial_counts.to_pylist():
            shared[row["group"], row["a"], row["b"]] += row["shared"]
            agreed[row["group"], row["a"], row["b"]] += row["agreed"]
    assert {
        pair: (shared[pair], agreed[pair]) for pair in shared
    } == brute_force_pair_counts(roll_calls)


def test_pair_counts_handles_large_sparse_group_across_tasks_and_batches(
    spark, settings
):
    rng = random.Random(1)
    roll_calls = [
        (
            min(number % 10, 1),
            rng.randint(1, 3),
            [(str(n), rng.choice("yn")) for n in rng.sample(range(900), 6)],
        )
        for number in range(1_500)
    ]
    df = spark.createDataFrame(
        roll_calls,
        "group int, weight int, votes array<struct<voter: string, vote: string>>",
    )
    with settings(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "150",
        }
    ):
        counts = agreement.pair_counts(df, ["group"]).collect()
    assert {row[:3]: row[3:5] for row in counts} == brute_force_pair_counts(roll_calls)


@pytest.mark.parametrize(
    "n_words, most_passing", [(2**20, 310), (64, 3_000), (1, 100_000)]
)
def test_bloom_filter_has_no_false_negatives_and_bounded_false_positives(
    spark, no_broadcast, n_words, most_passing
):
    df = spark.range(100_000).selectExpr("id", "nullif(string(id % 3), '0') AS name")
    keys = df.filter("id < 300").withColumn("id", col("id").cast("int"))
    candidates = might_match(df, keys, ["id", "name"], n_words)
    assert (
        candidates.filter("id < 300").count()
        == 300
        <= candidates.count()
        <= most_passing
    )


def test_key_violations_are_exact_after_bloom_filtering(spark):
    stored = spark.range(100_000)
    incoming = spark.createDataFrame([(7,), (-1,), (-2,), (-2,)], "id long")
    assert collect_sorted(key_violations(stored, incoming, ["id"])) == [
        (-2, 0, 2),
        (7, 1, 1),
    ]
