"""Reports on committee referrals and the outcomes of referred measures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    lit,
    size,
    sort_array,
    struct,
)

from quorate.functions.votes import attendance_counts, is_defeat
from quorate.operators.agreement import pair_counts
from quorate.operators.skew import join_sized, join_skewed
from quorate.schemas import ROLL_CALL


def named_referrals(measures: DataFrame) -> DataFrame:
    """Return the distinct non-null pairs of ``measure_id`` and ``committee``."""
    return measures.select("measure_id", "committee").dropna().distinct()


def committee_workload(
    ballots: DataFrame, measures: DataFrame, results: DataFrame
) -> DataFrame:
    """Aggregate measures, roll calls, defeats and absence rate per committee (null for measures without one)."""
    defeats = (
        results.filter(is_defeat())
        .select(*ROLL_CALL)
        .distinct()
        .withColumn("defeated", lit(True))
    )
    measure_stats = (
        join_sized(
            ballots.groupBy(*ROLL_CALL).agg(*attendance_counts()),
            defeats,
            ROLL_CALL,
            "left",
        )
        .groupBy("chamber_id", "measure_id")
        .agg(
            count("*").alias("n_roll_calls"),
            count("defeated").alias("n_defeats"),
            F.sum("n_ballots").alias("n_ballots"),
            F.sum("n_absent").alias("n_absent"),
        )
    )
    return (
        join_sized(measure_stats, named_referrals(measures), ["measure_id"], "left")
        .groupBy("chamber_id", "committee")
        .agg(
            count("*").alias("n_measures"),
            F.sum("n_roll_calls").alias("n_roll_calls"),
            F.sum("n_defeats").alias("n_defeats"),
            (F.sum("n_absent") / F.sum("n_ballots")).alias("absence_rate"),
        )
    )


def committee_co_referrals(measures: DataFrame) -> DataFrame:
    """Compute the number of shared measures and the lift for each pair of committees.

    Measures with the same set of committees are collapsed into one weighted row, so pair generation scales
    with the number of distinct sets rather than the number of measures.
    """
    referrals = named_referrals(measures)
    committee_set = sort_array(
        collect_set(struct("committee", lit(True).alias("referred")))
    )
    sets_by_measure = (
        measures.dropna(subset="committee")
        .groupBy("measure_id")
        .agg(committee_set.alias("votes"))
    )
    weighted_sets = (
        sets_by_measure.filter(size("votes") > 1)
        .groupBy("votes")
        .agg(count("*").alias("weight"))
    )
    pairs = pair_counts(weighted_sets, [])
    totals = referrals.groupBy("committee").count()
    for side, other_side in ("ab", "ba"):
        skew_proxy = measures.select(col("committee").alias(side))
        pairs = join_skewed(
            pairs,
            totals.toDF(side, f"n_{side}"),
            [side],
            spread_by=[other_side],
            skew_like=skew_proxy,
        )
    n_measures = referrals.select(count_distinct("measure_id")).scalar()
    lift = (
        col("n_shared").cast("double")
        * n_measures
        / (col("n_a").cast("double") * col("n_b"))
    )
    return pairs.select("a", "b", "n_shared", "n_a", "n_b", lift).toDF(
        "committee_a", "committee_b", "n_both", "n_a", "n_b", "lift"
    )
