"""The denormalized votes view: each ballot with its member's party, its measure's committees and its outcome.

All three joins are inner joins on non-unique keys. A ballot is dropped if it has no matching roster row,
measure or result, and is duplicated for each extra match. ``audits.join_loss_audit`` counts both cases.
Reports get the same results faster by using these join multiplicities instead of building the view.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    count_if,
    lit,
    sort_array,
)

from quorate.operators.skew import join_sized, join_skewed, prefetch_lookup_stats
from quorate.schemas import PERSON, ROLL_CALL, VOTES_SCHEMA
from quorate.session import materialize, run_concurrently

MEASURE_COLUMNS = ["measure_id", "measure_type", "measure_no"]
SEAT_COLUMNS = [*PERSON, "party", "district"]
VIEW_ORDER = ["measure_id", "vote_date", "roll_no", "member"]


def collect_committees(measures: DataFrame) -> DataFrame:
    """Collect each measure's committees into a sorted array, keeping duplicates and placing nulls last."""
    nulls = array_repeat(
        lit(None).cast("string"), count_if(col("committee").isNull()).cast("int")
    )
    committees = concat(sort_array(collect_list("committee")), nulls)
    return measures.groupBy(*MEASURE_COLUMNS).agg(committees.alias("committees"))


def join_results_to_measures(measures: DataFrame, results: DataFrame) -> DataFrame:
    """Join each outcome to its measure at roll call grain, which has far fewer rows than ballot grain."""
    outcomes = results.select(*ROLL_CALL, "outcome")
    committees = collect_committees(measures)
    return join_skewed(
        outcomes, committees, ["measure_id"], spread_by=ROLL_CALL, summary_of=measures
    )


def votes_view(
    ballots: DataFrame,
    roster: DataFrame,
    measures: DataFrame,
    results: DataFrame,
    skew_like: DataFrame | None = None,
) -> DataFrame:
    """Build the view. If ``ballots`` is expensive, pass a cheaper DataFrame of its voters as ``skew_like``."""
    roll_calls, enriched_ballots = run_concurrently(
        ballots.sparkSession,
        lambda: materialize(join_results_to_measures(measures, results), "roll-calls"),
        lambda: join_skewed(
            ballots, roster, PERSON, spread_by=ROLL_CALL, skew_like=skew_like
        ),
    )
    return join_sized(enriched_ballots, roll_calls, ROLL_CALL).select(
        *VOTES_SCHEMA.names
    )


def measure_counts(measures: DataFrame) -> DataFrame:
    """Count the distinct (type, number) pairs per measure id as ``n_numbers``."""
    return measures.groupBy("measure_id").agg(
        count_distinct("measure_type", "measure_no").alias("n_numbers")
    )


def outcome_counts(results: DataFrame) -> DataFrame:
    """Count the outcomes per roll call as ``n_outcomes``."""
    return results.groupBy(*ROLL_CALL).agg(count("*").alias("n_outcomes"))


def roll_call_multiplicity(measures: DataFrame, results: DataFrame) -> DataFrame:
    """Return the roll calls retained by the view, with ``repeats`` as the join fan-out per ballot and roster row."""
    outcomes = outcome_counts(results)
    numbers = measure_counts(measures)
    joined = join_skewed(
        outcomes,
        numbers,
        ["measure_id"],
        spread_by=ROLL_CALL,
        skew_like=results,
        summary_of=measures,
    )
    return joined.select(
        *ROLL_CALL,
        "n_outcomes",
        (col("n_outcomes") * col("n_numbers")).alias("repeats"),
    )


def vote_tallies(
    ballots: DataFrame, roster: DataFrame, measures: DataFrame, results: DataFrame
) -> DataFrame:
    """Compute the view's row count ``n`` per seat and vote without building the view."""
    seats = roster.groupBy(*SEAT_COLUMNS).agg(count("*").alias("copies"))
    prefetch_lookup_stats(measures, results, roster)
    weighted_ballots = join_sized(
        ballots,
        roll_call_multiplicity(measures, results),
        ROLL_CALL,
        summary_of=results,
    )
    member_counts = weighted_ballots.groupBy(*PERSON, "vote").agg(
        F.sum("repeats").alias("n")
    )
    seat_counts = join_sized(member_counts, seats, PERSON, summary_of=roster)
    return seat_counts.select(
        *SEAT_COLUMNS, "vote", (col("n") * col("copies")).alias("n")
    )


def tallies_of_view(votes: DataFrame) -> DataFrame:
    """Compute ``vote_tallies`` from a materialized view."""
    return votes.groupBy(*SEAT_COLUMNS, "vote").agg(count("*").alias("n"))
