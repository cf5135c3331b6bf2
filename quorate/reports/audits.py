"""Data quality audits for missing, duplicate and inconsistent records in the stored tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lag,
    sequence,
    size,
    sort_array,
    struct,
    when,
    year,
)

from quorate.functions.ratios import zero_fill
from quorate.functions.text import first_matching_label
from quorate.functions.votes import is_defeat, yes_no_counts
from quorate.operators.skew import join_sized, join_skewed
from quorate.reports.view import measure_counts, outcome_counts
from quorate.schemas import PERSON, ROLL_CALL


def _sum_if(condition: Column, value_col: str, otherwise: Column | int = 0) -> Column:
    return F.sum(when(condition, col(value_col)).otherwise(otherwise))


def join_loss_audit(
    ballots: DataFrame, roster: DataFrame, measures: DataFrame, results: DataFrame
) -> DataFrame:
    """Count the ballots that the wide view drops or duplicates per chamber, and identify the join responsible."""
    roster_counts = roster.groupBy(*PERSON).agg(count("*").alias("seats"))
    roll_calls = (
        join_skewed(ballots, roster_counts, PERSON, "left", spread_by=ROLL_CALL)
        .groupBy(*ROLL_CALL)
        .agg(
            count("*").alias("cast"),
            count_if(col("seats").isNull()).alias("unlisted"),
            count("seats").alias("listed"),
            count_if(col("seats") > 1).alias("listed_twice"),
            F.sum(zero_fill("seats")).alias("seated"),
        )
    )
    with_outcomes = join_sized(roll_calls, outcome_counts(results), ROLL_CALL, "left")
    match_counts = join_skewed(
        with_outcomes,
        measure_counts(measures),
        ["measure_id"],
        "left",
        spread_by=ROLL_CALL,
        skew_like=ballots,
    )
    multiplicity = zero_fill(col("n_outcomes") * col("n_numbers"))
    return match_counts.groupBy("chamber_id").agg(
        F.sum("cast").alias("n_ballots"),
        F.sum("unlisted").alias("no_member"),
        _sum_if(col("n_numbers").isNull(), "cast").alias("no_measure"),
        _sum_if(col("n_outcomes").isNull(), "cast").alias("no_result"),
        _sum_if(multiplicity == 0, "cast", col("unlisted")).alias("n_lost"),
        (
            _sum_if(multiplicity > 1, "listed")
            + _sum_if(multiplicity == 1, "listed_twice")
        ).alias("n_multiplied"),
        F.sum(multiplicity * col("seated")).alias("view_rows"),
    )


def outcome_audit(ballots: DataFrame, results: DataFrame) -> DataFrame:
    """Find roll calls with no ballots, no result, multiple outcomes or an outcome that contradicts the tally."""
    counts = ballots.groupBy(*ROLL_CALL).agg(*yes_no_counts())
    outcomes = results.groupBy(*ROLL_CALL).agg(
        sort_array(collect_list("outcome")).alias("outcomes"),
        bool_or(is_defeat()).alias("defeated"),
    )
    checks = {
        "no_ballots": col("n_yes").isNull(),
        "no_result": col("outcomes").isNull(),
        "several_outcomes": size("outcomes") > 1,
        "contradicted": col("defeated") == (col("n_yes") > col("n_no")),
    }
    audited = counts.join(outcomes, ROLL_CALL, "full").select(
        *ROLL_CALL,
        first_matching_label(checks).alias("problem"),
        zero_fill("n_yes").alias("n_yes"),
        zero_fill("n_no").alias("n_no"),
        coalesce("outcomes", array()).alias("outcomes"),
    )
    return audited.filter(col("problem").isNotNull())


def service_periods(ballots: DataFrame) -> DataFrame:
    """Return the dates of each person's first and last ballot."""
    return ballots.groupBy(*PERSON).agg(
        F.min("vote_date").alias("first_date"), F.max("vote_date").alias("last_date")
    )


def missing_ballots(ballots: DataFrame, roster: DataFrame) -> DataFrame:
    """Find roster members with no record on a roll call between their first and last ballot.

    Each roll call is joined to one array of the members who served that year. Its recorded voters are removed
    before the array is exploded, so rows are generated only for missing ballots.
    """
    # Spark would push a semi join below the aggregation, which would shuffle and sort every ballot.
    roster_periods = join_sized(
        service_periods(ballots), roster.select(*PERSON).distinct(), PERSON
    )
    members_by_year = (
        roster_periods.withColumn(
            "year", explode(sequence(year("first_date"), year("last_date")))
        )
        .groupBy("chamber_id", "year")
        .agg(collect_list(struct("member", "first_date", "last_date")).alias("bench"))
    )
    with_year = ballots.withColumn("year", year("vote_date"))
    roll_calls = with_year.groupBy(*ROLL_CALL, "year").agg(
        collect_list("member").alias("recorded")
    )
    active = F.filter(
        "bench",
        lambda period: col("vote_date").between(
            period["first_date"], period["last_date"]
        ),
    )
    return join_skewed(
        roll_calls,
        members_by_year,
        ["chamber_id", "year"],
        spread_by=ROLL_CALL,
        skew_like=with_year,
    ).select(
        *ROLL_CALL,
        explode(array_except(active["member"], "recorded")).alias("member"),
        size("recorded").cast("bigint").alias("n_recorded"),
    )


def roll_number_gaps(ballots: DataFrame) -> DataFrame:
    """Find ranges of missing roll numbers below each day's maximum, which indicate lost vote sheets."""
    day_key = ["chamber_id", "vote_date"]
    numbers = (
        ballots.filter(col("roll_no") > 0)
        .select(*day_key, col("roll_no").cast("int"))
        .distinct()
    )
    prev_number = lag("roll_no", 1, 0).over(
        Window.partitionBy(*day_key).orderBy("roll_no")
    )
    return (
        numbers.select(
            *day_key,
            (prev_number + 1).alias("first_missing"),
            (col("roll_no") - 1).alias("last_missing"),
        )
        .withColumn("n_missing", col("last_missing") - col("first_missing") + 1)
        .filter(col("n_missing") > 0)
    )
