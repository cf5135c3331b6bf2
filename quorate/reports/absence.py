"""Member absence reports. Each window partition is limited to one person's daily rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    bit_count,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    grouping_id,
    sqrt,
    struct,
    try_divide,
    unix_date,
    when,
    year,
)

from quorate.functions.ratios import percent, zero_fill
from quorate.functions.votes import attendance_counts, is_absent
from quorate.operators.skew import join_sized, join_skewed
from quorate.reports.committees import named_referrals
from quorate.reports.parties import get_party_per_person
from quorate.reports.view import SEAT_COLUMNS
from quorate.schemas import PERSON, ROLL_CALL
from quorate.session import materialize


def absence_ranking(tallies: DataFrame, roster: DataFrame) -> DataFrame:
    """Return every roster row with its member's number of missed roll calls, highest first within each chamber.

    Counts are joined by name rather than by seat, so a member with two different roster rows appears four times.
    """
    absences = tallies.filter(is_absent()).select(*PERSON, "n")
    return most_absent_first(
        roster.join(absences, PERSON, "left").select(
            *SEAT_COLUMNS, zero_fill("n").alias("absences")
        )
    )


def most_absent_first(ranking: DataFrame) -> DataFrame:
    return ranking.orderBy(
        "chamber_id", desc("absences"), asc_nulls_last("member"), "party", "district"
    )


def daily_attendance(ballots: DataFrame) -> DataFrame:
    """Return ``n_ballots`` and ``n_absent`` per person and day, so rows per person are bounded by the date range."""
    return ballots.groupBy(*PERSON, "vote_date").agg(*attendance_counts())


def days_missed(ballots: DataFrame, roster: DataFrame) -> DataFrame:
    """Count each roster member's total, fully missed and partially missed sitting days."""
    attended = col("n_absent") < col("n_ballots")
    day_counts = (
        daily_attendance(ballots)
        .groupBy(*PERSON)
        .agg(
            count("*").alias("n_days"),
            count_if(~attended).alias("whole_days"),
            count_if(attended & (col("n_absent") > 0)).alias("part_days"),
            F.max(when(attended, col("vote_date"))).alias("last_present"),
        )
    )
    count_exprs = (
        zero_fill(name).alias(name) for name in ("n_days", "whole_days", "part_days")
    )
    roster_members = roster.select(*PERSON).dropna().distinct()
    return join_sized(roster_members, day_counts, PERSON, "left").select(
        *PERSON, *count_exprs, "last_present"
    )


def absence_streaks(ballots: DataFrame, min_days: int = 2) -> DataFrame:
    """Find streaks of consecutive fully missed days, considering only days on which the person has ballots."""
    attended = col("n_absent") < col("n_ballots")
    cumulative_days_attended = count_if(attended).over(
        Window.partitionBy(*PERSON).orderBy("vote_date")
    )
    return (
        daily_attendance(ballots)
        .withColumn("spell", cumulative_days_attended)
        .filter(~attended)
        .groupBy(*PERSON, "spell")
        .agg(
            F.min("vote_date").alias("first_date"),
            F.max("vote_date").alias("last_date"),
            count("*").alias("n_days"),
            F.sum("n_ballots").alias("n_roll_calls"),
        )
        .filter(col("n_days") >= min_days)
        .drop("spell")
    )


def rolling_absence_rate(ballots: DataFrame, window_days: int = 90) -> DataFrame:
    """Compute the absence rate per person and sitting day over a trailing window of ``window_days`` calendar days."""
    window = (
        Window.partitionBy(*PERSON)
        .orderBy(unix_date("vote_date"))
        .rangeBetween(1 - window_days, 0)
    )
    rolling_sums = {
        name: F.sum(name).over(window) for name in ("n_ballots", "n_absent")
    }
    rolling_attendance = daily_attendance(ballots).withColumns(rolling_sums)
    return rolling_attendance.withColumn(
        "absence_rate", col("n_absent") / col("n_ballots")
    )


def absence_subtotals(ballots: DataFrame, roster: DataFrame) -> DataFrame:
    """Roll up absences by chamber, party and year; ``depth`` is the number of columns a row is grouped by."""
    rollup_columns = ["chamber_id", "party", "year"]
    yearly_attendance = ballots.groupBy(*PERSON, year("vote_date").alias("year")).agg(
        *attendance_counts()
    )
    totals = (
        join_sized(yearly_attendance, get_party_per_person(roster), PERSON, "left")
        .withColumn("absentee", when(col("n_absent") > 0, struct(*PERSON)))
        .rollup(*rollup_columns)
        .agg(
            (len(rollup_columns) - bit_count(grouping_id())).alias("depth"),
            F.sum("n_ballots").alias("n_ballots"),
            F.sum("n_absent").alias("n_absent"),
            count_distinct("absentee").alias("n_absentees"),
        )
    )
    absence_pct = percent(col("n_absent"), col("n_ballots"))
    return totals.select(
        "depth",
        *rollup_columns,
        "n_ballots",
        "n_absent",
        "n_absentees",
        absence_pct.alias("absence_pct"),
    )


def selective_absence(
    ballots: DataFrame, measures: DataFrame, min_z_score: float, min_absences: int
) -> DataFrame:
    """Find committees on whose measures a member misses more votes than expected by chance, on partly attended days.

    If each day's absences were spread randomly over its roll calls, a committee's count would be hypergeometric, with
    mean ``expected``. ``z`` is the ``excess`` over that mean in standard deviations. Only rows with a positive excess,
    a ``z`` of at least ``min_z_score`` and at least ``min_absences`` absences are returned.
    """
    person_day_key = [*PERSON, "vote_date"]
    n_ballots = col("n_ballots")
    n_all = col("n_all")
    daily_rates = ballots.groupBy(*person_day_key).agg(
        count("*").alias("n_all"), avg(is_absent().cast("int")).alias("rate")
    )
    partial_days = materialize(
        daily_rates.filter((col("rate") > 0) & (col("rate") < 1)), "partly-missed-days"
    )
    partial_day_ballots = join_skewed(
        ballots, partial_days, person_day_key, spread_by=ROLL_CALL
    )
    expected = n_ballots * col("rate")
    excess = col("n_stepped_out") - col("expected")
    return (
        join_skewed(
            partial_day_ballots,
            named_referrals(measures),
            ["measure_id"],
            spread_by=ROLL_CALL,
            skew_like=ballots,
        )
        .groupBy(*person_day_key, "n_all", "rate", "committee")
        .agg(*attendance_counts())
        .groupBy(*PERSON, "committee")
        .agg(
            F.sum("n_absent").alias("n_stepped_out"),
            F.sum(expected).alias("expected"),
            F.sum(
                expected * (1 - col("rate")) * (n_all - n_ballots) / (n_all - 1)
            ).alias("variance"),
        )
        .withColumns(
            {"excess": excess, "z": F.round(try_divide(excess, sqrt("variance")), 6)}
        )
        .filter(
            (col("z") > 0)
            & (col("z") >= min_z_score)
            & (col("n_stepped_out") >= min_absences)
        )
        .drop("variance")
    )
