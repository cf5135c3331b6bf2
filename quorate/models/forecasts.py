"""Absence and defeat forecasts. Features only use outcomes from earlier days, to avoid target leakage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    last,
    lit,
    when,
)

from quorate.functions.measures import MEASURE_HEADINGS
from quorate.functions.votes import is_absent, is_defeat
from quorate.models.logistic import fit, smoothed_log_odds
from quorate.operators.skew import join_sized
from quorate.reports.absence import daily_attendance
from quorate.reports.committees import named_referrals
from quorate.schemas import PERSON, ROLL_CALL
from quorate.session import materialize

MEASURE_DAY_KEY = ["chamber_id", "measure_id", "vote_date"]
MONDAY, FRIDAY = 0, 4


def _prior_days_window(*partition_cols: str) -> WindowSpec:
    """Return a window over all earlier days in the partition. Assumes one row per partition key and day."""
    return (
        Window.partitionBy(*partition_cols)
        .orderBy("vote_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _is_before(cutoff_date: str) -> Column:
    return col("vote_date") < lit(cutoff_date).cast("date")


def build_attendance_features(ballots: DataFrame) -> DataFrame:
    """Build features per person and day: past log odds of missing a day or a vote, and a previous-day absence flag."""
    window = _prior_days_window(*PERSON)
    missed_day = col("n_absent") == col("n_ballots")
    partial_absences, attended_day_ballots = (
        F.sum(when(~missed_day, col(name))).over(window)
        for name in ("n_absent", "n_ballots")
    )
    return daily_attendance(ballots).withColumns(
        {
            "misses_days": smoothed_log_odds(
                count_if(missed_day).over(window), count("*").over(window), 0.5, 8
            ),
            "misses_votes": smoothed_log_odds(
                partial_absences, attended_day_ballots, 1, 30
            ),
            "missed_last_day": coalesce(last(missed_day).over(window), lit(False)),
        }
    )


def predict_absences(
    ballots: DataFrame, cutoff_date: str, output_dir: str
) -> DataFrame:
    """Train on ballots before ``cutoff_date`` and predict the absence probability of each remaining ballot."""
    person_days = materialize(build_attendance_features(ballots), "attendance-records")
    weekday = F.weekday("vote_date")
    features = [
        *map(col, ("misses_days", "misses_votes", "missed_last_day")),
        weekday == MONDAY,
        weekday == FRIDAY,
    ]
    training = person_days.filter(_is_before(cutoff_date))
    probability = fit(
        training,
        features,
        col("n_absent"),
        col("n_ballots"),
        output_dir,
        "absence_model",
    )
    join_keys = [*PERSON, "vote_date"]
    forecasts = person_days.filter(~_is_before(cutoff_date)).select(
        *join_keys, probability.alias("p_absent")
    )
    scored = join_sized(ballots.filter(~_is_before(cutoff_date)), forecasts, join_keys)
    return scored.select(*ROLL_CALL, "member", is_absent().alias("absent"), "p_absent")


def build_defeat_features(roll_calls: DataFrame, measures: DataFrame) -> DataFrame:
    """Build features per measure and day: its type, and past log odds of defeat for the measure and its committees."""

    def defeat_log_odds(*partition_cols: str, prior_trials: int) -> Column:
        defeats, trials = (
            F.sum(name).over(_prior_days_window(*partition_cols))
            for name in ("n_defeats", "n_roll_calls")
        )
        return smoothed_log_odds(defeats, trials, prior_trials / 4, prior_trials)

    counts = [count_if("defeated").alias("n_defeats"), count("*").alias("n_roll_calls")]
    measure_days = materialize(
        roll_calls.groupBy(*MEASURE_DAY_KEY).agg(*counts), "measure-days"
    )
    referrals = join_sized(
        measure_days, named_referrals(measures), ["measure_id"], "left"
    ).fillna({"committee": ""})
    committee_day_key = ["chamber_id", "committee", "vote_date"]
    committee_history = (
        referrals.groupBy(*committee_day_key)
        .agg(*(F.sum(name).alias(name) for name in ("n_defeats", "n_roll_calls")))
        .select(
            *committee_day_key,
            defeat_log_odds("chamber_id", "committee", prior_trials=24).alias("record"),
        )
    )
    defeat_history = (
        join_sized(referrals, committee_history, committee_day_key)
        .groupBy(*measure_days.columns)
        .agg(avg("record").alias("committee_record"))
        .withColumn(
            "own_record", defeat_log_odds("chamber_id", "measure_id", prior_trials=4)
        )
    )
    measure_types = measures.groupBy("measure_id").agg(
        F.min("measure_type").alias("measure_type")
    )
    return join_sized(defeat_history, measure_types, ["measure_id"], "left")


def predict_defeats(
    results: DataFrame, measures: DataFrame, cutoff_date: str, output_dir: str
) -> DataFrame:
    """Train on roll calls before ``cutoff_date`` and predict the defeat probability of each remaining roll call."""
    roll_calls = results.groupBy(*ROLL_CALL).agg(bool_or(is_defeat()).alias("defeated"))
    measure_days = materialize(
        build_defeat_features(roll_calls, measures), "defeat-records"
    )
    type_indicators = (
        col("measure_type").eqNullSafe(code) for code in MEASURE_HEADINGS
    )
    features = [col("own_record"), col("committee_record"), *type_indicators]
    training = measure_days.filter(_is_before(cutoff_date))
    probability = fit(
        training,
        features,
        col("n_defeats"),
        col("n_roll_calls"),
        output_dir,
        "defeat_model",
    )
    forecasts = measure_days.select(*MEASURE_DAY_KEY, probability.alias("p_defeat"))
    scored = join_sized(
        roll_calls.filter(~_is_before(cutoff_date)), forecasts, MEASURE_DAY_KEY
    )
    return scored.select(*ROLL_CALL, "defeated", "p_defeat")
