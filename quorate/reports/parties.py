"""Party voting reports: cohesion, loyalty, coalitions and cross-party agreement."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_join,
    avg,
    call_function,
    col,
    collect_list,
    count,
    count_if,
    get,
    lag,
    signum,
    size,
    sort_array,
    struct,
    when,
    year,
)

from quorate.functions.dates import truncate_to_month
from quorate.functions.ratios import percent
from quorate.functions.votes import is_absent, vote_sign, yes_no_counts, is_yes_or_no
from quorate.operators.agreement import pair_counts
from quorate.operators.skew import join_in_groups
from quorate.reports.affinity import group_by_roll_call
from quorate.schemas import PERSON, ROLL_CALL

# The roll call key plus the task that holds all its ballots. Grouping by these columns requires no shuffle.
ROLL_CALL_TASK_KEY = [*ROLL_CALL, "task"]


def get_party_per_person(roster: DataFrame) -> DataFrame:
    """Deduplicate the roster to one party per person, keeping the party name that sorts first."""
    return (
        roster.filter(col("member").isNotNull())
        .groupBy(*PERSON)
        .agg(F.min("party").alias("party"))
    )


def with_party(
    ballots: DataFrame,
    roster: DataFrame,
    *,
    keep_unlisted: bool = False,
    task_as: str | None = None,
) -> DataFrame:
    """Add the voter's party to each ballot. Unmatched voters are dropped, or get a null party if ``keep_unlisted``.

    ``task_as`` is passed to ``join_in_groups``, for grouping the result by roll call.
    """
    how = "left" if keep_unlisted else "inner"
    return join_in_groups(
        ballots,
        get_party_per_person(roster),
        PERSON,
        how,
        together=ROLL_CALL,
        task_as=task_as,
    )


def party_tallies(
    ballots: DataFrame, roster: DataFrame, *, keep_unlisted: bool = False
) -> DataFrame:
    """Compute ``n_yes``, ``n_no`` and ``n_absent`` per roll call and party, keeping the roll call's ``task``."""
    party_ballots = with_party(
        ballots, roster, keep_unlisted=keep_unlisted, task_as="task"
    )
    return party_ballots.groupBy(*ROLL_CALL_TASK_KEY, "party").agg(
        *yes_no_counts(), count_if(is_absent()).alias("n_absent")
    )


def party_cohesion(ballots: DataFrame, roster: DataFrame) -> DataFrame:
    """Compute each party's mean Rice index per year, over roll calls where it cast at least two yes/no votes."""
    yes, no = col("n_yes"), col("n_no")
    return (
        party_tallies(ballots.filter(is_yes_or_no()), roster)
        .filter(yes + no >= 2)
        .groupBy("chamber_id", "party", year("vote_date").alias("year"))
        .agg(
            count("*").alias("n_roll_calls"),
            count_if((yes > 0) & (no > 0)).alias("n_split"),
            avg(F.abs(yes - no) / (yes + no)).alias("cohesion"),
        )
    )


def party_loyalty(ballots: DataFrame, roster: DataFrame) -> DataFrame:
    """Compute how often each member votes with the majority of the rest of their party, where one exists."""
    yes_no_votes = with_party(ballots.filter(is_yes_or_no()), roster).withColumn(
        "side", vote_sign()
    )
    peer_margin = F.sum("side").over(Window.partitionBy(*ROLL_CALL, "party")) - col(
        "side"
    )
    return (
        yes_no_votes.withColumn("line", peer_margin)
        .filter(col("line") != 0)
        .groupBy(*PERSON, "party")
        .agg(
            count("*").alias("n_tested"),
            count_if(col("line") * col("side") < 0).alias("n_against"),
        )
        .withColumn(
            "loyalty_pct", percent(col("n_tested") - col("n_against"), col("n_tested"))
        )
    )


def party_agreement_trend(ballots: DataFrame, roster: DataFrame) -> DataFrame:
    """Compute monthly pooled member agreement for each pair of parties and within each party."""
    grouped = group_by_roll_call(
        with_party(ballots, roster, task_as="task"),
        "party",
        ROLL_CALL_TASK_KEY,
        counted=True,
    )
    # Tasks already split large chambers, so using them as the salt avoids regrouping roll calls in a sampling pass.
    roll_calls = grouped.withColumnRenamed("task", "piece").withColumn(
        "month", truncate_to_month("vote_date")
    )
    # Within a party, each member pair is counted in both orders, and every ballot is also paired with itself.
    n_orderings = when(col("a") == col("b"), 2).otherwise(1)
    n_pairs = call_function("div", col("n_shared") - col("n_own"), n_orderings)
    n_agreed = call_function("div", col("n_agreed") - col("n_own"), n_orderings)
    monthly_rates = (
        pair_counts(roll_calls, ["chamber_id", "month"], with_self=True)
        .select("chamber_id", "a", "b", "month", n_pairs, n_agreed)
        .toDF("chamber_id", "party_a", "party_b", "month", "n_pairs", "n_agreed")
        .filter(col("n_pairs") > 0)
        .withColumn("rate", col("n_agreed") / col("n_pairs"))
    )
    month_window = Window.partitionBy("chamber_id", "party_a", "party_b").orderBy(
        "month"
    )
    is_consecutive = add_months(lag("month").over(month_window), 1) == col("month")
    return monthly_rates.withColumn(
        "previous_rate", when(is_consecutive, lag("rate").over(month_window))
    )


def winning_coalitions(ballots: DataFrame, roster: DataFrame) -> DataFrame:
    """Count the roll calls that each combination of parties passed against at least one no vote."""
    yes, no = col("n_yes"), col("n_no")
    supporters = sort_array(collect_list(when(yes > no, col("party"))))
    coalitions = (
        party_tallies(ballots.filter(is_yes_or_no()), roster, keep_unlisted=True)
        .groupBy(*ROLL_CALL_TASK_KEY)
        .agg(
            F.sum(yes).alias("all_yes"),
            F.sum(no).alias("all_no"),
            array_join(supporters, "+").alias("coalition"),
        )
        .filter((col("all_yes") > col("all_no")) & (col("all_no") > 0))
        .groupBy("chamber_id", "coalition")
        .agg(count("*").alias("n_roll_calls"))
    )
    n_contested = F.sum("n_roll_calls").over(Window.partitionBy("chamber_id"))
    return coalitions.withColumn("share", col("n_roll_calls") / n_contested)


def decisive_absences(ballots: DataFrame, roster: DataFrame) -> DataFrame:
    """Find roll calls whose outcome would have flipped if absent members had voted with their party's majority."""
    yes = col("n_yes")
    no = col("n_no")
    has_party = col("party").isNotNull()
    totals = (
        party_tallies(ballots, roster, keep_unlisted=True)
        .groupBy(*ROLL_CALL_TASK_KEY)
        .agg(
            F.sum(yes).alias("n_yes"),
            F.sum(no).alias("n_no"),
            F.sum(when(has_party & (yes > no), col("n_absent")).otherwise(0)).alias(
                "added_yes"
            ),
            F.sum(when(has_party & (no > yes), col("n_absent")).otherwise(0)).alias(
                "added_no"
            ),
        )
    )
    would_carry = yes + col("added_yes") > no + col("added_no")
    return (
        totals.filter(would_carry != (yes > no))
        .withColumn("would_carry", would_carry)
        .drop("task")
    )


def party_line_votes(ballots: DataFrame, roster: DataFrame) -> DataFrame:
    """Measure yearly polarization: roll calls where the two parties casting the most votes had opposing majorities."""
    yes, no = col("n_yes"), col("n_no")
    stance = struct(
        (-yes - no).alias("smallness"), "party", signum(yes - no).alias("lean")
    )
    first_sign, second_sign = (get("stances", index)["lean"] for index in (0, 1))
    return (
        party_tallies(ballots.filter(is_yes_or_no()), roster)
        .groupBy(*ROLL_CALL_TASK_KEY)
        .agg(sort_array(collect_list(stance)).alias("stances"))
        .filter(size("stances") > 1)
        .groupBy("chamber_id", year("vote_date").alias("year"))
        .agg(
            count("*").alias("n_roll_calls"),
            count_if(first_sign * second_sign < 0).alias("n_party_line"),
        )
        .withColumn("party_line_pct", percent(col("n_party_line"), col("n_roll_calls")))
    )
