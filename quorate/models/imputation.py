"""Impute absent members' votes and unlisted members' parties from how their peers voted.

Both models hold out a deterministic fifth of the known labels, treat them as missing, and are evaluated on them.
"""

from __future__ import annotations

from itertools import product, starmap

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    atanh,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    inline,
    length,
    lit,
    log,
    log1p,
    min_by,
    pmod,
    posexplode,
    struct,
    try_divide,
    when,
)

from quorate.functions.votes import is_absent, is_yes, vote_sign, is_yes_or_no
from quorate.models.logistic import fit
from quorate.operators.skew import join_sized, join_skewed
from quorate.reports.networks import distinct_persons
from quorate.reports.parties import get_party_per_person, with_party
from quorate.schemas import PERSON, ROLL_CALL
from quorate.session import materialize

HOLDOUT_MODULUS = 5
# Candidate caps on the effective sample size, since a member's votes are highly correlated.
EFFECTIVE_VOTES_GRID = (10, 30, 100, 300)
# Smoothing pseudocounts, so that even a unanimous party gives a dissenting vote nonzero probability.
SMOOTHING_GRID = (0.1, 0.3, 1.0, 3.0)
PARAM_GRID = list(product(SMOOTHING_GRID, EFFECTIVE_VOTES_GRID))
# Hyperparameters are tuned on a 1-in-N sample of the labeled members.
TUNING_SAMPLE_MODULUS = 2


def _build_peer_vote_features(ballots: DataFrame, roster: DataFrame) -> DataFrame:
    """For each yes, no or absence, add the count and net margin of other observed votes in its roll call and party."""
    split_key = col("measure_id") % HOLDOUT_MODULUS + col("roll_no") + length("member")
    held_out = is_yes_or_no() & (split_key % HOLDOUT_MODULUS == 0)
    votes = with_party(
        ballots.filter(is_yes_or_no() | is_absent()), roster, keep_unlisted=True
    ).select(
        *ROLL_CALL,
        "member",
        "party",
        is_yes().cast("int").alias("yes"),
        held_out.alias("held_out"),
        when(held_out, 0).otherwise(vote_sign()).alias("visible"),
    )
    observed, peer_features = col("visible"), {}
    for name, key in (("floor", ROLL_CALL), ("party", [*ROLL_CALL, "party"])):
        peer_features[f"{name}_votes"] = F.sum(F.abs(observed)).over(
            Window.partitionBy(*key)
        ) - F.abs(observed)
        peer_features[f"{name}_balance"] = (
            F.sum(observed).over(Window.partitionBy(*key)) - observed
        )
    return votes.withColumns(peer_features)


def predict_absentee_votes(
    ballots: DataFrame, roster: DataFrame, output_dir: str
) -> DataFrame:
    """Predict ``p_yes`` for every absence and held-out vote, along with the ``yes`` label and ``p_baseline``.

    The model combines the lean of the voter's party on that roll call with the lean of the whole floor. The
    baseline is the floor's share of yes votes.
    """
    votes = materialize(_build_peer_vote_features(ballots, roster), "colleagues")
    has_party = col("party").isNotNull()
    floor_lean = col("floor_balance") / (col("floor_votes") + 1)
    party_lean = when(
        has_party, col("party_balance") / (col("party_votes") + 1)
    ).otherwise(0.0)
    party_uncertainty = when(has_party, 1 / (col("party_votes") + 1)).otherwise(1.0)
    features = [
        atanh(floor_lean),
        atanh(party_lean),
        party_lean,
        floor_lean * party_uncertainty,
    ]
    probability = fit(
        votes.filter(col("visible") != 0),
        features,
        col("yes"),
        lit(1),
        output_dir,
        "absentee_model",
    )
    baseline = (coalesce(try_divide("floor_balance", "floor_votes"), lit(0.0)) + 1) / 2
    return votes.filter(col("visible") == 0).select(
        *ROLL_CALL,
        "member",
        "held_out",
        probability.alias("p_yes"),
        "yes",
        baseline.alias("p_baseline"),
    )


def compute_holdout_error(predictions: DataFrame) -> DataFrame:
    """Compute the mean squared error of the model and the baseline on the held-out votes."""
    return predictions.filter("held_out").agg(
        count("*").alias("n_held_out"),
        avg((col("p_yes") - col("yes")) ** 2).alias("model_error"),
        avg((col("p_baseline") - col("yes")) ** 2).alias("baseline_error"),
    )


def _compute_party_evidence(yes_no_votes: DataFrame) -> DataFrame:
    """Score how well each party's other labeled members predict a person's votes, for each ``PARAM_GRID`` entry.

    The score is a log-likelihood ratio against random guessing, scaled to the effective sample size.
    """
    is_labeled = col("known_party").isNotNull()
    roll_call_key = ["task", *ROLL_CALL]
    should_score = ~is_labeled | (pmod(F.hash(*PERSON), TUNING_SAMPLE_MODULUS) == 0)
    party_votes = yes_no_votes.groupBy(*roll_call_key, "known_party").agg(
        F.sum("side").alias("balance"),
        count("*").alias("n_votes"),
        collect_list(when(should_score, struct("member", "side"))).alias("tried"),
    )
    tally = when(
        is_labeled, struct(col("known_party").alias("party"), "balance", "n_votes")
    )
    tallies = (
        collect_list(tally).over(Window.partitionBy(*roll_call_key)).alias("tallies")
    )
    balance = col("balance") - _leave_one_out_indicator() * col("side")
    n_votes = col("n_votes") - _leave_one_out_indicator()

    def compute_score(smoothing: float, max_effective_votes: int) -> Column:
        log_likelihood_ratio = log1p(
            col("side") * balance / (n_votes + smoothing)
        ).cast("decimal(12,8)")
        return (
            F.sum(log_likelihood_ratio).cast("double")
            * max_effective_votes
            / (count("*") + max_effective_votes)
        )

    return (
        party_votes.select("chamber_id", "known_party", "tried", tallies)
        .select("chamber_id", "known_party", "tallies", inline("tried"))
        .select(*PERSON, "known_party", "side", inline("tallies"))
        .filter(n_votes > 0)
        .groupBy(*PERSON, "known_party", "party")
        .agg(array(*starmap(compute_score, PARAM_GRID)).alias("by_setting"))
    )


def _leave_one_out_indicator() -> Column:
    """Return 1 if the person is a labeled member of the scored party and must be excluded from its totals, else 0."""
    return col("party").eqNullSafe(col("known_party")).cast("int")


def infer_party(ballots: DataFrame, roster: DataFrame) -> DataFrame:
    """Predict the most likely party of every unlisted or held-out voter, along with the true ``party`` if known.

    Each party is scored by its size and by how well its labeled members' votes predict the person's, relative to
    random guessing. The ``PARAM_GRID`` entry with the best leave-one-out accuracy on a sample of labeled members is
    used. Voters who share no roll call with a labeled member fall back to the chamber's largest party.
    """
    is_labeled = col("party").isNotNull() & (length("member") % HOLDOUT_MODULUS != 0)
    people = materialize(
        join_sized(
            distinct_persons(ballots), get_party_per_person(roster), PERSON, "left"
        ),
        "voters",
    )
    yes_no_votes = with_party(
        ballots.filter(is_yes_or_no()), roster, keep_unlisted=True, task_as="task"
    )
    evidence = _compute_party_evidence(
        yes_no_votes.withColumns(
            {"side": vote_sign(), "known_party": when(is_labeled, col("party"))}
        )
    )
    party_sizes = people.filter(is_labeled).groupBy("chamber_id", "party").count()
    score = col("evidence") + log(col("count") - _leave_one_out_indicator())
    grid_predictions = materialize(
        join_skewed(
            evidence,
            party_sizes,
            ["chamber_id", "party"],
            spread_by=["member"],
            skew_like=people,
            summary_of=people,
        )
        .select("*", posexplode("by_setting").alias("setting", "evidence"))
        .groupBy(*PERSON, "known_party", "setting")
        .agg(min_by("party", struct(-score, "party")).alias("likeliest")),
        "party-guesses",
    )
    error_counts = grid_predictions.groupBy("setting").agg(
        count_if(col("likeliest") != col("known_party")).alias("n_wrong")
    )
    (best_setting,) = error_counts.agg(
        min_by("setting", struct("n_wrong", "setting"))
    ).first()
    best_predictions = grid_predictions.filter(
        col("setting") == lit(best_setting)
    ).select(*PERSON, "likeliest")
    largest_parties = party_sizes.groupBy("chamber_id").agg(
        min_by("party", struct(-col("count"), "party")).alias("largest")
    )
    unlabeled = join_skewed(
        people.filter(~is_labeled),
        largest_parties,
        ["chamber_id"],
        "left",
        spread_by=["member"],
    )
    predictions = join_sized(unlabeled, best_predictions, PERSON, "left")
    return predictions.select(
        *PERSON, "party", coalesce("likeliest", "largest").alias("predicted_party")
    )


def compute_holdout_accuracy(predictions: DataFrame) -> DataFrame:
    """Compute the fraction of held-out members whose party was predicted correctly."""
    is_correct = col("party").eqNullSafe(col("predicted_party")).cast("int")
    return predictions.dropna(subset="party").agg(
        count("*").alias("n_held_out"), avg(is_correct).alias("accuracy")
    )
