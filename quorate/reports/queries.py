"""Report entry points. Each function takes the directory containing the input tables.

Reports that write data accept an ``output`` directory, which defaults to a new path in the shared scratch space.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quorate.functions.votes import FOCUS_PARTY
from quorate.operators import constraints
from quorate.reports import (
    absence,
    affinity,
    audits,
    committees,
    estimates,
    floor,
    networks,
    parties,
    seats,
    view,
)
from quorate.schemas import STORABLE_LINE
from quorate.session import new_scratch_path
from quorate.sources.archive import Archive
from quorate.storage.snapshots import save_snapshot


def vote_tallies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each member's ballots in the denormalized view, grouped by vote."""
    tables = Archive(spark, data_dir)
    return view.vote_tallies(
        tables.ballots, tables.roster, tables.measures, tables.results
    )


def absence_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each chamber's members by missed roll calls."""
    return absence.absence_ranking(
        vote_tallies(spark, data_dir), Archive(spark, data_dir).roster
    )


def _compute_pair_agreement(
    tables: Archive, *, by_committee: bool = False, focus_party: str | None = None
) -> DataFrame:
    focus = (
        None
        if focus_party is None
        else affinity.focus_members(tables.roster, focus_party)
    )
    roll_calls = affinity.weighted_roll_calls(
        tables.ballots,
        tables.measures,
        tables.results,
        by_committee=by_committee,
        focus=focus,
    )
    return affinity.pair_agreement(roll_calls, tables.roster)


def pair_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise agreement between a chamber's members on roll calls where both were present."""
    return _compute_pair_agreement(Archive(spark, data_dir))


def pair_agreement_by_committee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise member agreement on each committee's measures."""
    return _compute_pair_agreement(Archive(spark, data_dir), by_committee=True)


def member_affinity(
    spark: SparkSession,
    data_dir: str,
    *,
    party: str = FOCUS_PARTY,
    symmetric: bool = False,
) -> DataFrame:
    """Return the members of other parties with the highest agreement with any focus party member."""
    return affinity.member_affinity(
        _compute_pair_agreement(Archive(spark, data_dir), focus_party=party),
        party,
        symmetric=symmetric,
    )


def member_affinity_all_parties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute member affinity with each party as the focus party, regardless of name order."""
    return affinity.member_affinity_all_parties(pair_agreement(spark, data_dir))


def member_affinity_spanish_order(
    spark: SparkSession, data_dir: str, *, party: str = FOCUS_PARTY
) -> DataFrame:
    """Compute member affinity with names ordered by Spanish collation."""
    pairs = _compute_pair_agreement(Archive(spark, data_dir), focus_party=party)
    return affinity.member_affinity(affinity.order_pairs_by_name(pairs, "es"), party)


def best_agreement_by_committee(
    spark: SparkSession,
    data_dir: str,
    *,
    party: str = FOCUS_PARTY,
    symmetric: bool = False,
) -> DataFrame:
    """For each member of another party, return their highest agreement with a focus party member, per committee."""
    pairs = _compute_pair_agreement(
        Archive(spark, data_dir), by_committee=True, focus_party=party
    )
    return affinity.best_agreement_by_committee(pairs, party, symmetric=symmetric)


def party_agreement_by_committee(
    spark: SparkSession,
    data_dir: str,
    *,
    party: str = FOCUS_PARTY,
    symmetric: bool = False,
) -> DataFrame:
    """Compute agreement between the focus party and each of the other parties, per committee."""
    pairs = _compute_pair_agreement(
        Archive(spark, data_dir), by_committee=True, focus_party=party
    )
    return affinity.party_agreement_by_committee(pairs, party, symmetric=symmetric)


def committee_affinity(
    spark: SparkSession,
    data_dir: str,
    *,
    party: str = FOCUS_PARTY,
    symmetric: bool = False,
) -> DataFrame:
    """Return the other party that agrees most with the focus party, per committee."""
    pairs = _compute_pair_agreement(
        Archive(spark, data_dir), by_committee=True, focus_party=party
    )
    return affinity.committee_affinity(pairs, party, symmetric=symmetric)


def committee_affinity_all_parties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute committee affinity with each party as the focus party, regardless of name order."""
    return affinity.committee_affinity_all_parties(
        _compute_pair_agreement(Archive(spark, data_dir), by_committee=True)
    )


def days_missed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fully and partially missed sitting days."""
    tables = Archive(spark, data_dir)
    return absence.days_missed(tables.ballots, tables.roster)


def absence_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of consecutive sittings missed by each member."""
    return absence.absence_streaks(Archive(spark, data_dir).ballots)


def rolling_absence_rate(
    spark: SparkSession, data_dir: str, *, days: int = 90
) -> DataFrame:
    """Compute each member's absence rate over a trailing window."""
    return absence.rolling_absence_rate(Archive(spark, data_dir).ballots, days)


def absence_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate absences by chamber, party and year, with subtotals and a grand total."""
    tables = Archive(spark, data_dir)
    return absence.absence_subtotals(tables.ballots, tables.roster)


def selective_absence(
    spark: SparkSession, data_dir: str, *, least_z: float = 2.0, least_absences: int = 2
) -> DataFrame:
    """Find committees on whose measures a member is absent more often than expected by chance."""
    tables = Archive(spark, data_dir)
    return absence.selective_absence(
        tables.ballots, tables.measures, least_z, least_absences
    )


def seat_successions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each departed member with their successor and the seat they both held."""
    return seats.seat_successions(Archive(spark, data_dir).tenures)


def party_cohesion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each party's voting cohesion per chamber and year."""
    tables = Archive(spark, data_dir)
    return parties.party_cohesion(tables.ballots, tables.roster)


def party_loyalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often each member votes with or against the rest of their party."""
    tables = Archive(spark, data_dir)
    return parties.party_loyalty(tables.ballots, tables.roster)


def party_agreement_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly pairwise agreement between each chamber's parties."""
    tables = Archive(spark, data_dir)
    return parties.party_agreement_trend(tables.ballots, tables.roster)


def party_line_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of roll calls where the two largest parties opposed each other, per chamber and year."""
    tables = Archive(spark, data_dir)
    return parties.party_line_votes(tables.ballots, tables.roster)


def winning_coalitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the party coalitions that win each chamber's contested votes."""
    tables = Archive(spark, data_dir)
    return parties.winning_coalitions(tables.ballots, tables.roster)


def decisive_absences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find roll calls whose outcome would have changed had absent members voted with their parties."""
    tables = Archive(spark, data_dir)
    return parties.decisive_absences(tables.ballots, tables.roster)


def roll_call_tallies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tally each roll call and rank it by closeness within its chamber."""
    return floor.roll_call_tallies(Archive(spark, data_dir).ballots)


def pivotal_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often each member cast a deciding vote."""
    return floor.pivotal_votes(Archive(spark, data_dir).ballots)


def vote_switches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cases where a member changed sides between roll calls on the same measure."""
    return floor.vote_switches(Archive(spark, data_dir).ballots)


def vote_matrix(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Build each chamber's roll-call-by-member vote matrix and save it with its legend for scaling tools."""
    output = output or new_scratch_path(spark, "vote-matrix")
    ballots = Archive(spark, data_dir).ballots
    legend = save_snapshot(floor.matrix_legend(ballots), output, "matrix_legend")
    return save_snapshot(floor.vote_matrix(ballots, legend), output, "matrix")


def measure_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each measure's floor vote history and whether it was revived after a defeat."""
    return floor.measure_histories(Archive(spark, data_dir).results)


def committee_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the count, outcomes and attendance of each committee's measures that reached the floor."""
    tables = Archive(spark, data_dir)
    return committees.committee_workload(
        tables.ballots, tables.measures, tables.results
    )


def committee_co_referrals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find committees to which the same measures are referred."""
    return committees.committee_co_referrals(Archive(spark, data_dir).measures)


def column_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report parsed lines that violate the stored tables' not-null, length or range constraints, per chamber."""
    lines = Archive(spark, data_dir).staged_ballots
    return constraints.column_violations(
        lines, STORABLE_LINE, ["chamber_id"], "line_id"
    )


def join_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ballots that the denormalized view silently drops or duplicates, by cause."""
    tables = Archive(spark, data_dir)
    return audits.join_loss_audit(
        tables.ballots, tables.roster, tables.measures, tables.results
    )


def outcome_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find roll calls whose announced outcome is missing, not unique, unsupported or inconsistent with the tally."""
    tables = Archive(spark, data_dir)
    return audits.outcome_audit(tables.ballots, tables.results)


def missing_ballots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find serving members with no ballot on a roll call, e.g. because a vote sheet overflowed its page."""
    tables = Archive(spark, data_dir)
    return audits.missing_ballots(tables.ballots, tables.roster)


def roll_number_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect missing vote sheets from gaps in each day's roll numbers."""
    return audits.roll_number_gaps(Archive(spark, data_dir).ballots)


def nearest_allies(spark: SparkSession, data_dir: str, *, count: int = 3) -> DataFrame:
    """Return each member's closest allies in other parties."""
    tables = Archive(spark, data_dir)
    return networks.nearest_allies(tables.ballots, tables.roster, count)


def voting_blocs(
    spark: SparkSession, data_dir: str, *, least_pct: int = 85
) -> DataFrame:
    """Find blocs of members connected by high agreement, regardless of party."""
    return networks.voting_blocs(Archive(spark, data_dir).ballots, least_pct)


def member_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each member's centrality in their chamber's graph of closest voting partners."""
    return networks.member_centrality(Archive(spark, data_dir).ballots)


def focus_party_distance(
    spark: SparkSession, data_dir: str, *, party: str = FOCUS_PARTY
) -> DataFrame:
    """Return each member's distance from the focus party in the graph of close allies, and who connects them."""
    tables = Archive(spark, data_dir)
    return networks.focus_party_distance(tables.ballots, tables.roster, party)


def approx_committee_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct member and roll call counts for each committee's measures, per year and overall."""
    tables = Archive(spark, data_dir)
    return estimates.committee_reach(tables.ballots, tables.measures)


def approx_load_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly quantiles of ballot load delay, to help decide when reports are reliable."""
    return estimates.load_delay_quantiles(Archive(spark, data_dir).ballots)


def approx_busiest_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the measures that account for a large share of each chamber's votes."""
    return estimates.busiest_measures(Archive(spark, data_dir).ballots)


def sampled_party_agreement(
    spark: SparkSession, data_dir: str, *, output: str | None = None, seed: int = 0
) -> DataFrame:
    """Save a 10% sample of roll calls and use it to estimate agreement between parties across all chambers."""
    output = output or new_scratch_path(spark, "sample")
    tables = Archive(spark, data_dir)
    sample = save_snapshot(
        estimates.sample_roll_calls(tables.ballots, seed=seed),
        output,
        "sampled_roll_calls",
    )
    return estimates.mean_party_agreement(tables.ballots, tables.roster, sample)
