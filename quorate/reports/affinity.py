"""Voting agreement between members, computed over the rows of the wide view.

Two members share a roll call if neither is absent, and agree if their vote strings are equal. Each pair
is ordered by name, and the focus party is matched on side a only, so a member of another party is compared
with the focus members whose names sort earlier. ``symmetric=True`` compares with all focus members.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    first,
    inline,
    map_from_entries,
    min_by,
    pmod,
    row_number,
    struct,
    try_element_at,
    when,
)

from quorate.functions.measures import committee_label
from quorate.functions.names import precedes
from quorate.functions.ratios import mean_percent, percent, precise_ratio
from quorate.functions.votes import is_present
from quorate.operators.agreement import symmetrize_pairs, partial_pair_counts
from quorate.operators.skew import (
    fits_broadcast,
    join_shuffled,
    join_sized,
    join_skewed,
    prefetch_lookup_stats,
    salt_bucket_count,
)
from quorate.reports.view import roll_call_multiplicity
from quorate.schemas import PERSON, ROLL_CALL
from quorate.session import run_concurrently

A_SIDE = ["a_member", "a_party"]
B_SIDE = ["b_member", "b_party"]
MAX_PAIRED_SEATS = 256


def group_by_roll_call(
    ballots: DataFrame,
    voter_col: str = "member",
    by: Sequence[str] = ROLL_CALL,
    *,
    counted: bool = False,
) -> DataFrame:
    """Collect each roll call's non-absent ballots into a ``votes`` array, bounded by the chamber's seat count.

    If ``counted``, identical votes from one voter, such as a party, are collapsed into one element with a count.
    """
    present = ballots.filter(is_present())
    fields = [voter_col, "vote"]
    if counted:
        present = present.groupBy(*by, *fields).count()
        fields = [*fields, "count"]
    return present.groupBy(*by).agg(collect_list(struct(*fields)).alias("votes"))


def focus_members(roster: DataFrame, party: str) -> DataFrame:
    """Collect the party's member names into a ``focus`` array for each chamber where it has members."""
    return (
        roster.filter(col("party") == party)
        .groupBy("chamber_id")
        .agg(collect_set("member").alias("focus"))
    )


def weighted_roll_calls(
    ballots: DataFrame,
    measures: DataFrame,
    results: DataFrame,
    *,
    by_committee: bool = False,
    focus: DataFrame | None = None,
) -> DataFrame:
    """Weight each roll call, optionally per ``committee``, by the multiplicity of its pairs in the wide view.

    For a single-party report, pass ``focus_members`` as ``focus`` to avoid generating pairs with no focus member.
    """
    lookups = [measures] if focus is None else [measures, focus]
    n_salt_buckets, _ = run_concurrently(
        ballots.sparkSession,
        lambda: salt_bucket_count(results, ["chamber_id"]),
        lambda: prefetch_lookup_stats(*lookups),
    )
    multiplicity = roll_call_multiplicity(measures, results)
    if by_committee:
        referral_counts = measures.groupBy("measure_id", "committee").agg(
            count("*").alias("mentions")
        )
        weights = join_skewed(
            multiplicity,
            referral_counts,
            ["measure_id"],
            spread_by=ROLL_CALL,
            skew_like=results,
            summary_of=measures,
        ).select(
            *ROLL_CALL,
            "committee",
            (col("mentions") * col("n_outcomes") * col("repeats")).alias("weight"),
        )
    else:
        weights = multiplicity.select(
            *ROLL_CALL, (col("repeats") * col("repeats")).alias("weight")
        )
    if focus is not None:
        weights = join_skewed(
            weights, focus, ["chamber_id"], spread_by=ROLL_CALL, skew_like=results
        )
    salt = pmod(F.hash(*ROLL_CALL), n_salt_buckets)
    # The aggregation has already shuffled the ballots by roll call, so a broadcast join would save nothing.
    return join_shuffled(
        group_by_roll_call(ballots), weights, ROLL_CALL, "inner"
    ).withColumn("piece", salt)


def roll_calls_of_view(votes: DataFrame) -> DataFrame:
    """Compute ``weighted_roll_calls`` from a stored view, leaving ``committees`` as an array."""
    versions = (
        votes.filter(is_present())
        .groupBy(*ROLL_CALL, "measure_type", "measure_no", "outcome")
        .agg(
            first("committees").alias("committees"),
            collect_set(struct("member", "vote")).alias("votes"),
        )
    )
    return versions.withColumn(
        "weight", count("*").over(Window.partitionBy(*ROLL_CALL))
    )


def explode_committees(df: DataFrame) -> DataFrame:
    """Explode ``committees`` into one row per committee, so a roll call counts in full for each."""
    return df.withColumn("committee", explode("committees")).drop("committees")


def _join_roster_to_pairs(pairs: DataFrame, roster: DataFrame) -> DataFrame:
    """Join both members of each pair to all their listed parties, with the roster row count for each listing.

    The roster is joined to each side in turn, which takes linear work but shuffles the pairs twice if the roster
    cannot be broadcast. In that case, if no chamber exceeds ``MAX_PAIRED_SEATS``, the pairs are partitioned by chamber
    and both members are looked up in one per-chamber map. Later aggregations within a chamber then need no shuffle.
    """
    seats = roster.groupBy(*PERSON, "party").count()
    a, b = (
        seats.toDF("chamber_id", f"{side}_member", f"{side}_party", f"{side}_copies")
        for side in "ab"
    )
    oversized_chambers = (
        seats.groupBy("chamber_id").count().filter(col("count") > MAX_PAIRED_SEATS)
    )
    if fits_broadcast(roster) or not oversized_chambers.isEmpty():
        with_a_party = join_sized(
            pairs, a, ["chamber_id", "a_member"], summary_of=roster
        )
        return join_sized(
            with_a_party, b, ["chamber_id", "b_member"], summary_of=roster
        )
    listings = collect_list(struct("party", "count")).alias("listings")
    by_name = map_from_entries(collect_list(struct("member", "listings"))).alias(
        "by_name"
    )
    roster_maps = (
        seats.dropna(subset="member")
        .groupBy(*PERSON)
        .agg(listings)
        .groupBy("chamber_id")
        .agg(by_name)
    )
    pairs = pairs.join(roster_maps.hint("shuffle_hash"), "chamber_id")
    for side in "ab":
        member_listings = try_element_at("by_name", f"{side}_member")
        pairs = pairs.select(
            "*", inline(member_listings).alias(f"{side}_party", f"{side}_copies")
        )
    return pairs.drop("by_name")


def pair_agreement(roll_calls: DataFrame, roster: DataFrame) -> DataFrame:
    """Count shared roll calls and agreements for each pair of roster members, per ``committee`` if present.

    Parties are joined to pairs rather than ballots, and before the partial counts are summed, so a downstream
    party filter can be pushed below that shuffle.
    """
    group_cols = [
        name for name in ("chamber_id", "committee") if name in roll_calls.columns
    ]
    pairs = partial_pair_counts(roll_calls, group_cols).withColumnsRenamed(
        {"a": "a_member", "b": "b_member"}
    )
    pairs = _join_roster_to_pairs(pairs, roster)
    multiplicity = col("a_copies") * col("b_copies")
    totals = (
        F.sum(col(name).cast("bigint") * multiplicity).alias(f"n_{name}")
        for name in ("shared", "agreed")
    )
    return (
        pairs.groupBy(*group_cols, *A_SIDE, *B_SIDE)
        .agg(*totals)
        .withColumn("rate", col("n_agreed") / col("n_shared"))
    )


def order_pairs_by_name(pairs: DataFrame, collation: str) -> DataFrame:
    """Reorder each pair so side a holds the name that sorts first under ``collation``, such as 'es'."""
    flagged = pairs.withColumn(
        "in_order", precedes(col("a_member"), col("b_member"), collation)
    )
    ordered_cols = {
        name: when(col("in_order"), col(name)).otherwise(col(opposite))
        for name, opposite in zip(A_SIDE + B_SIDE, B_SIDE + A_SIDE)
    }
    return flagged.withColumns(ordered_cols).drop("in_order")


def cross_party_pairs(
    pairs: DataFrame, party: str, *, symmetric: bool = False
) -> DataFrame:
    """Filter to pairs of a focus and a non-focus member, exposing the latter as ``member`` and ``party``."""
    directed = symmetrize_pairs(pairs, A_SIDE, B_SIDE) if symmetric else pairs
    cross_party = directed.filter((col("a_party") == party) & (col("b_party") != party))
    return cross_party.withColumnsRenamed({"b_member": "member", "b_party": "party"})


def _cross_party_pairs_all_parties(pairs: DataFrame) -> DataFrame:
    """Return the symmetric ``cross_party_pairs`` for every ``focus_party``."""
    directed = symmetrize_pairs(
        pairs.filter(col("a_party") != col("b_party")), A_SIDE, B_SIDE
    )
    return directed.withColumnsRenamed(
        {"a_party": "focus_party", "b_member": "member", "b_party": "party"}
    )


def _max_agreement_pct() -> Column:
    return F.max(percent(col("n_agreed"), col("n_shared"))).alias("agreement_pct")


def _mean_agreement_by_party(cross_party: DataFrame, *by: str) -> DataFrame:
    return cross_party.groupBy(*by, "party").agg(
        count("*").alias("n_pairs"),
        mean_percent(col("n_agreed"), col("n_shared")).alias("agreement_pct"),
    )


def _closest_party(party_means: DataFrame, *by: str) -> DataFrame:
    rank_window = Window.partitionBy(*by).orderBy(desc("agreement_pct"), "party")
    return (
        party_means.withColumn("place", row_number().over(rank_window))
        .filter(col("place") == 1)
        .drop("place")
    )


def member_affinity(
    pairs: DataFrame, party: str, *, symmetric: bool = False
) -> DataFrame:
    """Return each non-focus member's highest agreement with any member of the focus party."""
    best = (
        cross_party_pairs(pairs, party, symmetric=symmetric)
        .groupBy(*PERSON, "party")
        .agg(_max_agreement_pct())
    )
    return closest_member_first(best)


def closest_member_first(report: DataFrame) -> DataFrame:
    return report.orderBy("chamber_id", desc("agreement_pct"), "member", "party")


def member_affinity_all_parties(pairs: DataFrame) -> DataFrame:
    """Compute symmetric member affinity for every focus party, including the closest focus member."""
    sort_key = struct(-precise_ratio(col("n_agreed"), col("n_shared")), "a_member")
    return (
        _cross_party_pairs_all_parties(pairs)
        .groupBy("chamber_id", "focus_party", "member", "party")
        .agg(min_by("a_member", sort_key).alias("closest_member"), _max_agreement_pct())
    )


def best_agreement_by_committee(
    pairs: DataFrame, party: str, *, symmetric: bool = False
) -> DataFrame:
    """Compute ``member_affinity`` for each committee's measures."""
    cross_party = cross_party_pairs(pairs, party, symmetric=symmetric)
    best = cross_party.groupBy("chamber_id", "committee", "member", "party").agg(
        _max_agreement_pct()
    )
    return best.orderBy(
        "chamber_id",
        asc_nulls_last("committee"),
        desc("agreement_pct"),
        "member",
        "party",
    )


def party_agreement_by_committee(
    pairs: DataFrame, party: str, *, symmetric: bool = False
) -> DataFrame:
    """Compute every other party's mean agreement with the focus party per committee, weighting pairs equally."""
    return _mean_agreement_by_party(
        cross_party_pairs(pairs, party, symmetric=symmetric), "chamber_id", "committee"
    )


def committee_affinity(
    pairs: DataFrame, party: str, *, symmetric: bool = False
) -> DataFrame:
    """Return the party that agrees most with the focus party per committee, sorted by ascending agreement."""
    means = party_agreement_by_committee(pairs, party, symmetric=symmetric)
    closest = _closest_party(means, "chamber_id", "committee")
    label = committee_label(col("committee"))
    return least_agreement_first(
        closest.select("chamber_id", label.alias("committee"), "party", "agreement_pct")
    )


def least_agreement_first(report: DataFrame) -> DataFrame:
    return report.orderBy(
        "chamber_id", "agreement_pct", asc_nulls_last("committee"), "party"
    )


def committee_affinity_all_parties(pairs: DataFrame) -> DataFrame:
    """Compute symmetric committee affinity for every focus party, keeping full committee names."""
    group_cols = ["chamber_id", "committee", "focus_party"]
    return _closest_party(
        _mean_agreement_by_party(_cross_party_pairs_all_parties(pairs), *group_cols),
        *group_cols,
    )
