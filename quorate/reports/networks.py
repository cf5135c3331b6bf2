"""Voting agreement graphs, built directly from the ballots regardless of which rows the wide view retains."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, row_number

from quorate.functions.ratios import precise_ratio
from quorate.operators.agreement import symmetrize_pairs, pair_counts
from quorate.operators.graphs import (
    connected_components,
    to_graph_rows,
    multi_source_bfs,
    pagerank,
)
from quorate.operators.skew import join_sized
from quorate.reports.affinity import group_by_roll_call
from quorate.reports.parties import get_party_per_person
from quorate.schemas import PERSON

# Minimum number of shared roll calls for a pair's agreement rate to be meaningful.
MIN_SHARED_VOTES = 20


def distinct_persons(ballots: DataFrame) -> DataFrame:
    return ballots.select(*PERSON).distinct()


def _get_eligible_pairs(ballots: DataFrame, min_shared: int) -> DataFrame:
    return pair_counts(group_by_roll_call(ballots), ["chamber_id"]).filter(
        col("n_shared") >= min_shared
    )


def _get_top_partners(
    directed: DataFrame, top_n: int, *tie_breakers: Column | str
) -> DataFrame:
    """Return the ``top_n`` partners by agreement for each ``a``, with their rank in ``place``."""
    with_agreement = directed.withColumn(
        "agreement", precise_ratio(col("n_agreed"), col("n_shared"))
    )
    rank_window = Window.partitionBy("chamber_id", "a").orderBy(
        desc("agreement"), *tie_breakers
    )
    return with_agreement.withColumn("place", row_number().over(rank_window)).filter(
        col("place") <= top_n
    )


def _links(ballots: DataFrame, min_pct: int, min_shared: int) -> DataFrame:
    edges = _get_eligible_pairs(ballots, min_shared).filter(
        col("n_agreed") * 100 >= col("n_shared") * min_pct
    )
    return to_graph_rows(symmetrize_pairs(edges), "chamber_id", "a", "b")


def nearest_allies(
    ballots: DataFrame,
    roster: DataFrame,
    top_n: int = 3,
    min_shared: int = MIN_SHARED_VOTES,
) -> DataFrame:
    """Return each roster member's ``top_n`` partners from other parties, ranked by agreement."""
    pairs = _get_eligible_pairs(ballots, min_shared)
    parties = get_party_per_person(roster)
    for side in ("a", "b"):
        pairs = join_sized(
            pairs,
            parties.toDF("chamber_id", side, f"{side}_party"),
            ["chamber_id", side],
        )
    cross_party = symmetrize_pairs(
        pairs.filter(col("a_party") != col("b_party")),
        ["a", "a_party"],
        ["b", "b_party"],
    )
    return (
        _get_top_partners(cross_party, top_n, desc("n_shared"), "b")
        .select(
            "chamber_id",
            "a",
            "place",
            "b",
            "b_party",
            "n_shared",
            col("n_agreed") / col("n_shared"),
        )
        .toDF(*PERSON, "ally_rank", "ally", "ally_party", "n_shared", "rate")
    )


def voting_blocs(
    ballots: DataFrame, min_pct: int = 85, min_shared: int = MIN_SHARED_VOTES
) -> DataFrame:
    """Find the connected components of the agreement graph, each labeled with its minimum member name."""
    graphs = to_graph_rows(distinct_persons(ballots), *PERSON).union(
        _links(ballots, min_pct, min_shared)
    )
    return connected_components(graphs).toDF(*PERSON, "bloc", "bloc_size")


def member_centrality(
    ballots: DataFrame, top_n: int = 3, min_shared: int = MIN_SHARED_VOTES
) -> DataFrame:
    """Compute PageRank per chamber, with directed edges from each member to their ``top_n`` partners by agreement."""
    edges = _get_top_partners(
        symmetrize_pairs(_get_eligible_pairs(ballots, min_shared)), top_n, "b"
    )
    graphs = to_graph_rows(distinct_persons(ballots), *PERSON).union(
        to_graph_rows(edges, "chamber_id", "a", "b")
    )
    return pagerank(graphs).toDF(*PERSON, "score")


def focus_party_distance(
    ballots: DataFrame,
    roster: DataFrame,
    party: str,
    min_pct: int = 80,
    min_shared: int = MIN_SHARED_VOTES,
) -> DataFrame:
    """Return each member's hop count and predecessor on the shortest path from ``party`` in the agreement graph."""
    focus = roster.filter(col("party") == party).select(*PERSON, "party").distinct()
    flagged = join_sized(distinct_persons(ballots), focus, PERSON, "left")
    nodes = to_graph_rows(flagged, *PERSON, value=col("party").isNotNull())
    return multi_source_bfs(nodes.union(_links(ballots, min_pct, min_shared))).toDF(
        *PERSON, "hops", "via"
    )
