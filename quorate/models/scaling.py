"""PCA and k-means clustering of members' vote vectors, encoded as 1 for yes and -1 for no."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from quorate.functions.votes import is_yes_or_no
from quorate.operators.agreement import symmetrize_pairs, pair_counts
from quorate.operators.gram import k_means, principal_direction
from quorate.operators.graphs import to_graph_rows
from quorate.reports.affinity import group_by_roll_call
from quorate.reports.networks import distinct_persons
from quorate.schemas import PERSON


def compute_inner_products(ballots: DataFrame) -> DataFrame:
    """Build a graph per chamber with members as nodes and inner products (agreements minus disagreements) as edges."""
    pairs = pair_counts(
        group_by_roll_call(ballots.filter(is_yes_or_no())),
        ["chamber_id"],
        with_self=True,
    )
    products = to_graph_rows(
        symmetrize_pairs(pairs),
        "chamber_id",
        "a",
        "b",
        2 * col("n_agreed") - col("n_shared"),
    )
    return to_graph_rows(distinct_persons(ballots), *PERSON).union(products)


def ideal_points(ballots: DataFrame) -> DataFrame:
    """Return each member's position on the chamber's first principal component and the explained variance ratio."""
    return principal_direction(compute_inner_products(ballots)).toDF(
        *PERSON, "position", "explained"
    )


def cluster_members(ballots: DataFrame, n_clusters: int = 3) -> DataFrame:
    """Return each member's k-means cluster, labeled by its smallest member key, and squared distance to the centroid."""
    return k_means(compute_inner_products(ballots), n_clusters).toDF(
        *PERSON, "camp", "distance"
    )
