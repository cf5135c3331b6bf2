"""Approximate metrics across all chambers, using sketches and samples to avoid shuffling every ballot."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    map_from_arrays,
    percentile_approx,
    shiftright,
    struct,
    xxhash64,
    year,
)

from quorate.functions.dates import truncate_to_month, seconds_since
from quorate.functions.votes import is_present
from quorate.operators.agreement import partial_pair_counts
from quorate.operators.ordered import with_row_number
from quorate.operators.skew import join_sized, join_skewed, join_sparse
from quorate.reports.committees import named_referrals
from quorate.reports.parties import with_party
from quorate.schemas import PERSON, ROLL_CALL
from quorate.session import materialize, get_shuffle_partitions

# 2**14 registers give a standard error of 0.8%; low-cardinality sketches stay in a nearly exact sparse mode.
SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def committee_reach(ballots: DataFrame, measures: DataFrame) -> DataFrame:
    """Estimate distinct persons present and count roll calls per committee name and year (null for all years).

    One HyperLogLog sketch of persons is built per measure and year, and only the sketches are joined and merged.
    Each roll call belongs to one measure and year, so roll call counts are additive.
    """
    measure_sketches = (
        ballots.filter(is_present())
        .groupBy(*ROLL_CALL)
        .agg(hll_sketch_agg(xxhash64(*PERSON), SKETCH_BITS).alias("persons"))
        .groupBy("measure_id", year("vote_date").alias("year"))
        .agg(
            hll_union_agg("persons").alias("persons"), count("*").alias("n_roll_calls")
        )
    )
    return (
        join_sized(measure_sketches, named_referrals(measures), ["measure_id"])
        .groupingSets([["committee", "year"], ["committee"]], "committee", "year")
        .agg(
            hll_sketch_estimate(hll_union_agg("persons")).alias("n_persons"),
            F.sum("n_roll_calls").alias("n_roll_calls"),
        )
    )


def load_delay_quantiles(
    ballots: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate monthly percentiles of ballot load delay, in seconds from the start of the voting day."""
    delay = seconds_since(col("vote_date"), col("loaded_at"))
    quantiles = percentile_approx(
        delay, [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    monthly_stats = ballots.groupBy(truncate_to_month("vote_date").alias("month")).agg(
        count("*").alias("n_ballots"),
        map_from_arrays(lit(list(percentiles)), quantiles).alias("delays"),
    )
    exploded = monthly_stats.select(
        "month", "n_ballots", explode("delays").alias("percentile", "delay_seconds")
    )
    return exploded.select("month", "percentile", "n_ballots", "delay_seconds")


def busiest_measures(ballots: DataFrame, min_pct: int = 1) -> DataFrame:
    """Return measures with at least ``min_pct`` percent of their chamber's ballots.

    Partial aggregation by measure already reduces the shuffle as much as a per-chamber sketch
    would, so ``est_ballots`` is an exact count.
    """
    counts = materialize(
        ballots.groupBy("chamber_id", "measure_id").agg(
            count("*").alias("est_ballots")
        ),
        "counts",
    )
    totals = counts.groupBy("chamber_id").agg(
        F.sum("est_ballots").alias("chamber_ballots")
    )
    with_totals = join_skewed(counts, totals, ["chamber_id"], spread_by=["measure_id"])
    return with_totals.filter(
        col("est_ballots") * 100 >= col("chamber_ballots") * min_pct
    )


def sample_roll_calls(
    ballots: DataFrame, downsample_factor: int = 10, seed: int = 0
) -> DataFrame:
    """Sample the first ``ceil(n / downsample_factor)`` of each chamber's ``n`` roll calls, in seeded hash order."""
    sample_hash = xxhash64(lit(seed), *ROLL_CALL)
    range_bucket = shiftright(
        sample_hash, 64 - get_shuffle_partitions(ballots.sparkSession).bit_length()
    )
    hashed = (
        ballots.select(*ROLL_CALL)
        .distinct()
        .withColumns({"lot": sample_hash, "stretch": range_bucket})
    )
    numbered = with_row_number(
        materialize(hashed, "lots"), ["chamber_id"], ["lot", *ROLL_CALL]
    )
    return numbered.filter(
        (col("position") - 1) * downsample_factor < col("group_size")
    ).select(*ROLL_CALL)


def mean_party_agreement(
    ballots: DataFrame, roster: DataFrame, roll_calls: DataFrame
) -> DataFrame:
    """Average the fraction of agreeing member pairs over ``roll_calls`` for each pair of parties."""
    present = ballots.filter(is_present()).select(*ROLL_CALL, "member", "vote")
    sampled = materialize(
        join_sparse(present, roll_calls, ROLL_CALL, "left_semi"), "sampled-ballots"
    )
    vote_counts = (
        with_party(sampled, roster)
        .groupBy(*ROLL_CALL, "party", "vote")
        .count()
        .repartition(*ROLL_CALL)
    )
    # Normalize each party's votes to sum to 1, so a roll call adds 1 to "shared" and its agreement rate to "agreed".
    vote_share = col("count") / F.sum("count").over(
        Window.partitionBy(*ROLL_CALL, "party")
    )
    grouped = (
        vote_counts.withColumn("size", vote_share)
        .groupBy(*ROLL_CALL)
        .agg(collect_list(struct("party", "vote", "size")).alias("votes"))
    )
    return (
        partial_pair_counts(grouped, [])
        .groupBy(col("a").alias("party_a"), col("b").alias("party_b"))
        .agg(
            F.round(F.sum("shared")).cast("bigint").alias("n_sampled"),
            least(F.sum("agreed") / F.round(F.sum("shared")), lit(1.0)).alias(
                "agreement"
            ),
        )
    )
