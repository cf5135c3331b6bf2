"""Infer seat successions from the clerk's tenure register, which has no seat identifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, datediff, lit, when

from quorate.operators.skew import join_sized
from quorate.session import materialize, working_tables

DISTRICT_KEY = ["chamber_id", "district"]


def _match_successors(tenures: DataFrame) -> DataFrame:
    """Match each ended tenure to its successor, if any. All windows are partitioned by district.

    Vacancies are filled in order, each by the first unmatched tenure that starts after it. The n-th vacancy
    therefore matches start number n + k, where k is the running maximum of the starts skipped for any vacancy.
    """
    starts = tenures.withColumns({"day": col("start_date"), "is_end": lit(False)})
    ends = tenures.dropna(subset="end_date").withColumns(
        {"day": col("end_date"), "is_end": lit(True)}
    )
    window = Window.partitionBy(*DISTRICT_KEY).orderBy("day", "is_end", "tenure_id")
    is_end = col("is_end")
    n_starts = col("n_starts")
    n_ends = col("n_ends")
    n_skipped = F.max(when(is_end, n_starts - n_ends + 1)).over(window)
    events = (
        starts.union(ends)
        .withColumns(
            {
                "n_starts": count_if(~is_end).over(window),
                "n_ends": count_if(is_end).over(window),
            }
        )
        .withColumn("start_no", when(is_end, n_ends + n_skipped).otherwise(n_starts))
    )
    join_keys = [*DISTRICT_KEY, "start_no"]
    successors = events.filter(~is_end).select(
        *join_keys, "tenure_id", "member", "start_date"
    )
    successors = successors.toDF(
        *join_keys, "successor_tenure_id", "successor", "successor_start"
    )
    return (
        events.filter(is_end)
        .join(successors.hint("merge"), join_keys, "left")
        .select(
            *tenures.columns,
            *successors.columns[len(join_keys) :],
            (datediff("successor_start", "end_date") - 1).alias("vacant_days"),
        )
    )


def seat_successions(raw_tenures: DataFrame) -> DataFrame:
    """Return one row per ended tenure, with its successor and ``seat_id`` (the id of the first tenure in its chain).

    Tenures are deduplicated, keeping the lowest id. Vacancies and tenures that end before they start are ignored.
    """
    dedup_keys = [*DISTRICT_KEY, "member", "start_date", "end_date"]
    valid = raw_tenures.dropna(subset="member").filter(
        coalesce("end_date", "start_date") >= col("start_date")
    )
    tenures = (
        valid.groupBy(*dedup_keys)
        .agg(F.min("tenure_id").alias("tenure_id"))
        .select("tenure_id", *dedup_keys)
    )
    with working_tables(raw_tenures.sparkSession) as checkpoint:
        ended_tenures = checkpoint(_match_successors(tenures))
        predecessors = ended_tenures.select("successor_tenure_id", "tenure_id").toDF(
            "tenure_id", "seat_id"
        )
        chains = join_sized(
            ended_tenures.select("tenure_id"), predecessors, ["tenure_id"], "left"
        )
        chains = checkpoint(
            chains.withColumn("seat_id", coalesce("seat_id", "tenure_id"))
        )
        # Pointer jumping: each iteration links a tenure to its ancestor's ancestor, doubling the distance covered.
        while True:
            ancestors = checkpoint(
                join_sized(chains, chains.toDF("seat_id", "further"), ["seat_id"])
            )
            if ancestors.filter(col("further") != col("seat_id")).isEmpty():
                return materialize(
                    join_sized(ended_tenures, chains, ["tenure_id"]), "successions"
                )
            chains = ancestors.select("tenure_id", col("further").alias("seat_id"))
