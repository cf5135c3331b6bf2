"""Pairwise member agreement counts, updated incrementally from the ballot stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat,
    inline,
    lit,
    struct,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import ArrayType

from quorate.operators.agreement import partial_pair_counts
from quorate.reports.affinity import group_by_roll_call
from quorate.schemas import BIGINT, DATE, ROLL_CALL, SMALLINT, TEXT, columns
from quorate.storage.batches import (
    KeyedTable,
    bucket_by_month_and_chamber,
    filter_to_batch_dates,
)
from quorate.streaming.feeds import computed_once, each_batch, kept


class PairAgreement:
    """Adds each micro-batch's pair counts to the stored totals, even when a roll call spans several batches.

    Ballots can arrive weeks late, so previously seen ballots are stored in a table rather than in streaming
    state. A batch's delta for a roll call is the pair counts over all its ballots so far minus those over the
    earlier ones. This is passed to the pair counter as two weighted rows, which avoids enumerating the pairs.
    """

    SCHEMA = columns(
        chamber_id=BIGINT,
        a_member=TEXT,
        b_member=TEXT,
        n_shared=BIGINT,
        n_agreed=BIGINT,
    )
    KEY = ("chamber_id", "a_member", "b_member")
    SEEN = columns(
        chamber_id=BIGINT,
        measure_id=BIGINT,
        vote_date=DATE,
        roll_no=SMALLINT,
        votes=ArrayType(columns(member=TEXT, vote=TEXT)),
    )

    def __init__(self, spark: SparkSession, output: str):
        self.output = output
        bucket = bucket_by_month_and_chamber("vote_date")
        self.seen = KeyedTable(
            spark, f"{output}/seen_roll_calls", self.SEEN, ROLL_CALL, bucket
        )
        self.table = KeyedTable(
            spark, f"{output}/pair_agreement", self.SCHEMA, self.KEY
        )

    def writers(self, ballots: DataFrame) -> list[DataStreamWriter]:
        return [each_batch(ballots, self._update, self.output, "pair_agreement")]

    def _update(self, ballots: DataFrame, batch_id: int) -> None:
        with (
            kept(group_by_roll_call(ballots)) as incoming,
            # Materialize the chambers, or Spark estimates their size from the whole batch and won't broadcast them.
            computed_once(incoming.select("chamber_id").distinct()) as chambers,
            kept(self._with_earlier_votes(incoming, batch_id)) as merged,
        ):
            self.seen.upsert(merged, batch_id)
            self._add_pairs(merged, chambers, batch_id)

    def _with_earlier_votes(self, incoming: DataFrame, batch_id: int) -> DataFrame:
        """Return each roll call with its ``earlier`` and cumulative ``votes``, without shuffling other dates' rows."""
        batch_dates = incoming.select(col("vote_date").cast("string")).dropna()
        stored = filter_to_batch_dates(
            self.seen.read(before=batch_id, matching=incoming.select(*ROLL_CALL)),
            batch_dates,
            "vote_date",
        )
        joined = incoming.join(
            stored.withColumnRenamed("votes", "earlier").hint("merge"),
            ROLL_CALL,
            "left",
        )
        return joined.withColumn("votes", coalesce(concat("earlier", "votes"), "votes"))

    def _add_pairs(
        self, roll_calls: DataFrame, chambers: DataFrame, batch_id: int
    ) -> None:
        signed_votes = array(
            struct("votes", lit(1).alias("weight")),
            struct(col("earlier").alias("votes"), lit(-1).alias("weight")),
        )
        weighted = roll_calls.select(*ROLL_CALL, inline(signed_votes)).filter(
            col("votes").isNotNull()
        )
        deltas = partial_pair_counts(weighted, ["chamber_id"]).select(
            "chamber_id",
            "a",
            "b",
            col("shared").cast("bigint"),
            col("agreed").cast("bigint"),
            lit(True),
        )
        previous_totals = self.table.read(before=batch_id, matching=chambers)
        totals = (
            previous_totals.withColumn("gained", lit(False))
            .union(deltas)
            .groupBy(*self.KEY)
            .agg(
                *(F.sum(name).alias(name) for name in ("n_shared", "n_agreed")),
                bool_or("gained").alias("gained"),
            )
        )
        self.table.upsert(totals.filter("gained"), batch_id)

    def read(self) -> DataFrame:
        return self.table.read()
