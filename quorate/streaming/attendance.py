"""Attendance metrics, updated incrementally from the ballot stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, date_add, trunc, when
from pyspark.sql.streaming import DataStreamWriter

from quorate.functions.votes import is_absent
from quorate.operators.skew import join_sized
from quorate.reports.parties import get_party_per_person
from quorate.schemas import BALLOTS, BIGINT, DATE, PERSON, TEXT, TIME, columns
from quorate.storage.batches import BatchTable, KeyedTable
from quorate.streaming.feeds import computed_once, each_batch


class AbsenceCounts:
    """Maintains ballot and absence counts for each roster member. Streaming state holds one row per person."""

    SCHEMA = columns(
        chamber_id=BIGINT,
        member=TEXT,
        party=TEXT,
        n_ballots=BIGINT,
        absences=BIGINT,
        last_absent=DATE,
        nullable=("last_absent",),
    )

    def __init__(self, spark: SparkSession, output: str, roster: DataFrame):
        self.output = output
        self.parties = get_party_per_person(roster)
        self.table = KeyedTable(spark, f"{output}/absence_counts", self.SCHEMA, PERSON)

    def writers(self, ballots: DataFrame) -> list[DataStreamWriter]:
        counts = ballots.groupBy(*PERSON).agg(
            count("*").alias("n_ballots"),
            count_if(is_absent()).alias("absences"),
            F.max(when(is_absent(), col("vote_date"))).alias("last_absent"),
        )
        return [
            each_batch(counts, self._update, self.output, "absence_counts", "update")
        ]

    def _update(self, updates: DataFrame, batch_id: int) -> None:
        # Materialize first: a join may skip a partition with no matches, and a skipped partition's state is not saved.
        with computed_once(updates) as counts:
            self.table.upsert(join_sized(counts, self.parties, PERSON), batch_id)

    def read(self) -> DataFrame:
        return self.table.read()


class WeeklyTurnout:
    """Maintains attendance per chamber and week. Ballots loaded after their week's cutoff go to a separate table.

    Lateness is determined by each ballot's load time. A watermark would make it depend on batch boundaries.
    """

    SCHEMA = columns(
        chamber_id=BIGINT,
        week_start=DATE,
        n_ballots=BIGINT,
        n_absent=BIGINT,
        n_late=BIGINT,
    )

    def __init__(self, spark: SparkSession, output: str, days_open: int = 21):
        self.output = output
        self.days_open = days_open
        self.table = KeyedTable(
            spark, f"{output}/weekly_turnout", self.SCHEMA, ["chamber_id", "week_start"]
        )
        self.late_ballots = BatchTable(spark, f"{output}/late_ballots", BALLOTS.schema)

    def writers(self, ballots: DataFrame) -> list[DataStreamWriter]:
        week_start = trunc("vote_date", "week")
        is_late = col("loaded_at") >= date_add(week_start, self.days_open).cast(TIME)
        weekly_counts = ballots.groupBy(
            "chamber_id", week_start.alias("week_start")
        ).agg(
            count_if(~is_late).alias("n_ballots"),
            count_if(~is_late & is_absent()).alias("n_absent"),
            count_if(is_late).alias("n_late"),
        )
        return [
            each_batch(
                weekly_counts,
                self.table.upsert,
                self.output,
                "weekly_turnout",
                "update",
            ),
            each_batch(
                ballots.filter(is_late),
                self.late_ballots.write,
                self.output,
                "late_ballots",
            ),
        ]

    def read(self) -> DataFrame:
        return self.table.read()
