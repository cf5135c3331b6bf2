"""Streaming ingestion of raw input: documents, parsed lines and measure pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, explode, lit, struct
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import ArrayType

from quorate.operators.constraints import (
    filter_valid,
    filter_rejected,
    with_reject_reason,
)
from quorate.schemas import (
    BIGINT,
    DATE,
    INT,
    LINE_TYPES,
    SITTING,
    STORABLE_LINE,
    TEXT,
    TIME,
    columns,
)
from quorate.session import run_concurrently
from quorate.sources.measure_pages import get_latest_pages, parse_measure_pages
from quorate.sources.sheets import (
    parse_sheets,
    sheet_ballots,
    get_rejected_sheets,
    split_text_pages,
)
from quorate.storage.batches import BatchTable, KeyedTable, bucket_by_month_and_chamber
from quorate.streaming.feeds import computed_once, each_batch


class SheetIngest:
    """Parses incoming documents and appends their deduplicated ballots.

    Duplicates can arrive arbitrarily late, so no watermark could safely expire deduplication state. Each batch is
    instead deduplicated against the target table, reading only the buckets for the batch's months and chambers.
    """

    SCHEMA = columns(chamber_id=BIGINT, sitting_date=DATE, **LINE_TYPES)
    REJECTS = columns(
        doc_id=BIGINT,
        chamber_id=BIGINT,
        sitting_date=DATE,
        page_no=INT,
        text=TEXT,
        reason=TEXT,
    )

    def __init__(self, spark: SparkSession, output: str):
        self.output = output
        bucket = bucket_by_month_and_chamber("sitting_date")
        self.table = KeyedTable(
            spark, f"{output}/sheet_ballots", self.SCHEMA, self.SCHEMA.names, bucket
        )
        self.quarantine = BatchTable(
            spark, f"{output}/quarantine/streamed_sheets", self.REJECTS
        )

    def writers(self, documents: DataFrame) -> list[DataStreamWriter]:
        return [
            each_batch(
                parse_sheets(split_text_pages(documents)),
                self._append,
                self.output,
                "sheet_ballots",
            )
        ]

    def _append(self, batch_df: DataFrame, batch_id: int) -> None:
        with computed_once(batch_df) as sheets:
            ballots = sheet_ballots(sheets).select(*self.SCHEMA.names).distinct()
            stored = self.table.read(
                before=batch_id, matching=sheets.select(*SITTING).distinct()
            )
            new_ballots = ballots.join(
                stored.hint("merge"), self.SCHEMA.names, "left_anti"
            )
            run_concurrently(
                batch_df.sparkSession,
                lambda: self.table.upsert(new_ballots, batch_id),
                lambda: self.quarantine.write(get_rejected_sheets(sheets), batch_id),
            )

    def read(self) -> DataFrame:
        return self.table.read()


class LatestBallots:
    """Maintains the most recently received line and the delivery count for each ballot.

    The stream is stateless. Each batch is merged with the stored rows that match its keys.
    """

    SCHEMA = columns(
        chamber_id=BIGINT,
        measure_type=TEXT,
        measure_no=INT,
        vote_date=DATE,
        roll_no=INT,
        member=TEXT,
        vote=TEXT,
        outcome=TEXT,
        received_at=TIME,
        line_id=BIGINT,
        n_deliveries=BIGINT,
    )
    KEY = ("chamber_id", "measure_type", "measure_no", "vote_date", "roll_no", "member")

    def __init__(self, spark: SparkSession, output: str):
        self.output = output
        bucket = bucket_by_month_and_chamber("vote_date")
        self.table = KeyedTable(
            spark, f"{output}/latest_ballots", self.SCHEMA, self.KEY, bucket
        )

    def writers(self, lines: DataFrame) -> list[DataStreamWriter]:
        return [
            each_batch(
                with_reject_reason(lines, STORABLE_LINE),
                self._merge,
                self.output,
                "latest_ballots",
            )
        ]

    def _merge(self, batch_df: DataFrame, batch_id: int) -> None:
        lines = (
            filter_valid(batch_df)
            .withColumn("n_deliveries", lit(1))
            .select(*self.SCHEMA.names)
        )
        stored = self.table.read(
            before=batch_id, matching=lines.select(*self.KEY).distinct()
        )
        latest = F.max(struct("received_at", "line_id", "vote", "outcome")).alias(
            "winner"
        )
        merged = (
            stored.union(lines)
            .groupBy(*self.KEY)
            .agg(latest, F.sum("n_deliveries").alias("n_deliveries"))
        )
        quarantine = BatchTable(
            batch_df.sparkSession,
            f"{self.output}/quarantine/streamed_lines",
            batch_df.schema,
        )
        run_concurrently(
            batch_df.sparkSession,
            lambda: self.table.upsert(merged.select("*", "winner.*"), batch_id),
            lambda: quarantine.write(filter_rejected(batch_df), batch_id),
        )

    def read(self) -> DataFrame:
        return self.table.read().drop("received_at")


class CurrentReferrals:
    """Maintains each measure's committees from its most recently fetched page.

    A measure is stored as one row with an array, so one upsert inserts, replaces and deletes its committees.
    The stream is stateless. Each batch is merged with the stored rows that match its measures.
    """

    SCHEMA = columns(
        measure_id=BIGINT,
        committees=ArrayType(TEXT),
        fetched_at=TIME,
        page_id=BIGINT,
        nullable=("committees",),
    )

    def __init__(self, spark: SparkSession, output: str):
        self.output = output
        self.table = KeyedTable(
            spark, f"{output}/current_referrals", self.SCHEMA, ["measure_id"]
        )

    def writers(self, pages: DataFrame) -> list[DataStreamWriter]:
        parsed = parse_measure_pages(pages).select(*self.SCHEMA.names)
        return [each_batch(parsed, self._merge, self.output, "current_referrals")]

    def _merge(self, batch_df: DataFrame, batch_id: int) -> None:
        with computed_once(get_latest_pages(batch_df)) as incoming:
            stored = self.table.read(
                before=batch_id, matching=incoming.select("measure_id")
            )
            self.table.upsert(get_latest_pages(stored.union(incoming)), batch_id)

    def read(self) -> DataFrame:
        committee = explode(array_distinct("committees")).alias("committee")
        return self.table.read().select("measure_id", committee, "page_id")
