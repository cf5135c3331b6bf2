"""Materialize the denormalized view and the three main reports. Within a store, ``upkeep`` keeps them up to date."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, greatest, lit

from quorate.operators.skew import (
    fits_broadcast,
    join_shuffled,
    join_sized,
    join_skewed,
    repartition_if_small,
)
from quorate.reports import absence, affinity
from quorate.reports.view import (
    VIEW_ORDER,
    join_results_to_measures,
    tallies_of_view,
    votes_view,
)
from quorate.schemas import PERSON, ROLL_CALL, TIME, VOTES_SCHEMA, columns
from quorate.session import materialize, single_row_df, run_concurrently
from quorate.sources.archive import Archive
from quorate.storage.batches import BATCH_COLUMN, BatchTable, filter_to_batch_dates
from quorate.storage.snapshots import read_snapshot, save_snapshot
from quorate.storage.sql_names import RANGE_START_COLUMN
from quorate.storage.store import Store
from quorate.storage.versions import VersionPointer

PROGRESS_SCHEMA = columns(
    ballots_through=TIME,
    results_through=TIME,
    nullable=("ballots_through", "results_through"),
)
# Maps each report name to its (subject column, metric column).
REPORTS = {
    "absence_ranking": ("member", "absences"),
    "member_affinity": ("member", "agreement_pct"),
    "committee_affinity": ("committee", "agreement_pct"),
}
REPORT_SORT_ORDERS = {
    "absence_ranking": absence.most_absent_first,
    "member_affinity": affinity.closest_member_first,
    "committee_affinity": affinity.least_agreement_first,
}


@contextmanager
def view_in_buckets(store: Store) -> Iterator[DataFrame]:
    """Yield a store's view, valid only within the context, with each ballot's partition in ``RANGE_START_COLUMN``.

    Ballots are never shuffled, regardless of the size of the other tables. Roll calls are repartitioned to match the
    ballot buckets, as are the roster rows for each partition's voters if the roster is too large to broadcast.
    """

    def copartition_with_ballots(df: DataFrame) -> DataFrame:
        return df.repartition(store.ballots.buckets, RANGE_START_COLUMN).hint("merge")

    roster = store.roster.read()
    roll_calls = join_results_to_measures(store.measures.read(), store.results.read())
    with store.ballots.in_buckets() as ballots:
        if fits_broadcast(roster):
            enriched_ballots = ballots.join(broadcast(roster), PERSON)
        else:
            roster_by_partition = join_shuffled(
                ballots.select(RANGE_START_COLUMN, *PERSON).distinct(),
                roster,
                PERSON,
                "inner",
            )
            enriched_ballots = ballots.join(
                copartition_with_ballots(roster_by_partition),
                [RANGE_START_COLUMN, *PERSON],
            )
        view = enriched_ballots.join(
            copartition_with_ballots(
                roll_calls.withColumn(RANGE_START_COLUMN, store.ballots.part())
            ),
            [RANGE_START_COLUMN, *ROLL_CALL],
        )
        yield view.select(*VOTES_SCHEMA.names, RANGE_START_COLUMN)


def write_view(archive: Archive, output: str) -> DataFrame:
    """Write the view to ``<output>/votes``, replacing the previous snapshot, and read it back.

    Each file is sorted so that queries filtering by measure can skip most of its data.
    """

    def save_sorted(view: DataFrame) -> DataFrame:
        return save_snapshot(
            view.select(*VOTES_SCHEMA.names).sortWithinPartitions(*VIEW_ORDER),
            output,
            "votes",
        )

    if archive.store:
        with view_in_buckets(archive.store) as bucketed_view:
            return save_sorted(bucketed_view)
    return save_sorted(
        votes_view(
            repartition_if_small(archive.ballots, ROLL_CALL),
            archive.roster,
            archive.measures,
            archive.results,
        )
    )


def write_reports(
    votes: DataFrame,
    roster: DataFrame,
    party: str,
    output: str,
    *,
    chambers: DataFrame | None = None,
) -> None:
    """Write the absence, member affinity and committee affinity reports for a stored view to ``<output>/reports``.

    If ``chambers`` is given, only those chamber ids are recomputed; other chambers keep their existing rows.
    """

    def filter_by_chamber(df: DataFrame, how: str = "left_semi") -> DataFrame:
        salt_columns = [name for name in df.columns if name != "committees"]
        return (
            df
            if chambers is None
            else join_skewed(df, chambers, ["chamber_id"], how, spread_by=salt_columns)
        )

    def write_report(name: str, df: DataFrame) -> None:
        if chambers is not None:
            unchanged_df = filter_by_chamber(
                read_report(votes.sparkSession, output, name), "left_anti"
            )
            df = REPORT_SORT_ORDERS[name](df.unionByName(unchanged_df))
        save_snapshot(df, f"{output}/reports", name)

    votes, roster = filter_by_chamber(votes), filter_by_chamber(roster)
    roll_calls = materialize(affinity.roll_calls_of_view(votes), "roll-calls")
    roll_calls = join_skewed(
        roll_calls,
        affinity.focus_members(roster, party),
        ["chamber_id"],
        spread_by=ROLL_CALL,
    )
    pairs = affinity.pair_agreement(roll_calls.drop("committees"), roster)
    committee_pairs = affinity.pair_agreement(
        affinity.explode_committees(roll_calls), roster
    )
    reports = {
        "absence_ranking": absence.absence_ranking(tallies_of_view(votes), roster),
        "member_affinity": affinity.member_affinity(pairs, party),
        "committee_affinity": affinity.committee_affinity(committee_pairs, party),
    }
    run_concurrently(
        votes.sparkSession,
        *(partial(write_report, name, df) for name, df in reports.items()),
    )


def read_report(spark: SparkSession, output: str, name: str) -> DataFrame:
    return read_snapshot(spark, f"{output}/reports", name)


def get_report_versions(spark: SparkSession, output: str) -> list[int]:
    """Return the latest version (number of writes) of each of the three reports."""
    return [
        VersionPointer(spark, f"{output}/reports/{name}").latest()[0]
        for name in REPORTS
    ]


def union_reports(spark: SparkSession, output: str) -> DataFrame:
    """Union the three stored reports into one DataFrame with a common schema."""
    report_dfs = (
        read_report(spark, output, name).select(
            lit(name),
            "chamber_id",
            subject_column,
            "party",
            col(metric_column).cast("decimal(20,2)"),
        )
        for name, (subject_column, metric_column) in REPORTS.items()
    )
    return reduce(DataFrame.union, report_dfs).toDF(
        "report", "chamber_id", "subject", "party", "figure"
    )


def _timestamp_literal(timestamp: str | None) -> Column:
    return lit(timestamp).cast(TIME)


def _filter_by_load_time(
    df: DataFrame, low_watermark: str | None, high_watermark: str | None
) -> DataFrame:
    df = df.filter(col("loaded_at") <= _timestamp_literal(high_watermark))
    return (
        df
        if low_watermark is None
        else df.filter(col("loaded_at") > _timestamp_literal(low_watermark))
    )


def _get_high_watermark(df: DataFrame, previous_watermark: str | None) -> str | None:
    return df.select(
        greatest(F.max("loaded_at"), _timestamp_literal(previous_watermark)).cast(
            "string"
        )
    ).first()[0]


class IncrementalView:
    """An incrementally refreshed materialized view over unversioned, append-only tables.

    New ballots and results only ever add view rows, so each refresh appends them as a new batch without
    rewriting existing data. Rows must arrive in ``loaded_at`` order. For tables that also receive
    corrections, use a store, whose view handles every kind of change.
    """

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.rows = BatchTable(spark, f"{output}/growing_votes/rows", VOTES_SCHEMA)
        self.progress = BatchTable(
            spark, f"{output}/growing_votes/progress", PROGRESS_SCHEMA
        )

    def _loaded_through(self) -> tuple[str | None, str | None]:
        latest_progress = self.progress.read(self.progress.batches()[-1:])
        return latest_progress.select(
            *(col(name).cast("string") for name in PROGRESS_SCHEMA.names)
        ).first() or (None, None)

    def refresh(
        self,
        ballots: DataFrame,
        roster: DataFrame,
        measures: DataFrame,
        results: DataFrame,
    ) -> int:
        """Append the rows loaded since the last refresh and return the new refresh number.

        Watermarks are committed last, so an interrupted refresh is invisible to readers and is redone on the next run.
        """
        refresh_no = self.progress.next_batch_no()
        ballots_after, results_after = self._loaded_through()
        ballots_through = _get_high_watermark(ballots, ballots_after)
        results_through = _get_high_watermark(results, results_after)
        new_ballots = _filter_by_load_time(ballots, ballots_after, ballots_through)
        all_results = _filter_by_load_time(results, None, results_through)
        new_view_rows = votes_view(new_ballots, roster, measures, all_results)
        if ballots_after is not None and results_through != results_after:
            new_results = materialize(
                _filter_by_load_time(results, results_after, results_through),
                "new-results",
            )
            existing_ballots = filter_to_batch_dates(
                _filter_by_load_time(ballots, None, ballots_after),
                new_results,
                "vote_date",
            )
            newly_matched_ballots = join_sized(
                existing_ballots, new_results.select(*ROLL_CALL), ROLL_CALL, "left_semi"
            )
            new_view_rows = new_view_rows.union(
                votes_view(newly_matched_ballots, roster, measures, new_results)
            )
        self.rows.write(new_view_rows, refresh_no)
        watermarks = single_row_df(
            self.spark,
            _timestamp_literal(ballots_through),
            _timestamp_literal(results_through),
        )
        self.progress.write(watermarks.toDF(*PROGRESS_SCHEMA.names), refresh_no)
        return refresh_no

    def read(self) -> DataFrame:
        """Return the view's rows, each with the ``refresh_no`` that added it."""
        return self.rows.read(self.progress.batches()).withColumnRenamed(
            BATCH_COLUMN, "refresh_no"
        )

    def growth(self, refresh_no: int) -> DataFrame:
        """Return row counts per chamber and day, before and after the given refresh."""
        df = self.read().filter(col("refresh_no") <= refresh_no)
        return df.groupBy("chamber_id", "vote_date").agg(
            count_if(col("refresh_no") < refresh_no).alias("rows_before"),
            count("*").alias("rows_after"),
        )
