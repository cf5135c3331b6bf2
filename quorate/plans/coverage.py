"""Coverage audits that show where input stalls or is dropped before reaching the stored tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    size,
    substring,
    when,
)

from quorate.functions.dates import iso_date
from quorate.functions.text import first_matching_label
from quorate.operators.constraints import filter_valid, with_reject_reason
from quorate.operators.skew import join_sized
from quorate.schemas import NUMBERED, SITTING, SITTING_DOCS, STORABLE_LINE
from quorate.session import materialize
from quorate.sources.archive import Archive
from quorate.sources.ballot_files import is_ballot_file, parse_ballot_files
from quorate.sources.index_pages import index_rows
from quorate.sources.sheets import parse_sheets, split_text_pages

DAY_ROLL_KEY = ["chamber_id", "vote_date", "roll_no"]


def _map_files_to_sittings(files: DataFrame) -> DataFrame:
    """Map each CSV file to a sitting by the date prefix of its name, falling back to its earliest vote date."""
    dated = files.filter(is_ballot_file(col("file_name"))).withColumn(
        "day", iso_date(substring("file_name", 1, 10))
    )
    records = filter_valid(parse_ballot_files(dated.filter(isnull("day")))).dropna(
        subset="vote_date"
    )
    inferred_sittings = (
        records.groupBy("chamber_id", "file_name")
        .agg(F.min("vote_date"))
        .drop("file_name")
    )
    return (
        dated.select("chamber_id", "day")
        .dropna()
        .union(inferred_sittings)
        .toDF(*SITTING)
    )


def sitting_coverage(archive: Archive) -> DataFrame:
    """Return every sitting seen in the pipeline, with its row count per stage and the furthest ``stage`` reached.

    A sitting may run past midnight, so a ballot is assigned to the sitting whose document has a sheet with the same
    date and roll number. If there is no such sheet, the ballot's own date is used.
    """
    sheets = filter_valid(parse_sheets(split_text_pages(archive.sitting_docs))).filter(
        size("ballots") > 0
    )
    sitting_dates = materialize(
        sheets.groupBy(*DAY_ROLL_KEY).agg(F.min("sitting_date").alias("held_in")),
        "sheet-days",
    )

    def count_ballots(ballots: DataFrame) -> DataFrame:
        roll_calls = ballots.dropna(subset="vote_date").groupBy(*DAY_ROLL_KEY).count()
        joined = join_sized(roll_calls, sitting_dates, DAY_ROLL_KEY, "left")
        return joined.select("chamber_id", coalesce("held_in", "vote_date"), "count")

    stages = {
        ("listed", "n_listings"): filter_valid(index_rows(archive.index_pages)).select(
            *SITTING, lit(1)
        ),
        ("downloaded", "n_downloads"): archive.table(SITTING_DOCS).select(
            *SITTING, lit(1)
        ),
        ("parsed", "n_files"): _map_files_to_sittings(archive.ballot_files).select(
            *SITTING, lit(1)
        ),
        ("staged", "n_staged"): count_ballots(archive.staged_ballots),
        ("stored", "n_stored"): count_ballots(archive.ballots),
    }
    stage_counts = (
        df.toDF(*SITTING, "n").withColumn("step", lit(stage))
        for (stage, _), df in stages.items()
    )
    totals = (
        F.sum(when(col("step") == stage, col("n")).otherwise(0)).alias(name)
        for stage, name in stages
    )
    furthest_stage = first_matching_label(
        {stage: col(name) > 0 for stage, name in reversed(stages)}
    )
    return (
        reduce(DataFrame.union, stage_counts)
        .groupBy(*SITTING)
        .agg(*totals)
        .withColumn("stage", furthest_stage)
    )


def build_loss_audit(
    lines: DataFrame, sources: DataFrame, pages: DataFrame
) -> DataFrame:
    """Count parsed lines and their measures by chamber and build outcome (``fate``).

    The outcome is 'invalid' if the line fails validation, 'no_id', 'no_page' or 'no_committee' if its measure
    lacks one of those, and 'kept' otherwise.
    """
    page_counts = (
        join_sized(sources, pages, ["measure_id"], "left")
        .groupBy(*NUMBERED)
        .agg(
            count("page_id").alias("n_pages"),
            count_if(array_size("committees") > 0).alias("n_referred"),
        )
    )
    measures = (
        with_reject_reason(lines, STORABLE_LINE)
        .groupBy(*NUMBERED, isnull("reason").alias("valid"))
        .count()
    )
    drop_reasons = {
        "invalid": ~col("valid"),
        "no_id": col("n_pages").isNull(),
        "no_page": col("n_pages") == 0,
        "no_committee": col("n_referred") == 0,
    }
    return (
        join_sized(measures, page_counts, NUMBERED, "left")
        .groupBy("chamber_id", first_matching_label(drop_reasons, "kept").alias("fate"))
        .agg(F.sum("count").alias("n_lines"), count("*").alias("n_measures"))
    )
