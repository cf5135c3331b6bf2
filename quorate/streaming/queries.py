"""Backfills: each function replays stored input through a streaming job and returns the job's table.

The input is replayed in a few batches, in its original arrival order, and the job resumes from its checkpoint
after each. Job data is stored in ``output``, which must be a new path, or by default in the shared scratch space.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from quorate.schemas import (
    BALLOTS,
    MEASURE_PAGES,
    RESULTS,
    SITTING_DOCS,
    STAGED_BALLOTS,
    TableSpec,
)
from quorate.session import (
    STATE_ON_DISK,
    changed_settings,
    run_concurrently,
    new_scratch_path,
)
from quorate.sources.archive import Archive
from quorate.streaming.agreement import PairAgreement
from quorate.streaming.attendance import AbsenceCounts, WeeklyTurnout
from quorate.streaming.intake import CurrentReferrals, LatestBallots, SheetIngest

DELIVERIES = 3
