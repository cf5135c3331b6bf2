"""Validate an entire store against the constraints its jobs rely on, and repair a stale view.

Loads and corrections inspect only the data they change, so they cannot detect edited or replaced files, or rows that
bypassed validation. Verification scans every row but shuffles neither ballots nor view rows: keys are counted within
their buckets, and the view is reconciled with its source tables using a checksum per chamber and day.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    size,
    struct,
    xxhash64,
)

from quorate.functions.ratios import zero_fill
from quorate.operators.constraints import column_rules, diff_rows
from quorate.operators.skew import join_skewed
from quorate.plans import stored_view, upkeep
from quorate.plans.upkeep import DAY
from quorate.schemas import BALLOT_KEY, RESULT_KEY, ROLL_CALL, VOTES_SCHEMA
from quorate.session import materialize, run_concurrently
from quorate.storage.batches import filter_to_batch_dates
from quorate.storage.parts import RangePartitionedTable
from quorate.storage.sql_names import PARTITION_COLUMN, RANGE_START_COLUMN
from quorate.storage.store import Store


def _aggregate_findings(
    table: RangePartitionedTable, df: DataFrame, **count_exprs: Column
) -> DataFrame:
    """Return ``(table_name, problem, n_found)`` for each count expression that is nonzero over ``df``."""
    finding_structs = [
        struct(lit(name).alias("problem"), zero_fill(expr).alias("n_found"))
        for name, expr in count_exprs.items()
    ]
    totals = df.agg(array(*finding_structs).alias("findings"))
    findings = totals.select(
        lit(table.spec.name).alias("table_name"), inline("findings")
    )
    return materialize(findings.filter(col("n_found") > 0), "findings")


def _check_row_validity(table: RangePartitionedTable) -> DataFrame:
    rules = column_rules(table.spec) | {
        "wrong_part": col(PARTITION_COLUMN) != table.part()
    }
    count_exprs = {name: count_if(is_violated) for name, is_violated in rules.items()}
    return _aggregate_findings(table, table.with_parts(table.folders()), **count_exprs)


def _check_duplicate_keys(table: RangePartitionedTable, keys: DataFrame) -> DataFrame:
    return _aggregate_findings(
        table, keys.groupBy(*keys.columns).count(), repeated_key=F.sum(col("count") - 1)
    )


def _check_duplicate_ballots(store: Store) -> DataFrame:
    with store.ballots.in_buckets() as ballots:
        return _check_duplicate_keys(
            store.ballots, ballots.select(RANGE_START_COLUMN, *BALLOT_KEY)
        )


def _compute_daily_checksums(view: DataFrame) -> DataFrame:
    # xxhash64 skips nulls, so include the array size to account for null entries in committees.
    row_hash = xxhash64(*VOTES_SCHEMA.names, size("committees")).cast("decimal(20,0)")
    return view.groupBy(*DAY).agg(
        count("*").alias("n_rows"), F.sum(row_hash).alias("checksum")
    )


def find_stale_days(store: Store) -> DataFrame:
    """Return the (chamber, day) pairs for which the stored view is out of sync with its source tables."""
    with stored_view.view_in_buckets(store) as expected_view:
        mismatches = diff_rows(
            _compute_daily_checksums(store.view.read()),
            _compute_daily_checksums(expected_view),
        )
        return materialize(mismatches.select(*DAY).distinct(), "stale-days")


def repair_view(store: Store, stale_days: DataFrame) -> None:
    """Recompute the view for the given chambers and days, writing only changed partitions, then refresh the reports."""

    def get_stale_keys(table: RangePartitionedTable) -> DataFrame:
        keys = filter_to_batch_dates(table.read(), stale_days, "vote_date").select(
            "chamber_id", *BALLOT_KEY
        )
        return join_skewed(keys, stale_days, DAY, "left_semi", spread_by=ROLL_CALL)

    with store.transaction():
        upkeep.refresh_view(store)
        upkeep.redo_ballots(
            store,
            materialize(
                get_stale_keys(store.ballots)
                .union(get_stale_keys(store.view))
                .distinct(),
                "stale",
            ),
        )
    upkeep.catch_up(store)


def verify(store: Store, *, mend: bool = False) -> DataFrame:
    """Return ``(table_name, problem, n_found)`` for each failed integrity check, or no rows if the store is valid.

    Counts column rule violations, rows in the wrong partition, which corrections would miss (``wrong_part``), extra
    rows per key within a partition (``repeated_key``), and stale chamber days in the view (``stale_day``). With ``mend``,
    those days are recomputed after counting. The four base tables are never modified, as only their source is authoritative.
    """
    *findings, stale_days = run_concurrently(
        store.spark,
        *(partial(_check_row_validity, table) for table in (*store.tables, store.view)),
        lambda: _check_duplicate_keys(
            store.results, store.results.read().select(*RESULT_KEY)
        ),
        lambda: find_stale_days(store) if store.view.exists() else None,
    )
    findings.append(_check_duplicate_ballots(store))
    if stale_days is not None and not stale_days.isEmpty():
        findings.append(
            _aggregate_findings(store.view, stale_days, stale_day=count("*"))
        )
        if mend:
            repair_view(store, stale_days)
    return reduce(DataFrame.union, findings)
