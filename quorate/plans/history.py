"""Diff a store against an earlier version, or roll back to that version after a bad load or correction.

Versions share unchanged parts, so the cost of both operations scales with the changed parts, not the store's size.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from quorate.functions.ratios import zero_fill
from quorate.plans import file_ledger, upkeep
from quorate.session import run_concurrently
from quorate.storage.parts import RangePartitionedTable
from quorate.storage.store import Store

VERSIONS_SCHEMA = (
    "version int, table_name string, n_parts int, n_written int, n_retired int"
)


def get_recent_versions(store: Store, count: int) -> DataFrame:
    """List the tables changed by each of the last ``count`` versions, with part counts. Reads only metadata."""
    latest_version = store.manifest.next_number - 1
    rows = []
    current = store.as_of(latest_version)
    for version in range(latest_version, max(latest_version - count, 0), -1):
        previous = store.as_of(version - 1)
        for table in (*current.tables, current.corrections, current.view):
            before = set(previous.table(table.spec).folders())
            after = set(table.folders())
            if before != after:
                rows.append(
                    (
                        version,
                        table.spec.name,
                        len(after),
                        len(after - before),
                        len(before - after),
                    )
                )
        current = previous
    return store.spark.createDataFrame(rows, VERSIONS_SCHEMA)


def changes_since(store: Store, version: int) -> DataFrame:
    """Count the rows added and removed since ``version`` in each of the four tables and the spelling corrections."""
    snapshot = store.as_of(version)
    count_delta = col("n_after") - col("n_before")

    def count_changes(table: RangePartitionedTable) -> DataFrame:
        return table.changes_since(snapshot.table(table.spec)).select(
            lit(table.spec.name).alias("table_name"),
            zero_fill(F.sum(greatest(count_delta, lit(0)))).alias("n_added"),
            zero_fill(F.sum(greatest(-count_delta, lit(0)))).alias("n_removed"),
        )

    return reduce(
        DataFrame.union, map(count_changes, (*store.tables, store.corrections))
    )


def restore(store: Store, version: int) -> None:
    """Publish an earlier version's rows as a new version, and refresh the view, reports and SQL table registrations.

    Corrections and the file ledger are rolled back too, so the next load reprocesses files added after that version.
    Nothing is deleted, so a restore can itself be undone. If cleanup has removed a folder that the version needs,
    the restore fails without changing anything.
    """
    snapshot = store.as_of(version)
    with store.transaction():
        tables = *store.tables, store.corrections, *store.ledger
        run_concurrently(
            store.spark,
            *(partial(table.restore, snapshot.table(table.spec)) for table in tables),
        )
        file_ledger.mark_loaded(store, snapshot.manifest.get(file_ledger.TERM))
        if store.view.exists():
            upkeep.refresh_view(store)
    upkeep.catch_up(store)
