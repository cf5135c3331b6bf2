"""Persistent storage for the four tables, their denormalized view and the spelling corrections, committed together.

Only one writer may run at a time: keys are validated before a write, not enforced by it.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    convert_timezone,
    datediff,
    lit,
    localtimestamp,
    shiftleft,
    shiftright,
    unix_seconds,
)

from quorate import filesystem, schemas
from quorate.schemas import TableSpec
from quorate.storage import snapshots
from quorate.storage.indexes import PartitionIndex, by_start, build_index_spec
from quorate.storage.parts import RangePartitionedTable
from quorate.storage.versions import Manifest

NAMESPACES = "namespaces"
SNAPSHOT_GROUPS = ("export", "quarantine", "reports")


def add_loaded_at(df: DataFrame) -> DataFrame:
    """Add a ``loaded_at`` column with the current UTC timestamp."""
    return df.withColumn(
        "loaded_at", convert_timezone(None, lit("UTC"), localtimestamp())
    )


def _pack_bits(*fields: tuple[Column, int]) -> Column:
    """Pack the low bits of integer columns into a bigint, 63 bits at most. Colliding rows just share a partition."""
    position = lit(0).cast("bigint")
    for value, n_bits in fields:
        position = shiftleft(position, n_bits).bitwiseOR(
            value.cast("bigint").bitwiseAND(2**n_bits - 1)
        )
    return position


def _day_number(column_name: str) -> Column:
    return datediff(col(column_name).cast("date"), lit("0001-01-01").cast("date"))


def by_roll_call() -> Column:
    """Cluster by date first, so sittings span few partitions and new ones sort last. Long ones can still be split."""
    day = _day_number("vote_date")
    return _pack_bits(
        (day, 22),
        (col("measure_id"), 29),
        (shiftright(col("roll_no").cast("int"), 4), 12),
    )


def by_measure() -> Column:
    return _pack_bits((col("measure_id"), 62))


def by_person() -> Column:
    return _pack_bits((col("chamber_id"), 46), (F.hash("member"), 16))


def by_file() -> Column:
    """Cluster by write time, so that new files land in the last partitions."""
    return _pack_bits(
        (unix_seconds("written_at"), 38), (F.hash("chamber_id", "file_name"), 24)
    )


def by_fetch() -> Column:
    """Cluster by fetch date, so that new fetches land in the last partitions."""
    return _pack_bits((_day_number("fetched_at"), 22), (col("digest"), 40))


class Store:
    """The tables under ``<folder>/tables``. Reports, exports and the quarantine are in sibling folders.

    A correction rewrites partitions of at most about ``part_rows`` rows. For a large store, choose it so that
    partitions are on the order of a few hundred megabytes.
    """

    def __init__(self, spark: SparkSession, folder: str, part_rows: int | None = None):
        self.spark = spark
        self.folder = folder
        self.manifest = Manifest(
            spark, f"{folder}/tables", after_transaction=self._renew_sql_names
        )
        self._by_name: dict[str, RangePartitionedTable] = {}

        def register_table(
            spec: TableSpec,
            position: Callable[[], Column],
            manifest: Manifest = self.manifest,
            *,
            bucketed: bool = False,
        ) -> RangePartitionedTable:
            self._by_name[spec.name] = RangePartitionedTable(
                manifest, spec, position, part_rows, bucketed=bucketed
            )
            return self._by_name[spec.name]

        def register_index(
            table: RangePartitionedTable, label: str, key_columns: list[str]
        ) -> PartitionIndex:
            return PartitionIndex(
                self.manifest,
                table,
                key_columns,
                register_table(
                    build_index_spec(f"{table.spec.name}_by_{label}"), by_start
                ),
            )

        self.roster = register_table(schemas.ROSTER, by_person)
        self.measures = register_table(schemas.MEASURES, by_measure)
        self.ballots = register_table(schemas.BALLOTS, by_roll_call, bucketed=True)
        self.results = register_table(schemas.RESULTS, by_roll_call)
        self.tables = [self.roster, self.measures, self.ballots, self.results]
        self.view = register_table(schemas.VOTES_VIEW, by_roll_call)
        self.corrections = register_table(schemas.NAME_CORRECTIONS, by_person)
        self.ballots_by_person = register_index(self.ballots, "person", schemas.PERSON)
        self.view_by_chamber = register_index(self.view, "chamber", ["chamber_id"])
        # Inputs of the most recent CSV load.
        self.loaded_files = register_table(schemas.LOADED_FILES, by_file)
        self.loaded_records = register_table(schemas.LOADED_RECORDS, by_file)
        self.loaded_referrals = register_table(schemas.LOADED_REFERRALS, by_measure)
        self.loaded_corrections = register_table(schemas.LOADED_CORRECTIONS, by_person)
        self.ledger = [
            self.loaded_files,
            self.loaded_records,
            self.loaded_referrals,
            self.loaded_corrections,
        ]
        self.records_by_measure = register_index(
            self.loaded_records, "measure", schemas.NUMBERED
        )
        self.records_by_person = register_index(
            self.loaded_records, "person", schemas.PERSON
        )
        # Parse results stay valid even if the load fails, so they are committed separately.
        self.lookups = Manifest(spark, f"{folder}/lookups")
        self.parsed_responses = register_table(
            schemas.PARSED_RESPONSES, by_fetch, self.lookups
        )
        self.parsed_pages = register_table(schemas.PARSED_PAGES, by_fetch, self.lookups)

    def exists(self) -> bool:
        return self.manifest.next_number > 1

    def table(self, spec: TableSpec) -> RangePartitionedTable:
        return self._by_name[spec.name]

    def as_of(self, version: int) -> Store:
        """Return the store pinned to ``version`` for time-travel reads. Version 0 is empty."""
        pinned_store = Store(self.spark, self.folder)
        pinned_store.manifest.pin(version)
        return pinned_store

    def compact(self) -> dict[str, tuple[int, int]]:
        """Merge small partitions in every table and return each table's partition count before and after."""
        tables = [table for table in self._by_name.values() if table.exists()]
        counts_before = [len(table.folders()) for table in tables]
        with self.transaction(), self.lookups.transaction():
            for table in tables:
                table.compact()
        return {
            table.spec.name: (n_partitions, len(table.folders()))
            for table, n_partitions in zip(tables, counts_before)
        }

    def transaction(self) -> AbstractContextManager[None]:
        """Commit the block's writes atomically on exit, or discard them if it fails or is interrupted."""
        return self.manifest.transaction()

    def create_tables(self, namespace: str) -> None:
        """Register the four tables and the view in the SQL catalog, and keep them in sync with later commits."""
        self.manifest.set(
            NAMESPACES, sorted({*self.manifest.get(NAMESPACES, []), namespace})
        )

    def _renew_sql_names(self) -> None:
        for namespace in self.manifest.get(NAMESPACES, []):
            self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{namespace}`")
            for table in (*self.tables, self.view):
                table.show_in(namespace)

    def retired_folders(self) -> list[str]:
        """List the folders superseded by newer versions. They can be deleted once no running job reads them."""
        obsolete = [
            folder
            for table in self._by_name.values()
            for folder in table.retired_folders()
        ]
        for group_path in (f"{self.folder}/{name}" for name in SNAPSHOT_GROUPS):
            for name in filesystem.children(self.spark, group_path):
                obsolete += snapshots.retired_folders(
                    self.spark, f"{group_path}/{name}"
                )
        return obsolete


def open_existing_store(
    spark: SparkSession, folder: str, part_rows: int | None = None
) -> Store:
    """Open the store in ``folder``, raising if it is missing so a wrong path is not mistaken for an empty store."""
    if not (store := Store(spark, folder, part_rows)).exists():
        raise FileNotFoundError(f"There is no store in {folder}.")
    return store
