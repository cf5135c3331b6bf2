"""Secondary indexes for partition pruning on columns outside a table's sort order, such as ballots by voter.

An index has one entry per value and partition, so it is much smaller than its table. Partitions are immutable,
so each is indexed once, lazily, on the first lookup after it is written. Loads without lookups incur no overhead,
and the index stays correct regardless of which jobs wrote, merged or restored partitions in between.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, lit, xxhash64

from quorate.operators.skew import join_sized
from quorate.schemas import BIGINT, TableSpec, columns
from quorate.session import materialize, single_row_df
from quorate.storage.parts import RangePartitionedTable, start_of
from quorate.storage.sql_names import PARTITION_COLUMN
from quorate.storage.versions import Manifest

# Below this partition count, a full scan is faster than an index lookup.
LEAST_INDEXED_PARTS = 16


def build_index_spec(name: str) -> TableSpec:
    return TableSpec(
        name, columns(digest=BIGINT, start=BIGINT), key=("digest", "start")
    )


def by_start() -> Column:
    """Order index entries by partition start, so adding a few partitions rewrites few entries."""
    return col("start")


class PartitionIndex:
    """Maps values of the ``on`` columns to partitions of ``table``. Lookups may write, so only the writer should use it."""

    def __init__(
        self,
        manifest: Manifest,
        table: RangePartitionedTable,
        on: Sequence[str],
        entries: RangePartitionedTable,
    ):
        self.table = table
        self.entries = entries
        self._manifest = manifest
        self._on = list(on)
        self._covered = f"{entries.spec.name}_covers"

    def _digest(self) -> Column:
        # Cast to the table's types, since equal values of different types can hash differently.
        typed_cols = (
            col(name).try_cast(self.table.spec.schema[name].dataType)
            for name in self._on
        )
        return xxhash64(*typed_cols).alias("digest")

    def update(self) -> None:
        """Index partitions written since the last update, and drop entries for replaced partitions without scanning them."""
        with self._manifest.transaction():
            indexed_folders = set(self._manifest.get(self._covered, []))
            current_folders = set(self.table.folders())
            if indexed_folders == current_folders:
                return
            new_entries = self.table.with_parts(
                current_folders - indexed_folders
            ).select(self._digest(), col(PARTITION_COLUMN).alias("start"))
            stale_starts = lit(
                sorted(map(start_of, indexed_folders - current_folders))
            ).cast("array<bigint>")
            stale_partitions = single_row_df(
                self.table.spark, explode(stale_starts).alias("start")
            )
            self.entries.edit(
                removed=stale_partitions,
                added=materialize(new_entries.distinct(), "index-entries"),
            )
            self._manifest.set(self._covered, self.table.folders())

    def around(self, keys: DataFrame) -> DataFrame:
        """Read the partitions that may contain ``keys``, returning a superset of the matching rows."""
        if len(self.table.folders()) < LEAST_INDEXED_PARTS:
            return self.table.read()
        if keys.isEmpty():
            return self.table.read([])
        self.update()
        # At most one entry per value and partition means no hot keys; the manifest's partition count bounds the collect.
        matched_entries = join_sized(
            self.entries.read(),
            keys.select(self._digest()).distinct(),
            ["digest"],
            "left_semi",
        )
        return self.table.read(
            [start for (start,) in matched_entries.select("start").distinct().collect()]
        )
