"""A table range-partitioned by key, so that a change rewrites only the affected partitions.

Each row has a *position*, a numeric clustering key that co-locates related rows. A partition is a plain Parquet folder
with the rows from its start position up to the next partition's, and a manifest lists the current folders. A change
rewrites each affected partition once and splits those that have grown too large. Folders are immutable, so a DataFrame
keeps returning the version it was read from, and two versions can be diffed by reading only the folders that differ.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, substring_index

from quorate import filesystem
from quorate.operators.constraints import diff_keys, diff_rows_sparse
from quorate.operators.ranges import split_ranges, merge_ranges, find_range_start
from quorate.operators.skew import join_sparse
from quorate.schemas import STORED_ROLL_CALL, TableSpec
from quorate.session import (
    changed_settings,
    materialize,
    empty_df,
    get_shuffle_partitions,
)
from quorate.storage.sql_names import (
    PARTITION_COLUMN,
    RANGE_START_COLUMN,
    PartitionFiles,
    passing_name,
)
from quorate.storage.versions import Manifest, generate_version_name, version_prefix

DEFAULT_PARTITION_ROWS = 250_000
# A full overwrite uses larger partitions rather than exceed this count, which keeps the manifest small.
MAX_PARTITIONS = 100_000
# Leave headroom in merged partitions so that the next write does not split them again.
MERGE_FILL_FACTOR = 0.75
# By default Spark shuffles a side that is partitioned by only some of the join keys.
BUCKETED_JOIN_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


def start_of(folder: str) -> int:
    """Parse a partition's start position from its folder name."""
    return int(folder.rpartition("=")[2])


class RangePartitionedTable:
    """A table with a declared schema, whose partitions are identified by their start position.

    ``position`` returns a non-negative column; null is treated as 0. A partition is split when it exceeds ``part_rows``
    rows, a limit that is persisted until overridden. A ``bucketed`` table can be joined without being shuffled.
    """

    def __init__(
        self,
        manifest: Manifest,
        spec: TableSpec,
        position: Callable[[], Column],
        part_rows: int | None = None,
        *,
        bucketed: bool = False,
    ):
        self.spark = manifest.spark
        self.spec = spec
        self.path = f"{manifest.folder}/{spec.name}"
        self._manifest = manifest
        self._position = lambda: coalesce(position(), lit(0)).cast("bigint")
        self._part_rows = part_rows
        self._is_bucketed = bucketed

    def _entry(self) -> dict:
        return self._manifest.get(self.spec.name, {})

    def _record(self, **values: object) -> None:
        self._manifest.set(self.spec.name, self._entry() | values)

    @property
    def part_rows(self) -> int:
        return self._part_rows or self._entry().get("part_rows", DEFAULT_PARTITION_ROWS)

    @property
    def buckets(self) -> int:
        """The bucket count, fixed to the number of shuffle partitions at the first write; 0 if not bucketed."""
        return (
            self._entry().get("buckets", get_shuffle_partitions(self.spark))
            if self._is_bucketed
            else 0
        )

    def folders(self) -> list[str]:
        """Return the current partition folders, relative to the table path."""
        return self._entry().get("folders", [])

    def exists(self) -> bool:
        """Return whether the table has been written, even if it is empty."""
        return "folders" in self._entry()

    def _starts(self) -> list[int]:
        return sorted({0, *map(start_of, self.folders())})

    def part(self) -> Column:
        """Return an expression for the partition each row belongs to."""
        return find_range_start(self._position(), self._starts())

    def parts_of(self, *dfs: DataFrame) -> list[int]:
        """Return the partitions the given rows belong to. Each DataFrame needs the position's input columns."""
        partition_col = self.part()
        partitions_df = reduce(
            DataFrame.union, (df.select(partition_col) for df in dfs)
        ).distinct()
        return sorted(start for (start,) in partitions_df.collect())

    def _read(self, folders: Iterable[str]) -> DataFrame:
        if not (paths := [f"{self.path}/{folder}" for folder in sorted(folders)]):
            return empty_df(self.spark, self.spec.schema)
        return self.spark.read.schema(self.spec.schema).parquet(*paths)

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions."""
        selected = None if partitions is None else set(partitions)
        return self._read(
            folder
            for folder in self.folders()
            if selected is None or start_of(folder) in selected
        )

    def with_parts(self, folders: Collection[str]) -> DataFrame:
        """Read ``folders``, adding the partition start from each row's file path as ``PARTITION_COLUMN``."""
        path = col("_metadata.file_path") if folders else lit("")
        start = substring_index(
            substring_index(path, f"/{PARTITION_COLUMN}=", -1), "/", 1
        )
        return self._read(folders).withColumn(
            PARTITION_COLUMN, start.try_cast("bigint")
        )

    def around(self, keys_df: DataFrame) -> DataFrame:
        """Read only the partitions that may contain the given keys."""
        return self.read(self.parts_of(keys_df) if len(self.folders()) > 1 else None)

    def matching(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows that match a row of ``keys_df`` on all of its columns."""
        return self._compared(self.around(keys_df), keys_df, "left_semi")

    def _compared(self, df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
        # A unique key cannot be skewed. Nor can a roll call: it is bounded by the seat count and is in one partition.
        is_bounded = any(
            key and set(keys_df.columns) >= set(key)
            for key in (self.spec.key, STORED_ROLL_CALL)
        )
        spread_by = () if is_bounded else self.spec.columns
        return join_sparse(
            df, keys_df, keys_df.columns, how, spread_by=spread_by
        ).select(*self.spec.columns)

    @contextmanager
    def in_buckets(self) -> Iterator[DataFrame]:
        """Yield the rows with ``RANGE_START_COLUMN``. Within the block, joins that include it do not shuffle them."""
        with passing_name(self.spark) as table_name, changed_settings(
            self.spark, BUCKETED_JOIN_CONF
        ):
            files = PartitionFiles(
                self.spark, self.path, self.spec.schema, self.buckets
            )
            files.declare(table_name)
            files.add(table_name, self.folders())
            yield self.spark.table(table_name).select(
                *self.spec.columns, RANGE_START_COLUMN
            )

    def show_in(self, namespace: str) -> None:
        """Expose the committed rows as a SQL view named after the table."""
        files = PartitionFiles(self.spark, self.path, self.spec.schema, buckets=0)
        files.show_as(
            namespace,
            self.spec.name,
            self.folders(),
            version_prefix(self._manifest.next_number),
        )

    def replace(self, df: DataFrame, max_rows: int | None = None) -> None:
        """Overwrite the table with ``df``. Pass a rough upper bound as ``max_rows`` to skip counting the rows."""
        df = self._typed(df)
        n_rows = df.count() if max_rows is None else max_rows
        part_rows = max(self.part_rows, 2 * n_rows // MAX_PARTITIONS)
        starts = (
            split_ranges(df, self._position(), [0], part_rows)
            if n_rows > part_rows
            else [0]
        )
        with self._manifest.transaction():
            self._write(self._placed(df, starts), self._starts(), part_rows)

    def replace_in_place(self, df: DataFrame) -> None:
        """Overwrite without a shuffle. ``df`` must derive from ``in_buckets`` of a table with the same position."""
        with self._manifest.transaction():
            self._write(
                df.select(
                    *self.spec.columns, col(RANGE_START_COLUMN).alias(PARTITION_COLUMN)
                ),
                self._starts(),
                self.part_rows,
            )

    def mirror(self, df: DataFrame) -> None:
        """Like ``replace``, but rewrite only the partitions that differ. Intended for mostly unchanged data."""
        with self._manifest.transaction():
            if not self.exists():
                self.replace(df)
                return
            df = materialize(self._typed(df), self.spec.name)
            if partitions := self.parts_of(
                diff_rows_sparse(self.read(), df, self._position())
            ):
                df = df.filter(
                    self.part() == find_range_start(self._position(), partitions)
                )
                self._rewrite(partitions, df, sized_like=df)

    def edit(
        self, *, removed: DataFrame | None = None, added: DataFrame | None = None
    ) -> None:
        """Atomically delete the rows that match ``removed`` on all of its columns and insert ``added``."""
        added = (
            empty_df(self.spark, self.spec.schema)
            if added is None
            else self._typed(added)
        )
        with self._manifest.transaction():
            if partitions := self.parts_of(
                added, *([] if removed is None else [removed])
            ):
                existing_df = self.read(partitions)
                retained_df = (
                    existing_df
                    if removed is None
                    else self._compared(existing_df, removed, "left_anti")
                )
                # Counting the deleted rows too may split a partition early, but avoids running the join twice.
                self._rewrite(
                    partitions,
                    retained_df.union(added),
                    sized_like=existing_df.union(added),
                )

    def append(self, df: DataFrame) -> None:
        self.edit(added=df)

    def remove(self, keys_df: DataFrame) -> None:
        """Delete the rows that match ``keys_df``. Unmatched keys do not trigger a write."""
        self.edit(
            removed=materialize(
                self.matching(keys_df).select(*keys_df.columns), "removed-keys"
            )
        )

    def compact(self) -> None:
        """Merge adjacent partitions that together fit in ``MERGE_FILL_FACTOR`` of the row limit. No rows change.

        Partitions become undersized when rows are deleted or the limit is raised. Other partitions are not rewritten,
        and consumers that were up to date remain so.
        """
        with self._manifest.transaction():
            if len(self.folders()) < 2:
                return
            row_counts = dict(self.read().groupBy(self.part()).count().collect())
            if groups := merge_ranges(
                row_counts, int(MERGE_FILL_FACTOR * self.part_rows)
            ):
                up_to_date = [
                    name
                    for name in self._entry().get("seen_by", {})
                    if not self.has_changed(name)
                ]
                partitions = [start for group in groups for start in group]
                self._write(
                    self._placed(self.read(partitions), [group[0] for group in groups]),
                    partitions,
                    self.part_rows,
                )
                for consumer in up_to_date:
                    self.mark_seen(consumer)

    def restore(self, previous: RangePartitionedTable) -> None:
        """Roll back to the rows and partitioning of a previous version, leaving shared partitions untouched.

        The others are copied rather than referenced again, since a cleanup may be about to delete their folders.
        """
        with self._manifest.transaction():
            target = set(previous.folders())
            current = set(self.folders())
            if target != current:
                partitioned_df = self._placed(
                    self._read(target - current), previous._starts()
                )
                self._write(
                    partitioned_df,
                    list(map(start_of, current - target)),
                    self.part_rows,
                )

    def _typed(self, df: DataFrame) -> DataFrame:
        return df.select(
            *(col(field.name).cast(field.dataType) for field in self.spec.schema)
        )

    def _placed(self, df: DataFrame, starts: list[int]) -> DataFrame:
        return df.withColumn(
            PARTITION_COLUMN, find_range_start(self._position(), starts)
        ).repartition(PARTITION_COLUMN)

    def _rewrite(
        self, partitions: list[int], df: DataFrame, *, sized_like: DataFrame
    ) -> None:
        starts = split_ranges(sized_like, self._position(), partitions, self.part_rows)
        self._write(self._placed(df, starts), partitions, self.part_rows)

    def _write(
        self, partitioned_df: DataFrame, replaced: Collection[int], part_rows: int
    ) -> None:
        """Replace partitions with rows that have ``PARTITION_COLUMN``. An emptied range merges into the one before."""
        version = generate_version_name(self._manifest.next_number)
        buckets = self.buckets
        folder = f"{self.path}/{version}"
        sort_columns = self.spec.key or self.spec.columns[:1]
        if buckets:
            writer = (
                partitioned_df.withColumn(RANGE_START_COLUMN, col(PARTITION_COLUMN))
                .write.bucketBy(buckets, RANGE_START_COLUMN)
                .sortBy(*sort_columns)
            )
            with passing_name(self.spark) as table_name:
                options = {
                    "path": filesystem.get_absolute_path(self.spark, folder),
                    **filesystem.NO_CHECKSUM_FILES,
                }
                writer.options(**options).saveAsTable(
                    table_name, "parquet", partitionBy=PARTITION_COLUMN
                )
        else:
            writer = partitioned_df.sortWithinPartitions(
                PARTITION_COLUMN, *sort_columns
            ).write.options(**filesystem.NO_CHECKSUM_FILES)
            writer.parquet(folder, partitionBy=PARTITION_COLUMN)
        written = [
            f"{version}/{name}"
            for name in filesystem.children(self.spark, folder)
            if name.startswith(PARTITION_COLUMN)
        ]
        replaced = set(replaced)
        retained = [
            folder for folder in self.folders() if start_of(folder) not in replaced
        ]
        self._record(
            folders=sorted(retained + written, key=start_of),
            part_rows=part_rows,
            buckets=buckets,
        )

    def _seen_by(self, consumer: str) -> list[str]:
        return self._entry().get("seen_by", {}).get(consumer, [])

    def has_changed(self, consumer: str) -> bool:
        """Return whether any partition has changed since the last ``mark_seen`` for a downstream consumer."""
        return self._seen_by(consumer) != self.folders()

    def changes(self, consumer: str) -> DataFrame:
        """Return the row diff since the version the consumer last saw. Unchanged partitions are not read."""
        return self._differences_from(self._seen_by(consumer))

    def changed_keys(self, consumer: str, key_columns: Sequence[str]) -> DataFrame:
        """Return the distinct ``key_columns`` values in ``changes``, in one pass and without shuffling full rows."""
        return diff_keys(*self._unshared_parts(self._seen_by(consumer)), key_columns)

    def changes_since(self, previous: RangePartitionedTable) -> DataFrame:
        """Return the row diff (see ``diff_rows``) between a previous version of this table and the current one."""
        return self._differences_from(previous.folders())

    def _differences_from(self, folders: Iterable[str]) -> DataFrame:
        return diff_rows_sparse(*self._unshared_parts(folders), self._position())

    def _unshared_parts(self, folders: Iterable[str]) -> tuple[DataFrame, DataFrame]:
        """Read the partitions unique to a previous version and those unique to the current version."""
        previous = set(folders)
        current = set(self.folders())
        return self._read(previous - current), self._read(current - previous)

    def mark_seen(self, consumer: str) -> None:
        self._record(
            seen_by=self._entry().get("seen_by", {}) | {consumer: self.folders()}
        )

    def retired_folders(self) -> list[str]:
        """List partition folders of old versions and failed writes that neither the table nor a consumer references."""
        referenced = set(self.folders()).union(
            *self._entry().get("seen_by", {}).values()
        )
        pending_version = version_prefix(self._manifest.next_number)
        return [
            f"{self.path}/{version}/{name}"
            for version in filesystem.children(self.spark, self.path)
            if version < pending_version
            for name in filesystem.children(self.spark, f"{self.path}/{version}")
            if name.startswith(PARTITION_COLUMN)
            and f"{version}/{name}" not in referenced
        ]
