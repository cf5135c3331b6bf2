"""Register a stored table's partitions in the Spark catalog.

The catalog table is external, so adding or dropping a partition, or the table itself, does not touch any files.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from quorate import filesystem

PARTITION_COLUMN = "part"
# Spark cannot bucket by a partition column, so a bucketed table's files duplicate it under this name.
RANGE_START_COLUMN = "range_start"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", r"\'") + "'"


def _format_partition_spec(folder: str) -> str:
    version, partition = folder.split("/")
    return f"PARTITION (version='{version}', {partition})"


@contextmanager
def passing_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for a temporary external table, and drop the table on exit."""
    table_name = f"quorate_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


@dataclass(frozen=True)
class PartitionFiles:
    """The data files in ``<path>/<version>/part=<start>`` folders. ``buckets`` is 0 if they are not bucketed."""

    spark: SparkSession
    path: str
    schema: StructType
    buckets: int

    def declare(self, table_name: str) -> None:
        """Create the external table without registering any partitions."""
        columns = f"{self.schema.toNullable().toDDL()}, {f'{RANGE_START_COLUMN} bigint, ' if self.buckets else ''}"
        clustering = (
            f"CLUSTERED BY ({RANGE_START_COLUMN}) INTO {self.buckets} BUCKETS"
            if self.buckets
            else ""
        )
        self.spark.sql(
            f"CREATE TABLE {table_name} ({columns}version string, {PARTITION_COLUMN} bigint) USING parquet {clustering} "
            f"PARTITIONED BY (version, {PARTITION_COLUMN}) LOCATION {_quote_literal(filesystem.get_absolute_path(self.spark, self.path))}"
        )

    def add(self, table_name: str, folders: Collection[str]) -> None:
        if folders:
            root = filesystem.get_absolute_path(self.spark, self.path)
            partitions = (
                f"{_format_partition_spec(folder)} LOCATION {_quote_literal(f'{root}/{folder}')}"
                for folder in folders
            )
            self.spark.sql(f"ALTER TABLE {table_name} ADD {' '.join(partitions)}")

    def _known(self, table_name: str) -> set[str]:
        if not self.spark.catalog.tableExists(table_name):
            self.declare(table_name)
        elif self.spark.catalog.getTable(table_name).tableType != "EXTERNAL":
            raise ValueError(
                f"{table_name} exists and holds data of its own; choose another namespace."
            )
        return {
            row[0].removeprefix("version=")
            for row in self.spark.sql(f"SHOW PARTITIONS {table_name}").collect()
        }

    def show_as(
        self, namespace: str, name: str, folders: Collection[str], next_version: str
    ) -> None:
        """Incrementally update ``namespace.name`` to expose exactly ``folders``.

        It is a view over the table ``<name>_parts``. Altering the view exposes new partitions and hides obsolete ones
        at the same time, so a query sees one consistent version after every step.
        """
        view = f"`{namespace}`.`{name}`"
        table = f"`{namespace}`.`{name}_parts`"
        registered = self._known(table)
        target = set(folders)
        view_exists = self.spark.catalog.tableExists(view)
        if view_exists and registered == target:
            return
        self.add(table, target - registered)
        min_version = min(
            (folder.partition("/")[0] for folder in target), default=next_version
        )
        conditions = [f"version >= '{min_version}'", f"version < '{next_version}'"]
        if excluded := [
            _quote_literal(folder)
            for folder in registered - target
            if folder > min_version
        ]:
            conditions.append(
                f"concat(version, '/{PARTITION_COLUMN}=', {PARTITION_COLUMN}) NOT IN ({', '.join(excluded)})"
            )
        query = f"SELECT {', '.join(self.schema.names)} FROM {table} WHERE {' AND '.join(conditions)}"
        self.spark.sql(f"{'ALTER' if view_exists else 'CREATE'} VIEW {view} AS {query}")
        if registered - target:
            self.spark.sql(
                f"ALTER TABLE {table} DROP {', '.join(map(_format_partition_spec, registered - target))}"
            )
