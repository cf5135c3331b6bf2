"""Tables written in numbered, idempotent batches: rewriting a batch replaces it without duplicating rows."""

from __future__ import annotations

import json
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, lit, pmod, when
from pyspark.sql.types import StructField, StructType

from quorate import filesystem
from quorate.functions.dates import truncate_to_month
from quorate.operators.ordered import latest
from quorate.operators.skew import join_sized, join_skewed
from quorate.schemas import BIGINT
from quorate.session import empty_df

BATCH_COLUMN = "batch_no"


class BatchTable:
    """A Parquet table partitioned by ``batch_no``, in which a batch becomes visible once its write commits."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path
        self.schema = schema

    def _folder(self, batch_no: int) -> str:
        return f"{self.path}/{BATCH_COLUMN}={batch_no}"

    def batches(self, before: int | None = None) -> list[int]:
        """Return the committed batch numbers in ascending order."""
        dir_names = filesystem.list_committed_subdirs(self.spark, self.path)
        batch_numbers = sorted(
            int(name.removeprefix(f"{BATCH_COLUMN}=")) for name in dir_names
        )
        return [
            batch_no
            for batch_no in batch_numbers
            if before is None or batch_no < before
        ]

    def next_batch_no(self) -> int:
        return max(self.batches(), default=0) + 1

    def write(self, df: DataFrame, batch_no: int) -> None:
        folder = filesystem.validate_overwrite_path(self.spark, self._folder(batch_no))
        df.select(*self.schema.names).write.mode("overwrite").parquet(folder)

    def read(self, batches: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches, or all committed batches by default, including the ``batch_no`` column."""
        schema = StructType([*self.schema.fields, StructField(BATCH_COLUMN, BIGINT)])
        folders = [
            self._folder(batch_no)
            for batch_no in (self.batches() if batches is None else batches)
        ]
        if not folders:
            return empty_df(self.spark, schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*folders)
        )


def bucket_by_hash(col_name: str, num_buckets: int = 64) -> Column:
    """Return a ``KeyedTable`` bucket expression that hashes one column."""
    return pmod(F.hash(col_name), num_buckets).cast("string")


def bucket_by_month_and_chamber(date_col: str) -> Column:
    """Bucket a ``KeyedTable`` by month and chamber hash, so changes to recent rows do not rewrite earlier months."""
    return concat_ws("-", truncate_to_month(date_col), bucket_by_hash("chamber_id", 16))


class KeyedTable:
    """A merge-on-read table with one current row per key, where upsert cost scales with the changed rows.

    Each upsert is stored as a batch of changes, and reads return the latest row per key. Every
    ``compact_every`` batches, the changed buckets are compacted to keep reads cheap.
    ``bucket`` is an expression over the key. Each bucket alternates between two copies, and a manifest records the
    active ones, so compaction overwrites the inactive copy and never the one it is reading.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        bucket: Column | None = None,
        compact_every: int = 16,
    ):
        self.spark = spark
        self.path = path
        self.changes = BatchTable(spark, f"{path}/changes", schema)
        self.key = list(key)
        self.bucket = bucket_by_hash(key[0]) if bucket is None else bucket
        self.compact_every = compact_every

    def upsert(self, df: DataFrame, batch_no: int) -> None:
        """Insert or replace rows by key. Keys must be unique in ``df``, and batch numbers must not decrease."""
        self.changes.write(df, batch_no)
        if (batch_no + 1) % self.compact_every == 0:
            self._compact(batch_no)

    def _compact(self, batch_no: int) -> None:
        manifest_path = f"{self.path}/compactions/{batch_no}"
        filesystem.write_text_file(self.spark, manifest_path, "")
        active_copies, changes = self._state(before=batch_no + 1)
        changed_buckets = self._buckets_of(changes)
        latest_rows = latest(
            self._compacted(active_copies, changed_buckets).union(changes),
            self.key,
            [BATCH_COLUMN],
        )
        target_copy = when(
            self.bucket.isin(
                [bucket for bucket in changed_buckets if active_copies.get(bucket) == 0]
            ),
            1,
        ).otherwise(0)
        bucketed = latest_rows.withColumns(
            {"bucket": self.bucket, "copy": target_copy}
        ).hint("rebalance", "bucket")
        writer = bucketed.write.partitionBy("bucket", "copy").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.mode("overwrite").parquet(f"{self.path}/buckets")
        active_copies |= {
            bucket: 1 - active_copies.get(bucket, 1) for bucket in changed_buckets
        }
        filesystem.write_text_file(self.spark, manifest_path, json.dumps(active_copies))

    def _state(self, before: int | None) -> tuple[dict[str, int], DataFrame]:
        """Return each bucket's active copy as of the last completed compaction before a batch, and the changes since."""
        batches, active_copies, last_compacted = self.changes.batches(before), {}, -1
        compaction_batches = set(
            map(int, filesystem.children(self.spark, f"{self.path}/compactions"))
        )
        for batch_no in sorted(compaction_batches.intersection(batches), reverse=True):
            if (
                manifest_json := filesystem.read_text_file(
                    self.spark, f"{self.path}/compactions/{batch_no}"
                )
            ).endswith("}"):
                active_copies, last_compacted = json.loads(manifest_json), batch_no
                break
        return active_copies, self.changes.read(
            [batch_no for batch_no in batches if batch_no > last_compacted]
        )

    def _buckets_of(self, df: DataFrame) -> list[str]:
        return [bucket for (bucket,) in df.select(self.bucket).distinct().collect()]

    def _compacted(
        self, active_copies: dict[str, int], buckets: Sequence[str]
    ) -> DataFrame:
        folders = [
            f"{self.path}/buckets/bucket={bucket}/copy={active_copies[bucket]}"
            for bucket in buckets
            if bucket in active_copies
        ]
        empty = self.changes.read([])
        return (
            self.spark.read.schema(empty.schema).parquet(*folders) if folders else empty
        )

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the current rows, optionally as of before the latest batch and semi-joined to ``matching``.

        Buckets are pruned using ``matching``, so it must contain the columns used by the bucket expression.
        """
        active_copies, changes = self._state(before)
        buckets = (
            self._buckets_of(matching)
            if active_copies and matching is not None
            else list(active_copies)
        )
        versions = self._compacted(active_copies, buckets).union(changes)
        if matching is not None:
            has_full_key = set(matching.columns) >= set(self.key)
            join_fn = (
                join_sized if has_full_key else partial(join_skewed, spread_by=self.key)
            )
            versions = join_fn(versions, matching, matching.columns, "left_semi")
        return latest(versions, self.key, [BATCH_COLUMN]).select(
            *self.changes.schema.names
        )


def filter_to_batch_dates(
    stored: DataFrame, batch: DataFrame, date_col: str
) -> DataFrame:
    """Filter stored rows to the dates present in a batch. Distinct dates are few enough to collect.

    A literal IN list allows predicate pushdown to Parquet, which skips non-matching data in files sorted by date.
    """
    date_literals = ", ".join(
        f"DATE '{day}'" for (day,) in batch.select(date_col).distinct().collect()
    )
    return stored.filter(
        f"{date_col} IN ({date_literals})" if date_literals else lit(False)
    )
