"""Write, list and read large numbers of small text files on a mounted disk directly from Spark tasks.

On such a disk, Spark's own writer spawns a process for every file and folder unless Hadoop's native library is
installed, and the driver then moves the folders one by one. That overhead far exceeds the cost of writing a sitting.
Spark's reader likewise makes the driver hold and inspect every file path before it opens the first file.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager
from itertools import chain, groupby, pairwise
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from quorate.session import changed_settings

# Spark's readers skip files with these prefixes.
HIDDEN_PREFIXES = (".", "_")
LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
LISTING_TASKS_PER_CORE = 4
# Each task reads about TASK_BYTES of files and emits its rows after parsing each BATCH_BYTES.
TASK_BYTES = 64 * 1024 * 1024
BATCH_BYTES = 2 * 1024 * 1024


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit the number of file listing tasks within the block. The default is one per folder, up to 10,000."""
    return changed_settings(
        spark,
        {
            LISTING_PARALLELISM_KEY: LISTING_TASKS_PER_CORE
            * spark.sparkContext.defaultParallelism
        },
    )


def _write_atomically(path: Path, chunks: Iterable[bytes]) -> None:
    """Write to a hidden temporary file and rename it, so a crash or task retry never exposes a partial file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    temp_path = path.with_name(f".{uuid.uuid4().hex}")
    with temp_path.open("wb") as stream:
        stream.writelines(chunks)
    temp_path.replace(path)


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    for batch in batches:
        path_runs = pc.run_end_encode(batch["path"])
        for path, (start, stop) in zip(
            path_runs.values.to_pylist(), pairwise([0, *path_runs.run_ends.to_pylist()])
        ):
            yield path, b"".join(
                batch["text"][start:stop].to_numpy(zero_copy_only=False)
            )


def write_files(df: DataFrame, root: str, header: str = "") -> None:
    """Write one file per ``path`` under ``root``, containing ``header`` followed by the ``text`` of its rows.

    Rows with the same path must be contiguous within a single partition.
    """

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, chunks in groupby(_pieces(batches), itemgetter(0)):
            _write_atomically(
                Path(root, path), chain([header.encode()], map(itemgetter(1), chunks))
            )
        yield from ()

    df.select("path", col("text").cast("binary")).mapInArrow(
        write_partition, "path string"
    ).collect()


def truncate_stale_files(
    folders_df: DataFrame, root: str, header: str, placeholder_name: str
) -> None:
    """In each ``folder`` under ``root``, truncate the files not listed in ``kept`` to just the header.

    An empty folder gets a header-only file named ``placeholder_name``.
    """

    def truncate_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in chain.from_iterable(batch.to_pylist() for batch in batches):
            folder = Path(root, row["folder"])
            names = {
                path.name
                for path in folder.glob("*")
                if not path.name.startswith(HIDDEN_PREFIXES)
            }
            for name in (names or {placeholder_name}).difference(row["kept"] or ()):
                _write_atomically(folder / name, [header.encode()])
        yield from ()

    folders_df.select("folder", "kept").mapInArrow(
        truncate_files, "path string"
    ).collect()


def _entries(folder: str) -> Iterator[os.DirEntry]:
    """Yield a folder's non-hidden entries, or nothing if the folder does not exist."""
    try:
        entries = os.scandir(folder)
    except (FileNotFoundError, NotADirectoryError):
        return
    with entries:
        yield from (
            entry for entry in entries if not entry.name.startswith(HIDDEN_PREFIXES)
        )


def list_nested_folders(spark: SparkSession, root: str) -> RDD[str]:
    """List the folders two levels below ``root``, sharding the top-level folders across tasks."""
    n_tasks = spark.sparkContext.defaultParallelism

    def list_shard(task_index: int) -> Iterator[str]:
        for name in os.listdir(root):
            if (
                not name.startswith(HIDDEN_PREFIXES)
                and zlib.crc32(os.fsencode(name)) % n_tasks == task_index
            ):
                yield from (
                    f"{name}/{entry.name}"
                    for entry in _entries(f"{root}/{name}")
                    if entry.is_dir()
                )

    return spark.sparkContext.parallelize(range(n_tasks), n_tasks).flatMap(list_shard)


def list_files(spark: SparkSession, folders_rdd: RDD[str], root: str) -> DataFrame:
    """Return the ``path`` of each non-empty file in the given folders under ``root``, about ``TASK_BYTES`` per task."""

    def list_file_sizes(folder: str) -> Iterator[tuple[str, int]]:
        for entry in _entries(f"{root}/{folder}"):
            if size := entry.stat().st_size:
                yield f"{folder}/{entry.name}", size

    files_rdd = folders_rdd.flatMap(list_file_sizes)
    n_tasks = max(
        spark.sparkContext.defaultParallelism, files_rdd.values().sum() // TASK_BYTES
    )
    return spark.createDataFrame(
        files_rdd.partitionBy(n_tasks), "path string, size bigint"
    ).select("path")


def read_files(
    files_df: DataFrame,
    root: str,
    parse: Callable[[bytes], pa.Table],
    schema: StructType,
) -> DataFrame:
    """Parse each ``path`` under ``root`` into rows of ``schema``, prepending the other columns of ``files_df``."""

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tables, n_bytes = [], 0
            for n_read, path in enumerate(batch["path"].to_pylist(), start=1):
                with pa.input_stream(f"{root}/{path}") as stream:
                    content = stream.read()
                tables.append(parse(content))
                n_bytes += len(content)
                if n_bytes >= BATCH_BYTES or n_read == len(batch):
                    file_indices = np.repeat(
                        np.arange(n_read - len(tables), n_read), list(map(len, tables))
                    )
                    passthrough = batch.drop_columns("path").take(file_indices)
                    parsed = pa.concat_tables(tables).combine_chunks()
                    names = passthrough.schema.names + schema.names
                    yield from pa.table(
                        passthrough.columns + parsed.columns, names=names
                    ).to_batches()
                    tables, n_bytes = [], 0

    return files_df.mapInArrow(
        read_partition,
        StructType([*files_df.drop("path").schema, *schema]).toNullable(),
    )
