"""Spark session setup and helpers for materializing intermediate results in shared scratch space."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from quorate import filesystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"
PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

# These settings do not affect results; they improve performance and keep streaming state off the heap.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One job generates more classes than the default cache of 100, so loops and micro-batches would recompile them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # No session adds its own classes, and looking them up slows every compilation.
    "spark.sql.artifact.isolation.enabled": "false",
}
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
RECOMMENDED_SETTINGS = {
    **STATE_ON_DISK,
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A megabyte of Parquet holds almost a million ballots, so even small files are worth splitting.
    "spark.sql.files.openCostInBytes": "256k",
}
FREE_SHUFFLE_FILES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}

StoreStep = Callable[[DataFrame], DataFrame]


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, unless overridden by ``settings`` or spark-submit."""
    builder = SparkSession.builder.appName("quorate").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for name, value in RECOMMENDED_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get(PARTITIONS_SETTING))


@contextmanager
def changed_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, str(value))
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory from ``spark.checkpoint.dir`` or the SparkContext.

    In local mode, fall back to a temporary directory if none is configured.
    """
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="quorate-"))
    return spark.sparkContext.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/quorate/{label}-{uuid.uuid4().hex}"


def single_row_df(spark: SparkSession, *values: Column) -> DataFrame:
    return spark.range(1, numPartitions=1).select(*values)


def empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so joins with it can be eliminated."""
    nulls = (lit(None).cast(field.dataType).alias(field.name) for field in schema)
    return single_row_df(spark, *nulls).filter(lit(False))


def unique_column_name(base_name: str, *frames: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in ``frames``."""
    existing_names = {name.lower() for frame in frames for name in frame.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def _written(frame: DataFrame, folder: str) -> DataFrame:
    frame.write.parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)


def materialize(frame: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to a scratch Parquet table and read it back, so it is computed only once.

    The table survives executor loss, allows column pruning for each downstream reader, and gives the
    optimizer accurate size statistics.
    """
    return _written(frame, new_scratch_path(frame.sparkSession, label))


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[StoreStep]:
    """Yield a function that materializes intermediate results to temporary tables, which are deleted on exit."""
    with filesystem.staging_folder(
        spark, f"{get_checkpoint_dir(spark)}/quorate"
    ) as folder:
        yield lambda frame: _written(frame, f"{folder}/{uuid.uuid4().hex}")


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently, so small jobs can use cores left idle by large ones."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
