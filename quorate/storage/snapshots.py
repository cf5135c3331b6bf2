"""Versioned snapshots of outputs that are fully rewritten on every run."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from quorate import filesystem
from quorate.operators.constraints import require_no_rejects
from quorate.operators.skew import join_sized
from quorate.session import run_concurrently
from quorate.storage.versions import (
    VERSION_PATTERN,
    VersionPointer,
    generate_version_name,
    version_prefix,
)


def get_current_folder(spark: SparkSession, path: str) -> str | None:
    """Return the current data folder of a snapshot or export, or None if nothing has been published."""
    _, commit = VersionPointer(spark, path).latest()
    return f"{path}/{commit['folder']}" if commit else None


def retired_folders(spark: SparkSession, path: str) -> list[str]:
    """List the folders of a snapshot's older versions, including those left by failed writes."""
    current = version_prefix(VersionPointer(spark, path).latest()[0])
    return [
        f"{path}/{name}"
        for name in filesystem.children(spark, path)
        if VERSION_PATTERN.fullmatch(name) and name < current
    ]


def publish_version(
    spark: SparkSession, path: str, write: Callable[[str], None]
) -> str:
    """Call ``write`` on a new subfolder of ``path``, commit it as the current version, and return its path."""
    if not all(
        VERSION_PATTERN.fullmatch(name) or name[0] in "._"
        for name in filesystem.children(spark, path)
    ):
        raise FileExistsError(
            f"{path} holds something that is no version of a result; choose another output folder."
        )
    pointer = VersionPointer(spark, path)
    version = pointer.latest()[0] + 1
    name = generate_version_name(version)
    write(f"{path}/{name}")
    pointer.publish(version, {"folder": name})
    return f"{path}/{name}"


def save_snapshot(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``rows`` as Parquet under ``folder/name``, replacing the previous snapshot, and read them back."""
    spark = rows.sparkSession
    return spark.read.schema(rows.schema).parquet(
        publish_version(spark, f"{folder}/{name}", rows.write.parquet)
    )


def read_snapshot(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the current version of a snapshot."""
    if (current_folder := get_current_folder(spark, f"{folder}/{name}")) is None:
        raise FileNotFoundError(f"Nothing has been published in {folder}/{name}.")
    return spark.read.parquet(current_folder)


def quarantine(
    rejects_df: DataFrame,
    folder: str,
    name: str,
    *,
    strict: bool = False,
    examined: DataFrame | None = None,
) -> DataFrame:
    """Save rejected rows and their ``reason`` to ``quarantine/<name>``. If ``strict``, raise when there are any.

    An incremental job passes the keys it processed as ``examined``, so that previously rejected rows with other keys
    are retained.
    """
    spark = rejects_df.sparkSession
    all_rejects_df = rejects_df
    if examined is not None and (
        current_folder := get_current_folder(spark, f"{folder}/quarantine/{name}")
    ):
        previous_df = spark.read.schema(rejects_df.schema).parquet(current_folder)
        all_rejects_df = rejects_df.unionByName(
            join_sized(previous_df, examined, examined.columns, "left_anti")
        )
    quarantined_df = save_snapshot(all_rejects_df, f"{folder}/quarantine", name)
    if strict:
        require_no_rejects(
            quarantined_df if all_rejects_df is rejects_df else rejects_df,
            f"rows, kept in {folder}/quarantine/{name}",
        )
    return quarantined_df


def write_with_quarantine(
    rejects_df: DataFrame,
    folder: str,
    name: str,
    *writes: Callable[[], object],
    strict: bool = False,
) -> None:
    """Quarantine rejected rows concurrently with ``writes``. If ``strict``, quarantine first and fail on any reject."""
    if strict:
        quarantine(rejects_df, folder, name, strict=True)
    else:
        writes = (*writes, lambda: quarantine(rejects_df, folder, name))
    run_concurrently(rejects_df.sparkSession, *writes)
