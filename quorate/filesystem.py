"""File and path utilities backed by the Hadoop FileSystem that Spark resolves for each path."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession

# Markers left by a completed or interrupted write of a table or model.
WRITE_MARKS = ("_SUCCESS", "_temporary", "metadata/_SUCCESS", "metadata/_temporary")
# On local disk, Hadoop writes a hidden checksum file per file, which doubles the file count and prevents edits.
NO_CHECKSUM_FILES = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def get_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified URI that resolves the same way on every node."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toString()


def get_absolute_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, including its scheme, without URI escaping."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def mounted_path(spark: SparkSession, path: str) -> str | None:
    """Return the local OS path, or None if the path is not on the local file system."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def children(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's immediate children, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def has_children(spark: SparkSession, folder: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    return fs.exists(hadoop_path) and fs.listStatusIterator(hadoop_path).hasNext()


def list_committed_subdirs(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the subdirectories that contain a ``_SUCCESS`` marker."""
    fs, marker_glob = _get_filesystem_and_path(spark, f"{folder}/*/_SUCCESS")
    return sorted(
        status.getPath().getParent().getName()
        for status in fs.globStatus(marker_glob) or []
    )


def validate_overwrite_path(spark: SparkSession, folder: str) -> str:
    """Return ``folder`` after checking that it is safe to overwrite: missing, empty or marked as Spark output."""
    if has_children(spark, folder) and not any(
        exists(spark, f"{folder}/{marker}") for marker in WRITE_MARKS
    ):
        raise FileExistsError(
            f"{folder} holds something that no earlier run wrote; choose another output folder."
        )
    return folder


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.rename(hadoop_path, _get_filesystem_and_path(spark, new_path)[1]):
        raise OSError(f"{path} could not be renamed to {new_path}.")


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file if it does not already exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(text.encode())


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small text file, or None if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


@contextmanager
def staging_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a unique staging directory and delete it on success. It is kept if the block raises."""
    staging_dir = f"{parent}/{uuid.uuid4().hex}"
    fs, hadoop_path = _get_filesystem_and_path(spark, staging_dir)
    fs.mkdirs(hadoop_path)
    yield staging_dir
    fs.delete(hadoop_path, True)
