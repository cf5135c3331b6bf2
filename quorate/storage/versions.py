"""Replace data atomically by writing a new version alongside the old one and then publishing a small commit file.

Rows are written once, to a subfolder not yet visible to readers. The highest-numbered ``_published-N.json`` commit file
identifies the current version and is created by an atomic rename. A crash at any step leaves either the old or the new
version readable, and in-flight reads of the old version can finish. Only one writer may run at a time.
"""

from __future__ import annotations

import json
import re
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession

from quorate import filesystem

COMMIT_FILE_PATTERN = re.compile(r"_published-([0-9]+)\.json")
VERSION_PATTERN = re.compile(r"v[0-9]+-[0-9a-f]+")


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer committed a version while this one was being prepared."""


def version_prefix(version: int) -> str:
    """Return a version's folder name prefix, zero-padded so that names sort in version order."""
    return f"v{version:07d}"


def generate_version_name(version: int) -> str:
    """Generate a unique folder name for a version, so that retries do not collide with failed attempts."""
    return f"{version_prefix(version)}-{uuid.uuid4().hex[:12]}"


class VersionPointer:
    """Tracks a folder's current version through its commit files."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._last_read: tuple[int, dict] = 0, {}

    def _path(self, version: int) -> str:
        return f"{self.folder}/_published-{version}.json"

    def latest(self) -> tuple[int, dict]:
        """Return the latest version number and its commit metadata, or ``(0, {})`` before the first commit."""
        matches = map(
            COMMIT_FILE_PATTERN.fullmatch, filesystem.children(self.spark, self.folder)
        )
        if not (
            version := max((int(match[1]) for match in matches if match), default=0)
        ):
            return 0, {}
        if version != self._last_read[0]:
            self._last_read = version, json.loads(
                filesystem.read_text_file(self.spark, self._path(version))
            )
        return self._last_read

    def at(self, version: int) -> tuple[int, dict]:
        """Return the given version number and its commit metadata, in the same form as ``latest``."""
        if not 0 <= version <= (latest := self.latest()[0]):
            raise ValueError(
                f"{self.folder} has no version {version}; its latest is {latest}."
            )
        return version, (
            json.loads(filesystem.read_text_file(self.spark, self._path(version)))
            if version
            else {}
        )

    def publish(self, version: int, commit: dict) -> None:
        temp_path = f"{self.folder}/_{generate_version_name(version)}"
        filesystem.write_text_file(self.spark, temp_path, json.dumps(commit))
        if filesystem.exists(self.spark, self._path(version)):
            raise ConcurrentWriteError(
                f"{self.folder} was changed by another job; run this one again."
            )
        filesystem.rename(self.spark, temp_path, self._path(version))


class Manifest:
    """Named entries that are committed together, such as the folder lists of several tables.

    ``after_transaction`` is called after every successful transaction, even one that changed nothing, so that it can
    catch up if a crash prevented an earlier call.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        after_transaction: Callable[[], None] = lambda: None,
    ):
        self.spark = spark
        self.folder = folder
        self._pointer = VersionPointer(spark, folder)
        self._after_transaction = after_transaction
        self._lock = threading.RLock()
        self._n_open, self._has_failed = 0, False
        self._number = 0
        self._published = {}
        self._draft = {}
        self._pinned: tuple[int, dict] | None = None

    def pin(self, version: int | None = None) -> None:
        """Pin reads to ``version`` (the latest by default), ignoring later commits. Intended for readers."""
        self._pinned = (
            self._pointer.latest() if version is None else self._pointer.at(version)
        )

    def _current(self) -> tuple[int, dict]:
        with self._lock:
            return (
                (self._number, self._draft)
                if self._n_open
                else self._pinned or self._pointer.latest()
            )

    @property
    def next_number(self) -> int:
        return self._current()[0] + 1

    def get(self, name: str, default: Any = None) -> Any:
        return self._current()[1].get(name, default)

    def set(self, name: str, value: Any) -> None:
        with self.transaction():
            self._draft[name] = value

    @contextmanager
    def transaction(self) -> Iterator[None]:
        """Commit all entries set within the block on exit, or none of them if it fails.

        Uncommitted changes are visible only to this instance. Nested or concurrent blocks share one transaction.
        """
        with self._lock:
            if not self._n_open:
                self._number, self._published = self._pointer.latest()
                self._draft, self._has_failed = dict(self._published), False
            self._n_open += 1
        try:
            yield
        except BaseException:
            self._has_failed = True
            raise
        finally:
            with self._lock:
                self._n_open -= 1
                if not self._n_open and not self._has_failed:
                    if self._draft != self._published:
                        self._pointer.publish(self._number + 1, self._draft)
                    self._after_transaction()
