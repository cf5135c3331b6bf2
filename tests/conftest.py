"""Shared fixtures: one local Spark session for all tests, and the datasets under TEST_DATA_DIR."""

import os
import re
from collections import Counter
from contextlib import contextmanager
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from quorate.session import CHECKPOINT_SETTING, build_session, changed_settings
from tests.archives import write_archive, write_edge_case_archive


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "4g",
        # Thousands of tiny jobs don't benefit from the optimizing JIT compiler, and Hadoop spawns a process per file.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC "
            "-Djdk.lang.Process.launchMechanism=VFORK"
        ),
        # Every sort and aggregation zeroes a full memory page, and the default page size targets large tasks.
        "spark.buffer.pageSize": "512k",
        "spark.default.parallelism": "4",
        "spark.log.level": "OFF",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": "4",
        # Use a time zone with daylight saving time, since results must not depend on the session time zone.
        "spark.sql.session.timeZone": "America/Santiago",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        CHECKPOINT_SETTING: str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[*]", settings)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def small_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def settings(spark):
    return partial(changed_settings, spark)


@pytest.fixture
def stopped_at(monkeypatch):
    """Simulate a job interruption: patch a method to raise within a ``with`` block, and expect that error."""

    @contextmanager
    def inject_failure(target, method):
        def raise_interrupted(*args, **kwargs):
            raise InterruptedError("stopped by the test")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(target, method, raise_interrupted)
            yield

    return inject_failure


@pytest.fixture
def no_broadcast(settings):
    """Disable automatic broadcast joins, as on a cluster where no table is small enough to broadcast."""
    with settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def scans(spark, monkeypatch):
    """Count file scans in the plans collected or written within a ``with`` block, keyed by each path component."""

    @contextmanager
    def count_scans():
        counts, path_parts = Counter(), []

        def track_scans(action):
            def wrapper(source, *args, **kwargs):
                df = source._df if isinstance(source, DataFrameWriter) else source
                leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
                for leaf in map(leaves.apply, range(leaves.size())):
                    if leaf.nodeName() == "LogicalRelation":
                        path_parts.extend(
                            leaf.relation()
                            .location()
                            .rootPaths()
                            .head()
                            .toString()
                            .split("/")
                        )
                return action(source, *args, **kwargs)

            return wrapper

        with monkeypatch.context() as patch:
            for target, method in (type(spark.range(0)), "collect"), (
                DataFrameWriter,
                "parquet",
            ):
                patch.setattr(target, method, track_scans(getattr(target, method)))
            yield counts
        counts.update(re.sub("-[0-9a-f]{32}$", "", name) for name in path_parts)

    return count_scans


@pytest.fixture(scope="session")
def awkward_dir(tiny_dir, tmp_path_factory):
    return write_edge_case_archive(tiny_dir, tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_archive(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def archive_of(tmp_path):
    """Return a factory that creates an input directory from hand-written rows."""
    return partial(write_archive, tmp_path / "input")
