"""Read input tables from a directory with one ``NAME.parquet`` path per table, or a store's four tables."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, xxhash64

from quorate import filesystem, schemas
from quorate.operators.skew import repartition_if_small
from quorate.schemas import TableSpec
from quorate.storage.store import Store

HTTP_OK = 200
ROW_GROUP_BYTES = 128 * 1024 * 1024
# Upper bound on the raw text shuffled solely to increase parallelism, regardless of core count.
MAX_REPARTITION_BYTES = 8 * ROW_GROUP_BYTES


def is_ok_response() -> Column:
    """Check whether an archived response has status 200. A timeout has a null status and counts as a failure."""
    return col("status").eqNullSafe(HTTP_OK)


class Archive:
    """Reads each input table with its declared schema."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def _path(self, spec: TableSpec) -> str:
        return f"{self.folder}/{spec.name}.parquet"

    @cached_property
    def store(self) -> Store | None:
        """The store whose root or ``tables`` directory is ``folder``; None if absent or a plain roster table exists.

        The manifest is pinned on first access, so all reads see the same snapshot even if a load commits between them.
        """
        store = Store(self.spark, str(self.folder).rstrip("/").removesuffix("/tables"))
        store.manifest.pin()
        return (
            store
            if store.exists()
            and not filesystem.exists(self.spark, self._path(schemas.ROSTER))
            else None
        )

    def table(self, spec: TableSpec) -> DataFrame:
        if spec in schemas.STORED_TABLES and self.store:
            return self.store.table(spec).read()
        return (
            self.spark.read.schema(spec.schema)
            .parquet(self._path(spec))
            .select(*spec.columns)
        )

    def fingerprint(self, *specs: TableSpec) -> str:
        """Hash the paths, sizes and modification times of the given tables' files without reading their contents."""
        files = self.spark.read.format("binaryFile").load(
            list(map(self._path, specs)), recursiveFileLookup=True
        )
        return str(
            files.agg(bit_xor(xxhash64("path", "length", "modificationTime"))).first()[
                0
            ]
        )

    def documents(self, spec: TableSpec) -> DataFrame:
        """Read a table that is expensive to parse, repartitioning it if too few row groups could leave cores idle."""
        bytes_per_core = min(
            ROW_GROUP_BYTES,
            MAX_REPARTITION_BYTES // self.spark.sparkContext.defaultParallelism,
        )
        return repartition_if_small(self.table(spec), spec.key, bytes_per_core)

    @property
    def chambers(self) -> DataFrame:
        return self.table(schemas.CHAMBERS)

    @property
    def name_aliases(self) -> DataFrame:
        return self.table(schemas.NAME_ALIASES)

    @property
    def index_pages(self) -> DataFrame:
        return self.documents(schemas.INDEX_PAGES)

    @property
    def sitting_docs(self) -> DataFrame:
        return self.documents(schemas.SITTING_DOCS)

    @property
    def bill_responses(self) -> DataFrame:
        return self.documents(schemas.BILL_RESPONSES)

    @property
    def measure_pages(self) -> DataFrame:
        return self.documents(schemas.MEASURE_PAGES)

    @property
    def ballot_files(self) -> DataFrame:
        return self.table(schemas.BALLOT_FILES)

    @property
    def staged_ballots(self) -> DataFrame:
        return self.table(schemas.STAGED_BALLOTS)

    @property
    def roster(self) -> DataFrame:
        return self.table(schemas.ROSTER)

    @property
    def measures(self) -> DataFrame:
        return self.table(schemas.MEASURES)

    @property
    def ballots(self) -> DataFrame:
        return self.table(schemas.BALLOTS)

    @property
    def results(self) -> DataFrame:
        return self.table(schemas.RESULTS)

    @property
    def tenures(self) -> DataFrame:
        return self.table(schemas.TENURES)
