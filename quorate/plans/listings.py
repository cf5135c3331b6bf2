"""Sitting listings from the chambers' index pages, persisted across runs so that each page is parsed only once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from quorate.operators.constraints import filter_valid, filter_rejected
from quorate.operators.skew import join_sized
from quorate.schemas import BIGINT, DATE, INT, TEXT, TIME, columns
from quorate.session import materialize, run_concurrently
from quorate.sources import index_pages
from quorate.sources.worklists import get_first_listings
from quorate.storage.batches import BATCH_COLUMN, BatchTable
from quorate.storage.snapshots import quarantine
from quorate.storage.versions import VersionPointer

PAGE_SCHEMA = columns(page_id=BIGINT, fetched_at=TIME)
LISTING_SCHEMA = columns(
    chamber_id=BIGINT,
    sitting_date=DATE,
    fetched_at=TIME,
    page_id=BIGINT,
    row_no=INT,
    href=TEXT,
)


class Listings:
    """Incremental state in ``<output>/listings``: the pages parsed by each update and the first listings they added.

    Later pages repeat the entries of earlier ones. These are deduplicated, so the table grows with the number of
    sittings rather than fetches. Pages are keyed by id and fetch time and are assumed to be immutable.
    """

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.output = output
        self._pointer = VersionPointer(spark, f"{output}/listings")
        self._pages = BatchTable(spark, f"{output}/listings/pages", PAGE_SCHEMA)
        self._entries = BatchTable(spark, f"{output}/listings/entries", LISTING_SCHEMA)

    def _updates(self) -> range:
        return range(1, self._pointer.latest()[0] + 1)

    def read(self) -> DataFrame:
        """Return the first listing of every sitting, plus any that a late-arriving older page has superseded."""
        return self._entries.read(self._updates())

    def _unparsed(self, pages: DataFrame) -> DataFrame | None:
        """Return the pages not yet parsed, or None if there are none. Finding them does not read any markup."""
        if not (updates := self._updates()):
            return pages
        key = PAGE_SCHEMA.names
        new_keys = materialize(
            join_sized(pages[key], self._pages.read(updates)[key], key, "left_anti"),
            "new-pages",
        )
        (min_fetched_at,) = new_keys.agg(F.min("fetched_at").cast("string")).first()
        if min_fetched_at is None:
            return None
        return join_sized(
            pages.filter(col("fetched_at") >= lit(min_fetched_at).cast(TIME)),
            new_keys,
            key,
            "left_semi",
        )

    def update(self, pages: DataFrame, *, strict: bool = False) -> DataFrame:
        """Parse any new ``pages``, quarantine failed fetches and invalid rows, and return all listings.

        The update is committed only after all writes succeed, so the next run retries it after an interruption
        or a strict-mode failure.
        """
        if (pages := self._unparsed(pages)) is None:
            return self.read()
        batch_no = len(self._updates()) + 1
        page_keys = pages[PAGE_SCHEMA.names]

        def quarantine_rejects(rejects: DataFrame, name: str) -> None:
            quarantine(rejects, self.output, name, strict=strict, examined=page_keys)

        parsed_rows, *_ = run_concurrently(
            self.spark,
            lambda: materialize(index_pages.index_rows(pages), "index-rows"),
            lambda: quarantine_rejects(
                index_pages.get_failed_fetches(pages), "index_pages"
            ),
            lambda: self._pages.write(page_keys.hint("rebalance"), batch_no),
        )
        listings = self.read().union(
            filter_valid(parsed_rows).select(*LISTING_SCHEMA.names, lit(batch_no))
        )
        run_concurrently(
            self.spark,
            lambda: self._entries.write(
                get_first_listings(listings).filter(col(BATCH_COLUMN) == batch_no),
                batch_no,
            ),
            lambda: quarantine_rejects(filter_rejected(parsed_rows), "index_rows"),
        )
        self._pointer.publish(batch_no, {"updates": batch_no})
        return self.read()
