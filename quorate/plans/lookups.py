"""Cache parsed bill responses and measure pages in a store so that each load parses only new fetches.

A fetch is identified by its id, timestamp and content hash. Each has at least one stored row, even if parsing
returned nothing, so one table tracks both what was processed and the parsed output. Rows are deleted when their fetch
changes or is removed from the archive, so the lookups always match a full parse of the archive.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from quorate.operators.constraints import filter_valid, count_keys_by_side
from quorate.operators.skew import join_sized
from quorate.plans.build import referred_measures
from quorate.schemas import BILL_RESPONSES, MEASURE_PAGES, TIME, TableSpec
from quorate.session import materialize, run_concurrently, working_tables
from quorate.sources import bills, measure_pages
from quorate.sources.archive import Archive
from quorate.storage.parts import RangePartitionedTable
from quorate.storage.store import Store

Parser = Callable[[DataFrame], DataFrame]


def _parse_sources(responses: DataFrame) -> DataFrame:
    return filter_valid(bills.parse_responses(responses)).select(
        "response_id", *bills.SOURCES_SCHEMA.names
    )


def _parse_committees(pages: DataFrame) -> DataFrame:
    return measure_pages.parse_measure_pages(pages).select(
        "page_id", "measure_id", "committees"
    )


def _sync_lookup_table(
    table: RangePartitionedTable, fetches: DataFrame, parser: Parser
) -> None:
    """Sync a lookup table with ``fetches``, running ``parser`` only on new or changed fetches."""
    id_column = table.spec.columns[0]
    key_columns = [id_column, "fetched_at", "digest"]
    hashed_fetches = fetches.withColumn("digest", xxhash64(*fetches.columns))
    with working_tables(table.spark) as materialize_temp:
        key_counts = count_keys_by_side(
            key_columns, n_known=table.read(), n_listed=hashed_fetches
        )
        changed_keys = materialize_temp(
            key_counts.filter("n_known = 0 OR n_listed = 0")
        )
        new_keys, removed_keys = (
            changed_keys.filter(col(side) == 0).select(*key_columns)
            for side in ("n_known", "n_listed")
        )
        (min_fetched_at,) = new_keys.agg(F.min("fetched_at").cast("string")).first()
        if min_fetched_at is None:
            table.edit(removed=removed_keys)
            return
        if table.folders():
            recent_fetches = fetches.filter(
                col("fetched_at") >= lit(min_fetched_at).cast(TIME)
            )
            fetches = join_sized(
                recent_fetches, new_keys.select(id_column), [id_column], "left_semi"
            )
        table.edit(
            removed=removed_keys,
            added=materialize_temp(
                join_sized(
                    new_keys, materialize_temp(parser(fetches)), [id_column], "left"
                )
            ),
        )


def update_lookups(store: Store, archive: Archive) -> None:
    """Parse an archive's new fetches into a store. Input tables with an unchanged file fingerprint are not read."""

    def update_lookup(
        spec: TableSpec, table: RangePartitionedTable, parser: Parser
    ) -> None:
        # Fingerprint the files before listing them for reading, so a later run picks up any that arrive in between.
        if (fingerprint := archive.fingerprint(spec)) != store.lookups.get(spec.name):
            previous_folders = table.folders()
            _sync_lookup_table(table, archive.documents(spec), parser)
            # Files that were only copied or rewritten contain no new data and must not trigger a write.
            if table.folders() != previous_folders:
                store.lookups.set(spec.name, fingerprint)

    with store.lookups.transaction():
        run_concurrently(
            store.spark,
            partial(
                update_lookup, BILL_RESPONSES, store.parsed_responses, _parse_sources
            ),
            partial(
                update_lookup, MEASURE_PAGES, store.parsed_pages, _parse_committees
            ),
        )


def refresh_referrals(store: Store, archive: Archive) -> DataFrame:
    """Return ``referred_measures`` for an archive's responses and pages, parsing only the new ones."""
    update_lookups(store, archive)
    sources = (
        store.parsed_responses.read()
        .dropna(subset="measure_id")
        .select(*bills.SOURCES_SCHEMA.names)
        .distinct()
    )
    pages = measure_pages.get_latest_pages(
        store.parsed_pages.read().dropna(subset="measure_id")
    )
    return materialize(referred_measures(sources, pages), "referred-measures")
