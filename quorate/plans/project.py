"""End-to-end pipeline that builds the tables, the view and three reports from archived pages and documents."""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from quorate import filesystem, schemas
from quorate.functions.votes import FOCUS_PARTY
from quorate.plans import build, ingest, load, upkeep
from quorate.plans.name_repair import corrected_build
from quorate.plans.stored_view import REPORTS, read_report, union_reports
from quorate.session import materialize, run_concurrently
from quorate.sources.archive import Archive
from quorate.storage.csv_files import export_csv
from quorate.storage.sitting_folders import SittingFolders
from quorate.storage.snapshots import read_snapshot, save_snapshot
from quorate.storage.store import Store

INPUT_TABLES = (
    schemas.INDEX_PAGES,
    schemas.SITTING_DOCS,
    schemas.BILL_RESPONSES,
    schemas.MEASURE_PAGES,
    schemas.NAME_ALIASES,
    schemas.ROSTER,
)


@dataclass(frozen=True)
class Pipeline:
    """A five-stage pipeline whose stages exchange data only through ``output``.

    Each completed stage writes a checkpoint of its settings and input fingerprint, and is skipped while these match.
    A restart therefore resumes where it stopped, and changing the focus party reruns only the last two stages.
    """

    archive: Archive
    output: str
    term: int = build.DEFAULT_TERM
    party: str = FOCUS_PARTY
    strict: bool = False

    def run(self) -> DataFrame:
        """Run the pending stages and return the union of the three reports."""
        inputs = {
            "input": self.archive.fingerprint(*INPUT_TABLES),
            "strict": self.strict,
        }
        self._stage("ingest", self._ingest, **inputs)
        self._stage("tables", self._load_tables, **inputs, term=self.term)
        self._stage(
            "view", partial(upkeep.rebuild_view, self.store), **inputs, term=self.term
        )
        self._stage(
            "reports", self._write_reports, **inputs, term=self.term, party=self.party
        )
        self._stage("export", self._export, **inputs, term=self.term, party=self.party)
        return union_reports(self.archive.spark, self.output)

    @property
    def store(self) -> Store:
        return Store(self.archive.spark, self.output)

    def _stage(
        self, name: str, run_stage: Callable[[], None], **settings: object
    ) -> None:
        spark = self.archive.spark
        path = f"{self.output}/stages/{name}.json"
        checkpoint = json.dumps(settings)
        if filesystem.read_text_file(spark, path) != checkpoint:
            filesystem.write_text_file(spark, path, json.dumps("started"))
            run_stage()
            filesystem.write_text_file(spark, path, checkpoint)

    def _ingest(self) -> None:
        archive = self.archive
        output = self.output
        strict = self.strict
        _, sources, pages = run_concurrently(
            archive.spark,
            lambda: ingest.ingest_sittings(
                archive.index_pages, archive.sitting_docs, output, strict=strict
            ),
            lambda: build.resolve_bill_sources(
                archive.bill_responses, output, strict=strict
            ),
            lambda: build.read_current_pages(
                archive.measure_pages, output, strict=strict
            ),
        )
        save_snapshot(
            build.referred_measures(sources, pages), output, "referred_measures"
        )

    def _load_tables(self) -> None:
        spark, store = self.archive.spark, self.store
        lines = materialize(SittingFolders(spark, self.output).read(), "gathered-lines")
        referrals = read_snapshot(spark, self.output, "referred_measures")
        table_build = corrected_build(
            store, build.Build(lines, referrals, self.archive.name_aliases)
        )
        with store.transaction():
            build.write_build(table_build, store, self.term, strict=self.strict)
            store.roster.replace(self.archive.roster)
        violations = load.key_violations(store.ballots.read(), store.results.read())
        save_snapshot(violations, f"{self.output}/reports", "key_violations")

    def _write_reports(self) -> None:
        upkeep.refresh_reports(self.store, self.party)

    def _export(self) -> None:
        exports = {table.spec.name: table.read() for table in self.store.tables}
        exports |= {
            name: read_report(self.archive.spark, self.output, name) for name in REPORTS
        }
        export_dir = f"{self.output}/export"
        run_concurrently(
            self.archive.spark,
            *(
                partial(export_csv, df, export_dir, name)
                for name, df in exports.items()
            ),
        )
