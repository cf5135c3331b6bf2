"""Test job outputs, idempotent reruns and recovery from interruptions."""

import csv
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import spark_partition_id

from quorate import filesystem
from quorate.operators.constraints import DataValidationError
from quorate.plans import ingest
from quorate.plans.project import REPORTS, Pipeline
from quorate.plans.stored_view import IncrementalView
from quorate.schemas import BALLOTS, MEASURES, RESULTS, ROSTER, STORED_TABLES
from quorate.sources.archive import Archive
from quorate.storage import sitting_folders
from quorate.storage.batches import BatchTable
from quorate.storage.snapshots import read_snapshot
from quorate.storage.store import Store
from tests.comparison import (
    assert_matches_sql,
    get_file_mtimes,
    sort_rows,
    collect_sorted,
)
from tests.samples import (
    MAY_3,
    at,
    make_bill,
    make_index_page,
    make_index_row,
    make_measure_page,
    make_referral,
    make_response,
    result,
    make_sheet,
)

MAY_4 = date(2021, 5, 4)
MAY_5 = date(2021, 5, 5)
JUNE_1 = date(2021, 6, 1)


@pytest.fixture
def archive(spark, archive_of):
    """Build an archive where May 3 is later withdrawn, May 4 has only an invalid sheet, and May 5 is listed late."""
    initial_rows = [
        make_index_row(),
        make_index_row("4 de mayo de 2021"),
        make_index_row("31 de febrero de 2021"),
    ]
    data_dir = archive_of(
        index_pages=[
            (1, 1, "url", at(1), 200, make_index_page(*initial_rows)),
            (2, 1, "url", at(2), None, None),
            (
                3,
                1,
                "url",
                at(99),
                200,
                make_index_page(make_index_row(), make_index_row("5 de mayo de 2021")),
            ),
        ],
        sitting_docs=[
            (1, 1, MAY_3, at(1), make_sheet(), None),
            (2, 1, MAY_3, at(2), "", None),
            (3, 1, MAY_4, at(1), make_sheet(measure="Moción"), None),
            (4, 1, MAY_5, at(1), make_sheet(ballots=["Ortis, Omar  Ausente"]), None),
        ],
        bill_responses=[(1, 1, at(), 200, make_response(make_bill("PS 42", 7), None))],
        measure_pages=[
            (1, 7, at(), 200, make_measure_page(make_referral("Comisión de Salud")))
        ],
        name_aliases=[(1, "Ortis, Omar", "Ortiz, Omar")],
        roster=[(1, "Acosta, Ana", "MVC", 0), (1, "Ortiz, Omar", "AZR", 1)],
    )
    return Archive(spark, data_dir)


@pytest.fixture
def store(spark, output):
    return Store(spark, output)


def read_quarantine_reasons(spark, output, name):
    return [
        reason
        for (reason,) in collect_sorted(
            read_snapshot(spark, output, f"quarantine/{name}"), "reason"
        )
    ]


def test_ingest_quarantines_invalid_input_and_is_idempotent(spark, archive, output):
    with pytest.raises(DataValidationError, match="http_status"):
        ingest.ingest_sittings(
            archive.index_pages, archive.sitting_docs, output, strict=True
        )
    assert not get_file_mtimes(output, "*.csv")

    for _ in range(2):
        folders = ingest.ingest_sittings(
            archive.index_pages, archive.sitting_docs, output
        )
    assert collect_sorted(folders.read(), "sitting_date", "vote_date") == [
        (MAY_3, MAY_3),
        (MAY_3, MAY_3),
        (MAY_5, MAY_3),
    ]
    reasons = [
        read_quarantine_reasons(spark, output, name)
        for name in ("index_pages", "index_rows", "sheets")
    ]
    assert reasons == [["http_status"], ["sitting_date"], ["measure_type"]]
    (path,) = get_file_mtimes(f"{output}/sittings/chamber_id=1/sitting_date=2021-05-05")
    assert [row["member"] for row in csv.DictReader(path.read_text().splitlines())] == [
        "Ortis, Omar"
    ]


def test_withdrawn_edition_clears_only_its_own_partition(archive, output):
    documents = archive.sitting_docs
    ingest.write_editions(ingest.get_first_editions(documents), documents, output)
    original_mtimes = get_file_mtimes(
        f"{output}/sittings/chamber_id=1/sitting_date=2021-05-05"
    )
    assert collect_sorted(
        ingest.apply_corrections(documents, output).read(), "doc_id"
    ) == [(4,)]
    assert (
        get_file_mtimes(f"{output}/sittings/chamber_id=1/sitting_date=2021-05-05")
        == original_mtimes
    )


def test_resume_reprocesses_uncommitted_sittings_and_skips_completed_ones(
    spark, archive, output, stopped_at
):
    initial_pages = archive.index_pages.filter("page_id = 1")
    with stopped_at(BatchTable, "write"):
        ingest.resume_ingest(initial_pages, archive.sitting_docs, output)
    ingest.resume_ingest(initial_pages, archive.sitting_docs, output)
    first_run_mtimes = get_file_mtimes(f"{output}/sittings")
    ingest.resume_ingest(archive.index_pages, archive.sitting_docs, output)
    second_run_mtimes = get_file_mtimes(f"{output}/sittings")
    ingest.resume_ingest(archive.index_pages, archive.sitting_docs, output)

    assert first_run_mtimes.items() < second_run_mtimes.items()
    assert get_file_mtimes(f"{output}/sittings") == second_run_mtimes
    progress = collect_sorted(
        ingest.get_ingest_progress(spark, output),
        "sitting_date",
        "doc_id",
        "run_no",
        "n_ballots",
    )
    assert progress == [(MAY_3, 1, 1, 2), (MAY_4, 3, 1, 0), (MAY_5, 4, 2, 1)]


def test_pipeline_resumes_after_last_completed_stage(
    spark, archive, output, stopped_at
):
    with stopped_at(Pipeline, "_write_reports"):
        Pipeline(archive, output).run()
    mtimes_before_resume = get_file_mtimes(output)
    assert collect_sorted(Pipeline(archive, output).run()) == [
        ("absence_ranking", 1, "Acosta, Ana", "MVC", 0),
        ("absence_ranking", 1, "Ortiz, Omar", "AZR", 1),
        ("committee_affinity", 1, "Salud", "AZR", 0),
        ("member_affinity", 1, "Ortiz, Omar", "AZR", 0),
    ]
    assert Pipeline(archive, output, party="AZR").run().count() == 2
    assert mtimes_before_resume.items() < get_file_mtimes(output).items()
    exported = {path.name for path in Path(output, "export").iterdir()}
    assert exported == {*REPORTS, *(spec.name for spec in STORED_TABLES)}
    violations = read_snapshot(spark, output, "reports/key_violations")
    assert collect_sorted(violations, "key_text", "n_incoming") == [("Ortiz, Omar", 2)]
    assert read_quarantine_reasons(spark, output, "bill_responses") == ["null_node"]


def test_incremental_view_refresh_matches_full_rebuild(
    spark, awkward_dir, output, stopped_at
):
    tables = Archive(spark, awkward_dir)
    view = IncrementalView(spark, output)
    full_inputs = tables.ballots, tables.roster, tables.measures, tables.results
    initial_ballots = tables.ballots.filter("loaded_at < '2024'")
    initial_results = tables.results.filter("loaded_at < '2023'")
    view.refresh(initial_ballots, tables.roster, tables.measures, initial_results)
    original_mtimes = get_file_mtimes(output)
    with stopped_at(view.progress, "write"):
        view.refresh(*full_inputs)
    for _ in range(2):
        view.refresh(*full_inputs)
    assert original_mtimes.items() < get_file_mtimes(output).items()
    assert_matches_sql(view.read().drop("refresh_no"), "votes_view", awkward_dir)


@pytest.fixture
def no_folder_commits(monkeypatch):
    """Fail if sittings use Spark's writer, whose commit moves partition directories serially on the driver."""
    monkeypatch.delattr(sitting_folders.SittingFolders, "_write")


def test_many_sittings_are_written_in_place_and_read_by_few_tasks(
    spark, archive_of, output, settings, no_folder_commits
):
    rows = [(n, n % 200, MAY_3, at(n), make_sheet(), None) for n in range(250)]
    documents = Archive(spark, archive_of(sitting_docs=rows)).sitting_docs
    with settings({"spark.sql.files.openCostInBytes": "4m"}):
        ingest.write_editions(ingest.get_first_editions(documents), documents, output)
        ballots = ingest.apply_corrections(documents, output).read()
        assert collect_sorted(ballots.groupBy("doc_id").count()) == sort_rows(
            (n, 2) for n in range(50, 250)
        )
        assert ballots.select(spark_partition_id()).distinct().count() <= 4


def test_csv_output_matches_across_filesystems_when_sitting_shrinks(
    spark, archive_of, tmp_path, monkeypatch
):
    monkeypatch.setattr(sitting_folders, "PAGES_PER_FILE", 1)
    page = make_sheet(ballots=['Núñez, "Pepe"  A favor', "a\\b\rc  Ausente", '#  "'])
    rows = [
        (1, -1, MAY_3, at(1), "\f".join([page] * 3), None),
        (2, -1, MAY_3, at(2), page, None),
    ]
    documents = Archive(spark, archive_of(sitting_docs=rows)).sitting_docs

    def write_and_read(output):
        ingest.write_editions(ingest.get_first_editions(documents), documents, output)
        ballots = collect_sorted(ingest.apply_corrections(documents, output).read())
        return ballots, {
            line
            for path in get_file_mtimes(f"{output}/sittings")
            for line in path.read_bytes().split(b"\n")
        }

    local_result = write_and_read(str(tmp_path / "disk"))
    monkeypatch.setattr(filesystem, "mounted_path", lambda spark, path: None)
    assert len(local_result[0]) == 3 and local_result == write_and_read(
        str(tmp_path / "elsewhere")
    )


def test_pipeline_writes_sittings_in_place(
    archive, output, stopped_at, no_folder_commits
):
    with stopped_at(Pipeline, "_load_tables"):
        Pipeline(archive, output).run()
    assert collect_sorted(
        sitting_folders.SittingFolders(archive.spark, output).read(), "doc_id"
    ) == [(1,), (1,), (4,)]


def test_ingest_rerun_writes_same_files_in_place(archive, output, no_folder_commits):
    def run_ingest():
        ingest.ingest_sittings(archive.index_pages, archive.sitting_docs, output)
        return {
            path: path.read_bytes() for path in get_file_mtimes(f"{output}/sittings")
        }

    initial_files = run_ingest()
    header_only_path = Path(
        output, "sittings/chamber_id=1/sitting_date=2021-05-04/part-00000.csv"
    )
    assert len(initial_files) == 2 and run_ingest() == initial_files | {
        header_only_path: sitting_folders.HEADER.encode()
    }


def test_in_place_resume_supersedes_partial_files(
    spark, archive, output, no_folder_commits
):
    partition_dir = Path(output, "sittings/chamber_id=1/sitting_date=2021-05-03")
    partition_dir.mkdir(parents=True)
    # Simulate files truncated by an interrupted write.
    for name in (".draft", "part-00007-earlier.csv"):
        (partition_dir / name).write_text(f'{sitting_folders.HEADER}1,"Acos')
    ingest.resume_ingest(archive.index_pages, archive.sitting_docs, output)
    progress = collect_sorted(
        ingest.get_ingest_progress(spark, output), "sitting_date", "n_ballots"
    )
    assert progress == [(MAY_3, 2), (MAY_4, 0), (MAY_5, 1)]


def test_ingest_progress_reads_only_completed_partitions(spark, archive, output):
    ingest.resume_ingest(
        archive.index_pages.filter("page_id = 1"), archive.sitting_docs, output
    )
    partition_dir = Path(output, "sittings/chamber_id=2/sitting_date=2021-05-03")
    partition_dir.mkdir(parents=True)
    # Simulate a corrupt file that fails if read.
    (partition_dir / "part-00000.csv.gz").write_text("not compressed")
    for last_run in (False, True):
        progress = ingest.get_ingest_progress(spark, output, last_run=last_run)
        assert collect_sorted(progress, "sitting_date", "n_ballots") == [
            (MAY_3, 2),
            (MAY_4, 0),
        ]


def test_selected_sittings_are_read_once_on_every_filesystem(
    archive, output, monkeypatch
):
    documents = archive.sitting_docs
    folders = ingest.write_editions(
        ingest.get_first_editions(documents), documents, output
    )
    local_rows = collect_sorted(folders.read(documents.filter("doc_id < 4")))
    monkeypatch.setattr(filesystem, "mounted_path", lambda spark, path: None)
    assert len(local_rows) == 2 and local_rows == collect_sorted(
        folders.read(documents.filter("doc_id < 4"))
    )
