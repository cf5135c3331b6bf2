"""Tests for registered queries and commands run against existing output or user-owned files and databases."""

from datetime import date

import pytest

from quorate import commands
from quorate.plans import queries
from quorate.schemas import BALLOTS, ROSTER
from quorate.sources.queries import compile_ballot_files
from quorate.storage.snapshots import read_snapshot
from tests.archives import write_archive
from tests.comparison import collect_sorted
from tests.samples import (
    MAY_3,
    at,
    make_ballot,
    make_bill,
    make_index_page,
    make_index_row,
    make_measure_page,
    make_pdf,
    make_referral,
    make_response,
    make_sheet,
    shown,
)

HEADER = "votante,voto,tipo,número,votación,fecha,resultado"
LOOKUPS = {
    "bill_responses": [
        (1, 1, at(), 200, make_response(make_bill("PS 42", 7), make_bill("PS 43", 8)))
    ],
    "measure_pages": [
        (n, n, at(), 200, make_measure_page(make_referral("Comisión de Salud")))
        for n in (7, 8)
    ],
    "roster": [(1, "Ana", "MVC", 0), (1, "Omar", "AZR", 1)],
}


@pytest.fixture
def inputs(tmp_path_factory):
    return lambda **tables: write_archive(
        tmp_path_factory.mktemp("input"), **LOOKUPS | tables
    )


def make_ballot_line(measure_no, vote="Ausente", member="Ana", line_id=1):
    return line_id, 1, member, vote, "PS", measure_no, 1, MAY_3, "Aprobada", at()


def test_ingest_quarantines_corrupt_pdfs_and_loads_valid_pdfs(spark, inputs, output):
    valid_pdf = make_pdf(shown(make_sheet()), compress=True)
    # The corruption is synthetic.
    corrupt_pdfs = [
        valid_pdf.replace(b"/Length ", b"/Length 99999999999999999999"),
        valid_pdf.replace(b"/Root 1", b"/Root 9"),
    ]
    documents = [
        (doc_id, 1, MAY_3, at(), None, data)
        for doc_id, data in enumerate([valid_pdf, *corrupt_pdfs])
    ]
    ballots = queries.ingest_pdf_files(
        spark, inputs(sitting_docs=documents), output=output
    )
    assert collect_sorted(ballots, "doc_id") == [(0,)] * 2
    assert collect_sorted(
        read_snapshot(spark, output, "quarantine/pdf_files"), "doc_id"
    ) == [(1,), (2,)]


def test_compile_ballot_files_preserves_unusual_file_names(spark, inputs):
    names = ["%41.csv", ".hidden.csv", "a:b*[c].csv", "ñ" * 200 + ".csv"]
    content = f"{HEADER}\nAna,A favor,PS,42,1,2021-05-03,Aprobada"
    files = [
        (file_id, 1, name, at(), content)
        for file_id, name in enumerate([*names, "ñ" * 45 + ".txt", "../up.csv"])
    ]
    assert collect_sorted(
        compile_ballot_files(spark, inputs(ballot_files=files)), "file_name"
    ) == [(name,) for name in names]


def test_coverage_handles_overnight_sittings_and_includes_csv_files(spark, inputs):
    may_4, may_10, may_20 = (date(2021, 5, day) for day in (4, 10, 20))
    folder = inputs(
        index_pages=[
            (
                1,
                1,
                "url",
                at(),
                200,
                make_index_page(make_index_row(), make_index_row("20 de mayo de 2021")),
            )
        ],
        sitting_docs=[
            (
                1,
                1,
                MAY_3,
                at(),
                make_sheet(when="en la votación número 2 del 4 de mayo de 2021"),
                None,
            )
        ],
        ballots=[make_ballot("Ana", "x", vote_date=may_4, roll_no=2)],
        ballot_files=[(1, 1, "2021-05-10.csv", at(), HEADER)],
    )
    stages = collect_sorted(
        queries.sitting_coverage(spark, folder), "sitting_date", "stage"
    )
    assert stages == [(MAY_3, "stored"), (may_10, "parsed"), (may_20, "listed")]
