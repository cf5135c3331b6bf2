"""Tests for parsing vote sheets from text and PDF. Malformed inputs are synthetic."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from quorate.operators.constraints import DataValidationError
from quorate.plans.ingest import ingest_pdf_files
from quorate.sources.pdf import decode_pdf, read_pdf_folder
from quorate.sources.sheets import (
    parse_sheets,
    sheet_ballots,
    get_rejected_sheets,
    split_text_pages,
)
from quorate.storage.snapshots import read_snapshot
from tests.comparison import collect_sorted
from tests.samples import MAY_3, TITLE, make_pdf, make_sheet, shown


def parse(spark, *pages):
    return parse_sheets(
        split_text_pages(
            spark.createDataFrame([(1, "\f".join(pages))], "doc_id long, text string")
        )
    )


def test_ballots_include_sheet_header_fields(spark):
    assert collect_sorted(sheet_ballots(parse(spark, "Portada", "", make_sheet()))) == [
        (1, 3, 1, "Acosta, Ana", "A favor", "PS", 42, 2, MAY_3, "Aprobada"),
        (1, 3, 2, "Ortiz, Omar", "En contra", "PS", 42, 2, MAY_3, "Aprobada"),
    ]


def test_sheet_detection_requires_title_on_second_line(spark):
    non_sheet_pages = [TITLE, f"a\nb\n{TITLE}", f"a\n{TITLE}.", f"a\r{TITLE}"]
    pages = [*non_sheet_pages, f"\n\xa0\n a \r\n\t\n\xa0{TITLE}\r", f"{TITLE}\n{TITLE}"]
    assert collect_sorted(parse(spark, *pages), "page_no") == [(5,), (6,)]


def test_parses_ballot_lines_between_first_header_and_last_certification(spark):
    pages = [
        make_sheet(
            ballots=[
                "Ruiz\xa0\tAusente  con excusa",
                "Senador  Voto",
                "Certifico correcto  sí",
            ]
        ),
        make_sheet(
            ballots=["Vega  A favor"], ending=[], when="votada el 3 de mayo de 2021"
        ),
        make_sheet(header="Certifico correcto\nSenador  Voto", ending=[]),
    ]
    parsed = parse(spark, *(page.replace("\n", "\r\n") for page in pages))
    assert collect_sorted(
        sheet_ballots(parsed), "page_no", "line_no", "member", "vote", "roll_no"
    ) == [
        (1, 1, "Ruiz", "Ausente", 2),
        (1, 2, "Senador", "Voto", 2),
        (1, 3, "Certifico correcto", "sí", 2),
        (2, 1, "Vega", "A favor", 0),
    ]
    assert get_rejected_sheets(parsed).isEmpty()


def test_invalid_sheet_reports_first_rejection_reason_and_yields_no_ballots(spark):
    reasons_by_page = {
        make_sheet(measure="Moción 42", result="Resultado: Retirada"): "measure_type",
        f"Senado\n{TITLE}": "measure_type",
        make_sheet(measure="P. del S. 42"): "measure_no",
        make_sheet(result="Resultado: aprobada"): "outcome",
        make_sheet(result="Resultados del censo\nResultado: Aprobada"): "outcome",
        make_sheet(
            when="en la votación número 99999999999 del 3 de mayo de 2021"
        ): "roll_no",
        make_sheet(when="votada el 31 de febrero de 2021"): "vote_date",
        make_sheet(header="Senador  Votos"): "no_header",
        make_sheet(
            ballots=["Acosta, Ana  A favor", "Ortiz, Omar En contra"]
        ): "ballot_line",
    }
    parsed = parse(spark, *reasons_by_page)
    assert (
        dict(collect_sorted(get_rejected_sheets(parsed), "text", "reason"))
        == reasons_by_page
    )
    assert sheet_ballots(parsed).isEmpty()


@given(st.lists(st.text("()\\ \n\"'%/<>ñÁ€“endobjstream0R"), max_size=4), st.booleans())
def test_pdf_text_round_trip(pages, compress):
    assert decode_pdf(make_pdf(*map(shown, pages), compress=compress)) == pages


def test_decode_pdf_handles_text_showing_operators():
    content = b"BT /F1 8 Tf (a(b)\\361\\\nc) Tj [(d) -20 <e9 4>] TJ % (no) Tj\n/Span <</Alt (no)>> BDC (f) ' ET"
    assert decode_pdf(make_pdf(content)) == ["a(b)ñc\ndé@\nf"]


@pytest.mark.parametrize(
    "damaged",
    [
        b"",
        b"<html>No disponible</html>",
        make_pdf(shown("a"))[:-8],
        b"%PDF-1.4\n%%EOF",
        make_pdf(b"(open Tj"),
        make_pdf(shown("a"), compress=True).replace(b"stream\nx", b"stream\ny"),
        make_pdf(shown("a"), compress=True).replace(b"Flate", b"LZW"),
        make_pdf(shown("a")).replace(b"[3 0 R]", b"[2 0 R]"),
    ],
)
def test_decode_pdf_rejects_corrupt_input(damaged):
    with pytest.raises(ValueError):
        decode_pdf(damaged)


def test_ingests_pdf_folder_and_quarantines_invalid_input(spark, tmp_path, output):
    folder = tmp_path / "files"
    folder.mkdir()
    pages = [make_sheet(header=""), make_sheet(ballots=['Ñu "Ito"  Ausente'])]
    (folder / "good.PDF").write_bytes(make_pdf(*map(shown, pages), compress=True))
    (folder / "cut.pdf").write_bytes(make_pdf(shown(make_sheet()))[:200])
    (folder / "notes.txt").write_text("not a document")
    files = read_pdf_folder(spark, str(folder))

    assert collect_sorted(
        ingest_pdf_files(files, output), "page_no", "member", "vote"
    ) == [(2, 'Ñu "Ito"', "Ausente")]
    assert collect_sorted(
        read_snapshot(spark, output, "quarantine/pdf_files"), "detail"
    ) == [("cut off",)]
    assert collect_sorted(
        read_snapshot(spark, output, "quarantine/pdf_sheets"), "page_no", "reason"
    ) == [(1, "no_header")]
    with pytest.raises(DataValidationError):
        ingest_pdf_files(files, output, strict=True)


def test_ingest_accepts_custom_pdf_decoder(spark, output):
    files = spark.createDataFrame(
        [(1, make_sheet().encode())], "doc_id long, pdf binary"
    )
    assert (
        ingest_pdf_files(files, output, decoder=lambda data: [data.decode()]).count()
        == 2
    )
