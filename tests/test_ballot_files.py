"""Tests for reading and parsing the chambers' ballot CSV files. The malformed records are synthetic."""

from quorate.operators.constraints import filter_valid, filter_rejected
from quorate.sources.ballot_files import parse_ballot_files, read_ballot_files
from tests.comparison import sort_rows, collect_sorted
from tests.samples import MAY_3

HEADER = "votante,voto,tipo,número,votación,fecha,resultado"
RECORD = '"Ruiz, Ana",A favor,PS,7,1,2021-05-03,Aprobada'


def parse(spark, *contents):
    files = [(1, "a.csv", content) for content in contents]
    return parse_ballot_files(
        spark.createDataFrame(
            files, "chamber_id long, file_name string, content string"
        )
    )


def test_columns_are_resolved_by_header_per_file(spark):
    reordered = '\ufeff\r\n"tipo",número,votación,fecha,resultado,votante,voto\r\n'
    reordered += '\r\n"",,"+2",, x ,"Ana ""Ita"", ",\r\n'
    assert collect_sorted(
        filter_valid(parse(spark, f"{HEADER}\n{RECORD}", reordered, HEADER, "")).drop(
            "record"
        )
    ) == sort_rows(
        [
            (1, "a.csv", "Ruiz, Ana", "A favor", "PS", 7, 1, MAY_3, "Aprobada"),
            (1, "a.csv", 'Ana "Ita", ', None, None, None, 2, None, " x "),
        ]
    )


def test_malformed_records_are_rejected_with_reason(spark):
    reasons = {
        '"Ruiz, An': "fields",
        RECORD + ",": "fields",
        RECORD.removesuffix(",Aprobada"): "fields",
        RECORD.replace("Aprobada", '"Aprobada'): "fields",
        RECORD.replace(",7,", ", 7,"): "measure_no",
        RECORD.replace(",1,", ",s/n,"): "roll_no",
        RECORD.replace("05-03", "5-3"): "vote_date",
        RECORD.replace("05-03", "02-30"): "vote_date",
    }
    parsed_df = parse(
        spark,
        "\n".join([HEADER, *reasons, RECORD]),
        f"{HEADER.replace('voto', 'tipo')}\n{RECORD}",
    )
    assert dict(
        collect_sorted(filter_rejected(parsed_df), "record", "reason")
    ) == reasons | {RECORD: "header"}
    assert filter_valid(parsed_df).count() == 1


def test_reads_only_csv_files_directly_under_chamber_directories(spark, tmp_path):
    root = tmp_path / "data folders"
    names = (
        "1/a.csv",
        "1/a (1)+5%41%.csv",
        "1/b.CSV",
        "1/c.csv.tmp",
        "1/2/d.csv",
        "2/a.csv",
        "notes/e.csv",
        "f.csv",
    )
    for name in names:
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_text(HEADER, encoding="utf-8")
    actual = collect_sorted(
        read_ballot_files(spark, str(root)), "chamber_id", "file_name"
    )
    assert actual == [(1, "a (1)+5%41%.csv"), (1, "a.csv"), (2, "a.csv")]
