"""Test that incremental jobs parse only new input. All files and pages are synthetic."""

from datetime import date

import pytest

from quorate import commands
from quorate.plans import file_ledger, lookups, queries
from quorate.plans.listings import Listings
from quorate.schemas import LOADED_REFERRALS, NAME_CORRECTIONS
from quorate.sources import ballot_files, index_pages, measure_pages
from quorate.sources.queries import pending_downloads
from quorate.storage.snapshots import read_snapshot
from quorate.storage.store import Store
from tests.archives import write_tables
from tests.comparison import collect_sorted
from tests.samples import MAY_3, at, make_index_page, make_index_row, make_sheet

HEADER = "votante,voto,tipo,número,votación,fecha,resultado"


@pytest.fixture
def parsed(monkeypatch):
    """Return a helper that spies on a parser and records one input column's values for each call."""

    def spy_on(module, name, column):
        calls, original_parse = [], getattr(module, name)

        def spy_parse(df, *args):
            calls.append([value for (value,) in collect_sorted(df, column)])
            return original_parse(df, *args)

        monkeypatch.setattr(module, name, spy_parse)
        return calls

    return spy_on


def test_incremental_load_handles_invalid_and_duplicate_records_with_bounded_scans(
    spark, tmp_path, output, scans, no_broadcast, monkeypatch
):
    store = Store(spark, output)
    csv_dir = tmp_path / "csv/1"
    csv_dir.mkdir(parents=True)
    referral_rows = [
        (1, 1, "PS", 1, ["Salud"]),
        (2, 1, "PS", 2, ["Salud"]),
        (9, 1, "PS", None, ["Salud"]),
    ]
    referrals = spark.createDataFrame(
        [*referral_rows, referral_rows[0]], LOADED_REFERRALS.schema.toNullable()
    )
    corrections = spark.createDataFrame([], NAME_CORRECTIONS.schema)

    def prepare_build(name, *lines):
        records = (f"{line},1,2021-05-03,Aprobada" for line in lines)
        (csv_dir / f"{name}.csv").write_text(
            "\n".join([HEADER, *records]), encoding="utf-8"
        )
        files = ballot_files.read_ballot_files(spark, str(csv_dir.parent))
        with store.transaction():
            return file_ledger.prepare_incremental_build(
                store, files, referrals, corrections, 2021
            )

    prepare_build("a", "Ana,x,PS,1", "Ana,x,PS,1", "Ana,x,PS,2", "Ana,x,PS,")
    # Simulate the Bloom filter's worst case, where every row passes.
    monkeypatch.setattr(file_ledger, "might_match", lambda df, *args: df, raising=False)
    with scans() as scan_counts:
        build = prepare_build(
            "b",
            "Omar,y,PS,1",
            "Omar,y,PS,1",
            ",y,PS,1",
            "Omar,y,,1",
            "Omar,y,PS,",
            "Omar,y,PS,3",
        )
    assert collect_sorted(build.ballots(), "member", "vote", "measure_id") == [
        ("Ana", "x", 1),
        ("Omar", "y", 1),
    ]
    assert (
        collect_sorted(build.results(), "measure_id")
        == collect_sorted(build.measures(), "measure_id")
        == [(1,)]
    )
    # Scan budget: 5 to rewrite records, 4 to refresh the quarantine, 2 to diff versions and 1 to select pending rows.
    assert scan_counts["loaded_records"] <= 12


def test_quarantine_tracks_changed_files_and_recovers_from_interruption(
    spark, parsed, tmp_path, output
):
    store = Store(spark, output)
    csv_dir = tmp_path / "csv/1"
    validated_files = parsed(file_ledger, "invalid_lines", "file_name")
    valid_csv = f"{HEADER}\nAna,x,PS,1,1,2021-05-03,Aprobada"
    invalid_csv = f"{HEADER}\nAna,x,LONG,1,1,2021-05-03,Aprobada\ncut,off"
    csv_dir.mkdir(parents=True)

    def sync_files(**files):
        for name, content in files.items():
            (csv_dir / f"{name}.csv").write_text(content, encoding="utf-8")
        file_ledger.sync_file_records(
            store, ballot_files.read_ballot_files(spark, str(csv_dir.parent))
        )
        malformed, invalid = (
            read_snapshot(spark, f"{output}/quarantine", name)
            for name in file_ledger.SIDE_TABLES
        )
        assert collect_sorted(malformed, "file_name") == collect_sorted(
            invalid, "file_name"
        )
        return [name for (name,) in collect_sorted(malformed, "file_name")]

    assert sync_files(a=invalid_csv, b=invalid_csv) == ["a.csv", "b.csv"]
    assert sync_files(b=valid_csv, c=invalid_csv) == ["a.csv", "c.csv"]
    assert validated_files == [["a.csv", "b.csv"], ["b.csv", "c.csv"]]
    with pytest.raises(InterruptedError), store.transaction():
        assert "d.csv" in sync_files(d=invalid_csv)
        raise InterruptedError
    (csv_dir / "d.csv").unlink()
    assert sync_files(e=valid_csv) == ["a.csv", "c.csv"]


def test_each_index_page_is_parsed_once(spark, parsed, tmp_path_factory, output):
    calls = parsed(index_pages, "index_rows", "page_id")
    may_4 = "4 de mayo de 2021"
    pages = [
        (
            1,
            1,
            "url",
            at(5),
            200,
            make_index_page(
                make_index_row(),
                make_index_row(may_4, "/late.pdf"),
                make_index_row("ayer"),
            ),
        ),
        (
            2,
            1,
            "url",
            at(9),
            200,
            make_index_page(
                make_index_row(),
                make_index_row(may_4, "/later.pdf"),
                make_index_row(number="s/n"),
            ),
        ),
        (3, 1, "url", at(1), 200, make_index_page(make_index_row(may_4, "/first.pdf"))),
    ]
    for n_pages in (1, 1, 3):
        data_dir = write_tables(
            tmp_path_factory.mktemp("input"),
            index_pages=pages[:n_pages],
            sitting_docs=[(1, 1, MAY_3, at(), make_sheet(), None)],
            chambers=[(1, "Land", "2021", "host.example", "url")],
        )
        commands.update(spark, data_dir, output=output)
    ((sitting_date, url),) = collect_sorted(
        pending_downloads(spark, data_dir, output=output), "sitting_date", "pdf_url"
    )
    assert sitting_date == date(2021, 5, 4) and url.endswith("/first.pdf")
    assert calls == [[1], [2, 3]]
    assert collect_sorted(Listings(spark, output).read(), "page_id") == [
        (1,),
        (1,),
        (3,),
    ]
    quarantined = read_snapshot(spark, f"{output}/quarantine", "index_rows")
    assert collect_sorted(quarantined, "page_id", "reason") == [
        (1, "sitting_date"),
        (2, "index_no"),
    ]
