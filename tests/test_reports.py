"""Tests for report results on a synthetic chamber small enough to verify by hand, plus sort order and query plans."""

from datetime import date

import pytest

from quorate.plans.queries import votes_view
from quorate.reports import affinity, queries
from quorate.reports.view import VIEW_ORDER, tallies_of_view
from quorate.schemas import SITTING_DOCS
from quorate.sources.archive import Archive
from quorate.sources.sheets import parse_sheets, sheet_ballots, split_text_pages
from quorate.storage.snapshots import get_current_folder
from tests.brute_force import KEY, compute_party_agreement
from tests.comparison import (
    assert_matches_sql,
    assert_same_rows,
    connect,
    collect_sorted,
)
from tests.samples import make_ballot, result

PARTIES = dict(
    Acosta="PPD",
    Bravo="MVC",
    Cruz="PNP",
    Duarte="MVC",
    Ortiz="PPD",
    Ruiz="PNP",
    Vega="PIP",
)
VOTES = {"F": "A favor", "C": "En contra", "B": "Abstenido", "X": "Ausente"}
# One vote code per member, in PARTIES order. Measure 104 has no committee, and Vega never votes.
ROLL_CALLS = {
    (101, date(2021, 3, 1), 1): "FFFFCF",
    (101, date(2021, 3, 1), 2): "FCFFCX",
    (102, date(2021, 3, 8), 0): "XFCXFC",
    (103, date(2021, 4, 5), 1): "FBBFFX",
    (104, date(2021, 4, 5), 2): "XXFFFF",
}


def make_chamber_archive(archive_of, roll_calls=ROLL_CALLS):
    return archive_of(
        roster=[(1, member, party, 0) for member, party in PARTIES.items()],
        measure_committees=[
            (101, 2021, "PS", 1, "Comisión de Hacienda"),
            (101, 2021, "PS", 1, "Comisión de Salud"),
            (102, 2021, "RS", 2, "Comisión de Salud"),
            (103, 2021, "NM", 3, "Comisión Especial de Ética"),
        ],
        ballots=[
            make_ballot(member, VOTES[code], *key)
            for key, codes in roll_calls.items()
            for member, code in zip(PARTIES, codes)
        ],
        roll_results=[result("Aprobada", *key) for key in roll_calls],
    )


def collect_rows(df, *columns):
    """Collect the given columns as one space-separated string per row, preserving row order."""
    return [" ".join(map(str, row)) for row in df.select(*columns).collect()]


def get_explain_output(df, capsys):
    df.explain()
    return capsys.readouterr().out


def test_absence_ranking_counts_only_roll_calls_in_view(spark, archive_of):
    ranking = collect_rows(
        queries.absence_ranking(spark, make_chamber_archive(archive_of)),
        "member",
        "absences",
    )
    assert ranking == [
        "Ruiz 2",
        "Acosta 1",
        "Duarte 1",
        "Bravo 0",
        "Cruz 0",
        "Ortiz 0",
        "Vega 0",
    ]


@pytest.mark.parametrize(
    "options, expected",
    [
        ({}, ["Ruiz 100.00", "Cruz 50.00", "Ortiz 50.00"]),
        (
            {"symmetric": True},
            ["Acosta 100.00", "Ruiz 100.00", "Cruz 66.67", "Ortiz 50.00"],
        ),
        ({"party": "PNP"}, ["Duarte 66.67", "Ortiz 0.00"]),
    ],
)
def test_member_affinity(spark, archive_of, options, expected):
    assert (
        collect_rows(
            queries.member_affinity(spark, make_chamber_archive(archive_of), **options),
            "member",
            "agreement_pct",
        )
        == expected
    )


def test_committee_affinity_averages_agreement_rates(spark, archive_of):
    actual = collect_rows(
        queries.committee_affinity(spark, make_chamber_archive(archive_of)),
        "committee",
        "party",
        "agreement_pct",
    )
    assert actual == [
        "Salud PNP 61.11",
        "Hacienda PNP 83.33",
        "Comisión Especial de Ética PNP 100.00",
    ]


def test_committee_affinity_breaks_ties_by_party_name(spark, archive_of):
    tied_archive = make_chamber_archive(
        archive_of, ROLL_CALLS | {(103, date(2021, 4, 5), 1): "FBXFFF"}
    )
    actual = collect_rows(
        queries.committee_affinity(spark, tied_archive),
        "committee",
        "party",
        "agreement_pct",
    )
    assert actual[0] == "Comisión Especial de Ética PNP 50.00"


def test_materialized_view_is_sorted_and_matches_source_table_counts(
    spark, awkward_dir
):
    votes = votes_view(spark, awkward_dir)
    roster = Archive(spark, awkward_dir).roster
    keys = votes.select(*VIEW_ORDER).collect()
    assert keys == sorted(keys)
    roll_calls = affinity.roll_calls_of_view(votes)
    assert_matches_sql(tallies_of_view(votes), "vote_tallies", awkward_dir)
    assert_matches_sql(
        affinity.pair_agreement(roll_calls, roster), "pair_agreement", awkward_dir
    )
    by_committee = affinity.pair_agreement(
        affinity.explode_committees(roll_calls), roster
    )
    assert_matches_sql(by_committee, "pair_agreement_by_committee", awkward_dir)


def test_sampled_party_agreement_averages_ten_percent_sample_per_chamber(
    spark, awkward_dir, output
):
    estimates = queries.sampled_party_agreement(
        spark, awkward_dir, output=output
    ).collect()
    conn = connect(awkward_dir)
    conn.read_parquet(
        get_current_folder(spark, f"{output}/sampled_roll_calls") + "/*.parquet"
    ).create_view("drawn")
    assert_same_rows(
        conn.sql(
            f"SELECT chamber_id, count(DISTINCT ({KEY})) FROM drawn GROUP BY ALL"
        ).fetchall(),
        conn.sql(
            f"SELECT chamber_id, (count(DISTINCT ({KEY})) + 9) // 10 FROM ballots GROUP BY ALL"
        ).fetchall(),
    )
    assert_same_rows(estimates, compute_party_agreement(conn, "drawn"))
    assert_same_rows(
        estimates, queries.sampled_party_agreement(spark, awkward_dir).collect()
    )


def test_sheet_parsing_plan_has_no_python_udf_or_shuffle(spark, tiny_dir, capsys):
    ballots = sheet_ballots(
        parse_sheets(split_text_pages(Archive(spark, tiny_dir).table(SITTING_DOCS)))
    )
    plan = get_explain_output(ballots.select("doc_id", "member"), capsys)
    assert "Python" not in plan and "Exchange" not in plan
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan


def test_affinity_scans_ballots_once_and_uses_only_equi_joins(
    spark, tiny_dir, no_broadcast, capsys
):
    plan = get_explain_output(queries.committee_affinity(spark, tiny_dir), capsys)
    assert plan.count("ballots.parquet") == 1
    assert not any(
        node in plan
        for node in ("Cartesian", "NestedLoop", "Broadcast", "SinglePartition")
    )


def test_pair_agreement_excludes_members_without_votes(spark, no_broadcast):
    # Pairing every member of this synthetic roster would take twenty billion comparisons.
    roster = spark.range(200_000).selectExpr(
        "1L AS chamber_id", "string(id) AS member", "'MVC' AS party"
    )
    schema = (
        "chamber_id long, roll_no int, votes array<struct<member string, vote string>>"
    )
    roll_calls = spark.createDataFrame([(1, 1, [("1", "x"), ("2", "x")])], schema)
    assert collect_sorted(
        affinity.pair_agreement(roll_calls, roster), "a_member", "b_member", "n_agreed"
    ) == [("1", "2", 1)]
