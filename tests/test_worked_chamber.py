"""Query tests on a small synthetic chamber, with manually computed expected results."""

from datetime import date

import pytest

from quorate.catalog import QUERIES
from tests.archives import write_archive
from tests.comparison import assert_same_rows, collect_sorted
from tests.samples import MAY_3, make_ballot, result

MAY, JUNE, AUGUST = (date(2021, month, 1) for month in (5, 6, 8))
VOTES = {"y": "A favor", "n": "En contra", "-": "Ausente"}
# A and B belong to MVC; C, D and E belong to AZR. U is not on the roster, and a space marks a missing ballot.
ROLL_CALLS = {
    (1, MAY_3, 1): "yyn-- ",
    (1, MAY_3, 2): "nyyy- ",
    (2, JUNE, 1): "y yn-y",
    (2, AUGUST, 1): "yyyyn ",
}
OUTCOMES = [
    ("Aprobada", 1, MAY_3, 1),
    ("Derrotada", 1, MAY_3, 2),
    ("Aprobada", 3, MAY_3, 3),
    ("Aprobada", 2, AUGUST, 1),
    ("Recibido", 2, AUGUST, 1),
]
EXPECTED_RESULTS = {
    "party_cohesion": [("MVC", 2021, 3, 1, 2 / 3), ("AZR", 2021, 3, 2, 4 / 9)],
    "party_loyalty": [
        ("A", "MVC", 3, 1, 66.67),
        ("B", "MVC", 3, 1, 66.67),
        ("C", "AZR", 2, 1, 50.0),
        ("D", "AZR", 2, 1, 50.0),
        ("E", "AZR", 1, 1, 0.0),
    ],
    "party_agreement_trend": [
        ("MVC", "MVC", MAY, 2, 1, 1 / 2, None),
        ("AZR", "MVC", MAY, 6, 2, 1 / 3, None),
        ("AZR", "AZR", MAY, 1, 1, 1.0, None),
        ("AZR", "MVC", JUNE, 2, 1, 1 / 2, 1 / 3),
        ("AZR", "AZR", JUNE, 1, 0, 0.0, 1.0),
        ("MVC", "MVC", AUGUST, 1, 1, 1.0, None),
        ("AZR", "MVC", AUGUST, 6, 4, 2 / 3, None),
        ("AZR", "AZR", AUGUST, 3, 1, 1 / 3, None),
    ],
    "winning_coalitions": [("MVC", 2, 0.5), ("AZR", 1, 0.25), ("AZR+MVC", 1, 0.25)],
    "party_line_votes": [(2021, 4, 1, 25.0)],
    "decisive_absences": [(1, MAY_3, 1, 2, 1, 0, 2, False)],
    "absence_streaks": [("E", MAY_3, JUNE, 2, 3)],
    "days_missed": [
        ("A", 3, 0, 0, AUGUST),
        ("B", 2, 0, 0, AUGUST),
        ("C", 3, 0, 0, AUGUST),
        ("D", 3, 0, 1, AUGUST),
        ("E", 3, 2, 0, AUGUST),
    ],
    "vote_switches": [
        (1, MAY_3, 2, "A", "En contra", MAY_3, 1),
        (1, MAY_3, 2, "C", "A favor", MAY_3, 1),
        (2, AUGUST, 1, "D", "A favor", JUNE, 1),
    ],
    "missing_ballots": [(2, JUNE, 1, "B", 5)],
    "outcome_audit": [
        (1, MAY_3, 2, "contradicted", 3, 1, ["Derrotada"]),
        (3, MAY_3, 3, "no_ballots", 0, 0, ["Aprobada"]),
        (2, JUNE, 1, "no_result", 3, 1, []),
        (2, AUGUST, 1, "several_outcomes", 4, 1, ["Aprobada", "Recibido"]),
    ],
    "pivotal_votes": [
        ("A", 4, 2, 0, 50.0),
        ("B", 3, 2, 0, 66.67),
        ("C", 4, 2, 0, 50.0),
        ("D", 3, 1, 0, 33.33),
        ("E", 1, 0, 0, 0.0),
        ("U", 1, 1, 0, 100.0),
    ],
    "committee_affinity_all_parties": [
        ("Salud", "MVC", "AZR", 4, 37.5),
        ("Salud", "AZR", "MVC", 4, 37.5),
    ],
}


@pytest.fixture(scope="module")
def chamber(tmp_path_factory):
    return write_archive(
        tmp_path_factory.mktemp("chamber"),
        roster=[
            (1, member, "MVC" if member in "AB" else "AZR", 0) for member in "ABCDE"
        ],
        measure_committees=[(1, 2021, "PS", 1, "Salud")],
        roll_results=[result(*outcome) for outcome in OUTCOMES],
        ballots=[
            make_ballot(member, VOTES[vote_code], *roll_call)
            for roll_call, vote_codes in ROLL_CALLS.items()
            for member, vote_code in zip("ABCDEU", vote_codes)
            if vote_code in VOTES
        ],
    )


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_query_returns_expected_rows(spark, chamber, name):
    report_df = QUERIES[name](spark, chamber).drop("chamber_id")
    actual_df = report_df.withColumns(
        {
            col: report_df[col].cast("double")
            for col in report_df.columns
            if "pct" in col
        }
    )
    assert_same_rows(actual_df.collect(), EXPECTED_RESULTS[name])


def test_rolling_absence_rate_uses_90_day_window(spark, chamber):
    rates_df = (
        QUERIES["rolling_absence_rate"](spark, chamber)
        .filter("member = 'E'")
        .drop("chamber_id", "member")
    )
    assert collect_sorted(rates_df) == [
        (MAY_3, 2, 2, 1.0),
        (JUNE, 3, 3, 1.0),
        (AUGUST, 2, 1, 0.5),
    ]


def test_selective_absence_flags_only_absences_concentrated_in_one_committee(
    spark, archive_of
):
    # Each of the four days has one roll call per committee. Values are the measure ID missed each day (0 for none).
    absences_by_member = {
        "selective": [1, 1, 1, 1],
        "even": [1, 2, 1, 2],
        "once": [1, 0, 0, 0],
    }
    ballots = [
        make_ballot(
            member,
            "Ausente" if measure_id == missed_id else "A favor",
            measure_id,
            date(2021, 5, day),
        )
        for member, missed_ids in absences_by_member.items()
        for day, missed_id in enumerate(missed_ids, start=1)
        for measure_id in (1, 2)
    ]
    folder = archive_of(
        ballots=ballots,
        measure_committees=[(1, 2021, "PS", 1, "Salud"), (2, 2021, "PS", 2, "Aulas")],
    )
    assert collect_sorted(QUERIES["selective_absence"](spark, folder)) == [
        (1, "selective", "Salud", 4, 2.0, 2.0, 2.0)
    ]


def test_vacancies_are_filled_in_order_and_successors_inherit_seat_id(
    spark, archive_of
):
    intervals = [
        ("A", 1, 5),
        ("B", 1, 5),
        ("C", 5, None),
        ("D", 8, 9),
        ("A", 10, 12),
        ("E", 20, 25),
        ("D", 8, 9),
    ]
    intervals += [(None, 6, 7), ("F", 7, 6)]
    tenures = [
        (tenure_id, 1, member, 0, date(2021, 1, start), end and date(2021, 1, end))
        for tenure_id, (member, start, end) in enumerate(intervals, start=1)
    ]
    successions_df = QUERIES["seat_successions"](spark, archive_of(tenures=tenures))
    assert collect_sorted(
        successions_df, "tenure_id", "successor_tenure_id", "vacant_days", "seat_id"
    ) == [
        (1, 4, 2, 1),
        (2, 5, 4, 2),
        (4, 6, 10, 1),
        (5, None, None, 2),
        (6, None, None, 1),
    ]


def test_pair_rows_are_shuffled_once_without_broadcasts(spark, chamber, no_broadcast):
    plan = (
        QUERIES["pair_agreement_by_committee"](spark, chamber)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.partition("MapInArrow")[0].count("Exchange") == 1
    assert "rangepartitioning" not in plan
