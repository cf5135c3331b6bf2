"""Brute-force checks over the full tables for queries that cannot be expressed in plain SQL.

Each check takes the query result as a pandas DataFrame and a DuckDB connection to the input tables.
"""

import math
import re
import unicodedata
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from quorate.plain_sql import load_statement
from tests.comparison import assert_same_rows

ROLL_CALL_KEY = ["chamber_id", "measure_id", "vote_date", "roll_no"]
KEY = ", ".join(ROLL_CALL_KEY)


def _iter_rows(result, *columns):
    selected = result[list(columns)] if columns else result
    return selected.astype(object).where(selected.notna(), None).itertuples(index=False)


def _assert_one_row_per_person(result, conn):
    persons = conn.sql("SELECT DISTINCT chamber_id, member FROM ballots").fetchall()
    assert_same_rows(_iter_rows(result, "chamber_id", "member"), persons)


def _build_vote_matrices(result, conn):
    """Yield each chamber's result rows and its roll-call-by-member vote matrix, with columns in result row order."""
    _assert_one_row_per_person(result, conn)
    votes = conn.sql(
        "SELECT *, (vote = 'A favor')::INT - (vote = 'En contra')::INT AS side FROM ballots"
    ).df()
    for chamber_id, rows in result.groupby("chamber_id"):
        matrix = votes[votes.chamber_id == chamber_id].pivot(
            index=ROLL_CALL_KEY, columns="member", values="side"
        )
        yield rows, matrix[rows.member].fillna(0).to_numpy(float)


def area_under_curve(scores, labels):
    labels = labels.astype(bool)
    n_positive = labels.sum()
    n_negative = (~labels).sum()
    return (scores.rank()[labels].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * n_negative
    )


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, start=1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (source_char != target_char),
                )
            )
    return row[-1]


def ingest_pdf_files(result, conn):
    def extract_text(pdf):
        pages = []
        for match in re.finditer(rb"/Length (\d+)([^>]*)>>\nstream\n", pdf):
            stream = pdf[match.end() : match.end() + int(match[1])]
            lines = re.findall(
                rb"\((.*)\) Tj",
                zlib.decompress(stream) if b"Flate" in match[2] else stream,
            )
            pages.append(re.sub(rb"\\(.)", rb"\1", b"\n".join(lines)).decode("cp1252"))
        return "\f".join(pages)

    files = conn.sql(
        "SELECT doc_id, pdf FROM sitting_docs WHERE pdf IS NOT NULL"
    ).fetchall()
    conn.execute("CREATE TEMP TABLE sitting_docs (doc_id BIGINT, text TEXT)")
    for doc_id, pdf in files:
        if pdf.startswith(b"%PDF-") and pdf.endswith(b"%%EOF\n"):
            conn.execute(
                "INSERT INTO sitting_docs VALUES (?, ?)", [doc_id, extract_text(pdf)]
            )
    expected = conn.sql(load_statement("sheet_ballots"))
    assert list(result.columns) == expected.columns
    assert_same_rows(_iter_rows(result), expected.fetchall())


def _find_nearest_names(conn):
    def normalize_name(name):
        return "".join(
            c
            for c in unicodedata.normalize("NFD", name)
            if not unicodedata.combining(c)
        ).lower()

    roster = conn.sql(
        "SELECT DISTINCT chamber_id, member FROM roster WHERE member IS NOT NULL"
    ).fetchall()
    unmatched_sql = """
        SELECT chamber_id, member, count(*) FROM ballots ANTI JOIN roster USING (chamber_id, member) GROUP BY ALL
    """
    expected = []
    for chamber_id, member, n_ballots in conn.sql(unmatched_sql).fetchall():
        candidates = (name for chamber, name in roster if chamber == chamber_id)
        scored = (
            (edit_distance(normalize_name(member), normalize_name(name)), name)
            for name in candidates
        )
        distance, suggestion = min(
            (pair for pair in scored if pair[0] <= 2), default=(None, None)
        )
        expected.append((chamber_id, member, n_ballots, suggestion, distance))
    return expected


def name_match_candidates(result, conn):
    assert_same_rows(_iter_rows(result), _find_nearest_names(conn))


def repair_stored_names(result, conn):
    corrections = {
        row[:2]: row[3] for row in _find_nearest_names(conn) if row[3] is not None
    }
    ballots = conn.sql(f"SELECT {KEY}, member, vote FROM ballots").fetchall()
    affected = [
        (*row, corrections[row[0], row[4]])
        for row in ballots
        if (row[0], row[4]) in corrections
    ]
    key_counts = Counter(
        [*(row[1:5] for row in ballots), *((*row[1:4], row[6]) for row in affected)]
    )
    expected = [
        (*row, "conflict" if key_counts[(*row[1:4], row[6])] > 1 else "renamed")
        for row in affected
    ]
    assert_same_rows(_iter_rows(result), expected)


def seat_successions(result, conn):
    tenures = conn.sql("""
        SELECT min(tenure_id) AS id, chamber_id, district, member, start_date, end_date FROM tenures
        WHERE member IS NOT NULL AND (end_date IS NULL OR end_date >= start_date) GROUP BY ALL ORDER BY start_date, id
    """).fetchall()
    seats, expected = {}, []
    for ended in sorted(
        (tenure for tenure in tenures if tenure[5]),
        key=lambda tenure: (tenure[5], tenure[0]),
    ):
        seat = seats.get(ended[0], ended[0])
        succession = [None] * 4
        if successor := next(
            (
                t
                for t in tenures
                if t[1:3] == ended[1:3] and t[4] > ended[5] and t[0] not in seats
            ),
            None,
        ):
            seats[successor[0]], succession = seat, [
                successor[0],
                successor[3],
                successor[4],
                (successor[4] - ended[5]).days - 1,
            ]
        expected.append((*ended, *succession, seat))
    assert_same_rows(_iter_rows(result), expected)


def member_centrality(result, conn):
    _assert_one_row_per_person(result, conn)
    edges = conn.sql(f"""
        FROM ({load_statement("directed_agreement")}) WHERE n_shared >= 20
        QUALIFY row_number() OVER (PARTITION BY chamber_id, member ORDER BY n_agreed / n_shared DESC, partner) <= 3
    """).df()
    for chamber_id, rows in result.groupby("chamber_id"):
        members, n_members = list(rows.member), len(rows)
        transitions = np.full((n_members, n_members), 1 / n_members)
        for member, partners in (
            edges[edges.chamber_id == chamber_id].groupby("member").partner
        ):
            transitions[:, members.index(member)] = np.isin(
                rows.member, partners
            ) / len(partners)
        scores = np.linalg.solve(
            np.eye(n_members) - 0.85 * transitions, np.full(n_members, 0.15 / n_members)
        )
        assert list(rows.score) == pytest.approx(scores, abs=1e-10)


def ideal_points(result, conn):
    for rows, matrix in _build_vote_matrices(result, conn):
        centered = matrix - matrix.mean(axis=1, keepdims=True)
        position = rows.position.to_numpy(float)
        if not centered.any():
            assert not position.any() and not rows.explained.any()
            continue
        top_eigenvalue = np.linalg.svd(centered, compute_uv=False)[0] ** 2
        assert np.linalg.norm(position) == pytest.approx(1)
        assert np.linalg.norm(centered @ position) ** 2 == pytest.approx(
            top_eigenvalue, rel=1e-9
        )
        assert list(rows.explained) == pytest.approx(
            [top_eigenvalue / (centered**2).sum()] * len(rows)
        )


def cluster_members(result, conn):
    for rows, matrix in _build_vote_matrices(result, conn):
        vectors, labels = matrix.T, sorted(set(rows.camp))
        assert len(labels) == min(3, len(np.unique(vectors, axis=0)))
        assert labels == sorted(
            min(rows.member[rows.camp == label]) for label in labels
        )
        distances = np.array(
            [
                ((vectors - vectors[rows.camp == label].mean(axis=0)) ** 2).sum(axis=1)
                for label in labels
            ]
        )
        assigned_distances = distances[
            [labels.index(label) for label in rows.camp], range(len(rows))
        ]
        assert list(rows.distance) == pytest.approx(assigned_distances, abs=1e-8)
        assert (assigned_distances <= distances.min(axis=0) + 1e-8).all()


def dynamic_ideal_points(result, conn):
    periods = conn.sql("""
        SELECT chamber_id, member, time_bucket(INTERVAL 6 MONTHS, vote_date), count(*)
        FROM ballots WHERE vote IN ('A favor', 'En contra') GROUP BY ALL
    """)
    assert_same_rows(
        _iter_rows(result, "chamber_id", "member", "period_start", "n_votes"),
        periods.fetchall(),
    )
    assert result.converged.all()
    for axis in ("x1", "x2"):
        assert (
            (result[f"{axis}_low"] < result[axis])
            & (result[axis] < result[f"{axis}_high"])
        ).all()


def cutting_lines(result, conn):
    tallies = conn.sql(f"""
        SELECT {KEY}, n_yes + n_no AS n_votes, greatest(n_yes, n_no) FROM ({load_statement("roll_call_tallies")})
        WHERE n_votes > 0
    """).fetchall()
    assert_same_rows(
        _iter_rows(result, *ROLL_CALL_KEY, "n_votes"), (row[:-1] for row in tallies)
    )
    assert result.converged.all()
    n_minority_votes = result.n_votes.sum() - sum(row[-1] for row in tallies)
    assert (result.n_votes - result.n_explained).sum() <= n_minority_votes / 4


def approx_committee_reach(result, conn):
    exact = conn.sql(f"""
        SELECT committee, year(vote_date) AS year, count(DISTINCT (chamber_id, member)), count(DISTINCT ({KEY}))
        FROM ballots JOIN measure_committees USING (measure_id)
        WHERE vote <> 'Ausente' AND committee IS NOT NULL
        GROUP BY committee, ROLLUP (year)
    """).fetchall()
    estimates = {
        (committee, year): counts for committee, year, *counts in _iter_rows(result)
    }
    assert len(result) == len(exact)
    for committee, year, *counts in exact:
        assert estimates[committee, year] == pytest.approx(counts, rel=0.05, abs=2)


def approx_load_delay_quantiles(result, conn):
    delays = conn.sql("""
        SELECT date_trunc('month', vote_date)::DATE, list(floor((epoch_us(loaded_at) - epoch_us(vote_date)) / 1e6))
        FROM ballots GROUP BY ALL
    """).fetchall()
    assert len(result) == 3 * len(delays)
    for month, seconds in delays:
        rows = result[result.month == month].sort_values("percentile")
        seconds = np.array(seconds)
        assert (
            list(rows.percentile) == [50, 90, 99]
            and rows.delay_seconds.is_monotonic_increasing
        )
        for _, percentile, n_ballots, delay in _iter_rows(rows):
            assert n_ballots == len(seconds) and delay in seconds
            assert 100 * (seconds <= delay).mean() >= percentile - 0.5
            assert 100 * (seconds < delay).mean() <= percentile + 0.5


def compute_party_agreement(conn, roll_calls):
    """Return each party pair's shared roll call count and mean agreement over the given roll calls."""
    return conn.sql(f"""
        WITH present AS (
            FROM ({load_statement("party_ballots")}) SEMI JOIN {roll_calls} USING ({KEY}) WHERE vote <> 'Ausente'
        )
        SELECT party_a, party_b, count(*), avg(agreement)
        FROM (SELECT {KEY}, one.party AS party_a, other.party AS party_b, avg((one.vote = other.vote)::INT) AS agreement
              FROM present one JOIN present other USING ({KEY}) WHERE one.party < other.party GROUP BY ALL)
        GROUP BY ALL
    """).fetchall()


def sampled_party_agreement(result, conn):
    exact = {
        (party_a, party_b): mean
        for party_a, party_b, _, mean in compute_party_agreement(conn, "ballots")
    }
    assert result.empty == (not exact)
    for party_a, party_b, n_sampled, agreement in _iter_rows(result):
        assert abs(agreement - exact[party_a, party_b]) <= 2 / math.sqrt(n_sampled)


def predict_absentee_votes(result, conn):
    expected = conn.sql(f"""
        SELECT {KEY}, member, vote <> 'Ausente' AND (measure_id + roll_no + length(member)) % 5 = 0 AS held_out,
               (vote = 'A favor')::INT AS yes,
               coalesce(avg(yes) FILTER (vote <> 'Ausente' AND NOT held_out) OVER (PARTITION BY {KEY}), 0.5)
        FROM ballots WHERE vote IN ('A favor', 'En contra', 'Ausente')
        QUALIFY held_out OR vote = 'Ausente'
    """).fetchall()
    assert_same_rows(
        _iter_rows(result, *ROLL_CALL_KEY, "member", "held_out"),
        (row[:6] for row in expected),
    )
    assert result.p_yes.between(0, 1).all()
    probabilities = {tuple(row[:5]): row.p_yes for row in _iter_rows(result)}
    errors = np.array(
        [
            (probabilities[row[:5]] - row[6], row[7] - row[6])
            for row in expected
            if row[5]
        ]
    )
    if len(errors) >= 1000:
        model_error, baseline_error = (errors**2).mean(axis=0)
        assert model_error <= 0.7 * baseline_error


def predict_absences(result, conn):
    expected = conn.sql(
        f"SELECT {KEY}, member, vote = 'Ausente' FROM ballots WHERE vote_date >= '2024-01-01'"
    )
    assert_same_rows(
        _iter_rows(result, *ROLL_CALL_KEY, "member", "absent"), expected.fetchall()
    )
    assert result.p_absent.between(0, 1).all()
    assert (
        len(result) < 10_000 or area_under_curve(result.p_absent, result.absent) >= 0.7
    )


def predict_defeats(result, conn):
    expected = conn.sql(f"""
        SELECT {KEY}, bool_or(outcome IN ('Derrotado', 'Derrotada')) FROM roll_results
        WHERE vote_date >= '2024-01-01' GROUP BY ALL
    """)
    assert_same_rows(
        _iter_rows(result, *ROLL_CALL_KEY, "defeated"), expected.fetchall()
    )
    assert result.p_defeat.between(0, 1).all()
    assert (
        len(result) < 500 or area_under_curve(result.p_defeat, result.defeated) >= 0.6
    )


def infer_party(result, conn):
    people = conn.sql(
        f"SELECT DISTINCT chamber_id, member, party FROM ({load_statement('party_ballots')})"
    ).fetchall()
    to_predict = [
        person for person in people if person[2] is None or len(person[1]) % 5 == 0
    ]
    train_labels = {
        (chamber_id, party) for chamber_id, _, party in set(people) - set(to_predict)
    }
    assert_same_rows(_iter_rows(result, "chamber_id", "member", "party"), to_predict)
    for chamber_id, predicted in _iter_rows(result, "chamber_id", "predicted_party"):
        assert (chamber_id, predicted) in train_labels or (
            predicted is None and chamber_id not in dict(train_labels)
        )
    held_out = result.dropna(subset="party")
    assert (
        len(held_out) < 40
        or (held_out.party == held_out.predicted_party).mean() >= 0.75
    )


def suggest_committee(result, conn):
    pages = dict(
        conn.sql(
            f"SELECT measure_id, committees FROM ({load_statement('current_page_committees')})"
        ).fetchall()
    )
    to_predict = {
        measure: bool(committees)
        for measure, committees in pages.items()
        if not committees or measure % 5 == 0
    }
    train_labels = {
        committee
        for measure in pages.keys() - to_predict.keys()
        for committee in pages[measure]
    }
    assert_same_rows(_iter_rows(result, "measure_id", "held_out"), to_predict.items())
    assert set(result.suggestion) <= train_labels
    correct = [
        suggestion in pages[measure]
        for measure, held_out, suggestion in _iter_rows(result)
        if held_out
    ]
    assert len(correct) < 100 or np.mean(correct) >= 0.7


def to_pandas(rows, columns):
    """Convert collected rows to a pandas DataFrame without coercing their Python values."""
    return pd.DataFrame(rows, columns=columns, dtype=object)
