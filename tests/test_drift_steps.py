import tracemalloc

import numpy as np
import pyarrow as pa

from quorate.models import drift_steps


def make_evidence_table(n_seats, n_periods):
    rng, (seat, period) = np.random.default_rng(0), np.divmod(
        np.arange(n_seats * n_periods), n_periods
    )
    sums = {name: rng.normal(size=len(seat)) for name in drift_steps.EVIDENCE}
    sums |= {
        name: rng.integers(6, 20, len(seat)) * 1.0
        for name in ("precision_11", "precision_22", "n_votes")
    }
    return pa.table(
        {"chamber_id": np.ones(len(seat), np.int64), "period": period, "seat": seat}
        | sums
    )


def test_paths_are_independent_of_seat_batch_size(monkeypatch):
    evidence = make_evidence_table(n_seats=7, n_periods=5)
    unbatched = drift_steps.solve_paths(evidence, drift=0.15)
    monkeypatch.setattr(drift_steps, "MOST_DENSE_TERMS", 300)
    batched = drift_steps.solve_paths(evidence, drift=0.15)
    for name in drift_steps.SOLUTION:
        assert np.allclose(unbatched[name], batched[name])


def test_log_posterior_never_decreases_and_solver_converges():
    # Synthetic data: two cohesive parties and no signal on the second axis, so the votes don't constrain it.
    rng = np.random.default_rng(3)
    n_seats = 15
    drift = 0.15
    period = np.repeat(np.arange(4), 40)
    x = np.tile(rng.normal(size=(n_seats, 2)), (4, 1, 1))
    true_log_odds = np.outer(
        rng.normal(size=160, scale=6), np.arange(n_seats) % 2 - 0.5
    )
    yeas = true_log_odds + rng.logistic(size=true_log_odds.shape) > 0
    votes = {"seats": [list(range(n_seats))] * 160, "yeas": list(yeas)}
    initial_positions = {"x1": list(x[period, :, 0]), "x2": list(x[period, :, 1])}
    roll_calls = drift_steps.RollCalls(
        pa.table(
            {"chamber_id": [1] * 160, "period": period} | votes | initial_positions
        )
    )
    log_posteriors = []
    for _ in range(150):
        lines = np.array(
            [roll_calls.cutting_lines()[term] for term in drift_steps.LINE_TERMS]
        ).T
        log_odds = lines[:, :1] + np.einsum("rk,rsk->rs", lines[:, 1:], x[period])
        random_walk_penalty = (x[0] ** 2).sum() + (
            np.diff(x, axis=0) ** 2
        ).sum() / drift**2
        spread_penalty = drift_steps.SPREAD_PRIOR * (x[period] ** 2).sum() / n_seats
        penalty = (
            (lines @ drift_steps.LINE_PRIOR * lines).sum()
            + random_walk_penalty
            + spread_penalty
        )
        log_posteriors.append(
            -np.logaddexp(0, np.where(yeas, -log_odds, log_odds)).sum() - penalty / 2
        )
        paths = drift_steps.solve_paths(roll_calls.evidence(), drift)
        roll_calls.move_voters(paths)
        x[paths["period"].to_numpy(), paths["seat"].to_numpy()] = np.c_[
            paths["x1"], paths["x2"]
        ]
    assert (np.diff(log_posteriors) > -1e-6).all() and drift_steps.rms_step_size(
        paths
    ) < 1e-3


def test_large_chamber_is_solved_without_holding_all_equations_in_memory():
    n_seats, n_periods = 3_000, 48
    evidence = make_evidence_table(n_seats, n_periods)
    tracemalloc.start()
    try:
        drift_steps.solve_paths(evidence, drift=0.15)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < n_seats * (2 * n_periods) ** 2 * 8 / 2


def make_roll_calls_table(seats, period):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(2, max(map(max, seats)) + 1))
    votes = {"seats": seats, "yeas": [rng.random(len(row)) < 0.6 for row in seats]}
    initial_positions = {
        "x1": [x[0, row] for row in seats],
        "x2": [x[1, row] for row in seats],
    }
    return pa.table(
        {"chamber_id": [1] * len(seats), "period": period} | votes | initial_positions
    )


def test_evidence_peak_memory_per_ballot_is_bounded():
    n_roll_calls, n_seats = 2_000, 100
    roll_calls = drift_steps.RollCalls(
        make_roll_calls_table(
            [np.arange(n_seats)] * n_roll_calls, np.arange(n_roll_calls) % 4
        )
    )
    tracemalloc.start()
    try:
        roll_calls.evidence()
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 10 * 8 * n_roll_calls * n_seats


def test_evidence_matches_per_ballot_sums_with_skewed_roll_calls_and_duplicate_seats():
    rng = np.random.default_rng(2)
    seats = [rng.integers(n, size=n) for n in [400, 1, *rng.integers(1, 9, 70)]]
    table = make_roll_calls_table(seats, rng.integers(3, size=len(seats)))
    roll_calls = drift_steps.RollCalls(table)
    expected = {}
    lines = np.array(
        [roll_calls.cutting_lines()[term] for term in drift_steps.LINE_TERMS]
    ).T
    for row, line in zip(table.to_pylist(), lines):
        design = np.c_[np.ones(len(row["seats"])), row["x1"], row["x2"]]
        slope = line[1:]
        probability = 1 / (1 + np.exp(-design @ line))
        weights = probability * (1 - probability)
        covariance = np.linalg.inv(design.T * weights @ design + drift_steps.LINE_PRIOR)
        for seat, terms, residual, weight in zip(
            row["seats"], design, row["yeas"] - probability, weights
        ):
            precision = weight * np.outer(slope, slope) + np.eye(
                2
            ) * drift_steps.SPREAD_PRIOR / len(design)
            information_vector = slope * (residual + weight * slope @ terms[1:])
            absorbed_precision = (
                weight**2 * (terms @ covariance @ terms) * (slope @ slope)
            )
            values = [
                *precision[np.triu_indices(2)],
                *information_vector,
                *terms,
                absorbed_precision,
                np.hypot(*slope),
            ]
            expected.setdefault((row["period"], seat), []).append(values)
    for row in roll_calls.evidence().to_pylist():
        *summands, slope_norms = np.transpose(
            expected.pop((row["period"], row["seat"]))
        )
        actual = [row[name] for name in drift_steps.EVIDENCE]
        np.testing.assert_allclose(
            actual, [*map(sum, summands), slope_norms.max()], atol=1e-7
        )
    assert not expected
