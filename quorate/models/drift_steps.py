"""Per-task numerical routines for the two alternating steps of the spatial model; see ``drift``."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PERIOD = ["chamber_id", "period"]
# Summary statistics per member and period, and the aggregate function that merges each one across partitions.
SUMS = [
    "precision_11",
    "precision_12",
    "precision_22",
    "pull_1",
    "pull_2",
    "n_votes",
    "sum_1",
    "sum_2",
    "absorbed",
]
EVIDENCE = dict.fromkeys(SUMS, "sum") | {"steepest": "max"}
# Position and covariance before axis standardization, and the squared length of the undamped Newton step.
SOLUTION = [
    "x1",
    "x2",
    "covariance_11",
    "covariance_12",
    "covariance_21",
    "covariance_22",
    "squared_step",
]
LINE_TERMS = ["intercept", "slope1", "slope2"]
# Prior precisions of a roll call's intercept and two slopes.
LINE_PRIOR = np.diag([1 / 25, 1 / 4, 1 / 4])
# Prior precision per roll call, divided among its voters' positions. It offsets the slope prior, which would otherwise
# make the positions diverge, and keeps their spread between one and two for any number of roll calls.
SPREAD_PRIOR = 0.1
# Line fitting converges when no ballot's log odds change by more than this in one step.
LINE_TOLERANCE = 1e-3
# Maximum number of dense matrix entries per batch, since each seat's linear system is quadratic in the period count.
MOST_DENSE_TERMS = 2_000_000
# Number of roll calls per tile. Only affects speed and memory use.
TILE_ROWS = 16


def flatten_list_column(table: pa.Table, name: str) -> np.ndarray:
    """Flatten a list column into a one-dimensional NumPy array."""
    return pc.list_flatten(table[name]).to_numpy()


def _damping_factor(change: np.ndarray) -> np.ndarray:
    """Return the factor that damps a Newton step's log-odds change from d to log(1 + d), so the posterior increases."""
    return np.log1p(change + 1e-12) / (change + 1e-12)


def _rank_within_groups(groups: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its group. ``groups`` must be sorted."""
    return np.arange(len(groups)) - np.searchsorted(groups, groups)


def _invert_symmetric_3x3(matrices: np.ndarray) -> np.ndarray:
    """Invert a batch of symmetric 3 x 3 matrices using cofactors, avoiding a library call per matrix."""
    a, b, c, _, d, e, _, _, f = matrices.reshape(-1, 9).T
    ab = c * e - b * f
    ac = b * e - c * d
    bc = b * c - a * e
    cofactors = np.array(
        [d * f - e * e, ab, ac, ab, a * f - c * c, bc, ac, bc, a * d - b * b]
    )
    return (cofactors / (a * cofactors[0] + b * ab + c * ac)).T.reshape(-1, 3, 3)


class _TileStack(NamedTuple):
    """A stack of matrices, each with a few roll calls from one period as rows and their voters as columns.

    ``cast`` and ``yeas`` hold ballot counts. Padding rows and columns have zero counts and index -1.
    """

    roll_calls: np.ndarray
    voters: np.ndarray
    cast: np.ndarray
    yeas: np.ndarray


def _build_tiles(
    period: np.ndarray, roll_idx: np.ndarray, seat: np.ndarray, yeas: np.ndarray
) -> tuple[list[_TileStack], np.ndarray]:
    """Pack ballots into tile stacks, and return them with one ballot index per voter (a seat in a ``period``).

    Only tiles of similar width share a stack, so the cell count is linear in the ballot count for any voting pattern.
    """
    order = np.argsort(period, kind="stable")
    tile, row = np.empty((2, len(order)), np.int64)
    row[order] = _rank_within_groups(period[order]) % TILE_ROWS
    tile[order] = np.cumsum(row[order] == 0) - 1
    n_seats = int(seat.max()) + 1
    ballot_tile = tile[roll_idx]
    _, ballot, column = np.unique(
        ballot_tile * n_seats + seat, return_index=True, return_inverse=True
    )
    _, first, voter = np.unique(
        period[roll_idx[ballot]] * n_seats + seat[ballot],
        return_index=True,
        return_inverse=True,
    )
    col_offset = _rank_within_groups(ballot_tile[ballot])
    widths = np.bincount(ballot_tile[ballot])

    def build_stack(tile_mask: np.ndarray) -> _TileStack:
        shape = (tile_mask.sum(), TILE_ROWS, widths[tile_mask].max())
        in_stack = tile_mask[ballot_tile]
        idx = (
            (np.cumsum(tile_mask) - 1)[ballot_tile[in_stack]],
            row[roll_idx[in_stack]],
            col_offset[column[in_stack]],
        )
        roll_calls = np.full(shape[:2], -1)
        voters = np.full(shape[::2], -1)
        roll_calls[idx[:2]], voters[idx[::2]] = (
            roll_idx[in_stack],
            voter[column[in_stack]],
        )
        cell = np.ravel_multi_index(idx, shape)
        counts = (
            np.bincount(cell, weights, np.prod(shape)).reshape(shape)
            for weights in (np.ones(len(cell)), yeas[in_stack])
        )
        return _TileStack(roll_calls, voters, *counts)

    width_buckets = np.log2(widths.max() // widths).astype(int)
    return [build_stack(width_buckets == n) for n in np.unique(width_buckets)], ballot[
        first
    ]


class RollCalls:
    """Tiled representation of roll call rows that have list columns of voter ``seats``, ``yeas`` and positions.

    Tiling turns every sum over ballots into a matrix product and avoids copying lines or positions per ballot.
    For a single chamber, ``paths`` can be passed instead of the position list columns.
    """

    def __init__(self, table: pa.Table, paths: pa.Table | None = None):
        self.sizes = pc.list_value_length(table["yeas"]).to_numpy()
        keys = {name: table[name].to_numpy() for name in PERIOD}
        chamber, period = (
            np.unique(values, return_inverse=True)[1] for values in keys.values()
        )
        roll_idx = np.repeat(np.arange(len(table)), self.sizes)
        seat = flatten_list_column(table, "seats")
        self._stacks, ballot = _build_tiles(
            chamber * len(table) + period,
            roll_idx,
            seat,
            flatten_list_column(table, "yeas"),
        )
        self.keys = {
            name: values[roll_idx[ballot]] for name, values in keys.items()
        } | {"seat": seat[ballot]}
        if paths is None:
            self._place(
                flatten_list_column(table, "x1")[ballot],
                flatten_list_column(table, "x2")[ballot],
            )
        else:
            self.move_voters(paths)
        self._lines = np.zeros((len(self.sizes), len(LINE_TERMS)))

    def _place(self, x1: np.ndarray, x2: np.ndarray) -> None:
        self.design = np.column_stack([np.ones(len(x1)), x1, x2])
        self._products = (self.design[:, :, None] * self.design[:, None, :]).reshape(
            -1, 9
        )

    def move_voters(self, paths: pa.Table) -> None:
        """Update voter positions from the ``paths`` of a single chamber."""
        period = paths["period"].to_numpy()
        seat = paths["seat"].to_numpy()
        periods, period_idx = np.unique(period, return_inverse=True)
        row_lookup = np.zeros((len(periods), seat.max() + 1), np.int64)
        row_lookup[period_idx, seat] = np.arange(len(paths))
        row_idx = row_lookup[
            np.searchsorted(periods, self.keys["period"]), self.keys["seat"]
        ]
        self._place(*(paths[name].to_numpy()[row_idx] for name in ("x1", "x2")))

    def _per_roll_call(
        self, func: Callable[..., np.ndarray], *args: np.ndarray
    ) -> np.ndarray:
        """Apply ``func`` to each tile stack and return the per-row results in roll call order."""
        results = [func(tiles, *args) for tiles in self._stacks]
        values = np.empty((len(self.sizes) + 1, *results[0].shape[2:]))
        for tiles, rows in zip(self._stacks, results):
            values[tiles.roll_calls] = rows
        return values[:-1]

    def _log_odds(self, tiles: _TileStack, lines: np.ndarray) -> np.ndarray:
        return (
            lines.take(tiles.roll_calls, axis=0)
            @ self.design.take(tiles.voters, axis=0).mT
        )

    def _chance(self, tiles: _TileStack) -> np.ndarray:
        probability = self._log_odds(tiles, self._lines / 2)
        np.tanh(probability, out=probability)
        probability += 1
        probability *= 0.5
        return probability

    def _derivatives(self, tiles: _TileStack) -> np.ndarray:
        """Return the three gradient terms and nine negative Hessian terms of each row's log-likelihood."""
        probability = self._chance(tiles)
        expected = tiles.cast * probability
        gradient = (tiles.yeas - expected) @ self.design.take(tiles.voters, axis=0)
        expected *= np.subtract(1, probability, out=probability)
        return np.concatenate(
            [gradient, expected @ self._products.take(tiles.voters, axis=0)], axis=-1
        )

    def _largest_change(self, tiles: _TileStack, step: np.ndarray) -> np.ndarray:
        change = self._log_odds(tiles, step)
        change *= tiles.cast > 0
        return np.abs(change, out=change).max(axis=-1)

    def _n_explained(self, tiles: _TileStack) -> np.ndarray:
        return np.where(
            self._chance(tiles) > 0.5, tiles.yeas, tiles.cast - tiles.yeas
        ).sum(axis=-1)

    def _fit(self) -> tuple[np.ndarray, np.ndarray]:
        """Fit all roll calls with vectorized Newton iterations, and return their lines and covariances."""
        while True:
            derivatives = self._per_roll_call(self._derivatives)
            gradient = derivatives[:, :3] - self._lines @ LINE_PRIOR
            covariance = _invert_symmetric_3x3(
                derivatives[:, 3:].reshape(-1, 3, 3) + LINE_PRIOR
            )
            step = np.einsum("rij,rj->ri", covariance, gradient)
            max_change = self._per_roll_call(self._largest_change, step)
            self._lines = self._lines + step * _damping_factor(max_change)[:, None]
            if not (max_change > LINE_TOLERANCE).any():
                return self._lines, covariance

    def cutting_lines(self) -> dict[str, np.ndarray]:
        # _fit computes the covariance before its last step. Refit to evaluate it at the mode for any block size.
        self._fit()
        lines, covariance = self._fit()
        errors = np.sqrt(np.einsum("rii->ir", covariance))
        n_explained = self._per_roll_call(self._n_explained)
        return (
            dict(zip(LINE_TERMS, lines.T))
            | {f"{term}_error": error for term, error in zip(LINE_TERMS, errors)}
            | {
                "n_votes": self.sizes.astype(np.int64),
                "n_explained": n_explained.astype(np.int64),
            }
        )

    def _column_evidence(self, tiles: _TileStack, covariance: np.ndarray) -> np.ndarray:
        """Compute the ``EVIDENCE`` statistics for each tile column, stacked along the last axis."""
        probability = self._chance(tiles)
        slope = self._lines[tiles.roll_calls, 1:]
        design = self.design.take(tiles.voters, axis=0)
        products = self._products.take(tiles.voters, axis=0)
        variance = probability * (1 - probability)
        weight = tiles.cast * variance
        fisher_info = weight.mT @ (slope[..., [0, 0, 1]] * slope[..., [0, 1, 1]]).copy()
        shrinkage = tiles.cast.mT @ (SPREAD_PRIOR / self.sizes)[tiles.roll_calls, None]
        weighted_position = (
            fisher_info[..., :2] * design[..., 1:2]
            + fisher_info[..., 1:] * design[..., 2:]
        )
        rhs = (tiles.yeas - tiles.cast * probability).mT @ slope + weighted_position
        slope_norm = np.hypot(slope[..., :1], slope[..., 1:])
        # Leverage correction: the share of a ballot's information used to estimate the line instead of the position.
        weighted_cov = (weight * variance).mT @ (
            covariance.reshape(-1, 9).take(tiles.roll_calls, axis=0) * slope_norm**2
        )
        absorbed_info = np.einsum("tvk,tvk->tv", weighted_cov, products)
        sums = tiles.cast.sum(axis=1)[..., None] * design
        max_slope_norm = ((tiles.cast > 0) * slope_norm).max(axis=1)
        return np.dstack(
            [
                fisher_info + shrinkage * [1, 0, 1],
                rhs,
                sums,
                absorbed_info,
                max_slope_norm,
            ]
        )

    def evidence(self) -> pa.Table:
        """Compute ``EVIDENCE`` per chamber, period and seat from a quadratic expansion at the current positions."""
        _, covariance = self._fit()
        totals = np.zeros((len(EVIDENCE), len(self.design)))
        for tiles in self._stacks:
            values = (
                self._column_evidence(tiles, covariance).reshape(-1, len(EVIDENCE)).T
            )
            for total, value, aggregate in zip(totals, values, EVIDENCE.values()):
                (np.add if aggregate == "sum" else np.maximum).at(
                    total, tiles.voters.ravel(), value
                )
        return pa.table(self.keys | dict(zip(EVIDENCE, totals)))


def _random_walk_precision(periods: np.ndarray, drift: float) -> np.ndarray:
    """Return one coordinate's prior precision matrix over the periods: a random walk with a standard normal start."""
    elapsed = periods - periods[0]
    return np.linalg.inv(1 + drift**2 * np.minimum.outer(elapsed, elapsed))


def _solve_seats(
    prior: np.ndarray, precision: np.ndarray, rhs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Solve for each seat's position and covariance in each period, in batches of seats."""
    x = np.empty_like(rhs)
    covariance = np.empty_like(precision)
    batch_size = max(MOST_DENSE_TERMS // prior.size, 1)
    for start in range(0, len(rhs), batch_size):
        batch = slice(start, start + batch_size)
        diagonal = np.einsum("spij,pq->spiqj", precision[batch], np.eye(rhs.shape[1]))
        inverse = np.linalg.inv(prior + diagonal.reshape(-1, *prior.shape)).reshape(
            diagonal.shape
        )
        x[batch] = np.einsum("spiqj,sqj->spi", inverse, rhs[batch])
        covariance[batch] = np.einsum("spipj->spij", inverse)
    return x, covariance


def standard_axes(spreads: pa.Array, precisions: pa.Array) -> pa.Array:
    """Return whitening transforms that give centered positions unit variance, with the higher-precision axis first.

    Each input and output row is a 2 x 2 matrix flattened to a list of four values.
    """
    covariance, precision = (
        array.flatten().to_numpy().reshape(-1, 2, 2) for array in (spreads, precisions)
    )
    variances, directions = np.linalg.eigh(covariance)
    scale = np.sqrt(np.maximum(variances, 1e-3))[:, None, :]
    _, rotation = np.linalg.eigh(
        (directions * scale).mT @ precision @ (directions * scale)
    )
    return pa.array(
        list((directions / scale @ rotation[..., ::-1]).reshape(-1, 4)),
        pa.list_(pa.float64()),
    )


def _build_precision_matrices(cols: dict[str, np.ndarray]) -> np.ndarray:
    return np.array(
        [
            [cols[f"precision_{pair}"] for pair in row]
            for row in (("11", "12"), ("12", "22"))
        ]
    ).T


def _solve_evidence(
    cols: dict[str, np.ndarray],
    seat: np.ndarray,
    period_idx: np.ndarray,
    periods: np.ndarray,
    drift: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Scatter evidence rows into dense arrays indexed by ``seat`` and ``period_idx``, then call ``_solve_seats``."""
    shape = seat.max() + 1, len(periods)
    precision = np.zeros((*shape, 2, 2))
    rhs = np.zeros((*shape, 2))
    precision[seat, period_idx], rhs[seat, period_idx] = (
        _build_precision_matrices(cols),
        np.c_[cols["pull_1"], cols["pull_2"]],
    )
    return _solve_seats(
        np.kron(_random_walk_precision(periods, drift), np.eye(2)), precision, rhs
    )


def solve_paths(evidence: pa.Table, drift: float) -> pa.Table:
    """Take one Newton step along each seat's path and append the ``SOLUTION`` columns. Seats must share a chamber.

    The random walks start at ``first_period`` if that column exists, otherwise at the earliest period in ``evidence``.
    """
    cols = {name: evidence[name].to_numpy() for name in evidence.column_names}
    periods = np.union1d(cols["period"], cols.get("first_period", cols["period"]))
    period_idx, (_, seat) = np.searchsorted(periods, cols["period"]), np.unique(
        cols["seat"], return_inverse=True
    )
    optimum, covariance = _solve_evidence(cols, seat, period_idx, periods, drift)
    previous_x = np.c_[cols["sum_1"], cols["sum_2"]] / cols["n_votes"][:, None]
    step = optimum[seat, period_idx] - previous_x
    max_change = np.zeros(len(optimum))
    np.maximum.at(max_change, seat, cols["steepest"] * np.hypot(*step.T))
    x = previous_x + step * _damping_factor(max_change)[seat, None]
    info_fraction = 1 - cols["absorbed"] / (cols["precision_11"] + cols["precision_22"])
    solution = np.c_[
        x,
        covariance[seat, period_idx].reshape(-1, 4) / info_fraction[:, None],
        (step**2).sum(axis=1),
    ]
    return pa.table(cols | dict(zip(SOLUTION, solution.T)))


def rms_step_size(paths: pa.Table) -> float:
    """Return a chamber's ballot-weighted root mean square of the undamped Newton step from ``solve_paths``."""
    return float(
        np.sqrt(
            np.average(
                paths["squared_step"].to_numpy(), weights=paths["n_votes"].to_numpy()
            )
        )
    )
