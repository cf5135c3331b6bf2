"""A two-dimensional spatial voting model in which member positions drift over time.

A member at position x in a period votes yes on that period's roll calls with probability
sigmoid(intercept + slope . x), so each roll call has a cutting line, intercept + slope . x = 0. Positions follow a
random walk across periods, and both positions and lines have normal priors. The posterior mode is found by
alternating two steps, neither of which can decrease the posterior:

1. Given the positions, fit each roll call independently. This step reads the ballots and can be partitioned
   arbitrarily by roll call. It returns only the evidence: a few summary statistics per member and period.
2. Given the evidence, update each member's path with one Newton step. The cost scales with the number of seats in
   the chamber, not the number of roll calls.

Small chambers run all iterations in a single task. For large chambers, each step is a Spark stage: roll calls are
fitted in blocks, each of which receives its voters' positions once, and paths are solved in buckets of seats, so no
task or row holds a whole chamber. The axes are standardized once at the end, using aggregates, and the cutting lines
are fitted to the standardized positions. Intervals are derived from the curvature at the mode, discounted by the
share of information used to estimate the lines from the same ballots; they are still somewhat too narrow.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    floor,
    lit,
    make_date,
    pmod,
    shiftright,
    size,
    sqrt,
    transform,
    when,
    xxhash64,
    year,
)

from quorate.functions.votes import FOCUS_PARTY, is_yes, is_yes_or_no
from quorate.models.drift_steps import (
    EVIDENCE,
    LINE_TERMS,
    PERIOD,
    SOLUTION,
    RollCalls,
    rms_step_size,
    solve_paths,
    standard_axes,
)
from quorate.operators.skew import (
    join_in_groups,
    join_sized,
    join_skewed,
    estimate_partition_count,
)
from quorate.reports.floor import matrix_legend
from quorate.reports.parties import get_party_per_person
from quorate.schemas import PERSON, ROLL_CALL
from quorate.session import StoreStep, materialize, working_tables

AXES = ["x1", "x2"]
SEAT_PERIOD_KEY = [*PERIOD, "seat"]
BLOCK_KEY = ["chamber_id", "block"]
Z_95 = 1.96


def _typed(names: list[str], data_type: str) -> str:
    return ", ".join(f"{name} {data_type}" for name in names)


EVIDENCE_SCHEMA = (
    f"chamber_id bigint, period int, seat int, {_typed(EVIDENCE, 'double')}"
)
SOLVED_COLUMNS = [*SEAT_PERIOD_KEY, *EVIDENCE, *SOLUTION]
SOLVED_SCHEMA = f"{EVIDENCE_SCHEMA}, {_typed(SOLUTION, 'double')}"
CUTTING_LINES_SCHEMA = (
    f"chamber_id bigint, measure_id bigint, vote_date date, roll_no smallint, {_typed(LINE_TERMS, 'double')}, "
    f"{_typed([f'{term}_error' for term in LINE_TERMS], 'double')}, n_votes bigint, n_explained bigint"
)


@dataclass(frozen=True)
class DriftSettings:
    """Drift model settings. Distances are in model units, in which a chamber's members have a spread of one to two.

    ``drift`` is the prior standard deviation of the position change per period. A chamber has converged when the RMS
    distance to the optimal positions for its lines is below ``tolerance``. Each iteration increases the posterior,
    which is bounded, so every fit converges unless ``most_passes`` caps the iterations. ``left_party`` only sets the
    orientation of the axes. ``task_ballots`` and ``task_seats`` only affect task size.
    """

    months_per_period: int = 6
    drift: float = 0.15
    tolerance: float = 0.03
    most_passes: int | None = None
    left_party: str = FOCUS_PARTY
    task_ballots: int = 250_000
    task_seats: int = 2_000


def _init_seats(yes_no_votes: DataFrame, roster: DataFrame) -> DataFrame:
    """Index each chamber's voters from 0 and initialize positions from a party hash plus per-member jitter."""
    seats = matrix_legend(yes_no_votes).select(
        *PERSON, (col("position") - 1).alias("seat")
    )
    initial_coords = {
        axis: F.hash(lit(axis), "party") / 2**30 + F.hash(lit(axis), "member") / 2**32
        for axis in AXES
    }
    return join_sized(seats, get_party_per_person(roster), PERSON, "left").withColumns(
        initial_coords
    )


def _build_roll_calls(
    yes_no_votes: DataFrame, seats: DataFrame, months_per_period: int
) -> DataFrame:
    month = year("vote_date") * 12 + F.month("vote_date") - 1
    period = floor(month / months_per_period).cast("int").alias("period")
    # Pack the seat and vote into one integer, which is much cheaper to collect than a struct.
    return (
        join_in_groups(
            yes_no_votes,
            seats.select(*PERSON, "seat"),
            PERSON,
            together=ROLL_CALL,
            task_as="task",
        )
        .groupBy(*ROLL_CALL, "task")
        .agg(collect_list(2 * col("seat") + is_yes().cast("int")).alias("votes"))
        .select(
            *ROLL_CALL,
            period,
            transform("votes", lambda vote: shiftright(vote, 1)).alias("seats"),
            transform("votes", lambda vote: vote % 2 == 1).alias("yeas"),
        )
    )


def _assign_blocks(roll_calls: DataFrame, task_ballots: int) -> DataFrame:
    """Hash each roll call to a ``block``, splitting its chamber into ``n_blocks`` of about ``task_ballots`` ballots."""
    n_blocks = (
        ceil(F.sum(size("yeas")) / max(task_ballots, 1)).cast("int").alias("n_blocks")
    )
    oversized = materialize(
        roll_calls.groupBy("chamber_id").agg(n_blocks).filter(col("n_blocks") > 1),
        "blocks",
    )
    with_counts = join_skewed(
        roll_calls, oversized, ["chamber_id"], "left", spread_by=ROLL_CALL
    ).fillna({"n_blocks": 1})
    return with_counts.withColumn(
        "block", pmod(xxhash64(*ROLL_CALL), "n_blocks").cast("int")
    )


def _get_block_voters(roll_calls: DataFrame) -> DataFrame:
    """Return the distinct (period, seat) pairs with votes in each block."""
    return roll_calls.select(
        *BLOCK_KEY, "n_blocks", "period", explode("seats").alias("seat")
    ).distinct()


def _placed(voters: DataFrame, paths: DataFrame) -> DataFrame:
    """Inner join ``_get_block_voters`` rows to positions in ``paths``: at most one row per seat, period and block."""
    return join_sized(
        voters.select(*SEAT_PERIOD_KEY, "block"),
        paths.select(*SEAT_PERIOD_KEY, *AXES),
        SEAT_PERIOD_KEY,
    )


def _apply_per_block(
    roll_calls: DataFrame,
    positions: DataFrame,
    func: Callable[[pa.Table, RollCalls], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to the roll calls of each block that has voter ``positions``."""

    def process_block(rows: pa.Table, block_positions: pa.Table) -> pa.Table:
        return (
            func(rows, RollCalls(rows, block_positions))
            if len(rows) and len(block_positions)
            else pa.table({})
        )

    # The data is small but compute-heavy, so its partitions must not be coalesced by size.
    n_tasks = estimate_partition_count(roll_calls)
    blocks, position_groups = (
        df.repartition(n_tasks, *BLOCK_KEY).groupBy(*BLOCK_KEY)
        for df in (roll_calls, positions)
    )
    return blocks.cogroup(position_groups).applyInArrow(process_block, schema)


def _fit_in_tasks(
    roll_calls: DataFrame, positions: DataFrame, settings: DriftSettings
) -> DataFrame:
    def fit_chamber(_: pa.Table, chamber: RollCalls) -> pa.Table:
        for iteration in itertools.count(1):
            paths = solve_paths(chamber.evidence(), settings.drift)
            if (
                rms_step := rms_step_size(paths)
            ) < settings.tolerance or iteration == settings.most_passes:
                return paths.select(SOLVED_COLUMNS).append_column(
                    "move", pa.array([rms_step] * len(paths))
                )
            chamber.move_voters(paths)

    return _apply_per_block(
        roll_calls, positions, fit_chamber, f"{SOLVED_SCHEMA}, move double"
    )


def _ballot_weighted_mean(value: Column) -> Column:
    """Return an aggregate expression for the mean of ``value`` over seat-periods, weighted by vote count."""
    return F.sum(value * col("n_votes")) / F.sum("n_votes")


def _compute_chamber_axes(solved: DataFrame) -> DataFrame:
    """Compute each chamber's ``center`` and the row-major ``axes`` matrix that standardizes its positions."""
    x = [col(axis) for axis in AXES]
    stats = solved.groupBy("chamber_id").agg(
        array(*map(_ballot_weighted_mean, x)).alias("center"),
        array(
            *(
                _ballot_weighted_mean(a * b)
                - _ballot_weighted_mean(a) * _ballot_weighted_mean(b)
                for a in x
                for b in x
            )
        ).alias("spread"),
        array(*(F.sum(f"precision_{pair}") for pair in ("11", "12", "12", "22"))).alias(
            "precision"
        ),
    )
    axes = arrow_udf(standard_axes, "array<double>")("spread", "precision")
    return stats.select("chamber_id", "center", axes.alias("axes"))


def _project_onto_axes(solved: DataFrame, chambers: DataFrame) -> DataFrame:
    """Project the solved positions onto their chamber's axes and compute their standard errors."""
    center, dims = col("center"), range(len(AXES))
    axes = [[col("axes")[2 * i + k] for k in dims] for i in dims]
    x = (sum((col(AXES[i]) - center[i]) * axes[i][k] for i in dims) for k in dims)
    errors = (
        sqrt(
            sum(
                col(f"covariance_{i + 1}{j + 1}") * axes[i][k] * axes[j][k]
                for i in dims
                for j in dims
            )
        )
        for k in dims
    )
    projected_cols = (
        value.alias(name)
        for name, value in zip([*AXES, "error1", "error2"], [*x, *errors])
    )
    return join_skewed(
        solved, chambers, ["chamber_id"], spread_by=SEAT_PERIOD_KEY
    ).select(*SEAT_PERIOD_KEY, *projected_cols, col("n_votes").cast("bigint"), "move")


def _fit_in_stages(
    roll_calls: DataFrame, voters: DataFrame, settings: DriftSettings, store: StoreStep
) -> Iterator[DataFrame]:
    """Yield the paths of the chambers that finish in each iteration, and keep iterating on the rest."""
    first_periods = store(
        roll_calls.groupBy("chamber_id").agg(F.min("period").alias("first_period"))
    )
    active_voters = voters
    for iteration in itertools.count(1):
        evidence = (
            _apply_per_block(
                roll_calls,
                active_voters,
                lambda _, block: block.evidence(),
                EVIDENCE_SCHEMA,
            )
            .groupBy(*SEAT_PERIOD_KEY)
            .agg(
                *(
                    call_function(aggregate, name).alias(name)
                    for name, aggregate in EVIDENCE.items()
                )
            )
        )
        solved = store(
            join_skewed(
                evidence,
                first_periods,
                ["chamber_id"],
                spread_by=SEAT_PERIOD_KEY,
                skew_like=roll_calls,
            )
            .withColumn("bucket", floor(col("seat") / settings.task_seats))
            .groupBy("chamber_id", "bucket")
            .applyInArrow(
                lambda bucket: solve_paths(bucket, settings.drift).select(
                    SOLVED_COLUMNS
                ),
                SOLVED_SCHEMA,
            )
        )
        rms_steps = store(
            solved.groupBy("chamber_id").agg(
                sqrt(_ballot_weighted_mean(col("squared_step"))).alias("move")
            )
        )
        is_active = (col("move") >= settings.tolerance) & lit(
            iteration != settings.most_passes
        )
        n_active, n_finished = rms_steps.agg(
            count_if(is_active), count_if(~is_active)
        ).first()
        if n_active and not n_finished:
            active_voters = _placed(voters, solved)
            continue
        paths = join_skewed(
            solved, rms_steps, ["chamber_id"], spread_by=SEAT_PERIOD_KEY
        )
        yield paths.filter(~is_active)
        if not n_active:
            return
        active_voters = _placed(voters, paths.filter(is_active))


def _fit(
    roll_calls: DataFrame,
    voters: DataFrame,
    seats: DataFrame,
    settings: DriftSettings,
    store: StoreStep,
) -> DataFrame:
    """Fit the paths of all chambers, returning one row per seat and period with votes."""
    positions = store(
        join_sized(
            voters, seats.select("chamber_id", "seat", *AXES), ["chamber_id", "seat"]
        )
    )
    is_large = col("n_blocks") > 1
    small_chamber_paths = _fit_in_tasks(
        roll_calls.filter(~is_large), positions.filter(~is_large), settings
    )
    if positions.filter(is_large).isEmpty():
        return small_chamber_paths
    large_chamber_inputs = (
        store(df.filter(is_large)) for df in (roll_calls, positions)
    )
    return reduce(
        DataFrame.union,
        _fit_in_stages(*large_chamber_inputs, settings, store),
        small_chamber_paths,
    )


def _compute_cutting_lines(rows: pa.Table, block: RollCalls) -> pa.Table:
    return pa.table({name: rows[name] for name in ROLL_CALL} | block.cutting_lines())


class DriftModel:
    """Spatial voting model fitted to the yes/no votes of every chamber."""

    def __init__(self, ballots: DataFrame, roster: DataFrame, settings: DriftSettings):
        yes_no_votes = ballots.filter(is_yes_or_no())
        seats = materialize(_init_seats(yes_no_votes, roster), "seats")
        self.settings = settings
        with working_tables(ballots.sparkSession) as store:
            roll_calls = store(
                _build_roll_calls(yes_no_votes, seats, settings.months_per_period)
            )
            self.roll_calls = materialize(
                _assign_blocks(roll_calls, settings.task_ballots), "votes"
            )
            self.voters = materialize(_get_block_voters(self.roll_calls), "voters")
            solved = store(_fit(self.roll_calls, self.voters, seats, settings, store))
            self.paths = materialize(
                _project_onto_axes(solved, store(_compute_chamber_axes(solved))),
                "paths",
            )

        self.seat_periods = join_sized(
            self.paths, seats.drop(*AXES), ["chamber_id", "seat"]
        )
        signs = (self._sign(axis).alias(f"{axis}_sign") for axis in AXES)
        converged = (F.max("move") < settings.tolerance).alias("converged")
        self.chambers = materialize(
            self.seat_periods.groupBy("chamber_id").agg(*signs, converged), "chambers"
        )

    def _sign(self, axis: str) -> Column:
        """Return an aggregate for the sign that makes the mean of the left party (or seat 0 if absent) negative."""
        party_mean = avg(when(col("party") == self.settings.left_party, col(axis)))
        return when(
            coalesce(party_mean, avg(when(col("seat") == 0, col(axis)))) > 0, -1
        ).otherwise(1)

    def _oriented(
        self, rows: DataFrame, col_names: list[str], spread_by: list[str]
    ) -> DataFrame:
        """Apply the chamber's axis signs to the two given columns and add its ``converged`` flag."""
        with_signs = join_skewed(
            rows,
            self.chambers,
            ["chamber_id"],
            spread_by=spread_by,
            skew_like=self.roll_calls,
        )
        oriented_cols = {
            name: col(name) * col(f"{axis}_sign") for name, axis in zip(col_names, AXES)
        }
        return with_signs.withColumns(oriented_cols).select(*rows.columns, "converged")

    def positions(self) -> DataFrame:
        """Return each member's position, with 95% intervals, for every period in which they voted yes or no."""
        first_month = col("period") * self.settings.months_per_period
        intervals = [
            (col(f"x{axis}") + sign * Z_95 * col(f"error{axis}")).alias(
                f"x{axis}{suffix}"
            )
            for axis in (1, 2)
            for suffix, sign in (("", 0), ("_low", -1), ("_high", 1))
        ]
        return self._oriented(self.seat_periods, AXES, ["seat"]).select(
            *PERSON,
            "party",
            make_date(floor(first_month / 12), first_month % 12 + 1, lit(1)).alias(
                "period_start"
            ),
            "n_votes",
            *intervals,
            "converged",
        )

    def cutting_lines(self) -> DataFrame:
        """Return each roll call's cutting line, its standard errors and the number of correctly classified votes."""
        lines = _apply_per_block(
            self.roll_calls,
            _placed(self.voters, self.paths),
            _compute_cutting_lines,
            CUTTING_LINES_SCHEMA,
        )
        return self._oriented(lines, ["slope1", "slope2"], ROLL_CALL)
