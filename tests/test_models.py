"""Test that the models have no data leakage and that the spatial model recovers ground-truth positions."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql import GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, expr, pmod, trunc, when

from quorate import schemas
from quorate.functions.votes import is_yes, is_yes_or_no
from quorate.models import forecasts, imputation, titles
from quorate.models.drift import DriftModel, DriftSettings
from quorate.schemas import ROLL_CALL
from quorate.sources.archive import Archive
from tests.comparison import assert_same_rows, collect_sorted
from tests.samples import at, make_ballot, make_measure_page, make_referral

FIRST_DAY = "2024-01-01"


@pytest.fixture
def tables(spark, tiny_dir):
    return Archive(spark, tiny_dir)


def replace_where(df, column, value, condition):
    return df.withColumn(column, when(expr(condition), value).otherwise(col(column)))


def test_holdout_votes_do_not_leak_into_predictions(tables, output):
    holdout_condition = (
        "vote = 'A favor' AND (measure_id + roll_no + length(member)) % 5 = 0"
    )
    original, flipped = (
        imputation.predict_absentee_votes(ballots, tables.roster, output)
        for ballots in (
            tables.ballots,
            replace_where(tables.ballots, "vote", "En contra", holdout_condition),
        )
    )
    assert_same_rows(
        *(
            collect_sorted(predictions, *ROLL_CALL, "member", "p_yes")
            for predictions in (original, flipped)
        )
    )
    _, model_error, baseline_error = imputation.compute_holdout_error(original).first()
    assert model_error < baseline_error


def test_holdout_parties_do_not_leak_into_predictions(tables):
    rosters = tables.roster, replace_where(
        tables.roster, "party", "ZZZ", "length(member) % 5 = 0"
    )
    original, relabeled = (
        imputation.infer_party(tables.ballots, roster) for roster in rosters
    )
    assert collect_sorted(original.drop("party")) == collect_sorted(
        relabeled.drop("party")
    )
    assert imputation.compute_holdout_accuracy(relabeled).first().accuracy == 0


def get_first_sitting_after(df, cutoff):
    return df.where(col("vote_date") > cutoff).agg(F.min("vote_date")).first()[0]


def test_absence_forecast_ignores_same_day_and_future_votes(tables, output):
    cutoff = get_first_sitting_after(tables.ballots, "2024-06-01")
    predictions = (
        forecasts.predict_absences(ballots, FIRST_DAY, output)
        .where(col("vote_date") <= cutoff)
        .drop("absent")
        .collect()
        for ballots in (
            tables.ballots,
            replace_where(
                tables.ballots, "vote", "Ausente", f"vote_date >= '{cutoff}'"
            ),
        )
    )
    assert_same_rows(*predictions)


def test_defeat_forecast_ignores_same_day_and_future_outcomes(tables, output):
    cutoff = get_first_sitting_after(tables.results, "2024-06-01")
    predictions = (
        forecasts.predict_defeats(results, tables.measures, FIRST_DAY, output).where(
            col("vote_date") <= cutoff
        )
        for results in (
            tables.results,
            replace_where(
                tables.results, "outcome", "Derrotada", f"vote_date >= '{cutoff}'"
            ),
        )
    )
    assert_same_rows(*(df.drop("defeated").collect() for df in predictions))


def test_suggest_committee_uses_full_title_and_only_training_labels(spark, output):
    examples = {
        1: ("Para abrir hospitales", ["Salud"]),
        2: ("Para cerrar hospitales", ["Salud"]),
        3: ("Para abrir escuelas", ["Aulas"]),
        5: ("Para cerrar escuelas", ["Held out"]),
        6: ("Para " + "algo " * 3_000 + "ESCUELAS", []),
        7: ("", []),
    }
    pages = [
        (
            measure_id,
            measure_id,
            at(),
            200,
            make_measure_page(make_referral(*committees), title=title),
        )
        for measure_id, (title, committees) in examples.items()
    ]
    suggestions = titles.suggest_committee(
        spark.createDataFrame(pages, schemas.MEASURE_PAGES.schema), output
    )
    assert collect_sorted(suggestions) == [
        (5, True, "Aulas"),
        (6, False, "Aulas"),
        (7, False, "Salud"),
    ]


@pytest.mark.parametrize(
    "task_ballots", [DriftSettings.task_ballots, 0], ids=["in_tasks", "in_stages"]
)
def test_spatial_model_recovers_true_positions_and_member_drift(
    spark, archive_of, task_ballots
):
    rng = np.random.default_rng(0)
    years = range(2021, 2025)
    true_positions = np.tile(rng.normal(size=(30, 2)), (len(years), 1, 1))
    true_positions[:, 0, 0] = [-1.2, -0.4, 0.4, 1.2]
    ballots = []
    for year, positions in zip(years, true_positions):
        for roll_no in range(150):
            utility = (
                rng.normal()
                + positions @ rng.normal(size=2, scale=(3, 1.5))
                + rng.logistic(size=30)
            )
            votes = np.where(utility > 0, "A favor", "En contra")
            for seat, vote in enumerate(votes.tolist()):
                ballots.append(
                    make_ballot(
                        f"m{seat:02}", vote, vote_date=date(year, 5, 3), roll_no=roll_no
                    )
                )
    tables = Archive(spark, archive_of(ballots=ballots))

    settings = DriftSettings(
        months_per_period=12, drift=0.25, task_ballots=task_ballots
    )
    model = DriftModel(tables.ballots, tables.roster, settings)
    estimates = model.positions().orderBy("period_start", "member").toPandas()
    x = estimates[["x1", "x2"]].to_numpy()
    ground_truth = np.c_[true_positions.reshape(-1, 2), np.ones(len(estimates))]
    # The axes are only identifiable up to a linear transformation, so align the true positions to them first.
    aligned = ground_truth @ np.linalg.lstsq(ground_truth, x)[0]
    assert (np.corrcoef(x.T, aligned.T).diagonal(2) > 0.97).all()
    assert abs(np.corrcoef(x[:, 0], ground_truth[:, 0])[0, 1]) > 0.9
    assert (
        (estimates.x1_low < aligned[:, 0]) & (aligned[:, 0] < estimates.x1_high)
    ).mean() > 0.85
    assert np.linalg.norm(x[-30:] - x[:30], axis=1).argmax() == 0

    lines = model.cutting_lines().orderBy("vote_date", "roll_no").toPandas()
    projections = lines[["slope1", "slope2"]].to_numpy().reshape(4, 150, 2) @ x.reshape(
        4, 30, 2
    ).transpose(0, 2, 1)
    predicted = (projections.reshape(600, 30) + lines[["intercept"]].to_numpy()) > 0
    correct = predicted == np.array([row[4] == "A favor" for row in ballots]).reshape(
        600, 30
    )
    assert list(correct.sum(axis=1)) == list(lines.n_explained) and correct.mean() > 0.8


def test_seat_bucketed_fit_matches_unbucketed_fit_for_oversized_chamber(
    spark, archive_of, monkeypatch
):
    rng, ballots = np.random.default_rng(1), []
    positions = rng.normal(size=(12, 2))
    # Members in the last bucket first appear in the second period.
    for year, n_seats in ((2021, 10), (2022, 12), (2024, 12)):
        for roll_no in range(40):
            utility = positions @ rng.normal(size=2, scale=(3, 1.5)) + rng.logistic(
                size=12
            )
            for seat, vote in enumerate(
                np.where(utility > 0, "A favor", "En contra").tolist()[:n_seats]
            ):
                ballots.append(
                    make_ballot(
                        f"m{seat:02}", vote, vote_date=date(year, 5, 3), roll_no=roll_no
                    )
                )
    tables = Archive(spark, archive_of(ballots=ballots))
    original_apply = GroupedData.applyInArrow

    def fit_model(**task_limits):
        model = DriftModel(
            tables.ballots,
            tables.roster,
            DriftSettings(months_per_period=12, tolerance=0.15, **task_limits),
        )
        results = model.positions().orderBy(
            "period_start", "member"
        ), model.cutting_lines().orderBy(*ROLL_CALL)
        convergence = model.paths.select("move").distinct()
        return [
            df.toPandas().select_dtypes("number").to_numpy()
            for df in (*results, convergence)
        ]

    def apply_with_seat_limit(grouped_data, func, schema):
        def check_and_apply(table):
            if len(table["seat"].unique()) > 5:
                raise ValueError("A group holds too many seats.")
            return func(table)

        return original_apply(grouped_data, check_and_apply, schema)

    unbucketed = fit_model()
    monkeypatch.setattr(GroupedData, "applyInArrow", apply_with_seat_limit)
    for actual, expected in zip(fit_model(task_ballots=0, task_seats=5), unbucketed):
        np.testing.assert_allclose(actual, expected, atol=1e-4)


@pytest.mark.parametrize(
    "task_ballots", [DriftSettings.task_ballots, 0], ids=["in_tasks", "in_stages"]
)
def test_fit_reports_non_convergence_at_iteration_limit(tables, task_ballots):
    model = DriftModel(
        tables.ballots,
        tables.roster,
        DriftSettings(most_passes=1, task_ballots=task_ballots),
    )
    for result in (model.positions(), model.cutting_lines()):
        assert collect_sorted(result.select("converged").distinct()) == [(False,)]


def test_spatial_model_beats_majority_baseline_on_holdout_votes(tables):
    yes_no_ballots = tables.ballots.where(is_yes_or_no())
    is_holdout = pmod(F.hash(*ROLL_CALL, "member"), 10) == 0
    model = DriftModel(
        yes_no_ballots.where(~is_holdout),
        tables.roster,
        DriftSettings(months_per_period=12),
    )
    holdout = yes_no_ballots.where(is_holdout).withColumn(
        "period_start", trunc("vote_date", "year")
    )
    majorities = (
        yes_no_ballots.where(~is_holdout)
        .groupBy(*ROLL_CALL)
        .agg((avg(is_yes().cast("int")) > 0.5).alias("majority"))
    )
    with_positions = holdout.join(
        model.positions(), ["chamber_id", "member", "period_start"]
    )
    predictions = expr("intercept + slope1 * x1 + slope2 * x2 > 0"), col("majority")
    scored = with_positions.join(model.cutting_lines(), ROLL_CALL).join(
        majorities, ROLL_CALL
    )
    model_errors, majority_errors = scored.agg(
        *(count_if(prediction != is_yes()) for prediction in predictions)
    ).first()
    assert model_errors < 0.7 * majority_errors
