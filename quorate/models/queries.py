"""Entry points for running the models. Each function takes the directory containing the input tables.

Fitted models and their holdout metrics are written to ``output``, which defaults to a new shared scratch directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quorate.models import forecasts, imputation, scaling, titles
from quorate.models.drift import DriftModel, DriftSettings
from quorate.session import run_concurrently, new_scratch_path
from quorate.sources.archive import Archive
from quorate.storage.snapshots import save_snapshot

FIRST_FORECAST_DAY = "2024-01-01"


def ideal_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each member's position on the first principal component of their chamber's votes."""
    return scaling.ideal_points(Archive(spark, data_dir).ballots)


def cluster_members(spark: SparkSession, data_dir: str, *, camps: int = 3) -> DataFrame:
    """Cluster the members of each chamber using only their votes."""
    return scaling.cluster_members(Archive(spark, data_dir).ballots, camps)


def dynamic_ideal_points(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    months_per_period: int = 6,
) -> DataFrame:
    """Estimate members' 2D positions over time, with intervals, and save them with each roll call's cutting line."""
    archive, output = Archive(spark, data_dir), output or new_scratch_path(
        spark, "drift-model"
    )
    model = DriftModel(
        archive.ballots, archive.roster, DriftSettings(months_per_period)
    )
    positions, _ = run_concurrently(
        spark,
        lambda: save_snapshot(model.positions(), output, "positions"),
        lambda: save_snapshot(model.cutting_lines(), output, "cutting_lines"),
    )
    return positions


def cutting_lines(
    spark: SparkSession, data_dir: str, *, months_per_period: int = 6
) -> DataFrame:
    """Return each roll call's cutting line in the ``dynamic_ideal_points`` space and how well it separates the votes."""
    archive = Archive(spark, data_dir)
    return DriftModel(
        archive.ballots, archive.roster, DriftSettings(months_per_period)
    ).cutting_lines()


def predict_absentee_votes(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Predict how absent members would have voted, and save the holdout error of the model and a baseline."""
    archive = Archive(spark, data_dir)
    output = output or new_scratch_path(spark, "absentee-model")
    predictions = imputation.predict_absentee_votes(
        archive.ballots, archive.roster, output
    )
    save_snapshot(
        imputation.compute_holdout_error(predictions), output, "absentee_model_error"
    )
    return predictions.drop("yes", "p_baseline")


def predict_absences(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    first_day: str = FIRST_FORECAST_DAY,
) -> DataFrame:
    """Predict the probability that each member misses each roll call on or after ``first_day``."""
    output = output or new_scratch_path(spark, "absence-model")
    return forecasts.predict_absences(
        Archive(spark, data_dir).ballots, first_day, output
    )


def predict_defeats(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    first_day: str = FIRST_FORECAST_DAY,
) -> DataFrame:
    """Predict the pre-vote probability of defeat for each roll call on or after ``first_day``."""
    archive = Archive(spark, data_dir)
    output = output or new_scratch_path(spark, "defeat-model")
    return forecasts.predict_defeats(
        archive.results, archive.measures, first_day, output
    )


def infer_party(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Infer the party of voters missing from the roster, and save the predictions and holdout accuracy."""
    archive = Archive(spark, data_dir)
    output = output or new_scratch_path(spark, "party-model")
    predictions = save_snapshot(
        imputation.infer_party(archive.ballots, archive.roster),
        output,
        "inferred_parties",
    )
    save_snapshot(
        imputation.compute_holdout_accuracy(predictions),
        output,
        "inferred_parties_accuracy",
    )
    return predictions


def suggest_committee(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Suggest a committee from the title for measures without a referral, which the load would otherwise drop."""
    output = output or new_scratch_path(spark, "title-model")
    return titles.suggest_committee(Archive(spark, data_dir).measure_pages, output)
