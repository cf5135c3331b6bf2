"""Logistic regression on binomial counts (events out of trials), shared by the forecast models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, exp, lit, log, rint, transform

from quorate import filesystem
from quorate.session import materialize, single_row_df

L2_PENALTY = 1e-4


def smoothed_log_odds(
    events: Column, trials: Column, prior_events: float, prior_trials: float
) -> Column:
    """Return the log odds of an event with additive smoothing, which shrinks small samples towards the prior."""
    events = coalesce(events, lit(0))
    trials = coalesce(trials, lit(0))
    return log(
        (events + prior_events) / (trials - events + prior_trials - prior_events)
    )


def fit(
    df: DataFrame,
    features: Sequence[Column],
    events: Column,
    trials: Column,
    output_dir: str,
    model_name: str,
    bin_width: float = 0.1,
) -> Column:
    """Fit a logistic regression on ``events`` out of ``trials`` and return the predicted probability as a column.

    The model is saved to ``<output_dir>/<model_name>``, and the column is built from the saved copy. A prior of 0.5
    events in one trial is added so that the fit succeeds on empty input. For training only, features are rounded to
    multiples of ``bin_width``, so that identical rows can be aggregated and iterations stay fast.
    """
    binned_features = array(
        *(rint(feature.cast("double") / bin_width).cast("int") for feature in features)
    )
    bin_counts = df.groupBy(binned_features).agg(
        F.sum(events).cast("double"), F.sum(trials).cast("double")
    )
    prior = single_row_df(df.sparkSession, lit([0] * len(features)), lit(0.5), lit(1.0))
    training = (
        bin_counts.union(prior)
        .toDF("cell", "events", "weight")
        .select(
            array_to_vector(
                transform("cell", lambda bin_idx: bin_idx * bin_width)
            ).alias("features"),
            (col("events") / col("weight")).alias("label"),
            "weight",
        )
    )
    estimator = GeneralizedLinearRegression(
        family="binomial", weightCol="weight", regParam=L2_PENALTY, tol=1e-4
    )
    model_path = filesystem.validate_overwrite_path(
        df.sparkSession, f"{output_dir}/{model_name}"
    )
    estimator.fit(materialize(training, "training")).write().overwrite().save(
        model_path
    )
    return predict_probability(features, model_path)


def predict_probability(features: Sequence[Column], model_path: str) -> Column:
    """Load the model at ``model_path`` and return its predicted probability as a native column expression."""
    model = GeneralizedLinearRegressionModel.load(model_path)
    terms = (
        feature.cast("double") * float(weight)
        for feature, weight in zip(features, model.coefficients)
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))
