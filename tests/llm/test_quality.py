import numpy as np
import pytest
from pyspark.sql.functions import lit, lpad

from quorate.llm.fitting import sample_labelled_texts, minimize
from quorate.llm.frames import steps
from quorate.llm.quality import fit_quality, score_quality
from tests.llm.corpora import (
    collect_with_extras,
    make_documents_df,
    generate_text,
    with_edge_case_rows,
)

RATINGS_SCHEMA = "doc_id long, grade int"


def generate_noisy_text(rng, grade):
    """Generate synthetic text with more symbol noise for lower grades."""
    noise_rate = (0.9, 0.45, 0.15, 0.0)[grade]
    return " ".join(
        word + "###" * (rng.random() < noise_rate)
        for word in generate_text(rng, 200).split()
    )


def test_model_learns_ordered_grades_and_generalizes_to_held_out_documents(spark, rng):
    documents_df = make_documents_df(
        spark,
        with_edge_case_rows([generate_noisy_text(rng, n % 4) for n in range(500)]),
    )
    ratings = [
        *((n, n % 4) for n in range(400)),
        (0, 0),
        (1, None),
        (None, 2),
        (3, 9),
        (500, 3),
        (9999, 1),
    ]
    model = fit_quality(documents_df, spark.createDataFrame(ratings, RATINGS_SCHEMA), 4)
    assert (np.diff(model.thresholds) > 0).all()
    scored_df = score_quality(
        documents_df.withColumn("selected", lit("replaced")), model, least_grade=2
    )
    rows = collect_with_extras(
        scored_df, "doc_id", "text", "expected_grade", "tail_probability", "selected"
    )
    held_out = [
        (n % 4, predicted, selected)
        for n, _, predicted, _, selected in rows
        if n in range(400, 500)
    ]
    assert (
        np.mean([round(predicted) == grade for grade, predicted, _ in held_out]) > 0.9
    )
    assert all(selected == (grade >= 2) for grade, _, selected in held_out)
    assert all(
        0 <= predicted <= 3 and 0 <= tail_prob <= 1
        for _, _, predicted, tail_prob, _ in rows
    )
    assert {
        tuple(outputs) for _, text, *outputs in rows if not (text or "").strip()
    } == {(0.0, 0.0, False)}


def test_grade_distribution_is_uniform_without_ratings(spark, no_documents):
    model = fit_quality(no_documents, spark.createDataFrame([], RATINGS_SCHEMA), 4)
    assert score_quality(no_documents, model).collect() == []
    scored_df = score_quality(make_documents_df(spark, [(1, "some text")]), model)
    assert collect_with_extras(scored_df, "expected_grade", "tail_probability") == [
        pytest.approx((1.5, 0.75))
    ]


@pytest.mark.parametrize(
    ("most_rows", "most_bytes", "expected"),
    [(50, 10**6, 50), (50, 205, 20), (2000, 10**6, 1000)],
)
def test_sample_respects_row_and_byte_limits(spark, most_rows, most_bytes, expected):
    labelled_df = spark.range(1000).select(
        "id", lpad("id", 10, "0").alias("text"), lit(1).alias("grade")
    )
    limits = {"most_rows": most_rows, "most_bytes": most_bytes}
    with steps(spark) as store:
        sample_df = sample_labelled_texts(
            labelled_df,
            labelled_df,
            store,
            id_column="id",
            text="text",
            label="grade",
            **limits,
        )
        assert sample_df.count() == expected


def test_minimize_converges_on_ill_conditioned_quadratic():
    curvature = np.array([1.0, 100.0, 10_000.0])
    optimum = np.array([3.0, -2.0, 0.5])
    solution = minimize(
        lambda x: (curvature @ (x - optimum) ** 2, 2 * curvature * (x - optimum)),
        np.zeros(3),
        1e-12,
    )
    assert solution == pytest.approx(optimum, abs=1e-4)
