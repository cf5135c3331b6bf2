"""A quality classifier trained on graded ratings using ordinal regression with a cumulative logit link.

A single weight vector over hashed features maps each text to a latent score. Ordered thresholds divide the score
range into grades: ``P(grade >= k) = sigmoid(score - thresholds[k - 1])``.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, size

from quorate.llm.arrays import (
    combine_hashes,
    to_list_array,
    mix64,
    counts_to_group_ids,
    find_runs,
    is_run_start,
    to_struct_array,
)
from quorate.llm.fitting import sample_labelled_texts, minimize, sigmoid
from quorate.llm.frames import apply_in_chunks, null_to_empty, steps, with_struct_fields
from quorate.llm.words import NOT_SPACE, TokenizedTexts

FEATURE_BITS = 16
# Smoothing term added to the word count, so that very short texts do not get extreme relative frequencies.
PRIOR_WORDS = 8
THRESHOLD_PENALTY = 0.01


def _build_byte_classes() -> np.ndarray:
    """Map uppercase letters, digits and all other letters to one class each. Punctuation maps to itself."""
    classes = np.arange(256, dtype=np.uint64)
    for first, last in ("az", "AZ", "09"):
        classes[ord(first) : ord(last) + 1] = ord(first)
    classes[128:] = ord("a")
    return classes


BYTE_CLASSES = _build_byte_classes()


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse features as per-text feature counts, indices and values (square roots of relative frequencies).

    Each word yields three features: its hash, its shape, and whether it ends a trigram seen earlier in the text.
    """
    words = TokenizedTexts(texts, NOT_SPACE)
    rows = words.rows().view(np.uint64)
    hashes = words.hashes()
    shape_offsets = (
        words.starts,
        np.maximum(words.ends - 2, words.starts),
        words.ends - 1,
    )
    shapes = combine_hashes(
        *(BYTE_CLASSES[words.data[offsets]] for offsets in shape_offsets)
    )
    in_same_text = rows[2:] == rows[:-2]
    trigrams = combine_hashes(hashes[:-2], hashes[1:-1], hashes[2:])[in_same_text]
    trigrams = np.sort(
        rows[2:][in_same_text] << np.uint64(44) | trigrams >> np.uint64(20)
    )
    repeat_hashes = mix64(is_run_start(trigrams) + np.uint64(1))
    feature_groups = (
        (rows, hashes),
        (rows, shapes),
        (trigrams >> np.uint64(44), repeat_hashes),
    )
    keys = [
        row_ids << np.uint64(FEATURE_BITS) | features >> np.uint64(64 - FEATURE_BITS)
        for row_ids, features in feature_groups
    ]
    keys = np.sort(
        np.concatenate(keys).astype(np.min_scalar_type(len(texts) << FEATURE_BITS))
    )
    starts, counts = find_runs(keys)
    row_ids, indices = np.divmod(keys[starts].astype(np.int64), 1 << FEATURE_BITS)
    return (
        np.bincount(row_ids, minlength=len(texts)),
        indices,
        np.sqrt(counts / (words.counts[row_ids] + PRIOR_WORDS)),
    )


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray
    thresholds: np.ndarray

    def grade(self, texts: pa.Array, least_grade: int) -> pa.Array:
        counts, indices, values = _extract_features(texts)
        scores = np.bincount(
            counts_to_group_ids(counts), self.weights[indices] * values, len(texts)
        )
        tail_probs = sigmoid(scores[:, None] - self.thresholds) * (counts > 0)[:, None]
        return to_struct_array(
            expected_grade=tail_probs.sum(axis=1),
            tail_probability=tail_probs[:, least_grade - 1],
        )


def _compute_thresholds(parameters: np.ndarray) -> np.ndarray:
    """Convert unconstrained parameters (the first threshold, then log increments) to increasing thresholds."""
    return np.cumsum(np.append(parameters[0], np.exp(parameters[1:])))


def _fit(sample: pa.Table, n_grades: int, penalty: float) -> QualityModel:
    """Fit the model by maximizing the L2-penalized likelihood. An empty sample makes all grades equally likely."""
    grades = sample["label"].to_numpy()
    indices, values = (sample[name].combine_chunks() for name in ("slots", "values"))
    counts = indices.value_lengths().to_numpy()
    row_starts = np.cumsum(counts) - counts
    indices, values = (
        indices.flatten().to_numpy().astype(np.intp),
        values.flatten().to_numpy(),
    )
    uniform_thresholds = np.log(np.arange(1, n_grades) / np.arange(n_grades - 1, 0, -1))
    prior = np.concatenate(
        [
            uniform_thresholds[:1],
            np.log(np.diff(uniform_thresholds)),
            np.zeros(1 << FEATURE_BITS),
        ]
    )
    l2_strength = np.where(
        np.arange(len(prior)) < n_grades - 1, THRESHOLD_PENALTY, penalty
    )

    def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        threshold_params, weights = np.split(parameters, [n_grades - 1])
        scores = np.add.reduceat(weights[indices] * values, row_starts)
        bounds = np.concatenate(
            [[-np.inf], _compute_thresholds(threshold_params), [np.inf]]
        )
        upper_margin = bounds[grades + 1] - scores
        lower_margin = scores - bounds[grades]
        widths = np.diff(bounds)[grades]
        # Factor sigmoid(upper_margin) - sigmoid(-lower_margin) into a product so that its log is numerically stable.
        loss = (
            np.logaddexp(0, -upper_margin)
            + np.logaddexp(0, -lower_margin)
            - np.log1p(-np.exp(-widths))
        )
        lower_term = sigmoid(-lower_margin)
        upper_term = sigmoid(-upper_margin)
        width_term = 1 / np.expm1(widths)
        bound_grad = np.bincount(grades, lower_term + width_term, n_grades + 1)
        bound_grad = bound_grad - np.bincount(
            grades + 1, upper_term + width_term, n_grades + 1
        )
        threshold_grad = np.cumsum(bound_grad[-2:0:-1])[::-1] * np.append(
            1, np.exp(threshold_params[1:])
        )
        weight_grad = np.bincount(
            indices, np.repeat(upper_term - lower_term, counts) * values, len(weights)
        )
        l2_grad = l2_strength * (parameters - prior)
        return (
            loss.sum() + l2_grad @ (parameters - prior) / 2,
            np.append(threshold_grad, weight_grad) + l2_grad,
        )

    with np.errstate(over="ignore", divide="ignore", invalid="ignore"):
        threshold_params, weights = np.split(minimize(objective, prior), [n_grades - 1])
    return QualityModel(weights, _compute_thresholds(threshold_params))


def _to_sparse_features(texts: pa.Array) -> pa.Array:
    counts, indices, values = _extract_features(texts)
    return to_struct_array(
        slots=to_list_array(counts, indices.astype(np.int32)),
        values=to_list_array(counts, values.astype(np.float32)),
    )


def fit_quality(
    documents: DataFrame,
    ratings: DataFrame,
    n_grades: int,
    *,
    id_column: str = "doc_id",
    text: str = "text",
    grade: str = "grade",
    sample_rows: int = 8_000,
    sample_bytes: int = 24 * 1024 * 1024,
    penalty: float = 0.3,
) -> QualityModel:
    """Fit a quality model on ``ratings``, which grade a subset of ids from 0 (worst) to ``n_grades - 1``.

    The training sample contains at most ``sample_rows`` untruncated texts totalling at most ``sample_bytes``.
    Null grades, out-of-range grades and texts without words are ignored, and rows are deduplicated by text and
    grade. With no ratings, all grades are equally likely for every text.
    """
    if n_grades < 2:
        raise ValueError("There must be at least two grades.")
    valid_ratings = ratings.filter(col(grade).between(0, n_grades - 1))
    with steps(documents.sparkSession) as store:
        limits = {"most_rows": sample_rows, "most_bytes": sample_bytes}
        sample = sample_labelled_texts(
            documents,
            valid_ratings,
            store,
            id_column=id_column,
            text=text,
            label=grade,
            **limits,
        )
        sample = with_struct_fields(
            sample,
            apply_in_chunks(
                _to_sparse_features,
                "slots array<int>, values array<float>",
                col("text"),
            ),
        )
        training_table = (
            sample.filter(size("slots") > 0).drop("text").toArrow().sort_by("draw")
        )
    return _fit(training_table, n_grades, penalty)


def score_quality(
    documents: DataFrame,
    model: QualityModel,
    *,
    text: str = "text",
    least_grade: int = 1,
    confidence: float = 0.5,
) -> DataFrame:
    """Add ``expected_grade``, ``tail_probability`` (``P(grade >= least_grade)``) and ``selected`` columns.

    A document is selected if its tail probability is at least ``confidence``. Null texts and texts without words
    get grade 0 with probability 1.
    """
    if not 1 <= least_grade <= len(model.thresholds):
        raise ValueError(f"The least grade must be from 1 to {len(model.thresholds)}.")
    grade_fn = partial(model.grade, least_grade=least_grade)
    scored_df = with_struct_fields(
        documents,
        apply_in_chunks(
            grade_fn,
            "expected_grade double, tail_probability double",
            null_to_empty(text),
        ),
    )
    return scored_df.withColumn("selected", col("tail_probability") >= confidence)
