"""Training utilities shared by the two classifiers: bounded sampling of labelled texts and an L-BFGS optimizer."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, octet_length, xxhash64

from quorate.llm.frames import Materializer, sample_by_hash, null_to_empty

LBFGS_HISTORY_SIZE = 10
SUFFICIENT_DECREASE = 1e-4


def sample_labelled_texts(
    documents: DataFrame,
    labels: DataFrame,
    store: Materializer,
    *,
    id_column: str,
    text: str,
    label: str,
    most_rows: int,
    most_bytes: int,
) -> DataFrame:
    """Sample up to ``most_rows`` distinct, untruncated ``(text, label)`` rows totalling at most ``most_bytes`` of text.

    Sampling is hash-based and therefore deterministic. The sampled labels are broadcast to avoid shuffling the corpus.
    Null labels, and labels whose id is null or matches no document, are dropped. Texts larger than a tenth of
    ``most_bytes`` are also dropped, as they would use up too much of the byte budget.
    """
    valid_labels = labels.select(
        col(id_column).alias("id"), col(label).cast("int").alias("label")
    ).dropna()
    sampled_labels = sample_by_hash(
        valid_labels.distinct(), xxhash64("id", "label"), most_rows
    )
    texts = documents.select(
        col(id_column).alias("id"), null_to_empty(text).alias("text")
    )
    labelled = texts.join(broadcast(sampled_labels), "id").filter(
        octet_length("text") <= most_bytes // 10
    )
    sample = labelled.select("text", "label").distinct()
    sample = store(
        sample.withColumns(
            {"draw": xxhash64("text", "label"), "n_bytes": octet_length("text")}
        )
    )
    sizes = sample.select("draw", "n_bytes").orderBy("draw").limit(most_rows).toArrow()
    selected_hashes = sizes["draw"].to_numpy()[
        np.cumsum(sizes["n_bytes"].to_numpy()) <= most_bytes
    ]
    return sample.filter(
        col("draw") <= int(selected_hashes[-1]) if len(selected_hashes) else lit(False)
    ).drop("n_bytes")


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    initial_point: np.ndarray,
    tolerance: float = 1e-5,
) -> np.ndarray:
    """Minimize a smooth objective returning ``(value, gradient)`` with L-BFGS, until improvement is within tolerance."""
    point, (value, gradient) = initial_point, objective(initial_point)
    history = deque(maxlen=LBFGS_HISTORY_SIZE)
    while True:
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        if history:
            step, grad_diff = history[-1]
            direction = direction * (step @ grad_diff) / (grad_diff @ grad_diff)
        else:
            direction = direction / max(np.linalg.norm(gradient), 1)
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction = (
                direction + (alpha - grad_diff @ direction / (step @ grad_diff)) * step
            )
        new_value, new_gradient = objective(point + direction)
        while not new_value <= value + SUFFICIENT_DECREASE * (gradient @ direction):
            direction = direction / 2
            new_value, new_gradient = objective(point + direction)
        if value - new_value <= tolerance * max(abs(value), 1):
            return point + direction
        if direction @ (new_gradient - gradient) > 0:
            history.append((direction, new_gradient - gradient))
        point = point + direction
        value = new_value
        gradient = new_gradient
