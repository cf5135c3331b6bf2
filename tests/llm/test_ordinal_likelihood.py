import numpy as np
import pyarrow as pa

from quorate.llm import quality
from tests.llm.corpora import generate_text


def test_objective_and_gradient_match_dense_reference(rng, monkeypatch):
    n_grades, penalty, minimize_calls = 4, 0.3, []
    grades = np.arange(12) % n_grades
    rows = quality._to_sparse_features(
        pa.array([generate_text(rng, 30) for _ in range(12)])
    )
    monkeypatch.setattr(
        quality, "minimize", lambda *args: minimize_calls.append(args) or args[1]
    )
    quality._fit(
        pa.Table.from_struct_array(rows).append_column("label", pa.array(grades)),
        n_grades,
        penalty,
    )
    ((objective, prior),) = minimize_calls
    features = np.zeros((len(rows), len(prior) - n_grades + 1))
    for dense_row, sparse_row in zip(features, rows.to_pylist()):
        dense_row[sparse_row["slots"]] = sparse_row["values"]

    def compute_dense_loss(params):
        raw_thresholds, weights = np.split(params, [n_grades - 1])
        thresholds = np.cumsum([raw_thresholds[0], *np.exp(raw_thresholds[1:])])
        cumulative_probs = 1 / (1 + np.exp((features @ weights)[:, None] - thresholds))
        likelihoods = np.diff(cumulative_probs, prepend=0, append=1)[
            np.arange(len(grades)), grades
        ]
        regularization = (
            quality.THRESHOLD_PENALTY
            * ((raw_thresholds - prior[: n_grades - 1]) ** 2).sum()
            + penalty * weights @ weights
        )
        return regularization / 2 - np.log(likelihoods).sum()

    np_rng = np.random.default_rng(0)
    point = prior + np_rng.normal(scale=0.3, size=len(prior))
    loss, gradient = objective(point)
    assert np.isclose(loss, compute_dense_loss(point), rtol=1e-9)
    for i in [
        *range(n_grades - 1),
        *(n_grades - 1 + np.argsort(features.sum(axis=0))[-5:]),
    ]:
        step = 1e-4 * (np.arange(len(point)) == i)
        assert np.isclose(
            gradient[i],
            (compute_dense_loss(point + step) - compute_dense_loss(point - step))
            / 2e-4,
            atol=1e-5,
        )
