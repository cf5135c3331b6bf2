import math
import os
from collections import Counter
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql.functions import col

from quorate.llm.piece_lattice import (
    DEFAULT_MODEL,
    Lattice,
    Vocabulary,
    load_vocabulary,
)
from quorate.llm.piece_sampling import decode_pieces, sample_batch, sample_segmentations
from tests.llm.corpora import (
    collect_with_extras,
    make_documents_df,
    generate_text,
    with_edge_case_rows,
)

PIECE_SCORES = {
    b" ": -2.0,
    b"a": -1.5,
    b"b": -1.7,
    b" a": -2.5,
    b"ab": -2.0,
    b"ba": -3.0,
    b" ab": -4.0,
    b"aba": -3.5,
}
TOY_VOCABULARY = Vocabulary(
    [*PIECE_SCORES, *(bytes([byte]) for byte in range(256))],
    dict(enumerate(PIECE_SCORES.values())),
    range(len(PIECE_SCORES), len(PIECE_SCORES) + 256),
)


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


def enumerate_segmentations(text, alpha):
    """Return the probability of every segmentation of the text under the toy vocabulary."""

    def segment(suffix):
        if not suffix:
            yield (), 0.0
        for piece_id, (piece, score) in enumerate(PIECE_SCORES.items()):
            if suffix.startswith(piece):
                yield from (
                    ((piece_id, *ids), score + tail_score)
                    for ids, tail_score in segment(suffix[len(piece) :])
                )

    weights = {
        ids: math.exp(alpha * score) for ids, score in segment(b" " + text.encode())
    }
    return {ids: weight / sum(weights.values()) for ids, weight in weights.items()}


def sample(texts, vocabulary, k, alpha=1.0, seeds=None):
    seeds = (
        np.random.default_rng(0).integers(2**63, size=len(texts))
        if seeds is None
        else seeds
    )
    return (
        sample_batch(pa.array(texts), pa.array(seeds), vocabulary, k, alpha)
        .field("samples")
        .to_pylist()
    )


def test_returns_all_segmentations_when_k_exceeds_their_count():
    expected = enumerate_segmentations("abab aba", 0.7)
    (samples,) = sample(["abab aba"], TOY_VOCABULARY, len(expected) + 3, 0.7)
    assert len(samples) == len(expected)
    assert {
        tuple(draw["ids"]): math.exp(draw["log_probability"]) for draw in samples
    } == pytest.approx(expected)
    assert {draw["log_inclusion"] for draw in samples} == {0}
    assert all(a["perturbed"] >= b["perturbed"] for a, b in zip(samples, samples[1:]))


def test_samples_are_drawn_without_replacement_and_inclusion_scores_are_unbiased():
    probs = enumerate_segmentations("aba ab", 1.0)
    n = 30_000
    trials = sample(["aba ab"] * n, TOY_VOCABULARY, 3)
    first_counts, second_counts = (
        Counter(tuple(samples[rank]["ids"]) for samples in trials) for rank in (0, 1)
    )
    estimates = Counter()
    for draw in (draw for samples in trials for draw in samples):
        estimates[tuple(draw["ids"])] += math.exp(
            draw["log_probability"] - draw["log_inclusion"]
        )
    for ids, prob in probs.items():
        second_prob = sum(
            first_prob * prob / (1 - first_prob)
            for first_ids, first_prob in probs.items()
            if first_ids != ids
        )
        assert first_counts[ids] / n == pytest.approx(prob, abs=4 * math.sqrt(prob / n))
        assert second_counts[ids] / n == pytest.approx(
            second_prob, abs=4 * math.sqrt(second_prob / n)
        )
        assert estimates[ids] / n == pytest.approx(prob, abs=4 * math.sqrt(prob / n))


def test_samples_depend_on_seed_but_not_on_batch(vocabulary, rng):
    text = generate_text(rng, 300)
    (unbatched,) = sample([text], vocabulary, 3, seeds=[1])
    _, same_seed, different_seed = sample(
        [generate_text(rng, 50), text, text], vocabulary, 3, seeds=[5, 1, 2]
    )
    assert unbatched == same_seed != different_seed


def test_noise_bound_pruning_does_not_change_samples(vocabulary, rng, monkeypatch):
    texts = [generate_text(rng, 200) for _ in range(50)]
    pruned = sample(texts, vocabulary, 4)
    monkeypatch.setattr("quorate.llm.piece_sampling.LARGEST_NOISE", math.inf)
    assert sample(texts, vocabulary, 4) == pruned


@pytest.mark.parametrize("run_bytes", [1, 50, 2_000])
def test_chunked_search_matches_full_lattice_search(vocabulary, rng, run_bytes):
    unambiguous_text = "😀" * 700
    texts = [
        "a",
        generate_text(rng, 600),
        "",
        "b c",
        unambiguous_text,
        unambiguous_text + generate_text(rng, 400),
        "ab" * 1_500 + " end",
    ]
    search = partial(
        sample_batch,
        pa.array(texts),
        pa.array(range(len(texts))),
        vocabulary,
        k=3,
        alpha=0.5,
    )
    assert search(run_bytes=run_bytes).to_pylist() == search().to_pylist()


def test_lattice_size_is_bounded_for_long_text(vocabulary, rng, monkeypatch):
    sizes = []

    def record_lattice_size(*args, **kwargs):
        lattice = Lattice(*args, **kwargs)
        sizes.append(lattice.n_bytes)
        return lattice

    monkeypatch.setattr("quorate.llm.piece_sampling.Lattice", record_lattice_size)
    (result,) = sample_batch(
        pa.array([generate_text(rng, 20_000)]),
        pa.array([1]),
        vocabulary,
        3,
        0.5,
        run_bytes=5_000,
    )
    assert result["round_trip"].as_py() and max(sizes) < 5_100


def test_samples_are_distinct_and_decode_to_original_text(spark, vocabulary, rng):
    rows = with_edge_case_rows(
        [
            generate_text(rng, 40),
            "  two  spaces ",
            "梦と漢字\r\n\ttab",
            "<s> <0x41> </s>",
            " " * 100,
        ]
    )
    sampled_df = sample_segmentations(make_documents_df(spark, rows), vocabulary)
    decoded_df = sampled_df.withColumn(
        "decoded", decode_pieces(col("samples")[0]["ids"], vocabulary)
    )
    model = sentencepiece.SentencePieceProcessor(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )
    results = collect_with_extras(
        decoded_df, "doc_id", "text", "samples", "round_trip", "decoded"
    )
    samples_by_row = {}
    assert len(results) == len(rows)
    for doc_id, text, samples, round_trip, decoded_text in results:
        assert round_trip and decoded_text == (text or "")
        assert {model.decode(draw["ids"]) for draw in samples} == {text or ""}
        assert len({tuple(draw["ids"]) for draw in samples}) == len(samples)
        assert samples_by_row.setdefault((doc_id, text), samples) == samples
    assert len(samples_by_row[rows[0]]) == 3
    assert [draw["ids"] for draw in samples_by_row[None, None]] == [[]]


def test_decode_handles_null_special_and_invalid_ids(spark, vocabulary):
    lead_byte_id = int(vocabulary.byte_ids[0xC3])
    rows = [
        (None,),
        ([],),
        ([1, 2],),
        ([lead_byte_id],),
        ([5, None],),
        ([-1],),
        ([10**6],),
    ]
    decoded_df = spark.createDataFrame(rows, "ids array<int>").select(
        decode_pieces(col("ids"), vocabulary)
    )
    assert [text for (text,) in decoded_df.collect()] == [
        None,
        "",
        "",
        "�",
        None,
        None,
        None,
    ]


def test_empty_input_returns_no_rows(no_documents, vocabulary):
    assert sample_segmentations(no_documents, vocabulary).collect() == []
