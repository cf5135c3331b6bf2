"""Tests for toxicity scoring and model fitting. All insults and threats are synthetic test data."""

import pytest

from quorate.llm.abuse_grammar import (
    TOKEN_CLASSES,
    ABUSE_LABELS,
    GrammarWeights,
    build_abuse_cascade,
    abuse_grammar,
)
from quorate.llm.fitting import sample_labelled_texts
from quorate.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_with_extras,
    make_documents_df,
    generate_text,
    with_edge_case_rows,
)

LABELS_SCHEMA = "doc_id long, toxic int"
WEIGHTS = GrammarWeights()
EXPECTED_EVIDENCE = {
    "You are an IDIOT.": 1.0,
    "Idiot that you are": 1.0,
    "What an idiot": WEIGHTS.unaimed_insult,
    "You were there. An idiot spoke.": WEIGHTS.unaimed_insult,
    "You blockheads": 0.5,
    "You are not an idiot": WEIGHTS.negated,
    "You aren’t an idiot": WEIGHTS.negated,
    "No, you idiot": 1.0,
    "They said you are an idiot": WEIGHTS.reported,
    "“Go. You idiot” was on the wall": WEIGHTS.reported,
    '"Hello" to you idiot': 1.0,
    "They said you are not an idiot": WEIGHTS.reported * WEIGHTS.negated,
    "They said: you idiot": WEIGHTS.reported,
    "They said so, but you are an idiot": 1.0,
    "I told you, you are an idiot": 1.0,
    "I said it and I will kill you": 1.0,
    'My 5" screen broke. You are an idiot. I will kill you.': 2.0,
    'It is 5" wide. You idiot. It is 7" high': 1.0,
    'Never "closed. You idiot': 1.0,
    "I'll kill you": 1.0,
    "I will never kill you": WEIGHTS.negated,
    "That could hurt you": WEIGHTS.threat_without_intent,
    "Kill the process": WEIGHTS.threat_without_intent * WEIGHTS.unaimed_threat,
    "You idiot, I will kill you! You idiot": 3.0,
    "You are kind": 0.0,
    "word " * 50_000 + "you idiot": 1.0,
    **dict.fromkeys(EDGE_CASE_TEXTS, 0.0),
}


def test_clauses_are_weighted_by_grammar(spark):
    model = ToxicityModel({"idiot": 1.0, "block*": 0.5})
    scored_df = score_toxicity(
        make_documents_df(spark, list(enumerate(EXPECTED_EVIDENCE))), model
    )
    actual = {
        text: rest
        for text, *rest in collect_with_extras(
            scored_df, "text", "evidence", "score", "clauses"
        )
    }
    assert {
        text: evidence for text, (evidence, _, _) in actual.items()
    } == pytest.approx(EXPECTED_EVIDENCE)
    assert all(
        0 < score < 1 and (score >= 0.5) == (evidence >= 0.5)
        for evidence, score, _ in actual.values()
    )
    assert actual["You were there. An idiot spoke."][2] == [
        {"text": "an idiot spoke", "weight": WEIGHTS.unaimed_insult}
    ]


def test_composed_grammar_matches_brute_force_path_enumeration(rng):
    def transduce(transducer, symbols):
        paths = [((), 0, 1.0)]
        for symbol in symbols:
            arcs = (
                (path, arc)
                for path in paths
                for arc in transducer.arcs[path[1]][symbol]
            )
            paths = [
                ((*text, output), state, acc * weight)
                for (text, _, acc), (output, state, weight) in arcs
            ]
        return [(text, acc * transducer.finals[state]) for text, state, acc in paths]

    cascade = build_abuse_cascade(WEIGHTS)
    for _ in range(2_000):
        clause = [
            (rng.choice(TOKEN_CLASSES), rng.random()) for _ in range(rng.randint(0, 12))
        ]
        parses = [([symbol for symbol, _ in clause], 1.0)]
        for stage in cascade:
            parses = [
                (text, acc * weight)
                for inputs, acc in parses
                for text, weight in transduce(stage, inputs)
            ]
        abuse_weights = (
            weight * clause[n][1]
            for text, weight in parses
            for n, label in enumerate(text)
            if label in ABUSE_LABELS
        )
        assert abuse_grammar(WEIGHTS).weigh(clause) == pytest.approx(sum(abuse_weights))


def test_sampling_drops_only_oversized_texts(spark):
    docs_df = make_documents_df(
        spark, [(n, str(n) * (1 if n % 20 else 2_000)) for n in range(100)]
    )
    labels_df = spark.createDataFrame([(n, 0) for n in range(100)], LABELS_SCHEMA)
    columns = {"id_column": "doc_id", "text": "text", "label": "toxic"}
    assert (
        sample_labelled_texts(
            docs_df,
            labels_df,
            lambda df: df,
            **columns,
            most_rows=100,
            most_bytes=1_000,
        ).count()
        == 95
    )


def test_learned_lexicon_generalizes_to_held_out_documents(spark, rng):
    def make_text(is_toxic):
        insults = (
            rng.sample(["wretch", "wretches", "ölgötze", "lout", "oaf"], 2)
            if is_toxic
            else []
        )
        return " ".join([generate_text(rng, 40), *insults, generate_text(rng, 40)])

    true_labels = [n % 5 == 0 for n in range(400)]
    docs_df = make_documents_df(
        spark, with_edge_case_rows([make_text(is_toxic) for is_toxic in true_labels])
    )
    labels = [
        *((n, int(true_labels[n])) for n in range(300)),
        (0, 1),
        (1, None),
        (None, 1),
        (3, 7),
        (400, 0),
        (9999, 1),
    ]
    model = fit_toxicity(docs_df, spark.createDataFrame(labels, LABELS_SCHEMA))
    assert {"wretc*", "ölgötze", "lout", "oaf"} <= set(model.lexicon)
    held_out_df = score_toxicity(docs_df.filter("doc_id between 300 and 399"), model)
    assert all(
        (score >= 0.5) == true_labels[n]
        for n, score in collect_with_extras(held_out_df, "doc_id", "score")
    )


def test_learns_prefix_of_rare_insults_despite_frequent_benign_match(spark, rng):
    insults = [f"grub{vowel}{consonant}" for vowel in "aeiou" for consonant in "klmnp"]
    toxic_texts = [
        f"{generate_text(rng, 30)} {' '.join(rng.sample(insults, 3))}"
        for _ in range(12)
    ]
    texts = toxic_texts + [f"{generate_text(rng, 30)} grubstake" for _ in range(100)]
    labels_df = spark.createDataFrame(
        [(n, int(n < len(toxic_texts))) for n in range(len(texts))], LABELS_SCHEMA
    )
    model = fit_toxicity(make_documents_df(spark, list(enumerate(texts))), labels_df)
    held_out_df = score_toxicity(
        make_documents_df(spark, [(1, "You grubworm"), (2, "Your grubstake")]), model
    )
    assert {
        n: score >= 0.5
        for n, score in collect_with_extras(held_out_df, "doc_id", "score")
    } == {1: True, 2: False}
    with pytest.raises(ValueError, match="most_entries"):
        fit_toxicity(
            make_documents_df(spark, list(enumerate(texts))), labels_df, most_entries=1
        )


def test_fit_on_empty_input_keeps_defaults(spark, no_documents):
    model = fit_toxicity(
        no_documents, spark.createDataFrame([], LABELS_SCHEMA), known_words={"oaf": 1.0}
    )
    assert model == ToxicityModel({"oaf": 1.0})
    assert score_toxicity(no_documents, model).collect() == []
