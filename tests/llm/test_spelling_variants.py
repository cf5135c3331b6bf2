"""Tests for grouping spelling variants. All words and misspellings are synthetic."""

import itertools
import re
from collections import Counter

import pytest

from quorate.llm import spelling_variants
from quorate.llm.frames import steps
from quorate.llm.spelling_variants import group_spellings, extract_word_occurrences
from tests.comparison import sort_rows, collect_sorted
from tests.llm.corpora import make_documents_df, generate_text, with_edge_case_rows


def is_one_edit_apart(first, second):
    shorter, longer = sorted((first, second), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) == 1
    return len(longer) == len(shorter) + 1 and any(
        longer[:n] + longer[n + 1 :] == shorter for n in range(len(longer))
    )


def brute_force_variants(words, least_length=7, least_count=2, dominance=10):
    counts = {
        word: n
        for word, n in Counter(words).items()
        if word and len(word) >= least_length and n >= least_count
    }
    neighbors = {
        word: [other for other in counts if is_one_edit_apart(word, other)]
        for word in counts
    }
    top_neighbor = {
        word: min(others, key=lambda other: (-counts[other], other))
        for word, others in neighbors.items()
        if others
    }
    parents = {
        word: other
        for word, other in top_neighbor.items()
        if counts[other] >= dominance * counts[word]
    }

    def find_root(word):
        return find_root(parents[word]) if word in parents else word

    return sort_rows(
        (
            w,
            parents.get(w),
            find_root(w),
            n,
            len(neighbors[w]),
            counts.get(parents.get(w)),
        )
        for w, n in counts.items()
    )


def make_occurrences_df(spark, words):
    return make_documents_df(
        spark,
        [(word, "clash", -1) for word in words],
        "word string, form string, n long",
    )


@pytest.mark.parametrize("block_words", [3, 4_096])
def test_grouping_matches_brute_force_on_dense_vocabulary(
    spark, rng, settings, block_words
):
    spellings = [
        "".join(letters)
        for size in range(6)
        for letters in itertools.product("aé😀", repeat=size)
    ]
    words = [
        None,
        *(
            word
            for word in spellings
            for _ in range(rng.choice([0, 1, 1, 2, 2, 4, 9, 20]))
        ),
    ]
    options = {"least_length": 1, "least_count": 1, "dominance": 2}
    with settings(
        {
            "spark.sql.execution.arrow.maxRecordsPerBatch": 50,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    ):
        grouped_df = group_spellings(
            make_occurrences_df(spark, words), block_words=block_words, **options
        )
    assert collect_sorted(grouped_df) == brute_force_variants(words, **options)


def test_handles_chains_ties_transpositions_and_very_long_words(spark):
    counts = {
        "abcdefgh": 2000,
        "abcdefg": 200,
        "abcdefx": 20,
        "abcdeyx": 2,
        "bacdefgh": 2,
        "abcdefgz": 1,
        "abcdef": 9,
    }
    counts |= {
        "tiedwordb": 20,
        "tiedworda": 20,
        "tiedword": 2,
        "y" * 9_000: 20,
        "y" * 8_999: 2,
        "y" * 8_998 + "zz": 2,
    }
    words = list(Counter(counts).elements())
    grouped = collect_sorted(group_spellings(make_occurrences_df(spark, words)))
    assert grouped == brute_force_variants(words)
    assert ("abcdeyx", "abcdefx", "abcdefgh", 2, 1, 20) in grouped
    assert ("tiedword", "tiedworda", "tiedworda", 2, 2, 20) in grouped


def test_words_with_common_prefix_are_partitioned_into_bounded_blocks(spark):
    words = [
        ("commonstart" + "".join(suffix), 2)
        for suffix in itertools.product("abcd", repeat=5)
    ]
    with steps(spark) as store:
        blocks_df = spelling_variants._build_blocks(
            spark.createDataFrame(words, "word string, n long"), 64, store
        )
        assert (
            max(size for _, size in blocks_df.groupBy("block").count().collect()) <= 64
        )


def test_extracts_words_from_edge_case_documents(spark, rng):
    rows = with_edge_case_rows(
        [generate_text(rng, 50), "ÉCOLIERS Écoliers écoliers2naïveté×× short ĀĀĀĀĀĀĀĀ"]
    )
    expected = [
        (doc_id, token.encode().lower().decode())
        for doc_id, text in rows
        for token in re.findall("[A-Za-zÀ-ÿ]+", text or "")
        if len(token) >= 7
    ]
    assert collect_sorted(
        extract_word_occurrences(make_documents_df(spark, rows)), "doc_id", "word"
    ) == sort_rows(expected)


def test_empty_input_returns_no_rows(no_documents):
    assert group_spellings(extract_word_occurrences(no_documents)).collect() == []
