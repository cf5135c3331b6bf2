"""All test texts in this module are synthetic."""

import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quorate.llm import phrase_counts
from quorate.llm.collocations import (
    mine_collocations,
    score_phrases,
    get_top_collocations,
)
from quorate.llm.phrase_counts import PhraseCounts, TaskSizeConfig
from quorate.llm.quotient_filter import KeyCounts, KeyCodec, QuotientFilter
from tests.comparison import sort_rows, collect_sorted
from tests.llm.corpora import make_documents_df, with_edge_case_rows

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, phrase string, score long"


def brute_force_collocations(rows, min_count, subsumption_percent):
    ngram_counts, word_totals = Counter(), Counter()
    for _, text, lang, *_ in rows:
        lang = "und" if lang is None else lang
        for segment in re.split(
            "[.,;:!?\x0a-\x0d]", (text or "").encode().lower().decode()
        ):
            words = tuple(re.findall("[^ \t]+", segment))
            word_totals[lang] += len(words)
            ngram_counts.update(
                (lang, words[i : i + n])
                for n in range(1, 6)
                for i in range(len(words) - n + 1)
            )
    candidates = {
        key: count
        for key, count in ngram_counts.items()
        if len(key[1]) > 1 and count >= min_count
    }
    subsumed = {
        (lang, words[i : i + n])
        for (lang, words), longer_count in candidates.items()
        for n in range(2, len(words))
        for i in range(len(words) - n + 1)
        if 100 * longer_count
        >= subsumption_percent * ngram_counts[lang, words[i : i + n]]
    }
    for lang, words in candidates.keys() - subsumed:
        count, splits = ngram_counts[lang, words], [
            (ngram_counts[lang, words[:k]], ngram_counts[lang, words[k:]])
            for k in range(1, len(words))
        ]
        score, _, head, tail = min(
            (1000 * count * word_totals[lang] // (x * y), k, x, y)
            for k, (x, y) in enumerate(splits)
        )
        yield lang, " ".join(words), count, head, tail, word_totals[lang], score


@pytest.fixture
def rows(rng):
    parts = [
        "a",
        "B",
        "É",
        "é",
        "la la",
        "ever the same five words",
        "x\xa0y",
        "\t",
        ".",
        ", ",
        "\r\n",
        "\x0b",
        "(a)",
    ]
    texts = [" ".join(rng.choices(parts, k=rng.randint(1, 80))) for _ in range(60)] + [
        "la " * 700
    ]
    return [
        (*row, rng.choice(["en", "en", "und", None, ""]), "clash", 0)
        for row in with_edge_case_rows(texts)
    ]


@settings(deadline=None, max_examples=150)
@given(st.integers(2, 5), st.integers(1, 40), st.integers(1, 32), st.integers(0, 2**32))
def test_quotient_filters_round_trip_keys_and_counts(n_ids, id_bits, prefix_bits, seed):
    np_rng = np.random.default_rng(seed)
    codec = KeyCodec(n_ids, id_bits)
    ngrams = np_rng.integers(0, 2**id_bits, (n_ids, 30))
    shards = [
        ngrams[:, np.minimum(np_rng.geometric(0.3, size), 29)] for size in (1, 50, 2000)
    ]
    shard_counts = (KeyCounts.of(codec.keys(shard)) for shard in shards)
    filters = [
        part
        for shard in shard_counts
        for part in QuotientFilter.cut(shard, codec, prefix_bits)
    ]
    keys, counts = KeyCounts.merged(
        [part.counts(codec, prefix_bits) for part in filters]
    )
    assert dict(zip(map(tuple, codec.ids(keys).T), counts)) == Counter(
        map(tuple, np.hstack(shards).T)
    )


def test_filters_are_balanced_and_smaller_than_packed_keys_with_one_byte_counters():
    codec, n_keys = KeyCodec(5, 17), 100_000
    keys = codec.keys([*[np.ones(n_keys, int)] * 4, np.arange(n_keys)])
    filters = list(QuotientFilter.cut(KeyCounts.of(keys), codec, 4))
    assert max(len(part.counters) for part in filters) < 1.1 * n_keys / 16
    assert sum(len(field) for part in filters for field in part[1:]) < n_keys * (
        5 * 17 / 8 + 1
    )


def test_collocations_and_ranks_match_brute_force(spark, rows):
    collocations_df = mine_collocations(
        make_documents_df(spark, rows, DOCUMENTS_SCHEMA), least_count=4
    )
    expected_top = []
    expected = sorted(
        brute_force_collocations(rows, 4, 100),
        key=lambda row: (-row[6], -row[2], row[1].encode()),
    )
    assert collect_sorted(collocations_df) == sort_rows(expected)
    for lang in ("en", "und", ""):
        expected_top += [
            (lang, rank, *row[1:])
            for rank, row in enumerate((r for r in expected if r[0] == lang), 1)
        ][:10]
    assert len(expected_top) == 30 and collect_sorted(
        get_top_collocations(collocations_df, 10)
    ) == sort_rows(expected_top)


def test_matches_brute_force_with_many_shards_multilevel_merges_and_saturated_prefilter(
    spark, rows, no_broadcast, monkeypatch
):
    monkeypatch.setattr(phrase_counts, "MOST_SIEVE_BITS", 64)
    sizes = TaskSizeConfig(shard_bytes=1_000, merge_keys=500, fan_bits=2)
    collocations_df = mine_collocations(
        make_documents_df(spark, rows, DOCUMENTS_SCHEMA),
        least_count=3,
        absorbing_percent=60,
        sizes=sizes,
    )
    assert collect_sorted(collocations_df) == sort_rows(
        brute_force_collocations(rows, 3, 60)
    )


def test_scores_are_exact_beyond_64_bits(spark):
    phrase_count = 10**14
    head_count = 10**14 + 1
    tail_count = 10**15 - 3
    n_words = 10**15 + 7
    words = [(1, "en", "x", head_count), (2, "en", "y", tail_count)]
    counts = PhraseCounts(
        spark.createDataFrame([("en", n_words)], "lang string, n long"),
        spark.createDataFrame(words, "id long, lang string, word string, f long"),
        spark.createDataFrame(
            [([1], head_count), ([2], tail_count)], "ids array<long>, f long"
        ),
    )
    scored_df = score_phrases(
        counts,
        spark.createDataFrame([([1, 2], phrase_count)], "ids array<long>, a long"),
    )
    assert collect_sorted(scored_df) == [
        (
            "en",
            "x y",
            phrase_count,
            head_count,
            tail_count,
            n_words,
            1000 * phrase_count * n_words // (head_count * tail_count),
        )
    ]


@pytest.mark.parametrize(
    "texts", [[], [None, "", " . "], ["rare words"], ["alone."] * 100]
)
def test_corpus_without_frequent_phrases_returns_no_rows(spark, texts):
    documents_df = make_documents_df(
        spark, [(1, text, None, None, None) for text in texts], DOCUMENTS_SCHEMA
    )
    assert get_top_collocations(mine_collocations(documents_df)).collect() == []


def test_filter_row_count_does_not_scale_with_shard_count():
    codec = KeyCodec(2, 10)
    shards = np.random.default_rng(0).integers(1, 1000, (50, 2001), np.uint16)
    ngram_counter = phrase_counts._NgramCounter(
        codec, shards.dtype, [], shards.size, 1, TaskSizeConfig()
    )
    batches = (
        pa.record_batch({"team": [0], "tokens": [tokens.tobytes()]})
        for tokens in shards
    )
    filters = pa.Table.from_batches(ngram_counter._count(6, batches))
    keys, counts = phrase_counts._merge_filter_counts(filters, codec, 6)
    assert dict(zip(map(tuple, codec.ids(keys).T), counts)) == Counter(
        p for row in shards for p in pairwise(row)
    )
    assert len(filters) == 2**6
