import re
import string

import numpy as np
import pyarrow as pa
import pytest

from quorate.llm.decontamination import WORD_CHAR_PATTERN, WuManber, find_contamination
from quorate.llm.words import TokenizedTexts
from tests.comparison import sort_rows
from tests.llm.corpora import (
    collect_with_extras,
    make_documents_df,
    generate_text,
    with_edge_case_rows,
    words,
)

ITEMS_SCHEMA = "item_id long, text string"


def tokenize(text):
    lowercased = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    return list(re.finditer(r"[a-z0-9\x80-\U0010ffff]+", lowercased))


def brute_force_search(text, items):
    token_matches = tokenize(text)
    tokens = [word[0] for word in token_matches]
    hit_positions = set()
    item_ids = set()
    for item_id, item in items:
        item = [word[0] for word in tokenize(item)]
        ngrams = {tuple(item[n : n + 10]) for n in range(max(len(item) - 9, 1))}
        size = min(len(item), 10)
        for start in range(len(tokens) if size else 0):
            if tuple(tokens[start : start + size]) in ngrams:
                hit_positions.update(range(start, start + size))
                item_ids.add(item_id)
    spans = [
        {"start": token_matches[n].start(), "end": token_matches[n].end()}
        for n in sorted(hit_positions)
    ]
    return len(token_matches), spans, sorted(map(str, item_ids - {None}))


@pytest.mark.parametrize("shard_bytes", [1_000_000, 15_000])
def test_find_contamination_matches_brute_force(spark, rng, shard_bytes):
    long_item = words(rng, 40)
    other_item = words(rng, 25)
    items = [
        (9, " ".join(long_item)),
        (10, ", ".join(long_item[20:35])),
        (10, " ".join(other_item)),
        (3, "Zebra"),
        (3, "Zebra"),
    ]
    items += [
        (4, "one two three"),
        (None, "nameless item"),
        (5, None),
        (6, "?!"),
        (7, "ho " * 12),
    ]
    texts = [
        f"{generate_text(rng, n)} {'-'.join(long_item[n : 2 * n])} {generate_text(rng, 300)}"
        for n in (9, 10, 11, 17, 20)
    ]
    texts += [
        "😀 ZEBRA, zebras",
        "one two",
        "three",
        "One_Two\nThree",
        "a nameless item",
        "ho " * 400,
        "ho " * 9,
    ]
    texts += [
        " ".join(other_item[:5]),
        " ".join(other_item[5:14]),
        f"{generate_text(rng, 20_000)} {' '.join(other_item[-10:])}",
    ]
    rows = with_edge_case_rows(texts)
    result_df = find_contamination(
        make_documents_df(spark, rows),
        spark.createDataFrame(items, ITEMS_SCHEMA),
        shard_bytes=shard_bytes,
    )
    assert sort_rows(
        collect_with_extras(result_df, "doc_id", "n_words", "hit_words", "item_ids")
    ) == sort_rows((doc_id, *brute_force_search(text, items)) for doc_id, text in rows)


def test_shifts_skip_most_of_uncontaminated_text(rng, monkeypatch):
    matcher = WuManber(pa.array([" ".join(words(rng, 10)) for _ in range(200)]), 10)
    probed_positions = []
    original_slots = matcher._slots
    monkeypatch.setattr(
        matcher,
        "_slots",
        lambda symbols, ends: probed_positions.extend(ends)
        or original_slots(symbols, ends),
    )
    matcher.stops(
        TokenizedTexts(
            pa.array([generate_text(rng, 10_000)]), WORD_CHAR_PATTERN
        ).hashes()
    )
    assert len(probed_positions) < 10_000 / 6


def test_hash_collision_is_not_reported_as_match():
    matcher = WuManber(pa.array(["red fox"]), 2)
    tokenized = TokenizedTexts(pa.array(["red hen"]), WORD_CHAR_PATTERN)
    colliding_hashes = TokenizedTexts(pa.array(["red fox"]), WORD_CHAR_PATTERN).hashes()
    assert len(matcher.stops(colliding_hashes)) == 1
    assert len(matcher.search(tokenized, colliding_hashes, np.zeros(2, int))[0]) == 0


def test_handles_empty_inputs(spark, no_documents):
    assert (
        find_contamination(
            no_documents, spark.createDataFrame([(1, "a b")], ITEMS_SCHEMA)
        ).count()
        == 0
    )
    result_df = find_contamination(
        make_documents_df(spark, [(1, "a b")]), spark.createDataFrame([], ITEMS_SCHEMA)
    )
    assert collect_with_extras(result_df, "n_words", "hit_words", "item_ids") == [
        (2, [], [])
    ]
