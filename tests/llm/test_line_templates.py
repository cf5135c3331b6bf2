import re
from collections import Counter, defaultdict

import pytest

from quorate.llm import queries
from quorate.llm.line_templates import (
    TemplateTree,
    drop_recurring_lines,
    find_recurring_templates,
)
from tests.comparison import connect, sort_rows, collect_sorted
from tests.llm.corpora import (
    collect_with_extras,
    make_documents_df,
    get_physical_plan,
    generate_text,
    with_edge_case_rows,
)

TREE = TemplateTree(least_documents=4)
NAMES = ["ana", "bo", "cruz", "dee", "eli", "fen"]


@pytest.fixture
def corpus(rng):
    """Map each synthetic document to the lines expected to remain after cleaning."""
    expected_lines = {}
    for n, name in enumerate(NAMES):
        content_lines = [
            generate_text(rng, 30),
            "",
            f"Posted by {generate_text(rng, 6)}",
            f"{n} {n + 1} {n * 7}",
        ]
        content_lines += ["Seen in just three texts"] * (n < 3)
        byline = f"Posted by {name} in the {name[::-1]}x forum today"
        pagination = f"Page {n} of 12,\tsee http://a.example/{name}\r"
        expected_lines[
            "\n".join([byline, *content_lines, pagination, "Share", "Share"])
        ] = content_lines
    expected_lines["Share"] = []
    return expected_lines


def test_drops_only_recurring_lines(spark, corpus, rng, no_broadcast):
    duplicate_text = generate_text(rng, 20) + "\nsecond line"
    repetitive_text = "again and again\n" * 9
    rows = with_edge_case_rows([*corpus, repetitive_text, *[duplicate_text] * 9])
    cleaned_df = drop_recurring_lines(make_documents_df(spark, rows), TREE)
    assert "Python" not in get_physical_plan(cleaned_df).replace(
        "applySchemaToPythonRDD", ""
    )
    expected = [
        (
            (i, "\n".join(corpus[text]), text.count("\n") + 1 - len(corpus[text]))
            if text in corpus
            else (i, text, 0)
        )
        for i, text in rows
    ]
    assert sort_rows(
        collect_with_extras(cleaned_df, "doc_id", "text", "n_lines_dropped")
    ) == sort_rows(expected)


def test_variable_fields_become_wildcards(spark, corpus):
    assert collect_sorted(
        find_recurring_templates(
            make_documents_df(spark, list(enumerate(corpus))), TREE
        )
    ) == [
        ("Page <*> of <*> see <*>", 6),
        ("Posted by <*> in the <*> forum today", 6),
        ("Share", 7),
    ]


def test_keep_first_preserves_lines_in_first_document(spark, corpus):
    first, *others = corpus
    cleaned_df = drop_recurring_lines(
        make_documents_df(spark, list(enumerate(corpus))), TREE, keep_first=True
    )
    assert collect_sorted(cleaned_df, "doc_id", "text") == list(
        enumerate([first, *("\n".join(corpus[t]) for t in others)])
    )


@pytest.mark.parametrize("keep_first", [False, True])
def test_min_document_frequency_is_two_for_passages_and_ten_for_short_lines(
    spark, rng, no_broadcast, keep_first
):
    shared_prefix = generate_text(rng, 80)
    duplicate_text = generate_text(rng, 70)
    repeated_line = generate_text(rng, 60)
    cases = [
        ([generate_text(rng, n_words)] * n_texts, True)
        for n_words, n_texts in [(51, 2), (86, 3), (300, 9), (50, 10)]
    ]
    cases += [
        ([f"{shared_prefix} today", f"{shared_prefix} again"], True),
        ([generate_text(rng, 50)] * 9, False),
    ]
    texts = [
        duplicate_text,
        duplicate_text,
        duplicate_text,
        f"{repeated_line}\n{repeated_line}",
    ]
    expected = list(texts)
    for lines, is_recurring in cases:
        for n, line in enumerate(lines):
            unique_line = generate_text(rng, 120)
            texts.append(f"{unique_line}\n{line}")
            expected.append(
                unique_line if is_recurring and (n or not keep_first) else texts[-1]
            )
    cleaned_df = drop_recurring_lines(
        make_documents_df(spark, list(enumerate(texts))), keep_first=keep_first
    )
    assert collect_sorted(cleaned_df, "doc_id", "text") == sort_rows(
        enumerate(expected)
    )


def brute_force_clean(rows, tree):
    """Drop recurring lines in pure Python as a reference, keeping each passage in its first document."""

    def to_pattern(line):
        tokens = re.findall(r"\S+", line, re.ASCII)
        masked = [
            "<*>" if re.search("[0-9@]|://", token) else token for token in tokens
        ]
        return tuple(
            masked if any(char.isalpha() for char in "".join(masked)) else tokens
        )

    def get_branch_keys(pattern):
        suffix = pattern[tree.leading_tokens :]
        n = max(min(len(suffix), tree.stretches), 1)
        segments = (
            suffix[k * len(suffix) // n : (k + 1) * len(suffix) // n] for k in range(n)
        )
        return [
            (len(pattern), pattern[: tree.leading_tokens], *segment)
            for segment in enumerate(segments)
        ]

    def get_min_documents(pattern):
        return (
            tree.least_passage_documents
            if len(pattern) > tree.short_tokens
            else tree.least_documents
        )

    def get_most_frequent(patterns):
        return max(patterns, key=lambda pattern: (counts[pattern], " ".join(pattern)))

    def select_representative(pattern, neighbours):
        candidate = get_most_frequent(neighbours)
        is_frequent = sum(map(counts.get, neighbours)) >= get_min_documents(pattern)
        is_similar = (
            sum(a == b for a, b in zip(pattern, candidate)) / len(pattern)
            >= tree.similarity
        )
        return candidate if is_frequent and is_similar else pattern

    lines = [
        (doc_id, text, line, to_pattern(line))
        for doc_id, text in sorted(rows)
        for line in text.split("\n")
    ]
    counts = Counter(pattern for *_, pattern in lines if pattern)
    branches = defaultdict(list)
    texts_by_template = defaultdict(dict)
    for pattern in counts:
        for branch_key in get_branch_keys(pattern):
            branches[branch_key].append(pattern)
    templates = {
        pattern: get_most_frequent(
            [
                select_representative(pattern, branches[key])
                for key in get_branch_keys(pattern)
            ]
        )
        for pattern in counts
    }
    for _, text, _, pattern in lines:
        texts_by_template[templates.get(pattern)][text] = True
    retained_lines = {doc_id: [] for doc_id, _ in rows}
    for doc_id, text, line, pattern in lines:
        texts = texts_by_template[templates.get(pattern)]
        if (
            not pattern
            or len(texts) < get_min_documents(pattern)
            or len(pattern) > tree.short_tokens
            and text == next(iter(texts))
        ):
            retained_lines[doc_id].append(line)
    return [
        (doc_id, "\n".join(doc_lines)) for doc_id, doc_lines in retained_lines.items()
    ]


def test_line_dedup_query_matches_brute_force(spark, small_dir):
    rows = connect(small_dir).sql("SELECT doc_id, text FROM documents").fetchall()
    expected = sort_rows(brute_force_clean(rows, TemplateTree()))
    assert (
        collect_sorted(queries.line_dedup(spark, small_dir), "doc_id", "text")
        == expected
        != sort_rows(rows)
    )


def test_empty_input_returns_no_rows(no_documents):
    assert drop_recurring_lines(no_documents).count() == 0
