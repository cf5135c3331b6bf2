"""Tests for the built-in queries and the corpus pipeline, run against the shared tables."""

import hashlib
import html
import re
import zlib

import pytest

import corpus_pipeline
from quorate.llm import plain_sql, queries
from quorate.session import materialize
from tests.comparison import SQL_TYPES, assert_same_rows, connect
from tests.llm.corpora import (
    collect_with_extras,
    make_documents_df,
    apply_random_edits,
    generate_text,
    with_edge_case_rows,
)


@pytest.fixture
def tables(small_dir):
    return connect(small_dir)


@pytest.mark.parametrize(
    "name",
    [
        "benchmark_overlap",
        "near_duplicate_texts",
        "near_duplicate_vectors",
        "archived_pages",
        "phrase_collocations",
    ],
)
def test_query_matches_reference_sql(spark, small_dir, tables, name):
    result_df = getattr(queries, name)(spark, small_dir)
    expected = tables.sql(getattr(plain_sql, name.upper()))
    column_types = [
        (column, SQL_TYPES.get(dtype, dtype.upper()))
        for column, dtype in result_df.dtypes
    ]
    assert column_types == list(zip(expected.columns, map(str, expected.types)))
    assert_same_rows(result_df.collect(), expected.fetchall())


@pytest.mark.parametrize(
    ("query", "decision", "label"),
    [
        (queries.toxicity_scores, "predicted", "toxic"),
        (queries.quality_grades, "kept", "quality"),
    ],
)
def test_classifier_recall_on_held_out_documents(
    spark, data_root, query, decision, label
):
    # Only the largest dataset has enough held-out documents in the minority class to measure recall.
    rows = query(spark, str(data_root / "sf0.1")).collect()
    tables = connect(data_root / "sf0.1")
    true_labels = dict(tables.sql(f"SELECT doc_id, {label} FROM labels").fetchall())
    assert len(rows) == len(tables.sql("FROM documents").fetchall())
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    for value in (0, 1):
        correct = [
            row[decision] == value
            for row in rows
            if row.held_out and true_labels.get(row.doc_id) == value
        ]
        assert sum(correct) >= 0.85 * len(correct) > 0


def test_license_labels_include_reference_sql_phrase_matches(spark, small_dir, tables):
    result_df = queries.license_labels(spark, small_dir)
    expected = tables.sql(plain_sql.LICENSE_PHRASES)
    rows = result_df.collect()
    assert result_df.columns == [*expected.columns, "labels", "score"]
    assert_same_rows((row[:-2] for row in rows), expected.fetchall())
    assert all(
        set(row.base_labels.split(",")) <= {"", *row.labels.split(",")} for row in rows
    )
    assert all(bool(row.labels) == (0.8 <= row.score <= 1) for row in rows)
    assert {"mit", "apache-2", "cc-by-nc", "gpl"} <= {row.labels for row in rows}


def test_main_texts_match_article_content(spark, small_dir, tables):
    expected = []
    for page_id, url, markup in tables.sql("FROM pages").fetchall():
        article = re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        blocks = re.split("</?(?:p|h1)>", re.sub("<br?>", "", article))
        text = "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(
        queries.main_texts(spark, small_dir).drop("n_template_parts").collect(),
        expected,
    )


def test_secret_spans_match_regex_scan(spark, small_dir, tables):
    assign_pattern = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = {
        "assign": (assign_pattern, 2, 8),
        "access": ("AKIA[A-Z0-9]+", 0, 16),
        "hex": ("[0-9a-f]+", 0, 32),
    }
    expected = []
    for doc_id, text in tables.sql("SELECT doc_id, text FROM documents").fetchall():
        spans = [
            (kind, *match.span())
            for kind, (pattern, group, min_length) in rules.items()
            for match in re.finditer(pattern, text, re.ASCII)
            if len(match[group]) >= min_length
        ]
        serialized = ",".join(
            ":".join(map(str, span)) for span in sorted(spans, key=lambda span: span[1])
        )
        expected.append(
            (
                doc_id,
                *map(serialized.count, rules),
                hashlib.sha256(serialized.encode()).hexdigest(),
                serialized,
            )
        )
    assert any(serialized for *_, serialized in expected)
    assert_same_rows(queries.secret_spans(spark, small_dir).collect(), expected)


def test_each_stage_removes_only_expected_documents(spark, small_dir, tables, rng):
    ((passage,),) = tables.sql(
        "SELECT text FROM benchmark ORDER BY item_id LIMIT 1"
    ).fetchall()
    clean_texts = [generate_text(rng, 150) for _ in range(14)]
    texts = [f"{text}\nSubscribe to our letter." for text in clean_texts]
    # Synthetic cases: low-quality text, an exact duplicate, a near duplicate and a benchmark-contaminated document.
    texts += [
        " ".join(f"{word}$$$" for word in clean_texts[0].split()),
        texts[3],
        apply_random_edits(rng, clean_texts[4], 2),
    ]
    texts += [f"{generate_text(rng, 100)} {passage}"]
    rows = [
        (doc_id, text, "xx", None, len(text or ""))
        for doc_id, text in with_edge_case_rows(texts)
    ]
    docs_df = make_documents_df(spark, rows, queries.SCHEMAS["documents"])
    expected_dtypes = docs_df.dtypes
    expected_ids = set(range(18))
    for (_, stage), removed_ids in zip(
        corpus_pipeline.STAGES, [{14}, set(), {15, 16}, {17}]
    ):
        docs_df = materialize(stage(spark, docs_df, small_dir), "stage")
        expected_ids = expected_ids - removed_ids
        output_rows = collect_with_extras(docs_df, "doc_id", "text", "n_chars")
        assert docs_df.dtypes == expected_dtypes
        assert {doc_id for doc_id, _, _ in output_rows} & set(range(18)) == expected_ids
        assert all(
            text.strip() and len(text) == n_chars for _, text, n_chars in output_rows
        )
    assert [doc_id for doc_id, text, _ in output_rows if "Subscribe" in text] == [0]
    encoded = collect_with_extras(
        corpus_pipeline.encode(spark, docs_df, small_dir), "round_trip"
    )
    assert encoded == [(True,)] * len(output_rows)


def test_deduplication_keeps_one_copy_per_passage_and_near_duplicate_group(
    spark, small_dir, rng
):
    passage = generate_text(rng, 60)
    unique_texts = [generate_text(rng, 90) for _ in range(3)]
    texts = [f"{text}\n{passage}" for text in unique_texts]
    expected = list(enumerate([texts[0], *unique_texts[1:]]))
    for n_copies in (2, 3, 12):
        body = "\n".join(generate_text(rng, n_words) for n_words in (70, 20, 110, 30))
        near_duplicates = [f"{body}\n{generate_text(rng, 8)}" for _ in range(n_copies)]
        expected.append((len(texts), near_duplicates[0]))
        texts += near_duplicates
    # These two documents are no longer near duplicates once the first passage is removed.
    second_passage = generate_text(rng, 55)
    suffixes = [generate_text(rng, 14) for _ in range(2)]
    expected += [
        (len(texts), f"{second_passage}\n{suffixes[0]}"),
        (len(texts) + 1, suffixes[1]),
    ]
    texts += [f"{passage}\n{second_passage}\n{suffix}" for suffix in suffixes]
    docs_df = make_documents_df(
        spark,
        [(n, t, "xx", None, len(t)) for n, t in enumerate(texts)],
        queries.SCHEMAS["documents"],
    )
    for stage in (
        corpus_pipeline.remove_recurring_lines,
        corpus_pipeline.remove_near_duplicates,
    ):
        docs_df = materialize(stage(spark, docs_df, small_dir), "stage")
    assert sorted(collect_with_extras(docs_df, "doc_id", "text")) == expected


def test_pipeline_retains_most_documents(spark, tiny_dir):
    encoded = (
        corpus_pipeline.run(spark, tiny_dir).select("doc_id", "round_trip").collect()
    )
    assert len(set(encoded)) == len(encoded) and all(row.round_trip for row in encoded)
    assert (
        0.6
        < len(encoded) / queries.read_table(spark, tiny_dir, "documents").count()
        < 0.9
    )


def test_pipeline_handles_empty_tables(spark, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        spark.createDataFrame([], queries.SCHEMAS[name]).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
