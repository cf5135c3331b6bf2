"""All test texts and nonsense-word templates in this module are synthetic."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from quorate.llm.license_scan import (
    DEFAULT_TEMPLATES,
    NOTICES,
    WORD_PATTERN,
    LicenseTemplate,
    find_licenses,
    find_license_matches,
)
from tests.comparison import sort_rows
from tests.llm.corpora import (
    SYLLABLES,
    collect_with_extras,
    make_documents_df,
    apply_random_edits,
    get_physical_plan,
    generate_text,
    with_edge_case_rows,
)


def tokenize(text):
    return re.findall(WORD_PATTERN, (text or "").encode().lower().decode())


def brute_force_scan(text, templates, stride):
    """Check fuzzy templates against every block and verbatim templates at every word offset."""
    words, matches = tokenize(text), []
    for template_index, template in enumerate(templates):
        template_words = tokenize(template.text)
        if template.verbatim:
            starts = (
                i
                for i in range(len(words))
                if words[i : i + len(template_words)] == template_words
            )
            matches += [
                (i, i + len(template_words), template_index, template.label, 1.0)
                for i in starts
            ]
            continue
        for start in range(0, max(len(words) - stride, 1), stride):
            block = words[start : start + 2 * stride]
            if 100 * (
                overlap := len(set(template_words) & set(block))
            ) >= template.percent * len(set(template_words)):
                matches.append(
                    (
                        start,
                        start + len(block),
                        template_index,
                        template.label,
                        overlap / len(set(template_words)),
                    )
                )
    return len(words), sorted(matches)


def assert_equals_brute_force(spark, rows, templates=DEFAULT_TEMPLATES, stride=64):
    documents_df = make_documents_df(spark, rows).withColumns(
        {"licenses": lit("clash"), "n_words": lit("clash")}
    )
    results = collect_with_extras(
        find_licenses(documents_df, templates, stride=stride),
        "doc_id",
        "n_words",
        "licenses",
    )
    actual = [
        (doc_id, n_words, [tuple(match.values()) for match in matches])
        for doc_id, n_words, matches in results
    ]
    assert sort_rows(actual) == sort_rows(
        (doc_id, *brute_force_scan(text, templates, stride)) for doc_id, text in rows
    )
    return actual


def test_filters_have_no_false_negatives_at_any_threshold(spark, rng, no_broadcast):
    def generate_skewed_text(n_words):
        return " ".join(rng.choices(SYLLABLES, range(1, len(SYLLABLES) + 1), k=n_words))

    templates = [
        LicenseTemplate(
            f"t{n}",
            generate_skewed_text(rng.randint(1, 6)),
            rng.choice([1, 50, 67, 80, 100]),
        )
        for n in range(12)
    ]
    templates += [
        LicenseTemplate("phrase", phrase, verbatim=True)
        for phrase in ("zü zü", "vo ti zü", "never seen")
    ]
    results = assert_equals_brute_force(
        spark, [(n, generate_skewed_text(n)) for n in range(60)], templates, stride=6
    )
    assert sum(len(matches) for *_, matches in results) > 500


def test_matches_phrases_across_blocks_lines_and_punctuation(spark):
    texts = [
        "x " * n + "Under the\nMIT  license: cc-by-nc, CC_BY_NC"
        for n in (0, *range(58, 66), *range(122, 130))
    ]
    texts += [
        "the license under MIT",
        "Apache License, Version 20",
        "under the MİT license",
        "cc by ncé",
    ]
    results = assert_equals_brute_force(spark, with_edge_case_rows(texts))
    assert {
        len(matches)
        for doc_id, n_words, matches in results
        if doc_id in range(17) and n_words >= 10
    } == {3}


def test_matches_edited_notices_but_not_plain_prose(spark, rng):
    notices = [notice for notice in NOTICES if notice.percent == 80]
    texts = [
        f"{generate_text(rng, 150)} {apply_random_edits(rng, notice.text, 2)} {generate_text(rng, 90)}"
        for notice in notices
    ]
    results = sorted(
        assert_equals_brute_force(
            spark, list(enumerate([*texts, generate_text(rng, 500)]))
        )
    )
    labels = [{match[3] for match in matches} for *_, matches in results]
    assert labels == [*({notice.label} for notice in notices), set()]


def test_excerpt_matches_long_template(spark, rng):
    license_text = generate_text(rng, 300)
    documents_df = make_documents_df(
        spark,
        [(1, " ".join(license_text.split()[115:185])), (2, generate_text(rng, 300))],
    )
    results = collect_with_extras(
        find_licenses(documents_df, [LicenseTemplate("terms", license_text)]),
        "doc_id",
        "licenses",
    )
    assert {doc_id for doc_id, matches in results if matches} == {1}
    with pytest.raises(ValueError, match="verbatim"):
        find_licenses(
            documents_df, [LicenseTemplate("terms", license_text, verbatim=True)]
        )


def test_uses_broadcast_join_without_python_udfs_or_shuffle(spark):
    plan = get_physical_plan(
        find_license_matches(
            spark.range(3).select(col("id").alias("doc_id"), F.hex("id").alias("text"))
        )
    )
    assert "BroadcastHashJoin" in plan and not re.search(
        "Python|Arrow|Exchange hash|Cartesian|NestedLoop", plan
    )


def test_text_is_hashed_once_before_exploding_into_blocks(spark):
    plan = get_physical_plan(find_license_matches(make_documents_df(spark, [(1, "x")])))
    downstream_plan, _, upstream_plan = plan.partition("Generate inline")
    assert "text#" not in downstream_plan and "xxhash64(text#" in upstream_plan


def test_empty_input_returns_no_rows(no_documents):
    assert find_licenses(no_documents).collect() == []
