"""Detect license notices with an exact set-similarity join of text blocks and templates, using built-in expressions.

A block matches a template if it contains a given fraction of the template's distinct words. Both sides sort their
words by corpus frequency, rarest first, and three filters prune nearly all comparisons without losing a match:

- Prefix: a block that may miss m of a template's words must contain one of the first m + 1, so only those are indexed.
- Length: the block must contain at least as many template words as the required overlap.
- Position: the same must hold for the block's suffix starting at the first shared word.

Blocks overlap by half, so every notice is fully contained in one of them. Texts are not shuffled for the join; only
word counts and matches are.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    inline,
    lit,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from quorate.llm.frames import lower_ascii, let, null_to_empty, row_key
from quorate.operators.skew import join_sized, join_skewed
from quorate.session import materialize, unique_column_name

# Java regexes use a lookup table for single characters but test ranges sequentially, which is several times slower.
WORD_PATTERN = (
    "[^"
    + "".join(f"\\x{code:02X}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)
MATCHES_SCHEMA = "array<struct<first_word: long, end_word: long, template: int, label: string, containment: double>>"
INDEX_SCHEMA = pa.schema(
    {
        "token": pa.string(),
        "template": pa.int32(),
        "label": pa.string(),
        "needed": pa.int32(),
        "template_tokens": pa.list_(pa.string()),
        "phrase": pa.list_(pa.string()),
    }
)


@dataclass(frozen=True)
class LicenseTemplate:
    """A notice that matches blocks containing ``percent`` of its words, or only the exact phrase if ``verbatim``."""

    label: str
    text: str
    percent: int = 80
    verbatim: bool = False


BASE_PHRASES = (
    LicenseTemplate("mit", "under the MIT license", verbatim=True),
    LicenseTemplate("apache-2", "Apache License, Version 2", verbatim=True),
    LicenseTemplate("cc-by-nc", "CC BY-NC", verbatim=True),
)
# The names of widely used public licenses, and the opening words of their standard notices.
OTHER_PHRASES = (
    LicenseTemplate("gpl", "GNU General Public License", verbatim=True),
    LicenseTemplate("lgpl", "GNU Lesser General Public License", verbatim=True),
    LicenseTemplate("agpl", "GNU Affero General Public License", verbatim=True),
    LicenseTemplate("cc-by-sa", "CC BY-SA", verbatim=True),
    LicenseTemplate("cc-by-nd", "CC BY-ND", verbatim=True),
    LicenseTemplate("all-rights-reserved", "All rights reserved", verbatim=True),
)
NOTICES = (
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the Software), to deal in the Software without restriction",
    ),
    LicenseTemplate(
        "apache-2",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance "
        "with the License. You may obtain a copy of the License at",
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
        percent=95,
    ),
    LicenseTemplate(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation",
    ),
    LicenseTemplate(
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at",
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        percent=100,
    ),
)
DEFAULT_TEMPLATES = BASE_PHRASES + OTHER_PHRASES + NOTICES


def tokenize(text: Column | str) -> Column:
    """Split text into runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased."""
    return regexp_extract_all(lower_ascii(null_to_empty(text)), lit(WORD_PATTERN), 0)


def _split_passages(template: LicenseTemplate, stride: int) -> list[list[str]]:
    """Split a template's words evenly into passages that are guaranteed to fit in a block."""
    words = re.findall(WORD_PATTERN, template.text.encode().lower().decode())
    if (
        not words
        or not 0 < template.percent <= 100
        or template.verbatim
        and len(words) > stride
    ):
        raise ValueError(
            f"{template} needs words, at most {stride} if it is verbatim, and a percent from 1 to 100."
        )
    return [
        passage.tolist() for passage in np.array_split(words, -(-len(words) // stride))
    ]


def _sort_by_corpus_frequency(
    documents: DataFrame, text: str, vocabulary: set[str]
) -> list[str]:
    """Sort the template vocabulary by corpus frequency, rarest first. Other words cannot contribute to an overlap."""
    tokens = documents.select(explode(tokenize(text)).alias("token"))
    counts = dict(
        tokens.filter(col("token").isin(sorted(vocabulary)))
        .groupBy("token")
        .count()
        .collect()
    )
    return sorted(vocabulary, key=lambda token: (counts.get(token, 0), token))


def _build_prefix_index(
    templates: Sequence[LicenseTemplate], stride: int, token_order: list[str]
) -> pa.Table:
    """Build an index with one row per prefix token of each passage. ``needed`` is the minimum overlap for a match."""
    token_ranks = {token: rank for rank, token in enumerate(token_order)}
    rows = []
    for template_index, template in enumerate(templates):
        for passage in _split_passages(template, stride):
            tokens = sorted(set(passage), key=token_ranks.get)
            min_overlap = (
                len(tokens)
                if template.verbatim
                else -(-template.percent * len(tokens) // 100)
            )
            values = (
                template_index,
                template.label,
                min_overlap,
                tokens,
                passage if template.verbatim else None,
            )
            rows += [
                dict(zip(INDEX_SCHEMA.names, (token, *values)))
                for token in tokens[: len(tokens) - min_overlap + 1]
            ]
    return pa.Table.from_pylist(rows, INDEX_SCHEMA)


def _split_blocks(words: Column, stride: int, token_order: list[str]) -> Column:
    """Split a text into overlapping blocks, each with its ``start``, ``words`` and sorted distinct template ``tokens``."""
    ranked_tokens = split(lit(" ".join(token_order)), " ")

    def build_block(start: Column, block_words: Column) -> Column:
        # array_intersect preserves the order of its first argument.
        return struct(
            start.alias("start"),
            block_words.alias("words"),
            array_intersect(ranked_tokens, block_words).alias("tokens"),
        )

    starts = sequence(lit(0), greatest(size(words) - stride - 1, lit(0)), lit(stride))
    return transform(
        starts,
        lambda start: let(
            F.slice(words, start + 1, 2 * stride),
            lambda block_words: build_block(start, block_words),
        ),
    )


def _match_spans() -> Column:
    """Return the word spans of a match: the whole block, or each occurrence of a verbatim phrase within it."""
    start = col("start").cast("long")
    words = col("words")
    phrase = col("phrase")
    offsets = sequence(lit(0), size(words) - 1)
    phrase_length = size(phrase)
    match_offsets = F.filter(
        offsets, lambda offset: F.slice(words, offset + 1, phrase_length) == phrase
    )
    phrase_spans = transform(
        match_offsets,
        lambda offset: array(start + offset, start + offset + phrase_length),
    )
    return when(phrase.isNull(), array(array(start, start + size(words)))).otherwise(
        phrase_spans
    )


def find_license_matches(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = DEFAULT_TEMPLATES,
    *,
    id_column: str = "doc_id",
    text: str = "text",
    stride: int = 64,
) -> DataFrame:
    """Run the similarity join and return ``(row, match)`` pairs.

    Results are not deduplicated: a phrase in the overlap of two blocks, or in a duplicate row, appears twice.
    """
    vocabulary = {
        word
        for template in templates
        for passage in _split_passages(template, stride)
        for word in passage
    }
    token_order = _sort_by_corpus_frequency(documents, text, vocabulary)
    index = _build_prefix_index(templates, stride, token_order)
    # Compute the key in its own select. Alongside the blocks, it would copy and hash the whole text once per block.
    texts = documents.select(
        row_key(id_column, text).alias("row"), col(text).alias("text")
    )
    blocks = texts.select(
        "row",
        inline(
            let(
                tokenize("text"),
                lambda words: _split_blocks(words, stride, token_order),
            )
        ),
    )
    n_tokens = size("tokens")
    min_overlap = col("needed")
    prefix_length = greatest(
        n_tokens - min(index["needed"].to_pylist(), default=1) + 1, lit(0)
    )
    probes = blocks.select(
        "*", posexplode(F.slice("tokens", 1, prefix_length)).alias("position", "token")
    )
    candidates = (
        join_skewed(
            probes,
            documents.sparkSession.createDataFrame(index),
            ["token"],
            spread_by=["row", "start"],
        )
        .filter(n_tokens >= min_overlap)
        .filter(n_tokens - col("position") >= min_overlap)
    )
    shared_tokens = array_intersect("template_tokens", "tokens")
    # The join emits a pair once per shared prefix token, so keep only the row for the first one.
    verified = candidates.filter(
        let(
            shared_tokens,
            lambda shared: (shared[0] == col("token")) & (size(shared) >= min_overlap),
        )
    )
    span = col("place")
    match = array(
        struct(
            span[0],
            span[1],
            "template",
            "label",
            size(shared_tokens) / size("template_tokens"),
        )
    )
    return verified.withColumn("place", explode(_match_spans())).select(
        "row", match.cast(MATCHES_SCHEMA)[0].alias("match")
    )


def find_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = DEFAULT_TEMPLATES,
    *,
    id_column: str = "doc_id",
    text: str = "text",
    stride: int = 64,
) -> DataFrame:
    """Add ``n_words`` and ``licenses``, an array of matches sorted by position and then by template order.

    Each match has its ``template`` index and ``label``, ``containment`` (the fraction of template words found), and
    a zero-based span from ``first_word`` to ``end_word`` (exclusive). The span covers the phrase for a verbatim
    template and the block otherwise. Blocks start every ``stride`` words and are ``2 * stride`` words long.
    Templates longer than ``stride`` are matched passage by passage. The cost per block grows with the number of
    distinct template words.

    Texts are scanned in full regardless of length. Null or empty texts have no words and no matches, and duplicate
    rows each get the same matches.
    """
    key = unique_column_name("row", documents)
    matches_column = unique_column_name("licenses", documents)
    matches = find_license_matches(
        documents, templates, id_column=id_column, text=text, stride=stride
    )
    matches_by_row = materialize(
        matches.groupBy("row")
        .agg(sort_array(collect_set("match")))
        .toDF(key, matches_column),
        "licenses",
    )
    keyed = documents.withColumns(
        {key: row_key(id_column, text), "n_words": size(tokenize(text)).cast("long")}
    )
    joined = join_sized(keyed, matches_by_row, [key], "left")
    return joined.withColumn(
        "licenses", coalesce(matches_column, array().cast(MATCHES_SCHEMA))
    ).drop(key, matches_column)
