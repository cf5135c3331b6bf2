"""Detect changes between consecutive editions of a sitting's document."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    collect_list,
    explode,
    inline,
    struct,
    when,
)

from quorate.operators.ordered import with_previous_row, with_range_bucket
from quorate.operators.skew import join_sized
from quorate.plans.ingest import EDITION_ORDER, get_editions
from quorate.schemas import LINE, SITTING
from quorate.session import materialize
from quorate.sources.sheets import parse_sheets, sheet_ballots, split_text_pages


def document_revisions(documents: DataFrame) -> DataFrame:
    """Return the distinct ballots added or removed in each edition relative to the previous one.

    Only documents with a previous or next edition are parsed, each once. Their ballots are tagged with the one or two
    edition pairs they belong to, and a single aggregation finds those present on only one side of a pair.
    """
    editions = with_previous_row(
        with_range_bucket(get_editions(documents), SITTING, EDITION_ORDER),
        SITTING,
        EDITION_ORDER,
    )
    edition_pair = struct(
        col("doc_id").alias("later"), col("previous.doc_id").alias("earlier")
    )
    pairs_by_doc = (
        editions.filter(col("previous").isNotNull())
        .select(
            edition_pair.alias("comparison"),
            explode(array("doc_id", "previous.doc_id")).alias("doc_id"),
        )
        .groupBy("doc_id")
        .agg(collect_list("comparison").alias("comparisons"))
    )
    docs_to_compare = join_sized(
        documents.select("doc_id", "text"),
        materialize(pairs_by_doc, "comparisons"),
        ["doc_id"],
    )
    is_later = col("doc_id") == col("later")
    return (
        sheet_ballots(parse_sheets(split_text_pages(docs_to_compare)))
        .select("doc_id", *LINE, inline("comparisons"))
        .groupBy("later", "earlier", *LINE)
        .agg(
            bool_or(is_later).alias("in_later"), bool_or(~is_later).alias("in_earlier")
        )
        .filter(col("in_later") != col("in_earlier"))
        .select(
            col("later").alias("doc_id"),
            col("earlier").alias("previous_doc_id"),
            when(col("in_later"), "added").otherwise("removed").alias("change"),
            *LINE,
        )
    )
