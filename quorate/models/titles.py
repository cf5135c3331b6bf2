"""Suggest a committee from a measure's title.

The vocabulary and the set of committees both grow with the number of chambers, so the model is a sparse table of
(word, committee, weight) applied with a join rather than an in-memory matrix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_contains,
    array_distinct,
    array_size,
    avg,
    coalesce,
    col,
    count,
    explode,
    lit,
    lower,
    min_by,
    regexp_extract_all,
    struct,
)

from quorate.operators.skew import join_sized, join_skewed
from quorate.session import materialize
from quorate.sources.measure_pages import get_latest_pages, parse_measure_pages
from quorate.storage.snapshots import save_snapshot

HOLDOUT_MODULUS = 5
# Minimum share of a word's titles referred to a committee for the pair to get a weight. Keeps the model sparse.
MIN_SHARE = 0.1
# Pseudocount of titles that shrinks the weights of words seen only once or twice.
SMOOTHING = 3
# Zero-weight token appended to every title so that the most frequent committee is the fallback.
BIAS_TOKEN = ""


def _tokenize_title() -> Column:
    return regexp_extract_all(lower("title"), lit(r"[\p{L}\p{M}]+"), 0)


def fit_word_weights(train_df: DataFrame, min_share: float = MIN_SHARE) -> DataFrame:
    """Fit weights measuring how much each title word raises a committee's probability above its base rate."""
    tokenized = train_df.select(
        array_distinct(_tokenize_title()).alias("words"),
        array_distinct("committees").alias("to"),
    )
    exploded = tokenized.select(explode("words").alias("word"), "to")
    word_counts = exploded.groupBy("word").agg(count("*").alias("n_word"))
    committee_counts = (
        tokenized.select(explode("to").alias("committee")).groupBy("committee").count()
    )
    cooccurrences = exploded.select("word", explode("to").alias("committee")).groupBy(
        "word", "committee"
    )
    cooccurrences = materialize(
        cooccurrences.agg(count("*").alias("n_both")), "word-counts"
    )
    frequent_pairs = join_skewed(
        cooccurrences, word_counts, ["word"], spread_by=["committee"]
    ).filter(col("n_both") >= min_share * col("n_word"))
    expected_count = col("n_word") * (col("count") / lit(train_df.count()))
    weights = join_skewed(
        frequent_pairs,
        committee_counts,
        ["committee"],
        spread_by=["word"],
        skew_like=cooccurrences,
    ).select(
        "word",
        "committee",
        ((col("n_both") - expected_count) / (col("n_word") + SMOOTHING)).alias(
            "weight"
        ),
    )
    top_committee = min_by("committee", struct(-col("count"), "committee"))
    fallback = committee_counts.select(lit(BIAS_TOKEN), top_committee, lit(0))
    # Decimal sums are order-independent, so identical titles get identical suggestions.
    model = weights.filter(col("weight") > 0).union(fallback)
    return model.withColumn("weight", col("weight").cast("decimal(8,7)"))


def apply_word_weights(measures: DataFrame, model: DataFrame) -> DataFrame:
    """Add a ``suggestion`` column: the committee with the highest total weight over all words in the title."""
    words = measures.select(
        "measure_id", explode(array_append(_tokenize_title(), BIAS_TOKEN)).alias("word")
    )
    suggestions = (
        join_skewed(words, model, ["word"], spread_by=["measure_id"])
        .groupBy("measure_id", "committee")
        .agg(F.sum("weight").alias("score"))
        .groupBy("measure_id")
        .agg(
            min_by("committee", struct(-col("score"), "committee")).alias("suggestion")
        )
    )
    return join_sized(measures, suggestions, ["measure_id"], "left")


def suggest_committee(
    pages: DataFrame, output: str, min_share: float = MIN_SHARE
) -> DataFrame:
    """Suggest committees for measures that have none and for a 20% holdout of the rest.

    The model and its holdout accuracy are saved to ``output``.
    """
    latest_pages = get_latest_pages(parse_measure_pages(pages))
    measures = materialize(
        latest_pages.select("measure_id", "title", "committees"), "titles"
    )
    is_referred = coalesce(array_size("committees") > 0, lit(False))
    is_holdout = is_referred & (col("measure_id") % HOLDOUT_MODULUS == 0)
    model = save_snapshot(
        fit_word_weights(measures.filter(is_referred & ~is_holdout), min_share),
        output,
        "title_model",
    )
    suggestions = apply_word_weights(
        measures.filter(is_holdout | ~is_referred), model
    ).withColumn("held_out", is_holdout)
    suggestions = save_snapshot(
        suggestions.drop("title"), output, "committee_suggestions"
    )
    is_correct = coalesce(
        array_contains("committees", col("suggestion")), lit(False)
    ).cast("int")
    accuracy = suggestions.filter("held_out").agg(
        count("*").alias("n_held_out"), avg(is_correct).alias("accuracy")
    )
    save_snapshot(accuracy, output, "title_model_accuracy")
    return suggestions.select("measure_id", "held_out", "suggestion")
