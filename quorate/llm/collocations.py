"""Collocations: phrases that occur far more often than the frequencies of their parts would have them.

They show a corpus's names, idioms and boilerplate, and are candidates for merged tokens.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_min,
    call_function,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from quorate.llm.frames import null_to_empty, steps
from quorate.llm.phrase_counts import PhraseCounts, TaskSizeConfig, count_phrases
from quorate.operators.skew import join_skewed
from quorate.session import materialize, get_shuffle_partitions

UNKNOWN_LANGUAGE = "und"
SCORE_SCALE = 1000


def _as_decimal(name: str) -> Column:
    """A count in a type whose products do not overflow."""
    return col(name).cast("decimal(19,0)")


def _filter_subsumed_phrases(phrases: DataFrame, absorbing_percent: int) -> DataFrame:
    """``(ids, a)`` for the phrases of several words that no longer phrase accounts for.

    Only extensions by one word are tried, since each further word can only lower the count.
    """
    size = F.size("ids")
    shortened = explode(
        array(F.slice("ids", 1, size - 1), F.slice("ids", 2, size - 1))
    ).alias("ids")
    own = phrases.filter(size > 1).select(
        "ids", col("f").alias("a"), lit(0).alias("extended")
    )
    rivals = phrases.filter(size > 2).select(shortened, lit(0), "f")
    compared = (
        own.union(rivals)
        .groupBy("ids")
        .agg(F.max("a").alias("a"), F.max("extended").alias("extended"))
    )
    return compared.filter(
        100 * _as_decimal("extended") < absorbing_percent * _as_decimal("a")
    ).drop("extended")


def _with_split_counts(candidates: DataFrame, counts: PhraseCounts) -> DataFrame:
    """Add ``lang``, ``phrase``, and the counts of the ``heads`` and ``tails`` into which the cuts divide each."""
    size, cut = F.size("ids"), col("cut")
    sides = posexplode(
        array(F.slice("ids", 1, cut), F.slice("ids", cut + 1, size))
    ).alias("side", "part")
    parts = candidates.withColumn("cut", explode(sequence(lit(1), size - 1))).select(
        "*", sides
    )
    counted = join_skewed(
        parts, counts.phrases.toDF("part", "f"), ["part"], spread_by=["ids"]
    )
    places = candidates.select("*", posexplode("ids").alias("cut", "id"))
    spelled = join_skewed(places, counts.words.drop("f"), ["id"], spread_by=["ids"])

    def in_order(name: str, wanted: Column) -> Column:
        return sort_array(collect_list(when(wanted, struct("cut", name))))[name]

    return (
        counted.unionByName(spelled, allowMissingColumns=True)
        .groupBy("ids", "a")
        .agg(
            F.max("lang").alias("lang"),
            array_join(in_order("word", col("side").isNull()), " ").alias("phrase"),
            in_order("f", col("side") == 0).alias("heads"),
            in_order("f", col("side") == 1).alias("tails"),
        )
    )


def _min_score_split() -> Column:
    def scored(head: Column, cut: Column) -> Column:
        tail = col("tails")[cut]
        score = call_function(
            "div",
            _as_decimal("a") * col("n") * SCORE_SCALE,
            head.cast("decimal(19,0)") * tail,
        )
        return struct(
            score.alias("score"), cut.alias("cut"), head.alias("l"), tail.alias("r")
        )

    return array_min(transform("heads", scored))


def score_phrases(counts: PhraseCounts, candidates: DataFrame) -> DataFrame:
    """``(lang, phrase, a, l, r, n, score)`` for ``(ids, a)`` rows, by the cut that gives the lowest score."""
    described = _with_split_counts(candidates, counts)
    with_totals = join_skewed(
        described, counts.totals, ["lang"], spread_by=["phrase"], skew_like=counts.words
    )
    scored = with_totals.withColumn("cut", _min_score_split())
    return scored.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def mine_collocations(
    documents: DataFrame,
    *,
    text: str = "text",
    lang: str = "lang",
    least_count: int = 100,
    most_words: int = 5,
    absorbing_percent: int = 100,
    sizes: TaskSizeConfig = TaskSizeConfig(),
) -> DataFrame:
    """``(lang, phrase, a, l, r, n, score)`` for the phrases of 2 to ``most_words`` words that occur often enough.

    Words end at spaces and tabs and have A-Z in lower case. Phrases end at punctuation and line ends, and may overlap.
    In its language of ``n`` words a phrase occurs ``a`` times, and the two parts of a cut ``l`` and ``r`` times. The
    ``score`` is exactly floor(1000 a n / (l r)) for the weakest cut, or of several the first. A phrase is left out if
    a frequent longer one holds ``absorbing_percent`` of its occurrences.

    A null language is 'und', and a null or empty text has no words. Repeated rows count each time, other columns are
    ignored, and an empty table gives an empty one. A text longer than a shard is counted whole, as a shard of its own.
    """
    texts = documents.select(
        coalesce(lang, lit(UNKNOWN_LANGUAGE)).alias("lang"),
        null_to_empty(text).alias("text"),
    )
    with steps(documents.sparkSession) as store:
        counts = count_phrases(texts, least_count, most_words, sizes, store)
        candidates = store(_filter_subsumed_phrases(counts.phrases, absorbing_percent))
        return materialize(score_phrases(counts, candidates), "collocations")


def get_top_collocations(collocations: DataFrame, count: int = 2000) -> DataFrame:
    """Each language's first ``count`` with their ``rank``: by score, then by occurrences, then in byte order.

    They are first chosen within pieces of a language, so that only the winners of its pieces meet in one task.
    """

    def first(rows: DataFrame, *group: Column | str) -> DataFrame:
        order = Window.partitionBy(*group).orderBy(desc("score"), desc("a"), "phrase")
        return rows.withColumn("rank", row_number().over(order).cast("long")).filter(
            col("rank") <= count
        )

    piece = pmod(F.hash("phrase"), get_shuffle_partitions(collocations.sparkSession))
    return first(first(collocations, "lang", piece), "lang").select(
        "lang", "rank", *collocations.drop("lang").columns
    )
