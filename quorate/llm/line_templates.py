"""Remove lines whose template recurs across documents, using a fixed-depth parse tree as in log template mining.

The tree is built with aggregations, so the result does not depend on row order:

1. Tokens containing a digit, ``@`` or ``://`` are treated as variables and masked as ``<*>``.
2. Each line is assigned to a leaf by its token count and leading tokens.
3. The remaining tokens are split into segments, each forming a branch under the leaf. Lines that differ in fewer
   tokens than there are segments share a branch, so branches act as blocking keys and avoid comparing a whole leaf.
4. The most frequent line of each frequent branch is a representative (``model``). Each line is assigned to the most
   frequent representative on its branches that meets the similarity threshold. The template is the representative
   with ``<*>`` wherever an assigned line differs.
5. A short line's template is recurring if it appears in many texts. Long lines (passages) have a separate threshold,
   since two texts do not share one by chance.

Only built-in Spark expressions are used. Only hashes are shuffled until the lines on frequent branches are known.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_max,
    array_remove,
    array_size,
    bool_or,
    call_function,
    coalesce,
    col,
    collect_set,
    explode,
    explode_outer,
    floor,
    greatest,
    inline,
    isnull,
    least,
    lit,
    octet_length,
    posexplode,
    regexp_replace,
    replace,
    sequence,
    size,
    split,
    struct,
    substr,
    transform,
    translate,
    trim,
    when,
    xxhash64,
    zip_with,
)

from quorate.llm.frames import Materializer, let, row_key, steps
from quorate.operators.skew import join_sized, join_skewed, with_group_totals
from quorate.session import materialize, unique_column_name

WILDCARD = "<*>"
# Java regex uses a lookup table for single characters, so listing the digits is several times faster than a range.
VARIABLE_CHAR_PATTERN = "[0123456789@]"
VARIABLE_TOKEN_PATTERN = rf"(?<!\S)(?=\S*?(?:{VARIABLE_CHAR_PATTERN}|://))\S+"
# Whitespace within a line other than a single space.
IRREGULAR_WHITESPACE = ("  ", "\t", "\v", "\f", "\r")
# Near-duplicate settings, matching the defaults of ``drop_near_duplicates``.
SHINGLE_WORDS = 5
NEAR_DUPLICATE_PERCENT = 75
# Join keys for a text pair: the hashes of a text and of the first text containing one of its lines.
PAIR_KEYS = ["content", "first_text"]


@dataclass(frozen=True)
class TemplateTree:
    """Parse tree settings and the minimum number of distinct texts for a template to count as recurring.

    The minimum is ``least_passage_documents`` for lines over ``short_tokens`` tokens, otherwise ``least_documents``.
    """

    least_documents: int = 10
    leading_tokens: int = 2
    stretches: int = 4
    similarity: float = 0.6
    short_tokens: int = 50
    least_passage_documents: int = 2

    def is_passage(self, n_tokens: Column) -> Column:
        return n_tokens > self.short_tokens

    def recurs(self, count_column: str) -> Column:
        """Check whether a count meets the threshold for the line type given by the ``is_passage`` column."""
        passage_threshold = min(self.least_passage_documents, self.least_documents)
        return col(count_column) >= when(
            col("is_passage"), passage_threshold
        ).otherwise(self.least_documents)

    def with_branches(self, lines: DataFrame) -> DataFrame:
        """Add ``is_passage`` and ``branches``, the hash of the tree path to each segment, for each ``shape``.

        Segments are sliced off the string one at a time, which is much cheaper than allocating a string per token.
        Each slice is a separate column so that it is compiled and evaluated only once.
        """
        n_tokens, segment, rest = map(col, ("n_tokens", "cut", "rest"))
        n_remaining = greatest(n_tokens - self.leading_tokens, lit(0)).cast("long")
        n_segments = greatest(least(n_remaining, lit(self.stretches)), lit(1)).cast(
            "int"
        )
        parsed = (
            lines.withColumns(
                {"n_tokens": _n_tokens(col("shape")), "rest": col("shape")}
            )
            .withColumn("cut", _first_tokens(rest, lit(self.leading_tokens)))
            .withColumns(
                {
                    "leaf": xxhash64(n_tokens, segment),
                    "rest": _remaining_tokens(segment, rest),
                }
            )
        )
        branch_columns = [f"branch_{i}" for i in range(self.stretches)]
        for i, name in enumerate(branch_columns):
            start, end = (
                floor(n * n_remaining / n_segments).cast("int") for n in (i, i + 1)
            )
            parsed = parsed.withColumn(
                "cut",
                (
                    rest
                    if name == branch_columns[-1]
                    else _first_tokens(rest, end - start)
                ),
            )
            parsed = parsed.withColumns(
                {
                    name: xxhash64("leaf", lit(i), segment),
                    "rest": _remaining_tokens(segment, rest),
                }
            )
        branches = F.slice(array(*branch_columns), 1, n_segments).alias("branches")
        return parsed.select(
            *lines.columns, self.is_passage(n_tokens).alias("is_passage"), branches
        )


def _explode_branches(parsed: DataFrame) -> DataFrame:
    """Return one row per ``branch``. Plain ``explode`` adds a non-empty filter that would evaluate the array twice."""
    return parsed.withColumn("branch", explode_outer("branches")).drop("branches")


def _first_tokens(line: Column, count: Column) -> Column:
    return call_function("substring_index", line, lit(" "), count)


def _remaining_tokens(first_tokens: Column, line: Column) -> Column:
    """Return the tokens after ``first_tokens``. Byte offsets avoid a character-by-character scan."""
    return substr(line.cast("binary"), octet_length(first_tokens) + 2).cast("string")


def _n_tokens(line: Column) -> Column:
    return octet_length(line) - octet_length(replace(line, lit(" "))) + 1


def _mask_variable_tokens(lines: DataFrame) -> DataFrame:
    """Replace ``line`` with its normalized form, ``shape``, by masking variable tokens and collapsing whitespace.

    Lines that would have no letters left, such as rows of numbers, are not masked.
    """
    line = col("line")
    masked = regexp_replace(line, VARIABLE_TOKEN_PATTERN, WILDCARD)
    has_variables = line.rlike(VARIABLE_CHAR_PATTERN) | line.contains("://")
    has_irregular_whitespace = reduce(or_, map(line.contains, IRREGULAR_WHITESPACE))
    return (
        lines.withColumn(
            "line", when(has_variables & masked.rlike(r"\p{L}"), masked).otherwise(line)
        )
        .withColumn(
            "shape",
            trim(
                when(
                    has_irregular_whitespace, regexp_replace(line, r"\s+", " ")
                ).otherwise(line)
            ),
        )
        .drop("line")
    )


def _mismatch_positions(line: Column, representative: Column) -> Column:
    """Return the token positions at which two lines from the same leaf differ."""
    mismatches = zip_with(
        split(line, " "), split(representative, " "), lambda left, right: left != right
    )
    return array_compact(
        transform(
            mismatches, lambda is_different, position: when(is_different, position)
        )
    )


def _find_candidate_lines(
    texts: DataFrame, tree: TemplateTree, store: Materializer
) -> DataFrame:
    """Return ``(row, line_no, shape, shape_id)`` for lines that might match a recurring template."""
    lines = texts.select(
        "row", posexplode(split("text", "\n")).alias("line_no", "line")
    )
    parsed = tree.with_branches(
        _mask_variable_tokens(lines.filter(col("line").rlike(r"\S")))
    )
    line_branches = _explode_branches(store(parsed.drop("shape")))
    # Exact duplicates count once, so skip fetching passages that occur only in copies of the same text.
    content_hash = when(col("is_passage"), col("row.content"))
    max_texts = (
        when(F.min(content_hash) == F.max(content_hash), 1)
        .otherwise(F.count("*"))
        .alias("most_texts")
    )
    branch_counts = line_branches.groupBy("branch", "is_passage").agg(max_texts)
    frequent_branches = store(
        branch_counts.filter(tree.recurs("most_texts")).select("branch")
    )
    candidates = join_skewed(
        line_branches,
        frequent_branches,
        ["branch"],
        "left_semi",
        spread_by=["row", "line_no"],
    )
    candidate_line_nos = store(
        candidates.groupBy("row").agg(collect_set("line_no").alias("line_nos"))
    )
    line_structs = let(
        split("text", "\n"),
        lambda lines: transform(
            "line_nos", lambda n: struct(n.alias("line_no"), lines[n].alias("line"))
        ),
    )
    candidate_lines = join_sized(texts, candidate_line_nos, ["row"]).select(
        "row", inline(line_structs)
    )
    return store(
        _mask_variable_tokens(candidate_lines).withColumn("shape_id", xxhash64("shape"))
    )


def _assign_representatives(
    lines: DataFrame, tree: TemplateTree, store: Materializer
) -> DataFrame:
    """Return ``(shape_id, shape, is_passage, model, model_id)``, mapping each shape to a representative or itself."""
    shape_counts = lines.groupBy("shape_id", "shape").agg(F.count("*").alias("n_lines"))
    n_tokens = _n_tokens(col("shape"))
    self_candidate = struct("n_lines", "shape")
    branch_stats = with_group_totals(
        _explode_branches(store(tree.with_branches(shape_counts))),
        ["branch"],
        spread_by=["shape_id"],
        traffic=(F.sum, "n_lines"),
        offered=(F.max, self_candidate),
    )
    is_candidate = tree.recurs("traffic") & (col("offered.shape") != col("shape"))
    # Most of a shape's branches yield the same candidate, so deduplicate to compare it only once.
    candidates = branch_stats.groupBy("shape_id", "shape", "is_passage", "n_lines").agg(
        collect_set(when(is_candidate, col("offered"))).alias("offers")
    )

    def is_similar(candidate: Column) -> Column:
        return (
            n_tokens - size(_mismatch_positions(col("shape"), candidate["shape"]))
        ) / n_tokens >= tree.similarity

    best_match = coalesce(array_max(F.filter("offers", is_similar)), self_candidate)
    assignments = candidates.select(
        "shape_id", "shape", "is_passage", best_match["shape"].alias("model")
    )
    return store(assignments.withColumn("model_id", xxhash64("model")))


def _mine_templates(
    texts: DataFrame, tree: TemplateTree, store: Materializer
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return line occurrences with their ``model_id``, shape-to-representative assignments and recurring templates."""
    lines = _find_candidate_lines(texts, tree, store)
    assignments = _assign_representatives(lines, tree, store)
    positions = lines.drop("shape")
    model_ids = assignments.select("shape_id", "model_id", "is_passage")
    occurrences = store(
        join_skewed(
            positions, model_ids, ["shape_id"], spread_by=["row", "line_no"]
        ).drop("shape_id")
    )
    recurring = (
        occurrences.groupBy("model_id", "is_passage", "row.content")
        .agg(F.min("row").alias("row"))
        .groupBy("model_id", "is_passage")
        .agg(
            F.count("*").alias("n_documents"),
            F.min("row")["content"].alias("first_text"),
        )
        .filter(tree.recurs("n_documents"))
    )
    return occurrences.drop("is_passage"), assignments, store(recurring)


def _shingle_hashes(text: Column) -> Column:
    """Return the distinct hashes of a text's word shingles, after lowercasing ASCII letters."""

    def hash_shingles(words: Column) -> Column:
        starts = sequence(lit(1), greatest(size(words) - SHINGLE_WORDS + 1, lit(1)))
        return array_distinct(
            transform(
                starts, lambda start: xxhash64(F.slice(words, start, SHINGLE_WORDS))
            )
        )

    return let(
        array_remove(
            split(translate(text, ascii_uppercase, ascii_lowercase), r"\s+"), ""
        ),
        hash_shingles,
    )


def _remove_lines(text_column: str, dropped_column: str) -> Column:
    remaining = let(
        split(text_column, "\n"),
        lambda lines: transform(
            array_except(sequence(lit(0), size(lines) - 1), dropped_column),
            lambda n: lines[n],
        ),
    )
    return when(col(dropped_column).isNull(), col(text_column)).otherwise(
        array_join(remaining, "\n")
    )


def _find_dissimilar_pairs(
    pairs: DataFrame, texts: DataFrame, lines_to_drop: DataFrame, store: Materializer
) -> DataFrame:
    """Return the text pairs that are not near-duplicates after removing ``lines_to_drop``."""
    pair_members = pairs.select(
        explode(array(*PAIR_KEYS)).alias("content"), lit(None).alias("line_no")
    )
    removals = store(
        pair_members.union(lines_to_drop.select("content", "line_no"))
        .groupBy("content")
        .agg(
            collect_set("line_no").alias("dropped"),
            bool_or(isnull("line_no")).alias("is_paired"),
        )
        .filter("is_paired")
    )
    paired_texts = join_skewed(
        texts.select("*", "row.content"), removals, ["content"], spread_by=["row"]
    )
    cleaned = paired_texts.select(
        "content", _remove_lines("text", "dropped").alias("text")
    ).distinct()
    shingles = store(
        cleaned.select("content", _shingle_hashes(col("text")).alias("ours"))
    )
    left = join_sized(pairs, shingles, ["content"])
    joined = join_skewed(
        left,
        shingles.toDF("first_text", "theirs"),
        ["first_text"],
        spread_by=PAIR_KEYS,
        skew_like=pairs,
    )
    is_near_duplicate = let(
        size(array_intersect("ours", "theirs")).cast("long"),
        lambda overlap: 100 * overlap
        >= NEAR_DUPLICATE_PERCENT * (size("ours") + size("theirs") - overlap),
    )
    return store(joined.filter(~is_near_duplicate).select(*PAIR_KEYS))


def _exclude_first_occurrences(
    lines: DataFrame, texts: DataFrame, store: Materializer
) -> DataFrame:
    """Return the lines that are neither in their ``first_text`` nor in a near-duplicate sharing a passage with it.

    Texts are compared after line removal, so whenever a text loses more lines its other pairs are re-evaluated.
    """
    repeats = store(
        lines.withColumn("content", col("row.content")).filter(
            col("content") != col("first_text")
        )
    )
    exempt = pending = store(repeats.filter("is_passage").select(*PAIR_KEYS).distinct())
    while not pending.isEmpty():
        dissimilar = _find_dissimilar_pairs(
            pending,
            texts,
            join_skewed(repeats, exempt, PAIR_KEYS, "anti", spread_by=["row"]),
            store,
        )
        exempt = store(join_sized(exempt, dissimilar, PAIR_KEYS, "anti"))
        pair_members = exempt.withColumn("end", explode(array(*PAIR_KEYS)))
        changed = dissimilar.select("content").toDF("end")
        pending = store(
            join_skewed(pair_members, changed, ["end"], "semi", spread_by=PAIR_KEYS)
            .select(*PAIR_KEYS)
            .distinct()
        )
    return join_skewed(repeats, exempt, PAIR_KEYS, "anti", spread_by=["row"])


def find_recurring_templates(
    documents: DataFrame,
    tree: TemplateTree = TemplateTree(),
    *,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each line ``template`` that ``drop_recurring_lines`` would remove, with its ``n_documents`` count."""
    texts = documents.select(
        row_key(id_column, text).alias("row"), col(text).alias("text")
    )
    with steps(documents.sparkSession) as store:
        _, assignments, recurring = _mine_templates(texts, tree, store)
        mismatches = assignments.select(
            "model_id", explode_outer(_mismatch_positions(col("shape"), col("model")))
        )
        wildcards = mismatches.groupBy("model_id").agg(
            collect_set("col").alias("fields")
        )
        tokens = transform(
            split("model", " "),
            lambda token, position: when(
                array_contains("fields", position), WILDCARD
            ).otherwise(token),
        )
        templates = recurring.join(wildcards, "model_id").join(
            assignments.select("model_id", "model").distinct(), "model_id"
        )
        return materialize(
            templates.select(array_join(tokens, " ").alias("template"), "n_documents"),
            "templates",
        )


def drop_recurring_lines(
    documents: DataFrame,
    tree: TemplateTree = TemplateTree(),
    *,
    id_column: str = "doc_id",
    text: str = "text",
    keep_first: bool = False,
    keep_first_passage: bool = False,
) -> DataFrame:
    """Remove lines with a recurring template from ``text`` and add an ``n_lines_dropped`` column.

    Lines are split on line feeds and tokens on ASCII whitespace. Exact duplicate documents count once, so they do
    not cause each other's lines to be removed. Repeats within a single document also count once.

    With ``keep_first``, each template is retained in the text with the smallest id that contains it, so it is never
    lost from the corpus. It is also retained in near-duplicates that share a passage with that text. Reduced to
    their edits they would look like unique documents, whereas ``drop_near_duplicates`` can remove them if intact.
    With only ``keep_first_passage``, each passage is retained in its first text only, and short lines are treated
    as boilerplate and removed everywhere.

    Blank lines are always kept. A null text stays null, and a text that loses every line becomes empty.
    """
    texts = documents.select(
        row_key(id_column, text).alias("row"), col(text).alias("text")
    )
    join_key = unique_column_name("row", documents)
    dropped_column = unique_column_name("dropped", documents)
    with steps(documents.sparkSession) as store:
        occurrences, _, recurring = _mine_templates(texts, tree, store)
        lines_to_drop = join_skewed(
            occurrences,
            recurring.drop("n_documents"),
            ["model_id"],
            spread_by=["row", "line_no"],
        )
        if keep_first:
            lines_to_drop = _exclude_first_occurrences(lines_to_drop, texts, store)
        elif keep_first_passage:
            lines_to_drop = lines_to_drop.filter(
                ~col("is_passage") | (col("row.content") != col("first_text"))
            )
        removals = materialize(
            lines_to_drop.groupBy("row")
            .agg(collect_set("line_no"))
            .toDF(join_key, dropped_column),
            "dropped-lines",
        )
    updates = {
        text: _remove_lines(text, dropped_column),
        "n_lines_dropped": coalesce(array_size(dropped_column), lit(0)).cast("long"),
    }
    keyed = documents.withColumn(join_key, row_key(id_column, text))
    return (
        join_sized(keyed, removals, [join_key], "left")
        .withColumns(updates)
        .drop(join_key, dropped_column)
    )
