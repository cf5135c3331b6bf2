"""Map rare spellings to a frequent word at edit distance 1, using blocking and Gram matrices.

Each word is encoded as a letter-count vector. Words one edit apart have a squared distance of at most 2, and one
matrix product gives all squared distances within a block. The few candidate pairs are verified letter by letter.

A block contains words of two adjacent lengths that match outside a window, so the edit must be inside it. The
initial windows are the two halves of the word. Blocks too large for one task are split by halving the window again,
which loses no pairs. No cross-block comparison is needed, so cost is linear in vocabulary size, not quadratic.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    inline,
    lit,
    regexp_extract_all,
    shiftright,
    struct,
    when,
    xxhash64,
)

from quorate.llm.arrays import find_runs
from quorate.llm.frames import Materializer, lower_ascii, steps
from quorate.operators.skew import join_sized, join_skewed
from quorate.session import materialize

# Basic Latin and Latin-1 letters.
LETTER_PATTERN = r"[A-Za-zÀ-ÿ]"
MIN_WORD_LENGTH = 7
BLOCK_WORDS = 4_096
TILE_ROWS = 192
MAX_COMPARED_LETTERS = 4_000_000
NEIGHBOURS_SCHEMA = "word string, n_near long, best string, best_n long"


def extract_word_occurrences(
    documents: DataFrame,
    *,
    text: str = "text",
    letter_pattern: str = LETTER_PATTERN,
    least_length: int = MIN_WORD_LENGTH,
) -> DataFrame:
    """Tokenize text into one ``word`` row per maximal run of at least ``least_length`` letters, lowercasing A-Z.

    The text column is dropped and all other columns are preserved. Null or empty text produces no rows.
    """
    words = regexp_extract_all(text, lit(f"{letter_pattern}{{{least_length},}}"), 0)
    return (
        documents.withColumn("word", explode(words))
        .drop(text)
        .withColumn("word", lower_ascii(col("word")))
    )


def _count_letters(letters: np.ndarray) -> np.ndarray:
    """Return letter-count vectors, ignoring padding, in a dtype that represents their dot products exactly."""
    encoded = pa.array(letters.ravel()).dictionary_encode()
    width = len(encoded.dictionary)
    flat_indices = (
        encoded.indices.to_numpy().reshape(letters.shape)
        + width * np.arange(len(letters))[:, None]
    )
    counts = np.bincount(
        flat_indices[letters >= 0], minlength=len(letters) * width
    ).reshape(-1, width)
    return counts.astype(np.float32 if letters.shape[1] <= 2_000 else np.float64)


def _find_candidate_pairs(
    counts: np.ndarray, block_ends: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield same-block row pairs with a squared distance of at most 2, one Gram matrix tile at a time."""
    half_sq_norms = (counts**2).sum(axis=1, keepdims=True) / 2
    ones = np.ones((len(counts), 1), counts.dtype)
    # Append two columns so that the dot product of two rows is -0.5 times their squared distance.
    left = np.hstack([counts, -half_sq_norms, ones])
    right = np.hstack([counts, ones, -half_sq_norms])
    for start in range(0, len(counts), TILE_ROWS):
        tile = slice(start, start + TILE_ROWS)
        gram = left[tile] @ right[start : block_ends[tile][-1]].T
        first, second = (
            start + offset
            for offset in np.divmod(np.flatnonzero(gram >= -1), gram.shape[1])
        )
        is_pair = (first < second) & (second < block_ends[first])
        yield first[is_pair], second[is_pair]


def _find_edit_positions(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Return each pair's first mismatch index, or -1 if the edit distance is not 1 or both words are padded."""
    is_swapped = first[:, -1:] < 0
    longer = np.where(is_swapped, second, first)
    other = np.where(is_swapped, first, second)
    differs = longer != other
    position = differs.argmax(axis=1)
    in_prefix = np.arange(longer.shape[1] - 1) < position[:, None]
    is_deletion = (in_prefix | (longer[:, 1:] == other[:, :-1])).all(axis=1)
    is_single_edit = np.where(other[:, -1] < 0, is_deletion, differs.sum(axis=1) == 1)
    return np.where(is_single_edit & (longer[:, -1] >= 0), position, -1)


def _find_block_neighbours(rows: pa.Table) -> pa.Table:
    """Return each word's neighbour count and most frequent neighbour per block, as ``NEIGHBOURS_SCHEMA``.

    Expects complete blocks with the same ``length``, each sorted by descending frequency, then word. A pair can
    appear in several blocks, so it is counted only in the one whose window contains its first mismatch.
    """
    length = rows["length"][0].as_py()
    words = rows["word"]
    letters = np.full((len(rows), length), -1, np.int32)
    is_letter = np.arange(length) < pc.utf8_length(words).to_numpy()[:, None]
    letters[is_letter] = np.frombuffer(
        "".join(words.to_pylist()).encode("utf-32-le"), np.int32
    )
    low = rows["low"].to_numpy()
    high = rows["high"].to_numpy()
    starts, sizes = find_runs(rows["block"].to_numpy(), low)
    n_neighbours = np.zeros(len(rows), np.int64)
    best = np.full(len(rows), len(rows))
    for pairs in _find_candidate_pairs(
        _count_letters(letters), np.repeat(starts + sizes, sizes)
    ):
        n_chunks = len(pairs[0]) * length // MAX_COMPARED_LETTERS + 1
        for first, second in np.array_split(np.array(pairs), n_chunks, axis=1):
            position = _find_edit_positions(letters[first], letters[second])
            in_window = (low[first] <= position) & (position < high[first])
            edges = np.array([first[in_window], second[in_window]])
            np.add.at(n_neighbours, edges.ravel(), 1)
            np.minimum.at(best, edges.ravel(), edges[::-1].ravel())
    matched = np.flatnonzero(n_neighbours)
    columns = [
        words.take(matched),
        n_neighbours[matched],
        words.take(best[matched]),
        rows["n"].take(best[matched]),
    ]
    return pa.table(columns, ["word", "n_near", "best", "best_n"])


def _iter_complete_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup sorted batches into tables that end on block boundaries."""
    buffered = []
    for batch in filter(len, batches):
        rows = pa.Table.from_batches([*buffered, batch])
        last_start = find_runs(rows["block"].to_numpy())[0][-1]
        buffered = rows.slice(last_start).to_batches()
        yield rows.slice(0, last_start)
    if buffered:
        yield pa.Table.from_batches(buffered)


def _find_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in _iter_complete_blocks(batches):
        _, sizes = find_runs(rows["block"].to_numpy())
        rows = rows.filter(pa.array(np.repeat(sizes > 1, sizes)))
        for start, size in zip(*find_runs(rows["length"].to_numpy())):
            yield from _find_block_neighbours(rows.slice(start, size)).to_batches()


def _split_windows(entries: DataFrame) -> DataFrame:
    """Split each ``[low, high)`` window into one row per non-empty half, with its blocking key in ``block``."""
    word, length, low, high = map(col, ("word", "length", "low", "high"))
    middle = shiftright(low + high, 1)
    halves = array(struct(low, middle.alias("high")), struct(middle.alias("low"), high))
    block_key = xxhash64(
        length, low, high, F.left(word, low), F.right(word, length - high)
    )
    return (
        entries.select("word", "n", "length", inline(halves))
        .filter(low < high)
        .withColumn("block", block_key)
    )


def _build_blocks(
    vocabulary: DataFrame, block_words: int, persist: Materializer
) -> DataFrame:
    """Assign words to blocks of at most ``block_words`` words.

    A window of width 1 cannot be split, so its block is bounded by the alphabet size instead.
    """
    lengths = explode(array(F.length("word"), F.length("word") + 1))
    entries = _split_windows(
        vocabulary.withColumn("length", lengths).withColumns(
            {"low": lit(0), "high": col("length")}
        )
    )
    finalized_dfs = []
    while True:
        sizes = entries.filter(col("high") - col("low") > 1).groupBy("block").count()
        oversized_df = persist(sizes.filter(col("count") > block_words).select("block"))
        if oversized_df.isEmpty():
            return reduce(DataFrame.unionByName, finalized_dfs, entries)
        finalized_dfs.append(
            join_skewed(entries, oversized_df, ["block"], "anti", spread_by=["word"])
        )
        entries = persist(
            _split_windows(
                join_skewed(
                    entries, oversized_df, ["block"], "semi", spread_by=["word"]
                )
            )
        )


def _resolve_roots(forms: DataFrame, persist: Materializer) -> DataFrame:
    """Return ``(word, root)`` for words with a ``form``. Pointer jumping doubles the hops covered on each pass."""
    pointers = forms.filter(col("form").isNotNull()).select(
        "word", col("form").alias("root")
    )
    while True:
        joined_df = persist(
            join_skewed(
                pointers,
                pointers.toDF("root", "onward"),
                ["root"],
                "left",
                spread_by=["word"],
            )
        )
        pointers = joined_df.select("word", coalesce("onward", "root").alias("root"))
        if joined_df.filter(col("onward").isNotNull()).isEmpty():
            return pointers


def _form_columns(best_neighbour: Column, dominance: int) -> dict[str, Column]:
    best_count = -best_neighbour["rarity"]
    is_dominant = best_count >= col("n").cast("decimal(19,0)") * dominance
    return {
        "form": when(is_dominant, best_neighbour["best"]),
        "form_n": when(is_dominant, best_count),
    }


def group_spellings(
    occurrences: DataFrame,
    *,
    word: str = "word",
    least_length: int = MIN_WORD_LENGTH,
    least_count: int = 2,
    dominance: int = 10,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Return ``(word, form, root, n, n_near, form_n)`` for each distinct word meeting the minimum length and count.

    ``n`` is the word's row count, including duplicates. ``n_near`` counts its neighbours: words exactly one code
    point insertion, deletion or substitution away. ``form`` is the most frequent neighbour (ties go to the first in
    sort order), provided it occurs at least ``dominance`` times as often. ``root`` is the end of the chain of forms,
    or the word itself if it has no form. Null words and other columns are ignored, there is no maximum word length,
    and empty input gives empty output. ``block_words`` affects only the matrix sizes, not the result.
    """
    if dominance < 2:
        raise ValueError(
            "A form must be at least twice as frequent as its variants, so that forms cannot loop."
        )
    words = occurrences.select(col(word).alias("word")).filter(
        F.length("word") >= max(least_length, 1)
    )
    with steps(occurrences.sparkSession) as persist:
        vocabulary = persist(
            words.groupBy("word")
            .agg(count("*").alias("n"))
            .filter(col("n") >= least_count)
        )
        neighbours = persist(
            _build_blocks(vocabulary, block_words, persist)
            .repartition("block")
            .sortWithinPartitions("length", "block", "low", desc("n"), "word")
            .mapInArrow(_find_neighbours, NEIGHBOURS_SCHEMA)
            .withColumn("rarity", -col("best_n"))
            .groupBy("word")
            .agg(
                F.sum("n_near").alias("n_near"),
                F.min(struct("rarity", "best")).alias("best"),
            )
        )
        forms = persist(
            join_sized(vocabulary, neighbours, ["word"], "left")
            .withColumns(_form_columns(col("best"), dominance))
            .drop("best")
            .fillna({"n_near": 0})
        )
        joined_df = join_sized(forms, _resolve_roots(forms, persist), ["word"], "left")
        root = coalesce("root", "word")
        return materialize(
            joined_df.select(
                "word", "form", root.alias("root"), "n", "n_near", "form_n"
            ),
            "spellings",
        )
