"""A Bloom filter in built-in expressions, to keep rows out of a shuffle in which they would meet nothing."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from quorate.session import unique_column_name

# The filter is a table of its 64-bit words that are not zero: at most one for each key, and at most 16 MB.
MAX_WORDS = 2**20
BITS_PER_KEY = 4


def _word_index_and_mask(key: Sequence[Column], n_words: int) -> tuple[Column, Column]:
    """All bits of a key lie in one word, so that one lookup tests them."""
    digest = xxhash64(*key)
    one = lit(1).cast("bigint")
    places = (
        shiftright(digest, 6 * number).bitwiseAND(63).cast("int")
        for number in range(BITS_PER_KEY)
    )
    bits = reduce(
        Column.bitwiseOR, (call_function("shiftleft", one, place) for place in places)
    )
    return pmod(shiftright(digest, 6 * BITS_PER_KEY), n_words), bits


def _apply_bloom_filter(
    rows: DataFrame, keys: DataFrame, on: Sequence[str], n_words: int, how: str
) -> DataFrame:
    word = unique_column_name("word", rows)
    marked = unique_column_name("marked", rows)
    # Equal keys only hash alike if they have the same type.
    place, bits = _word_index_and_mask(
        [col(name).try_cast(rows.schema[name].dataType) for name in on], n_words
    )
    words = keys.groupBy(place.alias(word)).agg(bit_or(bits).alias(marked))
    return rows.join(
        broadcast(words),
        (place == col(word)) & (col(marked).bitwiseAND(bits) == bits),
        how,
    )


def might_match(
    rows: DataFrame, keys: DataFrame, on: Sequence[str], n_words: int = MAX_WORDS
) -> DataFrame:
    """All rows that equal one of ``keys`` in the columns ``on``, nulls being equal, and a few others.

    The rows are not shuffled. With one key a word, about one of the others in ten thousand passes, and with eight
    keys a word one in thirty.
    """
    return _apply_bloom_filter(rows, keys, on, n_words, "left_semi")


def filter_definite_misses(
    rows: DataFrame, keys: DataFrame, on: Sequence[str], n_words: int = MAX_WORDS
) -> DataFrame:
    """Exactly the rows that ``might_match`` leaves out."""
    return _apply_bloom_filter(rows, keys, on, n_words, "left_anti")
