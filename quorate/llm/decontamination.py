"""Benchmark contamination detection using word-level Wu-Manber search.

Spark splits benchmark items into sliding windows. Their shift tables are sent to every task, so documents are searched
in place and never shuffled. A benchmark that is too large for this is sharded and searched one shard at a time.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_union,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    greatest,
    lit,
    octet_length,
    pmod,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    translate,
    xxhash64,
)

from quorate.llm.arrays import (
    combine_hashes,
    to_list_array,
    counts_to_offsets,
    concat_ranges,
    to_struct_array,
)
from quorate.llm.frames import (
    apply_in_chunks,
    let,
    null_to_empty,
    steps,
    with_struct_fields,
)
from quorate.llm.words import TokenizedTexts
from quorate.operators.skew import join_skewed
from quorate.session import materialize, unique_column_name

WORD_CHAR_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]"
ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
MAX_BLOCK_WORDS = 3
SLOTS_PER_WINDOW = 64
SCAN_SEGMENT_WORDS = 128
# Bytes that each window adds to the lookup tables, excluding its own text.
WINDOW_OVERHEAD = 160
HIT_COLUMNS = ("hit_words", "item_ids")
UNHASHABLE_TYPE_PATTERN = re.compile("map<|variant")
RESULT_SCHEMA = "n_words long, hit_words array<struct<start: long, end: long>>, item_ids array<string>"


class WuManber:
    """Multi-pattern matcher for windows of exactly ``length`` words, using word hashes as symbols."""

    def __init__(self, windows: pa.Array, length: int):
        self.windows, self.length = windows, length
        self.block = min(MAX_BLOCK_WORDS, (length + 1) // 2)
        self.slot_bits = (SLOTS_PER_WINDOW * len(windows)).bit_length()
        symbols = TokenizedTexts(windows, WORD_CHAR_PATTERN).hashes()
        ends = np.arange(length - 1, len(symbols), length)
        # Shift table: the minimum distance the scan must advance from a block before any window can match.
        self.shifts = np.full(
            1 << self.slot_bits, length - self.block + 1, np.min_scalar_type(length)
        )
        for shift in reversed(range(length - self.block + 1)):
            self.shifts[self._slots(symbols, ends - shift)] = shift
        keys = self._keys(symbols, ends)
        self.order = np.argsort(keys)
        self.keys = keys[self.order]

    def _slots(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        block_hashes = combine_hashes(
            *(symbols[ends - offset] for offset in range(self.block))
        )
        return block_hashes >> np.uint64(64 - self.slot_bits)

    def _keys(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return sort keys that bucket windows by their last block and order each bucket by prefix hash."""
        prefix_hashes = combine_hashes(
            *(symbols[ends - offset] for offset in range(self.block - 1, self.length))
        )
        return self._slots(symbols, ends) << np.uint64(32) | prefix_hashes >> np.uint64(
            32
        )

    def stops(self, symbols: np.ndarray) -> np.ndarray:
        """Return the candidate window end positions, where the shift table entry is zero.

        The scan is vectorized, with one cursor per segment of the text.
        """
        cursors = np.arange(self.length - 1, len(symbols), SCAN_SEGMENT_WORDS)
        limits = np.minimum(cursors + SCAN_SEGMENT_WORDS, len(symbols))
        candidate_ends = [cursors[:0]]
        while len(cursors):
            shifts = self.shifts[self._slots(symbols, cursors)]
            candidate_ends.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            cursors, limits = cursors[cursors < limits], limits[cursors < limits]
        return np.concatenate(candidate_ends)

    def search(
        self, words: TokenizedTexts, symbols: np.ndarray, rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the starting word index and the window index of each match."""
        ends = self.stops(symbols)
        ends = ends[rows[ends] == rows[ends - self.length + 1]]
        keys = self._keys(symbols, ends)
        key_starts = np.searchsorted(self.keys, keys)
        counts = np.searchsorted(self.keys, keys, side="right") - key_starts
        starts = np.repeat(ends - self.length + 1, counts)
        candidates = self.order[concat_ranges(key_starts, counts)]
        lengths = np.full(len(starts), self.length)
        passages = pc.binary_join(
            to_list_array(lengths, words.strings(concat_ranges(starts, lengths))), " "
        )
        is_match = pc.equal(passages, self.windows.take(candidates)).to_numpy(
            zero_copy_only=False
        )
        return starts[is_match], candidates[is_match]


class _SearchShard:
    """Matchers for a shard of windows, one per window length so that short items do not slow down the others."""

    def __init__(self, windows: pa.Table):
        grouped = windows.group_by(["length", "window"]).aggregate(
            [("item_id", "distinct")]
        )
        items = grouped["item_id_distinct"].combine_chunks()
        self.n_items = items.value_lengths().to_numpy()
        self.first_item = counts_to_offsets(self.n_items)
        self.items = items.flatten().dictionary_encode()
        lengths = grouped["length"].to_numpy()
        self.searches = []
        for length in np.unique(lengths).tolist():
            window_ids = np.flatnonzero(lengths == length)
            self.searches.append(
                (
                    WuManber(
                        grouped["window"].take(window_ids).combine_chunks(), length
                    ),
                    window_ids,
                )
            )

    def __call__(self, texts: pa.Array) -> pa.Array:
        words = TokenizedTexts(texts, WORD_CHAR_PATTERN, fold_ascii=True)
        symbols, rows = words.hashes(), words.rows()
        is_hit = np.zeros(len(words), bool)
        packed_matches = [np.zeros(0, np.int64)]
        for matcher, window_ids in self.searches:
            starts, windows = matcher.search(words, symbols, rows)
            is_hit[starts[:, None] + np.arange(matcher.length)] = True
            packed_matches.append(rows[starts] << 32 | window_ids[windows])
        hits = np.flatnonzero(is_hit)
        start, end = words.code_points(rows[hits], words.starts[hits], words.ends[hits])
        matched_rows, windows = np.divmod(
            np.unique(np.concatenate(packed_matches)), 1 << 32
        )
        items = self.items.indices.to_numpy()[
            concat_ranges(self.first_item[windows], self.n_items[windows])
        ]
        matched_rows, items = np.divmod(
            np.unique(np.repeat(matched_rows, self.n_items[windows]) << 32 | items),
            1 << 32,
        )
        return to_struct_array(
            n_words=words.counts,
            hit_words=to_list_array(
                np.bincount(rows[hits], minlength=len(texts)),
                to_struct_array(start=start, end=end),
            ),
            item_ids=to_list_array(
                np.bincount(matched_rows, minlength=len(texts)),
                self.items.dictionary.take(items),
            ),
        )


def build_benchmark_windows(
    benchmark: DataFrame, item_id: str, item_text: str, window_words: int
) -> DataFrame:
    """Return a benchmark's distinct ``(window, length, item_id)`` rows, with window words joined by single spaces."""
    lowercased = translate(
        null_to_empty(item_text), ASCII_UPPERCASE, ASCII_UPPERCASE.lower()
    )
    windows = let(
        regexp_extract_all(lowercased, lit(f"{WORD_CHAR_PATTERN}+"), 0),
        lambda words: transform(
            sequence(lit(1), greatest(size(words) - window_words + 1, lit(1))),
            lambda start: F.slice(words, start, window_words),
        ),
    )
    return (
        benchmark.select(
            col(item_id).cast("string").alias("item_id"),
            explode(windows).alias("words"),
        )
        .filter(size("words") > 0)
        .select(
            array_join("words", " ").alias("window"),
            size("words").alias("length"),
            "item_id",
        )
        .distinct()
    )


def _build_shards(windows: DataFrame, shard_bytes: int) -> Iterator[_SearchShard]:
    """Hash-partition the windows, adding shards until each fits in ``shard_bytes`` or holds a single window."""
    row_bytes = (
        octet_length("window")
        + octet_length(null_to_empty("item_id"))
        + WINDOW_OVERHEAD
    )
    n_shards = (windows.agg(F.sum(row_bytes)).first()[0] or 0) // shard_bytes + 1
    while True:
        shard = pmod(xxhash64("window", "item_id"), n_shards)
        size_checks = windows.groupBy(shard).agg(
            ((F.sum(row_bytes) > shard_bytes) & (count("*") > 1)).alias("too_large")
        )
        if n_shards == 1 or size_checks.filter("too_large").isEmpty():
            return (
                _SearchShard(windows.filter(shard == shard_id).toArrow())
                for shard_id in range(n_shards)
            )
        n_shards += n_shards // 4 + 1


def _add_shard_matches(
    annotated: DataFrame, text: str, shards: Iterator[_SearchShard], store: Store
) -> DataFrame:
    """Merge in matches from the remaining shards. Each takes one pass that materializes only text digests and hits."""
    digest = sha2(null_to_empty(text), 256)

    def find_shard_hits(shard: _SearchShard) -> DataFrame:
        results = annotated.select(
            digest.alias("digest"),
            apply_in_chunks(shard, RESULT_SCHEMA, null_to_empty(text)).alias("found"),
        )
        return store(
            results.select("digest", "found.*").filter(size("hit_words") > 0).distinct()
        )

    if not (shard_hits := list(map(find_shard_hits, shards))):
        return annotated
    join_key = unique_column_name("digest", annotated)
    hits_column = unique_column_name("more", annotated)
    collected_hits = struct(
        *(flatten(collect_list(name)).alias(name) for name in HIT_COLUMNS)
    )
    hits = (
        reduce(DataFrame.union, shard_hits)
        .groupBy("digest")
        .agg(collected_hits)
        .toDF(join_key, hits_column)
    )
    keyed = annotated.withColumn(join_key, digest)
    hashable_columns = [
        f"`{name}`"
        for name, dtype in keyed.drop("n_words", *HIT_COLUMNS).dtypes
        if not UNHASHABLE_TYPE_PATTERN.search(dtype)
    ]
    joined = join_skewed(
        keyed,
        materialize(hits, "contamination"),
        [join_key],
        "left",
        spread_by=hashable_columns,
    )
    merged = {
        name: coalesce(array_union(name, col(hits_column)[name]), name)
        for name in HIT_COLUMNS
    }
    return joined.withColumns(merged).drop(join_key, hits_column)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window_words: int = 10,
    shard_bytes: int = 128 * 1024 * 1024,
) -> DataFrame:
    """Annotate documents with every match of a window from a benchmark item.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window is
    ``window_words`` consecutive words of an item. A shorter item forms one window, and an item with no words has none.

    Adds ``n_words``, ``hit_words`` (the start and end offsets, in code points, of each word inside a match) and
    ``item_ids`` (the ids of items with a matching window, as sorted strings). Null text has no words. Items with a
    null id contribute to ``hit_words`` but not ``item_ids``, and items that share an id count as one.
    """
    if window_words < 1:
        raise ValueError("A window needs at least one word.")
    with steps(documents.sparkSession) as store:
        shards = _build_shards(
            store(build_benchmark_windows(benchmark, item_id, item_text, window_words)),
            shard_bytes,
        )
        annotated = with_struct_fields(
            documents, apply_in_chunks(next(shards), RESULT_SCHEMA, null_to_empty(text))
        )
        annotated = _add_shard_matches(annotated, text, shards, store)
    return annotated.withColumns({name: sort_array(name) for name in HIT_COLUMNS})
