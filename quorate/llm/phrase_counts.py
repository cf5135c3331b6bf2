"""Compute exact counts of all frequent phrases in a corpus by merging counting quotient filters across shards.

1. Texts are split into dictionary-encoded shards of a few megabytes. Only the per-shard dictionaries are shuffled
   to count words and assign ids to the frequent ones, so no task ever holds the whole vocabulary.
2. For each n-gram length, batches of shards count their id n-grams into filters, which are merged by key prefix.
3. Apriori pruning: a phrase is no more frequent than its subphrases. A bounded bitmap records the frequent n-grams,
   and the next length counts only candidates whose prefix and suffix are both in it. False positives add work but
   do not affect the counts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    col,
    collect_list,
    count,
    expr,
    inline,
    monotonically_increasing_id,
    pmod,
    posexplode,
    shiftright,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from quorate.llm.arrays import (
    to_list_array,
    counts_to_offsets,
    find_runs,
    pack_binary_array,
    is_run_start,
    to_struct_array,
    unpack_binary_array,
)
from quorate.llm.frames import Materializer, chunks
from quorate.llm.quotient_filter import (
    MIN_HEAD_BITS,
    KeyCounts,
    KeyCodec,
    QuotientFilter,
)
from quorate.llm.words import TokenizedTexts
from quorate.operators.ordered import with_row_number, with_range_bucket
from quorate.operators.skew import fits_broadcast, join_shuffled
from quorate.session import changed_settings

# Phrase delimiters: a phrase never spans one of these bytes.
BREAKS = b".,;:!?\x0a\x0b\x0c\x0d"
LETTER = r"[^\x20\x09-\x0D.,;:!?]"
# Sentinel token id for a delimiter or a word too rare to be part of a frequent phrase.
GAP = 0
SIEVE_BITS_PER_PHRASE = 64
MOST_SIEVE_BITS = 2**26
# Batch shards until there are this many keys per filter, to amortize the fixed cost of each filter row.
KEYS_PER_FILTER = 4096
ENTRIES_AT_A_TIME = 1_000_000
# Rows in these stages are megabytes each, so Spark must not batch thousands of them together.
FEW_ROWS_AT_A_TIME = {
    "spark.sql.parquet.columnarReaderBatchSize": 1,
    "spark.sql.execution.arrow.maxRecordsPerBatch": 1,
}
SMALL_ROW_GROUPS = {
    "parquet.block.size": 8 * 1024 * 1024,
    "parquet.page.size.row.check.min": 1,
}
# These columns have high cardinality, so Parquet would build a dictionary per row group only to discard it.
NO_DICTIONARIES = {
    f"parquet.enable.dictionary#{name}": "false"
    for name in ("words.list.element.word", "tokens")
}

SHARDS = "words array<struct<lang: string, word: string, f: long>>, tokens binary"
FILTERS = pa.schema(
    {"team": pa.int64(), "prefix": pa.int64()}
    | dict.fromkeys(QuotientFilter._fields[1:], pa.binary())
)
FREQUENT = "ids array<long>, f long, digest long"


@dataclass(frozen=True)
class TaskSizeConfig:
    """Limits on how much data a task holds in memory at once. These settings do not affect results.

    Each merge receives about ``merge_keys`` keys, and a filter is split into at most ``2 ** fan_bits`` partitions. A
    corpus that needs a larger fan-out is merged over several levels to avoid creating tiny filters.
    """

    shard_bytes: int = 4 * 1024 * 1024
    merge_keys: int = 1_000_000
    fan_bits: int = 10


def _encode_shard(langs: pa.Array, texts: pa.Array) -> pa.RecordBatch:
    """Encode texts as one ``SHARDS`` row, whose tokens are 1-based indices into its word dictionary."""
    words = TokenizedTexts(texts, LETTER, fold_ascii=True)
    langs = langs.dictionary_encode()
    encoded_words = words.strings().dictionary_encode()
    n_langs = len(langs.dictionary)
    pair_keys = (
        encoded_words.indices.to_numpy().astype(np.int64) * n_langs
        + langs.indices.to_numpy()[words.rows()]
    )
    entries = pa.array(pair_keys).dictionary_encode()
    local_ids, (word_indices, lang) = entries.indices.to_numpy(), np.divmod(
        entries.dictionary.to_numpy(), n_langs
    )
    is_delimiter = np.frombuffer(
        words.content.translate(bytes(byte in BREAKS for byte in range(256))), bool
    )
    is_segment_start = is_run_start(
        np.searchsorted(np.flatnonzero(is_delimiter), words.starts)
    )
    tokens = np.insert(local_ids + 1, np.flatnonzero(is_segment_start), GAP).astype(
        np.uint32
    )
    lang = langs.dictionary.take(lang)
    word = encoded_words.dictionary.take(word_indices)
    dictionary = to_struct_array(lang=lang, word=word, f=np.bincount(local_ids))
    return pa.record_batch(
        {
            "words": to_list_array(np.array([len(dictionary)]), dictionary),
            "tokens": [tokens.tobytes()],
        }
    )


def _encode_shards(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in chunks(batch["text"], shard_bytes):
            yield _encode_shard(batch["lang"][rows], batch["text"][rows])


def _batch_by_size(
    items: Iterable, size_fn: Callable[..., int], min_size: int
) -> Iterator[list]:
    """Group consecutive items into batches, yielding each as soon as it reaches ``min_size``."""
    batch, size = [], 0
    for item in items:
        batch.append(item)
        size += size_fn(item)
        if size >= min_size:
            yield batch
            batch, size = [], 0
    if size:
        yield batch


def _pack_entries(
    batches: Iterator[pa.RecordBatch], entry_type: np.dtype
) -> Iterator[pa.RecordBatch]:
    """Pack batches of ``(shard, number, id)`` rows into one row per shard, with the id pairs serialized as bytes."""
    for batch_group in _batch_by_size(batches, len, ENTRIES_AT_A_TIME):
        shard, *id_columns = (
            column.to_numpy() for column in pa.Table.from_batches(batch_group).columns
        )
        order = np.argsort(shard, kind="stable")
        starts, counts = find_runs(shard[order])
        pairs = np.column_stack(
            [values.astype(entry_type)[order] for values in id_columns]
        ).ravel()
        yield pa.record_batch(
            {
                "shard": shard[order[starts]],
                "known": pack_binary_array(counts_to_offsets(2 * counts), pairs),
            }
        )


def _remap_token_ids(
    batches: Iterator[pa.RecordBatch], id_type: np.dtype, entry_type: np.dtype
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shard, tokens, id_pairs in zip(*batch.columns):
            tokens = np.frombuffer(tokens.as_buffer(), np.uint32)
            local_ids, global_ids = (
                unpack_binary_array(id_pairs.values, entry_type)[1].reshape(-1, 2).T
            )
            id_lookup = np.full(tokens.max() + 1, GAP, id_type)
            id_lookup[local_ids + 1] = global_ids
            yield pa.record_batch(
                {"shard": [shard.as_py()], "tokens": [id_lookup[tokens].tobytes()]}
            )


def _assign_global_ids(
    shards: DataFrame, vocabulary: DataFrame, id_type: np.dtype, store: Materializer
) -> DataFrame:
    """Return ``(shard, tokens)`` with global vocabulary ids. Words have one entry per shard, so there are no hot keys."""
    entries = shards.select(
        "shard", posexplode("words").alias("number", "entry")
    ).select("*", "entry.*")
    ids = vocabulary.select("lang", "word", "id")
    entry_type = np.promote_types(id_type, np.uint32)
    # Each task has far fewer frequent words than entries, so use a hash join to avoid sorting the entries.
    matched = entries.join(
        ids.hint("broadcast" if fits_broadcast(ids) else "shuffle_hash"),
        ["lang", "word"],
    )
    pack = partial(_pack_entries, entry_type=entry_type)
    packed = matched.select("shard", "number", "id").mapInArrow(
        pack, "shard long, known binary"
    )
    id_mappings = store(
        packed.groupBy("shard").agg(collect_list("known").alias("known"))
    )
    with changed_settings(shards.sparkSession, FEW_ROWS_AT_A_TIME):
        joined = join_shuffled(
            shards.select("shard", "tokens"), id_mappings, ["shard"], "inner"
        )
        remap_ids = partial(_remap_token_ids, id_type=id_type, entry_type=entry_type)
        return store(joined.mapInArrow(remap_ids, "shard long, tokens binary"))


def _build_ngram_bitmap(frequent_ngrams: DataFrame, n_frequent: int) -> np.ndarray:
    """Build a bitmap of at most ``MOST_SIEVE_BITS`` bits, setting the bit for each frequent n-gram's digest."""
    bitmap = np.zeros(
        min(n_frequent * SIEVE_BITS_PER_PHRASE, MOST_SIEVE_BITS) // 64, np.int64
    )
    word_index = (shiftright("digest", 6) % len(bitmap)).alias("word")
    masks = (
        frequent_ngrams.groupBy(word_index)
        .agg(bit_or(expr("shiftleft(1L, int(digest % 64))")).alias("bits"))
        .toArrow()
    )
    bitmap[masks["word"].to_numpy()] = masks["bits"].to_numpy()
    return bitmap


def _extract_ngram_keys(
    tokens: np.ndarray, codec: KeyCodec, bitmaps: list[np.ndarray]
) -> np.ndarray:
    """Return the keys of a shard's n-grams whose subphrases are in ``bitmaps`` (bigrams, trigrams and so on)."""
    starts = np.flatnonzero(tokens != GAP)
    for n_ids in range(2, codec.n_ids + 1):
        starts, level_codec = starts[:-1][np.diff(starts) == 1], KeyCodec(
            n_ids, codec.id_bits
        )
        keys = level_codec.keys([tokens[starts + offset] for offset in range(n_ids)])
        if n_ids < codec.n_ids:
            bitmap = bitmaps[n_ids - 2]
            digests = level_codec.prefixes(keys, MIN_HEAD_BITS)
            starts = starts[
                bitmap[(digests >> 6) % len(bitmap)] >> (digests & 63) & 1 == 1
            ]
    return keys


def _serialize_filters(
    counted: KeyCounts, codec: KeyCodec, prefix_bits: int, team: int
) -> pa.Table:
    filters = QuotientFilter.cut(counted, codec, prefix_bits)
    return pa.Table.from_pylist(
        [{"team": team, **part._asdict()} for part in filters], FILTERS
    )


def _merge_filter_counts(
    rows: pa.Table, codec: KeyCodec, prefix_bits: int
) -> KeyCounts:
    filters = (QuotientFilter(**row) for row in rows.drop_columns("team").to_pylist())
    return KeyCounts.merged([part.counts(codec, prefix_bits) for part in filters])


@dataclass(frozen=True)
class _NgramCounter:
    """Counter for n-grams of a single length, with ``most_keys`` as an upper bound on their number.

    Shards are hashed into merge groups (``team``). Each level combines groups and partitions keys by a longer prefix,
    keeping all merges about the same size. At the last level one group remains, so each merge has complete counts.
    """

    packing: KeyCodec
    id_type: np.dtype
    sieves: list[Broadcast]
    most_keys: int
    least_count: int
    sizes: TaskSizeConfig

    def frequent(self, shards: DataFrame) -> DataFrame:
        total_bits = min(
            (self.most_keys // self.sizes.merge_keys).bit_length() or 1, MIN_HEAD_BITS
        )
        level_bits = [
            *range(self.sizes.fan_bits, total_bits, self.sizes.fan_bits),
            total_bits,
        ]
        shard_groups = shards.select(
            pmod(xxhash64("shard"), 2 ** (total_bits - level_bits[0])), "tokens"
        )
        filters = shard_groups.toDF("team", "tokens").mapInArrow(
            partial(self._count, level_bits[0]), from_arrow_schema(FILTERS)
        )
        for prefix_bits, next_bits in pairwise(level_bits):
            filters = self._merge_level(filters, prefix_bits, next_bits)
        return filters.groupBy("prefix").applyInArrow(
            lambda rows: self._read_back(rows, total_bits), FREQUENT
        )

    def _count(
        self, prefix_bits: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        bitmaps = [bitmap.value for bitmap in self.sieves]
        shards = (
            (
                group_id.as_py(),
                _extract_ngram_keys(
                    np.frombuffer(tokens.as_buffer(), self.id_type),
                    self.packing,
                    bitmaps,
                ),
            )
            for batch in batches
            for group_id, tokens in zip(*batch.columns)
        )
        min_keys = min(KEYS_PER_FILTER, self.sizes.merge_keys) << prefix_bits
        for shard_batch in _batch_by_size(
            shards, lambda shard: shard[1].shape[1], min_keys
        ):
            group_ids, keys = zip(*shard_batch)
            key_counts = KeyCounts.of(np.concatenate(keys, axis=1))
            yield from _serialize_filters(
                key_counts, self.packing, prefix_bits, group_ids[0]
            ).to_batches()

    def _merge_level(
        self, filters: DataFrame, prefix_bits: int, next_bits: int
    ) -> DataFrame:
        def merge(rows: pa.Table) -> pa.Table:
            group_id = rows["team"][0].as_py() >> (next_bits - prefix_bits)
            return _serialize_filters(
                _merge_filter_counts(rows, self.packing, prefix_bits),
                self.packing,
                next_bits,
                group_id,
            )

        return filters.groupBy("team", "prefix").applyInArrow(merge, filters.schema)

    def _read_back(self, rows: pa.Table, prefix_bits: int) -> pa.Table:
        keys, counts = _merge_filter_counts(rows, self.packing, prefix_bits)
        keys = keys[:, counts >= self.least_count]
        counts = counts[counts >= self.least_count]
        ids = to_list_array(
            np.full(len(counts), self.packing.n_ids), self.packing.ids(keys).T.ravel()
        )
        return pa.table(
            {
                "ids": ids,
                "f": counts,
                "digest": self.packing.prefixes(keys, MIN_HEAD_BITS),
            }
        )


@dataclass(frozen=True)
class PhraseCounts:
    """Frequency tables: ``totals`` is ``(lang, n)``, ``words`` is ``(id, lang, word, f)``, ``phrases`` is ``(ids, f)``.

    Each ``(lang, word)`` pair has a distinct id. ``phrases`` includes unigrams.
    """

    totals: DataFrame
    words: DataFrame
    phrases: DataFrame


def count_phrases(
    texts: DataFrame,
    least_count: int,
    max_words: int,
    sizes: TaskSizeConfig,
    store: Materializer,
) -> PhraseCounts:
    """Count words and phrases occurring at least ``least_count`` times. The ``(lang, text)`` rows must have no nulls."""
    spark = texts.sparkSession

    def store_shards(df: DataFrame) -> DataFrame:
        with changed_settings(spark, SMALL_ROW_GROUPS | NO_DICTIONARIES):
            return store(df)

    shards = texts.mapInArrow(
        partial(_encode_shards, shard_bytes=sizes.shard_bytes), SHARDS
    )
    shards = store_shards(shards.withColumn("shard", monotonically_increasing_id()))
    with changed_settings(spark, FEW_ROWS_AT_A_TIME):
        word_counts = store(
            shards.select(inline("words"))
            .groupBy("lang", "word")
            .agg(F.sum("f").alias("f"))
        )
    sort_keys = ["lang", "word"]
    numbered = with_row_number(
        with_range_bucket(word_counts.where(col("f") >= least_count), [], sort_keys),
        [],
        sort_keys,
    )
    vocabulary = store(numbered.select(col("position").alias("id"), *sort_keys, "f"))

    ngram_counts = [vocabulary.select(array("id").alias("ids"), "f")]
    bitmaps = []
    vocab_size, max_keys = ngram_counts[0].agg(count("*"), F.sum("f")).first()
    id_type = np.min_scalar_type(vocab_size)
    if vocab_size:
        shards = _assign_global_ids(shards, vocabulary, id_type, store_shards)
    while max_keys and len(ngram_counts) < max_words:
        codec = KeyCodec(len(ngram_counts) + 1, vocab_size.bit_length())
        with changed_settings(spark, FEW_ROWS_AT_A_TIME):
            frequent_ngrams = store(
                _NgramCounter(
                    codec, id_type, bitmaps, max_keys, least_count, sizes
                ).frequent(shards)
            )
        ngram_counts.append(frequent_ngrams.drop("digest"))
        n_frequent, max_keys = frequent_ngrams.agg(count("*"), F.sum("f")).first()
        if n_frequent and len(ngram_counts) < max_words:
            bitmaps = [
                *bitmaps,
                spark.sparkContext.broadcast(
                    _build_ngram_bitmap(frequent_ngrams, n_frequent)
                ),
            ]
    for bitmap in bitmaps:
        bitmap.unpersist()
    return PhraseCounts(
        word_counts.groupBy("lang").agg(F.sum("f").alias("n")),
        vocabulary,
        reduce(DataFrame.union, ngram_counts),
    )
