"""Task balancing and skew handling for hot keys, such as a budget voted line by line that accounts for most rows."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    map_entries,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from quorate.operators.bloom import filter_definite_misses, might_match
from quorate.session import run_concurrently, get_shuffle_partitions, unique_column_name

MOST_HOT_KEYS = 2_000
# A hot key is salted into buckets of at most 1 / PIECES_PER_TASK of an average task's rows, unless they would be tiny.
PIECES_PER_TASK = 4
SMALLEST_PIECE = 32
# Spark reads 4 MB in one task by default, so with less than this per core over half of the cores are idle.
SMALLEST_SPLIT = 2 * 1024 * 1024
FIELD_BYTES = 8
# File size is a poor proxy for row count, so ``join_in_groups`` targets this many fact rows per task.
TASK_ROWS = 1_000_000
# Facts that fill at most this many tasks may be aggregated without repartitioning, even if one task reads them all.
MOST_UNDEALT_TASKS = 4

MOST_MEASUREMENTS = 256
_stats_cache: dict[tuple[str, int, int], list[Row]] = {}


def estimate_size_bytes(frame: DataFrame) -> int:
    """Return the optimizer's size estimate: the file size for a scan, or the product of both sides for a join."""
    return int(frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _get_cached_stats(
    frame: DataFrame, stat_name: str, compute_stats: Callable[[], DataFrame]
) -> list[Row]:
    """Collect a small statistics result, cached by statistic name, query plan and input size."""
    cache_key = stat_name, frame.semanticHash(), estimate_size_bytes(frame)
    if (rows := _stats_cache.get(cache_key)) is None:
        if len(_stats_cache) >= MOST_MEASUREMENTS:
            _stats_cache.clear()
        rows = _stats_cache[cache_key] = compute_stats().collect()
    return rows


def _value_size_bytes(value: Column, kind: DataType) -> Column:
    """Estimate the size in bytes of a value in an uncompressed row."""
    match kind:
        case StringType() | BinaryType():
            data_bytes = octet_length(value)
        case StructType():
            data_bytes = sum(
                (
                    _value_size_bytes(value[field.name], field.dataType)
                    for field in kind
                ),
                lit(0),
            )
        case ArrayType():
            data_bytes = aggregate(
                value,
                lit(0),
                lambda acc, item: acc + _value_size_bytes(item, kind.elementType),
            )
        case MapType():
            entry_type = (
                StructType().add("key", kind.keyType).add("value", kind.valueType)
            )
            data_bytes = _value_size_bytes(map_entries(value), ArrayType(entry_type))
        case _:
            return lit(FIELD_BYTES)
    return FIELD_BYTES + coalesce(data_bytes, lit(0))


def _get_broadcast_threshold(frame: DataFrame) -> int:
    return (
        frame.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def fits_broadcast(frame: DataFrame) -> bool:
    """Whether a frame's uncompressed rows are within ``spark.sql.autoBroadcastJoinThreshold``.

    Small files prove nothing, since millions of ballots fit in a megabyte of Parquet. Their rows are measured,
    but no more of them than could possibly fit.
    """
    threshold = _get_broadcast_threshold(frame)
    if estimate_size_bytes(frame) > threshold:
        return False
    max_rows = threshold // (FIELD_BYTES * (len(frame.columns) + 1)) + 1

    def sum_row_sizes() -> DataFrame:
        row_sizes = frame.select(
            _value_size_bytes(struct("*"), frame.schema).alias("width")
        )
        return row_sizes.coalesce(1).limit(max_rows).agg(F.sum("width"))

    ((size,),) = _get_cached_stats(frame, f"bytes of {max_rows} rows", sum_row_sizes)
    return (size or 0) <= threshold


def prefetch_lookup_stats(*lookups: DataFrame) -> None:
    """Compute and cache the sizes of a query's lookups concurrently, so its joins do not measure them sequentially."""
    run_concurrently(
        lookups[0].sparkSession,
        *(partial(fits_broadcast, lookup) for lookup in lookups),
    )


def repartition_if_small(
    frame: DataFrame, by: Sequence[str], bytes_per_core: int = SMALLEST_SPLIT
) -> DataFrame:
    """Repartition across all cores if the input files are too small to use them all. Large inputs are not shuffled.

    Useful when per-row work, such as parsing or encoding, costs far more than reading the row.
    """
    cores = frame.sparkSession.sparkContext.defaultParallelism
    return (
        frame.repartition(cores, *by)
        if estimate_size_bytes(frame) < cores * bytes_per_core
        else frame
    )


def estimate_partition_count(frame: DataFrame) -> int:
    """Choose a partition count for cases where Spark cannot coalesce excess partitions afterwards."""
    spark = frame.sparkSession
    target_partitions = max(
        spark.sparkContext.defaultParallelism,
        estimate_size_bytes(frame) // SMALLEST_SPLIT,
    )
    return min(get_shuffle_partitions(spark), target_partitions)


def find_hot_keys(frame: DataFrame, key: Sequence[str]) -> dict[int, int]:
    """Map the hash of each key that would overload a task to the number of salt buckets it needs.

    One pass over the key columns finds, in fixed memory, every key with over 1 / ``MOST_HOT_KEYS`` of the rows,
    and a second counts those candidates. The bucket count is rounded up to a power of two.
    """
    n_buckets = PIECES_PER_TASK * get_shuffle_partitions(frame.sparkSession)
    digests = frame.select(xxhash64(*key).alias("digest"))
    support = 1 / min(n_buckets, MOST_HOT_KEYS)
    ((candidates,),) = _get_cached_stats(
        digests, f"keys above {support}", lambda: digests.freqItems(["digest"], support)
    )
    candidate = when(_is_in(col("digest"), candidates), col("digest"))
    counts = dict(
        _get_cached_stats(
            digests,
            f"counts above {support}",
            digests.groupBy(candidate.alias("digest")).count,
        )
    )
    bucket_size = max(sum(counts.values()) / n_buckets, SMALLEST_PIECE)
    counts.pop(None, None)
    return {
        digest: 2 ** math.ceil(math.log2(n / bucket_size))
        for digest, n in counts.items()
        if n > bucket_size
    }


def _is_in(digest: Column, digests: Sequence[int]) -> Column:
    return digest.isin(sorted(digests)) if digests else lit(False)


def has_hot_key(frame: DataFrame, key: Sequence[str]) -> Column:
    """Return a predicate matching the keys from ``find_hot_keys``. It may affect partitioning, but never results."""
    return _is_in(xxhash64(*key), list(find_hot_keys(frame, key)))


def _pieces(key: Sequence[str], bucket_counts: dict[int, int]) -> Column:
    digests_by_count = defaultdict(list)
    for digest, n_buckets in bucket_counts.items():
        digests_by_count[n_buckets].append(digest)
    cases = (
        when(_is_in(xxhash64(*key), digests), n_buckets)
        for n_buckets, digests in digests_by_count.items()
    )
    return coalesce(*cases, lit(1))


def salt_bucket_count(frame: DataFrame, key: Sequence[str]) -> Column:
    """Return the number of salt buckets for each row's key: 1 unless ``find_hot_keys`` reports the key."""
    return _pieces(key, find_hot_keys(frame, key))


def join_shuffled(
    facts: DataFrame, lookup: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Join by shuffling both sides. Spark may still broadcast a side based on runtime size, but not on file size."""
    below_threshold = min(
        estimate_size_bytes(facts), estimate_size_bytes(lookup)
    ) <= _get_broadcast_threshold(facts)
    return facts.join(
        lookup.hint("merge") if below_threshold else lookup, list(on), how
    )


def join_sized(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    summary_of: DataFrame | None = None,
) -> DataFrame:
    """Join on a key that cannot be skewed: broadcast the lookup if it fits, otherwise shuffle.

    If the lookup only filters, groups and counts a table's rows, pass that table as ``summary_of``. Its size bounds
    the lookup's and is measured instead, once for all such aggregates and without computing any of them.
    """
    if fits_broadcast(lookup if summary_of is None else summary_of):
        return facts.join(broadcast(lookup), list(on), how)
    return join_shuffled(facts, lookup, on, how)


def join_skewed(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
    skew_like: DataFrame | None = None,
    summary_of: DataFrame | None = None,
) -> DataFrame:
    """Join on a key that may be skewed in ``facts``: broadcast the lookup if it fits, otherwise use a salted join.

    Hot keys are salted in proportion to their row counts. The salt is a hash of ``spread_by``, so it is deterministic
    across task retries, and only the lookup rows for hot keys are replicated. ``how`` can be any join type that does
    not keep unmatched lookup rows. ``skew_like`` is a cheaper DataFrame with the same hot keys, used to avoid
    recomputing ``facts``. See ``join_sized`` for ``summary_of``.
    """
    if fits_broadcast(lookup if summary_of is None else summary_of):
        return facts.join(broadcast(lookup), list(on), how)
    n_buckets = salt_bucket_count(facts if skew_like is None else skew_like, on)
    salt_col = unique_column_name("salt", facts, lookup)
    salted = facts.withColumn(salt_col, pmod(F.hash(*spread_by), n_buckets))
    # Cast the join keys, since equal values only have the same hash if they have the same type.
    aligned = lookup.withColumns(
        {name: col(name).cast(facts.schema[name].dataType) for name in on}
    )
    replicated = aligned.withColumn(salt_col, explode(sequence(lit(0), n_buckets - 1)))
    return join_shuffled(salted, replicated, [*on, salt_col], how).drop(salt_col)


def join_sparse(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Run an inner, 'left_semi' or 'left_anti' join in which most fact rows have no match.

    If the lookup is too large to broadcast, a Bloom filter keeps nearly all unmatched rows out of the shuffle.
    Pass ``spread_by`` if the key may be skewed, as in ``join_skewed``. The lookup is read more than once.
    """
    if fits_broadcast(lookup):
        return facts.join(broadcast(lookup), list(on), how)
    join = partial(join_skewed, spread_by=spread_by) if spread_by else join_shuffled
    joined = join(might_match(facts, lookup, on), lookup, on, how)
    return (
        joined.unionByName(filter_definite_misses(facts, lookup, on))
        if how == "left_anti"
        else joined
    )


def _row_count(frame: DataFrame) -> int:
    ((n_rows,),) = _get_cached_stats(frame, "rows", frame.groupBy().count)
    return n_rows


def _plan_group_partitioning(
    facts: DataFrame, group: Sequence[str]
) -> tuple[int, Column]:
    """Return the task count, targeting ``TASK_ROWS`` rows per task, and the salt bucket count for each row's group."""
    digests = facts.select(xxhash64(*group).alias("digest"))
    n_rows = _row_count(facts)
    n_tasks = max(
        facts.sparkSession.sparkContext.defaultParallelism,
        math.ceil(n_rows / TASK_ROWS),
    )
    bucket_size = max(
        n_rows // min(PIECES_PER_TASK * n_tasks, MOST_HOT_KEYS), SMALLEST_PIECE
    )
    large_groups = digests.groupBy("digest").count().filter(col("count") > bucket_size)
    group_sizes = _get_cached_stats(
        digests, f"groups above {bucket_size}", lambda: large_groups
    )
    bucket_counts = {
        digest: min(2 ** math.ceil(math.log2(n / bucket_size)), n_tasks)
        for digest, n in group_sizes
    }
    return n_tasks, _pieces(group, bucket_counts)


def join_in_groups(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    together: Sequence[str],
    task_as: str | None = None,
) -> DataFrame:
    """Join like ``join_skewed`` when the result is next grouped by ``together`` and the lookup has far fewer rows.

    The columns in both ``on`` and ``together`` identify a group, such as a chamber. Facts are partitioned by group
    without sorting. A large group is salted across several tasks, with its lookup rows replicated to each. Rows with
    the same ``together`` values stay co-located, so they are partially aggregated before the next shuffle.

    ``task_as`` adds the partition id as a column of that name. Including it in the grouping key lets Spark skip the
    second shuffle. When it is set, large fact tables are repartitioned even if the lookup is small, since one file
    split may hold a hundred million rows.
    """
    if fits_broadcast(lookup) and not (
        task_as and _row_count(facts) > MOST_UNDEALT_TASKS * TASK_ROWS
    ):
        joined = facts.join(broadcast(lookup), list(on), how)
        return joined.withColumn(task_as, lit(0)) if task_as else joined
    group = [name for name in on if name in together]
    task_col = task_as or unique_column_name("task", facts, lookup)
    n_tasks, n_buckets = _plan_group_partitioning(facts, group)

    def repartition_by_group(frame: DataFrame, salt: Column) -> DataFrame:
        partition_id = (pmod(F.hash(*group), n_tasks) + col(task_col)) % n_tasks
        return (
            frame.withColumn(task_col, salt)
            .withColumn(task_col, partition_id)
            .repartitionById(n_tasks, col(task_col))
        )

    # Cast the join keys, since equal values only have the same hash if they have the same type.
    aligned = lookup.withColumns(
        {name: col(name).cast(facts.schema[name].dataType) for name in on}
    )
    replicated = repartition_by_group(
        aligned, explode(sequence(lit(0), n_buckets - 1))
    ).hint("shuffle_hash")
    joined = repartition_by_group(facts, pmod(F.hash(*together), n_buckets)).join(
        replicated, [*on, task_col], how
    )
    return joined if task_as else joined.drop(task_col)


def with_group_totals(
    frame: DataFrame,
    key: Sequence[str],
    *,
    spread_by: Sequence[str],
    **aggs: tuple[Callable[[Column | str], Column], Column | str],
) -> DataFrame:
    """Add group-level aggregates to each row, as a window would, without shuffling a whole group to one task.

    Each aggregate is ``name=(function, value)``, where the function can be reapplied to its partial results: ``min``,
    ``max`` or ``sum``. A group is salted into at most as many buckets as there are shuffle partitions, and only the
    partial aggregates are combined. Rows with a null key are dropped.
    """
    salt_col = unique_column_name("salt", frame)
    salted = frame.withColumn(
        salt_col,
        pmod(F.hash(*spread_by), lit(get_shuffle_partitions(frame.sparkSession))),
    )
    partials = salted.groupBy(*key, salt_col).agg(
        *(func(value).alias(name) for name, (func, value) in aggs.items())
    )
    group_window = Window.partitionBy(*key)
    group_totals = partials.withColumns(
        {name: func(name).over(group_window) for name, (func, _) in aggs.items()}
    )
    return join_shuffled(salted, group_totals, [*key, salt_col], "inner").drop(salt_col)
