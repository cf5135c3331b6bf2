"""Range partitioning on an integer key: assign rows to ranges, split large ranges and merge small ones."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    count,
    get,
    lit,
    row_number,
    split,
    transform,
    when,
)

# Rows sampled per full range, enough to estimate its size to within about 10%.
SAMPLE_SIZE = 128


def find_range_start(position: Column, starts: Sequence[int]) -> Column:
    """Binary search the sorted ``starts`` for the last value <= ``position``, falling back to the first."""
    if len(starts) == 1:
        return lit(starts[0]).cast("bigint")
    bounds = split(lit(",".join(map(str, starts))), ",").cast("array<bigint>")
    steps = lit([2**power for power in reversed(range((len(starts) - 1).bit_length()))])

    def binary_search(value: Column) -> Column:
        def advance(index: Column, step: Column) -> Column:
            return when(get(bounds, index + step) <= value, index + step).otherwise(
                index
            )

        return get(bounds, aggregate(steps, lit(0), advance))

    return transform(array(position), binary_search)[0]


def split_ranges(
    df: DataFrame, position: Column, starts: Sequence[int], max_rows: int
) -> list[int]:
    """Return ``starts`` plus boundaries that split each range over ``max_rows`` into ranges of about half that limit.

    Samples in a single pass and collects only the new boundaries. Rows with the same position stay in the same range.
    """
    samples_per_range = min(SAMPLE_SIZE, max_rows)
    stride = max(samples_per_range // 2, 1)
    sample = df.select(position.alias("position")).sample(
        samples_per_range / max_rows, seed=0
    )
    range_window = Window.partitionBy("start")
    rank, size = col("rank"), col("size")
    split_points = (
        sample.withColumn("start", find_range_start(col("position"), starts))
        .withColumn("rank", row_number().over(range_window.orderBy("position")) - 1)
        .withColumn("size", count("*").over(range_window))
        .filter(
            (size > samples_per_range)
            & (rank > 0)
            & (rank % stride == 0)
            & (2 * (size - rank) >= stride)
        )
    )
    return sorted(
        {*starts, *(point for (point,) in split_points.select("position").collect())}
    )


def merge_ranges(sizes: Mapping[int, int], max_rows: int) -> list[list[int]]:
    """Return the starts of each group of two or more adjacent ranges whose ``sizes`` total at most ``max_rows``."""
    groups, n_rows = [], 0
    for start, size in sorted(sizes.items()):
        if not groups or n_rows + size > max_rows:
            groups.append([])
            n_rows = 0
        groups[-1].append(start)
        n_rows += size
    return [group for group in groups if len(group) > 1]
