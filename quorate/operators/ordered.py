"""First, last, lag and row-number operators for groups that may be too large for one task.

A window function shuffles a whole group to one task. These operators use range buckets instead:
the ``stretch`` column, non-decreasing in the group's sort order, splits the group into buckets.
Windows run within each bucket, and one aggregate row per bucket is used to combine the results.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lag,
    max_by,
    min_by,
    row_number,
    spark_partition_id,
    struct,
)

from quorate.operators.skew import join_sized, estimate_partition_count
from quorate.session import materialize


def _select_row_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in group_cols]
    selected = df.groupBy(*group_cols).agg(
        agg_func(struct(*value_cols), struct(*order_cols)).alias("_row")
    )
    return selected.select(
        *(name if name in group_cols else f"_row.{name}" for name in df.columns)
    )


def get_first_per_group(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the first row of each group, using partial aggregation before the shuffle."""
    return _select_row_per_group(df, group_cols, order_cols, min_by)


def latest(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the last row of each group, using partial aggregation before the shuffle."""
    return _select_row_per_group(df, group_cols, order_cols, max_by)


def with_range_bucket(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Add a ``stretch`` column that assigns the sorted rows to range buckets of roughly equal size.

    The boundaries come from a sample, so the result is materialized: all downstream reads must see the same buckets.
    """
    partitioned = df.repartitionByRange(
        estimate_partition_count(df), *group_cols, *order_cols
    )
    return materialize(
        partitioned.withColumn("stretch", spark_partition_id()), "stretches"
    )


def with_row_number(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Add ``position``, the 1-based row number within the group, and ``group_size``. Requires ``stretch``."""
    bucket_key = [*group_cols, "stretch"]
    group_window = Window.partitionBy(*group_cols)
    bucket_offsets = (
        df.groupBy(*bucket_key)
        .count()
        .select(
            *bucket_key,
            (F.sum("count").over(group_window.orderBy("stretch")) - col("count")).alias(
                "_rows_before"
            ),
            F.sum("count").over(group_window).alias("group_size"),
        )
    )
    bucket_row_number = row_number().over(
        Window.partitionBy(*bucket_key).orderBy(*order_cols)
    )
    numbered = join_sized(df, bucket_offsets, bucket_key).withColumn(
        "position", col("_rows_before") + bucket_row_number
    )
    return numbered.drop("_rows_before")


def with_previous_row(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Add ``previous``, the group's preceding row as a struct, or null for its first row. Requires ``stretch``.

    A group known to be small may leave ``stretch`` null on every row to skip the cross-bucket step.
    """
    row = struct(*(name for name in df.columns if name not in (*group_cols, "stretch")))
    bucket_window = Window.partitionBy(*group_cols, "stretch").orderBy(*order_cols)
    inner_rows = df.withColumn("previous", lag(row).over(bucket_window)).filter(
        col("previous").isNotNull() | col("stretch").isNull()
    )
    boundaries = (
        df.filter(col("stretch").isNotNull())
        .groupBy(*group_cols, "stretch")
        .agg(
            min_by(row, struct(*order_cols)).alias("head"),
            max_by(row, struct(*order_cols)).alias("tail"),
        )
    )
    previous_tail = lag("tail").over(Window.partitionBy(*group_cols).orderBy("stretch"))
    return inner_rows.unionByName(
        boundaries.select(
            *group_cols, "stretch", "head.*", previous_tail.alias("previous")
        )
    )
