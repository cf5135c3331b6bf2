"""Validate table constraints, which Parquet does not enforce, and split rows into valid and rejected."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count_if,
    exists,
    explode,
    inline,
    length,
    lit,
    shiftleft,
    shiftright,
    size,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from quorate.functions.text import first_matching_label
from quorate.operators.bloom import might_match
from quorate.schemas import SMALLINT, TableSpec
from quorate.session import unique_column_name

SMALLINT_RANGE = (-32_768, 32_767)


class DataValidationError(ValueError):
    """Raised when rows fail validation and the job is configured to fail rather than skip them."""


def column_rules(spec: TableSpec) -> dict[str, Column]:
    """Map each not-null, length and range rule of a table to a condition that is true for violating rows."""
    null_rules = {
        f"{column.name}_null": col(column.name).isNull()
        for column in spec.schema
        if not column.nullable
    }
    length_rules = {
        f"{name}_length": length(name) > max_length
        for name, max_length in spec.max_lengths.items()
    }
    range_rules = {
        f"{column.name}_range": ~col(column.name).between(*SMALLINT_RANGE)
        for column in spec.schema
        if column.dataType == SMALLINT
    }
    return null_rules | length_rules | range_rules


def with_reject_reason(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Add a ``reason`` column with the first column rule each row violates, or null for valid rows."""
    return df.withColumn("reason", first_matching_label(column_rules(spec)))


def filter_valid(df: DataFrame) -> DataFrame:
    """Return the rows with a null ``reason``, dropping that column."""
    return df.filter(col("reason").isNull()).drop("reason")


def filter_rejected(df: DataFrame) -> DataFrame:
    """Return the rows with a non-null ``reason``.

    Uses a generator to prevent predicate pushdown. A plain filter would be pushed below the projections
    that compute the reason, duplicating their expressions at every reference.
    """
    return df.withColumn("reason", explode(array_compact(array("reason"))))


def require_no_rejects(rejects: DataFrame, label: str) -> None:
    """Raise ``DataValidationError`` if there are rejected rows, with a count for each of the few possible reasons."""
    counts = sorted(rejects.groupBy("reason").count().collect())
    if counts:
        raise DataValidationError(
            f"Bad {label}: "
            + ", ".join(f"{reason} ({count})" for reason, count in counts)
        )


def column_violations(
    df: DataFrame, spec: TableSpec, by: Sequence[str], id_col: str
) -> DataFrame:
    """Return the violation count and smallest violating row ID per group and rule, in a single pass."""
    rule_stats = [
        struct(
            lit(rule).alias("rule"),
            count_if(is_violated).alias("n_rows"),
            F.min(when(is_violated, col(id_col))).alias(f"first_{id_col}"),
        )
        for rule, is_violated in column_rules(spec).items()
    ]
    return (
        df.groupBy(*by)
        .agg(array(*rule_stats).alias("findings"))
        .select(*by, inline("findings"))
    )


def count_keys_by_side(key_cols: Sequence[str], **sides: DataFrame) -> DataFrame:
    """Count rows per key (null-safe) across all inputs, with one count column per input named after its keyword."""
    tagged = (
        df.select(*key_cols, lit(i).alias("_side"))
        for i, df in enumerate(sides.values())
    )
    counts = (count_if(col("_side") == i).alias(name) for i, name in enumerate(sides))
    return reduce(DataFrame.union, tagged).groupBy(*key_cols).agg(*counts)


def diff_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return each distinct row whose count differs between two tables, with ``n_before`` and ``n_after``."""
    counts = count_keys_by_side(before.columns, n_before=before, n_after=after)
    return counts.filter(col("n_before") != col("n_after"))


def _null_mask(value: Column, data_type: DataType) -> Column:
    match data_type:
        case StructType():
            return struct(
                value.isNull(),
                *(_null_mask(value[field.name], field.dataType) for field in data_type),
            )
        case ArrayType():
            item_masks = transform(
                value, lambda item: _null_mask(item, data_type.elementType)
            )
            return struct(value.isNull(), size(value), item_masks)
        case _:
            return value.isNull()


def row_digest(df: DataFrame) -> Column:
    """Return a 64-bit hash of the whole row. Spark's hash functions skip nulls, so a null mask is hashed too."""
    return xxhash64(
        *(_null_mask(col(column.name), column.dataType) for column in df.schema),
        *df.columns,
    )


def checksum(digest: Column, weight: Column | int = 1) -> Column:
    """Build an order-independent checksum aggregate: the row count and the sums of the digests' high and low halves."""
    terms = lit(1), shiftright(digest, 32), shiftright(shiftleft(digest, 32), 32)
    return array(*(F.sum(term * weight) for term in terms))


def _union_with_sign(
    before: DataFrame, after: DataFrame, sign_col: str, digest_col: str
) -> DataFrame:
    signed_dfs = before.withColumn(sign_col, lit(-1)), after.select(
        *before.columns, lit(1)
    )
    return DataFrame.union(*signed_dfs).withColumn(digest_col, row_digest(before))


def _find_checksum_mismatches(
    df: DataFrame, key_cols: Sequence[str], sign_col: str, digest_col: str
) -> DataFrame:
    deltas = df.groupBy(*key_cols).agg(
        checksum(col(digest_col), col(sign_col)).alias("balance")
    )
    return deltas.filter(exists("balance", lambda delta: delta != 0)).select(*key_cols)


def diff_keys(
    before: DataFrame, after: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the distinct keys of the rows that ``diff_rows`` would report. The comparison is null-safe.

    Each table is scanned once, and only a ``checksum`` per key is shuffled.
    """
    sign_col, digest_col = (
        unique_column_name(base, before) for base in ("sign", "digest")
    )
    return _find_checksum_mismatches(
        _union_with_sign(before, after, sign_col, digest_col),
        key_cols,
        sign_col,
        digest_col,
    )


def diff_rows_sparse(
    before: DataFrame, after: DataFrame, group_expr: Column
) -> DataFrame:
    """Compute ``diff_rows`` for two tables that match for most values of ``group_expr``, a function of the row.

    Shuffles only a ``checksum`` per group, followed by the rows of the groups whose checksums differ.
    """
    group_col, sign_col, digest_col = (
        unique_column_name(base, before) for base in ("group", "sign", "digest")
    )
    combined = _union_with_sign(before, after, sign_col, digest_col).withColumn(
        group_col, group_expr
    )
    candidates = might_match(
        combined,
        _find_checksum_mismatches(combined, [group_col], sign_col, digest_col),
        [group_col],
    )
    counts = count_if(col(sign_col) < 0).alias("n_before"), count_if(
        col(sign_col) > 0
    ).alias("n_after")
    return (
        candidates.groupBy(*before.columns)
        .agg(*counts)
        .filter(col("n_before") != col("n_after"))
    )


def key_violations(
    stored: DataFrame, incoming: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return incoming keys that are duplicated in the stored and incoming rows combined, with a count for each side.

    A Bloom filter of the incoming keys drops nearly all non-matching stored rows before the shuffle. To check a
    stored table on its own, pass it as ``incoming``.
    """
    counts = count_keys_by_side(
        key_cols, n_stored=might_match(stored, incoming, key_cols), n_incoming=incoming
    )
    return counts.filter(
        (col("n_incoming") > 0) & (col("n_stored") + col("n_incoming") > 1)
    )
