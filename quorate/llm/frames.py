"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    length,
    lit,
    lower,
    octet_length,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from quorate.llm.arrays import counts_to_offsets, find_runs
from quorate.session import (
    FREE_SHUFFLE_FILES,
    changed_settings,
    unique_column_name,
    working_tables,
)

CHUNK_BYTES = 2 * 1024 * 1024
ROW_BYTES = 64

Materializer = Callable[[DataFrame], DataFrame]


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z only. Pure ASCII text uses ``lower``, which gives the same result and is much faster."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row. Inside a lambda, Spark would evaluate it per element."""
    return transform(array(value), lambda bound: body(bound))[0]


def row_key(id_column: Column | str, content: Column | str) -> Column:
    """Build a key that distinguishes rows even when ids are null or duplicated.

    Keys sort by id with nulls last. Rows with the same id and content share a key.
    """
    id_value = col(id_column) if isinstance(id_column, str) else id_column
    return struct(
        id_value.isNull().alias("no_id"),
        id_value.alias("id"),
        xxhash64(content).alias("content"),
    )


def with_struct_fields(df: DataFrame, struct_column: Column) -> DataFrame:
    """Add each field of a struct as a column, replacing any existing column of the same name."""
    temp_name = unique_column_name("result", df)
    df = df.withColumn(temp_name, struct_column)
    return df.withColumns(
        {field: col(temp_name)[field] for field in df.schema[temp_name].dataType.names}
    ).drop(temp_name)


def chunks(values: pa.Array, size: int = CHUNK_BYTES) -> Iterator[slice]:
    """Split a string or list array into row slices of about ``size`` bytes or elements to bound task memory."""
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    starts, _ = find_runs(
        counts_to_offsets(lengths.fill_null(0).to_numpy() + ROW_BYTES)[:-1] // size
    )
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(values)]))


def apply_in_chunks(
    kernel: Callable[..., pa.Array],
    result_type: str,
    *inputs: Column,
    size: int = CHUNK_BYTES,
) -> Column:
    """Apply ``kernel`` to the inputs as an Arrow UDF, in chunks sized by the first input."""

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch.flatten()
            for row_slice in chunks(columns[0], size):
                yield kernel(*(column[row_slice] for column in columns))

    # The kernel is deterministic, but marking it otherwise stops Spark from re-evaluating it for filters on its result.
    kernel_udf = arrow_udf(apply_kernel, result_type).asNondeterministic()
    return kernel_udf(
        struct(*(column.alias(f"input_{n}") for n, column in enumerate(inputs)))
    )


def in_tasks(
    df: DataFrame,
    n_tasks: int,
    func: Callable[[pa.Table], pa.RecordBatch],
    schema: StructType | str,
) -> DataFrame:
    """Repartition by the ``task`` column and apply ``func`` to each whole partition. The caller must size ``n_tasks``."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if non_empty_batches := [batch for batch in batches if batch.num_rows]:
            yield func(pa.Table.from_batches(non_empty_batches))

    return df.repartitionById(n_tasks, col("task")).mapInArrow(
        process_partition, schema
    )


def sample_by_hash(df: DataFrame, hash_column: Column, max_rows: int) -> DataFrame:
    """Return up to ``max_rows`` rows with the smallest values of the 64-bit ``hash_column``, in ascending order.

    Rows are prefiltered by a hash cutoff, so only about twice that many are sorted.
    """
    fraction = min(1.0, (2 * max_rows + 100) / max(df.count(), 1))
    return (
        df.filter(hash_column <= int(fraction * 2**64) - 2**63 - 1)
        .orderBy(hash_column)
        .limit(max_rows)
    )


@contextmanager
def steps(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function that materializes an operator's intermediate results.

    Each result's shuffle files are freed once it is materialized, and all results are dropped on exit.
    """
    with changed_settings(spark, FREE_SHUFFLE_FILES), working_tables(spark) as store:
        yield store
