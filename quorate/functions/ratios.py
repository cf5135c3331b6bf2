"""Percentages rounded half up using decimal arithmetic. Floating point would incorrectly round 23/160 to 14.37%."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, call_function, coalesce, lit

PERCENT_TYPE = "decimal(5,2)"


def percent(part: Column, total: Column) -> Column:
    """Compute 100 * part / total for counts, rounded half up to two decimal places using integer division."""
    basis_points = call_function("div", part * 20_000 + total, total * 2)
    return (basis_points.cast("decimal(5,0)") * lit("0.01").cast("decimal(2,2)")).cast(
        PERCENT_TYPE
    )


def precise_ratio(part: Column, total: Column) -> Column:
    """Compute part / total to 19 decimal places, enough to sort ratios exactly for counts up to three billion."""
    return (part.cast("decimal(19,0)") / total.cast("decimal(19,0)")).cast(
        "decimal(20,19)"
    )


def mean_percent(part: Column, total: Column) -> Column:
    """Aggregate the unweighted mean of part / total as a percentage, rounded half up to two decimal places.

    The mean is first rounded to 18 places so that an exact tie still rounds up, even when the
    individual ratios are non-terminating decimals.
    """
    return F.round(F.round(avg(precise_ratio(part, total)), 18) * 100, 2).cast(
        PERCENT_TYPE
    )


def zero_fill(count: Column | str) -> Column:
    """Replace a null count from an outer join with 0."""
    return coalesce(count, lit(0).cast("bigint"))
