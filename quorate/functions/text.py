"""String and array expressions that return null on invalid input instead of failing the job."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_max,
    array_position,
    array_remove,
    array_size,
    btrim,
    coalesce,
    get,
    lit,
    split,
    transform,
    when,
)

# All characters with the Unicode White_Space property, as a literal string and as a regular expression.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
SPACE = r"\p{IsWhite_Space}"
NON_SPACE = r"\P{IsWhite_Space}"


def strip(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def clean_lines(text: Column) -> Column:
    """Split text into trimmed, non-empty lines."""
    return array_remove(transform(split(text, "\n"), strip), "")


def words(text: Column) -> Column:
    """Split text on whitespace into non-empty tokens."""
    return array_remove(split(text, f"{SPACE}+"), "")


def whole_number(text: Column) -> Column:
    """Parse optionally signed ASCII digits as an int. Unlike a cast, this rejects surrounding whitespace."""
    return when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast("int"))


def find_first_position(items: Column, predicate: Callable[[Column], Column]) -> Column:
    """Return the 1-based position of the first element matching ``predicate``, or 0 if none matches."""
    return array_position(transform(items, predicate), True).cast("int")


def find_last_position(items: Column, predicate: Callable[[Column], Column]) -> Column:
    """Return the 1-based position of the last element matching ``predicate``, or 0 if none matches."""
    positions = transform(items, lambda item, index: when(predicate(item), index + 1))
    return coalesce(array_max(positions), lit(0))


def single_element_or_null(items: Column) -> Column:
    """Return the array's only element, or null if its size is not exactly one."""
    return when(array_size(items) == 1, get(items, 0))


def first_matching_label(
    conditions: Mapping[str, Column], default: str | None = None
) -> Column:
    """Return the label of the first true condition, or ``default`` if there is none."""
    (first_label, first_condition), *remaining = conditions.items()
    case_expr = when(first_condition, first_label)
    for label, condition in remaining:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(default)
