"""Spanish date parsing and timestamp arithmetic that is independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    concat,
    concat_ws,
    datediff,
    hour,
    lit,
    lpad,
    minute,
    regexp_extract,
    second,
    trunc,
    when,
)

from quorate.functions.text import SPACE

# Month names as they appear in vote sheets and index pages.
MONTHS = [
    "enero",
    "febrero",
    "marzo",
    "abril",
    "mayo",
    "junio",
    "julio",
    "agosto",
    "septiembre",
    "octubre",
    "noviembre",
    "diciembre",
]
DATE_PATTERN = SPACE.join(
    [r"([0-9]{1,2})", "de", r"([\p{L}\p{M}\p{N}_]+)", "de", r"([0-9]{4})"]
)
SECONDS_PER_DAY = 86_400


def iso_date(text: Column) -> Column:
    """Parse a date in strict yyyy-MM-dd format, returning null if it is malformed or invalid."""
    return when(
        text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )


def spanish_date(text: Column, *, at_end: bool = False) -> Column:
    """The date in the first phrase like '3 de mayo de 2021', or in the one that ends the text.

    It is null if the month is not a lower-case Spanish month or the day does not exist.
    """
    pattern = DATE_PATTERN + (r"\z" if at_end else "")
    day, month_name, year = (
        regexp_extract(text, pattern, group) for group in (1, 2, 3)
    )
    month = array_position(lit(MONTHS), month_name).cast("string")
    return iso_date(concat_ws("-", year, lpad(month, 2, "0"), lpad(day, 2, "0")))


def truncate_to_month(date: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date, "month")


def seconds_since(start_date: Column, timestamp: Column) -> Column:
    """Return the seconds from midnight on ``start_date`` to a timezone-naive timestamp, rounded down."""
    days = datediff(timestamp.cast("date"), start_date).cast("bigint")
    return (
        days * SECONDS_PER_DAY
        + hour(timestamp) * 3600
        + minute(timestamp) * 60
        + second(timestamp)
    )


def to_utc_instant(timestamp: Column) -> Column:
    """Interpret a timezone-naive timestamp as UTC so that DST transitions do not affect durations."""
    return concat(timestamp.cast("string"), lit("Z")).cast("timestamp")
