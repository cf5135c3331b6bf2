"""Parse and format the measure identifiers and committee names used in vote sheets, lookups and URLs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    format_string,
    get,
    lit,
    regexp_extract,
    replace,
    when,
)

from quorate.functions.text import first_matching_label, words

# Maps each measure type code to its heading prefix on vote sheets.
MEASURE_HEADINGS = {
    "RKS": "R. Conc. del S.",
    "RS": "R. del S.",
    "PS": "P. del S.",
    "RCS": "R. C. del S.",
    "NM": "Nombramiento",
    "PC": "P. de la C.",
    "RCC": "R. C. de la C.",
    "RKC": "R. Conc. de la C.",
}
COMMITTEE_PREFIX = "Comisión de "


def measure_type(heading: Column) -> Column:
    """Return the type code for a heading such as 'P. del S. 0042', or null if it is unrecognized."""
    return first_matching_label(
        {code: heading.startswith(prefix) for code, prefix in MEASURE_HEADINGS.items()}
    )


def measure_number(heading: Column) -> Column:
    """Extract the first four consecutive digits of a heading, since sheets pad measure numbers to four digits."""
    return regexp_extract(heading, "[0-9]{4}", 0).try_cast("int")


def format_measure_identifier(
    type_code: Column, number: Column, *, padded: bool = False
) -> Column:
    """Format an identifier as 'PS 7', or 'PS0007' if ``padded``. Returns null if either input is null."""
    if padded:
        return when(
            number.isNotNull(), concat(type_code, format_string("%04d", number))
        )
    return concat(type_code, lit(" "), number.cast("string"))


def split_identifier(identifier: Column) -> tuple[Column, Column]:
    """Split an identifier such as 'PS 7' into its type code and number, ignoring any extra tokens."""
    type_code, number = (get(words(identifier), index) for index in (0, 1))
    return type_code, regexp_extract(number, r"\A[0-9]+\z", 0).try_cast("int")


def id_from_url(url: Column) -> Column:
    """Extract the trailing numeric ID from a URL."""
    return regexp_extract(url, r"(?<![0-9])[0-9]++\z", 0).try_cast("bigint")


def document_url(host: Column, path: Column) -> Column:
    return concat(lit("https://"), host, path)


def document_file_name(sitting_date: Column) -> Column:
    return concat(sitting_date.cast("string"), lit(".pdf"))


def measure_url(page_url: Column, measure_id: Column) -> Column:
    return concat(page_url, lit("?rid="), measure_id.cast("string"))


def committee_label(committee: Column) -> Column:
    """Return the short committee name used in reports."""
    return replace(committee, lit(COMMITTEE_PREFIX), lit(""))
