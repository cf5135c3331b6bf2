"""Parse vote sheets, the pages of a sitting's document that each record one roll call.

    Senado
    Resultado de la Votación para la Medida          <- title, always the second line
    P. del S. 0042                                   <- measure, always the third
    Para crear un registro.
    Resultado: Aprobada                              <- outcome
    en la votación número 2 del 3 de mayo de 2021    <- roll number and date
    Senador            Voto                          <- ballots start after this line
    Acosta, Ana        A favor
    Certifico correcto                               <- and end before this one

All transformations use built-in expressions on a single page, so they need no shuffle and support streaming.
Columns that a function does not use, such as document IDs, are passed through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exists,
    get,
    greatest,
    lit,
    posexplode,
    regexp_extract,
    regexp_substr,
    size,
    split,
    transform,
    when,
)

from quorate.functions.dates import spanish_date
from quorate.functions.measures import measure_number, measure_type
from quorate.functions.text import (
    NON_SPACE,
    SPACE,
    clean_lines,
    find_first_position,
    first_matching_label,
    find_last_position,
)
from quorate.functions.votes import DEFEATED_OUTCOMES, PASSED_OUTCOMES
from quorate.operators.constraints import filter_rejected

# Fixed text markers on a vote sheet.
TITLE = "Resultado de la Votación para la Medida"
RESULT_PREFIX = "Resultado"
UNNUMBERED_PREFIX = "votada"
ROLL_NUMBER_MARKER = "en la votación número "
TABLE_HEADER_END = "Voto"
CERTIFICATION_PREFIX = "Certifico correcto"

HEADER_FIELDS = ["measure_type", "measure_no", "roll_no", "vote_date", "outcome"]


def explode_pages(documents: DataFrame, page_texts: Column) -> DataFrame:
    """Explode ``page_texts`` into one row per page, with a 1-based ``page_no`` and its ``text``."""
    passthrough_cols = [
        name for name in documents.columns if name not in ("text", "pdf", "pages")
    ]
    pages = documents.select(
        *passthrough_cols, posexplode(page_texts).alias("page_no", "text")
    )
    return pages.withColumn("page_no", col("page_no") + 1)


def split_text_pages(documents: DataFrame) -> DataFrame:
    """Split each document's extracted ``text`` on form feeds into one row per page."""
    return explode_pages(documents.filter(col("text").isNotNull()), split("text", "\f"))


def is_sheet(text: Column) -> Column:
    """Check whether the second non-empty line is the vote sheet title, without splitting the page."""
    return text.rlike(
        rf"\A{SPACE}*+{NON_SPACE}[^\n]*+\n{SPACE}*+{TITLE}[{SPACE}&&[^\n]]*+(?:\n|\z)"
    )


def extract_vote_outcome(result_line: Column) -> Column:
    return regexp_substr(
        result_line, lit("|".join(PASSED_OUTCOMES + DEFEATED_OUTCOMES))
    )


def extract_roll_number(date_line: Column) -> Column:
    """Extract the roll call's number within its day, or 0 if the sheet marks it as unnumbered."""
    digits = regexp_extract(
        date_line, ROLL_NUMBER_MARKER.replace(" ", SPACE) + "([0-9]+)", 1
    )
    return when(date_line.startswith(UNNUMBERED_PREFIX), 0).otherwise(
        digits.try_cast("int")
    )


def ballot_lines(
    lines: Column, header_pos: Column, certification_pos: Column
) -> Column:
    """Return the lines between the table header and the certification line, or the page end if there is none."""
    last_pos = when(certification_pos > 0, certification_pos - 1).otherwise(size(lines))
    return F.slice(lines, header_pos + 1, greatest(last_pos - header_pos, lit(0)))


def ballot_fields(line: Column) -> Column:
    """Split a ballot line into name, vote and optional remarks on two or more whitespace characters."""
    return split(line, f"{SPACE}{{2,}}", 3)


def parse_sheets(pages: DataFrame) -> DataFrame:
    """Return one row per vote sheet, with its header fields and its ``ballots`` as arrays of fields.

    Unparseable sheets get a rejection ``reason`` and keep their ``text``, which is null for valid sheets.
    """
    lines = col("lines")
    result_pos = col("result_at")
    lines_after_title = F.slice(lines, 3, size(lines))
    with_positions = (
        pages.filter(is_sheet(col("text")))
        .withColumn("lines", clean_lines(col("text")))
        .withColumns(
            {
                "result_at": find_first_position(
                    lines_after_title, lambda line: line.startswith(RESULT_PREFIX)
                ),
                "header_at": find_first_position(
                    lines, lambda line: line.endswith(TABLE_HEADER_END)
                ),
                "certified_at": find_last_position(
                    lines, lambda line: line.startswith(CERTIFICATION_PREFIX)
                ),
            }
        )
    )
    measure_line = get(lines, 2)
    result_line, date_line = (
        when(result_pos > 0, get(lines, result_pos + offset)) for offset in (1, 2)
    )
    parsed = with_positions.withColumns(
        {
            "measure_type": measure_type(measure_line),
            "measure_no": measure_number(measure_line),
            "outcome": extract_vote_outcome(result_line),
            "roll_no": extract_roll_number(date_line),
            "vote_date": spanish_date(date_line),
            "ballots": transform(
                ballot_lines(lines, col("header_at"), col("certified_at")),
                ballot_fields,
            ),
        }
    )
    rejection_rules = {
        **{
            name: col(name).isNull()
            for name in (
                "measure_type",
                "measure_no",
                "outcome",
                "roll_no",
                "vote_date",
            )
        },
        "no_header": col("header_at") == 0,
        "ballot_line": exists("ballots", lambda fields: size(fields) < 2),
    }
    validated = parsed.select(
        *pages.columns,
        *HEADER_FIELDS,
        "ballots",
        first_matching_label(rejection_rules).alias("reason"),
    )
    return validated.withColumn("text", when(col("reason").isNotNull(), col("text")))


def sheet_ballots(sheets: DataFrame) -> DataFrame:
    """Explode valid sheets into one row per ballot line, keeping duplicates; ``line_no`` is 1-based per sheet."""
    passthrough_cols = [
        name
        for name in sheets.columns
        if name not in ("text", "ballots", "reason", *HEADER_FIELDS)
    ]
    valid_ballots = when(col("reason").isNull(), col("ballots"))
    exploded = sheets.select(
        *passthrough_cols,
        *HEADER_FIELDS,
        posexplode(valid_ballots).alias("place", "fields"),
    )
    return exploded.select(
        *passthrough_cols,
        (col("place") + 1).alias("line_no"),
        get("fields", 0).alias("member"),
        get("fields", 1).alias("vote"),
        *HEADER_FIELDS,
    )


def get_rejected_sheets(sheets: DataFrame) -> DataFrame:
    """Return the rejected sheets with their rejection reason and page text."""
    return filter_rejected(sheets.drop("ballots", *HEADER_FIELDS))
