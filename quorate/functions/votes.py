"""Vote and outcome labels, predicates and aggregates. Votes are free text, so all comparisons are exact matches."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, count, count_if, when

YES = "A favor"
NO = "En contra"
ABSTAINED = "Abstenido"
ABSENT = "Ausente"

# Outcome values that can appear on a vote sheet.
PASSED_OUTCOMES = ("Aprobada", "Confirmado", "Recibido")
DEFEATED_OUTCOMES = ("Derrotado", "Derrotada")

FOCUS_PARTY = "MVC"


def is_yes() -> Column:
    return col("vote") == YES


def is_no() -> Column:
    return col("vote") == NO


def is_yes_or_no() -> Column:
    return col("vote").isin(YES, NO)


def is_absent() -> Column:
    return col("vote") == ABSENT


def is_present() -> Column:
    return col("vote") != ABSENT


def is_defeat(outcome_col: str = "outcome") -> Column:
    return col(outcome_col).isin(*DEFEATED_OUTCOMES)


def vote_sign() -> Column:
    """Encode a vote as 1 for yes, -1 for no and 0 otherwise."""
    return when(is_yes(), 1).when(is_no(), -1).otherwise(0)


def yes_no_counts() -> list[Column]:
    """Return the aggregate expressions ``n_yes`` and ``n_no``."""
    return [count_if(is_yes()).alias("n_yes"), count_if(is_no()).alias("n_no")]


def attendance_counts() -> list[Column]:
    """Return the aggregate expressions ``n_ballots`` and ``n_absent``."""
    return [count("*").alias("n_ballots"), count_if(is_absent()).alias("n_absent")]
