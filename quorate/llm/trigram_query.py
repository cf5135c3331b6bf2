"""Convert a regular expression into a query for the trigrams that any matching text must contain.

A query is an OR of alternatives, each an AND of lowercase trigrams. There are no false negatives: every text that
matches the pattern satisfies the query. Constructs that cannot be analysed add no constraints.
"""

from __future__ import annotations

import re
from itertools import product
from re import _parser as syntax

Query = frozenset[frozenset[str]]

MATCH_ALL: Query = frozenset({frozenset()})
MAX_EXPANSIONS = 32
MAX_CHAR_CLASS_SIZE = 8
MAX_ALTERNATIVES = 64
# Patterns are executed by Java but parsed by Python, and the two disagree on nested classes, && and these escapes.
AMBIGUOUS_SYNTAX_PATTERN = re.compile(
    r"\[\^?\]|\[(?:\\.|[^\]\\])*\[|&&|\\[v0]|\(\?[a-z]*x"
)
REPEAT_OPCODES = (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT)


def _or_queries(*queries: Query) -> Query:
    alternatives = frozenset().union(*queries)
    return frozenset(
        trigrams
        for trigrams in alternatives
        if not any(other < trigrams for other in alternatives)
    )


def _and_queries(left: Query, right: Query) -> Query:
    if min(len(left), len(right)) > 1 and len(left) * len(right) > MAX_ALTERNATIVES:
        return min(left, right, key=len)
    return _or_queries(frozenset(a | b for a, b in product(left, right)))


def _query_from_literals(literals: set[str]) -> Query:
    return _or_queries(
        frozenset(
            frozenset(text[i : i + 3] for i in range(len(text) - 2))
            for text in literals
        )
    )


def _cross_concat(
    prefixes: set[str] | None, suffixes: set[str] | None
) -> set[str] | None:
    if (
        prefixes is None
        or suffixes is None
        or len(prefixes) * len(suffixes) > MAX_EXPANSIONS
    ):
        return None
    return {prefix + suffix for prefix, suffix in product(prefixes, suffixes)}


def _expand_literals(items: list) -> set[str] | None:
    """Return every string the parsed items can match, lowercased, or None if unsupported or too many to enumerate."""
    literals = {""}
    for opcode, value in items:
        choices = [None]
        if opcode is syntax.LITERAL and value < 128:
            choices = [{chr(value).lower()}]
        elif opcode is syntax.IN and len(value) <= MAX_CHAR_CLASS_SIZE:
            choices = [_expand_literals([member]) for member in value]
        elif opcode is syntax.BRANCH:
            choices = [_expand_literals(branch) for branch in value[1]]
        elif opcode is syntax.SUBPATTERN:
            choices = [_expand_literals(value[-1])]
        elif opcode in REPEAT_OPCODES and value[1] <= MAX_CHAR_CLASS_SIZE:
            choices = [
                _expand_literals(list(value[2]) * n_repeats)
                for n_repeats in range(value[0], value[1] + 1)
            ]
        elif opcode in (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT):
            choices = [{""}]
        literals = _cross_concat(
            literals, None if None in choices else set().union(*choices)
        )
    return literals


def _build_query(items: list) -> Query:
    query, literal_run = MATCH_ALL, {""}
    for opcode, value in items:
        literals = _expand_literals([(opcode, value)])
        if extended_run := _cross_concat(literal_run, literals):
            literal_run = extended_run
            continue
        query = _and_queries(query, _query_from_literals(literal_run))
        literal_run = literals or {""}
        if opcode is syntax.BRANCH:
            query = _and_queries(query, _or_queries(*map(_build_query, value[1])))
        elif opcode is syntax.SUBPATTERN or opcode in REPEAT_OPCODES and value[0] > 0:
            query = _and_queries(query, _build_query(value[-1]))
    return _and_queries(query, _query_from_literals(literal_run))


def build_trigram_query(pattern: str) -> Query:
    """Return the trigram query for ``pattern``, or ``MATCH_ALL`` if no trigram is required."""
    if not pattern.isascii() or AMBIGUOUS_SYNTAX_PATTERN.search(pattern):
        return MATCH_ALL
    try:
        return _build_query(syntax.parse(pattern.encode()))
    except re.error:
        return MATCH_ALL
