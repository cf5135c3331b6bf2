"""Detect credentials in text with a trigram inverted index, using only built-in Spark expressions.

Each rule's regex is converted to a Boolean trigram query. Intersecting the posting lists of those trigrams gives
the candidate documents, and the regex is evaluated only on these. A rule with no required trigrams falls back to a
full scan.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    bit_or,
    broadcast,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    length,
    lit,
    pmod,
    regexp_extract_all,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from quorate.llm.frames import let, null_to_empty, row_key
from quorate.llm.trigram_query import MATCH_ALL, Query, build_trigram_query
from quorate.operators.skew import join_sized
from quorate.session import materialize, unique_column_name

# Limit the trigrams per alternative so they fit in one bitmask. Requiring only a subset cannot miss a match.
MAX_TRIGRAMS = 62
# Candidate keys are hashed into this many slots to bound the broadcast size.
N_HASH_SLOTS = 2**22
SPANS_SCHEMA = (
    "array<struct<start: int, rule: int, end: int, kind: string, value_start: int>>"
)


@dataclass(frozen=True)
class SecretRule:
    """Detection rule for one kind of secret. The Java regex ``pattern`` matches left to right without overlaps.

    Capture group ``group`` holds the secret and must end where the match ends. Matches whose secret is shorter than
    ``least_length`` characters are dropped. The pattern must not match the empty string.
    """

    kind: str
    pattern: str
    group: int = 0
    least_length: int = 1


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    SecretRule("access", "AKIA[A-Z0-9]+", least_length=16),
    SecretRule("hex", "[0-9a-f]{32,}"),
)
# Common key and token formats, as documented by their issuers.
FORMAT_RULES = (
    SecretRule("private_key", "-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    SecretRule("github_token", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe_key", r"\b[sr]k_live_[A-Za-z0-9]{20,}"),
    SecretRule("google_key", r"\bAIza[A-Za-z0-9_-]{35}"),
    SecretRule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("url_password", r"://[^\s:/@]+:([^\s:/@]+)(?=@)", 1, 4),
)
DEFAULT_RULES = BASE_RULES + FORMAT_RULES


def build_trigram_index(
    documents: DataFrame,
    trigrams: Sequence[str] | None = None,
    *,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``(trigram, row)`` postings of the lowercased text for ``trigrams`` (default: all ASCII trigrams).

    Consider persisting the full index, sorted by trigram, if the corpus will be rescanned with new rules.
    """
    lowercased = F.lower(null_to_empty(text))
    if trigrams is None:
        doc_trigrams = array_distinct(
            regexp_extract_all(lowercased, lit(r"(?=(\p{ASCII}{3}))"), 1)
        )
    else:
        requested = lit(list(trigrams)).cast("array<string>")
        doc_trigrams = let(
            lowercased,
            lambda lower: F.filter(requested, lambda trigram: lower.contains(trigram)),
        )
    return documents.select(
        explode(doc_trigrams).alias("trigram"), row_key(id_column, text).alias("row")
    )


def _build_required_trigrams(queries: Sequence[Query]) -> pa.Table:
    """Return one row per rule, alternative and trigram, with the trigram's bit and the alternative's full bitmask."""
    rows = []
    for rule_id, query in enumerate(queries):
        for alternative, trigrams in enumerate(
            sorted(sorted(trigrams)[:MAX_TRIGRAMS] for trigrams in query)
        ):
            shared_fields = {
                "rule": rule_id,
                "alternative": alternative,
                "all_bits": (1 << len(trigrams)) - 1,
            }
            rows += [
                {"trigram": trigram, "bit": 1 << i, **shared_fields}
                for i, trigram in enumerate(trigrams)
            ]
    int_fields = dict.fromkeys(("bit", "rule", "alternative", "all_bits"), pa.int64())
    return pa.Table.from_pylist(rows, pa.schema({"trigram": pa.string(), **int_fields}))


def _find_candidates(index: DataFrame, required_trigrams: pa.Table) -> DataFrame:
    """Intersect posting lists and return ``(row, rules)``, the rules whose query each document satisfies."""
    return (
        index.join(
            broadcast(index.sparkSession.createDataFrame(required_trigrams)), "trigram"
        )
        .groupBy("row", "rule", "alternative", "all_bits")
        .agg(bit_or("bit").alias("bits"))
        .filter(col("bits") == col("all_bits"))
        .groupBy("row")
        .agg(collect_set("rule").alias("rules"))
    )


def _join_candidates(
    documents: DataFrame, candidates: DataFrame, join_key: str
) -> DataFrame:
    """Left join documents to candidates. Documents that share no hash slot with a candidate skip the shuffle."""
    slot = pmod(xxhash64(join_key), N_HASH_SLOTS)
    slots_df = broadcast(candidates.select(slot.alias("slot")).distinct())
    hits_df, misses_df = (
        documents.join(slots_df, slot == slots_df["slot"], how)
        for how in ("left_semi", "left_anti")
    )
    return join_sized(hits_df, candidates, [join_key], "left").unionByName(
        misses_df, allowMissingColumns=True
    )


def _match_spans(text: Column, rule: SecretRule, rule_id: int) -> Column:
    """Return an array of spans with the offsets of each rule match and its secret value."""
    matches, values = (
        regexp_extract_all(text, lit(rule.pattern), group) for group in (0, rule.group)
    )
    # Spark has no cumulative sum over arrays. To get all end offsets in linear time, expand each stride (a match plus
    # the preceding gap) into a countdown with one value per character. The trailing gap has no match, so no stride.
    strides = zip_with(
        split(text, rule.pattern),
        matches,
        lambda gap, match: length(gap) + length(match),
    )
    countdown = flatten(
        transform(array_compact(strides), lambda stride: sequence(stride, lit(1)))
    )
    ends = array_compact(
        transform(
            countdown, lambda remaining, position: when(remaining == 1, position + 1)
        )
    )
    spans = zip_with(
        ends,
        zip_with(
            matches, values, lambda match, value: array(length(match), length(value))
        ),
        lambda end, lengths: struct(
            end - lengths[0], lit(rule_id), end, lit(rule.kind), end - lengths[1]
        ),
    )
    return F.filter(
        spans.cast(SPANS_SCHEMA),
        lambda span: span["end"] - span["value_start"] >= rule.least_length,
    )


def find_secrets(
    documents: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    *,
    id_column: str = "doc_id",
    text: str = "text",
    index: DataFrame | None = None,
) -> DataFrame:
    """Add a ``secrets`` column with each match's ``kind``, ``start`` and ``end``, sorted by start, then rule order.

    The secret value to redact spans ``value_start`` to ``end``. Offsets are zero-based code point positions, and
    ``end`` is exclusive. Matches of different kinds may overlap. Null or empty text has no matches. ``index`` is
    precomputed ``build_trigram_index`` output for the same documents; if omitted, an index is built for only the
    trigrams that the rules require.
    """
    queries = [build_trigram_query(rule.pattern) for rule in rules]
    required = _build_required_trigrams(queries)
    trigrams = required["trigram"].unique().to_pylist()
    if index is None:
        index = build_trigram_index(documents, trigrams, id_column=id_column, text=text)
    join_key = unique_column_name("row", documents)
    rules_column = unique_column_name("rules", documents)
    candidates = _find_candidates(
        index.filter(col("trigram").isin(trigrams)), required
    ).toDF(join_key, rules_column)
    keyed_df = documents.withColumn(join_key, row_key(id_column, text))
    joined_df = _join_candidates(
        keyed_df, materialize(candidates, "secret-candidates"), join_key
    )
    spans = [empty_spans := array().cast(SPANS_SCHEMA)]
    for rule_id, (rule, query) in enumerate(zip(rules, queries)):
        is_candidate = (
            lit(True) if query == MATCH_ALL else array_contains(rules_column, rule_id)
        )
        has_match = when(is_candidate, col(text).rlike(rule.pattern))
        spans.append(
            when(has_match, _match_spans(col(text), rule, rule_id)).otherwise(
                empty_spans
            )
        )
    fields = "kind", "start", "value_start", "end"
    secrets = transform(
        sort_array(concat(*spans)),
        lambda span: struct(*(span[n].alias(n) for n in fields)),
    )
    return joined_df.withColumn("secrets", secrets).drop(join_key, rules_column)
