"""Toxicity scoring with a weighted clause grammar and an abusive-word lexicon learned from labelled documents.

Spark computes each word's and stem's document frequency in toxic and clean documents, and the best predictors of
toxicity form the lexicon. Every clause containing a lexicon word or a violent verb is scored by ``abuse_grammar``. A
document's evidence is the sum of its clause weights, calibrated to a probability by logistic regression on the labels.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field, replace
from functools import partial, reduce
from heapq import nlargest

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    col,
    concat,
    desc,
    explode,
    greatest,
    least,
    lit,
    log,
    substring,
    when,
)

from quorate.llm.abuse_grammar import (
    WORD_TO_CLASS,
    CLASS_WORDS,
    GrammarWeights,
    abuse_grammar,
)
from quorate.llm.arrays import to_list_array, is_run_start, to_struct_array
from quorate.llm.fitting import sample_labelled_texts, minimize, sigmoid
from quorate.llm.frames import (
    apply_in_chunks,
    chunks,
    null_to_empty,
    steps,
    with_struct_fields,
)
from quorate.llm.words import TokenizedTexts

WORD_CHAR_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]"
TOKEN_PATTERN = re.compile(rf'{WORD_CHAR_PATTERN}+|[",:]')
CLAUSE_END_TABLE = bytes(byte in b".!?;\n" for byte in range(256))
# Normalize typographic quotes to ASCII; any other non-ASCII symbol is treated as a word separator.
PUNCTUATION_REPLACEMENTS = {"[“”„«»]": '"', "’": "'", r"[^\x00-\x7F\pL\pM\pN]": " "}
# Matches a quotation closed on the same line, or an unpaired quote such as an inch mark.
QUOTE_PATTERN = r'("[^"\n]*")|([0-9]?)"'
# A lexicon entry ending in "*" is a stem, which matches every word with that prefix.
STEM_LENGTH = 5
# Stems of these lengths are also scored as word families, with each word's count capped so that none dominates.
STEM_PREFIX_LENGTHS = range(8, 2, -1)
MAX_TEXTS_PER_STEM_WORD = 3
CLEAN_PSEUDOCOUNT = 2
# Each toxic text votes for its most significant entries. An entry needs a minimum number of votes, both in absolute
# terms and relative to the number of toxic texts that contain it.
VOTES_PER_TEXT = 3
MIN_VOTES = 2
MIN_VOTE_RATIO = 0.1
EVIDENCE_SCALE = 0.25
LENGTH_SCALE = 500
CALIBRATION_PENALTY = 0.2
RESULT_SCHEMA = "evidence double, n_words long, score double, clauses array<struct<text: string, weight: double>>"


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    texts = pc.utf8_lower(texts)
    for pattern, replacement in PUNCTUATION_REPLACEMENTS.items():
        texts = pc.replace_substring_regex(texts, pattern, replacement)
    return TokenizedTexts(
        pc.replace_substring_regex(texts, QUOTE_PATTERN, r"\1\2 "), WORD_CHAR_PATTERN
    )


def _get_lookup_keys(word: str) -> list[str]:
    """Return the lexicon keys that could match a word, most specific first."""
    return [
        word,
        *(word[:length] + "*" for length in STEM_PREFIX_LENGTHS if length <= len(word)),
    ]


def _extract_stems(words: pa.Array, length: int = STEM_LENGTH) -> pa.Array:
    return pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(words, 0, length), "*", ""
    )


def _build_calibration_features(
    evidence: np.ndarray, n_words: np.ndarray
) -> np.ndarray:
    """Build the calibration feature matrix. Length is included because long texts accumulate evidence by chance."""
    return np.column_stack(
        [
            np.ones(len(evidence)),
            *np.log1p([evidence / EVIDENCE_SCALE, n_words / LENGTH_SCALE]),
        ]
    )


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity model whose ``lexicon`` maps each lowercase abusive word or stem to a strength from 0 to 1.

    Stems have three to eight letters. The most specific entry takes precedence, so a word with strength 0 is exempt
    from its stem.
    """

    lexicon: Mapping[str, float]
    weights: GrammarWeights = field(default_factory=GrammarWeights)
    intercept: float = -4.0
    slope: float = 6.0
    length_slope: float = 0.0

    def curve(self) -> np.ndarray:
        return np.array([self.intercept, self.slope, self.length_slope])

    def probability(self, evidence: np.ndarray, n_words: np.ndarray) -> np.ndarray:
        return sigmoid(_build_calibration_features(evidence, n_words) @ self.curve())


class _ClauseScorer:
    """Scores the clauses in a batch of texts. Those with no abusive or violent word cannot match and are skipped."""

    def __init__(self, model: ToxicityModel):
        self.model = model
        self.grammar = abuse_grammar(model.weights)
        self.triggers = pa.array([*model.lexicon, *CLASS_WORDS["violent"].split()])
        exempt = [
            word
            for word, strength in model.lexicon.items()
            if not strength and word not in WORD_TO_CLASS
        ]
        self.exempt = pa.array(exempt, pa.string())

    def _classes(self, clause: str) -> Iterator[tuple[str, float]]:
        lexicon = self.model.lexicon
        for word in TOKEN_PATTERN.findall(
            clause.replace("n't", " not").replace("'ll", " will")
        ):
            if word in WORD_TO_CLASS:
                yield WORD_TO_CLASS[word], 1.0
            elif strength := next(
                (lexicon[key] for key in _get_lookup_keys(word) if key in lexicon), 0.0
            ):
                yield "abusive", strength
            else:
                yield "other", 1.0

    def __call__(self, texts: pa.Array) -> pa.Array:
        words = _tokenize(texts)
        encoded = words.strings().dictionary_encode()
        lookup_keys = encoded.dictionary, *(
            _extract_stems(encoded.dictionary, length) for length in STEM_PREFIX_LENGTHS
        )
        is_trigger = reduce(
            pc.or_, (pc.is_in(keys, self.triggers) for keys in lookup_keys)
        )
        is_trigger = pc.and_not(is_trigger, pc.is_in(encoded.dictionary, self.exempt))
        trigger_offsets = words.starts[
            is_trigger.to_numpy(zero_copy_only=False)[encoded.indices.to_numpy()]
        ]
        delimiters = np.flatnonzero(
            np.frombuffer(words.content.translate(CLAUSE_END_TABLE), bool)
        )
        matched = np.unique(np.searchsorted(delimiters, trigger_offsets))
        starts = delimiters[matched - 1] + 1
        ends = delimiters[matched]
        # A quotation may have been opened by an earlier clause on the same line.
        line_feeds = delimiters[words.data[delimiters] == ord("\n")]
        quotes = np.flatnonzero(words.data == ord('"'))
        line_starts = line_feeds[np.searchsorted(line_feeds, starts) - 1]
        in_quotes = (
            (np.searchsorted(quotes, starts) - np.searchsorted(quotes, line_starts)) % 2
        ).tolist()
        clauses = [
            words.content[start:end].decode().strip()
            for start, end in zip(starts, ends)
        ]
        weights = [
            self.grammar.weigh(self._classes('"' * n + clause))
            for n, clause in zip(in_quotes, clauses)
        ]
        row_ids = np.searchsorted(words.row_bytes, starts) - 1
        evidence = np.bincount(row_ids, weights, len(texts)).astype(float)
        scored_clauses = to_struct_array(
            text=pa.array(clauses, pa.string()), weight=pa.array(weights, pa.float64())
        )
        return to_struct_array(
            evidence=evidence,
            n_words=words.counts,
            score=self.model.probability(evidence, words.counts),
            clauses=to_list_array(
                np.bincount(row_ids, minlength=len(texts)), scored_clauses
            ),
        )


def _count_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the total and toxic document frequency of each word and stem, per chunk of labelled texts."""
    for batch in batches:
        for chunk in chunks(batch["text"], 8 * 1024 * 1024):
            words, is_toxic = (
                _tokenize(batch["text"][chunk]),
                batch["label"][chunk].to_numpy(),
            )
            encoded = words.strings().dictionary_encode()
            stems = _extract_stems(encoded.dictionary).dictionary_encode()
            word_ids = encoded.indices.to_numpy()
            for entries, ids in (
                (encoded.dictionary, word_ids),
                (stems.dictionary, stems.indices.to_numpy()[word_ids]),
            ):
                packed_keys = np.sort(words.rows() << 32 | ids)
                row_ids, entry_ids = np.divmod(
                    packed_keys[is_run_start(packed_keys)], 1 << 32
                )
                n_all, n_toxic = (
                    np.bincount(x, minlength=len(entries))
                    for x in (entry_ids, entry_ids[is_toxic[row_ids] == 1])
                )
                yield pa.record_batch(
                    {"entry": entries, "n_all": n_all, "n_toxic": n_toxic}
                )


def _log_likelihood_term(observed: Column, expected: Column) -> Column:
    return when(observed > 0, observed * log(observed / expected)).otherwise(0.0)


def _aggregate_entry_counts(sample: DataFrame) -> DataFrame:
    counts = sample.select("text", "label").mapInArrow(
        _count_entries, "entry string, n_all long, n_toxic long"
    )
    return counts.groupBy("entry").agg(
        *(F.sum(name).alias(name) for name in ("n_all", "n_toxic"))
    )


def _explode_stems(counts: DataFrame) -> DataFrame:
    """Explode the word counts into one row per word and matching ``stem``."""
    stems = array(
        *(
            concat(substring("entry", 1, length), lit("*"))
            for length in STEM_PREFIX_LENGTHS
        )
    )
    return counts.filter(~col("entry").endswith("*")).withColumn(
        "stem", explode(array_distinct(stems))
    )


def _collect_bounded(entries: DataFrame, most_entries: int) -> list[Row]:
    if len(rows := entries.take(most_entries + 1)) > most_entries:
        raise ValueError(
            f"The labels single out over {most_entries} words; raise most_entries or significance."
        )
    return rows


def _select_candidates(
    counts: DataFrame,
    toxic_rate: float | None,
    purity: float,
    significance: float,
    most_entries: int,
) -> dict[str, Row]:
    """Select the words and stems that occur mostly in toxic texts, plus stems for which most matching words do."""
    if toxic_rate in (None, 0, 1):
        return {}
    n_all, n_toxic = col("n_all"), col("n_toxic")
    capped_count = least(n_all, lit(MAX_TEXTS_PER_STEM_WORD))
    capped_toxic = (capped_count * n_toxic / n_all).cast("decimal(12,8)")
    stem_counts = (
        _explode_stems(counts)
        .groupBy("stem")
        .agg(F.sum(capped_count), F.sum(capped_toxic).cast("double"))
    )
    is_short_stem = col("entry").endswith("*") & (F.length("entry") <= STEM_LENGTH)
    log_ratio = _log_likelihood_term(
        n_toxic, n_all * toxic_rate
    ) + _log_likelihood_term(n_all - n_toxic, n_all * (1 - toxic_rate))
    candidates = (
        counts.filter(~is_short_stem)
        .union(stem_counts)
        .withColumns(
            {"strength": n_toxic / (n_all + CLEAN_PSEUDOCOUNT), "log_ratio": log_ratio}
        )
        .filter(
            (n_toxic / n_all >= max(purity, toxic_rate))
            & (col("log_ratio") >= significance)
        )
    )
    # A stem can qualify both ways; the more significant row is inserted last and overwrites the other.
    return {
        row.entry: row
        for row in reversed(
            _collect_bounded(
                candidates.orderBy(desc("log_ratio"), "entry"), most_entries
            )
        )
    }


def _find_stem_exceptions(
    counts: DataFrame, lexicon: Mapping[str, float], most_entries: int
) -> dict[str, float]:
    """Return zero-strength entries for words that match an abusive stem but occur mostly in clean texts."""
    is_harmless = col("n_all") - col("n_toxic") > greatest("n_toxic", lit(1))
    harmless = (
        _explode_stems(counts)
        .filter(is_harmless & col("stem").isin(list(lexicon)))
        .drop("stem")
        .distinct()
    )
    return {
        row.entry: 0.0
        for row in _collect_bounded(harmless.orderBy("entry"), most_entries)
    }


def _vote_for_candidates(texts: pa.Array, candidates: dict[str, Row]) -> pa.Array:
    """Return each text's top candidates by log-likelihood ratio, using the most significant match for each word."""
    words, votes = _tokenize(texts), []
    for tokens in to_list_array(words.counts, words.strings()).to_pylist():
        matching_keys = (
            [key for key in _get_lookup_keys(word) if key in candidates]
            for word in set(tokens)
        )
        entries = [
            max(keys, key=lambda key: candidates[key].log_ratio)
            for keys in matching_keys
            if keys
        ]
        top_entries = nlargest(
            VOTES_PER_TEXT,
            entries,
            key=lambda entry: (candidates[entry].log_ratio, entry),
        )
        votes.append(sorted(set(top_entries)))
    return pa.array(votes, pa.list_(pa.string()))


def _filter_candidates_by_votes(
    sample: DataFrame, candidates: dict[str, Row]
) -> dict[str, float]:
    """Drop candidates that only co-occur with abusive words, such as rare words in a heavily duplicated toxic text."""
    votes = apply_in_chunks(
        partial(_vote_for_candidates, candidates=candidates),
        "array<string>",
        col("text"),
    )
    votes_df = sample.filter(col("label") == 1).select(votes.alias("votes"))
    return {
        entry: candidates[entry].strength
        for entry, n_votes in sorted(
            votes_df.select(explode("votes")).groupBy("col").count().collect()
        )
        if n_votes >= max(MIN_VOTES, MIN_VOTE_RATIO * candidates[entry].n_toxic)
    }


def _calibrate_model(model: ToxicityModel, sample: DataFrame) -> ToxicityModel:
    """Fit the logistic calibration, with an L2 penalty that favours the defaults when labels are uninformative."""
    scored = (
        score_toxicity(sample, model).select("evidence", "n_words", "label").toArrow()
    )
    evidence, n_words, is_toxic = (column.to_numpy() for column in scored)
    features = _build_calibration_features(evidence, n_words)
    default_coefs = model.curve()

    def objective(coefs: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = features @ coefs
        penalty_grad = CALIBRATION_PENALTY * (coefs - default_coefs)
        loss = (
            np.logaddexp(0, log_odds).sum()
            - log_odds @ is_toxic
            + penalty_grad @ (coefs - default_coefs) / 2
        )
        return loss, features.T @ (sigmoid(log_odds) - is_toxic) + penalty_grad

    intercept, slope, length_slope = (
        minimize(objective, default_coefs).round(6).tolist()
    )
    return replace(model, intercept=intercept, slope=slope, length_slope=length_slope)


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    *,
    id_column: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    known_words: Mapping[str, float] | None = None,
    weights: GrammarWeights | None = None,
    purity: float = 0.8,
    significance: float = 4.0,
    most_entries: int = 50_000,
    sample_rows: int = 20_000,
    sample_bytes: int = 256 * 1024 * 1024,
) -> ToxicityModel:
    """Fit the lexicon and calibration from ``labels``, which mark a subset of ids as toxic (1) or clean (0).

    The model is fitted on a sample of at most ``sample_rows`` untruncated texts totalling at most ``sample_bytes``.
    A word or stem is a candidate if at least ``purity`` of its documents are toxic and its log-likelihood ratio
    against the base rate reaches ``significance``. The lexicon keeps the candidates with enough votes from toxic
    texts. Harmless words are exempted from its stems, and ``known_words`` are added to it. Raises ValueError if there
    are more than ``most_entries`` candidates or exemptions.

    Null and non-binary labels are ignored, and texts are deduplicated. A text that would take up more than a tenth
    of the sample is excluded. If there are no labels, the model keeps its defaults.
    """
    binary_labels = labels.filter(col(label).cast("int").isin(0, 1))
    with steps(documents.sparkSession) as materialize:
        limits = {"most_rows": sample_rows, "most_bytes": sample_bytes}
        sample = sample_labelled_texts(
            documents,
            binary_labels,
            materialize,
            id_column=id_column,
            text=text,
            label=label,
            **limits,
        )
        counts = materialize(_aggregate_entry_counts(sample))
        toxic_rate = sample.agg(avg("label")).first()[0]
        lexicon = _filter_candidates_by_votes(
            sample,
            _select_candidates(counts, toxic_rate, purity, significance, most_entries),
        )
        lexicon |= _find_stem_exceptions(counts, lexicon, most_entries)
        return _calibrate_model(
            ToxicityModel(
                {**lexicon, **(known_words or {})}, weights or GrammarWeights()
            ),
            sample,
        )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, *, text: str = "text"
) -> DataFrame:
    """Add the matched ``clauses`` (lowercased, with weights), their total ``evidence``, and a ``score`` from 0 to 1.

    Only the text column is read, and its word count is added as ``n_words``. A null or empty text has no words or
    clauses, and scores like any short text without evidence.
    """
    return with_struct_fields(
        documents,
        apply_in_chunks(_ClauseScorer(model), RESULT_SCHEMA, null_to_empty(text)),
    )
