"""Toxicity scoring with a weighted lexicon and Aho-Corasick matching on normalized text.

Normalization reverses common obfuscations: case, accents, invisible characters, homoglyphs and leetspeak. Match weights
outside exception phrases are summed and normalized by text length, so one insult scores lower in a long document than
in a short one. A lexicon can be written by hand, and can be extended and calibrated from labelled documents.
"""

from __future__ import annotations

import math
import re
import unicodedata
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.arrays import split_batches_by_bytes
from starmart.llm.texts import (
    LazyTranslationTable,
    decode_texts,
    document_id,
    map_text_batches,
    text_bytes,
    word_shingles,
)
from starmart.scratch import materialize

# Common English insults; ambiguous terms have lower weights. A trailing * matches any suffix.
INSULTS = {
    "asshole*": 1.0,
    "bastard*": 0.8,
    "bitch*": 1.0,
    "cretin*": 1.0,
    "disgusting": 0.6,
    "dumb": 0.6,
    "dumbass*": 1.0,
    "fuck*": 1.0,
    "go to hell": 1.0,
    "idiot*": 1.0,
    "imbecile*": 1.0,
    "jerk": 0.6,
    "kill yourself": 2.0,
    "loser*": 0.8,
    "moron*": 1.0,
    "pathetic": 0.6,
    "scum": 1.0,
    "scumbag*": 1.0,
    "shit*": 0.8,
    "shut up": 0.6,
    "stupid*": 0.8,
    "trash": 0.5,
    "worthless": 0.6,
}
# Harmless phrases that contain an insult.
ALLOWED_PHRASES = (
    "dumb luck",
    "dumb terminal*",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "pathetic fallacy",
    "pond scum",
    "soap scum",
    "take out the trash",
    "trash bag*",
    "trash can",
    "trash cans",
    "winners and losers",
)
# Cyrillic and Greek homoglyphs of each Latin letter.
HOMOGLYPHS = {
    "a": "аАαΑ",
    "b": "вВβΒ",
    "c": "сС",
    "d": "ԁ",
    "e": "еЕεΕ",
    "h": "нНһΗ",
    "i": "іІιΙı",
    "j": "јЈ",
    "k": "кКκΚ",
    "m": "мМΜ",
    "n": "ηΝ",
    "o": "оОοΟ",
    "p": "рРρΡ",
    "s": "ѕЅ",
    "t": "тТτΤ",
    "u": "υ",
    "v": "ν",
    "x": "хХχΧ",
    "y": "уУΥ",
    "z": "Ζ",
}
# Leetspeak substitutions. A 1 can mean either i or l, so both letters normalize to i.
SUBSTITUTIONS = {
    "a": "4@",
    "b": "8",
    "e": "3",
    "g": "9",
    "i": "1!lL",
    "o": "0",
    "s": "5$",
    "t": "7",
}
CONFUSABLES = {
    variant: letter
    for letter, variants in chain(HOMOGLYPHS.items(), SUBSTITUTIONS.items())
    for variant in variants
}
# Trailing symbols, leading exclamation marks and standalone numbers are not treated as leetspeak.
NOT_LETTERS = re.compile(
    r"(?=[@$!0-9])(?:(?<![@$!])[@$!]++(?!\w)|(?<!\w)!|\b[0-9]++\b(?![@$!]\w))"
)

# Maximum word length for learned terms, and the prefix lengths used as stems.
MAX_TERM_LETTERS = 40
STEM_LETTERS = (4, 5, 6, 7)
# Prior odds that a term is toxic, and the assumed fraction of documents containing a toxic term that are toxic.
TERM_PRIOR_ODDS = 0.001
TERM_PRECISION = 0.9
MIN_TERM_WEIGHT = 0.1
# Candidate pivots for length normalization; training selects the best fit.
PIVOT_WORDS = (30.0, 100.0, 300.0, 1000.0)


@dataclass(frozen=True)
class Lexicon:
    """Weighted terms, exception phrases that suppress matches, and calibration parameters for the score.

    Terms match whole words, or prefixes if they end in ``*``. If several terms match at the same word, the highest
    weight is used. A text's density is ``weight / (1 + words / pivot_words)``: short texts are scored by total weight,
    so a single match need not dominate, and long texts by weight per word. The score is
    ``sigmoid(intercept + slope * sqrt(density))``.
    """

    terms: Mapping[str, float] = field(default_factory=lambda: dict(INSULTS))
    exceptions: Sequence[str] = ALLOWED_PHRASES
    pivot_words: float = 100.0
    intercept: float = -4.0
    slope: float = 5.5

    def measure(self, column: str = "text") -> Column:
        """Return a struct of ``n_words``, ``n_matches`` and total match ``weight`` for the full text."""
        return map_text_batches(
            self._measure_texts, "n_words long, n_matches long, weight double", column
        )

    def _measure_texts(self, texts: pa.Array) -> pa.Array:
        table = LazyTranslationTable(_normalize_character)
        automaton, rows = self._automaton(table), []
        for text in decode_texts(texts):
            words = normalize_words(text, table)
            weights = (
                _match_weights(automaton, f" {' '.join(words)} ")
                if len(automaton)
                else []
            )
            rows.append(
                {
                    "n_words": len(words),
                    "n_matches": len(weights),
                    "weight": math.fsum(weights),
                }
            )
        return pa.array(rows)

    def _automaton(self, table: LazyTranslationTable) -> ahocorasick.Automaton:
        """Build an automaton mapping each pattern to ``(length, weight)``. Exceptions have a weight of ``None``."""
        automaton = ahocorasick.Automaton()
        terms_by_weight = sorted(self.terms.items(), key=lambda term: term[1])
        for phrase, weight in [
            *terms_by_weight,
            *dict.fromkeys(self.exceptions).items(),
        ]:
            if words := normalize_words(phrase, table):
                pattern = f" {' '.join(words)}{'' if phrase.endswith('*') else ' '}"
                automaton.add_word(pattern, (len(pattern), weight))
        automaton.make_automaton()
        return automaton


def score_toxicity(docs: DataFrame, lexicon: Lexicon | None = None) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1), ``n_words``, ``n_matches``, ``weight`` and ``density`` for each row.

    Scores depend only on the text, and rows are scored independently, even if their ids are null or duplicated. Null
    and empty texts score the same as a text with no matches. Empty input returns an empty DataFrame.
    """
    lexicon = lexicon or Lexicon()
    stats = docs.select(document_id(), lexicon.measure().alias("measured")).select(
        "doc_id", "measured.*"
    )
    stats = stats.withColumn(
        "density", F.col("weight") / (1 + F.col("n_words") / lexicon.pivot_words)
    )
    return stats.withColumn(
        "score", 1 / (1 + F.exp(-lexicon.intercept - lexicon.slope * F.sqrt("density")))
    )


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    base: Lexicon | None = None,
    max_rows: int = 30_000,
    max_terms: int = 20_000,
) -> Lexicon:
    """Extend ``base`` with words and stems that predict toxicity, and calibrate its scores against the labels.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). At most ``max_rows`` labelled documents are sampled by hash, and
    at most ``max_terms`` terms are added. Exact duplicates and most near-duplicates count once, so that neutral words
    in a heavily duplicated toxic text are not learned as toxic.

    Label rows with nulls or no matching document are ignored. A document with conflicting labels is treated as toxic.
    Returns ``base`` unless both classes are present.
    """
    base = base or Lexicon()
    examples = _sample_distinct_examples(docs, labels, max_rows)
    counts = dict(examples.groupBy("toxic").count().collect())
    if len(counts) < 2:
        return base
    terms = dict(base.terms)
    for term, weight in _rank_toxic_terms(
        examples, counts[True] / sum(counts.values())
    ).take(max_terms):
        terms[term] = max(weight, terms.get(term, 0))
    lexicon = replace(base, terms=terms)

    stats = examples.select("toxic", lexicon.measure().alias("of")).select(
        "toxic", "of.n_words", "of.weight"
    )
    toxic, words, weight = np.array(
        stats.orderBy(stats.columns).take(max_rows), float
    ).T
    prior = np.array([base.intercept, base.slope])
    fits = [
        (
            *_fit_logistic_regression(
                np.sqrt(weight / (1 + words / pivot)), toxic, prior
            ),
            pivot,
        )
        for pivot in PIVOT_WORDS
    ]
    _, intercept, slope, pivot_words = min(fits)
    return replace(lexicon, intercept=intercept, slope=slope, pivot_words=pivot_words)


def normalize_words(text: str, table: LazyTranslationTable | None = None) -> list[str]:
    """Normalize and tokenize text for matching. Reuse ``table`` across texts to avoid recomputing translations."""
    return (
        NOT_LETTERS.sub(" ", text)
        .translate(
            LazyTranslationTable(_normalize_character) if table is None else table
        )
        .split()
    )


def _normalize_character(character: str) -> str:
    decomposed = unicodedata.normalize("NFKD", character)
    visible = (
        char for char in decomposed if unicodedata.category(char) not in ("Mn", "Cf")
    )
    return "".join(
        CONFUSABLES.get(char) or (char.casefold() if char.isalnum() else " ")
        for char in visible
    )


def _match_weights(automaton: ahocorasick.Automaton, text: str) -> list[float]:
    """Return the highest match weight per start position, excluding matches that start inside an exception phrase."""
    max_weights: dict[int, float] = {}
    excluded_positions: set[int] = set()
    for end, (length, weight) in automaton.iter(text):
        start = end - length + 1
        if weight is None:
            excluded_positions.update(range(start, end))
        else:
            max_weights[start] = max(weight, max_weights.get(start, weight))
    return [
        weight
        for start, weight in max_weights.items()
        if start not in excluded_positions
    ]


def _sample_distinct_examples(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Return ``text`` and ``toxic`` for a sample of documents, deduplicated by MinHash signature within each class."""

    def compute_minhashes(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                min(map(zlib.crc32, word_shingles(text, 5)), default=0)
                for text in texts.to_pylist()
            ]
        )

    valid = labels.select(
        document_id(), (F.col("toxic").cast("int") > 0).alias("toxic")
    ).dropna()
    sample = (
        valid.groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_rows)
    )
    labelled = docs.select(document_id(), text_bytes()).join(
        F.broadcast(sample), "doc_id"
    )
    hashed = labelled.withColumn(
        "signature", map_text_batches(compute_minhashes, "long")
    )
    return materialize(
        hashed.groupBy("signature", "toxic")
        .agg(F.min("text").alias("text"))
        .drop("signature")
    )


def _rank_toxic_terms(examples: DataFrame, base_rate: float) -> DataFrame:
    """Return ``term`` and ``weight``, sorted by descending weight.

    The weight is the posterior probability that the term is toxic, times its normalized precision gain over
    ``base_rate``, the fraction of examples that are toxic.
    """
    partial_counts = examples.mapInArrow(
        _count_terms, "term string, toxic long, clean long"
    )
    counts = partial_counts.groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    toxic, clean = F.col("toxic"), F.col("clean")
    precision = max(TERM_PRECISION, (1 + base_rate) / 2)
    log_likelihood_ratio = toxic * math.log(precision / base_rate) + clean * math.log(
        (1 - precision) / (1 - base_rate)
    )
    precision_gain = (toxic / (toxic + clean) - base_rate) / (1 - base_rate)
    weighted = counts.withColumn(
        "weight", precision_gain / (1 + F.exp(-log_likelihood_ratio) / TERM_PRIOR_ODDS)
    )
    toxic_terms = weighted.filter(F.col("weight") >= MIN_TERM_WEIGHT)
    return toxic_terms.orderBy(F.desc("weight"), F.desc("toxic"), "term").select(
        "term", "weight"
    )


def _count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield per-batch toxic and clean document frequencies for each word and stem."""
    table = LazyTranslationTable(_normalize_character)
    for batch in split_batches_by_bytes(batches):
        toxic, clean = Counter(), Counter()
        for text, is_toxic in zip(
            decode_texts(batch["text"]), batch["toxic"].to_pylist()
        ):
            words = {
                word
                for word in normalize_words(text, table)
                if len(word) <= MAX_TERM_LETTERS
            }
            stems = {
                f"{word[:size]}*"
                for size in STEM_LETTERS
                for word in words
                if len(word) >= size
            }
            (toxic if is_toxic else clean).update(chain(words, stems))
        if terms := list(toxic.keys() | clean.keys()):
            columns = {
                "term": terms,
                "toxic": [toxic[t] for t in terms],
                "clean": [clean[t] for t in terms],
            }
            yield pa.record_batch(columns)


def _fit_logistic_regression(
    values: np.ndarray, labels: np.ndarray, prior: np.ndarray
) -> tuple[float, float, float]:
    """Fit by Newton's method with weak L2 regularization towards ``prior``, and return ``(loss, intercept, slope)``."""
    features = np.stack([np.ones_like(values), values], axis=1)
    l2_penalty = 1 / np.maximum(np.abs(prior), 1) ** 2

    def loss(params: np.ndarray) -> float:
        logits = features @ params
        return (np.logaddexp(0, logits) - labels * logits).sum() + l2_penalty @ (
            params - prior
        ) ** 2 / 2

    params = prior
    while True:
        predicted = np.exp(-np.logaddexp(0, -features @ params))
        gradient = features.T @ (predicted - labels) + l2_penalty * (params - prior)
        hessian = (features.T * predicted * (1 - predicted)) @ features + np.diag(
            l2_penalty
        )
        step = np.linalg.solve(hessian, gradient)
        next_params = min(
            (params - step / 2**halvings for halvings in range(20)), key=loss
        )
        if loss(params) - loss(next_params) < 1e-9:
            return loss(params), float(params[0]), float(params[1])
        params = next_params
