"""Language identification with averaged hashed subword embeddings and a linear softmax (after Joulin et al., 2017).

The model is trained by stochastic gradient descent on a bounded sample and applied to full texts on the executors. A
fifth of the sample is held out for calibration: length-dependent temperature scaling turns the softmax output into a
calibrated confidence, and two thresholds reject texts that are ambiguous or in a language not seen in training.
"""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass, replace
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.arrays import (
    to_binary_array,
    expand_ranges,
    flatten_binary,
    sizes_to_offsets,
)
from starmart.llm.texts import (
    LazyTranslationTable,
    decode_texts,
    document_id,
    map_text_batches,
)
from starmart.operators.skew import skew_join
from starmart.scratch import materialize

UNDETERMINED = "und"
LONGEST_SUBWORD = 4
# Fibonacci hashing multiplier: 2^32 divided by the golden ratio.
HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Number of subword embeddings to look up at a time.
GATHER_ROWS = 1 << 14

# Long training texts are downsampled to STRETCHES evenly spaced spans of STRETCH_SUBWORDS subwords each.
STRETCHES, STRETCH_SUBWORDS = 8, 128
# Excerpt lengths in subwords for training and calibration, from about one word to a paragraph.
EXCERPT_SUBWORDS = (16, 32, 64, 128, 256, 512)
BATCH_ROWS = 32
CALIBRATION_FRACTION = 0.2
# Label smoothing applied during calibration, so that scores never reach full confidence.
LABEL_NOISE = 0.001

PREDICTION_COLUMNS = "lang_pred string, score double, rejected boolean"


@dataclass(frozen=True)
class LanguageModel:
    """A linear language classifier over hashed subword embeddings.

    ``embeddings`` has a row per hash bucket, ``output`` has a column per language, and ``seen`` flags the buckets in
    the training set. The logits of a text with n subwords are multiplied by ``sharpness * n / (n + half_length)``.
    """

    languages: tuple[str, ...]
    embeddings: np.ndarray
    output: np.ndarray
    seen: np.ndarray
    sharpness: float = 1.0
    half_length: float = 0.0
    min_score: float = 0.5
    min_familiarity: float = 0.0

    def predict(self, column: str = "text") -> Column:
        """Return a struct of the most likely language ``lang_pred``, its probability ``score``, and ``rejected``.

        A text that is null or has no letters is rejected as ``und`` with score 0, as is every text if the model has no
        languages. Other rejected texts keep their most likely language. Ties go to the first language in sorted order.
        """
        return map_text_batches(self._predict_texts, PREDICTION_COLUMNS, column)

    def probabilities(
        self, mean_embeddings: np.ndarray, n_subwords: np.ndarray
    ) -> np.ndarray:
        """Return calibrated softmax probabilities from each text's mean embedding and subword count."""
        scale = (
            self.sharpness * n_subwords / np.maximum(n_subwords + self.half_length, 1)
        )
        return _softmax(mean_embeddings @ self.output * scale[:, None])

    def _predict_texts(self, texts: pa.Array) -> pa.Array:
        translation_table = LazyTranslationTable(_normalize_character)
        embedding_sums = np.zeros((len(texts), self.embeddings.shape[1]))
        n_subwords, n_seen = np.zeros((2, len(texts)))
        for row, text in enumerate(decode_texts(texts) if self.languages else ()):
            buckets = subword_buckets(text, len(self.embeddings), translation_table)
            n_subwords[row], n_seen[row] = len(buckets), np.count_nonzero(
                self.seen.take(buckets)
            )
            for start in range(0, len(buckets), GATHER_ROWS):
                chunk = self.embeddings.take(
                    buckets[start : start + GATHER_ROWS], axis=0
                )
                embedding_sums[row] += np.ones(len(chunk), np.float32) @ chunk

        probabilities = self.probabilities(
            embedding_sums / np.maximum(n_subwords, 1)[:, None], n_subwords
        )
        labels = np.where(
            n_subwords > 0, probabilities.argmax(axis=1), len(self.languages)
        )
        scores = np.where(n_subwords > 0, probabilities.max(axis=1), 0.0)
        rejected = (
            (n_subwords == 0)
            | (scores < self.min_score)
            | (n_seen < self.min_familiarity * n_subwords)
        )
        predictions = pa.array([*self.languages, UNDETERMINED]).take(labels)
        return pa.StructArray.from_arrays(
            [predictions, scores, rejected], ["lang_pred", "score", "rejected"]
        )


def train_language_model(
    docs: DataFrame,
    max_rows: int = 4000,
    buckets: int = 1 << 17,
    dimensions: int = 16,
    epochs: int = 8,
    min_steps: int = 600,
    learning_rate: float = 1.0,
    precision: float = 0.97,
    seed: int = 0,
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text`` on at most ``max_rows`` rows, hash-sampled equally per language.

    Each row contributes at most 4 kB. ``precision`` is the fraction of accepted calibration excerpts that must be
    correct. Rows with no language or no letters are ignored; if no rows remain, the model has no languages.
    """
    sample = _sample_training_data(docs, max_rows, buckets, seed)
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    data, offsets = flatten_binary(sample["subwords"].combine_chunks())
    examples = _TrainingExamples(
        data.view(np.uint32), offsets // 4, labels, np.random.default_rng(seed)
    )

    # Keep each language's first row in the training set so that rare languages are always represented.
    is_held_out = examples.random.random(len(labels)) < CALIBRATION_FRACTION
    is_held_out[np.unique(labels, return_index=True)[1]] = False
    seen = np.zeros(buckets, bool)
    seen[examples.subwords[np.repeat(~is_held_out, np.diff(examples.offsets))]] = True
    output_weights = examples.random.normal(
        size=(dimensions, max(1, len(languages)))
    ).astype(np.float32)
    model = LanguageModel(
        tuple(languages),
        np.zeros((buckets, dimensions), np.float32),
        output_weights,
        seen,
    )
    if len(languages) > 1:
        steps = max(min_steps, epochs * len(labels) // BATCH_ROWS)
        _run_sgd(model, examples, np.flatnonzero(~is_held_out), steps, learning_rate)
    return (
        _calibrate(model, examples, np.flatnonzero(is_held_out), precision)
        if is_held_out.any()
        else model
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id`` and the ``LanguageModel.predict`` fields for every row, even with null or duplicate ids."""
    return docs.select(document_id(), model.predict().alias("prediction")).select(
        "doc_id", "prediction.*"
    )


def drop_unidentified_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Filter out rows whose language prediction is rejected, leaving the others unchanged."""
    return docs.filter(~model.predict()["rejected"])


def subword_buckets(
    text: str, buckets: int, translation_table: LazyTranslationTable
) -> np.ndarray:
    """Hash all subwords of one to four characters to buckets, in text order. Word boundaries count as characters."""
    words = text.translate(translation_table).split()
    if not any(character.isalpha() for word in words for character in word):
        return np.empty(0, np.uint32)
    code_points = np.frombuffer(
        f" {' '.join(words)}{' ' * LONGEST_SUBWORD}".encode("utf-32-le"), "<u4"
    )
    is_letter = code_points != ord(" ")
    n_starts = len(code_points) - LONGEST_SUBWORD
    hashes = np.empty((n_starts, LONGEST_SUBWORD), np.uint32)
    in_word = np.ones((n_starts, LONGEST_SUBWORD), bool)
    hash_state = np.uint32(1)
    for offset in range(LONGEST_SUBWORD):
        hash_state = (
            hash_state ^ (hash_state >> 15) ^ code_points[offset : offset + n_starts]
        ) * HASH_MULTIPLIER
        hashes[:, offset] = hash_state
        if offset > 1:
            in_word[:, offset] = (
                in_word[:, offset - 1] & is_letter[offset - 1 : offset - 1 + n_starts]
            )
    in_word[:, 0] = is_letter[:n_starts]
    return hashes[in_word] // np.uint32(-(-(1 << 32) // buckets))


@dataclass(frozen=True)
class _TrainingExamples:
    """The sample's concatenated subword buckets, with each row's offset and label."""

    subwords: np.ndarray
    offsets: np.ndarray
    labels: np.ndarray
    random: np.random.Generator

    def sizes(self, rows: np.ndarray) -> np.ndarray:
        return self.offsets[rows + 1] - self.offsets[rows]

    def excerpts(self, rows: np.ndarray, length: int) -> np.ndarray:
        """Sample ``length`` consecutive subwords from a random position in each row, wrapping around at the end."""
        sizes = self.sizes(rows)[:, None]
        return self.subwords[
            self.offsets[rows, None]
            + (self.random.integers(sizes) + np.arange(length)) % sizes
        ]


def _normalize_character(character: str) -> str:
    return character.lower() if unicodedata.category(character)[0] in "LM" else " "


def _sample_training_data(
    docs: DataFrame, max_rows: int, buckets: int, seed: int
) -> pa.Table:
    labelled = docs.select(
        document_id(), F.col("lang").cast("string"), F.col("text").cast("string")
    )
    labelled = labelled.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    language_counts = materialize(labelled.groupBy("lang").count())
    rows_per_language = max_rows / max(1, language_counts.count())
    uniform_hash = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "doc_id", "text"), 11
    ) / float(1 << 53)
    ranked = skew_join(labelled, language_counts, "lang").withColumn(
        "place", uniform_hash * F.col("count")
    )
    subwords = map_text_batches(
        partial(_sample_subwords, buckets=buckets), "binary"
    ).alias("subwords")
    sampled = materialize(
        ranked.filter(F.col("place") < rows_per_language).select(
            "place", "lang", subwords
        )
    )
    return (
        sampled.filter("length(subwords) > 0")
        .orderBy("place", "lang")
        .limit(max_rows)
        .toArrow()
    )


def _sample_subwords(texts: pa.Array, buckets: int) -> pa.Array:
    translation_table = LazyTranslationTable(_normalize_character)
    rows = []
    for text in decode_texts(texts):
        subwords = subword_buckets(text, buckets, translation_table)
        if len(subwords) > STRETCHES * STRETCH_SUBWORDS:
            starts = np.linspace(
                0, len(subwords) - STRETCH_SUBWORDS, STRETCHES, dtype=np.int64
            )
            subwords = subwords[
                expand_ranges(starts, np.full(STRETCHES, STRETCH_SUBWORDS))
            ]
        rows.append(subwords)
    return to_binary_array(
        np.concatenate(rows), sizes_to_offsets(np.array([len(row) for row in rows]))
    )


def _run_sgd(
    model: LanguageModel,
    examples: _TrainingExamples,
    rows: np.ndarray,
    steps: int,
    learning_rate: float,
) -> None:
    """Train the model in place with mini-batch SGD on the softmax loss, decaying the learning rate linearly to zero."""
    embeddings = model.embeddings
    output_weights = model.output
    dimensions = embeddings.shape[1]
    for step in range(steps):
        batch = examples.random.choice(rows, BATCH_ROWS)
        excerpts = examples.excerpts(
            batch, EXCERPT_SUBWORDS[step % len(EXCERPT_SUBWORDS)]
        ).astype(np.int64)
        mean_embeddings = embeddings[excerpts].mean(axis=1)
        logit_grads = _softmax(mean_embeddings @ output_weights)
        logit_grads[np.arange(BATCH_ROWS), examples.labels[batch]] -= 1
        logit_grads *= learning_rate * (1 - step / steps)
        subword_grads = np.repeat(
            logit_grads @ output_weights.T / excerpts.shape[1],
            excerpts.shape[1],
            axis=0,
        )
        flat_indices = excerpts.reshape(-1, 1) * dimensions + np.arange(dimensions)
        np.subtract.at(embeddings.ravel(), flat_indices.ravel(), subword_grads.ravel())
        output_weights -= mean_embeddings.T @ logit_grads / BATCH_ROWS


def _calibrate(
    model: LanguageModel,
    examples: _TrainingExamples,
    rows: np.ndarray,
    precision: float,
) -> LanguageModel:
    """Fit the temperature by maximum likelihood, then both rejection thresholds, on excerpts of held-out rows."""
    excerpts = [examples.excerpts(rows, length) for length in EXCERPT_SUBWORDS]
    mean_embeddings = np.array(
        [
            model.embeddings[excerpt].mean(axis=0)
            for batch in excerpts
            for excerpt in batch
        ]
    )
    n_subwords = np.concatenate(
        [np.minimum(examples.sizes(rows), length) for length in EXCERPT_SUBWORDS]
    )
    labels = np.tile(examples.labels[rows], len(EXCERPT_SUBWORDS))

    def loss(candidate: LanguageModel) -> float:
        log_probs = np.log(candidate.probabilities(mean_embeddings, n_subwords) + 1e-30)
        return (
            -(1 - LABEL_NOISE) * log_probs[np.arange(len(labels)), labels].mean()
            - LABEL_NOISE * log_probs.mean()
        )

    grid = product(np.geomspace(0.25, 8, 16), (0, 8, 16, 32, 64, 128))
    model = min(
        (
            replace(model, sharpness=sharpness, half_length=half_length)
            for sharpness, half_length in grid
        ),
        key=loss,
    )

    probabilities = model.probabilities(mean_embeddings, n_subwords)
    scores = probabilities.max(axis=1)
    is_correct = probabilities.argmax(axis=1) == labels
    # A calibrated score of ``precision`` already meets the target, so higher thresholds are not searched.
    thresholds = np.linspace(min(0.5, precision), precision, 48)
    min_score = next(
        (t for t in thresholds if (is_correct - precision)[scores >= t].sum() >= 0),
        precision,
    )
    # An unknown script hits seen buckets only through hash collisions. Set the threshold halfway between that
    # collision rate and the hit rate of held-out texts.
    min_hit_rate = (
        model.seen.mean() + np.quantile(model.seen[excerpts[-1]].mean(axis=1), 0.01)
    ) / 2
    return replace(
        model, min_score=float(min_score), min_familiarity=float(min(min_hit_rate, 0.9))
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
