"""Ordinal quality classifier using cumulative-link regression (McCullagh, 1980).

A linear model over hashed text features scores each document, and ordered thresholds map scores to
grades: P(grade >= k) = sigmoid(score - threshold k). All grades share one weight vector, so their
cumulative probabilities never cross.

Features are words, word shape unigrams and bigrams (capitalization, digits, punctuation), and
binned measures of text length and repetition.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, size

from ripplecast.llm.arrays import (
    mix,
    offsets_to_row_indices,
    find_run_offsets,
    to_struct_array,
    window_hashes,
)
from ripplecast.llm.fitting import (
    SparseEntries,
    SparseRows,
    dot,
    encode_sample,
    sample_labelled_documents,
    minimize,
    sigmoid,
)
from ripplecast.llm.frames import settle, with_struct_fields
from ripplecast.llm.words import Words, split_words, make_text_udf

# Each feature type is hashed into its own block of this many buckets.
BUCKETS = 1 << 15
_NUM_FEATURE_TYPES = 4
NUM_FEATURES = _NUM_FEATURE_TYPES * BUCKETS

_LEVELS = 10
_LEVEL_WEIGHT = 0.5
_MIN_THRESHOLD_GAP = 1e-3


def _get_char_class(byte: int) -> int:
    """Map lowercase and non-ASCII bytes to "a", uppercase to "A" and digits to "0"; keep others."""
    character = chr(byte)
    if byte > 127 or character.islower():
        return ord("a")
    return ord(
        "A" if character.isupper() else "0" if character.isdigit() else character
    )


_CHAR_CLASSES = np.array([_get_char_class(byte) for byte in range(256)], np.uint64)


@dataclass(frozen=True)
class QualitySettings:
    """Training settings. The sample is capped at ``max_rows`` rated documents and ``max_entries``
    nonzero features in total. ``ridge`` is the L2 penalty strength relative to the summed loss.
    """

    max_rows: int = 20_000
    max_entries: int = 4_000_000
    ridge: float = 0.1
    max_steps: int = 80


@dataclass(frozen=True)
class QualityModel:
    """Fitted model with ascending ``grades`` and ``thresholds`` for all but the lowest grade."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    def grade_probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return a probability matrix with one row per text and one column per grade."""
        scores = SparseRows(*text_features(texts), NUM_FEATURES).times(self.weights)
        tail_probs = sigmoid(
            scores[:, None] - np.array([-np.inf, *self.thresholds, np.inf])
        )
        return -np.diff(tail_probs, axis=1)


def fit_quality(
    docs: DataFrame, ratings: DataFrame, settings: QualitySettings = QualitySettings()
) -> QualityModel:
    """Train a model to predict the integer ``ratings.grade`` from ``text``, joined on ``doc_id``.

    Null IDs and grades are ignored, null text is treated as empty, and each document uses its highest
    rating. With one distinct grade the model always predicts it; with no ratings it predicts 0.
    """
    features, labels = _collect_examples(docs, ratings, settings)
    grades, grade_idx = np.unique(labels, return_inverse=True)
    num_thresholds = len(grades) - 1
    if num_thresholds < 1:
        return QualityModel(
            np.append(grades, 0)[:1], np.empty(0), np.zeros(NUM_FEATURES)
        )

    # Parameterize thresholds as the first value plus positive gaps, so they stay ordered.
    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        edges = np.array([-np.inf, *params[:num_thresholds].cumsum(), np.inf])
        weights = params[num_thresholds:]
        scores = features.times(weights)
        lower_margin = scores - edges[grade_idx]
        upper_margin = edges[grade_idx + 1] - scores
        gaps = np.diff(edges)
        losses = np.logaddexp(0, -lower_margin) + np.logaddexp(0, -upper_margin)
        losses -= np.log(-np.expm1(-gaps))[grade_idx]
        gap_term = (np.exp(-gaps) / -np.expm1(-gaps))[grade_idx]
        grad_lower = sigmoid(-lower_margin) + gap_term
        grad_upper = -sigmoid(-upper_margin) - gap_term
        grad_thresholds = (
            np.bincount(grade_idx, grad_lower)[1:]
            + np.bincount(grade_idx, grad_upper)[:-1]
        )
        grad_weights = settings.ridge * weights - features.weighted_sum(
            grad_lower + grad_upper
        )
        loss = losses.sum() + settings.ridge / 2 * dot(weights, weights)
        return loss, np.concatenate(
            [grad_thresholds[::-1].cumsum()[::-1], grad_weights]
        )

    label_cdf = np.bincount(grade_idx).cumsum()[:-1] / len(grade_idx)
    initial_params = np.zeros(num_thresholds + NUM_FEATURES)
    lower_bounds = np.full(num_thresholds + NUM_FEATURES, -np.inf)
    initial_params[:num_thresholds] = np.diff(
        np.log(label_cdf / (1 - label_cdf)), prepend=0
    )
    lower_bounds[1:num_thresholds] = _MIN_THRESHOLD_GAP
    solution = minimize(
        objective,
        np.maximum(initial_params, lower_bounds),
        lower_bounds,
        settings.max_steps,
    )
    return QualityModel(
        grades, solution[:num_thresholds].cumsum(), solution[num_thresholds:]
    )


def grade_documents(
    docs: DataFrame, model: QualityModel, min_grade: int, min_probability: float = 0.5
) -> DataFrame:
    """Add or replace ``expected_grade``, ``tail_probability`` and ``keep`` without a shuffle.

    The tail probability is P(grade >= ``min_grade``), and ``keep`` is true when it is at least
    ``min_probability``. All rows are returned, including duplicates. Null text is treated as empty.
    """

    def predict_batch(texts: pa.Array) -> pa.Array:
        probabilities = model.grade_probabilities(texts)
        tail_probs = np.clip(
            probabilities[:, model.grades >= min_grade].sum(axis=1), 0, 1
        )
        return to_struct_array(
            expected_grade=(probabilities * model.grades).sum(axis=1),
            tail_probability=tail_probs,
            keep=tail_probs >= min_probability,
        )

    schema = "expected_grade double, tail_probability double, keep boolean"
    return with_struct_fields(docs, make_text_udf(predict_batch, schema)("text"))


def text_features(texts: pa.Array) -> SparseEntries:
    """Return features as CSR indices, offsets and values. Each count block has unit L2 norm."""
    words = split_words(texts)
    word_hashes = words.hashes()
    shape_hashes = _hash_word_shapes(words)
    blocks = [
        _sqrt_bucket_frequencies(word_hashes, words.bounds),
        _sqrt_bucket_frequencies(shape_hashes, words.bounds),
        _sqrt_bucket_frequencies(*window_hashes(shape_hashes, words.bounds, 2)),
        _levels(word_hashes, words.bounds),
    ]
    indices = np.concatenate([i * BUCKETS + block[1] for i, block in enumerate(blocks)])
    rows, _, values = map(np.concatenate, zip(*blocks))
    order = np.argsort(rows, kind="stable")
    offsets = rows[order].searchsorted(np.arange(len(texts) + 1))
    return indices[order], offsets, values[order]


def _hash_word_shapes(words: Words) -> np.ndarray:
    """Hash the first, middle and last character classes of each word."""
    midpoints = (words.starts + words.ends - 1) >> 1
    first, middle, last = (
        _CHAR_CLASSES[words.bytes[idx]]
        for idx in (words.starts, midpoints, words.ends - 1)
    )
    return mix(first << 16 | middle << 8 | last)


def _sqrt_bucket_frequencies(
    hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the row, bucket and square-root relative frequency of each row's non-empty buckets."""
    flat_indices = np.sort(
        offsets_to_row_indices(offsets) * BUCKETS
        + (hashes & (BUCKETS - 1)).view(np.int64)
    )
    run_offsets = find_run_offsets(flat_indices)
    rows, buckets = np.divmod(flat_indices[run_offsets[:-1]], BUCKETS)
    return rows, buckets, np.sqrt(np.diff(run_offsets) / np.diff(offsets)[rows])


def _levels(hashes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return three binned features per text: log length and distinct unigram and trigram ratios."""
    stats = [np.log2(np.diff(offsets) + 1)]
    for n in (1, 3):
        ngrams, ngram_offsets = window_hashes(hashes, offsets, n)
        rows = offsets_to_row_indices(ngram_offsets)
        run_starts = find_run_offsets(
            np.sort(rows << 40 | (ngrams >> 24).view(np.int64))
        )[:-1]
        distinct_counts = np.bincount(rows[run_starts], minlength=len(offsets) - 1)
        stats.append(_LEVELS * (distinct_counts + 1) / (np.diff(ngram_offsets) + 1))
    buckets = (
        np.stack(stats, 1).astype(np.int64) * len(stats) + np.arange(len(stats))
    ).ravel()
    return (
        np.arange(len(buckets)) // len(stats),
        buckets,
        np.full(len(buckets), _LEVEL_WEIGHT),
    )


def _collect_examples(
    docs: DataFrame, ratings: DataFrame, settings: QualitySettings
) -> tuple[SparseRows, np.ndarray]:
    sample_df = sample_labelled_documents(docs, ratings, "grade", settings.max_rows)
    encoded_df = settle(encode_sample(sample_df, text_features))
    sizes = (
        encoded_df.select("lot", size("places").alias("entries"))
        .toArrow()
        .sort_by("lot")
    )
    row_limit = np.count_nonzero(
        sizes["entries"].to_numpy().cumsum() <= settings.max_entries
    )
    if row_limit < len(sizes):
        encoded_df = encoded_df.filter(col("lot") < sizes["lot"][row_limit].as_py())
    table = encoded_df.toArrow().sort_by("lot")
    return SparseRows.from_table(table, NUM_FEATURES), table["label"].to_numpy()
