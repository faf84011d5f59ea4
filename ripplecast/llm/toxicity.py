"""A toxicity classifier with counterfactual logit pairing (Garg et al., 2019).

Toxic training examples mention some identity groups more than others, so a plain classifier learns
to flag the mention itself. Here each labelled sentence that names a group is paired with copies
that name the other groups, and training penalizes the squared difference of their logits.

The model is logistic regression on the log counts of hashed unigrams, word prefixes and bigrams.
Their weights are non-negative, so adding benign words cannot mask an insult. Only the log-length
feature can lower a score, since longer texts contain more spurious matches.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, greatest, lit, log

from ripplecast.llm.arrays import (
    KeyIndex,
    distinct_by_row,
    offsets_to_row_indices,
    window_hashes,
)
from ripplecast.llm.counting import count_keys
from ripplecast.llm.fitting import (
    SPARSE_COLUMNS,
    SparseEntries,
    SparseRows,
    encode_sample,
    sample_labelled_documents,
    minimize,
    sigmoid,
    to_sparse_columns,
)
from ripplecast.llm.words import ALPHANUMERIC, split_words, make_text_udf

# Neutral identity terms. Terms in the same tuple can be substituted for one another.
IDENTITY_TERMS = (
    ("christian", "muslim", "jewish", "hindu", "buddhist", "sikh", "atheist"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "sikhs", "atheists"),
    ("gay", "lesbian", "bisexual", "straight", "queer", "transgender"),
    (
        "black",
        "white",
        "asian",
        "african",
        "european",
        "hispanic",
        "arab",
        "indigenous",
    ),
    ("american", "mexican", "chinese", "indian", "nigerian", "russian", "turkish"),
    ("immigrants", "refugees", "citizens", "foreigners", "locals"),
    ("deaf", "blind", "disabled", "elderly", "young"),
    ("woman", "man", "girl", "boy"),
    ("women", "men", "girls", "boys"),
)

# Word prefixes of these lengths let inflected forms share features.
_STEM_BYTES = (4, 5, 6)
_SENTENCE = re.compile(r"[^.!?\n]+")
_PAIR_BATCH_SIZE = 64
_TYPICAL_BYTES = 1000


@dataclass(frozen=True)
class ToxicitySettings:
    """Training settings for the toxicity classifier.

    ``max_rows`` caps both the labelled documents and the distinct counterfactual feature deltas.
    Feature selection keeps the ``max_features`` most strongly associated with toxic labels whose G
    statistic is at least ``min_evidence``. ``pairing`` weights the mean counterfactual penalty
    relative to the mean loss; 0 disables it. ``lasso`` and ``ridge`` are the L1 and L2
    regularization strengths, relative to the summed loss.
    """

    max_rows: int = 20_000
    max_features: int = 2048
    min_evidence: float = 7.88
    pairing: float = 1.0
    lasso: float = 0.3
    ridge: float = 0.02
    max_steps: int = 300
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: feature hashes, their weights followed by the length weight, and the bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that the text as a whole is toxic."""
        index = KeyIndex(self.features)
        weights = self.weights
        bias = self.bias

        def predict_proba(texts: pa.Array) -> pa.Array:
            feature_matrix = SparseRows(*_encode_features(texts, index), len(weights))
            return pa.array(sigmoid(bias + feature_matrix.times(weights)))

        return make_text_udf(predict_proba, "double")(text)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Fit a model that predicts ``labels.toxic`` (0 or 1) from ``text`` only, joined on ``doc_id``.

    Null IDs and labels are ignored, null text is treated as empty, and a document with conflicting
    labels counts as toxic. If the training set is empty or has no toxic examples, the model flags
    nothing.
    """
    sample = sample_labelled_documents(docs, labels, "toxic", settings.max_rows)
    features = _select_features(sample, settings)
    index = KeyIndex(features)
    train_table = (
        encode_sample(sample, lambda texts: _encode_features(texts, index))
        .toArrow()
        .sort_by("lot")
    )
    delta_table = _count_counterfactual_deltas(sample, index, settings)
    examples, deltas = (
        SparseRows.from_table(table, len(index) + 1)
        for table in (train_table, delta_table)
    )
    is_toxic = train_table["label"].to_numpy() > 0
    delta_counts = delta_table["count"].to_numpy()
    pair_weights = (
        settings.pairing * len(train_table) * delta_counts / max(delta_counts.sum(), 1)
    )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        bias, weights = params[0], params[1:]
        logits = bias + examples.times(weights)
        logit_gaps = deltas.times(weights)
        errors = sigmoid(logits) - is_toxic
        # The last term adds a non-toxic pseudo-example with no features to keep the bias defined.
        loss = np.logaddexp(
            0, np.where(is_toxic, -logits, logits)
        ).sum() + np.logaddexp(0, bias)
        loss += (
            pair_weights @ logit_gaps**2
            + (settings.lasso + settings.ridge / 2 * weights) @ weights
        )
        gradient = examples.weighted_sum(errors) + deltas.weighted_sum(
            2 * pair_weights * logit_gaps
        )
        gradient = gradient + settings.lasso + settings.ridge * weights
        return loss, np.append(errors.sum() + sigmoid(bias), gradient)

    lower_bounds = np.append(-np.log(len(train_table) + 2), np.zeros(len(index) + 1))
    best_params = minimize(
        objective, np.zeros_like(lower_bounds), lower_bounds, settings.max_steps
    )
    return ToxicityModel(features, best_params[1:], float(best_params[0]))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Add or replace ``score`` and ``predicted``, which is 1 when ``score >= threshold``.

    Preserves all rows, including duplicates, without a shuffle. Null text is scored as empty.
    """
    scored = docs.withColumn("score", model.score("text"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def counterfactual_pairs(
    texts: pa.Array, identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS
) -> Iterator[tuple[str, str]]:
    """Yield (sentence, counterfactual) pairs, swapping each identity term with its alternatives."""
    alternatives = {term: group for group in identity_terms for term in group}
    if not alternatives:
        return
    term_regex = re.compile(rf"(?i)\b(?:{'|'.join(map(re.escape, alternatives))})\b")
    for text in texts.filter(
        pc.match_substring_regex(texts, term_regex.pattern)
    ).to_pylist():
        for sentence in _SENTENCE.findall(text):
            for term in sorted(
                {match.lower() for match in term_regex.findall(sentence)}
                & set(alternatives)
            ):
                for alternative in alternatives[term]:
                    if alternative != term:
                        yield sentence, _swap_identity_terms(
                            sentence, term_regex, {term: alternative, alternative: term}
                        )


def _swap_identity_terms(
    sentence: str, term_regex: re.Pattern, replacements: dict[str, str]
) -> str:
    return term_regex.sub(
        lambda match: replacements.get(match[0].lower(), match[0]), sentence
    )


def _extract_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices and feature hashes for unigrams, bigrams and each prefix length."""
    words = split_words(texts, ALPHANUMERIC)
    rows, hashes = words.rows, words.hashes()
    bigrams, bigram_offsets = window_hashes(hashes, words.bounds, 2)
    yield rows, hashes
    yield offsets_to_row_indices(bigram_offsets), bigrams
    for length in _STEM_BYTES:
        is_longer = words.ends - words.starts > length
        yield rows[is_longer], words.hashes(length)[is_longer]


def _distinct_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    rows, hashes = map(np.concatenate, zip(*_extract_features(texts)))
    hashes, _, offsets = distinct_by_row(rows, hashes, len(texts))
    return hashes, offsets


def _encode_features(texts: pa.Array, index: KeyIndex) -> SparseEntries:
    """Encode each text as ``1 + log(count)`` per feature in ``index``, then negative log length."""
    lookups = [(rows, index.find(hashes)) for rows, hashes in _extract_features(texts)]
    rows, feature_idx = map(
        np.concatenate,
        zip(*((row_idx[idx >= 0], idx[idx >= 0]) for row_idx, idx in lookups)),
    )
    feature_idx, counts, offsets = distinct_by_row(rows, feature_idx, len(texts))
    lengths = pc.binary_length(texts).fill_null(0).to_numpy() / _TYPICAL_BYTES
    return (
        np.insert(feature_idx, offsets[1:], len(index)),
        offsets + np.arange(len(offsets)),
        np.insert(1 + np.log(counts), offsets[1:], -np.log1p(lengths)),
    )


def _select_features(sample: DataFrame, settings: ToxicitySettings) -> np.ndarray:
    """Select features significantly overrepresented in toxic texts, by descending G statistic."""
    is_toxic = col("label") > 0
    n_rows, n_toxic = map(float, sample.agg(F.count("*"), count_if(is_toxic)).first())
    toxic_freq = col("marked")
    doc_freq = col("total")

    def sum_x_log_x(*counts: Column) -> Column:
        return sum(count * log(greatest(count, lit(1))) for count in counts)

    cells = sum_x_log_x(
        toxic_freq,
        doc_freq - toxic_freq,
        n_toxic - toxic_freq,
        n_rows - n_toxic - doc_freq + toxic_freq,
    )
    margins = sum_x_log_x(
        doc_freq, n_rows - doc_freq, lit(n_toxic), lit(n_rows - n_toxic)
    )
    g_statistic = 2 * (cells - margins + sum_x_log_x(lit(n_rows)))
    counts = count_keys(sample, _distinct_features, is_toxic)
    significant_features = counts.filter(
        (toxic_freq * n_rows > doc_freq * n_toxic)
        & (g_statistic >= settings.min_evidence)
    )
    top_features = significant_features.orderBy(g_statistic.desc(), "key").limit(
        settings.max_features
    )
    return top_features.toArrow()["key"].to_numpy()


def _count_counterfactual_deltas(
    sample: DataFrame, index: KeyIndex, settings: ToxicitySettings
) -> pa.Table:
    """Return the most frequent feature deltas from identity term swaps, with their ``count``."""

    def compute_deltas(pairs: list[tuple[str, str]]) -> pa.RecordBatch:
        delta_matrix = np.zeros((len(pairs), len(index) + 1))
        for sign, sentences in zip((-1, 1), zip(*pairs)):
            feature_idx, offsets, values = _encode_features(pa.array(sentences), index)
            delta_matrix[offsets_to_row_indices(offsets), feature_idx] += sign * values
        rows, feature_idx = np.nonzero(delta_matrix[:, :-1])
        offsets = rows.searchsorted(np.arange(len(pairs) + 1))
        columns = to_sparse_columns(
            feature_idx, offsets, delta_matrix[rows, feature_idx]
        )
        return pa.RecordBatch.from_struct_array(columns)

    def generate_delta_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = counterfactual_pairs(batch["text"], settings.identity_terms)
            while pair_batch := list(islice(pairs, _PAIR_BATCH_SIZE)):
                yield compute_deltas(pair_batch)

    deltas = sample.select("text").mapInArrow(generate_delta_batches, SPARSE_COLUMNS)
    delta_counts = deltas.groupBy(deltas.columns).count()
    return (
        delta_counts.orderBy(desc("count"), *deltas.columns)
        .limit(settings.max_rows)
        .toArrow()
    )
