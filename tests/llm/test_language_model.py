"""Tests for the log-bilinear language model: gradient, normalization, token counts and fit."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from ripplecast.llm.language_model import (
    LanguageModelSettings,
    fit_language_model,
    score_documents,
    tokenize,
)
from ripplecast.llm.log_bilinear import Network, NetworkSettings
from tests.llm.corpus import (
    random_words,
    random_text,
    to_arrow_strings,
    texts,
    with_conflicting_columns,
    words_of,
)

SMALL_NETWORK = NetworkSettings(context=2, dimensions=4, classes=4, class_noise=3)
COUNTS = np.arange(30.0, 0, -1)
CYCLE = random_words(40, "cycle")


def cyclic_text(seed):
    """Return a text where each word determines the next, which a unigram model cannot capture."""
    start = random.Random(seed).randrange(len(CYCLE))
    return " ".join(CYCLE[(start + step) % len(CYCLE)] for step in range(120))


ROWS = [
    *((doc_id, cyclic_text(doc_id)) for doc_id in range(200)),
    *((doc_id, " ".join(random_words(30, doc_id, 400))) for doc_id in range(200, 230)),
    (301, None),
    (302, ""),
    (303, "Twice THE same"),
    (303, "Twice THE same"),
    (305, random_text(30_000, "long")),
    (None, "no id at all"),
]


def train_model(docs, shipped_words):
    network = NetworkSettings(batch_size=64, step=0.3)
    settings = LanguageModelSettings(
        network, 60, shard_tokens=3000, shipped_words=shipped_words
    )
    return fit_language_model(docs, col("doc_id") % 5 != 0, settings)


@pytest.fixture(scope="module")
def docs(spark):
    return with_conflicting_columns(texts(spark, ROWS), "score")


@pytest.fixture(scope="module")
def model(docs):
    return train_model(docs, shipped_words=10)


@pytest.fixture(scope="module")
def scored(docs, model):
    return score_documents(docs, model, ["doc_id", "text", "row", "score"]).collect()


def test_probabilities_sum_to_one_for_each_context():
    network = Network(COUNTS, SMALL_NETWORK)
    weights = np.random.default_rng(0).normal(size=network.initial_weights(0).shape)
    for context in ([0, 0], [7, 29]):
        log_probs = network.log_probabilities(
            weights, np.tile(context, (30, 1)), np.arange(30)[::-1]
        )
        assert np.exp(log_probs).sum() == pytest.approx(1)


def test_gradient_matches_finite_difference_of_contrastive_loss():
    network = Network(COUNTS, SMALL_NETWORK)
    rng = np.random.default_rng(1)
    weights = rng.normal(0, 0.5, network.initial_weights(0).shape)
    contexts = rng.integers(30, size=(9, 2))
    candidates = rng.integers(30, size=(9, 3))
    noise = np.array([0, 3, 3])

    def loss(params):
        embeddings, context_weights, classes, symbols = network._views(params)
        total = 0
        for context, (target, *negatives) in zip(contexts, candidates):
            predicted = embeddings[context].ravel() @ context_weights
            for vectors in (
                symbols[[target, *negatives]],
                classes[[network._class_of[target], *noise]],
            ):
                logits = vectors @ predicted - math.log(len(vectors) - 1)
                total += np.logaddexp(0, -logits[0]) + np.logaddexp(0, logits[1:]).sum()
        return total

    delta = rng.normal(0, 1e-6, weights.shape)
    analytic = (network.gradient(weights, contexts, candidates, noise) * delta).sum()
    assert analytic == pytest.approx(
        (loss(weights + delta) - loss(weights - delta)) / 2, rel=1e-5
    )


def test_counts_and_base_scores_match_python_reference(scored):
    train_texts = [text for doc_id, text in ROWS if doc_id is not None and doc_id % 5]
    counts = Counter(token for text in train_texts for token in [*words_of(text), None])
    total = counts.total() + 0.5 * (len(counts) + 1)
    assert Counter((row.doc_id, row.text) for row in scored) == Counter(ROWS)
    for row in scored:
        freqs = [counts[token] for token in [*words_of(row.text), None]]
        assert (row.n_tokens, row.n_known) == (len(freqs), np.count_nonzero(freqs))
        assert (row.train_tokens, row.row) == (counts.total(), "row")
        assert row.base_score == pytest.approx(
            sum(math.log10((c + 0.5) / total) for c in freqs)
        )
        assert -math.inf < row.score < 0


def test_model_beats_unigram_baseline_on_held_out_texts(scored):
    held_out = [row for row in scored if row.doc_id in range(0, 200, 5)]
    assert sum(row.score for row in held_out) > 0.3 * sum(
        row.base_score for row in held_out
    )


def test_discounted_and_unseen_counts_sum_to_shared_symbol_counts(model):
    words, counts = (column.to_numpy() for column in model.vocabulary.toArrow().columns)
    lexicon = model.lexicon
    seen = np.bincount(
        lexicon.encode(words)[1], counts - 0.7, len(lexicon.symbol_counts)
    )
    shared = lexicon.spelling_symbols
    assert seen[shared] + lexicon.unseen_counts == pytest.approx(
        lexicon.symbol_counts[shared]
    )


def test_scores_are_independent_of_partitioning_and_broadcast_limit(docs, scored):
    other_model = train_model(docs.repartition(7), shipped_words=100_000)
    actual = {
        row.doc_id: row.score for row in score_documents(docs, other_model).collect()
    }
    assert actual == pytest.approx({row.doc_id: row.score for row in scored}, rel=1e-5)


def test_tokenize_appends_one_end_token_per_text():
    assert tokenize(to_arrow_strings("a b", None, ""))[1].tolist() == [0, 3, 4, 5]


def test_model_trained_on_empty_input_scores_documents(spark):
    model = fit_language_model(texts(spark, []))
    assert score_documents(texts(spark, []), model).collect() == []
    (row,) = score_documents(texts(spark, [(1, "new words")]), model).collect()
    assert (row.n_tokens, row.n_known, row.train_tokens) == (3, 0, 0)
    assert row.score == pytest.approx(-3 * math.log10(1025))


def test_words_tied_at_broadcast_limit_all_fall_back_to_join(spark):
    docs = texts(spark, [(1, "a a a a b b b c c d d e")])
    models = [
        fit_language_model(
            docs, settings=LanguageModelSettings(own_symbols=1, merges=1, **limit)
        )
        for limit in ({"shipped_words": 3}, {})
    ]
    assert [sorted(model.lexicon.word_counts[1:-1]) for model in models] == [
        [3, 4],
        [1, 2, 2, 3, 4],
    ]
    limited_row, full_row = (score_documents(docs, model).first() for model in models)
    assert tuple(limited_row) == pytest.approx(tuple(full_row))
