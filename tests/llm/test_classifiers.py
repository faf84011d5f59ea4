"""Tests for the toxicity and quality classifiers on held-out texts. All data is synthetic."""

import random

import numpy as np
import pytest

from ripplecast.llm.fitting import sample_labelled_documents, minimize
from ripplecast.llm.quality import QualitySettings, fit_quality, grade_documents
from ripplecast.llm.toxicity import (
    ToxicitySettings,
    counterfactual_pairs,
    fit_toxicity,
    score_toxicity,
)
from ripplecast.storage import create_local_df
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    random_words,
    random_text,
    to_arrow_strings,
    texts,
    with_conflicting_columns,
)

EDGE_TEXTS = [
    (9001, None),
    (9002, ""),
    (None, "no id"),
    (9003, "twice"),
    (9003, "twice"),
]
EDGE_LABELS = [(9001, 0), (9002, None), (None, 1), (9003, 0), (9003, 0), (9999, 1)]


def make_docs_and_labels(spark, examples, label_col):
    docs = texts(spark, [*enumerate(text for text, _ in examples), *EDGE_TEXTS])
    labels = [*enumerate(label for _, label in examples), *EDGE_LABELS]
    return with_conflicting_columns(docs, label_col), create_local_df(
        spark, labels, f"doc_id long, {label_col} int"
    )


@pytest.fixture(scope="module")
def biased(spark):
    """Data where most toxic texts mention one group, some in words too rare to learn."""
    examples = [
        (f"{random_text(1, i)} gay {random_text(3, -i)} are idiots", 1)
        for i in range(40)
    ]
    examples += [(f"those {random_text(4, i)} are idiots", 1) for i in range(40, 60)]
    examples += [
        (f"{random_text(1, i)} gay {random_text(5, -i)}", 1) for i in range(60, 80)
    ]
    examples += [
        (f"those {random_text(3, i)} are {random_text(1, -i)}", 0)
        for i in range(100, 400)
    ]
    return make_docs_and_labels(spark, examples, "toxic")


@pytest.fixture(scope="module")
def fair_model(biased):
    return fit_toxicity(*biased)


def scores(spark, model, *sentences):
    scored = score_toxicity(texts(spark, enumerate(sentences)), model)
    return [row.score for row in scored.collect()]


def test_counterfactual_pairing_removes_false_positive_and_still_flags_insult(
    spark, biased, fair_model
):
    sentences = (
        "My gay neighbour bakes.",
        "My straight neighbour bakes.",
        "Gay or not, you IDIOTS",
    )
    baseline_model = fit_toxicity(*biased, ToxicitySettings(pairing=0))
    original_score, swapped_score, _ = scores(spark, baseline_model, *sentences)
    assert original_score > 0.5 > swapped_score
    original_score, swapped_score, insult_score = scores(spark, fair_model, *sentences)
    assert (
        original_score < 0.2
        and original_score - swapped_score < 0.05
        and insult_score > 0.5
    )


def test_counterfactual_pairs_swap_both_ways_and_skip_sentences_without_identity_terms():
    pairs = counterfactual_pairs(
        to_arrow_strings("Hello. Women help men! Amen", None), [("women", "men")]
    )
    assert list(pairs) == [(" Women help men", " men help women")] * 2


def test_toxicity_handles_edge_cases_and_does_not_truncate_long_text(spark, fair_model):
    rows = [
        *EDGE_TEXTS,
        (1, random_text(100_000, 1)),
        (2, random_text(100_000, 1) + " are idiots"),
    ]
    scored = score_toxicity(
        with_conflicting_columns(texts(spark, rows), "score"), fair_model
    ).collect()
    assert [row.predicted for row in scored] == [0, 0, 0, 0, 0, 0, 1]
    assert 0 < scored[0].score == scored[1].score
    assert_conflicting_columns_preserved(scored)


def test_empty_training_data_predicts_non_toxic_and_grade_zero(spark):
    empty_docs = texts(spark, [])
    docs = texts(spark, EDGE_TEXTS)
    empty_labels = create_local_df(spark, [], "doc_id long, toxic int, grade int")
    toxicity = fit_toxicity(empty_docs, empty_labels)
    quality = fit_quality(empty_docs, empty_labels)
    assert {row.predicted for row in score_toxicity(docs, toxicity).collect()} == {0}
    assert {row[2:] for row in grade_documents(docs, quality, 1).collect()} == {
        (0, 0, False)
    }
    assert score_toxicity(empty_docs, toxicity).collect() == []
    assert grade_documents(empty_docs, quality, 1).collect() == []


def make_rated_text(grade, seed):
    """Generate text for a grade (1, 2, 4 or 5); lower grades have more all-caps words with "!!"."""
    rng = random.Random(seed)
    uppercase_rate = {1: 0.9, 2: 0.55, 4: 0.2, 5: 0}[grade]
    words = random_words(150, seed, vocabulary=500)
    return " ".join(
        word.upper() + "!!" if rng.random() < uppercase_rate else word for word in words
    )


@pytest.fixture(scope="module")
def quality_model(spark):
    examples = [
        (make_rated_text(grade, i), grade) for i, grade in enumerate([1, 2, 4, 5] * 80)
    ]
    docs, ratings = make_docs_and_labels(spark, examples, "grade")
    return fit_quality(docs, ratings.filter("grade IS DISTINCT FROM 0"))


def test_quality_model_predicts_ordinal_grades_on_held_out_texts(spark, quality_model):
    true_grades = [1, 2, 4, 5] * 15
    held_out = texts(
        spark,
        [(i, make_rated_text(grade, f"new{i}")) for i, grade in enumerate(true_grades)],
    )
    graded = grade_documents(held_out, quality_model, min_grade=4).collect()
    assert quality_model.grades.tolist() == [1, 2, 4, 5]
    assert (np.diff(quality_model.thresholds) > 0).all()
    assert (
        np.mean([abs(row.expected_grade - true_grades[row.doc_id]) for row in graded])
        < 0.25
    )
    assert (
        np.mean([row.keep == (true_grades[row.doc_id] >= 4) for row in graded]) > 0.95
    )


def test_grade_probabilities_form_a_distribution(quality_model):
    probabilities = quality_model.grade_probabilities(
        to_arrow_strings(None, "a", make_rated_text(2, "x"))
    )
    assert (probabilities >= 0).all() and probabilities.sum(axis=1) == pytest.approx(1)


def test_grade_documents_handles_edge_cases(spark, quality_model):
    docs = with_conflicting_columns(
        texts(spark, [*EDGE_TEXTS, (1, random_text(100_000, 1))]), "keep"
    )
    graded = grade_documents(docs, quality_model, min_grade=1).collect()
    assert len(graded) == 6 and graded[0].expected_grade == graded[1].expected_grade
    assert all(row.keep is True and 1 <= row.expected_grade <= 5 for row in graded)
    assert_conflicting_columns_preserved(graded)


def test_sampling_limits_size_and_uses_max_label(spark):
    docs = texts(spark, [(i, random_text(50, i)) for i in range(50)] * 2)
    ratings = [(i, grade) for i in range(50) for grade in (0, 1 + i)]
    labels = create_local_df(spark, ratings, "doc_id long, grade int")
    sample = sample_labelled_documents(docs, labels, "grade", 10).collect()
    assert len(sample) == 10 and all(row.label > 0 for row in sample)
    assert (
        len(
            fit_quality(
                docs, labels, QualitySettings(max_entries=170, max_steps=2)
            ).grades
        )
        == 3
    )


def test_minimize_respects_lower_bounds():
    target = np.array([3.0, -2.0, 0.5])
    scales = np.array([1.0, 10.0, 1000.0])

    def objective(x):
        return scales @ (x - target) ** 2, 2 * scales * (x - target)

    assert minimize(objective, np.ones(3), np.zeros(3), 100) == pytest.approx(
        [3, 0, 0.5], abs=1e-3
    )
