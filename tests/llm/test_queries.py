"""Tests for the predefined corpus queries on the sample tables."""

import re

import pyarrow.parquet as pq
import pytest

from ripplecast.llm import queries, queries_sql
from tests.comparison import assert_same_rows, run_sql
from tests.llm.corpus import make_shingles, find_exact_duplicate_positions, words_of


def column_pairs(data_dir, table, key, value):
    return {
        row[key]: row[value]
        for row in pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
    }


@pytest.fixture(scope="module")
def texts(sample_dir):
    return column_pairs(sample_dir, "documents", "doc_id", "text")


def test_near_duplicate_clusters_match_reference_sql(spark, sample_dir):
    expected = run_sql(queries_sql.NEAR_DUPLICATE_CLASSES, sample_dir)
    assert_same_rows(
        queries.near_duplicate_classes(spark, sample_dir).toArrow(), expected
    )


def test_language_model_counts_match_reference_sql_and_scores_beat_baseline(
    spark, sample_dir
):
    scores = queries.language_model_scores(spark, sample_dir).toArrow()
    expected = run_sql(queries_sql.WORD_FREQUENCY_SCORES, sample_dir)
    assert_same_rows(scores.drop_columns("score"), expected)
    sums = scores.to_pandas().groupby("held_out").sum()
    assert (sums.score > sums.base_score).all()


def test_toxicity_recall_and_precision_on_held_out_labels(spark, tables_root):
    data_dir = f"{tables_root}/sf0.1"
    labels = column_pairs(data_dir, "labels", "doc_id", "toxic")
    rows = queries.toxicity_scores(spark, data_dir).where("held_out").collect()
    outcomes = [
        (labels[row.doc_id], row.predicted) for row in rows if row.doc_id in labels
    ]
    tp, fn, fp = map(outcomes.count, [(1, 1), (1, 0), (0, 1)])
    # At least 5% of the texts labeled toxic contain no insult, which limits recall.
    assert tp / (tp + fn) >= 0.9 and tp / (tp + fp) >= 0.97


def test_exact_duplicates_are_removed_and_removed_passages_resemble_source(
    spark, sample_dir, texts
):
    required = find_exact_duplicate_positions(texts.items(), 50)
    for row in queries.repeated_passages(spark, sample_dir).collect():
        removed = {
            pos for passage in row.passages for pos in range(passage.start, passage.end)
        }
        words = words_of(texts[row.doc_id])
        assert required[row.doc_id] <= removed
        assert words_of(row.text) == [
            word for pos, word in enumerate(words) if pos not in removed
        ]
        for start, _, source_id in row.passages:
            shingles, source = make_shingles(words[start : start + 50]), words_of(
                texts[source_id]
            )
            ends = range(len(source) + 50)
            windows = (make_shingles(source[max(end - 50, 0) : end]) for end in ends)
            assert source_id < row.doc_id
            assert any(
                4 * len(shingles & other) >= 3 * len(shingles | other)
                for other in windows
            )


def test_flags_exactly_the_documents_with_benchmark_ngram_overlap(
    spark, sample_dir, texts
):
    def extract_ngrams(text):
        words = re.findall(r"[^\W_]+", text.lower())
        return {tuple(words[pos : pos + 13]) for pos in range(len(words) - 12)}

    items = column_pairs(sample_dir, "benchmark", "item_id", "text").values()
    benchmark_ngrams = set().union(*map(extract_ngrams, items))
    contaminated = (
        queries.benchmark_leaks(spark, sample_dir).where("contaminated").collect()
    )
    expected = {
        doc_id
        for doc_id, text in texts.items()
        if extract_ngrams(text) & benchmark_ngrams
    }
    assert expected and {row.doc_id for row in contaminated} == expected


def test_detected_licenses_match_substring_search(spark, sample_dir, texts):
    phrases = {
        "Apache-2.0": "Apache License, Version 2.0",
        "CC-BY-NC-4.0": "CC BY-NC 4.0",
        "GPL-3.0": "General Public License, version 3",
        "LicenseRef-All-Rights-Reserved": "All rights reserved",
        "MIT": "MIT License",
    }
    actual = dict(
        queries.license_notices(spark, sample_dir)
        .select("doc_id", "licenses")
        .collect()
    )
    assert any(actual.values()) and actual == {
        doc_id: [name for name, phrase in phrases.items() if phrase in text]
        for doc_id, text in texts.items()
    }


def test_mixture_halves_token_count_and_flattens_language_distribution(
    spark, sample_dir
):
    rows = queries.mixed_documents(spark, sample_dir).toPandas()
    before = rows.groupby("lang").n_tokens.sum()
    after = (rows.n_tokens * rows.probability).groupby(rows.lang).sum()
    expected = before**0.7 / (before**0.7).sum() * before.sum() / 2
    assert after.tolist() == pytest.approx(expected.tolist())
