"""Tests for raking to target shares and sampling with the calibrated probabilities."""

import random
from collections import Counter

import numpy as np
import pytest

from ripplecast.llm import mixing
from ripplecast.llm.mixing import (
    TemperedTarget,
    calibrate,
    sample_documents,
    mix_corpus,
    rake,
)
from ripplecast.storage import create_local_df
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    random_text,
    with_conflicting_columns,
)

TARGETS = {
    "source": {"web": 0.4, "books": 0.35, None: 0.25},
    "lang": {"en": 3, "fr": 2},
    "topic": {"0": 1, "1": 1, "2": 1},
}


@pytest.fixture(scope="module")
def docs(spark):
    rng, rows = random.Random(0), []
    for doc_id in range(12_000):
        source = rng.choices(["web", "books", "forum", None], [6, 2, 1, 1])[0]
        lang = rng.choices(["en", "fr", "de"], [8 if source == "web" else 3, 3, 1])[0]
        rows.append((doc_id, "", source, lang, rng.randrange(3), rng.randrange(1, 200)))
    schema = (
        "doc_id long, text string, source string, lang string, topic int, n_tokens long"
    )
    return create_local_df(spark, [*rows, (None, None, None, "en", 0, None)], schema)


def shares(rows, dimension, weight_col):
    totals = Counter()
    for row in rows:
        level = str(row[dimension])
        totals[level if level in TARGETS[dimension] else None] += (
            row.n_tokens or 0
        ) * row[weight_col]
    return {level: total / totals.total() for level, total in totals.items() if total}


def test_marginals_match_targets_exactly_in_expectation_and_approximately_in_sample(
    docs,
):
    mixture = calibrate(docs, TARGETS, token_share=0.4)
    rows = sample_documents(docs, mixture).collect()
    assert mixture.error < 1e-6
    assert mixture.expected_tokens == pytest.approx(
        0.4 * sum(row.n_tokens or 0 for row in rows)
    )
    for dimension, target in TARGETS.items():
        expected = {
            level: share / sum(target.values()) for level, share in target.items()
        }
        assert shares(rows, dimension, "probability") == pytest.approx(
            expected, abs=1e-6
        )
        assert shares(rows, dimension, "selected") == pytest.approx(expected, abs=0.02)

    def collect_sample(df, seed):
        return set(sample_documents(df, mixture, seed).filter("selected").collect())

    assert (
        collect_sample(docs.repartition(7), 0)
        == collect_sample(docs, 0)
        != collect_sample(docs, 1)
    )


def test_raking_preserves_odds_ratios():
    table = np.array([[400.0, 100.0], [200.0, 300.0]])
    raked = table * np.outer(
        *rake(table, [np.array([0.3, 0.7]), np.array([0.5, 0.5])], 100)
    )
    assert [*raked.sum(axis=1), *raked.sum(axis=0)] == pytest.approx([30, 70, 50, 50])
    assert raked[0, 0] * raked[1, 1] / (raked[0, 1] * raked[1, 0]) == pytest.approx(6)


def test_rare_level_limits_mixture_size_and_missing_level_share_is_redistributed(docs):
    mixture = calibrate(docs, {"lang": {"de": 1, "en": 1, "la": 5}}, token_share=1)
    german_tokens = docs.filter("lang = 'de'").groupBy().sum("n_tokens").first()[0]
    assert mixture.expected_tokens == pytest.approx(2 * german_tokens)
    assert mixture.targets["lang"] == {None: 0, "de": 0.5, "en": 0.5, "la": 0}


def test_conflicting_targets_report_high_calibration_error(docs):
    targets = {"lang": {"en": 0.9, "fr": 0.1}, "twin": {"en": 0.1, "fr": 0.9}}
    assert calibrate(docs.withColumn("twin", docs.lang), targets).error > 0.3


def test_tempering_pools_rare_levels(docs):
    mixture = calibrate(docs, {"source": TemperedTarget(exponent=0, levels=2)})
    assert mixture.targets["source"] == pytest.approx(
        dict.fromkeys([None, "web", "books"], 1 / 3)
    )


def test_many_equal_sized_sources_are_each_sampled_with_probability_half(spark):
    columns = (
        "id AS doc_id",
        "'a few words' AS text",
        "'en' AS lang",
        "'site' || id AS source",
    )
    rows = mix_corpus(spark.range(1000).selectExpr(*columns)).collect()
    assert [row.probability for row in rows] == pytest.approx([0.5] * 1000)


def test_raking_meets_targets_when_cells_exceed_local_limit(spark, monkeypatch):
    monkeypatch.setattr(mixing, "LOCAL_CELLS", 0)
    sizes = np.arange(1, 151), np.array([1, 3])
    columns = (
        "id AS doc_id",
        "'' AS text",
        "nullif(id DIV 2, 0) AS source",
        "id % 2 AS lang",
    )
    df = spark.range(300).selectExpr(
        *columns, "(id DIV 2 + 1) * (id % 2 * 2 + 1) AS n_tokens"
    )
    mixture = calibrate(
        df, dict.fromkeys(["source", "lang"], TemperedTarget()), token_share=0.1
    )
    rows = sample_documents(df, mixture).orderBy("doc_id").collect()
    weights = np.outer(*sizes).ravel() ** 0.7
    expected = 0.1 * np.outer(*sizes).sum() * weights / weights.sum()
    assert [row.n_tokens * row.probability for row in rows] == pytest.approx(
        expected.tolist()
    )


def test_rare_tempered_levels_are_fully_sampled_and_token_budget_is_met(spark):
    sizes = {
        **dict.fromkeys(["en", "fr", "de", "es"], 20_000_000),
        None: 100,
        "la": 100,
    }
    rows = [
        (doc_id, "", lang, tokens)
        for doc_id, (lang, tokens) in enumerate(sizes.items())
    ]
    df = create_local_df(
        spark, rows, "doc_id long, text string, lang string, n_tokens long"
    )
    mixture = calibrate(df, {"lang": TemperedTarget()})
    assert mixture.expected_tokens == pytest.approx(sum(sizes.values()) / 2)
    probabilities = {
        row.lang: row.probability for row in sample_documents(df, mixture).collect()
    }
    common_rate = (40_000_100 - 200) / 80_000_000
    assert probabilities == pytest.approx(
        {**dict.fromkeys(sizes, common_rate), None: 1, "la": 1}
    )


def test_conflicting_tempered_targets_still_meet_token_budget(spark):
    rows = [
        ("large", "en", 100_000),
        *((f"site{i}", "fr", 100 + i) for i in range(300)),
    ]
    df = create_local_df(spark, rows, "source string, lang string, n_tokens long")
    mixture = calibrate(df, dict.fromkeys(["source", "lang"], TemperedTarget()))
    assert mixture.error > 0.01
    assert mixture.expected_tokens == pytest.approx(sum(row[2] for row in rows) / 2)


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, random_text(100_000, 0)),
        (4, "two words"),
    ]
    duplicated_df = documents(spark, rows).union(documents(spark, rows))
    mixed = mix_corpus(
        with_conflicting_columns(duplicated_df, "topic", "selected", "tokens")
    ).collect()
    assert [row.n_tokens for row in mixed] == [0, 0, 2, 100_000, 2] * 2
    assert mixed[:5] == mixed[5:] and all(0 <= row.probability <= 1 for row in mixed)
    assert_conflicting_columns_preserved(mixed)
    assert mix_corpus(documents(spark, [])).collect() == []
