"""Test both triplet searches against brute force, for single-tile and multi-tile authors."""

import math
from collections import Counter
from random import Random

import numpy as np
import pytest

from ripplecast.functions.metric import DEFAULT_METRIC
from ripplecast.functions.outcomes import WeightedOutcomes
from ripplecast.operators.folds import fit_fold, validation_fold
from ripplecast.operators.triplets import (
    CLIMB_RADIUS,
    TILE_SIZE,
    best_observed_triplets,
    climb_triplets,
)
from ripplecast.plans.predictors import (
    climb_author_triplets,
    compare_candidates,
    score_triplet_predictors,
)
from ripplecast.sources.tables import read_table
from tests.brute_force import counts, counts_by_author, passed_weight, quantile, weight
from tests.rows import row_multiset, collect_dicts, labeled


def _brute_force_optimum(actuals):
    best = min(
        set(actuals), key=lambda triplet: (-passed_weight(triplet, actuals), triplet)
    )
    return (
        *best,
        len(set(actuals)),
        passed_weight(best, actuals),
        sum(map(weight, actuals)),
    )


def _hill_climb(actuals):
    path = [tuple(math.floor(quantile(values, 0.5)) for values in zip(*actuals))]
    while True:
        current = path[-1]
        neighbors = [
            (*current[:axis], current[axis] + step, *current[axis + 1 :])
            for axis in range(3)
            for step in (-1, 1)
            if current[axis] + step >= 0
        ]
        best = min(
            neighbors, key=lambda triplet: (-passed_weight(triplet, actuals), triplet)
        )
        if passed_weight(best, actuals) <= passed_weight(current, actuals):
            start_end_weights = [
                passed_weight(path[0], actuals),
                passed_weight(current, actuals),
            ]
            return (
                *current,
                len(path) - 1,
                *start_end_weights,
                sum(map(weight, actuals)),
            )
        path.append(best)


def _expected_rows(posts_df, solver):
    return Counter(
        (uid, *solver(actuals))
        for uid, actuals in counts_by_author(collect_dicts(posts_df)).items()
    )


@pytest.mark.parametrize("largest", [8, 60, 5000])
def test_pruning_preserves_passed_weight(largest):
    actuals, predictions = np.random.default_rng(largest).integers(
        0, largest, (2, 500, 3)
    )
    outcomes = WeightedOutcomes(
        actuals, np.array([weight(actual) for actual in actuals]), DEFAULT_METRIC
    )
    expected = [
        passed_weight(predicted, actuals.tolist()) for predicted in predictions.tolist()
    ]
    assert outcomes.passed_weight(predictions).tolist() == expected


@pytest.fixture(scope="module")
def posts(spark, awkward_posts):
    """Return the edge-case posts plus an author with hundreds of distinct triplets."""
    rng = Random(5)
    triplets = [[int(rng.expovariate(1 / 12)) for _ in range(3)] for _ in range(600)]
    return awkward_posts.union(
        labeled(spark, *[("varied", None, None, triplet) for triplet in triplets])
    )


@pytest.mark.parametrize("tile_size", [TILE_SIZE, 100, 16])
def test_best_observed_triplets_match_brute_force(posts, tile_size):
    assert row_multiset(
        best_observed_triplets(posts, tile_size=tile_size)
    ) == _expected_rows(posts, _brute_force_optimum)


@pytest.mark.parametrize(
    ("tile_size", "radius"), [(TILE_SIZE, 8), (100, CLIMB_RADIUS), (16, 2)]
)
def test_hill_climb_matches_brute_force(posts, tile_size, radius):
    expected = _expected_rows(posts, _hill_climb)
    assert max(row[4] for row in expected) > 2
    assert (
        row_multiset(climb_triplets(posts, tile_size=tile_size, radius=radius))
        == expected
    )


def test_hill_climb_converges_after_many_iterations(spark):
    forward_counts = [0] * 99 + list(range(100, 200))
    posts_df = labeled(
        spark, *[("a", None, None, (count, 0, 0)) for count in forward_counts]
    )
    expected = _expected_rows(posts_df, _hill_climb)
    assert min(row[4] for row in expected) > 15
    assert row_multiset(climb_triplets(posts_df, tile_size=64, radius=1)) == expected


def test_hill_climb_matches_brute_force_on_sample_data(spark, sample_dir):
    expected = _expected_rows(
        read_table(spark, sample_dir, "labeled_posts"), _hill_climb
    )
    assert row_multiset(climb_author_triplets(spark, sample_dir)) == expected


@pytest.mark.parametrize("search", [best_observed_triplets, climb_triplets])
def test_search_ignores_posts_with_null_author(spark, search):
    assert search(labeled(spark, (None, "m", None, (1, 1, 1)))).isEmpty()


def test_fit_fold_triplets_are_scored_on_validation_fold(
    spark, awkward_dir, awkward_posts
):
    history = counts_by_author(collect_dicts(fit_fold(awkward_posts)))
    holdout = [
        (post["uid"], counts(post))
        for post in collect_dicts(validation_fold(awkward_posts))
    ]
    expected = row_multiset(
        compare_candidates(spark, awkward_dir), "model", "indicator_precision"
    )
    for model_name, solver in [
        ("best_triplet", _brute_force_optimum),
        ("climbed_triplet", _hill_climb),
    ]:
        predictions = {uid: solver(actuals)[:3] for uid, actuals in history.items()}
        total_passed_weight = sum(
            passed_weight(predictions.get(uid, (0, 0, 0)), [actual])
            for uid, actual in holdout
        )
        expected[
            model_name,
            total_passed_weight / sum(weight(actual) for _, actual in holdout),
        ] += 1
    scores_df = score_triplet_predictors(spark, awkward_dir)
    assert row_multiset(scores_df, "model", "indicator_precision") == expected
