"""Tests for author profiles, history-based predictors and sampling by author."""

import math
from collections import Counter

import pytest

from ripplecast.operators.features import feature_table
from ripplecast.operators.folds import fit_fold, filter_recent_posts
from ripplecast.operators.predictors import mean_predictions, quantile_predictions
from ripplecast.operators.profiles import (
    author_profiles,
    author_quantiles,
    point_in_time_profiles,
)
from ripplecast.operators.sampling import sample_by_author
from ripplecast.plans.authors import approx_author_quantiles
from ripplecast.plans.loading import sample_authors
from ripplecast.schema import COUNTS, LABELED_COLUMNS, NUMERIC_FEATURES, PREDICTIONS
from ripplecast.sources.tables import read_table
from ripplecast.storage import create_local_df
from tests import brute_force
from tests.golden import HISTORY
from tests.rows import row_multiset, collect_dicts, labeled, unlabeled


@pytest.fixture
def fit(spark):
    return fit_fold(labeled(spark, *HISTORY))


def test_profiles_match_hand_computed_values(fit):
    assert set(row_multiset(author_profiles(fit))) == {
        ("a", 4, 7.5, 2.5, 3.5, 13.5, 7.5, 2.5, 4, 14, 15, 5, 6, 0.75),
        ("b", 2, 2.5, 0.5, 0.5, 3.5, 2.5, 0.5, 0.5, 3.5, 3, 1, 1, 1),
        ("c", 1, 55, 40, 30, 125, 55, 40, 30, 125, 55, 40, 30, 1),
    }


def test_recent_window_start_is_inclusive(fit):
    assert {row.mid for row in filter_recent_posts(fit, 30).collect()} == {
        "m02",
        "m03",
        "m04",
        "m07",
    }


def test_predictions_match_hand_computed_values(fit):
    means, quantiles = (
        set(row_multiset(predictor(fit), "uid", *PREDICTIONS))
        for predictor in (mean_predictions, quantile_predictions)
    )
    assert means == {("a", 8, 2, 4), ("b", 2, 0, 0), ("c", 55, 40, 30)}
    assert quantiles == {("a", 8, 2, 3), ("c", 61, 32, 30)}


def test_mean_is_cast_to_float_before_rounding(spark):
    history = labeled(spark, ("a", "m", "2015-06-01", (2**24 + 1, 0, 0)))
    assert mean_predictions(history).first().forward_pred == 2**24


@pytest.mark.parametrize("level", [0.0, 0.29, 0.58, 1.0])
def test_quantiles_match_brute_force_exactly(awkward_posts, level):
    expected = Counter(
        (
            uid,
            len(counts),
            *(brute_force.quantile(values, level) for values in zip(*counts)),
        )
        for uid, counts in brute_force.counts_by_author(
            collect_dicts(awkward_posts)
        ).items()
    )
    assert (
        row_multiset(author_quantiles(awkward_posts.repartition(7), level)) == expected
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_approx_quantiles_are_observed_values_within_rank_error(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    counts_by_uid = brute_force.counts_by_author(
        collect_dicts(read_table(spark, data_dir, "labeled_posts"))
    )
    rows = approx_author_quantiles(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        (uid, q) for uid in counts_by_uid for q in (50, 58)
    )
    for uid, percentile, post_count, *estimates in rows:
        assert post_count == len(counts_by_uid[uid])
        for estimate, values in zip(
            estimates, [*zip(*counts_by_uid[uid]), [*map(sum, counts_by_uid[uid])]]
        ):
            assert estimate in values
            assert (
                100 * sum(value < estimate for value in values)
                <= (percentile + 1) * post_count
            )
            assert (
                100 * sum(value <= estimate for value in values)
                >= (percentile - 1) * post_count
            )


def test_point_in_time_profiles_exclude_immature_labels(spark):
    posts = labeled(
        spark,
        ("a", "settled", "2015-06-01 23:59:59", (4, 0, 0)),
        ("a", "open", "2015-06-02 00:00:00", (100, 0, 0)),
        ("a", "asked", "2015-06-09 23:00:00", (900, 0, 0)),
    )
    actual = row_multiset(
        point_in_time_profiles(posts), "mid", "uid_post_count", "uid_forward_max"
    )
    assert set(actual) == {("settled", 0, 0), ("open", 0, 0), ("asked", 1, 4)}


def test_missing_profile_features_default_to_zero(spark):
    schema = "uid string, uid_post_count bigint, uid_like_mean double"
    profiles = create_local_df(spark, [("a", 3, math.nan)], schema)
    features_df = feature_table(unlabeled(spark, ("a", "m"), (None, "n")), profiles)
    assert features_df.dtypes[-30:] == [(name, "float") for name in NUMERIC_FEATURES]
    actual = row_multiset(
        features_df, "mid", "uid_post_count", "uid_like_mean", "uid_total_median"
    )
    assert set(actual) == {("m", 3, 0, 0), ("n", 0, 0, 0)}


def test_sample_keeps_all_posts_of_sampled_authors_from_both_tables(spark, sample_dir):
    posts = [
        (source, *map({**dict.fromkeys(COUNTS), **post}.get, LABELED_COLUMNS))
        for source in ("labeled", "unlabeled")
        for post in collect_dicts(read_table(spark, sample_dir, f"{source}_posts"))
    ]
    sample = row_multiset(sample_authors(spark, sample_dir))
    sampled_uids = {row[1] for row in sample}
    assert sampled_uids and None not in sampled_uids
    assert sample == Counter(post for post in posts if post[1] in sampled_uids)


def test_sample_has_expected_size_and_depends_only_on_author_and_seed(spark):
    def sample_uids(authors, seed):
        return set(
            row_multiset(
                sample_by_author(authors.selectExpr("string(id) AS uid"), seed=seed)
            )
        )

    sample = sample_uids(spark.range(40_000), seed=42)
    assert abs(len(sample) - 4000) <= 300
    assert sample_uids(spark.range(900).repartition(3), 42) == {
        row for row in sample if int(row[0]) < 900
    }
    assert abs(len(sample & sample_uids(spark.range(40_000), seed=43)) - 400) <= 100
