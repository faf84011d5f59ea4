"""Tests for aligning, blending, selecting and bootstrapping forecasts from multiple teams."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.errors import PySparkException

from ripplecast.operators.alignment import (
    MisalignedForecastsError,
    align_predictions,
    check_alignment,
)
from ripplecast.operators.blending import (
    select_best_forecaster,
    blend_forecaster_pair,
    export_best_predictions,
    greedy_blend,
)
from ripplecast.operators.folds import EmptyFoldError
from ripplecast.plans.forecasters import (
    greedy_forecast_blend,
    score_confidence_interval,
)
from ripplecast.schema import PREDICTIONS
from ripplecast.sources.tables import read_table
from ripplecast.sources.versions import VersionedFolder
from tests.brute_force import counts, forecasts_by_post, passes, weight
from tests.rows import (
    row_multiset,
    collect_dicts,
    forecasts,
    labeled,
    read_result_lines,
    unlabeled,
)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def matches(spark, data_dir):
    """Pair each labeled post with its forecasts, keyed by forecaster."""
    preds_by_post = forecasts_by_post(
        collect_dicts(read_table(spark, data_dir, "outside_forecasts"))
    )
    posts = collect_dicts(read_table(spark, data_dir, "labeled_posts"))
    return [(post, preds_by_post[post["uid"], post["mid"]]) for post in posts]


def test_greedy_blend_matches_brute_force_forward_selection(spark, data_dir, matches):
    forecasters = sorted({name for _, preds in matches for name in preds})
    cases = [
        (counts(post), preds)
        for post, preds in matches
        if len(preds) == len(forecasters)
    ]
    total_weight = sum(weight(labels) for labels, _ in cases)

    def get_passing_weights(members):
        return [
            weight(labels)
            for labels, preds in cases
            if passes(
                [
                    round(sum(values) / len(members))
                    for values in zip(*map(preds.get, members))
                ],
                labels,
            )
        ]

    ensemble, expected = [], []
    for step in range(1, 11):
        ensemble.append(
            max(
                forecasters,
                key=lambda name: sum(get_passing_weights([*ensemble, name])),
            )
        )
        expected.append(
            (
                step,
                ensemble[-1],
                len(get_passing_weights(ensemble)),
                sum(get_passing_weights(ensemble)) / total_weight,
            )
        )
    assert row_multiset(greedy_forecast_blend(spark, data_dir)) == Counter(expected)


def test_greedy_blend_is_empty_when_forecasters_share_no_posts(spark):
    forecasts_df = forecasts(
        spark, ("x", "u", "m", (1, 1, 1)), ("y", "u", "other", (1, 1, 1))
    )
    assert greedy_blend(
        labeled(spark, ("u", "m", None, (1, 1, 1))), forecasts_df
    ).isEmpty()


def test_confidence_intervals_match_author_level_bootstrap(spark, data_dir, matches):
    weights = defaultdict(lambda: defaultdict(lambda: np.zeros(2)))
    for post, preds in matches:
        for name, predicted in preds.items():
            labels = counts(post)
            weights[name][post["uid"]] += [
                weight(labels) * passes(predicted, labels),
                weight(labels),
            ]
    rows = score_confidence_interval(spark, data_dir).collect()
    assert sorted(row.forecaster for row in rows) == sorted(weights)
    for row in rows:
        author_weights = np.array(list(weights[row.forecaster].values()))
        passed, total = (
            np.random.default_rng(0)
            .choice(author_weights, (8000, len(author_weights)))
            .sum(axis=1)
            .T
        )
        percentiles = np.percentile(passed / total, [0.5, 5, 95, 99.5])
        assert row.authors == len(author_weights)
        assert (
            row.indicator_precision
            == author_weights[:, 0].sum() / author_weights[:, 1].sum()
        )
        assert percentiles[0] - 0.01 <= row.lower_bound <= percentiles[1] + 0.01
        assert percentiles[2] - 0.01 <= row.upper_bound <= percentiles[3] + 0.01


def test_confidence_intervals_do_not_depend_on_partitioning(
    spark, awkward_dir, configure
):
    baseline = row_multiset(score_confidence_interval(spark, awkward_dir))
    configure("spark.sql.shuffle.partitions", 11)
    assert row_multiset(score_confidence_interval(spark, awkward_dir)) == baseline


@pytest.mark.parametrize("mids", [["m"], ["m", "n", "n"]])
def test_strict_alignment_rejects_missing_or_duplicate_predictions(spark, mids):
    posts = unlabeled(spark, ("u", "m"), ("u", "n"))
    forecasts_df = forecasts(spark, *[("x", "u", mid, (1, 2, 3)) for mid in mids])
    with pytest.raises(MisalignedForecastsError, match="u/n"):
        check_alignment(posts, forecasts_df, strict=True)
    with pytest.raises(PySparkException, match="u/n"):
        align_predictions(posts, forecasts_df).collect()


def test_strict_alignment_allows_duplicate_posts_and_extra_predictions(spark):
    posts = unlabeled(spark, ("u", "m"), ("u", "m"))
    forecasts_df = forecasts(
        spark, ("x", "u", "m", (1, 2, 3)), ("x", "u", "spare", (0, 0, 0))
    )
    problems = row_multiset(
        check_alignment(posts, forecasts_df, strict=True), "problem"
    )
    assert set(problems) == {("repeated_post",), ("unexpected",)}
    assert row_multiset(
        align_predictions(posts, forecasts_df), "mid", *PREDICTIONS
    ) == {("m", 1, 2, 3): 2}


def test_pair_blend_reports_unmatched_posts(spark, tmp_path):
    forecast_keys = [
        ("x", "both"),
        ("y", "both"),
        ("x", "left"),
        ("y", "right"),
        ("z", "left"),
    ]
    forecasts_df = forecasts(
        spark, *[(name, "u", mid, (1, 1, 1)) for name, mid in forecast_keys]
    )
    assert list(
        row_multiset(blend_forecaster_pair(forecasts_df, "x", "y", str(tmp_path)))
    ) == [("u", "both", 1, 1, 1)]
    unmatched_df = spark.read.parquet(
        VersionedFolder(spark, str(tmp_path)).current().path
    )
    assert set(row_multiset(unmatched_df)) == {("u", "left", "x"), ("u", "right", "y")}


def test_forecaster_without_matched_posts_can_win_zero_score_tie(spark):
    validation = labeled(spark, ("u", "m", "2015-07-01", (0, 0, 0)))
    forecasts_df = forecasts(
        spark, ("x", "u", "m", (9, 9, 9)), ("y", "u", "new", (1, 1, 1))
    )
    assert select_best_forecaster(validation, forecasts_df) == "y"
    with pytest.raises(EmptyFoldError):
        select_best_forecaster(labeled(spark), forecasts_df)


def test_export_overwrites_previous_output(spark, tmp_path):
    validation = labeled(spark, ("u", "m", "2015-07-01", (0, 0, 0)))
    forecasts_df = forecasts(
        spark, ("x", "u", "m", (0, 0, 0)), ("x", "u", "new", (3, 2, 1))
    )
    for posts in [[("u", "old")], [("u", "new"), (None, None)]]:
        export_best_predictions(
            validation,
            unlabeled(spark, *posts),
            forecasts_df,
            str(tmp_path),
            single_file=True,
        )
    lines = read_result_lines(tmp_path / "result")
    assert sorted(lines) == ["\t\t0,0,0", "u\tnew\t3,2,1"]
