"""Tests for model training: held-out accuracy, convergence, determinism and data leakage."""

from collections import Counter, defaultdict
from datetime import datetime
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import array, expr

from ripplecast.models.blocks import FAN_IN, TrainingBlocks
from ripplecast.models.experiments import ABLATIONS, compare_training_histories
from ripplecast.models.linear import SCORE_COLUMNS, LinearModel
from ripplecast.models.newton import NotConvergedError, fit_numeric_models
from ripplecast.models.predictor import train_text_predictor
from ripplecast.models.scales import measure_scales
from ripplecast.operators.features import feature_table
from ripplecast.operators.folds import (
    EmptyFoldError,
    both_folds,
    fit_fold,
    split_by_time,
)
from ripplecast.operators.predictors import candidate_columns
from ripplecast.operators.profiles import author_profiles
from ripplecast.plans import models, runs
from ripplecast.schema import COUNTS, NUMERIC_FEATURES, POST_KEY, PREDICTIONS, TARGETS
from ripplecast.sources.tables import TABLE_SCHEMAS, read_table
from ripplecast.storage import create_local_df
from tests import brute_force
from tests.awkward import INT32_MAX
from tests.rows import row_multiset, collect_dicts, labeled

PENALTY = 0.0005


def _huber(residuals):
    return np.where(
        abs(residuals) <= 0.1, residuals**2 / 2, 0.1 * abs(residuals) - 0.005
    )


def _weights(pdf):
    return np.minimum(pdf[COUNTS].to_numpy(float).sum(axis=1), 100) + 1


def _mean_loss(pdf, target, scores, loss_fn=_huber):
    labels = np.log1p(pdf[f"{target}_count"].to_numpy(float))
    return np.mean(_weights(pdf) * loss_fn(scores - labels))


def _best_constant_loss(pdf, target, loss_fn=_huber):
    return min(
        _mean_loss(pdf, target, score, loss_fn) for score in np.arange(0, 8, 0.02)
    )


def _objective(pdf, target, feature_cols, weights):
    scores = weights[0] + pdf[feature_cols].to_numpy(float) @ weights[1:]
    return _mean_loss(pdf, target, scores) + PENALTY / 2 * weights[1:] @ weights[1:]


def _reference_min_objective(pdf, target, feature_cols):
    """Return the minimum objective from full-matrix IRLS, iterated well past convergence."""
    matrix = np.column_stack([np.ones(len(pdf)), pdf[feature_cols].to_numpy(float)])
    scales = np.maximum(abs(matrix).max(axis=0), 1)
    labels = np.log1p(pdf[f"{target}_count"].to_numpy(float))
    weights = np.zeros(len(scales))
    ridge = np.sqrt(PENALTY * len(pdf)) * np.eye(len(scales))[1:]
    sample_weights = _weights(pdf)
    for _ in range(150):
        sqrt_w = np.sqrt(
            sample_weights * 0.1 / np.maximum(abs(matrix @ weights - labels), 0.1)
        )
        system = np.vstack([matrix * sqrt_w[:, None], ridge]) / scales
        weights = (
            np.linalg.lstsq(system, np.pad(labels * sqrt_w, (0, len(ridge))))[0]
            / scales
        )
    return _objective(pdf, target, feature_cols, weights)


def _build_features(posts):
    return feature_table(both_folds(posts), author_profiles(fit_fold(posts)))


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def fit_rows(spark, data_dir):
    return (
        _build_features(read_table(spark, data_dir, "labeled_posts"))
        .where("fold = 'fit'")
        .toPandas()
    )


@pytest.mark.parametrize(
    ("scale", "folds"),
    [("sf0.001", ["fit"]), ("sf0.01", ["fit"]), ("sf0.1", ["fit", "validation"])],
)
def test_huber_regressors_outperform_constant_baseline(
    spark, tables_root, scale, folds
):
    scored = (
        models.fit_huber_regressors(spark, f"{tables_root}/{scale}")
        .toArrow()
        .to_pandas()
    )
    assert np.isfinite(scored[SCORE_COLUMNS]).all(axis=None)
    for fold_pdf in (scored[scored.fold == fold] for fold in folds):
        for target in TARGETS:
            loss = _mean_loss(fold_pdf, target, fold_pdf[f"{target}_score"].to_numpy())
            assert loss <= 0.8 * _best_constant_loss(fold_pdf, target)


def test_text_model_outperforms_constant_baseline_on_validation_fold(
    spark, tables_root
):
    predicted = (
        models.predict_text_model(spark, f"{tables_root}/sf0.1").toArrow().to_pandas()
    )
    assert all(predicted[name].between(0, 50_000).all() for name in PREDICTIONS)
    assert predicted[predicted.fold == "unlabeled"][COUNTS].isna().all(axis=None)
    val_pdf = predicted[predicted.fold == "validation"]
    for target in TARGETS:
        error = _mean_loss(
            val_pdf, target, np.log1p(val_pdf[f"{target}_pred"].to_numpy()), abs
        )
        assert error <= 0.8 * _best_constant_loss(val_pdf, target, abs)


def test_converged_objective_is_within_one_percent_of_minimum(
    spark, data_dir, fit_rows
):
    result = models.fit_huber_to_convergence(spark, data_dir).toPandas()
    assert len(result) == 93 and set(result.fit_rows) == {len(fit_rows)}
    for target, group in result.groupby("target_name"):
        weights = (
            group.set_index("feature")
            .weight[["intercept", *NUMERIC_FEATURES]]
            .to_numpy()
        )
        objective = _objective(fit_rows, target, NUMERIC_FEATURES, weights)
        assert group.objective.to_numpy() == pytest.approx(objective, rel=1e-6)
        assert objective <= 1.01 * _reference_min_objective(
            fit_rows, target, NUMERIC_FEATURES
        )


def test_ablation_objectives_are_within_one_percent_of_minimum(
    spark, data_dir, fit_rows
):
    rows = models.feature_group_ablation(spark, data_dir).collect()
    sizes = {
        "all": 30,
        "no_calendar": 25,
        "no_text": 18,
        "no_author": 17,
        "intercept_only": 0,
    }
    assert Counter((row.variant, row.features) for row in rows) == dict.fromkeys(
        sizes.items(), 3
    )
    for row in rows:
        min_objective = _reference_min_objective(
            fit_rows, row.target_name, ABLATIONS[row.variant]
        )
        assert row.objective == pytest.approx(min_objective, rel=0.01)
        assert 0 <= row.validation_loss < np.inf


def test_solver_converges_with_outlier_counts(spark, sample_dir):
    outlier_exprs = {
        name: expr(f"if(pmod(hash(mid), 700) <= {i // 2}, {INT32_MAX}, {name})")
        for i, name in enumerate(COUNTS)
    }
    posts = read_table(spark, sample_dir, "labeled_posts").withColumns(outlier_exprs)
    features = _build_features(fit_fold(posts))
    (fit,), pdf = fit_numeric_models(features), features.toPandas()
    for target, objective in zip(TARGETS, fit.objectives):
        assert objective <= 1.003 * _reference_min_objective(
            pdf, target, NUMERIC_FEATURES
        )


def test_solver_raises_on_non_convergence_or_empty_fold(spark, awkward_posts):
    with pytest.raises(NotConvergedError):
        fit_numeric_models(_build_features(awkward_posts), max_passes=1)
    with pytest.raises(EmptyFoldError):
        fit_numeric_models(_build_features(labeled(spark)))


def test_tree_aggregation_matches_single_partition_result(awkward_posts):
    features = _build_features(awkward_posts)
    results = []
    for num_partitions in (1, FAN_IN + 3):
        with TrainingBlocks(features.repartition(num_partitions), 64, "mix") as blocks:
            row_count, r_factor, text_curvature = measure_scales(blocks)
            results.append([row_count, r_factor.T @ r_factor, text_curvature])
    for single_partition, multi_partition in zip(*results):
        assert np.allclose(single_partition, multi_partition, rtol=1e-9)


def _make_history(spark, samples):
    """Build one author's posts from ``(content, count)`` pairs, repeated in each fold."""
    rows = [
        ("a", f"m{i}", datetime(2015, month, 1), count, count, count, content)
        for i, (content, count) in enumerate(samples)
        for month in (6, 7)
    ]
    return create_local_df(spark, rows, TABLE_SCHEMAS["labeled_posts"])


def test_model_learns_text_only_signal(spark):
    posts = _make_history(
        spark, Random(1).choices([("抽奖送礼", 20), ("天气不错", 5)], k=2000)
    )
    predicted = train_text_predictor(split_by_time(posts)).predict(posts)
    assert set(row_multiset(predicted, "like_count", "like_pred")) == {(20, 20), (5, 5)}


def test_high_engagement_posts_have_higher_sample_weight(spark):
    posts = _make_history(spark, [("", 0)] * 900 + [("", 30)] * 100)
    predicted = train_text_predictor(split_by_time(posts)).predict(posts)
    assert 25 <= predicted.first().like_pred <= 30


def test_model_is_independent_of_validation_labels_and_partitioning(
    spark, awkward_posts
):
    masked_counts = {
        name: expr(f"if(post_time < '2015-07-01', {name}, 77)") for name in COUNTS
    }
    baseline, perturbed = (
        train_text_predictor(split_by_time(posts))
        for posts in (
            awkward_posts,
            awkward_posts.withColumns(masked_counts).repartition(3),
        )
    )
    assert np.array_equal(baseline.model.weights, perturbed.model.weights)

    scores = defaultdict(set)
    for row in baseline.predict(awkward_posts).collect():
        scores[row.uid, row.post_time, row.content].add(
            tuple(row[name] for name in SCORE_COLUMNS)
        )
    assert {len(distinct_scores) for distinct_scores in scores.values()} == {1}

    loaded = LinearModel.from_table(baseline.model.to_table(spark))
    assert np.array_equal(loaded.weights, baseline.model.weights)
    assert loaded.gram_hash == baseline.model.gram_hash


def test_broadcast_and_shuffle_joins_produce_same_model(awkward_posts, configure):
    folds = split_by_time(awkward_posts)
    broadcast = train_text_predictor(folds)
    configure("spark.sql.adaptive.autoBroadcastJoinThreshold", -1)
    shuffled = train_text_predictor(folds)
    assert broadcast.profiles.fits_broadcast and not shuffled.profiles.fits_broadcast
    assert np.array_equal(broadcast.model.weights, shuffled.model.weights)


@pytest.mark.parametrize("weights", [[1.0, 2.0], [float("inf")]])
def test_from_table_rejects_duplicate_keys_or_infinite_weights(spark, weights):
    rows = [("like", 0, weight, None) for weight in weights]
    with pytest.raises(ValueError, match="weight table"):
        LinearModel.from_table(
            create_local_df(spark, rows, TABLE_SCHEMAS["model_weights"])
        )


def test_tuning_flags_hyperparameters_with_best_validation_score(spark, tables_root):
    trials = models.tune_text_model(spark, f"{tables_root}/sf0.001").toPandas()
    assert not trials.duplicated(["penalty", "step_size", "seed"]).any()
    assert (trials[["penalty", "step_size", "seed"]].nunique() > 1).all()
    assert list(trials[trials.is_best].indicator_precision) == [
        trials.indicator_precision.max()
    ]
    assert trials.groupby("penalty").objective.mean().is_monotonic_increasing


def test_forecast_run_exports_blend_unless_base_scores_higher(spark, data_dir):
    result = runs.forecast_run_with_text_model(spark, data_dir)
    rows = collect_dicts(result)
    passed_weights = Counter()
    for row in rows:
        base, text = (
            [row[col] for col in candidate_columns(model)] for model in ("base", "text")
        )
        row.update(
            base=base, blend=[round(0.65 * b + 0.35 * t) for b, t in zip(base, text)]
        )
        for name in ("base", "blend") if row["fold"] == "validation" else ():
            passed_weights[name] += brute_force.passed_weight(
                row[name], [brute_force.counts(row)]
            )
    best = "blend" if passed_weights["blend"] >= passed_weights["base"] else "base"

    base_run = runs.forecast_run(spark, data_dir)
    base_preds = row_multiset(
        result.where("fold = 'unlabeled'"), *POST_KEY, *candidate_columns("base")
    )
    assert base_preds == row_multiset(base_run.drop("model"))
    assert {row["model"] for row in rows} == {
        "blend" if best == "blend" else base_run.first().model
    }
    assert all(list(brute_force.predictions(row)) == row[best] for row in rows)


def test_text_blend_weight_scores_match_brute_force(spark, awkward_dir):
    run = runs.forecast_run_with_text_model(spark, awkward_dir).where(
        "fold = 'validation'"
    )
    array_cols = [
        array(*names) for names in (COUNTS, *map(candidate_columns, ["base", "text"]))
    ]
    posts = run.select(*array_cols).collect()

    def score_blend(weight):
        passed_weight = 0
        for labels, base, text in posts:
            blend = [
                round((1 - weight) * left + weight * right)
                for left, right in zip(base, text)
            ]
            passed_weight += brute_force.passed_weight(blend, [labels])
        return passed_weight / sum(brute_force.weight(labels) for labels, _, _ in posts)

    expected = {percent: score_blend(percent / 100) for percent in range(0, 101, 5)}
    rows = runs.tune_text_blend_weight(spark, awkward_dir).collect()
    assert {row.right_pct: row.indicator_precision for row in rows} == expected
    assert [row.right_pct for row in rows if row.is_best] == [
        max(expected, key=expected.get)
    ]


def test_leak_free_training_generalizes_better_on_random_labels(spark):
    rng = Random(2)
    posts = [
        (f"u{author}", None, time, [rng.randrange(40)] * 3)
        for author in range(400)
        for time in ("2015-06-01", "2015-07-01")
    ]
    comparison = compare_training_histories(split_by_time(labeled(spark, *posts)))
    leak_free, leaky = comparison.orderBy("history").collect()
    assert leaky.objective < leak_free.objective
    assert leaky.validation_loss > 1.3 * leak_free.validation_loss
