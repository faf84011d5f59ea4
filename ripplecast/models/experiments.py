"""Experiments that train and compare multiple models on a time-based split.

Author features are always computed from the fit fold, so validation labels never leak into a
model. A training post's features do include its own counts; :func:`compare_training_histories`
measures the effect of this target leakage.
"""

from collections.abc import Mapping, Sequence
from itertools import product
from statistics import fmean

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, desc, row_number

from ripplecast.functions.metric import DEFAULT_METRIC, Metric
from ripplecast.models.linear import (
    LinearModel,
    post_loss,
    score_with_models,
    with_predictions,
)
from ripplecast.models.newton import fit_numeric_models
from ripplecast.models.sgd import SgdSettings, fit_text_models
from ripplecast.operators.features import (
    finalize_features,
    feature_table,
    with_post_features,
)
from ripplecast.operators.folds import Folds
from ripplecast.operators.profiles import author_profiles, point_in_time_profiles
from ripplecast.schema import (
    AUTHOR_FEATURES,
    CALENDAR_FEATURES,
    NUMERIC_FEATURES,
    TARGETS,
    TEXT_FEATURES,
)
from ripplecast.skew import LookupTable, ensure_min_parallelism
from ripplecast.storage import create_local_df

ABLATIONS = {
    "all": NUMERIC_FEATURES,
    "no_calendar": TEXT_FEATURES + AUTHOR_FEATURES,
    "no_text": CALENDAR_FEATURES + AUTHOR_FEATURES,
    "no_author": CALENDAR_FEATURES + TEXT_FEATURES,
    "intercept_only": [],
}


def search_text_settings(
    folds: Folds,
    penalties: Sequence[float] = (0.0001, 0.0005, 0.005),
    step_sizes: Sequence[float] = (0.15, 0.3),
    seeds: Sequence[int] = (42, 45),
    metric: Metric = DEFAULT_METRIC,
) -> DataFrame:
    """Run a grid search over text model hyperparameters and return one row per combination.

    ``is_best`` marks the highest validation score, with ties broken by lower validation loss.
    Losses and objectives are averaged over the three targets.
    """
    profiles = LookupTable(author_profiles(folds.fit))
    param_grid = [
        SgdSettings(*values) for values in product(penalties, step_sizes, seeds)
    ]
    fits = fit_text_models(folds.fit, profiles, param_grid)
    summaries = [
        (
            i,
            params.penalty,
            params.step_size,
            params.seed,
            max(fit.epochs),
            fmean(fit.objectives),
        )
        for i, (params, fit) in enumerate(zip(param_grid, fits))
    ]
    training_metrics_df = create_local_df(
        folds.fit.sparkSession,
        summaries,
        "model_no int, penalty double, step_size double, seed int, epochs int, objective double",
    )
    validation_metrics_df = _evaluate_models(
        folds, profiles, [fit.model for fit in fits], metric
    )
    rank_window = Window.orderBy(
        desc("indicator_precision"), "validation_loss", "model_no"
    )
    return (
        training_metrics_df.join(validation_metrics_df, "model_no")
        .withColumn("is_best", row_number().over(rank_window) == 1)
        .drop("model_no")
    )


def fit_numeric_weights(train_df: DataFrame) -> DataFrame:
    """Fit a numeric model and return the intercept and unscaled feature weights for each target."""
    (fit,) = fit_numeric_models(feature_table(train_df, author_profiles(train_df)))
    rows = [
        (target, feature, weight, objective, fit.rows)
        for target, weights, objective in zip(
            TARGETS, fit.model.weights, fit.objectives
        )
        for feature, weight in zip(["intercept", *NUMERIC_FEATURES], weights.tolist())
    ]
    schema = "target_name string, feature string, weight double, objective double, fit_rows bigint"
    return create_local_df(train_df.sparkSession, rows, schema)


def ablate_features(
    folds: Folds, variants: Mapping[str, Sequence[str]] = ABLATIONS
) -> DataFrame:
    """Return the converged objective and validation loss for each named feature set and target."""
    profiles = LookupTable(author_profiles(folds.fit))
    fits = fit_numeric_models(
        feature_table(folds.fit, profiles), list(variants.values())
    )
    validation_df = feature_table(folds.validation, profiles)
    scored_df = score_with_models(validation_df, [fit.model for fit in fits])
    mean_losses = [avg(post_loss(target)).alias(target) for target in TARGETS]
    losses = sorted(scored_df.groupBy("model_no").agg(*mean_losses).collect())
    rows = [
        (variant, target, len(feature_names), objective, loss[target])
        for (variant, feature_names), fit, loss in zip(variants.items(), fits, losses)
        for target, objective in zip(TARGETS, fit.objectives)
    ]
    schema = "variant string, target_name string, features int, objective double, validation_loss double"
    return create_local_df(folds.fit.sparkSession, rows, schema)


def compare_training_histories(
    folds: Folds, metric: Metric = DEFAULT_METRIC
) -> DataFrame:
    """Train numeric models on two kinds of author ``history`` and validate both on the same data.

    With ``whole_fold``, a training post's profile includes its own counts. This target leakage
    makes the model rely too heavily on the profiles of infrequent authors. With ``point_in_time``,
    the profile uses only data available as of the post's date. Losses and objectives are averaged
    over the three targets.
    """
    profiles = LookupTable(author_profiles(folds.fit))
    point_in_time_df = ensure_min_parallelism(point_in_time_profiles(folds.fit))
    tables = {
        "whole_fold": feature_table(folds.fit, profiles),
        "point_in_time": finalize_features(with_post_features(point_in_time_df)),
    }
    fits = [fit_numeric_models(table)[0] for table in tables.values()]
    training_metrics_df = create_local_df(
        folds.fit.sparkSession,
        [
            (i, name, fmean(fit.objectives))
            for i, (name, fit) in enumerate(zip(tables, fits))
        ],
        "model_no int, history string, objective double",
    )
    validation_metrics_df = _evaluate_models(
        folds, profiles, [fit.model for fit in fits], metric
    )
    return training_metrics_df.join(validation_metrics_df, "model_no").drop("model_no")


def _evaluate_models(
    folds: Folds, profiles: LookupTable, models: Sequence[LinearModel], metric: Metric
) -> DataFrame:
    """Compute the mean validation loss and metric score for each ``model_no`` in a single pass."""
    scored_df = score_with_models(feature_table(folds.validation, profiles), models)
    passed_weight = F.sum(metric.weight() * metric.passes().cast("int"))
    return (
        with_predictions(scored_df)
        .groupBy("model_no")
        .agg(
            avg(sum(map(post_loss, TARGETS)) / len(TARGETS)).alias("validation_loss"),
            (passed_weight / F.sum(metric.weight())).alias("indicator_precision"),
        )
    )
