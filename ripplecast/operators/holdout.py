"""Holdout evaluation of the history predictors: overall, by author segment and per author."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from ripplecast.functions.metric import DEFAULT_METRIC, Metric
from ripplecast.operators.folds import Folds
from ripplecast.operators.predictors import (
    DEFAULT_RULE,
    HISTORY_CANDIDATES,
    QuantileRule,
    rename_for_candidate,
    candidate_columns,
    build_history_candidates,
    predict_by_author,
)
from ripplecast.operators.scoring import mark_selected, score_candidates
from ripplecast.operators.triplets import best_observed_triplets, climb_triplets
from ripplecast.schema import COUNTS, PREDICTIONS


def predict_validation_fold(
    folds: Folds, rule: QuantileRule = DEFAULT_RULE
) -> DataFrame:
    """Train both predictors on the fit fold and return validation predictions and actual counts."""
    candidates = build_history_candidates(folds.fit, rule, folds.fit_end)
    return predict_by_author(folds.validation.select("uid", *COUNTS), candidates)


def evaluate_candidates(
    folds: Folds, rule: QuantileRule = DEFAULT_RULE, metric: Metric = DEFAULT_METRIC
) -> DataFrame:
    """Compute totals and scores per ``model`` and flag the best. Ties go to the quantile model."""
    scores = score_candidates(
        predict_validation_fold(folds, rule), HISTORY_CANDIDATES, (), metric
    )
    return mark_selected(scores, HISTORY_CANDIDATES)


def evaluate_triplet_candidates(
    folds: Folds, rule: QuantileRule = DEFAULT_RULE, metric: Metric = DEFAULT_METRIC
) -> DataFrame:
    """Extend :func:`evaluate_candidates` with the two predictors that optimize the metric directly.

    Their in-sample scores are optimistic, so a fair comparison requires the validation fold.
    """
    search_fns = {
        "best_triplet": best_observed_triplets,
        "climbed_triplet": climb_triplets,
    }
    candidates = build_history_candidates(folds.fit, rule, folds.fit_end)
    for name, search_fn in search_fns.items():
        triplets = search_fn(folds.fit, metric).select("uid", *PREDICTIONS)
        candidates = candidates.join(rename_for_candidate(triplets, name), "uid")
    predictions = predict_by_author(folds.validation.select("uid", *COUNTS), candidates)
    model_names = [*HISTORY_CANDIDATES, *search_fns]
    return mark_selected(
        score_candidates(predictions, model_names, (), metric), model_names
    )


def evaluate_by_segment(
    folds: Folds, rule: QuantileRule = DEFAULT_RULE, metric: Metric = DEFAULT_METRIC
) -> DataFrame:
    """Score each ``model`` on active, lapsed and unseen authors, as of the end of the fit fold."""
    segment = expr(
        "CASE WHEN recent_posts > 0 THEN 'active' WHEN posts > 0 THEN 'lapsed' ELSE 'unseen' END"
    )
    predictions = predict_validation_fold(folds, rule).withColumn("segment", segment)
    return score_candidates(predictions, HISTORY_CANDIDATES, ["segment"], metric)


def select_best_model_by_author(
    folds: Folds, rule: QuantileRule = DEFAULT_RULE, metric: Metric = DEFAULT_METRIC
) -> DataFrame:
    """Sum each predictor's passed weight per author and select the ``model`` with the most."""
    weight = metric.weight()
    passed_weight_aggs = [
        F.sum(weight * metric.passes(candidate_columns(name)).cast("int")).alias(
            f"{name}_weight"
        )
        for name in HISTORY_CANDIDATES
    ]
    return (
        predict_validation_fold(folds, rule)
        .filter("uid IS NOT NULL")
        .groupBy("uid")
        .agg(F.sum(weight).alias("total_weight"), *passed_weight_aggs)
        .withColumn(
            "model", expr("if(mean_weight > quantile_weight, 'mean', 'quantile')")
        )
    )
