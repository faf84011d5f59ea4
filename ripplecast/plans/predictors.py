"""Queries that run, validate, backtest and tune predictors based on author history."""

from pyspark.sql import DataFrame, SparkSession

from ripplecast.operators import backtests, holdout, triplets, tuning
from ripplecast.operators.folds import (
    Folds,
    fit_fold,
    split_by_time,
    union_folds,
    validation_fold,
)
from ripplecast.operators.predictors import (
    mean_predictions,
    predict_by_author,
    quantile_predictions,
)
from ripplecast.operators.scoring import PRECISION_COLUMNS
from ripplecast.schema import POST_KEY, PREDICTIONS, per_target
from ripplecast.sources.tables import read_table

_POST_TALLY_COLUMNS = ["total_posts", "passed_posts"]


def predict_author_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict counts for validation and unlabeled posts from each author's fit-fold means."""
    labeled = read_table(spark, data_dir, "labeled_posts")
    posts = union_folds(
        validation=validation_fold(labeled),
        unlabeled=read_table(spark, data_dir, "unlabeled_posts"),
    )
    predictions = predict_by_author(posts, mean_predictions(fit_fold(labeled)))
    return predictions.select("fold", *POST_KEY, *PREDICTIONS)


def predict_recent_quantile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw and scaled recent author quantiles for validation and unlabeled posts.

    Each fold uses all preceding labeled posts as its history.
    """
    labeled = read_table(spark, data_dir, "labeled_posts")
    unlabeled = read_table(spark, data_dir, "unlabeled_posts")
    fitted = quantile_predictions(fit_fold(labeled))
    refitted = quantile_predictions(labeled)
    return union_folds(
        validation=predict_by_author(validation_fold(labeled), fitted),
        unlabeled=predict_by_author(unlabeled, refitted),
    ).select("fold", *POST_KEY, *per_target("{}_base"), *PREDICTIONS)


def predict_best_triplet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the observed count triplet that scores best on each author's history."""
    return triplets.best_observed_triplets(read_table(spark, data_dir, "labeled_posts"))


def climb_author_triplets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Optimize each author's triplet by hill climbing on the metric, starting from the medians."""
    return triplets.climb_triplets(read_table(spark, data_dir, "labeled_posts"))


def compare_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the author mean and recent quantile predictors on the validation fold."""
    scores = holdout.evaluate_candidates(_load_folds(spark, data_dir))
    return scores.select(
        "model", *_POST_TALLY_COLUMNS, *PRECISION_COLUMNS, "is_selected"
    )


def score_triplet_predictors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare metric-optimized triplets with the mean and quantile predictors on held-out posts."""
    scores = holdout.evaluate_triplet_candidates(_load_folds(spark, data_dir))
    return scores.select(
        "model", *_POST_TALLY_COLUMNS, *PRECISION_COLUMNS, "is_selected"
    )


def score_by_author_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score both predictors by author segment: unseen, lapsed and active."""
    folds = split_by_time(
        read_table(spark, data_dir, "labeled_posts"), allow_empty=True
    )
    scores = holdout.evaluate_by_segment(folds)
    return scores.select(
        "model", "segment", *_POST_TALLY_COLUMNS, "indicator_precision"
    )


def select_candidate_per_author(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best predictor per author rather than globally."""
    return holdout.select_best_model_by_author(_load_folds(spark, data_dir))


def backtest_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeat the holdout comparison at each month start to check that model selection is stable."""
    scores = backtests.monthly_backtest(read_table(spark, data_dir, "labeled_posts"))
    return scores.select(
        "month_start",
        "model",
        *_POST_TALLY_COLUMNS,
        "indicator_precision",
        "is_selected"
    )


def backtest_daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the quantile predictor by day, simulating nightly refreshes from settled counts."""
    scores = backtests.daily_backtest(read_table(spark, data_dir, "labeled_posts"))
    return scores.select(
        "post_date", "total_posts", "cold_posts", "passed_posts", "indicator_precision"
    )


def tune_quantile_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid search five quantile levels and five lookback windows, ranked by validation score."""
    return tuning.search_quantile_windows(_load_folds(spark, data_dir))


def tune_scale_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid search all 343 scale factor combinations from 0.7 to 1.3, ranked by validation score."""
    return tuning.search_scale_factors(_load_folds(spark, data_dir))


def _load_folds(spark: SparkSession, data_dir: str) -> Folds:
    return split_by_time(read_table(spark, data_dir, "labeled_posts"))
