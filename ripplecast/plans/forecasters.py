"""Queries that score, compare, blend and export the forecasts of other teams."""

from pyspark.sql import DataFrame, SparkSession

from ripplecast.operators import blending, evaluation
from ripplecast.operators.alignment import (
    check_alignment,
    match_forecasts,
    build_forecast_panels,
)
from ripplecast.operators.folds import union_posts, validation_fold
from ripplecast.schema import POST_KEY
from ripplecast.sources.results import format_result_line
from ripplecast.sources.tables import read_table
from ripplecast.storage import new_work_folder


def post_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each forecast against the actual counts, using absolute and signed deviations."""
    return evaluation.post_precisions(match_forecasts(*_read_inputs(spark, data_dir)))


def score_forecasts(
    spark: SparkSession, data_dir: str, sign_mode: str = "indicator"
) -> DataFrame:
    """Score forecasters in both sign modes and rank them by the ``sign_mode`` score."""
    return evaluation.build_leaderboard(
        match_forecasts(*_read_inputs(spark, data_dir)), sign_mode=sign_mode
    )


def score_metric_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score forecasters under 18 metric variants to test the sensitivity of the ranking."""
    return evaluation.score_under_metric_variants(
        match_forecasts(*_read_inputs(spark, data_dir))
    )


def score_by_engagement_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each forecaster's score by actual engagement band."""
    return evaluation.score_by_band(match_forecasts(*_read_inputs(spark, data_dir)))


def score_confidence_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a 95% confidence interval per forecaster to separate score gains from noise."""
    return evaluation.bootstrap_intervals(
        match_forecasts(*_read_inputs(spark, data_dir))
    )


def costliest_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each forecaster's top 100 authors by lost weight, with the error direction."""
    return evaluation.rank_authors_by_lost_weight(
        match_forecasts(*_read_inputs(spark, data_dir))
    )


def forecast_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and actual counts by prediction bin to find targets that need rescaling."""
    return evaluation.compute_calibration(
        match_forecasts(*_read_inputs(spark, data_dir))
    )


def forecaster_head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare forecaster pairs by the weight of posts where one passes and the other fails."""
    return evaluation.compare_forecaster_pairs(
        build_forecast_panels(*_read_inputs(spark, data_dir))
    )


def check_forecast_alignment(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Report keys where forecasts do not join one-to-one with validation and unlabeled posts."""
    labeled, forecasts = _read_inputs(spark, data_dir)
    expected = union_posts(
        validation_fold(labeled), read_table(spark, data_dir, "unlabeled_posts")
    )
    return check_alignment(expected, forecasts, strict)


def blend_forecasts(
    spark: SparkSession, data_dir: str, left: str = "team_a", right: str = "team_b"
) -> DataFrame:
    """Blend two forecasters with 65/35 weights and write out posts covered by only one."""
    forecasts = read_table(spark, data_dir, "outside_forecasts")
    return blending.blend_forecaster_pair(
        forecasts, left, right, new_work_folder(spark, "one-sided")
    )


def tune_blend_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid search the blend weight for each forecaster pair in steps of 5%."""
    return blending.search_pair_weights(
        build_forecast_panels(*_read_inputs(spark, data_dir))
    )


def greedy_forecast_blend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a blend with ten rounds of greedy ensemble selection over all forecasters."""
    return blending.greedy_blend(*_read_inputs(spark, data_dir))


def export_best_forecaster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export unlabeled-post result lines from the forecaster with the best validation score."""
    labeled, forecasts = _read_inputs(spark, data_dir)
    posts = read_table(spark, data_dir, "unlabeled_posts")
    exported = blending.export_best_predictions(
        validation_fold(labeled), posts, forecasts, new_work_folder(spark, "export")
    )
    line = format_result_line().alias("line_text")
    return exported.select(*POST_KEY, "forecaster", "has_forecast", line)


def _read_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return (
        read_table(spark, data_dir, "labeled_posts"),
        read_table(spark, data_dir, "outside_forecasts"),
    )
