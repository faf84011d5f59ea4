"""Queries that run the forecast end to end, including writing the result file and report."""

from pyspark.sql import DataFrame, SparkSession

from ripplecast.forecast import (
    ForecastRun,
    RunOptions,
    compare_predictions,
    run_forecast,
    run_forecast_from_files,
    validate_with_text_model,
)
from ripplecast.operators.blending import search_blend_weights
from ripplecast.operators.folds import DEFAULT_CUTOFF, split_by_time
from ripplecast.operators.history import PostHistory
from ripplecast.operators.predictors import HISTORY_CANDIDATES, candidate_columns
from ripplecast.operators.scoring import PRECISION_COLUMNS
from ripplecast.schema import COUNTS, POST_KEY, PREDICTIONS
from ripplecast.sources.ingest import load_labeled_files
from ripplecast.sources.reports import read_report
from ripplecast.sources.tables import read_table, table_path
from ripplecast.storage import new_work_folder

TRIAL_OPTIONS = RunOptions(max_labeled_rows=200_000, max_unlabeled_rows=50_000)
_FOLD_SIZE_COLUMNS = ["train_rows", "validation_rows", "predict_rows"]


def forecast_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict unlabeled posts using the history predictor with the best validation score."""
    return _run_on_tables(spark, data_dir, RunOptions()).predictions


def forecast_run_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the default forecast on raw lines and return predictions with their input positions."""
    return _run_on_lines(spark, data_dir, RunOptions()).predictions


def forecast_run_with_text_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast with a third candidate: the best history predictor blended with the text model."""
    run = _run_on_tables(spark, data_dir, RunOptions(text_model=True))
    blend_input_columns = [*candidate_columns("base"), *candidate_columns("text")]
    return run.posts.select(
        "fold", *POST_KEY, *COUNTS, *blend_input_columns, "model", *PREDICTIONS
    )


def tune_text_blend_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid-search the text model's blend weight against the best history predictor in 5% steps."""
    folds = split_by_time(read_table(spark, data_dir, "labeled_posts"))
    validation = validate_with_text_model(folds)
    return search_blend_weights(validation, *map(candidate_columns, ["base", "text"]))


def refresh_published_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predictions before and after adding deliveries and updated counts to the history.

    The second run overwrites the first run's result file and report.
    """
    output_dir = new_work_folder(spark, "recurring-run")
    labeled = read_table(spark, data_dir, "labeled_posts")
    unlabeled = read_table(spark, data_dir, "unlabeled_posts")
    initial_run = run_forecast(labeled, unlabeled, output_dir, DEFAULT_CUTOFF)

    history = PostHistory(spark, f"{output_dir}/history")
    history.create(labeled)
    deliveries_path = table_path(data_dir, "labeled_lines")
    history.append(
        load_labeled_files(spark, deliveries_path, f"{output_dir}/labeled").posts
    )
    history.merge(read_table(spark, data_dir, "post_feed"))
    refreshed_run = run_forecast(history.read(), unlabeled, output_dir, DEFAULT_CUTOFF)
    return compare_predictions(initial_run, refreshed_run)


def forecast_run_capped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report for a trial run on the first 200,000 labeled and 50,000 unlabeled posts."""
    run = _run_on_lines(spark, data_dir, TRIAL_OPTIONS)
    return read_report(spark, run.report_path).selectExpr(
        *_FOLD_SIZE_COLUMNS,
        "selected_model",
        "indicator_passed_posts AS passed_posts",
        *PRECISION_COLUMNS,
    )


def validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the default run's JSON report flattened into a single row."""
    run = _run_on_tables(spark, data_dir, RunOptions())
    metric_exprs = [
        f"candidate_metrics['{name}'].{metric} AS {name}_{metric.removesuffix('_precision')}"
        for name in HISTORY_CANDIDATES
        for metric in PRECISION_COLUMNS
    ]
    report = read_report(spark, run.report_path).selectExpr("*", *metric_exprs)
    return report.drop(
        "capped_predictions", "submission_path", "candidate_metrics", "notes"
    )


def _run_on_tables(
    spark: SparkSession, data_dir: str, options: RunOptions
) -> ForecastRun:
    tables = [
        read_table(spark, data_dir, name)
        for name in ("labeled_posts", "unlabeled_posts")
    ]
    return run_forecast(*tables, new_work_folder(spark, "run"), DEFAULT_CUTOFF, options)


def _run_on_lines(
    spark: SparkSession, data_dir: str, options: RunOptions
) -> ForecastRun:
    paths = [
        table_path(data_dir, name) for name in ("labeled_lines", "unlabeled_lines")
    ]
    output_dir = new_work_folder(spark, "run")
    return run_forecast_from_files(spark, *paths, output_dir, DEFAULT_CUTOFF, options)
