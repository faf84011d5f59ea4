"""Forecast job: evaluate candidate models on a holdout set, then predict with the best one.

A run writes ``result/`` and ``validation_report.json`` to its output directory. A rerun replaces
both on completion, and the report is only ever present alongside the result it describes.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import array, col, lit

from ripplecast.functions.calendar import TimestampLike
from ripplecast.functions.counts import MAX_INT, blend_prediction
from ripplecast.functions.metric import DEFAULT_METRIC, Metric
from ripplecast.models.predictor import train_text_predictor
from ripplecast.models.sgd import SgdSettings
from ripplecast.operators.blending import BLEND_WEIGHT
from ripplecast.operators.folds import Folds, split_by_time, union_folds
from ripplecast.operators.predictors import (
    DEFAULT_RULE,
    HISTORY_CANDIDATES,
    QuantileRule,
    rename_for_candidate,
    candidate_columns,
    build_history_candidates,
    predict_by_author,
    quantile_predictions,
)
from ripplecast.operators.scoring import PRECISION_COLUMNS, score_candidates
from ripplecast.schema import COUNTS, POST_KEY, PREDICTIONS
from ripplecast.skew import LookupTable
from ripplecast.sources.ingest import load_labeled_files, load_unlabeled_files
from ripplecast.sources.lines import WHOLE_FILE
from ripplecast.sources.outputs import replace_outputs
from ripplecast.sources.positions import find_head, position_columns
from ripplecast.sources.reports import write_report
from ripplecast.sources.results import RESULT_FOLDER, write_results
from ripplecast.storage import Storage, stage

REPORT_FILE = "validation_report.json"

Scores = dict[str, Row]


@dataclass(frozen=True)
class RunOptions:
    """Forecast configuration. Row limits keep the first posts in file order, before the split.

    Predictions that reach the int maximum are counted in the report, or fail the run if ``strict``.
    """

    text_model: bool = False
    training: SgdSettings = SgdSettings()
    strict: bool = False
    blend_weight: float = BLEND_WEIGHT
    max_labeled_rows: int | None = None
    max_unlabeled_rows: int | None = None
    single_file: bool = False
    rule: QuantileRule = DEFAULT_RULE
    metric: Metric = DEFAULT_METRIC


@dataclass(frozen=True)
class ForecastRun:
    """Outputs of a completed forecast run.

    ``predictions`` holds the result rows. ``posts`` is for diagnostics: it holds the validation and
    unlabeled posts, tagged by ``fold``, with the best history model's predictions in ``base_*``
    and, if it was trained, the text model's in ``text_*``.
    """

    predictions: DataFrame
    posts: DataFrame
    report: dict[str, Any]
    report_path: str


def run_forecast(
    labeled: DataFrame,
    unlabeled: DataFrame,
    output_dir: str,
    cutoff: TimestampLike,
    options: RunOptions = RunOptions(),
) -> ForecastRun:
    """Forecast from loaded posts. Fails if ``cutoff`` leaves the fit or validation fold empty."""
    if not options.text_model:
        labeled = labeled.drop("content")
        unlabeled = unlabeled.drop("content")
    folds = split_by_time(_limit_posts(labeled, options.max_labeled_rows), cutoff)
    unlabeled = _limit_posts(unlabeled, options.max_unlabeled_rows)
    order = position_columns(unlabeled)

    scores, posts = _predict_from_history(folds, unlabeled, options)
    if options.text_model:
        posts = _blend_with_text_model(folds, posts, order, options)
        scores |= _score(posts.filter("fold = 'validation'"), ["blend"], options.metric)
    best_model = _select_best_model(scores)
    final_cols = map(
        col, candidate_columns("blend" if best_model == "blend" else "base")
    )
    posts = posts.withColumns(
        {"model": lit(best_model), **dict(zip(PREDICTIONS, final_cols))}
    )
    predictions = posts.filter("fold = 'unlabeled'").select(
        *order, *POST_KEY, "model", *PREDICTIONS
    )

    with replace_outputs(
        labeled.sparkSession, output_dir, [RESULT_FOLDER, REPORT_FILE]
    ) as staging_dir:
        write_stats = write_results(
            predictions, f"{staging_dir}/{RESULT_FOLDER}", order, options.single_file
        )
        if options.strict and write_stats.capped:
            raise OverflowError(
                f"{write_stats.capped} predictions reach the limit of {MAX_INT}"
            )
        report = {
            "train_rows": folds.fit_rows,
            "validation_rows": folds.validation_rows,
            "predict_rows": write_stats.lines,
            "capped_predictions": write_stats.capped,
            "validation_start": str(cutoff),
            "submission_path": f"{output_dir}/{RESULT_FOLDER}",
            **_summarize_scores(scores),
            "notes": _build_report_notes(options),
        }
        write_report(labeled.sparkSession, f"{staging_dir}/{REPORT_FILE}", report)
    return ForecastRun(predictions, posts, report, f"{output_dir}/{REPORT_FILE}")


def run_forecast_from_files(
    spark: SparkSession,
    labeled_path: str,
    unlabeled_path: str,
    output_dir: str,
    cutoff: TimestampLike,
    options: RunOptions = RunOptions(),
    *,
    strict: bool = False,
    quoted: bool = False,
    whole_file: str = WHOLE_FILE,
    time_formats: Sequence[str] = (),
) -> ForecastRun:
    """Load the input files and run the forecast, preserving the order of the unlabeled lines.

    ``labeled_path`` points to a file or its shards, or to delivery directories containing
    ``whole_file`` or its shards. Loaded posts and quarantined lines are written under ``labeled/``
    and ``unlabeled/`` in the output directory. With ``strict``, a rejected line or a capped
    prediction fails the run. With ``quoted``, quoted fields may contain tabs and line breaks.
    Loading stops early once a row limit is reached.
    """
    strict = strict or options.strict
    read_options = {"strict": strict, "quoted": quoted, "time_formats": time_formats}
    labeled = load_labeled_files(
        spark,
        labeled_path,
        f"{output_dir}/labeled",
        max_posts=options.max_labeled_rows,
        whole_file=whole_file,
        **read_options,
    )
    unlabeled = load_unlabeled_files(
        spark,
        unlabeled_path,
        f"{output_dir}/unlabeled",
        max_posts=options.max_unlabeled_rows,
        **read_options,
    )
    options_without_limits = replace(
        options, strict=strict, max_labeled_rows=None, max_unlabeled_rows=None
    )
    return run_forecast(
        labeled.posts, unlabeled.posts, output_dir, cutoff, options_without_limits
    )


def validate_with_text_model(
    folds: Folds, options: RunOptions = RunOptions()
) -> DataFrame:
    """Return validation posts with ``base_*``, ``text_*`` and ``blend_*``; write no run outputs."""
    scores, author_lookup = _validate_history(folds, options)
    posts = predict_by_author(union_folds(validation=folds.validation), author_lookup)
    return _blend_with_text_model(
        folds,
        _select_base_predictions(posts, _select_best_model(scores), author_lookup),
        [],
        options,
    )


def compare_predictions(previous: ForecastRun, current: ForecastRun) -> DataFrame:
    """Join the predictions of ``current`` to those of an earlier run on the same posts.

    The join key is the author, so neither run may use the text model, which predicts per post.
    """
    if "blend" in (previous.report["selected_model"], current.report["selected_model"]):
        raise ValueError("Predictions of the text model cannot be compared by author")
    by_author = previous.predictions.select("uid", *PREDICTIONS).distinct()
    previous_cols = candidate_columns("previous")
    return predict_by_author(
        current.predictions, rename_for_candidate(by_author, "previous")
    ).select(
        *POST_KEY,
        lit(previous.report["selected_model"]).alias("previous_model"),
        *previous_cols,
        "model",
        *PREDICTIONS,
        (array(*previous_cols) != array(*PREDICTIONS)).alias("is_changed"),
    )


def read_latest_report(spark: SparkSession, output_dir: str) -> dict[str, Any]:
    """Read the report of the last completed run."""
    return json.loads(
        Storage(spark, output_dir).read_text(f"{output_dir}/{REPORT_FILE}")
    )


def _limit_posts(posts: DataFrame, limit: int | None) -> DataFrame:
    return posts if limit is None else posts.filter(find_head(posts, limit).within)


def _score(validation: DataFrame, candidates: list[str], metric: Metric) -> Scores:
    rows = score_candidates(validation, candidates, metric=metric).collect()
    return {
        row.model: row
        for row in sorted(rows, key=lambda row: candidates.index(row.model))
    }


def _select_best_model(scores: Scores) -> str:
    """Return the candidate with the highest ``passed_weight``; ties go to the last evaluated."""
    return max(reversed(scores), key=lambda name: scores[name].passed_weight)


def _validate_history(folds: Folds, options: RunOptions) -> tuple[Scores, LookupTable]:
    author_lookup = LookupTable(
        build_history_candidates(folds.fit, options.rule, folds.fit_end)
    )
    actuals_df = folds.validation.select("uid", *COUNTS)
    return (
        _score(
            predict_by_author(actuals_df, author_lookup),
            HISTORY_CANDIDATES,
            options.metric,
        ),
        author_lookup,
    )


def _select_base_predictions(
    posts: DataFrame, best_model: str, author_lookup: LookupTable
) -> DataFrame:
    column_mapping = dict(zip(candidate_columns(best_model), candidate_columns("base")))
    return posts.withColumnsRenamed(column_mapping).drop(
        *author_lookup.table.drop("uid").columns
    )


def _predict_from_history(
    folds: Folds, unlabeled: DataFrame, options: RunOptions
) -> tuple[Scores, DataFrame]:
    """Score the history models and add the best one's predictions to both sets as ``base_*``."""
    scores, author_lookup = _validate_history(folds, options)
    best_model = _select_best_model(scores)
    final_lookup = author_lookup
    if best_model == "quantile":
        # The quantile model relies on recency, so refit it with its window at the end of the full
        # history. The mean model is used as validated.
        refitted_df = quantile_predictions(
            folds.history, options.rule, folds.history_end
        )
        final_lookup = LookupTable(
            rename_for_candidate(refitted_df.select("uid", *PREDICTIONS), best_model)
        )
    posts = union_folds(
        validation=predict_by_author(folds.validation, author_lookup),
        unlabeled=predict_by_author(unlabeled, final_lookup),
    )
    return scores, _select_base_predictions(posts, best_model, author_lookup)


def _blend_with_text_model(
    folds: Folds, posts: DataFrame, order: list[str], options: RunOptions
) -> DataFrame:
    """Add ``text_*`` and ``blend_*``. The result is materialized so each text is hashed once."""
    predictor = train_text_predictor(folds, options.training)
    base_cols, text_cols, blend_cols = map(candidate_columns, ["base", "text", "blend"])
    blend_exprs = [
        blend_prediction(col(base_col), col(text_col), options.blend_weight).alias(
            blend_col
        )
        for base_col, text_col, blend_col in zip(base_cols, text_cols, blend_cols)
    ]
    predicted_df = rename_for_candidate(predictor.predict(posts), "text")
    return stage(
        predicted_df.select(
            "fold", *order, *POST_KEY, *COUNTS, *base_cols, *text_cols, *blend_exprs
        )
    )


def _summarize_scores(scores: Scores) -> dict[str, Any]:
    best_model = _select_best_model(scores)
    best_scores = scores[best_model]
    return {
        "selected_model": best_model,
        "indicator_precision": best_scores.indicator_precision,
        "indicator_passed_posts": best_scores.passed_posts,
        "math_sign_precision": best_scores.math_sign_precision,
        "math_sign_passed_posts": best_scores.passed_posts,
        "candidate_metrics": {
            name: {score: row[score] for score in PRECISION_COLUMNS}
            for name, row in scores.items()
        },
    }


def _build_report_notes(options: RunOptions) -> list[str]:
    rule, metric = options.rule, options.metric
    notes = [
        f"A post passes with a precision above {metric.threshold} and weighs its true total, "
        f"capped at {metric.weight_cap}, plus 1.",
        "'mean' is the author's mean over the fit fold.",
        f"'quantile' is the author's {rule.level} quantile of the last {rule.recent_days} days "
        f"times {list(rule.scales)}; if it wins it is recomputed over both folds.",
        "The winner is chosen and scored on the same fold, so its score is a little optimistic.",
    ]
    if options.text_model:
        notes.append(
            f"'blend' gives the text model (seed {options.training.seed}) a weight of "
            f"{options.blend_weight} beside the history winner, and wins unless it scores worse."
        )
    return notes
