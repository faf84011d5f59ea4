"""Grid searches for the recent-quantile predictor. Each grid is scored in a single pass."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    posexplode,
    row_number,
)

from ripplecast.functions.counts import clip_round, scale_prediction
from ripplecast.functions.metric import DEFAULT_METRIC, Metric
from ripplecast.operators import histograms as H
from ripplecast.operators.folds import Folds, is_recent, filter_recent_posts
from ripplecast.operators.predictors import (
    DEFAULT_RULE,
    QuantileRule,
    predict_by_author,
    quantile_predictions,
)
from ripplecast.operators.scoring import score
from ripplecast.schema import COUNTS, PREDICTIONS, TARGETS, per_target
from ripplecast.skew import LookupTable, task_count


def search_quantile_windows(
    folds: Folds,
    percentiles: Sequence[int] = (40, 50, 58, 65, 75),
    lookback_days: Sequence[int] = (7, 14, 30, 60, 90),
    scales: Sequence[float] = DEFAULT_RULE.scales,
    metric: Metric = DEFAULT_METRIC,
) -> DataFrame:
    """Rank every combination of quantile level and lookback window by validation score."""
    param_cols = ["quantile_pct", "recent_days"]
    exploded_days = explode(lit(list(lookback_days)))
    recent_posts = (
        filter_recent_posts(folds.fit, max(lookback_days), folds.fit_end)
        .filter("uid IS NOT NULL")
        .withColumn("recent_days", exploded_days)
        .filter(is_recent(col("recent_days"), folds.fit_end))
    )
    keys = ["uid", "recent_days"]
    quantile_aggs = [
        array(
            *[H.quantile(count_col, percentile / 100) for percentile in percentiles]
        ).alias(f"{name}_levels")
        for name, count_col in zip(TARGETS, COUNTS)
    ]
    ranked = H.ranked_histogram(recent_posts, keys, COUNTS)
    quantiles = LookupTable(ranked.groupBy(*keys).agg(*quantile_aggs), keys)

    actuals = folds.validation.groupBy("uid", *COUNTS).agg(count("*").alias("copies"))
    prediction_exprs = {
        f"{name}_pred": scale_prediction(
            clip_round(expr(f"{name}_levels[level]")), factor
        )
        for name, factor in zip(TARGETS, scales)
    }
    trials = (
        quantiles.attach(actuals.withColumn("recent_days", exploded_days))
        .select("*", posexplode(lit(list(percentiles))).alias("level", "quantile_pct"))
        .withColumns(prediction_exprs)
    )
    return _rank_settings(trials, param_cols, metric)


def search_scale_factors(
    folds: Folds,
    scale_percents: Sequence[int] = range(70, 131, 10),
    rule: QuantileRule = DEFAULT_RULE,
    metric: Metric = DEFAULT_METRIC,
) -> DataFrame:
    """Rank every combination of the three scale factors by validation score.

    Posts with the same base predictions and actual counts are pre-aggregated before exploding the
    grid, so most of the work does not grow with the number of posts.
    """
    base_cols = per_target("{}_base")
    param_cols = per_target("{}_pct")
    author_predictions = quantile_predictions(folds.fit, rule, folds.fit_end).select(
        "uid", *base_cols
    )
    trials = (
        predict_by_author(folds.validation.select("uid", *COUNTS), author_predictions)
        .groupBy(*base_cols, *COUNTS)
        .agg(count("*").alias("copies"))
        .repartition(task_count(folds.fit.sparkSession))
    )
    for percent_col, base_col, pred_col in zip(param_cols, base_cols, PREDICTIONS):
        trials = trials.withColumn(
            percent_col, explode(lit(list(scale_percents)))
        ).withColumn(
            pred_col, scale_prediction(col(base_col), expr(f"{percent_col} / 100D"))
        )
    return _rank_settings(trials, param_cols, metric)


def _rank_settings(
    trials: DataFrame, param_cols: Sequence[str], metric: Metric
) -> DataFrame:
    """Rank parameter combinations by score descending, then by parameter values ascending."""
    rank = row_number().over(Window.orderBy(desc("passed_weight"), *param_cols))
    scores = score(trials, param_cols, metric, "copies")
    return scores.select(
        *param_cols, "passed_posts", "indicator_precision", rank.alias("place")
    )
