"""Forecaster evaluation reports: rankings, error analysis and confidence intervals.

``matched`` is always the result of :func:`ripplecast.operators.alignment.match_forecasts`.
Unpartitioned windows only process one row per forecaster.
"""

import math
from collections.abc import Sequence
from dataclasses import replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    expr,
    inline,
    lit,
    percentile,
    row_number,
    shiftrightunsigned,
    struct,
    transform,
    when,
    xxhash64,
)

from ripplecast.functions.counts import (
    double_literal,
    engagement_weight,
    total_interactions,
)
from ripplecast.functions.metric import DEFAULT_METRIC, Metric
from ripplecast.operators import histograms as H
from ripplecast.operators.alignment import explode_source_pairs
from ripplecast.operators.scoring import (
    PRECISION_COLUMNS,
    score,
    tally_predictions,
    tally_verdicts,
    weighted_precision,
    with_scores,
)
from ripplecast.schema import COUNTS, POST_KEY, PREDICTIONS, TARGETS, per_target
from ripplecast.skew import task_count

# Inclusive upper bounds on actual interactions per engagement band. The last band is unbounded.
BAND_LIMITS = (0, 5, 10, 50, 100)


def post_precisions(matched: DataFrame, metric: Metric = DEFAULT_METRIC) -> DataFrame:
    """Return each forecast's signed deviations, absolute and signed precision, and pass flag."""
    deviations = zip(metric.deviations(), per_target("{}_deviation"))
    return matched.select(
        "forecaster",
        *POST_KEY,
        *[deviation.alias(name) for deviation, name in deviations],
        replace(metric, absolute=True).precision().alias("abs_precision"),
        replace(metric, absolute=False).precision().alias("signed_precision"),
        metric.passes().alias("passed"),
        metric.weight().cast("int").alias("post_weight"),
    )


def build_leaderboard(
    matched: DataFrame, metric: Metric = DEFAULT_METRIC, sign_mode: str = "indicator"
) -> DataFrame:
    """Return both scores per forecaster, ranked by ``sign_mode``. Ties share a ``place``."""
    rank_window = Window.orderBy(weighted_precision(sign_mode).desc())
    return score(matched, ["forecaster"], metric).select(
        "forecaster",
        "total_posts",
        "passed_posts",
        "tied_posts",
        *PRECISION_COLUMNS,
        F.rank().over(rank_window).alias("place"),
    )


def score_under_metric_variants(
    matched: DataFrame,
    threshold_percents: Sequence[int] = (70, 80, 90),
    weight_caps: Sequence[int] = (20, 100, 1000),
    metric: Metric = DEFAULT_METRIC,
) -> DataFrame:
    """Score every combination of deviation type, threshold and weight cap in a single pass.

    Caps do not affect verdicts, so they are applied after aggregating by verdict and weight.
    """
    variants = {
        "absolute": replace(metric, absolute=True),
        "signed": replace(metric, absolute=False),
    }
    precisions = [
        struct(lit(name).alias("deviation"), variant.precision().alias("precision"))
        for name, variant in variants.items()
    ]
    keys = ["forecaster", "deviation", "threshold_pct"]
    verdict_counts = (
        matched.withColumn("weight", engagement_weight(max(weight_caps)))
        .select("forecaster", "weight", inline(array(*precisions)))
        .withColumn("threshold_pct", explode(lit(list(threshold_percents))))
        .groupBy(
            *keys,
            "weight",
            expr("int(sign(precision - threshold_pct / 100D)) AS verdict"),
        )
        .agg(count("*").alias("copies"))
        .withColumn("weight_cap", explode(lit(list(weight_caps))))
        .withColumn("weight", expr("least(weight, weight_cap + 1)"))
    )
    scores = with_scores(
        tally_verdicts(verdict_counts, [*keys, "weight_cap"], "copies")
    )
    return scores.select(
        *keys, "weight_cap", "total_posts", "passed_posts", *PRECISION_COLUMNS
    )


def score_by_band(
    matched: DataFrame,
    limits: Sequence[int] = BAND_LIMITS,
    metric: Metric = DEFAULT_METRIC,
) -> DataFrame:
    """Aggregate post counts, weights and lost score by forecaster and actual engagement band."""
    total = total_interactions()
    band = lit(f"{limits[-1] + 1}+")
    for low, high in reversed(list(zip([0, *(limit + 1 for limit in limits)], limits))):
        band = when(
            total <= high, f"{low}-{high}" if low < high else f"{low}"
        ).otherwise(band)
    forecaster_weight = F.sum("total_weight").over(Window.partitionBy("forecaster"))
    return (
        tally_predictions(
            matched.withColumn("band", band), ["forecaster", "band"], metric
        )
        .drop("tied_posts", "tied_weight")
        .withColumn(
            "score_lost", expr("total_weight - passed_weight") / forecaster_weight
        )
    )


def rank_authors_by_lost_weight(
    matched: DataFrame, top_n: int = 100, metric: Metric = DEFAULT_METRIC
) -> DataFrame:
    """Return each forecaster's ``top_n`` authors by lost weight, with over/underprediction counts.

    Spark applies the top-N limit within each task before ranking a forecaster's authors.
    """
    evaluated = matched.withColumns(
        {
            "failed": ~metric.passes(),
            "weight": metric.weight(),
            "excess": total_interactions(PREDICTIONS) - total_interactions(),
        }
    )
    author_stats = evaluated.groupBy("forecaster", "uid").agg(
        count("*").alias("total_posts"),
        expr("count_if(failed) AS failed_posts"),
        expr("sum(if(failed, weight, 0)) AS lost_weight"),
        expr("count_if(failed AND excess > 0) AS over_posts"),
        expr("count_if(failed AND excess < 0) AS under_posts"),
    )
    rank_window = Window.partitionBy("forecaster").orderBy(desc("lost_weight"), "uid")
    rank = row_number().over(rank_window).alias("place")
    return (
        author_stats.filter("failed_posts > 0")
        .select("forecaster", rank, *author_stats.columns[1:])
        .filter(col("place") <= top_n)
    )


def compute_calibration(
    matched: DataFrame, metric: Metric = DEFAULT_METRIC
) -> DataFrame:
    """Compare predicted and actual counts by forecaster, target and power-of-two prediction bin."""
    stack_args = ", ".join(map("'{}', {}, {}".format, TARGETS, PREDICTIONS, COUNTS))
    keys = ["forecaster", "target_name", "bin_floor"]
    binned = matched.selectExpr(
        "forecaster",
        f"stack({len(TARGETS)}, {stack_args}) AS (target_name, predicted, actual)",
    ).selectExpr(
        "*",
        "least(predicted, shiftleft(1, length(bin(predicted)) - 1)) AS bin_floor",
        "abs(predicted - actual) AS error",
    )
    offset = double_literal(metric.offset)
    return (
        H.ranked_histogram(binned, keys, ["actual"], sums=["predicted", "error"])
        .groupBy(*keys)
        .agg(
            H.group_size().alias("posts"),
            expr("sum(predicted) / max(size) AS mean_pred"),
            H.mean("actual").alias("mean_true"),
            H.median("actual").alias("median_true"),
            expr("sum(error) / max(size) AS mean_abs_error"),
            expr(f"sum(error / (value + {offset})) / max(size) AS mean_deviation"),
        )
    )


def compare_forecaster_pairs(
    panels: DataFrame, metric: Metric = DEFAULT_METRIC
) -> DataFrame:
    """Sum the weight of each forecaster pair's shared posts by pass/fail outcome.

    ``panels`` is the output of ``build_forecast_panels``. Posts are pre-aggregated by verdict
    pattern, so pairs are exploded for a few patterns rather than for every post.
    """
    verdicts = transform(
        "panel",
        lambda forecast: struct(
            forecast["forecaster"].alias("forecaster"),
            metric.passes([forecast[name] for name in PREDICTIONS]).alias("passed"),
        ),
    )
    patterns = panels.groupBy(verdicts.alias("panel")).agg(
        count("*").alias("posts"), F.sum(metric.weight()).alias("weight")
    )
    outcomes = {
        "both": "first.passed AND second.passed",
        "left_only": "first.passed AND NOT second.passed",
        "right_only": "NOT first.passed AND second.passed",
        "neither": "NOT first.passed AND NOT second.passed",
    }
    weight_aggs = [
        expr(f"sum(if({condition}, weight, 0)) AS {name}_weight")
        for name, condition in outcomes.items()
    ]
    return (
        explode_source_pairs(patterns, "forecaster")
        .groupBy("left_forecaster", "right_forecaster")
        .agg(F.sum("posts").alias("shared_posts"), *weight_aggs)
    )


def bootstrap_intervals(
    matched: DataFrame,
    replicates: int = 1000,
    confidence: float = 0.95,
    seed: int = 42,
    metric: Metric = DEFAULT_METRIC,
) -> DataFrame:
    """Compute each forecaster's score and a percentile confidence interval by resampling authors.

    Uses the Poisson bootstrap (Chamandy et al., 2012). Each author's draw count in a replicate is
    derived independently from a hash, so tasks need no coordination and results are deterministic.
    Replicate 0 includes every author once and provides the exact score and author count.
    """
    author_weights = (
        tally_predictions(matched, ["forecaster", "uid"], metric)
        .select(
            "forecaster",
            "passed_weight",
            "total_weight",
            xxhash64("uid").alias("author"),
        )
        .repartition(task_count(matched.sparkSession))
    )
    sample_hash = xxhash64(lit(seed), "author", "replicate")
    scores = (
        author_weights.withColumn(
            "replicate", expr(f"explode(sequence(0, {replicates}))")
        )
        .withColumn("chance", shiftrightunsigned(sample_hash, 11) / 2**53)
        .withColumn(
            "draws",
            when(col("replicate") == 0, 1).otherwise(_poisson_from_uniform("chance")),
        )
        .groupBy("forecaster", "replicate")
        .agg(
            F.sum("draws").alias("authors"),
            expr(
                "try_divide(sum(draws * passed_weight), sum(draws * total_weight)) AS score"
            ),
        )
    )
    is_original = col("replicate") == 0
    resampled_score = expr("if(replicate > 0, score, NULL)")
    return scores.groupBy("forecaster").agg(
        F.max(when(is_original, col("authors"))).alias("authors"),
        F.max(when(is_original, col("score"))).alias("indicator_precision"),
        percentile(resampled_score, (1 - confidence) / 2).alias("lower_bound"),
        percentile(resampled_score, (1 + confidence) / 2).alias("upper_bound"),
    )


def _poisson_from_uniform(uniform_col: str) -> Column:
    """Sample Poisson(1) by inverting its CDF. The tail beyond 17 is below double precision."""
    cdf = list(accumulate(math.exp(-1) / math.factorial(k) for k in range(18)))
    cases = [
        f"WHEN {uniform_col} < {double_literal(prob)} THEN {k}"
        for k, prob in enumerate(cdf)
    ]
    return expr(f"CASE {' '.join(cases)} ELSE {len(cdf)} END")
