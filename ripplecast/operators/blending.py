"""Prediction blending and forecaster selection."""

import json
from collections.abc import Sequence
from itertools import combinations_with_replacement
from math import comb

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    desc,
    explode,
    expr,
    from_json,
    isnotnull,
    lit,
    posexplode,
    row_number,
    size,
    when,
)

from ripplecast.functions.counts import blend_prediction, clip_round
from ripplecast.functions.metric import DEFAULT_METRIC, Metric
from ripplecast.operators.alignment import (
    deduplicate_forecasts,
    match_forecasts,
    build_forecast_panels,
    explode_source_pairs,
)
from ripplecast.operators.folds import EmptyFoldError
from ripplecast.operators.scoring import score, tally_predictions
from ripplecast.schema import COUNTS, POST_KEY, PREDICTIONS
from ripplecast.skew import salted_join
from ripplecast.sources.results import publish_results
from ripplecast.sources.versions import VersionedFolder
from ripplecast.storage import checkpoint, checkpoint_with_metrics, create_local_df

BLEND_WEIGHT = 0.35
# Limit on the blends scored per pass when the greedy search looks several rounds ahead.
BLENDS_PER_PASS = 64

_SIDES = ["first", "second"]

Votes = tuple[int, ...]


def blend_forecaster_pair(
    forecasts: DataFrame,
    left: str,
    right: str,
    report_dir: str,
    right_weight: float = BLEND_WEIGHT,
) -> DataFrame:
    """Return blended predictions for the posts covered by both forecasters.

    Posts covered by only one are published to ``report_dir`` with that ``forecaster``.
    A single aggregation deduplicates and pairs the forecasts, avoiding a join.
    """
    side_aggs = [
        F.max(when(col("forecaster") == forecaster, col(name))).alias(f"{side}_{name}")
        for side, forecaster in zip(_SIDES, [left, right])
        for name in PREDICTIONS
    ]
    pair_forecasts = forecasts.filter(col("forecaster").isin(left, right))
    pairs = checkpoint(pair_forecasts.groupBy(*POST_KEY).agg(*side_aggs))
    has_left, has_right = (isnotnull(f"{side}_{PREDICTIONS[0]}") for side in _SIDES)
    with VersionedFolder(forecasts.sparkSession, report_dir).publish() as version:
        source_col = when(has_left, left).otherwise(right).alias("forecaster")
        pairs.filter(has_left != has_right).select(*POST_KEY, source_col).write.parquet(
            version.path
        )
    blended = pairs.filter(has_left & has_right).withColumns(_blend_sides(right_weight))
    return blended.select(*POST_KEY, *PREDICTIONS)


def search_blend_weights(
    df: DataFrame,
    left: Sequence[str],
    right: Sequence[str],
    keys: Sequence[str] = (),
    percents: Sequence[int] = range(0, 101, 5),
    metric: Metric = DEFAULT_METRIC,
) -> DataFrame:
    """Score the blend of two sets of prediction columns for each group and ``right_pct``.

    Ties for ``is_best`` go to the smallest weight. Posts with identical labels and predictions
    are pre-aggregated before being exploded across the weight grid.
    """
    aliased_cols = [
        col(column).alias(f"{side}_{name}")
        for side, columns in zip(_SIDES, [left, right])
        for name, column in zip(PREDICTIONS, columns)
    ]
    trials = (
        df.groupBy(*keys, *COUNTS, *aliased_cols)
        .agg(count("*").alias("copies"))
        .withColumn("right_pct", explode(lit(list(percents))))
        .withColumns(_blend_sides(expr("right_pct / 100D")))
    )
    rank_window = Window.partitionBy(*keys).orderBy(desc("passed_weight"), "right_pct")
    return score(trials, [*keys, "right_pct"], metric, "copies").select(
        *keys,
        "right_pct",
        "total_posts",
        "passed_posts",
        "indicator_precision",
        (row_number().over(rank_window) == 1).alias("is_best"),
    )


def search_pair_weights(
    panels: DataFrame, metric: Metric = DEFAULT_METRIC
) -> DataFrame:
    """Run :func:`search_blend_weights` for each pair of forecasters on the posts both cover."""
    left, right = ([f"{side}.{name}" for name in PREDICTIONS] for side in _SIDES)
    pairs = explode_source_pairs(panels, "forecaster")
    keys = ["left_forecaster", "right_forecaster"]
    return search_blend_weights(pairs, left, right, keys, metric=metric)


def greedy_blend(
    labeled: DataFrame,
    forecasts: DataFrame,
    num_rounds: int = 10,
    metric: Metric = DEFAULT_METRIC,
) -> DataFrame:
    """Run ensemble selection with replacement (Caruana et al., 2004), returning one row per round.

    Each round adds the forecaster that maximizes the equal-weight ensemble's score on the posts
    covered by every forecaster. Ties go to the name that sorts first.
    """
    spark = labeled.sparkSession
    num_forecasters = forecasts.agg(size(collect_set("forecaster"))).scalar()
    panel_counts, observed = checkpoint_with_metrics(
        build_forecast_panels(labeled, forecasts)
        .filter(size("panel") == num_forecasters)
        .groupBy(*COUNTS, "panel")
        .agg(count("*").alias("copies")),
        names=F.max("panel.forecaster"),
    )
    names = observed["names"]
    ensemble: Votes = ()
    scores: dict[Votes, Row] = {}
    rounds = []
    while names and len(ensemble) < num_rounds:
        candidates = [tuple(sorted([*ensemble, i])) for i in range(len(names))]
        if candidates[0] not in scores:
            scores = _score_blends(
                panel_counts,
                _enumerate_candidate_blends(ensemble, len(names), num_rounds),
                metric,
            )
        best_idx = max(
            range(len(names)), key=lambda i: scores[candidates[i]].passed_weight
        )
        ensemble, best = candidates[best_idx], scores[candidates[best_idx]]
        rounds.append(
            (
                len(ensemble),
                names[best_idx],
                best.passed_posts,
                best.indicator_precision,
            )
        )
    schema = "round_no int, forecaster string, passed_posts bigint, indicator_precision double"
    return create_local_df(spark, rounds, schema)


def select_best_forecaster(
    validation: DataFrame, forecasts: DataFrame, metric: Metric = DEFAULT_METRIC
) -> str:
    """Return the forecaster with the highest ``passed_weight`` on the validation posts.

    Posts with no forecast do not count as passed. Ties go to the name that sorts last.
    """
    if validation.isEmpty():
        raise EmptyFoldError("There is no validation post to choose a forecaster on")
    scores = tally_predictions(
        match_forecasts(validation, forecasts), ["forecaster"], metric
    )
    default_scores = forecasts.selectExpr(
        "forecaster", "0L AS passed_weight"
    ).distinct()
    best_row = (
        default_scores.unionByName(scores.select(*default_scores.columns))
        .orderBy(desc("passed_weight"), desc("forecaster"))
        .first()
    )
    if best_row is None:
        raise ValueError("There are no forecasts to choose from")
    return best_row.forecaster


def export_best_predictions(
    validation: DataFrame,
    posts: DataFrame,
    forecasts: DataFrame,
    output_dir: str,
    single_file: bool = False,
    metric: Metric = DEFAULT_METRIC,
) -> DataFrame:
    """Publish and return the best forecaster's predictions for ``posts``.

    The forecaster is chosen by :func:`select_best_forecaster`. Missing predictions are filled with
    zeros and have ``has_forecast`` set to false.
    """
    best_name = select_best_forecaster(validation, forecasts, metric)
    best_forecasts = deduplicate_forecasts(
        forecasts.filter(col("forecaster") == best_name)
    ).drop("forecaster")
    metadata_cols = {
        "forecaster": lit(best_name),
        "has_forecast": isnotnull(PREDICTIONS[0]),
    }
    joined = salted_join(posts, best_forecasts, POST_KEY, "left")
    predicted = joined.withColumns(metadata_cols).fillna(0, PREDICTIONS)
    publish_results(predicted, output_dir, single_file)
    return predicted


def _blend_sides(right_weight: Column | float) -> dict[str, Column]:
    return {
        name: blend_prediction(
            *(col(f"{side}_{name}") for side in _SIDES), right_weight
        )
        for name in PREDICTIONS
    }


def _enumerate_candidate_blends(
    ensemble: Votes, num_forecasters: int, num_rounds: int
) -> list[Votes]:
    """List all blends for the next round, plus later rounds that fit in ``BLENDS_PER_PASS``."""
    blends: list[Votes] = []
    for depth in range(1, num_rounds - len(ensemble) + 1):
        if (
            blends
            and len(blends) + comb(num_forecasters + depth - 1, depth) > BLENDS_PER_PASS
        ):
            break
        additions = combinations_with_replacement(range(num_forecasters), depth)
        blends += [tuple(sorted(ensemble + addition)) for addition in additions]
    return blends


def _score_blends(
    panel_counts: DataFrame, blends: list[Votes], metric: Metric
) -> dict[Votes, Row]:
    """Score all blends in one pass. Each blend is a tuple of indices into ``panel``."""
    indices = from_json(lit(json.dumps(blends)), "array<array<int>>")
    members = [f"get(panel, get(seats, {i}))" for i in range(len(blends[-1]))]
    sums = [
        " + ".join(f"coalesce({member}.{name}, 0L)" for member in members)
        for name in PREDICTIONS
    ]
    means = {
        name: clip_round(expr(total) / size("seats"))
        for name, total in zip(PREDICTIONS, sums)
    }
    trials = panel_counts.select(
        "*", posexplode(indices).alias("blend", "seats")
    ).withColumns(means)
    return {
        blends[row.blend]: row
        for row in score(trials, ["blend"], metric, "copies").collect()
    }
