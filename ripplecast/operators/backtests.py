"""Backtests for the history-based predictors. All periods are computed together, not in a loop."""

from collections.abc import Mapping
from datetime import date, datetime
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    date_sub,
    datediff,
    explode,
    expr,
    floor,
    inline,
    isnotnull,
    to_date,
    try_element_at,
    unix_date,
)

from ripplecast.functions.calendar import (
    TimestampLike,
    month_start,
    timestamp_ntz_literal,
)
from ripplecast.functions.metric import DEFAULT_METRIC, Metric
from ripplecast.operators import histograms as H
from ripplecast.operators.folds import DEFAULT_CUTOFF, is_recent, validation_fold
from ripplecast.operators.predictors import (
    DEFAULT_RULE,
    HISTORY_CANDIDATES,
    QuantileRule,
    rename_for_candidate,
    candidate_columns,
    predict_by_author,
    round_mean,
    scale_quantiles,
)
from ripplecast.operators.profiles import SETTLING_DAYS, count_quantiles
from ripplecast.operators.scoring import (
    TALLY_COLUMNS,
    mark_selected,
    score_candidates,
    tally_predictions,
    with_scores,
)
from ripplecast.schema import COUNTS, PREDICTIONS
from ripplecast.skew import LookupTable


def monthly_backtest(
    posts: DataFrame, rule: QuantileRule = DEFAULT_RULE, metric: Metric = DEFAULT_METRIC
) -> DataFrame:
    """Score both predictors on each month after the first, fitting on all earlier months."""
    keys = ["uid", "month_start"]
    dated = posts.filter("post_time IS NOT NULL").select(
        "uid", "post_time", *COUNTS, month_start().alias("month_start")
    )
    # Collect only one row per month. Each month's training cutoff is the prior month's last post.
    months = sorted(
        dated.groupBy("month_start").agg(F.max("post_time").alias("end")).collect()
    )
    cutoffs = {month.month_start: previous.end for previous, month in pairwise(months)}

    authored = dated.filter("uid IS NOT NULL")
    histograms = H.histogram(
        _assign_lookback_windows(authored, cutoffs, rule.recent_days), keys, COUNTS
    )
    quantiles = scale_quantiles(count_quantiles(histograms, keys, rule.level), rule)
    candidates = _predict_from_prior_months(authored).join(
        rename_for_candidate(quantiles.select(*keys, *PREDICTIONS), "quantile"),
        keys,
        "left",
    )
    validation = dated.filter(col("month_start").isin(list(cutoffs)))
    predicted = predict_by_author(validation, LookupTable(candidates, keys))
    scores = score_candidates(predicted, HISTORY_CANDIDATES, ["month_start"], metric)
    return mark_selected(scores, HISTORY_CANDIDATES, ["month_start"])


def daily_backtest(
    posts: DataFrame,
    start: TimestampLike = DEFAULT_CUTOFF,
    rule: QuantileRule = DEFAULT_RULE,
    metric: Metric = DEFAULT_METRIC,
    settling_days: int = SETTLING_DAYS,
) -> DataFrame:
    """Score the quantile predictor for each day from ``start``, simulating a nightly refresh.

    Each day's lookback window covers the last ``rule.recent_days`` days whose counts had settled
    by then. Posts are pre-aggregated into daily histograms, which are exploded only to the
    prediction dates on which the author posted. ``cold_posts`` counts cold-start posts, which have
    no history in the window.
    """
    keys = ["uid", "post_date"]
    min_lag = settling_days + 1
    max_lag = settling_days + rule.recent_days
    dated = posts.select(
        "uid", "post_time", *COUNTS, to_date("post_time").alias("post_date")
    )
    validation = validation_fold(dated, start)

    def period_index(lag_days: int) -> Column:
        return floor((unix_date("post_date") - lag_days) / rule.recent_days)

    # A lookback window spans at most two periods of the same length, so the date arrays stay small.
    periods = explode(array(period_index(min_lag), period_index(max_lag))).alias(
        "period"
    )
    posting_days = (
        validation.select(*keys, periods)
        .groupBy("uid", "period")
        .agg(collect_set("post_date").alias("posting_days"))
    )
    prediction_dates = F.filter(
        "posting_days", lambda day: datediff(day, "post_date").between(min_lag, max_lag)
    )

    history_start = date_sub(to_date(timestamp_ntz_literal(start)), max_lag).cast(
        "timestamp_ntz"
    )
    history = dated.filter(isnotnull("uid") & (col("post_time") >= history_start))
    histograms = (
        LookupTable(posting_days, ["uid", "period"])
        .attach(
            H.histogram(history, keys, COUNTS).withColumn("period", period_index(0)),
            "inner",
        )
        .withColumn("post_date", explode(prediction_dates))
        .groupBy(*keys, "measure", "value")
        .agg(F.sum("frequency").alias("frequency"))
    )
    quantiles = scale_quantiles(count_quantiles(histograms, keys, rule.level), rule)
    lookup = LookupTable(quantiles.select(*keys, "recent_posts", *PREDICTIONS), keys)

    predicted = predict_by_author(validation, lookup).withColumn(
        "is_cold", expr("recent_posts = 0")
    )
    return with_scores(
        tally_predictions(predicted, ["post_date", "is_cold"], metric)
        .groupBy("post_date")
        .agg(
            expr("sum(if(is_cold, total_posts, 0)) AS cold_posts"),
            *[F.sum(name).alias(name) for name in TALLY_COLUMNS],
        )
    )


def _predict_from_prior_months(posts: DataFrame) -> DataFrame:
    """Compute mean predictions per author and active month from running sums of earlier months."""
    author_window = Window.partitionBy("uid").orderBy("month_start")
    prior_months = author_window.rowsBetween(Window.unboundedPreceding, -1)
    means = [
        round_mean(
            F.sum(count).over(prior_months) / F.sum("posts").over(prior_months)
        ).alias(name)
        for count, name in zip(COUNTS, candidate_columns("mean"))
    ]
    return (
        posts.groupBy("uid", "month_start")
        .agg(
            F.count("*").alias("posts"),
            *[F.sum(count).alias(count) for count in COUNTS],
        )
        .select("uid", "month_start", *means)
    )


def _assign_lookback_windows(
    posts: DataFrame, cutoffs: Mapping[date, datetime], days: int
) -> DataFrame:
    """Repeat each post for every later ``month_start`` whose lookback window contains it."""
    # Index windows by calendar month so posts are only checked against overlapping windows.
    windows = {end.date().replace(day=1): [] for end in cutoffs.values()}
    for target_month, end in cutoffs.items():
        first_month = date.fromordinal(max(end.toordinal() - days, 1)).replace(day=1)
        for source_month in (
            month for month in windows if first_month <= month <= end.date()
        ):
            windows[source_month].append(f"struct('{target_month}', '{end}')")
    entries = ", ".join(
        f"'{month}', array({', '.join(structs)})" for month, structs in windows.items()
    )
    map_type = "map<date, array<struct<month_start date, end timestamp_ntz>>>"
    candidate_windows = try_element_at(
        expr(f"map({entries})").cast(map_type), "month_start"
    )
    in_window = is_recent(days, col("end")) & (col("post_time") <= col("end"))
    return posts.select("uid", "post_time", *COUNTS, inline(candidate_windows)).filter(
        in_window
    )
