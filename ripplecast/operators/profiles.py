"""Per-author statistics over post history. Posts with a null ``uid`` are excluded from profiles."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    expr,
    inline,
    lag,
    lit,
    percentile_approx,
    to_date,
    unix_date,
)

from ripplecast.functions.calendar import month_start
from ripplecast.functions.counts import total_interactions
from ripplecast.operators import histograms as H
from ripplecast.schema import AUTHOR_FEATURES, COUNTS, TARGETS
from ripplecast.skew import salted_join

# Maps each profile measure to its source column.
MEASURES = {**dict(zip(TARGETS, COUNTS)), "total": "total"}
# Counts keep growing for a week after posting.
SETTLING_DAYS = 7


def filter_posts_with_author(posts: DataFrame) -> DataFrame:
    """Keep posts with a non-null ``uid`` and add their ``total`` interaction count."""
    return posts.filter("uid IS NOT NULL").withColumn("total", total_interactions())


def author_profiles(history: DataFrame) -> DataFrame:
    """Compute the thirteen history statistics, one row per author. Medians are exact."""
    ranked = H.ranked_histogram(
        filter_posts_with_author(history), ["uid"], list(MEASURES.values())
    )
    return ranked.groupBy("uid").agg(
        H.group_size().alias("uid_post_count"),
        *[
            H.mean(column).alias(f"uid_{name}_mean")
            for name, column in MEASURES.items()
        ],
        *[
            H.median(column).alias(f"uid_{name}_median")
            for name, column in MEASURES.items()
        ],
        *[
            H.maximum(MEASURES[name]).cast("int").alias(f"uid_{name}_max")
            for name in TARGETS
        ],
        H.positive_share("total").alias("uid_nonzero_rate"),
    )


def author_quantiles(history: DataFrame, level: float) -> DataFrame:
    """Compute each author's ``recent_posts`` count and the exact quantile of each count column."""
    return count_quantiles(
        H.histogram(filter_posts_with_author(history), ["uid"], COUNTS), ["uid"], level
    )


def count_quantiles(
    histogram: DataFrame, keys: Sequence[str], level: float, *extra_aggs: Column
) -> DataFrame:
    """Aggregate a histogram by key to ``recent_posts``, ``<target>_quantile`` and ``extra_aggs``."""
    return (
        H.with_cumulative_counts(histogram, keys)
        .groupBy(*keys)
        .agg(
            H.group_size().alias("recent_posts"),
            *[
                H.quantile(MEASURES[name], level).alias(f"{name}_quantile")
                for name in TARGETS
            ],
            *extra_aggs,
        )
    )


def approximate_author_quantiles(
    history: DataFrame, percentiles: Sequence[int] = (50, 58), rank_error: float = 0.01
) -> DataFrame:
    """Estimate each author's percentiles as observed values within ``rank_error`` of the true rank.

    Each task summarizes its rows for an author in a small mergeable sketch, so memory use does not
    depend on the author's number of distinct values.
    """
    levels = array(*[lit(percentile / 100) for percentile in percentiles])
    accuracy = round(2 / rank_error)
    quantile_aggs = [
        percentile_approx(column, levels, accuracy).alias(f"{name}_estimate")
        for name, column in MEASURES.items()
    ]
    estimate_cols = [f"{name}_estimate" for name in MEASURES]
    return (
        filter_posts_with_author(history)
        .groupBy("uid")
        .agg(
            count("*").alias("posts"),
            lit(list(percentiles)).alias("quantile_pct"),
            *quantile_aggs,
        )
        .select("uid", "posts", inline(arrays_zip("quantile_pct", *estimate_cols)))
        .select("uid", "quantile_pct", "posts", *estimate_cols)
    )


def point_in_time_profiles(
    posts: DataFrame, settling_days: int = SETTLING_DAYS
) -> DataFrame:
    """Join each post to its author's profile as of the start of the posting day.

    Profiles include only posts that had ``settling_days`` full days to accumulate counts, which
    prevents leakage from the post itself or later posts. Running statistics are computed once per
    day over the author's daily histogram rather than per post. All are 0 if there is no history.
    """
    dated_posts = posts.withColumn("day_no", unix_date(to_date("post_time")))
    history = filter_posts_with_author(dated_posts).filter("post_time IS NOT NULL")
    keys = ["uid", "day_no"]
    window_sql = (
        "OVER (PARTITION BY uid, measure ORDER BY day_no "
        f"RANGE BETWEEN UNBOUNDED PRECEDING AND {settling_days + 1} PRECEDING)"
    )
    running_stats = H.histogram(history, keys, list(MEASURES.values())).selectExpr(
        *keys,
        "measure",
        f"sum(frequency) {window_sql} AS size",
        f"sum(value * frequency) {window_sql} AS amount",
        f"sum(if(value > 0, frequency, 0)) {window_sql} AS positive",
        f"percentile(value, 0.5, frequency) {window_sql} AS middle",
        f"max(value) {window_sql} AS largest",
    )
    feature_specs = {
        "uid_post_count": ("total", "size"),
        **{
            f"uid_{name}_mean": (column, "amount / size")
            for name, column in MEASURES.items()
        },
        **{
            f"uid_{name}_median": (column, "middle")
            for name, column in MEASURES.items()
        },
        **{f"uid_{name}_max": (MEASURES[name], "int(largest)") for name in TARGETS},
        "uid_nonzero_rate": ("total", "positive / size"),
    }
    daily_profiles = running_stats.groupBy(*keys).agg(
        *[
            expr(f"max(if(measure = '{measure}', {formula}, NULL)) AS {name}")
            for name, (measure, formula) in feature_specs.items()
        ]
    )
    return (
        salted_join(dated_posts, daily_profiles, keys, "left")
        .fillna(0, AUTHOR_FEATURES)
        .drop("day_no")
    )


def monthly_drift(history: DataFrame) -> DataFrame:
    """Compare each author's monthly mean and median total with their previous active month."""
    keys = ["uid", "month_start"]
    dated_posts = (
        filter_posts_with_author(history)
        .filter("post_time IS NOT NULL")
        .withColumn(keys[1], month_start())
    )
    monthly_stats = (
        H.ranked_histogram(dated_posts, keys, ["total"])
        .groupBy(*keys)
        .agg(
            H.group_size().alias("posts"),
            H.mean("total").alias("total_mean"),
            H.median("total").alias("total_median"),
        )
    )
    author_window = Window.partitionBy("uid").orderBy("month_start")
    return monthly_stats.withColumns(
        {
            "previous_month": lag("month_start").over(author_window),
            "previous_mean": lag("total_mean").over(author_window),
            "median_change": col("total_median")
            - lag("total_median").over(author_window),
        }
    )
