"""Engagement summaries by posting time and text signal."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    expr,
    hour,
    log1p,
    weekday,
)

from ripplecast.functions.counts import total_interactions
from ripplecast.functions.text import SIGNALS, signal_count
from ripplecast.operators import histograms as H
from ripplecast.operators.profiles import filter_posts_with_author
from ripplecast.schema import COUNTS, TARGETS
from ripplecast.skew import LookupTable, ensure_min_parallelism

ALL_VALUES = -1


def with_residuals(posts: DataFrame) -> DataFrame:
    """Return posts that have an author, with ``total`` and ``residual`` columns.

    The residual is ln(1 + total) minus the author's mean of that value.
    """
    authored = filter_posts_with_author(posts)
    baselines = LookupTable(
        authored.groupBy("uid").agg(avg(log1p("total")).alias("usual"))
    )
    return (
        baselines.attach(authored)
        .withColumn("residual", log1p("total") - col("usual"))
        .drop("usual")
    )


def summarize_by_calendar(posts: DataFrame) -> DataFrame:
    """Summarize engagement by weekday and hour, with subtotals and a grand total marked by -1.

    Posts are pre-aggregated at the finest grain, and subtotals are computed from those aggregates.
    """
    keys = ["dayofweek", "hour"]
    dated = posts.filter("post_time IS NOT NULL").withColumns(
        {
            "dayofweek": weekday("post_time"),
            "hour": hour("post_time"),
            "total": total_interactions(),
        }
    )

    def with_subtotals(df: DataFrame) -> DataFrame:
        for name in keys:
            df = df.withColumn(name, expr(f"explode(array({name}, {ALL_VALUES}))"))
        return df

    author_counts = (
        with_subtotals(dated.select(*keys, "uid").distinct())
        .groupBy(*keys)
        .agg(count_distinct("uid").alias("authors"))
    )
    histograms = with_subtotals(H.histogram(dated, keys, ["total"], sums=COUNTS))
    summary = (
        H.with_cumulative_counts(histograms, keys)
        .groupBy(*keys)
        .agg(
            H.group_size().alias("posts"),
            *[
                expr(f"sum({name}_count) / max(size) AS {name}_mean")
                for name in TARGETS
            ],
            H.median("total").alias("total_median"),
            H.positive_share("total").alias("nonzero_rate"),
        )
    )
    return summary.join(author_counts, keys).select(
        *keys, "posts", "authors", *summary.columns[3:]
    )


def summarize_by_signal(posts: DataFrame) -> DataFrame:
    """Summarize engagement and lift over the author baseline, with and without each text signal.

    Posts are pre-aggregated by signal combination, producing at most 256 groups.
    """
    signals = {signal: signal_count(signal) > 0 for signal in SIGNALS}
    residuals = ensure_min_parallelism(
        with_residuals(posts).select("content", "total", "residual")
    )
    combinations = (
        residuals.withColumns(signals)
        .groupBy(*signals)
        .agg(
            count("*").alias("posts"),
            expr("count_if(total > 0) AS nonzero"),
            F.sum("total").alias("total"),
            F.sum("residual").alias("residual"),
        )
    )
    sum_cols = ["posts", "nonzero", "total", "residual"]
    return (
        combinations.unpivot(sum_cols, list(signals), "signal_name", "is_present")
        .groupBy("signal_name", "is_present")
        .agg(
            F.sum("posts").alias("posts"),
            expr("sum(total) / sum(posts) AS total_mean"),
            expr("sum(nonzero) / sum(posts) AS nonzero_rate"),
            expr("exp(sum(residual) / sum(posts)) AS lift"),
        )
    )
