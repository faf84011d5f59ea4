"""Join predictions to posts, and to each other, on ``uid`` and ``mid``.

A prediction *source* is a forecaster or a submission. The number of sources is small and does not
grow with the number of posts, so all predictions for a post fit in a single row.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    inline,
    raise_error,
    sort_array,
    struct,
    when,
)

from ripplecast.schema import COUNTS, POST_KEY, PREDICTIONS
from ripplecast.skew import salted_join

MAX_SOURCES = 10_000


class MisalignedForecastsError(ValueError):
    """Raised when a post has no prediction or more than one."""


def filter_non_null_keys(posts: DataFrame) -> DataFrame:
    """Return the rows where both ``uid`` and ``mid`` are non-null."""
    return posts.filter("uid IS NOT NULL AND mid IS NOT NULL")


def deduplicate_forecasts(forecasts: DataFrame) -> DataFrame:
    """Return one row per forecaster and post, assuming resent forecasts are exact duplicates."""
    return forecasts.select("forecaster", *POST_KEY, *PREDICTIONS).distinct()


def build_forecast_panels(labeled: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Inner join labeled rows to a ``panel`` array of their forecasts, sorted by forecaster.

    Resent forecasts are deduplicated map-side, and the aggregation leaves the panels partitioned
    by the join key.
    """
    panel = sort_array(collect_set(struct("forecaster", *PREDICTIONS)))
    panels = forecasts.groupBy(*POST_KEY).agg(panel.alias("panel"))
    return salted_join(
        filter_non_null_keys(labeled).select(*POST_KEY, *COUNTS), panels, POST_KEY
    )


def match_forecasts(labeled: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Return one row per labeled row and matching forecaster."""
    return build_forecast_panels(labeled, forecasts).select(
        *POST_KEY, *COUNTS, inline("panel")
    )


def explode_source_pairs(panels: DataFrame, source: str) -> DataFrame:
    """Explode ``panel`` into one row per pair of sources, ``first`` and ``second`` in name order.

    The source names are added as ``left_<source>`` and ``right_<source>``.
    """
    return (
        panels.selectExpr("*", "posexplode(panel) AS (seat, first)")
        .selectExpr("*", "explode(slice(panel, seat + 2, size(panel))) AS second")
        .selectExpr(
            "*",
            f"first.{source} AS left_{source}",
            f"second.{source} AS right_{source}",
        )
        .drop("panel", "seat")
    )


def collect_source_names(predictions: DataFrame, source: str) -> Column:
    """Return the sorted distinct values of ``source`` as a scalar subquery.

    The array is sent to every task, so the query fails if it exceeds ``MAX_SOURCES`` values.
    """
    names = sort_array(collect_list(source))
    error = raise_error(f"There are more than {MAX_SOURCES} values of {source}")
    sources = predictions.select(source).distinct().limit(MAX_SOURCES + 1)
    return sources.agg(when(count("*") <= MAX_SOURCES, names).otherwise(error)).scalar()


def cross_join_sources(df: DataFrame, predictions: DataFrame, source: str) -> DataFrame:
    """Repeat each row of ``df`` for every distinct ``source`` value in ``predictions``."""
    names = collect_source_names(predictions, source)
    return df.withColumn(source, names).withColumn(source, explode(source))


def check_alignment(
    posts: DataFrame, forecasts: DataFrame, strict: bool = False
) -> DataFrame:
    """Report, per forecaster, the keys without exactly one row in ``posts`` and one forecast.

    With ``strict``, a missing or duplicate forecast raises :class:`MisalignedForecastsError`.
    """
    keys = ["forecaster", *POST_KEY]
    expected = cross_join_sources(
        filter_non_null_keys(posts).select(*POST_KEY), forecasts, "forecaster"
    )
    problem = expr("""CASE WHEN forecast_rows = 0 THEN 'missing'
                WHEN post_rows = 0 THEN 'unexpected'
                WHEN forecast_rows > 1 THEN 'repeated_forecast'
                WHEN post_rows > 1 THEN 'repeated_post' END""")
    mismatches = (
        expected.selectExpr(*keys, "true AS is_post")
        .unionByName(forecasts.selectExpr(*keys, "false AS is_post"))
        .groupBy(*keys)
        .agg(
            expr("count_if(is_post) AS post_rows"),
            expr("count_if(NOT is_post) AS forecast_rows"),
        )
        .withColumn("problem", problem)
        .filter("problem IS NOT NULL")
    )
    if strict and (row := mismatches.filter("forecast_rows != 1").first()):
        raise MisalignedForecastsError(
            f"{row.forecaster} has {row.forecast_rows} forecasts for {row.uid}/{row.mid}"
        )
    return mismatches


def align_predictions(posts: DataFrame, predictions: DataFrame) -> DataFrame:
    """Join each row of ``posts`` to exactly one prediction.

    Validation runs lazily as part of the join. An action that encounters a post with zero or
    multiple predictions fails with an error identifying that post.
    """
    aggregated = predictions.groupBy(*POST_KEY).agg(
        count("*").alias("found"), *[F.max(name).alias(name) for name in PREDICTIONS]
    )
    message_sql = (
        "format_string('%d predictions for %s/%s', coalesce(found, 0L), uid, mid)"
    )
    checked_cols = {
        name: expr(f"if(found = 1, {name}, raise_error({message_sql}))")
        for name in PREDICTIONS
    }
    return (
        salted_join(posts, aggregated, POST_KEY, "left")
        .withColumns(checked_cols)
        .drop("found")
    )
