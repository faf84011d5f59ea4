"""Time-based holdout split: fit on the posts before a cutoff and validate on the rest."""

from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    make_dt_interval,
    when,
)

from ripplecast.functions.calendar import TimestampLike, timestamp_ntz_literal
from ripplecast.functions.counts import total_interactions
from ripplecast.sources.versions import VersionedFolder
from ripplecast.storage import observe

DEFAULT_CUTOFF = "2015-07-01"


class EmptyFoldError(ValueError):
    """Raised when the cutoff produces an empty fit or validation fold."""


@dataclass(frozen=True)
class Folds:
    """A post history and its fit and validation folds, with row counts and latest timestamps."""

    history: DataFrame
    fit: DataFrame
    validation: DataFrame
    fit_rows: int
    validation_rows: int
    fit_end: datetime | None
    history_end: datetime | None


def fold_name(cutoff: TimestampLike = DEFAULT_CUTOFF) -> Column:
    """Label ``post_time`` as ``fit`` (< cutoff), ``validation`` (>= cutoff) or ``untimed`` (null)."""
    post_time = col("post_time")
    cutoff_ts = timestamp_ntz_literal(cutoff)
    return (
        when(post_time < cutoff_ts, "fit")
        .when(post_time >= cutoff_ts, "validation")
        .otherwise("untimed")
    )


def fit_fold(posts: DataFrame, cutoff: TimestampLike = DEFAULT_CUTOFF) -> DataFrame:
    """Return the posts before the cutoff."""
    return posts.filter(col("post_time") < timestamp_ntz_literal(cutoff))


def validation_fold(
    posts: DataFrame, cutoff: TimestampLike = DEFAULT_CUTOFF
) -> DataFrame:
    """Return the posts at or after the cutoff."""
    return posts.filter(col("post_time") >= timestamp_ntz_literal(cutoff))


def both_folds(posts: DataFrame, cutoff: TimestampLike = DEFAULT_CUTOFF) -> DataFrame:
    """Drop posts with a null ``post_time`` and add the ``fold`` column."""
    return posts.filter("post_time IS NOT NULL").withColumn("fold", fold_name(cutoff))


def fold_size_aggregates(cutoff: TimestampLike = DEFAULT_CUTOFF) -> dict[str, Column]:
    """Return row count aggregates for the ``fit`` and ``validation`` folds."""
    fold = fold_name(cutoff)
    return {name: count_if(fold == name) for name in ("fit", "validation")}


def require_non_empty_folds(cutoff: TimestampLike, **sizes: int) -> None:
    """Raise :class:`EmptyFoldError` if any of the given folds has no rows."""
    for fold, size in sizes.items():
        if not size:
            raise EmptyFoldError(f"The {fold} fold is empty with the cutoff {cutoff}")


def split_by_time(
    posts: DataFrame, cutoff: TimestampLike = DEFAULT_CUTOFF, allow_empty: bool = False
) -> Folds:
    """Split posts with one scan of ``post_time``. Raise on an empty fold unless ``allow_empty``."""
    post_time = col("post_time")
    fit_end = F.max(when(post_time < timestamp_ntz_literal(cutoff), post_time))
    summary = posts.agg(
        *fold_size_aggregates(cutoff).values(), fit_end, F.max(post_time)
    ).first()
    if not allow_empty:
        require_non_empty_folds(cutoff, fit=summary[0], validation=summary[1])
    history = posts.filter(post_time.isNotNull())
    return Folds(
        history, fit_fold(posts, cutoff), validation_fold(posts, cutoff), *summary
    )


def union_posts(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_folds(**folds: DataFrame) -> DataFrame:
    """Union DataFrames, using each keyword as the ``fold`` value of its rows."""
    return union_posts(
        *[df.withColumn("fold", lit(name)) for name, df in folds.items()]
    )


def is_recent(days: Column | int, end: Column | TimestampLike) -> Column:
    """Check whether a post is at most ``days`` older than ``end``, without truncating to dates."""
    end_ts = end if isinstance(end, Column) else timestamp_ntz_literal(end)
    return col("post_time") >= end_ts - make_dt_interval(lit(days))


def filter_recent_posts(
    posts: DataFrame, days: int, end: TimestampLike | None = None
) -> DataFrame:
    """Return the posts at most ``days`` older than the latest post across all authors.

    Pass the latest timestamp as ``end``, if known, to avoid an extra scan of ``post_time``. Either
    way the filter uses a literal, so predicate pushdown skips older files.
    """
    if end is None:
        (end,) = posts.agg(F.max("post_time")).first()
    return posts.limit(0) if end is None else posts.filter(is_recent(days, end))


def publish_folds(
    posts: DataFrame, output_dir: str, cutoff: TimestampLike = DEFAULT_CUTOFF
) -> DataFrame:
    """Publish the posts as Parquet partitioned by ``fold`` and read them back.

    Nothing is published if the fit or validation fold is empty.
    """
    posts_with_fold = posts.withColumn("fold", fold_name(cutoff))
    with VersionedFolder(posts.sparkSession, output_dir).publish(
        cutoff=str(cutoff)
    ) as version:
        observed_posts, observation = observe(
            posts_with_fold, **fold_size_aggregates(cutoff)
        )
        observed_posts.write.partitionBy("fold").parquet(version.path)
        require_non_empty_folds(cutoff, **observation.get)
    return posts.sparkSession.read.schema(posts_with_fold.schema).parquet(version.path)


def summarize_folds(posts_with_fold: DataFrame) -> DataFrame:
    """Return the post count, author count, time range and total interactions per ``fold``."""
    return posts_with_fold.groupBy("fold").agg(
        count("*").alias("posts"),
        count_distinct("uid").alias("authors"),
        F.min("post_time").alias("first_time"),
        F.max("post_time").alias("last_time"),
        F.sum(total_interactions()).alias("interactions"),
    )
