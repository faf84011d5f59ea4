"""Queries for author profiles and statistics."""

from pyspark.sql import DataFrame, SparkSession

from ripplecast.operators import profiles
from ripplecast.operators.folds import fit_fold, filter_recent_posts
from ripplecast.operators.history import ProfileStore
from ripplecast.operators.predictors import DEFAULT_RULE
from ripplecast.schema import AUTHOR_FEATURES, POST_KEY
from ripplecast.sources.tables import read_table
from ripplecast.storage import new_work_folder


def author_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the thirteen history statistics for each author in the fit fold."""
    return profiles.author_profiles(
        fit_fold(read_table(spark, data_dir, "labeled_posts"))
    )


def author_recent_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each author's exact 0.58 quantile of every count over the last 30 days of history."""
    recent_posts = filter_recent_posts(
        read_table(spark, data_dir, "labeled_posts"), DEFAULT_RULE.recent_days
    )
    return profiles.author_quantiles(recent_posts, DEFAULT_RULE.level)


def approx_author_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each author's medians and 0.58 quantiles within 1% rank error, in bounded memory."""
    return profiles.approximate_author_quantiles(
        read_table(spark, data_dir, "labeled_posts")
    )


def point_in_time_author_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each labeled post to author statistics as of its date, avoiding leakage in training."""
    posts = read_table(spark, data_dir, "labeled_posts").dropna(
        subset=["uid", "post_time"]
    )
    return profiles.point_in_time_profiles(posts).select(
        *POST_KEY, "post_time", *AUTHOR_FEATURES
    )


def author_monthly_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each author's monthly activity and engagement to show how quickly history goes stale."""
    return profiles.monthly_drift(read_table(spark, data_dir, "labeled_posts"))


def refresh_author_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build stored profiles and refresh them incrementally, recomputing only authors in the feed."""
    history = read_table(spark, data_dir, "labeled_posts")
    feed = read_table(spark, data_dir, "post_feed")
    store = ProfileStore(spark, new_work_folder(spark, "profiles"))
    store.rebuild(history)
    store.apply_feed(history, feed)
    return store.read()
