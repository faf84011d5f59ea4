"""Queries for feature engineering and feature diagnostics."""

from pyspark.sql import DataFrame, SparkSession

from ripplecast.functions.counts import (
    engagement_weight,
    log_target,
    total_interactions,
)
from ripplecast.operators import features, vectors
from ripplecast.operators.diagnostics import feature_correlations, feature_distributions
from ripplecast.operators.engagement import summarize_by_calendar, summarize_by_signal
from ripplecast.operators.folds import both_folds, fit_fold, union_folds, union_posts
from ripplecast.operators.profiles import author_profiles
from ripplecast.schema import (
    COUNTS,
    NUMERIC_FEATURES,
    POST_KEY,
    TARGETS,
    UNLABELED_COLUMNS,
)
from ripplecast.skew import ensure_min_parallelism
from ripplecast.sources.tables import read_table

_ROW_ID_COLUMNS = ["fold", *POST_KEY, "post_time"]
_VECTOR_COLUMNS = ["numeric_values", "text_indices", "text_values"]


def post_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract calendar features, text pattern counts and text flags for each labeled post."""
    posts = read_table(spark, data_dir, "labeled_posts").select(*UNLABELED_COLUMNS)
    return features.with_post_features(ensure_min_parallelism(posts)).drop("content")


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 30 numeric features for fit, validation and unlabeled posts."""
    return _build_all_fold_features(spark, data_dir).select(
        *_ROW_ID_COLUMNS, *NUMERIC_FEATURES
    )


def training_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fit post's total interactions, capped sample weight and log-scale labels."""
    return fit_fold(read_table(spark, data_dir, "labeled_posts")).select(
        *POST_KEY,
        total_interactions().alias("total_interactions"),
        engagement_weight().cast("float").alias("sample_weight"),
        *[
            log_target(count).alias(f"{target}_label")
            for target, count in zip(TARGETS, COUNTS)
        ],
    )


def design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sparse design matrix of all folds as arrays: numeric features, then hashed text."""
    matrix = vectors.design_matrix(_build_all_fold_features(spark, data_dir))
    return matrix.select(*_ROW_ID_COLUMNS, "gram_count", *_VECTOR_COLUMNS)


def design_matrix_custom_vectorizer(
    spark: SparkSession, data_dir: str, vectorizer: vectors.Vectorizer | None = None
) -> DataFrame:
    """Build the design matrix with ``vectorizer`` (default: TF-IDF learned from the fit fold)."""
    fit_posts = fit_fold(read_table(spark, data_dir, "labeled_posts"))
    fitted = vectors.fit_vectorizer(vectorizer or vectors.token_tfidf(), fit_posts)
    matrix = vectors.custom_design_matrix(
        _build_all_fold_features(spark, data_dir), fitted
    )
    return matrix.select(*_ROW_ID_COLUMNS, "size", *_VECTOR_COLUMNS)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature drift in validation and unlabeled posts relative to the fit fold."""
    return feature_distributions(_build_all_fold_features(spark, data_dir))


def feature_target_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate features with log counts per fold to detect weak features and target leakage."""
    posts = read_table(spark, data_dir, "labeled_posts")
    return feature_correlations(
        features.feature_table(both_folds(posts), author_profiles(fit_fold(posts)))
    )


def engagement_by_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate engagement by weekday and hour of posting, with subtotals."""
    return summarize_by_calendar(read_table(spark, data_dir, "labeled_posts"))


def engagement_by_text_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure engagement lift over the author's baseline by text signal (URLs, mentions, etc.)."""
    return summarize_by_signal(read_table(spark, data_dir, "labeled_posts"))


def _build_all_fold_features(spark: SparkSession, data_dir: str) -> DataFrame:
    labeled = read_table(spark, data_dir, "labeled_posts")
    unlabeled = union_folds(unlabeled=read_table(spark, data_dir, "unlabeled_posts"))
    posts = union_posts(both_folds(labeled).drop(*COUNTS), unlabeled)
    return features.feature_table(posts, author_profiles(fit_fold(labeled)))
