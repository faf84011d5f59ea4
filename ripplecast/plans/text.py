"""Queries that analyze character n-grams in labeled posts."""

from pyspark.sql import DataFrame, SparkSession

from ripplecast.models.linear import get_stored_gram_hash
from ripplecast.operators import ngrams
from ripplecast.operators.vectors import with_text_vectors
from ripplecast.schema import POST_KEY
from ripplecast.sources.tables import read_table


def char_ngram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the occurrence count and document frequency of every 2-gram and 3-gram."""
    return ngrams.gram_frequencies(read_table(spark, data_dir, "labeled_posts"))


def hashed_text_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each post's text as a sparse unit vector of hashed n-grams."""
    vector_columns = ["buckets", "bucket_counts", "bucket_values"]
    hashed = with_text_vectors(read_table(spark, data_dir, "labeled_posts"))
    return hashed.select(
        *POST_KEY, "content", "gram_count", "distinct_grams", *vector_columns
    )


def approx_frequent_ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent n-grams, such as boilerplate, without counting every n-gram."""
    return ngrams.find_frequent_grams(read_table(spark, data_dir, "labeled_posts"))


def approx_monthly_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct authors, posts and n-grams to size profile tables and the hash space."""
    return ngrams.estimate_monthly_cardinalities(
        read_table(spark, data_dir, "labeled_posts")
    )


def ngram_engagement_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute engagement lift over author baselines for posts containing each common n-gram."""
    return ngrams.gram_lift(read_table(spark, data_dir, "labeled_posts"))


def explain_model_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the stored model's text weights to n-grams and report hash collisions per bucket."""
    weights = read_table(spark, data_dir, "model_weights")
    posts = read_table(spark, data_dir, "labeled_posts")
    return ngrams.explain_buckets(weights, posts, get_stored_gram_hash(weights))
