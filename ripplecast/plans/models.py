"""Queries that train, tune and apply the linear models."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ripplecast.models import experiments
from ripplecast.models.linear import SCORE_COLUMNS, LinearModel
from ripplecast.models.predictor import train_and_promote_model, train_text_predictor
from ripplecast.operators.features import feature_table
from ripplecast.operators.folds import both_folds, fit_fold, split_by_time, union_folds
from ripplecast.operators.profiles import author_profiles
from ripplecast.operators.vectors import (
    CharacterCountVectorizer,
    custom_design_matrix,
    fit_vectorizer,
)
from ripplecast.schema import COUNTS, POST_KEY, PREDICTIONS
from ripplecast.sources.results import publish_results
from ripplecast.sources.tables import read_table
from ripplecast.storage import new_work_folder


def apply_linear_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the stored model to unlabeled posts, returning scores and predicted counts."""
    model = LinearModel.from_table(read_table(spark, data_dir, "model_weights"))
    profiles = author_profiles(fit_fold(read_table(spark, data_dir, "labeled_posts")))
    features = feature_table(read_table(spark, data_dir, "unlabeled_posts"), profiles)
    return model.predict(features).select(*POST_KEY, *SCORE_COLUMNS, *PREDICTIONS)


def fit_huber_regressors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the text regressors, write their weight table and score both folds."""
    posts = read_table(spark, data_dir, "labeled_posts")
    predictor = train_text_predictor(split_by_time(posts))
    predictor.model.to_table(spark).write.parquet(
        new_work_folder(spark, "model-weights")
    )
    return predictor.predict(both_folds(posts)).select(
        "fold", *POST_KEY, *COUNTS, *SCORE_COLUMNS
    )


def predict_text_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the text regressors and predict integer counts for validation and unlabeled posts."""
    folds = split_by_time(read_table(spark, data_dir, "labeled_posts"))
    unlabeled = read_table(spark, data_dir, "unlabeled_posts")
    posts = union_folds(validation=folds.validation, unlabeled=unlabeled)
    predictions = train_text_predictor(folds).predict(posts)
    return predictions.select("fold", *POST_KEY, *COUNTS, *PREDICTIONS)


def promote_text_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain the text regressors and predict with them unless the stored model scores better."""
    return train_and_promote_model(
        split_by_time(read_table(spark, data_dir, "labeled_posts")),
        read_table(spark, data_dir, "unlabeled_posts"),
        read_table(spark, data_dir, "model_weights"),
        new_work_folder(spark, "promotion"),
    )


def train_on_custom_vectorizer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on character counts, publish unlabeled-post predictions and return weights and losses.

    A character's ``feature_index`` is 30 plus its code point.
    """
    folds = split_by_time(read_table(spark, data_dir, "labeled_posts"))
    vectorizer = fit_vectorizer(CharacterCountVectorizer(), folds.fit)
    build_matrix = partial(custom_design_matrix, vectorizer=vectorizer)
    predictor = train_text_predictor(folds, design=build_matrix)
    predictions = predictor.predict(read_table(spark, data_dir, "unlabeled_posts"))
    publish_results(predictions, new_work_folder(spark, "character-model"))
    weights = predictor.model.to_table(spark, pruned=False).drop("gram_hash")
    return vectorizer.index_by_code_point(weights).join(
        predictor.losses(folds), "target_name"
    )


def tune_text_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate 12 text regressor configurations (penalty, step size, seed) and flag the best."""
    folds = split_by_time(read_table(spark, data_dir, "labeled_posts"))
    return experiments.search_text_settings(folds)


def fit_huber_to_convergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the regressors to convergence on the 30 numeric features to get interpretable weights."""
    return experiments.fit_numeric_weights(
        fit_fold(read_table(spark, data_dir, "labeled_posts"))
    )


def feature_group_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much calendar, text and author features contribute to the numeric regressors."""
    return experiments.ablate_features(
        split_by_time(read_table(spark, data_dir, "labeled_posts"))
    )


def score_leak_free_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare validation scores with and without training features as of each post's date."""
    folds = split_by_time(read_table(spark, data_dir, "labeled_posts"))
    return experiments.compare_training_histories(folds)
