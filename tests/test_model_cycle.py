"""Tests for text model reproducibility and consistency across training, storage and inference."""

import subprocess
import sys
from datetime import datetime
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.feature import HashingTF, SQLTransformer
from pyspark.ml.pipeline import PipelineModel

from ripplecast.functions.grams import hash_texts
from ripplecast.models.linear import SCORE_COLUMNS, LinearModel
from ripplecast.models.newton import fit_numeric_models
from ripplecast.models.predictor import (
    TextPredictor,
    train_and_promote_model,
    train_text_predictor,
)
from ripplecast.models.sgd import SgdSettings
from ripplecast.operators.features import feature_table
from ripplecast.operators.folds import fit_fold, split_by_time
from ripplecast.operators.predictors import candidate_columns
from ripplecast.operators.profiles import author_profiles
from ripplecast.operators.vectors import custom_design_matrix, design_matrix
from ripplecast.plans import models, text
from ripplecast.schema import (
    COUNTS,
    MODEL_WIDTH,
    NUMERIC_FEATURES,
    POST_KEY,
    PREDICTIONS,
    TARGETS,
)
from ripplecast.sources.results import format_result_line
from ripplecast.sources.tables import TABLE_SCHEMAS, read_table, table_path
from ripplecast.storage import create_local_df
from tests import brute_force
from tests.rows import row_multiset, collect_dicts, read_result_lines

SINGLE_CORE_TRAINING_SCRIPT = """
import sys, numpy
from ripplecast.models.predictor import train_text_predictor
from ripplecast.models.sgd import SgdSettings
from ripplecast.operators.folds import split_by_time
from ripplecast.session import build_session
from ripplecast.sources.tables import read_table
spark = build_session("local[1]", {"spark.sql.shuffle.partitions": "3"})
folds = split_by_time(read_table(spark, sys.argv[1], "labeled_posts"))
numpy.save(sys.argv[2], train_text_predictor(folds, SgdSettings(max_epochs=2)).model.weights)
"""


def _make_weight_table(spark, *rows):
    return create_local_df(
        spark, rows, "target_name string, feature_index bigint, weight double"
    )


@pytest.fixture(scope="module")
def folds(awkward_posts):
    return split_by_time(awkward_posts)


@pytest.fixture(scope="module")
def trained(folds):
    return train_text_predictor(folds)


def test_model_weights_do_not_depend_on_core_count(spark, tables_root, tmp_path):
    data_dir = f"{tables_root}/sf0.1"
    weights_path = tmp_path / "weights.npy"
    command = [
        sys.executable,
        "-c",
        SINGLE_CORE_TRAINING_SCRIPT,
        data_dir,
        weights_path,
    ]
    subprocess.run(command, check=True, cwd=Path(__file__).parents[1], timeout=600)
    folds = split_by_time(read_table(spark, data_dir, "labeled_posts"))
    multicore_predictor = train_text_predictor(folds, SgdSettings(max_epochs=2))
    assert folds.fit_rows > 40_000 and spark.sparkContext.defaultParallelism > 1
    assert np.array_equal(multicore_predictor.model.weights, np.load(weights_path))


def test_single_epoch_learns_text_weights(spark, sample_dir):
    folds = split_by_time(read_table(spark, sample_dir, "labeled_posts"))
    weights = train_text_predictor(folds, SgdSettings(max_epochs=1)).model.weights
    assert weights[:, 1 + len(NUMERIC_FEATURES) :].any(axis=1).all()


def test_stored_model_is_applied_and_explained_with_its_own_hash_function(
    spark, awkward_dir, trained, tmp_path
):
    data_dir = str(tmp_path)
    unlabeled = read_table(spark, awkward_dir, "unlabeled_posts")
    synthetic_posts = [(None, None, None, 0, 0, 0, "ΨΩ")] * 999
    synthetic_posts = create_local_df(
        spark, synthetic_posts, TABLE_SCHEMAS["labeled_posts"]
    )
    bucket = int(hash_texts(pa.array(["ΨΩ"]), trained.model.gram_hash).bucket[0])
    model = LinearModel(trained.model.weights.copy(), trained.model.gram_hash)
    model.weights[0, 31 + bucket] += 1e-30
    tables = {
        "labeled_posts": read_table(spark, awkward_dir, "labeled_posts").union(
            synthetic_posts
        ),
        "unlabeled_posts": unlabeled,
        "model_weights": model.to_table(spark),
    }
    for name, df in tables.items():
        df.write.parquet(table_path(data_dir, name))
    predictions_df = models.apply_linear_model(spark, data_dir)
    assert row_multiset(predictions_df) == row_multiset(
        trained.predict(unlabeled), *POST_KEY, *SCORE_COLUMNS, *PREDICTIONS
    )
    explanation_df = text.explain_model_buckets(spark, data_dir).where(
        "top_gram = 'ΨΩ'"
    )
    assert set(row_multiset(explanation_df, "feature_index", "top_occurrences")) == {
        (30 + bucket, 999)
    }


def test_weights_are_never_dropped_silently(spark):
    valid_row = ("like", 0, 1.0)
    with pytest.raises(ValueError, match=f"unknown index {MODEL_WIDTH}"):
        LinearModel.from_table(
            _make_weight_table(spark, ("x", 0, 1.0), ("like", MODEL_WIDTH, 1.0))
        )
    with pytest.warns(UserWarning, match="share"):
        model = LinearModel.from_table(
            _make_weight_table(spark, valid_row, ("share", 0, 1.0))
        )
    assert (model.weights.sum(), model.gram_hash) == (1, "md5")


def test_promotion_saves_best_model_to_fixed_path(
    spark, awkward_dir, folds, trained, tmp_path
):
    unlabeled = read_table(spark, awkward_dir, "unlabeled_posts")
    output_dir = str(tmp_path)
    unknown_weights = [("share", 0, 1.0), ("like", MODEL_WIDTH, 1.0)]
    stored_weights = _make_weight_table(
        spark, *[(name, -1, float(np.log(778))) for name in TARGETS], *unknown_weights
    )
    viral_posts = folds.validation.selectExpr(
        *POST_KEY, "post_time", "777", "777", "777", "content"
    )
    for history, expected_model in [
        (folds.history, "fresh"),
        (folds.fit.union(viral_posts), "stored"),
    ]:
        result_df = train_and_promote_model(
            split_by_time(history), unlabeled, stored_weights, output_dir
        )
        unlabeled_preds = result_df.where("fold = 'unlabeled'")
        assert set(row_multiset(result_df, "model", *candidate_columns("stored"))) == {
            (expected_model, 777, 777, 777)
        }
        fresh_preds = row_multiset(
            unlabeled_preds, *POST_KEY, *candidate_columns("fresh")
        )
        assert fresh_preds == row_multiset(
            trained.predict(unlabeled), *POST_KEY, *PREDICTIONS
        )
        reloaded_preds = TextPredictor.load(spark, f"{output_dir}/model").predict(
            unlabeled
        )
        selected_preds = row_multiset(
            unlabeled_preds, *POST_KEY, *candidate_columns(expected_model)
        )
        assert row_multiset(reloaded_preds, *POST_KEY, *PREDICTIONS) == selected_preds
        expected_lines = sorted(
            row[0] for row in unlabeled_preds.select(format_result_line()).collect()
        )
        assert sorted(read_result_lines(f"{output_dir}/result")) == expected_lines
    assert set(
        row_multiset(spark.read.parquet(f"{output_dir}/unknown_weights"))
    ) == set(unknown_weights)


def test_hashed_design_matrix_trains_identical_model(folds, trained):
    matrix_predictor = train_text_predictor(folds, design=design_matrix)
    assert np.array_equal(matrix_predictor.model.weights, trained.model.weights)


def test_model_learns_signal_captured_only_by_custom_vectorizer(spark):
    # The two texts have the same length and the same 2-grams and 3-grams.
    examples = [("aabaacaa", 20), ("aacaabaa", 5)] * 1000
    rows = [
        ("a", f"m{i}", datetime(2015, month, 1), count, count, count, content)
        for i, (content, count) in enumerate(examples)
        for month in (6, 7)
    ]
    posts = create_local_df(spark, rows, TABLE_SCHEMAS["labeled_posts"])
    whole_text_tokenizer = SQLTransformer(
        statement="SELECT *, array(content) AS tokens FROM __THIS__"
    )
    hashing_tf = HashingTF(
        inputCol="tokens", outputCol="text_vector", numFeatures=2**18
    )
    design = partial(
        custom_design_matrix,
        vectorizer=PipelineModel([whole_text_tokenizer, hashing_tf]),
    )
    predictions_df = train_text_predictor(split_by_time(posts), design=design).predict(
        posts
    )
    assert set(row_multiset(predictions_df, "like_count", "like_pred")) == {
        (20, 20),
        (5, 5),
    }


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_character_weights_reproduce_reported_loss_and_beat_numeric_baseline(
    spark, tables_root, scale
):
    data_dir = f"{tables_root}/{scale}"
    result = models.train_on_custom_vectorizer(spark, data_dir).toPandas()
    posts = fit_fold(read_table(spark, data_dir, "labeled_posts"))
    features = feature_table(posts, author_profiles(posts))
    (numeric_baseline,) = fit_numeric_models(features, penalty=1e-9)
    rows = collect_dicts(features)
    char_indices = (
        [30 + ord(character) for character in row["content"] or ""] for row in rows
    )
    sparse_vectors = [
        np.unique(indices, return_counts=True) for indices in char_indices
    ]
    numeric_matrix = np.array(
        [[row[name] for name in NUMERIC_FEATURES] for row in rows]
    )
    for target, baseline_loss in zip(TARGETS, numeric_baseline.objectives):
        target_rows = result[result.target_name == target]
        assert set(target_rows.feature_index) == {
            *range(-1, 30),
            *np.concatenate([idx for idx, _ in sparse_vectors]),
        }
        weights = np.zeros(sys.maxunicode + 32)
        weights[target_rows.feature_index] = target_rows.weight
        scores = weights[-1] + numeric_matrix @ weights[:30]
        scores += [
            weights[idx] @ freqs / np.linalg.norm(freqs) if len(idx) else 0
            for idx, freqs in sparse_vectors
        ]
        errors = abs(scores - np.log1p([row[f"{target}_count"] for row in rows]))
        sample_weights = [
            brute_force.weight([row[name] for name in COUNTS]) for row in rows
        ]
        huber_loss = np.mean(
            sample_weights
            * np.where(errors <= 0.1, errors**2 / 2, 0.1 * errors - 0.005)
        )
        assert (
            target_rows.fit_loss.to_numpy() == pytest.approx(huber_loss)
            and huber_loss < baseline_loss
        )
