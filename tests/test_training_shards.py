"""Test that training shard sizes stay bounded as the input grows. All posts are synthetic."""

from datetime import datetime
from functools import partial
from random import Random

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.ml import Transformer
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import array_repeat, greatest, length, lit

from ripplecast.models import sgd
from ripplecast.models.blocks import FAN_IN, TrainingBlocks
from ripplecast.models.predictor import train_text_predictor
from ripplecast.models.scales import measure_scales
from ripplecast.operators.features import feature_table
from ripplecast.operators.folds import fit_fold, split_by_time
from ripplecast.operators.profiles import author_profiles
from ripplecast.operators.vectors import (
    CharacterCountVectorizer,
    custom_design_matrix,
    fit_vectorizer,
)
from ripplecast.plans import models, runs
from ripplecast.sources.tables import TABLE_SCHEMAS
from ripplecast.storage import create_local_df
from tests.rows import row_multiset
from tests.shuffles import get_shuffle_file_sizes, shuffle_bytes_since

TRAINING_QUERIES = [
    models.fit_huber_regressors,
    runs.forecast_run_with_text_model,
    models.predict_text_model,
    models.promote_text_model,
    runs.tune_text_blend_weight,
    models.tune_text_model,
    models.train_on_custom_vectorizer,
]


class _ShardingComplete(Exception):
    """Raised to abort training once the shard sizes are known."""


class _DenseVectors(Transformer):
    """Stub embedding that outputs a dense 300-dimensional vector regardless of text length."""

    def _transform(self, dataset):
        values = array_repeat(1 / greatest(length("content"), lit(1)), 300)
        return dataset.withColumn("text_vector", array_to_vector(values))


@pytest.fixture
def shard_sizes(monkeypatch):
    """Provide a function that starts training and returns the text feature bytes per shard."""

    def measure_and_abort(blocks):
        (sizes,) = blocks.aggregate(
            lambda shard: (
                np.array([sum(b.bucket.size * 2 + b.value.nbytes for b in shard)]),
            ),
            lambda partials: (np.concatenate([sizes for (sizes,) in partials]),),
        )
        raise _ShardingComplete(sizes)

    def get_shard_sizes(train_fn, *args):
        with pytest.raises(_ShardingComplete) as exc_info:
            train_fn(*args)
        return exc_info.value.args[0]

    monkeypatch.setattr(sgd, "measure_scales", measure_and_abort)
    return get_shard_sizes


def _make_history(spark, count, repeats=1):
    samples = Random(1).choices([("抽奖送礼", 20), ("天气不错", 5)], k=count)
    padding = "".join(chr(0x4E00 + offset) for offset in range(4 * (repeats - 1)))
    rows = [
        ("a", f"m{i}", datetime(2015, month, 1), likes, likes, likes, content + padding)
        for i, (content, likes) in enumerate(samples)
        for month in (6, 7)
    ]
    return create_local_df(spark, rows, TABLE_SCHEMAS["labeled_posts"])


@pytest.mark.parametrize(
    ("count", "repeats", "shards"), [(200, 5, 2), (2000, 5, 8), (200, 80, 8)]
)
def test_shard_count_scales_with_post_count_and_length(
    spark, shard_sizes, count, repeats, shards
):
    folds = split_by_time(_make_history(spark, count, repeats))
    sizes = shard_sizes(
        train_text_predictor, folds, sgd.SgdSettings(shards=2, shard_bytes=125_000)
    )
    assert len(sizes) == shards and sizes.max() <= 125_000


def test_shard_count_grows_when_vector_entries_exceed_ngram_count(spark, shard_sizes):
    folds = split_by_time(_make_history(spark, 200))
    design_fn = partial(custom_design_matrix, vectorizer=_DenseVectors())
    settings = sgd.SgdSettings(shards=2, shard_bytes=125_000)
    sizes = shard_sizes(train_text_predictor, folds, settings, design_fn)
    assert sizes.sum() == 200 * 300 * 6
    assert len(sizes) == 4 and sizes.max() <= 125_000


def test_shard_count_grows_for_long_texts_with_few_vector_entries(spark, shard_sizes):
    folds = split_by_time(_make_history(spark, 200, 80))
    design_fn = partial(
        custom_design_matrix,
        vectorizer=fit_vectorizer(CharacterCountVectorizer(), folds.fit),
    )
    settings = sgd.SgdSettings(shards=2, shard_bytes=125_000)
    assert len(shard_sizes(train_text_predictor, folds, settings, design_fn)) == 8


def test_model_learns_text_signal_with_added_shards(spark):
    posts_df = _make_history(spark, 2000)
    settings = sgd.SgdSettings(shards=1, shard_bytes=100_000)
    predictions_df = train_text_predictor(split_by_time(posts_df), settings).predict(
        posts_df
    )
    assert set(row_multiset(predictions_df, "like_count", "like_pred")) == {
        (20, 20),
        (5, 5),
    }


def test_aggregating_many_shards_leaves_no_shuffle_data_on_disk(spark, awkward_posts):
    features_df = feature_table(awkward_posts, author_profiles(awkward_posts))
    with TrainingBlocks(features_df.repartition(FAN_IN + 1), 64, "mix") as blocks:
        first_scales = measure_scales(blocks)
        sizes_before = get_shuffle_file_sizes(spark)
        assert measure_scales(blocks).rows == first_scales.rows
        assert shuffle_bytes_since(spark, sizes_before) == 0


@pytest.mark.parametrize("groups", [2, 3])
def test_each_merge_task_reads_one_group_of_partial_aggregates(awkward_posts, groups):
    def record_partition_ids(partials):
        if task_context := TaskContext.get():
            return (np.full(len(partials), task_context.partitionId()),)
        return (np.concatenate([partition_ids for (partition_ids,) in partials]),)

    features_df = feature_table(awkward_posts, author_profiles(awkward_posts))
    with TrainingBlocks(features_df.repartition(groups * FAN_IN), 64) as blocks:
        (partition_ids,) = blocks.aggregate(
            lambda shard: (np.array(len(list(shard))),), record_partition_ids
        )
    assert np.bincount(partition_ids).tolist() == [FAN_IN] * groups


@pytest.mark.parametrize("query", TRAINING_QUERIES)
def test_queries_add_shards_for_large_history(
    spark, awkward_dir, awkward_posts, shard_sizes, monkeypatch, query
):
    # Inflate the per-post size estimate to simulate a 1.5 GB history.
    monkeypatch.setattr(
        sgd, "_BYTES_PER_POST", 1_500_000_000 // fit_fold(awkward_posts).count()
    )
    assert len(shard_sizes(query, spark, awkward_dir)) == 16
