"""Test n-gram counts, sketches and hashed vectors against a pure-Python reference."""

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml import Pipeline, Transformer
from pyspark.ml.feature import CountVectorizer, Tokenizer
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import array, col, length, lit

from ripplecast.functions import grams
from ripplecast.operators import vectors
from ripplecast.operators.features import feature_table
from ripplecast.operators.folds import EmptyFoldError
from ripplecast.operators.profiles import author_profiles
from ripplecast.plans import features, text
from ripplecast.schema import MODEL_WIDTH, NUMERIC_FEATURES, TEXT_BUCKETS
from ripplecast.sources.tables import read_table
from tests import brute_force
from tests.rows import row_multiset, collect_dicts, labeled

EDGE_CHARACTERS = st.sampled_from("a\x00\U0010ffff\ufeff \t\x1f\u2028\u3000\u3001")
TEXTS = st.lists(st.lists(st.characters(codec="utf-8") | EDGE_CHARACTERS).map("".join))


def _indexed_ngrams(texts):
    return [
        (row, gram)
        for row, content in enumerate(texts)
        for gram in brute_force.grams(content)
    ]


@given(TEXTS)
@settings(database=None, deadline=None)
def test_batch_ngram_counts_match_brute_force(texts):
    result = grams.count_ngrams(pa.array(texts, pa.string()))
    ngrams = grams.decode_ngrams(result.codes).to_pylist()
    actual = {
        (row, ngrams[gram]): n
        for row, gram, n in zip(result.row, result.gram, result.count)
    }
    assert actual == Counter(_indexed_ngrams(texts))


@given(TEXTS)
@settings(database=None, deadline=None)
def test_md5_buckets_match_brute_force(texts):
    hashed = grams.hash_texts(pa.array(texts, pa.string()), "md5")
    expected = Counter(
        (row, brute_force.md5_bucket(gram)) for row, gram in _indexed_ngrams(texts)
    )
    row_indices = np.arange(len(texts)).repeat(hashed.sizes)
    assert dict(zip(zip(row_indices, hashed.bucket), hashed.count)) == expected


def test_default_hash_distributes_similar_ngrams_uniformly():
    ideographs = [chr(0x4E00 + offset) for offset in range(512)]
    bigrams = [first + second for first in ideographs for second in ideographs]
    bucket_counts = np.bincount(
        grams.hash_texts(pa.array(bigrams)).bucket, minlength=TEXT_BUCKETS
    )
    assert bucket_counts.var() == pytest.approx(bucket_counts.mean(), rel=0.05)


def test_text_slices_preserve_all_texts_intact():
    texts = pa.array(["", "a" * 2_500_000, "bc", "d" * 600_000, "e" * 600_000])
    chunks = [texts[text_slice] for text_slice in grams.text_slices(texts)]
    assert len(chunks) > 1
    assert pa.concat_arrays(chunks).equals(texts)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def posts(spark, data_dir):
    return collect_dicts(read_table(spark, data_dir, "labeled_posts"))


def _get_ngram_buckets(distinct_ngrams):
    """Map each n-gram to its hash bucket, computed independently of any post."""
    _, codes = grams.encode_ngrams(pa.array(distinct_ngrams))
    return dict(zip(grams.decode_ngrams(codes).to_pylist(), grams.mixed_buckets(codes)))


def test_hashed_text_vectors(spark, data_dir, posts):
    rows = collect_dicts(text.hashed_text_vectors(spark, data_dir))
    multisets = [
        Counter((r["uid"], r["mid"], r["content"]) for r in records)
        for records in (rows, posts)
    ]
    assert multisets[0] == multisets[1]
    bucket_by_ngram = _get_ngram_buckets(
        list({g for post in posts for g in brute_force.grams(post["content"])})
    )
    for row in rows:
        ngrams = brute_force.grams(row["content"])
        expected = sorted(Counter(bucket_by_ngram[gram] for gram in ngrams).items())
        l2_norm = math.hypot(*(count for _, count in expected))
        assert (row["gram_count"], row["distinct_grams"]) == (
            len(ngrams),
            len(set(ngrams)),
        )
        assert list(zip(row["buckets"], row["bucket_counts"])) == expected
        assert np.allclose(
            row["bucket_values"], [count / l2_norm for _, count in expected], 1e-12
        )


def test_approx_frequent_ngrams_are_within_error_bounds(
    spark, data_dir, posts, configure
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 200)
    exact = Counter(
        gram for post in posts for gram in brute_force.grams(post["content"])
    )
    total = exact.total()
    rows = text.approx_frequent_ngrams(spark, data_dir).collect()
    assert {row.gram for row in rows} >= {
        g for g, n in exact.items() if n >= 0.0005 * total
    }
    for row in rows:
        assert row.total_occurrences == total
        assert exact[row.gram] >= 0.0004 * total
        assert abs(row.estimated_occurrences - exact[row.gram]) <= 0.0001 * total


def test_cardinalities_are_within_five_percent(spark, data_dir, posts):
    posts_by_period = defaultdict(list, all=posts)
    for post in posts:
        if post["post_time"]:
            posts_by_period[f"{post['post_time']:%Y-%m}"].append(post)
    rows = text.approx_monthly_cardinalities(spark, data_dir).collect()
    assert sorted(row.period for row in rows) == sorted(posts_by_period)
    for period, post_count, *estimates in rows:
        exact = [
            len({post["uid"] for post in posts_by_period[period]} - {None}),
            len({post["mid"] for post in posts_by_period[period]} - {None}),
            len(
                {
                    gram
                    for post in posts_by_period[period]
                    for gram in brute_force.grams(post["content"])
                }
            ),
        ]
        assert post_count == len(posts_by_period[period])
        assert estimates == pytest.approx(exact, rel=0.05, abs=2)


def test_design_matrix_numeric_values_match_feature_table(spark, data_dir):
    id_cols = ["fold", "uid", "mid", "post_time"]
    numeric_cols = [col("numeric_values")[i] for i in range(len(NUMERIC_FEATURES))]
    matrix_df = features.design_matrix(spark, data_dir)
    assert row_multiset(matrix_df.select(*id_cols, *numeric_cols)) == row_multiset(
        features.feature_table(spark, data_dir)
    )


def test_design_vectors_append_text_vector_to_numeric_features(awkward_posts):
    features_df = feature_table(awkward_posts, author_profiles(awkward_posts))
    matrix_df = vectors.design_matrix(features_df).withColumn(
        "alone", vectors.text_vector()
    )
    for row in matrix_df.collect():
        assert row.text_indices == [30 + bucket for bucket in row.alone.buckets]
        assert row.text_values == row.alone.bucket_values
        assert row.gram_count == len(brute_force.grams(row.content))
        dense = np.zeros(MODEL_WIDTH)
        dense[:30], dense[row.text_indices] = row.numeric_values, row.text_values
        assert np.array_equal(row.features.toArray(), dense)


def test_custom_vectorizer_learns_vocabulary_from_fit_posts_only(spark):
    def make_post_df(mid, content):
        return labeled(spark, ("a", mid, "2015-06-01", (1, 0, 0))).withColumn(
            "content", content
        )

    pipeline = Pipeline(
        stages=[
            Tokenizer(inputCol="content", outputCol="words"),
            CountVectorizer(inputCol="words", outputCol="text_vector"),
        ]
    )
    fit_df = make_post_df("old", lit("rain rain sun"))
    posts_df = make_post_df("new", lit("sun snow")).union(
        make_post_df("blank", lit(None).cast("string"))
    )
    features_df = feature_table(posts_df, author_profiles(fit_df))
    matrix_df = vectors.custom_design_matrix(
        features_df, vectors.fit_vectorizer(pipeline, fit_df)
    )
    actual = {row.mid: list(row.features.toArray()[30:]) for row in matrix_df.collect()}
    assert actual == {"new": [0, 1], "blank": [0, 0]}


def test_custom_vectorizer_can_return_dense_vectors(spark):
    class LengthVectorizer(Transformer):
        def _transform(self, dataset):
            values = array(lit(7), length("content"))
            return dataset.withColumn("text_vector", array_to_vector(values))

    posts_df = labeled(spark, ("a", "m", None, (0, 0, 0))).withColumn(
        "content", lit("abc")
    )
    matrix_df = vectors.custom_design_matrix(
        feature_table(posts_df, author_profiles(posts_df)), LengthVectorizer()
    )
    assert list(matrix_df.first().features.toArray()[30:]) == [7, 3]


def test_token_vectorizer_l2_normalizes_text_vectors_in_all_folds(spark, awkward_dir):
    rows = features.design_matrix_custom_vectorizer(spark, awkward_dir).collect()
    numeric_rows = Counter()
    for row in rows:
        dense = np.zeros(row.size)
        dense[:30], dense[row.text_indices] = row.numeric_values, row.text_values
        numeric_rows[(*row[:4], *dense[:30])] += 1
        assert round(np.linalg.norm(dense[30:]), 9) in (0, 1)
    assert len({row.size for row in rows}) == 1
    assert numeric_rows == row_multiset(features.feature_table(spark, awkward_dir))


def test_empty_input_has_zero_cardinalities_and_fails_vectorizer_fit(spark, empty_dir):
    assert list(row_multiset(text.approx_monthly_cardinalities(spark, empty_dir))) == [
        ("all", 0, 0, 0, 0)
    ]
    with pytest.raises(EmptyFoldError):
        features.design_matrix_custom_vectorizer(spark, empty_dir)
