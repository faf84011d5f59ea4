"""Corpus-level character n-gram statistics for posts.

Each task pre-aggregates its texts before the shuffle, so an n-gram found in every post produces
one row per task rather than one per post. N-grams are shuffled as integer codes and decoded last.
"""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    count_distinct,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    spark_partition_id,
    xxhash64,
)

from ripplecast.functions.calendar import month_start
from ripplecast.functions.grams import (
    GRAM_HASHES,
    count_ngrams,
    encode_ngrams,
    decode_ngrams,
    slice_batches,
)
from ripplecast.functions.text import text_or_empty
from ripplecast.operators.engagement import with_residuals
from ripplecast.operators.folds import union_posts
from ripplecast.schema import NUMERIC_FEATURES
from ripplecast.skew import task_count, ensure_min_parallelism
from ripplecast.storage import checkpoint_with_metrics, create_local_df

Batches = Iterator[pa.RecordBatch]

# HyperLogLog sketches with 2 ** 14 registers have a standard error of 0.8%.
_SKETCH_BITS = 14
# Counting n-grams by post and author takes a few hundred bytes of working memory per character.
_CHARACTERS_PER_PART = 100_000


def gram_frequencies(posts: DataFrame) -> DataFrame:
    """Count each n-gram's ``occurrences`` and the number of ``posts`` containing it."""
    decoded = _count_gram_codes(posts).withColumn("gram", _decode_gram("code"))
    return decoded.selectExpr(
        "gram", "length(gram) AS gram_length", "occurrences", "posts"
    )


def find_frequent_grams(
    posts: DataFrame, share: float = 0.0005, error: float = 0.0001
) -> DataFrame:
    """Find all n-grams with at least ``share`` of all occurrences, and none below ``share - error``.

    Each task maintains a fixed-size Misra-Gries summary. The summaries are mergeable (Agarwal et
    al., 2012), and their sum undercounts an n-gram by less than ``error`` times total occurrences.
    """
    max_counters = math.ceil(2 / error)

    def summarize_partition(batches: Batches) -> Batches:
        codes = np.empty(0, np.int64)
        counts = np.empty(0, np.int64)
        total = 0
        for batch in slice_batches(batches):
            _, batch_codes = encode_ngrams(batch["text"])
            merged_codes, freqs = np.unique(
                np.concatenate([codes, batch_codes]), return_counts=True
            )
            freqs[np.searchsorted(merged_codes, codes)] += counts - 1
            if len(freqs) > max_counters:
                freqs -= np.sort(freqs)[-max_counters - 1]
            codes = merged_codes[freqs > 0]
            counts = freqs[freqs > 0]
            total = total + len(batch_codes)
        # No n-gram encodes to 0, so use it as a sentinel row for the exact total.
        yield pa.record_batch(
            {"code": np.append(codes, 0), "seen": np.append(counts, total)}
        )

    summaries = _select_text(posts).mapInArrow(
        summarize_partition, "code bigint, seen bigint"
    )
    merged, metrics = checkpoint_with_metrics(
        summaries.groupBy("code").agg(F.sum("seen").alias("seen")),
        total=expr("coalesce(sum(if(code = 0, seen, 0)), 0)"),
    )
    is_frequent = col("seen") >= (share - error / 2) * metrics["total"]
    return merged.filter((col("code") != 0) & is_frequent).select(
        _decode_gram("code").alias("gram"),
        col("seen").alias("estimated_occurrences"),
        lit(metrics["total"]).cast("bigint").alias("total_occurrences"),
    )


def estimate_monthly_cardinalities(posts: DataFrame) -> DataFrame:
    """Count rows and estimate distinct authors, posts and n-grams, per month and for ``all``.

    Only HyperLogLog sketches are shuffled, and the overall estimates merge the monthly sketches.
    """

    def extract_distinct_codes(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            for month in pc.unique(batch["month"]):
                month_mask = pc.is_in(batch["month"], pa.repeat(month, 1))
                codes = np.sort(encode_ngrams(batch["text"].filter(month_mask))[1])
                codes = codes[np.diff(codes, prepend=0) > 0]
                yield pa.record_batch(
                    {"month": pa.repeat(month, len(codes)), "code": codes}
                )

    posts_with_month = posts.withColumn("month", month_start())
    id_sketches = posts_with_month.groupBy("month").agg(
        count("*").alias("posts"),
        *[
            expr(
                f"hll_sketch_agg(nvl2({key}, xxhash64({key}), NULL), {_SKETCH_BITS}) AS {name}"
            )
            for name, key in [("distinct_authors", "uid"), ("distinct_posts", "mid")]
        ],
    )
    gram_sketches = (
        _select_text(posts_with_month, "month")
        .mapInArrow(extract_distinct_codes, "month date, code bigint")
        .groupBy("month")
        .agg(hll_sketch_agg("code", _SKETCH_BITS).alias("distinct_grams"))
    )
    estimates = [
        hll_sketch_estimate(hll_union_agg(name, True)).alias(name)
        for name in ("distinct_authors", "distinct_posts", "distinct_grams")
    ]
    empty_input_fallback = create_local_df(posts.sparkSession, [(0,)], "posts bigint")
    return (
        union_posts(id_sketches, gram_sketches, empty_input_fallback)
        .withColumn("period", expr("explode(array('all', left(string(month), 7)))"))
        .filter("period IS NOT NULL")
        .groupBy("period")
        .agg(F.sum("posts").alias("posts"), *estimates)
    )


def gram_lift(posts: DataFrame, min_posts: int = 20) -> DataFrame:
    """Compute engagement lift over the author baseline for n-grams in at least ``min_posts`` posts.

    Counting distinct authors per n-gram would shuffle a row for nearly every n-gram of every post.
    Sorting by author is much cheaper, as most authors then fit in one batch and are counted
    locally. Only authors at batch boundaries or with a lot of text, such as a hot key spanning
    many tasks, have their IDs shuffled for a distinct count in Spark.
    """
    sorted_posts = (
        with_residuals(posts)
        .select("uid", "residual", text_or_empty().alias("text"))
        .withColumn("spread", xxhash64("text", spark_partition_id()))
        .repartitionByRange(task_count(posts.sparkSession), "uid", "spread")
        # Use a total ordering so that a retried task produces the same batch boundaries.
        .sortWithinPartitions("uid", "spread", "residual")
    )
    schema = (
        "code bigint, posts bigint, residual double, authors bigint, edge_uid string"
    )
    sum_aggs = [F.sum(name).alias(name) for name in ("posts", "residual", "authors")]
    return (
        sorted_posts.mapInArrow(_sum_grams_by_author, schema)
        .groupBy("code")
        .agg(*sum_aggs, count_distinct("edge_uid").alias("edge_authors"))
        .filter(col("posts") >= min_posts)
        .withColumn("gram", _decode_gram("code"))
        .selectExpr(
            "gram",
            "posts",
            "authors + edge_authors AS authors",
            "exp(residual / posts) AS lift",
        )
    )


def explain_buckets(weights: DataFrame, posts: DataFrame, gram_hash: str) -> DataFrame:
    """Join each text weight of a saved model to stats on the ``posts`` n-grams in its hash bucket.

    ``gram_hash`` must match the model's hash. N-grams are aggregated first, so each is hashed once.
    """

    @arrow_udf("bigint")
    def hash_to_bucket(codes: pa.Array) -> pa.Array:
        return pa.array(GRAM_HASHES[gram_hash](codes.to_numpy()), pa.int64())

    native_hash_exprs = {"md5": expr("bigint(conv(left(md5(gram), 4), 16, 10))")}
    bucket = native_hash_exprs.get(
        gram_hash, hash_to_bucket.asNondeterministic()("code")
    )
    bucket_offset = len(NUMERIC_FEATURES)
    text_weights = weights.filter(col("feature_index") >= bucket_offset)
    most_frequent = expr("min(struct(-occurrences AS rank, gram))")
    bucket_stats = (
        _count_gram_codes(posts)
        .withColumn("gram", _decode_gram("code"))
        .withColumn("feature_index", bucket + bucket_offset)
        .join(text_weights, "feature_index", "left_semi")
        .groupBy("feature_index")
        .agg(
            count("*").alias("distinct_grams"),
            F.sum("occurrences").alias("occurrences"),
            most_frequent["gram"].alias("top_gram"),
            F.max("occurrences").alias("top_occurrences"),
        )
    )
    return (
        text_weights.join(bucket_stats, "feature_index", "left")
        .select("target_name", "feature_index", "weight", *bucket_stats.columns[1:])
        .fillna(0)
    )


def _select_text(posts: DataFrame, *extra_cols: str) -> DataFrame:
    return ensure_min_parallelism(
        posts.select(*extra_cols, text_or_empty().alias("text"))
    )


def _decode_gram(code: str) -> Column:
    @arrow_udf("string")
    def decode_ngrams_udf(codes: pa.Array) -> pa.Array:
        return decode_ngrams(codes.to_numpy())

    # Mark as nondeterministic so Spark cannot push a later join, and this UDF, below the aggregate.
    return decode_ngrams_udf.asNondeterministic()(code)


def _count_gram_codes(posts: DataFrame) -> DataFrame:
    def count_grams_per_batch(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            ngrams = count_ngrams(batch["text"])
            yield pa.record_batch(
                {
                    "code": ngrams.codes,
                    "occurrences": np.bincount(ngrams.gram, ngrams.count).astype(
                        np.int64
                    ),
                    "posts": np.bincount(ngrams.gram),
                }
            )

    return (
        _select_text(posts)
        .mapInArrow(
            count_grams_per_batch, "code bigint, occurrences bigint, posts bigint"
        )
        .groupBy("code")
        .agg(F.sum("occurrences").alias("occurrences"), F.sum("posts").alias("posts"))
    )


def _sum_grams_by_author(batches: Batches) -> Batches:
    """Yield partial aggregates per n-gram for each chunk from :func:`_split_batch_by_author`."""
    for batch in filter(len, batches):
        for chunk, author_idx, is_complete in _split_batch_by_author(batch):
            ngrams = count_ngrams(chunk["text"])
            is_first_use = (
                np.diff(ngrams.gram << 32 | author_idx[ngrams.row], prepend=-1) > 0
            )
            residual_sums = np.bincount(
                ngrams.gram, chunk["residual"].to_numpy()[ngrams.row]
            )
            edge_uid = pa.scalar(None, pa.string()) if is_complete else chunk["uid"][0]
            yield pa.record_batch(
                {
                    "code": ngrams.codes,
                    "posts": np.bincount(ngrams.gram),
                    "residual": pa.array(residual_sums, pa.float64()),
                    "authors": np.bincount(ngrams.gram[is_first_use]) * is_complete,
                    "edge_uid": pa.repeat(edge_uid, len(ngrams.codes)),
                }
            )


def _split_batch_by_author(
    batch: pa.RecordBatch,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, bool]]:
    """Split an author-sorted batch into small ``(chunk, author_idx, is_complete)`` slices.

    A complete chunk contains all posts of its authors. An incomplete chunk has a single author,
    who is at a batch boundary or has too much text to fit in one chunk.
    """
    author_idx = pc.dictionary_encode(batch["uid"]).indices.to_numpy()
    lengths = pc.utf8_length(batch["text"]).to_numpy()
    author_chars = np.bincount(author_idx, lengths)
    is_complete = author_chars <= _CHARACTERS_PER_PART
    is_complete[[0, -1]] = False
    offsets = np.where(
        is_complete[author_idx], author_chars.cumsum()[author_idx], lengths.cumsum()
    )
    split_key = np.where(is_complete[author_idx], -1, author_idx)
    is_boundary = (np.diff(offsets // _CHARACTERS_PER_PART) != 0) | (
        np.diff(split_key) != 0
    )
    for start, stop in pairwise(
        [0, *(np.flatnonzero(is_boundary) + 1).tolist(), len(batch)]
    ):
        yield batch[start:stop], author_idx[start:stop], is_complete[author_idx[start]]
