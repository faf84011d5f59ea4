"""Tests that n-gram lift uses bounded memory regardless of text volume. All posts are synthetic."""

import tracemalloc
from collections import defaultdict
from random import Random

import pyarrow as pa

from ripplecast.operators import ngrams
from ripplecast.sources.tables import TABLE_SCHEMAS
from ripplecast.storage import create_local_df
from tests import brute_force


def _posts(num_posts):
    """Generate ``(uid, text)`` pairs sorted by uid, skewed so the middle author has a third."""
    rng = Random(num_posts)
    alphabet = [chr(0x4E00 + i) for i in range(30)]
    skewed_ids = [
        num_posts // 2 if num_posts < 3 * i < 2 * num_posts else i
        for i in range(num_posts)
    ]
    return [(f"u{i // 7:05}", "".join(rng.choices(alphabet, k=90))) for i in skewed_ids]


def _measure_peak_bytes(num_posts):
    uids, texts = zip(*_posts(num_posts))
    batch = pa.record_batch({"uid": uids, "residual": [0.0] * num_posts, "text": texts})
    tracemalloc.start()
    try:
        assert sum(map(len, ngrams._sum_grams_by_author(iter([batch]))))
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_peak_memory_does_not_scale_with_batch_size():
    assert _measure_peak_bytes(10_000) < 1.5 * _measure_peak_bytes(2_000)


def test_high_volume_author_is_counted_once_per_ngram(spark, monkeypatch):
    monkeypatch.setattr(ngrams, "task_count", lambda _: 1)
    posts = _posts(6_000)
    uids_by_gram = defaultdict(list)
    for uid, text in posts:
        for gram in set(brute_force.grams(text)):
            uids_by_gram[gram].append(uid)
    rows = [(uid, None, None, 0, 0, 0, text) for uid, text in posts]
    actual = ngrams.gram_lift(
        create_local_df(spark, rows, TABLE_SCHEMAS["labeled_posts"])
    ).collect()
    assert sorted(actual) == sorted(
        (gram, len(uids), len(set(uids)), 1.0)
        for gram, uids in uids_by_gram.items()
        if len(uids) >= 20
    )
