"""Tests for the results and shuffle size of the exact subsequence search on synthetic shingles."""

import random
from itertools import pairwise

import pyarrow as pa
import pytest

from ripplecast.llm import stretches
from ripplecast.storage import stage
from tests.shuffles import get_shuffle_file_sizes, shuffle_bytes_since


def make_unresolved_docs(spark, rows, width):
    starts = [range(len(row) - width + 1) for row in rows]
    min_distinct = [
        min(len(set(row[i : i + width])) for i in offsets)
        for row, offsets in zip(rows, starts)
    ]
    columns = {
        **dict.fromkeys(["id", "key", "doc"], list(range(len(rows)))),
        "first": [0] * len(rows),
        "shingles": rows,
        "open": pa.array(list(map(list, starts)), pa.list_(pa.int32())),
        "fewest": pa.array(min_distinct, pa.int32()),
    }
    return stage(spark.createDataFrame(pa.table(columns)))


def repeats(query, row, percent):
    width = len(query)
    for pos in range(len(row) - width + 1):
        window = set(row[pos : pos + width])
        before = row[max(pos - width + 1, 0) : pos + 1]
        after = row[pos + width - 1 :][:width]
        ends_match = {query[0], query[-1]} <= window or (
            query[0] in before and query[-1] in after
        )
        if ends_match and 100 * len(window & set(query)) >= percent * len(
            window | set(query)
        ):
            return True
    return False


@pytest.mark.parametrize(("width", "percent", "per_row"), [(4, 50, 2048), (7, 75, 3)])
def test_finds_earliest_source_for_each_subsequence(
    spark, monkeypatch, width, percent, per_row
):
    monkeypatch.setattr(stretches, "_SOURCES_PER_ROW", per_row)
    rng = random.Random(width)
    shingles = [rng.getrandbits(64) - (1 << 63) for _ in range(16)]
    rows = [rng.choices(shingles, k=rng.randrange(width, 70)) for _ in range(30)]
    expected = {
        (doc, pos): source
        for doc, row in enumerate(rows)
        for pos in range(len(row) - width + 1)
        for source in reversed(range(doc))
        if repeats(row[pos : pos + width], rows[source], percent)
    }
    actual = stretches.find_earliest_sources(
        make_unresolved_docs(spark, rows, width), width, percent
    ).collect()
    assert len(expected) > 100
    assert sorted(actual) == sorted(
        (*location, source) for location, source in expected.items()
    )


def test_texts_of_common_phrases_are_not_shuffled_once_per_subsequence(
    spark, monkeypatch
):
    monkeypatch.setattr(stretches, "settle", stage)
    rng = random.Random(5)
    phrases = [
        [rng.getrandbits(63) for _ in range(rng.randrange(6, 16))] for _ in range(14)
    ]
    transitions = [
        [[rng.getrandbits(63) for _ in range(4)] for _ in phrases] for _ in phrases
    ]
    orders = [rng.sample(range(len(phrases)), 7) for _ in range(600)]
    rows = [
        sum((phrases[a] + transitions[a][b] for a, b in pairwise(order)), [])
        for order in orders
    ]
    df = make_unresolved_docs(spark, rows, 46)
    sizes_before = get_shuffle_file_sizes(spark)
    sources_df = stretches.find_earliest_sources(df, 46, 75)
    assert sources_df.count() > 1000
    assert shuffle_bytes_since(spark, sizes_before) < 25 * 8 * sum(map(len, rows))
