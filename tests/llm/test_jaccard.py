"""Tests for the Jaccard similarity join and its helpers against brute-force references."""

import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ripplecast.llm import postings
from ripplecast.llm.components import connected_components
from ripplecast.llm.divide_skip import merge_skip
from ripplecast.llm.jaccard import (
    JaccardSettings,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from ripplecast.storage import create_local_df
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    random_words,
    random_text,
    make_shingles,
    texts,
    with_conflicting_columns,
    words_of,
)


def brute_force_jaccard(rows, width=5, percent=75):
    shingle_sets = [make_shingles(words_of(text), width) for _, text in rows]

    def is_similar(a, b):
        return a and b and 100 * len(a & b) >= percent * (len(a) + len(b) - len(a & b))

    neighbors = [
        {i for i, b in enumerate(shingle_sets) if is_similar(a, b)}
        for a in shingle_sets
    ]
    result = Counter()
    for i, (doc_id, _) in enumerate(rows):
        visited, frontier = set(), {i}
        while frontier:
            visited |= frontier
            frontier = set().union(*(neighbors[node] for node in frontier)) - visited
        component = min({rows[node][0] for node in visited} - {None}, default=None)
        result[doc_id, len(shingle_sets[i]), component, len(neighbors[i] - {i})] += 1
    return result


def generate_near_duplicates(seed):
    """Generate rows by repeatedly editing a few base texts, so many pairs are near the threshold."""
    rng, corpus = random.Random(seed), []
    for group in range(6):
        variants = [random_words(rng.choice([12, 40, 90]), group, vocabulary=300)]
        for _ in range(24):
            words = list(rng.choice(variants))
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randrange(2)] = random_words(
                rng.randrange(3), pos, 300
            )
            variants.append(words)
        corpus += [" ".join(words) for words in variants]
    rng.shuffle(corpus)
    return list(enumerate(corpus))


LONG_TEXT = random_text(30_000, "long")
EDGE_ROWS = [
    (1000, None),
    (1001, ""),
    (1002, " \t\n"),
    (1003, "One two"),
    (1004, "one\nTWO"),
    (1005, "two one"),
    (1006, "a b c d e f g h"),
    (
        1007,
        "a b c d e f g",
    ),  # Shares 3 of 4 shingles with 1006: exactly at the threshold.
    (1008, "a b c d e f"),
    (1009, LONG_TEXT),
    (-5, LONG_TEXT + " and a little more"),
    (1010, "twice the same row"),
    (1010, "twice the same row"),
    (1010, "the same id on another text"),
    (None, "One two"),
    (None, "no id and no partner"),
]


def classes(spark, rows, settings=JaccardSettings()):
    docs = with_conflicting_columns(texts(spark, rows))
    return Counter(map(tuple, cluster_near_duplicates(docs, settings).collect()))


def test_clusters_and_neighbor_counts_match_brute_force(spark):
    rows = generate_near_duplicates(1) + EDGE_ROWS
    expected = brute_force_jaccard(rows)
    assert {(1006, 4, 1006, 1), (1007, 3, 1006, 1), (1008, 2, 1008, 0)} <= set(expected)
    assert classes(spark, rows) == expected


def test_small_shards_salting_and_multi_hop_fan_out_match_brute_force(
    spark, monkeypatch, configure
):
    configure("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(postings, "POSTINGS_PER_BUCKET", 2000)
    monkeypatch.setattr(postings, "POSTINGS_PER_SALT", 20)
    monkeypatch.setattr(postings, "MAX_FAN_OUT", 3)
    monkeypatch.setattr(postings, "_DOCUMENT_STRIDE", 1)
    monkeypatch.setattr(postings, "_POSTING_STRIDE", 1)
    rows = generate_near_duplicates(2)
    rows += [(500 + i, rows[0][1]) for i in range(75)]
    custom_settings = JaccardSettings(shingle_words=3, min_percent=60, shard_records=4)
    assert classes(spark, rows, custom_settings) == brute_force_jaccard(rows, 3, 60)


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    deduplicated = drop_near_duplicates(
        with_conflicting_columns(texts(spark, EDGE_ROWS))
    ).collect()
    assert Counter(row.doc_id for row in deduplicated) == Counter(
        [1000, 1001, 1002, 1003, 1005, 1006, 1008, -5, 1010, 1010, None]
    )
    assert_conflicting_columns_preserved(deduplicated)


def test_empty_input_returns_no_clusters(spark):
    assert not classes(spark, [])


def test_rejects_zero_threshold():
    with pytest.raises(ValueError):
        JaccardSettings(min_percent=0)


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.sets(st.integers(0, 30), min_size=1), st.integers(1, 4)),
        max_size=8,
    ),
    st.integers(1, 12),
)
def test_merge_skip_matches_brute_force_counts(weighted, threshold):
    totals = Counter()
    for ids, weight in weighted:
        totals.update(dict.fromkeys(ids, weight))
    lists = [sorted(ids) for ids, _ in weighted]
    weights = [weight for _, weight in weighted]
    expected = sorted(entry for entry in totals.items() if entry[1] >= threshold)
    assert list(merge_skip(lists, weights, threshold)) == expected


def test_connected_components_on_shuffled_chain_and_star_graph(spark):
    chain = random.Random(0).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((900, leaf) for leaf in range(200, 260)),
        (7, 7),
        (999, 999),
    ]
    actual = dict(
        connected_components(create_local_df(spark, edges, "a long, b long")).collect()
    )
    assert actual == dict.fromkeys(range(1, 100), 0) | dict.fromkeys(
        [*range(201, 260), 900], 200
    )
