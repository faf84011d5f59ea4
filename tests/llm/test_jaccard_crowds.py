"""Tests for near-duplicate removal on clusters that span many shards, using synthetic texts."""

import random
from itertools import combinations

from ripplecast.llm import jaccard
from ripplecast.llm.jaccard import JaccardSettings, drop_near_duplicates
from tests.llm.corpus import random_words, make_shingles, texts, words_of

SMALL_SHARDS = JaccardSettings(shard_records=4, crowd_shards=1)


def generate_variants(words, count, max_edits, seed):
    rng = random.Random(seed)
    for i in range(count):
        edited = list(words)
        for pos in rng.sample(range(len(words)), rng.randint(1, max_edits)):
            edited[pos] = f"edit{seed}x{i}"
        yield " ".join(edited)


def expected_representative_ids(rows):
    shingles = {doc_id: set(make_shingles(words_of(text), 5)) for doc_id, text in rows}
    roots = {doc_id: doc_id for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        if 4 * len(shingles[a] & shingles[b]) >= 3 * len(shingles[a] | shingles[b]):
            low, high = sorted((roots[a], roots[b]))
            roots = {
                doc_id: low if root == high else root for doc_id, root in roots.items()
            }
    return sorted(set(roots.values()))


def get_deduplicated_ids(spark, rows):
    deduplicated_df = drop_near_duplicates(texts(spark, rows), SMALL_SHARDS)
    return sorted(row.doc_id for row in deduplicated_df.collect())


def test_handles_outliers_and_bridge_edges_between_large_clusters(spark):
    words = random_words(260, "bridged")
    # Two dense clusters connected only by their last texts, a sparse cluster, and a chain.
    corpus = [
        *generate_variants(words[:200], 25, 1, 1),
        *generate_variants(words[45:245], 25, 1, 2),
    ]
    corpus += [" ".join(words[10:210]), " ".join(words[37:237])]
    corpus += generate_variants(random_words(120, "loose"), 60, 4, 3)
    chain = random_words(400, "chain")
    corpus += [" ".join(chain[start : start + 100]) for start in range(0, 300, 10)]
    rows = list(enumerate(corpus + corpus[:3]))
    expected = expected_representative_ids(rows)
    assert 25 not in expected and len(expected) > 10
    assert get_deduplicated_ids(spark, rows) == expected


def test_large_cluster_avoids_comparing_all_shard_pairs(spark, monkeypatch):
    original_search, pair_counts = jaccard._search, []

    def counting_search(records, shard_pairs, settings):
        pair_counts.append(shard_pairs.count())
        return original_search(records, shard_pairs, settings)

    monkeypatch.setattr(jaccard, "_search", counting_search)
    rows = list(enumerate(generate_variants(random_words(150, "crowd"), 800, 1, 4)))
    assert get_deduplicated_ids(spark, rows) == [0]
    # An exhaustive search of the 200 shards would compare 20,100 pairs.
    assert sum(pair_counts) < 1000
