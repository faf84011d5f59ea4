"""An exact Jaccard self-join on word shingles, using T-occurrence search over a sharded index.

1. Deduplicate documents with the same shingle set into one record, so exact duplicates add no work.
2. Build an inverted index of shingles. Prune shingles unique to one record, which cannot contribute
   to an overlap, and then records with too few shingles left.
3. Partition the remaining records into bounded shards, co-locating similar records. Two shards are
   a candidate pair only if they share a prefix token (one of a record's rarest shingles), as any
   linked pair of records must.
4. For each shard pair, each record searches the other shard's inverted lists with DivideSkip.

A shard pair yields link counts and a spanning forest, never record pairs. Counting links within a
group of distinct but similar texts is quadratic in its size, spread over bounded tasks.
Deduplication needs only the components, so it stops searching within a group once it is connected.
Shingles and shingle sets are compared by hashes of at least 48 and 64 bits, respectively.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    greatest,
    isnull,
    least,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from ripplecast.llm.arrays import (
    lengths_to_offsets,
    distinct_by_row,
    from_list_array,
    concat_ranges,
    offsets_to_row_indices,
    row_sums,
    find_run_offsets,
    to_struct_array,
    window_hashes,
)
from ripplecast.llm.components import connected_components
from ripplecast.llm.divide_skip import InvertedLists
from ripplecast.llm.frames import join_lookup, settle, temp_column_name
from ripplecast.llm.postings import (
    COPY,
    KEY_BITS,
    WHOLE,
    Postings,
    map_reduce_postings,
    repeated,
)
from ripplecast.llm.words import split_words, make_text_udf
from ripplecast.skew import LookupTable, salted_join

_TOP_FREQUENCY = (1 << (63 - KEY_BITS)) - 1


@dataclass(frozen=True)
class JaccardSettings:
    """Similarity and sharding settings for the Jaccard self-join.

    Two documents are linked if their sets of shingles, each ``shingle_words`` words long, have a
    Jaccard similarity of at least ``min_percent``. The other settings only affect how the work is
    partitioned, never the result. Pre-clustering adds stages, which pay off once similar texts
    fill more than ``crowd_shards`` shards.
    """

    shingle_words: int = 5
    min_percent: int = 75
    shard_records: int = 128
    shard_shingles: int = 1 << 19
    crowd_shards: int = 64

    def __post_init__(self) -> None:
        if not 0 < self.min_percent <= 100:
            raise ValueError("min_percent must be from 1 to 100")


def cluster_near_duplicates(
    docs: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each input row.

    Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle width
    forms a single shingle. A null or wordless text has no shingles and no links. ``component_id``
    is the smallest ``doc_id`` in the connected component, or null if all are null. ``n_links``
    counts the other directly linked rows, including duplicates of the row. Other columns are
    ignored, and empty input gives an empty result.
    """
    components = _assign_components(docs, settings, _find_all_links)
    component_id = col("leader.doc_id").alias("component_id")
    return components.select("member.doc_id", "n_shingles", component_id, "n_links")


def drop_near_duplicates(
    docs: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> DataFrame:
    """Keep one row, with all its columns, per component of :func:`cluster_near_duplicates`.

    The row with the smallest ``doc_id`` is kept, with nulls last and ties broken by a hash of the
    text. If that row is duplicated, one copy is kept. Wordless rows have no links and are all kept.
    """
    linked = _assign_components(docs, settings, _find_spanning_links).filter(
        "n_links > 0"
    )
    leader_flags = linked.groupBy("member.key").agg(
        expr("any(member = leader) AS value"), count("*").alias("repeats")
    )
    duplicate_keys = settle(leader_flags.filter("NOT value OR repeats > 1"))
    is_leader_col = temp_column_name()
    flagged = join_lookup(docs, _row_key(), duplicate_keys, is_leader_col)
    unique_docs = flagged.filter(col(is_leader_col).isNull()).drop(is_leader_col)
    if duplicate_keys.filter("value").isEmpty():
        return unique_docs
    duplicated_leaders = flagged.filter(is_leader_col).withColumn(
        is_leader_col, _row_key()
    )
    return unique_docs.union(
        duplicated_leaders.dropDuplicates([is_leader_col]).drop(is_leader_col)
    )


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each text's distinct shingles and their row offsets."""
    words = split_words(texts)
    offsets = lengths_to_offsets(
        np.where(words.counts > 0, np.maximum(words.counts, width), 0)
    )
    padded = np.zeros(offsets[-1], np.uint64)
    padded[concat_ranges(offsets[:-1], words.counts)] = words.hashes()
    shingles, offsets = window_hashes(padded, offsets, width)
    shingles, _, offsets = distinct_by_row(
        offsets_to_row_indices(offsets), shingles, len(texts)
    )
    return shingles, offsets


def _row_key() -> Column:
    return xxhash64("doc_id", "text")


def _assign_components(
    docs: DataFrame,
    settings: JaccardSettings,
    find_links: Callable[[DataFrame, JaccardSettings], DataFrame],
) -> DataFrame:
    """Return each row as a ``member``, with the smallest member of its component as ``leader``.

    ``n_links`` counts a row's exact duplicates plus the links that ``find_links`` reports for it.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        shingles, offsets = shingle_sets(texts, settings.shingle_words)
        record_ids = row_sums(shingles, offsets).view(np.int64)
        return to_struct_array(record=record_ids, n_shingles=np.diff(offsets))

    fingerprint = make_text_udf(
        compute_fingerprints, "record bigint, n_shingles bigint"
    )("text")
    member = struct(
        isnull("doc_id").alias("is_nameless"), "doc_id", _row_key().alias("key")
    )
    fingerprinted = docs.select(member.alias("member"), fingerprint.alias("identity"))
    rows = settle(fingerprinted.select("member", "identity.*"))
    non_empty = rows.filter("n_shingles > 0")
    records = non_empty.groupBy("record").agg(
        F.max("n_shingles").alias("size"),
        count("*").alias("copies"),
        F.min("member").alias("leader"),
    )
    records = settle(records)
    bucketed = _find_shared_shingles(docs, records, settings).withColumn(
        "home", _min_hash()
    )
    links = settle(find_links(_assign_shards(bucketed, settings), settings))
    roots = connected_components(links.select("record", "root")).toDF("record", "root")
    link_counts = links.groupBy("record").agg(F.sum("links").alias("links"))
    with_roots = records.join(roots, "record", "left").join(
        link_counts, "record", "left"
    )
    with_roots = with_roots.selectExpr(
        "record",
        "leader",
        "coalesce(root, record) AS root",
        "copies - 1 + coalesce(links, 0) AS n_links",
    )
    with_roots = settle(with_roots.filter("n_links > 0"))
    leaders = with_roots.groupBy("root").agg(F.min("leader").alias("leader"))
    with_leaders = salted_join(with_roots.drop("leader"), leaders, ["root"])
    return salted_join(rows, with_leaders, ["record"], "left").selectExpr(
        "member",
        "n_shingles",
        "coalesce(leader, member) AS leader",
        "coalesce(n_links, 0) AS n_links",
    )


def _find_shared_shingles(
    docs: DataFrame, records: DataFrame, settings: JaccardSettings
) -> DataFrame:
    """Return candidate records with the ``tokens`` they share with other records, rarest first."""

    def extract_postings(batch: pa.RecordBatch) -> Postings:
        shingles, offsets = shingle_sets(batch["text"], settings.shingle_words)
        record_ids = row_sums(shingles, offsets).view(np.int64)
        return {"key": shingles, "record": np.repeat(record_ids, np.diff(offsets))}

    def filter_shared(postings: Postings) -> pa.Table:
        postings = repeated(postings, "record")
        lengths = np.diff(find_run_offsets(postings["key"]))
        frequency = np.minimum(np.repeat(lengths, lengths), _TOP_FREQUENCY)
        frequency[postings["role"] != WHOLE] = _TOP_FREQUENCY
        shared = np.flatnonzero((frequency > 1) & (postings["role"] != COPY))
        tokens = frequency[shared] << KEY_BITS | postings["key"][shared]
        return pa.table({"record": postings["record"][shared], "token": tokens})

    schema = "record bigint, token bigint"
    shared = map_reduce_postings(
        docs.select("text"),
        extract_postings,
        {"record": np.int64},
        filter_shared,
        schema,
    )
    token_sets = shared.groupBy("record").agg(
        sort_array(collect_set("token")).alias("tokens")
    )
    # Prefix filter: a match lacks at most ``prefix - 1`` tokens, so has one of the first ``prefix``.
    min_overlap = expr(f"({settings.min_percent} * size + 99) div 100")
    prefix_length = (size("tokens") - min_overlap + 1).cast("int")
    with_sizes = token_sets.join(records.drop("leader"), "record")
    return settle(with_sizes.withColumn("prefix", prefix_length).filter("prefix > 0"))


def _min_hash() -> Column:
    """Return the MinHash of a record's more common tokens, usually shared by near duplicates."""
    return expr(
        "array_min(transform(slice(tokens, prefix, size(tokens)), t -> xxhash64(t)))"
    )


def _assign_shards(records: DataFrame, settings: JaccardSettings) -> DataFrame:
    """Assign one ``shard`` per ``home`` bucket, or per numbered ``part`` of an oversized bucket."""
    load_factor = greatest(
        count("*") / settings.shard_records,
        F.sum(size("tokens")) / settings.shard_shingles,
    )
    oversized = (
        records.groupBy("home")
        .agg(ceil(load_factor).alias("parts"))
        .filter("parts > 1")
    )
    with_part_counts = LookupTable(oversized, ["home"]).attach(records)
    salted = with_part_counts.withColumn("part", pmod("record", "parts")).drop("parts")
    return settle(salted.withColumn("shard", xxhash64("home", "part")))


def _find_all_links(records: DataFrame, settings: JaccardSettings) -> DataFrame:
    """Run :func:`_search` on every candidate shard pair, counting each link exactly once."""
    return _search(records, _find_candidate_shard_pairs(records), settings)


def _find_spanning_links(records: DataFrame, settings: JaccardSettings) -> DataFrame:
    """Find enough links to produce the same components as :func:`_find_all_links`.

    Each large cluster (``clan``) gets dedicated shards, which are compared only with shards
    outside that cluster.
    """
    if records.filter(col("part") >= settings.crowd_shards).count() == 0:
        return _find_all_links(records, settings)
    skewed = records.filter("part IS NOT NULL")
    members = _find_large_clusters(skewed, settings)
    rebucketed = skewed.join(members, "record", "left").withColumn(
        "home", coalesce("clan", "home")
    )
    records = records.filter("part IS NULL").unionByName(
        _assign_shards(rebucketed, settings), allowMissingColumns=True
    )
    shard_pairs = _find_candidate_shard_pairs(records.filter("clan IS NULL")).union(
        _find_cross_cluster_shard_pairs(records)
    )
    cluster_links = members.selectExpr("record", "clan AS root", "1L AS links")
    return _search(records, shard_pairs, settings).union(cluster_links)


def _find_large_clusters(skewed: DataFrame, settings: JaccardSettings) -> DataFrame:
    """Pre-cluster records and return ``record`` and ``clan`` for clusters that fill a shard.

    The parts of a bucket are compared along a binary tree, and buckets through their first parts,
    so the number of shard pairs grows linearly with the size of a near-duplicate group.
    """
    parent_shard = xxhash64("home", expr("part div 2"))
    tree_pairs = _distinct_pairs(
        skewed.filter("part > 0").withColumn("partner", parent_shard)
    )
    links = _search(
        skewed,
        tree_pairs.union(_find_candidate_shard_pairs(skewed.filter("part = 0"))),
        settings,
    )
    roots = connected_components(links.select("record", "root")).toDF("record", "clan")
    large_clusters = (
        roots.groupBy("clan").count().filter(col("count") >= settings.shard_records)
    )
    cluster_lookup = LookupTable(large_clusters.select("clan"), ["clan"])
    root_records = cluster_lookup.table.selectExpr("clan AS record", "clan")
    return settle(cluster_lookup.attach(roots, "left_semi").unionByName(root_records))


def _find_candidate_shard_pairs(records: DataFrame) -> DataFrame:
    """Return the shard pairs that share a prefix token, including self-pairs."""
    prefixes = _explode_prefix_tokens(records, "shard")
    pairs = prefixes.toDF("low", "token").join(prefixes.toDF("high", "token"), "token")
    return pairs.filter("low <= high").select("low", "high").distinct()


def _find_cross_cluster_shard_pairs(records: DataFrame) -> DataFrame:
    """Return the candidate shard pairs with one shard in a large cluster and one outside it."""
    prefixes = _explode_prefix_tokens(records, "shard", "clan")
    cluster_prefixes = prefixes.filter("clan IS NOT NULL").toDF(
        "partner", "host", "token"
    )
    # Join on clusters before expanding to shards, so intra-cluster shard pairs are never generated.
    cluster_matches = prefixes.join(
        cluster_prefixes.select("host", "token").distinct(), "token"
    )
    cross_cluster = cluster_matches.filter("clan IS NULL OR clan < host")
    return _distinct_pairs(cross_cluster.join(cluster_prefixes, ["host", "token"]))


def _explode_prefix_tokens(records: DataFrame, *keys: str) -> DataFrame:
    return records.selectExpr(
        *keys, "explode(slice(tokens, 1, prefix)) AS token"
    ).distinct()


def _distinct_pairs(pairs: DataFrame) -> DataFrame:
    cols = "shard", "partner"
    return pairs.select(
        least(*cols).alias("low"), greatest(*cols).alias("high")
    ).distinct()


def _search(
    records: DataFrame, shard_pairs: DataFrame, settings: JaccardSettings
) -> DataFrame:
    """Return the ``links`` count and local ``root`` of each linked record in each shard pair."""
    pair_shards = shard_pairs.selectExpr(
        "*", "explode(array_distinct(array(low, high))) AS shard"
    )

    def link_shard_pair(rows: pa.Table) -> pa.Table:
        return _link_records(rows, settings.min_percent)

    sharded = records.select("shard", "record", "size", "copies", "tokens")
    grouped = sharded.join(pair_shards, "shard").groupBy("low", "high")
    return grouped.applyInArrow(
        link_shard_pair, "record bigint, root bigint, links bigint"
    )


def _link_records(rows: pa.Table, min_percent: int) -> pa.Table:
    """Find links between two shards or within one. Each record probes those after it by size."""
    rows = rows.sort_by("size")
    record_ids, sizes, copies = (
        rows[column].to_numpy() for column in ("record", "size", "copies")
    )
    low = rows["low"][0].as_py()
    high = rows["high"][0].as_py()
    sides = (rows["shard"].to_numpy() != low).astype(np.int64)
    index = InvertedLists(*from_list_array(rows["tokens"]), sides)

    def min_overlap(size_sum: np.ndarray) -> np.ndarray:
        return -(-min_percent * size_sum // (100 + min_percent))

    links = np.zeros(len(rows), np.int64)
    labels = np.arange(len(rows))
    candidate_ends = sizes.searchsorted(100 * sizes // min_percent, "right")
    for query in np.flatnonzero(candidate_ends > labels + 1):
        candidates = range(query + 1, candidate_ends[query])
        side = sides[query] ^ (low != high)
        matches, overlaps = index.search(
            query, side, candidates, min_overlap(2 * sizes[query])
        )
        matches = matches[overlaps >= min_overlap(sizes[query] + sizes[matches])]
        links[query] += copies[matches].sum()
        links[matches] += copies[query]
        should_merge = np.zeros(len(rows), bool)
        should_merge[labels[matches]] = True
        labels[should_merge[labels]] = labels[query]
    roots = record_ids.copy()
    np.minimum.at(roots, labels, record_ids)
    return pa.table(
        {"record": record_ids, "root": roots[labels], "links": links}
    ).filter(links > 0)
