"""Exact similarity search over subsequences of shingle spans.

Each span is a row with an ``id``, its text's ``key`` and ``doc``, its starting word offset
(``first``), its ``shingles``, the offsets of the subsequences that still need a source (``open``),
and the minimum number of distinct shingles in any of its subsequences (``fewest``).

A duplicate shares its first shingle (the *head*) and its last (the *tail*) with its source. The
join key is the head's *origin*, the earliest document that contains it. The shingles of a common
phrase share an origin, so a span is shuffled once per phrase, however many subsequences query it.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    floor,
    greatest,
    lit,
    pmod,
    posexplode,
    struct,
    xxhash64,
)

from ripplecast.llm.arrays import (
    lengths_to_offsets,
    from_list_array,
    concat_ranges,
    offsets_to_row_indices,
    find_run_offsets,
    to_list_array,
)
from ripplecast.llm.compact_windows import distinct_tokens
from ripplecast.llm.frames import settle
from ripplecast.llm.source_index import SourceIndex
from ripplecast.llm.words import slice_ranges
from ripplecast.skew import LookupTable

# Target number of sources or queries per packed row. Larger origins are split across several rows.
_SOURCES_PER_ROW = 2048


def find_earliest_sources(spans: DataFrame, width: int, min_percent: int) -> DataFrame:
    """Return the ``key``, ``start`` and ``source_id`` of each duplicated ``open`` subsequence.

    A subsequence is a duplicate if its ``width`` shingles have a Jaccard similarity of at least
    ``min_percent`` with an equally long window in a span of an earlier document, and its head and
    tail occur in or near that window.
    """
    candidates = settle(_find_candidate_subsequences(spans, width, min_percent))
    candidates = candidates.withColumn("wording", xxhash64("shingles"))
    heads = F.slice("shingles", 1, F.size("shingles") - width + 1)
    starts = candidates.select("*", posexplode(heads).alias("at", "head")).drop(
        "shingles"
    )

    queries = candidates.groupBy("origin", "wording", "shingles").agg(
        F.max("doc").alias("latest")
    )
    sources = _holders(spans, starts, width).groupBy("origin", "shingles")
    sources = sources.agg(F.min("doc").alias("doc"), F.min("fewest").alias("fewest"))
    bucket_pairs = _pack_by_origin(sources, "sources").join(
        _pack_by_origin(queries, "questions").hint("merge"), "origin"
    )

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for query_bucket, source_bucket in zip(
                batch["questions"], batch["sources"]
            ):
                yield _match_earliest_sources(
                    query_bucket.values, source_bucket.values, width, min_percent
                )

    matches = bucket_pairs.mapInArrow(
        match_batches, "wording bigint, at int, source_id bigint"
    )
    matches = settle(
        matches.groupBy("wording", "at").agg(F.min("source_id").alias("source_id"))
    )
    matched_starts = LookupTable(matches, ["wording", "at"]).attach(starts, "inner")
    return matched_starts.filter("doc > source_id").selectExpr(
        "key", "first + at AS start", "source_id"
    )


def _find_candidate_subsequences(
    spans: DataFrame, width: int, min_percent: int
) -> DataFrame:
    """Find ``open`` subsequences that share enough shingles with all earlier documents combined.

    Consecutive candidates with the same ``origin`` are merged into one row that starts at word
    offset ``first``.
    """
    postings = spans.select(
        "id", "doc", "fewest", posexplode("shingles").alias("at", "hash")
    )
    shingle_stats = postings.groupBy("hash").agg(
        F.min("doc").alias("earliest"),
        F.max("doc").alias("latest"),
        F.min("fewest").alias("size"),
    )
    shared_lookup = LookupTable(
        shingle_stats.filter("earliest < latest").drop("latest"), ["hash"]
    )
    seen_shingles = (
        shared_lookup.attach(postings.drop("fewest"), "inner")
        .filter("doc > earliest")
        .groupBy("id")
    )
    seen_shingles = seen_shingles.agg(
        collect_list(struct("at", "size", "earliest")).alias("known")
    )

    def filter_candidates(rows: pa.RecordBatch) -> pa.RecordBatch:
        shingles, offsets = from_list_array(rows["shingles"])
        local_positions, size, earliest = (
            field.to_numpy() for field in rows["known"].flatten().flatten()
        )
        positions = (
            offsets[rows["known"].value_parent_indices().to_numpy()] + local_positions
        )
        # Lower bound on the distinct shingle count of a source containing each shingle; 0 if none.
        min_source_size, origin = np.zeros((2, len(shingles)), np.int64)
        min_source_size[positions], origin[positions] = size, earliest
        starts, start_offsets = from_list_array(rows["open"])
        span_idx = offsets_to_row_indices(start_offsets)
        head = offsets[span_idx] + starts
        unseen_counts = lengths_to_offsets(min_source_size == 0)
        max_overlap = distinct_tokens(
            np.where(min_source_size > 0, shingles, 0), width
        )[head]
        max_overlap -= unseen_counts[head + width] > unseen_counts[head]
        union_size = distinct_tokens(shingles, width)[head] + np.maximum(
            min_source_size[head] - max_overlap, 0
        )
        is_candidate = (min_source_size[head] > 0) & (
            min_source_size[head + width - 1] > 0
        )
        is_candidate &= 100 * max_overlap >= min_percent * union_size
        span_idx = span_idx[is_candidate]
        head = head[is_candidate]
        runs = find_run_offsets(span_idx, origin[head], head - np.arange(len(head)))
        span_idx = span_idx[runs[:-1]]
        head = head[runs[:-1]]
        lengths = np.diff(runs) + width - 1
        columns = {
            "key": rows["key"].take(span_idx),
            "doc": rows["doc"].take(span_idx),
            "first": rows["first"].to_numpy()[span_idx] + head - offsets[span_idx],
            "origin": origin[head],
            "shingles": to_list_array(
                shingles[concat_ranges(head, lengths)], lengths_to_offsets(lengths)
            ),
        }
        return pa.record_batch(columns)

    schema = (
        "key bigint, doc bigint, first bigint, origin bigint, shingles array<bigint>"
    )
    annotated_spans = spans.join(seen_shingles.hint("merge"), "id")
    return annotated_spans.mapInArrow(
        lambda batches: map(filter_candidates, _slice_batches(batches)), schema
    )


def _holders(spans: DataFrame, starts: DataFrame, width: int) -> DataFrame:
    """Return the ``shingles`` around heads queried by a later document, per span and ``origin``."""
    query_heads = starts.groupBy("head").agg(
        F.min("origin").alias("origin"), F.max("doc").alias("latest")
    )
    postings = spans.select("id", "doc", posexplode("shingles").alias("at", "head"))
    head_matches = (
        LookupTable(query_heads, ["head"])
        .attach(postings, "inner")
        .filter("doc < latest")
    )
    # A source starts within this margin of the head, and ends within this margin of the tail.
    margin = width - 1
    context_ranges = head_matches.groupBy(
        "id", "origin", floor(col("at") / (8 * width))
    ).agg(
        greatest(F.min("at") - margin, lit(0)).alias("start"),
        (F.max("at") + 3 * margin + 1).alias("end"),
    )
    context = F.slice("shingles", col("start") + 1, col("end") - col("start"))
    spans_with_ranges = spans.join(context_ranges.hint("merge"), "id")
    return spans_with_ranges.select(
        "origin", "doc", "fewest", context.alias("shingles")
    )


def _pack_by_origin(rows: DataFrame, name: str) -> DataFrame:
    """Collect each origin's rows into the array column ``name``, salting large origins.

    Rows with the same origin must have distinct ``shingles``.
    """
    rows = settle(rows)
    bucket_counts = rows.groupBy("origin").agg(
        ceil(count("*") / _SOURCES_PER_ROW).alias("lots")
    )
    rows_with_counts = LookupTable(bucket_counts.filter("lots > 1"), ["origin"]).attach(
        rows
    )
    salt = pmod(xxhash64("shingles"), coalesce("lots", lit(1))).alias("lot")
    packed = collect_list(struct(*rows.drop("origin").columns)).alias(name)
    return rows_with_counts.groupBy("origin", salt).agg(packed).drop("lot")


def _match_earliest_sources(
    queries: pa.StructArray, sources: pa.StructArray, width: int, min_percent: int
) -> pa.RecordBatch:
    """Return the earliest matching source for each query subsequence that has a match."""
    sources = sources.sort(by="doc")
    doc_ids, min_distinct = (
        sources.field(name).to_numpy() for name in ("doc", "fewest")
    )
    query_tokens, query_offsets = from_list_array(queries.field("shingles"))
    source_tokens, source_offsets = from_list_array(sources.field("shingles"))
    vocabulary, token_ids = np.unique(
        np.concatenate([query_tokens, source_tokens]), return_inverse=True
    )
    query_tokens, source_tokens = np.split(token_ids + 1, [len(query_tokens)])
    index = SourceIndex(
        source_tokens, source_offsets, min_distinct, len(vocabulary), min_percent
    )

    counts = np.diff(query_offsets) - width + 1
    query_idx = offsets_to_row_indices(lengths_to_offsets(counts))
    starts = concat_ranges(0, counts)
    limits = doc_ids.searchsorted(queries.field("latest").to_numpy())[query_idx]
    first_matches = limits.copy()
    for chunk in slice_ranges(np.full(len(starts), 8 * width)):
        subsequences = query_tokens[
            (query_offsets[query_idx[chunk]] + starts[chunk])[:, None]
            + np.arange(width)
        ]
        first_matches[chunk] = index.first_alike(subsequences, limits[chunk])
    is_duplicate = first_matches < limits
    columns = {
        "wording": queries.field("wording").take(query_idx[is_duplicate]),
        "at": starts[is_duplicate].astype(np.int32),
        "source_id": doc_ids[first_matches[is_duplicate]],
    }
    return pa.record_batch(columns)


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in slice_ranges(8 * batch["shingles"].value_lengths().to_numpy()):
            yield batch[chunk]
