"""Substring deduplication: remove exact and near duplicates of passages in earlier documents.

1. For each of several hash functions, split each document's shingles into compact windows and
   group the windows of the whole corpus by min-hash. Each window *collides* only with the first
   of its group, so even a passage found in every document avoids an all-pairs comparison.
2. Use an interval join to find the spans whose subsequences collide under enough hash functions.
3. Fetch only the words in those spans from both documents, and compute the exact Jaccard
   similarity of every minimum-length subsequence.
4. Run an exact search across all spans from step 2 for anything step 3 did not confirm. This is
   needed because the earliest documents with a passage's min-hashes may only quote fragments of
   it, masking the real source. That source collides with them too, so it also passed step 2.

Exact duplicates always collide under every hash function. An isolated subsequence at the default
threshold passes step 2 with 97% probability, and recall is higher for longer or closer matches.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    floor,
    inline,
    lit,
    shiftrightunsigned,
    sort_array,
    struct,
    xxhash64,
)

from ripplecast.llm.arrays import (
    lengths_to_offsets,
    from_list_array,
    mix,
    concat_ranges,
    offsets_to_row_indices,
    find_run_offsets,
    to_list_array,
    to_struct_array,
    window_hashes,
)
from ripplecast.llm.compact_windows import (
    compact_windows,
    distinct_tokens,
    has_min_overlap,
    similar_subsequences,
)
from ripplecast.llm.frames import (
    join_lookup,
    settle,
    temp_column_name,
    with_struct_fields,
)
from ripplecast.llm.postings import COPY, Postings, map_reduce_postings, repeated, take
from ripplecast.llm.stretches import find_earliest_sources
from ripplecast.llm.words import slice_ranges, split_words, make_text_udf, text_slices
from ripplecast.skew import LookupTable

_PASSAGE_TYPE = pa.struct(
    {"start": pa.int64(), "end": pa.int64(), "source_id": pa.int64()}
)
_PASSAGES_DDL = "array<struct<start bigint, end bigint, source_id bigint>>"
# The subsequences of ``doc`` that start at words ``first`` to ``last`` resemble those that start
# ``shift`` words later in ``source``.
_ALIGNMENT_SCHEMA = "doc bigint, source bigint, shift int, first int, last int"
# Status of a word span: candidate (enough collisions), confirmed duplicate, or exact duplicate.
_SUSPECT, _REPEAT, _VERBATIM = range(3)

# Long matches are verified in chunks of about this many words.
_CHUNK_WORDS = 1024
# Align excerpts to multiples of this, so a heavily copied document needs few distinct excerpts.
_EXCERPT_GRID = 16


@dataclass(frozen=True)
class PassageSettings:
    """Match thresholds and candidate search settings for passage deduplication.

    A duplicate passage is ``min_words`` words whose shingles (``shingle_words`` words each) have a
    Jaccard similarity of at least ``min_percent`` with an equally long passage of an earlier
    document. Its first and last shingles must be shared. Candidates must collide under at least
    ``min_collisions`` of the ``hash_functions``.
    """

    min_words: int = 50
    shingle_words: int = 5
    min_percent: int = 75
    hash_functions: int = 8
    min_collisions: int = 4

    def __post_init__(self) -> None:
        if self.width < 1 or self.min_collisions > self.hash_functions:
            raise ValueError(
                "A passage must hold a shingle, and enough functions must exist"
            )

    @property
    def width(self) -> int:
        """The number of shingles in a minimum-length passage."""
        return self.min_words - self.shingle_words + 1


def strip_repeated_passages(
    docs: DataFrame, settings: PassageSettings = PassageSettings()
) -> DataFrame:
    """Remove passages from each ``text`` that also occur in a document with a smaller ``doc_id``.

    Adds or replaces ``n_removed_words`` and ``passages``. Each removed passage has a ``start`` and
    exclusive ``end``, as word offsets into the original text, and the ``source_id`` in which its
    beginning was found. Words are split on ASCII whitespace and compared with A-Z lowercased.

    All rows are preserved. Null, empty and short texts are unchanged, and a full duplicate becomes
    empty. Rows with the same ``doc_id`` count as one document and are not deduplicated against each
    other; repeats within a single text are also kept. For ordering and ``source_id``, a null
    ``doc_id`` falls back to a hash of the text above 2^62.
    """
    texts = docs.select(_rank().alias("doc"), _row_key().alias("key"), "text")
    candidates = settle(
        _merge_collision_intervals(
            _find_minhash_collisions(texts.drop("key"), settings), settings
        )
    )
    cross_doc_candidates = candidates.filter("doc != source")
    verified = settle(
        _verify_candidates(
            _with_excerpts(cross_doc_candidates, texts, settings), settings
        )
    )
    verified_passages = verified.select("key", explode("passages").alias("passage"))
    all_passages = verified_passages.union(
        _find_missed_repeats(candidates, verified, texts, settings)
    )
    passages_by_row = all_passages.groupBy("key").agg(
        sort_array(collect_set("passage")).alias("value")
    )

    passages_col = temp_column_name()
    remove_udf = make_text_udf(
        _remove_passages,
        f"text string, n_removed_words bigint, passages {_PASSAGES_DDL}",
    )
    return with_struct_fields(
        join_lookup(docs, _row_key(), passages_by_row, passages_col),
        remove_udf("text", passages_col),
    ).drop(passages_col)


def _rank() -> Column:
    fallback_id = shiftrightunsigned(xxhash64("text"), 2) + (1 << 62)
    return coalesce(col("doc_id").cast("long"), fallback_id)


def _row_key() -> Column:
    return xxhash64("doc_id", "text")


def _find_minhash_collisions(texts: DataFrame, settings: PassageSettings) -> DataFrame:
    """Group windows by min-hash and align each later window with the first in its group."""
    multipliers = mix(np.arange(settings.hash_functions)) | 1
    distance_dtype = np.min_scalar_type(settings.width)
    fields = {
        "doc": np.int64,
        "center": np.int32,
        "to_first": distance_dtype,
        "to_last": distance_dtype,
    }

    def extract_windows(batch: pa.RecordBatch) -> Postings:
        words = split_words(batch["text"])
        shingles, offsets = window_hashes(
            words.hashes(), words.bounds, settings.shingle_words
        )
        windows = compact_windows(shingles, offsets, multipliers, settings.width)
        hash_idx, text_idx, left, center, right = windows
        min_hashes = mix(shingles[offsets[text_idx] + center] + multipliers[hash_idx])
        # Longer passages are unions of minimum-length ones, so only the starts of those are kept.
        return {
            "key": min_hashes,
            "doc": batch["doc"].to_numpy()[text_idx],
            "center": center.astype(np.int32),
            "to_first": np.minimum(center - left, settings.width - 1).astype(
                distance_dtype
            ),
            "to_last": np.maximum(center + settings.width - right, 0).astype(
                distance_dtype
            ),
        }

    def align_windows(windows: Postings) -> pa.Table:
        windows = repeated(windows, "doc", "center")
        group_offsets = find_run_offsets(windows["key"])
        group_starts = np.repeat(group_offsets[:-1], np.diff(group_offsets))
        is_collision = (group_starts != np.arange(len(group_starts))) & (
            windows["role"] != COPY
        )
        target = take(windows, is_collision)
        source = take(windows, group_starts[is_collision])
        return pa.table(
            {
                "doc": target["doc"],
                "source": source["doc"],
                "shift": source["center"] - target["center"],
                "first": target["center"] - target["to_first"].astype(np.int32),
                "last": target["center"] - target["to_last"].astype(np.int32),
            }
        )

    return map_reduce_postings(
        texts, extract_windows, fields, align_windows, _ALIGNMENT_SCHEMA
    )


def _merge_collision_intervals(
    collisions: DataFrame, settings: PassageSettings
) -> DataFrame:
    """Keep collisions that overlap under enough hash functions and merge them per alignment."""

    def merge_intervals(batch: pa.RecordBatch) -> pa.RecordBatch:
        columns = [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        doc, _, _, first, last = columns
        # Each hash function's windows are disjoint, so overlap depth counts distinct functions.
        doc_offsets = offsets_to_row_indices(find_run_offsets(doc)) << 32
        is_candidate = has_min_overlap(
            doc_offsets + first, doc_offsets + last, settings.min_collisions
        )
        doc, source, shift, first, last = (column[is_candidate] for column in columns)
        segment_ids = np.cumsum(np.diff(first, prepend=0) > 2 * settings.width)
        run_starts = find_run_offsets(
            doc, source, shift, segment_ids, first // _CHUNK_WORDS
        )[:-1]
        merged = [
            doc[run_starts],
            source[run_starts],
            shift[run_starts],
            first[run_starts],
        ]
        merged.append(np.maximum.reduceat(last, run_starts))
        return pa.record_batch(merged, batch.column_names)

    sorted_collisions = collisions.repartition("doc").sortWithinPartitions(
        "doc", "source", "shift", "first"
    )
    return sorted_collisions.mapInArrow(
        lambda batches: map(merge_intervals, _rebatch_by_document(batches)),
        _ALIGNMENT_SCHEMA,
    )


def _rebatch_by_document(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``doc`` so that no document is split across batches."""
    buffered = []
    for batch in filter(len, batches):
        doc_ids = batch["doc"].to_numpy()
        if last_doc_start := doc_ids.searchsorted(doc_ids[-1]):
            yield pa.concat_batches([*buffered, batch[:last_doc_start]])
            buffered = []
        buffered.append(batch[last_doc_start:])
    if buffered:
        yield pa.concat_batches(buffered)


def _with_excerpts(
    candidates: DataFrame, texts: DataFrame, settings: PassageSettings
) -> DataFrame:
    """Add the word hashes around each candidate, from both its document and its source."""

    def build_request(side: str, shift: Column) -> Column:
        start = floor((col("first") + shift) / _EXCERPT_GRID) * _EXCERPT_GRID
        end = (
            ceil((col("last") + shift + settings.min_words) / _EXCERPT_GRID)
            * _EXCERPT_GRID
        )
        fields = {"doc": col(side), "side": lit(side), "start": start, "end": end}
        return struct(*(value.alias(name) for name, value in fields.items()))

    request_by_side = {
        "doc": build_request("doc", lit(0)),
        "source": build_request("source", col("shift")),
    }
    requests = candidates.select(inline(array(*request_by_side.values()))).groupBy(
        "doc"
    )
    requests = requests.agg(collect_set(struct("side", "start", "end")).alias("wanted"))
    requested_texts = LookupTable(requests, ["doc"]).attach(texts, "inner")
    schema = "doc bigint, side string, start bigint, end bigint, key bigint, words array<int>"
    excerpts = settle(requested_texts.mapInArrow(_read_excerpts, schema))
    for side, request in request_by_side.items():
        join_key = struct("doc", "side", "start", "end").alias(f"{side}_place")
        side_excerpts = excerpts.filter(col("side") == side)
        side_excerpts = side_excerpts.select(
            join_key,
            side_excerpts.key.alias(f"{side}_key"),
            side_excerpts.words.alias(f"{side}_words"),
        )
        # Many candidates can share an excerpt; a plain join lets Spark split the skewed partitions.
        candidates = candidates.withColumn(f"{side}_place", request).join(
            side_excerpts, f"{side}_place"
        )
    return candidates


def _read_excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        words = split_words(batch["text"])
        hashes = np.append(words.hashes().astype(np.int32), np.int32(0))
        request_rows = batch["wanted"].value_parent_indices().to_numpy()
        sides, starts, ends = batch["wanted"].flatten().flatten()
        lengths = ends.to_numpy() - starts.to_numpy()
        for chunk in slice_ranges(hashes.itemsize * lengths):
            positions = concat_ranges(starts[chunk].to_numpy(), lengths[chunk])
            text_idx = np.repeat(request_rows[chunk], lengths[chunk])
            # Pad out-of-bounds words with their position, a placeholder that matches no real word.
            is_in_bounds = (positions >= 0) & (positions < words.counts[text_idx])
            excerpt_hashes = np.where(
                is_in_bounds,
                hashes.take(words.bounds[text_idx] + positions, mode="clip"),
                positions,
            )
            columns = {
                "doc": batch["doc"].take(request_rows[chunk]),
                "side": sides[chunk],
                "start": starts[chunk],
                "end": ends[chunk],
                "key": batch["key"].take(request_rows[chunk]),
                "words": to_list_array(
                    excerpt_hashes.astype(np.int32), lengths_to_offsets(lengths[chunk])
                ),
            }
            yield pa.record_batch(columns)


def _verify_candidates(candidates: DataFrame, settings: PassageSettings) -> DataFrame:
    """Return each candidate's confirmed ``passages`` and their exact-match parts (``verbatim``)."""

    def verify_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        doc, source, shift, first, last = (
            batch[name].to_numpy()
            for name in ("doc", "source", "shift", "first", "last")
        )
        counts = last - first + 1
        lengths = last - first + settings.min_words

        def extract_shingles(
            side: str, start: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            words, offsets = from_list_array(batch[f"{side}_words"])
            relative_start = start - batch[f"{side}_place"].field("start").to_numpy()
            words = mix(words[concat_ranges(offsets[:-1] + relative_start, lengths)])
            return window_hashes(
                words, lengths_to_offsets(lengths), settings.shingle_words
            )

        (doc_shingles, offsets), (source_shingles, _) = extract_shingles(
            "doc", first
        ), extract_shingles("source", first + shift)
        is_similar = similar_subsequences(
            doc_shingles, source_shingles, settings.width, settings.min_percent
        )
        candidate_idx = offsets_to_row_indices(lengths_to_offsets(counts))
        start = concat_ranges(first, counts)
        positions = concat_ranges(offsets[:-1], counts)
        mismatch_counts = lengths_to_offsets(doc_shingles != source_shingles)

        def build_passages(is_match: np.ndarray) -> pa.ListArray:
            runs = find_run_offsets(candidate_idx, is_match)
            run_starts = runs[:-1][is_match[runs[:-1]]]
            run_ends = runs[1:][is_match[runs[:-1]]] - 1
            passages = to_struct_array(
                start=start[run_starts],
                end=start[run_ends] + settings.min_words,
                source_id=source[candidate_idx[run_starts]],
            )
            return to_list_array(
                passages,
                candidate_idx[run_starts].searchsorted(np.arange(len(batch) + 1)),
            )

        return pa.record_batch(
            {
                "key": batch["doc_key"],
                "doc": doc,
                "passages": build_passages(is_similar[positions]),
                "verbatim": build_passages(
                    mismatch_counts[positions + settings.width]
                    == mismatch_counts[positions]
                ),
            }
        )

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_ranges(
                8 * batch["doc_words"].value_lengths().to_numpy()
            ):
                yield verify_batch(batch[chunk])

    schema = (
        f"key bigint, doc bigint, passages {_PASSAGES_DDL}, verbatim {_PASSAGES_DDL}"
    )
    return candidates.mapInArrow(verify_batches, schema)


def _find_missed_repeats(
    candidates: DataFrame,
    verified: DataFrame,
    texts: DataFrame,
    settings: PassageSettings,
) -> DataFrame:
    """Find duplicates whose source is not the earliest document for any min-hash the two share."""

    def mark_spans(spans: DataFrame, kind: int) -> DataFrame:
        mark = struct(lit(kind).alias("kind"), "key", "start", "end")
        return spans.select("doc", mark.alias("mark"))

    span_columns = {
        "key": lit(0),
        "start": col("first"),
        "end": col("last") + settings.min_words,
    }
    marks = mark_spans(candidates.withColumns(span_columns), _SUSPECT)
    for kind, column in (_REPEAT, "passages"), (_VERBATIM, "verbatim"):
        marks = marks.union(
            mark_spans(verified.select("doc", "key", inline(column)), kind)
        )
    marks_by_doc = LookupTable(
        marks.groupBy("doc").agg(collect_set("mark").alias("marks")), ["doc"]
    )
    candidate_spans = marks_by_doc.attach(texts, "inner").mapInArrow(
        lambda batches: _extract_candidate_spans(batches, settings),
        "key bigint, doc bigint, first bigint, shingles array<bigint>, open array<int>, fewest int",
    )
    candidate_spans = settle(
        candidate_spans.withColumn("id", xxhash64("key", "first")).distinct()
    )
    matches = find_earliest_sources(
        candidate_spans, settings.width, settings.min_percent
    )
    end = (col("start") + settings.min_words).alias("end")
    return matches.select("key", struct("start", end, "source_id").alias("passage"))


def _extract_candidate_spans(
    batches: Iterator[pa.RecordBatch], settings: PassageSettings
) -> Iterator[pa.RecordBatch]:
    """Yield runs of consecutive candidate subsequences.

    Exact duplicates are skipped because their originals already represent them.
    """
    for batch in text_slices(batches):
        words = split_words(batch["text"])
        is_candidate = _is_within_marked_span(
            batch, words.bounds, _SUSPECT, settings.min_words
        )
        is_verbatim = _is_within_marked_span(
            batch, words.bounds, _VERBATIM, settings.min_words
        )
        positions = np.flatnonzero(is_candidate & ~is_verbatim)
        if not len(positions):
            continue
        unmatched_counts = lengths_to_offsets(
            ~_is_within_marked_span(batch, words.bounds, _REPEAT, 1)
        )
        is_unresolved = (
            unmatched_counts[positions + settings.min_words]
            > unmatched_counts[positions]
        )
        text_idx = words.bounds.searchsorted(positions, "right") - 1
        start = positions - words.bounds[text_idx]
        runs = find_run_offsets(
            text_idx, positions - np.arange(len(positions)), start // _CHUNK_WORDS
        )
        run_starts, counts = runs[:-1], np.diff(runs)
        lengths = counts + settings.min_words - 1
        hashes = words.hashes()[concat_ranges(positions[run_starts], lengths)]
        shingles, offsets = window_hashes(
            hashes, lengths_to_offsets(lengths), settings.shingle_words
        )
        distinct_counts = distinct_tokens(shingles, settings.width)[
            concat_ranges(offsets[:-1], counts)
        ]
        columns = {
            "key": batch["key"].take(text_idx[run_starts]),
            "doc": batch["doc"].take(text_idx[run_starts]),
            "first": start[run_starts],
            "shingles": to_list_array(shingles.view(np.int64), offsets),
            "open": to_list_array(
                concat_ranges(0, counts)[is_unresolved].astype(np.int32),
                lengths_to_offsets(is_unresolved)[runs],
            ),
            "fewest": np.minimum.reduceat(distinct_counts, run_starts).astype(np.int32),
        }
        yield pa.record_batch(columns)


def _is_within_marked_span(
    batch: pa.RecordBatch, offsets: np.ndarray, kind: int, length: int
) -> np.ndarray:
    """Flag each word that starts a ``length``-word window inside a span marked as ``kind``."""
    text_idx = batch["marks"].value_parent_indices().to_numpy()
    kinds, key, start, end = (
        field.to_numpy() for field in batch["marks"].flatten().flatten()
    )
    # Collisions are tracked only per document, so they apply to all of its rows.
    applies = (kinds == kind) & (
        (kind == _SUSPECT) | (key == batch["key"].to_numpy()[text_idx])
    )
    limit = np.maximum(np.diff(offsets) - length + 1, 0)[text_idx]
    start_counts, end_counts = (
        np.bincount(
            (offsets[text_idx] + boundary.clip(0, limit))[applies],
            minlength=offsets[-1] + 1,
        )
        for boundary in (start, end - length + 1)
    )
    return (start_counts - end_counts).cumsum()[:-1] > 0


def _remove_passages(texts: pa.Array, found: pa.Array) -> pa.Array:
    has_passages = found.is_valid()
    words = split_words(texts.filter(has_passages))
    passages = [
        _merge_passages(row_passages) if row_passages else []
        for row_passages in found.to_pylist()
    ]
    cleaned_texts = []
    for text_idx, row_passages in enumerate(filter(None, passages)):
        text_start = words.text_starts[text_idx]
        text_end = words.text_starts[text_idx + 1] - 1
        offsets = np.append(
            words.starts[words.bounds[text_idx] : words.bounds[text_idx + 1]], text_end
        )
        passage_offsets = offsets.take(
            [boundary for start, end, _ in row_passages for boundary in (start, end)],
            mode="clip",
        )
        boundaries = [text_start, *passage_offsets, text_end]
        cleaned_texts.append(
            b"".join(words.data[a:b] for a, b in zip(boundaries[::2], boundaries[1::2]))
        )
    removed_counts = [
        sum(end - start for start, end, _ in row_passages) for row_passages in passages
    ]
    return to_struct_array(
        text=pc.replace_with_mask(
            texts, has_passages, pa.array(cleaned_texts, texts.type)
        ),
        n_removed_words=pa.array(removed_counts, pa.int64()),
        passages=pa.array(passages, pa.list_(_PASSAGE_TYPE)),
    )


def _merge_passages(passages: list[dict]) -> list[tuple[int, int, int]]:
    """Merge overlapping or adjacent passages. The input must be sorted."""
    merged = []
    for start, end, source in map(dict.values, passages):
        if merged and start <= merged[-1][1]:
            start, previous_end, source = merged.pop()
            end = max(end, previous_end)
        merged.append((start, end, source))
    return merged
