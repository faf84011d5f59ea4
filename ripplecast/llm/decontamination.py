"""Benchmark contamination detection that is robust to substituted numbers, names and units.

Items and documents are canonicalized into templates, whose windows are hashed and joined. Matches
at the same offset form an alignment, which counts only if its slot substitutions are consistent:
names must map one-to-one, and each unit in the item must always map to the same unit. Numbers are
unconstrained, since equal numbers are often a coincidence.

A fixed-size Bloom filter removes nearly all document windows before the join, with no false
negatives. It is the only benchmark data sent to every task.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_set,
    count,
    expr,
    flatten,
    greatest,
    least,
    lit,
    min_by,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)

from ripplecast.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    to_list_array,
    to_struct_array,
    window_hashes,
)
from ripplecast.llm.frames import (
    join_lookup,
    settle,
    temp_column_name,
    with_struct_fields,
)
from ripplecast.llm.templates import LITERAL, NAME, UNIT, Templates, canonicalize
from ripplecast.llm.words import text_slices
from ripplecast.skew import salted_join

# The Bloom filter has 2^19 64-bit words (4 MB). Each window sets three bits in a single word.
_FILTER_BITS = 19
_BIT_SHIFTS = 0, 6, 12
_WINDOW_SCHEMA = (
    "key bigint, reading int, length bigint, start bigint, window bigint, "
    "tokens array<struct<kind tinyint, value bigint>>"
)


@dataclass(frozen=True)
class DecontaminationSettings:
    """Thresholds for matching documents against benchmark items.

    A document is contaminated if it matches at least ``min_tokens`` of an item's tokens, or at
    least the fraction ``min_share`` of them.

    Tokens are matched in windows of size ``window``. A shorter item forms a single window, but
    items under ``shortest_item`` tokens are skipped because they would match by chance. A window
    with fewer than ``min_literals`` literal tokens is too generic as a template, so its slot
    values must match exactly.
    """

    window: int = 8
    shortest_item: int = 5
    min_literals: int = 3
    min_tokens: int = 13
    min_share: float = 0.8


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: DecontaminationSettings = DecontaminationSettings(),
) -> DataFrame:
    """Add or replace a ``contaminated`` flag by checking each full ``text`` against ``benchmark``.

    ``n_items`` counts the matched items. ``item_id``, ``matched_tokens`` and ``changed_slots``
    describe the best match (most matched tokens, then fewest changed slots, then smallest id) and
    are null for clean rows. Null and empty texts on either side never match. All rows are
    preserved, including duplicates; duplicate benchmark items count once.
    """
    sort_key = struct(-col("matched_tokens"), "changed_slots", "item_id")
    detail_cols = "item_id", "matched_tokens", "changed_slots"
    best_match_aggs = [min_by(name, sort_key).alias(name) for name in detail_cols]
    summary = struct(count("*").alias("n_items"), *best_match_aggs).alias("value")
    summary_by_text = (
        _find_contamination(docs, benchmark, settings).groupBy("key").agg(summary)
    )
    match_col = temp_column_name()
    flagged = join_lookup(docs, xxhash64("text"), summary_by_text, match_col)
    flagged = flagged.withColumn("contaminated", col(match_col).isNotNull())
    flagged = with_struct_fields(flagged, col(match_col)).drop(match_col)
    return flagged.withColumn("n_items", zeroifnull("n_items"))


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: DecontaminationSettings = DecontaminationSettings(),
) -> DataFrame:
    """Drop the rows that :func:`flag_contamination` would flag, leaving the columns unchanged."""
    matches = _find_contamination(docs, benchmark, settings).select(
        "key", lit(True).alias("value")
    )
    match_col = temp_column_name()
    flagged = join_lookup(docs, xxhash64("text"), matches.distinct(), match_col)
    return flagged.filter(col(match_col).isNull()).drop(match_col)


def _find_contamination(
    docs: DataFrame, benchmark: DataFrame, settings: DecontaminationSettings
) -> DataFrame:
    """Return one row per distinct text (identified by its hash ``key``) and matched item."""
    items = benchmark.select(
        xxhash64("item_id", "text").alias("key"), "item_id", "text"
    )
    item_windows = settle(_extract_benchmark_windows(items.drop("item_id"), settings))
    widths = [
        row[0] for row in item_windows.select(size("tokens")).distinct().collect()
    ]
    bloom_filter = _build_bloom_filter(item_windows)

    def probe_bloom_filter(hashes: np.ndarray, _: np.ndarray) -> np.ndarray:
        words = bloom_filter[(hashes >> (64 - _FILTER_BITS)).view(np.int64)]
        hits = np.flatnonzero(words)
        for shift in _BIT_SHIFTS:
            hits = hits[words[hits] >> (hashes[hits] >> shift & 63) & 1 == 1]
        return hits

    texts = docs.select(xxhash64("text").alias("key"), "text")
    selectors = dict.fromkeys(widths, probe_bloom_filter)
    doc_windows = settle(
        _extract_windows(texts, selectors, settings.min_literals).drop("length")
    )
    renames = {name: f"item_{name}" for name in ("key", "length", "start", "tokens")}
    matches = salted_join(
        doc_windows, item_windows.withColumnsRenamed(renames), ["window", "reading"]
    )
    contaminated = _filter_by_coverage(_find_consistent_alignments(matches), settings)
    item_ids = items.select(col("key").alias("item_key"), "item_id").distinct()
    return contaminated.join(item_ids, "item_key")


def _extract_benchmark_windows(
    items: DataFrame, settings: DecontaminationSettings
) -> DataFrame:
    def select_all(hashes: np.ndarray, _: np.ndarray) -> np.ndarray:
        return np.arange(len(hashes))

    def select_full_item_windows(_: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return offsets[:-1][np.diff(offsets) == 1]

    selectors = dict.fromkeys(
        range(settings.shortest_item, settings.window), select_full_item_windows
    )
    return _extract_windows(
        items, {**selectors, settings.window: select_all}, settings.min_literals
    )


def _hash_windows(
    templates: Templates, width: int, min_literals: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return window hashes and row offsets. Windows with too few literals are hashed by value."""
    hashes, offsets = window_hashes(templates.tokens, templates.bounds, width)
    starts = concat_ranges(templates.bounds[:-1], np.diff(offsets))
    literal_cumsum = lengths_to_offsets(templates.kinds == LITERAL)
    generic_idx = np.flatnonzero(
        literal_cumsum[starts + width] - literal_cumsum[starts] < min_literals
    )
    widths = np.full(len(generic_idx), width)
    values = templates.values[concat_ranges(starts[generic_idx], widths)]
    hashes[generic_idx] = window_hashes(values, lengths_to_offsets(widths), width)[0]
    return hashes, offsets


def _extract_windows(
    texts: DataFrame,
    selectors: dict[int, Callable[[np.ndarray, np.ndarray], np.ndarray]],
    min_literals: int,
) -> DataFrame:
    """Extract the windows that each width's selector picks, given their hashes and row offsets."""

    def build_batches(
        keys: pa.Array, variant: int, templates: Templates
    ) -> Iterator[pa.RecordBatch]:
        for width, selector in selectors.items():
            hashes, offsets = _hash_windows(templates, width, min_literals)
            selected = selector(hashes, offsets)
            text_idx = offsets.searchsorted(selected, "right") - 1
            starts = selected - offsets[text_idx]
            idx = concat_ranges(
                templates.bounds[text_idx] + starts, np.full(len(selected), width)
            )
            tokens = to_struct_array(
                kind=templates.kinds[idx].view(np.int8),
                value=templates.values[idx].view(np.int64),
            )
            columns = {
                "key": keys.take(text_idx),
                "reading": np.full(len(selected), variant, np.int32),
                "length": np.diff(templates.bounds)[text_idx],
                "start": starts,
                "window": hashes[selected].view(np.int64),
                "tokens": to_list_array(tokens, np.arange(len(selected) + 1) * width),
            }
            yield pa.record_batch(columns)

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            for variant, templates in enumerate(canonicalize(batch["text"])):
                yield from build_batches(batch["key"], variant, templates)

    return texts.mapInArrow(extract_partition, _WINDOW_SCHEMA)


def _build_bloom_filter(windows: DataFrame) -> np.ndarray:
    mask = " | ".join(
        f"shiftleft(1L, cast(shiftright(window, {shift}) & 63 AS int))"
        for shift in _BIT_SHIFTS
    )
    word_idx = shiftrightunsigned("window", 64 - _FILTER_BITS).alias("word")
    nonzero_words = (
        windows.groupBy(word_idx).agg(expr(f"bit_or({mask}) AS bits")).toArrow()
    )
    bloom_filter = np.zeros(1 << _FILTER_BITS, np.int64)
    bloom_filter[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bloom_filter.view(np.uint64)


def _find_consistent_alignments(matches: DataFrame) -> DataFrame:
    """Group matched token ``pairs`` into alignments by offset; keep those with consistent slots."""
    token_pairs = matches.selectExpr(
        "*",
        "start - item_start AS offset",
        """explode(transform(tokens, (token, i) -> named_struct(
            'at', item_start + i, 'kind', token.kind,
            'was', item_tokens[i].value, 'now', token.value
        ))) AS pair""",
    )
    aligned = token_pairs.groupBy("key", "item_key", "reading", "item_length", "offset")
    aligned = aligned.agg(sort_array(collect_set("pair")).alias("pairs"))
    # Skip the first and last pair: a slot at either end may have merged with the surrounding text.
    inner_pairs = F.slice("pairs", 2, greatest(size("pairs") - 2, lit(0)))

    def maps_uniquely(source_field: str, kinds: list[int]) -> Column:
        slots = F.filter(inner_pairs, lambda pair: pair["kind"].isin(kinds))
        mappings = transform(slots, lambda pair: struct(pair["was"], pair["now"]))
        return size(array_distinct(mappings)) == size(
            array_distinct(slots[source_field])
        )

    changed = F.filter(inner_pairs, lambda pair: pair["was"] != pair["now"])["at"]
    consistent = aligned.filter(
        maps_uniquely("was", [NAME, UNIT]) & maps_uniquely("now", [NAME])
    )
    return consistent.withColumns({"matched": col("pairs.at"), "changed": changed})


def _filter_by_coverage(
    alignments: DataFrame, settings: DecontaminationSettings
) -> DataFrame:
    """Keep (text, item) pairs that meet the coverage threshold, using the first such ``reading``."""

    def count_positions(column: str) -> Column:
        return size(array_distinct(flatten(collect_set(column))))

    coverage = alignments.groupBy("key", "item_key", "reading", "item_length").agg(
        count_positions("matched").alias("matched_tokens"),
        count_positions("changed").alias("changed_slots"),
    )
    threshold = least(lit(settings.min_tokens), settings.min_share * col("item_length"))
    contaminated = coverage.filter(col("matched_tokens") >= threshold).groupBy(
        "key", "item_key"
    )
    count_cols = "matched_tokens", "changed_slots"
    return contaminated.agg(
        *(min_by(name, "reading").alias(name) for name in count_cols)
    )
