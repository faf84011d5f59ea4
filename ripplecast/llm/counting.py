"""Exact corpus counts of hashed keys, pre-aggregated within each task before rows are emitted."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ripplecast.llm.words import text_slices

_KEY_BATCH_SIZE = 1 << 21


def count_keys(
    docs: DataFrame,
    extract_keys: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]],
    is_marked: Column,
) -> DataFrame:
    """Count the occurrences of each ``key`` in ``marked`` rows and in ``total``.

    ``extract_keys`` takes a batch of ``text`` values and returns their 64-bit keys and row offsets.
    """

    def aggregate_counts(
        marked: list[np.ndarray], unmarked: list[np.ndarray]
    ) -> pa.RecordBatch:
        keys, totals = np.unique(np.concatenate(marked + unmarked), return_counts=True)
        marked_keys, counts = np.unique(np.concatenate(marked), return_counts=True)
        marked_counts = np.zeros_like(totals)
        marked_counts[keys.searchsorted(marked_keys)] = counts
        return pa.record_batch({"key": keys, "marked": marked_counts, "total": totals})

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marked, unmarked, num_buffered = [], [], 0
        for batch in text_slices(batches):
            keys, offsets = extract_keys(batch["text"])
            mask = np.repeat(
                batch["is_marked"].to_numpy(zero_copy_only=False), np.diff(offsets)
            )
            marked.append(keys[mask].view(np.int64))
            unmarked.append(keys[~mask].view(np.int64))
            num_buffered += len(keys)
            if num_buffered >= _KEY_BATCH_SIZE:
                yield aggregate_counts(marked, unmarked)
                marked, unmarked, num_buffered = [], [], 0
        if num_buffered:
            yield aggregate_counts(marked, unmarked)

    texts = docs.select("text", is_marked.alias("is_marked"))
    partials = texts.mapInArrow(
        count_partition, "key bigint, marked bigint, total bigint"
    )
    return partials.groupBy("key").agg(
        *(F.sum(name).alias(name) for name in ("marked", "total"))
    )
