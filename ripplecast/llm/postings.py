"""Group postings by key when there is roughly one posting per word.

One Spark row per posting would be several times the size of the corpus. Instead, keys are hashed
into bounded-size buckets, and each task shuffles a bucket's postings as one row of packed columns.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, spark_partition_id

from ripplecast.llm.arrays import KeyIndex, mix, concat_ranges, find_run_offsets
from ripplecast.llm.frames import settle
from ripplecast.llm.words import text_slices
from ripplecast.skew import task_count

Postings = dict[str, np.ndarray]

# Values of ``role``. WHOLE: the bucket has all postings for the key. SPLIT: the key is hot and
# salted across buckets. COPY: an early posting of a salted key, replicated to each of its buckets.
WHOLE, SPLIT, COPY = range(3)

# This many bits distinguish keys within a bucket, so the rest are dropped before the shuffle.
KEY_BITS = 48
POSTINGS_PER_BUCKET = 1 << 20
POSTINGS_PER_SALT = 1 << 17
# Above this many buckets, shuffle in multiple stages to keep the packed rows large.
MAX_FAN_OUT = 1 << 13
# Any key ranked below this limit accounts for less than a millionth of all postings.
MAX_HOT_KEYS = 1 << 20

_SHIPPED = {
    "key_low": np.uint32,
    "key_high": np.uint16,
    "bucket": np.uint32,
    "role": np.uint8,
}
_POSTINGS_PER_SHIPMENT = 1 << 20
# Buckets are sized from a sample of 1 in 16 documents and 1 in 64 of their postings.
_DOCUMENT_STRIDE, _POSTING_STRIDE = 16, 64


def map_reduce_postings(
    docs: DataFrame,
    map_fn: Callable[[pa.RecordBatch], Postings],
    fields: Mapping[str, type],
    reduce_fn: Callable[[Postings], pa.Table],
    schema: str,
) -> DataFrame:
    """Bucket the postings of ``docs`` by key and apply ``reduce_fn`` to each bucket.

    ``map_fn`` returns a batch's postings: a uniformly hashed 64-bit ``key`` and ``fields``, which
    define the sort order within a key, document first. ``reduce_fn`` receives those fields, ``role``
    and the low ``KEY_BITS`` of ``key``. A bucket always has the first posting of each of its keys.
    """
    num_tasks = task_count(docs.sparkSession)
    total_postings, hot_keys, hot_counts = _estimate_posting_counts(docs, map_fn)
    num_buckets = (
        max(math.ceil(total_postings / POSTINGS_PER_BUCKET / num_tasks), 1) * num_tasks
    )
    salt_counts = np.minimum(hot_counts // POSTINGS_PER_SALT + 1, num_buckets)
    dtypes = {**_SHIPPED, **fields}
    strides = [1]
    while strides[0] * MAX_FAN_OUT < num_buckets:
        strides.insert(0, strides[0] * MAX_FAN_OUT)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hot_key_index = KeyIndex(hot_keys)
        for postings in _batch_postings(map(map_fn, text_slices(batches))):
            yield _pack(
                _assign_buckets(
                    postings, list(fields), num_buckets, hot_key_index, salt_counts
                ),
                dtypes,
                strides[0],
            )

    def make_repack_fn(
        stride: int,
    ) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        return lambda batches: (
            _pack(postings, dtypes, stride)
            for postings in _batch_postings(_unpack(batch, dtypes) for batch in batches)
        )

    def reduce_bucket(rows: pa.Table) -> pa.Table:
        postings = _unpack(rows, dtypes)
        key = postings["key_high"].astype(np.int64) << 32 | postings["key_low"]
        return reduce_fn(
            {"key": key, **{name: postings[name] for name in ["role", *fields]}}
        )

    packed_schema = ", ".join(
        ["destination int", *(f"`{name}` binary" for name in dtypes)]
    )
    packed_df = docs.mapInArrow(map_partition, packed_schema)
    for stride in strides[1:]:
        shuffled_df = packed_df.repartition(
            num_tasks, "destination", spark_partition_id() % stride
        )
        packed_df = shuffled_df.sortWithinPartitions("destination").mapInArrow(
            make_repack_fn(stride), packed_schema
        )
    partitioned_df = packed_df.repartitionById(num_tasks, "destination")
    return partitioned_df.groupBy("destination").applyInArrow(reduce_bucket, schema)


def repeated(postings: Postings, *order: str) -> Postings:
    """Return postings with repeated or salted keys, sorted and deduplicated by key and ``order``."""
    key_order = np.argsort(postings["key"])
    run_lengths = np.diff(find_run_offsets(postings["key"][key_order]))
    indices = key_order[
        np.repeat(run_lengths > 1, run_lengths) | (postings["role"][key_order] != WHOLE)
    ]
    indices = indices[
        np.lexsort(
            [postings[name][indices] for name in ("role", *reversed(order), "key")]
        )
    ]
    run_starts = find_run_offsets(
        *(postings[name][indices] for name in ("key", *order))
    )[:-1]
    return take(postings, indices[run_starts])


def take(postings: Postings, indexer: np.ndarray) -> Postings:
    """Select postings by boolean mask or integer indices."""
    return {name: column[indexer] for name, column in postings.items()}


def _estimate_posting_counts(
    docs: DataFrame, map_fn: Callable[[pa.RecordBatch], Postings]
) -> tuple[int, np.ndarray, np.ndarray]:
    """Estimate total and per-hot-key posting counts. Sampling error affects only partitioning."""

    def sample_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng(TaskContext.get().partitionId())
        for batch in text_slices(batches):
            keys = map_fn(batch)["key"].view(np.int64)
            yield pa.record_batch(
                {"key": keys[rng.random(len(keys)) * _POSTING_STRIDE < 1]}
            )

    sample_df = docs.sample(1 / _DOCUMENT_STRIDE, seed=0).mapInArrow(
        sample_keys, "key bigint"
    )
    estimated_count = (count("*") * _DOCUMENT_STRIDE * _POSTING_STRIDE).alias(
        "postings"
    )
    counts_df = settle(sample_df.groupBy("key").agg(estimated_count))
    hot_keys_df = counts_df.filter(col("postings") >= POSTINGS_PER_SALT).orderBy(
        desc("postings")
    )
    hot_keys = hot_keys_df.limit(MAX_HOT_KEYS).toArrow()
    total_postings = counts_df.agg(F.sum("postings")).first()[0] or 0
    return total_postings, hot_keys["key"].to_numpy(), hot_keys["postings"].to_numpy()


def _batch_postings(parts: Iterable[Postings]) -> Iterator[Postings]:
    buffer, size = [], 0
    for part in parts:
        buffer.append(part)
        size += len(next(iter(part.values())))
        if size >= _POSTINGS_PER_SHIPMENT:
            batch, buffer, size = _concatenate(buffer), [], 0
            yield batch
    if size:
        yield _concatenate(buffer)


def _concatenate(parts: list[Postings]) -> Postings:
    return {name: np.concatenate([part[name] for part in parts]) for name in parts[0]}


def _assign_buckets(
    postings: Postings,
    order: list[str],
    buckets: int,
    hot_key_index: KeyIndex,
    salt_counts: np.ndarray,
) -> Postings:
    """Assign buckets and roles, salting hot keys and replicating the first posting of each."""
    key = postings.pop("key")
    postings |= {
        "key_low": key.astype(np.uint32),
        "key_high": (key >> 32).astype(np.uint16),
        "bucket": ((key >> 32) * buckets >> 32).astype(np.uint32),
        "role": np.full(len(key), WHOLE, np.uint8),
    }
    if not len(salt_counts):
        return postings
    hot_key_ids = hot_key_index.find(key)
    hot_rows = np.flatnonzero(hot_key_ids >= 0)
    hot_rows = hot_rows[
        np.lexsort(
            [
                *(postings[name][hot_rows] for name in reversed(order)),
                hot_key_ids[hot_rows],
            ]
        )
    ]
    first_rows = hot_rows[find_run_offsets(hot_key_ids[hot_rows])[:-1]]
    copies = take(postings, np.repeat(first_rows, salt_counts[hot_key_ids[first_rows]]))
    copies["bucket"][:] = (
        copies["bucket"] + concat_ranges(0, salt_counts[hot_key_ids[first_rows]])
    ) % buckets
    copies["role"][:] = COPY
    # The partition ID spreads even identical rows and, unlike a random salt, is stable on retry.
    salt = (mix(postings[order[0]][hot_rows]) >> 2).view(
        np.int64
    ) + TaskContext.get().partitionId()
    postings["bucket"][hot_rows] = (
        postings["bucket"][hot_rows] + salt % salt_counts[hot_key_ids[hot_rows]]
    ) % buckets
    postings["role"][hot_rows] = SPLIT
    return _concatenate([postings, copies])


def _pack(
    postings: Postings, dtypes: Mapping[str, type], stride: int
) -> pa.RecordBatch:
    destination = postings["bucket"] // stride
    order = np.argsort(
        destination.astype(np.min_scalar_type(destination.max())), kind="stable"
    )
    run_offsets = find_run_offsets(destination[order])
    columns = {"destination": destination[order[run_offsets[:-1]]].astype(np.int32)}
    for name, dtype in dtypes.items():
        values = postings[name].astype(dtype, copy=False)[order]
        byte_offsets = (run_offsets * values.itemsize).astype(np.int32)
        buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)]
        columns[name] = pa.Array.from_buffers(
            pa.binary(), len(run_offsets) - 1, buffers
        )
    return pa.record_batch(columns)


def _unpack(rows: pa.Table | pa.RecordBatch, dtypes: Mapping[str, type]) -> Postings:
    return {
        name: np.frombuffer(b"".join(rows[name].to_pylist()), dtype)
        for name, dtype in dtypes.items()
    }
