"""Cache training rows as blocks of arrays and run tree aggregations over them.

Features are computed and hashed once. Each solver pass then copies raw bytes into its tasks and
returns only model-sized arrays to the driver.
"""

import math
import pickle
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, lit

from ripplecast.functions.counts import engagement_weight, log_target
from ripplecast.functions.grams import (
    DEFAULT_GRAM_HASH,
    TextVectors,
    hash_texts,
    slice_batches,
)
from ripplecast.functions.text import text_or_empty
from ripplecast.operators.features import numeric_values
from ripplecast.operators.folds import EmptyFoldError
from ripplecast.schema import COUNTS, NUMERIC_FEATURES, TEXT_BUCKETS
from ripplecast.storage import releasing_shuffles

# A constant 1 for the intercept, followed by the numeric features.
DENSE_WIDTH = 1 + len(NUMERIC_FEATURES)
# Maximum number of partial results merged at each node of the aggregation tree.
FAN_IN = 16

_STORED_TYPES = {
    "numeric": np.float32,
    "labels": np.float64,
    "weight": np.float32,
    "sizes": np.int32,
    "value": np.float32,
}

Batches = Iterator[pa.RecordBatch]
Summary = tuple[np.ndarray, ...]


class TrainingBlock(NamedTuple):
    """A block of training rows.

    Sparse text features are stored in row order in ``bucket`` and ``value``, with ``sizes[i]``
    consecutive entries for row ``i``.
    """

    dense: np.ndarray
    labels: np.ndarray
    weight: np.ndarray
    sizes: np.ndarray
    bucket: np.ndarray
    value: np.ndarray


def add_summaries(parts: Sequence[Summary]) -> Summary:
    """Sum partial summaries element-wise."""
    return tuple(map(sum, zip(*parts)))


def model_inputs(features: DataFrame, gram_hash: str | None) -> dict[str, Column]:
    """Return the model input columns for a design matrix or feature table.

    A feature table's text is used only if ``gram_hash`` is set.
    """
    if "text_indices" in features.columns:
        sparse_columns = {name: col(name) for name in ("text_indices", "text_values")}
        return {"numeric": col("numeric_values"), "text": lit(""), **sparse_columns}
    return {
        "numeric": numeric_values(),
        "text": text_or_empty() if gram_hash else lit(""),
    }


def text_entries(batch: pa.RecordBatch, gram_hash: str | None) -> TextVectors:
    """Return the sparse text vectors for a batch of :func:`model_inputs` rows."""
    if "text_indices" not in batch.column_names:
        return hash_texts(batch["text"], gram_hash or DEFAULT_GRAM_HASH)
    buckets = batch["text_indices"].flatten().to_numpy() - len(NUMERIC_FEATURES)
    values = batch["text_values"].flatten().to_numpy()
    return TextVectors(
        batch["text_values"].value_lengths().to_numpy(), buckets, values, values
    )


def entry_bytes(text_width: int) -> int:
    """Return the size in bytes of one sparse text entry in a cached block."""
    dtypes = _get_storage_dtypes(text_width)
    return sum(np.dtype(dtypes[name]).itemsize for name in ("bucket", "value"))


class TrainingBlocks:
    """Context manager that caches a labeled feature table or design matrix as training blocks.

    Lineage is preserved, so Spark can recompute blocks after an executor is lost. A feature
    table's text is read only if ``gram_hash`` is set.
    """

    def __init__(
        self,
        features: DataFrame,
        rows_per_block: int,
        gram_hash: str | None = None,
        text_width: int = TEXT_BUCKETS,
    ):
        self.text_width = text_width
        dtypes = self._types = _get_storage_dtypes(text_width)

        def pack_blocks(batches: Batches) -> Batches:
            for batch in slice_batches(batches):
                num_blocks = math.ceil(len(batch) / rows_per_block)
                offsets = np.linspace(0, len(batch), num_blocks + 1, dtype=int)
                chunks = [batch[start:stop] for start, stop in pairwise(offsets)]
                yield pa.RecordBatch.from_pylist(
                    [_serialize_block(chunk, gram_hash, dtypes) for chunk in chunks]
                )

        self._blocks = features.select(
            *(
                column.alias(name)
                for name, column in model_inputs(features, gram_hash).items()
            ),
            array(*map(log_target, COUNTS)).alias("labels"),
            engagement_weight().alias("weight"),
        ).mapInArrow(pack_blocks, ", ".join(f"{name} binary" for name in dtypes))

    def __enter__(self) -> "TrainingBlocks":
        self._partitions = self._blocks.persist().rdd.getNumPartitions()
        return self

    def __exit__(self, *_: object) -> None:
        self._blocks.unpersist()

    def aggregate(
        self,
        summarize: Callable[[Iterator[TrainingBlock]], Summary],
        merge: Callable[[Sequence[Summary]], Summary] = add_summaries,
    ) -> Summary:
        """Apply ``summarize`` to each partition's blocks and merge the results in one Spark job.

        Uses tree aggregation with a fixed merge order, so no node receives more than ``FAN_IN``
        summaries and results are bitwise reproducible. Shuffle files are removed after the job.
        """
        dtypes = self._types

        def merge_partials(partials: pa.Table) -> Summary:
            sorted_summaries = partials.sort_by("node")["summary"]
            return merge(
                [pickle.loads(summary.as_buffer()) for summary in sorted_summaries]
            )

        def aggregate_partition(batches: Batches) -> Batches:
            blocks = (
                _deserialize_block(row, dtypes)
                for batch in batches
                for row in batch.to_pylist()
            )
            summary = pickle.dumps(summarize(blocks))
            yield pa.record_batch(
                {"node": [TaskContext.get().partitionId()], "summary": [summary]}
            )

        def merge_group(key: tuple[pa.Scalar], partials: pa.Table) -> pa.Table:
            return pa.table(
                {
                    "node": [key[0].as_py()],
                    "summary": [pickle.dumps(merge_partials(partials))],
                }
            )

        if not self._partitions:
            raise EmptyFoldError("There are no posts to train on")
        schema = "node bigint, summary binary"
        level_df = self._blocks.mapInArrow(aggregate_partition, schema)
        num_nodes = self._partitions
        with releasing_shuffles(level_df.sparkSession):
            while num_nodes > FAN_IN:
                num_nodes = math.ceil(num_nodes / FAN_IN)
                children_df = level_df.withColumn(
                    "parent", expr(f"int(node DIV {FAN_IN})")
                )
                # With so few keys, hash partitioning would send several groups to the same task.
                by_parent = children_df.repartitionById(num_nodes, "parent").groupBy(
                    "parent"
                )
                level_df = by_parent.applyInArrow(merge_group, schema)
            return merge_partials(level_df.toArrow())


def _get_storage_dtypes(text_width: int) -> dict:
    return {**_STORED_TYPES, "bucket": np.min_scalar_type(text_width - 1)}


def _serialize_block(
    batch: pa.RecordBatch, gram_hash: str | None, dtypes: dict
) -> dict[str, bytes]:
    arrays = {
        "numeric": batch["numeric"].flatten().to_numpy(),
        "labels": batch["labels"].flatten().to_numpy(),
        "weight": batch["weight"].to_numpy(),
        **text_entries(batch, gram_hash)._asdict(),
    }
    return {
        name: arrays[name].astype(dtype).tobytes() for name, dtype in dtypes.items()
    }


def _deserialize_block(serialized: dict[str, bytes], dtypes: dict) -> TrainingBlock:
    arrays = {
        name: np.frombuffer(serialized[name], dtype) for name, dtype in dtypes.items()
    }
    num_rows = len(arrays["weight"])
    return TrainingBlock(
        dense=np.hstack(
            [np.ones((num_rows, 1)), arrays["numeric"].reshape(num_rows, -1)]
        ),
        labels=arrays["labels"].reshape(num_rows, -1),
        weight=arrays["weight"].astype(np.float64),
        sizes=arrays["sizes"],
        bucket=arrays["bucket"].astype(np.intp),
        value=arrays["value"],
    )
