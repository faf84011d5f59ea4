"""Shared classifier training utilities: bounded sampling, sparse matrices and an L-BFGS solver."""

from collections import deque
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from ripplecast.llm.arrays import (
    from_list_array,
    row_sums,
    to_list_array,
    to_struct_array,
)
from ripplecast.llm.frames import settle, with_struct_fields
from ripplecast.llm.words import make_text_udf

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]
# The column indices, row offsets and values of a compressed sparse row (CSR) matrix.
SparseEntries = tuple[np.ndarray, np.ndarray, np.ndarray]

SPARSE_COLUMNS = "places array<int>, values array<float>"

_LBFGS_HISTORY_SIZE = 8
_SUFFICIENT_DECREASE = 1e-4
_MIN_STEP_SIZE = 1e-10
_TOLERANCE = 1e-7


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` labelled documents, returning ``lot``, ``label`` and full ``text``.

    Selects the documents with the smallest ``lot``, a hash of ``doc_id``. Null ids and labels are
    dropped. Documents are deduplicated, keeping the highest label and the first text in sort order.
    """
    valid_labels = labels.select(
        "doc_id", col(label_col).cast("int").alias("label")
    ).dropna()
    max_labels = valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    sampled = (
        max_labels.withColumn("lot", xxhash64("doc_id")).orderBy("lot").limit(max_rows)
    )
    texts = docs.select("doc_id", "text").join(broadcast(sampled), "doc_id")
    return settle(texts.groupBy("lot", "label").agg(F.min("text").alias("text")))


def to_sparse_columns(
    places: np.ndarray, offsets: np.ndarray, values: np.ndarray
) -> pa.StructArray:
    """Convert CSR arrays to an Arrow struct array with the ``SPARSE_COLUMNS`` schema."""
    places = places.astype(np.int32)
    values = values.astype(np.float32)
    return to_struct_array(
        places=to_list_array(places, offsets), values=to_list_array(values, offsets)
    )


def encode_sample(
    sample: DataFrame, encode: Callable[[pa.Array], SparseEntries]
) -> DataFrame:
    """Replace ``text`` with its sparse features, stored as ``SPARSE_COLUMNS``."""
    features_udf = make_text_udf(
        lambda texts: to_sparse_columns(*encode(texts)), SPARSE_COLUMNS
    )
    return with_struct_fields(sample, features_udf("text")).drop("text")


class SparseRows:
    """A CSR matrix with ``num_cols`` columns, where ``places`` holds the column indices."""

    def __init__(
        self, places: np.ndarray, offsets: np.ndarray, values: np.ndarray, num_cols: int
    ):
        self._places = places
        self._bounds = offsets
        self._values = values
        self._width = num_cols

    @classmethod
    def from_table(cls, table: pa.Table, num_cols: int) -> "SparseRows":
        """Build the matrix from a table's ``SPARSE_COLUMNS``."""
        return cls(
            *from_list_array(table["places"]),
            from_list_array(table["values"])[0],
            num_cols
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product ``X @ weights``, given one weight per column."""
        return row_sums(weights[self._places] * self._values, self._bounds)

    def weighted_sum(self, weights: np.ndarray) -> np.ndarray:
        """Return the weighted sum of the rows, ``X.T @ weights``."""
        weighted_values = np.repeat(weights, np.diff(self._bounds))
        weighted_values *= self._values
        return np.bincount(self._places, weighted_values, self._width)


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -values))


def dot(left: np.ndarray, right: np.ndarray) -> float:
    """Compute the inner product without BLAS, whose threading is much slower on a busy machine."""
    return np.einsum("i,i", left, right)


def minimize(
    objective: Objective,
    initial_point: np.ndarray,
    lower_bounds: np.ndarray,
    max_iter: int,
) -> np.ndarray:
    """Minimize a smooth convex ``objective`` subject to ``lower_bounds`` using projected L-BFGS."""
    point = initial_point
    loss, gradient = objective(point)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(max_iter):
        is_free = (point > lower_bounds) | (gradient < 0)
        direction = -_apply_inverse_hessian(gradient * is_free, history, is_free)
        step_size = 1.0
        while step_size > _MIN_STEP_SIZE:
            trial = np.maximum(point + step_size * direction, lower_bounds)
            trial_loss, trial_gradient = objective(trial)
            if trial_loss <= loss + _SUFFICIENT_DECREASE * min(
                dot(gradient, trial - point), 0
            ):
                break
            step_size /= 2
        improvement = loss - trial_loss
        if improvement > 0:
            history.append((trial - point, trial_gradient - gradient))
            point = trial
            loss = trial_loss
            gradient = trial_gradient
        if not improvement > _TOLERANCE * abs(loss):
            if len(history) <= 1:
                break
            history.clear()
    return point


def _apply_inverse_hessian(
    gradient: np.ndarray, history: deque, is_free: np.ndarray
) -> np.ndarray:
    """Run the L-BFGS two-loop recursion on the free variables.

    ``history`` holds pairs of a step ``s`` and its gradient change ``y``.
    """
    pairs = [(s * is_free, y * is_free) for s, y in history]
    pairs = [(s, y, dot(s, y)) for s, y in pairs if dot(s, y) > 0]
    if not pairs:
        return gradient / max(np.sqrt(dot(gradient, gradient)), 1)
    alphas = []
    for s, y, curvature in reversed(pairs):
        alphas.append(dot(s, gradient) / curvature)
        gradient = gradient - alphas[-1] * y
    _, y, curvature = pairs[-1]
    gradient = gradient * (curvature / dot(y, y))
    for s, y, curvature in pairs:
        gradient = gradient + (alphas.pop() - dot(y, gradient) / curvature) * s
    return gradient
