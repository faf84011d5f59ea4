"""NumPy implementation of the metric, for searching one author's candidate predictions in a task.

Triplets are rows of integer matrices with one column per count.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from ripplecast.functions.metric import Metric

# Up to this many comparisons fit in the CPU cache, where brute force is cheaper than pruning.
_MAX_DIRECT_COMPARISONS = 2**15
# The zero offset comes first, followed by the six neighbors in ascending order, so taking the first
# maximum implements the tie-breaking rules.
_NEIGHBOR_OFFSETS = np.array(
    [[0, 0, 0], [-1, 0, 0], [0, -1, 0], [0, 0, -1], [0, 0, 1], [0, 1, 0], [1, 0, 0]]
)


class WeightedOutcomes(NamedTuple):
    """Distinct observed triplets, their summed weights, and the evaluation metric."""

    triplets: np.ndarray
    weights: np.ndarray
    metric: Metric

    def passed_weight(self, predictions: np.ndarray) -> np.ndarray:
        """Return the total weight of passing outcomes for each prediction."""
        return self.passable_weight(predictions, predictions)

    def passable_weight(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """For each box [``low``, ``high``], sum the weights of outcomes that pass anywhere in it.

        Outcomes that pass everywhere or nowhere in the overall bounding box are resolved first.
        The boxes are then split into two groups along the widest axis, and each group is evaluated
        recursively against only the unresolved outcomes.
        """
        transposed = [
            np.array(matrix.T, np.float64, order="C")
            for matrix in (self.triplets, low, high)
        ]
        return _passable_weight(self.metric, self.weights, *transposed)


class HillClimbResult(NamedTuple):
    """A hill climb's final point, number of moves, and initial and final passed weights."""

    peak: np.ndarray
    moves: int
    start_weight: int
    passed_weight: int


def hill_climb(
    start: np.ndarray,
    objective_fn: Callable[[np.ndarray], np.ndarray],
    max_moves: int | None = None,
) -> HillClimbResult:
    """Move to the highest-scoring neighbor while doing so strictly improves the objective."""
    (start_weight,) = objective_fn(start[None])
    result = HillClimbResult(start, 0, start_weight, start_weight)
    while result.moves != max_moves:
        neighbors = result.peak + _NEIGHBOR_OFFSETS
        neighbors = neighbors[neighbors.min(axis=1) >= 0]
        scores = objective_fn(neighbors)
        best_index = scores.argmax()
        if best_index == 0:
            break
        result = HillClimbResult(
            neighbors[best_index], result.moves + 1, start_weight, scores[best_index]
        )
    return result


def floored_medians(triplets: np.ndarray, frequencies: np.ndarray) -> np.ndarray:
    """Return the frequency-weighted median of each count, rounded down."""
    middle_ranks = [(frequencies.sum() - 1) // 2, frequencies.sum() // 2]
    medians = []
    for values in triplets.T:
        order = values.argsort()
        middle_indices = order[
            frequencies[order].cumsum().searchsorted(middle_ranks, side="right")
        ]
        medians.append(values[middle_indices].sum() // 2)
    return np.array(medians)


def _passable_weight(
    metric: Metric,
    weights: np.ndarray,
    actuals: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
) -> np.ndarray:
    """Compute :meth:`WeightedOutcomes.passable_weight` with one row per count (faster in NumPy)."""
    num_boxes = low.shape[1]
    if num_boxes == 1 or num_boxes * len(weights) <= _MAX_DIRECT_COMPARISONS:
        nearest = actuals[:, None].clip(low[..., None], high[..., None])
        return _exceeds_precision_threshold(metric, nearest, actuals[:, None]) @ weights

    bbox_min = low.min(axis=1, keepdims=True)
    bbox_max = high.max(axis=1, keepdims=True)
    always_passes = _exceeds_precision_threshold(
        metric, np.where(2 * actuals < bbox_min + bbox_max, bbox_max, bbox_min), actuals
    )
    is_unresolved = (
        _exceeds_precision_threshold(metric, actuals.clip(bbox_min, bbox_max), actuals)
        & ~always_passes
    )
    box_weights = np.full(num_boxes, weights[always_passes].sum())
    weights = weights[is_unresolved]
    actuals = actuals.compress(is_unresolved, axis=1)

    split_axis = np.argmax(
        np.log((bbox_max + 1) / (bbox_min + 1)).ravel() * metric.shares
    )
    for box_indices in np.array_split(low[split_axis].argsort(), 2):
        bounds = low.take(box_indices, axis=1), high.take(box_indices, axis=1)
        box_weights[box_indices] += _passable_weight(metric, weights, actuals, *bounds)
    return box_weights


def _exceeds_precision_threshold(
    metric: Metric, predicted: np.ndarray, actuals: np.ndarray
) -> np.ndarray:
    precision = 1.0
    for values, actual, share in zip(predicted, actuals, metric.shares):
        precision = (
            precision - np.abs(values - actual) / (actual + metric.offset) * share
        )
    return precision > metric.threshold
