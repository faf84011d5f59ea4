"""Feature scale and correlation statistics used to initialize both solvers.

Features are not standardized, so one viral post can make some of them nearly collinear and a
billion times larger than others. Forming the Gram matrix would lose the small singular values to
rounding error. Instead, each task reduces its rows to a triangular factor, and the factors are
merged the same way (tall-skinny QR; Demmel, Grigori, Hoemmen and Langou, 2012).
"""

from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np

from ripplecast.functions.grams import row_sums
from ripplecast.models.blocks import DENSE_WIDTH, TrainingBlock, Summary, TrainingBlocks
from ripplecast.models.loss import TYPICAL_CURVATURE, build_penalty_vector
from ripplecast.operators.folds import EmptyFoldError
from ripplecast.schema import NUMERIC_FEATURES, TARGETS


class SolverInit(NamedTuple):
    """Initial weights and preconditioning basis for a solver.

    ``weights`` is the ridge regression solution, with one row per target. The columns of ``basis``
    are independent directions in which the objective's curvature is about 1.
    """

    weights: np.ndarray
    basis: np.ndarray


class FeatureScales(NamedTuple):
    """Summary statistics of ``rows`` training posts, scaled by the loss's typical curvature.

    ``triangle`` is a small R factor that can replace the full dataset in any least-squares problem
    on the dense features and labels. ``text_curvature`` is an upper bound on each hash bucket's
    curvature.
    """

    rows: int
    triangle: np.ndarray
    text_curvature: np.ndarray

    def start(
        self, penalty: float, features: Sequence[str] = NUMERIC_FEATURES
    ) -> SolverInit:
        """Initialize a solver for the intercept and ``features``; all other weights stay 0."""
        columns = [0, *(1 + NUMERIC_FEATURES.index(name) for name in features)]
        ridge = np.diag(np.sqrt(build_penalty_vector(penalty, len(columns))))
        q_factor, r_factor = np.linalg.qr(np.vstack([self.triangle[:, columns], ridge]))
        basis = np.zeros((DENSE_WIDTH, len(columns)))
        basis[columns] = np.linalg.inv(r_factor)
        labels = self.triangle[:, DENSE_WIDTH:]
        return SolverInit(labels.T @ q_factor[: len(labels)] @ basis.T, basis)


def measure_scales(blocks: TrainingBlocks) -> FeatureScales:
    """Compute feature scales in one pass, raising :class:`EmptyFoldError` if there are no posts."""
    num_rows, r_factor, text_curvature = blocks.aggregate(
        partial(_summarize_blocks, blocks.text_width), _merge_summaries
    )
    if not num_rows:
        raise EmptyFoldError("There are no posts to train on")
    row_scale = TYPICAL_CURVATURE / num_rows
    return FeatureScales(
        int(num_rows), r_factor * np.sqrt(row_scale), text_curvature * row_scale
    )


def _summarize_blocks(text_width: int, blocks: Iterator[TrainingBlock]) -> Summary:
    width = DENSE_WIDTH + len(TARGETS)
    num_rows = np.array(0)
    r_factor = np.zeros((width, width))
    text_curvature = np.zeros(text_width)
    for block in blocks:
        num_rows += len(block.weight)
        weighted = (
            np.hstack([block.dense, block.labels]) * np.sqrt(block.weight)[:, None]
        )
        r_factor = _triangular_factor([r_factor, weighted])
        # Accumulate the row sums of the text features' weighted Gram matrix.
        weighted_sums = block.weight * row_sums(block.value, block.sizes)
        np.add.at(
            text_curvature,
            block.bucket,
            block.value * weighted_sums.repeat(block.sizes),
        )
    return num_rows, r_factor, text_curvature


def _merge_summaries(parts: Sequence[Summary]) -> Summary:
    row_counts, r_factors, text_curvatures = zip(*parts)
    return sum(row_counts), _triangular_factor(r_factors), sum(text_curvatures)


def _triangular_factor(parts: Sequence[np.ndarray]) -> np.ndarray:
    return np.linalg.qr(np.vstack(parts), mode="r")
