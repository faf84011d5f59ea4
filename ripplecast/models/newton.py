"""Damped Newton solver that trains models to convergence on the numeric features only.

With only 31 weights, each task can accumulate full Hessians, so training takes a few passes and
shuffles no rows. Huber loss has zero curvature outside its quadratic region, so the Hessian is
damped with curvature from the quadratic majorizer (iteratively reweighted least squares). Full
damping never overshoots and light damping converges quickly, so each pass evaluates several
damping factors.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from ripplecast.models.blocks import DENSE_WIDTH, TrainingBlock, Summary, TrainingBlocks
from ripplecast.models.linear import LinearModel
from ripplecast.models.loss import (
    DEFAULT_PENALTY,
    HUBER_WIDTH,
    huber_losses,
    huber_gradients,
    build_penalty_vector,
)
from ripplecast.models.scales import SolverInit, measure_scales
from ripplecast.schema import NUMERIC_FEATURES, TARGETS

BLOCK_ROWS = 2048
DAMPINGS = (1.0, 0.2, 0.02)
# Absolute convergence tolerance, which applies no matter how small the objective is.
NEGLIGIBLE_THRESHOLD = 1e-8


class NotConvergedError(RuntimeError):
    """Raised when the solver does not converge within the maximum number of passes."""


@dataclass(frozen=True)
class NumericFit:
    """A converged model and its objective for each target. Unused features have zero weight."""

    model: LinearModel
    objectives: list[float]
    rows: int


def fit_numeric_models(
    features: DataFrame,
    feature_sets: Sequence[Sequence[str]] = (NUMERIC_FEATURES,),
    penalty: float = DEFAULT_PENALTY,
    tolerance: float = 0.001,
    max_passes: int = 200,
) -> list[NumericFit]:
    """Fit one model per feature set on a labeled feature table, sharing each pass across models.

    A target converges when the relative decrease in its objective predicted by the Newton step
    falls below ``tolerance``.
    """
    with TrainingBlocks(features, BLOCK_ROWS) as blocks:
        scales = measure_scales(blocks)
        targets = range(len(TARGETS))
        starts = [
            scales.start(penalty, feature_names) for feature_names in feature_sets
        ]
        states_by_model = [
            [_SolverState(start, target, penalty) for target in targets]
            for start in starts
        ]
        active_states = [state for states in states_by_model for state in states]
        for _ in range(max_passes):
            trials = [trial for state in active_states for trial in state.trials]
            derivatives = iter(_compute_mean_derivatives(blocks, trials, scales.rows))
            for state in active_states:
                state.advance([next(derivatives) for _ in state.trials])
            active_states = [
                state for state in active_states if not state.has_converged(tolerance)
            ]
            if not active_states:
                break
        else:
            raise NotConvergedError(
                f"{len(active_states)} fits still move after {max_passes} passes"
            )
    return [
        NumericFit(
            model=LinearModel(np.array([state.weights for state in states])),
            objectives=[state.objective for state in states],
            rows=scales.rows,
        )
        for states in states_by_model
    ]


class _Trial(NamedTuple):
    """Candidate weights for one target and the basis of the search subspace."""

    target: int
    weights: np.ndarray
    basis: np.ndarray


class _Derivatives(NamedTuple):
    """A trial's mean loss, plus its gradient, Hessian and IRLS damping matrix in its basis."""

    loss: float
    gradient: np.ndarray
    hessian: np.ndarray
    borrowed: np.ndarray


class _SolverState:
    """Solver state for one target and feature set, updated on each pass."""

    def __init__(self, start: SolverInit, target: int, penalty: float):
        self._penalties = build_penalty_vector(penalty, DENSE_WIDTH)
        self.weights = start.weights[target]
        self.objective = self._promised_gain = np.inf
        self.trials = [_Trial(target, self.weights, start.basis)]

    def advance(self, trial_derivatives: Sequence[_Derivatives]) -> None:
        """Accept the trial with the lowest objective and generate the next trials."""
        objectives = [
            derivatives.loss + np.square(trial.weights) @ self._penalties / 2
            for trial, derivatives in zip(self.trials, trial_derivatives)
        ]
        best_idx = np.argmin(objectives)
        (target, self.weights, basis), best = (
            self.trials[best_idx],
            trial_derivatives[best_idx],
        )
        self.objective = float(objectives[best_idx])

        gradient = best.gradient + (self._penalties * self.weights) @ basis
        hessian = best.hessian + (basis.T * self._penalties) @ basis
        steps = [
            -np.linalg.solve(hessian + damping * best.borrowed, gradient)
            for damping in DAMPINGS
        ]
        self.trials = [
            _Trial(target, self.weights + basis @ step, basis) for step in steps
        ]
        self._promised_gain = -gradient @ steps[-1] / 2

    def has_converged(self, tolerance: float) -> bool:
        return self._promised_gain <= max(
            tolerance * self.objective, NEGLIGIBLE_THRESHOLD
        )


def _compute_mean_derivatives(
    blocks: TrainingBlocks, trials: Sequence[_Trial], num_rows: int
) -> list[_Derivatives]:
    """Compute the mean loss and derivatives for all trials in one Spark job."""

    def summarize(partition: Iterator[TrainingBlock]) -> Summary:
        sums = [0.0] * (len(trials) * len(_Derivatives._fields))
        for block in partition:
            block_sums = (
                term
                for trial in trials
                for term in _sum_block_derivatives(block, trial)
            )
            sums = [total + term for total, term in zip(sums, block_sums)]
        return tuple(sums)

    means = (total / num_rows for total in blocks.aggregate(summarize))
    return [_Derivatives(*(next(means) for _ in _Derivatives._fields)) for _ in trials]


def _sum_block_derivatives(block: TrainingBlock, trial: _Trial) -> _Derivatives:
    residuals = block.dense @ trial.weights - block.labels[:, trial.target]
    projected_features = block.dense @ trial.basis
    irls_weights = (
        block.weight * HUBER_WIDTH / np.maximum(np.abs(residuals), HUBER_WIDTH)
    )
    weighted_features = projected_features * np.sqrt(irls_weights)[:, None]
    inliers = weighted_features[np.abs(residuals) <= HUBER_WIDTH]
    hessian = inliers.T @ inliers
    return _Derivatives(
        loss=block.weight @ huber_losses(residuals),
        gradient=(block.weight * huber_gradients(residuals)) @ projected_features,
        hessian=hessian,
        borrowed=weighted_features.T @ weighted_features - hessian,
    )
