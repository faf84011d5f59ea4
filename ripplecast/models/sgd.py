"""Distributed, averaged SGD training on numeric and hashed text features.

Implements iterative parameter mixing (Zinkevich et al., 2010; McDonald, Hall and Mann, 2010). In
each epoch, every shard starts from the shared weights, runs SGD on its own mini-batches and
averages its iterates (Polyak and Juditsky, 1992). The shard results are then averaged, weighted by
row count. Updates are preconditioned by feature curvature, so the features need no scaling.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import islice
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, count, length

from ripplecast.functions.grams import DEFAULT_GRAM_HASH, row_sums
from ripplecast.models.blocks import (
    DENSE_WIDTH,
    TrainingBlock,
    Summary,
    TrainingBlocks,
    entry_bytes,
)
from ripplecast.models.linear import LinearModel
from ripplecast.models.loss import (
    DEFAULT_PENALTY,
    huber_losses,
    huber_gradients,
    build_penalty_vector,
)
from ripplecast.models.scales import FeatureScales, measure_scales
from ripplecast.operators.features import finalize_features, with_post_features
from ripplecast.operators.vectors import Design
from ripplecast.schema import LABELED_COLUMNS, NUMERIC_FEATURES, TARGETS, TEXT_BUCKETS
from ripplecast.skew import LookupTable, repartition_deterministically

# Number of mini-batches a task buffers at a time and processes in a seeded random order.
SHUFFLE_WINDOW = 64
# Block storage: numeric features, labels and weight per post, and two n-grams per character.
_BYTES_PER_POST, _BYTES_PER_CHARACTER = 152, 12


@dataclass(frozen=True)
class SgdSettings:
    """SGD hyperparameters.

    The same settings and posts produce the same model, regardless of cluster or input layout.

    Posts are hash-partitioned into shards, with one task per shard. The shard count is the smallest
    multiple of ``shards`` that limits each to about ``shard_bytes`` of hashed posts or of the
    custom design matrix. The three targets use ``seed``, ``seed + 1`` and ``seed + 2``.

    Step ``t`` uses up to ``batch_rows`` posts and scales an approximate Newton step by
    ``step_size / t ** 0.25``. Training stops when an epoch improves the objective by less than
    ``tolerance``. If an epoch worsens it, training backtracks halfway and halves the step size.
    """

    penalty: float = DEFAULT_PENALTY
    step_size: float = 0.3
    seed: int = 42
    max_epochs: int = 15
    tolerance: float = 0.001
    shards: int = 8
    batch_rows: int = 256
    shard_bytes: int = 128 << 20

    def __post_init__(self) -> None:
        counts = self.max_epochs, self.shards, self.batch_rows, self.shard_bytes
        if min(self.penalty, self.step_size, *counts) <= 0:
            raise ValueError(
                f"The penalty, the step size and all counts must be positive: {self}"
            )


@dataclass(frozen=True)
class TextFit:
    """A trained model with the objective value and epoch count for each target."""

    settings: SgdSettings
    model: LinearModel
    objectives: list[float]
    epochs: list[int]


def fit_text_models(
    posts: DataFrame,
    profiles: LookupTable,
    settings: Sequence[SgdSettings],
    design: Design | None = None,
) -> list[TextFit]:
    """Train one model per entry in ``settings`` on labeled posts and their author profiles.

    If given, ``design`` builds the design matrix from the feature table. Otherwise, the feature
    table is used with hashed n-grams. All settings and targets share each pass over the data, so
    the settings must use the same sharding and batch size.
    """
    layouts = {
        (config.shards, config.shard_bytes, config.batch_rows) for config in settings
    }
    (num_shards, shard_bytes, batch_rows), *other_layouts = layouts
    if other_layouts:
        raise ValueError(
            "Settings that are trained side by side need equal shards and batches"
        )
    posts = posts.select(*LABELED_COLUMNS)
    gram_hash, text_width, num_bytes = (
        DEFAULT_GRAM_HASH,
        TEXT_BUCKETS,
        _estimate_hashed_bytes(posts),
    )
    if design:
        dummy_features = finalize_features(
            posts.sparkSession.sql("SELECT '' AS content")
        )
        text_width = design(dummy_features).select("size").first()[0] - len(
            NUMERIC_FEATURES
        )
        # Tasks still read the raw text, even if it produces few matrix entries.
        num_bytes = max(
            num_bytes,
            _estimate_matrix_bytes(design(finalize_features(posts)), text_width),
        )
    num_shards *= max(math.ceil(num_bytes / shard_bytes / num_shards), 1)
    partitioned = repartition_deterministically(
        profiles.attach(posts), posts.drop("content"), num_shards
    )
    features = finalize_features(with_post_features(partitioned))
    if design:
        features, gram_hash = design(features), None
    with TrainingBlocks(features, batch_rows, gram_hash, text_width) as blocks:
        scales = measure_scales(blocks)
        targets = range(len(TARGETS))
        steps_per_epoch = math.ceil(scales.rows / num_shards / batch_rows)
        grid = [
            [_TrainingState(config, target, scales) for target in targets]
            for config in settings
        ]
        while active := [
            state for states in grid for state in states if not state.is_done
        ]:
            summaries = _run_epoch(
                blocks, [state.next_epoch(steps_per_epoch) for state in active]
            )
            for state, summary in zip(active, summaries):
                state.conclude_epoch(*(total / scales.rows for total in summary))
    return [
        TextFit(
            settings=config,
            model=LinearModel(np.array([state.best for state in states]), gram_hash),
            objectives=[state.objective for state in states],
            epochs=[state.epochs for state in states],
        )
        for config, states in zip(settings, grid)
    ]


def _estimate_hashed_bytes(posts: DataFrame) -> int:
    """Return an upper bound on the size of the hashed n-gram blocks, regardless of input format."""
    num_rows, num_chars = posts.agg(count("*"), F.sum(length("content"))).first()
    return _BYTES_PER_POST * num_rows + _BYTES_PER_CHARACTER * (num_chars or 0)


def _estimate_matrix_bytes(matrix: DataFrame, text_width: int) -> int:
    """Estimate the size of a design matrix stored as training blocks.

    Entries are counted directly because their number cannot be inferred from text length.
    """
    num_rows, num_entries = matrix.agg(
        count("*"), F.sum(array_size("text_values"))
    ).first()
    return _BYTES_PER_POST * num_rows + entry_bytes(text_width) * (num_entries or 0)


class _Weights(NamedTuple):
    """Weights for one target. Text weights use single precision to fit in the CPU cache."""

    dense: np.ndarray
    text: np.ndarray

    def scores(self, block: TrainingBlock) -> np.ndarray:
        terms = self.text.take(block.bucket, mode="wrap")
        terms *= block.value
        return block.dense @ self.dense + row_sums(terms, block.sizes)


class _EpochSpec(NamedTuple):
    """Parameters a task needs to run one epoch for one target."""

    target: int
    start: _Weights
    penalty: float
    step_size: float
    steps_before: int
    seed: tuple[int, int]
    dense_basis: np.ndarray
    text_curvature: np.ndarray


class _TrainingState:
    """Driver-side state for one target and configuration, tracked across epochs."""

    def __init__(self, settings: SgdSettings, target: int, scales: FeatureScales):
        initial = scales.start(settings.penalty)
        self.best = self._trial = np.pad(
            initial.weights[target], (0, len(scales.text_curvature))
        )
        self.objective = math.inf
        self.epochs = 0
        self.is_done = False
        self._settings = settings
        self._target = target
        self._step_size = settings.step_size
        self._dense_basis = initial.basis
        self._text_curvature = scales.text_curvature

    def next_epoch(self, steps_per_epoch: int) -> _EpochSpec:
        dense, text = np.split(self._trial, [DENSE_WIDTH])
        return _EpochSpec(
            target=self._target,
            start=_Weights(dense, text.astype(np.float32)),
            penalty=self._settings.penalty,
            step_size=self._step_size,
            steps_before=self.epochs * steps_per_epoch,
            seed=(self._settings.seed + self._target, self.epochs),
            dense_basis=self._dense_basis,
            text_curvature=self._text_curvature,
        )

    def conclude_epoch(self, mean_loss: np.ndarray, *change: np.ndarray) -> None:
        """Update the state from the loss at the epoch's initial weights and the mean weight change.

        The loss lags by one epoch, so evaluating the final epoch takes an extra pass with no
        gradient steps.
        """
        settings = self._settings
        objective = float(
            mean_loss + settings.penalty / 2 * np.square(self._trial[1:]).sum()
        )
        improvement = self.objective - objective
        if improvement >= 0:
            self.best, self.objective = self._trial, objective
        if not self._step_size:
            self.is_done = True
            return
        if improvement >= 0:
            self._trial = self.best + np.concatenate(change)
        else:
            self._trial = (self.best + self._trial) / 2
            self._step_size /= 2
        self.epochs += 1
        if abs(improvement) < settings.tolerance or self.epochs == settings.max_epochs:
            self._step_size = 0.0


class _ShardTrainer:
    """Runs the epoch described by an :class:`_EpochSpec` on one shard."""

    def __init__(self, epoch: _EpochSpec):
        self._epoch = epoch
        self._random = np.random.default_rng(epoch.seed)
        self._weights = _Weights(*map(np.copy, epoch.start))
        self._average = _Weights(*map(np.copy, epoch.start))
        self._text_scale = 1 / (epoch.text_curvature.astype(np.float32) + epoch.penalty)
        self._steps, self._rows, self._loss = 0, 0, 0.0

    def visit(self, window: Sequence[TrainingBlock]) -> None:
        # Long texts produce smaller mini-batches. Normalize by the largest batch to avoid
        # overweighting their rows.
        max_rows = max(len(block.weight) for block in window)
        for index in self._random.permutation(len(window)):
            block = window[index]
            labels = block.labels[:, self._epoch.target]
            self._rows += len(labels)
            self._loss += block.weight @ huber_losses(
                self._epoch.start.scores(block) - labels
            )
            if self._epoch.step_size:
                grads = block.weight * huber_gradients(
                    self._weights.scores(block) - labels
                )
                self._step(
                    block,
                    grads / max_rows,
                    self._epoch.penalty * len(labels) / max_rows,
                )

    def outcome(self) -> Summary:
        """Return the total initial loss and the dense and text weight deltas times row count."""
        deltas = (
            self._rows * (new - old)
            for new, old in zip(self._average, self._epoch.start)
        )
        return np.array(self._loss), *(
            deltas if self._epoch.step_size else np.empty((2, 0))
        )

    def _step(self, block: TrainingBlock, grads: np.ndarray, penalty: float) -> None:
        self._steps += 1
        step_size = (
            self._epoch.step_size / (self._epoch.steps_before + self._steps) ** 0.25
        )
        (dense, text), basis = self._weights, self._epoch.dense_basis

        dense_grad = (
            grads @ block.dense + build_penalty_vector(penalty, DENSE_WIDTH) * dense
        )
        dense -= step_size * (basis @ (dense_grad @ basis))

        text_update = step_size * penalty * text
        entry_grads = (step_size * grads).astype(np.float32).repeat(block.sizes)
        np.add.at(
            text_update,
            block.bucket,
            np.multiply(entry_grads, block.value, out=entry_grads),
        )
        text -= np.multiply(text_update, self._text_scale, out=text_update)

        # Update the running average of the iterates, weighting each by its step number.
        for average, current in zip(self._average, self._weights):
            average -= current
            average *= (self._steps - 1) / (self._steps + 1)
            average += current


def _run_epoch(blocks: TrainingBlocks, epochs: Sequence[_EpochSpec]) -> list[Summary]:
    """Sum :meth:`_ShardTrainer.outcome` across shards for each epoch spec, in one Spark job."""

    def train_shard(shard: Iterator[TrainingBlock]) -> Summary:
        trainers = [_ShardTrainer(epoch) for epoch in epochs]
        while window := list(islice(shard, SHUFFLE_WINDOW)):
            for trainer in trainers:
                trainer.visit(window)
        return tuple(total for trainer in trainers for total in trainer.outcome())

    totals = blocks.aggregate(train_shard)
    return [totals[offset : offset + 3] for offset in range(0, len(totals), 3)]
