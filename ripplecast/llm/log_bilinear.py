"""Log-bilinear language model (Mnih and Hinton, 2007), trained by noise-contrastive estimation.

The context embeddings are projected linearly to a predicted vector. A token's logit is the dot
product of that vector and the token's output embedding, plus its log unigram frequency. The softmax
is class-factored (Baltescu and Blunsom, 2015), so exact normalization takes two small matrix
products per token. Training skips normalization: NCE discriminates the target class, and the target
token within it, from unigram noise samples (Mnih and Teh, 2012).
"""

import math
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from ripplecast.llm.arrays import (
    concat_ranges,
    offsets_to_row_indices,
    row_sums,
    find_run_offsets,
)

# End-of-text token ID. Also pads the context before the first word.
END = 0

_INITIAL_SCALE = 0.1
_SCORING_BATCH_SIZE = 2048


@dataclass(frozen=True)
class NetworkSettings:
    """Model and Adagrad hyperparameters. Class noise samples are shared within a batch."""

    context: int = 3
    dimensions: int = 16
    classes: int = 64
    class_noise: int = 16
    symbol_noise: int = 2
    batch_size: int = 2048
    step: float = 0.1


class Weights(NamedTuple):
    """Views into the single parameter array that tasks exchange."""

    embeddings: np.ndarray
    mixing: np.ndarray
    classes: np.ndarray
    symbols: np.ndarray


class Network:
    """Log-bilinear model built from positive token counts, which should be sorted descending."""

    def __init__(self, counts: np.ndarray, settings: NetworkSettings):
        self.settings = settings
        # Binning by square-root frequency puts the most frequent tokens in the smallest classes.
        sqrt_counts = np.sqrt(counts)
        self._bounds = find_run_offsets(
            (sqrt_counts.cumsum() - sqrt_counts) * settings.classes // sqrt_counts.sum()
        )
        self._class_of = offsets_to_row_indices(self._bounds).astype(np.uint16)
        class_counts = row_sums(counts, self._bounds)
        self._class_shares = class_counts / counts.sum()
        self._symbol_shares = counts / class_counts[self._class_of]
        block_sizes = (
            len(counts),
            settings.context * settings.dimensions,
            len(class_counts),
            len(counts),
        )
        self._row_bounds = np.cumsum([0, *block_sizes])

    def initial_weights(self, seed: int) -> np.ndarray:
        """Return initial parameters that reproduce the unigram distribution."""
        shape = self._row_bounds[-1], self.settings.dimensions
        params = (
            np.random.default_rng(seed)
            .normal(0, _INITIAL_SCALE, shape)
            .astype(np.float32)
        )
        weights = self._views(params)
        weights.mixing[:] = np.tile(
            np.eye(self.settings.dimensions), (self.settings.context, 1)
        )
        weights.classes[:] = weights.symbols[:] = 0
        return params

    def contexts(self, token_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each token's preceding tokens within its text, most recent first."""
        positions = concat_ranges(0, np.diff(offsets))
        lags = range(1, self.settings.context + 1)
        return np.stack(
            [np.where(positions >= lag, np.roll(token_ids, lag), END) for lag in lags],
            1,
        )

    def log_probabilities(
        self, params: np.ndarray, contexts: np.ndarray, token_ids: np.ndarray
    ) -> np.ndarray:
        """Return the natural log of each token's normalized probability given its context."""
        weights = self._views(params)
        order = np.argsort(token_ids, kind="stable")
        contexts = contexts.take(order, axis=0)
        token_ids = token_ids[order]
        class_priors = np.log(self._class_shares).astype(np.float32)
        token_priors = np.log(self._symbol_shares).astype(np.float32)
        log_probs = np.empty(len(token_ids))
        for class_id, (begin, end) in enumerate(
            pairwise(token_ids.searchsorted(self._bounds))
        ):
            class_slice = slice(*self._bounds[class_id : class_id + 2])
            for start in range(begin, end, _SCORING_BATCH_SIZE):
                batch = slice(start, min(start + _SCORING_BATCH_SIZE, end))
                predicted = _embed(weights, contexts[batch]) @ weights.mixing
                log_probs[order[batch]] = _log_softmax(
                    weights.classes, class_priors, predicted, class_id
                ) + _log_softmax(
                    weights.symbols[class_slice],
                    token_priors[class_slice],
                    predicted,
                    token_ids[batch] - class_slice.start,
                )
        return log_probs

    def train(
        self,
        params: np.ndarray,
        token_ids: np.ndarray,
        offsets: np.ndarray,
        seed: list[int],
    ) -> np.ndarray:
        """Train for one epoch, shuffled by ``seed``, and return the updated parameters."""
        rng = np.random.default_rng(seed)
        order = rng.permutation(len(token_ids))
        contexts = self.contexts(token_ids, offsets).take(order, axis=0)
        token_ids = token_ids[order]
        candidates = np.column_stack([token_ids, self._draw_classmates(token_ids, rng)])
        params, sum_sq_grads = params.copy(), np.ones(len(params), np.float32)
        batch_size = self.settings.batch_size
        shape = math.ceil(len(token_ids) / batch_size), self.settings.class_noise
        noise = rng.choice(len(self._class_shares), shape, p=self._class_shares)
        for batch_idx, noise_classes in enumerate(noise):
            batch = slice(batch_idx * batch_size, (batch_idx + 1) * batch_size)
            gradient = self.gradient(
                params, contexts[batch], candidates[batch], noise_classes
            )
            sum_sq_grads += np.einsum("ij,ij->i", gradient, gradient) / params.shape[1]
            gradient *= (self.settings.step / np.sqrt(sum_sq_grads))[:, None]
            params -= gradient
        return params

    def gradient(
        self,
        params: np.ndarray,
        contexts: np.ndarray,
        candidates: np.ndarray,
        noise_classes: np.ndarray,
    ) -> np.ndarray:
        """Compute the NCE loss gradient. The first candidate in each row is the target token."""
        # np.add.at is 20x slower with the dtype object of an unpickled array.
        weights = self._views(params)
        grad_params = np.zeros(params.shape, params.dtype.type)
        gradient = self._views(grad_params)
        embedded = _embed(weights, contexts)
        predicted = embedded @ weights.mixing

        vectors = weights.symbols.take(candidates, axis=0)
        errors = _nce_data_probability(
            np.einsum("ikd,id->ik", vectors, predicted), candidates.shape[1] - 1
        )
        errors[:, 0] -= 1
        _scatter_add_rows(
            gradient.symbols, candidates, np.einsum("ik,id->ikd", errors, predicted)
        )
        grad_predicted = np.einsum("ik,ikd->id", errors, vectors)

        target_classes = self._class_of[candidates[:, 0]]
        vectors = weights.classes.take(target_classes, axis=0)
        errors = (
            _nce_data_probability(
                np.einsum("id,id->i", vectors, predicted), len(noise_classes)
            )
            - 1
        )
        _scatter_add_rows(gradient.classes, target_classes, errors[:, None] * predicted)
        grad_predicted += errors[:, None] * vectors

        vectors = weights.classes[noise_classes]
        errors = _nce_data_probability(predicted @ vectors.T, len(noise_classes))
        _scatter_add_rows(gradient.classes, noise_classes, errors.T @ predicted)
        grad_predicted += errors @ vectors

        gradient.mixing[:] = embedded.T @ grad_predicted
        _scatter_add_rows(
            gradient.embeddings, contexts, grad_predicted @ weights.mixing.T
        )
        return grad_params

    def _draw_classmates(
        self, token_ids: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample noise tokens for each target from the unigram distribution of its class."""
        order = np.argsort(token_ids, kind="stable")
        noise = np.empty((len(token_ids), self.settings.symbol_noise), token_ids.dtype)
        class_ranges = pairwise(token_ids[order].searchsorted(self._bounds))
        for (start_id, end_id), (begin, end) in zip(
            pairwise(self._bounds), class_ranges
        ):
            probs = self._symbol_shares[start_id:end_id]
            sample_counts = rng.multinomial(
                (end - begin) * noise.shape[1], probs / probs.sum()
            )
            samples = rng.permutation(
                np.repeat(np.arange(start_id, end_id), sample_counts)
            )
            noise[order[begin:end]] = samples.reshape(-1, noise.shape[1])
        return noise

    def _views(self, params: np.ndarray) -> Weights:
        return Weights(
            *(params[start:end] for start, end in pairwise(self._row_bounds))
        )


def _embed(weights: Weights, contexts: np.ndarray) -> np.ndarray:
    return weights.embeddings.take(contexts, axis=0).reshape(len(contexts), -1)


def _nce_data_probability(scores: np.ndarray, num_noise_samples: int) -> np.ndarray:
    """Return the probability that a candidate is data, not noise. The unigram terms cancel."""
    return 0.5 + 0.5 * np.tanh(0.5 * (scores - math.log(num_noise_samples)))


def _log_softmax(
    vectors: np.ndarray,
    log_priors: np.ndarray,
    predicted: np.ndarray,
    targets: np.ndarray | int,
) -> np.ndarray:
    logits = vectors @ predicted.T
    logits += log_priors[:, None]
    logits -= logits.max(axis=0)
    target_logits = logits[targets, np.arange(len(predicted))]
    return target_logits - np.log(np.exp(logits, out=logits).sum(axis=0))


def _scatter_add_rows(
    out: np.ndarray, row_indices: np.ndarray, values: np.ndarray
) -> None:
    # np.add.at is fast only on 1-D arrays.
    width = out.shape[1]
    flat_indices = np.arange(out.size).reshape(-1, width).take(row_indices, axis=0)
    np.add.at(out.reshape(-1), flat_indices.reshape(-1), values.reshape(-1))
