"""Compact windows (Feng and Deng, 2021; Peng, Wang and Deng, 2023) and sliding-window counts.

All subsequences of a text that contain its smallest token hash share that min-hash. Recursively
splitting to the left and right of that token yields the text's Cartesian tree. Each node is a
compact window, representing every subsequence that lies in its range and contains its center.
A text of n tokens has only about 2n / t windows of t tokens or more.
"""

import numpy as np

from ripplecast.llm.arrays import concat_ranges

# Hash positions to break ties between equal tokens pseudo-randomly, which keeps the tree shallow.
_HASH_MULTIPLIER = 0x9E3779B1
_HASH_MULTIPLIER_INVERSE = pow(_HASH_MULTIPLIER, -1, 1 << 32)
_LOW_32_MASK = np.uint64(0xFFFFFFFF)
_POSITION_BITS = 24


def compact_windows(
    tokens: np.ndarray, offsets: np.ndarray, multipliers: np.ndarray, min_width: int
) -> np.ndarray:
    """Return the compact windows of at least ``min_width`` tokens for each hash function.

    Each odd multiplier defines one hash function. The result has five rows: hash function index,
    text index, and the start, center and exclusive end within the text. The trees of all texts are
    built together, one level at a time.
    """
    lengths = np.diff(offsets)
    tie_breaks = (
        concat_ranges(0, lengths).view(np.uint64) * np.uint64(_HASH_MULTIPLIER)
        & _LOW_32_MASK
    )
    levels = [np.empty((5, 0), np.int64)]
    for hash_idx, multiplier in enumerate(multipliers):
        priorities = np.append(
            tokens * multiplier & ~_LOW_32_MASK | tie_breaks, _LOW_32_MASK
        )
        text_idx = np.flatnonzero(lengths >= min_width)
        left = np.zeros_like(text_idx)
        right = lengths[text_idx]
        while len(text_idx):
            endpoints = _interleave(offsets[text_idx] + left, offsets[text_idx] + right)
            minima = np.minimum.reduceat(priorities[: endpoints[-1] + 1], endpoints)[
                ::2
            ]
            center = (minima * np.uint64(_HASH_MULTIPLIER_INVERSE) & _LOW_32_MASK).view(
                np.int64
            )
            levels.append(
                np.array(
                    [np.full_like(text_idx, hash_idx), text_idx, left, center, right]
                )
            )
            left = _interleave(left, center + 1)
            right = _interleave(center, right)
            valid_idx = np.flatnonzero(right - left >= min_width)
            text_idx = text_idx[valid_idx >> 1]
            left = left[valid_idx]
            right = right[valid_idx]
    return np.hstack(levels)


def has_min_overlap(starts: np.ndarray, ends: np.ndarray, min_depth: int) -> np.ndarray:
    """Flag the closed intervals containing a point covered by at least ``min_depth`` intervals."""
    points = np.sort(starts)
    depths = points.searchsorted(points, "right") - np.sort(ends).searchsorted(points)
    overlap_points = points[depths >= min_depth]
    return overlap_points.searchsorted(ends, "right") > overlap_points.searchsorted(
        starts
    )


def similar_subsequences(
    left: np.ndarray, right: np.ndarray, width: int, min_percent: int
) -> np.ndarray:
    """Flag the positions where two equal-length sequences start similar ``width``-token windows.

    Windows are similar if their token sets have a Jaccard similarity of at least ``min_percent``
    percent. The first and last tokens of the ``left`` window must also occur nearby in ``right``,
    so that a match does not extend into unrelated text.
    """
    positions = np.arange(len(left), dtype=np.uint64)
    left_keys, right_keys = (
        np.sort(seq << _POSITION_BITS | positions) for seq in (left, right)
    )
    union = _distinct_counts(
        np.sort(np.concatenate([left_keys, right_keys])), len(left), width
    )
    overlap = (
        sum(
            _distinct_counts(keys, len(left), width) for keys in (left_keys, right_keys)
        )
        - union
    )

    left_positions = left_keys & ((1 << _POSITION_BITS) - 1)
    lower_bounds = left_keys - np.minimum(left_positions, width - 1)
    candidates = np.append(right_keys, ~np.uint64(0))[
        right_keys.searchsorted(lower_bounds)
    ]
    is_matched = np.zeros(len(left) + width - 1, bool)
    is_matched[left_positions.view(np.int64)] = candidates < left_keys + width
    return (
        (100 * overlap >= min_percent * union)
        & is_matched[: len(left)]
        & is_matched[width - 1 :]
    )


def distinct_tokens(tokens: np.ndarray, width: int) -> np.ndarray:
    """Count the distinct tokens in the ``width``-token window starting at each position."""
    keys = tokens.view(np.uint64) << _POSITION_BITS | np.arange(
        len(tokens), dtype=np.uint64
    )
    return _distinct_counts(np.sort(keys), len(tokens), width)


def _distinct_counts(keys: np.ndarray, length: int, width: int) -> np.ndarray:
    """Count the distinct tokens per sliding window, given sorted, packed (token, position) keys."""
    positions = (keys & ((1 << _POSITION_BITS) - 1)).view(np.int64)
    starts = np.maximum(positions - width + 1, 0)
    repeat_idx = np.flatnonzero((keys[1:] ^ keys[:-1]) >> _POSITION_BITS == 0)
    starts[repeat_idx + 1] = np.maximum(
        starts[repeat_idx + 1], positions[repeat_idx] + 1
    )
    deltas = np.bincount(starts, minlength=length + 1) - np.bincount(
        positions + 1, minlength=1
    )
    return deltas.cumsum()[:length]


def _interleave(even: np.ndarray, odd: np.ndarray) -> np.ndarray:
    interleaved = np.empty(2 * len(even), even.dtype)
    interleaved[::2], interleaved[1::2] = even, odd
    return interleaved
