"""Simple, unoptimized pure-Python reference implementations for tests to compare against."""

import hashlib
import math
import re
from collections import defaultdict
from collections.abc import Iterable, Sequence

from ripplecast.schema import COUNTS, PREDICTIONS

Triplet = Sequence[int]


def grams(text: str | None) -> list[str]:
    text = re.sub(r"\s{2,}", " ", text or "")
    return [text[i : i + n] for n in (2, 3) for i in range(len(text) - n + 1)]


def md5_bucket(ngram: str) -> int:
    return int(hashlib.md5(ngram.encode()).hexdigest()[:4], 16)


def quantile(values: Iterable[int], level: float) -> float:
    sorted_values = sorted(values)
    rank = level * (len(sorted_values) - 1)
    lower = sorted_values[math.floor(rank)]
    upper = sorted_values[math.ceil(rank)]
    return lower + (upper - lower) * (rank - math.floor(rank))


def counts(post: dict) -> tuple[int, ...]:
    return tuple(post[name] for name in COUNTS)


def predictions(row: dict) -> tuple[int, ...]:
    return tuple(row[name] for name in PREDICTIONS)


def weight(true: Triplet) -> int:
    return min(sum(true), 100) + 1


def passes(predicted: Triplet, true: Triplet) -> bool:
    forward_error, comment_error, like_error = (
        abs(p - t) / (t + 5) for p, t in zip(predicted, true)
    )
    return 1 - 0.5 * forward_error - 0.25 * comment_error - 0.25 * like_error > 0.8


def passed_weight(predicted: Triplet, true_counts: Iterable[Triplet]) -> int:
    return sum(weight(true) for true in true_counts if passes(predicted, true))


def counts_by_author(posts: Iterable[dict]) -> dict[str, list[tuple[int, ...]]]:
    by_author = defaultdict(list)
    for post in posts:
        if post["uid"] is not None:
            by_author[post["uid"]].append(counts(post))
    return dict(by_author)


def forecasts_by_post(
    forecasts: Iterable[dict],
) -> dict[tuple, dict[str, tuple[int, ...]]]:
    by_post = defaultdict(dict)
    for forecast in forecasts:
        by_post[forecast["uid"], forecast["mid"]][forecast["forecaster"]] = predictions(
            forecast
        )
    return by_post
