"""History-based predictors: an author's mean and a scaled quantile of their recent posts.

Both produce one row per author. Predictions default to zero for authors without a row.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from ripplecast.functions.calendar import TimestampLike
from ripplecast.functions.counts import clip_round, scale_prediction
from ripplecast.operators.folds import filter_recent_posts
from ripplecast.operators.profiles import author_quantiles
from ripplecast.schema import COUNTS, PREDICTIONS, TARGETS, per_target
from ripplecast.skew import LookupTable

HISTORY_CANDIDATES = ["mean", "quantile"]


@dataclass(frozen=True)
class QuantileRule:
    """Quantile predictor settings: quantile level, lookback days and per-target scale factors."""

    level: float = 0.58
    recent_days: int = 30
    scales: tuple[float, float, float] = (1.1, 0.8, 1.0)


DEFAULT_RULE = QuantileRule()


def round_mean(mean: Column) -> Column:
    """Round a mean to a prediction, first casting to float to match its precision as a feature."""
    return clip_round(mean.cast("float").cast("double"))


def mean_predictions(history: DataFrame) -> DataFrame:
    """Return the number of ``posts`` and the rounded mean of each count per author."""
    means = [
        round_mean(avg(count)).alias(name) for count, name in zip(COUNTS, PREDICTIONS)
    ]
    return (
        history.filter("uid IS NOT NULL")
        .groupBy("uid")
        .agg(F.count("*").alias("posts"), *means)
    )


def quantile_predictions(
    history: DataFrame,
    rule: QuantileRule = DEFAULT_RULE,
    end: TimestampLike | None = None,
) -> DataFrame:
    """Return ``recent_posts``, ``<target>_base`` and ``<target>_pred`` per recently active author.

    ``end`` is the latest timestamp in ``history``, if already known.
    """
    recent_posts = filter_recent_posts(history, rule.recent_days, end)
    return scale_quantiles(author_quantiles(recent_posts, rule.level), rule)


def scale_quantiles(
    quantiles: DataFrame, rule: QuantileRule = DEFAULT_RULE
) -> DataFrame:
    """Round each ``<target>_quantile`` to a base value, then scale and round it to a prediction."""
    base_cols = {
        f"{name}_base": clip_round(col(f"{name}_quantile")) for name in TARGETS
    }
    scaled_cols = {
        prediction: scale_prediction(col(base), factor)
        for prediction, base, factor in zip(PREDICTIONS, base_cols, rule.scales)
    }
    return (
        quantiles.withColumns(base_cols)
        .withColumns(scaled_cols)
        .drop(*per_target("{}_quantile"))
    )


def candidate_columns(candidate: str) -> list[str]:
    """Return the candidate-prefixed prediction column names, such as ``mean_forward``."""
    return per_target(candidate + "_{}")


def rename_for_candidate(predictions: DataFrame, candidate: str) -> DataFrame:
    """Rename the prediction columns to ``<candidate>_<target>``."""
    return predictions.withColumnsRenamed(
        dict(zip(PREDICTIONS, candidate_columns(candidate)))
    )


def build_history_candidates(
    history: DataFrame,
    rule: QuantileRule = DEFAULT_RULE,
    end: TimestampLike | None = None,
) -> DataFrame:
    """Join mean and quantile predictions by author. ``recent_posts`` is 0 for lapsed authors."""
    means = rename_for_candidate(mean_predictions(history), "mean")
    quantiles = rename_for_candidate(
        quantile_predictions(history, rule, end), "quantile"
    )
    return means.join(quantiles.drop(*per_target("{}_base")), "uid", "left").fillna(0)


def predict_by_author(
    posts: DataFrame, predictions: DataFrame | LookupTable
) -> DataFrame:
    """Join per-author predictions to each post, filling with zeros for unmatched authors."""
    lookup = (
        predictions
        if isinstance(predictions, LookupTable)
        else LookupTable(predictions)
    )
    return lookup.attach(posts).fillna(0, lookup.table.columns)
