"""Arithmetic on counts and predictions.

Values are computed as doubles and rounded half to even. The order of operations matters: a one-bit
floating-point difference determines whether 55 * 1.1 rounds to 60 or 61.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expm1, expr, greatest, least, lit, log1p, nanvl, rint

from ripplecast.schema import COUNTS

WEIGHT_CAP = 100
MAX_MODEL_COUNT = 50_000
MAX_INT = 2**31 - 1


def double_literal(value: float) -> str:
    """Format ``value`` as a SQL literal that Spark parses as a double rather than a decimal."""
    return f"{float(value)!r}D"


def total_interactions(count_cols: Sequence[str] = COUNTS) -> Column:
    """Sum the count columns as a bigint to avoid overflow."""
    return expr(" + ".join(f"bigint({count})" for count in count_cols))


def engagement_weight(cap: int = WEIGHT_CAP) -> Column:
    """Return a post's sample weight for training and scoring: min(total interactions, cap) + 1."""
    return least(total_interactions(), lit(cap)) + 1


def clip_round(value: Column) -> Column:
    """Round to the nearest valid count. Nulls and negatives become 0; NaN raises an error.

    Values above the int range are capped so that one outlier history cannot fail the whole run.
    The run reports the number of capped values, or fails in strict mode.
    """
    return rint(_clip(value, MAX_INT)).cast("int")


def log_target(count: Column | str) -> Column:
    """Transform a count to the linear models' target scale, ln(1 + count)."""
    return log1p(count)


def inverse_log_target(score: Column | str, max_count: int = MAX_MODEL_COUNT) -> Column:
    """Convert a model score to an unrounded count in [0, ``max_count``]; NaN raises an error."""
    return expm1(_clip(score, math.log1p(max_count)))


def scale_prediction(prediction: Column, factor: Column | float) -> Column:
    """Multiply a prediction by ``factor`` and round to a valid count."""
    return clip_round(prediction.cast("double") * factor)


def blend_prediction(
    left: Column, right: Column, right_weight: Column | float
) -> Column:
    """Return the weighted mean of two predictions, rounded to a valid count."""
    return clip_round(left * (1.0 - right_weight) + right * right_weight)


def _clip(value: Column | str, upper_bound: float) -> Column:
    checked_value = nanvl(value, expr("raise_error('A prediction is not a number')"))
    return least(greatest(checked_value, lit(0.0)), lit(upper_bound))
