"""Score predictions against actual counts.

Scores derive from six additive tallies, so partial results can be merged across tasks and
micro-batches.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_position,
    col,
    desc,
    expr,
    lit,
    row_number,
    signum,
)

from ripplecast.functions.metric import DEFAULT_METRIC, Metric
from ripplecast.operators.predictors import candidate_columns
from ripplecast.schema import PREDICTIONS

TALLY_COLUMNS = [
    "total_posts",
    "passed_posts",
    "tied_posts",
    "total_weight",
    "passed_weight",
    "tied_weight",
]
PRECISION_COLUMNS = ["indicator_precision", "math_sign_precision"]

# Score numerator for each sign mode. Ties contribute 0; math_sign subtracts the failing weight.
_SCORE_NUMERATOR_SQL = {
    "indicator": "passed_weight",
    "math_sign": "passed_weight - (total_weight - passed_weight - tied_weight)",
}


def tally_predictions(
    df: DataFrame,
    keys: Sequence[str] = (),
    metric: Metric = DEFAULT_METRIC,
    frequency_col: str | None = None,
) -> DataFrame:
    """Compute the total, passing and exactly tied post counts and weights for each group.

    ``df`` contains actual counts and predictions. For pre-aggregated input, ``frequency_col`` names
    the column with the number of posts each row represents.
    """
    verdict = signum(metric.precision() - metric.threshold)
    verdicts = df.withColumns({"verdict": verdict, "weight": metric.weight()})
    return tally_verdicts(verdicts, keys, frequency_col)


def tally_verdicts(
    verdicts: DataFrame, keys: Sequence[str], frequency_col: str | None = None
) -> DataFrame:
    """Aggregate precomputed ``weight`` and ``verdict`` columns as in :func:`tally_predictions`.

    A verdict of 1 is a pass and 0 is a tie.
    """
    amounts = {
        "posts": f"{frequency_col or 1}",
        "weight": f"{frequency_col or 1} * weight",
    }
    outcome_conditions = {
        "total": "true",
        "passed": "verdict > 0",
        "tied": "verdict = 0",
    }
    tally_aggs = [
        expr(f"coalesce(sum(if({condition}, {amount}, 0)), 0) AS {outcome}_{unit}")
        for unit, amount in amounts.items()
        for outcome, condition in outcome_conditions.items()
    ]
    return verdicts.groupBy(*keys).agg(*tally_aggs)


def weighted_precision(sign_mode: str = "indicator") -> Column:
    """Compute the score from the :func:`tally_predictions` columns, or null if there are no posts.

    ``indicator`` is the fraction of the total weight that passes. ``math_sign`` also subtracts the
    fraction below the threshold, so it ranges from -1 to 1.
    """
    if sign_mode not in _SCORE_NUMERATOR_SQL:
        raise ValueError(
            f"The sign mode is one of {list(_SCORE_NUMERATOR_SQL)}, not {sign_mode!r}"
        )
    return expr(f"try_divide({_SCORE_NUMERATOR_SQL[sign_mode]}, total_weight)")


def with_scores(
    tallies: DataFrame, sign_modes: Sequence[str] = ("indicator", "math_sign")
) -> DataFrame:
    """Add a ``<sign_mode>_precision`` column to the tallies for each sign mode."""
    return tallies.withColumns(
        {f"{mode}_precision": weighted_precision(mode) for mode in sign_modes}
    )


def score(
    df: DataFrame,
    keys: Sequence[str] = (),
    metric: Metric = DEFAULT_METRIC,
    frequency_col: str | None = None,
    sign_modes: Sequence[str] = ("indicator", "math_sign"),
) -> DataFrame:
    """Score each group by applying :func:`tally_predictions` and then :func:`with_scores`."""
    return with_scores(tally_predictions(df, keys, metric, frequency_col), sign_modes)


def score_candidates(
    df: DataFrame,
    candidates: Sequence[str],
    keys: Sequence[str] = (),
    metric: Metric = DEFAULT_METRIC,
) -> DataFrame:
    """Unpivot and score all candidates in one pass, returning one row per group and ``model``."""
    stack_args = ", ".join(
        ", ".join([f"'{name}'", *candidate_columns(name)]) for name in candidates
    )
    unpivoted = df.drop(*PREDICTIONS).selectExpr(
        "*",
        f"stack({len(candidates)}, {stack_args}) AS (model, {', '.join(PREDICTIONS)})",
    )
    return score(unpivoted, [*keys, "model"], metric)


def mark_selected(
    scores: DataFrame, candidates: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Add ``is_selected`` to flag the model with the highest ``passed_weight`` in each group.

    Ties go to the later candidate. Each window partition has only one row per candidate.
    """
    position = array_position(lit(list(candidates)), col("model"))
    rank_window = Window.partitionBy(*keys).orderBy(
        desc("passed_weight"), position.desc()
    )
    return scores.withColumn("is_selected", row_number().over(rank_window) == 1)
