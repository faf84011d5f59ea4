"""Exact medians and quantiles of counts, without collecting a group's rows in one place.

Rows are first aggregated into a histogram of (group, measure, value). This uses map-side partial
aggregation and distributes a skewed group across all tasks. Only the histogram is sorted, and it
stays small: k distinct values require at least k * (k - 1) / 2 interactions.

    ranked_histogram(posts, ["uid"], ["like_count"]).groupBy("uid").agg(median("like_count"))
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from ripplecast.functions.counts import double_literal


def ranked_histogram(
    df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    frequency_col: str | None = None,
    sums: Sequence[str] = (),
) -> DataFrame:
    """Apply :func:`histogram` and :func:`with_cumulative_counts` for this module's aggregates."""
    return with_cumulative_counts(
        histogram(df, keys, measures, frequency_col, sums), keys
    )


def histogram(
    df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    frequency_col: str | None = None,
    sums: Sequence[str] = (),
) -> DataFrame:
    """Compute the ``frequency`` of each ``value`` of each ``measure`` (a non-null integer column).

    ``frequency_col`` names a column holding the row count of pre-aggregated input. The columns in
    ``sums`` are also summed for each histogram entry.
    """
    values_sql = ", ".join(f"bigint({measure})" for measure in measures)
    names_sql = ", ".join(f"'{measure}'" for measure in measures)
    return (
        df.selectExpr(
            *keys,
            *sums,
            f"{frequency_col or 1} AS frequency",
            f"posexplode(array({values_sql})) AS (measure, value)",
        )
        .groupBy(*keys, "measure", "value")
        .agg(*[F.sum(name).alias(name) for name in ["frequency", *sums]])
        .withColumn("measure", expr(f"array({names_sql})[measure]"))
    )


def with_cumulative_counts(histogram_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the cumulative frequency before each entry (``below``) and the group total (``size``).

    A value may have multiple entries. The result is partitioned by ``keys``, so grouping by them
    needs no additional shuffle.
    """
    window = f"PARTITION BY {', '.join(keys)}, measure ORDER BY value ROWS BETWEEN"
    return histogram_df.repartition(*keys).selectExpr(
        "*",
        f"sum(frequency) OVER ({window} UNBOUNDED PRECEDING AND CURRENT ROW) - frequency AS below",
        f"sum(frequency) OVER ({window} UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS size",
    )


def quantile(measure: str, level: float) -> Column:
    """Return the linearly interpolated quantile at zero-based rank ``level * (size - 1)``.

    Computes ``lower + (upper - lower) * fraction`` explicitly because Spark's ``percentile`` orders
    the floating-point operations differently, and the last bit can change a rounded prediction.
    """
    if not 0 <= level <= 1:
        raise ValueError(f"A quantile level lies between 0 and 1, not at {level}")
    rank = f"{double_literal(level)} * (size - 1)"
    lower, upper = (
        f"max(if(measure = '{measure}' AND below <= {round_fn}({rank}), value, NULL))"
        for round_fn in ("floor", "ceil")
    )
    return expr(f"{lower} + ({upper} - {lower}) * max({rank} - floor({rank}))")


def median(measure: str) -> Column:
    """Return the median, averaging the two middle values for an even-sized group."""
    return quantile(measure, 0.5)


def mean(measure: str) -> Column:
    """Return the mean, computed from an exact integer sum."""
    return expr(f"sum(if(measure = '{measure}', value * frequency, 0)) / max(size)")


def maximum(measure: str) -> Column:
    """Return the maximum value."""
    return expr(f"max(if(measure = '{measure}', value, NULL))")


def positive_share(measure: str) -> Column:
    """Return the fraction of rows with a value greater than 0."""
    return expr(
        f"sum(if(measure = '{measure}' AND value > 0, frequency, 0)) / max(size)"
    )


def group_size() -> Column:
    """Return the number of rows in the group."""
    return F.max("size")
