"""Data quality checks for duplicate post IDs, feature drift and target leakage."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    posexplode,
    try_divide,
)

from ripplecast.functions.counts import log_target
from ripplecast.functions.text import text_or_empty
from ripplecast.operators.features import numeric_values
from ripplecast.operators.folds import union_folds
from ripplecast.schema import COUNTS, NUMERIC_FEATURES, TARGETS
from ripplecast.skew import LookupTable


def find_duplicate_post_ids(labeled: DataFrame, unlabeled: DataFrame) -> DataFrame:
    """Count rows and distinct values for each ``mid`` duplicated within or across the two tables.

    Duplicates are detected from the ID column alone, so only their text is shuffled.
    """
    posts = union_folds(labeled=labeled, unlabeled=unlabeled).filter("mid IS NOT NULL")
    duplicate_ids = posts.groupBy("mid").count().filter("count > 1").select("mid")
    return (
        LookupTable(duplicate_ids, ["mid"])
        .attach(posts, "left_semi")
        .groupBy("mid")
        .agg(
            expr("count_if(fold = 'labeled') AS labeled_rows"),
            expr("count_if(fold = 'unlabeled') AS unlabeled_rows"),
            count_distinct("uid").alias("authors"),
            count_distinct("post_time").alias("post_times"),
            count_distinct(text_or_empty()).alias("texts"),
            count_distinct(*COUNTS).alias("triplets"),
        )
    )


def feature_distributions(features: DataFrame) -> DataFrame:
    """Compute summary statistics for each feature and ``fold``.

    ``shift`` is the fold mean minus the fit mean, divided by the fit standard deviation. It is
    null for features that are constant in the fit fold.
    """
    is_constant = "min(value) = max(value)"
    stats = (
        _unpivot_features(features)
        .groupBy("fold", "feature")
        .agg(
            count("*").alias("posts"),
            expr(f"if({is_constant}, min(value), avg(value)) AS mean_value"),
            expr(f"if({is_constant}, 0D, stddev_pop(value)) AS std_value"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            expr("count_if(value = 0) / count(*) AS zero_share"),
        )
    )
    fit_mean, fit_std = (
        expr(f"max(if(fold = 'fit', {name}, NULL))").over(Window.partitionBy("feature"))
        for name in ("mean_value", "std_value")
    )
    shift = try_divide(col("mean_value") - fit_mean, fit_std)
    return _with_feature_names(stats.withColumn("shift", shift))


def feature_correlations(features: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of each feature with each log count, per ``fold``.

    The correlation is null if either variable is constant. Correlation that appears only in the
    fit fold indicates target leakage.
    """
    labeled = features.withColumns(
        {name: log_target(f"{name}_count") for name in TARGETS}
    )
    correlations = [
        expr(
            f"if(min(value) < max(value) AND min({name}) < max({name}), "
            f"covar_pop(value, {name}) / sqrt(var_pop(value) * var_pop({name})), NULL) AS {name}"
        )
        for name in map("`{}`".format, TARGETS)
    ]
    return _with_feature_names(
        _unpivot_features(labeled, *TARGETS)
        .groupBy("fold", "feature")
        .agg(count("*").alias("posts"), *correlations)
        .unpivot(["fold", "feature", "posts"], TARGETS, "target_name", "correlation")
        .select("fold", "feature", "target_name", "posts", "correlation")
    )


def _unpivot_features(features: DataFrame, *extra_cols: str) -> DataFrame:
    values = posexplode(numeric_values().cast("array<double>")).alias(
        "feature", "value"
    )
    return features.select("fold", *extra_cols, values)


def _with_feature_names(df: DataFrame) -> DataFrame:
    names = ", ".join(f"'{name}'" for name in NUMERIC_FEATURES)
    return df.withColumn("feature", expr(f"array({names})[feature]"))
