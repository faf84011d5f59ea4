"""The 30 numeric model features of a post: calendar, text and author history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from ripplecast.functions.calendar import calendar_parts
from ripplecast.functions.text import text_counts, text_flags
from ripplecast.schema import NUMERIC_FEATURES
from ripplecast.skew import LookupTable, ensure_min_parallelism


def with_post_features(posts: DataFrame) -> DataFrame:
    """Add post-level features: calendar parts, text counts and text flags."""
    return posts.withColumns({**calendar_parts(), **text_counts()}).withColumns(
        text_flags()
    )


def finalize_features(df: DataFrame) -> DataFrame:
    """Select all 30 features last, in order, as floats. Fill missing, null and NaN with 0."""
    dtypes = dict(df.dtypes)

    def build_feature_expr(name: str) -> str:
        if name not in dtypes:
            return f"0F AS {name}"
        # Skip the NaN check for integers, or the generated method becomes too large to compile.
        value = f"nanvl({name}, 0F)" if dtypes[name] in ("float", "double") else name
        return f"coalesce(float({value}), 0F) AS {name}"

    passthrough_cols = [f"`{name}`" for name in dtypes if name not in NUMERIC_FEATURES]
    return df.selectExpr(*passthrough_cols, *map(build_feature_expr, NUMERIC_FEATURES))


def feature_table(posts: DataFrame, profiles: DataFrame | LookupTable) -> DataFrame:
    """Build all 30 features for each post, joining author features from ``profiles``.

    Text features are computed before the join, so text is only shuffled if it is used downstream.
    """
    lookup = profiles if isinstance(profiles, LookupTable) else LookupTable(profiles)
    return finalize_features(
        lookup.attach(with_post_features(ensure_min_parallelism(posts)))
    )


def numeric_values() -> Column:
    """Return the 30 features of a feature table as a single array column."""
    return expr(f"array({', '.join(NUMERIC_FEATURES)})")
