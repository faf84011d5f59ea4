"""Recommended Spark performance settings. None of them affect job results."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Above 2,000 partitions Spark reports average block sizes, which would hide that skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Applies to sizes measured at runtime. Estimated sizes use Spark's lower default threshold.
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    # Outputs have at most three partitions (folds, or accepted and rejected): no need to sort.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A run has many repeated stages, so cache their generated code and skip verbose plan output.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings, extended or overridden by ``settings``."""
    builder = SparkSession.builder.appName("ripplecast")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()
