"""Test helpers for building small DataFrames, collecting rows and reading result files."""

from collections import Counter
from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from ripplecast.sources.tables import TABLE_SCHEMAS
from ripplecast.storage import create_local_df


def labeled(spark: SparkSession, *posts: tuple) -> DataFrame:
    """Build labeled posts with empty content from ``(uid, mid, ISO time, counts)`` tuples."""
    rows = [
        (uid, mid, _parse_time(time), *counts, "") for uid, mid, time, counts in posts
    ]
    return create_local_df(spark, rows, TABLE_SCHEMAS["labeled_posts"])


def unlabeled(spark: SparkSession, *posts: tuple) -> DataFrame:
    """Build unlabeled posts from ``(uid, mid)`` tuples."""
    rows = [(uid, mid, datetime(2015, 8, 1), "") for uid, mid in posts]
    return create_local_df(spark, rows, TABLE_SCHEMAS["unlabeled_posts"])


def forecasts(spark: SparkSession, *records: tuple) -> DataFrame:
    """Build forecasts from ``(forecaster, uid, mid, predictions)`` tuples."""
    rows = [(*keys, datetime(2015, 7, 1), *predicted) for *keys, predicted in records]
    return create_local_df(spark, rows, TABLE_SCHEMAS["outside_forecasts"])


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def row_multiset(df: DataFrame, *columns: str) -> Counter:
    """Count the occurrences of each row as a tuple of ``columns`` (all columns by default)."""
    return Counter(map(tuple, df.select(*columns or ["*"]).collect()))


def read_result_lines(result_dir: Path | str) -> list[str]:
    parts = sorted(Path(result_dir).glob("part-*"))
    return [
        line for part in parts for line in part.read_bytes().decode().split("\n")[:-1]
    ]


def _parse_time(iso_time: str | None) -> datetime | None:
    return iso_time and datetime.fromisoformat(iso_time)
