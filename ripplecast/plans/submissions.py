"""Queries that validate, compare and merge the result files submitted by multiple runs."""

from pyspark.sql import DataFrame, SparkSession

from ripplecast.operators.submissions import (
    average_submissions,
    check_submissions,
    diff_submissions,
)
from ripplecast.sources.results import publish_results
from ripplecast.sources.tables import read_table
from ripplecast.storage import checkpoint, new_work_folder


def validate_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each submission's format and completeness, write errors and return a summary."""
    result = check_submissions(
        read_table(spark, data_dir, "submission_lines"),
        read_table(spark, data_dir, "unlabeled_posts"),
    )
    result.problems.write.parquet(new_work_folder(spark, "submission-problems"))
    return result.summary


def compare_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairwise submission differences for review before one replaces another."""
    return diff_submissions(read_table(spark, data_dir, "submission_lines"))


def merge_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the equal-weight blend of all submissions and publish it as a new result file."""
    lines = read_table(spark, data_dir, "submission_lines")
    merged = checkpoint(
        average_submissions(lines, read_table(spark, data_dir, "unlabeled_posts"))
    )
    publish_results(merged, new_work_folder(spark, "merged"))
    return merged
