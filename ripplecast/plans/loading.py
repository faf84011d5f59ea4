"""Queries that ingest, validate, split, sample and upsert the post tables."""

from pyspark.sql import DataFrame, SparkSession

from ripplecast.operators.diagnostics import find_duplicate_post_ids
from ripplecast.operators.folds import union_folds, publish_folds, summarize_folds
from ripplecast.operators.history import PostHistory
from ripplecast.operators.sampling import sample_by_author
from ripplecast.schema import LABELED_COLUMNS, POST_KEY
from ripplecast.sources.ingest import (
    load_archive,
    load_labeled_files,
    load_unlabeled_files,
    preview_deliveries,
)
from ripplecast.sources.lines import select_input_files
from ripplecast.sources.records import audit_files
from ripplecast.sources.shards import export_shards
from ripplecast.sources.tables import read_table, table_path
from ripplecast.storage import new_work_folder


def ingest_labeled_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse labeled posts from all deliveries, single-file or sharded, and quarantine bad lines."""
    source = table_path(data_dir, "labeled_lines")
    return load_labeled_files(spark, source, new_work_folder(spark, "labeled")).posts


def ingest_unlabeled_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse unlabeled posts, adding source line numbers and calendar features."""
    source = table_path(data_dir, "unlabeled_lines")
    return load_unlabeled_files(
        spark, source, new_work_folder(spark, "unlabeled")
    ).posts


def ingest_quoted_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse posts from archived files whose quoted fields may contain tabs and line breaks."""
    files = read_table(spark, data_dir, "quoted_files")
    return load_archive(files, new_work_folder(spark, "quoted")).posts.drop("line_no")


def audit_labeled_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the load, reporting which files it would read and why it would reject lines."""
    return audit_files(read_table(spark, data_dir, "labeled_lines"))


def head_posts(spark: SparkSession, data_dir: str, limit: int = 400) -> DataFrame:
    """Preview the first ``limit`` valid posts of each delivery, counted across its shards."""
    lines = read_table(spark, data_dir, "labeled_lines")
    preview = preview_deliveries(
        select_input_files(lines).attach(lines, "left_semi"), limit
    )
    return preview.select(
        "folder", "post_no", "file_name", "line_no", *POST_KEY, "post_time"
    )


def export_history_shards(
    spark: SparkSession, data_dir: str, time_format: str = "yyyy/MM/dd HH:mm:ss"
) -> DataFrame:
    """Export the post history as text shards of at most 100 MB and return the reloaded posts."""
    folder = new_work_folder(spark, "export")
    posts = read_table(spark, data_dir, "labeled_posts")
    path = export_shards(posts, folder, time_format=time_format)
    read_options = {"strict": True, "quoted": True, "time_formats": [time_format]}
    load_result = load_labeled_files(spark, path, f"{folder}/loaded", **read_options)
    return load_result.posts.select("file_name", *LABELED_COLUMNS)


def time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the post history as independently readable folds and summarize each fold."""
    posts = read_table(spark, data_dir, "labeled_posts")
    return summarize_folds(publish_folds(posts, new_work_folder(spark, "folds")))


def sample_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all labeled and unlabeled posts for a deterministic 10% sample of authors."""
    posts = union_folds(
        labeled=read_table(spark, data_dir, "labeled_posts"),
        unlabeled=read_table(spark, data_dir, "unlabeled_posts"),
    )
    return sample_by_author(posts).selectExpr("fold AS origin", *LABELED_COLUMNS)


def audit_post_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find post IDs that are duplicated, conflict, or appear in both labeled and unlabeled data."""
    return find_duplicate_post_ids(
        read_table(spark, data_dir, "labeled_posts"),
        read_table(spark, data_dir, "unlabeled_posts"),
    )


def upsert_post_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed's new posts and updated counts into the history and return the result."""
    history = PostHistory(spark, new_work_folder(spark, "history"))
    history.create(read_table(spark, data_dir, "labeled_posts"))
    history.merge(read_table(spark, data_dir, "post_feed"))
    return history.read().drop("counted_at")
