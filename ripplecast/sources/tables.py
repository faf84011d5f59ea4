"""Batch and streaming readers for the standard Parquet tables, using explicit schemas."""

from pyspark.sql import DataFrame, SparkSession

from ripplecast.storage import Storage

_COUNTS_DDL = "forward_count int, comment_count int, like_count int"
_LINE_DDL = "file_name string, line_no bigint, line_text string"
_POST_DDL = "uid string, mid string, post_time timestamp_ntz"

TABLE_SCHEMAS = {
    "labeled_posts": f"{_POST_DDL}, {_COUNTS_DDL}, content string",
    "unlabeled_posts": f"{_POST_DDL}, content string",
    "labeled_lines": f"folder string, {_LINE_DDL}",
    "unlabeled_lines": _LINE_DDL,
    "submission_lines": f"submission string, {_LINE_DDL}",
    "quoted_files": "file_name string, body string",
    "post_feed": f"feed_id bigint, counted_at timestamp_ntz, {_POST_DDL}, {_COUNTS_DDL}, content string",
    "outside_forecasts": (
        "forecaster string, uid string, mid string, issued_at timestamp_ntz, "
        "forward_pred int, comment_pred int, like_pred int"
    ),
    "model_weights": "target_name string, feature_index bigint, weight double, gram_hash string",
}


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single Parquet file or a folder of them."""
    return f"{data_dir}/{name}.parquet"


def is_table(path: str) -> bool:
    """Return whether ``path`` refers to a Parquet table rather than text files."""
    return path.rstrip("/").endswith(".parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a standard table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read a standard table as a stream of its existing and newly added files."""
    path = table_path(data_dir, name)
    if Storage(spark, path).is_file(path):
        # The file source requires a folder or glob pattern, so match a single file with a glob.
        path = table_path(data_dir, f"{{{name}}}")
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)
