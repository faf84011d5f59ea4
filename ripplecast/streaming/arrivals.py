"""Stateless streaming jobs that ingest new posts and generate predictions as they arrive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ripplecast.operators.predictors import (
    DEFAULT_RULE,
    QuantileRule,
    predict_by_author,
    quantile_predictions,
)
from ripplecast.schema import POST_KEY, PREDICTIONS, UNLABELED_COLUMNS
from ripplecast.skew import LookupTable
from ripplecast.sources.ingest import Load, write_records
from ripplecast.sources.lines import with_file_metadata, number_lines
from ripplecast.sources.outputs import AppendedOutputs
from ripplecast.sources.records import parse_lines
from ripplecast.sources.results import RESULT_FOLDER, write_results
from ripplecast.streaming.runner import StreamJob


def stream_text_files(
    spark: SparkSession, path: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream lines from the text files that land in a folder, as input to :class:`IngestPosts`."""
    return with_file_metadata(
        spark.readStream.option("maxFilesPerTrigger", files_per_batch).text(path)
    )


class IngestPosts(StreamJob):
    """Append valid unlabeled posts to ``posts/`` and rejected lines to ``quarantine/``.

    Both are plain Parquet tables. The source is :func:`stream_text_files` or a streamed line table.
    """

    _FOLDERS = {"status=rejected": "quarantine", "status=accepted": "posts"}

    def __init__(
        self, spark: SparkSession, root: str, time_formats: Sequence[str] = ()
    ):
        super().__init__(spark, root)
        self._time_formats = time_formats

    @property
    def output(self) -> AppendedOutputs:
        return AppendedOutputs(self.spark, self.root, self._FOLDERS)

    def transform(self, lines: DataFrame) -> DataFrame:
        return lines

    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        lines = batch_df if "line_no" in batch_df.columns else number_lines(batch_df)
        records = parse_lines(lines, UNLABELED_COLUMNS, time_formats=self._time_formats)
        with self.output.append(batch_id) as staging_dir:
            write_records(records, staging_dir)
            # Write an empty file so readers can infer the schema of a table with no rows yet.
            for partition in self._FOLDERS if batch_id == 0 else ():
                records.limit(0).write.parquet(
                    f"{staging_dir}/{partition}", mode="append"
                )

    def load(self) -> Load:
        """Return all posts and quarantined lines ingested so far."""
        folders = (f"{self.root}/{name}" for name in ("posts", "quarantine"))
        return Load.from_stored(
            *(self.spark.read.parquet(path).drop("batch") for path in folders)
        )

    def read(self) -> DataFrame:
        return self.load().posts


class PredictPosts(StreamJob):
    """Predict counts for each incoming post from its author's recent quantiles in ``history``.

    The quantiles are computed once, when the job is created. Predictions are appended to
    ``result/`` as text lines, and to ``rows/`` as a Parquet table.
    """

    def __init__(
        self, history: DataFrame, root: str, rule: QuantileRule = DEFAULT_RULE
    ):
        super().__init__(history.sparkSession, root)
        author_predictions = quantile_predictions(history, rule)
        self._per_author = LookupTable(
            author_predictions.select("uid", "recent_posts", *PREDICTIONS)
        )

    @property
    def output(self) -> AppendedOutputs:
        return AppendedOutputs(
            self.spark, self.root, {"rows": "rows", "lines": RESULT_FOLDER}
        )

    def transform(self, posts: DataFrame) -> DataFrame:
        return posts.select(*POST_KEY, "post_time")

    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        predictions = predict_by_author(batch_df, self._per_author)
        with self.output.append(batch_id) as staging_dir:
            predictions.write.parquet(f"{staging_dir}/rows")
            staged = self.spark.read.schema(predictions.schema).parquet(
                f"{staging_dir}/rows"
            )
            write_results(staged, f"{staging_dir}/lines")

    def read(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/rows").drop("batch")
