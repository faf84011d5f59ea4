"""Ingestion jobs: parse delivered files once, store valid posts and quarantine invalid records."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, isnotnull, when

from ripplecast.functions.calendar import calendar_parts
from ripplecast.schema import LABELED_COLUMNS, UNLABELED_COLUMNS
from ripplecast.skew import LookupTable, ensure_min_parallelism
from ripplecast.sources.lines import (
    WHOLE_FILE,
    list_delivery_files,
    list_input_files,
    split_quoted_records,
    read_deliveries,
    read_files,
    read_lines,
)
from ripplecast.sources.positions import find_head, limit_per_group, position_columns
from ripplecast.sources.records import select_valid_posts, parse_lines
from ripplecast.sources.tables import is_table
from ripplecast.sources.versions import VersionedFolder
from ripplecast.storage import Storage, observe, stage

Parser = Callable[[DataFrame], DataFrame]

# A valid line contains at least two tabs and a date.
_MIN_POST_BYTES = 8


class RejectedRecordsError(ValueError):
    """Raised when a strict load finds records that would otherwise be quarantined."""


@dataclass(frozen=True)
class Load:
    """The result of a load: typed posts, and rejected lines with their position and reason."""

    posts: DataFrame
    quarantine: DataFrame

    @classmethod
    def from_stored(cls, accepted: DataFrame, rejected: DataFrame) -> "Load":
        """Build from scans of :func:`write_records` output; statistics prune the other status."""
        quarantine = rejected.select(*position_columns(rejected), "line_text", "reason")
        return cls(
            select_valid_posts(accepted), quarantine.filter("reason IS NOT NULL")
        )


def load_labeled_files(
    spark: SparkSession,
    path: str,
    output_dir: str,
    *,
    strict: bool = False,
    quoted: bool = False,
    max_posts: int | None = None,
    whole_file: str = WHOLE_FILE,
    time_formats: Sequence[str] = (),
) -> Load:
    """Load labeled posts from a file or delivery folders (single-file or sharded) into one table.

    If ``max_posts`` is set, stop after that many valid posts in file order without opening later
    files. ``time_formats`` are accepted in addition to the two default formats.
    """
    parse = partial(
        parse_lines, columns=LABELED_COLUMNS, quoted=quoted, time_formats=time_formats
    )
    if max_posts is None or is_table(path):
        records, _ = _parse_with_limit(
            read_deliveries(spark, path, whole_file, quoted), parse, max_posts
        )
    else:
        files = list_delivery_files(spark, path, whole_file)
        records = _parse_files_with_limit(spark, files, quoted, parse, max_posts)
    return publish_records(records, output_dir, strict)


def load_unlabeled_files(
    spark: SparkSession,
    path: str,
    output_dir: str,
    *,
    strict: bool = False,
    quoted: bool = False,
    max_posts: int | None = None,
    time_formats: Sequence[str] = (),
) -> Load:
    """Load unlabeled posts from files and add calendar columns derived from their timestamps."""
    columns = UNLABELED_COLUMNS
    parse = partial(
        parse_lines, columns=columns, quoted=quoted, time_formats=time_formats
    )
    if (
        max_posts is None
        or is_table(path)
        or not (files := list_input_files(spark, path))
    ):
        records, _ = _parse_with_limit(
            read_lines(spark, path, quoted), parse, max_posts
        )
    else:
        records = _parse_files_with_limit(spark, files, quoted, parse, max_posts)
    return publish_records(records.withColumns(calendar_parts()), output_dir, strict)


def load_archive(files: DataFrame, output_dir: str, *, strict: bool = False) -> Load:
    """Load quoted labeled files from a table holding each ``file_name`` and its full ``body``."""
    records = parse_lines(
        split_quoted_records(ensure_min_parallelism(files)),
        LABELED_COLUMNS,
        quoted=True,
    )
    return publish_records(records, output_dir, strict)


def preview_deliveries(lines: DataFrame, limit: int) -> DataFrame:
    """Return the first ``limit`` valid labeled posts per folder, numbered by ``post_no``.

    Parse only the first lines of each folder, expanding the range if too few are valid.
    """
    line_limit, parts = 2 * limit, []
    while True:
        first_lines = limit_per_group(lines, line_limit, ["folder"]).drop("post_no")
        records = stage(parse_lines(first_lines, LABELED_COLUMNS).drop("line_text"))
        needs_more = expr(
            f"count(*) = {line_limit} AND count_if(reason IS NULL) < {limit} AS is_short"
        )
        pending_folders = LookupTable(
            records.groupBy("folder").agg(needs_more).filter("is_short"), ["folder"]
        )
        parts.append(pending_folders.attach(select_valid_posts(records), "left_anti"))
        if not pending_folders.row_count:
            return limit_per_group(
                reduce(DataFrame.unionByName, parts), limit, ["folder"]
            )
        lines = pending_folders.attach(lines, "left_semi")
        line_limit = 4 * line_limit


def publish_records(records: DataFrame, output_dir: str, strict: bool = False) -> Load:
    """Publish parsed records as the next version of ``output_dir``.

    In strict mode, any rejected record aborts publishing with an error giving the quarantine path.
    """
    with VersionedFolder(records.sparkSession, output_dir).publish() as version:
        version.notes.update(write_records(records, version.path))
        if strict and version.notes["rejected"]:
            raise RejectedRecordsError(
                f"{version.notes['rejected']} rejected, see {version.path}/status=rejected"
            )
    reader = records.sparkSession.read.schema(records.schema)
    stored = reader.parquet(version.path, recursiveFileLookup=True)
    return Load.from_stored(stored, stored)


def write_records(records: DataFrame, path: str) -> dict[str, int]:
    """Write ``status=accepted`` and ``status=rejected`` in one pass, skipping empty lines.

    Return the total and rejected row counts under the keys ``records`` and ``rejected``.
    """
    is_rejected = isnotnull("reason")
    with_status = records.filter("reason IS DISTINCT FROM 'empty'").withColumns(
        {
            "line_text": when(is_rejected, col("line_text")),
            "status": when(is_rejected, "rejected").otherwise("accepted"),
        }
    )
    observed, metrics = observe(
        with_status, records=count("*"), rejected=count("reason")
    )
    observed.write.partitionBy("status").parquet(path)
    return metrics.get


def _parse_with_limit(
    lines: DataFrame, parse: Parser, max_posts: int | None
) -> tuple[DataFrame, bool]:
    """Parse a growing prefix of ``lines`` up to the ``max_posts``-th valid record.

    Return the records and whether the limit is known to have been reached.
    """
    if max_posts is None:
        return parse(ensure_min_parallelism(lines)), False
    line_limit = 2 * max_posts
    while True:
        input_head = find_head(lines, line_limit)
        records = parse(ensure_min_parallelism(lines.filter(input_head.within)))
        if input_head.size <= max_posts:
            return records, False
        valid_head = find_head(select_valid_posts(records), max_posts)
        if valid_head.size == max_posts or input_head.size < line_limit:
            return records.filter(valid_head.within), valid_head.size == max_posts
        line_limit *= 4


def _parse_files_with_limit(
    spark: SparkSession, files: Sequence[str], quoted: bool, parse: Parser, limit: int
) -> DataFrame:
    """Parse files in order up to ``limit`` valid posts, batching files too small to reach it."""
    storage = Storage(spark, files[0])
    parts = []
    batch = []
    batch_bytes = 0
    for file in files:
        batch.append(file)
        batch_bytes += storage.size(file)
        if batch_bytes < limit * _MIN_POST_BYTES and file != files[-1]:
            continue
        records, limit_reached = _parse_with_limit(
            read_files(spark, batch, quoted), parse, limit
        )
        parts.append(records)
        limit -= limit if limit_reached else select_valid_posts(records).count()
        if not limit:
            break
        batch, batch_bytes = [], 0
    return reduce(DataFrame.unionByName, parts)
