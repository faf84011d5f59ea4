"""Tests that streaming jobs match batch results regardless of batching, ordering or restarts."""

from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from ripplecast.schema import COUNTS
from ripplecast.sources.results import format_result_line
from ripplecast.sources.tables import stream_table, table_path
from ripplecast.storage import Storage
from ripplecast.streaming.arrivals import IngestPosts, PredictPosts, stream_text_files
from ripplecast.streaming.authors import RecentQuantiles
from ripplecast.streaming.feed import DailyEngagement
from tests.awkward import write_table
from tests.rows import row_multiset


@pytest.fixture
def deliver(tmp_path):
    """Return a function that appends rows to a streaming source table as a new Parquet file."""

    def add_file(name, rows):
        folder = Path(table_path(str(tmp_path), name))
        write_table(name, rows, folder / f"{len(list(folder.glob('*')))}.parquet")

    return add_file


def _make_post(uid, month, day, count, **overrides):
    time = datetime(2015, month, day)
    return {
        "uid": uid,
        "mid": "m",
        "post_time": time,
        **dict.fromkeys(COUNTS, count),
        **overrides,
    }


def test_window_slides_for_inactive_authors_and_reads_only_boundary_days(
    spark, tmp_path, deliver
):
    job = RecentQuantiles(spark, f"{tmp_path}/job")

    def process_batch(*posts):
        deliver("labeled_posts", list(posts))
        quantiles = job.catch_up(stream_table(spark, str(tmp_path), "labeled_posts"))
        return {
            row.uid: (row.recent_posts, row.like_pred) for row in quantiles.collect()
        }

    assert process_batch() == {}
    first_batch = [
        _make_post("a", 6, 1, 0),
        _make_post("a", 6, 20, 100),
        _make_post("b", 6, 2, 7),
    ]
    assert process_batch(*first_batch) == {"a": (2, 58), "b": (1, 7)}
    # Temporarily corrupt a mid-window day partition to verify that it is not read.
    (mid_window_file,) = tmp_path.glob("job/log/*/day=2015-06-20/part-*")
    original_bytes = mid_window_file.read_bytes()
    mid_window_file.write_bytes(bytes(len(original_bytes)))
    assert process_batch(_make_post(None, 7, 10, 0)) == {"a": (1, 100)}
    assert process_batch(_make_post("b", 6, 9, 1), _make_post("b", 6, 10, 3)) == {
        "a": (1, 100),
        "b": (1, 3),
    }
    mid_window_file.write_bytes(original_bytes)
    assert process_batch(_make_post("c", 12, 1, 2)) == {"c": (1, 2)}


def test_update_moves_post_to_new_day_and_drops_empty_day(spark, tmp_path, deliver):
    for feed_id, day, count in [(1, 1, 5), (3, 2, 4), (2, 3, 9)]:
        update = _make_post(
            "a", 7, day, count, feed_id=feed_id, counted_at=datetime(2015, 8, 1)
        )
        deliver("post_feed", [update])
    job = DailyEngagement(spark, f"{tmp_path}/job")
    totals = job.catch_up(
        stream_table(spark, str(tmp_path), "post_feed", files_per_batch=1)
    )
    assert list(row_multiset(totals)) == [(datetime(2015, 7, 2).date(), 1, 0, 4, 4, 4)]
    assert {path.name for path in (tmp_path / "job").iterdir()} == {
        "checkpoint",
        "table",
    }


def test_text_files_are_ingested_incrementally(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    job = IngestPosts(spark, f"{tmp_path}/job")
    input_dir.mkdir()
    for name in "ab":
        (input_dir / name).write_text(
            "\nu\tm\t20150801\ttext\nmade up to be rejected\n"
        )
        job.catch_up(stream_text_files(spark, str(input_dir)))
    assert row_multiset(job.load().posts, "file_name", "line_no") == {
        ("a", 2): 1,
        ("b", 2): 1,
    }
    rejected = row_multiset(job.load().quarantine, "file_name", "line_no", "reason")
    assert rejected == {("a", 3, "bad_time"): 1, ("b", 3, "bad_time"): 1}


def test_result_files_contain_each_line_exactly_once_after_restart(
    spark, awkward_tables, awkward_posts, tmp_path, deliver, monkeypatch
):
    for batch in range(2):
        deliver("unlabeled_posts", awkward_tables["unlabeled_posts"][batch::2])
    job = PredictPosts(awkward_posts, f"{tmp_path}/job")
    posts = stream_table(spark, str(tmp_path), "unlabeled_posts", 1)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Storage, "rename", None)
        job.catch_up(posts)
    predicted = job.catch_up(posts)
    lines = row_multiset(spark.read.text(f"{tmp_path}/job/result"), "value")
    assert lines.total() == len(awkward_tables["unlabeled_posts"])
    assert lines == row_multiset(predicted.select(format_result_line()))
