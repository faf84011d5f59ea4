"""Tests for upserts, post history and profiles: idempotency, compaction and failure recovery."""

from collections import Counter
from random import Random

import pytest

from ripplecast.operators.history import PostHistory, ProfileStore
from ripplecast.operators.profiles import author_profiles
from ripplecast.sources.rewritten_table import CopyOnWriteTable
from ripplecast.sources.tables import read_table
from ripplecast.storage import (
    Storage,
    create_local_df,
    new_work_folder,
    get_shared_folder,
    stage,
)
from tests.rows import row_multiset


def test_upsert_rewrites_only_files_with_matching_keys(spark, tmp_path):
    table = CopyOnWriteTable(spark, str(tmp_path), ["key"], max_parts=3)
    table.replace(spark.range(0, 400, 1, 4).selectExpr("id AS key", "id AS value"))
    expected = {key: key for key in range(400)}
    for step, (keys, rows_written) in enumerate(
        [([5, 7], 100), ([-1], 1), ([5, 399], 201), ([], None)]
    ):
        table.upsert(
            create_local_df(
                spark, [(key, -step) for key in keys], "key bigint, value bigint"
            )
        )
        expected.update(dict.fromkeys(keys, -step))
        assert row_multiset(table.read()) == Counter(expected.items())
        assert rows_written in (
            None,
            spark.read.parquet(table.folder.current().path).count(),
        )
        assert len(table.folder.current().notes["parts"]) <= 3
    active_files = {
        file for (file,) in row_multiset(table.read(), "_metadata.file_path")
    }
    stale_paths = table.superseded()
    assert stale_paths and not any(
        path in file for path in stale_paths for file in active_files
    )


def test_work_folders_and_staged_data_use_shared_folder(spark):
    shared_folder = get_shared_folder(spark).removeprefix("file:")
    assert (
        shared_folder in new_work_folder(spark, "job") != new_work_folder(spark, "job")
    )
    assert all(shared_folder in file for file in stage(spark.range(3)).inputFiles())


@pytest.fixture
def feed(spark, awkward_dir):
    return read_table(spark, awkward_dir, "post_feed")


@pytest.fixture
def history(spark, awkward_posts, tmp_path):
    post_history = PostHistory(spark, f"{tmp_path}/history")
    post_history.create(awkward_posts)
    return post_history


def test_merge_is_idempotent_and_ignores_stale_updates(history, feed):
    history.merge(feed)
    merged = row_multiset(history.read())
    history.merge(feed)
    history.merge(feed.filter("day(counted_at) = 1"))
    assert row_multiset(history.read()) == merged


def test_incremental_merges_match_single_merge(
    spark, awkward_posts, history, feed, tmp_path
):
    expected = PostHistory(spark, f"{tmp_path}/whole")
    expected.create(awkward_posts)
    expected.merge(feed)
    for batch in range(3):
        history.merge(feed.filter(f"feed_id % 3 = {batch}"))
    assert row_multiset(history.read().drop("outcome")) == row_multiset(
        expected.read().drop("outcome")
    )


def test_feed_records_with_null_keys_are_quarantined(spark, history, feed):
    history.merge(feed)
    quarantined = row_multiset(spark.read.parquet(history.quarantine.current().path))
    assert quarantined and quarantined == row_multiset(
        feed.filter("uid IS NULL OR mid IS NULL")
    )


def test_failure_before_commit_leaves_history_unchanged(history, feed, monkeypatch):
    before = row_multiset(history.read())
    original_write_text = Storage.write_text

    def fail_history_commit(storage, path, text):
        if path.startswith(history.table.folder.root):
            raise InterruptedError
        original_write_text(storage, path, text)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Storage, "write_text", fail_history_commit)
        history.merge(feed)
    assert row_multiset(history.read()) == before
    history.merge(feed)
    assert set(row_multiset(history.read(), "outcome")) == {
        ("kept",),
        ("updated",),
        ("inserted",),
    }


def test_apply_feed_processes_only_affected_authors(
    spark, awkward_posts, feed, tmp_path, monkeypatch
):
    captured = []
    monkeypatch.setattr(
        "ripplecast.operators.history.recounted",
        lambda posts, _: captured.append(posts) or posts,
    )
    single_update = feed.dropna(subset=["uid", "mid"]).orderBy("feed_id").limit(1)
    ProfileStore(spark, str(tmp_path)).apply_feed(awkward_posts, single_update)
    assert set(row_multiset(captured[0], "uid")) <= set(
        row_multiset(single_update, "uid")
    )


def test_profile_refresh_is_idempotent_and_matches_full_rebuild(
    spark, history, feed, tmp_path
):
    store = ProfileStore(spark, f"{tmp_path}/profiles")
    store.rebuild(history.read())
    history.merge(feed)
    store.refresh(history.read(), feed)
    first_refresh = row_multiset(store.read())
    store.refresh(history.read(), feed)
    assert row_multiset(store.read()) == first_refresh
    assert {row[-1] for row in first_refresh} == {False, True}
    assert row_multiset(store.read().drop("is_refreshed")) == row_multiset(
        author_profiles(history.read())
    )
