"""Tests that each built-in query with a SQL equivalent matches that SQL's result in DuckDB."""

from datetime import datetime
from importlib import import_module

import pytest

from ripplecast import plans
from tests import awkward
from tests.comparison import assert_same_rows, run_sql


def _find_queries_with_sql():
    for name, query in plans.all_queries().items():
        if sql := getattr(import_module(f"{query.__module__}_sql"), name.upper(), None):
            yield name, (query, sql)


QUERIES_WITH_SQL = dict(_find_queries_with_sql())


def _assert_matches_sql(spark, name, data_dir):
    query, sql = QUERIES_WITH_SQL[name]
    assert_same_rows(query(spark, data_dir).toArrow(), run_sql(sql, data_dir))


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_sample_tables(spark, sample_dir, name):
    _assert_matches_sql(spark, name, sample_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_case_tables(spark, awkward_dir, configure, name):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    _assert_matches_sql(spark, name, awkward_dir)


@pytest.mark.parametrize(
    "name",
    [
        "forecast_run_from_files",
        "feature_table",
        "audit_post_keys",
        "backtest_daily_refresh",
        "post_precision",
        "export_best_forecaster",
        "validate_submissions",
        "upsert_post_history",
        "refresh_author_profiles",
    ],
)
def test_matches_sql_with_auto_broadcast_disabled(spark, awkward_dir, configure, name):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.autoBroadcastJoinThreshold", -1)
    _assert_matches_sql(spark, name, awkward_dir)


@pytest.fixture(scope="module")
def history_only_dir(awkward_tables, tmp_path_factory):
    tables = {
        name: rows if name.startswith("labeled") else []
        for name, rows in awkward_tables.items()
    }
    return awkward.write_tables(tables, tmp_path_factory.mktemp("history-only"))


@pytest.mark.parametrize(
    "name",
    [
        "forecast_run",
        "forecast_run_capped",
        "ingest_quoted_files",
        "apply_linear_model",
        "blend_forecasts",
        "check_forecast_alignment",
        "score_forecasts",
        "validate_submissions",
        "compare_submissions",
        "merge_submissions",
        "upsert_post_history",
        "refresh_author_profiles",
    ],
)
def test_matches_sql_when_only_history_is_populated(spark, history_only_dir, name):
    _assert_matches_sql(spark, name, history_only_dir)


@pytest.mark.parametrize("time", [None, datetime(2015, 7, 5)])
@pytest.mark.parametrize(
    "name",
    [
        "author_recent_quantiles",
        "predict_recent_quantile",
        "score_by_author_history",
        "engagement_by_calendar",
        "backtest_monthly",
        "backtest_daily_refresh",
        "feature_drift",
    ],
)
def test_matches_sql_with_identical_or_null_timestamps(
    spark, awkward_tables, tmp_path, name, time
):
    posts = [{**post, "post_time": time} for post in awkward_tables["labeled_posts"]]
    _assert_matches_sql(
        spark,
        name,
        awkward.write_tables({**awkward_tables, "labeled_posts": posts}, tmp_path),
    )


@pytest.mark.parametrize(
    "name", ["head_posts", "audit_labeled_files", "char_ngram_counts"]
)
def test_matches_sql_on_empty_tables(spark, empty_dir, name):
    _assert_matches_sql(spark, name, empty_dir)
