"""Tests for the physical plan properties that queries need to scale to large tables."""

import re

import pytest

from ripplecast.plans import all_queries

# The JVM never JIT-compiles methods above this bytecode size, so they stay interpreted.
MAX_JIT_METHOD_BYTES = 8000


@pytest.fixture
def explain(spark, awkward_dir, configure, capsys):
    configure("spark.sql.maxMetadataStringLength", 1000)

    def capture_plan(name, mode="simple"):
        all_queries()[name](spark, awkward_dir).explain(mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("author_profiles", "LessThan(post_time"),
        ("training_targets", "LessThan(post_time"),
        ("author_recent_quantiles", "GreaterThanOrEqual(post_time"),
        ("compare_candidates", "GreaterThanOrEqual(post_time"),
    ],
)
def test_history_queries_use_pushdown_and_avoid_expensive_operators(
    explain, name, pushed
):
    plan = explain(name)
    assert pushed in plan
    assert not re.search(
        "content|Python|InArrow|NestedLoop|Cartesian|collect_list", plan
    )


@pytest.mark.parametrize(
    "name", ["post_features", "design_matrix", "apply_linear_model", "sample_authors"]
)
def test_row_wise_queries_do_not_shuffle_posts(explain, name):
    assert not re.search(r"\bExchange", explain(name))


@pytest.fixture
def no_broadcasts(configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.autoBroadcastJoinThreshold", -1)


def test_reading_merged_history_needs_no_shuffle_join_or_sort(explain, no_broadcasts):
    assert not re.search("Exchange|Join|Sort", explain("upsert_post_history"))


@pytest.mark.parametrize(
    "name", ["feature_table", "design_matrix", "apply_linear_model"]
)
def test_non_broadcast_profile_join_shuffles_each_side_once(
    explain, no_broadcasts, name
):
    assert (
        re.findall(r"\bExchange (\w+\(\w+)", explain(name))
        == ["hashpartitioning(uid"] * 2
    )


@pytest.mark.parametrize(
    "name",
    ["feature_table", "feature_drift", "feature_target_correlations", "design_matrix"],
)
def test_feature_codegen_stays_under_jit_method_limit(explain, configure, name):
    configure("spark.sql.adaptive.enabled", False)
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", explain(name, "codegen"))
    assert max(map(int, method_sizes)) < MAX_JIT_METHOD_BYTES
