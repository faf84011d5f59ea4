"""Tests that skew handling distributes a hot key across partitions without losing rows."""

import pytest
from pyspark.sql.functions import spark_partition_id

from ripplecast.operators.alignment import match_forecasts
from ripplecast.schema import COUNTS
from ripplecast.skew import (
    LookupTable,
    repartition_deterministically,
    combine_duplicates_map_side,
    salted_join,
)
from tests.rows import row_multiset, forecasts

NUM_ROWS = 30_000


@pytest.fixture
def many_tasks(configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    configure("spark.sql.shuffle.partitions", 32)


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame: a third of the rows are identical and a sixth have a null key."""
    uid_expr = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 6 != 1 THEN string(id % 500) END AS uid"
    return spark.range(0, NUM_ROWS, 1, 16).selectExpr(
        uid_expr, "if(id % 3 = 0, 0, id) AS mid"
    )


@pytest.fixture
def table(spark):
    return spark.range(400).selectExpr(
        "if(id = 0, 'hot', string(id)) AS uid", "id AS value"
    )


def _max_partition_fraction(df):
    sizes = [row[1] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def _capture_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join_and_reduces_skew(
    rows, table, many_tasks, how
):
    unsalted = rows.join(table, "uid", how)
    salted = salted_join(rows, table, ["uid"], how, 300)
    assert row_multiset(salted) == row_multiset(unsalted)
    assert _max_partition_fraction(unsalted) > 1 / 3
    assert _max_partition_fraction(salted) < 1 / 7


def test_match_forecasts_distributes_duplicate_posts_across_partitions(
    spark, many_tasks
):
    counts = [f"1 AS {name}" for name in COUNTS]
    posts = spark.range(0, 600_000, 1, 12).selectExpr(
        "left(id, 0) AS uid", "uid AS mid", *counts
    )
    matched = match_forecasts(posts, forecasts(spark, ("x", "", "", (1, 1, 1))))
    assert matched.count() == 600_000
    assert _max_partition_fraction(matched) < 1 / 3


def test_repartition_is_balanced_and_independent_of_input_partitioning(rows):
    result, rerun = (
        repartition_deterministically(df, df, 10, max_copies=100)
        for df in (rows, rows.repartition(3))
    )
    assert row_multiset(result) == row_multiset(rows)
    assert _max_partition_fraction(result) < 1 / 9
    assert result.collect() == rerun.collect()


def test_map_side_combine_deduplicates_within_partitions(rows):
    combined = combine_duplicates_map_side(rows)
    assert combined.filter("uid = 'hot'").count() == 16
    keys = rows.columns
    assert row_multiset(combined.groupBy(keys).sum("copies")) == row_multiset(
        rows.groupBy(keys).count()
    )


@pytest.mark.parametrize(
    ("limit", "is_broadcast"), [("1m", True), ("1k", False), ("-1", False)]
)
def test_lookup_table_is_broadcast_only_within_size_threshold(
    rows, table, configure, capsys, limit, is_broadcast
):
    configure("spark.sql.adaptive.autoBroadcastJoinThreshold", limit)
    joined = LookupTable(table).attach(rows)
    assert ("BroadcastHashJoin" in _capture_plan(joined, capsys)) == is_broadcast
    assert row_multiset(joined) == row_multiset(rows.join(table, "uid", "left"))
