"""Validate, compare and merge result files, given as lines tagged with a ``submission`` name."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    collect_list,
    count,
    expr,
    lit,
    map_from_entries,
    struct,
)

from ripplecast.functions.counts import clip_round
from ripplecast.operators.alignment import (
    cross_join_sources,
    filter_non_null_keys,
    collect_source_names,
    explode_source_pairs,
)
from ripplecast.operators.folds import union_posts
from ripplecast.schema import POST_KEY, PREDICTIONS, TARGETS
from ripplecast.skew import LookupTable
from ripplecast.sources.results import parse_result_lines
from ripplecast.storage import checkpoint

_SUBMISSION_POST_KEY = ["submission", *POST_KEY]


@dataclass(frozen=True)
class SubmissionCheck:
    """Validation result with one ``summary`` row per submission and one ``problems`` row per error."""

    summary: DataFrame
    problems: DataFrame


def check_submissions(lines: DataFrame, posts: DataFrame) -> SubmissionCheck:
    """Validate that each submission is well formed and lists every expected post exactly once."""
    parsed = parse_result_lines(lines)
    expected_posts = cross_join_sources(
        filter_non_null_keys(posts).select(*POST_KEY), lines, "submission"
    )
    has_conflict = " OR ".join(f"min({name}) < max({name})" for name in PREDICTIONS)
    # Malformed lines have null keys, so they are grouped into one row per submission.
    post_stats = checkpoint(
        union_posts(parsed, expected_posts)
        .groupBy(*_SUBMISSION_POST_KEY)
        .agg(
            count("line_no").alias("lines"),
            expr("count(line_no) < count(*) AS is_expected"),
            expr(f"coalesce({has_conflict}, false) AS is_conflicting"),
        )
    )

    is_submitted = "uid IS NOT NULL AND lines > 0"
    summary = post_stats.groupBy("submission").agg(
        F.sum("lines").alias("total_lines"),
        expr("sum(if(uid IS NULL, lines, 0)) AS malformed_lines"),
        expr(f"count_if({is_submitted}) AS posts"),
        expr(f"count_if({is_submitted} AND lines > 1) AS repeated_posts"),
        expr("count_if(is_conflicting) AS conflicting_posts"),
        expr(f"count_if({is_submitted} AND NOT is_expected) AS unknown_posts"),
        expr("count_if(lines = 0) AS missing_posts"),
    )
    is_valid = expr(
        "malformed_lines + repeated_posts + unknown_posts + missing_posts = 0"
    )

    reason_sql = """CASE WHEN NOT is_expected THEN 'unknown' WHEN is_conflicting THEN 'conflicting'
                     WHEN lines > 1 THEN 'repeated' END AS reason"""
    invalid_posts = (
        post_stats.filter(is_submitted)
        .selectExpr(*_SUBMISSION_POST_KEY, reason_sql)
        .filter("reason IS NOT NULL")
    )
    problems = union_posts(
        parsed.filter("NOT is_well_formed").withColumn("reason", lit("malformed")),
        LookupTable(invalid_posts, _SUBMISSION_POST_KEY).attach(parsed, "inner"),
        post_stats.filter("lines = 0").withColumn("reason", lit("missing")),
    ).select("submission", "reason", *POST_KEY, "file_name", "line_no", "line_text")
    return SubmissionCheck(summary.withColumn("is_valid", is_valid), problems)


def get_latest_predictions(lines: DataFrame) -> DataFrame:
    """Return the predictions from the last well-formed line for each submission and post."""
    latest = F.max(struct("file_name", "line_no", *PREDICTIONS))
    return (
        parse_result_lines(lines)
        .filter("is_well_formed")
        .groupBy(*_SUBMISSION_POST_KEY)
        .agg(*[latest[name].alias(name) for name in PREDICTIONS])
    )


def diff_submissions(lines: DataFrame) -> DataFrame:
    """Summarize post overlap and absolute prediction differences for each pair of submissions."""
    submission_names = collect_source_names(
        parse_result_lines(lines).filter("is_well_formed"), "submission"
    )
    map_entry = struct("submission", struct(*PREDICTIONS))
    aligned_predictions = (
        get_latest_predictions(lines)
        .groupBy(*POST_KEY)
        .agg(map_from_entries(collect_list(map_entry)).alias("listed"))
        .withColumn("everyone", submission_names)
        .selectExpr(
            "transform(everyone, name -> struct(name AS submission, listed[name] AS says)) AS panel"
        )
    )
    abs_diff_aggs = [
        expr(
            f"coalesce(sum(abs(first.says.{name} - second.says.{name})), 0) AS {target}_gap"
        )
        for target, name in zip(TARGETS, PREDICTIONS)
    ]
    return (
        explode_source_pairs(aligned_predictions, "submission")
        .groupBy("left_submission", "right_submission")
        .agg(
            expr("count(first.says, second.says) AS shared_posts"),
            expr(
                "count_if(first.says IS NOT NULL AND second.says IS NULL) AS left_only"
            ),
            expr(
                "count_if(first.says IS NULL AND second.says IS NOT NULL) AS right_only"
            ),
            expr("count_if(first.says != second.says) AS changed_posts"),
            *abs_diff_aggs,
        )
    )


def average_submissions(lines: DataFrame, posts: DataFrame) -> DataFrame:
    """Compute each expected post's rounded mean predictions across the submissions that list it.

    ``votes`` is the number of those submissions.
    """
    mean_aggs = [clip_round(avg(name)).alias(name) for name in PREDICTIONS]
    return (
        union_posts(
            get_latest_predictions(lines), filter_non_null_keys(posts).select(*POST_KEY)
        )
        .groupBy(*POST_KEY)
        .agg(
            expr("bool_or(submission IS NULL) AS is_expected"),
            count("submission").cast("int").alias("votes"),
            *mean_aggs,
        )
        .filter("is_expected")
        .drop("is_expected")
    )
