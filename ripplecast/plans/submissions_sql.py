"""DuckDB SQL equivalents of the queries in :mod:`ripplecast.plans.submissions`."""

from ripplecast.plans.common_sql import PREDICTION_COLUMNS, render_per_target, to_count

_SUBMISSION_CTES = rf"""
    cut AS (
        SELECT submission, file_name, line_no, unnest(regexp_extract(
            line_text, '^([^\t]+)\t([^\t]+)\t([0-9]{{1,9}}),([0-9]{{1,9}}),([0-9]{{1,9}})$',
            ['uid', 'mid', {render_per_target("'{t}_pred'")}]))
        FROM submission_lines),
    listed AS (SELECT * REPLACE ({render_per_target("{t}_pred::INT AS {t}_pred")}) FROM cut WHERE uid != ''),
    latest AS (
        FROM listed QUALIFY row_number() OVER (
            PARTITION BY submission, uid, mid ORDER BY file_name DESC, line_no DESC) = 1),
    expected AS (
        SELECT DISTINCT uid, mid, true AS is_expected FROM unlabeled_posts
        WHERE uid IS NOT NULL AND mid IS NOT NULL)"""

VALIDATE_SUBMISSIONS = f"""
WITH {_SUBMISSION_CTES},
posts AS (
    SELECT submission, uid, mid, count(*) AS lines,
           count(DISTINCT ({PREDICTION_COLUMNS})) AS triplets
    FROM listed GROUP BY ALL)
SELECT submission, total_lines, (total_lines - coalesce(sum(lines), 0))::BIGINT AS malformed_lines,
       count(lines) AS posts, count(*) FILTER (lines > 1) AS repeated_posts,
       count(*) FILTER (triplets > 1) AS conflicting_posts,
       count(lines) - count(is_expected) AS unknown_posts,
       (SELECT count(*) FROM expected) - count(is_expected) AS missing_posts,
       malformed_lines + repeated_posts + unknown_posts = 0
           AND count(is_expected) = (SELECT count(*) FROM expected) AS is_valid
FROM (SELECT submission, count(*) AS total_lines FROM submission_lines GROUP BY ALL)
LEFT JOIN posts USING (submission) LEFT JOIN expected USING (uid, mid)
GROUP BY submission, total_lines"""

COMPARE_SUBMISSIONS = f"""
WITH {_SUBMISSION_CTES},
sizes AS (SELECT submission, count(*) AS posts FROM latest GROUP BY ALL),
gaps AS (
    SELECT one.submission AS left_submission, other.submission AS right_submission,
           {render_per_target("abs(one.{t}_pred - other.{t}_pred) AS {t}_off")}
    FROM latest one JOIN latest other USING (uid, mid)),
pairs AS (
    SELECT one.submission AS left_submission, other.submission AS right_submission,
           one.posts AS left_posts, other.posts AS right_posts
    FROM sizes one JOIN sizes other ON one.submission < other.submission)
SELECT left_submission, right_submission, count(like_off) AS shared_posts,
       left_posts - shared_posts AS left_only, right_posts - shared_posts AS right_only,
       count(*) FILTER (greatest({render_per_target("{t}_off")}) > 0) AS changed_posts,
       {render_per_target("coalesce(sum({t}_off), 0)::BIGINT AS {t}_gap")}
FROM pairs LEFT JOIN gaps USING (left_submission, right_submission)
GROUP BY left_submission, right_submission, left_posts, right_posts"""

MERGE_SUBMISSIONS = f"""
WITH {_SUBMISSION_CTES}
SELECT uid, mid, count(submission)::INT AS votes,
       {render_per_target(to_count("sum({t}_pred) / count(submission)") + " AS {t}_pred")}
FROM expected LEFT JOIN latest USING (uid, mid) GROUP BY uid, mid"""
