"""DuckDB SQL for the final results of the queries in :mod:`ripplecast.plans.streams`."""

from ripplecast.plans.common_sql import (
    COUNT_COLUMNS,
    LATEST_REPORTS_CTE,
    INDICATOR_PRECISION,
    MATCHED_CTES,
    MATH_SIGN_PRECISION,
    POST_TALLIES,
    PROFILE_AGGREGATES,
    TOTAL,
    render_per_target,
    recent_counts,
    scaled_quantiles,
)
from ripplecast.plans.loading_sql import ACCEPTED_UNLABELED_LINES

STREAM_INGEST_POSTS = ACCEPTED_UNLABELED_LINES

STREAM_PREDICT_POSTS = f"""
SELECT uid, mid, post_time, coalesce(recent_posts, 0) AS recent_posts, {scaled_quantiles()}
FROM unlabeled_posts LEFT JOIN {recent_counts("labeled_posts")} USING (uid)"""

STREAM_LATEST_COUNTS = f"""
WITH {LATEST_REPORTS_CTE}
SELECT uid, mid, feed_id, counted_at, post_time, {COUNT_COLUMNS}, sent AS reports
FROM reports
JOIN (SELECT uid, mid, count(DISTINCT feed_id) AS sent FROM post_feed GROUP BY ALL)
    USING (uid, mid)"""

STREAM_DAILY_ENGAGEMENT = f"""
WITH {LATEST_REPORTS_CTE}
SELECT post_time::DATE AS post_date, count(*) AS posts, count(*) FILTER ({TOTAL} = 0) AS zero_posts,
       {render_per_target("sum({t}_count)::BIGINT AS {t}s")}
FROM reports WHERE post_time IS NOT NULL GROUP BY post_date"""

STREAM_AUTHOR_PROFILES = f"""
SELECT uid, {PROFILE_AGGREGATES} FROM labeled_posts WHERE uid IS NOT NULL GROUP BY uid"""

STREAM_RECENT_QUANTILES = f"""
SELECT uid, recent_posts, {scaled_quantiles()} FROM {recent_counts("labeled_posts")}"""

STREAM_SCORE_FORECASTS = f"""
WITH {MATCHED_CTES}
SELECT forecaster, post_time::DATE AS post_date, {POST_TALLIES}, {INDICATOR_PRECISION}, {MATH_SIGN_PRECISION}
FROM matched WHERE post_time IS NOT NULL GROUP BY forecaster, post_date"""
