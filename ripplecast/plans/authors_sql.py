"""DuckDB SQL equivalents of the queries in :mod:`ripplecast.plans.authors`."""

from ripplecast.plans.common_sql import (
    CUTOFF,
    PROFILE_AGGREGATES,
    TOTAL,
    render_per_target,
    interpolated_quantile,
    recent_counts,
)
from ripplecast.plans.loading_sql import UPSERT_POST_HISTORY

AUTHOR_PROFILES = f"""
SELECT uid, {PROFILE_AGGREGATES} FROM labeled_posts
WHERE uid IS NOT NULL AND post_time < {CUTOFF} GROUP BY uid"""

AUTHOR_RECENT_QUANTILES = f"""
SELECT uid, recent_posts, {render_per_target(interpolated_quantile("{t}_values") + " AS {t}_quantile")}
FROM {recent_counts("labeled_posts")}"""

POINT_IN_TIME_AUTHOR_FEATURES = f"""
WITH posts AS (
    SELECT uid, mid, post_time, post_time::DATE AS post_date FROM labeled_posts
    WHERE uid IS NOT NULL AND post_time IS NOT NULL),
known AS (
    SELECT uid, post_date, {PROFILE_AGGREGATES}
    FROM (SELECT DISTINCT uid, post_date FROM posts) JOIN labeled_posts USING (uid)
    WHERE post_time < post_date - INTERVAL 7 DAY GROUP BY uid, post_date)
SELECT uid, mid, post_time, coalesce(COLUMNS('^uid_.*'), 0) AS "\\0"
FROM posts LEFT JOIN known USING (uid, post_date)"""

AUTHOR_MONTHLY_DRIFT = f"""
WITH months AS (
    SELECT uid, date_trunc('month', post_time)::DATE AS month_start, count(*) AS posts,
           avg({TOTAL}) AS total_mean, median({TOTAL}) AS total_median
    FROM labeled_posts WHERE uid IS NOT NULL AND post_time IS NOT NULL GROUP BY ALL)
SELECT *, lag(month_start) OVER timeline AS previous_month,
       lag(total_mean) OVER timeline AS previous_mean,
       total_median - lag(total_median) OVER timeline AS median_change
FROM months WINDOW timeline AS (PARTITION BY uid ORDER BY month_start)"""

REFRESH_AUTHOR_PROFILES = f"""
SELECT uid, {PROFILE_AGGREGATES}, bool_or(outcome != 'kept') AS is_refreshed
FROM ({UPSERT_POST_HISTORY}) WHERE uid IS NOT NULL GROUP BY uid"""
