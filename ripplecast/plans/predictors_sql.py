"""DuckDB SQL equivalents of the queries in :mod:`ripplecast.plans.predictors`."""

from ripplecast.plans.common_sql import (
    COUNT_COLUMNS,
    CUTOFF,
    INDICATOR_PRECISION,
    MEANS,
    PASSED_POSTS,
    PASSED_WEIGHT,
    POST_TALLIES,
    PREDICTION_COLUMNS,
    ROUNDED_MEANS,
    SORTED_COUNTS,
    TOTAL_WEIGHT,
    render_per_target,
    holdout_ctes,
    interpolated_quantile,
    recent_counts,
    scaled_quantiles,
    to_count,
)

_BASE_PREDICTIONS = render_per_target(
    to_count(interpolated_quantile("{t}_values")) + " AS {t}_base"
)

PREDICT_AUTHOR_MEAN = f"""
WITH {holdout_ctes()}
SELECT fold, uid, mid, {ROUNDED_MEANS}
FROM (SELECT 'validation' AS fold, uid, mid FROM validation
      UNION ALL SELECT 'unlabeled', uid, mid FROM unlabeled_posts)
LEFT JOIN means USING (uid)"""

PREDICT_RECENT_QUANTILE = f"""
WITH {holdout_ctes()}
SELECT 'validation' AS fold, uid, mid, {_BASE_PREDICTIONS}, {scaled_quantiles()}
FROM validation LEFT JOIN recent USING (uid)
UNION ALL
SELECT 'unlabeled', uid, mid, {_BASE_PREDICTIONS}, {scaled_quantiles()}
FROM unlabeled_posts LEFT JOIN {recent_counts("labeled_posts")} USING (uid)"""

PREDICT_BEST_TRIPLET = f"""
SELECT uid, {PREDICTION_COLUMNS}, count(*) OVER (PARTITION BY uid) AS candidates,
       {PASSED_WEIGHT} AS passed_weight, {TOTAL_WEIGHT} AS total_weight
FROM (SELECT DISTINCT uid, {render_per_target("{t}_count AS {t}_pred")} FROM labeled_posts)
JOIN labeled_posts USING (uid)
GROUP BY uid, {PREDICTION_COLUMNS}
QUALIFY row_number() OVER (
    PARTITION BY uid ORDER BY passed_weight DESC, {PREDICTION_COLUMNS}) = 1"""

COMPARE_CANDIDATES = f"WITH {holdout_ctes()} FROM scores"

SCORE_BY_AUTHOR_HISTORY = f"""
WITH {holdout_ctes()}
SELECT model,
       CASE WHEN uid IN (SELECT uid FROM recent) THEN 'active'
            WHEN uid IN (SELECT uid FROM fit) THEN 'lapsed' ELSE 'unseen' END AS segment,
       {POST_TALLIES}, {INDICATOR_PRECISION}
FROM predicted GROUP BY model, segment"""

SELECT_CANDIDATE_PER_AUTHOR = f"""
WITH {holdout_ctes()},
weighed AS (
    SELECT uid, model AS candidate, {TOTAL_WEIGHT} AS total_weight, {PASSED_WEIGHT} AS passed
    FROM predicted WHERE uid IS NOT NULL GROUP BY ALL)
SELECT uid, total_weight, max(passed) FILTER (candidate = 'mean') AS mean_weight,
       max(passed) FILTER (candidate = 'quantile') AS quantile_weight,
       if(quantile_weight >= mean_weight, 'quantile', 'mean') AS model
FROM weighed GROUP BY uid, total_weight"""

BACKTEST_MONTHLY = f"""
WITH dated AS (SELECT *, date_trunc('month', post_time)::DATE AS month_start FROM labeled_posts),
fit AS (
    SELECT *, max(post_time) OVER (PARTITION BY month_start) AS fit_end
    FROM (SELECT DISTINCT month_start FROM dated) JOIN labeled_posts ON post_time < month_start),
validation AS (FROM dated SEMI JOIN fit USING (month_start)),
means AS (SELECT month_start, uid, {MEANS} FROM fit GROUP BY ALL),
recent AS (
    SELECT month_start, uid, {SORTED_COUNTS} FROM fit
    WHERE post_time >= fit_end - INTERVAL 30 DAY GROUP BY month_start, uid),
predicted AS (
    SELECT month_start, 'mean' AS model, {COUNT_COLUMNS}, {ROUNDED_MEANS}
    FROM validation LEFT JOIN means USING (month_start, uid)
    UNION ALL
    SELECT month_start, 'quantile', {COUNT_COLUMNS}, {scaled_quantiles()}
    FROM validation LEFT JOIN recent USING (month_start, uid))
SELECT month_start, model, {POST_TALLIES}, {INDICATOR_PRECISION},
       row_number() OVER (
           PARTITION BY month_start ORDER BY indicator_precision DESC, model DESC
       ) = 1 AS is_selected
FROM predicted GROUP BY month_start, model"""

BACKTEST_DAILY_REFRESH = f"""
WITH scored AS (
    SELECT *, post_time::DATE AS post_date FROM labeled_posts WHERE post_time >= {CUTOFF}),
nightly AS (
    SELECT uid, post_date, {SORTED_COUNTS}
    FROM (SELECT DISTINCT uid, post_date FROM scored) JOIN labeled_posts USING (uid)
    WHERE post_time::DATE BETWEEN post_date - 37 AND post_date - 8 GROUP BY uid, post_date)
SELECT post_date, count(*) AS total_posts, count(*) FILTER (like_values IS NULL) AS cold_posts,
       {PASSED_POSTS}, {INDICATOR_PRECISION}
FROM (SELECT *, {scaled_quantiles()} FROM scored LEFT JOIN nightly USING (uid, post_date))
GROUP BY post_date"""

TUNE_QUANTILE_WINDOW = f"""
WITH {holdout_ctes()},
levels AS (SELECT unnest([40, 50, 58, 65, 75]) AS quantile_pct),
lengths AS (SELECT unnest([7, 14, 30, 60, 90]) AS recent_days),
windows AS (
    SELECT uid, recent_days, {SORTED_COUNTS} FROM fit, lengths
    WHERE post_time >= (SELECT max(post_time) FROM fit) - to_days(recent_days)
    GROUP BY uid, recent_days),
trials AS (
    SELECT *, {scaled_quantiles("(quantile_pct / 100::DOUBLE)")}
    FROM (FROM validation, levels, lengths) LEFT JOIN windows USING (uid, recent_days))
SELECT quantile_pct, recent_days, {PASSED_POSTS}, {INDICATOR_PRECISION},
       row_number() OVER (
           ORDER BY indicator_precision DESC, quantile_pct, recent_days)::INT AS place
FROM trials GROUP BY quantile_pct, recent_days"""

TUNE_SCALE_FACTORS = f"""
WITH {holdout_ctes()},
bases AS (SELECT {COUNT_COLUMNS}, {_BASE_PREDICTIONS} FROM validation LEFT JOIN recent USING (uid)),
trials AS (
    SELECT *, {render_per_target(to_count("{t}_base * ({t}_pct / 100::DOUBLE)") + " AS {t}_pred")}
    FROM bases, {render_per_target("(SELECT unnest(range(70, 131, 10))::INT AS {t}_pct)")})
SELECT {render_per_target("{t}_pct")}, {PASSED_POSTS}, {INDICATOR_PRECISION},
       row_number() OVER (ORDER BY indicator_precision DESC, {render_per_target("{t}_pct")})::INT AS place
FROM trials GROUP BY {render_per_target("{t}_pct")}"""
