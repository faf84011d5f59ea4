"""DuckDB SQL equivalents of the queries in :mod:`ripplecast.plans.forecasters`."""

from ripplecast.plans.common_sql import (
    CUTOFF,
    INDICATOR_PRECISION,
    MATCHED_CTES,
    MATH_SIGN_PRECISION,
    PASSED_WEIGHT,
    PASSES,
    POST_TALLIES,
    TOTAL,
    TOTAL_WEIGHT,
    WEIGHT,
    render_per_target,
    precision,
    to_count,
)


def _blend(weight: str) -> str:
    blended = f"(1 - {weight}) * one.{{t}}_pred + {weight} * other.{{t}}_pred"
    return render_per_target(to_count(blended) + " AS {t}_pred")


POST_PRECISION = f"""
WITH {MATCHED_CTES}
SELECT forecaster, uid, mid,
       {render_per_target("({t}_pred::DOUBLE - {t}_count) / ({t}_count::DOUBLE + 5) AS {t}_deviation")},
       {precision()} AS abs_precision, {precision("")} AS signed_precision,
       {PASSES} AS passed, {WEIGHT}::INT AS post_weight
FROM matched"""

SCORE_FORECASTS = f"""
WITH {MATCHED_CTES}
SELECT forecaster, {POST_TALLIES}, count(*) FILTER ({precision()} = 0.8::DOUBLE) AS tied_posts,
       {INDICATOR_PRECISION}, {MATH_SIGN_PRECISION}, rank() OVER (ORDER BY indicator_precision DESC)::INT AS place
FROM matched GROUP BY forecaster"""

SCORE_METRIC_VARIANTS = f"""
WITH {MATCHED_CTES},
judged AS (
    SELECT *, least({TOTAL}, weight_cap) + 1 AS weight,
           if(deviation = 'absolute', {precision()}, {precision("")})
               - threshold_pct / 100::DOUBLE AS margin
    FROM matched, (SELECT unnest(['absolute', 'signed']) AS deviation),
         (SELECT unnest([70, 80, 90]) AS threshold_pct),
         (SELECT unnest([20, 100, 1000]) AS weight_cap))
SELECT forecaster, deviation, threshold_pct, weight_cap, count(*) AS total_posts,
       count(*) FILTER (margin > 0) AS passed_posts,
       sum(weight * (margin > 0)::INT) / sum(weight) AS indicator_precision,
       sum(weight * sign(margin)) / sum(weight) AS math_sign_precision
FROM judged GROUP BY ALL"""

SCORE_BY_ENGAGEMENT_BAND = f"""
WITH {MATCHED_CTES}
SELECT forecaster,
       CASE WHEN {TOTAL} = 0 THEN '0' WHEN {TOTAL} <= 5 THEN '1-5' WHEN {TOTAL} <= 10 THEN '6-10'
            WHEN {TOTAL} <= 50 THEN '11-50' WHEN {TOTAL} <= 100 THEN '51-100'
            ELSE '101+' END AS band,
       {POST_TALLIES}, {TOTAL_WEIGHT} AS total_weight, {PASSED_WEIGHT} AS passed_weight,
       (total_weight - passed_weight) / sum(total_weight) OVER (PARTITION BY forecaster)
           AS score_lost
FROM matched GROUP BY forecaster, band"""

COSTLIEST_AUTHORS = f"""
WITH {MATCHED_CTES},
judged AS (
    SELECT *, NOT {PASSES} AS failed,
           forward_pred::BIGINT + comment_pred + like_pred - {TOTAL} AS excess
    FROM matched),
authors AS (
    SELECT forecaster, uid, count(*) AS total_posts, count(*) FILTER (failed) AS failed_posts,
           (sum({WEIGHT}) FILTER (failed))::BIGINT AS lost_weight,
           count(*) FILTER (failed AND excess > 0) AS over_posts,
           count(*) FILTER (failed AND excess < 0) AS under_posts
    FROM judged GROUP BY ALL)
SELECT forecaster,
       row_number() OVER (PARTITION BY forecaster ORDER BY lost_weight DESC, uid)::INT AS place,
       * EXCLUDE (forecaster)
FROM authors WHERE failed_posts > 0 QUALIFY place <= 100"""

FORECAST_CALIBRATION = f"""
WITH {MATCHED_CTES},
targets AS (
    SELECT forecaster, unnest([{render_per_target("'{t}'")}]) AS target_name,
           unnest([{render_per_target("{t}_pred")}]) AS predicted, unnest([{render_per_target("{t}_count")}]) AS actual
    FROM matched)
SELECT forecaster, target_name,
       if(predicted = 0, 0, 2 ** floor(log2(greatest(predicted, 1))))::INT AS bin_floor,
       count(*) AS posts, avg(predicted) AS mean_pred, avg(actual) AS mean_true,
       median(actual) AS median_true, avg(abs(predicted - actual)) AS mean_abs_error,
       avg(abs(predicted - actual) / (actual::DOUBLE + 5)) AS mean_deviation
FROM targets GROUP BY ALL"""

FORECASTER_HEAD_TO_HEAD = f"""
WITH {MATCHED_CTES},
judged AS (SELECT row_id, forecaster, {WEIGHT} AS weight, {PASSES}::INT AS passed FROM matched)
SELECT one.forecaster AS left_forecaster, other.forecaster AS right_forecaster,
       count(*) AS shared_posts,
       sum(weight * one.passed * other.passed)::BIGINT AS both_weight,
       sum(weight * one.passed * (1 - other.passed))::BIGINT AS left_only_weight,
       sum(weight * (1 - one.passed) * other.passed)::BIGINT AS right_only_weight,
       sum(weight * (1 - one.passed) * (1 - other.passed))::BIGINT AS neither_weight
FROM judged one JOIN judged other USING (row_id, weight)
WHERE one.forecaster < other.forecaster GROUP BY ALL"""

CHECK_FORECAST_ALIGNMENT = f"""
WITH wanted AS (
    SELECT forecaster, uid, mid, count(*) AS asked
    FROM (SELECT uid, mid FROM labeled_posts WHERE post_time >= {CUTOFF}
          UNION ALL SELECT uid, mid FROM unlabeled_posts),
         (SELECT DISTINCT forecaster FROM outside_forecasts)
    WHERE uid IS NOT NULL AND mid IS NOT NULL GROUP BY ALL),
offered AS (SELECT forecaster, uid, mid, count(*) AS given FROM outside_forecasts GROUP BY ALL)
SELECT forecaster, uid, mid, coalesce(asked, 0) AS post_rows, coalesce(given, 0) AS forecast_rows,
       CASE WHEN given IS NULL THEN 'missing' WHEN asked IS NULL THEN 'unexpected'
            WHEN given > 1 THEN 'repeated_forecast' ELSE 'repeated_post' END AS problem
FROM wanted FULL JOIN offered USING (forecaster, uid, mid)
WHERE post_rows != 1 OR forecast_rows != 1"""

BLEND_FORECASTS = f"""
WITH {MATCHED_CTES}
SELECT uid, mid, {_blend("0.35::DOUBLE")}
FROM forecasts one JOIN forecasts other USING (uid, mid)
WHERE one.forecaster = 'team_a' AND other.forecaster = 'team_b'"""

TUNE_BLEND_WEIGHT = f"""
WITH {MATCHED_CTES},
trials AS (
    SELECT one.forecaster AS left_forecaster, other.forecaster AS right_forecaster, right_pct,
           {render_per_target("one.{t}_count")}, {_blend("(right_pct / 100::DOUBLE)")}
    FROM matched one JOIN matched other USING (row_id),
         (SELECT unnest(range(0, 101, 5))::INT AS right_pct)
    WHERE one.forecaster < other.forecaster)
SELECT left_forecaster, right_forecaster, right_pct, {POST_TALLIES}, {INDICATOR_PRECISION},
       row_number() OVER (PARTITION BY left_forecaster, right_forecaster
                          ORDER BY indicator_precision DESC, right_pct) = 1 AS is_best
FROM trials GROUP BY left_forecaster, right_forecaster, right_pct"""

EXPORT_BEST_FORECASTER = f"""
WITH {MATCHED_CTES},
winner AS (
    SELECT forecaster
    FROM forecasts LEFT JOIN (FROM labeled WHERE post_time >= {CUTOFF}) USING (uid, mid)
    GROUP BY forecaster ORDER BY coalesce({PASSED_WEIGHT}, 0) DESC, forecaster DESC LIMIT 1)
SELECT uid, mid, forecaster, like_pred IS NOT NULL AS has_forecast,
       concat(uid, chr(9), mid, chr(9),
              concat_ws(',', {render_per_target("coalesce({t}_pred, 0)")})) AS line_text
FROM (FROM unlabeled_posts, winner) LEFT JOIN forecasts USING (forecaster, uid, mid)"""
