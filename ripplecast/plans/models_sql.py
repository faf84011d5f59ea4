"""DuckDB SQL equivalents of the queries in :mod:`ripplecast.plans.models`."""

from ripplecast.plans.common_sql import render_per_target, grams, with_row_id, to_count
from ripplecast.plans.features_sql import POSTS_WITH_FEATURES
from ripplecast.plans.text_sql import MD5_FEATURE_INDEX
from ripplecast.schema import NUMERIC_FEATURES

_DENSE_FEATURES = ", ".join(["1", *(f'"{name}"' for name in NUMERIC_FEATURES)])

APPLY_LINEAR_MODEL = f"""
WITH new_posts AS {with_row_id(POSTS_WITH_FEATURES + " WHERE fold = 'unlabeled'")},
buckets AS (
    SELECT row_id, {MD5_FEATURE_INDEX} AS feature_index, count(*) AS hits
    FROM {grams("new_posts")} GROUP BY ALL),
entries AS (
    SELECT row_id, feature_index, hits / sqrt(sum(hits * hits) OVER (PARTITION BY row_id)) AS value
    FROM buckets
    UNION ALL SELECT row_id, unnest(range(-1, 30)), unnest([{_DENSE_FEATURES}])::DOUBLE FROM new_posts),
scores AS (
    SELECT row_id,
           {render_per_target("coalesce(sum(value * weight) FILTER (target_name = '{t}'), 0) AS {t}_score")}
    FROM entries LEFT JOIN model_weights USING (feature_index) GROUP BY row_id)
SELECT uid, mid, {render_per_target("{t}_score")},
       {render_per_target(to_count("exp(least(greatest({t}_score, 0), ln(50001))) - 1") + " AS {t}_pred")}
FROM new_posts JOIN scores USING (row_id)"""
