"""DuckDB SQL equivalents of the queries in :mod:`ripplecast.plans.runs`."""

from ripplecast.plans.common_sql import (
    COUNT_COLUMNS,
    LATEST_REPORTS_CTE,
    PREDICTIONS_OR_ZERO,
    ROUNDED_MEANS,
    render_per_target,
    holdout_ctes,
    recent_predictions,
)
from ripplecast.plans.loading_sql import ACCEPTED_UNLABELED_LINES, INGEST_LABELED_FILES


def _final_predictions(labeled_sql: str, unlabeled_sql: str, id_columns: str) -> str:
    return f"""
    WITH history AS ({labeled_sql}), new_posts AS ({unlabeled_sql}), {holdout_ctes("history")},
    asked AS (FROM new_posts, (SELECT model FROM scores WHERE is_selected))
    SELECT {id_columns}, model, {ROUNDED_MEANS} FROM asked LEFT JOIN means USING (uid) WHERE model = 'mean'
    UNION ALL
    SELECT {id_columns}, model, {PREDICTIONS_OR_ZERO}
    FROM asked LEFT JOIN {recent_predictions("history")} USING (uid) WHERE model = 'quantile'"""


_FOLD_SIZES = """
    (SELECT count(*) FROM fit) AS train_rows, total_posts AS validation_rows,
    (SELECT count(*) FROM new_posts) AS predict_rows"""

FORECAST_RUN = _final_predictions(
    "FROM labeled_posts", "FROM unlabeled_posts", "uid, mid"
)

FORECAST_RUN_FROM_FILES = _final_predictions(
    INGEST_LABELED_FILES, ACCEPTED_UNLABELED_LINES, "file_name, line_no, uid, mid"
)

_POST_COLUMNS = f"uid, mid, post_time, {COUNT_COLUMNS}"
_REFRESHED_HISTORY = f"""
WITH {LATEST_REPORTS_CTE},
delivered AS (
    SELECT {_POST_COLUMNS} FROM labeled_posts UNION ALL SELECT {_POST_COLUMNS} FROM ({INGEST_LABELED_FILES}))
FROM delivered ANTI JOIN reports USING (uid, mid) UNION ALL SELECT {_POST_COLUMNS} FROM reports"""

REFRESH_PUBLISHED_FORECAST = f"""
SELECT now.uid, now.mid, old.model AS previous_model, {render_per_target("old.{t}_pred AS previous_{t}")},
       now.model, {render_per_target("now.{t}_pred")},
       [{render_per_target("old.{t}_pred")}] <> [{render_per_target("now.{t}_pred")}] AS is_changed
FROM ({_final_predictions(_REFRESHED_HISTORY, "FROM unlabeled_posts", "uid, mid")}) now
JOIN (SELECT DISTINCT * FROM ({FORECAST_RUN})) old
  ON now.uid IS NOT DISTINCT FROM old.uid AND now.mid IS NOT DISTINCT FROM old.mid"""

FORECAST_RUN_CAPPED = f"""
WITH history AS ({INGEST_LABELED_FILES} ORDER BY folder, file_name, line_no LIMIT 200000),
new_posts AS ({ACCEPTED_UNLABELED_LINES} ORDER BY file_name, line_no LIMIT 50000),
{holdout_ctes("history")}
SELECT {_FOLD_SIZES}, model AS selected_model, passed_posts, indicator_precision,
       math_sign_precision
FROM scores WHERE is_selected"""

VALIDATION_REPORT = f"""
WITH new_posts AS (FROM unlabeled_posts), {holdout_ctes()}
SELECT {_FOLD_SIZES}, '2015-07-01' AS validation_start, model AS selected_model,
       indicator_precision, passed_posts AS indicator_passed_posts,
       math_sign_precision, passed_posts AS math_sign_passed_posts,
       (SELECT indicator_precision FROM scores WHERE model = 'mean') AS mean_indicator,
       (SELECT math_sign_precision FROM scores WHERE model = 'mean') AS mean_math_sign,
       (SELECT indicator_precision FROM scores WHERE model = 'quantile') AS quantile_indicator,
       (SELECT math_sign_precision FROM scores WHERE model = 'quantile') AS quantile_math_sign
FROM scores WHERE is_selected"""
