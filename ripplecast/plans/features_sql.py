"""DuckDB SQL equivalents of the queries in :mod:`ripplecast.plans.features`."""

from ripplecast.plans.common_sql import (
    CUTOFF,
    PROFILE_AGGREGATES,
    RESIDUALS,
    TOTAL,
    WEIGHT,
    render_per_target,
)
from ripplecast.schema import NUMERIC_FEATURES

# One regular expression per text signal.
_PATTERNS = {
    "digit": r"\p{Nd}",
    "url": r"https?://|t\.cn/",
    "mention": "@",
    "hashtag": "#",
    "bracket_emoji": r"\[[^\]]+\]",
    "exclam": "[!！]",
    "question": "[?？]",
    "stock_tag": r"s[zh]\p{Nd}+|股票|理财|红包",
}
_FEATURE_NAMES = ", ".join(f'"{name}"' for name in NUMERIC_FEATURES)
_IMPUTED_FEATURES = ", ".join(
    f'coalesce("{name}", 0)::FLOAT AS "{name}"' for name in NUMERIC_FEATURES
)
_SIGNAL_COUNTS = ", ".join(
    f"len(regexp_extract_all(coalesce(content, ''), '{pattern}'))::INT AS {signal}_count"
    for signal, pattern in _PATTERNS.items()
)
_SIGNAL_ROWS = ", ".join(
    f"('{signal}', '{pattern}')" for signal, pattern in _PATTERNS.items()
)

CALENDAR_PARTS = """
    post_time::DATE AS post_date, hour(post_time)::TINYINT AS hour, day(post_time)::TINYINT AS day,
    month(post_time)::TINYINT AS month, (isodow(post_time) - 1)::TINYINT AS dayofweek,
    (isodow(post_time) >= 6)::TINYINT AS is_weekend"""

_POST_FEATURE_EXPRS = f"""{CALENDAR_PARTS},
    length(coalesce(content, ''))::INT AS content_len, {_SIGNAL_COUNTS},
    (url_count > 0)::INT AS contains_url, (mention_count > 0)::INT AS contains_mention,
    (hashtag_count > 0)::INT AS contains_hashtag"""

POSTS_WITH_FEATURES = f"""(
    WITH posts AS (
        SELECT if(post_time < {CUTOFF}, 'fit', 'validation') AS fold, *
        FROM labeled_posts WHERE post_time IS NOT NULL
        UNION ALL BY NAME SELECT 'unlabeled' AS fold, * FROM unlabeled_posts),
    profiles AS (SELECT uid, {PROFILE_AGGREGATES} FROM posts WHERE fold = 'fit' GROUP BY uid)
    SELECT fold, uid, mid, post_time, content, {render_per_target("{t}_count")}, {_IMPUTED_FEATURES}
    FROM (SELECT *, {_POST_FEATURE_EXPRS} FROM posts) LEFT JOIN profiles USING (uid))"""

_FEATURE_VALUES = f"""(
    SELECT * REPLACE (value::DOUBLE AS value)
    FROM {POSTS_WITH_FEATURES} UNPIVOT (value FOR feature IN ({_FEATURE_NAMES})))"""

POST_FEATURES = f"SELECT uid, mid, post_time, {_POST_FEATURE_EXPRS} FROM labeled_posts"

FEATURE_TABLE = (
    f"SELECT fold, uid, mid, post_time, {_FEATURE_NAMES} FROM {POSTS_WITH_FEATURES}"
)

TRAINING_TARGETS = f"""
SELECT uid, mid, {TOTAL} AS total_interactions, {WEIGHT}::FLOAT AS sample_weight,
       {render_per_target("ln({t}_count::DOUBLE + 1) AS {t}_label")}
FROM labeled_posts WHERE post_time < {CUTOFF}"""

FEATURE_DRIFT = f"""
WITH described AS (
    SELECT fold, feature, count(*) AS posts, avg(value) AS mean_value,
           if(min(value) = max(value), 0, stddev_pop(value)) AS std_value,
           min(value) AS min_value, max(value) AS max_value, avg((value = 0)::INT) AS zero_share
    FROM {_FEATURE_VALUES} GROUP BY ALL)
SELECT own.*, (own.mean_value - fit.mean_value) / nullif(fit.std_value, 0) AS shift
FROM described own LEFT JOIN described fit ON fit.feature = own.feature AND fit.fold = 'fit'"""

FEATURE_TARGET_CORRELATIONS = f"""
SELECT fold, feature, target_name, count(*) AS posts,
       if(min(value) < max(value) AND min(actual) < max(actual),
          corr(value, ln(actual::DOUBLE + 1)), NULL) AS correlation
FROM {_FEATURE_VALUES} UNPIVOT (actual FOR target_name IN ({render_per_target('{t}_count AS "{t}"')}))
GROUP BY ALL"""

ENGAGEMENT_BY_CALENDAR = f"""
SELECT coalesce(weekday_no, -1)::INT AS dayofweek, coalesce(hour_no, -1)::INT AS hour,
       count(*) AS posts, count(DISTINCT uid) AS authors, {render_per_target("avg({t}_count) AS {t}_mean")},
       median({TOTAL}) AS total_median, avg(({TOTAL} > 0)::INT) AS nonzero_rate
FROM (SELECT *, isodow(post_time) - 1 AS weekday_no, hour(post_time) AS hour_no FROM labeled_posts)
WHERE post_time IS NOT NULL GROUP BY CUBE (weekday_no, hour_no) HAVING count(*) > 0"""

ENGAGEMENT_BY_TEXT_SIGNAL = f"""
SELECT signal_name, regexp_matches(coalesce(content, ''), pattern) AS is_present, count(*) AS posts,
       avg(total) AS total_mean, avg((total > 0)::INT) AS nonzero_rate, exp(avg(residual)) AS lift
FROM {RESIDUALS}, (VALUES {_SIGNAL_ROWS}) signals (signal_name, pattern) GROUP BY ALL"""
