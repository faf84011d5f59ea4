"""Shared SQL fragments for the DuckDB queries. They favour readability over performance."""

from ripplecast.schema import TARGETS

CUTOFF = "TIMESTAMP '2015-07-01'"
TOTAL = "(forward_count::BIGINT + comment_count + like_count)"
WEIGHT = f"(least({TOTAL}, 100) + 1)"
SCALES = {"forward": "1.1::DOUBLE", "comment": "0.8::DOUBLE", "like": "1.0::DOUBLE"}


def render_per_target(template: str) -> str:
    """Render ``template`` per target, with its name as ``{t}`` and scale factor as ``{scale}``."""
    return ", ".join(
        template.replace("{t}", target).replace("{scale}", SCALES[target])
        for target in TARGETS
    )


def to_count(value: str) -> str:
    """Return SQL that rounds ``value`` to an int (half to even), treating null as 0."""
    return f"least(round_even(coalesce({value}, 0)::DOUBLE, 0), 2147483647)::INT"


def interpolated_quantile(values: str, level: str = "0.58::DOUBLE") -> str:
    """Return SQL for the linearly interpolated quantile of a sorted list."""
    rank = f"({level} * (len({values}) - 1))"
    lower, upper = (
        f"{values}[{round_fn}({rank})::BIGINT + 1]" for round_fn in ("floor", "ceil")
    )
    return f"({lower} + ({upper} - {lower}) * ({rank} - floor({rank})))"


def scaled_quantiles(level: str = "0.58::DOUBLE") -> str:
    """Return SQL for the three scaled quantile predictions from the ``SORTED_COUNTS`` lists."""
    base = to_count(interpolated_quantile("{t}_values", level))
    return render_per_target(to_count(base + " * {scale}") + " AS {t}_pred")


def recent_counts(history: str) -> str:
    """Return a subquery of each author's sorted counts over the last 30 days of ``history``."""
    return f"""(
        SELECT uid, count(*) AS recent_posts, {SORTED_COUNTS} FROM {history}
        WHERE uid IS NOT NULL
          AND post_time >= (SELECT max(post_time) FROM {history}) - INTERVAL 30 DAY
        GROUP BY uid)"""


def recent_predictions(history: str) -> str:
    """Return a subquery of each author's three predictions, based on :func:`recent_counts`."""
    return f"(SELECT uid, {scaled_quantiles()} FROM {recent_counts(history)})"


def precision(deviation_fn: str = "abs") -> str:
    """Return SQL for a post's precision. Pass an empty ``deviation_fn`` for signed deviations."""
    forward, comment, like = (
        f"{deviation_fn}(({name}_pred::DOUBLE - {name}_count) / ({name}_count::DOUBLE + 5))"
        for name in TARGETS
    )
    return f"(1 - 0.5::DOUBLE * {forward} - 0.25::DOUBLE * {comment} - 0.25::DOUBLE * {like})"


def holdout_ctes(labeled: str = "labeled_posts") -> str:
    """Return CTEs for both folds and both candidate models' validation predictions and scores."""
    return f"""
    fit AS (FROM {labeled} WHERE post_time < {CUTOFF}),
    validation AS (FROM {labeled} WHERE post_time >= {CUTOFF}),
    means AS (SELECT uid, {MEANS} FROM fit GROUP BY uid),
    recent AS {recent_counts("fit")},
    predicted AS (
        SELECT 'mean' AS model, uid, {COUNT_COLUMNS}, {ROUNDED_MEANS}
        FROM validation LEFT JOIN means USING (uid)
        UNION ALL
        SELECT 'quantile', uid, {COUNT_COLUMNS}, {PREDICTIONS_OR_ZERO}
        FROM validation LEFT JOIN {recent_predictions("fit")} USING (uid)),
    scores AS (
        SELECT model, {POST_TALLIES}, {INDICATOR_PRECISION}, {MATH_SIGN_PRECISION},
               row_number() OVER (ORDER BY indicator_precision DESC, model DESC) = 1 AS is_selected
        FROM predicted GROUP BY model)"""


def grams(posts: str) -> str:
    """Return a subquery with one row per n-gram occurrence. ``posts`` must have a ``row_id``."""
    return rf"""(
        WITH texts AS (
            SELECT row_id, regexp_extract_all(
                regexp_replace(content, '[\t-\r\x1c-\x1f\x85\p{{Z}}]{{2,}}', ' ', 'g'), '(?s).'
            ) AS points FROM {posts}),
        points AS (
            SELECT row_id, unnest(points) AS point, generate_subscripts(points, 1) AS place
            FROM texts),
        runs AS (
            SELECT row_id, point || lead(point) OVER text AS pair,
                   point || lead(point) OVER text || lead(point, 2) OVER text AS triple
            FROM points WINDOW text AS (PARTITION BY row_id ORDER BY place))
        FROM (SELECT row_id, unnest([pair, triple]) AS gram FROM runs) WHERE gram IS NOT NULL)"""


def with_row_id(posts: str) -> str:
    """Return a materialized CTE body that adds a ``row_id`` to ``posts``."""
    return f"MATERIALIZED (SELECT row_number() OVER () AS row_id, * FROM {posts})"


COUNT_COLUMNS = render_per_target("{t}_count")
PREDICTION_COLUMNS = render_per_target("{t}_pred")
PREDICTIONS_OR_ZERO = render_per_target("coalesce({t}_pred, 0) AS {t}_pred")
SORTED_COUNTS = render_per_target("list_sort(list({t}_count)) AS {t}_values")
MEANS = render_per_target("(sum({t}_count)::DOUBLE / count(*))::FLOAT AS {t}_mean")
ROUNDED_MEANS = render_per_target(to_count("{t}_mean") + " AS {t}_pred")

PASSES = f"({precision()} > 0.8::DOUBLE)"
PASSED_POSTS = f"count(*) FILTER ({PASSES}) AS passed_posts"
POST_TALLIES = f"count(*) AS total_posts, {PASSED_POSTS}"
TOTAL_WEIGHT = f"sum({WEIGHT})::BIGINT"
PASSED_WEIGHT = f"sum({WEIGHT} * {PASSES}::INT)::BIGINT"
INDICATOR_PRECISION = f"{PASSED_WEIGHT} / {TOTAL_WEIGHT} AS indicator_precision"
MATH_SIGN_PRECISION = f"sum({WEIGHT} * sign({precision()} - 0.8::DOUBLE)) / {TOTAL_WEIGHT} AS math_sign_precision"

PROFILE_AGGREGATES = f"""
    count(*) AS uid_post_count,
    {render_per_target("avg({t}_count) AS uid_{t}_mean")}, avg({TOTAL}) AS uid_total_mean,
    {render_per_target("median({t}_count) AS uid_{t}_median")}, median({TOTAL}) AS uid_total_median,
    {render_per_target("max({t}_count) AS uid_{t}_max")}, avg(({TOTAL} > 0)::INT) AS uid_nonzero_rate"""

MATCHED_CTES = f"""
    labeled AS {with_row_id("labeled_posts")},
    forecasts AS (
        SELECT DISTINCT forecaster, uid, mid, {PREDICTION_COLUMNS} FROM outside_forecasts),
    matched AS (FROM labeled JOIN forecasts USING (uid, mid))"""

LATEST_REPORTS_CTE = """
    reports AS (
        FROM post_feed WHERE uid IS NOT NULL AND mid IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY uid, mid ORDER BY counted_at DESC, feed_id DESC) = 1)"""

RESIDUALS = f"""(
    SELECT *, {TOTAL} AS total,
           ln(1 + total) - avg(ln(1 + total)) OVER (PARTITION BY uid) AS residual
    FROM labeled_posts WHERE uid IS NOT NULL)"""
