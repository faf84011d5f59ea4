"""DuckDB SQL equivalents of the queries in :mod:`ripplecast.plans.text`."""

from ripplecast.plans.common_sql import RESIDUALS, grams, with_row_id

MD5_FEATURE_INDEX = "30 + ('0x' || substr(md5(gram), 1, 4))::BIGINT"

CHAR_NGRAM_COUNTS = f"""
WITH posts AS {with_row_id("labeled_posts")}
SELECT gram, length(gram)::INT AS gram_length, count(*) AS occurrences,
       count(DISTINCT row_id) AS posts
FROM {grams("posts")} GROUP BY gram"""

NGRAM_ENGAGEMENT_LIFT = f"""
WITH posts AS {with_row_id(RESIDUALS)}
SELECT gram, count(*) AS posts, count(DISTINCT uid) AS authors, exp(avg(residual)) AS lift
FROM (SELECT DISTINCT * FROM {grams("posts")}) JOIN posts USING (row_id)
GROUP BY gram HAVING count(*) >= 20"""

EXPLAIN_MODEL_BUCKETS = f"""
SELECT target_name, feature_index, weight, count(gram) AS distinct_grams,
       coalesce(sum(counted.occurrences), 0)::BIGINT AS occurrences,
       first(gram ORDER BY counted.occurrences DESC, gram) AS top_gram,
       coalesce(max(counted.occurrences), 0) AS top_occurrences
FROM model_weights
LEFT JOIN (SELECT *, {MD5_FEATURE_INDEX} AS feature_index FROM ({CHAR_NGRAM_COUNTS})) counted
    USING (feature_index)
WHERE feature_index >= 30 GROUP BY ALL"""
