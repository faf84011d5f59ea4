"""DuckDB SQL equivalents of the queries in :mod:`ripplecast.plans.loading`."""

from ripplecast.functions.fields import MISSING_MARKERS
from ripplecast.plans.common_sql import COUNT_COLUMNS, LATEST_REPORTS_CTE, CUTOFF, TOTAL
from ripplecast.plans.features_sql import CALENDAR_PARTS


def _nullable_field(index: int) -> str:
    return f"if(fields[{index}] IN {tuple(MISSING_MARKERS)}, NULL, fields[{index}])"


def _count(index: int) -> str:
    return f"try_cast(regexp_extract(fields[{index}], '^[0-9]+$') AS INT)"


_POST_FIELDS = rf"""
    {_nullable_field(1)} AS uid, {_nullable_field(2)} AS mid,
    if(regexp_full_match(fields[3], '\d{{4}}-\d\d-\d\d \d\d:\d\d:\d\d|\d{{8}}')
           AND NOT starts_with(fields[3], '0000'),
       try_strptime(fields[3], ['%Y-%m-%d %H:%M:%S', '%Y%m%d']), NULL) AS post_time"""

_LABELED_FIELDS = f"""{_POST_FIELDS},
    {_count(4)} AS forward_count, {_count(5)} AS comment_count, {_count(6)} AS like_count,
    coalesce({_nullable_field(7)}, '') AS content,
    CASE WHEN line_text = '' THEN 'empty' WHEN len(fields) > 7 THEN 'long'
         WHEN {TOTAL} IS NULL THEN 'bad_count' WHEN post_time IS NULL THEN 'bad_time'
         ELSE 'good' END AS verdict"""

_VALIDATED_LINES = f"""(
    WITH cut AS (
        SELECT *, string_split(line_text, chr(9)) AS fields,
               CASE WHEN file_name = 'labeled.txt' THEN 1
                    WHEN starts_with(file_name, 'labeled.txt.part') THEN 2
                    WHEN starts_with(file_name, 'labeled.part') THEN 3 END AS preference
        FROM labeled_lines)
    SELECT folder, file_name, line_no, {_LABELED_FIELDS},
           coalesce(preference = min(preference) OVER (PARTITION BY folder), false) AS is_chosen
    FROM cut)"""

INGEST_LABELED_FILES = f"""
SELECT * EXCLUDE (verdict, is_chosen) FROM {_VALIDATED_LINES} WHERE is_chosen AND verdict = 'good'"""

ACCEPTED_UNLABELED_LINES = f"""
SELECT file_name, line_no, {_POST_FIELDS}, coalesce({_nullable_field(4)}, '') AS content
FROM (SELECT *, string_split(line_text, chr(9)) AS fields FROM unlabeled_lines)
WHERE len(fields) <= 4 AND post_time IS NOT NULL"""

INGEST_UNLABELED_FILES = f"SELECT *, {CALENDAR_PARTS} FROM ({ACCEPTED_UNLABELED_LINES})"

# Each token is a field plus its trailing delimiter; a line break delimiter ends the record.
INGEST_QUOTED_FILES = rf"""
WITH lists AS (
    SELECT file_name, regexp_extract_all(
        body || chr(10), '(?:"(?:[^"]|"")*"?)?[^\t\r\n]*(?:[\t\r\n]|$)') AS tokens
    FROM quoted_files),
tokens AS (
    SELECT file_name, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place FROM lists),
cut AS (
    SELECT *, regexp_replace(token, '[\t\r\n]$', '') AS raw,
           regexp_extract(raw, '(?s)^"((?:[^"]|"")*)"(.*)', ['inside', 'after']) AS quoted,
           count(*) FILTER (regexp_matches(token, '[\r\n]$')) OVER (
               PARTITION BY file_name ORDER BY place
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS record_no
    FROM tokens),
records AS (
    SELECT file_name, string_agg(raw, chr(9) ORDER BY place) AS line_text,
           list(if(starts_with(raw, '"'), replace(quoted.inside, '""', '"') || quoted.after, raw)
                ORDER BY place) AS fields
    FROM cut GROUP BY file_name, record_no
    HAVING NOT bool_or(regexp_full_match(token, '"(?:[^"]|"")*')))
SELECT * EXCLUDE (verdict) FROM (SELECT file_name, {_LABELED_FIELDS} FROM records)
WHERE verdict = 'good'"""

AUDIT_LABELED_FILES = f"""
SELECT folder, file_name, is_chosen, count(*) AS total_lines,
       count(*) FILTER (verdict = 'empty') AS empty_lines,
       count(*) FILTER (verdict = 'long') AS long_lines,
       count(*) FILTER (verdict = 'bad_count') AS bad_count_lines,
       count(*) FILTER (verdict = 'bad_time') AS bad_time_lines,
       count(*) FILTER (verdict = 'good') AS good_lines,
       min(post_time) FILTER (verdict = 'good') AS first_time,
       max(post_time) FILTER (verdict = 'good') AS last_time
FROM {_VALIDATED_LINES} GROUP BY ALL"""

HEAD_POSTS = f"""
SELECT folder, row_number() OVER (PARTITION BY folder ORDER BY file_name, line_no)::INT AS post_no,
       file_name, line_no, uid, mid, post_time
FROM ({INGEST_LABELED_FILES}) QUALIFY post_no <= 400"""

TIME_SPLIT = f"""
SELECT CASE WHEN post_time < {CUTOFF} THEN 'fit' WHEN post_time >= {CUTOFF} THEN 'validation'
            ELSE 'untimed' END AS fold,
       count(*) AS posts, count(DISTINCT uid) AS authors, min(post_time) AS first_time,
       max(post_time) AS last_time, sum({TOTAL})::BIGINT AS interactions
FROM labeled_posts GROUP BY fold"""

AUDIT_POST_KEYS = f"""
SELECT mid, count(like_count) AS labeled_rows, count(*) - count(like_count) AS unlabeled_rows,
       count(DISTINCT uid) AS authors, count(DISTINCT post_time) AS post_times,
       count(DISTINCT coalesce(content, '')) AS texts,
       count(DISTINCT ({COUNT_COLUMNS})) FILTER (like_count IS NOT NULL) AS triplets
FROM (FROM labeled_posts UNION ALL BY NAME FROM unlabeled_posts)
WHERE mid IS NOT NULL GROUP BY mid HAVING count(*) > 1"""

UPSERT_POST_HISTORY = f"""
WITH {LATEST_REPORTS_CTE}
SELECT *, NULL::BIGINT AS feed_id, 'kept' AS outcome
FROM labeled_posts ANTI JOIN reports USING (uid, mid)
UNION ALL
SELECT uid, mid, post_time, {COUNT_COLUMNS}, content, feed_id,
       if(EXISTS (FROM labeled_posts old WHERE old.uid = reports.uid AND old.mid = reports.mid),
          'updated', 'inserted')
FROM reports"""
