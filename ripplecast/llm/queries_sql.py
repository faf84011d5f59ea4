"""Plain DuckDB SQL for what it can state of the corpus queries. The tests compare the two."""

_WORDS = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x20\x09-\x0D]+')"""

NEAR_DUPLICATE_CLASSES = f"""
WITH RECURSIVE
sets AS MATERIALIZED (
    SELECT row_number() OVER () AS node, doc_id,
           list_distinct([array_to_string(words[i:i + 4], ' ')
                          FOR i IN generate_series(1, greatest(len(words) - 4, sign(len(words))))])
               AS shingles
    FROM (SELECT doc_id, {_WORDS} AS words FROM documents)),
postings AS (SELECT node, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS MATERIALIZED (
    SELECT a.node, b.node AS partner
    FROM postings a JOIN postings b ON a.shingle = b.shingle AND a.node <> b.node
    GROUP BY a.node, b.node, a.size, b.size
    HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))),
reached(node, doc_id) AS (
    SELECT node, doc_id FROM sets
    UNION
    SELECT partner, doc_id FROM reached JOIN links USING (node))
SELECT doc_id, len(shingles) AS n_shingles,
       (SELECT min(doc_id) FROM reached WHERE reached.node = sets.node) AS component_id,
       (SELECT count(*) FROM links WHERE links.node = sets.node) AS n_links
FROM sets
"""

# Every column of the language model's scores but the model's own.
WORD_FREQUENCY_SCORES = f"""
WITH RECURSIVE
numbered AS MATERIALIZED (SELECT row_number() OVER () AS node, * FROM documents),
crc(node, bytes, bit, value) AS (
    SELECT node, doc_id::VARCHAR, 0, 4294967295 FROM numbered
    UNION ALL
    SELECT node, bytes, bit + 1,
           xor(value >> 1, 3988292384 * (xor(value, ascii(bytes[bit // 8 + 1]) >> bit % 8) & 1))
    FROM crc WHERE bit < 8 * length(bytes)),
tokens AS (
    SELECT node, doc_id, coalesce(xor(value, 4294967295) % 5 = 1, false) AS held_out,
           unnest(list_append({_WORDS}, ' ')) AS token
    FROM numbered LEFT JOIN (FROM crc WHERE bit = 8 * length(bytes)) USING (node)),
counts AS (SELECT token, count(*) FILTER (NOT held_out) AS c FROM tokens GROUP BY token),
totals AS (SELECT sum(c)::BIGINT AS n, count(*) FILTER (c > 0) AS v FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(*) FILTER (c > 0) AS n_known,
       n AS train_tokens, sum(log10((c + 0.5::DOUBLE) / (n + 0.5::DOUBLE * (v + 1)))) AS base_score
FROM tokens JOIN counts USING (token), totals
GROUP BY node, doc_id, held_out, n
"""
