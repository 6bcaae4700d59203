"""DuckDB SQL reference implementations that provide expected test results for some reports."""

EXACT_DUPLICATES_SQL = """
SELECT doc_id,
       max(doc_id) OVER copies AS keep_id,
       count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""

URL_VERDICTS_SQL = """
WITH site_rules(host, path, verdict) AS (
    VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'),
           ('example.org', '/en/1', 'block'), ('com', '/fr/', 'allow'), ('com', '/de/', 'block')
), urls AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT u.page_id, u.host, u.path, best.rule,
       coalesce(best.verdict, CASE
           WHEN regexp_matches(
               u.host, '(^|[.-])(ads|adult|bets|casino|pills|poker|porn|spam|xxx)[.-]')
             OR regexp_matches(u.path, '^/(cart|cgi-bin|wp-admin)/') THEN 'block'
           ELSE 'allow' END) AS verdict
FROM urls u
LEFT JOIN LATERAL (
    SELECT r.host || r.path AS rule, r.verdict
    FROM site_rules r
    WHERE ends_with('.' || u.host, '.' || r.host) AND starts_with(u.path, r.path)
    ORDER BY length(rule) DESC
    LIMIT 1
) best ON true
"""

CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT is_item, id,
           regexp_extract_all(
               translate(coalesce(text, ''),
                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), item_windows AS (
    SELECT id AS item_id, least(10, len(words)) AS n,
           unnest([array_to_string(words[i:i + 9], ' ')
                   FOR i IN range(1, greatest(1, len(words) - 9) + 1)]) AS phrase
    FROM texts WHERE is_item AND len(words) > 0
), doc_windows AS (
    SELECT id AS doc_id, unnest(range(1, len(words) - n + 2)) AS start,
           unnest([array_to_string(words[i:i + n - 1], ' ')
                   FOR i IN range(1, len(words) - n + 2)]) AS phrase
    FROM texts, (SELECT DISTINCT n FROM item_windows) WHERE NOT is_item
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM (SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + n)) AS word
          FROM doc_windows JOIN item_windows USING (phrase))
    GROUP BY doc_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
       hits.doc_id IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits ON doc_id = id
WHERE NOT is_item
"""
