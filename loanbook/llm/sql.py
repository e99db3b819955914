"""Brute-force DuckDB SQL reference implementations of some of the named queries."""

BENCHMARK_CONTAMINATION = r"""
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), windows AS (
    SELECT id AS item_id, least(len(words), 13) AS size,
           unnest([array_to_string(words[i:i + 12], ' ')
                   FOR i IN generate_series(1, greatest(len(words) - 12, 1))]) AS passage
    FROM texts WHERE is_item AND len(words) > 0
), stretches AS (
    SELECT id, size, unnest(generate_series(1, len(words) - size + 1)) AS start,
           unnest([array_to_string(words[i:i + size - 1], ' ')
                   FOR i IN generate_series(1, len(words) - size + 1)]) AS passage
    FROM (SELECT *, unnest((SELECT list(DISTINCT size) FROM windows)) AS size
          FROM texts WHERE NOT is_item)
), hits AS (
    SELECT id, count(DISTINCT place) AS n_hit,
           list_sort(list_distinct(list(item_id::VARCHAR))) AS items
    FROM (SELECT id, item_id, unnest(range(start, start + size)) AS place
          FROM stretches JOIN windows USING (size, passage))
    GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN hits USING (id)
WHERE NOT is_item
"""

REPEATED_PASSAGES = r"""
WITH words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place,
           unnest([array_to_string(words[i:i + 19], ' ')
                   FOR i IN generate_series(1, len(words) - 19)]) AS passage
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents)
), starts AS (
    SELECT *, passage IS NOT NULL
              AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1 AS repeated
    FROM words
), judged AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS gone
    FROM starts
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""

URL_VERDICTS = r"""
WITH rules (verdict, host, path) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'),
           ('allow', 'www.example.com', '/en/'), ('block', 'net', '/es/'), ('block', 'net', '/fr/')
), located AS (
    SELECT page_id, row_number() OVER () AS row_no,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, p.host, p.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM located p
LEFT JOIN rules r ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY length(r.host || r.path) DESC) = 1
"""
