"""Brute-force DuckDB SQL reference implementations of three of the ``queries``."""

EXACT_DUPLICATES_SQL = r"""
WITH digests AS (
    SELECT doc_id, length(coalesce(text, '')) AS n_chars,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
    FROM documents)
SELECT doc_id,
       first_value(doc_id) OVER (PARTITION BY text_sha256 ORDER BY n_chars DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY text_sha256) AS group_size,
       doc_id = keep_id AS kept,
       text_sha256
FROM digests
"""

_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

NEAR_DUPLICATES_SQL = rf"""
WITH RECURSIVE
split AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS w FROM documents),
sets AS (
    SELECT doc_id,
           list_distinct([array_to_string(w[i:i + 4], ' ')
                          FOR i IN generate_series(1, greatest(len(w) - 4, least(len(w), 1)))]) AS s
    FROM split),
shingles AS (SELECT doc_id, len(s) AS size, unnest(s) AS shingle FROM sets),
links AS (
    SELECT a.doc_id AS source, b.doc_id AS target
    FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))),
reachable(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, target FROM reachable JOIN links ON other = source)
SELECT doc_id, len(s) AS n_shingles, component_id, doc_id = component_id AS kept
FROM sets
JOIN (SELECT doc_id, min(other) AS component_id FROM reachable GROUP BY doc_id) USING (doc_id)
"""

_NORMALISED_WORDS_SQL = (
    rf"regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_OVERLAP_SQL = f"""
WITH
items AS (SELECT item_id::VARCHAR AS item, {_NORMALISED_WORDS_SQL} AS w, least(len(w), 10) AS width
          FROM benchmark),
windows AS (
    SELECT item, unnest([array_to_string(w[i:i + width - 1], ' ')
                         FOR i IN generate_series(1, len(w) - width + 1)]) AS words
    FROM items WHERE width > 0),
split AS (SELECT doc_id, {_NORMALISED_WORDS_SQL} AS w FROM documents),
passages AS (
    SELECT doc_id, width, unnest(generate_series(1, len(w) - width + 1)) AS start,
           unnest([array_to_string(w[i:i + width - 1], ' ')
                   FOR i IN generate_series(1, len(w) - width + 1)]) AS words
    FROM split, (SELECT DISTINCT width FROM items WHERE width > 0)),
hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item)) AS found
    FROM (SELECT doc_id, item, unnest(range(start, start + width)) AS place
          FROM passages JOIN windows USING (words))
    GROUP BY doc_id)
SELECT doc_id, len(w) AS n_words, coalesce(hits.n_hit, 0) AS n_hit,
       coalesce(len(found), 0) AS n_items,
       sha256(coalesce(array_to_string(found, ','), '')) AS items_sha256,
       found IS NOT NULL AS contaminated
FROM split LEFT JOIN hits USING (doc_id)
"""
