"""DuckDB reference queries for cross-checking the corpus reports that can be expressed in SQL."""

COMMON_LINE_REMOVAL = r"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
lines AS (SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS nth FROM split),
keyed AS (
  SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
  FROM lines),
judged AS (
  SELECT *, key <> '' AND count(DISTINCT doc_id) OVER (PARTITION BY key) >= 10 AS dropped
  FROM keyed)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY nth) FILTER (NOT dropped), ''))
         AS kept_sha256
FROM judged GROUP BY doc_id
"""

REPEATED_PASSAGE_REMOVAL = """
WITH texts AS (SELECT doc_id, encode(coalesce(text, '')) AS data FROM documents),
places AS (
  SELECT doc_id, nth, data[nth:nth + 49] AS passage
  FROM (SELECT doc_id, data, unnest(range(1, octet_length(data) + 1)) AS nth FROM texts)),
matched AS (
  SELECT doc_id, nth, hex(passage[1:1]) AS byte,
         octet_length(passage) = 50 AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS copied
  FROM places),
covered AS (
  SELECT *, bool_or(copied) OVER (PARTITION BY doc_id ORDER BY nth ROWS 49 PRECEDING) AS removed
  FROM matched),
runs AS (
  SELECT *, removed AND NOT lag(removed, 1, false) OVER (PARTITION BY doc_id ORDER BY nth) AS opens
  FROM covered)
SELECT doc_id, count(nth) AS n_bytes, count(*) FILTER (removed) AS n_removed,
       count(*) FILTER (opens) AS n_spans,
       sha256(unhex(coalesce(string_agg(byte, '' ORDER BY nth) FILTER (NOT removed), '')))
         AS kept_sha256
FROM documents LEFT JOIN runs USING (doc_id) GROUP BY doc_id
"""
