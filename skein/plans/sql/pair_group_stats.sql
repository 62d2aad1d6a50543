-- Per k: pairs, distinct v, smallest and largest v.
WITH t AS (SELECT regexp_extract_all(line, '[^ \t\n\r\f]+') AS t FROM intpair_lines),
p AS (
  SELECT CAST(t[1] AS INTEGER) AS k, CAST(coalesce(t[2], '0') AS INTEGER) AS v FROM t
  WHERE len(t) >= 1 AND regexp_full_match(t[1], '[+-]?[0-9]+') AND TRY_CAST(t[1] AS INTEGER) IS NOT NULL
    AND (len(t) < 2 OR (regexp_full_match(t[2], '[+-]?[0-9]+') AND TRY_CAST(t[2] AS INTEGER) IS NOT NULL))
)
SELECT k, count(*) AS pairs, count(DISTINCT v) AS distinct_v, min(v) AS min_v, max(v) AS max_v FROM p GROUP BY k
