-- A separator line before each group of k, then k TAB v per pair.
WITH t AS (SELECT regexp_extract_all(line, '[^ \t\n\r\f]+') AS t FROM intpair_lines),
p AS (
  SELECT CAST(t[1] AS INTEGER) AS k, CAST(coalesce(t[2], '0') AS INTEGER) AS v FROM t
  WHERE len(t) >= 1 AND regexp_full_match(t[1], '[+-]?[0-9]+') AND TRY_CAST(t[1] AS INTEGER) IS NOT NULL
    AND (len(t) < 2 OR (regexp_full_match(t[2], '[+-]?[0-9]+') AND TRY_CAST(t[2] AS INTEGER) IS NOT NULL))
),
r AS (
  SELECT DISTINCT k, 0 AS tag, 0 AS v, '-------' AS line FROM p
  UNION ALL
  SELECT k, 1 AS tag, v, CAST(k AS VARCHAR) || chr(9) || CAST(v AS VARCHAR) AS line FROM p
)
SELECT row_number() OVER (ORDER BY k, tag, v) AS pos, line FROM r
