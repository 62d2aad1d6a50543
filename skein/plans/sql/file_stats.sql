-- Lines, blank lines, tokens, distinct tokens and most tokens on a line, per path.
WITH l AS (
  SELECT path, CASE WHEN line IS NULL THEN 0 ELSE len(regexp_extract_all(line, '[^ \t\n\r\f]+')) END AS k FROM corpus_lines
),
d AS (
  SELECT path, count(DISTINCT w) AS dt
  FROM (SELECT path, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS w FROM corpus_lines) GROUP BY path
),
s AS (
  SELECT path, count(*) AS lines, CAST(sum(CASE WHEN k = 0 THEN 1 ELSE 0 END) AS BIGINT) AS blank_lines,
         CAST(sum(k) AS BIGINT) AS tokens, CAST(max(k) AS BIGINT) AS max_line_tokens
  FROM l GROUP BY path
)
SELECT s.path, lines, blank_lines, tokens, CAST(coalesce(d.dt, 0) AS BIGINT) AS distinct_tokens, max_line_tokens
FROM s LEFT JOIN d USING (path)
