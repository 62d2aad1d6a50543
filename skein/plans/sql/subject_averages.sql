-- Students, grades and truncated mean per subject (file base name without .txt).
WITH s AS (
  SELECT regexp_replace(regexp_extract(path, '[^/]*$'), '\.txt$', '') AS subject, t[1] AS name, CAST(t[2] AS INTEGER) AS score
  FROM (SELECT path, regexp_extract_all(line, '[^ ]+') AS t FROM grade_lines)
  WHERE len(t) >= 2 AND regexp_full_match(t[2], '[+-]?[0-9]+') AND TRY_CAST(t[2] AS INTEGER) IS NOT NULL
)
SELECT subject, count(DISTINCT name) AS students, count(*) AS grades,
       CAST(CAST(sum(score) AS BIGINT) // count(*) AS INTEGER) AS avg_score
FROM s GROUP BY subject
