-- Truncated mean score per name.
WITH s AS (
  SELECT t[1] AS name, CAST(t[2] AS INTEGER) AS score
  FROM (SELECT regexp_extract_all(line, '[^ ]+') AS t FROM grade_lines)
  WHERE len(t) >= 2 AND regexp_full_match(t[2], '[+-]?[0-9]+') AND TRY_CAST(t[2] AS INTEGER) IS NOT NULL
)
SELECT name, CAST(CAST(sum(score) AS BIGINT) // count(*) AS INTEGER) AS avg_score FROM s GROUP BY name
