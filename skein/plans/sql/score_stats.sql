-- Grade count, lowest, highest and exact mean per name.
WITH s AS (
  SELECT t[1] AS name, CAST(t[2] AS INTEGER) AS score
  FROM (SELECT regexp_extract_all(line, '[^ ]+') AS t FROM grade_lines)
  WHERE len(t) >= 2 AND regexp_full_match(t[2], '[+-]?[0-9]+') AND TRY_CAST(t[2] AS INTEGER) IS NOT NULL
)
SELECT name, count(*) AS grades, min(score) AS min_score, max(score) AS max_score, avg(score) AS mean_score FROM s GROUP BY name
