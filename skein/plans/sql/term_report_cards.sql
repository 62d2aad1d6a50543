-- Means per term and student, by subject and overall, truncated toward zero, with the place by overall mean.
WITH s AS (
  SELECT string_split(path, '/')[-2] AS term, regexp_replace(string_split(path, '/')[-1], '\.txt$', '') AS subject,
         t[1] AS name, CAST(t[2] AS INTEGER) AS score
  FROM (SELECT path, regexp_extract_all(line, '[^ ]+') AS t FROM grade_lines)
  WHERE len(t) >= 2 AND regexp_full_match(t[2], '[+-]?[0-9]+') AND TRY_CAST(t[2] AS INTEGER) IS NOT NULL
),
p AS (SELECT term, name, subject, CAST(sum(score) AS BIGINT) AS s, count(*) AS c FROM s GROUP BY 1, 2, 3),
c AS (
  SELECT term, name, list((subject, CAST(s // c AS INTEGER)) ORDER BY subject) AS subjects, CAST(CAST(sum(s) AS BIGINT) // CAST(sum(c) AS BIGINT) AS INTEGER) AS avg_score
  FROM p GROUP BY 1, 2
)
SELECT term, name, subjects, avg_score, rank() OVER (PARTITION BY term ORDER BY avg_score DESC) AS place FROM c
