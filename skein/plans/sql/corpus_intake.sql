-- Distinct lines of each delivered file, how many of them are rejected, and words that the corpus lacks.
WITH l AS (
  SELECT path, "offset", any_value(line) AS line,
         bool_or(line IS NULL OR regexp_matches(line, '[\x00-\x08\x0A\x0D-\x1F\x7F-\x{9F}]')) AS bad
  FROM intake_lines GROUP BY 1, 2
),
w AS (SELECT DISTINCT path, unnest(regexp_extract_all(line, '[^ ]+')) AS word FROM l WHERE NOT bad),
n AS (
  SELECT path, count(*) AS new_words FROM w
  WHERE word NOT IN (SELECT unnest(regexp_extract_all(line, '[^ ]+')) FROM corpus_lines WHERE line IS NOT NULL) GROUP BY 1
)
SELECT path, count(*) AS lines, CAST(count(*) FILTER (WHERE bad) AS BIGINT) AS rejected, CAST(coalesce(any_value(new_words), 0) AS BIGINT) AS new_words
FROM l LEFT JOIN n USING (path) GROUP BY path
