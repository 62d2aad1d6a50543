-- Files holding both search terms, with their hits.
WITH c AS (
  SELECT word, file, count(*) AS n
  FROM (SELECT regexp_extract(path, '[^/]*$') AS file, unnest(regexp_extract_all(line, '[^ ]+')) AS word FROM corpus_lines)
  GROUP BY word, file
)
SELECT file, CAST(sum(n) AS BIGINT) AS hits FROM c WHERE word IN ('qimois', 'mikapo') GROUP BY file HAVING count(*) = 2
