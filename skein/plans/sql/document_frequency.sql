-- Files holding each word and its total count.
WITH c AS (
  SELECT word, file, count(*) AS n
  FROM (SELECT regexp_extract(path, '[^/]*$') AS file, unnest(regexp_extract_all(line, '[^ ]+')) AS word FROM corpus_lines)
  GROUP BY word, file
)
SELECT word, count(*) AS files, CAST(sum(n) AS BIGINT) AS n FROM c GROUP BY word
