-- For each word, file:n; postings in file-name order.
WITH c AS (
  SELECT word, file, count(*) AS n
  FROM (SELECT regexp_extract(path, '[^/]*$') AS file, unnest(regexp_extract_all(line, '[^ ]+')) AS word FROM corpus_lines)
  GROUP BY word, file
)
SELECT word, string_agg(file || ':' || CAST(n AS VARCHAR) || ';', '' ORDER BY file) AS postings FROM c GROUP BY word
