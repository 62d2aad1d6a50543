-- Distinct words and occurrences per UTF-16 length of space-split tokens.
WITH c AS (
  SELECT word, count(*) AS n
  FROM (SELECT unnest(regexp_extract_all(line, '[^ ]+')) AS word FROM corpus_lines)
  GROUP BY word
)
SELECT CAST(length(word) + length(regexp_replace(word, '[^\x{10000}-\x{10FFFF}]', '', 'g')) AS INTEGER) AS length,
       count(*) AS words, CAST(sum(n) AS BIGINT) AS tokens
FROM c GROUP BY 1
