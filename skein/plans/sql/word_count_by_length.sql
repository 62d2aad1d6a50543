-- Space-split word frequencies with the word's UTF-16 length modulo 3.
SELECT CAST((length(word) + length(regexp_replace(word, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) % 3 AS INTEGER) AS bucket,
       word, count(*) AS n
FROM (SELECT unnest(regexp_extract_all(line, '[^ ]+')) AS word FROM corpus_lines)
GROUP BY word
