-- Word frequencies, tokens split on runs of spaces only.
SELECT word, count(*) AS n
FROM (SELECT unnest(regexp_extract_all(line, '[^ ]+')) AS word FROM corpus_lines)
GROUP BY word
