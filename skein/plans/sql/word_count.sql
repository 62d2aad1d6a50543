-- Word frequencies, tokens split on space, tab, LF, CR and form feed.
SELECT word, count(*) AS n
FROM (SELECT unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM corpus_lines)
GROUP BY word
