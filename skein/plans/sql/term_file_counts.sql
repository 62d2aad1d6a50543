-- Occurrences of each space-split token in each file (base name of path).
SELECT word, file, count(*) AS n
FROM (SELECT regexp_extract(path, '[^/]*$') AS file, unnest(regexp_extract_all(line, '[^ ]+')) AS word FROM corpus_lines)
GROUP BY word, file
