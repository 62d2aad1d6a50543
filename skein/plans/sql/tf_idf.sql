-- n / tokens(file) * ln(files / files holding the word).
WITH c AS (
  SELECT word, file, count(*) AS n
  FROM (SELECT regexp_extract(path, '[^/]*$') AS file, unnest(regexp_extract_all(line, '[^ ]+')) AS word FROM corpus_lines)
  GROUP BY word, file
),
fl AS (SELECT file, sum(n) AS len FROM c GROUP BY file),
df AS (SELECT word, count(*) AS df FROM c GROUP BY word),
nf AS (SELECT count(*) AS f FROM fl)
SELECT c.word, c.file, c.n, c.n / fl.len * ln(nf.f / df.df) AS tf_idf
FROM c JOIN fl USING (file) JOIN df USING (word) CROSS JOIN nf
