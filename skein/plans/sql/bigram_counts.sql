-- Adjacent white-space token pairs within one line.
WITH t AS (SELECT regexp_extract_all(line, '[^ \t\n\r\f]+') AS t FROM corpus_lines),
p AS (SELECT t, unnest(range(1, len(t))) AS i FROM t WHERE len(t) >= 2)
SELECT t[i] AS first, t[i + 1] AS second, count(*) AS n FROM p GROUP BY ALL
