-- Places where the words of a phrase follow one another in one line, by a scan of all lines.
WITH p AS (
  SELECT phrase, string_split(phrase, ' ') AS words
  FROM (VALUES ('bevenbe kapoust'), ('bevenbe bevenbe'), ('beren nemi vimi háta')) v(phrase)
),
l AS (SELECT DISTINCT path, "offset", regexp_extract_all(line, '[^ ]+') AS t FROM corpus_lines WHERE line IS NOT NULL),
s AS (SELECT path, "offset", t, unnest(range(1, len(t) + 1)) AS idx FROM l)
SELECT phrase, path, "offset", CAST(idx AS INTEGER) AS idx FROM s, p WHERE t[idx:idx + len(words) - 1] = words
