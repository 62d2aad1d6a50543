-- One row per space-split token occurrence with its place in the line.
SELECT path, "offset", CAST(unnest(generate_series(1, len(t))) AS INTEGER) AS idx, unnest(t) AS word
FROM (SELECT path, "offset", regexp_extract_all(line, '[^ ]+') AS t FROM corpus_lines WHERE line IS NOT NULL)
