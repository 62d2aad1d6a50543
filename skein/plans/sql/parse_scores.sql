-- Valid grade lines: name and a signed 32-bit score, split at runs of spaces.
SELECT path, "offset", t[1] AS name, CAST(t[2] AS INTEGER) AS score
FROM (SELECT path, "offset", regexp_extract_all(line, '[^ ]+') AS t FROM grade_lines)
WHERE len(t) >= 2 AND regexp_full_match(t[2], '[+-]?[0-9]+') AND TRY_CAST(t[2] AS INTEGER) IS NOT NULL
