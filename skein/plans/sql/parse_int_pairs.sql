-- Valid integer pairs; blank lines skipped, a missing v read as 0.
WITH t AS (SELECT path, "offset", regexp_extract_all(line, '[^ \t\n\r\f]+') AS t FROM intpair_lines)
SELECT path, "offset", CAST(t[1] AS INTEGER) AS k, CAST(coalesce(t[2], '0') AS INTEGER) AS v FROM t
WHERE len(t) >= 1
  AND regexp_full_match(t[1], '[+-]?[0-9]+') AND TRY_CAST(t[1] AS INTEGER) IS NOT NULL
  AND (len(t) < 2 OR (regexp_full_match(t[2], '[+-]?[0-9]+') AND TRY_CAST(t[2] AS INTEGER) IS NOT NULL))
