-- Non-blank pair lines whose k, or present v, is not a signed 32-bit decimal.
WITH t AS (SELECT path, "offset", line, regexp_extract_all(line, '[^ \t\n\r\f]+') AS t FROM intpair_lines)
SELECT path, "offset", line FROM t
WHERE len(t) >= 1 AND NOT (
  regexp_full_match(t[1], '[+-]?[0-9]+') AND TRY_CAST(t[1] AS INTEGER) IS NOT NULL
  AND (len(t) < 2 OR (regexp_full_match(t[2], '[+-]?[0-9]+') AND TRY_CAST(t[2] AS INTEGER) IS NOT NULL)))
