-- Grade lines that fail, with the reason.
SELECT path, "offset",
       CASE WHEN len(t) < 2 THEN 'too_few_tokens' ELSE 'bad_score' END AS reason, line
FROM (SELECT path, "offset", line, regexp_extract_all(line, '[^ ]+') AS t FROM grade_lines)
WHERE len(t) < 2 OR NOT (regexp_full_match(t[2], '[+-]?[0-9]+') AND TRY_CAST(t[2] AS INTEGER) IS NOT NULL)
