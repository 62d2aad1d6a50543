-- Null lines and lines with control characters other than tab, vertical tab and form feed, each place once.
SELECT DISTINCT path, "offset", line
FROM (SELECT path, "offset", line FROM corpus_lines UNION ALL SELECT path, "offset", line FROM intake_lines)
WHERE line IS NULL OR regexp_matches(line, '[\x00-\x08\x0A\x0D-\x1F\x7F-\x{9F}]')
