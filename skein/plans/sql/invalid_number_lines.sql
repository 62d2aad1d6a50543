-- Integer lines that are not a signed 32-bit decimal.
SELECT path, "offset", line FROM number_lines
WHERE NOT coalesce(regexp_full_match(line, '[+-]?[0-9]+') AND TRY_CAST(line AS INTEGER) IS NOT NULL, false)
