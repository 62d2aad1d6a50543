-- Valid integer lines: optional sign and ASCII digits, within 32 bits.
SELECT path, "offset", CAST(line AS INTEGER) AS value FROM number_lines
WHERE regexp_full_match(line, '[+-]?[0-9]+') AND TRY_CAST(line AS INTEGER) IS NOT NULL
