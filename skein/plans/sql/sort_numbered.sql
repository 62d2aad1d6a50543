-- Valid integers in ascending order, numbered from one.
SELECT row_number() OVER (ORDER BY value) AS pos, value
FROM (SELECT CAST(line AS INTEGER) AS value FROM number_lines
      WHERE regexp_full_match(line, '[+-]?[0-9]+') AND TRY_CAST(line AS INTEGER) IS NOT NULL)
