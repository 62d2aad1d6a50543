-- Distinct valid integers with their dense rank and copies.
SELECT value, row_number() OVER (ORDER BY value) AS rank, copies
FROM (SELECT CAST(line AS INTEGER) AS value, count(*) AS copies FROM number_lines
      WHERE regexp_full_match(line, '[+-]?[0-9]+') AND TRY_CAST(line AS INTEGER) IS NOT NULL GROUP BY 1)
