-- Valid integers in buckets of width one thousand.
SELECT CAST(floor(value / 1000.0) AS BIGINT) AS bucket, count(*) AS n, min(value) AS min_value, max(value) AS max_value
FROM (SELECT CAST(line AS INTEGER) AS value FROM number_lines
      WHERE regexp_full_match(line, '[+-]?[0-9]+') AND TRY_CAST(line AS INTEGER) IS NOT NULL)
GROUP BY 1
