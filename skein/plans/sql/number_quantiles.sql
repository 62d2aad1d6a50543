-- Count, minimum, nearest-rank quartiles and maximum of the valid integers.
WITH v AS (
  SELECT CAST(line AS INTEGER) AS value FROM number_lines
  WHERE regexp_full_match(line, '[+-]?[0-9]+') AND TRY_CAST(line AS INTEGER) IS NOT NULL
),
r AS (SELECT value, row_number() OVER (ORDER BY value) AS rn, count(*) OVER () AS n FROM v)
SELECT max(n) AS count_values, min(value) AS min_value,
       max(CASE WHEN rn = (n * 25 + 99) // 100 THEN value END) AS p25,
       max(CASE WHEN rn = (n * 50 + 99) // 100 THEN value END) AS p50,
       max(CASE WHEN rn = (n * 75 + 99) // 100 THEN value END) AS p75,
       max(value) AS max_value
FROM r
