-- Phones by first day of activity, and how many are active again on each later day.
WITH f AS (SELECT path, "offset", landed_at, string_split(line, chr(9)) AS f FROM flow_log),
e AS (
  SELECT path, "offset", landed_at, CAST(f[1] AS BIGINT) AS ms, f[2] AS phone, f[3] AS access_point, f[5] AS host, f[6] AS category,
         f[10] AS status, CAST(f[8] AS BIGINT) AS up_flow, CAST(f[9] AS BIGINT) AS down_flow FROM f
  WHERE len(f) >= 10
    AND regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
    AND regexp_full_match(f[8], '[+-]?[0-9]+') AND TRY_CAST(f[8] AS BIGINT) IS NOT NULL
    AND regexp_full_match(f[9], '[+-]?[0-9]+') AND TRY_CAST(f[9] AS BIGINT) IS NOT NULL
),
d AS (SELECT DISTINCT phone, CAST(make_timestamp(ms * 1000) AS DATE) AS day FROM e),
f1 AS (SELECT phone, min(day) AS first_day FROM d GROUP BY phone),
n AS (SELECT first_day, count(*) AS everyone FROM f1 GROUP BY 1)
SELECT first_day, CAST(day - first_day AS INTEGER) AS days_later, count(*) AS phones, count(*) / any_value(everyone) AS share
FROM d JOIN f1 USING (phone) JOIN n USING (first_day) GROUP BY 1, 2
