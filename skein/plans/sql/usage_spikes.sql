-- Days whose download exceeds ten times the mean of the phone's other days.
WITH f AS (SELECT path, "offset", landed_at, string_split(line, chr(9)) AS f FROM flow_log),
e AS (
  SELECT path, "offset", landed_at, CAST(f[1] AS BIGINT) AS ms, f[2] AS phone, f[3] AS access_point, f[5] AS host, f[6] AS category,
         f[10] AS status, CAST(f[8] AS BIGINT) AS up_flow, CAST(f[9] AS BIGINT) AS down_flow FROM f
  WHERE len(f) >= 10
    AND regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
    AND regexp_full_match(f[8], '[+-]?[0-9]+') AND TRY_CAST(f[8] AS BIGINT) IS NOT NULL
    AND regexp_full_match(f[9], '[+-]?[0-9]+') AND TRY_CAST(f[9] AS BIGINT) IS NOT NULL
),
d AS (SELECT phone, CAST(make_timestamp((ms // 86400000) * 86400000 * 1000) AS DATE) AS day, CAST(sum(down_flow) AS BIGINT) AS down_flow FROM e GROUP BY 1, 2),
s AS (SELECT *, count(*) OVER (PARTITION BY phone) AS days, sum(down_flow) OVER (PARTITION BY phone) AS total FROM d)
SELECT phone, day, down_flow, CAST((total - down_flow) AS DOUBLE) / (days - 1) AS others_mean FROM s
WHERE days >= 4 AND down_flow * (days - 1) > 10 * (total - down_flow)
