-- Lines, distinct phones and download volume per access point.
WITH f AS (SELECT path, "offset", landed_at, string_split(line, chr(9)) AS f FROM flow_log),
e AS (
  SELECT path, "offset", landed_at, CAST(f[1] AS BIGINT) AS ms, f[2] AS phone, f[3] AS access_point, f[5] AS host, f[6] AS category,
         f[10] AS status, CAST(f[8] AS BIGINT) AS up_flow, CAST(f[9] AS BIGINT) AS down_flow FROM f
  WHERE len(f) >= 10
    AND regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
    AND regexp_full_match(f[8], '[+-]?[0-9]+') AND TRY_CAST(f[8] AS BIGINT) IS NOT NULL
    AND regexp_full_match(f[9], '[+-]?[0-9]+') AND TRY_CAST(f[9] AS BIGINT) IS NOT NULL
)
SELECT access_point, count(*) AS lines, count(DISTINCT phone) AS phones, CAST(sum(down_flow) AS BIGINT) AS down_flow
FROM e WHERE access_point <> '' GROUP BY access_point
