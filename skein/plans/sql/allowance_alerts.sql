-- When the volumes of a phone's distinct lines of a day reach 5,000,000 bytes.
WITH f AS (SELECT path, "offset", landed_at, string_split(line, chr(9)) AS f FROM (SELECT DISTINCT line, 0 AS path, 0 AS "offset", 0 AS landed_at FROM flow_log)),
e AS (
  SELECT path, "offset", landed_at, CAST(f[1] AS BIGINT) AS ms, f[2] AS phone, f[3] AS access_point, f[5] AS host, f[6] AS category,
         f[10] AS status, CAST(f[8] AS BIGINT) AS up_flow, CAST(f[9] AS BIGINT) AS down_flow FROM f
  WHERE len(f) >= 10
    AND regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
    AND regexp_full_match(f[8], '[+-]?[0-9]+') AND TRY_CAST(f[8] AS BIGINT) IS NOT NULL
    AND regexp_full_match(f[9], '[+-]?[0-9]+') AND TRY_CAST(f[9] AS BIGINT) IS NOT NULL
),
t AS (SELECT phone, CAST(make_timestamp(ms * 1000) AS DATE) AS day, ms, sum(up_flow::HUGEINT + down_flow) AS flow FROM e GROUP BY 1, 2, 3),
r AS (SELECT phone, day, ms, sum(flow) OVER (PARTITION BY phone, day ORDER BY ms) AS used FROM t),
m AS (SELECT *, row_number() OVER (PARTITION BY phone, day ORDER BY ms) AS place FROM r WHERE used >= 5000000)
SELECT phone, day, make_timestamp(ms * 1000) AS used_up_at, CAST(used AS BIGINT) AS sum_flow FROM m WHERE place = 1
