-- Sessions per phone: runs of lines at most thirty minutes apart, each (path, offset) once.
WITH f AS (SELECT path, "offset", landed_at, string_split(line, chr(9)) AS f FROM flow_log),
e AS (
  SELECT path, "offset", landed_at, CAST(f[1] AS BIGINT) AS ms, f[2] AS phone, f[3] AS access_point, f[5] AS host, f[6] AS category,
         f[10] AS status, CAST(f[8] AS BIGINT) AS up_flow, CAST(f[9] AS BIGINT) AS down_flow FROM f
  WHERE len(f) >= 10
    AND regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
    AND regexp_full_match(f[8], '[+-]?[0-9]+') AND TRY_CAST(f[8] AS BIGINT) IS NOT NULL
    AND regexp_full_match(f[9], '[+-]?[0-9]+') AND TRY_CAST(f[9] AS BIGINT) IS NOT NULL
),
u AS (SELECT DISTINCT path, "offset", phone, ms, down_flow FROM e),
g AS (SELECT *, CASE WHEN ms - lag(ms) OVER (PARTITION BY phone ORDER BY ms) <= 1800000 THEN 0 ELSE 1 END AS new FROM u),
n AS (SELECT *, sum(new) OVER (PARTITION BY phone ORDER BY ms, new DESC ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT phone, make_timestamp(min(ms) * 1000) AS session_start, make_timestamp(max(ms) * 1000) AS session_end, count(*) AS lines,
       CAST(sum(down_flow) AS BIGINT) AS down_flow FROM n GROUP BY phone, sid
